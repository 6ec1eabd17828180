"""CSV in and out: answer exports, older spelling results, and feature exports."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from answerlens import schemas
from answerlens.functions.text import row_digest, spelling_tokens
from answerlens.operators.prepare import prepare_answers, preview_rows, sort_by_key, usable_answers
from answerlens.plans.jobs import answer_features
from answerlens.schemas import KEY
from answerlens.session import fresh_folder, reuse
from answerlens.sources.store import (
    FeatureStore, aligned_csv, as_long, path_exists, read_csv_batches, rename, write_csv_batch,
)
from answerlens.sources.tables import read_source, read_table

REASON = T.StructField("reason", T.StringType())
BROKEN_ANSWERS = T.StructType([T.StructField(n, T.StringType()) for n in schemas.RESPONSES.fieldNames()] + [REASON])
SPELLING_FILE = ["result", "misspelled", "misspelled_ct", "ID", "APPLICANTID", "QUESTIONID"]
REJECTED_SPELLING = T.StructType([T.StructField(n, T.StringType()) for n in SPELLING_FILE] + [REASON])
FEATURE_EXPORT = schemas.feature_schema(
    T.StructField("text_hash", T.StringType()), T.StructField("stop_word_ct", T.LongType()),
    T.StructField("distance", T.LongType()), T.StructField("misspelled", T.ArrayType(T.StringType())),
    T.StructField("misspelled_ct", T.LongType()), T.StructField("mistakes", T.LongType()))


# -- answers in ------------------------------------------------------------------

def utc_time(text: Column) -> Column:
    """A time with its own offset, or else in UTC, whatever the session's time zone; null if unreadable."""
    return F.when(text.rlike(r"(Z|[+-]\d\d:?\d\d)$"), text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp")


def ingest_answers(spark: SparkSession, path: str, store_path: str, quarantine_path: str, fmt: str = "csv",
                   pattern: str = "*.csv") -> DataFrame:
    """Append an export of answers to the typed answer source and return all of its rows.

    CSV columns are matched by header name; a header without one of them is an
    error.  Records with a field too many or an unreadable id, question or time go
    to the quarantine table as they came, with the reason.  Any other format is
    read with the declared schema.
    """
    store = FeatureStore(spark, store_path, schemas.RESPONSES)
    run_id = store.next_run_id()
    if fmt != "csv":
        store.append(read_source(spark, fmt, {"path": path}, schemas.RESPONSES), run_id)
        return store.read_batches().select(*schemas.RESPONSES.fieldNames())
    raw = aligned_csv(spark, path, schemas.RESPONSES.fieldNames(), pattern=pattern, complete=True)
    typed = {**{k: as_long(F.col(k)) for k in KEY}, "submitted_at": utc_time(F.col("submitted_at"))}
    reason = F.when(F.col("_surplus"), "surplus_field")
    for name, value in typed.items():
        unreadable = value.isNull() & F.col(name).isNotNull() if name == "applicant_id" else value.isNull()
        reason = reason.when(unreadable, f"unreadable_{name}")
    rows = raw.withColumn("reason", reason)
    FeatureStore(spark, quarantine_path, BROKEN_ANSWERS).append(rows.where(F.col("reason").isNotNull()), run_id)
    store.append(rows.where(F.col("reason").isNull()).withColumns(typed), run_id)
    return store.read_batches().select(*schemas.RESPONSES.fieldNames())


# -- older spelling results in ---------------------------------------------------

def listed_words(text: Column, opening: str, closing: str, empty: str) -> Column:
    """The words of a list written as ``['a', 'b']``; null unless the text is just such a list."""
    words = F.regexp_extract_all(text, F.lit("'([^']*)'"), 1)
    written = F.concat(F.lit(f"{opening}'"), F.array_join(words, "', '"), F.lit(f"'{closing}"))
    return F.when((text == written) | (text == empty), words)


def import_spelling_results(responses: DataFrame, path: str, store_path: str, rejected_path: str) -> DataFrame:
    """Take older spelling results from CSV files into the spelling feature table.

    The files hold word lists as text and keys in upper case.  A line counts only
    if its words are those of a prepared answer with the same key, since some
    results were stored under another answer's key.  Other lines are stored under
    ``rejected_path`` with a reason.  Returns the accepted rows.

    Lines and answers meet by a digest of key and words: of the answers only digests are
    shuffled, and each line once, as it was written.
    """
    spark = responses.sparkSession
    written = [F.col(f"line.{c}") for c in SPELLING_FILE]
    values = {**{new: as_long(F.col(f"line.{old}")) for old, new in (("ID", "id"), ("APPLICANTID", "applicant_id"), ("QUESTIONID", "question_id"))},
              "result": listed_words(F.col("line.result"), "[", "]", "[]"),
              "misspelled": F.sort_array(listed_words(F.col("line.misspelled"), "{", "}", "set()")),
              "misspelled_ct": as_long(F.col("line.misspelled_ct"))}
    readable = F.col("result").isNotNull() & F.col("misspelled").isNotNull() & F.col("misspelled_ct").isNotNull()
    answer, names = [F.col(c) for c in (*KEY, "result")], [F.col(c) for c in values]
    lines = (aligned_csv(spark, path, SPELLING_FILE).select(F.struct(*SPELLING_FILE).alias("line")).select("line", *[v.alias(n) for n, v in values.items()])
             .select("line", readable.alias("readable"), *row_digest(answer, "_a"), *row_digest(names, "_v"), *row_digest(written, "_w")))
    known = (usable_answers(responses).select(*KEY, spelling_tokens("answer_text").alias("result"))
             .select(*row_digest(answer, "_a")).distinct().withColumn("known", F.lit(True)))
    checked = lines.join(known, ["_a1", "_a2"], "left").withColumn("accepted", F.col("readable") & F.col("known").isNotNull())
    # Accepted lines are repeats if their values are equal, others if they are written alike.
    same = {f"_r{n}": F.when(F.col("accepted"), F.col(f"_v{n}")).otherwise(F.col(f"_w{n}")) for n in (1, 2)}
    once = reuse(checked.withColumns(same).dropDuplicates(["_a1", "_a2", "accepted", *same]).select("line", "readable", "accepted"))
    accepted = once.where("accepted").select(*[v.alias(n) for n, v in values.items()])
    rejected = once.where("not accepted").select("line.*", F.when(F.col("readable"), "other_answer").otherwise("unreadable").alias("reason"))
    store = FeatureStore(spark, store_path, schemas.SPELLING_FEATURES)
    run_id = store.next_run_id()
    FeatureStore(spark, rejected_path, REJECTED_SPELLING).append(rejected, run_id)
    store.append(accepted, run_id)
    return spark.read.schema(schemas.SPELLING_FEATURES).parquet(store.slice_path(run_id, 0))


# -- features out ----------------------------------------------------------------

@dataclass
class Export:
    path: str
    first_row: Row | None


def export_features(features: DataFrame, root: str, at: dt.datetime | None = None) -> Export:
    """Write features as CSV files in key order, in a new folder named by the UTC time.

    The folder appears when all files are written; an earlier export is never
    touched.  The first row is reported as a check.
    """
    spark = features.sparkSession
    path = f"{root}/{(at or dt.datetime.now(dt.timezone.utc)).strftime('%Y-%m-%d_%H-%M-%S')}"
    if path_exists(spark, path):
        raise FileExistsError(path)
    rows = reuse(features)  # sorting reads its input twice
    staging = f"{root}/_staging-{path.rsplit('/', 1)[-1]}"
    write_csv_batch(sort_by_key(rows), staging)
    rename(spark, staging, path)
    return Export(path, next(iter(preview_rows(rows)), None))


def feature_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the features of all prepared answers and read the files back."""
    tables = [read_table(spark, data_dir, n) for n in ("questions", "stop_words", "lexicon", "writing_rules")]
    features = answer_features(prepare_answers(read_table(spark, data_dir, "responses")), *tables)
    done = export_features(features.select(*FEATURE_EXPORT.fieldNames()), fresh_folder(spark, "feature-export"))
    return read_csv_batches(spark, done.path, FEATURE_EXPORT)
