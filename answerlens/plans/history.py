"""Answer features through time: what was known when, and how values drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from answerlens import schemas
from answerlens.functions.text import row_digest, text_hash
from answerlens.operators.pending import match_keys
from answerlens.operators.prepare import usable_answers
from answerlens.plans.jobs import answer_features
from answerlens.schemas import KEY
from answerlens.session import reuse
from answerlens.sources.store import RUN_ID, FeatureStore
from answerlens.sources.tables import read_table

FEATURES = ("stop_word_ct", "distance", "misspelled_ct", "mistakes")
HISTORY = schemas.feature_schema(
    T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()), T.StructField("text_hash", T.StringType()),
    *[T.StructField(name, T.LongType()) for name in FEATURES])


def answer_versions(responses: DataFrame) -> DataFrame:
    """Key, ``valid_from``, ``valid_to`` and ``text_hash`` of every version of an answer.

    A version is an unbroken run of equal trimmed texts in order of time, so
    re-deliveries start none and an edit back to an earlier text does.
    """
    seen = usable_answers(responses, columns=[*KEY, "submitted_at"]).select(*KEY, "submitted_at", text_hash("answer_text").alias("text_hash")).distinct()
    line = W.partitionBy(*KEY).orderBy("submitted_at", "text_hash")
    changes = seen.withColumn("_before", F.lag("text_hash").over(line)).where(~F.col("text_hash").eqNullSafe(F.col("_before")))
    return changes.select(*KEY, F.col("submitted_at").alias("valid_from"), F.lead("submitted_at").over(line).alias("valid_to"), "text_hash")


def read_feature_history(spark: SparkSession, path: str) -> DataFrame:
    """The current history: for each answer, the versions that the last run with that answer stored."""
    rows = FeatureStore(spark, path, HISTORY).read_batches()
    last = F.max(RUN_ID).over(W.partitionBy(*KEY))
    return rows.withColumn("_last", last).where(F.col(RUN_ID) == F.col("_last")).select(*HISTORY.fieldNames())


def changed_versions(versions: DataFrame, stored: DataFrame) -> DataFrame:
    """All ``versions`` of the answers that have at least one which the last run with that answer didn't store.

    ``stored`` holds the same columns of all runs and their ``run_id``.  Both tables are
    gone through once; they are sorted by answer and version for all three windows.
    """
    both = versions.withColumn(RUN_ID, F.lit(None).cast("string")).unionByName(stored.select(*versions.columns, RUN_ID))
    whole = W.partitionBy(*KEY).orderBy(*[c for c in versions.columns if c not in KEY]).rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    is_new = F.col(RUN_ID).isNull()
    known = both.withColumn("_last", F.max(RUN_ID).over(whole)).where(is_new | (F.col(RUN_ID) == F.col("_last")))
    added = known.withColumn("_added", F.min(is_new).over(W.partitionBy(versions.columns)))
    return added.withColumn("_changed", F.max("_added").over(W.partitionBy(*KEY))).where(is_new & F.col("_changed")).select(versions.columns)


def update_feature_history(responses: DataFrame, questions: DataFrame, stop_words: DataFrame, lexicon: DataFrame, rules: DataFrame, path: str) -> int:
    """Bring the stored history up to date and return how many versions were written.

    An answer with a new, closed or moved version is written anew with all of its
    versions, in one batch; late deliveries so correct what is stored.  All other
    answers are left alone and none of their features is computed again.
    """
    spark = responses.sparkSession
    store = FeatureStore(spark, path, HISTORY)
    todo = reuse(changed_versions(answer_versions(responses), store.read_batches()))
    written = todo.count()
    if written:
        # Texts meet their versions by a digest, so that one shuffle finds them and drops repeats.
        digest = row_digest([*KEY, "text_hash"])
        texts = usable_answers(responses).withColumn("text_hash", text_hash("answer_text")).select(*KEY, "answer_text", *digest)
        wanted = texts.join(todo.select(*digest).hint("shuffle_hash"), ["_d1", "_d2"], "left_semi").distinct().select(*KEY, "answer_text")
        features = answer_features(wanted, questions, stop_words, lexicon, rules).select(*KEY, "text_hash", *FEATURES)
        store.append(match_keys(todo, features, [*KEY, "text_hash"], "inner"), store.next_run_id())
    return written


def feature_drift(spark: SparkSession, data_dir: str, since: str = "2025-01-01") -> DataFrame:
    """How far each month's feature values are from those of the answers before ``since``, by question.

    ``shift`` is the largest distance between the two cumulative shares of values (the
    Kolmogorov-Smirnov statistic).  Values are counted first, so only distinct ones are
    ranked.  An answer belongs to the month in which it first came, in UTC.
    """
    responses = read_table(spark, data_dir, "responses")
    tables = [read_table(spark, data_dir, n) for n in ("questions", "stop_words", "lexicon", "writing_rules")]
    first = usable_answers(responses, columns=[*KEY, "submitted_at"]).groupBy(*KEY, "answer_text").agg(F.min("submitted_at").alias("_at"))
    utc = F.to_utc_timestamp("_at", F.current_timezone())
    dated = first.select(*KEY, text_hash("answer_text").alias("text_hash"), F.when(utc >= F.lit(since).cast("timestamp_ntz"), F.trunc(utc, "month")).alias("month"))
    scored = match_keys(answer_features(first.select(*KEY, "answer_text"), *tables), dated, [*KEY, "text_hash"], "inner")
    named = F.array(*[F.struct(F.lit(name).alias("feature"), F.col(name).alias("value")) for name in FEATURES])
    counts = reuse(scored.select("question_id", "month", F.inline(named)).where("value is not null").groupBy("question_id", "feature", "month", "value").agg(F.count("*").alias("n")))

    group = ["question_id", "feature"]
    months = counts.where("month is not null").select(*group, "month").distinct()
    base = counts.where("month is null").drop("month").join(months, group)
    both = (counts.where("month is not null").select(*group, "month", "value", "n", F.lit(0).alias("base_n"))
            .unionByName(base.select(*group, "month", "value", F.lit(0).alias("n"), F.col("n").alias("base_n")))
            .groupBy(*group, "month", "value").agg(F.sum("n").alias("n"), F.sum("base_n").alias("base_n")))
    whole = W.partitionBy(*group, "month")
    up_to = whole.orderBy("value").rowsBetween(W.unboundedPreceding, 0)
    share = lambda c: F.try_divide(F.sum(c).over(up_to), F.sum(c).over(whole))
    return (both.withColumn("apart", F.abs(share("n") - share("base_n"))).groupBy(*group, "month").agg(
        F.sum("n").alias("answers"), (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean"),
        F.try_divide(F.sum(F.col("base_n") * F.col("value")), F.sum("base_n")).alias("baseline_mean"), F.max("apart").alias("shift")))
