"""Word counts that follow the answers as they arrive and are edited.

The store holds, for every run, the word counts of the answers that were new or
edited then, and what that changed in the counts of each question.  An edit takes
the old text's words away and adds the new one's.  The current counts are the sum of
all changes, so no run looks at an answer's text that was counted before.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerlens.functions.text import text_digest
from answerlens.operators.pending import MAX_BROADCAST_KEYS, match_keys
from answerlens.operators.prepare import distinct_answers, usable_answers
from answerlens.operators.vocabulary import clean_tokens
from answerlens.plans.jobs import MAX_STOP_WORDS
from answerlens.schemas import KEY
from answerlens.session import reuse
from answerlens.sources.store import empty_frame, latest_per_key, list_children, rename
from answerlens.sources.tables import keys_to_match, small_values

ANSWERS = ("id bigint, applicant_id bigint, question_id bigint, _h1 bigint, _h2 bigint, submitted_at timestamp, "
           "words array<struct<term:string,n:bigint>>, run string")
CHANGES = "question_id bigint, term string, term_count bigint, answer_count bigint"


def _runs(spark: SparkSession, path: str) -> list[str]:
    return [n.split("=", 1)[1] for n in list_children(spark, path) if n.startswith("run=")]


def _read(spark: SparkSession, path: str, table: str, schema: str) -> DataFrame:
    runs = _runs(spark, path)
    return spark.read.schema(schema).parquet(*[f"{path}/run={run}/{table}" for run in runs]) if runs else empty_frame(spark, schema)


def read_term_counts(spark: SparkSession, path: str) -> DataFrame:
    """``question_id, term, term_count`` and ``answer_count`` (answers with the term) as of the last run."""
    sums = _read(spark, path, "changes", CHANGES).groupBy("question_id", "term").agg(
        F.sum("term_count").alias("term_count"), F.sum("answer_count").alias("answer_count"))
    return sums.where("term_count <> 0")


def _numbers_of_words() -> Callable[[str], Column]:
    """The distinct words of each list with their numbers, counted where the list is."""

    @F.arrow_udf("array<struct<term:string,n:bigint>>")
    def numbers(lists: pa.Array) -> pa.Array:
        coded = lists.flatten().dictionary_encode()
        width = max(len(coded.dictionary), 1)
        each, n = np.unique(pc.list_parent_indices(lists).to_numpy().astype(np.int64) * width + coded.indices.to_numpy(), return_counts=True)
        ends = np.searchsorted(each // width, np.arange(len(lists) + 1))
        words = pa.StructArray.from_arrays([coded.dictionary.take(pa.array(each % width)), pa.array(n, pa.int64())], ["term", "n"])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words)

    return numbers


def answer_words(answers: DataFrame, stop_words: list[str]) -> DataFrame:
    """Each answer's cleaned words with their numbers, in place of its text; an answer without words keeps its row."""
    keys = [c for c in answers.columns if c != "answer_text"]
    return clean_tokens(answers, stop_words).select(*keys, _numbers_of_words()("tokens").alias("words"))


def update_term_counts(responses: DataFrame, stop_words: DataFrame, path: str) -> int:
    """Bring the counts at ``path`` up to date with ``responses`` and return how many answers were new or edited.

    Of an answer's versions the latest counts.  Only keys and digests of the history
    are compared; only new texts are split into words.  A run becomes visible by one
    rename, so a stopped one leaves nothing and can be started again, and a repeated
    one finds nothing to do.
    """
    spark = responses.sparkSession
    digest = ["_h1", "_h2"]
    usable = usable_answers(responses, columns=[*KEY, "submitted_at"]).select("*", *text_digest("answer_text"))
    newest = usable.groupBy(*KEY).agg(F.max_by(F.struct(*digest), "submitted_at").alias("_d"), F.max("submitted_at").alias("submitted_at")).select(
        *KEY, "_d.*", "submitted_at")
    stored = _read(spark, path, "answers", ANSWERS)
    counted = latest_per_key(stored.drop("words"), KEY, "run")
    known = counted.select(*KEY, *[F.col(c).alias(f"old{c}") for c in digest], F.col("submitted_at").alias("old_at"))
    differs = F.col("old_at").isNull() | ((F.col("submitted_at") > F.col("old_at")) & ((F.col("_h1") != F.col("old_h1")) | (F.col("_h2") != F.col("old_h2"))))
    changed = reuse(match_keys(newest, known, KEY, "left").where(differs).select(*KEY, *digest, "submitted_at"))
    found = changed.count()
    if not found:
        return 0

    run = f"{max(map(int, _runs(spark, path)), default=0) + 1:08d}"
    texts = match_keys(distinct_answers(usable), keys_to_match(changed, MAX_BROADCAST_KEYS), [*KEY, *digest, "submitted_at"])
    staging = f"{path}/_staging-{uuid.uuid4().hex[:8]}"
    answer_words(texts, small_values(stop_words, "word", MAX_STOP_WORDS)).withColumn("run", F.lit(run)).write.parquet(f"{staging}/answers")

    added = spark.read.schema(ANSWERS).parquet(f"{staging}/answers")
    replaced = match_keys(counted, keys_to_match(changed.select(*KEY), MAX_BROADCAST_KEYS), KEY).select(*KEY, "run")
    edited = match_keys(stored, keys_to_match(replaced, MAX_BROADCAST_KEYS), [*KEY, "run"])
    words = lambda df, sign: df.select("question_id", F.explode("words").alias("w"), F.lit(sign).alias("sign"))
    changes = words(added, 1).unionAll(words(edited, -1)).groupBy("question_id", F.col("w.term").alias("term")).agg(
        F.sum(F.col("w.n") * F.col("sign")).alias("term_count"), F.sum("sign").cast("bigint").alias("answer_count"))
    changes.where("term_count <> 0 or answer_count <> 0").write.parquet(f"{staging}/changes")
    rename(spark, staging, f"{path}/run={run}")
    return found
