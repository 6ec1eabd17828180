"""Bag-of-words tokens, term counts and top-k vocabularies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answerlens.functions import text as T

VOCABULARY_SIZE = 50


def clean_tokens(df: DataFrame, stop_words: Sequence[str], text: str = "answer_text",
                 out: str = "tokens") -> DataFrame:
    """Add lower-case, accent-free word tokens without stop words or punctuation."""
    return df.withColumn(out, T.cleaned_words(text, stop_words))


def term_counts(df: DataFrame, tokens: str = "tokens", group: str | None = "question_id") -> DataFrame:
    """Occurrences (not documents) of every token, per group or overall.

    Explode happens map-side and partial aggregation merges repeats before
    the shuffle on ``(group, term)``, so the shuffle carries at most one row
    per task and term.  ``explode_outer`` plus a null filter is used instead
    of ``explode`` so the optimizer does not infer a ``size(tokens) > 0``
    filter and push a second evaluation of the whole cleaning expression
    below the de-duplication.
    """
    keys = [group] if group else []
    exploded = (df.select(*keys, F.explode_outer(tokens).alias("term"))
                .where(F.col("term").isNotNull()))
    return exploded.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("term_count"))


def top_terms(counts: DataFrame, group: str | None = "question_id", k: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``k`` most frequent terms per group, ties by term (code-point order).

    ``rank`` is 1-based.  Spark plans the rank filter as a window group
    limit, so each task keeps only its local top ``k`` before the shuffle.
    """
    keys = [group] if group else []
    w = Window.partitionBy(*keys).orderBy(F.desc("term_count"), F.asc("term"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*keys, "rank", "term", "term_count")


def vocabulary_arrays(vocab: DataFrame, group: str = "question_id") -> DataFrame:
    """One row per group with its terms in rank order (at most ``k`` each)."""
    return vocab.groupBy(group).agg(
        F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("_rt")
    ).select(group, F.col("_rt.term").alias("terms"))
