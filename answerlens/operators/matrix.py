"""Word-presence vectors over per-question vocabularies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerlens.operators.vocabulary import vocabulary_arrays


def bow_vectors(df: DataFrame, vocab: DataFrame, tokens: str = "tokens",
                group: str = "question_id", version: str = "v1", carry: Sequence[str] = ()) -> DataFrame:
    """``vector``: for each term of the row's own group vocabulary, in rank
    order, 1 if the tokens contain it, else 0 (presence, not counts).  A row
    whose group has no vocabulary gets an empty vector.

    The vocabulary side holds at most ``k`` terms per group, so it is a
    bounded broadcast.  The terms that a row has are found once, so that each
    term is looked up among those few and not among all tokens.  ``carry`` names
    further columns that are passed on.
    """
    terms = F.broadcast(vocabulary_arrays(vocab, group))
    joined = df.join(terms, group, "left")
    presence = lambda held: F.transform("terms", lambda t: F.array_contains(held, t).cast("int"))
    vec = F.transform(F.array(F.array_intersect(tokens, "terms")), presence)[0]
    return joined.select(F.lit(version).alias("version"), group, "id", F.coalesce(vec, F.array().cast("array<int>")).alias("vector"), *carry)


def bow_wide(vectors: DataFrame, terms: list[str], prefix: str = "w_") -> DataFrame:
    """Spread a vector column into one named int column per term."""
    return vectors.select("id", *[F.col("vector")[i].alias(prefix + t) for i, t in enumerate(terms)])


def matrix_width_check(matrix: DataFrame, vocab: DataFrame, group: str = "question_id") -> DataFrame:
    """Per group: vocabulary size, stored vectors, and vectors of the wrong width.

    Groups with a vocabulary but no stored vector are valid with zeros.
    """
    sizes = vocab.groupBy(group).agg(F.count(F.lit(1)).cast("int").alias("vocabulary_size"))
    stored = matrix.join(F.broadcast(sizes), group, "inner").groupBy(group).agg(
        F.count(F.lit(1)).alias("stored_rows"),
        F.count_if(F.size("vector") != F.col("vocabulary_size")).alias("bad_rows"))
    out = sizes.join(stored, group, "left").select(
        group, "vocabulary_size",
        F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"),
        F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows"))
    return out.withColumn("valid", F.col("bad_rows") == 0)
