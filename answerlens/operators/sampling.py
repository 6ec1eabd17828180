"""Exact, reproducible per-group train/holdout split.

Each row gets the hash ``md5('<seed>:<id>')``; per group of ``n`` rows the
``round(0.8 n)`` rows with the smallest hashes (ties by text) are training
rows.  A window over each whole group would sort every group in a single
task, so the split is found in three cheap steps instead:

1. count rows per group and hash prefix (a small table);
2. accumulate those counts to find, per group, the prefix bucket where the
   cut falls and how many training rows precede it (one row per group);
3. rank only the rows of that boundary bucket.

Rows below the boundary are training rows and rows above it holdout, with
no ranking at all; only about ``n / 16**prefix`` rows per group are sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PREFIX = 4


def split_hash(id_col: str = "id", seed: int = 200) -> F.Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def train_size(n: F.Column, fraction_tenths: int = 8) -> F.Column:
    """``round(fraction * n)`` in integer arithmetic (half rounds up)."""
    return F.floor((n * fraction_tenths + 5) / 10).cast("bigint")


def assign_split(df: DataFrame, group: str = "question_id", id_col: str = "id",
                 tie: str = "answer_text", seed: int = 200, fraction_tenths: int = 8,
                 prefix: int = PREFIX) -> DataFrame:
    """Add ``split`` = ``'train'`` or ``'holdout'`` to every row."""
    h = df.withColumn("_h", split_hash(id_col, seed)).withColumn("_b", F.substring("_h", 1, prefix))
    buckets = h.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy("_b")
    cum = (buckets
           .withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_n", F.sum("_c").over(Window.partitionBy(group)))
           .withColumn("_k", train_size(F.col("_n"), fraction_tenths))
           .withColumn("_prev", F.col("_cum") - F.col("_c")))
    # The bucket where the cut falls: exactly one per group has _prev < _k <= _cum
    # (k >= 1 whenever a group has a row).
    cut = (cum.where((F.col("_prev") < F.col("_k")) & (F.col("_cum") >= F.col("_k")))
           .select(group, F.col("_b").alias("_cut_b"), F.col("_prev").alias("_cut_prev"),
                   F.col("_k").alias("_cut_k")))
    # One row per group, so the rows themselves are never shuffled by group.
    marked = h.join(F.broadcast(cut), group, "left")
    below = F.col("_b") < F.col("_cut_b")
    above = F.col("_b") > F.col("_cut_b")
    settled = marked.where(below | above | F.col("_cut_b").isNull()).withColumn(
        "split", F.when(below, "train").otherwise("holdout"))
    # Null-safe, so the optimizer infers no extra scan filter here and the
    # three reads of ``h`` stay identical plans that can share one shuffle
    # (``_b`` is never null, so this is plain equality).
    edge = marked.where(F.col("_b").eqNullSafe(F.col("_cut_b")))
    rw = Window.partitionBy(group).orderBy("_h", tie)
    edge = edge.withColumn("_r", F.row_number().over(rw)).withColumn(
        "split", F.when(F.col("_cut_prev") + F.col("_r") <= F.col("_cut_k"), "train")
        .otherwise("holdout")).drop("_r")
    cols = [*df.columns, "split"]
    return settled.select(*cols).unionByName(edge.select(*cols))


def training_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train").drop("split")


def holdout_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "holdout").drop("split")
