"""Merkle manifest of a dataset: one hash for all rows, and a proof for each row.

Every row is hashed to a leaf.  The leaves of a source, in id order, are hashed in
runs of 16 until one node is left, the source's subroot; the subroots are hashed
the same way into the root.  Whoever knows the root can check a single row with
the hashes beside its way up.

Nodes are labelled with the interval of leaf ranks that they cover.  A node's
parent is the one on the next level whose interval contains its own, found by a
join on the level's bucket of ranks; its siblings are what the parent covers
beyond the node.  No step sees more than 16 nodes of a tree at once, so a source
may hold most of the rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from answerlens.session import reuse
from answerlens.sources.tables import broadcast_if_small

RUN = 16  # nodes that are hashed into one
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
MAX_BROADCAST_SOURCES = 200_000


def row_hash(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text; ``-`` for null."""
    written = lambda c: F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), c), F.lit("-"))
    return F.sha2(F.concat(*[written(f.cast("string")) for f in fields]), 256)


def with_ranks(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """Add ``lo`` (rank from 0 within ``tree``, null being a tree too), ``hi`` (``lo + 1``) and ``size`` of the tree.

    Rows are dealt out by ranges of (tree, order), so a large tree spreads over many
    tasks; only one count for each tree and task is added up.
    """
    keys = [tree, *order]
    # Written once, so that the row numbers stay what they are.
    placed = reuse(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumns({"_task": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}))
    counts = placed.groupBy(F.col(tree).alias("_tree"), F.col("_task").alias("_of")).agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    before = F.coalesce(F.sum("_n").over(W.partitionBy("_tree").orderBy("_of").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("_tree", "_of", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(W.partitionBy("_tree")).alias("size"))
    joined = placed.join(broadcast_if_small(starts, MAX_BROADCAST_SOURCES), F.col(tree).eqNullSafe(F.col("_tree")) & (F.col("_task") == F.col("_of")))
    lo = (F.col("_at") + F.col("_shift")).alias("lo")
    return joined.select(*rows.columns, lo, (lo + 1).alias("hi"), "size")


def hashed_runs(nodes: DataFrame, level: int, carry: Sequence[str] = ()) -> DataFrame:
    """Nodes of the next level: each covers one run of ``nodes`` and keeps them as ``below``."""
    bucket = F.floor(F.col("lo") / RUN ** level).alias("bucket")
    runs = nodes.groupBy("tree", "size", bucket).agg(F.array_sort(F.collect_list(F.struct("lo", "hi", "hash", *carry))).alias("below"))
    return runs.select("tree", "size", F.get("below", F.lit(0))["lo"].alias("lo"), F.element_at("below", -1)["hi"].alias("hi"),
                       F.sha2(F.array_join("below.hash", ""), 256).alias("hash"), "below")


def beside(below: Column, lo: Column, hi: Column) -> Column:
    """Hashes that a parent's run holds ``left`` and ``right`` of the interval ``[lo, hi)``."""
    joined = lambda which: F.array_join(F.transform(F.filter(below, which), lambda n: n["hash"]), "")
    return F.struct(joined(lambda n: n["hi"] <= lo).alias("left"), joined(lambda n: n["lo"] >= hi).alias("right"))


class HashTree:
    """Trees over ``leaves`` (``tree, lo, hi, size, hash`` and the columns of ``carry``), built level by level."""

    def __init__(self, leaves: DataFrame, carry: Sequence[str]):
        self.leaves, self.carry, self.levels = leaves, list(carry), []
        largest, nodes, width = leaves.agg(F.max("size")).first()[0] or 0, leaves, 1
        while width < largest:
            # A tree is done when one node covers it.
            runs = hashed_runs(nodes.where("hi - lo < size"), len(self.levels) + 1, () if self.levels else self.carry)
            self.levels.append(reuse(runs))
            nodes, width = self.levels[-1], width * RUN

    def tops(self) -> DataFrame:
        """The last hash of every tree."""
        done = [nodes.where("hi - lo = size").select("tree", "hash") for nodes in (self.leaves, *self.levels)]
        return reduce(DataFrame.unionAll, done)

    def proofs(self) -> DataFrame:
        """``tree``, ``carry``, ``hash``, ``top`` (the tree's last hash) and ``path`` of every leaf.

        ``path`` holds what stands beside the way from the leaf to the top, lowest level first.
        """
        none = F.array().cast("array<struct<left:string,right:string>>")
        alone = self.leaves.where("size = 1").select("tree", *self.carry, "hash", F.col("hash").alias("top"), none.alias("path"))
        if not self.levels:
            return alone
        above = self.levels[-1].withColumns({"top": F.col("hash"), "path": none})
        for level in reversed(range(1, len(self.levels))):
            bucket = F.floor(F.col("lo") / RUN ** (level + 1))
            up = above.select(bucket.alias("up_bucket"), *[F.col(c).alias(f"up_{c}") for c in ("tree", "lo", "hi", "below", "top", "path")])
            inside = (F.col("tree").eqNullSafe(F.col("up_tree")) & (bucket == F.col("up_bucket"))
                      & (F.col("lo") >= F.col("up_lo")) & (F.col("hi") <= F.col("up_hi")))
            longer = F.concat(F.array(beside(F.col("up_below"), F.col("lo"), F.col("hi"))), F.col("up_path"))
            above = self.levels[level - 1].join(up, inside, "left").select(
                "tree", "lo", "hi", "below", F.coalesce("up_top", "hash").alias("top"), F.when(F.col("up_lo").isNull(), none).otherwise(longer).alias("path"))
        each = above.select("tree", "top", "path", "below", F.explode("below").alias("leaf"))
        path = F.concat(F.array(beside(F.col("below"), F.col("leaf.lo"), F.col("leaf.hi"))), F.col("path"))
        return each.select("tree", *[F.col(f"leaf.{c}").alias(c) for c in (*self.carry, "hash")], "top", path.alias("path")).unionByName(alone)


def prove_documents(docs: DataFrame, *, received: Mapping[str, str] | None = None, id_col: str = "doc_id", source_col: str = "source",
                    fields: Sequence[str] = FIELDS) -> DataFrame:
    """Build the manifest of ``docs`` and check every row as it was received.

    ``received`` names, for some of the ``fields``, the column with the value that
    arrived; the others arrived as they are.  Returns the id, ``leaf``, ``subroot``,
    ``root``, ``proof`` (the hashes beside the way up, level by level), ``folded_root``
    (what the received row and the proof give) and ``verified``.  Sources are ordered by
    their bytes, null first, and rows with equal ids by their leaves; repeated rows are
    leaves of their own.  A null in any field is told apart from an empty text.  An
    empty table gives an empty one.
    """
    received = dict(received or {})
    same = reduce(Column.__and__, [F.col(f).eqNullSafe(F.col(name)) for f, name in received.items()], F.lit(True))
    leaf, arrived = (row_hash([F.col(names.get(f, f)) for f in fields]) for names in ({}, received))
    rows = docs.select(F.col(source_col).alias("tree"), F.col(id_col).alias("id"), leaf.alias("hash"), F.when(~same, arrived).alias("arrived"))
    by_source = HashTree(with_ranks(rows, "tree", ["id", "hash"]), ["id", "arrived"])

    sources = by_source.tops().select(F.lit(0).alias("tree"), F.col("tree").alias("source"), "hash")
    of_sources = HashTree(with_ranks(sources, "tree", ["source"]), ["source"]).proofs().select(
        "source", F.col("top").alias("root"), F.col("path").alias("last_path"))
    proved = by_source.proofs()
    proved = proved.join(broadcast_if_small(of_sources, MAX_BROADCAST_SOURCES), F.col("tree").eqNullSafe(F.col("source")))
    path = F.concat("path", "last_path")
    fold = F.aggregate(path, F.coalesce("arrived", "hash"), lambda h, beside: F.sha2(F.concat(beside["left"], h, beside["right"]), 256))
    proof = F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), "")
    return (proved.select(F.col("id").alias(id_col), F.col("hash").alias("leaf"), F.col("top").alias("subroot"), "root", proof.alias("proof"), fold.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
