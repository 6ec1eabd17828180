"""Exact n-gram Jaccard join of texts, with answers shared between similar sets.

A text is its set of word 5-grams; two texts link when their sets have a Jaccard
similarity of at least 80 %.  The result names each text's component of links.

* Equal sets are joined to one class first and never compared.
* All 5-grams are put in one order, rare ones first.  Two linked sets then share
  one of the first fifth of their 5-grams, so only those are indexed.
* Index lists are skipped by position and size: what follows in both sets must
  be long enough for the overlap that a link needs.
* Sets in a long list are compared with a few of its members only.  Those that
  link to the same one have their answer from it; only sets that are still apart
  from the rest of their list then look for partners in it.
* For those, a long list is kept in blocks of similar size.  A 5-gram's place in a
  set tells how large a partner can be, so all other blocks are skipped unread.

No link between two texts is lost: every pair that shares a list is either
compared or already known to be connected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerlens.llm.components import component_labels
from answerlens.session import reuse
from answerlens.sources.tables import broadcast_if_small

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
ODD = np.uint64(0x9E3779B97F4A7C15)
RANKS = 1 << 16  # counters for how common 5-grams are
MAX_SHARED_IDS = 1_000_000  # ids with several texts that are broadcast
CELLS, FULL = 256, 127  # a set's histogram: how many 5-grams fall to each cell, up to a number that means "or more"
# What set_rows gives: size and fingerprint, with the index prefix and histogram, or the whole set.
GIVES = {
    "marks": "key long, n long, mark1 long, mark2 long",
    "index": "key long, n long, mark1 long, mark2 long, prefix array<long>, cells array<tinyint>",
    "whole": "key long, n long, mark1 long, mark2 long, grams array<long>",
}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * ODD)


class Shingler:
    """Hashes of a text's word n-grams; words stand between blanks, with A-Z lower-cased."""

    def __init__(self, words: int):
        self.words = words
        self.powers = self.inverse = np.ones(1, np.uint64)

    def word_hashes(self, data: np.ndarray) -> np.ndarray:
        """A polynomial hash of every word, from one running sum over the text."""
        if len(data) >= len(self.powers):
            size = 2 * len(data) + 2
            back = np.uint64(pow(int(ODD), -1, 1 << 64))
            self.powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, ODD)]), dtype=np.uint64)
            self.inverse = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, back)]), dtype=np.uint64)
        edges = np.flatnonzero(np.diff(np.concatenate([[True], BLANK[data], [True]])))
        starts, ends = edges[::2], edges[1::2]
        total = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_CODES[data] * self.powers[:len(data)], dtype=np.uint64)])
        return mixed((total[ends] - total[starts]) * self.inverse[starts])

    def grams(self, text: str | None) -> np.ndarray:
        """One hash for each n-gram of words; one for all words if there are fewer; none without words."""
        h = self.word_hashes(np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8))
        if not len(h):
            return h
        n = min(self.words, len(h))
        out = np.full(len(h) - n + 1, np.uint64(n))
        for i in range(n):
            out = out * ODD + h[i:len(h) - n + 1 + i]
        return mixed(out)


def count_rows(batches: Iterator, words: int) -> Iterator:
    """Texts -> how many 5-grams fall to each counter; one row for each task."""
    import pyarrow as pa

    shingler, counts = Shingler(words), np.zeros(RANKS, np.int64)
    for batch in batches:
        for text in batch.column(0):
            counts += np.bincount((shingler.grams(text.as_py()) >> np.uint64(48)).astype(np.int64), minlength=RANKS)
    yield pa.RecordBatch.from_arrays([pa.array([counts], pa.list_(pa.int64()))], ["counts"])


def ordered_set(grams: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Distinct 5-grams, rare ones first.

    The upper bits choose a counter; they are replaced by its rank, so plain
    numeric order is the order of the index and different 5-grams stay different.
    """
    return np.unique(ranks[(grams >> np.uint64(48)).astype(np.int64)] | grams & np.uint64((1 << 48) - 1))


def set_rows(batches: Iterator, words: int, percent: int, ranks: np.ndarray, give: str) -> Iterator:
    """Arrow batches of (key, text) -> the columns of :data:`GIVES` that are asked for."""
    import pyarrow as pa

    shingler = Shingler(words)
    for batch in (whole.slice(at, 512) for whole in batches for at in range(0, whole.num_rows, 512)):  # bounds memory
        sets = [ordered_set(shingler.grams(text.as_py()), ranks) for text in batch.column(1)]
        columns = {"n": pa.array([len(s) for s in sets], pa.int64())}
        for name, factor in (("mark1", ODD), ("mark2", np.uint64(0xC2B2AE3D27D4EB4F))):
            columns[name] = pa.array([int(mixed(s * factor).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64())
        if give == "index":
            columns["prefix"] = pa.array([s[:len(s) - -(-percent * len(s) // 100) + 1].view(np.int64) for s in sets], pa.list_(pa.int64()))
            columns["cells"] = pa.array([np.minimum(np.bincount(s.view(np.int64) & CELLS - 1, minlength=CELLS), FULL).astype(np.int8)
                                         for s in sets], pa.list_(pa.int8()))
        if give == "whole":
            columns["grams"] = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns.values()], ["key", *columns])


def may_link(percent: int) -> Column:
    """Whether sets ``a`` and ``b`` can link, from their sizes and where a shared 5-gram stands in both."""
    least_n, most_n = F.least("a.n", "b.n"), F.greatest("a.n", "b.n")
    rest = F.least(F.col("a.n") - F.col("a.pos"), F.col("b.n") - F.col("b.pos"))
    return (100 * least_n >= percent * most_n) & ((100 + percent) * rest >= percent * (F.col("a.n") + F.col("b.n")))


def size_block(n: Column, percent: int) -> Column:
    """The block of a long list that holds sets of size ``n``; sets that can link are in the same or the next one."""
    return F.floor(F.log(n) / max(math.log(100 / percent), 0.01))


def pairs_by_block(larger: DataFrame, smaller: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a list, can link and have different labels: a larger one from ``larger``, a smaller one from ``smaller``.

    An entry reads only blocks with sets that are large enough for it and, after
    where its 5-gram stands, not too large.  Entries too late in their set for any
    larger partner aren't offered at all.
    """
    n, rest = F.col("n"), F.col("n") - F.col("pos")
    least = F.ceil(percent * n / 100)
    most = F.least(n, F.floor((100 + percent) * rest / percent) - n)
    asking = larger.where(most >= least).withColumn("block", F.explode(F.sequence(size_block(least, percent), size_block(most, percent))))
    offered = smaller.where((100 + percent) * rest >= 2 * percent * n).withColumn("block", size_block(n, percent))
    a_is_larger = (F.col("a.n") > F.col("b.n")) | ((F.col("a.n") == F.col("b.n")) & (F.col("a.rep") > F.col("b.rep")))
    return asking.alias("a").join(offered.alias("b"), (F.col("a.gram") == F.col("b.gram")) & (F.col("a.block") == F.col("b.block"))
                                  & (F.col("a.label") != F.col("b.label")) & a_is_larger & may_link(percent)).select(
        F.greatest("a.rep", "b.rep").alias("a"), F.least("a.rep", "b.rep").alias("b"))


def join_similar(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80,
                 long_list: int = 40, slots: int = 8) -> DataFrame:
    """Set size and component of every text: id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that can be reached by links, the own one
    included.  Texts without words, null ones included, have empty sets and link
    with nothing, not even each other.  Ids are integers; repeated rows link like any
    equal texts; a null id keeps its row but lends its name to no component.  Lists
    of over ``long_list`` sets are answered through ``slots`` of their members.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"))
    ranks = common_ranks(texts, words)
    shape = partial(set_rows, words=words, percent=percent, ranks=ranks)
    same = ["mark1", "mark2", "n"]
    classes = reuse(texts.mapInArrow(partial(shape, give="index"), GIVES["index"]).where("n > 0 and key is not null").groupBy(*same).agg(
        F.min("key").alias("least"), F.any_value("prefix").alias("prefix"), F.any_value("cells").alias("cells")))
    # A class of equal sets goes by its smallest id; where that stands for several texts, by its fingerprint.
    shared_ids = broadcast_if_small(reuse(classes.groupBy(F.col("least").alias("key")).agg(F.count("*").alias("classes")).where("classes > 1")), MAX_SHARED_IDS)
    classes = named(classes.withColumn("key", F.col("least")), shared_ids).drop("key")

    index = classes.select("rep", "n", F.posexplode("prefix").alias("pos", "gram"))
    shared = reuse(index.groupBy("gram").agg(F.count("*").alias("held")).where("held > 1"))
    lists = reuse(narrowed(index, shared, "gram", 1 << 22).join(shared, "gram"))
    short, long = lists.where(F.col("held") <= long_list), lists.where(F.col("held") > long_list)
    pairs = lambda a, b, how: (a.alias("a").join(b.alias("b"), F.col("a.gram") == F.col("b.gram")).where(how & may_link(percent))
                               .select(F.greatest("a.rep", "b.rep").alias("a"), F.least("a.rep", "b.rep").alias("b")))
    first = long.groupBy("gram", F.pmod(F.xxhash64("rep"), F.lit(slots)).alias("slot")).agg(
        F.min(F.struct("rep", "n", "pos")).alias("one")).select("gram", "one.*")
    tried = pairs(short, short, F.col("a.rep") < F.col("b.rep")).union(pairs(long, first, F.col("a.rep") != F.col("b.rep"))).distinct()
    tried = reuse(tried)
    linked = reuse(verified(texts, classes, shared_ids, tried, shape, percent))
    labels = component_labels(linked)

    # Long lists in which some sets are still apart: these meet all others, the largest component meets only them.
    placed = long.join(labels, F.col("rep") == F.col("node"), "left").select(
        "gram", "rep", "n", "pos", F.coalesce("component", "rep").alias("label"))
    parts = placed.groupBy("gram", "label").agg(F.count("*").alias("size"))
    main = parts.groupBy("gram").agg(F.max(F.struct("size", "label")).getField("label").alias("main"), F.count("*").alias("parts")).where("parts > 1")
    apart = reuse(placed.join(main.select("gram", "main"), "gram"))
    others = apart.where("label <> main")
    late = pairs_by_block(others, apart, percent).unionAll(pairs_by_block(apart.where("label = main"), others, percent))
    late = reuse(late.distinct().join(tried, ["a", "b"], "left_anti"))
    if not late.isEmpty():
        labels = component_labels(labels.select(F.col("node").alias("a"), F.col("component").alias("b")).union(verified(texts, classes, shared_ids, late, shape, percent)))

    placed = reuse(classes.join(labels, F.col("rep") == F.col("node"), "left").select(*same, "least", F.coalesce("component", "rep").alias("component")))
    smallest = placed.groupBy("component").agg(F.min("least").alias("found"))
    answers = placed.join(smallest, "component").select(*same, "found")
    sets = texts.mapInArrow(partial(shape, give="marks"), GIVES["marks"])
    return sets.join(answers, same, "left").select(
        F.col("key").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("found", "key").alias("component_id"))


def keep_one_of_each(docs: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """One row of ``docs`` for each component of similar texts: the one with the smallest id.

    Of rows that repeat an id one stays; rows with a null id all stay.
    """
    found = join_similar(docs, id_col=id_col, **options)
    kept = found.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    unnamed = docs.where(F.col(id_col).isNull())
    return docs.join(kept, id_col, "left_semi").dropDuplicates([id_col]).select(docs.columns).unionAll(unnamed)


def named(sets: DataFrame, shared_ids: DataFrame) -> DataFrame:
    """Add ``rep``, the name of a set's class: its ``key``, or its fingerprint where the key stands for several sets."""
    marked = sets.join(shared_ids, "key", "left")
    return marked.withColumn("rep", F.when(F.col("classes").isNull(), F.col("key")).otherwise(F.xxhash64("mark1", "mark2", "n"))).drop("classes")


def common_ranks(texts: DataFrame, words: int) -> np.ndarray:
    """Rank of each counter by how many 5-grams of all texts fall to it, in the upper bits."""
    rows = (texts.select("text").mapInArrow(partial(count_rows, words=words), "counts array<long>")
            .select(F.posexplode("counts").alias("counter", "n")).groupBy("counter").agg(F.sum("n").alias("n")).collect())
    counts = np.zeros(RANKS, np.int64)  # a fixed number of counters, whatever the input
    for row in rows:
        counts[row["counter"]] = row["n"]
    ranks = np.empty(RANKS, np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(RANKS, dtype=np.uint64)
    return ranks << np.uint64(48)


def narrowed(rows: DataFrame, keys: DataFrame, column: str, buckets: int) -> DataFrame:
    """``rows`` without most of those whose ``column`` isn't among ``keys``, before a join that drops the rest.

    The hash buckets that hold a key are broadcast: never more than ``buckets``
    numbers, however many keys there are.
    """
    bucket = F.pmod(F.xxhash64(column), F.lit(buckets)).alias("bucket")
    marked = F.broadcast(keys.select(bucket).distinct())
    return rows.withColumn("bucket", bucket).join(marked, "bucket", "left_semi").drop("bucket")


def verified(texts: DataFrame, classes: DataFrame, shared_ids: DataFrame, pairs: DataFrame, shape: partial, percent: int) -> DataFrame:
    """The pairs whose whole sets are similar enough.

    Two sets share no more 5-grams of a cell than either has there.  That bound
    already rules out most pairs that only have a passage in common, so whole sets
    are fetched for few.
    """
    cells = lambda key, name: classes.select(F.col("rep").alias(key), F.col("n").alias(f"n_{key}"), F.col("cells").alias(name))
    least = F.zip_with("left", "right", lambda x, y: F.least(x, y).cast("long"))
    most = F.aggregate(least, F.lit(0).cast("long"), lambda total, x: total + F.when(x >= FULL, F.col("n_a")).otherwise(x))
    near = reuse(pairs.join(cells("a", "left"), "a").join(cells("b", "right"), "b")
                 .where(100 * most >= percent * (F.col("n_a") + F.col("n_b") - most)).select("a", "b"))
    ids = near.select(F.explode(F.array("a", "b")).alias("key")).union(shared_ids.select("key")).distinct()
    # Partitioned by key already, so rows that repeat are found without another shuffle.
    wanted = narrowed(texts, ids, "key", 1 << 20).join(ids, "key", "left_semi").dropDuplicates(["key", "text"])
    sets = reuse(named(wanted.mapInArrow(partial(shape, give="whole"), GIVES["whole"]), shared_ids).select(F.col("rep").alias("key"), "grams"))
    both = (near.join(sets.select(F.col("key").alias("a"), F.col("grams").alias("left")), "a")
            .join(sets.select(F.col("key").alias("b"), F.col("grams").alias("right")), "b"))
    common = F.size(F.array_intersect("left", "right"))
    return both.where(100 * common >= percent * (F.size("left") + F.size("right") - common)).select("a", "b")
