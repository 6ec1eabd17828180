"""Benchmark decontamination by a block-max BM25 index.

Benchmark items are indexed by their words, with BM25 weights scaled so that an
item scores 1 against itself.  Every training text is a row of overlapping
passages, and every passage is a query that retrieves all items above a
threshold.  Most passages are skipped by an upper bound: first the largest
weights of their words, then those within each block of items (block-max WAND).
Retrieved items count as leaked when enough of both their question and their
answer, or of the whole item if it has no answer, stands in the text around the
passage.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRIDE = 64  # words between two passages; a passage has twice as many
BLOCK = 64  # items in a block
# Every ASCII character that is neither letter nor digit separates words.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(PLAIN).split()


def kept_in_order(part: list[bytes], near: list[bytes], least: float) -> float:
    """Share of a part's words that stand in ``near`` in the same order, about where most of them put it.

    The longest common subsequence, with one bit for each word of the part; 0 where too
    few of the words stand there for a share of ``least`` in any order.
    """
    there = set(near)
    if sum(word in there for word in part) < least * len(part):
        return 0.0
    places: dict[bytes, list[int]] = {}
    for i, word in enumerate(part):
        places.setdefault(word, []).append(i)
    room = len(part) // 4 + 3
    votes = Counter((at - i) // room for at, word in enumerate(near) for i in places.get(word, ()))
    if not votes:
        return 0.0
    start = max(votes, key=lambda b: (votes[b] + votes[b + 1], -b)) * room
    masks = {word: sum(1 << i for i in at) for word, at in places.items()}
    full = left = (1 << len(part)) - 1
    for word in near[max(0, start - room):start + 2 * room + len(part)]:
        hit = left & masks.get(word, 0)
        left = (left + hit | left - hit) & full
    return 1 - left.bit_count() / len(part)


class ItemIndex:
    """Inverted index of benchmark items, cut into blocks with their largest weights.

    ``items`` holds (id, question, answer); the answer may be missing.  Items of
    over :data:`STRIDE` words are indexed in parts, so that a passage can hold every
    part whole.
    """

    def __init__(self, items: list[tuple], k1: float = 1.2, b: float = 0.75):
        self.items, parts = [], []
        self.short: dict[tuple[bytes, ...], list] = {}
        for key, question, answer in items:
            asked, told = words_of(question), words_of(answer)
            whole = asked + told
            if 0 < len(whole) < 3:  # too few to rank; they count where they stand side by side
                self.short.setdefault(tuple(whole), []).append((key, 1.0, 1.0 if told else None))
            elif whole:
                pieces = -(-len(whole) // STRIDE)
                size = -(-len(whole) // pieces)
                parts += [(len(self.items), whole[i:i + size]) for i in range(0, len(whole), size)]
                self.items.append((key, asked, told))
        self.item_of = np.array([i for i, _ in parts], np.int64)
        counts = [Counter(words) for _, words in parts]
        df = Counter(w for c in counts for w in c)
        self.words = {w: i for i, w in enumerate(df)}
        mean = sum(len(words) for _, words in parts) / max(1, len(parts))
        postings = []
        for n, c in enumerate(counts):
            norm = k1 * (1 - b + b * c.total() / mean)
            weight = {w: math.log(1 + (len(parts) - df[w] + 0.5) / (df[w] + 0.5)) * f * (k1 + 1) / (f + norm) for w, f in c.items()}
            own = sum(weight.values())
            postings += [(self.words[w], n, x / own) for w, x in weight.items()]
        postings.sort()
        self.part = np.array([p[1] for p in postings], np.int64)
        self.weight = np.array([p[2] for p in postings])
        term = np.array([p[0] for p in postings], np.int64)
        # A segment is a word's postings within one block of items.
        first = np.flatnonzero(np.diff(term * (len(parts) + BLOCK) + self.part // BLOCK, prepend=-1)) if len(term) else np.zeros(0, np.int64)
        self.segment = np.append(first, len(term))
        self.block = self.part[first] // BLOCK
        self.block_max = np.maximum.reduceat(self.weight, first) if len(first) else np.zeros(0)
        self.term_segments = np.searchsorted(term[first], np.arange(len(df) + 1))
        self.term_max = np.zeros(len(df) + 1)  # the last entry stands for unknown words
        np.maximum.at(self.term_max, term, self.weight)

    @staticmethod
    def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sizes = ends - starts
        return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())

    def retrieve(self, terms: np.ndarray, threshold: float) -> np.ndarray:
        """Items with a part that scores at least ``threshold`` for distinct terms."""
        segments = self._ranges(self.term_segments[terms], self.term_segments[terms + 1])
        bound = np.bincount(self.block[segments], self.block_max[segments])
        segments = segments[bound[self.block[segments]] >= threshold]
        if not len(segments):
            return segments
        at = self._ranges(self.segment[segments], self.segment[segments + 1])
        return np.unique(self.item_of[np.flatnonzero(np.bincount(self.part[at], self.weight[at]) >= threshold)])

    def leaks(self, text: str | None, threshold: float, min_overlap: float) -> list[tuple]:
        """(item id, question overlap, answer overlap or None, first word) of every item in a text."""
        words = words_of(text)
        unknown = len(self.words)
        ids = np.fromiter(map(self.words.get, words, [unknown] * len(words)), np.int64, len(words))
        total = np.concatenate([[0], np.cumsum(self.term_max[ids])])
        starts = np.arange(0, max(1, len(words) - STRIDE), STRIDE)
        ends = np.minimum(starts + 2 * STRIDE, len(words))
        found: dict[int, tuple] = {}
        brief = []
        for size in {len(item) for item in self.short}:
            first = {run: n for n, run in reversed([*enumerate(zip(*[words[i:] for i in range(size)]))])}
            brief += [(*item, first[run]) for run in first.keys() & self.short.keys() for item in self.short[run]]
        for start, end in zip(starts, ends):
            if total[end] - total[start] < threshold:
                continue
            terms = np.unique(ids[start:end])
            terms = terms[terms < unknown]
            if self.term_max[terms].sum() < threshold:
                continue
            for n in self.retrieve(terms, threshold):
                key, asked, told = self.items[n]
                low = max(0, start - len(asked) - len(told))
                near = words[low:end + len(asked) + len(told)]
                shares = kept_in_order(asked, near, min_overlap) if asked else 1.0, kept_in_order(told, near, min_overlap) if told else None
                if shares[0] >= min_overlap and (not told or shares[1] >= min_overlap) and (n not in found or shares > found[n][1:3]):
                    found[n] = (key, *shares, int(start))
        return [*found.values(), *brief]


def leak_rows(batches: Iterator, index: ItemIndex, threshold: float, min_overlap: float) -> Iterator:
    """Arrow batches of (key, text) -> one row for each leaked item."""
    import pyarrow as pa

    for batch in batches:
        rows, at = [], []
        for n, text in enumerate(batch.column(1)):
            found = index.leaks(text.as_py(), threshold, min_overlap)
            rows += found
            at += [n] * len(found)
        columns = list(zip(*rows)) if rows else [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(at, pa.int64())), *[pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.float64(), pa.float64(), pa.int64()))]],
            ["key", "item", "question_overlap", "answer_overlap", "near_word"])


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               question_col: str = "text", answer_col: str | None = None, threshold: float = 0.5, min_overlap: float = 0.7,
               slice_chars: int = 20_000_000) -> DataFrame:
    """Benchmark items that stand in training texts: id, item id, both overlaps, and the passage's first word.

    Without an answer, the question's overlap decides alone and the answer's is null.
    A part counts if at least ``min_overlap`` of its words stand there in order.  Items of
    one or two words count wherever they stand side by side.  A document without a leak
    has no row.  Null texts and items without words match nothing; items with equal texts are found alike; repeated documents repeat
    in the result.  Item ids are integers.  An index is built for at most about
    ``slice_chars`` characters of items; a larger benchmark is searched in slices.
    """
    answer = F.col(answer_col) if answer_col else F.lit(None).cast("string")
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(question_col).alias("asked"), answer.alias("told")).distinct()
    chars = items.agg(F.sum(F.coalesce(F.length("asked"), F.lit(0)) + F.coalesce(F.length("told"), F.lit(0)))).first()[0] or 0
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    slices = chars // slice_chars + 1
    found = []
    for n in range(slices):
        rows = items.where(F.pmod(F.xxhash64("item", "asked"), F.lit(slices)) == n).collect()
        index = ItemIndex([tuple(r) for r in rows])
        found.append(texts.mapInArrow(partial(leak_rows, index=index, threshold=threshold, min_overlap=min_overlap),
                                      f"key {kind}, item long, question_overlap double, answer_overlap double, near_word long"))
    return reduce(DataFrame.unionAll, found).withColumnsRenamed({"key": id_col, "item": item_col})


def remove_leaks(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` in whose text no benchmark item stands; rows with a null id stay."""
    leaked = find_leaks(docs, benchmark, id_col=id_col, **options).select(id_col).distinct()
    return docs.join(leaked, id_col, "left_anti").select(docs.columns)
