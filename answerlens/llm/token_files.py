"""Token files: one wavelet matrix per shard of a tokenised corpus.

Texts are encoded, ordered by document id and cut into shards at document
boundaries.  A shard stores its ids as a wavelet matrix: bit-planes from the
highest bit to the lowest, each in the order that sorting by the higher bits
leaves.  Counting ones up to a position (rank) and finding the n-th one
(select) on these planes give access to any token, counts of an id in a range,
and the places where it occurs, without unpacking the shard.

Shards are rows of Parquet files that Spark writes and reads, so they can lie
in any store and a task that is run again replaces its own file only.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain
from string import punctuation
from struct import pack

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from answerlens.llm.bpe import SPLIT, byte_letters
from answerlens.llm.worker_state import lasting

SHARD_SCHEMA = ("part int, shard int, before long, doc_ids array<long>, sizes array<int>, n_ids long, "
                "zeros array<long>, planes array<binary>")


class WaveletMatrix:
    """A sequence of unsigned integers as bit-planes with rank and select."""

    BLOCK = 512  # positions between two stored counts of ones

    def __init__(self, size: int, zeros: list[int], planes: list[bytes]):
        self.size, self.zeros, self.planes = size, list(zeros), [np.frombuffer(p, np.uint8) for p in planes]
        self._ones: list[np.ndarray] | None = None

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        values = np.asarray(values)
        values = values.astype(np.uint16 if not len(values) or values.max() < 1 << 16 else np.uint32)
        zeros, planes = [], []
        for bit in reversed(range(max(1, int(values.max()).bit_length()) if len(values) else 0)):
            ones = (values & values.dtype.type(1 << bit)) != 0
            planes.append(np.packbits(ones).tobytes())
            zeros.append(len(values) - int(np.count_nonzero(ones)))
            ordered = np.empty_like(values)
            np.compress(~ones, values, out=ordered[:zeros[-1]])
            np.compress(ones, values, out=ordered[zeros[-1]:])
            values = ordered
        return cls(len(values), zeros, planes)

    def values(self) -> np.ndarray:
        """The whole sequence, put back plane by plane from the lowest bit."""
        out = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.size).view(bool)
            back = np.empty_like(out)
            back[~ones] = out[:zeros]
            back[ones] = out[zeros:] | out.dtype.type(1 << bit)
            out = back
        return out

    def _rank(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        if self._ones is None:
            step = self.BLOCK // 8
            self._ones = [np.concatenate([[0], np.cumsum(np.add.reduceat(np.bitwise_count(p).astype(np.int64), np.arange(0, len(p), step)))])
                          if len(p) else np.zeros(1, np.int64) for p in self.planes]
        block, plane = end // self.BLOCK, self.planes[level]
        first = block * self.BLOCK
        return int(self._ones[level][block]) + int(np.unpackbits(plane[first // 8:(end + 7) // 8], count=end - first).sum())

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level][at >> 3]) >> (7 - (at & 7)) & 1

    def access(self, at: int) -> int:
        """The token at a position."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit, ones = self._bit(level, at), self._rank(level, at)
            value = value << 1 | bit
            at = zeros + ones if bit else at - ones
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a value before ``end`` lie after the last plane."""
        start = 0
        if value >> len(self.planes):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            one = value >> (len(self.planes) - 1 - level) & 1
            a, b = self._rank(level, start), self._rank(level, end)
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """Occurrences of a token in ``[start, end)``."""
        a, b = self._range(value, self.size if end is None else end)
        c, d = self._range(value, start)
        return (b - a) - (d - c)

    def find(self, value: int, nth: int) -> int:
        """Position of the n-th occurrence of a token, from 0; -1 if there is none."""
        start, end = self._range(value, self.size)
        if not 0 <= nth < end - start:
            return -1
        at = start + nth
        for level in reversed(range(len(self.planes))):
            zeros = self.zeros[level]
            one = at >= zeros
            at = self._select(level, at - zeros if one else at, one)
        return at

    def _select(self, level: int, nth: int, one: bool) -> int:
        """Position of the n-th one or zero of a plane."""
        low, high = 0, self.size
        while low < high:  # the smallest end whose prefix holds more than nth
            middle = (low + high) // 2
            ones = self._rank(level, middle + 1)
            if (ones if one else middle + 1 - ones) > nth:
                high = middle
            else:
                low = middle + 1
        return low


class WordCachedTokenizer:
    """The tokenizers library behind a table of words seen before.

    Only for files that lower-case and split texts by :data:`~answerlens.llm.bpe.SPLIT`;
    any other is an error.  What stands between two blanks is then encoded alike
    everywhere, and so are letters and the ASCII marks after them.  Western letters are
    normal as soon as they are lower-case, so they go straight to the merges.
    """

    def __init__(self, spec: str, cache_size: int):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        from tokenizers import Tokenizer

        parts = json.loads(spec)
        steps = lambda part, name: part.get(name, [part]) if part else []
        lowers = any(n["type"] == "Lowercase" for n in steps(parts["normalizer"], "normalizers"))
        splits = [p["pattern"].get("Regex", "") for p in steps(parts["pre_tokenizer"], "pretokenizers") if p["type"] == "Split"]
        if not lowers or [p.replace("[\\p{L}]", "\\p{L}").replace("[\\p{N}]", "\\p{N}") for p in splits] != [SPLIT]:
            raise ValueError("the tokenizer file has another way to split words")
        self.letters = dict(enumerate(byte_letters()))
        self.tokenizer, self.cache_size = Tokenizer.from_str(spec), cache_size
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.mark, self.mark_id = next(((t.content, i) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special), ("", -1))
        self.words: dict[str, bytes] = {"": b""}
        self.merge = self.tokenizer.model.tokenize

    def merged(self, letters: str) -> bytes:
        """Ids of lower-case western letters."""
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(self.letters)
        return pack(f"<{len(found)}I", *found) if (found := [token.id for token in self.merge(letters)]) else b""

    def ids(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers, straight from the library."""
        return [np.array(found.ids, "<u4").tobytes() for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word.  Joined by a special token, many words cost one call."""
        if not self.mark or len(words) < 2:
            return self.ids(words)
        joined = self.ids([self.mark.join(words)])[0]
        cuts = 4 * np.flatnonzero(np.frombuffer(joined, "<u4") == self.mark_id)
        if len(cuts) != len(words) - 1:  # a word holds the special token itself
            return self.ids(words)
        return [joined[a:b] for a, b in zip([0, *(cuts + 4).tolist()], [*cuts.tolist(), len(joined)])]

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        known = self.words
        parts, letters = {}, set()
        for word in set(chain.from_iterable(split)).difference(known):
            core = word.rstrip(punctuation)
            core, end = (core, word[len(core):]) if core.lower().isalpha() else (word, "")
            if core.isalpha() and (core.isascii() or max(core) <= "ÿ"):
                core = core.lower()
                letters.add(core)
            parts[word] = core, end
        new = [*letters.difference(known)]
        known.update(zip(new, map(self.merged, new)))
        rest = list({piece for pair in parts.values() for piece in pair}.difference(known))
        new += rest
        for i in range(0, len(rest), 2000):
            known.update(zip(rest[i:i + 2000], self.encode_words(rest[i:i + 2000])))
        for word, (core, end) in parts.items():
            known[word] = known[core] + known[end] if end else known[core]
        ids = [b"".join(map(known.__getitem__, text)) for text in split]
        # Frequent words come early, so a full table keeps what it has; very long words never stay.
        full = len(known) > self.cache_size
        for word in chain(parts, new):
            if word and (full or len(word) > 40):
                known.pop(word, None)
        return ids


def shard_rows(batches: Iterator, spec: str, end_id: int, shard_ids: int, cache_size: int) -> Iterator:
    """Arrow batches of ordered (id, text) -> shards."""
    import pyarrow as pa
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    tokenizer = lasting(("library", spec, cache_size), lambda: WordCachedTokenizer(spec, cache_size))
    ending = np.array([end_id], "<u4").tobytes()
    doc_ids, pieces, sizes, shard, before = [], [], [], 0, 0

    def written():
        nonlocal doc_ids, pieces, sizes, shard, before
        ids = np.frombuffer(b"".join(pieces), "<u4")
        matrix = WaveletMatrix.build(ids)
        row = {"part": part, "shard": shard, "before": before, "doc_ids": doc_ids, "sizes": sizes, "n_ids": len(ids),
               "zeros": matrix.zeros, "planes": [p.tobytes() for p in matrix.planes]}
        shard, before = shard + 1, before + len(ids)
        doc_ids, pieces, sizes = [], [], []
        return pa.RecordBatch.from_pylist([row], schema=pa.schema([
            ("part", pa.int32()), ("shard", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
            ("sizes", pa.list_(pa.int32())), ("n_ids", pa.int64()), ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))]))

    held = 0
    for batch in batches:
        keys, texts = batch.column(0).to_pylist(), batch.column(1)
        for i in range(0, len(keys), 500):
            for key, ids in zip(keys[i:i + 500], tokenizer.encode_batch([t.as_py() or "" for t in texts[i:i + 500]])):
                doc_ids.append(key)
                pieces.append(ids + ending)
                sizes.append(len(ids) // 4 + 1)
                held += sizes[-1]
                if held >= shard_ids:
                    yield written()
                    held = 0
    if doc_ids:
        yield written()


def write_token_files(docs: DataFrame, spec: str, path: str, *, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text",
                      shard_ids: int = 1 << 20, cache_size: int = 600_000) -> None:
    """Encode every whole text, append ``end_id`` to each, and write shards in id order.

    A null text counts as empty, so it holds the end id only.  Null ids come
    first, rows with the same id follow each other in text order, and an empty
    table writes no shard.
    """
    ordered = (docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key", "text"))
    (ordered.mapInArrow(partial(shard_rows, spec=spec, end_id=end_id, shard_ids=shard_ids, cache_size=cache_size), SHARD_SCHEMA)
     .write.option("compression", "zstd").parquet(path))


def document_rows(batches: Iterator) -> Iterator:
    """Shards with their first position -> one row for each document."""
    import pyarrow as pa

    for batch in batches:
        for row in range(batch.num_rows):
            one = {name: batch.column(name)[row].as_py() for name in ("start", "doc_ids", "sizes", "n_ids", "zeros", "planes")}
            ids = WaveletMatrix(one["n_ids"], one["zeros"], one["planes"]).values().astype("<u4")
            sizes = np.array(one["sizes"], np.int64)
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(one["doc_ids"], pa.int64()), pa.array(one["start"] + ends - sizes), pa.array(sizes),
                 pa.array([zlib.crc32(ids[e - n:e]) for e, n in zip(ends, sizes)], pa.int64())],
                ["key", "start", "n_tokens", "ids_crc32"])


def placed_shards(spark: SparkSession, path: str) -> DataFrame:
    """Stored shards with ``start``, the position of their first id in the corpus."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One row for each writing task: few enough for one window and a broadcast.
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    first = parts.select("part", F.coalesce(F.sum("ids").over(W.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)).alias("first"))
    return shards.join(F.broadcast(first), "part").select(
        (F.col("first") + F.col("before")).alias("start"), "doc_ids", "sizes", "n_ids", "zeros", "planes")


def read_token_files(spark: SparkSession, path: str, *, id_col: str = "doc_id") -> DataFrame:
    """Read shards back: each document's first position in the corpus, size and checksum."""
    return placed_shards(spark, path).mapInArrow(document_rows, "key long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("key", id_col)


def occurrence_rows(batches: Iterator, tokens: list[int]) -> Iterator:
    """Shards -> how often each token stands in them, and where first."""
    import pyarrow as pa

    for batch in batches:
        for start, size, zeros, planes in zip(*[c.to_pylist() for c in batch.columns]):
            matrix = WaveletMatrix(size, zeros, planes)
            found = [(t, n, start + matrix.find(t, 0)) for t in tokens if (n := matrix.count(t))]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] if found else [pa.array([], pa.int64())] * 3, ["token", "n", "first"])


def token_occurrences(spark: SparkSession, path: str, tokens: Sequence[int]) -> DataFrame:
    """``token, n`` (occurrences in the corpus) and ``first`` (its first position) of those ``tokens`` that occur.

    Looked up in the bit-planes by rank and select; no shard is unpacked.
    """
    shards = placed_shards(spark, path).select("start", "n_ids", "zeros", "planes")
    found = shards.mapInArrow(partial(occurrence_rows, tokens=[int(t) for t in tokens]), "token long, n long, first long")
    return found.groupBy("token").agg(F.sum("n").alias("n"), F.min("first").alias("first"))
