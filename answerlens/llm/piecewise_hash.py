"""Document fingerprints by context-triggered piecewise hashing.

A hash of the last seven bytes rolls over the text, and wherever its lowest bits
are all set a chunk ends.  Chunks so depend on what stands around their ends, not
on their place in the text, and an edit changes only the chunks that it touches.
Each chunk gives one character of a signature.

More bits make larger chunks, and every end for more bits is one for fewer too.  The
number of bits is the least that gives at most 64 chunks; the signature for one bit
more is kept as well, so that texts of up to twice the length can still be compared.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

WINDOW = 7  # bytes that decide whether a chunk ends
CHUNKS = 64  # most chunks of a text
BLOCK = 1 << 20  # bytes hashed at once
LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
CHANCE = 0.25  # more than unrelated signatures are alike by chance


def chunk_bits(data: np.ndarray) -> np.ndarray:
    """For every byte, how many of the lowest bits of the rolling hash are set there."""
    padded = np.concatenate([np.zeros(WINDOW - 1, np.uint8), data]).astype(np.uint32)
    rolled = np.zeros(len(data), np.uint32)
    for i in range(WINDOW):
        rolled = rolled * np.uint32(0x01000193) + padded[i:i + len(data)] + np.uint32(1)
    rolled = (rolled ^ rolled >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
    rolled ^= rolled >> np.uint32(13)
    return np.bitwise_count(rolled & ~(rolled + np.uint32(1))).astype(np.uint8)


def signature(data: bytes, ends: np.ndarray) -> str:
    """One character for each chunk; what follows the last end is a chunk too."""
    edges = [0, *(ends + 1).tolist()]
    if edges[-1] < len(data):
        edges.append(len(data))
    view = memoryview(data)
    return LETTERS[[zlib.crc32(view[a:b]) & 63 for a, b in zip(edges, edges[1:])]].tobytes().decode()


def fingerprint(text: str | None) -> str:
    """``bits:signature:signature with one bit more``; ``0::`` for an empty or null text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    whole = np.frombuffer(data, np.uint8)
    least, ends, bits = 0, np.zeros(0, np.int64), np.zeros(0, np.uint8)
    for at in range(0, len(data), BLOCK):
        before = min(at, WINDOW - 1)
        found = chunk_bits(whole[at - before:at + BLOCK])[before:]
        some = np.flatnonzero(found >= least)
        ends, bits = np.concatenate([ends, some + at]), np.concatenate([bits, found[some]])
        while len(ends) >= CHUNKS:
            least += 1
            kept = bits >= least
            ends, bits = ends[kept], bits[kept]
    return f"{least}:{signature(data, ends)}:{signature(data, ends[bits > least])}"


def fingerprint_rows(batches: Iterator, texts: list[str]) -> Iterator:
    """Arrow batches whose columns in ``texts`` are replaced by fingerprints."""
    import pyarrow as pa

    for batch in batches:
        columns = [pa.array([fingerprint(text.as_py()) for text in column], pa.string()) if name in texts else column
                   for name, column in zip(batch.schema.names, batch.columns)]
        yield pa.RecordBatch.from_arrays(columns, batch.schema.names)


def fingerprint_texts(docs: DataFrame, texts: Mapping[str, str]) -> DataFrame:
    """``docs`` with each whole text column of ``texts`` replaced by its fingerprint, under the name given there.

    Equal texts have equal fingerprints; null counts as empty.  Rows are independent:
    repeated ones repeat, and an empty table gives an empty one.
    """
    schema = StructType([StructField(f.name, StringType() if f.name in texts else f.dataType) for f in docs.schema])
    return docs.mapInArrow(partial(fingerprint_rows, texts=list(texts)), schema).withColumnsRenamed(dict(texts))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; 1 only for equal ones.

    Signatures of the same number of bits are compared by edit distance, and the best
    one counts; below :data:`CHANCE` texts are unrelated.  Two empty texts are equal; an
    empty one is like no other.
    """
    bits = lambda c: F.split_part(c, F.lit(":"), F.lit(1)).cast("int")
    part = lambda c, n: F.split_part(c, F.lit(":"), F.lit(n))
    fine_a, fine_b, coarse_a, coarse_b = part(a, 2), part(b, 2), part(a, 3), part(b, 3)
    apart = bits(a) - bits(b)
    best = (F.when(apart == 0, F.greatest(_alike(fine_a, fine_b), _alike(coarse_a, coarse_b)))
            .when(apart == 1, _alike(fine_a, coarse_b)).when(apart == -1, _alike(coarse_a, fine_b)).otherwise(F.lit(0.0)))
    # Different texts can have equal signatures of large chunks, so only equal fingerprints count as 1.
    return F.when(a == b, F.lit(1.0)).when(best < CHANCE, F.lit(0.0)).otherwise(F.least(best, F.lit(0.99)))


def _alike(a: Column, b: Column) -> Column:
    return F.coalesce(1 - F.try_divide(F.levenshtein(a, b), F.greatest(F.length(a), F.length(b))), F.lit(0.0))
