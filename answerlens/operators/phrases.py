"""Phrases of a list of any length, found in answers by a join.

One pattern for each phrase makes a plan that grows with the list and reads every
text once for each phrase.  Here the phrases are a table, and the answers' word
sequences of the lengths that occur in it are looked up where the answer is.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerlens.functions.text import text_digest, whitespace_tokens
from answerlens.schemas import KEY
from answerlens.session import reuse
from answerlens.sources.tables import small_values

# Largest list whose digests (8 bytes each) are sent to every task; a larger one is joined by shuffling.
MAX_BROADCAST_PHRASES = 50_000_000
MAX_LENGTHS = 50


def phrase_words(text: Column | str) -> Column:
    """Lower-cased words between white space; marks stay with their word."""
    return whitespace_tokens(F.lower(text))


def word_sequences(words: Column, size: int) -> Column:
    """Every run of ``size`` neighbouring words, joined by one space, repeats kept."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(0)))
    return F.transform(starts, lambda word, i: F.concat_ws(" ", word, *[F.get(words, i + n) for n in range(1, size)]))


def _digest_steps() -> tuple[Callable, Callable]:
    """Two functions for Arrow tasks: the 64-bit hashes of words, and the digest of a sequence with one word more."""

    def hashes(words: pa.Array) -> np.ndarray:
        coded = words.dictionary_encode()
        return pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)[coded.indices.to_numpy()]

    def longer(digest: np.ndarray, word: np.ndarray) -> np.ndarray:
        return digest * np.uint64(0x9E3779B97F4A7C15) + word

    return hashes, longer


def _phrase_digest(words: Column) -> Column:
    """One number for each list of words."""
    hashes, longer = _digest_steps()

    @F.arrow_udf("long")
    def digest(lists: pa.Array) -> pa.Array:
        hashed, sizes = hashes(lists.flatten()), pc.list_value_length(lists).to_numpy()
        starts, out = np.cumsum(sizes) - sizes, np.zeros(len(sizes), np.uint64)
        for i in range(sizes.max(initial=0)):
            at = np.flatnonzero(sizes > i)
            out[at] = longer(out[at], hashed[starts[at] + i])
        return pa.array(out.view(np.int64))

    return digest(words)


def _listed_runs(words: Column, lengths: list[int], known: DataFrame) -> Column:
    """The word sequences in each list of words whose digest is in the one-column table ``known``, repeats kept."""
    hashes, longer = _digest_steps()
    listed = known.sparkSession.sparkContext.broadcast(np.sort(known.toArrow().column(0).to_numpy()))

    @F.arrow_udf("array<string>")
    def runs(lists: pa.Array) -> pa.Array:
        each, table = lists.flatten(), listed.value
        hashed, row = hashes(each), pc.list_parent_indices(lists).to_numpy()
        rows, found = [np.zeros(0, np.int64)], [pa.array([], each.type)]
        for size in lengths:
            starts = np.flatnonzero(row[:max(len(row) - size + 1, 0)] == row[size - 1:])
            digest = np.zeros(len(starts), np.uint64)
            for i in range(size):
                digest = longer(digest, hashed[starts + i])
            # Sorted needles are found several times faster.
            order = np.argsort(digest.view(np.int64))
            needles = digest.view(np.int64)[order]
            hit = np.sort(order[table[np.minimum(np.searchsorted(table, needles), len(table) - 1)] == needles])
            rows.append(row[starts[hit]])
            found.append(pc.binary_join_element_wise(*[each.take(pa.array(starts[hit] + i)) for i in range(size)], pa.scalar(" ", each.type)))
        row = np.concatenate(rows)
        order = np.argsort(row, kind="stable")
        ends = np.searchsorted(row[order], np.arange(len(lists) + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.concat_arrays(found).take(pa.array(order)))

    return runs(words)


def find_phrases(df: DataFrame, phrases: DataFrame, text: str = "answer_text", phrase: str = "phrase",
                 keys: list[str] | None = None, max_phrases: int = MAX_BROADCAST_PHRASES) -> DataFrame:
    """Key, ``hits`` and ``phrases`` of every row of ``df``.

    A phrase is found wherever its words follow each other, in any case and with any
    white space between them; finds may overlap.  ``hits`` counts every place of every
    phrase, ``phrases`` holds the distinct ones found, sorted.  Null and blank phrases,
    repeats and case in the list make no difference; a null text has no hits.

    Of a list of up to ``max_phrases`` every task gets 64-bit digests, and no word
    sequence is shuffled.  A larger one is joined.
    """
    keys = keys or KEY
    split = phrases.select(phrase_words(phrase).alias("_words")).where(F.size("_words") > 0)
    lengths = small_values(split.select(F.size("_words").alias("_size")), "_size", MAX_LENGTHS)
    if not lengths:
        return df.select(*keys, F.lit(0).cast("bigint").alias("hits"), F.array().cast("array<string>").alias("phrases"))
    # The words are a column of their own, so that they are split once for all lengths.
    rows = df.select(*keys, *text_digest(text), phrase_words(text).alias("_words"))
    digests = reuse(split.select(_phrase_digest(F.col("_words")).alias("_digest")).distinct())
    if digests.count() <= max_phrases:
        found = rows.select(*keys, _listed_runs(F.col("_words"), lengths, digests).alias("_found"))
        return found.select(*keys, F.size("_found").cast("bigint").alias("hits"), F.sort_array(F.array_distinct("_found")).alias("phrases"))
    runs = (rows.select("_h1", "_h2", "_words").dropDuplicates(["_h1", "_h2"])
            .select("_h1", "_h2", F.explode(F.concat(*[word_sequences(F.col("_words"), n) for n in lengths])).alias("_run")))
    listed = split.select(F.array_join("_words", " ").alias("_run")).distinct()
    found = runs.join(listed, "_run", "left_semi").groupBy("_h1", "_h2").agg(F.count("_run").alias("hits"), F.collect_set("_run").alias("phrases"))
    return rows.join(found, ["_h1", "_h2"], "left").select(
        *keys, F.coalesce("hits", F.lit(0)).alias("hits"), F.sort_array(F.coalesce("phrases", F.array().cast("array<string>"))).alias("phrases"))
