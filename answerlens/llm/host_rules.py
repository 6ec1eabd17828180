"""Quality rules for documents and for the hosts that they come from.

Every text is measured against plain rules.  Failures are then counted for each
host, and each host's failure rate is drawn towards the rate of all hosts by a
beta prior whose strength follows from how much hosts differ (an empirical
Bayes estimate), so that a host with three documents isn't condemned for two.
A document is kept if it passes the rules itself and its host isn't condemned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerlens.session import reuse

BLANKS = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """The :data:`MEASURES` of a whole text; all 0 for null.

    Words stand between blanks, tabs and line breaks.  ``word_chars`` are the
    characters in them, ``n_dup_lines`` the lines with a word that equal an
    earlier one, and ``n_repeat_words`` the words in three-word windows that
    stand at least twice in the text.
    """
    if not text:
        return 0, 0, 0, 0, 0
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.translate(None, BLANKS)]
    repeated = 0
    if len(words) > 3:
        h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        windows = (h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
        order = np.argsort(windows)
        same = np.diff(windows[order]) == 0
        again = np.zeros(len(windows), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        inside = np.zeros(len(words), bool)
        for shift in range(3):
            inside[shift:len(words) - 2 + shift] |= again
        repeated = int(inside.sum())
    return (len(words), len(text) - len(data) + len(data.translate(None, BLANKS)),
            len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len(set(lines)), repeated)


def measured_rows(batches: Iterator) -> Iterator:
    """Arrow batches of (key, host, text) -> measures."""
    import pyarrow as pa

    for batch in batches:
        found = [measure(text.as_py()) for text in batch.column(2)]
        columns = [pa.array(c, pa.int64()) for c in zip(*found)] if found else [pa.array([], pa.int64())] * len(MEASURES)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["key", "host", *MEASURES])


def judge_documents(docs: DataFrame, *, id_col: str = "doc_id", host_col: str = "source", text_col: str = "text",
                    min_words: int = 50, max_repeat: int = 50, max_symbols: int = 10, max_host_rate: float = 0.6,
                    salts: int = 64) -> DataFrame:
    """Measures and verdict of every document: id, :data:`MEASURES`, ``base_failed``, ``kept`` and ``host_rate``.

    ``base_failed``: fewer than ``min_words`` words, or over ``max_repeat`` % of them
    in repeated three-word windows.  A document also fails if over ``max_symbols`` %
    of its characters are symbols.  ``host_rate`` is the shrunken share of failing
    documents of its host; above ``max_host_rate`` none of them is kept.  A null text
    has no words; a null host has no rate and condemns nothing.  Repeated rows are
    judged and counted one by one; an empty table gives an empty one.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    measured = (docs.select(F.col(id_col).alias("key"), F.col(host_col).cast("string").alias("host"), F.col(text_col).alias("text"))
                .mapInArrow(measured_rows, f"key {kind}, host string, " + ", ".join(f"{m} long" for m in MEASURES)))
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat * F.col("n_words"))
    noisy = 100 * F.col("n_symbols") > max_symbols * F.col("word_chars")
    judged = reuse(measured.withColumns({"base_failed": base, "failed": base | noisy}))

    hosts = judged.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("n")
    total = hosts.agg(F.sum("failures").alias("failures"), F.sum("n").alias("n"), F.avg(rate).alias("mean"),
                      F.var_samp(rate).alias("spread"), F.avg(1 / F.col("n")).alias("noise")).first()
    prior, weight = prior_strength(total)
    shrunk = hosts.select(F.col("host"), ((F.col("failures") + prior * weight) / (F.col("n") + weight)).alias("host_rate"),
                          F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"))
    # The salt deals a host with very many documents out to many tasks.
    return (judged.withColumn("salt", F.pmod(F.xxhash64("key"), F.lit(salts)).cast("int"))
            .join(shrunk, ["host", "salt"], "left")
            .select(F.col("key").alias(id_col), *MEASURES, "base_failed",
                    (~F.col("failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate)).alias("kept"), "host_rate"))


def prior_strength(total) -> tuple[float, float]:
    """Mean and weight (in documents) of the beta prior, by the method of moments.

    The spread of host rates beyond what their sizes explain tells how far a host
    may be trusted to differ.
    """
    if not total["n"]:
        return 0.0, 1.0
    mean = total["failures"] / total["n"]
    chance = mean * (1 - mean)
    excess = (total["spread"] or 0.0) - chance * total["noise"]
    weight = chance / excess - 1 if excess > 0 and chance > 0 else 1000.0
    return mean, min(max(weight, 1.0), 1000.0)


def keep_good_documents(docs: DataFrame, *, id_col: str = "doc_id", **rules) -> DataFrame:
    """The rows of ``docs`` that the rules keep; an id goes if any of its rows fails, and null ids stay."""
    failed = judge_documents(docs, id_col=id_col, **rules).where(~F.col("kept")).select(id_col).distinct()
    return docs.join(failed, id_col, "left_anti").select(docs.columns)
