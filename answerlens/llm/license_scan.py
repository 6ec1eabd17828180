"""License scan by diagonal voting over rolling word k-gram hashes.

Every word pair of every text is hashed and joined to the positions where the
same pair stands in a known notice.  A copy of the notice makes its hits fall
on one diagonal (text position minus notice position); small edits move them to
a neighbouring one.  Hits are counted per diagonal, and the diagonals of a narrow
band are merged.  A span is verified when the band covers enough of the notice: as
all its pairs then stand at most ``max_shift`` words from their place, the notice's
word order is kept.  A phrase or short notice needs all of its pairs on one diagonal,
so it is found exactly.

Only built-in Spark functions are used.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Words are runs of digits, letters a-z and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases whose exact places are counted, with their labels.
PHRASES = (("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))

# Opening words of common license notices, with their labels.
NOTICES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files to deal in the software without restriction"),
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation"),
    ("gpl", "this work is licensed under the gnu general public license"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
)


def scan_words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased.

    ``lower`` also changes letters beyond ASCII; the two of them that would
    become ASCII letters are replaced before, so no other word can turn into one
    of a notice.
    """
    safe = F.replace(F.replace(text, F.lit("K"), F.lit("ª")), F.lit("İ"), F.lit("ª"))
    return F.array_remove(F.split(F.lower(F.coalesce(safe, F.lit(""))), BETWEEN), "")


def notice_positions(spark: SparkSession, phrases: Sequence[tuple[str, str]], notices: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per word pair of each phrase and notice: its hash and where it stands."""
    rows = []
    for n, (label, text, exact) in enumerate([(*p, True) for p in phrases] + [(*p, False) for p in notices]):
        words = re.findall(WORD, text.lower())
        if not 2 <= len(words) <= 63:
            raise ValueError(f"a phrase needs 2 to 63 words: {text!r}")
        rows += [F.struct(F.xxhash64(F.lit(a), F.lit(b)).alias("pair"), F.lit(n).alias("notice"), F.lit(label).alias("label"),
                          F.lit(exact).alias("exact"), F.lit(len(words) - 1).alias("pairs"), F.lit(i).alias("at"))
                 for i, (a, b) in enumerate(zip(words, words[1:]))]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))


def scan_licenses(docs: DataFrame, *, phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES,
                  id_col: str = "doc_id", text_col: str = "text", max_shift: int = 5, coverage: float = 0.75, short: int = 8) -> DataFrame:
    """Phrases and license notices of every text.

    Returns the id, ``n_words``, ``n_base`` (places of ``phrases``), ``first_word``
    and ``last_word`` (their smallest and largest start; null without one),
    ``base_labels``, ``labels`` (with those of notices; both distinct, sorted and
    comma-joined), ``score`` (the largest covered share of a notice or phrase) and
    ``n_spans`` (diagonals on which a verified span begins).  Notices of fewer than
    ``short`` word pairs count only as a whole.  A null text counts as empty and has no labels.
    Rows equal in id and text give one row; an empty table gives none.
    """
    known = F.broadcast(notice_positions(docs.sparkSession, phrases, notices))  # a fixed list of short texts
    words = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_digest"), scan_words(F.col(text_col)).alias("words"))
    pairs = words.select("_id", "_digest", F.size("words").alias("n_words"), F.posexplode_outer(
        F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1)))).alias("pos", "pair"))
    # Pairs without a hit keep their text in the result; they melt into one row each before the shuffle.
    diagonal = (pairs.join(known, "pair", "left")
                .groupBy("_id", "_digest", "n_words", "notice", "label", "exact", "pairs",
                         (F.col("pos") - F.col("at")).alias("start"))
                .agg(F.bit_or(F.expr("shiftleft(1L, at)")).alias("covered")))
    band = W.partitionBy("_id", "_digest", "notice").orderBy("start").rangeBetween(0, max_shift)
    whole = F.col("exact") | (F.col("pairs") < short)
    votes = F.bit_count(F.when(whole, F.col("covered")).otherwise(F.bit_or("covered").over(band)))
    spans = diagonal.withColumn("votes", votes)
    share = F.col("votes") / F.col("pairs")
    base = F.col("exact") & (share == 1)
    found = base | (~F.col("exact") & (share >= F.when(whole, F.lit(1.0)).otherwise(F.lit(coverage))))
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return (spans.groupBy("_id", "_digest", "n_words")
            .agg(F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
                 F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"), labels(base).alias("base_labels"),
                 labels(found).alias("labels"), F.coalesce(F.max(F.when(found, share)), F.lit(0.0)).alias("score"),
                 F.count(F.when(found, 1)).alias("n_spans"))
            .select(F.col("_id").alias(id_col), F.col("n_words").cast("long").alias("n_words"), "n_base", "first_word",
                    "last_word", "base_labels", "labels", "score", "n_spans"))
