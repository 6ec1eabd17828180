"""Language identification from character n-gram profiles.

Training (:func:`fit_language_profiles`) learns, per language, the counts of
character 1- to 3-grams of the lower-cased letters, with word boundaries
marked by spaces (Cavnar and Trenkle, 1994; Dunning, 1994).  Every gram is
kept, however rare; the table grows with the alphabets, not with the corpus.

Detection (:func:`detect_language`) is multinomial naive Bayes with add-one
smoothing.  The profile is turned into one row per gram with one column per
language holding ``log P(gram | lang) - log P(unseen | lang)`` as a scaled
integer, so sums are exact and do not depend on the order of addition.  The
table is packed into sorted arrays, and every task adds up a text's grams in
place, a batch of texts at a time, so no gram ever becomes a row and nothing
is shuffled.  A table too large for a task's memory is joined instead.  Whole
texts are scored, however long.

``lang`` is the best-scoring language (ties by name) and ``score`` its
posterior probability.  A text without any letter gets ``UNKNOWN`` and 0.0.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from answerlens.functions.text import has_letter, text_digest
from answerlens.session import has_checkpoint_dir, reuse
from answerlens.sources.tables import broadcast_if_small, small_rows

MAX_BROADCAST_GRAMS = 2_000_000
MAX_PACKED_CELLS = 20_000_000  # grams times languages
MAX_LANGUAGES = 500
SCALE = 1_000_000
UNKNOWN = "UNKNOWN"


def plain_letters(text: Column | str) -> Column:
    """The lower-cased text with every run of other characters turned into one space."""
    c = F.col(text) if isinstance(text, str) else text
    return F.trim(F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), r"[^\p{L}]+", " "))


def char_grams(text: Column | str, max_n: int = 3) -> Column:
    """Character 1- to ``max_n``-grams of the lower-cased letters.

    The text is lower-cased, every run of non-letters becomes one space and
    the result is padded with a space at each end, so word starts and ends
    show up in the grams (`` th``, ``he ``).  1-grams are the letters; longer
    grams are every window of that many characters, found with a
    zero-width lookahead so that windows overlap.  Everything is JVM regex
    work, with no per-element lambda.
    """
    letters_only = plain_letters(text)
    padded = F.concat(F.lit(" "), letters_only, F.lit(" "))
    parts = [F.regexp_extract_all(letters_only, F.lit(r"\p{L}"), 0)]
    for n in range(2, max_n + 1):
        parts.append(F.regexp_extract_all(padded, F.lit(f"(?=(.{{{n}}}))"), 1))
    return F.concat(*parts)


def usable_samples(samples: DataFrame, text: str = "text", label: str = "lang") -> DataFrame:
    """Labelled samples with a non-null label and at least one letter, dealt out in turn, so that a text repeated
    any number of times reaches all tasks."""
    tasks = int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return samples.where(F.col(label).isNotNull() & has_letter(text)).repartition(tasks)


def gram_counts(samples: DataFrame, text: str = "text", label: str = "lang") -> DataFrame:
    """``(lang, gram, gram_count)``, added up in each task before the shuffle."""
    train = usable_samples(samples, text, label)
    grams = train.select(F.col(label).alias("lang"), F.explode(char_grams(text)).alias("gram"))
    return grams.groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("gram_count"))


def fit_language_profiles(samples: DataFrame, text: str = "text", label: str = "lang") -> DataFrame:
    """Per-language gram counts with each gram's rank: ``(lang, gram, gram_count, rank)``."""
    counts = gram_counts(samples, text, label)
    w = Window.partitionBy("lang").orderBy(F.desc("gram_count"), F.asc("gram"))
    return counts.withColumn("rank", F.row_number().over(w))


def language_priors(samples: DataFrame, text: str = "text", label: str = "lang") -> DataFrame:
    """``(lang, samples)``: the number of usable training samples per language."""
    return (usable_samples(samples, text, label).groupBy(F.col(label).alias("lang"))
            .agg(F.count(F.lit(1)).alias("samples")))


@dataclass
class LanguageModel:
    """A fitted identifier: scored profile rows plus per-language constants."""

    languages: list[str]
    table: DataFrame          # gram, d_0 ... d_{m-1} (bigint, scaled)
    unseen: list[int]         # scaled log P(unseen | lang)
    prior: list[int]          # scaled log P(lang)


def build_model(profiles: DataFrame, priors: DataFrame) -> LanguageModel:
    """Turn gram counts (stored profiles or fresh ones) and priors into a scoring model.

    Only per-language totals (one row per language, bounded) reach the
    driver; the gram table stays a DataFrame, and the counts are cached
    only while it is built.
    """
    profiles = profiles.persist(StorageLevel.MEMORY_AND_DISK)
    stats = small_rows(profiles.groupBy("lang").agg(F.sum("gram_count").alias("total"))
                       .join(priors, "lang", "left").orderBy("lang"), MAX_LANGUAGES)
    languages = [r["lang"] for r in stats]
    if not languages:
        raise ValueError("no usable labelled samples to train on")
    vocab = profiles.select("gram").distinct().count()
    n_samples = sum((r["samples"] or 0) for r in stats)
    unseen, prior = [], []
    for r in stats:
        denom = r["total"] + vocab
        unseen.append(round(math.log(1.0 / denom) * SCALE))
        prior.append(round(math.log(max(r["samples"] or 0, 1) / max(n_samples, 1)) * SCALE))
    # log((c + 1) / D) - log(1 / D) = log(c + 1): the denominator D cancels,
    # so each profile row only needs its own count.
    with_delta = profiles.withColumn(
        "_d", F.round(F.log(F.col("gram_count") + 1.0) * SCALE).cast("bigint"))
    table = with_delta.groupBy("gram").agg(*[
        F.coalesce(F.sum(F.when(F.col("lang") == lang, F.col("_d"))), F.lit(0)).cast("bigint").alias(f"d_{i}")
        for i, lang in enumerate(languages)])
    table = reuse(table)
    if not has_checkpoint_dir(profiles.sparkSession):
        table.count()  # cached before its source is released
    profiles.unpersist()
    return LanguageModel(languages, table, unseen, prior)


def gram_scorer(grams: list[str], deltas: np.ndarray):
    """A vectorised function: plain letters -> the number of grams and the summed deltas of each language.

    A gram of up to three characters is one 64-bit number, and the model is a sorted
    array of them, searched for a whole batch at once.  The function refers to nothing
    in this package, so executors need only NumPy and pandas to run it.
    """
    codes = np.array([sum(ord(c) << 21 * i for i, c in enumerate(reversed(g))) for g in grams], np.int64)
    order = np.argsort(codes)
    codes, table = codes[order], [np.append(column[order], 0) for column in deltas.T]  # the last entry: unknown

    def score(letters: pd.Series) -> pd.Series:
        out: list = []
        texts, held = [], 0
        for n, text in enumerate(letters):
            texts.append(f" {text} \0\0")
            held += len(text)
            if held < 1 << 18 and n + 1 < len(letters):  # bounds memory
                continue
            chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
            starts = np.cumsum([0, *map(len, texts)])[:-1]
            totals = np.zeros((len(table) + 1, len(texts)), np.int64)
            gram, whole = np.zeros(len(chars), np.int64), np.ones(len(chars), bool)
            for size in (1, 2, 3):
                ahead = np.append(chars[size - 1:], np.zeros(size - 1, np.int64))
                gram, whole = gram << 21 | ahead, whole & (ahead != 0)
                counted = whole & (chars != 32) if size == 1 else whole
                at = np.minimum(np.searchsorted(codes, gram), len(codes) - 1)
                at = np.where(counted & (codes[at] == gram), at, len(codes))
                for total, values in zip(totals, (counted.astype(np.int64), *[column[at] for column in table])):
                    total += np.add.reduceat(values, starts)
            out.extend(totals.T.tolist())
            texts, held = [], 0
        return pd.Series(out, dtype=object)

    return F.pandas_udf(score, "array<long>")


def packed_model(model: LanguageModel):
    """The model's scorer, or None if its table is too large to hold in every task."""
    limit = min(MAX_BROADCAST_GRAMS, MAX_PACKED_CELLS // len(model.languages))
    rows = model.table.limit(limit + 1).toPandas()
    if len(rows) > limit:
        return None
    return gram_scorer(rows["gram"].tolist(), rows.drop(columns="gram").to_numpy(np.int64))


def detect_language(df: DataFrame, model: LanguageModel, text: str = "answer_text",
                    keys: list[str] | None = None) -> DataFrame:
    """``lang`` and ``score`` of every row of ``df``, with its ``keys`` and a 128-bit digest of the text."""
    keys = keys or []
    scorer = packed_model(model)
    if scorer is None:
        return with_best_language(joined_sums(df, model, text, keys), model, keys)
    counted = df.select(*keys, *text_digest(text), has_letter(text).alias("_letter"), scorer(plain_letters(text)).alias("_s"))
    sums = counted.select(*keys, "_h1", "_h2", "_letter", F.get("_s", F.lit(0)).alias("_n"),
                          *[F.get("_s", F.lit(i + 1)).alias(f"d_{i}") for i in range(len(model.languages))])
    return with_best_language(sums, model, keys)


def joined_sums(df: DataFrame, model: LanguageModel, text: str, keys: list[str]) -> DataFrame:
    """Summed deltas of each text by a join on its grams.

    Rows are grouped on ``keys`` plus the digest of the text, so the text itself is
    never copied into the exploded gram rows.
    """
    base = df.select(*keys, *text_digest(text), has_letter(text).alias("_letter"),
                     char_grams(text).alias("_g"))
    group = [*keys, "_h1", "_h2", "_letter", "_n"]
    with_n = base.withColumn("_n", F.size("_g").cast("bigint"))
    exploded = with_n.select(*group, F.explode_outer("_g").alias("gram"))
    matched = exploded.join(broadcast_if_small(model.table, MAX_BROADCAST_GRAMS), "gram", "left")
    return matched.groupBy(*group).agg(*[
        F.coalesce(F.sum(f"d_{i}"), F.lit(0)).cast("bigint").alias(f"d_{i}") for i in range(len(model.languages))])


def with_best_language(sums: DataFrame, model: LanguageModel, keys: list[str]) -> DataFrame:
    """The best language of each row of gram sums, and its posterior probability."""
    scores = [(F.col(f"d_{i}") + F.col("_n") * F.lit(model.unseen[i]) + F.lit(model.prior[i]))
              for i in range(len(model.languages))]
    entries = F.array(*[F.struct(s.alias("s"), F.lit(-i).alias("neg_i"), F.lit(lang).alias("lang"))
                        for i, (s, lang) in enumerate(zip(scores, model.languages))])
    best = F.array_max(entries)
    top = best["s"].cast("double") / SCALE
    norm = F.aggregate(entries, F.lit(0.0), lambda acc, e: acc + F.exp(e["s"].cast("double") / SCALE - top))
    lang = F.when(F.col("_letter"), best["lang"]).otherwise(F.lit(UNKNOWN))
    score = F.when(F.col("_letter"), F.lit(1.0) / norm).otherwise(F.lit(0.0))
    return sums.select(*keys, "_h1", "_h2", lang.alias("lang"), score.alias("score"))
