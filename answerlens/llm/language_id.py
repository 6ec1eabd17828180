"""Hierarchical language identification.

A text's language family is predicted first; linear support vector machines,
one for each pair of languages, then tell the languages of that family apart.
Related languages share so many letter sequences that one flat model spends its
weights on separating families.

Features are the shares of hashed byte trigrams in the lower-cased text.  The
models are linear, so a text of any length is scored by adding up one row of
weights for each trigram.

The classifiers only compare languages, so one of them always wins.  Whether a
text is in any learned language at all is told by how many of the trigrams in its
words are common in that language.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Families of widespread languages by their two-letter codes; any other language is a family of its own.
FAMILIES = {
    **dict.fromkeys(("de", "en", "nl", "sv", "da", "no"), "germanic"),
    **dict.fromkeys(("fr", "es", "it", "pt", "ro", "ca"), "romance"),
    **dict.fromkeys(("ru", "uk", "pl", "cs", "bg", "sr"), "slavic"),
}
BUCKETS = 1 << 13
BLOCK = 1 << 20
LETTERS = np.array([c > 127 or chr(c).isalpha() for c in range(256)])
COMMON = 0.1 / BUCKETS  # share of a language's trigrams from which one is common
FEW = 4  # trigrams taken as common in every text, so that a word or two isn't judged by chance


def trigram_buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of every byte trigram."""
    wide = data.astype(np.uint32)
    mixed = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(2654435761)
    return mixed >> np.uint32(19)


def text_bytes(text: str) -> np.ndarray:
    """The lower-cased text in UTF-8, framed by blanks."""
    return np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)


def word_trigrams(text: str) -> np.ndarray:
    """Count of every bucket in the words of a text; whatever stands between two words is one blank."""
    data, counts = text_bytes(text), np.zeros(BUCKETS, np.int64)
    for at in range(0, len(data) - 2, BLOCK):
        part = data[at:at + BLOCK + 2]
        letter = LETTERS[part]
        kept = letter | np.append(True, letter[:-1])
        counts += np.bincount(trigram_buckets(np.where(letter, part, np.uint8(32))[kept]), minlength=BUCKETS)
    return counts


def fit_svm(x: np.ndarray, y: np.ndarray, strength: float = 20.0, steps: int = 150) -> np.ndarray:
    """Weights and bias of a linear SVM with squared hinge loss; ``y`` holds 1 and -1.

    Both classes weigh the same.  Solved by accelerated gradient steps.
    """
    y = y.astype(np.float32)
    weight = np.where(y > 0, strength / (2 * max(1, (y > 0).sum())), strength / (2 * max(1, (y < 0).sum()))).astype(np.float32)
    x = np.hstack([x, np.ones((len(y), 1), np.float32)])
    size = np.float32(1 + 2 * ((x * x).sum(1) * weight).sum())
    w = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - (ahead - 2 * ((weight * y * slack) @ x)) / size
        ahead, w = new + np.float32(step / (step + 3)) * (new - w), new
    return w


class LanguageModel:
    """Family and pair classifiers as columns of one weight table."""

    def __init__(self, texts: list[str], languages: list[str], families: Mapping[str, str]):
        self.languages = sorted(set(languages))
        if not self.languages:
            return  # knows none, so every text is ``und``
        family_of = {lang: families.get(lang, lang) for lang in self.languages}
        self.members = {f: [x for x in self.languages if family_of[x] == f] for f in sorted(set(family_of.values()))}
        x = np.zeros((len(texts), BUCKETS), np.float32)
        for row, text in zip(x, texts):
            row += np.bincount(trigram_buckets(text_bytes(text)), minlength=BUCKETS)
        x /= np.maximum(x.sum(1, keepdims=True), 1)
        self.scale = np.float32(1 / max(1e-9, np.sqrt((x * x).sum(1)).mean()))
        x *= self.scale
        labels = np.array(languages)
        groups = np.array([family_of[lang] for lang in languages])
        columns = [fit_svm(x, np.where(groups == f, 1, -1)) for f in self.members]
        self.pairs = [pair for langs in self.members.values() for pair in combinations(langs, 2)]
        for a, b in self.pairs:
            some = (labels == a) | (labels == b)
            columns.append(fit_svm(x[some], np.where(labels[some] == a, 1, -1)))
        table = np.array(columns, np.float32).T
        self.weights, self.bias = np.ascontiguousarray(table[:-1]) * self.scale, table[-1]
        self.common = np.zeros((BUCKETS, len(self.languages)), np.float32)
        typical = []
        for n, lang in enumerate(self.languages):
            counts = np.array([word_trigrams(text) for text in np.array(texts, object)[labels == lang]])
            learned = (counts[1::2] if len(counts) > 1 else counts).sum(0)
            self.common[:, n] = learned > COMMON * learned.sum()
            typical.append(np.median([self.common_shares(c)[n] for c in counts[::2]]))
        self.least_common = np.array(typical) / 2

    def margins(self, text: str) -> np.ndarray:
        data = text_bytes(text)
        total = np.zeros(len(self.bias))
        for at in range(0, len(data) - 2, BLOCK):
            counts = np.bincount(trigram_buckets(data[at:at + BLOCK + 2]), minlength=BUCKETS)
            total += counts @ self.weights
        return total / (len(data) - 2) + self.bias

    def common_shares(self, counts: np.ndarray) -> np.ndarray:
        """For each language, the share of a text's word trigrams that are common in it."""
        return (counts @ self.common + FEW) / (counts.sum() + FEW)

    def is_learned(self, text: str) -> bool:
        """Whether, for some language, the text has at least half the share of common trigrams
        that is usual in labelled texts kept out of counting them."""
        return bool((self.common_shares(word_trigrams(text)) >= self.least_common).any())

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score; ``und`` and 0 for a text without letters."""
        if not self.languages or not text or text.isascii() and text.upper() == text.lower() or not any(map(str.isalpha, text)):
            return "und", 0.0
        margins = self.margins(text)
        sure = 1 / (1 + np.exp(-3 * margins))
        families = list(self.members)
        best = int(np.argmax(margins[:len(families)])) if len(families) > 1 else 0
        langs = self.members[families[best]]
        votes = dict.fromkeys(langs, 0.0)
        wins = dict.fromkeys(langs, 0)
        for (a, b), p in zip(self.pairs, sure[len(families):]):
            if a in votes:
                votes[a] += p
                votes[b] += 1 - p
                wins[a if p >= 0.5 else b] += 1
        lang = max(langs, key=lambda x: (wins[x], votes[x]))
        within = votes[lang] / (len(langs) - 1) if len(langs) > 1 else 1.0
        return lang, float((sure[best] if len(families) > 1 else 1.0) * within)


def fit_language_model(labelled: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       per_language: int = 400, families: Mapping[str, str] = FAMILIES) -> LanguageModel:
    """Learn from at most ``per_language`` whole texts of each language, chosen by a hash of their id.

    Without a labelled text the model knows no language.
    """
    named = labelled.select(F.col(id_col).alias("key"), F.col(lang_col).alias("lang")).where("key is not null and lang is not null")
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.xxhash64("key"), "key"))
    chosen = named.select("key", rank.alias("rank"), "lang").where(F.col("rank") <= per_language).select("key").distinct()
    rows = (labelled.select(F.col(id_col).alias("key"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "key").where("text is not null and lang is not null").select("text", "lang").collect())
    return LanguageModel([r["text"] for r in rows], [r["lang"] for r in rows], families)


def predicted_rows(batches: Iterator, model: LanguageModel) -> Iterator:
    """Arrow batches of (key, text) -> language and score."""
    import pyarrow as pa

    for batch in batches:
        found = [model.predict(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                          pa.array([f[1] for f in found], pa.float64())], ["key", "lang_pred", "score"])


def identify_languages(docs: DataFrame, model: LanguageModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text: id, ``lang_pred`` and ``score`` (0 to 1).

    A null text, or one without a letter, is ``und`` with score 0.  Rows are
    independent: repeated rows repeat, and an empty table gives an empty one.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
            .mapInArrow(partial(predicted_rows, model=model), f"key {kind}, lang_pred string, score double")
            .withColumnRenamed("key", id_col))


def keep_known_languages(docs: DataFrame, model: LanguageModel, *, text_col: str = "text", min_score: float = 0.1) -> DataFrame:
    """The rows of ``docs`` whose text is in a language that the model has learned and is at all sure of.

    Null texts, texts without a letter, in other languages or of random letters go.
    A text of one or two short words stays, since it can't be told, and so may one in
    a close relative of a learned language.
    """
    @F.pandas_udf("boolean")
    def known(texts: pd.Series) -> pd.Series:
        found = [model.predict(text) for text in texts]
        return pd.Series([lang != "und" and score >= min_score and model.is_learned(text) for text, (lang, score) in zip(texts, found)], dtype=bool)

    return docs.where(known(F.col(text_col)))


def is_held_out(key: Column) -> Column:
    """Whether a row is kept out of learning: a third of all ids, by their CRC-32."""
    return F.crc32(F.encode(key.cast("string"), "utf-8")) % 3 == 1
