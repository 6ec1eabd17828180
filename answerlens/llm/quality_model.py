"""Quality classifier: a generalised additive model with pairwise interactions.

A text is described by a few shares and counts, each cut into bins.  Boosting
goes round the features in turn and fits a shallow tree on one of them to what
is left to explain, so that every feature ends up with a table of one number for
each bin.  The pairs of features that explain most of the rest get small
two-way tables.  Scoring adds up looked-up numbers, and every number can be read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPPER = bytes(range(65, 91))
LETTERS = UPPER + bytes(range(97, 123)) + bytes(range(128, 256))
DIGITS = bytes(range(48, 58))
FEATURES = ("log_words", "word_length", "upper_share", "digit_share", "mark_share", "symbol_share", "stop_share",
            "line_words", "repeated_lines", "distinct_words", "longest_word", "ends_sentence")


def describe(text: str | None) -> tuple[float, ...]:
    """The :data:`FEATURES` of a whole text; all 0 for a null or blank one."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return (0.0,) * len(FEATURES)
    n, size = len(words), len(data)
    lines = [x for x in data.split(b"\n") if x.strip()]
    count = lambda chars: size - len(data.translate(None, chars))
    letters, stops = count(LETTERS), count(b".,;:!?")
    lengths = np.fromiter(map(len, words), np.int64, n)
    return (float(np.log1p(n)), float(lengths.mean()), count(UPPER) / max(1, letters), count(DIGITS) / size,
            (lengths.sum() - letters) / size, count(b"#*$%&|<>{}[]=_~^\\/@+") / size, stops / n, n / len(lines),
            1 - len(set(lines)) / len(lines), len(set(words)) / n ** 0.9, float(np.log1p(lengths.max())),
            sum(x.rstrip()[-1:] in b".!?" for x in lines) / len(lines))


class AdditiveModel:
    """Lookup tables for features and pairs of features, fitted by cyclic boosting."""

    def __init__(self, x: np.ndarray, y: np.ndarray, *, bins: int = 32, rounds: int = 150, rate: float = 0.1, n_pairs: int = 6):
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
        at = self.binned(x)
        mean = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.base = float(np.log(mean / (1 - mean)))
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        score = np.full(len(y), self.base)
        for _ in range(rounds):
            for bin_of, table in zip(at, self.tables):
                step = rate * shallow_tree(*_sums(bin_of, len(table), score, y))
                table += step
                score += step[bin_of]
        coarse = [b * 8 // len(t) for b, t in zip(at, self.tables)]
        gain = {}
        for i, j in combinations(range(len(at)), 2):
            slope, bend = _sums(coarse[i] * 8 + coarse[j], 64, score, y)
            gain[i, j] = float((slope ** 2 / (bend + 5)).sum())
        self.pairs = {pair: np.zeros(64) for pair in sorted(gain, key=gain.get, reverse=True)[:n_pairs]}
        for _ in range(rounds // 3):
            for (i, j), table in self.pairs.items():
                cell = coarse[i] * 8 + coarse[j]
                slope, bend = _sums(cell, 64, score, y)
                step = rate * crossed_tree(slope.reshape(8, 8), bend.reshape(8, 8)).ravel()
                table += step
                score += step[cell]

    def binned(self, x: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, c, side="right") for e, c in zip(self.edges, x.T)]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of features."""
        at = self.binned(x)
        score = self.base + sum(t[b] for t, b in zip(self.tables, at))
        coarse = [b * 8 // len(t) for b, t in zip(at, self.tables)]
        for (i, j), table in self.pairs.items():
            score = score + table[coarse[i] * 8 + coarse[j]]
        return 1 / (1 + np.exp(-score))


def _sums(cell: np.ndarray, size: int, score: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope and curvature of the log-likelihood, summed for each cell."""
    p = 1 / (1 + np.exp(-score))
    return np.bincount(cell, y - p, size), np.bincount(cell, p * (1 - p), size)


def shallow_tree(slope: np.ndarray, bend: np.ndarray, leaves: int = 3, ridge: float = 5.0) -> np.ndarray:
    """Step for each bin from a tree that cuts the bins into at most ``leaves`` ranges."""
    s, b = np.concatenate([[0], np.cumsum(slope)]), np.concatenate([[0], np.cumsum(bend)])
    worth = lambda lo, hi: (s[hi] - s[lo]) ** 2 / (b[hi] - b[lo] + ridge)
    cuts = [0, len(slope)]
    for _ in range(leaves - 1):
        gains = [(worth(lo, m) + worth(m, hi) - worth(lo, hi), m) for lo, hi in zip(cuts, cuts[1:]) for m in range(lo + 1, hi)]
        if not gains or max(gains)[0] <= 0:
            break
        cuts = sorted([*cuts, max(gains)[1]])
    out = np.empty(len(slope))
    for lo, hi in zip(cuts, cuts[1:]):
        out[lo:hi] = (s[hi] - s[lo]) / (b[hi] - b[lo] + ridge)
    return out


def crossed_tree(slope: np.ndarray, bend: np.ndarray, ridge: float = 5.0) -> np.ndarray:
    """Step for each cell of a two-way table from the best cut of each side."""
    best, out = -1.0, np.zeros_like(slope)
    for i in range(1, slope.shape[0]):
        for j in range(1, slope.shape[1]):
            blocks = [(slice(*a), slice(*c)) for a in ((0, i), (i, None)) for c in ((0, j), (j, None))]
            steps = [(slope[k].sum(), bend[k].sum() + ridge) for k in blocks]
            worth = sum(s * s / b for s, b in steps)
            if worth > best:
                best, out = worth, np.zeros_like(slope)
                for k, (s, b) in zip(blocks, steps):
                    out[k] = s / b
    return out


def described_rows(batches: Iterator, model: AdditiveModel | None = None) -> Iterator:
    """Arrow batches of (key, text) -> features, or scores where a model is given."""
    import pyarrow as pa

    for batch in batches:
        x = np.array([describe(text.as_py()) for text in batch.column(1)]).reshape(-1, len(FEATURES))
        value = pa.array(list(x), pa.list_(pa.float64())) if model is None else pa.array(model.predict(x), pa.float64())
        yield pa.RecordBatch.from_arrays([batch.column(0), value], ["key", "features" if model is None else "score"])


def fit_quality_model(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", sample: int = 12_000) -> AdditiveModel:
    """Learn from at most ``sample`` labelled texts, chosen by a hash of their id.

    Only features reach Spark's driver.  An id with several labels has the largest.
    Without a labelled text, every text scores 0.5.
    """
    chosen = (labels.select(F.col(id_col).alias("key"), F.col(label_col).alias("label")).where("key is not null and label is not null")
              .groupBy("key").agg(F.max("label").alias("label")).orderBy(F.xxhash64("key"), "key").limit(sample))
    texts = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).join(F.broadcast(chosen.select("key")), "key", "left_semi")
    kind = texts.schema["key"].dataType.simpleString()
    rows = (texts.mapInArrow(described_rows, f"key {kind}, features array<double>").join(F.broadcast(chosen), "key")
            .select("features", "label").collect())
    if not rows:
        return AdditiveModel(np.zeros((2, len(FEATURES))), np.array([0.0, 1.0]))
    return AdditiveModel(np.array([r["features"] for r in rows]).reshape(-1, len(FEATURES)), np.array([float(r["label"]) for r in rows]))


def score_quality(docs: DataFrame, model: AdditiveModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Quality of every whole text: id, ``score`` (0 to 1) and ``predicted`` (1 from 0.5).

    A null or blank text is scored by its features, all 0.  Rows are independent:
    repeated rows repeat, and an empty table gives an empty one.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
            .mapInArrow(partial(described_rows, model=model), f"key {kind}, score double")
            .select(F.col("key").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
