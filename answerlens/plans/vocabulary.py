"""Bag-of-words reports: split, term counts, vocabularies, vectors and PCA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerlens.operators import pca
from answerlens.operators.matrix import bow_vectors as vectors_over, bow_wide as spread
from answerlens.operators.sampling import assign_split, holdout_rows as holdout_of, training_rows
from answerlens.operators.vocabulary import VOCABULARY_SIZE, clean_tokens, term_counts, top_terms
from answerlens.plans.inputs import prepared, stop_word_list
from answerlens.session import reuse
from answerlens.sources.tables import small_rows

MAX_VOCABULARY_ROWS = 100_000


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prepared answer with ``split`` = train (exact 80% per question) or holdout."""
    return assign_split(prepared(spark, data_dir))


def holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdout_of(training_split(spark, data_dir))


def tokenised_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared answers with their split and cleaned bag-of-words tokens."""
    return clean_tokens(training_split(spark, data_dir), stop_word_list(spark, data_dir))


def question_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each cleaned word in each question's training answers."""
    return term_counts(training_rows(tokenised_split(spark, data_dir)))


def overall_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each cleaned word over all training answers."""
    return term_counts(training_rows(tokenised_split(spark, data_dir)), group=None)


def question_top_terms(spark: SparkSession, data_dir: str, k: int = VOCABULARY_SIZE) -> DataFrame:
    return top_terms(question_term_counts(spark, data_dir), k=k)


def overall_top_terms(spark: SparkSession, data_dir: str, k: int = VOCABULARY_SIZE) -> DataFrame:
    return top_terms(overall_term_counts(spark, data_dir), group=None, k=k)


def _vectors(spark: SparkSession, data_dir: str, version: str = "v1") -> tuple[DataFrame, DataFrame]:
    # The cleaned tokens feed both the vocabulary and the vectors (and, for
    # PCA, several passes), so they are computed once and kept.
    tokens = reuse(tokenised_split(spark, data_dir))
    vocab = top_terms(term_counts(training_rows(tokens)))
    return vectors_over(tokens, vocab, version=version), vocab


def bow_vectors(spark: SparkSession, data_dir: str, version: str = "v1") -> DataFrame:
    """Word-presence vector of each prepared answer over its question's vocabulary."""
    return _vectors(spark, data_dir, version)[0].distinct()


def vocabulary_terms(vocab: DataFrame, group: str = "question_id") -> dict[int, list[str]]:
    """Terms per group in rank order (bounded: at most k per group)."""
    rows = small_rows(vocab.select(group, "rank", "term"), MAX_VOCABULARY_ROWS)
    out: dict[int, list[tuple[int, str]]] = {}
    for r in rows:
        out.setdefault(r[group], []).append((r["rank"], r["term"]))
    return {g: [t for _, t in sorted(v)] for g, v in out.items()}


def bow_wide(spark: SparkSession, data_dir: str, question: int = 94) -> DataFrame:
    """One named ``w_<term>`` column per vocabulary word of one question."""
    vectors, vocab = _vectors(spark, data_dir)
    terms = vocabulary_terms(vocab.where(F.col("question_id") == question)).get(question, [])
    return spread(vectors.where(F.col("question_id") == question).distinct(), terms)


def fitted_models(spark: SparkSession, data_dir: str):
    vectors, vocab = _vectors(spark, data_dir)
    vectors = vectors.distinct()
    terms = vocabulary_terms(vocab)
    models = pca.fit_models(vectors, {g: len(t) for g, t in terms.items()})
    return vectors, terms, models


def pca_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample covariance of each question's word-presence vectors, entry by entry."""
    _, _, models = fitted_models(spark, data_dir)
    return pca.covariance_table(spark, models)


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, models = fitted_models(spark, data_dir)
    return pca.variance_table(spark, models)


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    _, terms, models = fitted_models(spark, data_dir)
    return pca.loadings_table(spark, models, terms)


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    vectors, _, models = fitted_models(spark, data_dir)
    return pca.pca_scores(vectors, pca.model_table(spark, models, "v1"))
