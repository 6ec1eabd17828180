"""Language and lexicon reports over the labelled samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerlens.functions.text import has_letter
from answerlens.operators.language import (
    build_model, detect_language, fit_language_profiles, gram_counts, language_priors,
)
from answerlens.operators.spelling import build_lexicon
from answerlens.plans.inputs import prepared
from answerlens.schemas import KEY
from answerlens.sources.tables import read_table

HOLDOUT_BUCKETS = 5


def is_holdout(id_col: str = "sample_id", buckets: int = HOLDOUT_BUCKETS) -> F.Column:
    """Deterministic held-out assignment for evaluation: ``id mod buckets = 0``."""
    return F.pmod(F.col(id_col), F.lit(buckets)) == 0


def corpus_lexicon(spark: SparkSession, data_dir: str, min_docs: int = 2) -> DataFrame:
    """Lower-cased spelling tokens of English samples found in ``min_docs`` samples."""
    samples = read_table(spark, data_dir, "language_samples").where(F.col("lang") == "en")
    return build_lexicon(samples, min_docs=min_docs)


def language_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-language character n-gram profiles learned from all usable samples."""
    return fit_language_profiles(read_table(spark, data_dir, "language_samples"))


def _model(samples: DataFrame):
    return build_model(gram_counts(samples), language_priors(samples))


def detect_sample_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the samples outside the held-out fifth and label every held-out sample."""
    samples = read_table(spark, data_dir, "language_samples")
    model = _model(samples.where(~is_holdout()))
    held = samples.where(is_holdout())
    return detect_language(held, model, text="text", keys=["sample_id"]).select("sample_id", "lang", "score")


def language_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per true language: held-out samples, correctly labelled ones, and accuracy."""
    samples = read_table(spark, data_dir, "language_samples")
    predicted = detect_sample_language(spark, data_dir).select("sample_id", F.col("lang").alias("predicted"))
    truth = samples.where(is_holdout() & F.col("lang").isNotNull() & has_letter("text"))
    joined = truth.join(predicted, "sample_id", "left")
    return (joined.groupBy("lang").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("predicted") == F.col("lang")).alias("correct"))
        .withColumn("accuracy", F.col("correct") / F.col("samples")))


def detect_answer_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language and confidence of every prepared answer, trained on all usable samples."""
    model = _model(read_table(spark, data_dir, "language_samples"))
    out = detect_language(prepared(spark, data_dir), model, keys=KEY)
    return out.select(*KEY, "lang", "score").distinct()

