"""Features by applicant, and reports on the answers and on what is stored for them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerlens.functions.text import digits_only, text_hash
from answerlens.operators import grammar
from answerlens.operators.language import build_model, detect_language, gram_counts, language_priors
from answerlens.operators.pending import match_keys
from answerlens.operators.prepare import DEFAULT_QUESTIONS, prepare_answers, usable_answers
from answerlens.operators.sampling import assign_split, training_rows
from answerlens.operators.spelling import unknown_words
from answerlens.operators.vocabulary import clean_tokens
from answerlens.plans.inputs import prepared
from answerlens.plans.jobs import MAX_STOP_WORDS, answer_features, fit_vocabularies, read_vocabulary
from answerlens.schemas import KEY
from answerlens.sources.tables import read_table, small_values

APPLICANT_FEATURES = ("stop_word_ct", "distance", "misspelled_ct", "mistakes")


def current_answers(responses: DataFrame, questions: Sequence[int] = DEFAULT_QUESTIONS) -> DataFrame:
    """Each applicant's latest text for each question, trimmed; ties go to the larger id."""
    usable = usable_answers(responses, questions, columns=[*KEY, "submitted_at"]).where(F.col("applicant_id").isNotNull())
    latest = F.max_by(F.struct("id", "answer_text"), F.struct("submitted_at", "id"))
    return (usable.groupBy("applicant_id", "question_id").agg(latest.alias("_a"))
            .select("_a.id", "applicant_id", "question_id", "_a.answer_text"))


def applicant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per applicant: how many questions are answered, and four features of each current answer."""
    tables = [read_table(spark, data_dir, n) for n in ("questions", "stop_words", "lexicon", "writing_rules")]
    features = answer_features(current_answers(read_table(spark, data_dir, "responses")), *tables)
    return features.groupBy("applicant_id").agg(
        F.count(F.lit(1)).cast("int").alias("answered"),
        *[F.max(F.when(F.col("question_id") == q, F.col(name))).alias(f"q{q}_{name}")
          for q in DEFAULT_QUESTIONS for name in APPLICANT_FEATURES])


def answer_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, length, unknown words and writing issues of prepared answers by question and language."""
    answers = prepared(spark, data_dir)
    rules = grammar.load_rules(read_table(spark, data_dir, "writing_rules"))
    samples = read_table(spark, data_dir, "language_samples")
    measured = answers.select(*KEY, "answer_text", F.char_length("answer_text").alias("length"),
                              grammar.mistakes(F.col("answer_text"), rules).alias("mistakes"))
    spelled = unknown_words(measured, read_table(spark, data_dir, "lexicon"), carry=["length", "mistakes"])
    words = F.size(F.filter(F.array_distinct(F.transform("result", F.lower)), lambda w: ~digits_only(w)))
    found = detect_language(answers, build_model(gram_counts(samples), language_priors(samples)), keys=KEY)
    rows = match_keys(spelled.withColumn("words", words), found.drop("score"), [*KEY, "_h1", "_h2"], "inner")
    totals = rows.groupBy("question_id", "lang").agg(
        F.count(F.lit(1)).alias("answers"), F.median("length").alias("median_length"),
        F.sum("words").alias("words"), F.sum("misspelled_ct").alias("unknown_words"), F.sum("mistakes").alias("writing_issues"))
    return totals.select("question_id", "lang", "answers", "median_length", "words", "unknown_words",
                         F.try_divide("unknown_words", "words").alias("unknown_share"), "writing_issues")


def stale_features(responses: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored rows (``feature_table``, key, ``text_hash``) whose answer has a newer text than the one scored."""
    usable = usable_answers(responses, columns=[*KEY, "submitted_at"])
    hashes = usable.select(*KEY, "submitted_at", text_hash("answer_text").alias("_hash"))
    newest = hashes.groupBy(*KEY).agg(F.max_by("_hash", "submitted_at").alias("newest_hash"),
                                      F.max("submitted_at").alias("newest_at"))
    return (match_keys(stored, newest, KEY, "inner").where(F.col("text_hash") != F.col("newest_hash"))
            .select("feature_table", *KEY, F.col("text_hash").alias("scored_hash"), "newest_hash", "newest_at"))


def vocabulary_drift(responses: DataFrame, stop_words: DataFrame, root: str, version: str = "v1") -> DataFrame:
    """Terms of each scope's stored vocabulary beside those that today's answers would give.

    The training answers are chosen anew and nothing is stored.
    """
    words = small_values(stop_words, "word", MAX_STOP_WORDS)
    current = fit_vocabularies(clean_tokens(training_rows(assign_split(prepare_answers(responses))), words), version)
    side = lambda vocab, name: vocab.select("scope", "term", F.col("rank").alias(f"{name}_rank"), F.col("term_count").alias(f"{name}_count"))
    frozen = read_vocabulary(responses.sparkSession, root, version)
    return side(frozen, "frozen").join(side(current, "current"), ["scope", "term"], "full")
