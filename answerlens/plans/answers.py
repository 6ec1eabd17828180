"""Reports on prepared answers: preparation, tokens, cleaning and simple features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerlens.functions import text as T
from answerlens.operators.features import prompt_distances, stop_word_counts as count_stop_words
from answerlens.operators.prepare import attach_prompt, cast_text, quarantine_unusable
from answerlens.operators.spelling import unknown_words as find_unknown_words
from answerlens.operators.vocabulary import clean_tokens
from answerlens.plans.inputs import prepared, stop_word_list
from answerlens.schemas import KEY
from answerlens.session import fresh_folder
from answerlens.sources.tables import read_table


def prepared_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to questions 94, 224 and 225, trimmed, without missing texts or repeats."""
    return prepared(spark, data_dir)


def responses_source_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source row with the reason (if any) the feature jobs cannot use it.

    Rows with a reason are also stored apart, one folder per reason, in a new
    quarantine table under the shared checkpoint folder.
    """
    path = fresh_folder(spark, "answer-quarantine")
    return quarantine_unusable(read_table(spark, data_dir, "responses"), path)


def answers_as_text(spark: SparkSession, data_dir: str, columns: Sequence[str] = (*KEY, "answer_text")) -> DataFrame:
    """Every source row with its ids and answer as text, ready to be stacked with sources that type them otherwise."""
    return cast_text(read_table(spark, data_dir, "responses"), columns)


def answers_with_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared answers with their question's trimmed prompt; no prompt, no row."""
    return attach_prompt(prepared(spark, data_dir), read_table(spark, data_dir, "questions"))


def answer_prompt_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levenshtein distance between each answer and its question's prompt."""
    return prompt_distances(answers_with_prompts(spark, data_dir)).distinct()


def stop_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stop words among each prepared answer's whitespace tokens."""
    return count_stop_words(prepared(spark, data_dir), stop_word_list(spark, data_dir)).distinct()


def whitespace_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(spark, data_dir).select(*KEY, T.whitespace_tokens("answer_text").alias("tokens"))


def spelling_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(spark, data_dir).select(
        *KEY, T.spelling_tokens("answer_text").alias("tokens")).distinct()


def unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lower-cased tokens of each answer that the lexicon does not know."""
    found = find_unknown_words(prepared(spark, data_dir), read_table(spark, data_dir, "lexicon"))
    return found.select(*KEY, "misspelled", "misspelled_ct").distinct()


def split_hyphens(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(spark, data_dir).select(*KEY, T.split_hyphens("answer_text").alias("text"))


def fold_diacritics(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepared(spark, data_dir).select(*KEY, T.fold_diacritics("answer_text").alias("text"))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    words = stop_word_list(spark, data_dir)
    return prepared(spark, data_dir).select(
        *KEY, T.remove_stop_words(F.lower("answer_text"), words).alias("text"))


def clean_answer_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case, accent-free bag-of-words tokens without stop words or punctuation."""
    words = stop_word_list(spark, data_dir)
    return clean_tokens(prepared(spark, data_dir), words).select(*KEY, "tokens")


def feature_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per prepared answer and text with stop words, distance,
    unknown words and writing issues side by side, for model training."""
    from answerlens.plans.jobs import feature_training_table as build

    t = {n: read_table(spark, data_dir, n)
         for n in ("responses", "questions", "stop_words", "lexicon", "writing_rules")}
    return build(t["responses"], t["questions"], t["stop_words"], t["lexicon"], t["writing_rules"])
