"""Shared inputs of the reports: prepared answers and the small word lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from answerlens.operators.prepare import prepare_answers
from answerlens.sources.tables import read_table, small_values

MAX_STOP_WORDS = 100_000


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared answers of the three feature questions (see ``prepare_answers``)."""
    return prepare_answers(read_table(spark, data_dir, "responses"))


def stop_word_list(spark: SparkSession, data_dir: str) -> list[str]:
    """The stop-word table as a checked, sorted list (it becomes a literal)."""
    return small_values(read_table(spark, data_dir, "stop_words"), "word", MAX_STOP_WORDS)
