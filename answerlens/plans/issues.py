"""Writing-issue reports: hits per rule, per category, totals and the pivot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from answerlens.operators import grammar
from answerlens.plans.inputs import prepared
from answerlens.schemas import KEY
from answerlens.sources.tables import read_table


def _rules(spark: SparkSession, data_dir: str) -> list[grammar.Rule]:
    return grammar.load_rules(read_table(spark, data_dir, "writing_rules"))


def writing_issue_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches per prepared answer and rule (rules with at least one match)."""
    return grammar.issue_hits(prepared(spark, data_dir), _rules(spark, data_dir)).distinct()


def issue_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches per prepared answer and category; equal result rows collapse into one."""
    return grammar.issue_category_counts(prepared(spark, data_dir), _rules(spark, data_dir)).distinct()


def issue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All matches of all rules per prepared answer; 0 when none."""
    return grammar.issue_totals(prepared(spark, data_dir), _rules(spark, data_dir)).distinct()


def issue_category_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """``mistakes`` plus ten category columns (null when there is no issue)."""
    return grammar.issue_pivot(prepared(spark, data_dir), _rules(spark, data_dir)).distinct()
