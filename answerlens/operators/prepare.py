"""Preparing answers: filter, trim, de-duplicate, attach prompts, quarantine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from answerlens.functions.text import row_digest, trim_spaces
from answerlens.schemas import KEY
from answerlens.session import reuse
from answerlens.sources.tables import broadcast_if_small

# The three application questions whose answers are turned into features.
DEFAULT_QUESTIONS = (94, 224, 225)
# Largest prompt table that is broadcast to every task.
MAX_BROADCAST_PROMPTS = 1_000_000
# Most answers whose texts are shuffled to find repeats, and most repeated rows that are broadcast (as digests).
FEW_ANSWERS = 200_000
MAX_REPEATED = 4_000_000


def filter_nonempty(df: DataFrame, text: str = "answer_text") -> DataFrame:
    """Drop null and exactly-empty texts (tested before trimming)."""
    return df.where(F.col(text).isNotNull() & (F.col(text) != ""))


def filter_groups(df: DataFrame, values: Sequence[int] = DEFAULT_QUESTIONS,
                  group: str = "question_id") -> DataFrame:
    return df.where(F.col(group).isin(list(values)))


def select_trimmed(df: DataFrame, keys: Sequence[str] = KEY,
                   text: str = "answer_text", alias: str = "answer_text") -> DataFrame:
    return df.select(*keys, trim_spaces(text).alias(alias))


def usable_answers(responses: DataFrame, questions: Sequence[int] = DEFAULT_QUESTIONS,
                   text: str = "answer_text", columns: Sequence[str] = KEY) -> DataFrame:
    """Answers of the chosen questions with trimmed text, repeats included; needs no shuffle."""
    return select_trimmed(filter_groups(filter_nonempty(responses, text), questions), columns, text)


def distinct_answers(answers: DataFrame, few: int = FEW_ANSWERS, max_repeated: int = MAX_REPEATED) -> DataFrame:
    """Each row once.

    Up to ``few`` rows are shuffled on the answer id, which also spreads a small file
    over all tasks.  Of more rows only digests are, to find those that come more than
    once: these are made distinct, and all others stay where they are, with their texts.
    If more than ``max_repeated`` different rows have copies, all rows are shuffled.
    """
    rows = answers.select("*", *row_digest(answers.columns))
    copies = rows.groupBy("_d1", "_d2").agg(F.count(F.lit(1)).alias("_n"))
    total, repeated = copies.agg(F.coalesce(F.sum("_n"), F.lit(0)), F.count_if(F.col("_n") > 1)).first()
    if total <= few or repeated > max_repeated:
        return answers.repartition("id").distinct()
    again = F.broadcast(copies.where("_n > 1").select("_d1", "_d2"))
    once = rows.join(again, ["_d1", "_d2"], "left_anti").select(answers.columns)
    return once.unionByName(rows.join(again, ["_d1", "_d2"], "left_semi").select(answers.columns).distinct())


def without_copies(answers: DataFrame, copies: DataFrame, columns: Sequence[str], few: int = FEW_ANSWERS, max_repeated: int = MAX_REPEATED) -> DataFrame:
    """:func:`distinct_answers` for a caller that has counted the rows: ``copies`` holds the :func:`row_digest` of ``columns`` and how often it comes (``_n``).

    Rows that differ only in other columns are all kept.
    """
    total, repeated = copies.agg(F.coalesce(F.sum("_n"), F.lit(0)), F.count_if(F.col("_n") > 1)).first()
    if total <= few or repeated > max_repeated:
        return answers.repartition("id").distinct()
    rows = answers.select("*", *row_digest(columns))
    again = F.broadcast(copies.where("_n > 1").select("_d1", "_d2"))
    once = rows.join(again, ["_d1", "_d2"], "left_anti").select(answers.columns)
    return once.unionByName(rows.join(again, ["_d1", "_d2"], "left_semi").select(answers.columns).distinct())


def prepare_answers(responses: DataFrame, questions: Sequence[int] = DEFAULT_QUESTIONS,
                    text: str = "answer_text", drop_blank: bool = False) -> DataFrame:
    """Answers of the chosen questions with trimmed text, without repeats.

    Null and empty texts are dropped before trimming, so an all-blank answer
    survives as ``""`` unless ``drop_blank`` is set.  The distinct runs over
    the key and the trimmed text (nulls equal), so a re-delivered row or a
    resubmission that only adds trailing spaces collapses into one row,
    while an edited answer keeps one row per distinct text.

    No applicant's or question's answers are gathered in one task, and the texts of a
    large table are not shuffled (see :func:`distinct_answers`).
    """
    df = usable_answers(responses, questions, text)
    if drop_blank:
        df = df.where(F.col("answer_text") != "")
    return distinct_answers(df)


def cast_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn the chosen columns into text, so that sources which type them differently can be joined and stacked.

    A whole number becomes its digits, whatever its type (``4.0e9`` gives ``4000000000``);
    text stays as it is, and null stays null.  Other columns keep their type.
    """
    def text(name: str) -> F.Column:
        kind, c = df.schema[name].dataType, F.col(name)
        if not isinstance(kind, (T.FractionalType, T.DecimalType)):
            return c.cast("string")
        whole = c.try_cast("decimal(38,0)")
        return F.coalesce(F.when(whole == c, whole.cast("string")), c.cast("string"))

    return df.withColumns({name: text(name) for name in columns})


def attach_prompt(answers: DataFrame, prompts: DataFrame) -> DataFrame:
    """Left-match each answer to its question's trimmed prompt, then drop rows
    whose answer or prompt is null (including questions with no row).

    The prompt table is a small dimension: it is broadcast after a bounded
    count (up to ``MAX_BROADCAST_PROMPTS`` rows), so the answers are never
    shuffled by question, where the three feature questions would skew.
    """
    p = broadcast_if_small(prompts.select("question_id", trim_spaces("question").alias("question")),
                           MAX_BROADCAST_PROMPTS)
    joined = answers.join(p, "question_id", "left")
    return (joined.where(F.col("answer_text").isNotNull() & F.col("question").isNotNull())
            .select(*KEY, "answer_text", "question"))


def classify_source_rows(responses: DataFrame, questions: Sequence[int] = DEFAULT_QUESTIONS) -> DataFrame:
    """Tag each source row with the first reason the feature jobs cannot use it.

    ``reason`` is null for a usable row, else ``null_text``, ``empty_text``,
    ``other_question`` or ``repeat``.  Among usable rows equal in key and
    trimmed text, the one with the earliest ``submitted_at`` is kept and the
    others are repeats.
    """
    text = F.col("answer_text")
    first = (F.when(text.isNull(), "null_text")
             .when(text == "", "empty_text")
             .when(~F.col("question_id").isin(list(questions)), "other_question"))
    tagged = responses.withColumn("_pre", first).withColumn("_trimmed", trim_spaces(text))
    w = Window.partitionBy("_pre", *KEY, "_trimmed").orderBy("submitted_at")
    ranked = tagged.withColumn("_rn", F.row_number().over(w))
    reason = F.coalesce(F.col("_pre"), F.when(F.col("_rn") > 1, F.lit("repeat")))
    return ranked.select(*KEY, "answer_text", "submitted_at", reason.alias("reason"))


def quarantine_unusable(responses: DataFrame, path: str,
                        questions: Sequence[int] = DEFAULT_QUESTIONS) -> DataFrame:
    """Store the rows that have a reason under ``path`` and return all classified rows."""
    rows = reuse(classify_source_rows(responses, questions))
    rows.where(F.col("reason").isNotNull()).write.partitionBy("reason").parquet(path)
    return rows


def sort_by_key(df: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Ascending key order over the whole table, nulls last."""
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def preview_rows(df: DataFrame, keys: Sequence[str] = KEY, n: int = 1) -> list:
    """The first ``n`` rows in key order, as a sanity check of a job's input."""
    return sort_by_key(df, keys).limit(n).collect()
