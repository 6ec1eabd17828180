"""Rule-based writing-issue counts.

A rule table (``rule_id``, ``category``, ``pattern``) is small and fixed, so
its rows are collected once (after a size check) and become one
``regexp_count`` expression per rule inside a single projection.  Counting,
totalling and pivoting then happen row by row with no shuffle at all.

Patterns use the common Java/Python regex subset and are matched with
Unicode character classes, so ``\\w``, ``\\b`` and ``\\s`` treat accented
letters and Unicode spaces the way Python's ``re`` does.  Matches are
counted left to right without overlap; ``^`` matches only at the start.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from answerlens.operators.spelling import words_outside
from answerlens.schemas import CATEGORIES, CATEGORY_COLUMNS, KEY
from answerlens.sources.tables import small_rows

MAX_RULES = 2000


@dataclass(frozen=True)
class Rule:
    rule_id: str
    category: str
    pattern: str


def load_rules(rules: DataFrame) -> list[Rule]:
    """Collect the rule table (bounded by ``MAX_RULES``) in rule-id order."""
    rows = small_rows(rules.select("rule_id", "category", "pattern").distinct(), MAX_RULES)
    return sorted((Rule(r.rule_id, r.category, r.pattern) for r in rows), key=lambda r: r.rule_id)


# A pattern that asks for plain words: only ASCII letters and single spaces, perhaps in any case and between word boundaries.
PHRASE = re.compile(r"(?:\(\?i\))?(?:\\b)?([A-Za-z]+(?: [A-Za-z]+)*)(?:\\b)?")


def rule_count(text: Column, rule: Rule) -> Column:
    """Non-overlapping matches of one rule's pattern in the text.

    A pattern that is a phrase is only tried on texts that hold the phrase, which are found much faster.
    """
    found = F.regexp_count(text, F.lit("(?U)" + rule.pattern)).cast("bigint")
    phrase = PHRASE.fullmatch(rule.pattern)
    if not phrase:
        return found
    held = F.contains(text, F.lit(phrase[1]))
    if rule.pattern.startswith("(?i)"):
        # Four other letters match an ASCII letter in any case.
        held = reduce(Column.__or__, [F.contains(text, F.lit(c)) for c in "ſıİ\u212a"], F.contains(F.lower(text), F.lit(phrase[1].lower())))
    return F.when(held, found).when(text.isNotNull(), 0)


def rule_hits_array(text: Column, rules: list[Rule]) -> Column:
    """``array<struct<rule_id, category, hits>>`` with one entry per rule."""
    return F.array(*[
        F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(r.category).alias("category"),
                 rule_count(text, r).alias("hits"))
        for r in rules])


def issue_hits(df: DataFrame, rules: list[Rule], text: str = "answer_text",
               keep: list[str] | None = None) -> DataFrame:
    """One row per answer and rule with at least one match."""
    keep = keep or KEY
    hits = df.select(*keep, F.inline(rule_hits_array(F.col(text), rules)))
    return hits.where(F.col("hits") > 0)


def issue_category_counts(df: DataFrame, rules: list[Rule], text: str = "answer_text",
                          keep: list[str] | None = None) -> DataFrame:
    """One row per answer and category with at least one match, summed inside the answer's row."""
    sums = F.array(*[
        F.struct(F.lit(category), reduce(Column.__add__, [rule_count(F.col(text), r) for r in rules if r.category == category]))
        for category in sorted({r.category for r in rules})])
    found = df.select(*(keep or KEY), F.inline(sums.cast("array<struct<category: string, hits: bigint>>")))
    return found.where(F.col("hits") > 0)


def _category_sums(text: Column, rules: list[Rule]) -> dict[str, Column]:
    counts = {r.rule_id: rule_count(text, r) for r in rules}
    total = F.lit(0).cast("bigint")
    for c in counts.values():
        total = total + c
    out = {"mistakes": total}
    for cat, name in zip(CATEGORIES, CATEGORY_COLUMNS):
        members = [counts[r.rule_id] for r in rules if r.category == cat]
        s = F.lit(0).cast("bigint")
        for c in members:
            s = s + c
        out[name] = s
    return out


def mistakes(text: Column, rules: list[Rule]) -> Column:
    """All matches of all rules in the text, as one expression."""
    return _category_sums(text, rules)["mistakes"]


def issue_totals(df: DataFrame, rules: list[Rule], text: str = "answer_text",
                 keep: list[str] | None = None) -> DataFrame:
    """Key and ``mistakes``: all hits over all rules, 0 when none match."""
    keep = keep or KEY
    return df.select(*keep, _category_sums(F.col(text), rules)["mistakes"].alias("mistakes"))


def issue_pivot(df: DataFrame, rules: list[Rule], text: str = "answer_text",
                keep: list[str] | None = None, zero_fill: bool = False) -> DataFrame:
    """``mistakes`` plus the ten standard category columns.

    An absent category is 0; when an answer has no issue at all the ten
    columns are null (unless ``zero_fill``).  Categories outside the ten
    count only in ``mistakes``.  Computed in one projection per row.
    """
    keep = keep or KEY
    sums = _category_sums(F.col(text), rules)
    projected = df.select(*keep, *[v.alias(k) for k, v in sums.items()])
    if zero_fill:
        return projected
    none = F.col("mistakes") == 0
    return projected.withColumns({
        name: F.when(none, F.lit(None).cast("bigint")).otherwise(F.col(name))
        for name in CATEGORY_COLUMNS})


# -- misspelled words as issues ----------------------------------------------------

# Letters, marks and digits, which single apostrophes may join.
SPELLED = r"[\p{L}\p{M}\p{Nd}]+(?:['’][\p{L}\p{M}\p{Nd}]+)*"
MASK = "\ue000"


def _spelled(word: Column) -> Column:
    return F.replace(F.lower(word), F.lit("’"), F.lit("'"))


@F.arrow_udf(ArrayType(StringType()))
def _words_of(texts: pa.Array) -> pa.Array:
    """Every word of a text (``SPELLED``) that has a letter, as :func:`_spelled` writes it."""
    texts = [raw.decode("utf-8", "replace") if raw else "" for raw in texts.cast(pa.binary()).to_pylist()]
    # A class of just the characters that occur is much faster than one of all letters.
    kinds = {c: unicodedata.category(c) for c in set().union(*texts)}
    letters = "[0" + "".join(sorted(c for c, kind in kinds.items() if kind[0] in "LM" or kind == "Nd")) + "]+"
    word = re.compile(f"{letters}(?:['’]{letters})*")
    forms: dict[str, str | None] = {}

    def form(w: str) -> str | None:
        if w not in forms:
            forms[w] = w.lower().replace("’", "'") if any(kinds[c][0] == "L" for c in w) else None
        return forms[w]

    return pa.array([[f for f in map(form, word.findall(text)) if f is not None] for text in texts], pa.list_(pa.string()))


def _between(text: Column, pattern: str, found: Column) -> Column:
    """What stands before each match of a pattern."""
    return F.slice(F.split(text, pattern, -1), 1, F.size(found))


def _clear_matches(text: Column, masked: Column, rule: Rule) -> Column:
    """Matches of a rule in ``text`` that hold no masked character."""
    pattern = "(?U)" + rule.pattern
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    pairs = F.zip_with(_between(text, pattern, found), found, lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size")))
    step = lambda acc, p: F.struct(
        (acc["at"] + p["gap"] + p["size"]).alias("at"),
        (acc["n"] + (~F.contains(F.substr(masked, acc["at"] + p["gap"] + 1, p["size"]), F.lit(MASK))).cast("int")).alias("n"))
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.lit(0).alias("n")), step, lambda acc: acc["n"]).cast("bigint")


def issues_with_misspellings(df: DataFrame, rules: list[Rule], lexicon: DataFrame, text: str = "answer_text",
                             keep: list[str] | None = None) -> DataFrame:
    """:func:`issue_pivot` with every word outside the lexicon counted as a typo.

    Case and the kind of apostrophe don't matter, and words without a letter are fine.
    A match of a ``TYPOS`` rule that touches a misspelled word isn't counted again.
    """
    keep = keep or KEY
    known = lexicon.select(_spelled(F.col("word")).alias("_known")).where(F.col("_known").isNotNull()).distinct()
    marked = words_outside(df.select(*keep, text, _words_of(F.col(text)).alias("_words")), "_words", known, "_bad")

    found = F.regexp_extract_all(text, F.lit(SPELLED), 0)
    hidden = lambda word: F.when(F.array_contains("_bad", _spelled(word)), F.repeat(F.lit(MASK), F.length(word))).otherwise(word)
    masked = F.array_join(F.zip_with(_between(F.col(text), SPELLED, found), found, lambda gap, word: F.concat(gap, hidden(word))), "")
    # Few texts match a rule for typos. Only those are masked, once for all matches.
    rules_for_typos = [r for r in rules if r.category == "TYPOS"]
    matched = reduce(Column.__or__, [rule_count(F.col(text), r) > 0 for r in rules_for_typos], F.lit(False))
    marked = marked.withColumn("_masked", F.when(matched, masked))
    clear = lambda rule: F.when(F.col("_masked").isNotNull(), _clear_matches(F.col(text), F.col("_masked"), rule)).otherwise(0)
    sums = _category_sums(F.col(text), [r for r in rules if r.category != "TYPOS"])
    typos = reduce(Column.__add__, [clear(r) for r in rules_for_typos], F.size("_bad").cast("bigint"))
    out = marked.select(*keep, *[v.alias(k) for k, v in (sums | {"typos": typos}).items()]).withColumn("mistakes", F.col("mistakes") + F.col("typos"))
    return out.withColumns({name: F.when(F.col("mistakes") > 0, F.col(name)) for name in CATEGORY_COLUMNS})
