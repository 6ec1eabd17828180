"""Operators on small rows built here, including odd ones (nulls, blanks,
repeats, Unicode white space).  All texts are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from answerlens.functions import text as T
from answerlens.operators import grammar, pca
from answerlens.operators.language import UNKNOWN, build_model, detect_language, fit_language_profiles, language_priors
from answerlens.operators.matrix import bow_vectors
from answerlens.operators.prepare import classify_source_rows, prepare_answers
from answerlens.operators.sampling import assign_split
from answerlens.operators.spelling import unknown_words
from answerlens.operators.vocabulary import clean_tokens, term_counts, top_terms
from answerlens.plans import jobs
from answerlens.schemas import KEY, RESPONSES

STOP = ["the", "and", "a", "is", "it", "of"]


def responses(spark, rows):
    return spark.createDataFrame([(*r, None) for r in rows], RESPONSES)


def test_prepare_keeps_tabs_and_blank_answers(spark):
    rows = [(1, 1, 94, " \tx\n "), (2, 2, 94, "   "), (2, 2, 94, "   ")]
    got = sorted((r.id, r.answer_text) for r in prepare_answers(responses(spark, rows)).collect())
    assert got == [(1, "\tx\n"), (2, "")]
    assert prepare_answers(responses(spark, rows), drop_blank=True).count() == 1


def test_source_rows_are_classified(spark):
    import datetime as dt
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    df = spark.createDataFrame([
        (1, 1, 94, None, t0), (2, 1, 94, "", t0), (3, 1, 5, "x", t0),
        (4, 1, 94, "same", t1), (4, 1, 94, "same ", t0), (5, 1, 94, "  ", t0)], RESPONSES)
    got = {(r.id, r.answer_text, r.reason) for r in classify_source_rows(df).collect()}
    assert got == {(1, None, "null_text"), (2, "", "empty_text"), (3, "x", "other_question"),
                   (4, "same", "repeat"), (4, "same ", None), (5, "  ", None)}


@pytest.mark.parametrize("text,tokens", [
    ("State-of-the-art", ["state", "art"]),
    ("The cat, and. a", ["cat"]),
    ("Café (très) {bon}!", ["cafe", "tres", "bon"]),
    ("x-a-z", ["x", "a", "z"]),
    (None, []),
    ("Straße naïve Zürich", ["strasse", "naive", "zurich"]),
    ("don't   stop　now", ["don", "t", "stop", "now"]),
])
def test_clean_tokens(spark, text, tokens):
    df = spark.createDataFrame([(1, 1, 94, text)], "id bigint, applicant_id bigint, question_id bigint, answer_text string")
    assert clean_tokens(df, STOP).first().tokens == tokens


def test_answers_are_cleaned_in_batches_as_by_the_single_steps(spark):
    # Texts made up for the test.
    texts = ["a-b-c the-end the_end -the- a--b", "ΟΔΟΣ Σ. İstanbul ﬁne ² Ⅷ ẞ", "x\u00a0the\u2003y\x1cz\x85and", "e\u0301te\u0301 \u0301a №5 ™", " \t\n ", "", None, "the", "『日本』 3.5% and/or C++"]
    df = spark.createDataFrame([(t,) for t in texts], "answer_text string").coalesce(1)
    found = clean_tokens(df, [*STOP, "the-end", "don't"])
    steps = T.word_tokens(T.clean_text("answer_text", T.default_clean_steps([*STOP, "the-end", "don't"])))
    assert [r.tokens for r in found.collect()] == [r[0] for r in df.select(steps).collect()]
    assert "regexp" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_remove_stop_words_keeps_other_characters(spark):
    df = spark.createDataFrame([("the cat, and. a",), ("a-z and the-end a--b",)], "t string")
    got = [r[0] for r in df.select(T.remove_stop_words("t", STOP)).collect()]
    assert got == [" cat, . ", "a-z  the-end --b"]


def test_split_hyphens_and_fold(spark):
    df = spark.createDataFrame([("a-b-c State-of-the-art café-bar",), ("Café Zürich naïve ß",)], "t string")
    hy = df.select(T.split_hyphens("t")).first()[0]
    assert hy == "a b-c State of the art café-bar"
    folded = [r[0] for r in df.select(T.fold_diacritics("t")).collect()]
    assert folded[1] == "Cafe Zurich naive ss"
    twice = df.select(T.fold_diacritics(T.fold_diacritics("t"))).collect()
    assert [r[0] for r in twice] == folded


def test_unknown_words(spark):
    lexicon = spark.createDataFrame([("well",), ("Known",), ("known",), ("fact",)], "word string")
    df = spark.createDataFrame([
        (1, 1, 94, "Well-known fact, don't teh Teh 42"),
        (2, 1, 94, "end.Start a_b café"),
        (3, None, 94, "?!"),
        (3, None, 94, "fact"),
    ], "id bigint, applicant_id bigint, question_id bigint, answer_text string")
    got = {(r.id, tuple(r.result), tuple(r.misspelled), r.misspelled_ct)
           for r in unknown_words(df, lexicon).collect()}
    assert got == {
        (1, ("Well", "known", "fact", "dont", "teh", "Teh", "42"), ("dont", "teh"), 2),
        (2, ("endStart", "a_b", "café"), ("a_b", "café", "endstart"), 3),
        (3, (), (), 0),
        (3, ("fact",), (), 0),
    }


@pytest.mark.parametrize("a,b,d", [("kitten", "sitting", 3), ("Why", "why", 1), ("café", "cafe", 1),
                                   ("", "abc", 3)])
def test_edit_distance(spark, a, b, d):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    assert df.select(T.edit_distance("a", "b")).first()[0] == d


def test_edit_distance_of_many_texts(spark):
    """Texts that are measured together don't disturb each other."""
    def distance(a, b):
        line = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, line[0] = line[0], i
            for j, y in enumerate(b, 1):
                before, line[j] = line[j], min(line[j] + 1, line[j - 1] + 1, before + (x != y))
        return line[-1]

    draw = np.random.default_rng(3)
    texts = ["", "ab", *("".join(draw.choice(list("abé😀 "), n)) for n in draw.integers(0, 90, 60)), None]
    rows = [(a, b) for a in texts for b in ("", "b", "aab é😀ba b" * 7, None)]
    df = spark.createDataFrame(rows, "a string, b string").coalesce(1)
    for a, b, d in df.select("a", "b", T.edit_distance("a", "b")).collect():
        assert d == (None if a is None or b is None else distance(a, b)), (a, b)


def test_phrase_rules_in_any_case(spark):
    """``ſ`` counts as an s and the Kelvin sign as a k when case doesn't matter."""
    rule = grammar.Rule("R1", "STYLE", r"(?i)\bask us\b")
    df = spark.createDataFrame([("Ask us, ASK US",), ("a\u017fk u\u017f",), ("as\u212a us",), ("task us",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(grammar.rule_count(F.col("t"), rule)).collect()] == [2, 1, 1, 0, 0, None]
    exact = grammar.Rule("R2", "TYPOS", r"\bteh\b")
    df = spark.createDataFrame([("teh teh Teh tehs",)], "t string")
    assert df.select(grammar.rule_count(F.col("t"), exact)).first()[0] == 2


def test_issue_pivot_counts(spark):
    rules = [grammar.Rule("R1", "TYPOS", r"\bteh\b"), grammar.Rule("R2", "CASING", r"^[a-z]"),
             grammar.Rule("R3", "WHITESPACE", r"\t")]
    df = spark.createDataFrame([(1, 1, 94, "teh x teh"), (2, 1, 94, "A\tB"), (3, 1, 94, "Fine.")],
                               "id bigint, applicant_id bigint, question_id bigint, answer_text string")
    rows = {r.id: r for r in grammar.issue_pivot(df, rules).collect()}
    assert (rows[1].mistakes, rows[1].typos, rows[1].casing, rows[1].grammar) == (3, 2, 1, 0)
    assert (rows[2].mistakes, rows[2].typos, rows[2].casing) == (1, 0, 0)
    assert rows[3].mistakes == 0 and rows[3].typos is None and rows[3].collocations is None
    filled = {r.id: r for r in grammar.issue_pivot(df, rules, zero_fill=True).collect()}
    assert filled[3].typos == 0


def test_rules_use_unicode_word_classes(spark):
    rules = [grammar.Rule("R1", "MISC", r"(?i)\b(\w+) \1\b")]
    df = spark.createDataFrame([(1, 1, 94, "café café and Und und")],
                               "id bigint, applicant_id bigint, question_id bigint, answer_text string")
    assert grammar.issue_totals(df, rules).first().mistakes == 2


def test_split_sizes_are_exact(spark):
    sizes = {1: 1, 2: 2, 3: 2, 5: 4, 10: 8, 250: 200}
    rows, next_id = [], 0
    for g, n in enumerate(sizes):
        for _ in range(n):
            rows.append((next_id, 0, g, f"text {next_id}"))
            next_id += 1
    df = spark.createDataFrame(rows, "id bigint, applicant_id bigint, question_id bigint, answer_text string")
    split = assign_split(df)
    got = {r.question_id: r.n for r in split.where(F.col("split") == "train").groupBy("question_id")
           .agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {g: sizes[n] for g, n in enumerate(sizes)}
    assert split.count() == len(rows)


def test_split_is_stable_under_repartitioning(spark):
    df = spark.range(500).select(F.col("id"), F.lit(0).cast("bigint").alias("applicant_id"),
                                 (F.col("id") % 3).alias("question_id"),
                                 F.concat(F.lit("t"), F.col("id").cast("string")).alias("answer_text"))
    a = {(r.id, r.split) for r in assign_split(df).collect()}
    b = {(r.id, r.split) for r in assign_split(df.repartition(7)).collect()}
    assert a == b


def test_vocabulary_and_vectors(spark):
    df = spark.createDataFrame([(1, 94, ["pear", "fig", "fig"]), (2, 94, ["plum", "pear"]), (3, 94, ["kiwi"])],
                               "id bigint, question_id bigint, tokens array<string>")
    vocab = top_terms(term_counts(df), k=2)
    assert [(r["rank"], r.term, r.term_count) for r in vocab.orderBy("rank").collect()] == [(1, "fig", 2), (2, "pear", 2)]
    vec = {r.id: r.vector for r in bow_vectors(df, vocab).collect()}
    assert vec == {1: [1, 1], 2: [0, 1], 3: [0, 0]}


def test_pca_matches_numpy(spark):
    rows = [[1, 0, 0], [1, 1, 0], [0, 1, 1], [0, 0, 1], [1, 1, 1], [1, 0, 0]]
    df = spark.createDataFrame([(94, i + 40, r) for i, r in enumerate(rows)],
                               "question_id bigint, id bigint, vector array<int>")
    m = pca.fit_models(df, {94: 3})[94]
    assert np.allclose(m.variances, [0.511055, 0.293357, 0.062255], atol=1e-6)
    expected = np.array([[-0.594612, 0.344262, 0.726581], [0.444847, 0.893637, -0.059365],
                         [0.669737, -0.287918, 0.684511]])
    assert np.allclose(m.components, expected, atol=1e-6)
    assert np.allclose(m.components @ m.components.T, np.eye(3), atol=1e-9)
    scores = pca.pca_scores(df, pca.model_table(spark, {94: m}, "v1")).toPandas()
    assert np.allclose(scores[["pc1", "pc2", "pc3"]].mean().values, 0, atol=1e-9)
    assert np.allclose(scores[["pc1", "pc2", "pc3"]].var(ddof=1).values, m.variances, atol=1e-9)
    renumbered = df.withColumn("id", F.col("id") * 7)
    assert np.allclose(pca.fit_models(renumbered, {94: 3})[94].components, m.components)


def test_language_unknown_and_every_key_once(spark):
    samples = spark.createDataFrame([
        (1, "en", "the quick brown fox jumps over the lazy dog"),
        (2, "fr", "le renard brun saute par dessus le chien paresseux"),
        (3, None, "no label here"), (4, "en", "12345"),
    ], "sample_id bigint, lang string, text string")
    model = build_model(fit_language_profiles(samples), language_priors(samples))
    df = spark.createDataFrame([(1, 1, 94, ""), (2, 1, 94, "12345 !!!"), (3, None, 94, "the lazy dog"),
                                (3, None, 94, "THE LAZY DOG  "), (4, 1, 94, "le chien")],
                               "id bigint, applicant_id bigint, question_id bigint, answer_text string")
    got = detect_language(df, model, keys=KEY).collect()
    assert len(got) == 5
    by = {}
    for r in got:
        by.setdefault(r.id, set()).add((r.lang, round(r.score, 6) if r.lang == UNKNOWN else None))
    assert by[1] == {(UNKNOWN, 0.0)} and by[2] == {(UNKNOWN, 0.0)}
    assert {lang for lang, _ in by[3]} == {"en"}
    assert by[4] == {("fr", None)}
    assert all(0.0 <= r.score <= 1.0 for r in got)


def test_first_vocabulary_needs_no_stored_split(spark, scratch, monkeypatch):
    """A first fit counts the words where they are; only later ones look the training answers up."""
    df = spark.createDataFrame([(i, i, 94, f"word{i % 3} common") for i in range(10)], "id bigint, applicant_id bigint, question_id bigint, answer_text string")
    monkeypatch.setattr(jobs, "stored_training_rows", lambda *_: pytest.fail("all answers were shuffled"))
    vocab = jobs.load_or_fit_vocabulary(clean_tokens(df, STOP), jobs.BowPaths(scratch), "v1")
    assert {(r.scope, r.term_count) for r in vocab.where("rank = 1").collect()} == {("94", 8), ("ALL", 8)}
