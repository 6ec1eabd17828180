"""Words are looked up where their answer is, and large lists give the same."""

from __future__ import annotations

from answerlens.operators.prepare import prepare_answers
from answerlens.operators.spelling import unknown_words, words_outside

# Texts made up for the test.
ANSWERS = [(1, "The zebra ran, teh end"), (2, ""), (3, None), (4, "ran ran 42"), (5, "zoo the zoo ápple")]


def test_small_and_large_word_lists_give_the_same(spark):
    rows = spark.createDataFrame([(n, (t or "").split()) for n, t in ANSWERS] + [(6, None)], "id int, words array<string>")
    known = spark.createDataFrame([("ran",), ("The",), ("the",)], "word string")
    expected = {1: ["end", "ran,", "teh", "zebra"], 2: [], 3: [], 4: ["42"], 5: ["zoo", "ápple"], 6: []}
    for most in (10, 2):
        found = words_outside(rows.selectExpr("id", "array_distinct(words) as words"), "words", known, "out", max_words=most)
        assert {r.id: r.out for r in found.collect()} == expected


def test_answers_are_not_taken_apart_to_find_unknown_words(spark):
    answers = spark.createDataFrame([(n, 1, 94, t) for n, t in ANSWERS], "id long, applicant_id long, question_id long, answer_text string")
    found = unknown_words(prepare_answers(answers), spark.createDataFrame([("ran",)], "word string"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Join" not in plan and plan.count("Aggregate") == 1
