"""Stored spelling results follow the lexicon."""

from __future__ import annotations

from pyspark.sql import functions as F

from answerlens import schemas
from answerlens.operators.prepare import prepare_answers
from answerlens.operators.spelling import unknown_words
from answerlens.plans import jobs
from answerlens.schemas import KEY
from answerlens.session import fresh_folder
from answerlens.sources.store import FeatureStore

# Answers made up for the test: an edited one, a repeated one, one without words and one without an applicant.
ANSWERS = [(1, 10, 94, "Teh zebra ran 42 42"), (1, 10, 94, "The zebra ran"), (2, None, 224, "zoo zoo Zoo-keeper"),
           (2, None, 224, "zoo zoo Zoo-keeper"), (3, 11, 225, "?!"), (4, 12, 225, "the keeper ran"), (5, 13, 7, "teh")]


def words(spark, *known):
    return spark.createDataFrame([(w,) for w in known], "word string")


def test_only_answers_with_changed_words_are_stored_again(spark):
    answers = spark.createDataFrame(ANSWERS, "id long, applicant_id long, question_id long, answer_text string")
    answers = answers.withColumn("submitted_at", F.lit("2024-01-01").cast("timestamp"))
    path = fresh_folder(spark, "lexicon")
    store = FeatureStore(spark, path, schemas.SPELLING_FEATURES)
    old = words(spark, "the", "ran", "keeper", "teh", "42")
    new = words(spark, "The", "the", "ran", "keeper", "ZEBRA", None)
    jobs.spelling_feature_job(answers, old, path, min_rows=1)
    assert jobs.lexicon_update_job(old, path) == 0 and len(store.run_ids()) == 1
    assert jobs.lexicon_update_job(new, path) == 2 and len(store.run_ids()) == 2
    assert jobs.lexicon_update_job(new, path) == 0 and len(store.run_ids()) == 2

    current = jobs.current_spelling(spark, path)
    plain = lambda df: sorted((repr(tuple(r)) for r in df.select(*KEY, "result", "misspelled", "misspelled_ct").collect()))
    assert plain(current) == plain(unknown_words(prepare_answers(answers), new).distinct())
    assert {tuple(r.result): (r.misspelled, r.changed) for r in current.where("id = 1").collect()} == {
        ("Teh", "zebra", "ran", "42", "42"): (["teh"], True), ("The", "zebra", "ran"): ([], True)}
    assert not current.where("id <> 1 and changed").count()

    assert jobs.lexicon_update_job(old, path) == 2  # back again: nothing differs from the first results
    assert not jobs.current_spelling(spark, path).where("changed").count()


def test_an_empty_store_stays_empty(spark):
    path = fresh_folder(spark, "lexicon")
    assert jobs.lexicon_update_job(words(spark, "a"), path) == 0
    assert jobs.current_spelling(spark, path).count() == 0
