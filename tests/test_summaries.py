"""Applicant features and reports on stored features, on small rows and against the per-answer reports."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from answerlens import schemas
from answerlens.functions.text import row_digest, text_hash
from answerlens.operators.prepare import without_copies
from answerlens.plans import answers, issues, jobs, summaries
from answerlens.schemas import KEY, RESPONSES


def day(n):
    return dt.datetime(2024, 1, n)


def test_current_answers(spark):
    rows = [(1, 7, 94, "old", day(1)), (1, 7, 94, " new ", day(3)), (2, 7, 94, "between", day(2)), (3, 7, 224, "low id", day(5)),
            (4, 7, 224, "high id", day(5)), (5, 7, 225, "  ", day(1)), (5, 7, 225, "", day(2)), (6, None, 94, "x", day(1)), (7, 8, 7, "x", day(1))]
    got = summaries.current_answers(spark.createDataFrame(rows + rows[:1], RESPONSES))
    assert sorted(map(tuple, got.collect())) == [(1, 7, 94, "new"), (4, 7, 224, "high id"), (5, 7, 225, "")]


def test_applicant_features_hold_the_answers_own_values(spark, sf001):
    got = summaries.applicant_features(spark, sf001)
    current = summaries.current_answers(answers.read_table(spark, sf001, "responses"))
    table = answers.feature_training_table(spark, sf001)
    expected = current.withColumn("text_hash", text_hash("answer_text")).join(table, [*KEY, "text_hash"]).where("question_id = 224")
    wanted = {r.applicant_id: (r.stop_word_ct, r.distance, r.misspelled_ct, r.mistakes) for r in expected.collect()}
    found = {r.applicant_id: tuple(r[f"q224_{c}"] for c in summaries.APPLICANT_FEATURES) for r in got.where("q224_mistakes is not null").collect()}
    assert found == wanted and got.agg(F.sum("answered")).first()[0] == current.count()


def test_quality_summary_adds_up(spark, sf001):
    got = summaries.answer_quality_summary(spark, sf001).groupBy("question_id").agg(F.sum("answers"), F.sum("writing_issues")).collect()
    issue_sums = issues.grammar.issue_totals(answers.prepared_answers(spark, sf001), issues._rules(spark, sf001))
    expected = issue_sums.groupBy("question_id").agg(F.count("*"), F.sum("mistakes")).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, expected))


def test_stale_features(spark):
    rows = [(1, 7, 94, "a", day(1)), (1, 7, 94, "b", day(2)), (2, None, 94, "a", day(1)), (2, None, 94, " b", day(2)),
            (3, 7, 94, "a", day(1)), (3, 7, 94, "b", day(2)), (3, 7, 94, "a ", day(3))]
    stored = spark.createDataFrame([("t", 1, 7, 94, "b"), ("t", 2, None, 94, "a"), ("u", 2, None, 94, "b"), ("t", 3, 7, 94, "a")],
                                   "feature_table string, id long, applicant_id long, question_id long, text string")
    got = summaries.stale_features(spark.createDataFrame(rows, RESPONSES), stored.withColumn("text_hash", text_hash("text")))
    assert [(r.feature_table, r.id, r.newest_at) for r in got.collect()] == [("t", 2, day(2))]


def test_vocabulary_drift_and_frozen_components(spark, scratch):
    words = spark.createDataFrame([("the",)], schemas.WORDS)
    first = spark.createDataFrame([(i, i, 94, f"the nan {'red' * (i % 2)} {'blue' * (i % 3)}", day(1)) for i in range(40)], RESPONSES)
    more = first.union(spark.createDataFrame([(100 + i, i, q, "green", day(2)) for i in range(60) for q in (94, 224)], RESPONSES))
    before = jobs.pca_feature_job(first, words, scratch, training_only=True).count()
    train = jobs.stored_training_rows(jobs.tokenised_answers(first, words), jobs.BowPaths(scratch), "v1").select("id")
    means = jobs.pca_feature_job(first, words, scratch, training_only=True).join(train, "id").agg(F.avg("pc1"), F.avg("pc2")).first()
    assert before == 40 and train.count() == 32 and max(map(abs, means)) < 1e-9
    drift = {(r.scope, r.term): r for r in summaries.vocabulary_drift(more, words, scratch).collect()}
    assert drift["94", "green"].frozen_rank is None and drift["94", "nan"].frozen_rank == 1 and drift["224", "green"].current_rank == 1
    assert jobs.read_vocabulary(spark, scratch, "v1", "224").count() == 0


def test_components_are_fitted_without_cleaning_the_answers_again(spark, scratch, monkeypatch):
    answers = spark.createDataFrame([(i, i, 94, f"nan {'red' * (i % 2)} {'blue' * (i % 3)}", day(1)) for i in range(40)], RESPONSES)
    cleaned, clean = [], jobs.tokenised_answers
    monkeypatch.setattr(jobs, "tokenised_answers", lambda *a: cleaned.append(clean(*a)) or cleaned[-1])
    assert jobs.pca_feature_job(answers, spark.createDataFrame([("the",)], schemas.WORDS), scratch, training_only=True).count() == 40
    assert len(cleaned) == 1


def test_counted_copies_are_dropped_and_other_rows_kept(spark):
    rows = [(1, None, "a", "x"), (1, None, "a", "x"), (1, None, "a", "y"), (2, 5, None, "x"), (2, 5, None, "x"), (3, 5, "", None), (None, None, None, None)]
    answers, known_by = spark.createDataFrame(rows, "id long, applicant_id long, answer_text string, question string"), ["id", "applicant_id", "answer_text"]
    copies = answers.select(*row_digest(known_by)).groupBy("_d1", "_d2").agg(F.count("*").alias("_n"))
    for few in (0, 100):
        assert Counter(map(tuple, without_copies(answers, copies, known_by, few=few).collect())) == Counter(set(rows))
