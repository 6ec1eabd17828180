"""Feature history, drift, misspellings as issues and wide PCA; on small rows made up here."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from answerlens import schemas
from answerlens.operators import grammar, pca
from answerlens.plans import history, jobs
from answerlens.sources.store import FeatureStore

DAY = lambda n: dt.datetime(2024, 1, n)


@pytest.fixture(scope="module")
def tables(spark):
    return [spark.createDataFrame(rows, schema) for rows, schema in (
        ([(94, "Why?")], schemas.QUESTIONS), ([("the",)], schemas.WORDS), ([("one",), ("two",)], schemas.WORDS), ([("R", "TYPOS", "teh")], schemas.WRITING_RULES))]


def test_history_closes_and_corrects_versions(spark, scratch, tables):
    rows = [(1, None, 94, "one", DAY(1)), (1, None, 94, " one ", DAY(2)), (2, 7, 94, "two", DAY(1))]
    later = [*rows, (1, None, 94, "teh one", DAY(5)), (1, None, 94, None, DAY(6)), (1, None, 94, "one", DAY(7))]
    late = [*later, (2, 7, 94, "one", dt.datetime(2023, 12, 1))]
    update = lambda rows: history.update_feature_history(spark.createDataFrame(rows, schemas.RESPONSES), *tables, scratch)
    read = lambda: sorted((r.id, r.valid_from, r.valid_to, r.misspelled_ct, r.mistakes) for r in history.read_feature_history(spark, scratch).collect())
    assert update(rows) == 2 and update(rows) == 0
    assert read() == [(1, DAY(1), None, 0, 0), (2, DAY(1), None, 0, 0)]
    assert update(later) == 3 and update(later) == 0
    first = [(1, DAY(1), DAY(5), 0, 0), (1, DAY(5), DAY(7), 1, 1), (1, DAY(7), None, 0, 0)]
    assert read()[:3] == first
    assert update(late) == 2
    assert read()[3:] == [(2, dt.datetime(2023, 12, 1), DAY(1), 0, 0), (2, DAY(1), None, 0, 0)]


def test_stored_history_is_read_once_and_compared_by_answer(spark, scratch, tables):
    rows = [(1, None, 94, "one", DAY(1)), (1, None, 94, "one", DAY(1)), (2, 7, 94, "two", DAY(1)), (2, 7, 94, "one", DAY(3)), (3, 7, 94, "", DAY(1)), (4, 7, 94, " ", DAY(1))]
    answers = spark.createDataFrame(rows, schemas.RESPONSES)
    assert history.update_feature_history(answers, *tables, scratch) == 4
    stored = history.read_feature_history(spark, scratch)
    assert sorted(r.id for r in stored.collect()) == [1, 2, 2, 4]
    assert stored._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1
    versions, batches = history.answer_versions(answers), FeatureStore(spark, scratch, history.HISTORY).read_batches()
    ids = lambda some: sorted(r.id for r in history.changed_versions(versions, batches.where(some)).collect())
    # An answer with one version missing comes with all of its versions; one that is only stored doesn't come.
    assert (ids("true"), ids("valid_to is null"), ids("id > 1"), ids("false")) == ([], [2, 2], [1], [1, 2, 2, 4])
    assert history.changed_versions(versions.where("id > 1"), batches).isEmpty()
    # What an earlier run stored doesn't count.
    later = batches.where("id = 2 and valid_to is null").withColumn("run_id", F.lit("9999"))
    assert sorted(r.id for r in history.changed_versions(versions, batches.union(later)).collect()) == [2, 2]


def test_misspelled_words_count_once(spark, scratch):
    lexicon = spark.createDataFrame([("well",), ("Don't",), (None,)], "word string")
    rules = spark.createDataFrame([("R1", "TYPOS", "teh"), ("R2", "TYPOS", "  "), ("R3", "EXTRA", "4")], schemas.WRITING_RULES)
    texts = ["Well-known teh Teh 42", "well  don’t", "well", "", "😀 teh  é"]
    df = spark.createDataFrame([(n, 1, 94, t, DAY(1)) for n, t in enumerate(texts)], schemas.RESPONSES)
    jobs.grammar_feature_job(df, rules, scratch, lexicon=lexicon)
    got = {r.id: (r.mistakes, r.typos, r.grammar) for r in jobs.grammar_latest(scratch, spark).collect()}
    assert got == {0: (4, 3, 0), 1: (1, 1, 0), 2: (0, None, None), 4: (3, 3, 0)}
    assert grammar.issues_with_misspellings(df.limit(0), grammar.load_rules(rules), lexicon).count() == 0
    for some in ("true", "rule_id <> 'R2'"):
        # Texts are put together again with masked words in one place, whatever the number of rules and matches.
        found = grammar.issues_with_misspellings(df, grammar.load_rules(rules.where(some)), lexicon)
        assert found._jdf.queryExecution().optimizedPlan().toString().count("array_join(") == 1
        assert "AS _masked" in found._jdf.queryExecution().optimizedPlan().toString()


def test_wide_vocabularies_have_components(spark):
    random = np.random.default_rng(1)
    topics = random.random((3, 260)) < 0.3
    x = ((random.random((400, 3)) < [0.5, 0.4, 0.3]) @ topics + (random.random((400, 260)) < 0.05) > 0).astype(int)
    df = spark.createDataFrame([(1, row.tolist()) for row in x] + [(2, [1] * 250)], "question_id bigint, vector array<int>").withColumn("id", F.monotonically_increasing_id()).persist()
    models = pca.fit_models(df, {1: 260, 2: 250})
    values, vectors = np.linalg.eigh(np.cov(x.T))
    assert np.allclose(models[1].variances, values[::-1][:3]) and np.allclose(models[1].components, pca._sign_fix(vectors[:, ::-1][:, :3].T), atol=1e-6)
    assert models[2].n == 1 and models[2].components is None
    assert pca.pca_scores(df, pca.model_table(spark, models, "v1")).count() == 400


def test_twenty_thousand_words(spark):
    width = 20_000
    df = spark.range(300).selectExpr("1L as question_id", f"transform(sequence(1, {width}), i -> cast(pmod(xxhash64(i, id), 50) = 0 or (i < 500 and id % 2 = 0) as int)) as vector").persist()
    model = pca.fit_models(df, {1: width})[1]
    assert model.variances[0] > 50 * model.variances[1] and np.abs(model.components[0][:499]).min() > 0.03
