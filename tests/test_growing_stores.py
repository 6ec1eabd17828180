"""Stores and lists that grow: large CSV files, phrase lists, merged batches, running counts; on small rows made up here."""

import csv
import datetime as dt
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from answerlens import schemas
from answerlens.operators import language
from answerlens.operators.phrases import find_phrases
from answerlens.operators.prepare import cast_text, distinct_answers, prepare_answers
from answerlens.plans.running_counts import read_term_counts, update_term_counts
from answerlens.schemas import KEY
from answerlens.sources.store import  aligned_csv
from tests.test_incremental import  source


@pytest.fixture
def small_splits(spark):
    names = {"spark.sql.files.maxPartitionBytes": "3000", "spark.sql.files.openCostInBytes": "10"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_large_csv_files_are_read_by_several_tasks(spark, scratch, small_splits):
    rng, expected = random.Random(1), []
    field = lambda: "".join(rng.choices(["a", "b c", '"', ",", "\n", "\r\n", "word", "id", "é"], k=rng.randint(0, 6)))
    for n, names in enumerate((["word", "ID"], ["id", "word"])):
        with open(f"{scratch}/{n}.csv", "w", newline="") as file:
            out = csv.writer(file, lineterminator="\r\n" if n else "\n", quoting=csv.QUOTE_ALL)
            out.writerow(names)
            for i in range(2000):
                row = ("id", "word") if i % 100 == 0 else (str(i), field())  # some rows look like a header
                out.writerow(row if n else row[::-1])
                expected.append(row)
    found = aligned_csv(spark, scratch, ["id", "word"])
    assert Counter((r.id, r.word) for r in found.collect()) == Counter(expected)
    lines = spark.read.option("lineSep", "\n").text(scratch)
    assert lines.rdd.getNumPartitions() > 10


def test_a_word_list_may_hold_its_own_header(spark, scratch):
    with open(f"{scratch}/words.csv", "w") as file:
        file.write("word\nid\nword\n\nother\n")
    assert sorted(r.word for r in aligned_csv(spark, scratch, ["word"]).collect()) == ["id", "other", "word"]


def test_phrases_equal_brute_force(spark):
    rng = random.Random(3)
    text = lambda n: "".join(w + rng.choice([" ", "  ", "\n", "　"]) for w in rng.choices(["a", "B", "c.", "É", "d"], k=n))
    rows = [(i, None if i % 5 == 0 else i, 94, text(i % 12)) for i in range(60)] + [(99, 1, 94, None), (99, 1, 94, "a b")]
    listed = [text(rng.randint(1, 4)) for _ in range(80)] + [None, " ", "not there at all"]
    answers = spark.createDataFrame(rows, "id bigint, applicant_id bigint, question_id bigint, answer_text string")
    table = spark.createDataFrame([(p,) for p in listed], "phrase string")
    known = {" ".join(p.lower().split()) for p in listed if p and p.split()}
    expected = Counter()
    for i, applicant, question, said in rows:
        words = (said or "").lower().split()
        runs = [" ".join(words[a:b]) for a in range(len(words)) for b in range(a + 1, len(words) + 1)]
        found = [r for r in runs if r in known]
        expected[i, applicant, question, len(found), tuple(sorted(set(found)))] += 1
    assert Counter((*r[:4], tuple(r.phrases)) for r in find_phrases(answers, table).collect()) == expected
    assert {r.hits for r in find_phrases(answers, table.limit(0)).collect()} == {0}


def test_phrases_leave_the_plan_as_it_is(spark):
    answers = prepare_answers(source(spark))
    listed = lambda n: spark.range(n).select(F.concat(F.lit("answer "), F.col("id").cast("string")).alias("phrase"))
    plans = [find_phrases(answers, listed(n)) for n in (10, 100_000)]
    sizes = [len(p._jdf.queryExecution().optimizedPlan().toString()) for p in plans]
    assert abs(sizes[0] - sizes[1]) < 50
    assert [r.hits for r in plans[1].collect()] == [1] * 30


def test_running_counts_follow_edits(spark, scratch):
    rows = [(1, None, 94, "cat cat dog"), (2, 5, 94, "dog"), (3, 5, 224, "the"), (4, 5, 94, None)]
    edits = [(1, None, 94, "cat bird "), (2, 5, 94, " dog  "), (5, 6, 224, "bird")]
    table = lambda rows, day: spark.createDataFrame([(*r, dt.datetime(2024, 1, day)) for r in rows], schemas.RESPONSES)
    stop = spark.createDataFrame([("the",)], "word string")
    read = lambda: sorted(map(tuple, read_term_counts(spark, scratch).collect()))
    assert read() == []
    assert update_term_counts(table(rows, 1), stop, scratch) == 3 and read() == [(94, "cat", 2, 1), (94, "dog", 2, 2)]
    both = table(rows, 1).union(table(edits, 2))
    assert update_term_counts(both, stop, scratch) == 2
    assert read() == [(94, "bird", 1, 1), (94, "cat", 1, 1), (94, "dog", 1, 1), (224, "bird", 1, 1)]
    before = os.listdir(scratch)
    assert update_term_counts(both.union(both), stop, scratch) == update_term_counts(table(rows, 1), stop, scratch) == 0
    assert sorted(os.listdir(scratch)) == sorted(before)


def test_ids_become_text_without_exponent(spark):
    df = spark.createDataFrame([(4000000001, 4000000001.0, -7, " None", 0.5), (None, None, None, None, None)], "a bigint, b double, c int, d string, e double")
    df = df.withColumn("f", F.col("a").cast("decimal(20,1)"))
    assert [tuple(r) for r in cast_text(df, df.columns).collect()] == [("4000000001", "4000000001", "-7", " None", "0.5", "4000000001"), (None,) * 6]
    assert cast_text(df, ["a"]).schema["b"].dataType == df.schema["b"].dataType


def test_languages_are_the_same_packed_or_joined(spark, sf001, monkeypatch):
    samples = spark.read.parquet(os.path.join(sf001, "language_samples.parquet"))
    odd = spark.createDataFrame([(-1, None, None), (-2, None, "12 !"), (-3, None, "é"), (-4, None, "日本 ß x" * 50_000)], samples.schema)
    model = language.build_model(language.gram_counts(samples), language.language_priors(samples))
    found = lambda: sorted(map(str, language.detect_language(samples.union(odd), model, "text", ["sample_id"]).collect()))
    packed = found()
    monkeypatch.setattr(language, "MAX_PACKED_CELLS", 8)
    assert language.packed_model(model) is None and found() == packed


def _hash_exchanges(df):
    """The shuffles by hash in a plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_a_long_phrase_list_shuffles_no_word_sequences(spark):
    answers = spark.createDataFrame([(1, 1, 94, "to be or not to be"), (2, 1, 94, None), (3, None, 94, "Or  NOT")], "id long, applicant_id long, question_id long, answer_text string")
    table = spark.createDataFrame([("or not",), ("To be",), ("not to be",)], "phrase string")
    found = find_phrases(answers, table)
    assert not _hash_exchanges(found)
    expected = {(1, 4, ("not to be", "or not", "to be")), (2, 0, ()), (3, 1, ("or not",))}
    for rows in (found, find_phrases(answers, table, max_phrases=2)):  # looked up, joined
        assert {(r.id, r.hits, tuple(r.phrases)) for r in rows.collect()} == expected


def test_texts_of_many_answers_stay_where_they_are(spark):
    rows = [(n % 40, None if n % 3 else n % 5, 94, f"text {n % 60}") for n in range(200)] + [(1000 + n, 1, 94, "once") for n in range(50)]
    answers = spark.createDataFrame(rows, "id long, applicant_id long, question_id long, answer_text string")
    for limits in ({"few": 0}, {"few": 0, "max_repeated": 3}, {}):
        assert Counter(map(tuple, distinct_answers(answers, **limits).collect())) == Counter(set(rows))
    single = distinct_answers(answers.where("id >= 1000"), few=0)
    plan = single._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "RepartitionByExpression" not in plan
