"""CSV files in and out, on files written by the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from answerlens import schemas
from answerlens.plans import exchange, jobs
from answerlens.schemas import KEY, RESPONSES
from answerlens.sources.store import FeatureStore, read_csv_batches

NOON = dt.datetime(2024, 5, 1, 12, 0, 0, 123456)


def write(path, text):
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)


def test_answers_keep_every_character(spark, scratch):
    (odd := 'a "b",\r\n\tc\\ d\n  '), (time := "2024-05-01 12:00:00.123456")
    quoted = odd.replace('"', '""')
    write(f"{scratch}/1.csv", f'ID,Applicant_Id,question_id,answer_text,submitted_at\n1,7,94,"{quoted}",{time}\n2,,94,,{time}Z\n'
                              f'3,7,94,"",2024-05-01T14:00:00.123456+02:00\nn/a,7,94,"x",{time}\n4,7,94,x,{time},more\n5,y,94,x,{time}\n6,7,94,x,soon\n')
    write(f"{scratch}/2.csv", f'submitted_at,answer_text,question_id,id,applicant_id\n{time},😀,94,8,9\n')
    got = exchange.ingest_answers(spark, f"{scratch}/*.csv", f"{scratch}/answers", f"{scratch}/broken")
    expected = [(1, 7, 94, odd), (2, None, 94, None), (3, 7, 94, ""), (8, 9, 94, "😀")]
    assert sorted(map(tuple, got.drop("submitted_at").collect())) == expected
    assert got.where(F.col("submitted_at") == F.lit("2024-05-01T12:00:00.123456Z").cast("timestamp")).count() == 4
    broken = FeatureStore(spark, f"{scratch}/broken", exchange.BROKEN_ANSWERS).read()
    assert sorted(r.reason for r in broken.collect()) == ["surplus_field", "unreadable_applicant_id", "unreadable_id", "unreadable_submitted_at"]
    # A Parquet export goes to the same table; a header that lacks a column is an error.
    got.write.parquet(f"{scratch}/parquet")
    assert exchange.ingest_answers(spark, f"{scratch}/parquet", f"{scratch}/answers", "", fmt="parquet").count() == 8
    write(f"{scratch}/short.csv", "id,applicant_id,question_id,answer_text\n1,2,94,x\n")
    with pytest.raises(Exception, match="a column is missing"):
        exchange.ingest_answers(spark, f"{scratch}/short.csv", f"{scratch}/answers", f"{scratch}/broken")


def test_spelling_results_under_the_wrong_answer_are_rejected(spark, scratch):
    answers = spark.createDataFrame([(n, None if n == 2 else 5, 94, f"null nan word{n}", NOON) for n in range(1, 5)] + [(9, 5, 94, "!", NOON)], RESPONSES)
    write(f"{scratch}/old.csv", "result,misspelled,misspelled_ct,ID,APPLICANTID,QUESTIONID\n"
          + "\"['null', 'nan', 'word1']\",\"{'word1', 'nan'}\",2.0,1,5.0,94\n" * 2 + "\"['null', 'nan', 'word2']\",set(),0,2,,94\n"
          "\"['null', 'nan', 'word1']\",set(),0,3,5,94\n[null],set(),0,4,5,94\n[],set(),0,9,5,94\n")
    got = exchange.import_spelling_results(answers, f"{scratch}/old.csv", f"{scratch}/store", f"{scratch}/rejected")
    assert sorted(map(tuple, got.collect())) == [
        (1, 5, 94, ["null", "nan", "word1"], ["nan", "word1"], 2), (2, None, 94, ["null", "nan", "word2"], [], 0), (9, 5, 94, [], [], 0)]
    rejected = FeatureStore(spark, f"{scratch}/rejected", exchange.REJECTED_SPELLING).read()
    assert {(r.ID, r.reason) for r in rejected.collect()} == {("3", "other_answer"), ("4", "unreadable")}
    lexicon = spark.createDataFrame([("null",)], schemas.WORDS)
    assert jobs.spelling_feature_job(answers, lexicon, f"{scratch}/store", min_rows=1).appended_rows == 2


def test_repeated_lines_of_older_results_count_once(spark, scratch):
    answers = spark.createDataFrame([(1, None, 94, "a b", NOON), (1, None, 94, "a b ", NOON)], schemas.RESPONSES)
    # Lines made up for the test: three ways to write one result, and another answer's result written in two ways, one of them twice.
    write(f"{scratch}/old.csv", "result,misspelled,misspelled_ct,ID,APPLICANTID,QUESTIONID\n"
          + "\"['a', 'b']\",{'b'},1,1,,94\n" * 2 + "\"['a', 'b']\",{'b'},1.0,1.0,,94\n" + "['c'],set(),0,1,,94\n" * 2 + "['c'],set(),0.0,1,,94\n")
    got = exchange.import_spelling_results(answers, f"{scratch}/old.csv", f"{scratch}/store", f"{scratch}/rejected")
    assert [tuple(r) for r in got.collect()] == [(1, None, 94, ["a", "b"], ["b"], 1)]
    rejected = FeatureStore(spark, f"{scratch}/rejected", exchange.REJECTED_SPELLING).read_batches()
    assert sorted((r.misspelled_ct, r.reason) for r in rejected.collect()) == [("0", "other_answer"), ("0.0", "other_answer")]


def test_exports_are_sorted_and_kept_apart(spark, scratch):
    rows = [(n % 7, None if n % 3 == 0 else n, 94, f"h{n}", n, None if n % 2 else 3, ["nan", 'a"b'] if n % 5 else [], 2, 0) for n in range(40)]
    features = spark.createDataFrame(rows, exchange.FEATURE_EXPORT).repartition(5)
    done = exchange.export_features(features, scratch, at=NOON)
    assert done.path == f"{scratch}/2024-05-01_12-00-00" and done.first_row.id == 0
    got = read_csv_batches(spark, done.path, exchange.FEATURE_EXPORT)
    assert sorted(map(str, got.collect())) == sorted(map(str, features.collect()))
    with pytest.raises(FileExistsError):
        exchange.export_features(features, scratch, at=NOON)
    lines = [line.split(",")[:2] for f in sorted(spark.read.text(done.path).inputFiles()) for line in open(f.removeprefix("file://")).read().splitlines()
             if not line.startswith("id,")]
    keys = [(int(a), int(b) if b else 1000) for a, b in lines]
    assert len(keys) == 40 and keys == sorted(keys)
