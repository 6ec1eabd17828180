"""The incremental runner and the stores, on 30 made-up source rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from answerlens import schemas
from answerlens.plans import jobs
from answerlens.schemas import KEY, RESPONSES
from answerlens.sources.store import (
    FeatureStore, PartitionedStore, latest_per_key, read_csv_batches, union_batches, write_csv_batch,
)

WORDS = ["the", "a", "of"]


def source(spark, n=30, edited=()):
    rows = []
    for i in range(n):
        text = f"the answer {i} of a kind" if i not in edited else f"an edited answer {i}"
        rows.append((i, 100 + i if i != 7 else None, 94, text, dt.datetime(2024, 1, 1)))
    return spark.createDataFrame(rows, RESPONSES)


def seed(spark, path, rows_df, run_id="r0001", times=1):
    store = FeatureStore(spark, path, schemas.STOP_WORD_FEATURES)
    for k in range(times):
        store.append(rows_df, f"{run_id}-{k}")
    return store


def test_missing_store_reads_empty(spark, scratch):
    store = FeatureStore(spark, f"{scratch}/nothing-here", schemas.STOP_WORD_FEATURES)
    assert store.read().count() == 0 and store.is_empty()


def test_union_latest_and_partitions(spark, scratch):
    a = spark.createDataFrame([(1, 1, 94, 3, "0")], "id bigint, applicant_id bigint, question_id bigint, stop_word_ct bigint, run_id string")
    b = spark.createDataFrame([(2, None, 94, 1)], "id bigint, applicant_id bigint, question_id bigint, stop_word_ct bigint")
    u = union_batches(a, b)
    assert {r.run_id for r in u.collect()} == {"0", None}
    rows = spark.createDataFrame([(1, None, 94, 5, "r1"), (1, None, 94, 6, "r2"), (2, 1, 94, 1, "r1")],
                                 "id bigint, applicant_id bigint, question_id bigint, stop_word_ct bigint, run_id string")
    latest = {(r.id, r.stop_word_ct) for r in latest_per_key(rows, KEY).collect()}
    assert latest == {(1, 6), (2, 1)}
    store = PartitionedStore(spark, f"{scratch}/vocab", schemas.VOCABULARY, ["version", "scope"])
    store.append(spark.createDataFrame([("v1", "94", 1, "null", 3), ("v1", "ALL", 1, "nan", 2)], schemas.VOCABULARY))
    back = store.read(version="v1", scope="94").collect()
    assert back[0].scope == "94" and back[0].term == "null"


def test_csv_without_known_header_is_an_error(spark, scratch):
    schema = schemas.STOP_WORD_FEATURES
    with open(f"{scratch}/junk.csv", "w") as file:
        file.write("1,2\n3,4\n")
    with pytest.raises(Exception, match="no known header"):
        read_csv_batches(spark, scratch, schema).collect()


def test_spelling_results_survive_csv(spark, scratch):
    rows = spark.createDataFrame([(1, 2, 94, ["a", "b c"], ["b c"], 1), (2, None, 94, [], [], 0)], schemas.SPELLING_FEATURES)
    write_csv_batch(rows.withColumnRenamed("id", "ID"), f"{scratch}/csv")
    got = read_csv_batches(spark, f"{scratch}/csv", rows.schema)
    assert sorted(map(str, got.collect())) == sorted(map(str, rows.collect()))


def test_late_question_joins_a_frozen_version(spark, scratch):
    words = spark.createDataFrame([("the",)], "word string")
    early = source(spark)
    late = source(spark).withColumn("question_id", F.lit(224).cast("long")).withColumn("id", F.col("id") + 100)
    jobs.bag_of_words_matrix_job(early, words, scratch)
    before = sorted(map(str, jobs.read_vocabulary(spark, scratch, "v1", "94").collect()))
    report = jobs.bag_of_words_matrix_job(early.union(late), words, scratch)
    assert report.appended_rows == 30 and jobs.read_vocabulary(spark, scratch, "v1", "224").count() > 0
    assert sorted(map(str, jobs.read_vocabulary(spark, scratch, "v1", "94").collect())) == before


def test_pca_model_and_scores_are_kept(spark, scratch):
    words = spark.createDataFrame([("the",)], "word string")
    first = sorted(map(tuple, jobs.pca_feature_job(source(spark), words, scratch).collect()), key=str)
    more = source(spark).union(source(spark, edited=range(30)).withColumn("id", F.col("id") + 100))
    later = sorted(map(tuple, jobs.pca_feature_job(more, words, scratch).collect()), key=str)
    assert len(first) == 30 and len(later) == 60 and set(map(str, first)) <= set(map(str, later))
    assert len(os.listdir(f"{scratch}/pca/version=v1/fits")) == 1
