"""Input reading, size-checked broadcasts and per-task moment sums."""

import numpy as np
import pytest

from answerlens.operators import pca
from answerlens.sources.tables import broadcast_if_small, read_source


def test_broadcast_only_within_the_bound(spark):
    small = spark.range(10)
    big = spark.range(11)
    join_small = spark.range(100).join(broadcast_if_small(small, 10), "id")
    join_big = spark.range(100).join(broadcast_if_small(big, 10), "id")
    assert "broadcast" in join_small._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in join_big._jdf.queryExecution().analyzed().toString().lower()
    assert join_small.count() == 10 and join_big.count() == 11


def test_moment_sums_handle_short_vectors_and_mixed_groups(spark):
    rows = [(1, 1, [1, 0, 1]), (1, 2, [0, 1]), (1, 3, []), (2, 4, [1, 1, 1]), (2, 5, [0, 0, 1])]
    df = spark.createDataFrame(rows, "question_id bigint, id bigint, vector array<int>").repartition(3)
    got = {r.question_id: (r.n, r.sums.toArray()) for r in pca.covariance_stats(df, 3).collect()}
    for g in (1, 2):
        x = np.array([(v or []) + [0] * (3 - len(v or [])) for q, _, v in rows if q == g], dtype=float)
        iu = np.triu_indices(3)
        assert got[g][0] == len(x)
        assert np.allclose(got[g][1], np.concatenate([x.sum(axis=0), (x.T @ x)[iu]]))


@pytest.mark.parametrize("vector", [None, [1, 0, 1, 1]])
def test_moment_sums_refuse_null_and_wide_vectors(spark, vector):
    df = spark.createDataFrame([(1, 1, vector)], "question_id bigint, id bigint, vector array<int>")
    with pytest.raises(Exception, match="more than 3 entries"):
        pca.covariance_stats(df, 3).collect()


def test_read_source_reads_parquet_and_csv(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, word string")
    rows.write.parquet(f"{scratch}/p")
    rows.write.option("header", True).csv(f"{scratch}/c")
    for fmt, path in (("parquet", "p"), ("csv", "c")):
        got = read_source(spark, fmt, {"path": f"{scratch}/{path}", "header": "true"}, rows.schema)
        assert sorted(map(tuple, got.collect())) == [(1, "a"), (2, None)]
