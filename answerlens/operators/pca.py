"""Principal component analysis of per-group word-presence vectors.

The data pass is one grouped aggregation of sufficient statistics: per group
the row count, the sum of every coordinate and the sum of every product
``x_i * x_j`` (``i <= j``).  Each task folds its rows into these sums with one
NumPy matrix product per Arrow batch and group, leaving one small row per task and
group; Spark shuffles only those and adds them with ML's vector
``Summarizer``, so the shuffle is tiny whatever the number of rows.  Only
these sums - one ``k x k`` matrix per group, with ``k`` the vocabulary size -
reach the driver, where NumPy's symmetric eigensolver finds the components.
Scores are then a map-side projection against a broadcast of the (bounded)
per-group model.

A vocabulary of over 200 words has no such matrix.  Its components are found by
block Krylov iteration: each pass over the vectors multiplies a few new directions by
the covariance, and the best components within all directions so far are taken until
the covariance no longer turns them.  A pass sends one block of ``width`` by eight
numbers for each task and group.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from answerlens.sources.tables import small_rows

COMPONENTS = 3
MAX_WIDTH = 200
MAX_GROUPS = 10_000


@dataclass
class GroupModel:
    group: int
    n: int
    mean: np.ndarray
    covariance: np.ndarray | None
    variances: np.ndarray | None
    components: np.ndarray | None  # shape (n_components, width)


def _partial_moments(width: int, group: str, vector: str, key_type: pa.DataType):
    """Per task: for every group seen, ``n``, the coordinate sums and the
    upper-triangle sums of ``x_i * x_j`` (row-major), as one flat array.

    Each Arrow batch becomes a dense matrix and each of its groups adds one
    Gram-matrix product, so the task's output is one row per group whatever
    its number of rows.  The returned function refers to nothing in this
    package, so executors need only NumPy and PyArrow to run it.
    """
    rows, cols = np.triu_indices(width)

    def to_matrix(values: pa.ListArray) -> np.ndarray:
        # Null entries and missing trailing entries count as 0 (a shorter
        # vocabulary).  The common case (every vector of full width) is one
        # reshape of the flat value buffer.
        lengths = pc.fill_null(pc.list_value_length(values), 0).to_numpy()
        flat = pc.fill_null(pc.list_flatten(values), 0).to_numpy(zero_copy_only=False).astype(float)
        if values.null_count or (lengths > width).any():
            raise ValueError(f"a vector is null or has more than {width} entries")
        if (lengths == width).all():
            return flat.reshape(len(values), width)
        x = np.zeros((len(values), width))
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        for r in np.flatnonzero(lengths):
            k = int(lengths[r])
            x[r, :k] = flat[starts[r]:starts[r] + k]
        return x

    def run(batches):
        acc: dict = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = to_matrix(batch.column(vector))
            encoded = pc.dictionary_encode(batch.column(group), null_encoding="encode")
            index = encoded.indices.to_numpy(zero_copy_only=False)
            for code, g in enumerate(encoded.dictionary.to_pylist()):
                part = x[index == code]
                n, s, gram = acc.get(g, (0, 0.0, 0.0))
                acc[g] = (n + len(part), s + part.sum(axis=0), gram + part.T @ part)
        if acc:
            groups = list(acc)
            yield pa.RecordBatch.from_arrays([
                pa.array(groups, type=key_type),
                pa.array([acc[g][0] for g in groups], type=pa.int64()),
                pa.array([np.concatenate([acc[g][1], acc[g][2][rows, cols]]) for g in groups],
                         type=pa.list_(pa.float64())),
            ], names=[group, "n", "_m"])

    return run


def covariance_stats(vectors: DataFrame, width: int, group: str = "question_id",
                     vector: str = "vector") -> DataFrame:
    """One row per group: ``n`` and ``sums``, the summed moment vector.

    The first ``width`` entries of ``sums`` are the coordinate sums, the
    rest the upper-triangle product sums in row-major order.  Each task
    folds its rows into per-group partial sums with NumPy (``mapInArrow``);
    Spark then shuffles only those partials - one row per task and group -
    and adds them with the ML vector ``Summarizer``.
    """
    if width > MAX_WIDTH:
        raise ValueError(f"vector width {width} exceeds {MAX_WIDTH}")
    key_field = vectors.schema[group]
    schema = T.StructType([T.StructField(group, key_field.dataType),
                           T.StructField("n", T.LongType()),
                           T.StructField("_m", T.ArrayType(T.DoubleType()))])
    arrow_key = _arrow_type(key_field.dataType)
    partials = vectors.select(group, vector).mapInArrow(
        _partial_moments(width, group, vector, arrow_key), schema)
    return partials.groupBy(group).agg(F.sum("n").alias("n"),
                                       Summarizer.sum(array_to_vector(F.col("_m"))).alias("sums"))


def _arrow_type(dtype: T.DataType) -> pa.DataType:
    simple = {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.ShortType: pa.int16(), T.ByteType: pa.int8(),
              T.StringType: pa.string(), T.DoubleType: pa.float64()}
    for cls, arrow in simple.items():
        if isinstance(dtype, cls):
            return arrow
    raise TypeError(f"unsupported group column type {dtype.simpleString()}")


def _sign_fix(vecs: np.ndarray) -> np.ndarray:
    """Make each component's largest-magnitude entry positive."""
    out = vecs.copy()
    for r in range(out.shape[0]):
        idx = int(np.argmax(np.abs(out[r])))
        if out[r, idx] < 0:
            out[r] = -out[r]
    return out


TRIALS = 8  # directions tried at once
PASSES = 60


def _partial_products(width: int, group: str, vector: str, key_type: pa.DataType, trials: dict):
    """Per task and group: ``n``, the coordinate sums, and the vectors' products with the trial directions,
    summed back into the coordinates.  Works on the entries that aren't 0."""

    def run(batches):
        acc: dict = {}
        for batch in (whole.slice(at, 512) for whole in batches for at in range(0, whole.num_rows, 512)):
            values, keys = batch.column(vector), batch.column(group).to_pylist()
            if values.null_count:
                raise ValueError("a vector is null")
            flat = pc.fill_null(pc.list_flatten(values), 0).to_numpy(zero_copy_only=False)
            sizes = pc.list_value_length(values).to_numpy()
            at = np.flatnonzero(flat)
            row = np.repeat(np.arange(len(sizes)), sizes)[at]
            column = at - np.repeat(np.cumsum(sizes) - sizes, sizes)[at]
            amount = flat[at].astype(float)
            for g in set(keys):
                own = np.array([k == g for k in keys])
                some = own[row]
                r, c, x = row[some], column[some], amount[some]
                n, total = acc.get(g, (0, np.zeros((trials[g].shape[1] + 1, width))))
                total[0] += np.bincount(c, x, minlength=width)
                for j, direction in enumerate(trials[g].T):
                    onto = np.bincount(r, x * direction[c], minlength=len(sizes))
                    total[j + 1] += np.bincount(c, x * onto[r], minlength=width)
                acc[g] = n + int(own.sum()), total
        if acc:
            yield pa.RecordBatch.from_arrays([
                pa.array(list(acc), type=key_type), pa.array([n for n, _ in acc.values()], type=pa.int64()),
                pa.array([total.ravel() for _, total in acc.values()], type=pa.list_(pa.float64()))], names=[group, "n", "_m"])

    return run


def fit_wide_models(vectors: DataFrame, sizes: dict[int, int], group: str = "question_id", k: int = COMPONENTS) -> dict[int, GroupModel]:
    """:func:`fit_models` for vectors of any width, without the covariance matrix.

    ``vectors`` is read once for each pass, so it should be stored or cached.
    """
    width = max(sizes.values())
    key_type = vectors.schema[group].dataType
    schema = T.StructType([T.StructField(group, key_type), T.StructField("n", T.LongType()), T.StructField("_m", T.ArrayType(T.DoubleType()))])
    random = np.random.default_rng(0)
    models: dict[int, GroupModel] = {}
    trials = {g: np.vstack([np.linalg.qr(random.normal(size=(m, min(TRIALS, m))))[0], np.zeros((width - m, min(TRIALS, m)))]) for g, m in sizes.items()}
    tried = {g: (np.zeros((width, 0)), np.zeros((width, 0))) for g in sizes}  # directions, and the covariance times them
    for _ in range(PASSES):
        partials = vectors.where(F.col(group).isin(list(trials))).select(group, "vector").mapInArrow(
            _partial_products(width, group, "vector", _arrow_type(key_type), trials), schema)
        sums = small_rows(partials.groupBy(group).agg(F.sum("n").alias("n"), Summarizer.sum(array_to_vector(F.col("_m"))).alias("sums")), MAX_GROUPS)
        ahead = {}
        for r in sums:
            g, n, m = r[group], int(r["n"]), sizes[r[group]]
            total = r["sums"].toArray().reshape(-1, width)
            mean = total[0] / n
            if n < 2:
                models[g] = GroupModel(g, n, mean[:m], None, None, None)
                continue
            turned = (total[1:].T - n * np.outer(mean, mean @ trials[g])) / (n - 1)
            basis, image = (np.hstack(pair) for pair in zip(tried[g], (trials[g], turned)))
            values, mixing = np.linalg.eigh(basis.T @ image)
            order = np.argsort(values)[::-1][:TRIALS]
            values, found = values[order], basis @ mixing[:, order]
            models[g] = GroupModel(g, n, mean[:m], None, values[:min(k, m)], _sign_fix(found[:m, :min(k, m)].T))
            left = image @ mixing[:, order] - found * values
            if np.abs(left[:, :k]).max() <= 1e-9 * max(values[0], 1e-300) or basis.shape[1] >= m:
                continue
            for _ in range(2):  # the second time removes what rounding has left
                left = left - basis @ (basis.T @ left)
            directions, sizes_left, _ = np.linalg.svd(left, full_matrices=False)
            new = directions[:, sizes_left > 1e-12 * max(values[0], 1e-300)][:, :m - basis.shape[1]]
            if new.shape[1]:
                ahead[g], tried[g] = new, (basis, image)
        trials = ahead
        if not trials:
            break
    return models


def fit_models(vectors: DataFrame, sizes: dict[int, int], group: str = "question_id",
               k: int = COMPONENTS) -> dict[int, GroupModel]:
    """Fit one model per group from the aggregated statistics.

    ``sizes`` maps each group to its vocabulary size (vector width).  Groups
    with fewer than two rows get a mean but no covariance or components.  Vocabularies
    of over ``MAX_WIDTH`` words get components but no covariance either.
    """
    width = max(sizes.values(), default=0)
    if width == 0:
        return {}
    if width > MAX_WIDTH:
        return fit_wide_models(vectors, sizes, group, k)
    rows = small_rows(covariance_stats(vectors, width, group), MAX_GROUPS)
    models = {}
    for r in rows:
        g = r[group]
        m = sizes.get(g, width)
        n = int(r["n"])
        sums = r["sums"].toArray()
        mean = sums[:m].copy() / n
        if n < 2:
            models[g] = GroupModel(g, n, mean, None, None, None)
            continue
        p = np.zeros((m, m))
        pos = width
        for i in range(width):
            for j in range(i, width):
                if i < m and j < m:
                    p[i, j] = p[j, i] = sums[pos]
                pos += 1
        cov = (p - n * np.outer(mean, mean)) / (n - 1)
        vals, vecs = np.linalg.eigh(cov)
        order = np.argsort(vals)[::-1][:min(k, m)]
        comps = _sign_fix(vecs[:, order].T)
        models[g] = GroupModel(g, n, mean, cov, vals[order], comps)
    return models


def covariance_table(spark: SparkSession, models: dict[int, GroupModel],
                     group: str = "question_id") -> DataFrame:
    schema = T.StructType([T.StructField(group, T.LongType()), T.StructField("i", T.IntegerType()),
                           T.StructField("j", T.IntegerType()),
                           T.StructField("covariance", T.DoubleType())])
    rows = []
    for g, mdl in sorted(models.items()):
        m = len(mdl.mean)
        for i in range(m):
            for j in range(m):
                cov = None if mdl.covariance is None else float(mdl.covariance[i, j])
                rows.append((int(g), i + 1, j + 1, cov))
    return spark.createDataFrame(rows, schema)


def variance_table(spark: SparkSession, models: dict[int, GroupModel],
                   group: str = "question_id") -> DataFrame:
    schema = T.StructType([T.StructField(group, T.LongType()),
                           T.StructField("component", T.IntegerType()),
                           T.StructField("variance", T.DoubleType())])
    rows = [(int(g), c + 1, float(v)) for g, mdl in sorted(models.items())
            if mdl.variances is not None for c, v in enumerate(mdl.variances)]
    return spark.createDataFrame(rows, schema)


def loadings_table(spark: SparkSession, models: dict[int, GroupModel],
                   terms: dict[int, list[str]], group: str = "question_id") -> DataFrame:
    schema = T.StructType([T.StructField(group, T.LongType()), T.StructField("term", T.StringType()),
                           T.StructField("mean", T.DoubleType())]
                          + [T.StructField(f"pc{c + 1}", T.DoubleType()) for c in range(COMPONENTS)])
    rows = []
    for g, mdl in sorted(models.items()):
        if mdl.components is None:
            continue
        for i, term in enumerate(terms[g]):
            pcs = [float(mdl.components[c, i]) if c < mdl.components.shape[0] else None
                   for c in range(COMPONENTS)]
            rows.append((int(g), term, float(mdl.mean[i]), *pcs))
    return spark.createDataFrame(rows, schema)


def model_table(spark: SparkSession, models: dict[int, GroupModel], version: str,
                group: str = "question_id") -> DataFrame:
    """The fitted models as a storable table (one row per group)."""
    schema = T.StructType([
        T.StructField("version", T.StringType()), T.StructField(group, T.LongType()),
        T.StructField("n", T.LongType()), T.StructField("mean", T.ArrayType(T.DoubleType())),
        T.StructField("variances", T.ArrayType(T.DoubleType())),
        T.StructField("components", T.ArrayType(T.ArrayType(T.DoubleType())))])
    rows = []
    for g, mdl in sorted(models.items()):
        if mdl.components is None:
            continue
        rows.append((version, int(g), mdl.n, [float(v) for v in mdl.mean],
                     [float(v) for v in mdl.variances], [[float(v) for v in c] for c in mdl.components]))
    return spark.createDataFrame(rows, schema)


def pca_scores(vectors: DataFrame, model: DataFrame, group: str = "question_id",
               vector: str = "vector") -> DataFrame:
    """``pc_j`` = (vector - mean) . component_j, for each vector row.

    ``model`` is :func:`model_table` output: one row per group, so the
    broadcast is bounded by the number of groups times ``k`` times the width.
    """
    m = model.select(group, "mean", "components")
    joined = vectors.join(F.broadcast(m), group, "inner")
    centred = F.zip_with(F.col(vector), F.col("mean"), lambda x, mu: x.cast("double") - mu)

    def dot(c: int) -> F.Column:
        comp = F.get(F.col("components"), c)
        return F.when(comp.isNull(), F.lit(None).cast("double")).otherwise(
            F.aggregate(F.zip_with(F.col("_c"), comp, lambda a, b: a * b), F.lit(0.0),
                        lambda acc, v: acc + v))

    with_c = joined.withColumn("_c", centred)
    return with_c.select(group, "id", *[dot(c).alias(f"pc{c + 1}") for c in range(COMPONENTS)])
