"""Append-only feature stores on a shared file system.

A feature table is a folder of Parquet batches laid out as
``<path>/run_id=<run>/slice=<n>/part-*.parquet``.  Each batch is written as
new files under a new run id, so earlier batches are never touched, and
each slice is one Spark write job into a hidden ``_staging`` folder that is
renamed into place once the job has committed, so a stopped run leaves
either whole slices or nothing visible (leftover ``_staging`` folders of
stopped runs are ignored by readers and may be removed by an operator).  Readers always
apply a declared schema, so partition values such as ``run_id`` stay
strings.  Many small batches can be merged into few files
(:meth:`FeatureStore.merge_batches`).

Run ids are ``<yyyy-MM-dd_HH-mm-ss>-<seq>``: sortable, increasing from run
to run, and free of colons (which some file systems reject).
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from answerlens.sources.records import read_records
from answerlens.sources.tables import broadcast_if_small

MAX_FILES = 100_000
RUN_ID = "run_id"
SLICE = "slice"
_COVERED = T.StructType([T.StructField(RUN_ID, T.StringType()), T.StructField(SLICE, T.IntegerType())])


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a finished folder into place (a single rename on HDFS-like stores)."""
    p_src, fs = _hadoop_path(spark, src)
    p_dst, _ = _hadoop_path(spark, dst)
    fs.mkdirs(p_dst.getParent())
    if not fs.rename(p_src, p_dst):
        raise RuntimeError(f"could not move {src} to {dst}")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` ([] when it is missing)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def _is_missing(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    name = cond() if cond else None
    return name == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def with_partitions(schema: T.StructType) -> T.StructType:
    names = set(schema.fieldNames())
    fields = list(schema.fields)
    if RUN_ID not in names:
        fields.append(T.StructField(RUN_ID, T.StringType()))
    if SLICE not in names:
        fields.append(T.StructField(SLICE, T.IntegerType()))
    return T.StructType(fields)


def slice_number(keys: Sequence[str], slices: int) -> F.Column:
    """Which of ``slices`` parts of a batch a row is written with."""
    return F.pmod(F.xxhash64(*keys), F.lit(slices))


class FeatureStore:
    """An append-only table of feature batches at ``path``.

    ``schema`` lists the stored columns without ``run_id``/``slice``.  A
    missing or empty folder reads as an empty table; any other read error
    is raised, never mistaken for "nothing stored".
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    # -- reading -----------------------------------------------------------
    def read_batches(self) -> DataFrame:
        """Every stored row with its ``run_id`` and ``slice``, repeats kept."""
        full = with_partitions(self.schema)
        merged, covered = self._merged()
        reader = self.spark.read.schema(full)
        if not merged:
            paths = [self.path] if self._batches() else []
        else:
            paths = [self.slice_path(run, s) for run in self._batches() for s in self._slices(run) if (run, s) not in covered]
        parts = [reader.parquet(f"{merged}/rows")] if merged else []
        if paths:
            parts.append(reader.option("basePath", self.path).parquet(*paths))
        return union_batches(*[p.select(*full.fieldNames()) for p in parts]) if parts else empty_frame(self.spark, full)

    def _batches(self) -> list[str]:
        return [n.split("=", 1)[1] for n in list_children(self.spark, self.path) if n.startswith(f"{RUN_ID}=")]

    def _slices(self, run_id: str) -> list[int]:
        return [int(n.split("=", 1)[1]) for n in list_children(self.spark, f"{self.path}/{RUN_ID}={run_id}") if n.startswith(f"{SLICE}=")]

    def _merged(self) -> tuple[str | None, set[tuple[str, int]]]:
        """The newest merge of batches, and the (run, slice) pairs that it holds."""
        found = [n for n in list_children(self.spark, f"{self.path}/_merged") if n.isdigit()]
        if not found:
            return None, set()
        newest = f"{self.path}/_merged/{max(found)}"
        return newest, {tuple(r) for r in self.spark.read.schema(_COVERED).parquet(f"{newest}/covered").collect()}

    def read(self) -> DataFrame:
        """Distinct stored rows, ignoring ``run_id`` and ``slice``."""
        return self.read_batches().select(*self.schema.fieldNames()).distinct()

    def is_empty(self) -> bool:
        return not self.run_ids()

    def run_ids(self) -> list[str]:
        return sorted({*self._batches(), *[run for run, _ in self._merged()[1]]})

    def next_run_id(self, now: _dt.datetime | None = None) -> str:
        """A new run id, greater than every stored one."""
        now = now or _dt.datetime.now(_dt.timezone.utc)
        stamp = now.strftime("%Y-%m-%d_%H-%M-%S")
        existing = self.run_ids()
        seq = 1 + max((int(r.rsplit("-", 1)[-1]) for r in existing
                       if r.rsplit("-", 1)[-1].isdigit()), default=0)
        candidate = f"{stamp}-{seq:04d}"
        latest = max(existing, default="")
        return candidate if candidate > latest else f"{latest}-{seq:04d}"

    # -- writing -----------------------------------------------------------
    def slice_path(self, run_id: str, slice_no: int) -> str:
        return f"{self.path}/{RUN_ID}={run_id}/{SLICE}={slice_no}"

    def slice_done(self, run_id: str, slice_no: int) -> bool:
        return path_exists(self.spark, self.slice_path(run_id, slice_no)) or (run_id, slice_no) in self._merged()[1]

    def append(self, batch: DataFrame, run_id: str) -> None:
        """Append one batch as new files under ``run_id`` (one slice)."""
        if ":" in run_id or "/" in run_id:
            raise ValueError(f"run id {run_id!r} must not contain ':' or '/'")
        self._write_slice(batch, run_id, 0)

    def _write_slice(self, rows: DataFrame, run_id: str, slice_no: int) -> None:
        final = self.slice_path(run_id, slice_no)
        if self.slice_done(run_id, slice_no):
            raise RuntimeError(f"slice {slice_no} of run {run_id} is already stored")
        staging = f"{self.path}/_staging/{run_id}-{slice_no}-{uuid.uuid4().hex[:8]}"
        rows.select(*self.schema.fieldNames()).write.mode("error").parquet(staging)
        rename(self.spark, staging, final)

    def append_in_slices(self, batch: DataFrame, run_id: str, keys: Sequence[str],
                         slices: int, max_slices: int | None = None) -> list[int]:
        """Write ``batch`` as ``slices`` separate commits, keyed by hash of ``keys``.

        Slice ``s`` holds the rows with ``pmod(xxhash64(keys), slices) = s``.
        Finished slices (those already moved into place) are skipped, so a
        rerun with the same ``run_id`` resumes at the first missing slice and
        never writes a slice twice.  ``max_slices`` bounds how many slices
        this call writes (a time budget); the rest are left for the next call.
        ``batch`` should be checkpointed so that every slice reads the same rows.
        Returns the slices written by this call.
        """
        if ":" in run_id or "/" in run_id:
            raise ValueError(f"run id {run_id!r} must not contain ':' or '/'")
        tagged = batch.withColumn("_slice", slice_number(keys, slices))
        written = []
        for s in range(slices):
            if self.slice_done(run_id, s):
                continue
            if max_slices is not None and len(written) >= max_slices:
                break
            self._write_slice(tagged.where(F.col("_slice") == s), run_id, s)
            written.append(s)
        return written


    # -- merging -----------------------------------------------------------
    def merge_batches(self, rows_per_file: int = 5_000_000) -> int:
        """Rewrite all batches as few files, and return how many files readers then open; 0 if there was nothing to merge.

        Rows keep their ``run_id`` and ``slice``.  The merged rows and the list of
        slices in them become visible by one rename, so a reader sees the old files
        or the new ones, and a stop leaves the old ones.  Replaced files are never
        read again but stay in place for readers that have begun; removing them
        is left to whoever keeps the storage.
        """
        merged, covered = self._merged()
        slices = {(run, s) for run in self._batches() for s in self._slices(run)}
        if len(slices - covered) < (1 if merged else 2):
            return 0
        rows = self.read_batches()
        files = rows.count() // rows_per_file + 1
        number = int(merged.rsplit("/", 1)[-1]) + 1 if merged else 1
        staging = f"{self.path}/_merged/_staging-{uuid.uuid4().hex[:8]}"
        rows.repartition(files).write.parquet(f"{staging}/rows")
        self.spark.createDataFrame(sorted(slices | covered), _COVERED).coalesce(1).write.parquet(f"{staging}/covered")
        rename(self.spark, staging, f"{self.path}/_merged/{number:08d}")
        return files


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Union-all of batches aligned by column name; missing columns are null."""
    if not dfs:
        raise ValueError("no batches")
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str = RUN_ID) -> DataFrame:
    """Keep, for every key (nulls equal), only the row of the greatest ``order``."""
    others = [c for c in df.columns if c not in keys]
    packed = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order)).alias("_row"))
    return packed.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def as_long(c: F.Column) -> F.Column:
    """Parse integer text that may be written as ``2`` or ``2.0``; anything else is null."""
    number = c.try_cast("decimal(38,10)")
    return F.when(number == F.floor(number), number.try_cast("bigint"))


# Stands for an empty field without quotes while a record is parsed, so that "" stays an empty text.
NO_VALUE = "\x00no value\x00"


def aligned_csv(spark: SparkSession, path: str, names: Sequence[str], *, pattern: str = "*.csv", complete: bool = False) -> DataFrame:
    """Text columns ``names`` of all CSV files under ``path``, aligned by header.

    Files may list their columns in any order and case, and may lack some, which
    are then null (with ``complete`` that is an error).  The first record of each
    file is its header and says which position holds which column; a later record
    that looks like one is data.  Fields may hold line breaks; quotes inside quoted
    fields are doubled; an empty field is null, an empty quoted one an empty text.
    ``_surplus`` marks rows with more fields than ``names``.  Large files are read by
    several tasks.  A missing folder gives an empty table; a file without a known
    header raises.
    """
    width, lowered = len(names), [n.lower() for n in names]
    try:
        records = read_records(spark, path, pattern)
    except AnalysisException as err:
        if _is_missing(err):
            return empty_frame(spark, T.StructType([*[T.StructField(n, T.StringType()) for n in names],
                                                    T.StructField("_surplus", T.BooleanType())]))
        raise
    fields = ", ".join(f"_c{i} string" for i in range(width + 1))
    parsed = records.select("file", "is_first", F.from_csv("record", fields, {"escape": '"', "nullValue": NO_VALUE, "multiLine": "true", "maxCharsPerColumn": "-1"}).alias("_r"))
    rows = parsed.select("file", "is_first", F.array(*[F.col(f"_r._c{i}") for i in range(width)]).alias("_v"), F.col(f"_r._c{width}").isNotNull().alias("_surplus"))
    header = F.transform("_v", F.lower)
    known = F.size(F.array_intersect(header, F.lit(lowered)))
    fail = lambda words: F.raise_error(F.concat(F.lit(words), F.col("file"))).cast("array<string>")
    checked = F.when((known == 0) | F.exists(header, lambda h: ~h.isin(lowered)), fail("no known header in "))
    if complete:
        checked = checked.when(known < width, fail("a column is missing in "))
    headers = rows.where("is_first").select(F.col("file").alias("_of"), checked.otherwise(header).alias("_h"))
    data = rows.where("not is_first").join(broadcast_if_small(headers, MAX_FILES), F.col("file") == F.col("_of"))
    place = lambda name: F.nullif(F.array_position("_h", F.lit(name.lower())), F.lit(0)).cast("int")
    return data.select(*[F.element_at("_v", place(n)).alias(n) for n in names], "_surplus")


def read_csv_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read every ``*.csv`` batch under ``path`` into ``schema`` (see :func:`aligned_csv`).

    Integer columns accept ``2.0``; arrays and maps are read from JSON text.  A row
    with more columns than ``schema`` raises.
    """
    rows = aligned_csv(spark, path, schema.fieldNames())
    out = []
    for f in schema.fields:
        v = F.col(f.name)
        if isinstance(f.dataType, (T.LongType, T.IntegerType)):
            v = as_long(v).cast(f.dataType)
        elif isinstance(f.dataType, (T.ArrayType, T.MapType)):
            v = F.from_json(v, f.dataType)
        elif not isinstance(f.dataType, T.StringType):
            v = v.try_cast(f.dataType.simpleString())
        out.append(v.alias(f.name))
    surplus = F.when(F.col("_surplus"), F.raise_error(F.lit(f"more columns than expected under {path}")).cast("boolean"))
    return rows.where(F.coalesce(surplus, F.lit(True))).select(*out)


def write_csv_batch(df: DataFrame, path: str) -> None:
    """Write one CSV batch with a header (arrays as JSON text, quotes doubled)."""
    cols = [F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.ArrayType, T.MapType))
            else F.col(f.name) for f in df.schema.fields]
    (df.select(*cols).write.mode("error")
     .options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path))


class PartitionedStore:
    """A Parquet table partitioned by ``partition_cols`` (for example
    ``version`` and ``scope``), read with a declared schema so that a
    partition value such as ``"94"`` stays a string.  Filters on partition
    columns prune whole folders at planning time.

    Each append is a folder of its own, ``batch=<name>``, which holds all of its
    partitions and is renamed into place when they are written: a stop at any
    point leaves all of its rows or none.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 partition_cols: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_cols = list(partition_cols)

    def read(self, **equals) -> DataFrame:
        if any(n.startswith("batch=") for n in list_children(self.spark, self.path)):
            schema = T.StructType([*self.schema.fields, T.StructField("batch", T.StringType())])
            df = self.spark.read.schema(schema).option("basePath", self.path).parquet(self.path)
        else:
            df = empty_frame(self.spark, self.schema)
        for col, value in equals.items():
            df = df.where(F.col(col) == F.lit(value))
        return df.select(*self.schema.fieldNames())

    def append(self, df: DataFrame) -> None:
        name = uuid.uuid4().hex[:12]
        staging = f"{self.path}/_staging/{name}"
        df.select(*self.schema.fieldNames()).write.partitionBy(*self.partition_cols).parquet(staging)
        rename(self.spark, staging, f"{self.path}/batch={name}")
