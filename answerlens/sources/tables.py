"""Reading the input tables with declared schemas.

Tables live as Parquet files named after the table inside a data folder
(``<folder>/<name>.parquet``).  The schema is always declared, never
inferred, so a column keeps its type even when a file lacks it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerlens import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, with its declared schema when it has one."""
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_source(spark: SparkSession, fmt: str, options: dict[str, str],
                schema=None) -> DataFrame:
    """Read answers from any Spark source (``jdbc``, ``parquet``, ``csv`` ...).

    For JDBC, pass ``partitionColumn``/``lowerBound``/``upperBound``/
    ``numPartitions`` in ``options`` so that the read is split over tasks;
    filters and column selections applied later are pushed into the query.
    """
    reader = spark.read.format(fmt).options(**options)
    if schema is not None and fmt != "jdbc":
        reader = reader.schema(schema)
    return reader.load()


def small_values(df: DataFrame, column: str, limit: int) -> list:
    """Collect the distinct values of a small dimension column, checked.

    Used for word lists and rule tables that become literals in an
    expression.  Raises instead of pulling an unbounded table to the driver.
    """
    rows = df.select(column).where(F.col(column).isNotNull()).distinct().limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{column}: more than {limit} distinct values; too large to inline")
    return sorted(r[0] for r in rows)


def small_rows(df: DataFrame, limit: int) -> list:
    """Collect a small table after checking that it has at most ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} rows; too large to inline")
    return rows


def is_small(df: DataFrame, max_rows: int, max_bytes: int = 400_000_000) -> bool:
    """True if a table has at most ``max_rows`` rows and they take at most ``max_bytes`` as text.

    Looks at no more than ``max_rows + 1`` rows.
    """
    rows, size = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)), F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return rows <= max_rows and (size or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int, max_bytes: int = 400_000_000) -> DataFrame:
    """Mark a dimension table for broadcast once its size is checked (:func:`is_small`).

    A table within both bounds is
    broadcast, so the large side of the join is never shuffled on the
    dimension key (where a few common values would skew the shuffle); a
    larger table is left to the planner, whose adaptive skew handling
    splits hot keys of a shuffled join.
    """
    return F.broadcast(df) if is_small(df, max_rows, max_bytes) else df


def keys_to_match(keys: DataFrame, max_rows: int) -> DataFrame:
    """The right side of a semi or anti join: broadcast if it is small, else hashed by partition.

    Either way the left rows, which may hold long texts, are not sorted.
    """
    return F.broadcast(keys) if is_small(keys, max_rows) else keys.hint("shuffle_hash")
