"""Records of CSV files, found by all tasks together.

A quoted field may hold line breaks, so whether a line begins a record depends on
all quotes before it in the file.  Each task counts the quotes of its own stretch of
a file; one sum over the stretches then tells whether a stretch begins inside a
field.  A file of any size is thus read in many tasks, and only records of several
lines are put together again by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from answerlens.session import reuse
from answerlens.sources.tables import broadcast_if_small

MAX_STRETCHES = 2_000_000


def _numbered_lines():
    """Arrow function: lines get their number in the stretch, the parity of quotes before and in them,
    and the last line up to them that begins a record if the stretch begins outside a field, or inside one."""

    def run(batches: Iterator) -> Iterator:
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        place, line, quotes, open_at = None, 0, 0, [-1, -1]
        for batch in batches:
            files, starts, lines = batch.columns
            count = np.asarray(pc.count_substring(lines, '"'), np.int64)
            begins = list(zip(files.to_pylist(), starts.to_pylist()))
            cuts = [0, *[i for i in range(1, len(begins)) if begins[i] != begins[i - 1]], len(begins)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if begins[a] != place:
                    place, line, quotes, open_at = begins[a], 0, 0, [-1, -1]
                total = quotes + np.cumsum(count[a:b])
                odd = (total - count[a:b]) % 2
                numbers = line + np.arange(b - a)
                opened = [np.maximum.accumulate(np.maximum(np.where(odd == inside, numbers, -1), open_at[inside])) for inside in (0, 1)]
                line, quotes, open_at = line + b - a, int(total[-1]), [int(o[-1]) for o in opened]
                yield pa.RecordBatch.from_arrays(
                    [files[a:b], starts[a:b], pa.array(numbers), pa.array(odd), pa.array(count[a:b] % 2), *map(pa.array, opened), lines[a:b]],
                    ["file", "stretch", "line", "odd", "turns", "outside", "inside", "value"])

    return run


def read_records(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """Every record of the CSV files under ``path``: ``file``, ``is_first`` (of its file) and ``record``.

    Records end with a line feed, with or without a carriage return before it.  Quotes
    may only stand around a field or, doubled, inside a quoted one.  Empty lines are left
    out.  A missing path raises, as with any Spark reader.
    """
    lines = (spark.read.option("lineSep", "\n").option("pathGlobFilter", pattern).option("recursiveFileLookup", True).text(path)
             .select("_metadata.file_path", "_metadata.file_block_start", "value"))
    # Written once: another read of the files might cut them elsewhere.
    numbered = reuse(lines.mapInArrow(_numbered_lines(), "file string, stretch long, line long, odd long, turns long, outside long, inside long, value string"))

    stretches = numbered.groupBy("file", "stretch").agg((F.sum("turns") % 2).alias("turns"), F.max("outside").alias("outside"), F.max("inside").alias("inside"))
    before = W.partitionBy("file").orderBy("stretch").rowsBetween(W.unboundedPreceding, -1)
    states = stretches.withColumn("state", F.coalesce(F.sum("turns").over(before), F.lit(0)) % 2)
    opened = F.when(F.col("state") == 0, F.col("outside")).otherwise(F.col("inside"))
    # Where the record that a stretch begins within has begun itself.
    last = F.last(F.when(opened >= 0, F.struct("stretch", opened.alias("line"))), ignorenulls=True).over(before)
    states = states.select(F.col("file").alias("of_file"), F.col("stretch").alias("of_stretch"), "state", last.alias("last"))

    placed = numbered.join(broadcast_if_small(states, MAX_STRETCHES), (F.col("file") == F.col("of_file")) & (F.col("stretch") == F.col("of_stretch")))
    opened = F.when(F.col("state") == 0, F.col("outside")).otherwise(F.col("inside"))
    placed = placed.select("file", "stretch", "line", "value", ((F.col("odd") == F.col("state")) & (F.col("turns") == 0)).alias("alone"),
                           F.when(opened >= 0, F.struct("stretch", opened.alias("line"))).otherwise(F.col("last")).alias("begun"))
    alone = placed.where("alone").select("file", F.struct("stretch", "line").alias("begun"), "value")
    joined = (placed.where("not alone").groupBy("file", "begun").agg(F.array_sort(F.collect_list(F.struct("stretch", "line", "value"))).alias("lines"))
              .select("file", "begun", F.array_join("lines.value", "\n").alias("value")))
    is_first = (F.col("begun.stretch") == 0) & (F.col("begun.line") == 0)
    record = F.regexp_replace("value", r"\r\z", "")
    return (alone.unionByName(joined).select("file", is_first.alias("is_first"), F.when(is_first, F.regexp_replace(record, "^﻿", "")).otherwise(record).alias("record"))
            .where("record <> ''"))
