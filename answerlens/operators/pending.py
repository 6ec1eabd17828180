"""Finding the answers that still need a feature, and auditing the result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answerlens.schemas import KEY
from answerlens.sources.tables import keys_to_match

# Most keys that are broadcast to find their rows; beyond, the rows are shuffled.
MAX_BROADCAST_KEYS = 1_000_000


def stored_keys(prior: DataFrame | None, keys: Sequence[str], marker: str | None) -> DataFrame | None:
    """Distinct keys of stored rows whose marker is not null."""
    if prior is None:
        return None
    done = prior if marker is None else prior.where(F.col(marker).isNotNull())
    return done.select(*keys).distinct()


def anti_join(df: DataFrame, done: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose ``keys`` (nulls equal) are not in ``done``."""
    return df if done is None else match_keys(df, done, keys, "left_anti")


def match_keys(df: DataFrame, done: DataFrame, keys: Sequence[str], how: str = "left_semi") -> DataFrame:
    """Join ``df`` to a table of ``keys``, nulls equal; the other columns of both are kept."""
    d = done.withColumnsRenamed({k: f"_k_{k}" for k in keys})
    cond = None
    for k in keys:
        term = df[k].eqNullSafe(d[f"_k_{k}"])
        cond = term if cond is None else cond & term
    return df.join(d, cond, how).drop(*[f"_k_{k}" for k in keys])


def pending_rows(df: DataFrame, prior: DataFrame | None, keys: Sequence[str] = KEY,
                 marker: str | None = None) -> DataFrame:
    """Rows whose key has no stored row with a non-null ``marker``.

    An edited text under a stored key is not pending.  With no stored
    table, every row is pending.  The comparison is null-safe, so a null
    ``applicant_id`` matches a stored null.
    """
    return anti_join(df, stored_keys(prior, keys, marker), keys)


def pending_changed(df: DataFrame, prior: DataFrame | None, keys: Sequence[str] = KEY,
                    marker: str | None = None, text_hash: str = "text_hash") -> DataFrame:
    """Rows whose key *and text hash* have no stored row with a non-null marker,
    so an edited answer is computed again."""
    return pending_rows(df, prior, [*keys, text_hash], marker)


def pending_matrix_rows(df: DataFrame, matrix: DataFrame | None, version: str,
                        keys: Sequence[str] = ("question_id", "id")) -> DataFrame:
    """Rows with no stored vector of ``version``, for every group at once."""
    if matrix is None:
        return df
    done = matrix.where(F.col("version") == version).select(*keys).distinct()
    return anti_join(df, keys_to_match(done, MAX_BROADCAST_KEYS), list(keys))


def reconciliation_audit(source: DataFrame, prior: DataFrame | None, pending: DataFrame,
                         keys: Sequence[str] = KEY, marker: str | None = None,
                         group: str = "question_id", min_rows: int = 11) -> DataFrame:
    """Per group: source, stored and pending row counts, and whether they balance.

    ``prior_rows`` counts distinct stored rows with a non-null marker whose
    key is in the source.  The three counts come from one tagged union and
    a single aggregation, so the audit costs one job.  ``gate_passed`` is
    true when the total pending rows reach ``min_rows``.
    """
    parts = [source.select(group).withColumn("_t", F.lit("s")),
             pending.select(group).withColumn("_t", F.lit("p"))]
    if prior is not None:
        done = prior if marker is None else prior.where(F.col(marker).isNotNull())
        done = done.distinct()
        src_keys = source.select(*keys).distinct()
        cond = None
        for k in keys:
            term = done[k].eqNullSafe(src_keys[k])
            cond = term if cond is None else cond & term
        in_source = done.join(src_keys, cond, "left_semi")
        parts.append(in_source.select(group).withColumn("_t", F.lit("r")))
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    counts = tagged.groupBy(group).agg(
        F.count_if(F.col("_t") == "s").alias("source_rows"),
        F.count_if(F.col("_t") == "r").alias("prior_rows"),
        F.count_if(F.col("_t") == "p").alias("pending_rows"))
    counts = counts.join(source.select(group).distinct(), group, "left_semi")
    total = F.sum("pending_rows").over(Window.partitionBy())
    return (counts.withColumn("balanced", F.col("pending_rows") == F.col("source_rows") - F.col("prior_rows"))
            .withColumn("gate_passed", total >= min_rows)
            .select(group, "source_rows", "prior_rows", "pending_rows", "balanced", "gate_passed"))


def gate(pending_count: int, min_rows: int = 11) -> bool:
    """An incremental run computes only when at least ``min_rows`` rows are pending."""
    return pending_count >= min_rows
