"""Sinks: appends, whole-table rebuilds and the keyed incremental merge.

Parquet has no transactions or unique index, so the sinks rely on one writer
and idempotent plans: an append only carries keys absent from the target, and
a merge rewrites whole partitions from a checkpointed frame, never from the
files it is replacing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from monthwise.session import ensure_checkpoint_dir


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet table."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def spread(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Bring rows of one partition together, in several tasks where they are more than one file should hold."""
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> None:
    """Rebuild a Parquet table whole (marts are replaced on every refresh)."""
    out = spread(df, partition_by) if partition_by else df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic overwrite)."""
    (spread(df, partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def merge_lookback(stored: DataFrame, fresh: DataFrame, keys: list[str], order: str = "month",
                   lookback_months: int = 13) -> DataFrame:
    """Rows a keyed incremental refresh writes, in stored-table layout.

    Per entity, ``hi`` is its latest stored ``order`` value.  Fresh rows after
    ``hi - lookback_months`` replace the stored row with the same key or are
    added; an entity absent from the stored table gets all its fresh rows.
    Stored rows without a fresh counterpart stay; older fresh rows are ignored.
    Returns the whole merged table.
    """
    hi = stored.groupBy(*keys).agg(F.max(order).alias("_hi"))
    incoming = (fresh.join(hi, keys, "left")
                .where(F.col("_hi").isNull() | (F.col(order) > F.add_months(F.col("_hi"), -lookback_months)))
                .drop("_hi"))
    kept = stored.join(incoming.select(*keys, order), [*keys, order], "left_anti")
    return kept.unionByName(incoming.select(*stored.columns))


def refresh_partitioned_table(spark: SparkSession, path: str, fresh: DataFrame, keys: list[str],
                              order: str = "month", lookback_months: int = 13,
                              partition_column: str = "year") -> None:
    """Merge ``fresh`` into the table at ``path`` by ``keys`` and ``order``.

    The table is partitioned by ``partition_column`` (the year of ``order``).
    Only partitions holding replaced or added rows are rewritten; the merged
    rows are checkpointed to the shared folder first, so the files being
    replaced are no longer read when the overwrite starts.
    """
    ensure_checkpoint_dir(spark)
    stored = spark.read.parquet(path)
    merged = merge_lookback(stored.drop(partition_column), fresh.drop(partition_column), keys, order,
                            lookback_months)
    hi = stored.groupBy(*keys).agg(F.max(order).alias("_hi"))
    touched = (fresh.join(hi, keys, "left")
               .where(F.col("_hi").isNull() | (F.col(order) > F.add_months(F.col("_hi"), -lookback_months)))
               .select(F.year(order).alias(partition_column)).distinct())
    affected = (merged.withColumn(partition_column, F.year(order))
                .join(touched, partition_column, "left_semi"))
    materialised = affected.checkpoint(eager=True)
    overwrite_partitions(materialised, path, [partition_column])
