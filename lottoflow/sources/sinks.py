"""Writers. Every job writes once, so a rerun either replaces its own rows or the whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _gathered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows of a partition folder in few tasks, so that it gets few files; adaptive execution splits a large one."""
    return df.hint("rebalance", *map(F.col, partition_by)) if partition_by else df


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the whole table (the training table, a clean ingest)."""
    writer = _gathered(df, partition_by).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Append rows so that a rerun replaces only the partitions it writes.

    Dynamic partition overwrite makes appends idempotent: running the same
    forecast date or scoring run twice leaves one copy of its rows.
    """
    (_gathered(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Plain append, for logs whose rows carry their own unique ids."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_delimited(df: DataFrame, path: str, sep: str = "|", mode: str = "overwrite") -> None:
    """Headerless delimited text, one line per row."""
    df.write.mode(mode).csv(path, sep=sep, header=False)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows to a database table in batches (one write per job, not per row)."""
    writer = df.write.mode("append").format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
