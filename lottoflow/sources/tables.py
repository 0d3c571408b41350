"""Readers for the operator's tables: Parquet folders, JDBC databases and delimited text."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``tables_dir`` (a ``name.parquet`` file or folder)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table. Column pruning and filter pushdown happen at the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``folder``, ``file`` or None if nothing is there, asked of the path's own file system (any URI Spark reads)."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = at.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(at):
        return None
    return "folder" if store.getFileStatus(at).isDirectory() else "file"


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Scan a database table, split into ``num_partitions`` range reads when a numeric column is given.

    Without a partition column a JDBC read is one task, so large tables should
    always name one.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def read_jdbc_query(spark: SparkSession, url: str, sql: str, properties: dict | None = None) -> DataFrame:
    """The result of SQL that the database runs itself (for sums it can compute near the data)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A text file as one ``value`` row per line."""
    return spark.read.text(path)


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = "|") -> DataFrame:
    """Headerless delimited text, as written by ``sinks.write_delimited``."""
    return spark.read.csv(path, schema=schema, sep=sep, header=False)
