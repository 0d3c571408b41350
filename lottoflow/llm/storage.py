"""Intermediate tables on shared storage, and totals that run over a whole sorted table."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lottoflow.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh path below the shared checkpoint folder; nothing exists there yet."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet on shared storage and read it back.

    The stored table cuts the lineage: a lost executor costs a re-read, not a
    recomputation, and several readers share one computation.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def running_start(df: DataFrame, order: list[str], size: str, start: str) -> DataFrame:
    """Add ``start``: the sum of ``size`` over all rows before a row in the global order.

    Rows are dealt out by range and stored with their range number, so each
    range sums on its own and only one total per range reaches the driver.
    ``df`` should hold just the keys and sizes. Ties in ``order`` get an
    arbitrary but consistent order; null sizes count as 0.
    """
    spark = df.sparkSession
    ranges = store(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    totals = ranges.groupBy("_range").agg(F.sum(size).alias("total")).orderBy("_range").collect()
    before, offsets = 0, []
    for row in totals:
        offsets.append((row["_range"], before))
        before += row["total"] or 0
    offsets = spark.createDataFrame(offsets, "_range int, _offset long")
    earlier = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum(size).over(earlier), F.lit(0))
    return (ranges.withColumn("_within", within).join(F.broadcast(offsets), "_range")
            .withColumn(start, F.col("_offset") + F.col("_within")).drop("_range", "_offset", "_within"))


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """At most ``size`` rows, chosen evenly by a hash of ``key`` and in its order; all rows if there are fewer."""
    share = size / max(1, df.count())
    place = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / (1 << 30)
    return df.where(place <= 1.1 * share + 1e-9).orderBy(place, key).limit(size)


def text_or_empty(column: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))
