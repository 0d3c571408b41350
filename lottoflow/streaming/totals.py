"""Streaming running totals kept current in a table, exactly once across restarts.

The stream is a stateful ``groupBy`` in update mode: the state store holds one
running (sum, count) per key, so late rows of any age are added to their key
and nothing is dropped (no watermark is set, because the totals must include
every row). Each micro-batch's changed keys are written by ``foreachBatch``
into the change table under their batch id; rewriting a batch id replaces
it, so a batch replayed after a failure cannot count twice. The current
table is the latest change of each key.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lottoflow.sources.tables import path_kind

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Input of one micro-batch.
BATCH_BYTES = 8 << 30


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state off the JVM heap unless the session already chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: StructType,
                 batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Read table ``name`` in ``tables_dir`` as a stream of batches of about ``batch_bytes``, one file at least.

    A table stored as a folder streams its files; a single-file table is
    picked out of the shared folder by name.
    """
    path = os.path.join(tables_dir, f"{name}.parquet")
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if path_kind(spark, path) == "folder":
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def run_totals_stream(rows: DataFrame, keys: Sequence[str], aggs: Sequence[Column], out_dir: str,
                      once: bool = True) -> None:
    """Aggregate the stream by ``keys`` and keep ``out_dir/changes`` up to date; returns when caught up."""
    changes = os.path.join(out_dir, "changes")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(changes))

    agg = rows.groupBy(*keys).agg(*aggs)
    writer = (agg.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", os.path.join(out_dir, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if once:
        query.awaitTermination()


def current_totals(spark: SparkSession, out_dir: str, keys: Sequence[str], values: Sequence[str],
                   schema: StructType) -> DataFrame:
    """The latest value of every key across all written batches."""
    changes = spark.read.schema(schema).parquet(os.path.join(out_dir, "changes"))
    latest = F.max_by(F.struct(*values), "batch_id")
    return changes.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col("_v." + v) for v in values])


def stream_table_totals(spark: SparkSession, tables_dir: str, name: str, out_dir: str,
                        prepare: Callable[[DataFrame], DataFrame], keys: Sequence[str], amount: str) -> DataFrame:
    """Run the stream to the end of the available input and return the current totals table."""
    use_rocksdb_state(spark)
    schema = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet")).schema
    rows = prepare(table_stream(spark, tables_dir, name, schema))
    aggs = [F.sum(amount).alias("total_amount"), F.count(F.lit(1)).alias("row_count")]
    run_totals_stream(rows, keys, aggs, out_dir)
    out_schema = prepare(spark.read.schema(schema).parquet(os.path.join(tables_dir, f"{name}.parquet"))) \
        .groupBy(*keys).agg(*aggs).withColumn("batch_id", F.lit(0).cast("long")).schema
    return current_totals(spark, out_dir, keys, ["total_amount", "row_count"], out_schema)
