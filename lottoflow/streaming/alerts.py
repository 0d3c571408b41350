"""Streaming heavy-play alerts that stay correct when log rows arrive late or twice.

Each account's log rows are kept as keyed state, a month at a time, with the
streak at the end of each month. A batch reads and rewrites only the months it
has rows for; a late row goes on into later months only as far as it changes
their streaks. Cost thus follows the arriving rows, not the stored log.

A batch writes the alerts it raised, changed or withdrew under its batch id,
and rewriting a batch id replaces it. The current alert table is the latest
change of each log row, so a restart neither loses nor repeats an alert.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from lottoflow.functions.scalars import HEAVY, parse_utc_seconds
from lottoflow.streaming.totals import BATCH_BYTES, table_stream, use_rocksdb_state

ALERT_COLUMNS = ["result_uuid", "account", "provincename", "preds_time", "status"]
CHANGES = "result_uuid string, account string, provincename string, preds_time string, status int"
MONTH = "rows array<struct<preds_time:string,result_uuid:string,provincename:string,is_heavy:boolean,status:int>>"


def replay_month(rows: list[tuple], status: int) -> tuple[list[tuple], int]:
    """Rows (preds_time, result_uuid, provincename, is_heavy, status) with new statuses, and the streak after them.

    ``rows`` are in order and ``status`` is the streak before them. A row without a prediction has status 0
    and leaves the streak as it is.
    """
    replayed = []
    for *row, is_heavy, _ in rows:
        if is_heavy is not None:
            status = status + 1 if is_heavy else 0
        replayed.append((*row, is_heavy, status if is_heavy else 0))
    return replayed, status


class StreakAlerts(StatefulProcessor):
    """Emits the log rows of an account whose alert was raised, changed or withdrawn by new rows."""

    def __init__(self, above: int) -> None:
        self.above = above

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.months = handle.getMapState("months", "month string", MONTH)
        self.closing = handle.getMapState("closing", "month string", "status int")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        arrived: dict[str, dict[tuple, tuple]] = {}
        for row in rows:
            place = (row.preds_time or "", row.result_uuid or "")
            arrived.setdefault(place[0][:7], {})[place] = (row.preds_time, row.result_uuid, row.provincename, row.is_heavy, 0)
        closing = {month: status for (month,), (status,) in self.closing.iterator()}
        # The streak before a month, now and as it was when the later months were last replayed.
        status = was = 0
        for month in sorted({*closing, *arrived}):
            if month not in arrived and status == was:
                status = was = closing[month]
                continue
            stored = [tuple(row) for row in self.months.getValue((month,))[0]] if month in closing else []
            before = {(row[0] or "", row[1] or ""): row for row in stored}
            # A copy of a stored row changes nothing.
            merged = arrived.get(month, {}) | before
            replayed, status = replay_month([merged[place] for place in sorted(merged)], status)
            if replayed != stored:
                self.months.updateValue((month,), (replayed,))
            if closing.get(month) != status:
                self.closing.updateValue((month,), (status,))
            was = closing.get(month, was)
            for place, row in zip(sorted(merged), replayed):
                old = before[place][4] if place in before else 0
                if row[4] != old and max(row[4], old) > self.above:
                    yield Row(result_uuid=row[1], account=key[0], provincename=row[2], preds_time=row[0], status=row[4])

    def close(self) -> None:
        pass


def run_alert_stream(spark: SparkSession, tables_dir: str, out_dir: str, above: int = 2,
                     batch_bytes: int = BATCH_BYTES) -> None:
    """Process every available log row and bring the alert table up to date.

    An output folder belongs to one ``above``: the stored changes are those that cross it.
    """
    use_rocksdb_state(spark)
    schema = spark.read.parquet(os.path.join(tables_dir, "risk_results.parquet")).schema
    rows = table_stream(spark, tables_dir, "risk_results", schema, batch_bytes).select(
        "account", "preds_time", "result_uuid", "provincename", (F.col("prediction") == HEAVY).alias("is_heavy"))
    changes = rows.groupBy("account").transformWithState(StreakAlerts(above), CHANGES, "Update", "None")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(os.path.join(out_dir, "changes")))

    query = (changes.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", os.path.join(out_dir, "_streak_state"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_alerts(spark: SparkSession, out_dir: str, above: int = 2) -> DataFrame:
    """The log rows whose latest status is above ``above``."""
    changes = spark.read.schema(f"{CHANGES}, batch_id long").parquet(os.path.join(out_dir, "changes"))
    latest = F.max_by(F.struct("account", "provincename", "preds_time", "status"), "batch_id")
    return (changes.groupBy("result_uuid").agg(latest.alias("_latest")).select("result_uuid", "_latest.*")
            .where(F.col("status") > above).withColumn("preds_time", parse_utc_seconds("preds_time")).select(*ALERT_COLUMNS))
