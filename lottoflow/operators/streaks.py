"""Stored streak state: what is known of each account's heavy run after every day's appends to the prediction log.

A run of heavy predictions is summarised by three things: the last row, the last row that was not
heavy, and the heavy rows since. Two summaries of one account merge into one in any order and any
number of times, so late and repeated rows need no replay. A summary is as long as the current run;
an account is scored once a scoring run, which bounds it.

``history`` holds the summary of each touched account after each day, in one folder a day.
``snapshots`` holds all accounts' summaries at the start of a month, so that reading the state before
a day costs one snapshot and at most a month of history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lottoflow.functions.scalars import HEAVY, parse_utc_seconds, utc_date
from lottoflow.operators.risk import day_text
from lottoflow.sources import sinks

#: A day before any log.
START = dt.date(1970, 1, 1)
SUMMARY = "account string, last string, prediction string, calm string, heavy array<string>"
HISTORY = f"{SUMMARY}, late_rows bigint, state_date date"
SNAPSHOT = f"{SUMMARY}, before date"


def keyed_rows(log: DataFrame) -> DataFrame:
    """Log rows with ``key``, whose text order is the order by run time, then result id; rows without a real time are left out."""
    return (log.where(parse_utc_seconds("preds_time").isNotNull())
            .select("account", "prediction", "preds_time", F.concat("preds_time", "result_uuid").alias("key"),
                    (F.col("prediction") == HEAVY).alias("is_heavy"), utc_date("write_time").alias("state_date")))


def summarise(rows: DataFrame, *by: str) -> DataFrame:
    """One summary for each account (and further columns ``by``); copies of a row count once."""
    heavy = F.sort_array(F.collect_set(F.when(F.col("is_heavy"), F.col("key"))))
    calm = F.max(F.when(~F.coalesce("is_heavy", F.lit(False)), F.col("key")))
    return (rows.groupBy("account", *by)
            .agg(F.max("key").alias("last"), F.max_by("prediction", "key").alias("prediction"), calm.alias("calm"),
                 heavy.alias("heavy"), F.collect_set("key").alias("keys"))
            .withColumn("heavy", _since(F.col("heavy"), F.col("calm"))))


def _since(heavy: Column, calm: Column) -> Column:
    return F.filter(heavy, lambda key: calm.isNull() | (key > calm))


def _merged(a: Column, b: Column) -> list[Column]:
    """The columns of the summary of all rows behind ``a`` and ``b``."""
    calm = F.greatest(a["calm"], b["calm"])
    newer = a["last"].isNull() | (b["last"] >= a["last"])
    return [F.greatest(a["last"], b["last"]).alias("last"), F.when(newer, b["prediction"]).otherwise(a["prediction"]).alias("prediction"),
            calm.alias("calm"), _since(F.array_union(a["heavy"], b["heavy"]), calm).alias("heavy")]


def merge_batches(state: DataFrame, rows: DataFrame) -> DataFrame:
    """Continue ``state`` (one summary an account) with the batches in ``rows``: one row for each account and state_date."""
    batches = (summarise(rows, "state_date").groupBy("account")
               .agg(F.sort_array(F.collect_list(F.struct("state_date", "last", "prediction", "calm", "heavy", "keys"))).alias("batches")))
    joined = batches.join(state.select("account", F.struct("last", "prediction", "calm", "heavy").alias("state")), "account", "left")
    entry = "struct<last:string,prediction:string,calm:string,heavy:array<string>,late_rows:bigint,state_date:date>"
    blank = "struct<last:string,prediction:string,calm:string,heavy:array<string>>"
    start = F.struct(
        F.coalesce("state", F.struct(*[F.lit(None).cast("string").alias(c) for c in ("last", "prediction", "calm")],
                                     F.array().cast("array<string>").alias("heavy"))).cast(blank).alias("now"),
        F.array().cast(f"array<{entry}>").alias("history"))

    def step(done: Column, batch: Column) -> Column:
        late = F.size(F.filter(batch["keys"], lambda key: key < done["now"]["last"])).cast("long")
        columns = _merged(done["now"], batch)
        after = F.struct(*columns, late.alias("late_rows"), batch["state_date"].alias("state_date")).cast(entry)
        return F.struct(F.struct(*columns).cast(blank).alias("now"), F.concat(done["history"], F.array(after)).alias("history"))

    return joined.select("account", F.inline(F.aggregate("batches", start, step, lambda done: done["history"])))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def history(spark: SparkSession, folder: str) -> DataFrame:
    """All stored summaries, one for each account and day with appends."""
    return _read(spark, f"{folder}/history", HISTORY)


def newest_snapshot(spark: SparkSession, folder: str, day: dt.date) -> tuple[dt.date | None, DataFrame]:
    """The last snapshot taken before ``day`` or at its start, and its date."""
    snapshots = _read(spark, f"{folder}/snapshots", SNAPSHOT).where(F.col("before") <= F.lit(day))
    before = snapshots.agg(F.max("before")).first()[0]
    return before, snapshots.where(F.col("before") == F.lit(before)).drop("before")


def state_before(spark: SparkSession, folder: str, day: dt.date) -> DataFrame:
    """Each account's summary of the rows written before ``day``."""
    before, snapshot = newest_snapshot(spark, folder, day)
    since = history(spark, folder).where((F.col("state_date") < F.lit(day)) & (F.col("state_date") >= F.lit(before or START)))
    columns = ["last", "prediction", "calm", "heavy"]
    everything = snapshot.withColumn("state_date", F.lit(None).cast("date")).unionByName(since.drop("late_rows"))
    newest = F.max_by(F.struct(*columns), F.coalesce("state_date", F.lit(START)))
    return everything.groupBy("account").agg(newest.alias("_newest")).select("account", *[f"_newest.{c}" for c in columns])


def load_log(spark: SparkSession, log: DataFrame, folder: str) -> None:
    """Bring the stored state up to date with ``log``, reading only rows written since the last stored day.

    That day is done again, as it may have been incomplete. Its rows, and those of later days, replace
    what is stored for these days, so a repeated load changes nothing.
    """
    last = history(spark, folder).agg(F.max("state_date")).first()[0]
    rows = keyed_rows(log if last is None else log.where(F.col("write_time") >= F.lit(dt.datetime(last.year, last.month, last.day, tzinfo=dt.timezone.utc))))
    merged = merge_batches(state_before(spark, folder, last or START), rows)
    sinks.replace_partitions(merged, f"{folder}/history", ["state_date"])
    first, newest = history(spark, folder).agg(F.min("state_date"), F.max("state_date")).first()
    if newest is None:
        return
    month = (newest_snapshot(spark, folder, newest)[0] or first).replace(day=1)
    while (month := (month + dt.timedelta(32)).replace(day=1)) <= newest:
        sinks.replace_partitions(state_before(spark, folder, month).withColumn("before", F.lit(month)), f"{folder}/snapshots", ["before"])


def status_before(spark: SparkSession, log: DataFrame, folder: str, moment: dt.datetime | str, other: DataFrame | None = None) -> DataFrame:
    """(account, status) of each account's last row with a run time before ``moment``, from the stored state.

    Of ``log`` only the rows written since the day of ``moment`` are read. Accounts whose stored rows reach
    past the moment, which takes rows written before their run time, are summarised from the log.
    ``other`` holds further log rows that the stored state does not cover.
    """
    text = day_text(moment) if not isinstance(moment, dt.datetime) else moment.strftime("%Y-%m-%d %H:%M:%S")
    day = dt.date.fromisoformat(text[:10])
    state = state_before(spark, folder, day)
    ahead = state.where(F.col("last") >= text).select("account")
    earlier = log.where(F.col("preds_time") < text)
    midnight = F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))
    rows = earlier.where(F.col("write_time") >= midnight)
    if not ahead.isEmpty():
        rows = rows.union(earlier.where(F.col("write_time") < midnight).join(ahead, "account", "left_semi").select(log.columns))
        state = state.join(ahead, "account", "left_anti")
    if other is not None:
        rows = rows.unionByName(other.where(F.col("preds_time") < text), allowMissingColumns=True)
    recent = summarise(keyed_rows(rows)).drop("keys")
    both = state.unionByName(recent).groupBy("account").agg(F.max("calm").alias("calm"), F.array_distinct(F.flatten(F.collect_list("heavy"))).alias("heavy"))
    return both.select("account", F.size(_since(F.col("heavy"), F.col("calm"))).alias("status"))
