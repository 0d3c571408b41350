"""Problem-play risk operators: rule labels, splits, scaling inputs, heavy-play streaks and province counts.

Streaks are the one sequential computation. ``streak_replay`` runs it as a
two-level prefix scan so that no single account's history has to sit in one
task: statuses are first computed inside (account, run day) chunks, each
chunk is summarised by one row, and a scan over those small summaries gives
the streak carried into each chunk.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lottoflow.functions.scalars import HEAVY, LEVEL_NAMES, key_hash, parse_utc_seconds, threshold_level

# The eleven behaviour features, in label-pick order, with their level cut points (t1, t2, t3).
FEATURE_CUTS = {
    "avgdailyvisit": (2.1, 2.2, 2.3),
    "avgdailyvisittime": (400, 450, 500),
    "ratioofvisitwith3page": (0.13, 0.17, 0.21),
    "avgdailyvisitsatworktime": (0.09, 0.12, 0.15),
    "avgdailyvisitsatofftime": (0.27, 0.31, 0.37),
    "avgdailymoney": (2300, 2900, 3400),
    "avgweekvisitsatofftime": (1.4, 1.7, 2),
    "maxdailymoney": (12000, 16000, 20000),
    "avgbetmultiple": (32, 37, 40),
    "maxbetmultiple": (98, 99, 99),
    "avgweekbuycount": (7.8, 13, 14.5),
}
FEATURES = list(FEATURE_CUTS)
JOIN_KEYS = ["account", "gender", "citytype"]
LABELLED_COLUMNS = ["account", "age", "gender", "provinceid", "provincename", "cityname", "citytype",
                    *FEATURES, "label"]
MODEL_INPUTS = ["age", "gender_index", *FEATURES]


def profile_join(info: DataFrame, index: DataFrame) -> DataFrame:
    """Inner join of location info and behaviour features on account, gender and city type.

    Both sides are keyed by account and large, so this is a shuffle (sort-merge)
    join on the keys; null keys never match.
    """
    i = info.select(*JOIN_KEYS, "provinceid", "provincename", "cityname")
    x = index.select(*JOIN_KEYS, "age", *FEATURES)
    return i.join(x, JOIN_KEYS, "inner").select(*JOIN_KEYS, "provinceid", "provincename", "cityname", "age",
                                                *FEATURES)


def feature_levels(df: DataFrame) -> DataFrame:
    """Level 0-3 of every feature (null counts as 0), as ``<feature>_level``."""
    return df.select("account", *[threshold_level(f, FEATURE_CUTS[f]).alias(f"{f}_level") for f in FEATURES])


def _levels_array() -> Column:
    return F.array(*[threshold_level(f, FEATURE_CUTS[f]) for f in FEATURES])


def rule_labels(joined: DataFrame, seed: int = 0) -> DataFrame:
    """Label every joined player with the level of one feature picked by a seeded hash of the account.

    Missing features become 0.0 first; age stays as stored.
    """
    filled = joined.fillna(0.0, subset=FEATURES)
    pick = F.pmod(key_hash(F.lit(f"{seed}|"), F.col("account")), F.lit(len(FEATURES)))
    label = F.element_at(_levels_array(), (pick + 1).cast("int")).cast("int")
    return filled.select(*[c for c in LABELLED_COLUMNS if c != "label"], label.alias("label"))


def max_rule_labels(joined: DataFrame) -> DataFrame:
    """Alternative label: the highest level over all eleven features."""
    return joined.select("account", F.array_max(_levels_array()).cast("int").alias("label"))


def split_name(seed: int = 0, train_fraction: float = 0.7) -> Column:
    """'train' or 'test' from a seeded hash of the account alone: repeatable under any partitioning."""
    h = key_hash(F.lit(f"{seed}|split|"), F.col("account"))
    return F.when(h < F.lit(train_fraction * 2 ** 32), "train").otherwise("test")


def train_split(labelled: DataFrame, seed: int = 0, train_fraction: float = 0.7) -> DataFrame:
    """(account, split) of every labelled player."""
    return labelled.select("account", split_name(seed, train_fraction).alias("split"))


def gender_frequency_index(labelled: DataFrame) -> DataFrame:
    """Gender values by frequency, most frequent first (ties by value); index as a double.

    The ranking window runs over the few distinct values only, after the count.
    """
    counts = labelled.groupBy("gender").agg(F.count(F.lit(1)).alias("frequency"))
    w = Window.orderBy(F.col("frequency").desc(), F.col("gender").asc())
    return counts.select("gender", "frequency", (F.row_number().over(w) - 1).cast("double").alias("gender_index"))


def gender_indexer(labelled: DataFrame) -> StringIndexerModel:
    """Gives each gender the index of :func:`gender_frequency_index`, row by row and without a join."""
    return StringIndexer(inputCol="gender", outputCol="gender_index", stringOrderType="frequencyDesc",
                         handleInvalid="keep").fit(labelled)


def fit_ranges(train_rows: DataFrame, cols: list[str]) -> list[tuple[float, float]]:
    """Minimum and maximum of each column over the training rows (one small aggregate)."""
    row = train_rows.agg(*[F.min(c).cast("double") for c in cols], *[F.max(c).cast("double") for c in cols]).first()
    n = len(cols)
    return [(row[i], row[n + i]) for i in range(n)]


def apply_ranges(cols: list[str], ranges: list[tuple[float, float]], constant: float = 0.5) -> Column:
    """Array of (x - min)/(max - min) per column; ``constant`` where max = min."""
    out = []
    for c, (lo, hi) in zip(cols, ranges):
        x = F.col(c).cast("double")
        if lo is None or hi is None or hi == lo:
            out.append(F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(constant)))
        else:
            out.append((x - F.lit(lo)) / F.lit(hi - lo))
    return F.array(*out)


# ------------------------------------------------------------------ prediction log and streaks

def log_rows(results: DataFrame) -> DataFrame:
    """The prediction log with run day and heavy flag; repeated appends are dropped later, per chunk."""
    return results.select(
        "result_uuid", "account", "provincename", "provinceid", "prediction",
        F.col("preds_time").alias("_pt_text"),
        parse_utc_seconds("preds_time").alias("preds_time"),
        F.substring("preds_time", 1, 10).alias("_day"),
        (F.col("prediction") == F.lit(HEAVY)).alias("_heavy"))


def _chunk_statuses(rows: DataFrame) -> DataFrame:
    """Dedupe by result id and compute the streak inside each (account, day) chunk.

    Every window here is partitioned by (account, day) or finer, so the rows
    are shuffled once.
    """
    # One shuffle on (account, day); every window below is clustered by those keys or finer.
    rows = rows.repartition("account", "_day")
    chunk = Window.partitionBy("account", "_day")
    copies = Window.partitionBy("account", "_day", "result_uuid").orderBy("result_uuid")
    rows = rows.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") == 1).drop("_copy")
    ordered = chunk.orderBy("_pt_text", "result_uuid")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (rows.withColumn("_rn", F.row_number().over(ordered))
            .withColumn("_heavy_cum", F.sum(F.col("_heavy").cast("int")).over(running)))
    reset_cum = F.max(F.when(~F.col("_heavy"), F.col("_heavy_cum"))).over(running)
    return rows.withColumn("_local", F.when(F.col("_heavy"), F.col("_heavy_cum") - F.coalesce(reset_cum, F.lit(0)))
                           .otherwise(F.lit(0)))


def _chunk_carry(chunked: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Streak carried into each (account, day) chunk from the chunks before it (and a prior state)."""
    summary = chunked.groupBy("account", "_day").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.col("_heavy").cast("int")).alias("_all_heavy"),
        F.max_by("_local", "_rn").alias("_trailing"))
    w = Window.partitionBy("account").orderBy("_day")
    incl = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = w.rowsBetween(Window.unboundedPreceding, -1)
    heavy_n = F.when(F.col("_all_heavy") == 1, F.col("_n")).otherwise(F.lit(0))
    summary = summary.withColumn("_cum", F.sum(heavy_n).over(incl))
    base = F.when(F.col("_all_heavy") == 0, F.col("_trailing") - F.col("_cum"))
    summary = summary.withColumn("_base", base)
    start = F.lit(0) if prior is None else F.coalesce(F.col("_prior"), F.lit(0))
    if prior is not None:
        summary = summary.join(prior.select("account", F.col("status").alias("_prior")), "account", "left")
    last_base = F.last("_base", ignorenulls=True).over(excl)
    cum_before = F.coalesce(F.sum(heavy_n).over(excl), F.lit(0))
    carry = F.when(last_base.isNull(), start + cum_before).otherwise(last_base + cum_before)
    return summary.select("account", "_day", carry.cast("int").alias("_carry"))


def streak_replay(results: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Every distinct prediction with its consecutive-heavy streak (status).

    Status is the previous row's status + 1 on a heavy prediction, else 0,
    per account in (preds_time, result_uuid) order; gaps between runs do not
    reset it. ``prior`` optionally gives each account's status before the
    first row (default 0), which makes the replay incremental.
    """
    chunked = _chunk_statuses(log_rows(results))
    carry = _chunk_carry(chunked, prior)
    joined = chunked.join(carry, ["account", "_day"], "left")
    leading = F.col("_heavy") & (F.col("_local") == F.col("_rn"))
    status = F.col("_local") + F.when(leading, F.col("_carry")).otherwise(F.lit(0))
    return joined.select("result_uuid", "account", "provincename", "provinceid", "preds_time", "prediction",
                         status.cast("int").alias("status"), "_pt_text", "_day")


def replay_columns(replayed: DataFrame) -> DataFrame:
    return replayed.select("result_uuid", "account", "provincename", "preds_time", "prediction", "status")


def latest_status(replayed: DataFrame) -> DataFrame:
    """Each account's latest prediction (greatest preds_time, then result id) and its current streak."""
    latest = F.max_by(F.struct("result_uuid", "preds_time", "prediction", "status"),
                      F.struct("_pt_text", "result_uuid"))
    return replayed.groupBy("account").agg(latest.alias("_l")).select(
        "account", "_l.result_uuid", "_l.preds_time", "_l.prediction", "_l.status")


def day_text(day: dt.date | str) -> str:
    return day.isoformat() if isinstance(day, dt.date) else str(day)


def latest_day(results: DataFrame) -> str:
    """Date of the latest preds_time in the log, as yyyy-MM-dd."""
    return results.agg(F.max(F.substring("preds_time", 1, 10))).first()[0]


def streaks_for_day(results: DataFrame, day: dt.date | str, prior_state: DataFrame) -> DataFrame:
    """Statuses of one day's rows from each account's prior status, without replaying older rows.

    ``prior_state`` holds (account, status) as of the end of the previous
    day; only the day's rows are read (the preds_time prefix filter reaches
    the Parquet scan).
    """
    day_rows = results.where(F.col("preds_time").startswith(day_text(day)))
    return streak_replay(day_rows, prior_state)


def prior_state(results: DataFrame, day: dt.date | str) -> DataFrame:
    """(account, status) of each account's last row before ``day``."""
    before = results.where(F.col("preds_time") < F.lit(day_text(day)))
    return latest_status(streak_replay(before)).select("account", "status")


_LEVEL_COLS = ["normalnum", "mildlynum", "moderatenum", "heavynum"]


def _dedup(results: DataFrame) -> DataFrame:
    return results.dropDuplicates(["result_uuid"])


def province_level_counts(results: DataFrame, day: dt.date | str) -> DataFrame:
    """Per province in the whole log, the day's predictions per level; provinceid is the smallest seen."""
    provinces = (results.where(F.col("provincename").isNotNull()).groupBy("provincename")
                 .agg(F.min("provinceid").alias("provinceid")))
    on_day = _dedup(results.where(F.col("preds_time").startswith(day_text(day))))
    counts = on_day.where(F.col("provincename").isNotNull()).groupBy("provincename").agg(
        *[F.count_if(F.col("prediction") == F.lit(name)).alias(c) for name, c in zip(LEVEL_NAMES, _LEVEL_COLS)])
    return (provinces.join(counts, "provincename", "left")
            .select("provinceid", "provincename", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                                    for c in _LEVEL_COLS]))


def province_alert_counts(replayed: DataFrame, scope: str = "all", day: dt.date | str | None = None,
                          above: int = 2) -> DataFrame:
    """Per province, predictions whose streak exceeds ``above``: over all days, or on ``day`` only."""
    alert = F.col("status") > above
    if scope == "day":
        alert = alert & (F.col("_day") == F.lit(day_text(day)))
    elif scope != "all":
        raise ValueError("scope is 'all' or 'day'")
    return (replayed.where(F.col("provincename").isNotNull()).groupBy("provincename")
            .agg(F.count_if(alert).cast("long").alias("alertnum")))


def province_daily_trend(replayed: DataFrame, above: int = 2) -> DataFrame:
    """Per province and run date: level counts and rows whose streak exceeds ``above``."""
    return (replayed.where(F.col("provincename").isNotNull())
            .groupBy("provincename", F.to_date("_day").alias("run_date"))
            .agg(*[F.count_if(F.col("prediction") == F.lit(n)).cast("long").alias(c)
                   for n, c in zip(LEVEL_NAMES, _LEVEL_COLS)],
                 F.count_if(F.col("status") > above).cast("long").alias("alertnum")))


def level_transitions(results: DataFrame) -> DataFrame:
    """Per province and run day, accounts moving from one risk level to another since their previous run.

    Each account's runs are first collapsed to one prediction per day (the
    latest by preds_time, then result id) with a partial aggregate, so repeated
    appends and a very active account are combined before the shuffle and an
    account's window holds at most one row per run day. ``from_level`` is the
    account's prediction on its previous scored day, whatever the gap; staying
    on a level counts as a transition to itself. The province is the one of
    the later run.
    """
    runs = (results.where(F.col("preds_time").isNotNull())
            .groupBy("account", F.substring("preds_time", 1, 10).alias("_day"))
            .agg(F.max_by(F.struct("prediction", "provincename"),
                          F.struct("preds_time", "result_uuid")).alias("_r")))
    w = Window.partitionBy("account").orderBy("_day")
    moved = runs.select(
        "_day", F.col("_r.provincename").alias("provincename"),
        F.lag("_r.prediction").over(w).alias("from_level"), F.col("_r.prediction").alias("to_level"),
        F.lag("_day").over(w).isNotNull().alias("_has_prev"))
    return (moved.where(F.col("_has_prev") & F.col("provincename").isNotNull())
            .groupBy("provincename", F.to_date("_day").alias("run_date"), "from_level", "to_level")
            .agg(F.count(F.lit(1)).alias("accounts")))


def account_range_sample(index: DataFrame, start: int, width: int = 10_000) -> DataFrame:
    """Players whose all-digit account lies strictly between start and start + width."""
    acct = F.col("account")
    num = F.when(acct.rlike("^[0-9]+$"), acct.try_cast("decimal(38,0)"))
    return index.where((num > F.lit(start)) & (num < F.lit(start + width))).select(
        "account", "gender", "citytype", "age")


def compact_log(results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(compacted log, quarantined rows).

    Rows with unreadable preds_time are quarantined. Repeated appends collapse
    and, per (account, preds_time), the row written last wins (ties to the
    greatest result id): one aggregation, one shuffle.
    """
    ts = parse_utc_seconds("preds_time")
    tagged = results.withColumn("preds_ts", ts)
    bad = tagged.where(F.col("preds_ts").isNull()).drop("preds_ts").withColumn(
        "reason", F.lit("bad_preds_time"))
    good = tagged.where(F.col("preds_ts").isNotNull())
    keep = F.max_by(F.struct("result_uuid", "model_uuid", "provinceid", "provincename", "prediction", "write_time"),
                    F.struct("write_time", "result_uuid"))
    compact = good.groupBy("account", "preds_ts").agg(keep.alias("_k")).select(
        "_k.result_uuid", "_k.model_uuid", "account", "_k.provinceid", "_k.provincename", "_k.prediction",
        "preds_ts", F.to_date(F.to_utc_timestamp("preds_ts", F.current_timezone())).alias("run_date"),
        "_k.write_time")
    return compact, bad

