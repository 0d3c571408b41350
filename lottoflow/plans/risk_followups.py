"""What follows from the prediction log: whom to contact, whom scoring leaves out, and what a new model changed.

Each query is ``fn(spark, tables_dir)``; its result in plain SQL stands above it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lottoflow.functions.scalars import LEVEL_NAMES, parse_utc_seconds
from lottoflow.operators import outlook
from lottoflow.operators import risk as K
from lottoflow.session import output_dir
from lottoflow.sources import sinks
from lottoflow.sources.tables import read_table

#: A run of more heavy predictions than this raises an alert.
ALERT_LIMIT = 2
SHARES = ["normal_share", "mild_share", "moderate_share", "heavy_share"]


def _timed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows with a real run time."""
    return read_table(spark, tables_dir, "risk_results").where(parse_utc_seconds("preds_time").isNotNull())


_STREAKS = """
WITH d AS (SELECT DISTINCT ON (result_uuid) *, strptime(preds_time, '%Y-%m-%d %H:%M:%S') AS ts, preds_time || result_uuid AS key
  FROM risk_results WHERE try_strptime(preds_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
s AS (SELECT *, COUNT(*) FILTER (WHERE prediction <> '重度沉迷') OVER (PARTITION BY account ORDER BY key) AS g FROM d),
lasts AS (SELECT account, arg_max(prediction, key) AS last_prediction, arg_max(g, key) AS g, max(ts) AS last_time,
    COUNT(*) AS predictions FROM s GROUP BY 1),
runs AS (SELECT l.account, last_prediction, last_time, predictions,
    CAST(COUNT(*) FILTER (WHERE prediction = '重度沉迷') AS INTEGER) AS status, min(ts) FILTER (WHERE prediction = '重度沉迷') AS since
  FROM lasts l JOIN s USING (account, g) GROUP BY 1, 2, 3, 4)"""

_HEAVY_FEATURES = ", ".join(f"CASE WHEN COALESCE({f}, 0) > {cuts[2]} THEN '{f}' END" for f, cuts in K.FEATURE_CUTS.items())

RISK_OUTREACH_LIST_SQL = _STREAKS + f"""
SELECT r.account, i.provincename, i.cityname, i.citytype, r.status, r.since, r.last_time, x.heavy_features
FROM runs r LEFT JOIN player_info i USING (account)
LEFT JOIN (SELECT account, list_filter([{_HEAVY_FEATURES}], lambda f: f IS NOT NULL) AS heavy_features FROM player_index) x USING (account)
WHERE r.status > 2"""


def risk_outreach_list(spark: SparkSession, tables_dir: str, limit: int = ALERT_LIMIT) -> DataFrame:
    """Players whose current heavy run exceeds the alert limit, where they live, and which behaviours are heavy.

    Players missing from a player table stay on the list with nulls.
    """
    order = F.struct("_pt_text", "result_uuid")
    current = (K.streak_replay(_timed_log(spark, tables_dir)).groupBy("account")
               .agg(F.max_by("status", order).alias("status"), F.max("preds_time").alias("last_time"),
                    F.max(F.when(F.col("status") == 1, F.col("preds_time"))).alias("since"))
               .where(F.col("status") > limit))
    levels = K.feature_levels(read_table(spark, tables_dir, "player_index"))
    heavy = F.array_compact(F.array(*[F.when(F.col(f"{f}_level") == 3, F.lit(f)) for f in K.FEATURES]))
    homes = read_table(spark, tables_dir, "player_info").select("account", "provincename", "cityname", "citytype")
    return (current.join(homes, "account", "left").join(levels.select("account", heavy.alias("heavy_features")), "account", "left")
            .select("account", "provincename", "cityname", "citytype", "status", "since", "last_time", "heavy_features"))


PLAYER_JOIN_AUDIT_SQL = _STREAKS + """,
pairs AS (SELECT COALESCE(i.account, x.account) AS account, bool_or(i.account IS NOT NULL) AS info, bool_or(x.account IS NOT NULL) AS idx,
    bool_or(COALESCE(i.gender = x.gender, false)) AS gender,
    bool_or(COALESCE(i.gender = x.gender AND i.citytype = x.citytype, false)) AS joined
  FROM player_info i FULL JOIN player_index x ON i.account = x.account GROUP BY 1)
SELECT COALESCE(p.account, r.account) AS account,
  CASE WHEN NOT COALESCE(info, false) THEN 'no_info' WHEN NOT idx THEN 'no_index' WHEN NOT gender THEN 'gender' ELSE 'citytype' END AS reason,
  COALESCE(predictions, 0) AS predictions, last_prediction, status
FROM pairs p FULL JOIN runs r ON p.account = r.account WHERE NOT COALESCE(joined, false)"""


def player_join_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that the profile join leaves out, the first reason that applies, and their last risk level on record."""
    info = read_table(spark, tables_dir, "player_info").select("account", F.col("gender").alias("g"), F.col("citytype").alias("c"), F.lit(True).alias("info"))
    index = read_table(spark, tables_dir, "player_index").select("account", "gender", "citytype", F.lit(True).alias("idx"))
    same_gender = F.coalesce(F.col("g") == F.col("gender"), F.lit(False))
    same_city = F.coalesce(F.col("c") == F.col("citytype"), F.lit(False))
    pairs = (info.join(index, "account", "full").groupBy("account")
             .agg(F.max("info").alias("info"), F.max("idx").alias("idx"), F.max(same_gender).alias("same_gender"),
                  F.max(same_gender & same_city).alias("joined")))
    replayed = K.streak_replay(_timed_log(spark, tables_dir))
    order = F.struct("_pt_text", "result_uuid")
    record = replayed.groupBy("account").agg(F.count("*").alias("predictions"), F.max_by("prediction", order).alias("last_prediction"),
                                             F.max_by("status", order).alias("status"))
    reason = (F.when(F.col("info").isNull(), "no_info").when(F.col("idx").isNull(), "no_index")
              .when(~F.col("same_gender"), "gender").otherwise("citytype"))
    return (pairs.join(record, "account", "full").where(~F.coalesce("joined", F.lit(False)))
            .select("account", reason.alias("reason"), F.coalesce("predictions", F.lit(0)).cast("long").alias("predictions"), "last_prediction", "status"))


RISK_MODEL_CHANGEOVER_SQL = """
WITH d AS (SELECT DISTINCT ON (result_uuid) *, preds_time || result_uuid AS key FROM risk_results
  WHERE try_strptime(preds_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
m AS (SELECT model_uuid, strptime(min(preds_time), '%Y-%m-%d %H:%M:%S') AS first_run, COUNT(*) AS predictions,
    avg(CAST(prediction = '正常' AS INT)) AS normal_share, avg(CAST(prediction = '轻度沉迷' AS INT)) AS mild_share,
    avg(CAST(prediction = '中度沉迷' AS INT)) AS moderate_share, avg(CAST(prediction = '重度沉迷' AS INT)) AS heavy_share
  FROM d GROUP BY 1),
o AS (SELECT *, lag(model_uuid) OVER w AS previous_model, (abs(normal_share - lag(normal_share) OVER w) + abs(mild_share - lag(mild_share) OVER w)
    + abs(moderate_share - lag(moderate_share) OVER w) + abs(heavy_share - lag(heavy_share) OVER w)) / 2 AS level_shift
  FROM m WINDOW w AS (ORDER BY first_run, model_uuid)),
a AS (SELECT model_uuid, account, arg_min(prediction, key) AS first_p, arg_max(prediction, key) AS last_p FROM d GROUP BY 1, 2),
c AS (SELECT o.model_uuid, COUNT(*) AS common_accounts, avg(CAST(n.first_p <> p.last_p AS INT)) AS changed_share
  FROM o JOIN a n ON n.model_uuid = o.model_uuid JOIN a p ON p.model_uuid = o.previous_model AND p.account = n.account GROUP BY 1)
SELECT o.model_uuid, r.start_time AS trained_at, first_run, predictions, normal_share, mild_share, moderate_share, heavy_share, previous_model,
  level_shift, CASE WHEN previous_model IS NOT NULL THEN COALESCE(common_accounts, 0) END AS common_accounts, changed_share
FROM o LEFT JOIN c USING (model_uuid) LEFT JOIN model_registry r ON r.model_record_uuid = o.model_uuid"""


def risk_model_changeover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each model's level shares beside its predecessor's, and how many shared accounts it judges differently.

    The log is reduced to one row for each model and account first; only one row a model is put in order.
    """
    rows = _timed_log(spark, tables_dir).dropDuplicates(["result_uuid"])
    order = F.struct("preds_time", "result_uuid")
    judged = rows.groupBy("model_uuid", "account").agg(
        F.min("preds_time").alias("first_run"), F.count("*").alias("n"), F.min_by("prediction", order).alias("first_level"),
        F.max_by("prediction", order).alias("last_level"),
        *[F.count_if(F.col("prediction") == name).alias(share) for name, share in zip(LEVEL_NAMES, SHARES)])
    models = judged.groupBy("model_uuid").agg(F.min("first_run").alias("first_run"), F.sum("n").alias("predictions"),
                                              *[(F.sum(share) / F.sum("n")).alias(share) for share in SHARES])
    in_turn = Window.orderBy("first_run", "model_uuid")
    shift = sum((F.abs(F.col(share) - F.lag(share).over(in_turn)) for share in SHARES), F.lit(0.0)) / 2
    models = models.select("*", F.lag("model_uuid").over(in_turn).alias("previous_model"), shift.alias("level_shift"))
    before = judged.select(F.col("model_uuid").alias("previous_model"), "account", "last_level")
    common = (judged.join(models.select("model_uuid", "previous_model"), "model_uuid").select("model_uuid", "previous_model", "account", "first_level")
              .join(before, ["previous_model", "account"]).groupBy("model_uuid")
              .agg(F.count("*").alias("common_accounts"), F.avg((F.col("first_level") != F.col("last_level")).cast("int")).alias("changed_share")))
    trained = read_table(spark, tables_dir, "model_registry").select(F.col("model_record_uuid").alias("model_uuid"), F.col("start_time").alias("trained_at"))
    return models.join(common, "model_uuid", "left").join(trained, "model_uuid", "left").select(
        "model_uuid", "trained_at", parse_utc_seconds("first_run").alias("first_run"), "predictions", *SHARES, "previous_model", "level_shift",
        F.when(F.col("previous_model").isNotNull(), F.coalesce("common_accounts", F.lit(0))).cast("long").alias("common_accounts"), "changed_share")


RISK_MONEY_SHARE_SQL = """
WITH a AS (SELECT account, arg_max(provinceid, preds_time || result_uuid) AS provinceid, arg_max(prediction, preds_time || result_uuid) AS prediction
  FROM risk_results WHERE try_strptime(preds_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL GROUP BY 1),
g AS (SELECT provinceid, prediction, COUNT(*) AS players, sum(CASE WHEN isnan(avgdailymoney) THEN 0 ELSE COALESCE(avgdailymoney, 0) END) AS daily_money
  FROM a LEFT JOIN player_index USING (account) GROUP BY 1, 2)
SELECT *, players / sum(players) OVER w AS player_share, daily_money / NULLIF(sum(daily_money) OVER w, 0) AS money_share
FROM g WINDOW w AS (PARTITION BY provinceid)"""


def risk_money_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each province's daily stakes comes from players at each risk level, by their latest prediction."""
    last = _timed_log(spark, tables_dir).groupBy("account").agg(
        F.max_by(F.struct("provinceid", "prediction"), F.struct("preds_time", "result_uuid")).alias("last"))
    stakes = read_table(spark, tables_dir, "player_index").select("account", F.nanvl("avgdailymoney", F.lit(0.0)).alias("money"))
    levels = last.join(stakes, "account", "left").groupBy("last.provinceid", "last.prediction").agg(
        F.count("*").alias("players"), F.sum(F.coalesce("money", F.lit(0.0))).alias("daily_money"))
    province = Window.partitionBy("provinceid")
    money = F.sum("daily_money").over(province)
    return levels.select("provinceid", "prediction", "players", "daily_money", (F.col("players") / F.sum("players").over(province)).alias("player_share"),
                         F.when(money != 0, F.col("daily_money") / money).alias("money_share"))


HEAVY_SPELL_SURVIVAL_SQL = _STREAKS + """,
h AS (SELECT s.account, s.g, COUNT(*) AS length, arg_min(provinceid, key) AS provinceid, max(s.ts) = any_value(last_time) AND s.g = any_value(l.g) AS running
  FROM s JOIN lasts l USING (account) WHERE prediction = '重度沉迷' GROUP BY 1, 2),
n AS (SELECT provinceid, unnest(range(1, max(length) + 1)) AS n FROM h GROUP BY 1),
c AS (SELECT n.provinceid, CAST(n AS INTEGER) AS n, COUNT(*) AS at_risk, COUNT(*) FILTER (WHERE length = n AND NOT running) AS ended_spells,
    COUNT(*) FILTER (WHERE length = n AND running) AS open_spells
  FROM n JOIN h ON h.provinceid = n.provinceid AND length >= n GROUP BY 1, 2)
SELECT *, product(1 - ended_spells / at_risk) OVER (PARTITION BY provinceid ORDER BY n) AS survival FROM c"""


def heavy_spell_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per province, the share of heavy spells that outlast each number of predictions; running spells count as far as they got."""
    return outlook.spell_survival(outlook.heavy_spells(outlook.numbered_rows(K.streak_replay(_timed_log(spark, tables_dir)))))


#: The forecast's rows without the model's estimate.
BELOW_ALERT_LIMIT_SQL = _STREAKS + "SELECT account, last_time, status FROM runs WHERE status <= 2"


def risk_alert_forecast(spark: SparkSession, tables_dir: str, limit: int = ALERT_LIMIT, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """For every player not over the alert limit, the chance of passing it within the next seven predictions.

    The model learns from the accounts of the training split and is saved below ``models``; how well it does on the
    other accounts is added to the table ``evaluations``. Without any row to learn from, the chance is null.
    """
    out_dir = out_dir or output_dir(spark, "risk_alert_forecast", tables_dir)
    numbered = outlook.numbered_rows(K.streak_replay(_timed_log(spark, tables_dir)))
    rows = outlook.with_player_levels(outlook.alert_rows(numbered, limit), read_table(spark, tables_dir, "player_index"))
    rows = rows.withColumn("split", K.split_name(seed))
    sinks.replace_table(rows, os.path.join(out_dir, "rows"))
    rows = spark.read.schema(rows.schema).parquet(os.path.join(out_dir, "rows"))
    last = rows.where(F.col("position") == F.col("total"))
    known = rows.where(F.col("alert").isNotNull())
    train = known.where(F.col("split") == "train")
    if train.isEmpty():
        return last.select("account", F.col("preds_time").alias("last_time"), "status", F.lit(None).cast("double").alias("probability"))
    model = outlook.fit_alert_model(train)
    fitted_at = dt.datetime.now(dt.timezone.utc)
    path = os.path.join(out_dir, "models", fitted_at.strftime("%Y%m%d%H%M%S%f"))
    model.save(path)
    quality = outlook.alert_model_quality(model, known.where(F.col("split") == "test"))
    sinks.append_table(spark.createDataFrame([(path, fitted_at, *quality)], "model_path string, fitted_at timestamp, rows long, alert_share double, squared_error double, roc_area double"),
                       os.path.join(out_dir, "evaluations"))
    return outlook.alert_probability(model, last).select("account", F.col("preds_time").alias("last_time"), "status", F.col("chance").alias("probability"))
