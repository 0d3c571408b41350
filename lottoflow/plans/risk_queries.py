"""Problem-play risk queries over a folder of tables, each as ``fn(spark, tables_dir)``.

The ``*_SQL`` constants state the same results in plain SQL over views named
after the tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lottoflow.functions.scalars import level_of_name, parse_utc_seconds
from lottoflow.operators import metrics as M
from lottoflow.operators import registry as R
from lottoflow.operators import risk as K
from lottoflow.operators import streaks
from lottoflow.plans import risk_jobs as J
from lottoflow.session import output_dir
from lottoflow.sources.tables import read_table


def _info(spark, d):
    return read_table(spark, d, "player_info")


def _index(spark, d):
    return read_table(spark, d, "player_index")


def _log(spark, d):
    return read_table(spark, d, "risk_results")


def _labelled(spark: SparkSession, d: str, seed: int = 0) -> DataFrame:
    return J.label_players(_info(spark, d), _index(spark, d), seed)


_FEATS = ", ".join(K.FEATURES)


def _level_sql(f: str) -> str:
    t1, t2, t3 = K.FEATURE_CUTS[f]
    v = f"COALESCE({f}, 0.0)"
    return f"CASE WHEN {v} <= {t1} THEN 0 WHEN {v} <= {t2} THEN 1 WHEN {v} <= {t3} THEN 2 ELSE 3 END"


_JOINED = f"""
WITH joined AS (
  SELECT i.account, i.gender, i.citytype, i.provinceid, i.provincename, i.cityname, x.age,
         {", ".join("x." + f for f in K.FEATURES)}
  FROM player_info i JOIN player_index x
    ON i.account = x.account AND i.gender = x.gender AND i.citytype = x.citytype
)"""

PLAYER_PROFILE_JOIN_SQL = _JOINED + f"""
SELECT account, gender, citytype, provinceid, provincename, cityname, age, {_FEATS} FROM joined"""


def player_profile_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player location info joined to behaviour features on account, gender and city type."""
    return K.profile_join(_info(spark, tables_dir), _index(spark, tables_dir))


PLAYER_FEATURE_LEVELS_SQL = "SELECT account, " + ", ".join(
    f"{_level_sql(f)} AS {f}_level" for f in K.FEATURES) + " FROM player_index"


def player_feature_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level 0-3 of each behaviour feature of every player."""
    return K.feature_levels(_index(spark, tables_dir))


_LABELLED = _JOINED + f"""
, filled AS (
  SELECT account, age, gender, provinceid, provincename, cityname, citytype,
         {", ".join(f"COALESCE({f}, 0.0) AS {f}" for f in K.FEATURES)}
  FROM joined
), labelled AS (
  SELECT account, age, gender, provinceid, provincename, cityname, citytype, {_FEATS},
    CAST(list_extract([{", ".join(_level_sql(f) for f in K.FEATURES)}],
      CAST((('0x' || substr(md5('0|' || account), 1, 8))::BIGINT % 11) + 1 AS INTEGER)) AS INTEGER) AS label
  FROM filled
)"""

RISK_LABEL_BUILD_SQL = _LABELLED + """
SELECT * FROM labelled"""


def risk_label_build(spark: SparkSession, tables_dir: str, seed: int = 0, out_dir: str | None = None) -> DataFrame:
    """Label every player and overwrite the training table; returns the stored rows."""
    path = out_dir or output_dir(spark, "risk_training", tables_dir)
    J.write_training_table(_labelled(spark, tables_dir, seed), path)
    return spark.read.parquet(path).select(*K.LABELLED_COLUMNS)


RISK_LABEL_MAX_RULE_SQL = _JOINED + """
SELECT account, greatest(""" + ", ".join(_level_sql(f) for f in K.FEATURES) + """) AS label FROM joined"""


def risk_label_max_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alternative label: the highest level over the eleven features."""
    return K.max_rule_labels(K.profile_join(_info(spark, tables_dir), _index(spark, tables_dir)))


_SPLIT = _LABELLED + """
, split AS (
  SELECT account, CASE WHEN ('0x' || substr(md5('0|split|' || account), 1, 8))::BIGINT < 0.7 * 4294967296
         THEN 'train' ELSE 'test' END AS split FROM labelled
)"""

RISK_TRAIN_SPLIT_SQL = _SPLIT + """
SELECT account, split FROM split"""


def risk_train_split(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Seeded 70/30 split of labelled players by account hash."""
    return K.train_split(_labelled(spark, tables_dir, seed), seed)


GENDER_FREQUENCY_INDEX_SQL = _LABELLED + """
SELECT gender, COUNT(*) AS frequency,
       CAST(row_number() OVER (ORDER BY COUNT(*) DESC, gender) - 1 AS DOUBLE) AS gender_index
FROM labelled GROUP BY gender"""


def gender_frequency_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender values indexed by frequency among labelled players."""
    return K.gender_frequency_index(_labelled(spark, tables_dir))


def risk_feature_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The thirteen model inputs min-max scaled with ranges from training rows only."""
    return J.scaled_model_inputs(_labelled(spark, tables_dir))


RISK_FEATURE_SCALING_SQL = _SPLIT + """
, gi AS (SELECT gender, CAST(row_number() OVER (ORDER BY COUNT(*) DESC, gender) - 1 AS DOUBLE) AS gender_index
         FROM labelled GROUP BY gender)
, x AS (SELECT l.account, s.split, COALESCE(CAST(l.age AS DOUBLE), 0.0) AS age, gi.gender_index, """ + ", ".join(
    "l." + f for f in K.FEATURES) + """
        FROM labelled l JOIN split s USING (account) JOIN gi USING (gender))
, r AS (SELECT """ + ", ".join(f"MIN({c}) AS lo_{c}, MAX({c}) AS hi_{c}" for c in K.MODEL_INPUTS) + """
        FROM x WHERE split = 'train')
SELECT account, split, [""" + ", ".join(
    f"CASE WHEN hi_{c} = lo_{c} THEN 0.5 ELSE (x.{c} - lo_{c}) / (hi_{c} - lo_{c}) END" for c in K.MODEL_INPUTS) + """
] AS scaled FROM x, r"""


# ------------------------------------------------------------------ prediction log

_STREAKS = """
WITH RECURSIVE d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY result_uuid) AS rn FROM risk_results) WHERE rn = 1),
s AS (SELECT *, SUM(CASE WHEN prediction <> '重度沉迷' THEN 1 ELSE 0 END)
        OVER (PARTITION BY account ORDER BY preds_time, result_uuid ROWS UNBOUNDED PRECEDING) AS g FROM d),
streaks AS (SELECT result_uuid, account, provincename, provinceid, prediction, preds_time AS pt,
    CAST(strptime(preds_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS preds_ts,
    CAST(CASE WHEN prediction = '重度沉迷' THEN SUM(CASE WHEN prediction = '重度沉迷' THEN 1 ELSE 0 END)
      OVER (PARTITION BY account, g ORDER BY preds_time, result_uuid ROWS UNBOUNDED PRECEDING) ELSE 0 END AS INTEGER) AS status
  FROM s)"""

STREAK_REPLAY_SQL = _STREAKS + """
SELECT result_uuid, account, provincename, preds_ts AS preds_time, prediction, status FROM streaks"""


def streak_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct prediction with its consecutive-heavy streak count."""
    return K.replay_columns(K.streak_replay(_log(spark, tables_dir)))


RISK_ALERT_ROWS_SQL = _STREAKS + """
SELECT result_uuid, account, provincename, preds_ts AS preds_time, status FROM streaks WHERE status > 2"""


LATEST_STATUS_PER_ACCOUNT_SQL = _STREAKS + """
SELECT account, arg_max(result_uuid, (pt, result_uuid)) AS result_uuid, arg_max(preds_ts, (pt, result_uuid)) AS preds_time,
       arg_max(prediction, (pt, result_uuid)) AS prediction, arg_max(status, (pt, result_uuid)) AS status
FROM streaks GROUP BY account"""


def latest_status_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's latest prediction and current heavy streak."""
    return K.latest_status(K.streak_replay(_log(spark, tables_dir)))


STREAK_INCREMENTAL_UPDATE_SQL = _STREAKS + """
SELECT result_uuid, account, provincename, preds_ts AS preds_time, prediction, status FROM streaks
WHERE substr(pt, 1, 10) = (SELECT MAX(substr(preds_time, 1, 10)) FROM risk_results)"""


def streak_incremental_update(spark: SparkSession, tables_dir: str, day: dt.date | str | None = None,
                              state_dir: str | None = None) -> DataFrame:
    """Streaks for one day from the stored state, reading that day's rows and those written since.

    The state is first brought up to date, which reads only what was appended since the last run.
    """
    state_dir = state_dir or output_dir(spark, "streak_state", tables_dir)
    log = _log(spark, tables_dir)
    day = day or K.latest_day(log)
    streaks.load_log(spark, log, state_dir)
    out = K.streaks_for_day(log, day, streaks.status_before(spark, log, state_dir, day))
    return out.select("result_uuid", "account", "provincename", "preds_time", "prediction", "status")


STREAK_STATE_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT ON (result_uuid) account, prediction, preds_time, preds_time || result_uuid AS key,
    CAST(timezone('UTC', write_time) AS DATE) AS day
  FROM risk_results WHERE try_strptime(preds_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL ORDER BY result_uuid, write_time),
known AS (SELECT b.account, b.day, r.key, r.prediction, r.preds_time, r.day AS written
  FROM (SELECT DISTINCT account, day FROM d) b JOIN d r ON r.account = b.account AND r.day <= b.day),
ends AS (SELECT account, day, max(key) AS last, arg_max(prediction, key) AS prediction, arg_max(preds_time, key) AS pt,
    max(key) FILTER (WHERE prediction <> '重度沉迷') AS calm, max(key) FILTER (WHERE written < day) AS earlier
  FROM known GROUP BY 1, 2)
SELECT e.account, e.day AS state_date, any_value(strptime(e.pt, '%Y-%m-%d %H:%M:%S')) AS preds_time, any_value(e.prediction) AS prediction,
  CAST(COUNT(*) FILTER (WHERE e.calm IS NULL OR k.key > e.calm) AS INTEGER) AS status,
  COUNT(*) FILTER (WHERE k.written = e.day AND k.key < e.earlier) AS late_rows
FROM ends e JOIN known k USING (account, day) GROUP BY 1, 2"""


def streak_state_history(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each account's last prediction and heavy streak as known after every day's appends, late rows included."""
    state_dir = state_dir or output_dir(spark, "streak_state", tables_dir)
    streaks.load_log(spark, _log(spark, tables_dir), state_dir)
    return streaks.history(spark, state_dir).select(
        "account", "state_date", parse_utc_seconds(F.substring("last", 1, 19)).alias("preds_time"), "prediction",
        F.size("heavy").alias("status"), "late_rows")


_LEVELS = """
, latest AS (SELECT MAX(substr(preds_time, 1, 10)) AS day FROM risk_results)
, prov AS (SELECT provincename, MIN(provinceid) AS provinceid FROM risk_results WHERE provincename IS NOT NULL GROUP BY 1)
, lv AS (SELECT provincename,
    COUNT(*) FILTER (WHERE prediction = '正常') AS normalnum, COUNT(*) FILTER (WHERE prediction = '轻度沉迷') AS mildlynum,
    COUNT(*) FILTER (WHERE prediction = '中度沉迷') AS moderatenum, COUNT(*) FILTER (WHERE prediction = '重度沉迷') AS heavynum
  FROM d WHERE substr(preds_time, 1, 10) = (SELECT day FROM latest) GROUP BY 1)
, levels AS (SELECT p.provinceid, p.provincename, COALESCE(normalnum, 0) AS normalnum, COALESCE(mildlynum, 0) AS mildlynum,
    COALESCE(moderatenum, 0) AS moderatenum, COALESCE(heavynum, 0) AS heavynum
  FROM prov p LEFT JOIN lv USING (provincename))"""

PROVINCE_LEVEL_COUNTS_SQL = _STREAKS + _LEVELS + """
SELECT * FROM levels"""


def province_level_counts(spark: SparkSession, tables_dir: str, day: dt.date | str | None = None) -> DataFrame:
    """Per province, one day's predictions per risk level (default: the latest day)."""
    log = _log(spark, tables_dir)
    return K.province_level_counts(log, day or K.latest_day(log))


PROVINCE_ALERT_COUNTS_SQL = _STREAKS + """
SELECT provincename, COUNT(*) FILTER (WHERE status > 2) AS alertnum FROM streaks
WHERE provincename IS NOT NULL GROUP BY 1"""


def province_alert_counts(spark: SparkSession, tables_dir: str, scope: str = "all",
                          day: dt.date | str | None = None) -> DataFrame:
    """Per province, predictions whose heavy streak exceeds two (all days, or one day)."""
    log = _log(spark, tables_dir)
    if scope == "day" and day is None:
        day = K.latest_day(log)
    return K.province_alert_counts(K.streak_replay(log), scope, day)


def province_risk_report(spark: SparkSession, tables_dir: str, day: dt.date | str | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Daily province report (level counts of the day, all-history alerts) written by run date."""
    log = _log(spark, tables_dir)
    day = day or K.latest_day(log)
    return J.run_report(spark, log, day, out_dir or output_dir(spark, "risk_report", tables_dir))


PROVINCE_DAILY_TREND_SQL = _STREAKS + """
SELECT provincename, CAST(substr(pt, 1, 10) AS DATE) AS run_date,
  COUNT(*) FILTER (WHERE prediction = '正常') AS normalnum, COUNT(*) FILTER (WHERE prediction = '轻度沉迷') AS mildlynum,
  COUNT(*) FILTER (WHERE prediction = '中度沉迷') AS moderatenum, COUNT(*) FILTER (WHERE prediction = '重度沉迷') AS heavynum,
  COUNT(*) FILTER (WHERE status > 2) AS alertnum
FROM streaks WHERE provincename IS NOT NULL GROUP BY 1, 2"""


def province_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily level counts and alerts per province over the whole log."""
    return K.province_daily_trend(K.streak_replay(_log(spark, tables_dir)))


ACCOUNT_RANGE_START = 1_000_000

RISK_LEVEL_TRANSITIONS_SQL = """
WITH d AS (
  SELECT account, substr(preds_time, 1, 10) AS day, prediction, provincename,
         row_number() OVER (PARTITION BY account, substr(preds_time, 1, 10)
                            ORDER BY preds_time DESC, result_uuid DESC) AS rn
  FROM risk_results WHERE preds_time IS NOT NULL
), t AS (
  SELECT day, provincename, prediction AS to_level,
         lag(prediction) OVER (PARTITION BY account ORDER BY day) AS from_level,
         lag(day) OVER (PARTITION BY account ORDER BY day) AS prev_day
  FROM d WHERE rn = 1
)
SELECT provincename, CAST(day AS DATE) AS run_date, from_level, to_level, COUNT(*) AS accounts
FROM t WHERE prev_day IS NOT NULL AND provincename IS NOT NULL GROUP BY 1, 2, 3, 4"""


def risk_level_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per province and run day, counts of accounts by (previous level, new level) between an
    account's consecutive scoring runs: how many players escalate, recover or stay."""
    return K.level_transitions(_log(spark, tables_dir))


ACCOUNT_RANGE_SAMPLE_SQL = f"""
SELECT account, gender, citytype, age FROM player_index
WHERE regexp_full_match(account, '[0-9]+')
  AND TRY_CAST(account AS DECIMAL(38,0)) > {ACCOUNT_RANGE_START}
  AND TRY_CAST(account AS DECIMAL(38,0)) < {ACCOUNT_RANGE_START} + 10000"""


def account_range_sample(spark: SparkSession, tables_dir: str, start: int = ACCOUNT_RANGE_START,
                         width: int = 10_000) -> DataFrame:
    """Players whose numeric account lies strictly inside (start, start + width)."""
    return K.account_range_sample(_index(spark, tables_dir), start, width)


MODEL_REGISTRY_SERIALS_SQL = """
SELECT model_record_uuid, model_type,
  'RandomForest||' || strftime(start_time, '%Y%m%d') || CASE WHEN serial < 1000
      THEN lpad(CAST(serial AS VARCHAR), 3, '0') ELSE CAST(serial AS VARCHAR) END AS modelnumber,
  CAST(trunc((epoch_us(end_time) - epoch_us(start_time)) / 1000) AS BIGINT) AS take_time
FROM (SELECT *, row_number() OVER (PARTITION BY model_type, CAST(start_time AS DATE)
                                  ORDER BY start_time, model_record_uuid) AS serial FROM model_registry)"""


def model_registry_serials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily serial model numbers and training durations of registry rows."""
    return R.registry_serials(read_table(spark, tables_dir, "model_registry"))


LATEST_CLASSIFIER_MODEL_SQL = """
SELECT model_record_uuid, start_time, model_file_path FROM model_registry WHERE model_type = '分类模型'
ORDER BY start_time DESC, model_record_uuid DESC LIMIT 1"""


def latest_classifier_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest registered classifier and its saved path."""
    return R.latest_classifier(read_table(spark, tables_dir, "model_registry"))


# ------------------------------------------------------------------ logged predictions against rule labels

def logged_pairs(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """(label, prediction) per account in both the labelled rows and the log, from its latest log row."""
    labelled = _labelled(spark, tables_dir, seed).select("account", "label")
    log = _log(spark, tables_dir)
    latest = log.groupBy("account").agg(F.max_by("prediction", F.struct("preds_time", "result_uuid")).alias("p"))
    return labelled.join(latest, "account").select("label", level_of_name("p").alias("prediction"))


_PAIRS = _LABELLED + """
, lp AS (SELECT account, arg_max(prediction, (preds_time, result_uuid)) AS p FROM risk_results GROUP BY account)
, pairs AS (SELECT l.label, CASE lp.p WHEN '正常' THEN 0 WHEN '轻度沉迷' THEN 1 WHEN '中度沉迷' THEN 2
                                      WHEN '重度沉迷' THEN 3 END AS prediction
            FROM labelled l JOIN lp USING (account))
, cls AS (SELECT * FROM (VALUES (0), (1), (2), (3)) t(class))
, stats AS (SELECT class,
    (SELECT COUNT(*) FROM pairs WHERE label = class AND prediction = class) AS tp,
    (SELECT COUNT(*) FROM pairs WHERE label = class AND prediction IS DISTINCT FROM class) AS fn,
    (SELECT COUNT(*) FROM pairs WHERE label IS DISTINCT FROM class AND prediction = class) AS fp,
    (SELECT COUNT(*) FROM pairs) AS n
  FROM cls)"""

RISK_CONFUSION_COUNTS_SQL = _PAIRS + """
SELECT class, tp, fn, fp, n - tp - fn - fp AS tn FROM stats"""


def risk_confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tp, fn, fp, tn per risk class of logged predictions against rule labels."""
    return M.confusion_counts(logged_pairs(spark, tables_dir), [0, 1, 2, 3])


_SCORES = """
, sc AS (SELECT class, tp, fn, fp, tp + fn AS support,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM stats)
, sc2 AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
          FROM sc)"""

RISK_PREDICTION_AGREEMENT_SQL = _PAIRS + _SCORES + """
, agg AS (SELECT SUM(support) AS n_pairs, SUM(tp) / SUM(support) AS accuracy, AVG(recall) AS macro_recall,
                 AVG(f1) AS macro_f1 FROM sc2 WHERE support > 0)
SELECT n_pairs, accuracy, macro_recall,
  CASE WHEN accuracy + macro_recall > 0 THEN 2 * accuracy * macro_recall / (accuracy + macro_recall) ELSE 0.0 END
    AS accuracy_recall_hmean, macro_f1 FROM agg"""


def risk_prediction_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, macro recall, their harmonic mean and macro F1 of logged predictions."""
    return M.agreement_summary(logged_pairs(spark, tables_dir))


RISK_CLASS_REPORT_SQL = _PAIRS + _SCORES + """
, present AS (SELECT * FROM sc2 WHERE tp + fn + fp > 0)
SELECT CAST(class AS VARCHAR) AS class, precision, recall, f1, support FROM present
UNION ALL
SELECT 'weighted avg', SUM(precision * support) / SUM(support), SUM(recall * support) / SUM(support),
       SUM(f1 * support) / SUM(support), SUM(support) FROM present"""


def risk_class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of logged predictions, plus a weighted row."""
    return M.class_report(logged_pairs(spark, tables_dir))


RISK_LOG_COMPACT_SQL = """
WITH t AS (SELECT *, CAST(try_strptime(preds_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS preds_ts FROM risk_results
           WHERE regexp_full_match(preds_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'))
SELECT arg_max(result_uuid, (write_time, result_uuid)) AS result_uuid,
  arg_max(model_uuid, (write_time, result_uuid)) AS model_uuid, account,
  arg_max(provinceid, (write_time, result_uuid)) AS provinceid,
  arg_max(provincename, (write_time, result_uuid)) AS provincename,
  arg_max(prediction, (write_time, result_uuid)) AS prediction,
  preds_ts, CAST(preds_ts AS DATE) AS run_date, MAX(write_time) AS write_time
FROM t WHERE preds_ts IS NOT NULL GROUP BY account, preds_ts"""


def risk_log_compact(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop repeated appends, quarantine unreadable times, keep the last write per account and time;
    written by run date (a rerun rewrites the same table)."""
    out_dir = out_dir or output_dir(spark, "risk_log_compact", tables_dir)
    compact, bad = K.compact_log(_log(spark, tables_dir))
    from lottoflow.sources import sinks

    sinks.replace_table(compact, os.path.join(out_dir, "log"), ["run_date"])
    sinks.replace_table(bad, os.path.join(out_dir, "quarantine"))
    cols = ["result_uuid", "model_uuid", "account", "provinceid", "provincename", "prediction", "preds_ts",
            "run_date", "write_time"]
    return spark.read.schema(compact.schema).parquet(os.path.join(out_dir, "log")).select(*cols)


# ------------------------------------------------------------------ whole jobs with a model

def _ensure_model(spark: SparkSession, tables_dir: str, out_root: str) -> None:
    registry = J.combined_registry(spark, read_table(spark, tables_dir, "model_registry"),
                                   os.path.join(out_root, "model_registry"))
    if J.load_latest_model(spark, registry) is None:
        labelled = _labelled(spark, tables_dir)
        J.train_and_register(spark, labelled, read_table(spark, tables_dir, "model_registry"),
                             os.path.join(out_root, "models"), os.path.join(out_root, "model_registry"))


def risk_model_train(spark: SparkSession, tables_dir: str, out_root: str | None = None, seed: int = 0) -> DataFrame:
    """Train the forest on labelled players, evaluate on held-out ones, save and register it."""
    out_root = out_root or output_dir(spark, "risk", tables_dir)
    labelled = _labelled(spark, tables_dir, seed)
    return J.train_and_register(spark, labelled, read_table(spark, tables_dir, "model_registry"),
                                os.path.join(out_root, "models"), os.path.join(out_root, "model_registry"), seed)


def risk_scoring_run(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
                     out_root: str | None = None) -> DataFrame:
    """Score every labelled player with the newest model, extend streaks and append the run to the log."""
    out_root = out_root or output_dir(spark, "risk", tables_dir)
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    _ensure_model(spark, tables_dir, out_root)
    registry = J.combined_registry(spark, read_table(spark, tables_dir, "model_registry"),
                                   os.path.join(out_root, "model_registry"))
    return J.run_scoring(spark, _labelled(spark, tables_dir), registry, _log(spark, tables_dir),
                         os.path.join(out_root, "risk_results"), as_of, output_dir(spark, "streak_state", tables_dir))


def risk_daily_cycle(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, retrain: bool = False,
                     out_root: str | None = None) -> DataFrame:
    """Scheduled run: relabel, retrain if asked, score, extend streaks and report the day per province."""
    out_root = out_root or output_dir(spark, "risk", tables_dir)
    as_of = as_of or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return J.daily_cycle(spark, _info(spark, tables_dir), _index(spark, tables_dir),
                         read_table(spark, tables_dir, "model_registry"), _log(spark, tables_dir), out_root, as_of,
                         retrain)
