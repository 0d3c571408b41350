"""Whole risk jobs: labelling, training and registering the classifier, scoring with streaks, the report.

Each job writes so that a rerun cannot double count:

* the training table is overwritten;
* a trained model gets a new timestamped folder and one registry row;
* a scoring run replaces its own partition of the prediction log (keyed by
  its run time), and reads only log rows strictly before that time, so a
  retried run never extends a streak twice;
* a report replaces its run date's partition.

``daily_cycle`` chains them and records a marker per finished step, so a
restart resumes at the first unfinished step.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import MinMaxScaler, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lottoflow.functions.scalars import HEAVY, level_name, record_id
from lottoflow.operators import metrics as M
from lottoflow.operators import registry as R
from lottoflow.operators import risk as K
from lottoflow.operators import streaks
from lottoflow.sources import sinks
from lottoflow.sources.tables import path_kind

REGISTRY_COLUMNS = ["model_record_uuid", "model_type", "algorithm", "num_trees", "max_depth", "modelnumber",
                    "runtype", "runuser", "start_time", "end_time", "take_time", "model_file_path",
                    "train_rows", "test_rows", "accuracy", "macro_recall", "macro_f1", "accuracy_recall_hmean"]
LOG_COLUMNS = ["result_uuid", "model_uuid", "algorithm", "account", "provinceid", "provincename", "prediction",
               "preds_time", "status", "write_time"]
REPORT_COLUMNS = ["uuid", "run_date", "provinceid", "provincename", "normalnum", "mildlynum", "moderatenum",
                  "heavynum", "alertnum"]


def label_players(info: DataFrame, index: DataFrame, seed: int = 0) -> DataFrame:
    """Labelled training rows: the profile join, missing features as 0 and a seeded rule label."""
    return K.rule_labels(K.profile_join(info, index), seed)


def write_training_table(labelled: DataFrame, path: str) -> None:
    sinks.replace_table(labelled, path)


def scaled_model_inputs(labelled: DataFrame, seed: int = 0) -> DataFrame:
    """account, split and the thirteen inputs min-max scaled with ranges of the training rows only."""
    x = (K.gender_indexer(labelled).transform(labelled).withColumn("split", K.split_name(seed))
         .withColumn("age", F.coalesce(F.col("age").cast("double"), F.lit(0.0))))
    ranges = K.fit_ranges(x.where(F.col("split") == "train"), K.MODEL_INPUTS)
    return x.select("account", "split", K.apply_ranges(K.MODEL_INPUTS, ranges).alias("scaled"))


def risk_pipeline(seed: int = 0, trees: int = 3, depth: int = 4, bins: int = 32) -> list:
    """Stages after the gender indexer: age fill, assembler, min-max scaler and the Gini forest."""
    fill_age = SQLTransformer(statement="SELECT *, COALESCE(CAST(age AS DOUBLE), 0.0) AS age_input FROM __THIS__")
    assemble = VectorAssembler(inputCols=["age_input", "gender_index", *K.FEATURES], outputCol="raw_features",
                               handleInvalid="keep")
    scale = MinMaxScaler(inputCol="raw_features", outputCol="features")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=trees, maxDepth=depth,
                                    maxBins=bins, impurity="gini", featureSubsetStrategy="auto", seed=seed)
    return [fill_age, assemble, scale, forest]


def fit_risk_model(labelled: DataFrame, seed: int = 0, trees: int = 3, depth: int = 4,
                   bins: int = 32) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit indexer on all labelled rows and scaler + forest on the training rows.

    Returns (model, train rows, test rows).
    """
    rows = labelled.withColumn("split", K.split_name(seed))
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    indexer = K.gender_indexer(labelled)
    rest = Pipeline(stages=risk_pipeline(seed, trees, depth, bins)).fit(indexer.transform(train))
    return PipelineModel(stages=[indexer, *rest.stages]), train, test


def evaluate(model: PipelineModel, test: DataFrame) -> DataFrame:
    pred = model.transform(test).select("label", F.col("prediction").cast("int").alias("prediction"))
    return M.agreement_summary(pred)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


REGISTRY_SCHEMA = ("model_record_uuid string, model_type string, algorithm string, num_trees int, max_depth int, "
                   "modelnumber string, runtype string, runuser string, start_time timestamp, end_time timestamp, "
                   "take_time bigint, model_file_path string, train_rows bigint, test_rows bigint, "
                   "accuracy double, macro_recall double, macro_f1 double, accuracy_recall_hmean double")


def combined_registry(spark: SparkSession, base: DataFrame, registry_path: str) -> DataFrame:
    """The given registry plus the rows our own training runs appended."""
    ours = _read_or_empty(spark, registry_path, REGISTRY_SCHEMA)
    return base.unionByName(ours, allowMissingColumns=True)


def train_and_register(spark: SparkSession, labelled: DataFrame, base_registry: DataFrame, models_root: str,
                       registry_path: str, seed: int = 0, trees: int = 3, depth: int = 4, bins: int = 32,
                       run_name: str | None = None) -> DataFrame:
    """Train, evaluate, save under a new folder and append one registry row; return the run's row.

    The folder is named ``run_name``, else after the time.
    """
    start = dt.datetime.now(dt.timezone.utc)
    model, _train, test = fit_risk_model(labelled, seed, trees, depth, bins)
    metrics = evaluate(model, test).first()
    counts = (K.train_split(labelled, seed).agg(F.count_if(F.col("split") == "train").alias("tr"),
                                                F.count_if(F.col("split") == "test").alias("te")).first())
    path = os.path.join(models_root, run_name or start.strftime("%Y%m%d%H%M%S%f"))
    model.write().overwrite().save(path)
    end = dt.datetime.now(dt.timezone.utc)
    new = spark.createDataFrame(
        [(start, end, path, int(counts["tr"]), int(counts["te"]), metrics["accuracy"], metrics["macro_recall"],
          metrics["macro_f1"], metrics["accuracy_recall_hmean"])],
        "start_time timestamp, end_time timestamp, model_file_path string, train_rows bigint, test_rows bigint, "
        "accuracy double, macro_recall double, macro_f1 double, accuracy_recall_hmean double")
    new = new.select(
        record_id("model_file_path").alias("model_record_uuid"), F.lit(R.CLASSIFIER).alias("model_type"),
        F.lit(R.RANDOM_FOREST).alias("algorithm"), F.lit(trees).alias("num_trees"),
        F.lit(depth).alias("max_depth"), F.lit(R.AUTOMATIC_RUN).alias("runtype"),
        F.lit(R.SYSTEM_USER).alias("runuser"), "start_time", "end_time", "model_file_path", "train_rows",
        "test_rows", "accuracy", "macro_recall", "macro_f1", "accuracy_recall_hmean")
    everything = combined_registry(spark, base_registry, registry_path).unionByName(new, allowMissingColumns=True)
    serials = R.registry_serials(everything).select("model_record_uuid", "modelnumber", "take_time")
    row = new.join(serials, "model_record_uuid").select(*REGISTRY_COLUMNS).collect()
    stored = spark.createDataFrame(row, REGISTRY_SCHEMA)
    sinks.append_table(stored, registry_path)
    return stored.select("model_record_uuid", "modelnumber", "num_trees", "max_depth", "train_rows", "test_rows",
                         "accuracy", "macro_recall", "macro_f1", "accuracy_recall_hmean")


# ------------------------------------------------------------------ scoring

LOG_SCHEMA = ("result_uuid string, model_uuid string, algorithm string, account string, provinceid string, "
              "provincename string, prediction string, preds_time string, status int, write_time timestamp")


def combined_log(spark: SparkSession, base_log: DataFrame, log_path: str) -> DataFrame:
    """The given prediction log plus the runs our scoring jobs appended."""
    ours = _read_or_empty(spark, log_path, LOG_SCHEMA)
    return base_log.unionByName(ours.select(*LOG_COLUMNS), allowMissingColumns=True)


def load_latest_model(spark: SparkSession, registry: DataFrame) -> tuple[str, PipelineModel] | None:
    """The newest registered classifier and its saved pipeline, or None when it cannot be loaded."""
    latest = R.latest_classifier(registry).first()
    if latest is None:
        return None
    if path_kind(spark, latest["model_file_path"]) is None:  # the folder is gone, or never was in reach
        return None
    return latest["model_record_uuid"], PipelineModel.load(latest["model_file_path"])


def as_of_text(as_of: dt.datetime) -> str:
    return as_of.strftime("%Y-%m-%d %H:%M:%S")


def score_players(labelled: DataFrame, model: PipelineModel, model_uuid: str, prior: DataFrame,
                  as_of: dt.datetime) -> DataFrame:
    """Predict every labelled player and extend the account's heavy streak in ``prior`` (account, status)."""
    predicted = model.transform(labelled).select(
        "account", "provinceid", "provincename", level_name(F.col("prediction").cast("int")).alias("prediction"))
    status = F.when(F.col("prediction") == F.lit(HEAVY), F.coalesce("_prior", F.lit(0)) + 1).otherwise(F.lit(0))
    return predicted.join(prior.select("account", F.col("status").alias("_prior")), "account", "left").select(
        record_id().alias("result_uuid"), F.lit(model_uuid).alias("model_uuid"),
        F.lit(R.RANDOM_FOREST).alias("algorithm"), "account", "provinceid", "provincename", "prediction",
        F.lit(as_of_text(as_of)).alias("preds_time"), status.cast("int").alias("status"))


def run_scoring(spark: SparkSession, labelled: DataFrame, registry: DataFrame, base_log: DataFrame,
                log_path: str, as_of: dt.datetime, state_dir: str) -> DataFrame:
    """Score with the newest model and write the run as its own log partition; return the stored rows.

    Streaks go on from the stored state of ``base_log`` at ``state_dir``. Runs of this job, which a rerun
    may replace, are not part of that state and are read from ``log_path``.
    """
    found = load_latest_model(spark, registry)
    if found is None:
        raise RuntimeError("no loadable classifier in the registry; train one first")
    model_uuid, model = found
    streaks.load_log(spark, base_log, state_dir)
    prior = streaks.status_before(spark, base_log, state_dir, as_of, _read_or_empty(spark, log_path, LOG_SCHEMA))
    rows = score_players(labelled, model, model_uuid, prior, as_of).withColumn("write_time", F.current_timestamp())
    sinks.replace_partitions(rows.select(*LOG_COLUMNS), log_path, ["preds_time"])
    stored = spark.read.schema(LOG_SCHEMA).parquet(log_path).where(F.col("preds_time") == as_of_text(as_of))
    return stored.select(*[c for c in LOG_COLUMNS if c != "write_time"])


# ------------------------------------------------------------------ province report

def province_report(log: DataFrame, day: dt.date | str) -> DataFrame:
    """Level counts of one run date and all-history alert counts per province."""
    levels = K.province_level_counts(log, day)
    alerts = K.province_alert_counts(K.streak_replay(log), "all")
    out = levels.join(alerts, "provincename", "left")
    return out.select(record_id().alias("uuid"), F.lit(K.day_text(day)).alias("run_date"), "provinceid",
                      "provincename", "normalnum", "mildlynum", "moderatenum", "heavynum",
                      F.coalesce("alertnum", F.lit(0)).cast("long").alias("alertnum"))


REPORT_SCHEMA = ("uuid string, run_date string, provinceid string, provincename string, normalnum bigint, "
                 "mildlynum bigint, moderatenum bigint, heavynum bigint, alertnum bigint")


def run_report(spark: SparkSession, log: DataFrame, day: dt.date | str, report_path: str) -> DataFrame:
    """Write the report as the run date's partition (a rerun replaces it) and return the stored rows."""
    sinks.replace_partitions(province_report(log, day), report_path, ["run_date"])
    return (spark.read.schema(REPORT_SCHEMA).parquet(report_path)
            .where(F.col("run_date") == K.day_text(day)).select(*REPORT_COLUMNS))


# ------------------------------------------------------------------ daily cycle

def _done(spark: SparkSession, marker: str) -> bool:
    try:
        spark.read.parquet(marker)
        return True
    except AnalysisException:
        return False


def _mark(spark: SparkSession, marker: str, step: str) -> None:
    spark.createDataFrame([(step, dt.datetime.now(dt.timezone.utc))], "step string, done_at timestamp") \
        .coalesce(1).write.mode("overwrite").parquet(marker)


def daily_cycle(spark: SparkSession, info: DataFrame, index: DataFrame, base_registry: DataFrame,
                base_log: DataFrame, out_root: str, as_of: dt.datetime, retrain: bool = False,
                seed: int = 0) -> DataFrame:
    """Relabel, optionally retrain, score at ``as_of`` and report its date; resumable step by step.

    Each step writes idempotently and then leaves a marker under the run's
    folder, so a restart skips finished steps and never appends twice.
    """
    run = os.path.join(out_root, "cycle_runs", as_of.strftime("%Y%m%d%H%M%S"))
    training_path = os.path.join(out_root, "risk_training")
    registry_path = os.path.join(out_root, "model_registry")
    log_path = os.path.join(out_root, "risk_results")
    report_path = os.path.join(out_root, "risk_report")
    if not _done(spark, os.path.join(run, "labels")):
        write_training_table(label_players(info, index, seed), training_path)
        _mark(spark, os.path.join(run, "labels"), "labels")
    labelled = spark.read.parquet(training_path)
    registry = combined_registry(spark, base_registry, registry_path)
    if not _done(spark, os.path.join(run, "train")):
        name = f"cycle-{as_of:%Y%m%d%H%M%S}"  # tells a restart that the stopped run had registered its model
        registered = not registry.where(F.col("model_file_path").endswith(f"/{name}")).isEmpty()
        if not registered and (retrain or load_latest_model(spark, registry) is None):
            train_and_register(spark, labelled, base_registry, os.path.join(out_root, "models"), registry_path,
                               seed, run_name=name)
        _mark(spark, os.path.join(run, "train"), "train")
    registry = combined_registry(spark, base_registry, registry_path)
    if not _done(spark, os.path.join(run, "score")):
        run_scoring(spark, labelled, registry, base_log, log_path, as_of, os.path.join(out_root, "streak_state"))
        _mark(spark, os.path.join(run, "score"), "score")
    log = combined_log(spark, base_log, log_path)
    report = run_report(spark, log, as_of.date(), report_path)
    _mark(spark, os.path.join(run, "report"), "report")
    return report
