"""How heavy play goes on: unbroken heavy spells, how long they last, and the chance that an account soon needs an alert.

All of it starts from a replayed prediction log (``risk.streak_replay``), whose rows are numbered within
their account day by day. A very active account is then worked on in parts, never whole in one task.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lottoflow.functions.scalars import level_of_name
from lottoflow.operators import risk as K


def numbered_rows(replayed: DataFrame) -> DataFrame:
    """Adds each row's ``position`` in its account, from 1, and the account's number of rows, ``total``."""
    day_counts = replayed.groupBy("account", "_day").agg(F.count("*").alias("_rows"))
    by_day = Window.partitionBy("account").orderBy("_day")
    days = day_counts.select("account", "_day", F.sum("_rows").over(by_day).alias("_through"), "_rows",
                             F.sum("_rows").over(Window.partitionBy("account")).alias("total"))
    in_day = Window.partitionBy("account", "_day").orderBy("_pt_text", "result_uuid")
    return (replayed.withColumn("_nth", F.row_number().over(in_day)).join(days, ["account", "_day"])
            .withColumn("position", F.col("_through") - F.col("_rows") + F.col("_nth")).drop("_through", "_rows", "_nth"))


def heavy_spells(numbered: DataFrame) -> DataFrame:
    """Every unbroken series of heavy predictions: its length, the province of its first row, and whether it has ended."""
    return numbered.where(F.col("status") > 0).groupBy("account", (F.col("position") - F.col("status")).alias("_before")).agg(
        F.min_by("provinceid", "status").alias("provinceid"), F.max("status").alias("length"),
        (F.max("position") < F.max("total")).alias("ended"))


def spell_survival(spells: DataFrame) -> DataFrame:
    """Per province and number of predictions n, the estimated share of heavy spells that last longer than n.

    This is the Kaplan-Meier estimate: a spell still running counts as at risk up to its present length.
    """
    counts = spells.groupBy("provinceid", "length").agg(F.count_if("ended").alias("_ended"), F.count_if(~F.col("ended")).alias("_open"))
    by_length = Window.partitionBy("provinceid").orderBy("length")
    counts = counts.withColumn("_shorter", F.lag("length", 1, 0).over(by_length))
    steps = counts.withColumn("n", F.explode(F.sequence(F.col("_shorter") + 1, F.col("length"))))
    here = F.col("n") == F.col("length")
    steps = steps.select("provinceid", "n", F.when(here, F.col("_ended")).otherwise(0).alias("ended_spells"), F.when(here, F.col("_open")).otherwise(0).alias("open_spells"))
    longer = Window.partitionBy("provinceid").orderBy(F.desc("n"))
    steps = steps.withColumn("at_risk", F.sum(F.col("ended_spells") + F.col("open_spells")).over(longer))
    lasting = F.product(1 - F.col("ended_spells") / F.col("at_risk")).over(Window.partitionBy("provinceid").orderBy("n"))
    return steps.select("provinceid", "n", "at_risk", "ended_spells", "open_spells", lasting.alias("survival"))


#: What the log up to a row says: the streak, the level, and the levels of the last seven rows.
LOG_INPUTS = ["streak_1", "streak_2", "level_1", "level_2", "recent_level", "recent_heavy", "recent_rows"]
PLAYER_INPUTS = [f"{f}_level" for f in K.FEATURES]


def alert_rows(numbered: DataFrame, limit: int = 2, ahead: int = 7, part: int = 1000) -> DataFrame:
    """Rows not over the alert limit, with what was known then and whether one of the next ``ahead`` rows passes it.

    ``alert`` is null where fewer rows follow. An account's rows are dealt out in parts of ``part`` rows, each with
    copies of its neighbours' nearest rows, so that every row sees the same surroundings as in the whole history.
    """
    own = F.floor((F.col("position") - 1) / part)
    offset = (F.col("position") - 1) % part
    parts = F.array_compact(F.array(own, F.when(offset < ahead, own - 1), F.when(offset >= part - ahead, own + 1)))
    spread = numbered.withColumn("_own", own).withColumn("_part", F.explode(parts)).withColumn("_level", level_of_name("prediction"))
    near = Window.partitionBy("account", "_part").orderBy("position")
    past, future = near.rowsBetween(1 - ahead, 0), near.rowsBetween(1, ahead)
    rows = spread.select(
        "account", "preds_time", "status", "position", "total", "_own", "_part",
        *[(F.col("status") == n).cast("double").alias(f"streak_{n}") for n in (1, 2)],
        *[F.coalesce(F.col("_level") == n, F.lit(False)).cast("double").alias(f"level_{n}") for n in (1, 2)],
        F.coalesce(F.avg("_level").over(past), F.lit(0.0)).alias("recent_level"),
        F.avg((F.col("status") > 0).cast("double")).over(past).alias("recent_heavy"),
        F.count("*").over(past).cast("double").alias("recent_rows"),
        F.when(F.col("position") + ahead <= F.col("total"), (F.max("status").over(future) > limit).cast("double")).alias("alert"))
    return rows.where((F.col("_own") == F.col("_part")) & (F.col("status") <= limit)).drop("_own", "_part")


def with_player_levels(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Adds the account's behaviour levels; accounts without behaviour data stay, with level 0."""
    return rows.join(K.feature_levels(index), "account", "left").fillna(0, PLAYER_INPUTS)


def fit_alert_model(rows: DataFrame) -> PipelineModel:
    """Logistic regression of ``alert`` on the log and player inputs."""
    assemble = VectorAssembler(inputCols=LOG_INPUTS + PLAYER_INPUTS, outputCol="features")
    return Pipeline(stages=[assemble, LogisticRegression(labelCol="alert", regParam=1e-4, maxIter=50)]).fit(rows)


def alert_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """The rows with the model's estimate as ``chance``, from 0 to 1."""
    return model.transform(rows).withColumn("chance", vector_to_array("probability")[1])


def alert_model_quality(model: PipelineModel, rows: DataFrame) -> tuple[int, float | None, float | None, float | None]:
    """Number of rows, share of alerts, mean squared error of the estimates, and area under the ROC curve.

    The area is None unless there are rows with and without an alert.
    """
    judged = alert_probability(model, rows)
    n, rate, error = judged.agg(F.count("*"), F.avg("alert"), F.avg((F.col("chance") - F.col("alert")) ** 2)).first()
    area = BinaryClassificationEvaluator(labelCol="alert").evaluate(judged) if n and 0 < rate < 1 else None
    return n, rate, error, area
