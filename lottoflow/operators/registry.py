"""Model registry: daily serial numbers, training durations and the newest classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lottoflow.functions.scalars import elapsed_ms, utc_date, utc_text

# Registry values: model type "classifier", algorithm "random forest", run type "automatic run".
CLASSIFIER = "分类模型"
RANDOM_FOREST = "随机森林"
AUTOMATIC_RUN = "自动运行"
SYSTEM_USER = "System"
MODEL_NUMBER_PREFIX = "RandomForest||"


def registry_serials(registry: DataFrame) -> DataFrame:
    """Serial of each run within its model type and UTC start date, the model number and take_time.

    The window is partitioned by (type, day): a day's runs are few, so no
    partition grows with the registry.
    """
    w = Window.partitionBy("model_type", utc_date("start_time")).orderBy("start_time", "model_record_uuid")
    serial = F.row_number().over(w)
    number = F.concat(F.lit(MODEL_NUMBER_PREFIX), utc_text("start_time", "yyyyMMdd"),
                      F.format_string("%03d", serial))
    return registry.select("model_record_uuid", "model_type", number.alias("modelnumber"),
                           elapsed_ms("start_time", "end_time").alias("take_time"))


def latest_classifier(registry: DataFrame) -> DataFrame:
    """The newest classifier run (greatest start_time, then id): one row, or none."""
    return (registry.where(F.col("model_type") == F.lit(CLASSIFIER))
            .orderBy(F.col("start_time").desc(), F.col("model_record_uuid").desc()).limit(1)
            .select("model_record_uuid", "start_time", "model_file_path"))
