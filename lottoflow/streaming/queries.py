"""Streaming queries over a folder of tables, each as ``fn(spark, tables_dir)``.

Each runs its stream until the available input is processed and returns the
table the stream keeps current. Running it again resumes from its checkpoint
and only processes new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lottoflow.operators import sales as S
from lottoflow.session import output_dir
from lottoflow.streaming import alerts as A
from lottoflow.streaming import totals as T


def draw_sales_stream_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-draw cell totals kept current as sales rows arrive, late rows included."""
    out_dir = out_dir or output_dir(spark, "draw_sales_stream_totals", tables_dir)
    return T.stream_table_totals(spark, tables_dir, "draw_sales", out_dir, S.valid_draw_rows, list(S.CELL),
                                 "drawsaleamount")


def daily_sales_stream_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily totals per city and game kept current as rows arrive."""
    out_dir = out_dir or output_dir(spark, "daily_sales_stream_totals", tables_dir)
    return T.stream_table_totals(spark, tables_dir, "day_sales", out_dir,
                                 lambda df: df.where(F.col("cityname").isNotNull()),
                                 ["cityname", "gamename", "saletime"], "daysaleamount")


def risk_alert_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      batch_bytes: int = T.BATCH_BYTES) -> DataFrame:
    """Alerts for accounts whose consecutive heavy predictions exceed two, corrected by late rows."""
    out_dir = out_dir or output_dir(spark, "risk_alert_stream", tables_dir)
    A.run_alert_stream(spark, tables_dir, out_dir, batch_bytes=batch_bytes)
    return A.current_alerts(spark, out_dir)
