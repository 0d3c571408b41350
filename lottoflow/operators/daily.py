"""Day-sales operators: daily totals and a sliding-window one-day-ahead backtest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CITY, GAME, DAY = "cityname", "gamename", "saletime"


def daily_totals(day_sales: DataFrame) -> DataFrame:
    """Exact sum of non-null amounts and row count per (city, game, day); null-city rows ignored."""
    return (day_sales.where(F.col(CITY).isNotNull()).groupBy(CITY, GAME, DAY)
            .agg(F.sum("daysaleamount").alias("total_amount"), F.count(F.lit(1)).alias("row_count")))


def daily_backtest(day_sales: DataFrame, start: dt.date | None = None, end: dt.date | None = None,
                   window: int = 7) -> DataFrame:
    """For every pair and day t in [start, end]: the drift forecast from days t-window..t-1 and the actual.

    Days without rows count as 0. Only the needed date range of daily totals
    is read (the filter reaches the Parquet scan); the spine of pairs x days is
    built by exploding a date sequence onto each pair, without a join.
    """
    if end is None:
        end = day_sales.agg(F.max(DAY)).first()[0] or dt.date(1970, 1, 31)  # any date serves an empty table
    if start is None:
        start = end - dt.timedelta(days=29)
    lo = start - dt.timedelta(days=window)
    pairs = day_sales.where(F.col(CITY).isNotNull()).select(CITY, GAME).distinct()
    spine = pairs.select(CITY, GAME, F.explode(F.sequence(F.lit(start), F.lit(end))).alias("saledate"))
    totals = (day_sales.where(F.col(CITY).isNotNull() & (F.col(DAY) >= F.lit(lo)) & (F.col(DAY) <= F.lit(end)))
              .groupBy(CITY, GAME, DAY).agg(F.sum("daysaleamount").cast("double").alias("_t")))
    # Each daily total is needed at offsets 0 (actual), 1 (newest point) and window (oldest point).
    needed = totals.select(CITY, GAME, F.explode(F.array(F.lit(0), F.lit(1), F.lit(window))).alias("_o"),
                           DAY, "_t").withColumn("saledate", F.date_add(F.col(DAY), F.col("_o")))
    picked = (needed.where((F.col("saledate") >= F.lit(start)) & (F.col("saledate") <= F.lit(end)))
              .groupBy(CITY, GAME, "saledate")
              .agg(*[F.max(F.when(F.col("_o") == o, F.col("_t"))).alias(f"_x{o}") for o in (0, 1, window)]))
    out = spine.join(picked, [CITY, GAME, "saledate"], "left")
    newest = F.coalesce(F.col("_x1"), F.lit(0.0))
    oldest = F.coalesce(F.col(f"_x{window}"), F.lit(0.0))
    return out.select(CITY, GAME, "saledate",
                      (newest + (newest - oldest) / F.lit(float(window - 1))).alias("forecast_value"),
                      F.coalesce(F.col("_x0"), F.lit(0.0)).alias("true_value"))
