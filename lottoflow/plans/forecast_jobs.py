"""Whole draw-sales forecast jobs: one lazy plan for every city, game and target draw, one write.

Three forecasters share the same cells, grid and lags:

* ``sgd``: three lags, raw-row mean filling, gradient trend through the origin;
* ``arima10``: ten lags, mean-of-totals filling, ARIMA(0,1,0) with constant;
* ``arima3``: three lags, constant filling and truncation, ARIMA(0,1,0), half-up cents.

As in the original jobs the lag window is read newest first (y1 is the
latest draw). Each job appends to its table by partition, so rerunning the
same run date or targets replaces those rows instead of adding copies.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lottoflow.functions.scalars import record_id
from lottoflow.operators import sales as S
from lottoflow.operators import timeseries as TS
from lottoflow.sources import sinks


def _prepared(sales: DataFrame, targets: Sequence[int] | None):
    valid = S.valid_draw_rows(sales)
    cells = S.cell_totals(valid)
    grid = S.forecast_grid(valid, targets)
    return valid, cells, grid


def sgd_forecasts(sales: DataFrame, targets: Sequence[int] | None = None) -> DataFrame:
    """(city, game, drawnum, forecast_amount) of the three-lag gradient trend."""
    _, cells, grid = _prepared(sales, targets)
    pair, city = S.row_means(cells)
    lagged = S.filled_lags(grid, cells, 3, pair, city)
    return lagged.select(*S.CELL, TS.sgd_trend(F.col("y")).alias("forecast_amount"))


def arima_ten_forecasts(sales: DataFrame, targets: Sequence[int] | None = None) -> DataFrame:
    """(city, game, drawnum, forecast_amount) of the ten-lag drift forecast, unrounded."""
    _, cells, grid = _prepared(sales, targets)
    pair, city = S.total_means(cells)
    lagged = S.filled_lags(grid, cells, 10, pair, city)
    return lagged.select(*S.CELL, TS.drift_newest_first(F.col("y"), 10).alias("forecast_amount"))


def arima_three_forecasts(sales: DataFrame, targets: Sequence[int] | None = None) -> DataFrame:
    """(city, game, drawnum, forecast_amount) of the three-lag drift with constant filling, half-up cents."""
    _, cells, grid = _prepared(sales, targets)
    lags = S.lag_history(grid, cells, 3)
    y = TS.constant_filled(F.col("lags"))
    return lags.select(*S.CELL, F.round(TS.drift_newest_first(y, 3), 2).alias("forecast_amount"))


def linear_trend_forecasts(sales: DataFrame, targets: Sequence[int] | None = None, at: float = 8.0) -> DataFrame:
    """Least-squares line on the constant-filled last three totals, read at ``at``."""
    _, cells, grid = _prepared(sales, targets)
    lags = S.lag_history(grid, cells, 3)
    filled = F.transform(F.col("lags"), lambda v, i: F.when(v.isNull() | (v == 0),
                                                            F.element_at(F.array(*[F.lit(c) for c in TS.CONSTANT_FILL]),
                                                                         i + 1)).otherwise(v))
    return lags.select(*S.CELL, TS.linear_trend(filled, at).alias("forecast_amount"))


def _with_actuals_and_ids(forecasts: DataFrame, sales: DataFrame) -> DataFrame:
    valid = S.valid_draw_rows(sales)
    cells = S.cell_totals(valid)
    out = S.attach_actuals(forecasts, cells)
    return out.join(S.dimension_ids(valid), list(S.PAIR), "left")


def sgd_job_rows(sales: DataFrame, targets: Sequence[int] | None, run_date: dt.date) -> DataFrame:
    """Rows of the sales forecast table for one run of the gradient-trend job."""
    out = _with_actuals_and_ids(sgd_forecasts(sales, targets), sales)
    return _forecast_table_rows(out, run_date)


def arima_three_job_rows(sales: DataFrame, targets: Sequence[int] | None, run_date: dt.date) -> DataFrame:
    """Rows of the test forecast table for one run of the three-lag ARIMA job."""
    out = _with_actuals_and_ids(arima_three_forecasts(sales, targets), sales)
    return _forecast_table_rows(out, run_date)


def _forecast_table_rows(out: DataFrame, run_date: dt.date) -> DataFrame:
    return out.select(
        record_id().alias("uuid"), F.col(S.DRAW).cast("int").alias(S.DRAW),
        F.lit(run_date.isoformat()).alias("preds_time"), "provincename", "provinceid", S.CITY, "cityid",
        S.GAME, "gameid", F.lit("draw").alias("period"),
        F.col("forecast_amount").cast("double").alias("forecast_amount"),
        F.col("true_amount").cast("double").alias("true_amount"))


def arima_ten_job_rows(sales: DataFrame, targets: Sequence[int] | None) -> DataFrame:
    """Rows of the ARIMA forecast table: lotterynum, names, game id, forecast and actual."""
    out = _with_actuals_and_ids(arima_ten_forecasts(sales, targets), sales)
    return out.select(F.col(S.DRAW).cast("int").alias("lotterynum"), S.CITY, S.GAME, "gameid",
                      F.col("forecast_amount").cast("double").alias("forecast_amount"), "true_amount")


def run_dated_forecast_job(spark: SparkSession, rows: DataFrame, table_path: str, run_date: dt.date) -> DataFrame:
    """Write one run's rows into the table partitioned by ``preds_time`` and return them as stored.

    Reading back what was written keeps the random row ids stable for the caller.
    """
    sinks.replace_partitions(rows, table_path, ["preds_time"])
    stored = spark.read.schema(rows.schema).parquet(table_path).where(F.col("preds_time") == run_date.isoformat())
    return stored.select(*rows.columns)


def run_arima_ten_job(spark: SparkSession, sales: DataFrame, table_path: str,
                      targets: Sequence[int] | None = None) -> DataFrame:
    """Write the ten-lag ARIMA rows partitioned by game and target; a rerun replaces those targets."""
    rows = arima_ten_job_rows(sales, targets)
    sinks.replace_partitions(rows, table_path, [S.GAME, "lotterynum"])
    stored = spark.read.schema(rows.schema).parquet(table_path)
    keys = S.target_table(S.valid_draw_rows(sales), targets).withColumnRenamed(S.DRAW, "lotterynum")
    return stored.join(keys, [S.GAME, "lotterynum"], "left_semi").select(*rows.columns)


def forecast_errors(sales: DataFrame, targets: Sequence[int] | None = None) -> DataFrame:
    """MAE, bias and MAPE of the three forecasters per game over the same grid cells."""
    valid = S.valid_draw_rows(sales)
    cells = S.cell_totals(valid)
    parts = [
        sgd_forecasts(sales, targets).withColumn("method", F.lit("sgd3")),
        arima_ten_forecasts(sales, targets).withColumn("method", F.lit("arima10")),
        arima_three_forecasts(sales, targets).withColumn("method", F.lit("arima3")),
    ]
    allf = parts[0].unionByName(parts[1]).unionByName(parts[2])
    allf = S.attach_actuals(allf, cells)
    err = F.col("forecast_amount") - F.col("true_amount")
    return allf.groupBy("method", S.GAME).agg(
        F.count(F.lit(1)).alias("n_cells"), F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias"),
        F.avg(F.when(F.col("true_amount") != 0, F.abs(err) / F.col("true_amount"))).alias("mape"))


def rolling_backtest(sales: DataFrame) -> DataFrame:
    """Forecast every cell with a total from the three draw numbers before it, using only earlier draws.

    Range frames on the draw number give the lags and the past-only means in
    one sort per series; no future total leaks into a forecast.
    """
    from pyspark.sql import Window

    cells = S.cell_totals(S.valid_draw_rows(sales))
    pts = cells.select(*S.CELL, F.col("total_amount").cast("double").alias("t"))
    by_pair = Window.partitionBy(*S.PAIR).orderBy(S.DRAW)
    by_city = Window.partitionBy(S.CITY).orderBy(S.DRAW)
    before = (Window.unboundedPreceding, -1)
    out = pts.select(
        *S.CELL, "t",
        *[F.max("t").over(by_pair.rangeBetween(-k, -k)).alias(f"_y{k}") for k in (1, 2, 3)],
        F.avg("t").over(by_pair.rangeBetween(*before)).alias("_pm"),
    )
    city_means = (pts.where(F.col("t").isNotNull()).groupBy(S.CITY, S.DRAW)
                  .agg(F.sum("t").alias("_s"), F.count(F.lit(1)).alias("_c")))
    city_means = city_means.select(
        S.CITY, S.DRAW,
        (F.sum("_s").over(by_city.rowsBetween(*before)) / F.sum("_c").over(by_city.rowsBetween(*before)))
        .alias("_cm"))
    out = out.where(F.col("t").isNotNull()).join(city_means, [S.CITY, S.DRAW], "left")
    fill = F.coalesce(F.col("_pm"), F.col("_cm"), F.lit(0.0))
    y1, y3 = F.coalesce("_y1", fill), F.coalesce("_y3", fill)
    fc = y1 + (y1 - y3) / F.lit(2.0)
    return out.select(*S.CELL, fc.alias("forecast_amount"), F.col("t").alias("true_amount"),
                      F.abs(fc - F.col("t")).alias("abs_error"))


METHODS = ("sgd3", "arima10", "arima3")


def method_backtest(sales: DataFrame) -> DataFrame:
    """Every cell with a total, forecast by each of the three job forecasters from earlier draws only.

    Rows are (city, game, drawnum, method, forecast_amount, true_amount, abs_error)
    for the methods ``sgd3`` (gradient trend on three lags), ``arima10`` (drift
    over ten lags) and ``arima3`` (drift over three constant-filled lags). Gaps
    are filled the way each job fills them, from past-only means: the mean raw
    amount for the gradient trend, the mean cell total for the ten-lag drift,
    each per series and else per city, else 0. Range frames on the draw number
    give all ten lags and the running means in one sort per series; the city
    means take one sort per city over (city, draw) sums.
    """
    from pyspark.sql import Window

    cells = S.cell_totals(S.valid_draw_rows(sales))
    pts = cells.select(*S.CELL, F.col("total_amount").cast("double").alias("t"), "amount_count")
    by_pair = Window.partitionBy(*S.PAIR).orderBy(S.DRAW)
    by_city = Window.partitionBy(S.CITY).orderBy(S.DRAW)
    before = (Window.unboundedPreceding, -1)
    past_pair = by_pair.rowsBetween(*before)
    lagged = pts.select(
        *S.CELL, "t",
        *[F.max("t").over(by_pair.rangeBetween(-k, -k)).alias(f"_y{k}") for k in range(1, 11)],
        F.try_divide(F.sum("t").over(past_pair), F.sum("amount_count").over(past_pair)).alias("_p_row"),
        F.avg("t").over(past_pair).alias("_p_tot"),
    )
    city = (pts.groupBy(S.CITY, S.DRAW)
            .agg(F.sum("t").alias("_s"), F.sum("amount_count").alias("_ac"), F.count("t").alias("_tc")))
    past_city = by_city.rowsBetween(*before)
    city = city.select(
        S.CITY, S.DRAW,
        F.try_divide(F.sum("_s").over(past_city), F.sum("_ac").over(past_city)).alias("_c_row"),
        F.try_divide(F.sum("_s").over(past_city), F.sum("_tc").over(past_city)).alias("_c_tot"))
    out = lagged.where(F.col("t").isNotNull()).join(city, [S.CITY, S.DRAW], "left")
    row_fill = F.coalesce(F.col("_p_row"), F.col("_c_row"), F.lit(0.0))
    tot_fill = F.coalesce(F.col("_p_tot"), F.col("_c_tot"), F.lit(0.0))
    sgd = TS.sgd_trend(F.array(*[F.coalesce(F.col(f"_y{k}"), row_fill) for k in (1, 2, 3)]))
    arima10 = TS.drift_newest_first(F.array(*[F.coalesce(F.col(f"_y{k}"), tot_fill) for k in range(1, 11)]), 10)
    arima3 = F.round(TS.drift_newest_first(TS.constant_filled(F.array("_y1", "_y2", "_y3")), 3), 2)
    per_method = F.explode(F.array(*[
        F.struct(F.lit(name).alias("method"), fc.alias("forecast_amount"))
        for name, fc in zip(METHODS, (sgd, arima10, arima3))]))
    return (out.select(*S.CELL, F.col("t").alias("true_amount"), per_method.alias("_m"))
            .select(*S.CELL, "_m.method", "_m.forecast_amount", "true_amount",
                    F.abs(F.col("_m.forecast_amount") - F.col("true_amount")).alias("abs_error")))
