"""Draw-sales and day-sales queries over a folder of tables, each as ``fn(spark, tables_dir)``.

The ``*_SQL`` constants state the same results in plain SQL over views named
after the tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lottoflow.operators import daily as D
from lottoflow.operators import sales as S
from lottoflow.operators import timeseries as TS
from lottoflow.plans import forecast_jobs as FJ
from lottoflow.session import output_dir
from lottoflow.sources import sinks
from lottoflow.sources.tables import read_table


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "draw_sales")


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TS.series_points(S.cell_totals(S.valid_draw_rows(_sales(spark, tables_dir))))


# Shared SQL: valid rows, cells, default targets and the grid.
_CELLS = """
WITH RECURSIVE valid AS (
  SELECT *, CAST(saledrawnumber AS INTEGER) AS drawnum FROM draw_sales
  WHERE regexp_full_match(saledrawnumber, '[0-9]{7}') AND cityname IS NOT NULL
), cells AS (
  SELECT cityname, gamename, drawnum, SUM(drawsaleamount) AS total_amount, COUNT(*) AS row_count,
         COUNT(drawsaleamount) AS amount_count
  FROM valid GROUP BY 1, 2, 3
), targets AS (
  SELECT gamename, drawnum FROM (
    SELECT gamename, drawnum, row_number() OVER (PARTITION BY gamename ORDER BY drawnum DESC) AS r
    FROM (SELECT DISTINCT gamename, drawnum FROM valid)) WHERE r <= 3
), grid AS (
  SELECT c.cityname, t.gamename, t.drawnum FROM (SELECT DISTINCT cityname FROM valid) c, targets t
)"""

DRAW_PERIOD_TOTALS_SQL = _CELLS + """
SELECT cityname, gamename, drawnum, CAST(total_amount AS DECIMAL(28,2)) AS total_amount, row_count FROM cells"""


def draw_period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact total sales and row count per city, game and draw number."""
    return S.period_totals(_sales(spark, tables_dir))


FORECAST_GRID_CELLS_SQL = _CELLS + """
SELECT g.cityname, g.gamename, g.drawnum, c.cityname IS NOT NULL AS has_sales
FROM grid g LEFT JOIN cells c USING (cityname, gamename, drawnum)"""


def forecast_grid_cells(spark: SparkSession, tables_dir: str, targets: Sequence[int] | None = None) -> DataFrame:
    """Every city, game and target draw to forecast, flagged when it has sales."""
    valid = S.valid_draw_rows(_sales(spark, tables_dir))
    return S.grid_cells(valid, S.cell_totals(valid), targets)


DRAW_LAG_HISTORY_SQL = _CELLS + """
SELECT g.cityname, g.gamename, g.drawnum,
  [CAST(c1.total_amount AS DOUBLE), CAST(c2.total_amount AS DOUBLE), CAST(c3.total_amount AS DOUBLE)] AS lags
FROM grid g
LEFT JOIN cells c1 ON c1.cityname = g.cityname AND c1.gamename = g.gamename AND c1.drawnum = g.drawnum - 1
LEFT JOIN cells c2 ON c2.cityname = g.cityname AND c2.gamename = g.gamename AND c2.drawnum = g.drawnum - 2
LEFT JOIN cells c3 ON c3.cityname = g.cityname AND c3.gamename = g.gamename AND c3.drawnum = g.drawnum - 3"""


def draw_lag_history(spark: SparkSession, tables_dir: str, n: int = 3,
                     targets: Sequence[int] | None = None) -> DataFrame:
    """Totals of the n draw numbers before each forecast cell, gaps left null."""
    valid = S.valid_draw_rows(_sales(spark, tables_dir))
    return S.lag_history(S.forecast_grid(valid, targets), S.cell_totals(valid), n)


FALLBACK_ROW_MEANS_SQL = _CELLS + """
, p AS (SELECT cityname, gamename, SUM(total_amount) AS s, SUM(amount_count) AS c FROM cells GROUP BY 1, 2 HAVING SUM(amount_count) > 0)
SELECT cityname, gamename, CAST(s AS DOUBLE) / c AS pair_mean,
       CAST(SUM(s) OVER (PARTITION BY cityname) AS DOUBLE) / SUM(c) OVER (PARTITION BY cityname) AS city_mean
FROM p"""


def fallback_row_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean raw sales row per city and game, and per city."""
    cells = S.cell_totals(S.valid_draw_rows(_sales(spark, tables_dir)))
    return S.means_table(*S.row_means(cells))


FALLBACK_TOTAL_MEANS_SQL = _CELLS + """
, p AS (SELECT cityname, gamename, SUM(total_amount) AS s, COUNT(*) AS c FROM cells WHERE total_amount IS NOT NULL GROUP BY 1, 2)
SELECT cityname, gamename, CAST(s AS DOUBLE) / c AS pair_mean,
       CAST(SUM(s) OVER (PARTITION BY cityname) AS DOUBLE) / SUM(c) OVER (PARTITION BY cityname) AS city_mean
FROM p"""


def fallback_total_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean per-draw total per city and game, and per city."""
    cells = S.cell_totals(S.valid_draw_rows(_sales(spark, tables_dir)))
    return S.means_table(*S.total_means(cells))


FORECAST_DIMENSION_IDS_SQL = _CELLS + """
SELECT cityname, gamename, k.provinceid AS provinceid, k.provincename AS provincename, k.cityid AS cityid,
       k.gameid AS gameid
FROM (SELECT cityname, gamename,
        MIN({'provinceid': provinceid, 'cityid': cityid, 'gameid': gameid, 'provincename': provincename}) AS k
      FROM valid GROUP BY 1, 2)"""


def forecast_dimension_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province, city and game ids and names for each city and game pair."""
    return S.dimension_ids(S.valid_draw_rows(_sales(spark, tables_dir)))


FORECAST_WITH_ACTUALS_SQL = _CELLS + """
SELECT g.cityname, g.gamename, g.drawnum, COALESCE(CAST(c.total_amount AS DOUBLE), 0.0) AS true_amount
FROM grid g LEFT JOIN cells c USING (cityname, gamename, drawnum)"""


def forecast_with_actuals(spark: SparkSession, tables_dir: str, targets: Sequence[int] | None = None) -> DataFrame:
    """Actual sales beside every forecast cell, zero where the draw had none."""
    valid = S.valid_draw_rows(_sales(spark, tables_dir))
    cells = S.cell_totals(valid)
    return S.attach_actuals(S.forecast_grid(valid, targets), cells)


# The gradient-descent loop of the trend forecaster, unrolled by a recursive CTE.
_FILLED3 = """
, pm AS (SELECT cityname, gamename, CAST(SUM(total_amount) AS DOUBLE) / SUM(amount_count) AS pair_mean
         FROM cells GROUP BY 1, 2 HAVING SUM(amount_count) > 0)
, cm AS (SELECT cityname, CAST(SUM(total_amount) AS DOUBLE) / SUM(amount_count) AS city_mean
         FROM cells GROUP BY 1 HAVING SUM(amount_count) > 0)
, lagged AS (
  SELECT g.cityname, g.gamename, g.drawnum,
    COALESCE(CAST(c1.total_amount AS DOUBLE), pm.pair_mean, cm.city_mean, 0.0) AS y1,
    COALESCE(CAST(c2.total_amount AS DOUBLE), pm.pair_mean, cm.city_mean, 0.0) AS y2,
    COALESCE(CAST(c3.total_amount AS DOUBLE), pm.pair_mean, cm.city_mean, 0.0) AS y3
  FROM grid g
  LEFT JOIN cells c1 ON c1.cityname = g.cityname AND c1.gamename = g.gamename AND c1.drawnum = g.drawnum - 1
  LEFT JOIN cells c2 ON c2.cityname = g.cityname AND c2.gamename = g.gamename AND c2.drawnum = g.drawnum - 2
  LEFT JOIN cells c3 ON c3.cityname = g.cityname AND c3.gamename = g.gamename AND c3.drawnum = g.drawnum - 3
  LEFT JOIN pm ON pm.cityname = g.cityname AND pm.gamename = g.gamename
  LEFT JOIN cm ON cm.cityname = g.cityname
), sgd AS (
  SELECT cityname, gamename, drawnum, y1 + 2 * y2 + 3 * y3 AS s, 0 AS i, 0.0::DOUBLE AS w, false AS done FROM lagged
  UNION ALL
  SELECT cityname, gamename, drawnum, s, i + 1,
    w - (0.1 / sqrt(i + 1)) * (14.0 * w - s) / 3.0,
    abs((w - (0.1 / sqrt(i + 1)) * (14.0 * w - s) / 3.0) - w)
      < 0.001 * greatest(abs(w - (0.1 / sqrt(i + 1)) * (14.0 * w - s) / 3.0), 1.0)
  FROM sgd WHERE NOT done AND i < 100
), sgd_final AS (
  SELECT cityname, gamename, drawnum, round_even(4.0 * arg_max(w, i), 2) AS forecast_amount
  FROM sgd GROUP BY 1, 2, 3
)"""

SGD_TREND_FORECAST_SQL = _CELLS + _FILLED3 + """
SELECT cityname, gamename, drawnum, forecast_amount FROM sgd_final"""


def sgd_trend_forecast(spark: SparkSession, tables_dir: str, targets: Sequence[int] | None = None) -> DataFrame:
    """Gradient-descent trend through the origin on the last three totals, one step ahead."""
    return FJ.sgd_forecasts(_sales(spark, tables_dir), targets)


LINEAR_TREND_FORECAST_SQL = _CELLS + """
, l AS (
  SELECT g.cityname, g.gamename, g.drawnum,
    CASE WHEN c1.total_amount IS NULL OR c1.total_amount = 0 THEN 4500.0 ELSE CAST(c1.total_amount AS DOUBLE) END AS y1,
    CASE WHEN c2.total_amount IS NULL OR c2.total_amount = 0 THEN 4600.0 ELSE CAST(c2.total_amount AS DOUBLE) END AS y2,
    CASE WHEN c3.total_amount IS NULL OR c3.total_amount = 0 THEN 4700.0 ELSE CAST(c3.total_amount AS DOUBLE) END AS y3
  FROM grid g
  LEFT JOIN cells c1 ON c1.cityname = g.cityname AND c1.gamename = g.gamename AND c1.drawnum = g.drawnum - 1
  LEFT JOIN cells c2 ON c2.cityname = g.cityname AND c2.gamename = g.gamename AND c2.drawnum = g.drawnum - 2
  LEFT JOIN cells c3 ON c3.cityname = g.cityname AND c3.gamename = g.gamename AND c3.drawnum = g.drawnum - 3
)
SELECT cityname, gamename, drawnum, (y1 + y2 + y3) / 3.0 + (y3 - y1) / 2.0 * (8.0 - 2.0) AS forecast_amount FROM l"""


def linear_trend_forecast(spark: SparkSession, tables_dir: str, at: float = 8.0,
                          targets: Sequence[int] | None = None) -> DataFrame:
    """Least-squares line on the last three totals, read at a fixed position."""
    return FJ.linear_trend_forecasts(_sales(spark, tables_dir), targets, at)


SERIES_FIRST_DIFFERENCE_SQL = _CELLS + """
SELECT * FROM (
  SELECT cityname, gamename, drawnum,
    lag(drawnum) OVER (PARTITION BY cityname, gamename ORDER BY drawnum) AS prev_drawnum,
    CAST(total_amount AS DOUBLE) - lag(CAST(total_amount AS DOUBLE)) OVER (PARTITION BY cityname, gamename ORDER BY drawnum) AS diff
  FROM cells WHERE total_amount IS NOT NULL) WHERE prev_drawnum IS NOT NULL"""


def series_first_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First difference of each city and game series of per-draw totals."""
    return TS.first_difference(_points(spark, tables_dir))


DRIFT_FORECAST_SQL = _CELLS + """
SELECT cityname, gamename, MAX(drawnum) AS last_drawnum, CAST(COUNT(*) AS INTEGER) AS n_points,
  CASE WHEN COUNT(*) >= 2 THEN
    arg_max(CAST(total_amount AS DOUBLE), drawnum)
    + (arg_max(CAST(total_amount AS DOUBLE), drawnum) - arg_min(CAST(total_amount AS DOUBLE), drawnum)) / (COUNT(*) - 1)
  END AS forecast
FROM cells WHERE total_amount IS NOT NULL GROUP BY 1, 2"""


def drift_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-step random-walk-with-drift forecast of every series from its whole history."""
    return TS.drift_forecast(_points(spark, tables_dir))


def ljung_box_lag1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag-one Ljung-Box white-noise test of the first differences of every series."""
    return TS.ljung_box_lag1(_points(spark, tables_dir))


def adf_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller statistic of every series and of its first difference."""
    return TS.adf_statistics(_points(spark, tables_dir))


def arima_order_selection(spark: SparkSession, tables_dir: str, max_order: int = TS.MAX_ORDER) -> DataFrame:
    """ARIMA(p,1,q) order with the lowest BIC for every series, p and q up to ``max_order``."""
    return TS.arima_fits(_points(spark, tables_dir), max_order).select(
        S.CITY, S.GAME, "n_points", "p", "d", "q", "bic", "status")


def general_arima_forecast(spark: SparkSession, tables_dir: str, max_order: int = TS.MAX_ORDER) -> DataFrame:
    """One-step ARIMA forecast with standard error and 95% interval at each series' selected order."""
    return TS.arima_fits(_points(spark, tables_dir), max_order).select(
        S.CITY, S.GAME, "p", "d", "q", "forecast", "std_error", "lower_95", "upper_95", "status")


def next_draw_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast the next draw of every city and game by the method with the smallest past error, and store the forecasts."""
    out_dir = out_dir or output_dir(spark, "next_draw_forecast", tables_dir)
    forecasts = TS.best_next_forecast(_points(spark, tables_dir))
    sinks.replace_table(forecasts, out_dir)
    return spark.read.schema(forecasts.schema).parquet(out_dir)


SALES_VOCABULARY_SQL = """
SELECT DISTINCT 'province' AS dimension, provincename AS value FROM draw_sales WHERE provincename IS NOT NULL
UNION SELECT DISTINCT 'city', cityname FROM draw_sales WHERE cityname IS NOT NULL
UNION SELECT DISTINCT 'game', gamename FROM draw_sales WHERE gamename IS NOT NULL"""


def sales_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct provinces, cities and games in the sales table."""
    return S.sales_vocabulary(_sales(spark, tables_dir))


def approx_station_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct sales stations per city."""
    return S.approx_station_counts(_sales(spark, tables_dir))


def approx_draw_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of per-draw cell totals per game."""
    cells = S.cell_totals(S.valid_draw_rows(_sales(spark, tables_dir)))
    return S.approx_total_quantiles(cells)


def draw_sales_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw draw sales, quarantine bad rows with a reason, write the clean table by game and year."""
    out_dir = out_dir or output_dir(spark, "draw_sales_ingest", tables_dir)
    return ingest_draw_sales(spark, _sales(spark, tables_dir), out_dir)


def ingest_draw_sales(spark: SparkSession, sales: DataFrame, out_dir: str) -> DataFrame:
    """One pass tags each row with its first failing check; valid and quarantined rows go to two tables."""
    tagged = sales.withColumn("reason", S.ingest_checks(sales))
    clean = (tagged.where(F.col("reason").isNull())
             .withColumn(S.DRAW, F.col("saledrawnumber").cast("int"))
             .withColumn("draw_year", (F.col(S.DRAW) / 1000).cast("int")))
    cols = ["provinceid", "provincename", "cityid", "cityname", "gameid", "gamename", S.DRAW, "draw_year",
            "stationid", "drawsaleamount", "loadtime"]
    sinks.replace_table(clean.select(*cols), f"{out_dir}/clean", ["gameid", "draw_year"])
    sinks.replace_table(tagged.where(F.col("reason").isNotNull()), f"{out_dir}/quarantine")
    # With its own schema, else Spark reads the digits of the game folders as numbers.
    return spark.read.schema(clean.select(*cols).schema).parquet(f"{out_dir}/clean").select(*cols)


def draw_forecast_sgd_job(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None,
                          out_dir: str | None = None, targets: Sequence[int] | None = None) -> DataFrame:
    """Three-lag gradient-trend forecast beside the actual for every cell, appended by run date."""
    run_date = run_date or dt.date.today()
    table = out_dir or output_dir(spark, "sales_forecast", tables_dir)
    rows = FJ.sgd_job_rows(_sales(spark, tables_dir), targets, run_date)
    return FJ.run_dated_forecast_job(spark, rows, table, run_date)


def draw_forecast_arima_three_job(spark: SparkSession, tables_dir: str, run_date: dt.date | None = None,
                                  out_dir: str | None = None,
                                  targets: Sequence[int] | None = None) -> DataFrame:
    """Three-lag ARIMA forecast with constant filling and rounding, appended by run date."""
    run_date = run_date or dt.date.today()
    table = out_dir or output_dir(spark, "sales_forecast_test", tables_dir)
    rows = FJ.arima_three_job_rows(_sales(spark, tables_dir), targets, run_date)
    return FJ.run_dated_forecast_job(spark, rows, table, run_date)


DRAW_FORECAST_ARIMA_TEN_JOB_SQL = _CELLS + """
, pm AS (SELECT cityname, gamename, CAST(SUM(total_amount) AS DOUBLE) / COUNT(*) AS pair_mean
         FROM cells WHERE total_amount IS NOT NULL GROUP BY 1, 2)
, cm AS (SELECT cityname, CAST(SUM(total_amount) AS DOUBLE) / COUNT(*) AS city_mean
         FROM cells WHERE total_amount IS NOT NULL GROUP BY 1)
, ks AS (SELECT unnest(range(1, 11)) AS k)
, lagged AS (
  SELECT g.cityname, g.gamename, g.drawnum, ks.k,
         COALESCE(CAST(c.total_amount AS DOUBLE), pm.pair_mean, cm.city_mean, 0.0) AS y
  FROM grid g CROSS JOIN ks
  LEFT JOIN cells c ON c.cityname = g.cityname AND c.gamename = g.gamename AND c.drawnum = g.drawnum - ks.k
  LEFT JOIN pm ON pm.cityname = g.cityname AND pm.gamename = g.gamename
  LEFT JOIN cm ON cm.cityname = g.cityname
), dims AS (
  SELECT cityname, gamename, MIN({'provinceid': provinceid, 'cityid': cityid, 'gameid': gameid, 'provincename': provincename}).gameid AS gameid
  FROM valid GROUP BY 1, 2
)
SELECT l.drawnum AS lotterynum, l.cityname, l.gamename, d.gameid,
  MAX(y) FILTER (WHERE k = 10) + (MAX(y) FILTER (WHERE k = 10) - MAX(y) FILTER (WHERE k = 1)) / 9.0 AS forecast_amount,
  COALESCE(CAST(ANY_VALUE(c.total_amount) AS DOUBLE), 0.0) AS true_amount
FROM lagged l
LEFT JOIN cells c ON c.cityname = l.cityname AND c.gamename = l.gamename AND c.drawnum = l.drawnum
LEFT JOIN dims d ON d.cityname = l.cityname AND d.gamename = l.gamename
GROUP BY l.drawnum, l.cityname, l.gamename, d.gameid"""


def draw_forecast_arima_ten_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                targets: Sequence[int] | None = None) -> DataFrame:
    """Ten-lag ARIMA forecast with mean-of-totals gap filling beside the actual; a rerun replaces its targets."""
    table = out_dir or output_dir(spark, "sales_forecast_arima", tables_dir)
    return FJ.run_arima_ten_job(spark, _sales(spark, tables_dir), table, targets)


def forecast_error_summary(spark: SparkSession, tables_dir: str, targets: Sequence[int] | None = None) -> DataFrame:
    """MAE, bias and MAPE of the three draw forecasters per game over the same target cells."""
    return FJ.forecast_errors(_sales(spark, tables_dir), targets)


ROLLING_DRAW_BACKTEST_SQL = _CELLS + """
, pts AS (SELECT cityname, gamename, drawnum, CAST(total_amount AS DOUBLE) AS t FROM cells)
, cd AS (SELECT cityname, drawnum, SUM(t) AS s, COUNT(*) AS c FROM pts WHERE t IS NOT NULL GROUP BY 1, 2)
, cmean AS (SELECT cityname, drawnum,
    SUM(s) OVER (PARTITION BY cityname ORDER BY drawnum ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    / SUM(c) OVER (PARTITION BY cityname ORDER BY drawnum ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cm
  FROM cd)
, b AS (
  SELECT p.cityname, p.gamename, p.drawnum, p.t,
    (SELECT AVG(q.t) FROM pts q WHERE q.cityname = p.cityname AND q.gamename = p.gamename AND q.drawnum < p.drawnum) AS pm,
    (SELECT q.t FROM pts q WHERE q.cityname = p.cityname AND q.gamename = p.gamename AND q.drawnum = p.drawnum - 1) AS y1,
    (SELECT q.t FROM pts q WHERE q.cityname = p.cityname AND q.gamename = p.gamename AND q.drawnum = p.drawnum - 3) AS y3
  FROM pts p WHERE p.t IS NOT NULL
), f AS (
  SELECT b.cityname, b.gamename, b.drawnum, b.t,
    COALESCE(y1, pm, cm, 0.0) + (COALESCE(y1, pm, cm, 0.0) - COALESCE(y3, pm, cm, 0.0)) / 2.0 AS fc
  FROM b LEFT JOIN cmean USING (cityname, drawnum)
)
SELECT cityname, gamename, drawnum, fc AS forecast_amount, t AS true_amount, abs(fc - t) AS abs_error FROM f"""


def rolling_draw_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leak-free backtest of every draw of every series from the three draws before it."""
    return FJ.rolling_backtest(_sales(spark, tables_dir))


# --------------------------------------------------------------- day sales

DAILY_SALES_TOTALS_SQL = """
SELECT cityname, gamename, saletime, CAST(SUM(daysaleamount) AS DECIMAL(28,2)) AS total_amount, COUNT(*) AS row_count
FROM day_sales WHERE cityname IS NOT NULL GROUP BY 1, 2, 3"""


def daily_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales total and row count per city and game."""
    return D.daily_totals(read_table(spark, tables_dir, "day_sales"))


DAILY_SALES_BACKTEST_SQL = """
WITH d AS (SELECT cityname, gamename, saletime, CAST(SUM(daysaleamount) AS DOUBLE) AS t
           FROM day_sales WHERE cityname IS NOT NULL GROUP BY 1, 2, 3),
pairs AS (SELECT DISTINCT cityname, gamename FROM day_sales WHERE cityname IS NOT NULL),
bounds AS (SELECT MAX(saletime) AS e FROM day_sales),
days AS (SELECT CAST(unnest(generate_series(e - INTERVAL 29 DAY, e, INTERVAL 1 DAY)) AS DATE) AS saledate FROM bounds),
spine AS (SELECT p.cityname, p.gamename, days.saledate FROM pairs p CROSS JOIN days)
SELECT s.cityname, s.gamename, s.saledate,
  COALESCE(d1.t, 0.0) + (COALESCE(d1.t, 0.0) - COALESCE(d7.t, 0.0)) / 6.0 AS forecast_value,
  COALESCE(d0.t, 0.0) AS true_value
FROM spine s
LEFT JOIN d d0 ON d0.cityname = s.cityname AND d0.gamename = s.gamename AND d0.saletime = s.saledate
LEFT JOIN d d1 ON d1.cityname = s.cityname AND d1.gamename = s.gamename AND d1.saletime = s.saledate - 1
LEFT JOIN d d7 ON d7.cityname = s.cityname AND d7.gamename = s.gamename AND d7.saletime = s.saledate - 7"""


def daily_sales_backtest(spark: SparkSession, tables_dir: str, start: dt.date | None = None,
                         end: dt.date | None = None, window: int = 7) -> DataFrame:
    """Seven-day sliding one-day-ahead drift forecast beside the actual for every pair and day."""
    return D.daily_backtest(read_table(spark, tables_dir, "day_sales"), start, end, window)


_SGD_SUM = _CELLS + _FILLED3

FORECAST_ERROR_SUMMARY_SQL = _SGD_SUM + """
, pm10 AS (SELECT cityname, gamename, CAST(SUM(total_amount) AS DOUBLE) / COUNT(*) AS pair_mean
         FROM cells WHERE total_amount IS NOT NULL GROUP BY 1, 2)
, cm10 AS (SELECT cityname, CAST(SUM(total_amount) AS DOUBLE) / COUNT(*) AS city_mean
         FROM cells WHERE total_amount IS NOT NULL GROUP BY 1)
, a10 AS (
  SELECT g.cityname, g.gamename, g.drawnum,
    COALESCE(CAST(c10.total_amount AS DOUBLE), pm10.pair_mean, cm10.city_mean, 0.0)
    + (COALESCE(CAST(c10.total_amount AS DOUBLE), pm10.pair_mean, cm10.city_mean, 0.0)
       - COALESCE(CAST(c1.total_amount AS DOUBLE), pm10.pair_mean, cm10.city_mean, 0.0)) / 9.0 AS forecast_amount
  FROM grid g
  LEFT JOIN cells c1 ON c1.cityname = g.cityname AND c1.gamename = g.gamename AND c1.drawnum = g.drawnum - 1
  LEFT JOIN cells c10 ON c10.cityname = g.cityname AND c10.gamename = g.gamename AND c10.drawnum = g.drawnum - 10
  LEFT JOIN pm10 ON pm10.cityname = g.cityname AND pm10.gamename = g.gamename
  LEFT JOIN cm10 ON cm10.cityname = g.cityname
), a3 AS (
  SELECT g.cityname, g.gamename, g.drawnum,
    trunc(CASE WHEN c1.total_amount IS NULL OR c1.total_amount = 0 THEN 4500.0 ELSE CAST(c1.total_amount AS DOUBLE) END) AS y1,
    trunc(CASE WHEN c3.total_amount IS NULL OR c3.total_amount = 0 THEN 4700.0 ELSE CAST(c3.total_amount AS DOUBLE) END) AS y3
  FROM grid g
  LEFT JOIN cells c1 ON c1.cityname = g.cityname AND c1.gamename = g.gamename AND c1.drawnum = g.drawnum - 1
  LEFT JOIN cells c3 ON c3.cityname = g.cityname AND c3.gamename = g.gamename AND c3.drawnum = g.drawnum - 3
), allf AS (
  SELECT 'sgd3' AS method, cityname, gamename, drawnum, forecast_amount FROM sgd_final
  UNION ALL SELECT 'arima10', cityname, gamename, drawnum, forecast_amount FROM a10
  UNION ALL SELECT 'arima3', cityname, gamename, drawnum, round(y3 + (y3 - y1) / 2.0, 2) FROM a3
), j AS (
  SELECT a.method, a.gamename, a.forecast_amount AS f, COALESCE(CAST(c.total_amount AS DOUBLE), 0.0) AS t
  FROM allf a LEFT JOIN cells c USING (cityname, gamename, drawnum)
)
SELECT method, gamename, COUNT(*) AS n_cells, AVG(abs(f - t)) AS mae, AVG(f - t) AS bias,
  AVG(CASE WHEN t <> 0 THEN abs(f - t) / t END) AS mape
FROM j GROUP BY 1, 2"""


STATION_SALES_CONCENTRATION_SQL = """
WITH valid AS (
  SELECT *, CAST(saledrawnumber AS INTEGER) AS drawnum FROM draw_sales
  WHERE regexp_full_match(saledrawnumber, '[0-9]{7}') AND cityname IS NOT NULL
), st AS (
  SELECT cityname, CAST(drawnum // 1000 AS INTEGER) AS year, stationid, SUM(drawsaleamount) AS amt
  FROM valid GROUP BY 1, 2, 3 HAVING SUM(drawsaleamount) IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY cityname, year ORDER BY amt DESC, stationid ASC NULLS FIRST) AS rk,
         SUM(amt) OVER (PARTITION BY cityname, year) AS city,
         CASE WHEN SUM(amt) OVER (PARTITION BY cityname, year) > 0
              THEN CAST(amt AS DOUBLE) / CAST(SUM(amt) OVER (PARTITION BY cityname, year) AS DOUBLE) END AS share
  FROM st
)
SELECT cityname, year, COUNT(*) AS stations, any_value(city) AS total_amount, arg_min(stationid, rk) AS top_station,
       SUM(CASE WHEN rk = 1 THEN share END) AS top1_share, SUM(CASE WHEN rk <= 10 THEN share END) AS top10_share,
       SUM(share * share) AS hhi
FROM r GROUP BY 1, 2"""


def station_sales_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each city's yearly sales taken by its top station and top ten stations, with the
    Herfindahl index, to spot stations that dominate a city."""
    return S.station_concentration(S.valid_draw_rows(_sales(spark, tables_dir)))


LATE_LOAD_REPORT_SQL = """
WITH r AS (
  SELECT gamename, CAST(saledrawnumber AS INTEGER) AS drawnum, loadtime, drawsaleamount FROM draw_sales
  WHERE regexp_full_match(saledrawnumber, '[0-9]{7}') AND loadtime IS NOT NULL
), f AS (SELECT gamename, drawnum, MIN(loadtime) AS first_load FROM r GROUP BY 1, 2
), j AS (
  SELECT r.gamename, CAST(r.drawnum // 1000 AS INTEGER) AS year, r.drawsaleamount,
         r.loadtime > f.first_load + INTERVAL 7 DAY AS late,
         (epoch_us(r.loadtime) - epoch_us(f.first_load)) / 86400000000.0 AS delay
  FROM r JOIN f ON r.gamename = f.gamename AND r.drawnum = f.drawnum
), g AS (
  SELECT gamename, year, COUNT(*) AS rows, COUNT(*) FILTER (WHERE late) AS late_rows,
         SUM(drawsaleamount) AS total_amount, COALESCE(SUM(drawsaleamount) FILTER (WHERE late), 0) AS late_amount,
         MAX(delay) AS max_delay_days
  FROM j GROUP BY 1, 2
)
SELECT gamename, year, rows, late_rows, late_rows / rows AS late_row_share, total_amount, late_amount,
       CASE WHEN total_amount <> 0 THEN CAST(late_amount AS DOUBLE) / CAST(total_amount AS DOUBLE) END
         AS late_amount_share,
       max_delay_days
FROM g"""


def late_load_report(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Per game and year, the rows loaded more than ``days`` after their draw's first load and the
    share of sales they carry: how much a forecast run early would miss."""
    return S.late_loads(_sales(spark, tables_dir), days)


SALES_FORECAST_BACKTEST_BY_METHOD_SQL = _CELLS + """
, pts AS (SELECT cityname, gamename, drawnum, CAST(total_amount AS DOUBLE) AS t, amount_count FROM cells)
, cd AS (SELECT cityname, drawnum, SUM(t) AS s, SUM(amount_count) AS ac, COUNT(t) AS tc FROM pts GROUP BY 1, 2)
, cmean AS (
  SELECT cityname, drawnum, SUM(s) OVER w / NULLIF(SUM(ac) OVER w, 0) AS c_row,
         SUM(s) OVER w / NULLIF(SUM(tc) OVER w, 0) AS c_tot
  FROM cd WINDOW w AS (PARTITION BY cityname ORDER BY drawnum ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
, lagged AS (
  SELECT cityname, gamename, drawnum, t, """ + ", ".join(
    f"MAX(t) OVER (PARTITION BY cityname, gamename ORDER BY drawnum RANGE BETWEEN {k} PRECEDING AND {k} PRECEDING)"
    f" AS y{k}" for k in range(1, 11)) + """,
         SUM(t) OVER wp / NULLIF(SUM(amount_count) OVER wp, 0) AS p_row, AVG(t) OVER wp AS p_tot
  FROM pts WINDOW wp AS (PARTITION BY cityname, gamename ORDER BY drawnum
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
, filled AS (
  SELECT l.*, COALESCE(p_row, c_row, 0.0) AS frow, COALESCE(p_tot, c_tot, 0.0) AS ftot
  FROM lagged l LEFT JOIN cmean USING (cityname, drawnum) WHERE t IS NOT NULL)
, sgd AS (
  SELECT cityname, gamename, drawnum,
         COALESCE(y1, frow) + 2 * COALESCE(y2, frow) + 3 * COALESCE(y3, frow) AS s, 0 AS i, 0.0::DOUBLE AS w,
         false AS done
  FROM filled
  UNION ALL
  SELECT cityname, gamename, drawnum, s, i + 1,
    w - (0.1 / sqrt(i + 1)) * (14.0 * w - s) / 3.0,
    abs((w - (0.1 / sqrt(i + 1)) * (14.0 * w - s) / 3.0) - w)
      < 0.001 * greatest(abs(w - (0.1 / sqrt(i + 1)) * (14.0 * w - s) / 3.0), 1.0)
  FROM sgd WHERE NOT done AND i < 100)
, sgd_final AS (
  SELECT cityname, gamename, drawnum, round_even(4.0 * arg_max(w, i), 2) AS fc FROM sgd GROUP BY 1, 2, 3)
, c3 AS (
  SELECT cityname, gamename, drawnum, t,
    trunc(CASE WHEN y1 IS NULL OR y1 = 0 THEN 4500.0 ELSE y1 END) AS v1,
    trunc(CASE WHEN y3 IS NULL OR y3 = 0 THEN 4700.0 ELSE y3 END) AS v3
  FROM filled)
, f AS (
  SELECT f.cityname, f.gamename, f.drawnum, 'sgd3' AS method, s.fc AS forecast_amount, f.t AS true_amount
  FROM filled f JOIN sgd_final s USING (cityname, gamename, drawnum)
  UNION ALL
  SELECT cityname, gamename, drawnum, 'arima10',
         COALESCE(y10, ftot) + (COALESCE(y10, ftot) - COALESCE(y1, ftot)) / 9.0, t FROM filled
  UNION ALL
  SELECT cityname, gamename, drawnum, 'arima3', round(v3 + (v3 - v1) / 2.0, 2), t FROM c3)
SELECT cityname, gamename, drawnum, method, forecast_amount, true_amount, abs(forecast_amount - true_amount) AS abs_error
FROM f"""


def sales_forecast_backtest_by_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leak-free backtest of all three job forecasters over every draw of every series, one row per
    method, to compare the methods over time rather than on the last targets only."""
    return FJ.method_backtest(_sales(spark, tables_dir))


PROVINCE_GAME_YEARLY_SALES_SQL = """
WITH v AS (
  SELECT provincename, gamename, CAST(substr(saledrawnumber, 1, 4) AS INTEGER) AS year, drawsaleamount
  FROM draw_sales
  WHERE regexp_full_match(saledrawnumber, '[0-9]{7}') AND provincename IS NOT NULL AND gamename IS NOT NULL
), t AS (
  SELECT provincename, gamename, year, SUM(drawsaleamount) AS total_amount, COUNT(*) AS row_count
  FROM v GROUP BY 1, 2, 3
)
SELECT t.provincename, t.gamename, t.year, t.total_amount, t.row_count, p.total_amount AS prev_total,
       CASE WHEN p.total_amount > 0 THEN CAST(t.total_amount AS DOUBLE) / CAST(p.total_amount AS DOUBLE) - 1.0 END
         AS growth
FROM t LEFT JOIN t p ON p.provincename = t.provincename AND p.gamename = t.gamename AND p.year = t.year - 1"""


def province_game_yearly_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly sales per province and game with the change from the year before."""
    return S.yearly_totals(_sales(spark, tables_dir))
