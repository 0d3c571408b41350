"""Planning and control on top of draw sales: incomplete draws, plans by station, and unusual draws.

Each query is ``fn(spark, tables_dir)``; its result in plain SQL stands above it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lottoflow.operators import sales as S
from lottoflow.operators import sales_followups as SF
from lottoflow.operators import timeseries as TS
from lottoflow.session import output_dir
from lottoflow.sources import sinks
from lottoflow.sources.tables import read_table

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

DRAW_SALES_NOWCAST_SQL = """
WITH v AS (SELECT gamename, CAST(saledrawnumber AS INTEGER) AS drawnum, epoch_us(loadtime) AS loaded, loadtime, drawsaleamount AS amount
  FROM draw_sales WHERE regexp_full_match(saledrawnumber, '[0-9]{7}') AND drawsaleamount IS NOT NULL),
d AS (SELECT gamename, drawnum, min(loadtime) AS opened, min(loaded) AS born, sum(amount) AS final_amount FROM v GROUP BY 1, 2),
t AS (SELECT (max(born) // 86400000000 + 1) * 86400000000 AS as_of FROM d),
a AS (SELECT d.*, as_of - born AS age, as_of FROM d, t),
s AS (SELECT v.gamename, loaded - born AS delay, amount FROM v JOIN a USING (gamename, drawnum) WHERE age >= 90 * 86400000000 AND loaded < as_of),
k AS (SELECT gamename, drawnum, sum(amount) AS known_amount FROM v JOIN a USING (gamename, drawnum) WHERE loaded < as_of GROUP BY 1, 2),
f AS (SELECT a.gamename, a.drawnum, CAST(COALESCE(sum(amount) FILTER (WHERE delay <= age), 0) AS DOUBLE) / NULLIF(CAST(sum(amount) AS DOUBLE), 0) AS known_share
  FROM a JOIN s ON s.gamename = a.gamename WHERE age < 90 * 86400000000 GROUP BY 1, 2)
SELECT gamename, drawnum, opened, known_amount, known_share, CAST(known_amount AS DOUBLE) / NULLIF(known_share, 0) AS expected_amount, final_amount
FROM a JOIN k USING (gamename, drawnum) LEFT JOIN f USING (gamename, drawnum) WHERE age < 90 * 86400000000"""


def draw_sales_nowcast(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, out_dir: str | None = None) -> DataFrame:
    """Estimate the final sales of draws whose late rows are still to come, and store the estimates.

    ``as_of`` is taken as UTC if it has no zone; by default it is the midnight after the newest draw opened.
    Sales loaded later show only in ``final_amount``.
    """
    out_dir = out_dir or output_dir(spark, "draw_sales_nowcast", tables_dir)
    rows = SF.amount_rows(read_table(spark, tables_dir, "draw_sales"))
    if as_of is None:
        moment = SF.midnight_after_newest(rows)
    else:
        moment = ((as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)) - EPOCH) // dt.timedelta(microseconds=1)
    estimates = SF.open_draw_estimates(rows, moment)
    sinks.replace_table(estimates, out_dir)
    return spark.read.schema(estimates.schema).parquet(out_dir)


_POINTS = """
WITH v AS (SELECT cityname, gamename, CAST(saledrawnumber AS INTEGER) AS drawnum, stationid, drawsaleamount AS amount
  FROM draw_sales WHERE regexp_full_match(saledrawnumber, '[0-9]{7}') AND cityname IS NOT NULL),
p AS (SELECT cityname, gamename, drawnum, sum(amount) AS total_amount, row_number() OVER (PARTITION BY cityname, gamename ORDER BY drawnum DESC) AS back
  FROM v GROUP BY 1, 2, 3 HAVING sum(amount) IS NOT NULL)"""

#: All of the plan but the amounts, which are these shares of ``next_draw_forecast``.
STATION_SHARES_SQL = _POINTS + """,
r AS (SELECT cityname, gamename, stationid, COALESCE(sum(amount), 0) AS recent_amount
  FROM v JOIN p USING (cityname, gamename, drawnum) WHERE back <= 10 GROUP BY 1, 2, 3)
SELECT *, COALESCE(CAST(greatest(recent_amount, 0) AS DOUBLE) / NULLIF(CAST(sum(greatest(recent_amount, 0)) OVER w AS DOUBLE), 0),
  1 / COUNT(*) OVER w) AS share FROM r WINDOW w AS (PARTITION BY cityname, gamename)"""


def station_sales_plan(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Break the next-draw forecast of every city and game down to its stations by their recent sales, and store the plan."""
    out_dir = out_dir or output_dir(spark, "station_sales_plan", tables_dir)
    valid = S.valid_draw_rows(read_table(spark, tables_dir, "draw_sales"))
    forecasts = TS.best_next_forecast(TS.series_points(S.cell_totals(valid))).select(*S.PAIR, "forecast_amount")
    shares = SF.station_shares(valid).join(forecasts, list(S.PAIR))
    plan = shares.withColumn("planned_amount", shares["share"] * shares["forecast_amount"]).drop("forecast_amount")
    sinks.replace_table(plan, out_dir)
    return spark.read.schema(plan.schema).parquet(out_dir)


SALES_ANOMALY_REPORT_SQL = _POINTS + """,
w AS (SELECT *, list(CAST(total_amount AS DOUBLE)) OVER (s ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS past,
    first_value(drawnum) OVER (s ROWS BETWEEN 10 PRECEDING AND CURRENT ROW) AS since
  FROM p WINDOW s AS (PARTITION BY cityname, gamename ORDER BY drawnum)),
m AS (SELECT *, list_aggregate(past, 'median') AS expected FROM w WHERE len(past) = 10),
f AS (SELECT * FROM (SELECT *, list_aggregate(list_transform(past, lambda x: abs(x - expected)), 'median') AS spread FROM m)
  WHERE abs(total_amount - expected) > 10 * spread + 1e-6),
c AS (SELECT f.cityname, f.gamename, f.drawnum, f.total_amount, expected, spread, stationid,
    COALESCE(sum(CASE WHEN v.drawnum = f.drawnum THEN 10 * amount ELSE -amount END), 0) AS moved
  FROM f JOIN v ON v.cityname = f.cityname AND v.gamename = f.gamename AND v.drawnum BETWEEN since AND f.drawnum
  JOIN p ON p.cityname = v.cityname AND p.gamename = v.gamename AND p.drawnum = v.drawnum GROUP BY ALL)
SELECT DISTINCT ON (cityname, gamename, drawnum) cityname, gamename, drawnum, total_amount, expected, spread,
  stationid AS top_station, CAST(moved AS DOUBLE) / 10 AS station_change
FROM c ORDER BY cityname, gamename, drawnum, CASE WHEN total_amount > expected THEN -moved ELSE moved END, stationid"""


def sales_anomaly_report(spark: SparkSession, tables_dir: str, limit: float = 10) -> DataFrame:
    """Draws whose sales left the usual range of their city and game, with the station that moved most."""
    return SF.unusual_draws(S.valid_draw_rows(read_table(spark, tables_dir, "draw_sales")), limit)
