"""Incomplete draws, plans by station and unusual draws: against SQL, and the laws they promise."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lottoflow.operators import sales_followups as SF
from lottoflow.plans import sales_followups as Q
from lottoflow.plans.sales_queries import next_draw_forecast
from tests.compare import assert_same, duck

PLACES = ["small_dir", "mid_dir", "odd_dir"]


@pytest.mark.parametrize("which", PLACES)
@pytest.mark.parametrize("fn,sql,keys", [(Q.draw_sales_nowcast, Q.DRAW_SALES_NOWCAST_SQL, 2), (Q.sales_anomaly_report, Q.SALES_ANOMALY_REPORT_SQL, 3)])
def test_matches_sql(spark, request, which, fn, sql, keys):
    tables_dir = request.getfixturevalue(which)
    assert_same(fn(spark, tables_dir), duck(tables_dir), sql, sort_cols=keys)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_station_plans_add_up_to_the_forecasts(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    plan = Q.station_sales_plan(spark, tables_dir)
    assert_same(plan.drop("planned_amount"), duck(tables_dir), Q.STATION_SHARES_SQL, sort_cols=3)
    sums = plan.groupBy("cityname", "gamename").agg(F.sum("planned_amount").alias("planned"), F.sum("share").alias("share"))
    both = next_draw_forecast(spark, tables_dir).join(sums, ["cityname", "gamename"], "left").collect()
    assert both
    for row in both:
        assert row["share"] == pytest.approx(1) and row["planned"] == pytest.approx(row["forecast_amount"])


LOADS = "gamename string, saledrawnumber string, loadtime timestamp, drawsaleamount decimal(18,2)"


def test_an_open_draw_is_as_complete_as_settled_ones_were(spark):
    """Made-up loads: of the settled draw's 100, 80 came at once and 20 after five days."""
    def at(day, hour=0):
        return dt.datetime(2023, 1, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(day)
    rows = [("g", "2023001", at(0), Decimal(80)), ("g", "2023001", at(5), Decimal(20)), ("g", "2023002", at(100), Decimal(40)),
            ("g", "2023003", at(95), Decimal(30)), ("g", "2023003", at(102), Decimal(7)), ("h", "2023001", at(100), Decimal(1)),
            ("g", "2023004", at(101), Decimal(9)), ("g", "20230x5", at(100), Decimal(9)), ("g", "2023002", at(100), None)]
    amounts = SF.amount_rows(spark.createDataFrame(rows, LOADS))
    noon = (at(100, 12) - Q.EPOCH) // dt.timedelta(microseconds=1)
    got = {(r["gamename"], r["drawnum"]): (r["known_amount"], r["known_share"], r["expected_amount"], r["final_amount"])
           for r in SF.open_draw_estimates(amounts, noon).collect()}
    assert got == {("g", 2023002): (40, 0.8, 50.0, 40), ("g", 2023003): (30, 1.0, 30.0, 37), ("h", 2023001): (1, None, None, 1)}
    assert SF.midnight_after_newest(amounts) == (at(102) - Q.EPOCH) // dt.timedelta(microseconds=1)
    nothing = amounts.limit(0)
    assert SF.open_draw_estimates(nothing, SF.midnight_after_newest(nothing)).isEmpty()


def test_the_station_behind_an_unusual_draw(spark):
    """Made-up series: two stations sell 50 each, then one drops to nothing; ties go to the smaller id."""
    rows = [("c", "g", 2023000 + d, s, Decimal(amount)) for d in range(1, 13) for s, amount in (("s1", 50), ("s2", 50)) if (d, s) != (12, "s2")]
    rows += [("c", "g", 2023011, s, Decimal(5)) for s in ("s4", "s3")]
    sales = spark.createDataFrame(rows, "cityname string, gamename string, drawnum int, stationid string, drawsaleamount decimal(18,2)")
    got = [tuple(r)[2:] for r in SF.unusual_draws(sales).orderBy("drawnum").collect()]
    assert got == [(2023011, 110, 100.0, 0.0, "s3", 5.0), (2023012, 50, 100.0, 0.0, "s2", -50.0)]
    assert [r["drawnum"] for r in SF.unusual_draws(sales.where("drawnum < 2023012")).collect()] == [2023011]
    assert SF.unusual_draws(sales.limit(0)).isEmpty()
