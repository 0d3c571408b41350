"""Small hand-built inputs with known answers, including awkward rows (ties, nulls, junk text)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lottoflow.functions import scalars as X
from lottoflow.operators import personas as P
from lottoflow.operators import registry as R
from lottoflow.operators import risk as K
from lottoflow.operators import sales as S


def test_threshold_levels_are_closed_on_the_right(spark):
    df = spark.createDataFrame([(2.1,), (2.2,), (2.3,), (2.31,), (None,)], "v double")
    got = [r[0] for r in df.select(X.threshold_level("v", (2.1, 2.2, 2.3))).collect()]
    assert got == [0, 1, 2, 3, 0]
    df = spark.createDataFrame([(98.0,), (99.0,), (99.5,)], "v double")
    assert [r[0] for r in df.select(X.threshold_level("v", (98, 99, 99))).collect()] == [0, 1, 3]


def test_dirty_numbers_become_zero(spark):
    df = spark.createDataFrame([("",), ("   ",), ("NA",), (None,), ("3",), (" 0.43\t",), ("NaN",), ("1e3x",)],
                               "v string")
    assert [r[0] for r in df.select(X.clean_number("v")).collect()] == [0.0, 0.0, 0.0, 0.0, 3.0, 0.43, 0.0, 0.0]


def test_dayparts(spark):
    df = spark.createDataFrame([("07:59:00",), ("08:00:00",), ("15:59:59",), ("16:00:00",), ("24:00:00",), ("",),
                                (None,)], "t string")
    got = [tuple(r[0]) for r in df.select(X.daypart_slots("t")).collect()]
    assert got == [(1, 0, 0), (0, 1, 0), (0, 1, 0), (0, 0, 1), (0, 0, 0), (0, 0, 0), (0, 0, 0)]


def test_argmax_one_hot_takes_the_first_largest(spark):
    df = spark.createDataFrame([([0.4, 0.4, 0.2],)], "a array<double>")
    assert list(df.select(X.argmax_one_hot("a")).first()[0]) == [1.0, 0.0, 0.0]


def test_epoch_ms_of_dates(spark):
    df = spark.createDataFrame([("1970-01-02",), ("2023-02-30",), ("",), (None,), ("2023-1-5",)], "d string")
    assert [r[0] for r in df.select(X.epoch_ms_of_date("d")).collect()] == [86_400_000, 0, 0, 0, 0]


def _log(spark, preds):
    heavy, mild = X.HEAVY, X.LEVEL_NAMES[1]
    rows = [(f"u{i}", "a1", "P", "11", heavy if p == "H" else mild, f"2023-10-0{i + 1} 03:00:00")
            for i, p in enumerate(preds)]
    return spark.createDataFrame(rows, "result_uuid string, account string, provincename string, provinceid string, "
                                       "prediction string, preds_time string")


def test_streaks_and_alerts(spark):
    log = _log(spark, "HHHMH")
    out = K.streak_replay(log).orderBy("preds_time").collect()
    assert [r["status"] for r in out] == [1, 2, 3, 0, 1]
    alerts = K.province_alert_counts(K.streak_replay(log)).collect()
    assert [(r["provincename"], r["alertnum"]) for r in alerts] == [("P", 1)]


def test_streaks_cross_days_and_repeated_appends(spark):
    log = _log(spark, "HHHHMHH")
    doubled = log.unionByName(log.where("result_uuid in ('u1', 'u5')"))
    got = [r["status"] for r in K.streak_replay(doubled).orderBy("preds_time").collect()]
    assert got == [1, 2, 3, 4, 0, 1, 2]


def test_incremental_day_equals_replay(spark):
    log = _log(spark, "HHMHHH")
    day = "2023-10-05"
    prior = K.prior_state(log, day)
    inc = {r["result_uuid"]: r["status"] for r in K.streaks_for_day(log, day, prior).collect()}
    full = {r["result_uuid"]: r["status"] for r in K.streak_replay(log).collect() if r["preds_time"].day == 5}
    assert inc == full == {"u4": 2}


def test_model_serials_pad_to_three_digits(spark):
    start = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    rows = [(f"m{i:04d}", "分类模型", start + dt.timedelta(seconds=i), start + dt.timedelta(seconds=i, milliseconds=1500))
            for i in range(1000)]
    reg = spark.createDataFrame(rows, "model_record_uuid string, model_type string, start_time timestamp, "
                                      "end_time timestamp")
    got = {r["model_record_uuid"]: (r["modelnumber"], r["take_time"]) for r in R.registry_serials(reg).collect()}
    assert got["m0008"][0] == "RandomForest||20240501009"
    assert got["m0009"][0] == "RandomForest||20240501010"
    assert got["m0999"][0] == "RandomForest||202405011000"
    assert got["m0000"][1] == 1500


def test_lags_leave_gaps_null_and_means_differ(spark):
    sales = spark.createDataFrame(
        [("C", "G", "2020001", 10.0), ("C", "G", "2020001", 20.0), ("C", "G", "2020002", 60.0),
         ("C", "G", "2020004", 40.0), ("C", "G", "bad", 1.0), (None, "G", "2020003", 5.0)],
        "cityname string, gamename string, saledrawnumber string, drawsaleamount double")
    sales = sales.withColumn("drawsaleamount", F.col("drawsaleamount").cast("decimal(18,2)"))
    valid = S.valid_draw_rows(sales)
    cells = S.cell_totals(valid)
    lags = S.lag_history(S.forecast_grid(valid, [2020005]), cells, 3).first()["lags"]
    assert list(lags) == [40.0, None, 60.0]
    rm = S.means_table(*S.row_means(cells)).first()
    tm = S.means_table(*S.total_means(cells)).first()
    assert rm["pair_mean"] == pytest.approx(130 / 4) and tm["pair_mean"] == pytest.approx(130 / 3)


def test_one_cluster_distance_is_unsquared(spark):
    pts = spark.createDataFrame([(1, [0.0]), (2, [4.0])], "id long, x array<double>")
    _, assigned = P.kmeans(pts, 1, "x")
    assert P.mean_distance(assigned) == pytest.approx(2.0)


def test_ingest_reasons_follow_the_check_order(spark):
    rows = spark.createDataFrame([("2023001", None, None), ("20230", "C", 1.0), ("2023001 ", "C", None),
                                  ("2023001", None, 1.0), ("2023001", "C", None), ("2023001", "C", 2.0)],
                                 "saledrawnumber string, cityname string, drawsaleamount double")
    got = [r[0] for r in rows.select(S.ingest_checks(rows)).collect()]
    assert got == ["null_city", "bad_draw_number", "bad_draw_number", "null_city", "null_amount", None]


def test_level_transitions_take_each_days_latest_run(spark):
    # Made-up scoring log: a same-day rerun, a gap day, a repeated append and a null province.
    heavy, mild = X.HEAVY, X.LEVEL_NAMES[1]
    rows = [("u1", "a1", "P", "11", mild, "2023-10-01 03:00:00"),
            ("u2", "a1", "P", "11", heavy, "2023-10-01 09:00:00"),
            ("u3", "a1", "P", "11", mild, "2023-10-03 03:00:00"),
            ("u3", "a1", "P", "11", mild, "2023-10-03 03:00:00"),
            ("u4", "a2", "P", "11", heavy, "2023-10-02 03:00:00"),
            ("u5", "a3", "P", "11", mild, "2023-10-01 03:00:00"),
            ("u6", "a3", None, "11", heavy, "2023-10-02 03:00:00")]
    log = spark.createDataFrame(rows, "result_uuid string, account string, provincename string, "
                                      "provinceid string, prediction string, preds_time string")
    got = [tuple(r) for r in K.level_transitions(log).collect()]
    assert got == [("P", dt.date(2023, 10, 3), heavy, mild, 1)]


def test_late_loads_count_rows_after_a_week_from_the_first_load(spark):
    t0 = dt.datetime(2023, 1, 1, 12, 0, 0)
    rows = [("G", "2023001", 10.0, t0), ("G", "2023001", 20.0, t0 + dt.timedelta(days=7)),
            ("G", "2023001", 30.0, t0 + dt.timedelta(days=8)), ("G", "2023001", 99.0, None),
            ("G", "2023002", 40.0, t0 + dt.timedelta(days=3)), ("G", "2023001 ", 5.0, t0)]
    sales = spark.createDataFrame(rows, "gamename string, saledrawnumber string, drawsaleamount double, "
                                        "loadtime timestamp").withColumn("drawsaleamount",
                                                                         F.col("drawsaleamount").cast("decimal(18,2)"))
    r = S.late_loads(sales).collect()
    assert len(r) == 1
    r = r[0]
    assert (r["gamename"], r["year"], r["rows"], r["late_rows"]) == ("G", 2023, 4, 1)
    assert r["late_row_share"] == pytest.approx(0.25)
    assert float(r["total_amount"]) == pytest.approx(100.0) and float(r["late_amount"]) == pytest.approx(30.0)
    assert r["late_amount_share"] == pytest.approx(0.3) and r["max_delay_days"] == pytest.approx(8.0)


def test_station_concentration_shares_and_ties(spark):
    rows = [("C", "2023001", "s1", 60.0), ("C", "2023002", "s2", 20.0), ("C", "2023003", "s2", 10.0),
            ("C", "2023001", "s3", 10.0), ("C", "2023001", "s4", None),
            ("D", "2023001", "b", 50.0), ("D", "2023001", "a", 50.0)]
    sales = spark.createDataFrame(rows, "cityname string, saledrawnumber string, stationid string, "
                                        "drawsaleamount double").withColumn(
        "drawsaleamount", F.col("drawsaleamount").cast("decimal(18,2)")).withColumn("gamename", F.lit("G"))
    got = {r["cityname"]: r for r in S.station_concentration(S.valid_draw_rows(sales)).collect()}
    c, d = got["C"], got["D"]
    assert (c["year"], c["stations"], float(c["total_amount"]), c["top_station"]) == (2023, 3, 100.0, "s1")
    assert c["top1_share"] == pytest.approx(0.6) and c["top10_share"] == pytest.approx(1.0)
    assert c["hhi"] == pytest.approx(0.46)
    assert d["top_station"] == "a" and d["top1_share"] == pytest.approx(0.5) and d["hhi"] == pytest.approx(0.5)


def _sgd_brute(y1, y2, y3):
    s, w = y1 + 2 * y2 + 3 * y3, 0.0
    for i in range(1, 101):
        nw = w - (0.1 / i ** 0.5) * (14.0 * w - s) / 3.0
        done = abs(nw - w) < 0.001 * max(abs(nw), 1.0)
        w = nw
        if done:
            break
    return 4.0 * w


def test_method_backtest_uses_only_earlier_draws(spark):
    from lottoflow.plans import forecast_jobs as FJ

    rows = [("C", "G", f"202300{i}", "s", 100.0 + 10 * (i - 1)) for i in range(1, 6)]
    sales = spark.createDataFrame(rows, "cityname string, gamename string, saledrawnumber string, stationid string, "
                                        "drawsaleamount double").withColumn(
        "drawsaleamount", F.col("drawsaleamount").cast("decimal(18,2)"))
    got = {(r["drawnum"], r["method"]): r for r in FJ.method_backtest(sales).collect()}
    assert len(got) == 15
    first = {m: got[(2023001, m)]["forecast_amount"] for m in FJ.METHODS}
    assert first == {"sgd3": 0.0, "arima10": 0.0, "arima3": 4800.0}
    fourth = {m: got[(2023004, m)]["forecast_amount"] for m in FJ.METHODS}
    assert fourth["sgd3"] == pytest.approx(_sgd_brute(120.0, 110.0, 100.0), abs=0.005)
    assert fourth["arima3"] == pytest.approx(90.0)
    assert fourth["arima10"] == pytest.approx(110.0 + (110.0 - 120.0) / 9.0)
    assert got[(2023004, "arima3")]["abs_error"] == pytest.approx(40.0)


def test_yearly_growth_needs_the_year_just_before(spark):
    rows = [("P", "G", "2020001", 100.0), ("P", "G", "2021005", 100.0), ("P", "G", "2021006", 50.0),
            ("P", "G", "2023001", 90.0), (None, "G", "2022001", 10.0), ("P", "G", "2022x01", 10.0)]
    sales = spark.createDataFrame(rows, "provincename string, gamename string, saledrawnumber string, "
                                        "drawsaleamount double").withColumn(
        "drawsaleamount", F.col("drawsaleamount").cast("decimal(18,2)"))
    got = {r["year"]: r for r in S.yearly_totals(sales).collect()}
    assert sorted(got) == [2020, 2021, 2023]
    assert got[2020]["growth"] is None and got[2023]["growth"] is None and got[2023]["prev_total"] is None
    assert got[2021]["row_count"] == 2 and got[2021]["growth"] == pytest.approx(0.5)
