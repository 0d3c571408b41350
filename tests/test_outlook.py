"""Heavy spells and the alert forecast: known answers, histories cut into parts, and held-out accuracy."""

import datetime as dt
import random

import pytest

from lottoflow.functions.scalars import HEAVY, LEVEL_NAMES
from lottoflow.operators import outlook
from lottoflow.operators import risk as K
from lottoflow.plans import risk_followups as Q
from tests.compare import assert_same, duck

LOG = "result_uuid string, account string, provincename string, provinceid string, prediction string, preds_time string"


def numbered(spark, histories):
    """Made-up log: one row every eight hours, heavy where the history says H."""
    start = dt.datetime(2023, 10, 1)
    rows = [(f"{account}{k:05d}", account, None, "01" if k < 4 else "02", HEAVY if level == "H" else LEVEL_NAMES[int(level)],
             f"{start + dt.timedelta(hours=8 * k):%Y-%m-%d %H:%M:%S}") for account, history in histories.items() for k, level in enumerate(history)]
    return outlook.numbered_rows(K.streak_replay(spark.createDataFrame(rows + rows[:3], LOG)))


def test_spells_end_or_run_on(spark):
    log = numbered(spark, {"a": "HH0H", "b": "00HHHH", "c": "01"})
    spells = sorted(tuple(r)[2:] for r in outlook.heavy_spells(log).collect())
    assert spells == [("01", 1, False), ("01", 2, True), ("01", 4, False)]
    got = [tuple(r) for r in outlook.spell_survival(outlook.heavy_spells(log)).orderBy("n").collect()]
    assert got == [("01", 1, 3, 0, 1, 1.0), ("01", 2, 2, 1, 0, 0.5), ("01", 3, 1, 0, 0, 0.5), ("01", 4, 1, 0, 1, 0.5)]
    assert outlook.spell_survival(outlook.heavy_spells(log.limit(0))).isEmpty()


@pytest.mark.parametrize("part", [7, 16, 1000])
def test_parts_of_a_long_history_see_their_neighbours(spark, part):
    chosen = random.Random(3)
    history = "".join(chosen.choice("0012HHH") for _ in range(150))
    status = [0]
    for level in history:
        status.append(status[-1] + 1 if level == "H" else 0)
    status = status[1:]
    expected = {}
    for k, now in enumerate(status):
        if now <= 2:
            past = status[max(0, k - 6):k + 1]
            expected[k + 1] = (sum(s > 0 for s in past) / len(past), float(max(status[k + 1:k + 8]) > 2) if k + 7 < len(status) else None)
    rows = outlook.alert_rows(numbered(spark, {"a": history}), part=part).collect()
    assert len(rows) == len(expected)
    assert {r["position"]: (pytest.approx(r["recent_heavy"]), r["alert"]) for r in rows} == expected


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_alert_forecast_covers_everyone_below_the_limit(spark, request, tmp_path, which):
    tables_dir = request.getfixturevalue(which)
    forecast = Q.risk_alert_forecast(spark, tables_dir, out_dir=str(tmp_path))
    assert_same(forecast.drop("probability"), duck(tables_dir), Q.BELOW_ALERT_LIMIT_SQL, sort_cols=1)
    assert forecast.where("probability IS NULL OR probability NOT BETWEEN 0 AND 1").isEmpty()


def test_alert_forecast_is_better_than_the_base_rate_on_other_accounts(spark, mid_dir, tmp_path):
    """In this log only the present streak says anything about the next rows; knowing its true rates gives an area of 0.63."""
    Q.risk_alert_forecast(spark, mid_dir, out_dir=str(tmp_path))
    quality = spark.read.parquet(f"{tmp_path}/evaluations").first()
    assert quality["rows"] > 500 and quality["roc_area"] > 0.6
    assert quality["squared_error"] < quality["alert_share"] * (1 - quality["alert_share"])


def test_a_log_too_short_to_learn_from_gives_no_estimate(spark, small_dir, tmp_path):
    log = spark.read.parquet(f"{small_dir}/risk_results.parquet").where("preds_time < '2023-10-04'")
    log.write.parquet(f"{tmp_path}/risk_results.parquet")
    spark.read.parquet(f"{small_dir}/player_index.parquet").write.parquet(f"{tmp_path}/player_index.parquet")
    forecast = Q.risk_alert_forecast(spark, str(tmp_path), out_dir=f"{tmp_path}/out")
    assert forecast.count() > 0 and forecast.where("probability IS NOT NULL").isEmpty()
