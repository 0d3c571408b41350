"""Stored streak state: batches loaded singly or together, late and repeated rows, and streaks read back at any moment."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from lottoflow.functions.scalars import HEAVY, LEVEL_NAMES
from lottoflow.operators import risk, streaks

LOG = "result_uuid string, account string, provincename string, provinceid string, prediction string, preds_time string, write_time timestamp"


@pytest.fixture(scope="module")
def log(spark):
    """Made-up log of eight accounts over 70 days: late, repeated and unreadable rows, and one run dated ahead of its writing."""
    chosen, rows = random.Random(4), []
    for k in range(900):
        run = dt.datetime(2023, 10, 1, 6, tzinfo=dt.timezone.utc) + dt.timedelta(chosen.randint(0, 69))
        written = run + dt.timedelta(chosen.choice([0, 0, 0, 0, 1, 9, 40]), 60)
        rows.append((f"{chosen.getrandbits(128):032x}", f"a{k % 8}", "p", "01", chosen.choice([HEAVY] * 4 + [LEVEL_NAMES[0]]), f"{run:%Y-%m-%d %H:%M:%S}", written))
    rows += rows[:40] + [("f" * 32, "a1", "p", "01", HEAVY, "2023-13-01 00:00:00", rows[0][-1])]
    rows.append(("e" * 32, "a2", "p", "01", HEAVY, "2024-03-01 00:00:00", rows[0][-1]))
    return spark.createDataFrame(rows, LOG).repartition(3).persist()


def stored(spark, folder):
    return sorted(map(str, streaks.history(spark, folder).collect()))


def test_batches_loaded_singly_together_and_again_agree(spark, log, tmp_path):
    together, singly = str(tmp_path / "together"), str(tmp_path / "singly")
    streaks.load_log(spark, log, together)
    first = stored(spark, together)
    for day in ("2023-10-20 03:00", "2023-10-20 12:00", "2023-12-02 00:00", "2024-06-01 00:00"):
        streaks.load_log(spark, log.where(F.col("write_time") < day), singly)
    assert stored(spark, singly) == first
    streaks.load_log(spark, log, together)
    assert stored(spark, together) == first
    assert spark.read.parquet(f"{together}/snapshots").select("before").distinct().count() >= 2


@pytest.mark.parametrize("moment", ["2023-09-30", "2023-11-01", "2023-11-20", dt.datetime(2023, 11, 20, 6, 0, 1), "2024-04-01"])
def test_streaks_before_a_moment_equal_a_replay(spark, log, tmp_path, moment):
    streaks.load_log(spark, log, str(tmp_path))
    text = moment if isinstance(moment, str) else f"{moment:%Y-%m-%d %H:%M:%S}"
    timed = log.where("result_uuid != repeat('f', 32)").where(F.col("preds_time") < text)
    expected = {r["account"]: r["status"] for r in risk.latest_status(risk.streak_replay(timed)).collect()}
    assert {r["account"]: r["status"] for r in streaks.status_before(spark, log, str(tmp_path), moment).collect()
            if r["account"] in expected or r["status"]} == expected


def test_an_empty_log_stores_nothing(spark, log, tmp_path):
    streaks.load_log(spark, log.limit(0), str(tmp_path))
    assert streaks.history(spark, str(tmp_path)).isEmpty()
    assert streaks.status_before(spark, log.limit(0), str(tmp_path), "2024-01-01").isEmpty()
