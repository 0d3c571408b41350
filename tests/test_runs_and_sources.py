"""Jobs over folder tables by URI, restarts, and parameters, on small hand-built inputs."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from lottoflow.plans import risk_jobs, risk_queries, sales_queries
from lottoflow.streaming import queries as streams

SALES = ("provinceid string, provincename string, cityid string, cityname string, gameid string, gamename string, "
         "saledrawnumber string, stationid string, drawsaleamount decimal(18,2), loadtime timestamp")


def sale(game: str, draw: str, amount: str, city: str = "c1") -> tuple:
    """An invented sales row."""
    return "01", "p", "0101", city, game, f"g{game}", draw, "0101-0001", Decimal(amount), dt.datetime(2023, 1, 1)


@pytest.fixture()
def sales_folder(spark, tmp_path):
    rows = [sale("00012", f"202300{k}", f"{k}.00") for k in range(1, 6)] + [sale("10003", "bad", "1.00")]
    spark.createDataFrame(rows, SALES).repartition(3).write.parquet(str(tmp_path / "draw_sales.parquet"))
    return str(tmp_path)


def test_streams_read_folder_tables_by_uri(spark, sales_folder):
    found = streams.draw_sales_stream_totals(spark, f"file:{sales_folder}").collect()
    assert sorted(float(r["total_amount"]) for r in found) == [1, 2, 3, 4, 5]


def test_two_input_folders_keep_their_own_totals(spark, sales_folder, odd_dir):
    other = streams.draw_sales_stream_totals(spark, odd_dir).count()
    assert streams.draw_sales_stream_totals(spark, sales_folder).count() == 5 != other


def test_ingest_keeps_game_ids_as_text_and_loses_no_row(spark, sales_folder, tmp_path):
    out = str(tmp_path / "out")
    clean = sales_queries.draw_sales_ingest(spark, sales_folder, out)
    assert {r["gameid"] for r in clean.collect()} == {"00012"}
    assert clean.count() + spark.read.parquet(f"{out}/quarantine").count() == 6


def test_given_targets_are_forecast_for_every_game(spark, sales_folder):
    rows = sales_queries.draw_lag_history(spark, sales_folder, targets=[2023004, 2023009]).collect()
    assert {r["drawnum"]: list(r["lags"]) for r in rows} == {2023004: [3.0, 2.0, 1.0], 2023009: [None, None, None]}


def test_a_cycle_stopped_after_registering_registers_once(spark, small_dir, tmp_path, monkeypatch):
    as_of, mark, out = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc), risk_jobs._mark, str(tmp_path)

    def stop(session, marker, step):
        if step == "train":
            raise KeyboardInterrupt
        mark(session, marker, step)

    monkeypatch.setattr(risk_jobs, "_mark", stop)
    with pytest.raises(KeyboardInterrupt):
        risk_queries.risk_daily_cycle(spark, small_dir, as_of, True, out)
    monkeypatch.setattr(risk_jobs, "_mark", mark)
    assert risk_queries.risk_daily_cycle(spark, small_dir, as_of, True, out).count() > 0
    assert spark.read.parquet(os.path.join(out, "model_registry")).count() == 1
