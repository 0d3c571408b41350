import os
import random
import tempfile

import pytest

from lottoflow.functions.scalars import HEAVY
from lottoflow.plans import risk_queries as RQ
from lottoflow.plans import sales_queries as SQ
from lottoflow.streaming import queries as Q
from tests.compare import assert_same, duck


@pytest.mark.parametrize("fn,sql,keys", [
    (Q.draw_sales_stream_totals, SQ.DRAW_PERIOD_TOTALS_SQL, 3),
    (Q.daily_sales_stream_totals, SQ.DAILY_SALES_TOTALS_SQL, 3),
    (Q.risk_alert_stream, RQ.RISK_ALERT_ROWS_SQL, 1),
], ids=["draw", "daily", "alerts"])
def test_stream_equals_batch_and_survives_restart(spark, odd_dir, fn, sql, keys):
    out = tempfile.mkdtemp(prefix="stream-")
    first = fn(spark, odd_dir, out_dir=os.path.join(out, "t"))
    assert_same(first, duck(odd_dir), sql, sort_cols=keys)
    # A second run resumes from the checkpoint: nothing new, nothing counted twice.
    again = fn(spark, odd_dir, out_dir=os.path.join(out, "t"))
    assert_same(again, duck(odd_dir), sql, sort_cols=keys)


def test_late_rows_arriving_in_later_batches_correct_the_alerts(spark, odd_dir):
    # Split the log into several files by write time, so rows written late arrive in later micro-batches.
    src = tempfile.mkdtemp(prefix="stream-src-")
    log = spark.read.parquet(os.path.join(odd_dir, "risk_results.parquet"))
    log.repartitionByRange(4, "write_time").write.parquet(os.path.join(src, "risk_results.parquet"))
    out = tempfile.mkdtemp(prefix="stream-out-")
    got = Q.risk_alert_stream(spark, src, out_dir=out, batch_bytes=1)
    con = duck(odd_dir)
    assert_same(got, con, RQ.RISK_ALERT_ROWS_SQL, sort_cols=1)
    batches = spark.read.parquet(os.path.join(out, "changes")).select("batch_id").distinct().count()
    assert batches >= 2


def test_draw_totals_over_several_batches(spark, odd_dir):
    src = tempfile.mkdtemp(prefix="stream-src-")
    rows = spark.read.parquet(os.path.join(odd_dir, "draw_sales.parquet"))
    rows.repartition(5).write.parquet(os.path.join(src, "draw_sales.parquet"))
    got = Q.draw_sales_stream_totals(spark, src, out_dir=tempfile.mkdtemp(prefix="stream-out-"))
    assert_same(got, duck(odd_dir), SQ.DRAW_PERIOD_TOTALS_SQL, sort_cols=3)


def test_alerts_follow_rows_that_arrive_in_any_order(spark):
    # Made-up predictions of three accounts over eight months, some of them twice, in files that ignore their order.
    chosen = random.Random(3)
    rows = [(f"r{k}", f"a{k % 3}", chosen.choice(["p", None]), "1", chosen.choice([HEAVY] * 4 + ["x", None]),
             f"2024-{chosen.randrange(1, 9):02d}-{chosen.randrange(1, 29):02d} 03:00:00") for k in range(150)]
    schema = "result_uuid string, account string, provincename string, provinceid string, prediction string, preds_time string"
    source = tempfile.mkdtemp(prefix="stream-src-")
    table = os.path.join(source, "risk_results.parquet")
    spark.createDataFrame([], schema).coalesce(1).write.parquet(table)
    out = tempfile.mkdtemp(prefix="stream-out-")
    assert Q.risk_alert_stream(spark, source, out_dir=out).count() == 0
    for part in range(5):
        spark.createDataFrame(rows[part * 30:(part + 1) * 30] + rows[:part], schema).coalesce(1).write.mode("append").parquet(table)
        found = Q.risk_alert_stream(spark, source, out_dir=out)
        streaks, expected = {}, {}
        for name, account, _, _, prediction, time in sorted(rows[:(part + 1) * 30], key=lambda row: (row[5], row[0])):
            if prediction is not None:
                streaks[account] = streaks.get(account, 0) + 1 if prediction == HEAVY else 0
            if prediction == HEAVY and streaks[account] > 2:
                expected[name] = (account, time, streaks[account])
        assert {r["result_uuid"]: (r["account"], str(r["preds_time"]), r["status"]) for r in found.collect()} == expected
    assert len(expected) > 10
