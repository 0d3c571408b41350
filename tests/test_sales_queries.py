import pytest

from lottoflow.plans import sales_queries as Q
from tests.compare import assert_same, duck

# (query, reference SQL, number of key columns)
CASES = [
    (Q.draw_period_totals, Q.DRAW_PERIOD_TOTALS_SQL, 3),
    (Q.forecast_grid_cells, Q.FORECAST_GRID_CELLS_SQL, 3),
    (Q.draw_lag_history, Q.DRAW_LAG_HISTORY_SQL, 3),
    (Q.fallback_row_means, Q.FALLBACK_ROW_MEANS_SQL, 2),
    (Q.fallback_total_means, Q.FALLBACK_TOTAL_MEANS_SQL, 2),
    (Q.forecast_dimension_ids, Q.FORECAST_DIMENSION_IDS_SQL, 2),
    (Q.forecast_with_actuals, Q.FORECAST_WITH_ACTUALS_SQL, 3),
    (Q.sgd_trend_forecast, Q.SGD_TREND_FORECAST_SQL, 3),
    (Q.linear_trend_forecast, Q.LINEAR_TREND_FORECAST_SQL, 3),
    (Q.series_first_difference, Q.SERIES_FIRST_DIFFERENCE_SQL, 3),
    (Q.drift_forecast, Q.DRIFT_FORECAST_SQL, 2),
    (Q.sales_vocabulary, Q.SALES_VOCABULARY_SQL, 2),
    (Q.rolling_draw_backtest, Q.ROLLING_DRAW_BACKTEST_SQL, 3),
    (Q.daily_sales_totals, Q.DAILY_SALES_TOTALS_SQL, 3),
    (Q.daily_sales_backtest, Q.DAILY_SALES_BACKTEST_SQL, 3),
    (Q.draw_forecast_arima_ten_job, Q.DRAW_FORECAST_ARIMA_TEN_JOB_SQL, 3),
    (Q.forecast_error_summary, Q.FORECAST_ERROR_SUMMARY_SQL, 2),
    (Q.station_sales_concentration, Q.STATION_SALES_CONCENTRATION_SQL, 2),
    (Q.late_load_report, Q.LATE_LOAD_REPORT_SQL, 2),
    (Q.sales_forecast_backtest_by_method, Q.SALES_FORECAST_BACKTEST_BY_METHOD_SQL, 4),
    (Q.province_game_yearly_sales, Q.PROVINCE_GAME_YEARLY_SALES_SQL, 3),
]


@pytest.mark.parametrize("fn,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql, keys):
    tables_dir = request.getfixturevalue(which)
    df = fn(spark, tables_dir)
    if "lotterynum" in df.columns:
        df = df.select("cityname", "gamename", "lotterynum", "gameid", "forecast_amount", "true_amount")
        sql = f"SELECT cityname, gamename, lotterynum, gameid, forecast_amount, true_amount FROM ({sql})"
    assert_same(df, duck(tables_dir), sql, rel=1e-9, abs_=1e-6, sort_cols=keys)
