"""What follows from draw sales: how complete open draws are, each station's part, and draws out of the usual range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lottoflow.functions.scalars import seven_digit_draw
from lottoflow.operators.sales import CELL, DRAW, GAME, PAIR, cell_totals

DAY_MICROS = 86_400_000_000


def amount_rows(sales: DataFrame) -> DataFrame:
    """Rows with a readable draw number and an amount: game, drawnum, loadtime, amount. Null cities stay."""
    return (sales.where(seven_digit_draw("saledrawnumber") & F.col("drawsaleamount").isNotNull())
            .select(GAME, F.col("saledrawnumber").cast("int").alias(DRAW), "loadtime", F.col("drawsaleamount").alias("amount")))


def midnight_after_newest(rows: DataFrame) -> int:
    """Epoch microseconds of the first midnight UTC after the newest draw's first load; 0 without rows."""
    opened = rows.groupBy(GAME, DRAW).agg(F.unix_micros(F.min("loadtime")).alias("opened"))
    newest = opened.agg(F.max("opened")).first()[0]
    return 0 if newest is None else (newest // DAY_MICROS + 1) * DAY_MICROS


def open_draw_estimates(rows: DataFrame, as_of: int, settled_days: int = 90) -> DataFrame:
    """Expected final sales of every draw opened less than ``settled_days`` before ``as_of`` (epoch microseconds).

    An open draw of age e is as complete as the settled draws of its game were at that age, by amount.
    Each settled amount is counted under the youngest open age that it had arrived by, so what is compared
    in the end is one row per open age and not per sale.
    """
    loaded = F.unix_micros("loadtime")
    draws = rows.groupBy(GAME, DRAW).agg(
        F.min("loadtime").alias("opened"), F.sum("amount").alias("final_amount"),
        F.sum(F.when(loaded < as_of, F.col("amount"))).alias("known_amount"))
    draws = draws.withColumn("age", F.lit(as_of) - F.unix_micros("opened")).where(F.col("age") > 0)
    settled = F.col("age") >= settled_days * DAY_MICROS
    still_open = draws.where(~settled)
    ages = still_open.groupBy(GAME).agg(F.array_sort(F.collect_set("age")).alias("ages"))
    delay = loaded - F.unix_micros("opened")
    arrived_by = F.when(delay <= F.col("ages")[0], F.col("ages")[0]).otherwise(F.array_min(F.filter("ages", lambda age: age >= delay)))
    history = (rows.where(loaded < as_of).join(draws.where(settled).select(GAME, DRAW, "opened"), [GAME, DRAW]).join(ages, GAME)
               .groupBy(GAME, arrived_by.alias("arrived_by")).agg(F.sum("amount").alias("amount")))
    filled = (still_open.select(GAME, DRAW, "age").join(history, GAME).groupBy(GAME, DRAW)
              .agg(F.sum(F.when(F.col("arrived_by") <= F.col("age"), F.col("amount")).otherwise(F.lit(0))).cast("double").alias("part"),
                   F.sum("amount").cast("double").alias("whole")))
    known_share = F.when(F.col("whole") != 0, F.col("part") / F.col("whole"))
    return still_open.join(filled, [GAME, DRAW], "left").withColumn("known_share", known_share).select(
        GAME, DRAW, "opened", "known_amount", "known_share",
        F.when(F.col("known_share") != 0, F.col("known_amount").cast("double") / F.col("known_share")).alias("expected_amount"),
        "final_amount")


def station_shares(valid: DataFrame, recent: int = 10) -> DataFrame:
    """Each station's part of its city and game's sales in the series' last ``recent`` draws.

    Refunds above sales count as nothing sold. Where nothing was sold at all, the stations share equally.
    """
    newest_first = Window.partitionBy(*PAIR).orderBy(F.desc(DRAW))
    last = (cell_totals(valid).where(F.col("total_amount").isNotNull())
            .select(*CELL, F.row_number().over(newest_first).alias("_back")).where(F.col("_back") <= recent).drop("_back"))
    stations = valid.join(last, list(CELL), "left_semi").groupBy(*PAIR, "stationid").agg(
        F.coalesce(F.sum("drawsaleamount"), F.lit(0)).cast("decimal(28,2)").alias("recent_amount"))
    sold = F.greatest("recent_amount", F.lit(0).cast("decimal(28,2)"))
    series = stations.groupBy(*PAIR).agg(F.sum(sold).alias("_sold"), F.count("*").alias("_stations"))
    share = F.when(F.col("_sold") > 0, sold.cast("double") / F.col("_sold").cast("double")).otherwise(1 / F.col("_stations"))
    return stations.join(series, list(PAIR)).select(*PAIR, "stationid", "recent_amount", share.alias("share"))


def _twice_median(values: Column, n: int) -> Column:
    """Sum of the two middle values of an array of ``n`` (the middle one twice if ``n`` is odd), exact for decimals; null if it is shorter."""
    ordered = F.array_sort(values)
    return F.get(ordered, F.lit((n - 1) // 2)) + F.get(ordered, F.lit(n // 2))


def unusual_draws(valid: DataFrame, limit: float = 10, before: int = 10) -> DataFrame:
    """Draws whose total is over ``limit`` spreads from the median of the ``before`` draws before, and the station that moved most.

    The spread is the median distance of those draws from their median. A station's change is its sales in
    the draw less its mean over the draws before. Ranges are judged on exact decimals; only the sales of flagged
    draws and their ``before`` predecessors are looked at by station.
    """
    in_turn = Window.partitionBy(*PAIR).orderBy(DRAW)
    points = cell_totals(valid).where(F.col("total_amount").isNotNull()).select(
        *CELL, "total_amount", F.collect_list("total_amount").over(in_turn.rowsBetween(-before, -1)).alias("_past"),
        F.collect_list(DRAW).over(in_turn.rowsBetween(-before, 0)).alias("_draws")).where(F.size("_past") == before)
    points = points.withColumn("_median2", _twice_median(F.col("_past"), before))
    distances = F.transform("_past", lambda total: F.abs(total + total - F.col("_median2")))
    points = points.withColumn("_spread4", _twice_median(distances, before))
    away = F.abs(F.col("total_amount") + F.col("total_amount") - F.col("_median2"))
    flagged = points.where(away + away > F.lit(limit) * F.col("_spread4")).select(
        *CELL, "total_amount", (F.col("_median2").cast("double") / 2).alias("expected"), (F.col("_spread4").cast("double") / 4).alias("spread"), "_draws")
    flagged = flagged.select(*PAIR, F.struct(DRAW, "total_amount", "expected", "spread").alias("point"), F.explode("_draws").alias(DRAW))
    amount = F.col("drawsaleamount")
    stations = (valid.select(*CELL, "stationid", "drawsaleamount").join(flagged, list(CELL)).groupBy(*PAIR, "point", "stationid")
                .agg(F.coalesce(F.sum(F.when(F.col(DRAW) == F.col("point.drawnum"), amount * before).otherwise(-amount)), F.lit(0)).alias("moved")))
    above = F.col("point.total_amount").cast("double") > F.col("point.expected")
    top = F.min_by(F.struct("stationid", "moved"), F.struct(F.when(above, -F.col("moved")).otherwise(F.col("moved")), "stationid"))
    return stations.groupBy(*PAIR, "point").agg(top.alias("top")).select(
        *PAIR, "point.*", F.col("top.stationid").alias("top_station"), (F.col("top.moved").cast("double") / before).alias("station_change"))
