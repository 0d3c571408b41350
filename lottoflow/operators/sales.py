"""Draw-sales operators: validation, per-draw cell totals, the forecast grid, lags and gap-filling means.

Raw sales rows are aggregated once into *cells* (city, game, draw number).
Everything downstream (means, lags, actuals, series statistics) works on
cells, which are orders of magnitude fewer than rows. The aggregation is a
plain partial/final ``groupBy``, so the hot city that holds a large share of
the rows is combined map-side before the shuffle and never lands whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lottoflow.functions.scalars import seven_digit_draw

CITY, GAME, DRAW = "cityname", "gamename", "drawnum"
PAIR = (CITY, GAME)
CELL = (CITY, GAME, DRAW)


def valid_draw_rows(sales: DataFrame) -> DataFrame:
    """Rows usable for forecasting: seven-digit draw text and a city name; adds ``drawnum``."""
    return (sales.where(seven_digit_draw("saledrawnumber") & F.col(CITY).isNotNull())
            .withColumn(DRAW, F.col("saledrawnumber").cast("int")))


def cell_totals(valid: DataFrame) -> DataFrame:
    """Exact decimal total, row count and non-null amount count per (city, game, draw).

    ``total_amount`` is null when every amount of the cell is null.
    """
    return (valid.groupBy(*CELL).agg(
        F.sum("drawsaleamount").alias("total_amount"),
        F.count(F.lit(1)).alias("row_count"),
        F.count("drawsaleamount").alias("amount_count"),
    ))


def period_totals(sales: DataFrame) -> DataFrame:
    """Total sales per city, game and draw number, with the cell's row count."""
    return cell_totals(valid_draw_rows(sales)).select(*CELL, "total_amount", "row_count")


def default_targets(valid: DataFrame, per_game: int = 3) -> DataFrame:
    """Each game's ``per_game`` largest draw numbers, as (gamename, drawnum)."""
    draws = valid.select(GAME, DRAW).distinct()
    w = Window.partitionBy(GAME).orderBy(F.col(DRAW).desc())
    return draws.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= per_game).drop("_r")


def target_table(valid: DataFrame, targets: Sequence[int] | None) -> DataFrame:
    """Game and target pairs: the defaults, or the same given list for every valid game."""
    if targets is None:
        return default_targets(valid)
    games = valid.select(GAME).distinct()
    return games.withColumn(DRAW, F.explode(F.array(*[F.lit(int(t)) for t in targets])))


def expand_rows(left: DataFrame, right: DataFrame, buckets: int = 32) -> DataFrame:
    """Every row of ``left`` paired with every row of ``right``, as an equi-join.

    ``right`` is dealt over buckets and ``left`` copied into each, so the output is
    made in as many tasks as there are buckets. Both sides are dimensions, not facts.
    """
    dealt = right.withColumn("_bucket", F.pmod(F.xxhash64(*right.columns), F.lit(buckets)))
    copies = left.withColumn("_bucket", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))))
    return copies.join(dealt, "_bucket").drop("_bucket")


def forecast_grid(valid: DataFrame, targets: Sequence[int] | None = None) -> DataFrame:
    """Every valid city x every valid game x that game's target draws (gamename, cityname, drawnum)."""
    cities = valid.select(CITY).distinct()
    return expand_rows(cities, target_table(valid, targets)).select(*CELL)


def grid_cells(valid: DataFrame, cells: DataFrame, targets: Sequence[int] | None = None) -> DataFrame:
    """The grid with ``has_sales``: true when the cell has at least one valid row."""
    grid = forecast_grid(valid, targets)
    present = cells.select(*CELL, F.lit(True).alias("has_sales"))
    return grid.join(present, list(CELL), "left").select(
        *CELL, F.coalesce("has_sales", F.lit(False)).alias("has_sales"))


def lag_history(grid: DataFrame, cells: DataFrame, n: int = 3) -> DataFrame:
    """For each grid cell, ``lags`` = totals at draw numbers d-1 ... d-n as doubles, null where absent.

    Only the cells a lag actually needs are joined: the grid is expanded to
    (cell, k) pairs first, so the join reads the lag draws, not whole series.
    """
    wanted = grid.select(*CELL, F.explode(F.sequence(F.lit(1), F.lit(n))).alias("_k"))
    wanted = wanted.withColumn("_lag_draw", F.col(DRAW) - F.col("_k"))
    totals = cells.select(F.col(CITY), F.col(GAME), F.col(DRAW).alias("_lag_draw"),
                          F.col("total_amount").cast("double").alias("_v"))
    joined = wanted.join(totals, [CITY, GAME, "_lag_draw"], "left")
    lags = [F.max(F.when(F.col("_k") == k, F.col("_v"))) for k in range(1, n + 1)]
    return joined.groupBy(*CELL).agg(F.array(*lags).alias("lags"))


def row_means(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mean raw-row amount per pair and per city, from cell sums and non-null counts.

    Returns (pair means with ``pair_mean``, city means with ``city_mean``).
    """
    pair = cells.groupBy(*PAIR).agg(F.sum("total_amount").alias("_s"), F.sum("amount_count").alias("_c"))
    pair = pair.where(F.col("_c") > 0)
    city = pair.groupBy(CITY).agg((F.sum("_s").cast("double") / F.sum("_c")).alias("city_mean"))
    pair = pair.select(*PAIR, (F.col("_s").cast("double") / F.col("_c")).alias("pair_mean"))
    return pair, city


def total_means(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mean cell total per pair and per city (cells without a total are not averaged)."""
    t = cells.where(F.col("total_amount").isNotNull())
    pair = t.groupBy(*PAIR).agg(F.sum("total_amount").alias("_s"), F.count(F.lit(1)).alias("_c"))
    city = pair.groupBy(CITY).agg((F.sum("_s").cast("double") / F.sum("_c")).alias("city_mean"))
    pair = pair.select(*PAIR, (F.col("_s").cast("double") / F.col("_c")).alias("pair_mean"))
    return pair, city


def means_table(pair: DataFrame, city: DataFrame) -> DataFrame:
    """Pair means next to their city's mean (one row per pair with a mean)."""
    return pair.join(city, CITY, "left").select(*PAIR, "pair_mean", "city_mean")


def filled_lags(grid: DataFrame, cells: DataFrame, n: int, pair: DataFrame, city: DataFrame) -> DataFrame:
    """Lags with gaps filled from the pair mean, else the city mean, else 0 (column ``y``)."""
    lags = lag_history(grid, cells, n)
    out = (lags.join(pair, list(PAIR), "left").join(city, CITY, "left"))
    fill = F.coalesce(F.col("pair_mean"), F.col("city_mean"), F.lit(0.0))
    return out.select(*CELL, "lags", F.transform("lags", lambda v: F.coalesce(v, fill)).alias("y"))


def attach_actuals(df: DataFrame, cells: DataFrame, name: str = "true_amount") -> DataFrame:
    """Add the cell's own total as a double, 0 when the cell has no total."""
    t = cells.select(*CELL, F.col("total_amount").cast("double").alias("_t"))
    return df.join(t, list(CELL), "left").withColumn(name, F.coalesce("_t", F.lit(0.0))).drop("_t")


def dimension_ids(valid: DataFrame) -> DataFrame:
    """Province, city and game ids per (city, game), from the smallest (provinceid, cityid, gameid, provincename)."""
    key = F.struct("provinceid", "cityid", "gameid", "provincename")
    return (valid.groupBy(*PAIR).agg(F.min(key).alias("_k"))
            .select(*PAIR, "_k.provinceid", "_k.provincename", "_k.cityid", "_k.gameid"))


def sales_vocabulary(sales: DataFrame) -> DataFrame:
    """Distinct non-null provinces, cities and games, as (dimension, value)."""
    pairs = F.explode(F.array(
        F.struct(F.lit("province").alias("dimension"), F.col("provincename").alias("value")),
        F.struct(F.lit("city").alias("dimension"), F.col("cityname").alias("value")),
        F.struct(F.lit("game").alias("dimension"), F.col("gamename").alias("value")),
    ))
    return (sales.select(pairs.alias("_p")).select("_p.*").where(F.col("value").isNotNull()).distinct())


def approx_station_counts(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct station ids per city (mergeable, fixed memory per city)."""
    return (sales.where(F.col(CITY).isNotNull()).groupBy(CITY)
            .agg(F.approx_count_distinct("stationid", rsd).cast("long").alias("stations_approx")))


def approx_total_quantiles(cells: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99),
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the cell totals of each game (rank error about 1/accuracy)."""
    t = cells.where(F.col("total_amount").isNotNull())
    agg = t.groupBy(GAME).agg(F.percentile_approx(F.col("total_amount").cast("double"),
                                                  [float(q) for q in qs], accuracy).alias("_v"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return (agg.select(GAME, F.arrays_zip(qarr.alias("q"), F.col("_v").alias("value")).alias("_z"))
            .select(GAME, F.explode("_z").alias("_e"))
            .select(GAME, F.col("_e.q").alias("q"), F.col("_e.value").alias("value")))


def ingest_checks(sales: DataFrame) -> Column:
    """Quarantine reason for a raw sales row, or null when it is valid."""
    return (F.when(~F.coalesce(seven_digit_draw("saledrawnumber"), F.lit(False)), F.lit("bad_draw_number"))
            .when(F.col(CITY).isNull(), F.lit("null_city"))
            .when(F.col("drawsaleamount").isNull(), F.lit("null_amount")))


def station_concentration(valid: DataFrame, top: int = 10) -> DataFrame:
    """How much of each city's yearly sales its largest stations take.

    Per (city, year of the draw number): station count, city total, the top
    station (ties to the smaller id), its share, the share of the ``top``
    largest stations and the Herfindahl index (sum of squared station shares).
    Shares are null when the city total is not positive.

    Rows are first summed per station with partial aggregation, so a city
    holding a large share of the rows is combined map-side; the ranking window
    then sees one row per station, bounded by the city's station count.
    """
    year = (F.col(DRAW) / 1000).cast("int")
    stations = (valid.groupBy(CITY, year.alias("year"), "stationid")
                .agg(F.sum("drawsaleamount").alias("station_amount"))
                .where(F.col("station_amount").isNotNull()))
    w = Window.partitionBy(CITY, "year")
    ranked = (stations
              .withColumn("_rank", F.row_number().over(w.orderBy(F.col("station_amount").desc(), "stationid")))
              .withColumn("_city", F.sum("station_amount").over(w)))
    share = F.when(F.col("_city") > 0, F.col("station_amount").cast("double") / F.col("_city").cast("double"))
    return (ranked.groupBy(CITY, "year").agg(
        F.count(F.lit(1)).alias("stations"),
        F.first("_city").alias("total_amount"),
        F.min_by("stationid", "_rank").alias("top_station"),
        F.sum(F.when(F.col("_rank") == 1, share)).alias("top1_share"),
        F.sum(F.when(F.col("_rank") <= top, share)).alias(f"top{top}_share"),
        F.sum(share * share).alias("hhi"),
    ))


def late_loads(sales: DataFrame, days: int = 7, salts: int = 32) -> DataFrame:
    """Rows loaded more than ``days`` after their draw's first load, per game and year.

    The table carries no draw date, so a draw's earliest load time stands in
    for it. Per (game, year of the draw number): rows, late rows, total and
    late amount, both shares, and the longest delay in days.

    First loads are one row per (game, draw): a dimension bounded by the draw
    calendar, not by the data, and computed with a partial aggregate. For the join
    back, each is copied ``salts`` times and the rows of a draw are spread over the
    copies, so a hot draw never sits in one task.
    """
    rows = (sales.where(seven_digit_draw("saledrawnumber") & F.col("loadtime").isNotNull())
            .select(GAME, F.col("saledrawnumber").cast("int").alias(DRAW), "loadtime", "drawsaleamount"))
    first = (rows.groupBy(GAME, DRAW).agg(F.min("loadtime").alias("_first"))
             .withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long")))))
    rows = rows.withColumn("_salt", F.pmod(F.xxhash64("loadtime", "drawsaleamount"), F.lit(salts)))
    delay = (F.unix_micros(F.col("loadtime")) - F.unix_micros(F.col("_first"))) / F.lit(86_400_000_000.0)
    late = F.col("loadtime") > F.col("_first") + F.make_dt_interval(F.lit(days))
    joined = rows.join(first, [GAME, DRAW, "_salt"]).select(
        GAME, (F.col(DRAW) / 1000).cast("int").alias("year"), "drawsaleamount",
        late.alias("_late"), delay.alias("_delay"))
    out = joined.groupBy(GAME, "year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_late"), 1)).alias("late_rows"),
        F.sum("drawsaleamount").alias("total_amount"),
        F.sum(F.when(F.col("_late"), F.col("drawsaleamount"))).alias("late_amount"),
        F.max("_delay").alias("max_delay_days"),
    )
    return out.select(
        GAME, "year", "rows", "late_rows",
        (F.col("late_rows") / F.col("rows")).alias("late_row_share"),
        "total_amount", F.coalesce(F.col("late_amount"), F.lit(0).cast("decimal(28,2)")).alias("late_amount"),
        F.when(F.col("total_amount") != 0,
               F.coalesce(F.col("late_amount"), F.lit(0)).cast("double") / F.col("total_amount").cast("double"))
        .alias("late_amount_share"),
        "max_delay_days",
    )


def yearly_totals(sales: DataFrame) -> DataFrame:
    """Sales per province, game and year of the draw number, with the previous year's total and growth.

    ``growth`` is total / previous - 1, null when the previous year is absent or
    not positive. The yearly sums use partial aggregation; the one-year range
    frame then runs over a series bounded by the number of years.
    """
    rows = sales.where(seven_digit_draw("saledrawnumber") & F.col("provincename").isNotNull()
                       & F.col(GAME).isNotNull())
    year = F.substring("saledrawnumber", 1, 4).cast("int")
    totals = rows.groupBy("provincename", GAME, year.alias("year")).agg(
        F.sum("drawsaleamount").alias("total_amount"), F.count(F.lit(1)).alias("row_count"))
    w = Window.partitionBy("provincename", GAME).orderBy("year").rangeBetween(-1, -1)
    prev = F.max("total_amount").over(w)
    return totals.select(
        "provincename", GAME, "year", "total_amount", "row_count", prev.alias("prev_total"),
        F.when(prev > 0, F.col("total_amount").cast("double") / prev.cast("double") - F.lit(1.0)).alias("growth"))
