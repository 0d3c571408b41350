"""Customer segments that outlive the data they were fitted on: saved, loaded, and compared between periods."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lottoflow.operators import personas as P
from lottoflow.sources import sinks


def newest_captures(snapshots: DataFrame) -> DataFrame:
    """One row for each (period, id): the one captured last, by ``snapshot_id``."""
    others = [c for c in snapshots.columns if c not in ("period", "id")]
    newest = snapshots.groupBy("period", "id").agg(F.max_by(F.struct(*others), "snapshot_id").alias("newest"))
    # The keys stay columns of their own, so that a filter on the period is applied before the rows are grouped.
    return newest.select(*[c if c in ("period", "id") else F.col(f"newest.{c}") for c in snapshots.columns])


@dataclass(frozen=True)
class Segments:
    """All it takes to place a customer: category vocabularies, slot ranges and scaled centres."""

    layout: P.Layout
    ranges: list[tuple[float, float]]
    centres: list[list[float]]

    @staticmethod
    def fit(profiles: DataFrame, k: int, seed: int = 1) -> Segments:
        layout = P.Layout.from_vocabularies(P.vocabularies(profiles))
        encoded = P.encode(profiles, layout)
        ranges = P.slot_ranges(encoded, layout.width)
        scaled = P.persisted(P.scale(encoded, ranges))
        centres, _ = P.kmeans(scaled, k, "scaled", seed)
        scaled.unpersist()
        return Segments(layout, ranges, centres)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the three parts as tables below ``path``; each is as small as one encoded row times the centres."""
        words = [(field, value, slot) for field, values in self.layout.vocab.items() for slot, value in enumerate(values)]
        sinks.replace_table(spark.createDataFrame(words, "field string, value string, slot int").coalesce(1), f"{path}/vocabularies")
        sinks.replace_table(P.ranges_frame(spark, self.ranges).coalesce(1), f"{path}/ranges")
        sinks.replace_table(spark.createDataFrame(list(enumerate(self.centres)), "cluster int, centre array<double>").coalesce(1), f"{path}/centres")

    @staticmethod
    def load(spark: SparkSession, path: str) -> Segments:
        layout = P.Layout.from_vocabularies(spark.read.parquet(f"{path}/vocabularies"))
        ranges = [(r["min_value"], r["max_value"]) for r in spark.read.parquet(f"{path}/ranges").orderBy("slot").collect()]
        return Segments(layout, ranges, [list(r["centre"]) for r in spark.read.parquet(f"{path}/centres").orderBy("cluster").collect()])

    def scaled(self, profiles: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        return P.scale(P.encode(profiles, self.layout, keys), self.ranges)

    def place(self, profiles: DataFrame, keys: tuple[str, ...] = ("id",)) -> DataFrame:
        """``keys`` with the nearest centre's number and distance. Unknown categories count as none."""
        return P.assign(self.scaled(profiles, keys), self.centres, "scaled", keys)


def centre_distances(centres: dict[str, list[list[float]]]) -> list[tuple]:
    """(period, next period, cluster, next cluster, distance, whether it is the nearest one), for periods in order."""
    rows, periods = [], sorted(centres)
    for period, following in zip(periods, periods[1:]):
        for cluster, centre in enumerate(centres[period]):
            distances = np.sqrt(((np.array(centres[following]) - np.array(centre)) ** 2).sum(1))
            rows += [(period, following, cluster, other, float(distance), other == int(distances.argmin())) for other, distance in enumerate(distances)]
    return rows


def segment_drift(members: DataFrame, centres: dict[str, list[list[float]]]) -> DataFrame:
    """How the clusters of each period map onto those of the next one.

    ``members`` holds (period, id, cluster); ``centres`` the few centres of each period in one common space.
    """
    spark = members.sparkSession
    pairs = spark.createDataFrame(centre_distances(centres), "period string, next_period string, cluster int, next_cluster int, centre_distance double, nearest boolean")
    sizes = members.groupBy("period", "cluster").agg(F.count("*").alias("members"))
    follow = pairs.select("period", "next_period").distinct()
    later = members.select(F.col("period").alias("next_period"), "id", F.col("cluster").alias("next_cluster"))
    shared = (members.join(F.broadcast(follow), "period").join(later, ["next_period", "id"])
              .groupBy("period", "cluster", "next_cluster").agg(F.count("*").alias("shared_members")))
    next_sizes = sizes.select(F.col("period").alias("next_period"), F.col("cluster").alias("next_cluster"), F.col("members").alias("next_members"))
    return (pairs.join(sizes, ["period", "cluster"], "left").join(next_sizes, ["next_period", "next_cluster"], "left")
            .join(shared, ["period", "cluster", "next_cluster"], "left")
            .select("period", "next_period", "cluster", "next_cluster", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("members", "next_members", "shared_members")],
                    "centre_distance", "nearest"))
