"""Persona queries and jobs over a folder of tables, each as ``fn(spark, tables_dir)``.

Deterministic steps (vocabularies, encoding, ranges, scaling) carry ``*_SQL``
reference statements; clustering results are checked by their laws (nearest
centre, centre = mean, no empty cluster) in the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lottoflow.operators import personas as P
from lottoflow.operators import segments as G
from lottoflow.session import output_dir
from lottoflow.sources import sinks
from lottoflow.sources.tables import read_table

DEFAULT_K = 4
SEED = 7


class PersonaSpace:
    """Encoded, scaled persona vectors of one profile table, with everything needed to read them back."""

    def __init__(self, spark: SparkSession, profiles: DataFrame, limit_ids: int | None = None):
        self.spark = spark
        self.layout = P.Layout.from_vocabularies(P.vocabularies(profiles))
        if limit_ids is not None:
            keep = profiles.select("id").distinct().orderBy("id").limit(limit_ids)
            profiles = profiles.join(keep, "id", "left_semi")
        self.encoded = P.encode(profiles, self.layout)
        self.width = self.layout.width
        self.ranges = P.slot_ranges(self.encoded, self.width)
        self.scaled = P.persisted(P.scale(self.encoded, self.ranges))

    def projection(self) -> DataFrame:
        means, comps = P.principal_components(self.scaled, self.width)
        return P.persisted(P.project(self.scaled, means, comps))

    def clusters(self, k: int, seed: int = SEED) -> DataFrame:
        _, assigned = P.kmeans(self.scaled, k, "scaled", seed)
        return assigned.select("id", F.col("cluster").cast("int").alias("cluster"), "distance")

    def release(self) -> None:
        self.scaled.unpersist()


def _profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "persona_profiles")


_DEDUP = """
WITH RECURSIVE p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM persona_profiles) WHERE rn = 1)"""

PERSONA_VOCABULARIES_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS field, value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS slot
        FROM (SELECT DISTINCT CAST({f} AS VARCHAR) AS value FROM persona_profiles WHERE {f} IS NOT NULL)"""
    for f in P.CATEGORY_FIELDS)


def persona_vocabularies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category vocabularies and one-hot slot numbers for the persona fields."""
    return P.vocabularies(_profiles(spark, tables_dir))


def _daypart_sql(c: str) -> str:
    h = f"(CASE WHEN regexp_full_match(substr({c}, 1, 2), '[0-9]{{2}}') THEN CAST(substr({c}, 1, 2) AS INTEGER) END)"
    h = f"(CASE WHEN {h} <= 23 THEN {h} END)"
    return (f"[CASE WHEN {h} < 8 THEN 1.0 ELSE 0.0 END, CASE WHEN {h} >= 8 AND {h} < 16 THEN 1.0 ELSE 0.0 END, "
            f"CASE WHEN {h} >= 16 THEN 1.0 ELSE 0.0 END]")


def _encoding_sql_parts() -> str:
    parts = []
    for field, kind in P.FIELD_ORDER:
        if kind == "binary":
            parts.append(f"[CASE WHEN {field} = '{P.ONE_VALUE[field]}' THEN 1.0 ELSE 0.0 END]")
        elif kind == "number":
            parts.append(f"[COALESCE(CAST({field} AS DOUBLE), 0.0)]")
        elif kind == "daypart":
            parts.append(_daypart_sql(field))
        else:
            parts.append(f"[CASE WHEN {field} = x THEN 1.0 ELSE 0.0 END FOR x IN "
                         f"(SELECT list_sort(list(DISTINCT CAST({field} AS VARCHAR))) FROM persona_profiles "
                         f"WHERE {field} IS NOT NULL)]")
    out = parts[0]
    for p in parts[1:]:
        out = f"list_concat({out}, {p})"
    return out


_ENCODED = _DEDUP + f"""
, enc AS (SELECT id, {_encoding_sql_parts()} AS features FROM p)"""

PERSONA_ENCODING_SQL = _ENCODED + """
SELECT id, features FROM enc"""


def persona_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each profile as a numeric vector: binary codes, dayparts and full-width one-hot blocks."""
    profiles = _profiles(spark, tables_dir)
    return P.encode(profiles, P.Layout.from_vocabularies(P.vocabularies(profiles)))


_RANGES = _ENCODED + """
, slots AS (SELECT id, i - 1 AS slot, features[i] AS x FROM enc, range(1, (SELECT max(len(features)) FROM enc) + 1) t(i))
, ranges AS (SELECT CAST(slot AS INTEGER) AS slot, MIN(x) AS min_value, MAX(x) AS max_value FROM slots GROUP BY slot)"""

PERSONA_FEATURE_RANGES_SQL = _RANGES + """
SELECT slot, min_value, max_value FROM ranges"""


def persona_feature_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum and maximum of every slot of the encoded vectors."""
    profiles = _profiles(spark, tables_dir)
    layout = P.Layout.from_vocabularies(P.vocabularies(profiles))
    return P.ranges_frame(spark, P.slot_ranges(P.encode(profiles, layout), layout.width))


PERSONA_MINMAX_SCALING_SQL = _RANGES + """
SELECT id, list(CASE WHEN max_value = min_value THEN 0.0 ELSE (x - min_value) / (max_value - min_value) END
                ORDER BY s.slot) AS scaled
FROM slots s JOIN ranges r ON CAST(s.slot AS INTEGER) = r.slot GROUP BY id"""


def persona_minmax_scaling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every slot scaled to [0, 1] by the ranges over all ids (0 for a constant slot)."""
    space = PersonaSpace(spark, _profiles(spark, tables_dir))
    return space.scaled


def persona_pca_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled vectors projected on their top two principal components."""
    return PersonaSpace(spark, _profiles(spark, tables_dir)).projection()


def persona_clusters(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """k-means segments of the scaled vectors, with each id's distance to its centre."""
    return PersonaSpace(spark, _profiles(spark, tables_dir)).clusters(k)


def persona_centre_profiles(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Each segment described in readable terms from its centre."""
    space = PersonaSpace(spark, _profiles(spark, tables_dir))
    assigned = space.clusters(k).join(space.scaled, "id")
    return P.centre_profiles(spark, assigned, k, space.layout, space.ranges)


def projection_clusters(projection: DataFrame, k: int, seed: int = SEED) -> DataFrame:
    pts = projection.select("id", F.array("pc1", "pc2").alias("xy"), "pc1", "pc2")
    _, assigned = P.kmeans(pts, k, "xy", seed)
    return assigned.select("id", "pc1", "pc2", F.col("cluster").cast("int").alias("cluster"))


def persona_projection_clusters(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """A second, independent k-means on the two-dimensional projection."""
    return projection_clusters(PersonaSpace(spark, _profiles(spark, tables_dir)).projection(), k)


def elbow_curve(space: PersonaSpace, ks=range(1, 10)) -> list[tuple[int, float]]:
    """Mean distance to the nearest centre per k; one sweep advances every k on each pass."""
    fits = P.kmeans_sweep(space.scaled, ks, "scaled", SEED)
    return [(k, fits[k][1]) for k in sorted(fits)]


def persona_elbow_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean distance to the nearest centre for k = 1 to 9."""
    space = PersonaSpace(spark, _profiles(spark, tables_dir))
    return spark.createDataFrame(elbow_curve(space), "k int, mean_distance double")


def silhouette_sweep(projection: DataFrame, ks=range(2, 6)) -> list[tuple[int, float]]:
    """Mean silhouette per k of the projection's own k-means, all k fitted in one sweep."""
    pts = P.persisted(projection.select("id", F.array("pc1", "pc2").alias("xy"), "pc1", "pc2"))
    fits = P.kmeans_sweep(pts, ks, "xy", SEED)
    out = []
    for k in sorted(fits):
        assigned = P.assign(pts, fits[k][0], "xy").select(
            "id", "pc1", "pc2", F.col("cluster").cast("int").alias("cluster"))
        out.append((k, P.silhouette_2d(assigned, k)))
    pts.unpersist()
    return out


def persona_silhouette_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean silhouette for k = 2 to 5 on the two-dimensional projection."""
    proj = PersonaSpace(spark, _profiles(spark, tables_dir)).projection()
    return spark.createDataFrame(silhouette_sweep(proj), "k int, silhouette double")


def persona_k_exploration(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Elbow, silhouette and projection tables for choosing the number of segments."""
    out_dir = out_dir or output_dir(spark, "persona_exploration", tables_dir)
    space = PersonaSpace(spark, _profiles(spark, tables_dir))
    proj = space.projection()
    sinks.replace_table(proj, os.path.join(out_dir, "projection"))
    proj = spark.read.parquet(os.path.join(out_dir, "projection"))
    elbow = dict(elbow_curve(space))
    sil = dict(silhouette_sweep(proj))
    rows = [(k, elbow[k], sil.get(k)) for k in range(1, 10)]
    space.release()
    return spark.createDataFrame(rows, "k int, mean_distance double, silhouette double")


def persona_build(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, n: int | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Encode, scale and cluster customers into k segments; save the described centres, each id's
    cluster with its 2-D projection, and a separate clustering of the projection."""
    out_dir = out_dir or output_dir(spark, "persona_build", tables_dir)
    space = PersonaSpace(spark, _profiles(spark, tables_dir), limit_ids=n)
    clusters = space.clusters(k)
    proj = space.projection()
    members = clusters.join(proj, "id").select("id", "cluster", "pc1", "pc2")
    sinks.replace_table(members, os.path.join(out_dir, "members"))
    members = spark.read.parquet(os.path.join(out_dir, "members"))
    plane = projection_clusters(members.select("id", "pc1", "pc2"), k)
    sinks.replace_table(plane, os.path.join(out_dir, "projection_clusters"))
    profiles = P.centre_profiles(spark, members.select("id", "cluster").join(space.scaled, "id"), k, space.layout,
                                 space.ranges)
    sinks.write_delimited(profiles, os.path.join(out_dir, "centres"), sep="|")
    space.release()
    return profiles


def persona_assignment_run(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, fit_period: str | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Fit segments on one period (the first by default), save them, and place the customers of every period in them."""
    out_dir = out_dir or output_dir(spark, "persona_segments", tables_dir)
    snapshots = read_table(spark, tables_dir, "persona_snapshots")
    customers = G.newest_captures(snapshots)
    fit_period = fit_period or snapshots.agg(F.min("period")).first()[0]
    G.Segments.fit(customers.where(F.col("period") == F.lit(fit_period)), k, SEED).save(spark, out_dir)
    return G.Segments.load(spark, out_dir).place(customers, ("period", "id"))


def persona_segment_drift(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, out_dir: str | None = None) -> DataFrame:
    """Cluster each period on its own and show how its segments map onto those of the next, by distance and shared members.

    All periods share one encoding and scale. The cluster of every customer and each period's readable centres are stored.
    """
    out_dir = out_dir or output_dir(spark, "persona_drift", tables_dir)
    customers = G.newest_captures(read_table(spark, tables_dir, "persona_snapshots"))
    layout = P.Layout.from_vocabularies(P.vocabularies(customers))
    encoded = P.encode(customers, layout, ("period", "id"))
    ranges = P.slot_ranges(encoded, layout.width)
    sinks.replace_table(P.scale(encoded, ranges), os.path.join(out_dir, "scaled"), ["period"])
    scaled = spark.read.schema("id long, scaled array<double>, period string").parquet(os.path.join(out_dir, "scaled"))
    centres = {}
    for period in sorted(r["period"] for r in scaled.select("period").distinct().collect()):
        centres[period], placed = P.kmeans(scaled.where(F.col("period") == period), k, "scaled", SEED)
        sinks.replace_partitions(placed.select("id", "cluster", "period"), os.path.join(out_dir, "members"), ["period"])
        described = P.centre_profiles(spark, placed, k, layout, ranges).withColumn("period", F.lit(period))
        sinks.replace_partitions(described, os.path.join(out_dir, "centres"), ["period"])
    members = scaled.select("period", "id").limit(0).withColumn("cluster", F.lit(0)) if not centres else \
        spark.read.schema("id long, cluster int, period string").parquet(os.path.join(out_dir, "members"))
    return G.segment_drift(members.where(F.col("period").isin(*centres)), centres)
