"""Parts that spread work over tasks give the same result as the plain definition."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from lottoflow.operators import personas as P
from lottoflow.operators import risk as K
from lottoflow.operators import sales as S
from lottoflow.sources import sinks


def test_clusters_settle_with_fewer_distinct_points_than_clusters(spark):
    points = spark.createDataFrame([(i, [float(i % 2), 0.1]) for i in range(20)], "id int, x array<double>")
    centres, assigned = P.kmeans(points, 4, "x")
    assert len(centres) == 4
    assert assigned.agg(F.max("distance")).first()[0] == pytest.approx(0, abs=1e-9)


def test_clusters_find_separate_groups_of_very_different_size(spark):
    rng = np.random.default_rng(3)
    groups = [((0.0, 0.0), 3000), ((10.0, 0.0), 20), ((0.0, 10.0), 20)]
    rows = [(g, [float(a) for a in rng.normal(middle, 0.1)]) for g, (middle, n) in enumerate(groups) for _ in range(n)]
    points = spark.createDataFrame(rows, "grp int, x array<double>")
    _, assigned = P.kmeans(points, 3, "x")
    found = assigned.groupBy("grp").agg(F.collect_set("cluster").alias("c")).collect()
    assert sorted(len(r["c"]) for r in found) == [1, 1, 1]
    assert len({r["c"][0] for r in found}) == 3


def test_expanded_rows_are_all_pairs_once(spark):
    left = spark.createDataFrame([("a",), ("b",)], "city string")
    right = spark.range(500).withColumnRenamed("id", "draw")
    pairs = S.expand_rows(left, right)
    assert pairs.count() == pairs.distinct().count() == 1000
    assert S.expand_rows(left, right.limit(0)).count() == 0


def test_gender_index_is_by_frequency_then_name(spark):
    # Made-up players for this test.
    rows = spark.createDataFrame([("1", "b"), ("2", "a"), ("3", "c"), ("4", "c")], "account string, gender string")
    indexed = {r["gender"]: r["gender_index"] for r in K.gender_indexer(rows).transform(rows).collect()}
    assert indexed == {"c": 0.0, "a": 1.0, "b": 2.0}
    assert indexed == {r["gender"]: r["gender_index"] for r in K.gender_frequency_index(rows).collect()}


def test_a_partition_folder_gets_few_files(spark, tmp_path):
    path = str(tmp_path / "table")
    sinks.replace_table(spark.range(4000).select("id", (F.col("id") % 5).alias("part")).repartition(40), path, ["part"])
    stored = spark.read.parquet(path)
    assert stored.count() == 4000
    assert stored.select(F.input_file_name().alias("f")).distinct().count() == 5
