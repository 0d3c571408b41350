import numpy as np
import pytest
from pyspark.sql import functions as F

from lottoflow.operators import personas as P
from lottoflow.operators import segments as G
from lottoflow.plans import persona_queries as Q
from lottoflow.sources.tables import read_delimited
from tests.compare import assert_same, duck

CASES = [
    (Q.persona_vocabularies, Q.PERSONA_VOCABULARIES_SQL, 2),
    (Q.persona_encoding, Q.PERSONA_ENCODING_SQL, 1),
    (Q.persona_feature_ranges, Q.PERSONA_FEATURE_RANGES_SQL, 1),
    (Q.persona_minmax_scaling, Q.PERSONA_MINMAX_SCALING_SQL, 1),
]


@pytest.mark.parametrize("fn,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql, keys):
    tables_dir = request.getfixturevalue(which)
    assert_same(fn(spark, tables_dir), duck(tables_dir), sql, rel=1e-9, abs_=1e-9, sort_cols=keys)


def _check_kmeans_law(x: np.ndarray, labels: np.ndarray, k: int):
    centres = np.array([x[labels == j].mean(axis=0) for j in range(k)])
    assert all((labels == j).any() for j in range(k)), "empty cluster"
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    best = d.min(axis=1)
    mine = d[np.arange(len(x)), labels]
    assert np.all(mine <= best + 1e-9 * (1 + best)), "a point is not with its nearest centre"


@pytest.mark.parametrize("k", [1, 3])
def test_clusters_are_a_lloyd_fixed_point(spark, small_dir, k):
    space = Q.PersonaSpace(spark, Q._profiles(spark, small_dir))
    got = space.clusters(k).join(space.scaled, "id").orderBy("id").collect()
    x = np.array([r["scaled"] for r in got])
    labels = np.array([r["cluster"] for r in got])
    _check_kmeans_law(x, labels, k)
    centres = np.array([x[labels == j].mean(axis=0) for j in range(k)])
    dist = np.sqrt(((x - centres[labels]) ** 2).sum(axis=1))
    assert np.allclose(dist, [r["distance"] for r in got], atol=1e-9)


def test_pca_matches_numpy(spark, small_dir):
    space = Q.PersonaSpace(spark, Q._profiles(spark, small_dir))
    x = np.array([r["scaled"] for r in space.scaled.orderBy("id").collect()])
    proj = np.array([(r["pc1"], r["pc2"]) for r in space.projection().orderBy("id").collect()])
    c = x - x.mean(axis=0)
    w, v = np.linalg.eigh(np.cov(c, rowvar=False))
    top = v[:, np.argsort(w)[::-1][:2]]
    for j in range(2):
        i = np.argmax(np.abs(top[:, j]))
        top[:, j] *= np.sign(top[i, j])
    assert np.allclose(proj, c @ top, atol=1e-8)
    assert abs(proj[:, 0].mean()) < 1e-9 and abs(np.corrcoef(proj.T)[0, 1]) < 1e-6


def test_silhouette_close_to_exact(spark, mid_dir):
    space = Q.PersonaSpace(spark, Q._profiles(spark, mid_dir))
    assigned = Q.projection_clusters(space.projection(), 3)
    got = P.silhouette_2d(assigned, 3)
    rows = assigned.collect()
    xy = np.array([(r["pc1"], r["pc2"]) for r in rows])
    lab = np.array([r["cluster"] for r in rows])
    d = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(axis=2))
    s = []
    for i in range(len(xy)):
        own = lab == lab[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab) if c != lab[i])
        s.append((b - a) / max(a, b))
    assert abs(got - float(np.mean(s))) < 0.01


def test_centre_profiles_describe_each_cluster(spark, small_dir):
    prof = Q.persona_centre_profiles(spark, small_dir, 3).collect()
    assert sorted(r["cluster"] for r in prof) == [0, 1, 2]
    assert sum(r["size"] for r in prof) == spark.read.parquet(f"{small_dir}/persona_profiles.parquet") \
        .select("id").distinct().count()
    assert {r["gender"] for r in prof} <= {"男", "女"}
    assert {r["login_daypart"] for r in prof} <= {"00-08", "08-16", "16-24"}


def test_clusters_of_no_customers(spark, small_dir, tmp_path):
    Q._profiles(spark, small_dir).limit(0).write.parquet(f"{tmp_path}/persona_profiles.parquet")
    for query in (Q.persona_feature_ranges, Q.persona_clusters):
        assert query(spark, str(tmp_path)).isEmpty()


def test_few_distinct_points_leave_clusters_empty_but_end(spark):
    points = spark.createDataFrame([(k, [float(k % 2), 1.0]) for k in range(9)], "id int, x array<double>")
    centres, assigned = P.kmeans(points, 4, "x")
    assert len(centres) == 4 and assigned.agg({"distance": "max"}).first()[0] == 0


@pytest.fixture(scope="module")
def captured(odd_dir, spark):
    return {(r["period"], r["id"]): r for r in sorted(spark.read.parquet(f"{odd_dir}/persona_snapshots.parquet").collect(), key=lambda r: r["snapshot_id"])}


def test_customers_of_all_periods_are_placed_in_saved_segments(spark, odd_dir, captured, tmp_path):
    found = {(r["period"], r["id"]): r for r in Q.persona_assignment_run(spark, odd_dir, 3, out_dir=str(tmp_path)).collect()}
    assert found.keys() == captured.keys()
    first = min(period for period, _ in captured)
    saved = G.Segments.load(spark, str(tmp_path))
    customers = G.newest_captures(spark.read.parquet(f"{odd_dir}/persona_snapshots.parquet"))
    scaled = {(r["period"], r["id"]): np.array(r["scaled"]) for r in saved.scaled(customers, ("period", "id")).collect()}
    fitted = np.array([scaled[key] for key in scaled if key[0] == first])
    assert fitted.min() == 0 and fitted.max() == 1
    labels = np.array([found[key]["cluster"] for key in scaled if key[0] == first])
    _check_kmeans_law(fitted, labels, 3)
    centres = np.array([fitted[labels == j].mean(axis=0) for j in range(3)])
    for key, row in found.items():
        distances = np.sqrt(((centres - scaled[key]) ** 2).sum(axis=1))
        assert row["distance"] == pytest.approx(distances.min(), abs=1e-7) == pytest.approx(distances[row["cluster"]], abs=1e-7)


def test_an_unseen_category_counts_as_none(spark, small_dir):
    customers = Q._profiles(spark, small_dir)
    segments = G.Segments.fit(customers, 2)
    strange = customers.limit(1).withColumn("job", F.lit("a made-up job"))
    start, width = next((start, width) for field, _, start, width in segments.layout.blocks() if field == "job")
    assert P.encode(strange, segments.layout).first()["features"][start:start + width] == [0.0] * width


def test_drift_counts_every_customer_of_two_periods(spark, odd_dir, captured, tmp_path):
    rows = Q.persona_segment_drift(spark, odd_dir, 3, str(tmp_path)).collect()
    periods = sorted({period for period, _ in captured})
    assert len(rows) == 9 * (len(periods) - 1)
    for period, following in zip(periods, periods[1:]):
        pair = [r for r in rows if (r["period"], r["next_period"]) == (period, following)]
        ids, later = ({i for p, i in captured if p == name} for name in (period, following))
        assert sum(r["shared_members"] for r in pair) == len(ids & later)
        assert sum(r["members"] for r in pair) == 3 * len(ids) and sum(r["next_members"] for r in pair) == 3 * len(later)
        for cluster in range(3):
            own = [r for r in pair if r["cluster"] == cluster]
            assert [r["next_cluster"] for r in own if r["nearest"]] == [min(own, key=lambda r: r["centre_distance"])["next_cluster"]]
    assert spark.read.parquet(f"{tmp_path}/members").count() == len(captured)
    assert spark.read.parquet(f"{tmp_path}/centres").count() == 3 * len(periods)


def test_k_reports_cover_every_k(spark, small_dir, tmp_path):
    rows = Q.persona_k_exploration(spark, small_dir, str(tmp_path)).orderBy("k").collect()
    assert [r["k"] for r in rows] == list(range(1, 10))
    distances = [r["mean_distance"] for r in rows]
    assert distances[-1] < distances[0] and all(later < 1.02 * before for before, later in zip(distances, distances[1:]))
    assert [r["k"] for r in rows if r["silhouette"] is not None] == [2, 3, 4, 5] and all(-1 <= r["silhouette"] <= 1 for r in rows[1:5])


def test_whole_build_stores_members_and_readable_centres(spark, small_dir, tmp_path):
    profiles = Q.persona_build(spark, small_dir, 3, out_dir=str(tmp_path))
    members = spark.read.parquet(f"{tmp_path}/members")
    assert profiles.agg({"size": "sum"}).first()[0] == members.count() == members.select("id").distinct().count()
    stored = read_delimited(spark, f"{tmp_path}/centres", profiles.schema).collect()
    assert {(r["cluster"], r["size"], r["job"]) for r in stored} == {(r["cluster"], r["size"], r["job"]) for r in profiles.collect()}


def _ring(spark, n=6000):
    """Made-up points on an even ring, where plain k-means steps creep for a long time."""
    at = np.random.default_rng(5).uniform(0, 2 * np.pi, n)
    return spark.createDataFrame([(i, [float(np.cos(a)), float(np.sin(a))]) for i, a in enumerate(at)], "id int, x array<double>").repartition(4).persist()


def test_creeping_clusters_settle_in_few_passes(spark, monkeypatch):
    points, passes, one = _ring(spark), [], P._lloyd_pass
    monkeypatch.setattr(P, "_lloyd_pass", lambda *args: passes.append(1) or one(*args))
    centres, assigned = P.kmeans(points, 5, "x")
    rows = assigned.collect()
    _check_kmeans_law(np.array([r["x"] for r in rows]), np.array([r["cluster"] for r in rows]), 5)
    assert len(passes) <= 40


def test_silhouettes_sum_far_points_once_for_each_cell(spark):
    xy = np.random.default_rng(3).normal(size=(1500, 2))
    own = (xy[:, 0] > 0).astype(int) + (xy[:, 1] > 1)
    d = np.sqrt(((xy[:, None] - xy[None]) ** 2).sum(axis=2))
    sums = np.array([d[:, own == c].sum(axis=1) for c in range(3)])
    sizes, rows = np.bincount(own), np.arange(len(xy))
    a, means = sums[own, rows] / (sizes[own] - 1), sums / sizes[:, None]
    means[own, rows] = np.inf
    b = means.min(axis=0)
    points = spark.createDataFrame([(float(x), float(y), int(c)) for (x, y), c in zip(xy, own)], "pc1 double, pc2 double, cluster int")
    assert P.silhouette_2d(points, 3) == pytest.approx(((b - a) / np.maximum(a, b)).mean(), abs=0.002)
    mid = np.arange(4) + 0.5
    cells = np.zeros((3, 1, 4, 4))
    cells[:, 0, 3, 0] = 7, 3.5, 0.5
    assert P._far_sums(cells, mid, mid)[0, 0, 0, 0] == 21 and P._far_sums(cells, mid, mid)[0, 0, 2, 0] == 0


def test_a_period_is_filtered_before_captures_are_grouped(spark, small_dir, capsys):
    snapshots = spark.read.parquet(f"{small_dir}/persona_snapshots.parquet")
    G.newest_captures(snapshots).where(F.col("period") == "made up").explain()
    assert "EqualTo(period,made up)" in capsys.readouterr().out
