"""Customer personas: encoding profiles as vectors, scaling, PCA, k-means and readable centre profiles.

One ``Layout`` object, built from the category vocabularies, drives both the
encoding and the decoding of centres, so slot positions are never hard-coded.
Only bounded things reach the driver: vocabularies (category values), per-slot
ranges and means, k centres, the 2-D histogram used for silhouettes, and a
bounded number of points that could still change their cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from lottoflow.functions.scalars import daypart_slots, one_hot

CATEGORY_FIELDS = ["job", "address", "education", "game_id", "payment", "risk", "reputation"]
# Binary fields: the value coded 1 (female; married) and the text shown for each side when decoding.
FEMALE, MALE, MARRIED, SINGLE = "女", "男", "已婚", "未婚"
DAYPARTS = ("00-08", "08-16", "16-24")
# Vector order: (field, kind). Kinds: binary, number, onehot, daypart.
FIELD_ORDER = [
    ("gender", "binary"), ("age", "number"), ("income", "number"),
    ("job", "onehot"), ("address", "onehot"), ("education", "onehot"),
    ("marriage", "binary"), ("family_size", "number"), ("kids_num", "number"),
    ("login_time", "daypart"),
    ("stay_time", "number"), ("bounce_rate", "number"), ("active_degree", "number"), ("amount", "number"),
    ("trade_time", "daypart"),
    ("game_id", "onehot"), ("payment", "onehot"), ("risk", "onehot"), ("reputation", "onehot"),
]
ONE_VALUE = {"gender": FEMALE, "marriage": MARRIED}
OTHER_VALUE = {"gender": MALE, "marriage": SINGLE}
#: Centres and points nearer to each other than this are equal up to summation-order rounding.
TOLERANCE = 1e-9
#: k-means: steps before any extrapolation, steps an extrapolation looks back on, and how many numbers the
#: points may hold that the driver takes to finish the last steps.
PLAIN_STEPS, MIXED_STEPS, UNDECIDED = 12, 8, 1 << 20
#: Margins between the two nearest centres are counted by powers of two, from 2 ** -MARGIN_BITS up.
MARGIN_BITS = 32
#: Cells of the silhouettes' histogram, to each side of a point's own, whose centroids it is compared with one by one.
NEAR = 2


def vocabularies(profiles: DataFrame) -> DataFrame:
    """(field, value, slot): distinct non-null values of each category field in code-point order."""
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value"))
                                for f in CATEGORY_FIELDS]))
    distinct = profiles.select(pairs.alias("_p")).select("_p.*").where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("field").orderBy("value")
    return distinct.withColumn("slot", (F.row_number().over(w) - 1).cast("int"))


@dataclass(frozen=True)
class Layout:
    """Slot positions of every field, derived from the vocabularies."""

    vocab: dict

    @staticmethod
    def from_vocabularies(vocab_df: DataFrame) -> Layout:
        rows = vocab_df.collect()  # as long as one encoded row
        vocab: dict[str, list[str]] = {f: [] for f in CATEGORY_FIELDS}
        for r in sorted(rows, key=lambda r: (r["field"], r["slot"])):
            vocab[r["field"]].append(r["value"])
        return Layout(vocab={k: tuple(v) for k, v in vocab.items()})

    def blocks(self) -> list[tuple[str, str, int, int]]:
        """(field, kind, first slot, width) in vector order."""
        out, pos = [], 0
        for field, kind in FIELD_ORDER:
            width = {"binary": 1, "number": 1, "daypart": 3}.get(kind) or len(self.vocab[field])
            out.append((field, kind, pos, width))
            pos += width
        return out

    @property
    def width(self) -> int:
        f, k, p, w = self.blocks()[-1]
        return p + w


def _block(field: str, kind: str, layout: Layout) -> Column:
    c = F.col(field)
    if kind == "binary":
        return one_hot(c, [ONE_VALUE[field]])
    if kind == "number":
        return F.array(F.coalesce(c.cast("double"), F.lit(0.0)))
    if kind == "daypart":
        return daypart_slots(c)
    return one_hot(c, layout.vocab[field])


def encode(profiles: DataFrame, layout: Layout, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """(id, features): one vector per id, or per value of ``keys``; repeated rows are copies and count once.

    A category that the layout does not know gives a block of zeros.
    """
    slots = F.concat(*[_block(field, kind, layout) for field, kind in FIELD_ORDER])
    return profiles.dropDuplicates(list(keys)).select(*keys, slots.alias("features"))


def _summary(df: DataFrame, col: str, metrics: tuple[str, ...]):
    """Per-slot statistics of an array column in one vectorised aggregate (Spark ML ``Summarizer``); no slots without rows."""
    vec = array_to_vector(F.col(col))
    # One group, so that no rows give no result.
    row = df.select(vec.alias("_v")).groupBy(F.lit(True)).agg(Summarizer.metrics(*metrics).summary(F.col("_v")).alias("_s")).first()
    if row is None:
        return [[] for _ in metrics]
    return [list(map(float, row["_s"][m].toArray())) for m in metrics]


def slot_ranges(encoded: DataFrame, width: int, col: str = "features") -> list[tuple[float, float]]:
    """Minimum and maximum of every slot in one aggregation pass."""
    lo, hi = _summary(encoded, col, ("min", "max"))
    return list(zip(lo, hi))


def ranges_frame(spark, ranges: list[tuple[float, float]]) -> DataFrame:
    return spark.createDataFrame([(i, lo, hi) for i, (lo, hi) in enumerate(ranges)],
                                 "slot int, min_value double, max_value double")


def scale(encoded: DataFrame, ranges: list[tuple[float, float]], col: str = "features",
          out: str = "scaled") -> DataFrame:
    """(x - min)/(max - min) per slot, 0 for a constant slot."""
    low, high = np.array(ranges, dtype=np.float64).reshape(-1, 2).T
    span = np.where(high == low, 1.0, high - low)

    def scaled(x: np.ndarray) -> pa.Array:
        found = np.where(high == low, 0.0, (x - low) / span)
        return pa.ListArray.from_arrays(np.arange(0, found.size + 1, len(low), dtype=np.int32), found.ravel())

    return _mapped(encoded, col, {out: (T.ArrayType(T.DoubleType()), scaled)})


def _mapped(points: DataFrame, col: str, made: dict) -> DataFrame:
    """All other columns with those ``made`` from the matrix of the vectors in ``col``, as name -> (type, function), in Arrow batches."""
    kept = [c for c in points.columns if c != col]
    schema = T.StructType([points.schema[c] for c in kept] + [T.StructField(name, kind) for name, (kind, _) in made.items()])

    def run(batches):
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(col))
                yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *(make(x) for _, make in made.values())], names=[*kept, *made])

    return points.mapInArrow(run, schema)


def restore(values: list[float], ranges: list[tuple[float, float]]) -> list[float]:
    """Back to original units: s * (max - min) + min."""
    return [v * ((hi or 0.0) - (lo or 0.0)) + (lo or 0.0) for v, (lo, hi) in zip(values, ranges)]


# ------------------------------------------------------------------ PCA

def slot_means(df: DataFrame, width: int, col: str) -> list[float]:
    return _summary(df, col, ("mean",))[0]


def principal_components(scaled: DataFrame, width: int, k: int = 2, col: str = "scaled"):
    """(means, components): top-k covariance eigenvectors, each signed so its largest-magnitude entry is positive.

    The covariance is accumulated distributedly by Spark ML; only the
    width x width matrix's decomposition happens on the driver.
    """
    means = slot_means(scaled, width, col)
    vectors = scaled.select(array_to_vector(F.col(col)).alias("v"))
    pcs = PCA(k=k, inputCol="v", outputCol="p").fit(vectors).pc.toArray()
    comps = []
    for j in range(k):
        v = pcs[:, j].copy()
        i = int(np.argmax(np.abs(v)))
        if v[i] < 0:
            v = -v
        comps.append([float(a) for a in v])
    return means, comps


def project(scaled: DataFrame, means: list[float], comps: list[list[float]], col: str = "scaled") -> DataFrame:
    """(id, pc1, pc2, ...): dot products of the centred vector with each component."""
    middle = np.array(means)
    return _mapped(scaled.select("id", col), col, {
        f"pc{j + 1}": (T.DoubleType(), lambda x, v=np.array(v): pa.array((x - middle) @ v)) for j, v in enumerate(comps)})


# ------------------------------------------------------------------ k-means

def _centres_of(assigned: DataFrame, col: str, dims: int, k: int) -> tuple[list[list[float] | None], list[int]]:
    """Mean vector and size of every cluster: one grouped vector aggregate, k rows to the driver."""
    rows = (assigned.select("cluster", array_to_vector(F.col(col)).alias("_v")).groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("n"), Summarizer.mean(F.col("_v")).alias("_m")).collect())
    centres: list[list[float] | None] = [None] * k
    sizes = [0] * k
    for r in rows:
        centres[r["cluster"]] = [float(v) for v in r["_m"].toArray()]
        sizes[r["cluster"]] = int(r["n"])
    return centres, sizes


def _matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of equally long arrays as a matrix with one row per point."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _nearest_np(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centre (first on ties), its Euclidean distance, and how much farther the second nearest is.

    One matrix product ranks the centres; where rounding could decide, the plain differences do.
    """
    xx = np.einsum("ij,ij->i", x, x)
    cc = np.einsum("ij,ij->i", c, c)
    d = x @ (-2.0 * c.T)
    d += cc
    d += xx[:, None]
    rows = np.arange(len(x))
    idx = d.argmin(axis=1)
    first = d[rows, idx]
    d[rows, idx] = np.inf
    second = d.min(axis=1)
    for s in np.array_split(close := np.flatnonzero(second - first <= 1e-12 * (xx + cc.max())), len(close) // 1024 + 1):
        idx[s] = ((x[s, None, :] - c[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    off = x - c[idx]
    dist = np.sqrt(np.einsum("ij,ij->i", off, off))
    apart = np.sqrt(np.maximum(first, 0.0)) + np.sqrt(np.maximum(second, 0.0))
    # The difference of two roots, written so that it keeps its digits when they are nearly equal.
    margin = np.divide(np.maximum(second - first, 0.0), apart, out=np.zeros(len(x)), where=apart > 0) if len(c) > 1 else np.full(len(x), np.inf)
    return idx.astype(np.int32), dist, margin


def assign(points: DataFrame, centres: list[list[float]], col: str, keep: tuple[str, ...] | None = None) -> DataFrame:
    """``keep`` (by default all columns) with ``cluster`` (nearest centre, ties to the lower index) and ``distance``, in Arrow batches."""
    c = np.asarray(centres, dtype=np.float64)
    kept = points.columns if keep is None else list(keep)
    schema = T.StructType([points.schema[name] for name in kept] + [T.StructField("cluster", T.IntegerType()),
                                                                    T.StructField("distance", T.DoubleType())])

    def run(batches):
        for batch in batches:
            if len(batch):
                idx, dist, _ = _nearest_np(_matrix(batch.column(col)), c)
                yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(idx), pa.array(dist)], names=[*kept, "cluster", "distance"])

    return points.mapInArrow(run, schema)


def _weighted_centres(x: np.ndarray, weight: np.ndarray, k: int, chosen: np.random.Generator) -> tuple[float, np.ndarray]:
    """k-means++ and Lloyd steps over a few weighted points: (weighted squared distance, centres)."""
    centres = x[chosen.choice(len(x), 1, p=weight / weight.sum())]
    while len(centres) < k:
        far = weight * _nearest_np(x, centres)[1] ** 2
        centres = np.vstack([centres, x[chosen.choice(len(x), p=far / far.sum()) if far.sum() > 0 else 0]])
    for _ in range(20):
        near = _nearest_np(x, centres)[0]
        total = np.bincount(near, weight, minlength=k)
        centres = np.array([np.average(x[near == j], axis=0, weights=weight[near == j]) if total[j] else centres[j] for j in range(k)])
    return float(weight @ _nearest_np(x, centres)[1] ** 2), centres


def _seeds(points: DataFrame, ks: list[int], col: str, seed: int) -> dict[int, list[list[float]]]:
    """Starting centres for every k from one set of candidates.

    Spark's k-means|| picks several times as many candidates as the largest k needs and weighs each by the
    points nearest to it, so all points count. Each k then clusters the candidates.
    """
    vectors = points.select(array_to_vector(F.col(col)).alias("features"))
    model = KMeans(k=max(20, 5 * ks[-1]), initMode="k-means||", maxIter=1, seed=seed).fit(vectors)
    candidates = np.array(model.clusterCenters())
    weights = np.array(model.summary.clusterSizes, float)[:len(candidates)]
    chosen = np.random.default_rng(seed)
    return {k: min((_weighted_centres(candidates, weights, k, chosen) for _ in range(8)), key=lambda found: found[0])[1].tolist() for k in ks}


@dataclass
class _Step:
    """What one pass over all points tells about one set of centres."""

    centres: np.ndarray
    sizes: np.ndarray
    sums: np.ndarray
    distance: float
    squares: float
    margins: np.ndarray  # how many points have a margin below 2 ** (place - MARGIN_BITS)

    @property
    def means(self) -> np.ndarray:
        """Where Lloyd's step moves the centres; one without points stays."""
        return np.where(self.sizes[:, None] > 0, self.sums / np.maximum(self.sizes, 1)[:, None], self.centres)


def _lloyd_pass(points: DataFrame, centres: dict[int, np.ndarray], col: str) -> dict[int, _Step]:
    """One Lloyd step for several k at once.

    Each task sums its points up under every k's centres; Spark adds these few numbers, and one row returns.
    """
    def partial(batches):
        total = None
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(0))
            parts = []
            for k, c in centres.items():
                idx, dist, margin = _nearest_np(x, c)
                own = np.zeros((k, len(x)))
                own[idx, np.arange(len(x))] = 1.0
                bits = np.clip(np.frexp(np.minimum(margin, 1e9))[1] + MARGIN_BITS, 0, 2 * MARGIN_BITS - 1)
                bits[margin == 0] = 0
                parts += [own.sum(axis=1), (own @ x).ravel(), [dist.sum(), dist @ dist], np.bincount(bits, minlength=2 * MARGIN_BITS)]
            found = np.concatenate(parts)
            total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], names=["s"])

    found = points.select(col).mapInArrow(partial, "s array<double>")
    left = found.agg(Summarizer.sum(array_to_vector("s")).alias("s")).first()["s"].toArray()
    out = {}
    for k, c in centres.items():
        sizes, sums, (distance, squares), bits, left = np.split(left, np.cumsum([k, c.size, 2, 2 * MARGIN_BITS]))
        out[k] = _Step(c, sizes, sums.reshape(c.shape), distance, squares, np.cumsum(bits))
    return out


def _mixed(steps: list[_Step]) -> np.ndarray:
    """Anderson mixing: where the last few steps, taken as a linear map, would come to rest."""
    means = np.array([s.means.ravel() for s in steps])
    moves = means - np.array([s.centres.ravel() for s in steps])
    weights = np.linalg.lstsq(np.diff(moves, axis=0).T, moves[-1], rcond=1e-10)[0]
    return (means[-1] - weights @ np.diff(means, axis=0)).reshape(steps[-1].centres.shape)


def _radius(step: _Step, most: int) -> float:
    """How far every centre may move so that at most ``most`` points could change their cluster."""
    return 2.0 ** (int(np.searchsorted(step.margins, most, side="right")) - 1 - MARGIN_BITS) / 2


def _undecided(points: DataFrame, steps: dict[int, tuple[_Step, float]], col: str) -> dict[int, np.ndarray]:
    """For each k the few points that could change their cluster while the centres stay within the radius."""
    searched = {k: (step.centres, radius) for k, (step, radius) in steps.items()}

    def near(batches):
        for batch in batches:
            if len(batch):
                x = _matrix(batch.column(0))
                for k, (c, radius) in searched.items():
                    found = x[_nearest_np(x, c)[2] < 2 * radius]
                    yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([found.tobytes()], pa.binary())], names=["k", "x"])

    rows = points.select(col).mapInArrow(near, "k int, x binary").where(F.length("x") > 0).collect()
    return {k: np.frombuffer(b"".join(r["x"] for r in rows if r["k"] == k)).reshape(-1, c.shape[1]) for k, (c, _) in searched.items()}


def _settled(step: _Step, radius: float, x: np.ndarray) -> np.ndarray:
    """Lloyd steps of all points, of which only ``x`` can change their cluster, to rest or to the edge of the radius."""
    def summed(idx):
        own = np.zeros((len(step.sizes), len(x)))
        own[idx, np.arange(len(x))] = 1.0
        return own.sum(axis=1), own @ x

    idx = _nearest_np(x, step.centres)[0]
    sizes, sums = (whole - part for whole, part in zip((step.sizes, step.sums), summed(idx)))
    centres = step.means
    while np.sqrt(((centres - step.centres) ** 2).sum(axis=1)).max() < radius:
        before, idx = idx, _nearest_np(x, centres)[0]
        n, s = summed(idx)
        if (idx == before).all() or not (sizes + n > 0.5).all():
            break
        centres = (sums + s) / (sizes + n)[:, None]
    return centres


def kmeans_sweep(points: DataFrame, ks, col: str, seed: int = 1) -> dict[int, tuple[list[list[float]], float]]:
    """Lloyd k-means for every k in ``ks`` at once, each to its own fixed point.

    Returns k -> (centres, mean distance of the points to their nearest centre).
    Every pass over ``points`` advances all k that have not settled. Two things keep the passes few, however
    many points there are. After ``PLAIN_STEPS`` the next centres are extrapolated from the last steps; if that
    does not lower the squared distances, the plain step is taken. And once the centres move so little that
    only a few points (``UNDECIDED`` numbers, a tenth of all points at most) could still change their cluster,
    the steps go on with those and the sums of all others. A last pass over all points confirms the result.

    An empty cluster is re-seeded with the point farthest from its centre; it stays empty only
    if there are fewer distinct points than clusters. ``points`` should be persisted by the caller.
    """
    ks = sorted(set(int(k) for k in ks))
    if not ks or ks[0] < 1:
        raise ValueError("k must be at least 1")
    if points.isEmpty():
        raise ValueError("k-means needs at least one point")
    active = {k: np.array(c) for k, c in _seeds(points, ks, col, seed).items()}
    taken: dict[int, list[_Step]] = {k: [] for k in ks}
    done: dict[int, tuple[list[list[float]], float]] = {}
    passes = 0
    while active:
        passes += 1
        few = {}
        for k, step in _lloyd_pass(points, active, col).items():
            steps = taken[k]
            if steps and (step.squares > steps[-1].squares * (1 + TOLERANCE) or not step.sizes.all()) and not np.array_equal(step.centres, steps[-1].means):
                active[k], taken[k] = steps[-1].means, steps[-1:]
                continue
            new = step.means
            empty = np.flatnonzero(step.sizes == 0)
            far = (assign(points, step.centres.tolist(), col).where(F.col("distance") > TOLERANCE)
                   .orderBy(F.col("distance").desc()).limit(len(empty)).collect()) if len(empty) else []
            for j, r in zip(empty, far):
                new[j] = r[col]
            active[k] = new
            if far:
                taken[k] = []
                continue
            if all(_close(n, c) for n, c in zip(new.tolist(), step.centres.tolist())):
                done[k] = (active.pop(k).tolist(), float(step.distance / step.sizes.sum()))
                continue
            taken[k] = [*steps[-MIXED_STEPS:], step]
            radius = _radius(step, int(min(UNDECIDED / new.shape[1] / len(ks), step.sizes.sum() / 10)))
            if radius > 4 * np.sqrt(((new - step.centres) ** 2).sum(axis=1)).max():
                few[k] = step, radius
            elif passes > PLAIN_STEPS and len(taken[k]) > 2:
                active[k] = _mixed(taken[k])
        for k, x in (_undecided(points, few, col) if few else {}).items():
            active[k], taken[k] = _settled(*few[k], x), []
    return done


def kmeans(points: DataFrame, k: int, col: str, seed: int = 1) -> tuple[list[list[float]], DataFrame]:
    """Lloyd k-means to a fixed point: (centres, points with ``cluster`` and ``distance``); no centres without points."""
    if points.isEmpty():
        return [], points.withColumns({"cluster": F.lit(None).cast("int"), "distance": F.lit(None).cast("double")})
    centres, _ = kmeans_sweep(points, [k], col, seed)[k]
    return centres, assign(points, centres, col)


def _close(a: list[float], b: list[float], tol: float = TOLERANCE) -> bool:
    """Centres equal up to summation-order rounding."""
    return all(abs(x - y) <= tol * (1.0 + abs(y)) for x, y in zip(a, b))


def mean_distance(assigned: DataFrame) -> float:
    return float(assigned.agg(F.avg("distance")).first()[0])


# ------------------------------------------------------------------ silhouette on the plane

def _cells_of(points: DataFrame, k: int, grid: int, x: Column, y: Column) -> np.ndarray:
    """(3, k, grid, grid): the number of points of every cluster in every cell, and their centroid."""
    found = (points.groupBy("cluster", x.alias("gx"), y.alias("gy"))
             .agg(F.count(F.lit(1)).alias("n"), F.avg("pc1").alias("cx"), F.avg("pc2").alias("cy")).collect())
    cells = np.zeros((3, k, grid, grid))
    for r in found:
        cells[:, r["cluster"], r["gx"], r["gy"]] = r["n"], r["cx"], r["cy"]
    return cells


def _far_sums(cells: np.ndarray, mid_x: np.ndarray, mid_y: np.ndarray) -> np.ndarray:
    """(3, k, grid, grid): summed distance from the middle of a cell to all points beyond its ``NEAR`` cells, and its slopes."""
    n, cx, cy = cells
    places = np.arange(len(mid_x))
    out = np.zeros_like(cells)
    for i, j in np.ndindex(n.shape[1:]):
        near = (np.abs(places - i) <= NEAR)[:, None] & (np.abs(places - j) <= NEAR)
        weight = np.where(near, 0.0, n)
        dx, dy = mid_x[i] - cx, mid_y[j] - cy
        d = np.sqrt(dx * dx + dy * dy)
        slope = np.divide(weight, d, out=np.zeros_like(d), where=d > 0)
        out[:, :, i, j] = (weight * d).sum(axis=(1, 2)), (slope * dx).sum(axis=(1, 2)), (slope * dy).sum(axis=(1, 2))
    return out


def silhouette_2d(points: DataFrame, k: int, grid: int = 64) -> float:
    """Mean silhouette of 2-D points (``pc1``, ``pc2``, ``cluster``), Euclidean.

    The pairwise sums are computed against a per-cluster histogram of at most
    ``grid`` x ``grid`` cells (count and centroid per cell). A point is compared with the
    centroids of the cells around it; the distances to all farther cells are summed once for
    each cell and follow the point's place in it by their slope. So the work for a point is
    bounded. The histogram is built distributedly; the points stay distributed and are scored in Arrow batches.
    """
    b = points.agg(F.min("pc1"), F.max("pc1"), F.min("pc2"), F.max("pc2")).first()
    x0, x1, y0, y1 = (float(v) for v in b)
    sx = (x1 - x0) / grid or 1.0
    sy = (y1 - y0) / grid or 1.0
    gx = F.least(F.floor((F.col("pc1") - F.lit(x0)) / F.lit(sx)), F.lit(grid - 1))
    gy = F.least(F.floor((F.col("pc2") - F.lit(y0)) / F.lit(sy)), F.lit(grid - 1))
    cells = _cells_of(points, k, grid, gx, gy)
    sizes = cells[0].sum(axis=(1, 2))
    mid_x, mid_y = (start + size * (np.arange(grid) + 0.5) for start, size in ((x0, sx), (y0, sy)))
    bc = points.sparkSession.sparkContext.broadcast((np.pad(cells, ((0, 0), (0, 0), (NEAR, NEAR), (NEAR, NEAR))), _far_sums(cells, mid_x, mid_y), sizes))

    def score(batches):
        (n, cx, cy), far, sizes_ = bc.value
        for batch in batches:
            x, y, own = (batch.column(c).to_numpy() for c in ("pc1", "pc2", "cluster"))
            i, j = (np.minimum(np.floor((v - start) / size), grid - 1).astype(int) for v, start, size in ((x, x0, sx), (y, y0, sy)))
            level, slope_x, slope_y = far[:, :, i, j]
            sums = level + slope_x * (x - mid_x[i]) + slope_y * (y - mid_y[j])
            for di, dj in np.ndindex(2 * NEAR + 1, 2 * NEAR + 1):
                at = (slice(None), i + di, j + dj)
                sums += n[at] * np.sqrt((x - cx[at]) ** 2 + (y - cy[at]) ** 2)
            n_own, rows = sizes_[own], np.arange(len(x))
            a = np.where(n_own > 1, sums[own, rows] / np.maximum(n_own - 1, 1), 0.0)
            mean_other = np.where(sizes_[:, None] > 0, sums / np.maximum(sizes_, 1)[:, None], np.inf)
            mean_other[own, rows] = np.inf
            bb = mean_other.min(axis=0)
            denom = np.maximum(a, bb)
            known = (n_own > 1) & np.isfinite(bb) & (denom > 0)
            s = np.divide(bb - a, denom, out=np.zeros(len(x)), where=known)
            yield pa.RecordBatch.from_arrays([pa.array(s)], names=["s"])

    scored = points.select("pc1", "pc2", "cluster").mapInArrow(score, "s double")
    return float(scored.agg(F.avg("s")).first()[0])


def persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


# ------------------------------------------------------------------ describing centres

PROFILE_SCHEMA = T.StructType([
    T.StructField("cluster", T.IntegerType()), T.StructField("size", T.LongType()),
    T.StructField("gender", T.StringType()), T.StructField("age", T.DoubleType()),
    T.StructField("income", T.DoubleType()), T.StructField("job", T.StringType()),
    T.StructField("address", T.StringType()), T.StructField("education", T.StringType()),
    T.StructField("marriage", T.StringType()), T.StructField("family_size", T.DoubleType()),
    T.StructField("kids_num", T.DoubleType()), T.StructField("login_daypart", T.StringType()),
    T.StructField("stay_time", T.DoubleType()), T.StructField("bounce_rate", T.DoubleType()),
    T.StructField("active_degree", T.DoubleType()), T.StructField("amount", T.DoubleType()),
    T.StructField("trade_daypart", T.StringType()), T.StructField("game_id", T.StringType()),
    T.StructField("payment", T.StringType()), T.StructField("risk", T.StringType()),
    T.StructField("reputation", T.StringType()),
])


def describe_centre(centre: list[float], layout: Layout) -> dict:
    """Readable profile of a centre in original units: binary at 0.5, top category per block, means."""
    out = {}
    for field, kind, pos, width in layout.blocks():
        block = centre[pos:pos + width]
        if kind == "binary":
            out[field] = ONE_VALUE[field] if block[0] >= 0.5 else OTHER_VALUE[field]
        elif kind == "number":
            out[field] = float(block[0])
        elif kind == "daypart":
            name = "login_daypart" if field == "login_time" else "trade_daypart"
            out[name] = DAYPARTS[int(np.argmax(block))]
        else:
            out[field] = layout.vocab[field][int(np.argmax(block))] if width else None
    return out


def centre_profiles(spark, assigned: DataFrame, k: int, layout: Layout, ranges, col: str = "scaled") -> DataFrame:
    """One row per cluster: its size and its mean scaled vector restored and described."""
    centres, sizes = _centres_of(assigned, col, layout.width, k)
    rows = []
    for j in range(k):
        if centres[j] is None:
            continue
        d = describe_centre(restore(centres[j], ranges), layout)
        rows.append({"cluster": j, "size": sizes[j], **d})
    pdf = pd.DataFrame(rows, columns=[f.name for f in PROFILE_SCHEMA.fields])
    return spark.createDataFrame(pdf, PROFILE_SCHEMA)

