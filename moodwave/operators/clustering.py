"""Mood clustering of chart rows: k-means over scaled audio features, the
number of clusters chosen by silhouette, and clusters named by mood scores.

Clustering runs on every complete chart row (a track on several charts or
weeks counts each time).  All numbers of clusters and all starts are fitted side by
side, so that a pass over the rows serves every fit; only centroids and sums per
cluster reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodwave.operators.vectors import standardize
from moodwave.schemas import FEATURES, MOODS
from moodwave.session import spread

#: Rows of a matrix, few enough for a processor's cache.
BLOCK = 512


def _clamp(x: Column) -> Column:
    return F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0))


def mood_scores(valence: Column, energy: Column, dance: Column, acoustic: Column, loudness: Column,
                instrumental: Column) -> dict[str, Column]:
    """Affinity of a centroid's raw features with each mood."""
    hv = F.greatest(F.lit(0.0), 2 * valence - 1)
    lv = F.greatest(F.lit(0.0), 1 - 2 * valence)
    he = F.greatest(F.lit(0.0), 2 * energy - 1)
    le = F.greatest(F.lit(0.0), 1 - 2 * energy)
    loud = _clamp((loudness + 20) / 20)
    return {
        "euphoric": (0.45 * hv + 0.35 * he + 0.20 * dance) * F.greatest(F.lit(0.10), hv),
        "melancholic": (0.45 * lv + 0.30 * le + 0.15 * acoustic + 0.10 * (1 - dance))
        * (1 + F.greatest(F.lit(0.05), lv * le)),
        "aggressive": (0.50 * lv + 0.35 * he + 0.15 * loud) * F.greatest(F.lit(0.05), lv),
        "peaceful": (0.40 * hv + 0.30 * le + 0.20 * acoustic + 0.10 * instrumental) * F.greatest(F.lit(0.05), hv),
        "groovy": 0.55 * dance + 0.25 * F.greatest(F.lit(0.0), 1 - 3 * F.abs(energy - 0.65))
        + 0.20 * F.greatest(F.lit(0.0), valence - 0.35),
    }


def matrix(vectors: pa.Array) -> np.ndarray:
    """A column of equally long vectors as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def vector_blocks(rows: DataFrame, vector: str) -> DataFrame:
    """The vectors as matrices of at most ``BLOCK`` rows, each with a number of its own."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                x = matrix(batch.column(0)[start:start + BLOCK])
                yield pa.RecordBatch.from_pydict({"rows": [len(x)], "block": [x.tobytes()]})

    blocks = spread(rows.select(vector)).mapInArrow(pack, "rows long, block binary")
    return blocks.withColumn("nth", F.monotonically_increasing_id())


def over_blocks(blocks: DataFrame, measure: Callable, merge: Callable) -> np.ndarray:
    """``measure(matrix, number)`` of all blocks, merged within each task and then across tasks.

    A measure has a few numbers per cluster or fit, however many rows there are.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for rows, block, nth in zip(batch["rows"], batch["block"], batch["nth"]):
                found = measure(np.frombuffer(block).reshape(rows, -1), nth)
                total = found if total is None else merge(total, found)
        if total is not None:
            yield pd.DataFrame({"width": [total.shape[1]], "total": [total.tobytes()]})

    parts = blocks.mapInPandas(run, "width long, total binary").collect()
    return reduce(merge, [np.frombuffer(p["total"]).reshape(-1, p["width"]) for p in parts])


def distances(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distance of each center (rows) to each vector of x (columns), less the vector's own square."""
    return np.column_stack([(centers ** 2).sum(axis=1), -2 * centers]) @ np.column_stack([np.ones(len(x)), x]).T


def draw_centers(blocks: DataFrame, sizes: list[int], seed: int) -> list[np.ndarray]:
    """First centers of a fit of each size, by k-means++: each is a row drawn with a chance in proportion to its
    squared distance from the fit's centers so far.

    Every row waits for a random time, shorter the greater its chance, and the first one is drawn.
    """
    fits: list[list[np.ndarray]] = [[] for _ in sizes]
    for turn in range(max(sizes)):
        growing = [fit for fit, k in zip(fits, sizes) if k > turn]
        centers = np.array(growing)

        def first(x: np.ndarray, nth: int) -> np.ndarray:
            chance = np.ones((len(centers), len(x)))
            if turn:
                far = distances(x, centers.reshape(-1, x.shape[1])).reshape(len(centers), turn, len(x))
                chance = np.maximum((x ** 2).sum(axis=1) + far.min(axis=1), 0)
            wait = np.random.default_rng([seed, turn, nth]).exponential(size=chance.shape)
            wait = np.divide(wait, chance, out=np.full(chance.shape, np.inf), where=chance > 0)
            return np.column_stack([wait.min(axis=1), x[wait.argmin(axis=1)]])

        drawn = over_blocks(blocks, first, lambda a, b: np.where(a[:, :1] <= b[:, :1], a, b))
        for fit, center in zip(growing, drawn[:, 1:]):
            fit.append(center)
    return [np.array(fit) for fit in fits]


def cluster_sums(blocks: DataFrame, fits: list[np.ndarray]) -> list[np.ndarray]:
    """For each fit, the number of rows nearest to each center, the sum of their squares and the sum of their vectors."""
    centers, ends = np.concatenate(fits), np.cumsum([len(c) for c in fits])

    def sums(x: np.ndarray, _) -> np.ndarray:
        far = distances(x, centers)
        member = np.empty(far.shape)
        for start, end in zip([0, *ends], ends):
            nearest = far[start:end] == far[start:end].min(axis=0)
            if np.count_nonzero(nearest) > len(x):
                # The first of equally near centers.
                nearest &= nearest.cumsum(axis=0) == 1
            member[start:end] = nearest
        return member @ np.column_stack([np.ones(len(x)), (x ** 2).sum(axis=1), x])

    return np.split(over_blocks(blocks, sums, np.add), ends[:-1])


def costs(centers: np.ndarray, sums: np.ndarray) -> float:
    """The squared distances of all rows to their centers, summed."""
    n, squares, vectors = sums[:, 0], sums[:, 1], sums[:, 2:]
    return float((squares + n * (centers ** 2).sum(axis=1) - 2 * (centers * vectors).sum(axis=1)).sum())


def silhouettes(blocks: DataFrame, fits: list[np.ndarray], sums: list[np.ndarray]) -> np.ndarray:
    """The mean silhouette of all rows for each fit, by squared distances; ``sums`` are those of ``cluster_sums``."""
    def total(x: np.ndarray, _) -> np.ndarray:
        square, at, out = (x ** 2).sum(axis=1), np.arange(len(x)), []
        for centers, s in zip(fits, sums):
            own, n = distances(x, centers).argmin(axis=0), np.maximum(s[:, :1], 1)
            # The mean squared distance to the rows of each cluster follows from their sums.
            mean = np.where(s[:, :1] > 0, square + s[:, 1:2] / n - 2 * (s[:, 2:] / n) @ x.T, np.inf)
            inside = mean[own, at] * n[own, 0] / np.maximum(n[own, 0] - 1, 1)
            mean[own, at] = np.inf
            outside = mean.min(axis=0)
            known = (n[own, 0] > 1) & np.isfinite(outside) & (np.maximum(inside, outside) > 0)
            out.append([((outside - inside)[known] / np.maximum(inside, outside)[known]).sum()])
        return np.array(out)

    return over_blocks(blocks, total, np.add)[:, 0] / sums[0][:, 0].sum()


def fit_kmeans(rows: DataFrame, ks=range(3, 8), seed: int = 42, starts: int = 10, max_iter: int = 20,
               vector: str = "vector", tolerance: float = 1e-4) -> tuple[int, np.ndarray, float]:
    """Fit k-means for each k (best of ``starts`` starts by cost) and keep the k with the best silhouette
    over all rows; the smaller k wins ties.  Returns (k, centers, silhouette)."""
    blocks = vector_blocks(rows, vector).cache()
    n = blocks.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    ks = [k for k in ks if k < n]
    if not ks:
        raise ValueError(f"{n} complete rows are too few to cluster")
    fits = draw_centers(blocks, [k for k in ks for _ in range(starts)], seed)
    sums = cluster_sums(blocks, fits)
    for _ in range(max_iter):
        # A center without rows stays where it is.
        moved = [np.where(s[:, :1] > 0, s[:, 2:] / np.maximum(s[:, :1], 1), c) for c, s in zip(fits, sums)]
        still = all(((a - b) ** 2).sum(axis=1).max() <= tolerance ** 2 for a, b in zip(fits, moved))
        fits, sums = moved, cluster_sums(blocks, moved)
        if still:
            break
    best = [min(range(i, i + starts), key=lambda j: costs(fits[j], sums[j])) for i in range(0, len(fits), starts)]
    scores = silhouettes(blocks, [fits[i] for i in best], [sums[i] for i in best])
    blocks.unpersist()
    top = int(scores.argmax())
    return ks[top], fits[best[top]], float(scores[top])


def nearest_center(vector: str, centers: np.ndarray) -> Column:
    """The number of the center nearest to a vector."""
    @F.arrow_udf("long")
    def number(vectors: pa.Array) -> pa.Array:
        return pa.array(distances(matrix(vectors), centers).argmin(axis=0))

    return number(vector)


def name_clusters(assigned: DataFrame, k: int, moods=MOODS) -> dict[int, str]:
    """Name clusters one to one by mood score, greedily from the highest
    (cluster, mood) score among the first k moods; others are ``cluster_<id>``."""
    centroids = assigned.groupBy("cluster_id").agg(*[F.avg(c).alias(c) for c in
                                                    ["valence", "energy", "danceability", "acousticness",
                                                     "loudness", "instrumentalness"]])
    scores = mood_scores(F.coalesce("valence", F.lit(0.5)), F.coalesce("energy", F.lit(0.5)),
                         F.coalesce("danceability", F.lit(0.5)), F.coalesce("acousticness", F.lit(0.1)),
                         F.coalesce("loudness", F.lit(-10.0)), F.coalesce("instrumentalness", F.lit(0.0)))
    candidates = list(moods[:k])
    table = centroids.select("cluster_id", *[scores[m].alias(m) for m in candidates]).collect()  # k <= 7 rows
    pairs = sorted(((row[m], row["cluster_id"], i) for row in table for i, m in enumerate(candidates)),
                   key=lambda t: (-t[0], t[1], t[2]))
    names: dict[int, str] = {}
    used = set()
    for _, cluster, i in pairs:
        mood = candidates[i]
        if cluster in names or mood in used:
            continue
        names[cluster] = mood
        used.add(mood)
    for row in table:
        names.setdefault(row["cluster_id"], f"cluster_{row['cluster_id']}")
    return names


def cluster_tracks(history: DataFrame, ks=range(3, 8), seed: int = 42, starts: int = 10, features=FEATURES):
    """Chart rows with ``cluster_id`` and ``mood_archetype``, plus the chosen k
    and its silhouette.  Rows lacking a feature are not clustered."""
    rows = standardize(history, None, features)
    k, centers, silhouette = fit_kmeans(rows, ks, seed, starts)
    assigned = rows.withColumn("cluster_id", nearest_center("vector", centers))
    names = name_clusters(assigned, k)
    mapping = F.create_map(*[x for c, m in names.items() for x in (F.lit(c), F.lit(m))])
    out = assigned.withColumn("mood_archetype", F.element_at(mapping, F.col("cluster_id")))
    return out.drop("vector"), k, silhouette


CLUSTER_COLUMNS = ["title", "artist", "week_start", "chart_name", "rank", "genre", "cluster_id", "mood_archetype",
                   "valence", "energy", "danceability", "acousticness", "tempo", "loudness", "instrumentalness",
                   "speechiness"]


def cluster_table(assigned: DataFrame) -> DataFrame:
    """The stored cluster table: one row per clustered chart row."""
    return assigned.select(*[F.col("itunes_genre").alias("genre") if c == "genre" else
                             (F.to_date("week_start").alias("week_start") if c == "week_start" else F.col(c))
                             for c in CLUSTER_COLUMNS])
