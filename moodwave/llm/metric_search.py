"""Exact search for the greatest inner products in a distributed M-tree.

Inner products become distances: with one more component, every vector is given the
norm of the longest one, and then a nearer vector is one with a greater product.

The tree has routing objects at the top, each the centre of the rows nearest to it.  The rows
of a centre lie in blocks; a block's rows lie in pages around centres of their own.
Every node keeps its covering radius and every row its distance to its parent.
By the triangle inequality these bound the distance to a query, and whatever cannot
beat the k-th best found so far is never computed.  Each query first
searches the node nearest to it, which gives a close bound, then all
other nodes that the bound leaves open.  Within a block pages are taken best first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodwave.session import stored

#: Routing objects, chosen among this many rows; both bound what reaches the driver.
CENTRES, SAMPLE = 32, 1024
#: Rows of a block, rows of a page, and queries that meet a block together.
BLOCK, PAGE, QUERIES = 16_384, 256, 8_192


def matrix(vectors, width: int) -> np.ndarray:
    """Rows of vectors; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def distances(rows: np.ndarray, centres: np.ndarray, most: float) -> np.ndarray:
    """Distances between rows and centres that both have squared norm ``most`` in one more dimension."""
    extra = lambda x: np.sqrt(np.maximum(most - (x * x).sum(axis=1), 0))
    squares = 2 * most - 2 * (rows @ centres.T + np.outer(extra(rows), extra(centres)))
    return np.sqrt(np.maximum(squares, 0))


def from_queries(queries: np.ndarray, centres: np.ndarray, most: float) -> np.ndarray:
    """Distances of queries, which have 0 in the additional dimension."""
    squares = (queries * queries).sum(axis=1)[:, None] + most - 2 * queries @ centres.T
    return np.sqrt(np.maximum(squares, 0))


def reach(queries: np.ndarray, kth: np.ndarray, most: float) -> np.ndarray:
    """Distance of the k-th best product, with room for rounding."""
    with np.errstate(invalid="ignore"):
        return np.sqrt(np.maximum((queries * queries).sum(axis=1) + most - 2 * kth, 0)) * (1 + 1e-9) + 1e-4


def spread_centres(rows: np.ndarray, n: int, most: float) -> np.ndarray:
    """Up to n rows, each the farthest from those before."""
    chosen, far = [0], distances(rows, rows[:1], most)[:, 0]
    while len(chosen) < n and far.max() > 1e-3:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, distances(rows, rows[chosen[-1:]], most)[:, 0])
    return rows[chosen]


class Block:
    """The part of the tree below one block: pages of rows in the order of their parent distance."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, most: float):
        self.most, self.centres = most, spread_centres(rows, -(-len(rows) // PAGE), most)
        parent = distances(rows, self.centres, most)
        page = parent.argmin(axis=1)
        parent = parent[np.arange(len(rows)), page]
        self.pages = []
        for p in range(len(self.centres)):
            own = np.nonzero(page == p)[0]
            own = own[parent[own].argsort(kind="stable")]
            self.pages.append((ids[own], rows[own], parent[own]))
        self.radii = np.array([d[-1] if len(d) else -np.inf for _, _, d in self.pages])

    def search(self, own: np.ndarray, queries: np.ndarray, kth: np.ndarray, k: int):
        """Ids and products of the k best rows of each query (product -inf: none), no worse than ``kth``."""
        ids, best = np.full((len(queries), k), np.iinfo(np.int64).max), np.full((len(queries), k), -np.inf)
        to_page = from_queries(queries, self.centres, self.most)
        bounds = to_page - self.radii
        order = bounds.argsort(axis=1)
        for turn in range(len(self.pages)):
            for p in np.unique(order[:, turn]):
                some = np.nonzero(order[:, turn] == p)[0]
                far = reach(queries[some], np.maximum(kth[some], best[some, -1]), self.most)
                some, far = some[bounds[some, p] <= far], far[bounds[some, p] <= far]
                if not len(some):
                    continue
                page_ids, rows, parent = self.pages[p]
                first = parent.searchsorted((to_page[some, p] - far).min())
                last = parent.searchsorted((to_page[some, p] + far).max(), "right")
                found = queries[some] @ rows[first:last].T
                found[(page_ids[first:last] == own[some, None]) | (found < np.maximum(kth[some], best[some, -1])[:, None])] = -np.inf
                better = np.nonzero((found > -np.inf).any(axis=1))[0]
                at = some[better]
                all_ids = np.hstack([ids[at], np.broadcast_to(page_ids[first:last], (len(at), last - first))])
                scores = np.hstack([best[at], found[better]])
                top = np.lexsort((all_ids, -scores), axis=1)[:, :k]
                ids[at], best[at] = np.take_along_axis(all_ids, top, 1), np.take_along_axis(scores, top, 1)
        return ids, best


def greatest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k rows with the greatest inner product with each query: query_id, rank, vec_id, score.

    Both tables have vec_id and ``vector``, an array of whole numbers without nulls; shorter ones count
    as filled up with zeros.  Ties go to the smaller vec_id, and a query's own id is no candidate.
    Products are exact up to 2**53.
    """
    spark = vectors.sparkSession
    squares = F.aggregate("vector", F.lit(0.0), lambda sum_, x: sum_ + x.cast("double") * x)
    size = vectors.unionByName(queries).agg(F.max(squares).alias("most"), F.max(F.size("vector")).alias("width")).first()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    if not sample:
        return empty
    most, width = size.most, max(size.width, 1)
    centres = spread_centres(matrix([r.vector for r in sample], width), CENTRES, most)

    def assign(batches):
        for batch in batches:
            parent = distances(matrix(batch["vector"], width), centres, most)
            yield batch.assign(node=parent.argmin(axis=1), parent=parent.min(axis=1))

    tree = stored(vectors.select("vec_id", "vector").mapInPandas(assign, "vec_id long, vector array<long>, node int, parent double"), "vector-tree")
    nodes = {r.node: r for r in tree.groupBy("node").agg(F.max("parent").alias("radius"), F.count("*").alias("n")).collect()}
    blocks = [-(-nodes[c].n // BLOCK) if c in nodes else 0 for c in range(len(centres))]
    radii = np.array([nodes[c].radius if c in nodes else -np.inf for c in range(len(centres))])
    parts = queries.count() // QUERIES + 1

    def visit(first: bool):
        """Send each query to its nearest node, or to all others within reach of its k-th best."""
        def run(batches):
            for batch in batches:
                rows = matrix(batch["vector"], width)
                bounds = from_queries(rows, centres, most) - radii
                nearest = np.arange(len(centres)) == bounds.argmin(axis=1)[:, None]
                open_ = nearest if first else ~nearest & (bounds <= reach(rows, batch["kth"].to_numpy(), most)[:, None])
                at, node = np.nonzero(open_ & (radii > -np.inf))
                times = np.array(blocks)[node]
                at, node = np.repeat(at, times), np.repeat(node, times)
                block = np.arange(len(at)) - np.repeat(np.cumsum(times) - times, times)
                yield batch.iloc[at].assign(node=node, block=block)
        return run

    dealt = F.element_at(F.array(*map(F.lit, blocks)), F.col("node") + 1)
    placed = tree.select("vec_id", "vector", "node", F.pmod(F.xxhash64("vec_id"), dealt).cast("int").alias("block"),
                         F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))

    def search(rows, asked):
        if not len(rows) or not len(asked):
            return pd.DataFrame(columns=["query_id", "vec_id", "score"])
        block, own = Block(rows["vec_id"].to_numpy(), matrix(rows["vector"], width), most), asked["vec_id"].to_numpy()
        ids, best = block.search(own, matrix(asked["vector"], width), asked["kth"].to_numpy(), k)
        at, rank = np.nonzero(best > -np.inf)
        return pd.DataFrame({"query_id": own[at], "vec_id": ids[at, rank], "score": best[at, rank].astype(np.int64)})

    def searched(asked, first):
        sent = asked.mapInPandas(visit(first), "vec_id long, vector array<long>, part int, kth double, node int, block int")
        key = ["node", "block", "part"]
        return placed.groupBy(key).cogroup(sent.groupBy(key)).applyInPandas(search, "query_id long, vec_id long, score long")

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best_of = lambda found: found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part")
    asked = queries.select("vec_id", "vector", part, F.lit(float("-inf")).alias("kth"))
    near = stored(best_of(searched(asked, True)), "nearest-nodes")
    kth = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("kth"))
    asked = asked.drop("kth").join(kth, "vec_id", "left").withColumn("kth", F.coalesce("kth", F.lit(float("-inf"))))
    return best_of(near.drop("rank").unionByName(searched(asked, False))).select("query_id", "rank", "vec_id", "score")
