"""Nearest neighbours with one vantage-point tree for each shard of the vectors.

A tree splits its vectors by their distance to one of them. The triangle inequality then
bounds how near anything in a branch can be, and branches that cannot hold a better
neighbour are skipped. A relaxation factor above one skips more; factor one is exact.
Queries are taken in blocks of bounded size, each sent to all shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.storage import stored

SHARD_ROWS = 2048        # vectors in one tree, on average
LEAF_ROWS = 48
QUERY_BLOCK = 10_000     # queries broadcast at once
ACTIVE = 512             # queries that walk a tree together
_TREE = "dims int, ids binary, vectors binary, inner binary, outer binary"


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision, a row for each of ``a``."""
    return np.sqrt(((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2))


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
    """(ids, vectors, inner, outer), reordered so that a node is a range of rows: its vantage
    point, then the nearer half, then the farther one. ``inner`` has the largest distance in
    the nearer half and ``outer`` the smallest in the farther, at the vantage point's row."""
    order, n = np.arange(len(ids)), len(ids)
    inner, outer = np.zeros(n), np.zeros(n)
    todo = [(0, n)]
    while todo:
        low, high = todo.pop()
        if high - low <= LEAF_ROWS:
            continue
        own = order[low:high]
        far = int(np.argmax(distances(vectors[own].mean(axis=0)[None], vectors[own])[0]))
        own[[0, far]] = own[[far, 0]]
        away = distances(vectors[own[:1]], vectors[own[1:]])[0]
        by = np.argsort(away, kind="stable")
        half = len(by) // 2
        own[1:] = own[1:][by]
        inner[low], outer[low] = away[by[half - 1]], away[by[half]]
        todo += [(low + 1, low + 1 + half), (low + 1 + half, high)]
    return ids[order], vectors[order], inner, outer


class Best:
    """The k nearest so far of each query, nearest first, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.own, self.vectors = ids, vectors
        self.away = np.full((len(ids), k), np.inf)
        self.ids = np.full((len(ids), k), np.iinfo("i8").max)

    def offer(self, rows: np.ndarray, ids: np.ndarray, away: np.ndarray) -> None:
        away = np.where(ids[None, :] == self.own[rows, None], np.inf, away)
        some = away.min(axis=1) <= self.away[rows, -1]
        rows, away = rows[some], away[some]
        all_away = np.hstack([self.away[rows], away])
        all_ids = np.hstack([self.ids[rows], np.where(np.isinf(away), np.iinfo("i8").max, ids[None, :])])
        first = np.lexsort((all_ids, all_away), axis=1)[:, :self.away.shape[1]]
        self.away[rows] = np.take_along_axis(all_away, first, 1)
        self.ids[rows] = np.take_along_axis(all_ids, first, 1)


def search_tree(tree: tuple[np.ndarray, ...], best: Best, factor: float) -> None:
    """Offer the tree's vectors to all queries of ``best``, skipping what cannot be nearer."""
    ids, vectors, inner, outer = tree
    for start in range(0, len(best.own), ACTIVE):
        rows = np.arange(start, min(start + ACTIVE, len(best.own)))
        todo = [(0, len(ids), rows, np.zeros(len(rows)))]
        while todo:
            low, high, rows, least = todo.pop()
            rows = rows[least * factor <= best.away[rows, -1] * (1 + 1e-12) + 1e-12]
            if not len(rows) or low == high:
                continue
            if high - low <= LEAF_ROWS:
                best.offer(rows, ids[low:high], distances(best.vectors[rows], vectors[low:high]))
                continue
            away = distances(best.vectors[rows], vectors[low:low + 1])
            best.offer(rows, ids[low:low + 1], away)
            half = low + 1 + (high - low - 1) // 2
            near = (low + 1, half, rows, away[:, 0] - inner[low])
            far = (half, high, rows, outer[low] - away[:, 0])
            todo += [far, near] if (near[3] < far[3]).mean() >= 0.5 else [near, far]


def nearest_neighbours(vectors: DataFrame, every: int = 100, k: int = 10, factor: float = 1.0) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest vectors to each query.

    ``vectors`` has vec_id and embedding; the queries are the rows whose vec_id is divisible
    by ``every``, and a query is not its own neighbour. Vectors that are null, empty, zero or
    hold a null or non-finite component take no part, nor do rows without a vec_id. A
    repeated vec_id counts once, with the smallest of its vectors. Only vectors of the
    query's length are candidates; with fewer than ``k`` of them, all are returned.
    """
    spark = vectors.sparkSession
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = stored(vectors.where("vec_id is not null").where(fine).where(F.exists("embedding", lambda x: x != 0))
                         .groupBy("vec_id").agg(F.min(F.col("embedding").cast("array<double>")).alias("embedding")))
    shards = -(-sound.count() // SHARD_ROWS) or 1

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        tree = build_tree(rows["vec_id"].to_numpy("i8"), np.array(rows["embedding"].tolist(), "f8"))
        return pd.DataFrame([[len(rows["embedding"].iloc[0]), *(x.tobytes() for x in tree)]],
                            columns=[c.split()[0] for c in _TREE.split(", ")])
    keyed = sound.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).withColumn("dims", F.size("embedding"))
    trees = stored(keyed.groupBy("shard", "dims").applyInPandas(build, _TREE))
    queries = sound.where(F.col("vec_id") % every == 0)
    blocks = -(-queries.count() // QUERY_BLOCK)

    def near(block: int) -> DataFrame:
        own = queries.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)) == block).toPandas()
        by_dims = {d: (g["vec_id"].to_numpy("i8"), np.array(g["embedding"].tolist(), "f8"))
                   for d, g in own.groupby(own["embedding"].map(len))}
        sent = spark.sparkContext.broadcast(by_dims)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found = {d: Best(*q, k) for d, q in sent.value.items()}
            for batch in batches:
                for t in batch.itertuples(index=False):
                    if t.dims in found:
                        tree = (np.frombuffer(t.ids, "i8"), np.frombuffer(t.vectors, "f8").reshape(-1, t.dims),
                                np.frombuffer(t.inner, "f8"), np.frombuffer(t.outer, "f8"))
                        search_tree(tree, found[t.dims], factor)
            for best in found.values():
                rows = pd.DataFrame({"query_id": np.repeat(best.own, k), "vec_id": best.ids.ravel(), "score": best.away.ravel()})
                yield rows[np.isfinite(rows["score"])]
        return trees.mapInPandas(run, "query_id bigint, vec_id bigint, score double")

    found = spark.createDataFrame([], "query_id bigint, vec_id bigint, score double")
    for block in range(blocks):
        found = found.union(near(block))
    ordered = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(ordered)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
