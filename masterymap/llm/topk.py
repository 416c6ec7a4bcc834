"""Exact top-k inner products with a ball tree for each shard of vectors.

A shard's vectors are split in two again and again, and each part is wrapped
in a ball. No vector of a ball can have a larger inner product with a query
than the centre's plus the ball's radius times the query's length. Balls are
visited by that bound, and skipped for all queries that already have k better
scores. A task builds the trees of its shards once; blocks of queries then pass
through them, the most promising shard first, and carry their kth scores along.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masterymap.llm.tables import stored

LEAF = 128  # vectors in a leaf
SHARD = 4096  # vectors in a shard
BLOCK = 1024  # queries searched together
TOGETHER = 32  # most shards whose trees a task holds at once


@dataclass
class Ball:
    centre: np.ndarray
    radius: float
    rows: np.ndarray | None  # of a leaf
    parts: tuple  # of an inner node


def ball_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Ball:
    """Split at the median along the line between two far vectors."""
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    centre = own.mean(axis=0)
    away = ((own - centre) ** 2).sum(axis=1)
    radius = float(np.sqrt(away.max()))
    if len(rows) <= LEAF or radius == 0:
        return Ball(centre, radius, rows, ())
    far = own[away.argmax()]
    other = own[((own - far) ** 2).sum(axis=1).argmax()]
    order = np.argsort(own @ (other - far), kind="stable")
    half = len(rows) // 2
    return Ball(centre, radius, None, tuple(ball_tree(vectors, rows[o]) for o in (order[:half], order[half:])))


class Best:
    """The k best (score, id) of each query so far, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def offer(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` of shape (queries, ids)."""
        both = np.concatenate([self.scores[queries], scores], axis=1)
        names = np.concatenate([self.ids[queries], np.broadcast_to(ids, scores.shape)], axis=1)
        order = np.lexsort((names, -both), axis=1)[:, : self.k]
        self.scores[queries] = np.take_along_axis(both, order, axis=1)
        self.ids[queries] = np.take_along_axis(names, order, axis=1)


def search(
    tree: Ball, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, best: Best
) -> None:
    """Offer ``best`` all vectors that may be among a query's k best, but not itself."""
    length = np.linalg.norm(queries, axis=1)

    def bound(ball: Ball, active: np.ndarray) -> np.ndarray:
        # The small excess covers rounding; ties with the kth score stay in.
        return queries[active] @ ball.centre + ball.radius * length[active] * (1 + 1e-9) + 1e-6

    def visit(ball: Ball, active: np.ndarray, limits: np.ndarray) -> None:
        active = active[limits >= best.scores[active, -1]]
        if not len(active):
            return
        if ball.rows is not None:
            names = ids[ball.rows]
            scores = queries[active] @ vectors[ball.rows].T
            scores[own[active][:, None] == names] = -np.inf
            better = (scores >= best.scores[active, -1:]).any(axis=1)
            best.offer(active[better], scores[better], names)
            return
        found = [(bound(part, active), part) for part in ball.parts]
        for limits, part in sorted(found, key=lambda x: -x[0].mean()):
            visit(part, active, limits)

    everyone = np.arange(len(queries))
    visit(tree, everyone, bound(tree, everyone))


def _packed(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows (vec_id, vector) gathered into rows (number, ids, vectors) of about ``size`` vectors.

    Vectors of different lengths never share a row.
    """
    groups = max(1, -(-rows.count() // size))
    return stored(
        rows.withColumn("number", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
        .withColumn("number", F.col("number").cast("int"))
        .groupBy("number", F.size("vector").alias("length"))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
        .select("number", F.col("rows.vec_id").alias("ids"), F.flatten("rows.vector").alias("vectors")),
        name,
    )


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k largest integer inner products.

    ``vectors`` has vec_id and vector (array of long). Each row for which
    ``is_query`` holds is compared with every row of the same length but those
    of its own id; equal scores go to the smaller vec_id. Queries without other
    vectors give no rows. Shards stay where they are dealt, and every block of
    queries travels to every group of them; the k best of each group are merged
    at the end. Rows with a null id or a null or empty vector take no part; a
    query id that repeats is searched once.
    """
    rows = stored(
        vectors.where("vec_id is not null and size(vector) > 0").select("vec_id", "vector", is_query.alias("asks")),
        "vectors",
    )
    shards = _packed(rows.select("vec_id", "vector"), SHARD, "shards")
    asked = rows.where("asks").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    blocks = _packed(asked, BLOCK, "blocks")
    # Enough groups for all cores, and for no task to hold too many trees.
    count = shards.count()
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    groups = max(1, min(count, max(cores, -(-count // TOGETHER))))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, trees = None, []
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = np.array(row.ids)
                own = np.array(row.vectors, np.float64).reshape(len(ids), -1)
                if row.group != group:
                    group, trees = row.group, []
                if row.asks:
                    yield _found(ids, _best_of(trees, own, ids, k))
                else:
                    trees.append((ball_tree(own), own, ids))

    met = (
        shards.select((F.col("number") % groups).alias("group"), F.lit(False).alias("asks"), "ids", "vectors")
        .unionByName(
            blocks.select(
                F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.lit(True).alias("asks"), "ids", "vectors"
            )
        )
        .repartition(groups, "group")
        .sortWithinPartitions("group", "asks")
        .mapInPandas(find, "query_id long, vec_id long, score long")
    )
    ranked = met.groupBy("query_id").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k).alias("top")
    )
    return ranked.select("query_id", F.posexplode("top").alias("at", "t")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("t.vec_id").alias("vec_id"), (-F.col("t.s")).alias("score")
    )


def _best_of(trees: list[tuple], queries: np.ndarray, own: np.ndarray, k: int) -> Best:
    """The k best of all trees for each query, the tree with the highest bound first."""
    best, length = Best(len(own), k), np.linalg.norm(queries, axis=1).mean()
    alike = [t for t in trees if t[1].shape[1] == queries.shape[1]]
    middle = queries.mean(axis=0)
    for tree, vectors, ids in sorted(alike, key=lambda t: -(middle @ t[0].centre + t[0].radius * length)):
        search(tree, vectors, ids, queries, own, best)
    return best


def _found(own: np.ndarray, best: Best) -> pd.DataFrame:
    real = np.isfinite(best.scores)
    return pd.DataFrame(
        {
            "query_id": np.repeat(own, real.sum(axis=1)),
            "vec_id": best.ids[real],
            "score": best.scores[real].astype(np.int64),
        }
    )


def integer_vectors(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, vector): components as floor(scale * x).

    A vector that is null or empty or holds null or non-finite components is null.
    """
    x = F.col("embedding").cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return embeddings.select(
        "vec_id", F.when(~bad & (F.size(x) > 0), F.transform(x, lambda v: F.floor(v * scale))).alias("vector")
    )
