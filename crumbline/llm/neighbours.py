"""Nearest neighbours by inner product, with one vantage-point tree per shard of vectors.

One more coordinate gives all vectors of a shard equal length, which turns the largest inner
product into the smallest Euclidean distance. A tree splits vectors by their distance from a
vantage point; the triangle inequality says which side of a split cannot hold a nearer one.
``factor`` relaxes that test: with 1 the search is exact, larger values skip more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crumbline.llm.tables import read_table

LEAF = 256
#: Slack for rounding when scores from matrix products are compared.
SLACK = 1e-9


@dataclass
class Node:
    """A leaf with ``members``, or a vantage ``point`` whose ball of ``radius`` holds the inner vectors."""

    members: np.ndarray | None = None
    point: int = 0
    radius: float = 0.0
    inner: Node | None = None
    outer: Node | None = None


class VantageTree:
    """Search tree over distinct vectors (rows of ``vectors``)."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        squares = (vectors ** 2).sum(axis=1)
        self.length = float(np.sqrt(squares.max(initial=0)))
        self.raised = np.column_stack([vectors, np.sqrt(np.maximum(self.length ** 2 - squares, 0))])
        self.root = self.split(np.arange(len(vectors)))

    def split(self, members: np.ndarray) -> Node:
        """Tree of the ``members``; the farthest vector from the first one is the vantage point."""
        if len(members) <= LEAF:
            return Node(members)
        away = np.linalg.norm(self.raised[members] - self.raised[members[0]], axis=1)
        point = members[int(away.argmax())]
        away = np.linalg.norm(self.raised[members] - self.raised[point], axis=1)
        near = np.argpartition(away, len(members) // 2)
        half = len(members) // 2
        radius = float(away[near[half]])
        return Node(None, point, radius, self.split(members[near[:half]]), self.split(members[near[half:]]))

    def search(self, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of query and vector that include each query's ``k`` best found, ties at the edge included."""
        scale = self.length / np.linalg.norm(queries, axis=1)
        aimed = queries * scale[:, None]  # as long as the raised vectors, so distances follow from products
        best = np.full((len(queries), k), -np.inf)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def distance(product: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(2 * self.length ** 2 - 2 * product, 0))

        def visit(node: Node, asked: np.ndarray) -> None:
            if not len(asked):
                return
            if node.members is not None:
                scores = aimed[asked] @ self.vectors[node.members].T
                both = np.concatenate([best[asked], scores], axis=1)
                best[asked] = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
                q, v = np.nonzero(scores >= best[asked].min(axis=1)[:, None] - SLACK * self.length ** 2)
                found.append((asked[q], node.members[v], scores[q, v]))
                return
            away = distance(aimed[asked] @ self.vectors[node.point])
            inside = away < node.radius
            visit(node.inner, asked[inside])
            visit(node.outer, asked[~inside])
            reach = distance(best[asked].min(axis=1)) / factor
            gap = np.abs(away - node.radius)
            open_ = gap <= reach + 1e-7 * self.length  # distances come from a root and round worse
            visit(node.outer, asked[inside & open_])
            visit(node.inner, asked[~inside & open_])

        visit(self.root, np.arange(len(queries)))
        q, v, scores = (np.concatenate(x) for x in zip(*found))
        good = scores >= best.min(axis=1)[q] - SLACK * self.length ** 2
        return q[good], v[good]


def search_shard(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int,
                 factor: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and inner product of each query's ``k`` best rows of one shard.

    Equal vectors are searched as one; of each, only the ``k + 1`` smallest ids can be needed
    (one of them may be the query's own).
    """
    order = np.argsort(ids, kind="stable")
    vectors, ids = np.ascontiguousarray(vectors[order]), ids[order]
    as_bytes = (vectors + 0.0).view(np.dtype((np.void, vectors.shape[1] * 8))).ravel()
    _, first, group = np.unique(as_bytes, return_index=True, return_inverse=True)
    members = np.argsort(group, kind="stable")
    begins = np.concatenate([[0], np.cumsum(np.bincount(group))])
    q, v = VantageTree(vectors[first]).search(queries, k + 1, factor)
    scores = np.concatenate([(queries[q[i:i + 65536]] * vectors[first[v[i:i + 65536]]]).sum(axis=1)
                             for i in range(0, len(q), 65536)])
    copies = np.minimum(np.diff(begins)[v], k + 1)
    nth = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    rows = ids[members[np.repeat(begins[v], copies) + nth]]
    q, scores = np.repeat(q, copies), np.repeat(scores, copies)
    other = rows != query_ids[q]
    q, rows, scores = q[other], rows[other], scores[other]
    order = np.lexsort((rows, -scores, q))
    q, rows, scores = q[order], rows[order], scores[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return query_ids[q[rank < k]], rows[rank < k], scores[rank < k]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0, shard_rows: int = 8192,
            block_rows: int = 8192, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product with each row of ``queries``.

    Returns ``query_id, rank, vec_id, score``, best first, ties to the smaller id; a row is not
    its own neighbour. Vectors are dealt into shards and queries into blocks, and each pair of
    them is one task's work, so a task's memory is fixed. Rows whose vector is null, zero or
    holds null or non-finite numbers take no part, nor do rows with a null key; vectors of another length than the
    query's are no candidates.
    """
    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("id").isNotNull() & F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0))

    def search(_key: tuple, table: pa.Table) -> pa.Table:
        asks = np.array(table.column("asks"))
        rows = np.stack(table.column("v").to_numpy())
        ids = table.column("id").to_numpy()
        if asks.all() or not asks.any():
            return pa.table({"query_id": [], "vec_id": [], "score": []}, schema=schema)
        out = search_shard(rows[~asks], ids[~asks], rows[asks], ids[asks], k, factor)
        return pa.table(list(out), schema=schema)

    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    vectors, queries = usable(vectors), usable(queries)
    shards = -(-vectors.count() // shard_rows) or 1
    blocks = -(-queries.count() // block_rows) or 1

    def dealt(df: DataFrame, asks: bool) -> DataFrame:
        own, own_n, all_, all_n = ("block", blocks, "shard", shards) if asks else ("shard", shards, "block", blocks)
        return df.select("id", "v", F.size("v").alias("length"), F.lit(asks).alias("asks"),
                         F.pmod(F.xxhash64("id"), F.lit(own_n)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(all_n - 1))).alias(all_))

    found = (dealt(vectors, False).unionByName(dealt(queries, True)).groupBy("shard", "block", "length")
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every row whose ``vec_id`` is divisible by 20."""
    rows = read_table(spark, source_dir, "embeddings")
    return nearest(rows, rows.where(F.col("vec_id") % 20 == 0), k=20, factor=1.25)
