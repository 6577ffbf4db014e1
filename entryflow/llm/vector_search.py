"""Exact nearest vectors by inner product, with one KD-tree per shard.

Each shard of vectors becomes a tree: the widest dimension is split at its
median until leaves are small, and every node keeps the tight box around its
vectors. The largest inner product that a query can have within a box bounds
the node, so a search takes the most promising node first and stops when no
bound reaches the kth best score. That score travels with the queries from
shard to shard, so later shards are cut off sooner.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entryflow.llm.common import prepare
from entryflow.sources.tables import read_table

SHARD_ROWS = 4_096
QUERY_ROWS = 1_024
LEAF_ROWS = 128
NEAREST = 5
QUERY_EVERY = 50


class KDTree:
    """Integer vectors with their ids, and for each node its box, children and smallest id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.low: list[np.ndarray] = []
        self.high: list[np.ndarray] = []
        self.smallest: list[int] = []
        self.children: list[tuple[int, int] | None] = []
        self.rows: list[np.ndarray] = []
        self._build(np.arange(len(ids)))
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _build(self, rows: np.ndarray) -> int:
        node, own = len(self.low), self.vectors[rows]
        low, high = own.min(axis=0), own.max(axis=0)
        self.low.append(low)
        self.high.append(high)
        self.smallest.append(int(self.ids[rows].min()))
        self.children.append(None)
        self.rows.append(rows)
        if len(rows) > LEAF_ROWS and (high > low).any():
            order = np.argpartition(own[:, np.argmax(high - low)], len(rows) // 2)
            half = len(rows) // 2
            self.children[node] = self._build(rows[order[:half]]), self._build(rows[order[half:]])
            self.rows[node] = rows[:0]
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product each query can have in each node's box."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, own: int, query: np.ndarray, bounds: list[int], best: list[tuple[int, int]], k: int) -> None:
        """Improve ``best``, a heap of (score, -id) of at most ``k``, with this tree's vectors but the query's own."""
        nodes = [(-bounds[0], 0)]
        while nodes:
            bound, node = heapq.heappop(nodes)
            if len(best) == k and (-bound, -self.smallest[node]) < best[0]:
                if -bound < best[0][0]:
                    return
                continue
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(nodes, (-bounds[child], child))
                continue
            rows = self.rows[node]
            scores = self.vectors[rows] @ query
            if len(best) == k:
                rows, scores = rows[scores >= best[0][0]], scores[scores >= best[0][0]]
            order = np.lexsort((self.ids[rows], -scores))[: k + 1]
            for found in zip(scores[order].tolist(), (-self.ids[rows[order]]).tolist(), strict=True):
                if found[1] == -own:
                    continue
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)


def integer_vector(column: str) -> Column:
    """floor(256 x) of each component; null if the vector or a component is null or not finite."""
    good = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(good, F.transform(column, lambda x: F.floor(x.cast("double") * 256)))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = NEAREST) -> DataFrame:
    """The ``k`` best matches of every query: (query_id, rank, vec_id, score).

    Both frames have vec_id and a vector of longs; scores are inner products
    and must fit in 64 bits. A query's own id is no match; equal scores rank by
    smaller vec_id. Vectors are compared with those of the same length; null
    ids and vectors take no part. Each block of queries meets each shard once.
    """

    def gather(frame: DataFrame, rows: int, name: str) -> DataFrame:
        frame = frame.where("vec_id is not null and vector is not null").withColumn("size", F.size("vector"))
        parts = -(-frame.count() // rows) or 1
        own = F.pmod(F.xxhash64("vec_id"), F.lit(parts))
        return frame.groupBy("size", own.alias(name)).agg(F.collect_list("vec_id").alias(f"{name}_ids"), F.flatten(F.collect_list("vector")).alias(f"{name}_vectors"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, queries, best = None, None, None, []
        for batch in batches:
            for i in range(len(batch)):
                now = batch.column("size")[i].as_py(), batch.column("block")[i].as_py()
                array = lambda name: batch.column(name)[i].values.to_numpy()
                if now != block:
                    yield results(ids, best)
                    block, ids = now, array("block_ids")
                    queries, best = array("block_vectors").reshape(len(ids), -1), [[] for _ in ids]
                own = array("shard_ids")
                tree = KDTree(own, array("shard_vectors").reshape(len(own), -1))
                for query_id, query, bounds, found in zip(ids.tolist(), queries, tree.bounds(queries).tolist(), best, strict=True):
                    tree.search(query_id, query, bounds, found, k)
        yield results(ids, best)

    def results(ids: np.ndarray | None, best: list[list[tuple[int, int]]]) -> pa.RecordBatch:
        rows = [(q, -v, s) for q, found in zip(ids.tolist() if ids is not None else [], best, strict=True) for s, v in found]
        columns = list(zip(*rows, strict=True)) or [()] * 3
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    shards, blocks = gather(vectors, SHARD_ROWS, "shard"), gather(queries, QUERY_ROWS, "block")
    # Shards of a block are dealt to 16 tasks, each of which hands the kth scores on from one to the next.
    pairs = shards.join(blocks, "size").repartition("size", "block", F.pmod("shard", F.lit(16))).sortWithinPartitions("size", "block")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest of all ``embeddings`` for every vector whose id is divisible by 50."""
    prepare(spark)
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", integer_vector("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
