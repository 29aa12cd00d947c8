"""Exact top-k inner-product search by columnar branch and bound.

Candidates lie dimension by dimension. A query's scores grow by one block of
dimensions at a time; after each block the product of what is left of both
vectors' norms bounds the rest of every score, candidates that can't reach the
k-th best any more are dropped, and the next block only reads the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jamlens.llm.columns import cut, read_table

K = 5
SCALE = 256
STEP = 16  # dimensions in a block
CANDIDATES, QUERIES = 8_192, 1_024  # vectors in a packed row


def _usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, v)`` with integer components ``floor(256 * x)``, without
    vectors that are null or hold null or non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return (
        vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", finite))
        .select(F.col("vec_id").cast("bigint").alias("vec_id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("v"))
    )


def _packed(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Vectors as rows of up to ``rows``: their ids and one matrix, shorter
    vectors filled up with zeros."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, rows):
                part = batch.slice(begin, rows)
                lists = part.column(1)
                n = np.diff(lists.offsets.to_numpy())
                matrix = np.zeros((len(n), max(1, n.max())), np.int64)
                matrix[np.arange(matrix.shape[1]) < n[:, None]] = lists.flatten().to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.column(0).to_numpy().tobytes()], pa.binary()), pa.array([matrix.tobytes()], pa.binary())], [f"{name}_ids", f"{name}_matrix"]
                )

    return vectors.mapInArrow(pack, f"{name}_ids binary, {name}_matrix binary")


class QueryBlock:
    """Best candidates so far of a block of queries."""

    def __init__(self, ids: bytes, matrix: bytes, k: int):
        self.key, self.k = ids, k
        self.ids = np.frombuffer(ids, np.int64)
        self.vectors = np.frombuffer(matrix, np.int64).reshape(len(self.ids), -1)
        self.best: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(self.ids)

    def offer(self, ids: bytes, matrix: bytes) -> None:
        ids = np.frombuffer(ids, np.int64)
        rows = np.frombuffer(matrix, np.int64).reshape(len(ids), -1)
        dims = min(rows.shape[1], self.vectors.shape[1])
        blocks = [slice(a, min(a + STEP, dims)) for a in range(0, dims, STEP)]
        rest = lambda v, b: np.sqrt((v[:, b.stop : dims].astype(float) ** 2).sum(axis=1)) * (1 + 1e-9)
        largest = float(np.abs(rows).max(initial=0)) * float(np.abs(self.vectors).max(initial=0)) * dims
        # Doubles hold these sums exactly below 2**53; beyond, integers do.
        kind = np.float64 if largest < 2**53 else np.int64
        columns = np.ascontiguousarray(rows[:, :dims].T.astype(kind))
        ahead = [(rest(rows, b), rest(self.vectors, b)) for b in blocks]
        queries = self.vectors[:, :dims].astype(kind)
        for q, own_id in enumerate(self.ids):
            scores, known = self.best[q]
            least = scores[-1] if len(scores) == self.k else -np.inf
            alive = np.flatnonzero(ids != own_id)
            partial = np.zeros(len(alive), kind)
            for b, (left, own_left) in zip(blocks, ahead):
                partial = partial + queries[q, b] @ (columns[b] if len(alive) == len(ids) else columns[b][:, alive])
                bound = left[alive] * own_left[q]
                if len(alive) > self.k:
                    least = max(least, np.partition(partial - bound, -self.k)[-self.k])
                keep = partial + bound >= least
                alive, partial = alive[keep], partial[keep]
            scores, known = np.concatenate([scores, partial.astype(np.int64)]), np.concatenate([known, ids[alive]])
            order = np.lexsort((known, -scores))[: self.k]
            self.best[q] = scores[order], known[order]

    def rows(self) -> pa.RecordBatch:
        n = [len(s) for s, _ in self.best]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.ids, n)), pa.array(np.concatenate([i for _, i in self.best])), pa.array(np.concatenate([s for s, _ in self.best]))], ["query_id", "vec_id", "score"]
        )


def top_k(queries: DataFrame, candidates: DataFrame, k: int = K) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` best candidates
    other than itself, ties to the smaller id.

    Both tables have ``(vec_id, embedding)``; other columns are not read. The
    score is the inner product of ``floor(256 * x)``; missing dimensions of a
    shorter vector count as 0. Unusable vectors take no part. Every packed row
    of queries meets every packed row of candidates, so neither side has to
    fit into a task or the driver.
    """
    asked = cut(_packed(_usable(queries), QUERIES, "query"))
    offered = cut(_packed(_usable(candidates), CANDIDATES, "candidate"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            for row in range(batch.num_rows):
                q_ids, q_matrix, ids, matrix = (batch.column(i)[row].as_py() for i in range(4))
                if block is None or block.key != q_ids:
                    if block is not None:
                        yield block.rows()
                    block = QueryBlock(q_ids, q_matrix, k)
                block.offer(ids, matrix)
        if block is not None:
            yield block.rows()

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.crossJoin(offered).mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    vectors = read_table(spark, base_dir, "embeddings")
    return top_k(vectors.filter("vec_id % 50 = 0"), vectors)
