"""Nearest neighbours by inner product, as a join of matrix blocks.

Vectors are scaled to whole numbers from -127 to 127, and a query block times a
vector block gives approximate products with a known largest error.  A vector
can only be among a query's nearest if its upper bound reaches the query's k-th
largest lower bound; those few products are computed again from the original
vectors in double precision.  The result is therefore exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greenledger.llm.shipping import map_batches

QUERY_BLOCK = 1024
VECTOR_BLOCK = 8192
TILE = 1024


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _quantised(m: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Whole-number rows, their scales, the length of what rounding lost, and the rows' own lengths."""
    scale = np.abs(m).max(1) / 127
    tile = np.rint(m / scale[:, None]).astype(np.int8)
    return tile, scale, np.linalg.norm(m - tile * scale[:, None], axis=1), np.linalg.norm(m, axis=1)


def block_nearest(query_ids, queries, ids, vectors, k: int) -> Iterator[tuple[int, int, float]]:
    """The k nearest vectors of one block for every query, as (query, vector, inner product)."""
    q, q_scale, q_lost, q_size = _quantised(queries)
    best: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    for at in range(0, len(ids), TILE):
        own, rows = ids[at : at + TILE], vectors[at : at + TILE]
        v, v_scale, v_lost, v_size = _quantised(rows)
        near = (q.astype(np.float64) @ v.T.astype(np.float64)) * q_scale[:, None] * v_scale
        error = q_lost[:, None] * v_size + (q_size + q_lost)[:, None] * v_lost + 1e-9 * q_size[:, None] * v_size
        near[query_ids[:, None] == own] = -np.inf
        low = near - error
        floor = np.partition(low, -k, axis=1)[:, -k] if len(own) > k else np.full(len(q), -np.inf)
        floor = np.maximum(floor, [b[-1][0] * -1 if len(b) == k else -np.inf for b in best])
        which, col = np.nonzero((near + error >= floor[:, None]) & (near > -np.inf))
        exact = (queries[which] * rows[col]).sum(1)
        cut = np.searchsorted(which, np.arange(len(q) + 1))
        for i in range(len(q)):
            part = slice(cut[i], cut[i + 1])
            fresh = heapq.nsmallest(k, zip((-exact[part]).tolist(), own[col[part]].tolist(), strict=True))
            best[i] = list(heapq.merge(best[i], fresh))[:k]
    for query, found in zip(query_ids.tolist(), best, strict=True):
        for score, vector in found:
            yield query, vector, -score


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The k vectors with the largest inner product for each query: query_id, rank, vec_id, score.

    Both tables hold vec_id and embedding; a query never finds its own vec_id.
    Equal products rank by smaller vec_id.  Vectors that are null, zero or hold
    null or non-finite components take no part, and only vectors of the same
    length are compared.  Repeated rows with one vec_id and vector count once.
    """

    def blocks(table: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        rows = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("v"))
        rows = rows.where(F.col("vec_id").isNotNull() & _usable(F.col("v")))
        n = int(rows.count() / size) + 1
        packed = rows.groupBy(F.size("v").alias("dim"), F.pmod(F.xxhash64("vec_id"), F.lit(n)).alias(name))
        return packed.agg(F.collect_set(F.struct("vec_id", "v")).alias(f"{name}_rows")), n

    left, _ = blocks(queries, QUERY_BLOCK, "q")
    right, n = blocks(vectors, VECTOR_BLOCK, "c")
    pairs = left.withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).join(right, ["dim", "c"]).select("q_rows", "c_rows")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def matrix(cell):
            ids, v = cell.values.flatten()
            return ids.to_numpy(), v.flatten().to_numpy().reshape(len(ids), -1)

        for batch in batches:
            for a, b in zip(batch.column(0), batch.column(1), strict=True):
                found = list(block_nearest(*matrix(a), *matrix(b), k))
                q, v, s = zip(*found, strict=True) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(q, pa.int64()), pa.array(v, pa.int64()), pa.array(s, pa.float64())], ["query_id", "vec_id", "score"])

    found = map_batches(pairs, run, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
