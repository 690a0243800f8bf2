"""Exact nearest neighbours by largest inner product, as a join of matrix blocks.

Queries and candidates are packed into blocks.  Each pair of blocks is
multiplied in 8-bit precision, and the rounding errors of both sides bound how
far a product can be off.  A pair can only be among the best if its upper bound
reaches the k-th best lower bound; those pairs are computed again from the
original vectors in double precision and kept in one heap per query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK, BLOCK = 1024, 4096
BAND = 16  # candidate blocks that one query block meets in a row


def usable(vector: Column) -> Column:
    """Whether a vector has no null or non-finite component and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per (block, dimension) run: ids and double-precision vectors as bytes."""
    key, ids, rows = None, [], []

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key[0]], pa.int64()), pa.array([key[1]], pa.int32()),
                                           pa.array([np.array(ids, np.int64).tobytes()], pa.binary()),
                                           pa.array([np.array(rows, np.float64).tobytes()], pa.binary())],
                                          names=["block", "dim", "ids", "vectors"])
    for batch in batches:
        for block, dim, number, vector in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if (block, dim) != key:
                if ids:
                    yield packed()
                key, ids, rows = (block, dim), [], []
            ids.append(number)
            rows.append(vector)
    if ids:
        yield packed()


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Packed blocks of about ``size`` vectors of equal dimension."""
    count = max(1, -(-vectors.count() // size))
    return (vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias("block"), F.size("vector").alias("dim"),
                           "vec_id", "vector")
            .repartition(count, "block").sortWithinPartitions("block", "dim", "vec_id")
            .mapInArrow(_pack, "block long, dim int, ids binary, vectors binary"))


def _coded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes (held as floats, whose products are exact), scales, norms and norms of the rounding errors."""
    scale = np.abs(x).max(1) / 127
    scale[scale == 0] = 1  # only if the largest component underflows
    codes = np.rint(x / scale[:, None])
    return codes.astype(np.float32), scale, np.linalg.norm(x, axis=1), np.linalg.norm(x - codes * scale[:, None], axis=1)


def _best_in_tile(queries: tuple, base: tuple, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query row, ids, exact scores) of the candidates that can be among the k best of a tile."""
    (q_ids, q, (q_codes, q_scale, q_norm, q_error)), (ids, x, (codes, scale, norm, error)) = queries, base
    for start in range(0, len(q), 256):
        part = slice(start, start + 256)
        near = (q_codes[part] @ codes.T) * (q_scale[part, None] * scale)
        slack = q_error[part, None] * norm + (q_norm[part] + q_error[part])[:, None] * error
        slack += 1e-6 * q_norm[part, None] * norm
        low = near - slack
        if len(ids) > k + 1:  # one more, as the query itself may be among them
            floor = np.partition(low, len(ids) - k - 1, axis=1)[:, len(ids) - k - 1]
        else:
            floor = np.full(len(low), -np.inf)
        for row, keep in enumerate(near + slack >= floor[:, None]):
            chosen = np.flatnonzero(keep & (ids != q_ids[start + row]))
            yield start + row, ids[chosen], (x[chosen] * q[start + row]).sum(1)


def _first_copies(ids: np.ndarray, x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Without the copies of a vector that come after k + 1 equal ones with smaller ids: ties leave them out anyway."""
    group = np.unique(x.view(f"V{x.shape[1] * 8}").ravel(), return_inverse=True)[1]
    order = np.lexsort((ids, group))
    head = np.concatenate([[0], np.flatnonzero(np.diff(group[order])) + 1])
    place = np.arange(len(ids)) - np.repeat(head, np.diff(np.append(head, len(ids))))
    keep = np.sort(order[place <= k])
    return ids[keep], np.ascontiguousarray(x[keep])


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, queries, heaps = None, None, {}

        def flush() -> pa.RecordBatch:
            rows = [(query, -number, score) for query, heap in heaps.items() for score, number in heap]
            return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in
                                               enumerate((pa.int64(), pa.int64(), pa.float64()))],
                                              names=["query_id", "vec_id", "score"])
        for batch in batches:
            for row in range(batch.num_rows):
                band, block, dim, q_ids, q, ids, x = (column[row].as_py() for column in batch.columns)
                if (band, block, dim) != key:
                    if heaps:
                        yield flush()
                    key, heaps = (band, block, dim), {}
                    q = np.frombuffer(q).reshape(-1, dim)
                    queries = np.frombuffer(q_ids, np.int64), q, _coded(q)
                ids, x = _first_copies(np.frombuffer(ids, np.int64), np.frombuffer(x).reshape(-1, dim), k)
                for place, found, scores in _best_in_tile(queries, (ids, x, _coded(x)), k):
                    own = heaps.setdefault(int(queries[0][place]), [])
                    best = np.lexsort((found, -scores))[:k]
                    for score, number in zip(scores[best].tolist(), (-found[best]).tolist(), strict=True):
                        if len(own) < k:
                            heapq.heappush(own, (score, number))
                        elif (score, number) > own[0]:
                            heapq.heapreplace(own, (score, number))
        if heaps:
            yield flush()
    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` candidates with the largest inner product for each query.

    Both inputs hold (vec_id, embedding).  A query is never its own candidate;
    ties go to the smaller vec_id.  Vectors that are null, zero or hold null or
    non-finite components take no part, vectors are compared only with those
    of equal dimension, and of rows that repeat a vec_id the smallest vector
    counts.
    """
    def clean(table: DataFrame) -> DataFrame:
        return (table.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
                .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
                .groupBy("vec_id").agg(F.min("vector").alias("vector")))

    base, asked = _blocks(clean(vectors), BLOCK), _blocks(clean(queries), QUERY_BLOCK)
    bands = max(1, -(-clean(vectors).count() // (BLOCK * BAND)))
    asked_blocks = asked.select("block").distinct().count()
    asked = asked.select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(bands - 1).cast("long"))).alias("band"),
                         F.col("block").alias("q_block"), "dim", F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors"))
    base = base.select(F.pmod("block", F.lit(bands)).alias("band"), "block", "dim", "ids", "vectors")
    tiles = (asked.join(base, ["band", "dim"]).repartition(max(1, asked_blocks * bands), "band", "q_block")
             .sortWithinPartitions("band", "q_block", "dim", "block")
             .select("band", "q_block", "dim", "q_ids", "q_vectors", "ids", "vectors"))
    found = tiles.mapInArrow(_search(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
