"""Exact top-k inner products with a vector-approximation file.

Components are whole numbers.  Each vector is also held as cells: every
component cut to its highest seven bits.  A scan over the cells bounds the
product of a query with every vector from both sides.  Exact vectors are then
read by falling upper bound, until no vector left can pass the kth best.

Vectors are dealt to chunks and queries to blocks, both of bounded size; each
pair of chunk and block is one task's work, and their best ones are merged.
The cost is that of comparing every query with every vector, but neither side
is ever held whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.operators.staging import staged

CELL_BITS = 7
#: Vectors in a chunk and queries in a block, about.
CHUNK, BLOCK = 1 << 16, 1 << 14
SMALLEST_CHUNK = 1 << 12
#: Scores of a tile of queries that are in memory at once.
TILE = 1 << 22


def whole_vectors(vectors: DataFrame, scale: float, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``id`` and ``parts``: every component times ``scale``, rounded down, as
    little-endian 64-bit integers.

    Left out are rows without an id or vector, vectors with a null, infinite or
    NaN component, and vectors so long that their product with themselves
    passes 2^62.  Of several vectors under one id, one stays, the same in every
    run.  An empty vector stays; its products are 0.
    """

    def pack(batches):
        for batch in batches:
            rows = batch.column(1)
            lengths = np.asarray(pa.compute.fill_null(pa.compute.list_value_length(rows), 0), np.int64)
            values = np.floor(np.asarray(rows.flatten().to_numpy(zero_copy_only=False), np.float64) * scale)
            starts = np.concatenate([[0], np.cumsum(lengths)])
            sizes = np.concatenate([[0], np.cumsum(np.where(np.isfinite(values), 0, 1))])
            usable = np.diff(sizes[starts]) == 0
            values = np.where(np.isfinite(values), values, 0)
            owner = np.repeat(np.arange(len(lengths)), lengths)
            usable &= np.bincount(owner, values**2, len(lengths)) < 2.0**62
            values[~usable[owner]] = 0
            parts = pa.Array.from_buffers(
                pa.large_binary(), len(lengths), [None, pa.py_buffer(8 * starts), pa.py_buffer(values.astype("<i8"))]
            ).cast(pa.binary())
            yield pa.record_batch([batch.column(0), parts], ["id", "parts"]).filter(pa.array(usable))

    rows = vectors.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{vector_column}`").alias("vector"))
    kind = rows.schema["id"].dataType.simpleString()
    packed = rows.filter("id is not null and vector is not null").mapInArrow(pack, f"id {kind}, parts binary")
    return packed.groupBy("id").agg(F.min("parts").alias("parts"))


def best_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query:
    ``query_id``, ``rank`` from 1, ``id`` and ``score``.

    Both tables hold ``id`` and ``parts`` as :func:`whole_vectors` gives them.
    A vector with the query's own id is no candidate.  Equal scores go by
    ascending id.  Where lengths differ, the shorter vector counts as followed
    by zeros.  If there are fewer than ``k`` candidates, all are returned.
    Both tables are read more than once, so they should be stored.
    """
    n, cores = vectors.count(), vectors.sparkSession.sparkContext.defaultParallelism
    chunks = max(n // CHUNK, min(n // SMALLEST_CHUNK, cores)) + 1
    blocks = queries.count() // BLOCK + 1
    kind = vectors.schema["id"].dataType.simpleString()

    def numbers(count):
        return F.sequence(F.lit(0), F.lit(count - 1))

    held = vectors.select(
        F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int").alias("chunk"), F.explode(numbers(blocks)).alias("block"), "id", "parts"
    )
    asked = queries.select(
        F.explode(numbers(chunks)).alias("chunk"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "parts"
    )

    def search(asked, held):
        held = held.take(pa.compute.sort_indices(held["id"]))  # equal scores then go by position
        found = _search(_matrix(asked["parts"]), _matrix(held["parts"]), _own(asked["id"], held["id"]), k)
        return pa.table({
            "query_id": asked["id"].take(pa.array(found[0])),
            "id": held["id"].take(pa.array(found[1])),
            "score": pa.array(found[2]),
        })

    found = asked.groupBy("chunk", "block").cogroup(held.groupBy("chunk", "block")).applyInArrow(
        search, f"query_id {kind}, id {kind}, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _matrix(parts: pa.ChunkedArray) -> np.ndarray:
    """One row of whole numbers a vector, filled with zeros to equal length."""
    rows = [np.frombuffer(x, "<i8") for x in parts.to_pylist()]
    out = np.zeros((len(rows), max(map(len, rows), default=0)), np.int64)
    for row, values in zip(out, rows):
        row[: len(values)] = values
    return out


def _own(asked: pa.ChunkedArray, held: pa.ChunkedArray) -> np.ndarray:
    """For each query, the position of the vector with its id, or -1."""
    at = pa.compute.index_in(asked, value_set=held)
    return np.asarray(pa.compute.fill_null(at, -1), np.int64)


def _search(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query numbers, vector positions and scores of each query's best ``k``."""
    width = min(queries.shape[1], vectors.shape[1])
    queries, vectors = queries[:, :width], vectors[:, :width]
    longest = max(int(np.abs(vectors).max(initial=0)), 1)
    shift = max(0, longest.bit_length() + 1 - CELL_BITS)
    cells = vectors >> shift
    # Floats add whole numbers exactly up to 2^24 or 2^53, and much faster than integers.
    most = int(np.abs(queries).max(initial=0)) * ((longest >> shift) + 1) * max(width, 1)
    number = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    cells = cells.astype(number)
    room = (1 << shift) - 1  # from a cell's lowest value to its highest
    out = [], [], []
    tile = max(1, TILE // max(len(vectors), 1))
    for first in range(0, len(queries), tile):
        lowest = queries[first : first + tile].astype(number) @ cells.T
        for at, scan in enumerate(lowest, first):
            positions, scores = _nearest(queries[at], vectors, scan, shift, room, own[at], k)
            out[0].append(np.full(len(positions), at))
            out[1].append(positions)
            out[2].append(scores)
    return tuple(np.concatenate([np.empty(0, np.int64), *x]) for x in out)


def _nearest(query, vectors, scan, shift, room, own, k):
    """The best ``k`` vectors of one query.

    ``scan`` holds its products with the lowest corner of every cell, in cells;
    the exact product lies between ``under`` and ``over`` from there.
    """
    over, under = room * int(query[query > 0].sum()), room * int(query[query < 0].sum())
    others = len(scan) - (own >= 0)
    if own >= 0:
        scan = scan.copy()
        scan[own] = scan.min(initial=0) - 1
    k = min(k, others)
    if not k:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # k vectors surely reach this, so those whose upper bound is less are out.
    certain = (int(np.partition(scan, len(scan) - k)[-k]) << shift) + under
    left = np.flatnonzero(scan >= (certain - over) / (1 << shift))
    left = left[left != own]
    left = left[np.argsort(-scan[left], kind="stable")]
    bounds = (scan[left].astype(np.int64) << shift) + over
    positions, scores, read = np.empty(0, np.int64), np.empty(0, np.int64), 0
    while read < len(left) and (len(scores) < k or bounds[read] >= scores[-1]):
        more = left[read : read + max(4 * k, read)]
        read += len(more)
        positions = np.concatenate([positions, more])
        scores = np.concatenate([scores, vectors[more] @ query])
        best = np.lexsort((positions, -scores))[:k]
        positions, scores = positions[best], scores[best]
    return positions, scores


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    vectors = staged(whole_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), scale=256), "vector_search")
    found = best_products(vectors.filter("id % 50 = 0"), vectors, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
