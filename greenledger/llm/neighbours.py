"""Nearest neighbours by inner product, as a join of matrix blocks.

Vectors are packed into blocks with an int8 copy of each vector. A query block
and a base block meet in a tile: one product of the int8 matrices estimates all
inner products in it, with a bound on the quantisation error of each. Only pairs
that may still belong to a query's nearest by that bound are recomputed in
double precision, so the result is exact. Per-tile results are merged in heaps.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from greenledger.llm.shared import land

BLOCK_ROWS = 16384
STRIP_ROWS = 256
# Components that are gathered at once when pairs are recomputed in double precision.
EXACT_COMPONENTS = 1 << 22
PACKED = "block long, dim int, ids binary, vectors binary, codes binary, scales binary, errors binary"
FOUND = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """True for vectors that take part: some component is not zero, all are finite and none is null."""
    number = vector.cast("array<double>")
    finite = F.forall(number, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(number, lambda x: x != 0), F.lit(False))


def pack(rows: pd.DataFrame) -> pd.DataFrame:
    """One block of vectors of the same length, with int8 codes, their scales and the norms of what they miss."""
    if rows["id"].duplicated().any():
        rows = rows.assign(order=rows["vector"].map(tuple)).sort_values(["id", "order"]).drop_duplicates("id")
    stored = np.array(rows["vector"].tolist())
    x = stored.astype(np.float64)
    scales = np.abs(x).max(axis=1) / 127
    scales = np.where(scales > 0, scales, np.finfo(float).tiny)
    codes = np.rint(x / scales[:, None]).clip(-127, 127).astype(np.int8)
    errors = np.linalg.norm(x - codes * scales[:, None], axis=1)
    return pd.DataFrame({
        "block": [rows["block"].iloc[0]], "dim": [x.shape[1]], "ids": [rows["id"].to_numpy(np.int64).tobytes()],
        "vectors": [stored.tobytes()], "codes": [codes.tobytes()], "scales": [scales.tobytes()], "errors": [errors.tobytes()],
    })


def blocks(vectors: DataFrame, n_blocks: int) -> DataFrame:
    """Pack ``(id, dim, vector)`` into ``n_blocks`` blocks per vector length, spread by hash of the id."""
    return (
        vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(n_blocks)))
        .groupBy("dim", "block").applyInPandas(pack, PACKED)
    )


def _unpack(row: dict, prefix: str, kind: type):
    read = lambda name, kind: np.frombuffer(row[prefix + name], kind)
    d = row["dim"]
    return (read("ids", np.int64), read("vectors", kind).astype(np.float64).reshape(-1, d), read("codes", np.int8).reshape(-1, d),
            read("scales", np.float64), read("errors", np.float64))


def tile_nearest(queries, base, k: int):
    """The ``k`` nearest base vectors of each query in one tile: arrays of query ids, base ids and exact scores."""
    q_ids, q, q_codes, q_scales, q_errors = queries
    b_ids, b, b_codes, b_scales, b_errors = base
    # Sums of int8 products are exact in float32 up to about a thousand components.
    kind = np.float32 if q.shape[1] <= 1000 else np.float64
    columns = b_codes.T.astype(kind)
    b_norms = np.linalg.norm(b, axis=1) + b_errors
    for at in range(0, len(q_ids), STRIP_ROWS):
        rows = slice(at, at + STRIP_ROWS)
        near = (q_codes[rows].astype(kind) @ columns) * (q_scales[rows, None] * b_scales)
        norms = np.linalg.norm(q[rows], axis=1)
        bound = norms[:, None] * b_errors + q_errors[rows, None] * b_norms
        bound += 1e-6 * norms[:, None] * b_norms
        own = q_ids[rows, None] == b_ids
        least = np.where(own, -np.inf, near - bound)
        if len(b_ids) > k:
            floor = np.partition(least, len(b_ids) - k, axis=1)[:, len(b_ids) - k, None]
        else:
            floor = -np.inf
        i, j = np.nonzero((near + bound >= floor) & ~own)
        step = max(1, EXACT_COMPONENTS // q.shape[1])
        score = np.concatenate([np.empty(0), *(
            np.einsum("nd,nd->n", q[rows][i[n : n + step]], b[j[n : n + step]]) for n in range(0, len(i), step))])
        order = np.lexsort((b_ids[j], -score, i))
        i, j, score = i[order], j[order], score[order]
        rank = np.arange(len(i)) - np.searchsorted(i, i)
        keep = rank < k
        yield q_ids[rows][i[keep]], b_ids[j[keep]], score[keep]


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Exact ``k`` nearest rows by inner product for every row where ``is_query`` holds.

    Returns ``query_id, rank, vec_id, score``, nearest first, ties to the smaller
    id; a query doesn't find rows with its own id. Vectors that are null, empty,
    all zero or hold a null or non-finite component neither ask nor are found,
    and vectors of different lengths never meet. Rows without an id take no
    part, and of rows with the same id and length one does, that with the smallest
    vector. Queries with no candidate give no rows; other columns are ignored.

    Every tile is a key of its own in the join, so tiles spread over all tasks.
    """
    single = vectors.schema[vector_col].dataType.elementType == T.FloatType()
    kind, stored = (np.float32, "array<float>") if single else (np.float64, "array<double>")
    rows = vectors.where(F.col(id_col).isNotNull() & usable(F.col(vector_col)))
    columns = [F.col(id_col).cast("long").alias("id"), F.size(vector_col).alias("dim"), F.col(vector_col).cast(stored).alias("vector")]
    n_base = max(1, -(-vectors.count() // block_rows))
    n_asking = max(1, -(-vectors.where(is_query).count() // (block_rows // 4)))
    base = land(blocks(rows.select(columns), n_base), "vector-blocks")
    asking = land(blocks(rows.where(is_query).select(columns), n_asking), "query-blocks")
    asking = asking.select("dim", *[F.col(c).alias(f"q_{c}") for c in ("block", "ids", "vectors", "codes", "scales", "errors")])
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    tiles = base.withColumn("q_block", every(n_asking)).join(
        asking.withColumn("block", every(n_base)).hint("merge"), ["dim", "block", "q_block"])

    def search(batches):
        for batch in batches:
            for n in range(batch.num_rows):
                row = batch.slice(n, 1).to_pylist()[0]
                for found in tile_nearest(_unpack(row, "q_", kind), _unpack(row, "", kind), k):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["query_id", "vec_id", "score"])

    def merge(batches):
        # Rows come by query, so one heap at a time is enough.
        rows, heap, now = [], [], None

        def close():
            rows.extend((now, rank, -v, s) for rank, (s, v) in enumerate(sorted(heap, reverse=True), 1))
            heap.clear()

        def batch_of():
            query, rank, vec, score = zip(*rows)
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(query), pa.array(rank, pa.int32()), pa.array(vec), pa.array(score)],
                names=["query_id", "rank", "vec_id", "score"],
            )

        for batch in batches:
            for query, vec, score in zip(*(c.to_pylist() for c in batch.columns)):
                if query != now:
                    close()
                    now = query
                item = (score, -vec)
                if len(heap) < k:
                    heapq.heappush(heap, item)
                elif item > heap[0]:
                    heapq.heapreplace(heap, item)
            if len(rows) >= 10_000:
                yield batch_of()
        close()
        if rows:
            yield batch_of()

    found = tiles.mapInArrow(search, FOUND).repartition("query_id").sortWithinPartitions("query_id")
    return found.mapInArrow(merge, "query_id long, rank int, vec_id long, score double")
