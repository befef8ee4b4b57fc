"""Exact nearest vectors by inner product, with a pivot-distance index.

Every vector is filed under its nearest pivot and its distance to it, in rings
of equal width.  For a query, the triangle inequality bounds how close the
vectors of a ring can be, and with their longest length that bounds their inner
product.  A query first visits its most promising rings until they hold enough
vectors.  The lowest score among these is a floor: only rings whose bound
reaches it are visited next, and all others are skipped without losing a result.

Vectors are rounded down to integers on a given scale first, so scores are
exact.  Large rings are cut into parts and query sets into slices, so no task
holds more than a few thousand of either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cardrisk.llm.frames import map_texts, named, saved

PIVOTS = 48
RINGS = 12
_SAMPLE = 4096
_PART = 4096


def _matrix(packed: list[bytes], width: int) -> np.ndarray:
    """Rows of packed doubles, filled up with zeros to a common width."""
    out = np.zeros((len(packed), width))
    for row, data in zip(out, packed):
        values = np.frombuffer(data)
        row[: len(values)] = values
    return out


def _distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (x**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """k-means centres of a sample, begun with points far from each other."""
    centres = sample[:1]
    while len(centres) < min(count, len(sample)):
        gap = _distances(sample, centres).min(axis=1)
        if not gap.max():
            break
        centres = np.vstack([centres, sample[gap.argmax()]])
    for _ in range(8):
        nearest = _distances(sample, centres).argmin(axis=1)
        centres = np.vstack([sample[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))])
    return centres


def _best(query: np.ndarray, queries: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int):
    """The k best of ``x`` for every query but the query's own row: query, id, score; ties go to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, x = ids[order], x[order]
    for lo in range(0, len(query), 256):
        score = queries[lo : lo + 256] @ x.T
        score[query[lo : lo + 256, None] == ids] = -np.inf
        floor = -np.partition(-score, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        row, column = np.nonzero((score >= floor[:, None]) & (score > -np.inf))
        rank = np.lexsort((column, -score[row, column], row))
        row, column = row[rank], column[rank]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        keep = place < k
        yield query[lo : lo + 256][row[keep]], ids[column[keep]], score[row[keep], column[keep]].astype(np.int64)


_SCORE = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def _score(visits: DataFrame, filed: DataFrame, parts: dict, slices: int, width: int, k: int) -> DataFrame:
    """The k best vectors that each query finds in each part of the rings it visits."""
    sizes = F.create_map(*(F.lit(v) for cell, n in parts.items() for v in (cell, n)))
    left = filed.select("cell", F.pmod(F.xxhash64("id"), sizes[F.col("cell")]).cast("long").alias("part"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), "id", "vector")
    right = visits.select("cell", F.explode(F.sequence(F.lit(0).cast("long"), sizes[F.col("cell")].cast("long") - 1)).alias("part"), F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int").alias("slice"), "id", "vector")

    def work(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(vectors) or not len(queries):
            return _SCORE.empty_table()
        side = lambda t: (t["id"].to_numpy(), _matrix(t["vector"].to_pylist(), width))
        found = [np.concatenate(c) for c in zip(*_best(*side(queries), *side(vectors), k))]
        return pa.Table.from_arrays([pa.array(c) for c in found], schema=_SCORE)

    keys = ["cell", "part", "slice"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(work, from_arrow_schema(_SCORE))


def nearest_by_product(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: each query's k best rows but itself.

    Null vectors and those with null or non-finite components take no part.
    Shorter vectors count as if filled up with zeros.  Ties go to the smaller
    id.  Products must stay below 2**53.
    """
    rows = vectors.select(named(id_col).cast("long").alias("id"), named(vector_col).cast("array<double>").alias("v"), is_query.alias("query"))
    rows = rows.where(F.col("id").isNotNull() & F.col("v").isNotNull() & F.forall("v", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))

    def pack(ids, v, query):
        return ids, [np.floor(np.array(x, float) * scale).tobytes() for x in v], query

    schema = pa.schema([("id", pa.int64()), ("vector", pa.binary()), ("query", pa.bool_())])
    packed = saved(map_texts(rows.withColumn("size", F.lit("")), lambda i, v, q, _: pack(i, v, q), schema, text=3), "vectors")
    shape = packed.agg(F.max(F.length("vector")), F.count_if("query")).first()
    width, slices = (shape[0] or 0) // 8, -(-(shape[1] or 0) // _PART) or 1
    sample = _matrix([r["vector"] for r in packed.orderBy(F.xxhash64("id"), "id").limit(_SAMPLE).select("vector").collect()], width)
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = choose_pivots(sample, PIVOTS)
    ring = max(1.0, float(_distances(sample, pivots).min(axis=1).max()) / RINGS)

    def file(ids, vector, query):
        x = _matrix(vector, width)
        far = _distances(x, pivots)
        near = far.argmin(axis=1)
        distance = far[np.arange(len(x)), near]
        return ids, vector, query, near * RINGS + np.minimum(distance // ring, RINGS - 1).astype(int), distance, np.sqrt((x**2).sum(axis=1))

    schema = pa.schema([*schema, ("cell", pa.int32()), ("distance", pa.float64()), ("length", pa.float64())])
    filed = saved(map_texts(packed, file, schema), "filed-vectors")
    cells = filed.groupBy("cell").agg(F.count("*").alias("n"), F.min("distance").alias("low"), F.max("distance").alias("high"), F.max("length").alias("length")).orderBy("cell").collect()
    parts = {r["cell"]: -(-r["n"] // _PART) for r in cells}
    name, size, low, high, length = (np.array([r[c] for r in cells]) for c in ("cell", "n", "low", "high", "length"))

    def bounds(x: np.ndarray) -> np.ndarray:
        """Largest inner product that each query can have with a vector of each ring, rounded up."""
        far = _distances(x, pivots)[:, name // RINGS]
        gap = np.maximum(0, np.maximum(far - high, low - far) - 1e-6 * (1 + far))
        square = (x**2).sum(axis=1)[:, None]
        return np.minimum((square + length**2 - gap**2) / 2, np.sqrt(square) * length) * (1 + 1e-9) + 1

    def route(ids, vector, floor, first):
        bound = bounds(_matrix(vector, width))
        order = np.argsort(-bound, axis=1, kind="stable")
        needed = np.empty_like(order, bool)
        held = np.cumsum(size[order], axis=1) - size[order]
        np.put_along_axis(needed, order, held <= k, axis=1)
        if not first:
            needed = ~needed & (bound >= np.array([-np.inf if f is None else f for f in floor], float)[:, None])
        row, cell = np.nonzero(needed)
        return pa.array(ids, pa.int64()).take(pa.array(row)), pa.array(vector, pa.binary()).take(pa.array(row)), name[cell]

    visit = pa.schema([("id", pa.int64()), ("vector", pa.binary()), ("cell", pa.int32())])
    asked = filed.where("query").select("id", "vector", F.lit(None).cast("long").alias("floor"))
    near = saved(_score(map_texts(asked, lambda i, v, f: route(i, v, f, True), visit), filed, parts, slices, width, k), "first-scores")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    floor = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("floor"))
    asked = asked.drop("floor").join(floor, "id", "left")
    rest = _score(map_texts(asked, lambda i, v, f: route(i, v, f, False), visit), filed, parts, slices, width, k)
    ranked = near.unionByName(rest).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
