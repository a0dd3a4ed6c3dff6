"""Nearest neighbours by inner product, along shifted Hilbert curves.

Vectors are projected to a few dimensions and ordered along several Hilbert
curves, each with its own projection and shift. Spark range-partitions each
order, and rows that follow each other form windows of WINDOW keys. A query meets
the rows of its window on every curve, and the merged finds are reranked by their
true scores. Vectors that a border parts on one curve share a window on another.

Whether that is enough depends on the data: curves keep clusters together, but
among vectors without structure nothing is near. So the windows are then widened
until the answer is certain. A window is skipped if its centre and radius show
that none of its rows can beat the neighbours found so far; the others are
searched. Clustered vectors leave few windows to search, unstructured ones many.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from surveyforge.llm.tables import written

CURVES = 4
AXES = 6
BITS = 10
WINDOW = 2048
FOUND = "query_id long, vec_id long, score double"
PACKED = "window string, centre array<double>, radius double, ids array<long>, vectors binary, query_ids array<long>, queries binary"


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each row of grid cells on the Hilbert curve through the grid, by Skilling's transform."""
    axes = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    for bit in range(bits - 1, 0, -1):
        high, low = 1 << bit, (1 << bit) - 1
        for i in range(len(axes)):
            inverted = (axes[i] & high) != 0
            swap = np.where(inverted, 0, (axes[0] ^ axes[i]) & low)
            axes[0] = np.where(inverted, axes[0] ^ low, axes[0] ^ swap)
            if i:
                axes[i] = axes[i] ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] & (1 << bit), (1 << bit) - 1, 0)
    keys = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | (((axis ^ flips) >> bit) & 1)
    return keys


def curve_keys(length: float, dimension: int):
    """Keys of each vector on every curve. ``length`` is that of the longest vector."""
    random = np.random.default_rng(5)
    projections = random.standard_normal((CURVES, dimension, AXES)) / np.sqrt(dimension)
    shifts = random.random((CURVES, AXES))

    def keys(vectors: pa.Array) -> pa.Array:
        x = matrix(vectors, dimension) / length
        # Projections of unit vectors spread by about 1 / sqrt(dimension); four times that fits half the grid.
        places = [np.clip(x @ p * np.sqrt(dimension) / 8 + 0.25 + s / 2, 0, 1 - 2**-BITS) for p, s in zip(projections, shifts)]
        found = np.stack([hilbert_keys((place * (1 << BITS)).astype(np.int64)) for place in places], axis=1)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * CURVES), pa.array(found.ravel()))
    return keys


def matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)


def scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of paired rows, added up in one order so that equal vectors score equal."""
    total = np.zeros(len(queries))
    for i in range(queries.shape[1]):
        total += queries[:, i] * rows[:, i]
    return total


def best(query_ids, queries, least, ids, rows, k: int) -> pa.RecordBatch:
    """Up to ``k`` best rows for each query among those that score ``least`` or more, and all that tie with them."""
    rough = queries @ rows.T
    rough[query_ids[:, None] == ids] = -np.inf
    if len(ids) > k:
        least = np.maximum(least, np.partition(rough, len(ids) - k, axis=1)[:, -k])
    slack = 1e-9 * (1 + np.abs(rough, where=np.isfinite(rough), out=np.zeros_like(rough)).max(axis=1))
    query, row = np.nonzero((rough >= (least - slack)[:, None]) & np.isfinite(rough))
    exact = scores(queries[query], rows[row])
    order = np.lexsort((ids[row], -exact, query))
    query, row, exact = query[order], row[order], exact[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    keep = place < k
    return pa.RecordBatch.from_pydict({"query_id": query_ids[query[keep]], "vec_id": ids[row[keep]], "score": exact[keep]})


def windows(batches: Iterator[pa.RecordBatch], dimension: int):
    """Consecutive rows of a sorted partition, up to WINDOW at a time: ids, vectors and which of them are queries."""
    held = []
    for batch in batches:
        held.append(batch)
        while sum(len(b) for b in held) >= WINDOW:
            table = pa.Table.from_batches(held).combine_chunks()
            yield parts_of(table.slice(0, WINDOW), dimension)
            held = table.slice(WINDOW).to_batches()
    if sum(len(b) for b in held):
        yield parts_of(pa.Table.from_batches(held), dimension)


def parts_of(table: pa.Table, dimension: int):
    table = table.combine_chunks()
    vectors = table["vector"].chunk(0)
    return table["vec_id"].to_numpy(), matrix(vectors, dimension), table["asks"].to_numpy(zero_copy_only=False).astype(bool)


def nearest_neighbours(embeddings: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the largest inner product with each query.

    ``embeddings`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries.
    Each is compared with every other row of as many components, ties go to the
    smaller vec_id, and all rows are returned if there are fewer than ``k``. Vectors
    that are null, zero, or hold a null or non-finite component take no part, nor do
    those without vec_id. Rows that repeat a vec_id count once, with a vector of the
    more common dimension.
    """
    valid = (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where("vec_id is not null and vector is not null").where(valid & F.exists("vector", lambda x: x != 0)))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    dimension = F.size("vector")
    kinds = (rows.groupBy(dimension.alias("dimension"))
             .agg(F.count("*").alias("n"), F.max("asks").alias("asked"), F.max(F.sqrt(squares)).alias("length"))
             .orderBy(F.desc("n"), "dimension").collect())
    found = []
    for place, kind in enumerate(kinds):
        if kind["asked"] and kind["n"] > 1:
            alike = rows.where(dimension == kind["dimension"])
            if place:
                commoner = rows.where(dimension.isin([other["dimension"] for other in kinds[:place]]))
                alike = alike.join(commoner.select("vec_id"), "vec_id", "left_anti")
            found.append(nearest_alike(alike, kind["dimension"], kind["length"], k))
    if not found:
        return rows.where("false").select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    return reduce(DataFrame.union, found)


def nearest_alike(rows: DataFrame, dimension: int, length: float, k: int) -> DataFrame:
    """Neighbours among ``vec_id, vector, asks`` of one dimension. ``length`` is that of the longest vector."""
    keys = F.arrow_udf(curve_keys(length, dimension), "array<bigint>")
    keyed = written(rows.dropDuplicates(["vec_id"]).withColumn("keys", keys("vector")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors, asks in windows(batches, dimension):
            if asks.any():
                yield best(ids[asks], vectors[asks], np.full(asks.sum(), -np.inf), ids, vectors, k)

    ordered = (keyed.select("vec_id", "vector", "asks", F.posexplode("keys").alias("curve", "key"))
               .repartitionByRange("curve", "key").sortWithinPartitions("curve", "key"))
    found = written(ordered.select("vec_id", "vector", "asks").mapInArrow(search, FOUND).distinct())
    more = written(certain(keyed, top(found, k), dimension, k))
    return top(found.union(more).distinct(), k).select("query_id", "rank", "vec_id", "score")


def top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def certain(keyed: DataFrame, found: DataFrame, dimension: int, k: int) -> DataFrame:
    """Rows that may beat the neighbours found so far, from every window that can hold one."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, vectors, asks in windows(batches, dimension):
            centre = vectors.mean(axis=0)
            yield pa.RecordBatch.from_pydict({
                "window": [str(ids[0])], "centre": [centre], "radius": [np.sqrt(((vectors - centre) ** 2).sum(axis=1).max())],
                "ids": [ids], "vectors": [vectors.tobytes()], "query_ids": [ids[asks]], "queries": [vectors[asks].tobytes()]})

    first = keyed.select("vec_id", "vector", "asks", F.get("keys", F.lit(0)).alias("key"))
    packed = written(first.repartitionByRange("key").sortWithinPartitions("key").select("vec_id", "vector", "asks").mapInArrow(pack, PACKED))
    reached = found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).otherwise(float("-inf")).alias("least"))
    least = F.coalesce("least", F.lit(float("-inf")))
    bars = (packed.select("window", F.explode("query_ids").alias("query_id")).join(reached, "query_id", "left")
            .groupBy("window").agg(F.sort_array(F.collect_list(F.struct("query_id", least.alias("least")))).alias("bars"), F.min(least).alias("least")))
    asked = written(packed.select("window", "centre", "radius", "query_ids", "queries").join(bars, "window"))
    norm = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x))
    most = (F.aggregate(F.zip_with("a.centre", "b.centre", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
            + F.col("a.radius") * norm("b.centre") + F.col("b.radius") * norm("a.centre") + F.col("a.radius") * F.col("b.radius"))
    # Windows meet where they are read. A shuffle would store each once for every window that asks it.
    pairs = asked.alias("a").join(packed.alias("b"), most >= F.col("a.least") - 1e-6)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                one = {name: batch[name][row] for name in batch.schema.names}
                ids, query_ids = one["ids"].values.to_numpy(), one["query_ids"].values.to_numpy()
                vectors, queries = (np.frombuffer(one[n].as_buffer(), np.float64).reshape(-1, dimension) for n in ("vectors", "queries"))
                order = np.argsort(query_ids)
                yield best(query_ids[order], queries[order], one["bars"].values.field("least").to_numpy(), ids, vectors, k)

    return pairs.select("a.query_ids", "a.queries", "a.bars", "b.ids", "b.vectors").mapInArrow(search, FOUND)
