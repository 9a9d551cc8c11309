"""Near-duplicate embeddings by a pivot-permutation index.

Each vector is described by its nearest reference points, in order. Inverted
lists hold the vectors that have the same two reference points among theirs.
Vectors that meet in a list have their shared reference points counted, and
those with enough of them are verified by their cosine in double precision.

A list longer than ``BLOCK`` is cut into blocks that are compared two at a time
in separate tasks, so a large group of near copies is spread over the cluster,
and only counts and one link per vector leave a comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentscope.llm.components import local_roots
from contentscope.operators.components import connected_components
from contentscope.session import new_work_path

#: Vectors that are compared with each other at once, at most.
BLOCK = 1024
#: Fewest reference points for vectors of one length, as far as there are so many vectors.
MIN_PIVOTS = 64


def _usable(vector: Column) -> Column:
    """No nulls, no infinite or undefined components, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(float)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that no square overflows
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def spread_out(points: np.ndarray, max_cosine: float, at_least: int) -> np.ndarray:
    """The points without those too close to an earlier one; with too few left, the axes' directions are added.

    Many equally near reference points would be ordered by chance, even for two vectors that are almost equal.
    """
    left = np.ones(len(points), bool)
    for i in range(len(points)):
        if left[i]:
            left[i + 1:] &= points[i + 1:] @ points[i] < max_cosine
    points = points[left]
    axes = np.eye(points.shape[1])
    return points if len(points) >= at_least else np.concatenate((points, axes, -axes))


def reference_points(vectors: DataFrame, max_cosine: float, at_least: int) -> dict[int, np.ndarray]:
    """Reference points by vector length: about the square root of the number of vectors, chosen by a hash.

    This keeps the inverted lists about equally long at every size, and the
    sample that reaches the driver small.
    """
    points = {}
    for size, n in vectors.groupBy(F.size("vector")).count().collect():  # one row for each length
        chosen = (vectors.where(F.size("vector") == size).select("vector")
                  .orderBy(F.xxhash64("vector"), "vector").limit(max(MIN_PIVOTS, math.isqrt(n))))
        points[size] = spread_out(_unit(np.array([row[0] for row in chosen.collect()])), max_cosine, at_least)
    return points


def _nearest(vectors: pa.Array, points: dict[int, np.ndarray], nearest: int) -> pa.Array:
    """The numbers of each vector's nearest reference points, nearest first."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out: list[np.ndarray | None] = [None] * len(vectors)
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        rows = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        order = np.argsort(-(_unit(rows) @ points[int(size)].T), axis=1, kind="stable")[:, :nearest]
        for i, row in zip(at, order):
            out[i] = row.astype(np.int32)
    return pa.array(out, pa.list_(pa.int32()))


def _grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Whole groups of equal keys from batches that are sorted by them."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        batch = table.to_batches()[0] if table.num_rows else None
        if batch is None:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changes = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        starts = [0, *changes.tolist()]
        for start, end in zip(starts, starts[1:]):
            yield batch.slice(start, end - start)
        held = batch.slice(starts[-1])
    if held is not None:
        yield held


def _compare(group: pa.RecordBatch, min_cosine: float, min_shared: int) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Nodes with the number of vectors linked to them here, and a node that each is connected to."""
    n = len(group)
    first, second, low, high = (group.column(k)[0].as_py() for k in ("first", "second", "low", "high"))
    side = group.column("block").to_numpy() == low
    left, right = (np.arange(n), np.arange(n)) if low == high else (np.flatnonzero(side), np.flatnonzero(~side))
    if n < 2 or not len(left) or not len(right):
        return None
    nearest = group.column("nearest").flatten().to_numpy().reshape(n, -1)
    points, at = np.unique(nearest, return_inverse=True)
    has = np.zeros((n, len(points)), np.float32)
    np.put_along_axis(has, at.reshape(n, -1), 1, axis=1)
    # A pair may meet in several lists. It counts in that of its two lowest shared points.
    lower = has[:, (points < second) & (points != first)]
    candidates = (has[left] @ has[right].T >= min_shared) & (lower[left] @ lower[right].T == 0)
    if low == high:
        candidates &= left[:, None] < right
    if not candidates.any():
        return None
    vectors = _unit(group.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(n, -1))
    a, b = np.nonzero(candidates & (vectors[left] @ vectors[right].T >= min_cosine))
    a, b = left[a], right[b]
    copies = group.column("copies").to_numpy().astype(float)
    links = np.bincount(a, copies[b], n) + np.bincount(b, copies[a], n)
    linked = np.flatnonzero(links)
    nodes = group.column("node").to_numpy()
    return nodes[linked], links[linked].astype(np.int64), nodes[local_roots(a, b, n)[linked]]


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.95, nearest: int = 6, min_shared: int = 2,
                           id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row for each vector: vec_id, n_links, component_id, kept.

    ``n_links`` counts the other vectors at a cosine of ``min_cosine`` or more,
    ``component_id`` is the smallest id reachable over such links, and ``kept``
    marks the vector that has it. Equal vectors are compared once and counted
    as often as they occur. Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, nor do vectors of different
    lengths. Repeated ids are separate vectors; a null id is never the smallest
    unless a group has no other.

    The index may miss a pair whose nearest reference points differ by more
    than ``nearest - min_shared``; no pair below ``min_cosine`` is ever linked.
    """
    if min_shared < 2:
        raise ValueError("the lists hold pairs of reference points, so min_shared is at least 2")
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector"))
    rows = rows.withColumn("vector", F.when(_usable(F.col("vector")), F.col("vector")))
    distinct = (rows.where("vector is not null").groupBy("vector")
                .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")))
    apart = 1 - 4 * (1 - min_cosine)  # twice as far as linked vectors, so that a dense group has few points of its own
    points = spark.sparkContext.broadcast(reference_points(distinct, apart, nearest))
    describe = F.arrow_udf(lambda v: _nearest(v, points.value, nearest), "array<int>")
    path = new_work_path(spark, "vectors")
    distinct.withColumn("nearest", describe("vector")).withColumn("node", F.monotonically_increasing_id()).write.parquet(path)
    nodes = spark.read.parquet(path)  # numbers and descriptions are fixed from here on

    ordered = F.array_sort("nearest")
    pairs = F.flatten(F.transform(ordered, lambda a: F.transform(
        F.filter(ordered, lambda b: b > a), lambda b: F.struct(a.alias("first"), b.alias("second")))))
    key = [F.size("vector").alias("size"), F.explode(pairs).alias("pair")]
    lists = nodes.select(*key).select("size", "pair.*").groupBy("size", "first", "second").count().where("count > 1")
    lists = lists.withColumn("blocks", F.ceil(F.col("count") / BLOCK))
    entries = (nodes.select("node", "vector", "copies", "nearest", *key).select("*", "pair.*").drop("pair")
               .join(lists, ["size", "first", "second"])
               .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    keys = ["size", "first", "second", "low", "high"]
    entries = (entries.select(*keys, "block", "node", "vector", "copies", "nearest")
               .repartition(*keys).sortWithinPartitions(*keys))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _grouped(batches, keys):
            if found := _compare(group, min_cosine, min_shared):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], names=["node", "links", "root"])

    path = new_work_path(spark, "vector-links")
    entries.mapInArrow(compare, "node long, links long, root long").write.parquet(path)
    found = spark.read.parquet(path)
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    linked = nodes.select("node", "first_id").join(groups, "node")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("group_id"))
    linked = linked.join(smallest, "component").select("node", "group_id").join(links, "node")
    summary = (nodes.join(linked, "node", "left")
               .select(F.col("vector").alias("__vector"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("group_id", "first_id").alias("component_id")))
    joined = rows.join(summary, rows["vector"] == summary["__vector"], "left")
    component = F.when(F.col("__vector").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return (joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
