"""Group near-equal vectors of one label, compared tile by tile along their principal components.

1. Exact copies become one vector with a count, so a group of copies costs one comparison.
2. Vectors are scaled to length one and turned into the basis of their principal
   components, found over all of them. They are sorted by label and leading components
   and cut into tiles of at most ``TILE_ROWS``, so a label with a third of all rows is
   many tiles.
3. Two tiles meet only if their bounds leave room for a pair that is similar enough. The
   components right of the leading ones count through their norm.
4. In a pair of tiles, products are added up from the leading components on. The rest of a
   product is at most the product of the two suffix norms, so rows whose every bound is below
   the threshold drop out, and the comparison stops when none is left. What remains is decided
   by the cosine of the vectors as given.

A pair of tiles returns, for each vector, its number of links and one vector it is
connected with, never the links themselves: a group of n near copies gives n rows, not n^2.
Connected components of those rows are the groups.

Vectors are compared only with equal labels and lengths. Vectors that are null, empty or
zero or hold null or non-finite components, and rows with a null label, link with nothing,
as do rows without an id, whose group is null. Rows that share an id count as one vector,
with the links of all. Repeated rows link with each other like other exact copies. Extra
columns are not read. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.feature import PCA, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.text_batches import release_memory
from claimflow.operators.graph import connected_components
from claimflow.session import materialize

MIN_COSINE = 0.93
TILE_ROWS = 2048
BOUND_COMPONENTS = 8  # leading components that a tile's bounds keep apart
STEPS = (8, 16, 32)  # components after which a comparison looks at the suffix norms
ROOM = 1e-9  # for rounding: bounds may only rule out what is clearly too far


def _usable() -> Column:
    """Whether a row can link with others. The norm is finite and above zero only if every component is finite."""
    norm = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return F.coalesce(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (norm > 0) & (norm < float("inf")), F.lit(False))


def _unit_rows(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of any lengths, filled up with zeros, at length one."""
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    # Scaled first, so that squares of very small or large components neither vanish nor overflow.
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_components(vectors: DataFrame, width: int) -> np.ndarray:
    """An orthonormal basis with the directions of the largest variance first."""
    filled = F.concat(F.transform("embedding", lambda x: x.cast("double")), F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding")))
    units = Normalizer(inputCol="filled", outputCol="unit").transform(vectors.select(array_to_vector(filled).alias("filled")))
    model = PCA(k=width, inputCol="unit", outputCol="turned").fit(units)
    return model.pc.toArray()


def cut_tiles(vectors: DataFrame, basis: np.ndarray, min_cosine: float) -> DataFrame:
    """Distinct vectors with their ``tile``, written once. A tile holds neighbours of one label, length and cell.

    A cell is as wide as linked vectors can be apart in the first component, so links never pass over a cell.
    """
    width, leading = len(basis), min(BOUND_COMPONENTS, len(basis))
    reach = math.sqrt(max(0.0, 2 - 2 * min_cosine)) + ROOM

    def turn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                turned = _unit_rows(batch.column("embedding"), width) @ basis
                rest = np.linalg.norm(turned[:, leading:], axis=1)
                bounds = np.column_stack([turned[:, :leading], rest])
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(np.floor(turned[:, 0] / reach).astype(np.int64)),
                     pa.FixedSizeListArray.from_arrays(pa.array(bounds.ravel()), leading + 1).cast(pa.list_(pa.float64()))],
                    names=[*batch.schema.names, "cell", "bounds"])
        release_memory()

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, filled, last = TaskContext.get().partitionId() << 32, 0, None
        for batch in batches:
            tiles = []
            for place in zip(*(batch.column(c).to_pylist() for c in ("label", "length", "cell"))):
                if filled == TILE_ROWS or place != last:
                    tile, filled, last = tile + 1, 0, place
                filled += 1
                tiles.append(tile)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tiles, pa.int64())], names=[*batch.schema.names, "tile"])

    def schema(rows: DataFrame, extra: str) -> str:
        return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + extra

    turned = vectors.mapInArrow(turn, schema(vectors, ", cell long, bounds array<double>"))
    turned = materialize(turned, "turned-vectors")  # sorting by range reads them twice
    second = F.col("bounds")[min(1, leading)]
    ordered = turned.select("*", second.alias("second")).repartitionByRange("label", "length", "cell", "second", "node").sortWithinPartitions(
        "label", "length", "cell", "second", "node").drop("second")
    return materialize(ordered.mapInArrow(number, schema(turned, ", tile long")), "vector-tiles")


def tile_pairs(tiles: DataFrame, leading: int, min_cosine: float) -> DataFrame:
    """Pairs ``a <= b`` of tiles whose bounds leave room for a link."""
    sides = [f(F.col("bounds")[k]).alias(f"{name}_{k}") for k in range(leading + 1) for name, f in (("low", F.min), ("high", F.max))]
    boxes = materialize(tiles.groupBy("label", "length", "cell", "tile").agg(*sides).select(
        "label", "length", "cell", "tile", F.array(*(f"low_{k}" for k in range(leading + 1))).alias("low"),
        F.array(*(f"high_{k}" for k in range(leading + 1))).alias("high")), "tile-bounds")
    one = boxes.select("label", "length", F.explode(F.array(F.col("cell"), F.col("cell") + 1)).alias("cell"), F.col("cell").alias("own"),
                       F.col("tile").alias("a"), F.col("low").alias("low_a"), F.col("high").alias("high_a"))
    met = one.join(boxes, ["label", "length", "cell"]).where((F.col("own") < F.col("cell")) | (F.col("a") <= F.col("tile")))
    gaps = F.zip_with(F.zip_with("low_a", "high", lambda x, y: x - y), F.zip_with("low", "high_a", lambda x, y: x - y),
                      lambda x, y: F.greatest(x, y, F.lit(0.0)))
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    return met.where(apart <= 2 - 2 * min_cosine + ROOM).select("a", F.col("tile").alias("b"))


def similar(one: np.ndarray, other: np.ndarray, basis: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of two sets of unit vectors reach the threshold: rows, columns, and the matrix of links between those."""
    rows, columns = np.arange(len(one)), np.arange(len(other))
    a, b = one @ basis, other @ basis
    product, done = np.zeros((len(a), len(b))), 0
    for step in (s for s in STEPS if s < a.shape[1]):
        product += a[:, done:step] @ b[:, done:step].T
        done = step
        rest = np.linalg.norm(a[:, done:], axis=1)[:, None] * np.linalg.norm(b[:, done:], axis=1)
        open_pairs = product + rest >= min_cosine - ROOM
        keep_a, keep_b = open_pairs.any(axis=1), open_pairs.any(axis=0)
        rows, columns, a, b = rows[keep_a], columns[keep_b], a[keep_a], b[keep_b]
        if not len(rows):
            break
        product = product[np.ix_(keep_a, keep_b)]
    return rows, columns, one[rows] @ other[columns].T >= min_cosine


def spanning_links(linked: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows and columns of each connected group of a matrix of links that has a link."""
    groups, waiting = [], linked.any(axis=1)
    while waiting.any():
        rows = np.zeros(len(linked), bool)
        rows[waiting.argmax()] = True
        fresh, columns = rows, np.zeros(linked.shape[1], bool)
        while fresh.any():
            new = linked[fresh].any(axis=0) & ~columns
            columns |= new
            fresh = linked[:, new].any(axis=1) & ~rows
            rows |= fresh
        waiting &= ~rows
        groups.append((np.flatnonzero(rows), np.flatnonzero(columns)))
    return groups


def compare_tiles(tiles: DataFrame, pairs: DataFrame, basis: np.ndarray, min_cosine: float) -> DataFrame:
    """For each pair of tiles and each vector linked there: ``node``, a connected node ``root`` and its number of ``links``."""

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        units = _unit_rows(group.column("embedding").chunk(0), len(basis))
        node, copies, second = (group.column(c).to_numpy() for c in ("node", "copies", "second"))
        alone = not second.any()  # a tile compared with itself
        first, other = np.flatnonzero(~second), np.flatnonzero(~second if alone else second)
        rows, columns, linked = similar(units[first], units[other], basis, min_cosine)
        rows, columns = first[rows], other[columns]
        if alone:
            linked &= rows[:, None] != columns
        links = np.zeros(len(node), np.int64)
        links[rows] += linked @ copies[columns]
        if not alone:
            links[columns] += copies[rows] @ linked
        root = np.zeros(len(node), np.int64)
        for some_rows, some_columns in spanning_links(linked):
            members = np.concatenate([rows[some_rows], columns[some_columns]])
            root[members] = node[members].min()
        found = links > 0
        return pa.table({"node": node[found], "root": root[found], "links": links[found]})

    sides = pairs.select("a", "b", F.explode(F.when(F.col("a") == F.col("b"), F.array(F.lit(False))).otherwise(
        F.array(F.lit(False), F.lit(True)))).alias("second"))
    sides = sides.withColumn("tile", F.when(F.col("second"), F.col("b")).otherwise(F.col("a")))
    rows = tiles.select("tile", "node", "copies", "embedding").join(sides, "tile")
    return rows.groupBy("a", "b").applyInArrow(compare, "node long, root long, links long")


def neighbour_groups(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vec_id``, ``n_links`` (other rows linked directly) and ``component_id`` (smallest id of the group) of every row."""
    keyed = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding", _usable().alias("usable")).select(
        "*", F.when(F.col("usable"), F.xxhash64("label", "embedding")).alias("vector_key"))
    # Exact copies meet under the smallest of their ids, the node of the graph.
    vectors = materialize(
        keyed.where("usable").groupBy("vector_key", "label", "embedding")
        .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
        .select("vector_key", "node", "copies", "label", F.size("embedding").cast("long").alias("length"), "embedding"), "vectors")
    width, rows = vectors.agg(F.max("length"), F.count(F.lit(1))).first()
    copied = vectors.where("copies > 1").select("vector_key", F.col("node").alias("first_id"), "copies")
    members = keyed.select("vec_id", "vector_key").join(copied, "vector_key", "left").select(
        "vec_id", F.coalesce("first_id", "vec_id").alias("node"), (F.coalesce("copies", F.lit(1)) - 1).alias("copy_links"))
    if rows < 2:
        return members.select("vec_id", F.col("copy_links").alias("n_links"), F.col("node").alias("component_id"))
    basis = principal_components(vectors, width)
    tiles = cut_tiles(vectors.drop("vector_key"), basis, min_cosine)
    pairs = tile_pairs(tiles, min(BOUND_COMPONENTS, width), min_cosine)
    found = materialize(compare_tiles(tiles, pairs, basis, min_cosine), "vector-links")
    groups = connected_components(found.select("node", "root"), "node", "root")
    linked = found.groupBy("node").agg(F.sum("links").alias("links")).join(
        groups.withColumnRenamed("id", "node"), "node", "left")
    return members.join(linked, "node", "left").select(
        "vec_id", (F.col("copy_links") + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"))


def run_vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every vector, and whether it is the one that stays of its group."""
    return neighbour_groups(spark.read.parquet(f"{tables_dir}/embeddings.parquet")).select(
        "vec_id", "n_links", "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))
