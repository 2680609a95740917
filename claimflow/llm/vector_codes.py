"""Compress vectors into short codes: one codebook for each part of the vector, trained by Lloyd's rounds.

Vectors are read as integers (``scale`` times each component, rounded down), so all
sums and distances are exact and the result doesn't depend on how the rows are spread.

Tasks index their rows once, in chunks: every part of a chunk gets a cover tree, in which
each node covers its points within a radius that at least halves from node to child, and
holds its points' sum as a difference of cumulative sums. In a round, a node whose points
must all be nearest to one codebook entry, by the triangle inequality, is added to that
entry as a whole. Other nodes pass the entries that are still possible on to their
children, and only the points of ambiguous leaves are compared exactly. The driver holds
the codebooks and, for each entry, a count and a sum.

Rows whose vector is null or has null or non-finite components are left out. Repeated
rows each count. Rows without an id are coded too, and come last where the smallest ids
start the codebooks. With fewer vectors than entries, there are as many entries as
vectors. Extra columns are not read. An empty table gives an empty result. Vectors of
unequal lengths, lengths that the parts don't divide, and components beyond 2^28 after
scaling raise an error.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.text_batches import ranges, release_memory
from claimflow.session import materialize

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
CHUNK_ROWS = 4096
LEAF_POINTS = 24
LARGEST = 1 << 28


@dataclass
class CoverTree:
    """Nodes from the root down; node ``i`` covers the points ``starts[i]:ends[i]`` of ``order``."""

    order: np.ndarray  # row numbers in tree order
    sums: np.ndarray  # sums of all points before each place in tree order
    centres: np.ndarray
    radii: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first_child: np.ndarray
    children: np.ndarray


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    gaps = points - centre
    return np.sqrt(np.einsum("ij,ij->i", gaps, gaps).astype(float))


def cover_tree(points: np.ndarray) -> CoverTree:
    """Index integer points. Children are centred on points more than half their parent's radius apart."""
    order = np.arange(len(points))
    nodes: list[tuple] = []
    waiting = [(0, len(points))]
    while len(nodes) < len(waiting):
        start, end = waiting[len(nodes)]
        own = points[order[start:end]]
        far = _distances(own, own[0])
        radius, groups = far.max(), 0
        if end - start > LEAF_POINTS and radius > 0:
            group, left = np.full(end - start, -1), np.arange(end - start)
            while len(left):
                near = (far if not groups else _distances(own[left], own[left[0]])) <= radius / 2
                group[left[near]] = groups
                left, groups = left[~near], groups + 1
            order[start:end] = order[start:end][np.argsort(group, kind="stable")]
        nodes.append((own[0], radius, start, end, len(waiting), groups))
        edges = start + np.concatenate([[0], np.cumsum(np.bincount(group, minlength=groups))]) if groups else []
        waiting.extend(zip(edges[:-1], edges[1:]))
    sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points[order], axis=0)])
    return CoverTree(order, sums, *(np.array(column) for column in zip(*nodes)))


def nearest_entries(tree: CoverTree, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and nearest entries of stretches of the tree order that cover every point once."""
    different = np.array([not (codebook[:n] == entry).all(axis=1).any() for n, entry in enumerate(codebook)])
    nodes, possible = np.array([0]), different[None, :]
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(nodes):
        gaps = tree.centres[nodes][:, None, :] - codebook[None, :, :]
        away = np.where(possible, np.sqrt(np.einsum("ijk,ijk->ij", gaps, gaps).astype(float)), np.inf)
        nearest = away.min(axis=1, keepdims=True)
        reach = 2 * tree.radii[nodes][:, None] + 1e-9 * (1 + nearest)  # and room for rounding
        possible = away <= nearest + reach
        settled = possible.sum(axis=1) == 1
        found.append((tree.starts[nodes[settled]], tree.ends[nodes[settled]], possible[settled].argmax(axis=1)))
        leaves = nodes[~settled & (tree.children[nodes] == 0)]
        at = ranges(tree.starts[leaves], tree.ends[leaves] - tree.starts[leaves])
        gaps = (tree.sums[at + 1] - tree.sums[at])[:, None, :] - codebook[None, :, :]
        found.append((at, at + 1, np.einsum("ijk,ijk->ij", gaps, gaps).argmin(axis=1)))
        inner = ~settled & (tree.children[nodes] > 0)
        counts = tree.children[nodes[inner]]
        possible = np.repeat(possible[inner], counts, axis=0)
        nodes = ranges(tree.first_child[nodes[inner]], counts)
    starts, ends, entries = (np.concatenate(column) for column in zip(*found))
    return starts, ends, entries


def _integers(vectors: pa.Array, parts: int, scale: int) -> np.ndarray:
    lengths = np.diff(vectors.offsets.to_numpy())
    if lengths.min() != lengths.max() or lengths[0] % parts or not lengths[0]:
        raise ValueError(f"vectors must have one length that {parts} divides; found {lengths.min()} to {lengths.max()}")
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
    if np.abs(values).max() >= LARGEST:
        raise ValueError(f"components must be below {LARGEST // scale} for exact sums")
    return values.astype(np.int64).reshape(len(vectors), parts, -1)


def index_vectors(kept: DataFrame, parts: int, scale: int) -> DataFrame:
    """Chunks of ``vec_id, label, embedding`` rows, each with a cover tree for every part, written once for all rounds."""

    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, CHUNK_ROWS):
                rows = batch.slice(first, CHUNK_ROWS)
                vectors = _integers(rows.column("embedding"), parts, scale)
                trees = [cover_tree(vectors[:, part]) for part in range(parts)]
                offsets = pa.array([0, rows.num_rows], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(offsets, rows.column("vec_id")), pa.ListArray.from_arrays(offsets, rows.column("label")),
                     pa.array([pickle.dumps([vars(tree) for tree in trees], protocol=5)], pa.binary())], names=["vec_ids", "labels", "trees"])
        release_memory()

    label = kept.schema["label"].dataType.simpleString()
    return materialize(kept.mapInArrow(index, f"vec_ids array<long>, labels array<{label}>, trees binary"), "vector-trees")


def _stored_trees(stored: pa.BinaryScalar) -> list[CoverTree]:
    return [CoverTree(**fields) for fields in pickle.loads(stored.as_py())]


def _trained(chunks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry becomes the mean of its parts, rounded down; unused ones stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)  # each entry's sum, then its count
        for batch in batches:
            for trees in batch.column("trees"):
                for part, tree in enumerate(_stored_trees(trees)):
                    starts, ends, chosen = nearest_entries(tree, codebooks[part])
                    np.add.at(totals[part, :, :width], chosen, tree.sums[ends] - tree.sums[starts])
                    np.add.at(totals[part, :, width], chosen, ends - starts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], names=["place", "total"])
        release_memory()

    sums = chunks.select("trees").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
    totals = np.zeros(parts * entries * (width + 1), np.int64)
    for place, total in sums.collect():  # one row for each component of the codebooks
        totals[place] = total
    totals = totals.reshape(parts, entries, width + 1)
    counts = totals[:, :, width:]
    return np.where(counts > 0, totals[:, :, :width] // np.maximum(counts, 1), codebooks)


def train_codebooks(kept: DataFrame, chunks: DataFrame, parts: int, entries: int, rounds: int, scale: int) -> np.ndarray:
    """Codebooks by part, entry and component. They start as the parts of the vectors with the smallest ids."""
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(entries).select("embedding").toArrow()
    codebooks = _integers(first.column("embedding").combine_chunks(), parts, scale).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = _trained(chunks, codebooks)
    return codebooks


def encode_vectors(chunks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits for each part) and ``error`` (summed squared distance) of every row."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                vec_ids, labels = (batch.column(name).slice(n, 1).flatten() for name in ("vec_ids", "labels"))
                codes = np.empty((len(vec_ids), len(codebooks)), np.uint8)
                errors = np.zeros(len(vec_ids), np.int64)
                for part, tree in enumerate(_stored_trees(batch.column("trees")[n])):
                    starts, ends, chosen = nearest_entries(tree, codebooks[part])
                    at = ranges(starts, ends - starts)
                    entry = np.repeat(chosen, ends - starts)
                    gaps = tree.sums[at + 1] - tree.sums[at] - codebooks[part][entry]
                    codes[tree.order[at], part] = entry
                    errors[tree.order[at]] += np.einsum("ij,ij->i", gaps, gaps)
                yield pa.RecordBatch.from_arrays([vec_ids, labels, pa.array([code.tobytes().hex() for code in codes]), pa.array(errors)],
                                                 names=["vec_id", "label", "code", "error"])
        release_memory()

    label = chunks.schema["labels"].dataType.elementType.simpleString()
    return chunks.mapInArrow(encode, f"vec_id long, label {label}, code string, error long")


def compress_vectors(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable rows of ``vec_id, embedding, label``, and the codebooks (at most 256 entries) they refer to."""
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    usable = F.col("embedding").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    kept = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding").where(usable)
    chunks = index_vectors(kept, parts, scale)
    if chunks.isEmpty():
        return encode_vectors(chunks, np.zeros((parts, 0, 0), np.int64)), np.zeros((parts, 0, 0), np.int64)
    codebooks = train_codebooks(kept, chunks, parts, entries, rounds, scale)
    return encode_vectors(chunks, codebooks), codebooks


def run_vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every vector, the summed error of its label, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    codes = materialize(codes, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, codes["label"].eqNullSafe(by_label["same"]), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
