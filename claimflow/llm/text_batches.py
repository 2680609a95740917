"""Shared helpers of the document jobs: row keys, bounded text batches and vectorised word arrays.

A word is a longest stretch without ASCII white space (space, tab, newline,
vertical tab, form feed, carriage return). Inside a task, words are handled as
numpy arrays over one batch of texts, never as one Python object per word.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The arrays of a batch take about thirty times its text, and every core of an executor has one.
BATCH_BYTES = 3 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A never-null 64-bit key of a document row.

    Rows with equal id and text share it: they are one document given twice. Rows
    that share only the id, or have a null id, keep their own results.
    """
    return F.xxhash64(F.col(doc_id), F.col(text), F.col(text).isNull())


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Only what text jobs read: ``doc_key``, ``doc_id`` and ``text`` (null becomes empty)."""
    return docs.select(row_key().alias("doc_key"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text"), F.lit("")).alias("text"))


def small_batches(batches: Iterable[pa.RecordBatch], column: str = "text",
                  max_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
    release_memory()


def release_memory() -> None:
    """Give freed memory back to the system: Spark keeps worker processes for later tasks, beside the executor's heap."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``start, start + 1, ... start + length - 1`` for every pair."""
    lengths = lengths.astype(np.int64)
    total = int(lengths.sum())
    if not total:
        return np.empty(0, np.int64)
    shift = starts.astype(np.int64) - (np.cumsum(lengths) - lengths)
    return np.repeat(shift, lengths) + np.arange(total, dtype=np.int64)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; faster than hashing for numbers that are mostly distinct."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


@dataclass
class Words:
    """The words of a batch: ``codes`` index ``distinct``; document ``d`` owns ``offsets[d]:offsets[d + 1]``."""

    codes: np.ndarray
    distinct: pa.Array
    offsets: np.ndarray

    @property
    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    @property
    def words_left(self) -> np.ndarray:
        """For every word, the words from it to its document's end, itself included."""
        return np.repeat(self.offsets[1:], np.diff(self.offsets)) - np.arange(len(self.codes))


def split_words(texts: pa.Array) -> Words:
    """Split texts (null: no words) at ASCII white space."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int64)
    filled = pc.greater(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    if not filled.all():
        kept = np.concatenate([[0], np.cumsum(filled)])
        flat, offsets = flat.filter(pa.array(filled)), kept[offsets]
    encoded = flat.dictionary_encode()
    return Words(encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary, offsets)


def hash_strings(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of every string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values.cast(pa.binary()).to_pylist()), np.uint64, len(values))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that sums of multiples order like random numbers."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def window_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on; positions too near the end hash what is left.

    Windows of power-of-two sizes are built by doubling and then joined, so the work is a few
    passes over the array whatever the size.
    """
    total, done = np.zeros_like(word_hashes), 0
    power, length = word_hashes, 1
    while True:
        if size & length:
            total = total + _later(power, done) * np.uint64(pow(_MULTIPLIER, done, 1 << 64))
            done += length
        if done == size:
            return mix(total)
        power = power + _later(power, length) * np.uint64(pow(_MULTIPLIER, length, 1 << 64))
        length *= 2


def _later(values: np.ndarray, by: int) -> np.ndarray:
    if not by:
        return values
    out = np.zeros_like(values)
    out[:-by] = values[by:]
    return out


def as_long(values: np.ndarray) -> pa.Array:
    """Unsigned hashes as Spark's signed longs."""
    return pa.array(values.view(np.int64))
