"""Remove passages that occur more than once, by fingerprints of their windows.

The fingerprints of all windows of ``window`` words that may recur are grouped
over the whole cluster, so every window is compared with those of all documents. A
factor is the longest stretch of a document whose windows all recur; the words of
the factors are the duplicate spans. No text is parsed against another: a greedy
parse could miss a passage that lies across the end of one match and the start of
the next.

Most windows occur once, so a first pass asks only for each window's anchor: the
smallest hash among its shorter word runs. Equal windows have equal anchors, and
neighbouring windows mostly share theirs, so this pass handles a small share of
the rows. Only windows whose anchor recurs are grouped.

Words are longest stretches without ASCII white space, compared exactly by
64-bit hashes. Null and empty texts have no words. A repeated row is another place
of its text, so both rows lose every passage. Extra columns are not read. An empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.shared_keys import rows_of_shared_keys
from claimflow.llm.text_batches import (
    as_long, hash_strings, keyed_texts, ranges, small_batches, split_words, window_hashes)

WINDOW_WORDS = 35
ANCHOR_WORDS = 12
ROWS = "key long, doc long, pos long, n long"


def leftmost_smallest(values: np.ndarray, size: int) -> np.ndarray:
    """Index of the first smallest value among the ``size`` values from each position on."""
    n = len(values)
    best, done = np.arange(n), 1
    while done < size:
        step = min(done, size - done)
        later = best[np.minimum(np.arange(n) + step, n - 1)]
        best = np.where(values[later] < values[best], later, best)
        done += step
    return best


def anchor_rows(docs: DataFrame, window: int) -> DataFrame:
    """Runs of windows with one anchor: its hash, the document, the first window and their number."""
    gram = min(ANCHOR_WORDS, window)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = split_words(batch.column("text"))
            whole = np.flatnonzero(words.words_left >= window)
            if not len(whole):
                continue
            grams = window_hashes(hash_strings(words.distinct)[words.codes], gram)
            anchor = leftmost_smallest(grams, window - gram + 1)[whole]
            doc = words.doc_of_word[whole]
            start = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])]))
            keys = batch.column("doc_key").to_numpy()
            yield _rows(grams[anchor[start]], keys[doc[start]], whole[start] - words.offsets[doc[start]],
                        np.diff(start, append=len(whole)))

    return docs.mapInArrow(find, ROWS)


def window_rows(docs: DataFrame, window: int) -> DataFrame:
    """Fingerprints of the windows that ``spans`` (lists of first window and number) name."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = split_words(batch.column("text"))
            prints = window_hashes(hash_strings(words.distinct)[words.codes], window)
            doc, first, count = _spans(batch.column("spans"))
            at = ranges(words.offsets[doc] + first, count)
            doc = np.repeat(doc, count)
            keys = batch.column("doc_key").to_numpy()
            yield _rows(prints[at], keys[doc], at - words.offsets[doc], np.ones(len(at), np.int64))

    return docs.mapInArrow(find, ROWS)


def _rows(key: np.ndarray, doc: np.ndarray, pos: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([as_long(key), pa.array(doc), pa.array(pos), pa.array(n)],
                                      names=["key", "doc", "pos", "n"])


def _spans(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, position and length of every span in a column of span lists."""
    flat = column.flatten()
    counts = np.diff(column.offsets.to_numpy())
    return (np.repeat(np.arange(len(column)), counts), flat.field("pos").to_numpy(zero_copy_only=False),
            flat.field("n").to_numpy(zero_copy_only=False))


def duplicate_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The windows of each document that start anywhere else too: doc_key and ``spans`` (pos, n), n = 1 each."""
    texts = keyed_texts(docs).select("doc_key", "text")
    anchors = rows_of_shared_keys(anchor_rows(texts, window), 2, per_document=False, name="shared-anchors")
    indexed = window_rows(texts.join(_by_document(anchors), "doc_key"), window)
    return _by_document(rows_of_shared_keys(indexed, 2, per_document=False, name="shared-windows"))


def _by_document(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.col("doc").alias("doc_key")).agg(F.collect_list(F.struct("pos", "n")).alias("spans"))


def factors(starts: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Greedy factors: stretches of words, from and to, covered by windows that follow each other without a gap."""
    starts = np.unique(starts)
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > window) + 1
    return [(int(part[0]), int(part[-1]) + window) for part in np.split(starts, breaks)]


def remove_duplicate_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, the duplicate ``spans`` in words and ``kept_text`` (words joined by a space)."""
    texts = keyed_texts(docs).join(duplicate_spans(docs, window), "doc_key", "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast("array<struct<pos: long, n: long>>")))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts, spans, kept = [], [], []
            doc, first, _ = _spans(batch.column("spans"))
            bounds = np.searchsorted(doc, np.arange(batch.num_rows + 1))
            for n, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                words = text.split()
                own = factors(first[bounds[n] : bounds[n + 1]], window)
                counts.append(len(words))
                spans.append([{"from": a, "to": b} for a, b in own])
                for a, b in reversed(own):
                    del words[a:b]
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(spans, SPAN_TYPE),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "spans", "kept_text"])

    return texts.select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, n_words long, spans array<struct<from: long, to: long>>, kept_text string")


SPAN_TYPE = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))


def run_substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, the words removed as repeated passages and a digest of the kept words."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_duplicate_passages(docs).select(
        "doc_id", "n_words",
        F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["to"] - s["from"]).alias("n_removed"),
        F.sha2("kept_text", 256).alias("kept_sha256"))
