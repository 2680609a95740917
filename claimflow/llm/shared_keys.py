"""Find the rows whose key occurs again elsewhere, in one range-partitioned pass.

Rows are range-partitioned by (key, document) and sorted by (key, document,
position), so a key that holds a third of all rows is spread over many tasks.
Each task streams its rows in order. A key with enough occurrences within the
task is settled there; only the first and the last key of a task can continue in
a neighbour, so their counts, two rows a task, are summed and broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.text_batches import release_memory
from claimflow.session import materialize, remove_folder, work_dir

SETTLED, OPEN, COUNT = 0, 1, 2
SCHEMA = "key long, doc long, pos long, n long, first boolean, state int, part int, seen long"


def rows_of_shared_keys(rows: DataFrame, least: int, per_document: bool, name: str) -> DataFrame:
    """The rows of ``key, doc, pos, n`` (long) whose key has at least ``least`` occurrences.

    Occurrences are documents if ``per_document``, else rows. ``first`` marks the key's first row by
    document and position. Keys and documents must not be null.
    """

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        held = np.empty((4, 0), np.int64)  # rows of the last key, not settled yet
        last_key = last_doc = None
        before = 0  # occurrences of the last key in rows already given out
        opening = True  # the task's first key may have begun in another task
        for batch in _with_end(batches):
            new = np.empty((4, 0), np.int64) if batch is None else np.stack([c.to_numpy() for c in batch.columns])
            data = np.concatenate([held, new], axis=1)
            key, doc = data[0], data[1]
            if not len(key):
                if batch is None and before:
                    yield _count_row(last_key, before, part)
                continue
            starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            fresh = np.ones(len(key), bool)
            if per_document:
                fresh[1:] = (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])
            goes_on = before > 0 and key[0] == last_key
            if goes_on and per_document:
                fresh[0] = doc[0] != last_doc
            seen = np.add.reduceat(fresh.astype(np.int64), starts)
            if goes_on:
                seen[0] += before
            elif before and opening:
                # The task's first key was given out as settled and has ended; an earlier task may hold some of it.
                yield _count_row(last_key, before, part)
                opening = False
            first = np.zeros(len(key), bool)
            first[starts] = True
            if goes_on:
                first[0] = False
            lengths = np.diff(starts, append=len(key))
            settled = seen >= least
            state = np.where(settled, SETTLED, -1)
            if opening and not settled[0] and (len(starts) > 1 or batch is None):
                state[0] = OPEN
            if batch is None:
                state[-1] = SETTLED if settled[-1] else OPEN
            give = np.repeat(state, lengths)
            tail = starts[-1]
            if batch is not None and not settled[-1]:
                held = data[:, tail:]
                give[tail:] = -1
            else:
                held = np.empty((4, 0), np.int64)
            kept = np.flatnonzero(give >= 0)
            if len(kept):
                yield _batch(data[:, kept], first[kept], give[kept], part, np.repeat(seen, lengths)[kept])
            if opening and len(starts) > 1:
                yield _count_row(int(key[0]), int(seen[0]), part)
                opening = False
            if batch is None:
                yield _count_row(int(key[-1]), int(seen[-1]), part)
            elif settled[-1]:
                last_key, last_doc, before = int(key[-1]), int(doc[-1]), int(seen[-1])
            else:
                before = 0

    # Finding the range bounds reads the rows once more, so they are written first rather than made twice.
    folder = work_dir(rows.sparkSession, f"{name}-rows")
    rows.select(*(F.col(c).cast("long").alias(c) for c in ("key", "doc", "pos", "n"))).write.parquet(folder)
    ordered = rows.sparkSession.read.parquet(folder).repartitionByRange("key", "doc").sortWithinPartitions("key", "doc", "pos")
    marked = materialize(ordered.mapInArrow(mark, SCHEMA), name)
    remove_folder(rows.sparkSession, folder)
    across = (
        marked.where(F.col("state") == COUNT).groupBy("key")
        .agg(F.sum("seen").alias("total"), F.min("part").alias("first_part")).where(F.col("total") >= least)
    )
    # ``across`` has at most two rows for each task of the pass above.
    settled_rows = marked.where(F.col("state") != COUNT).join(F.broadcast(across), "key", "left")
    return settled_rows.where((F.col("state") == SETTLED) | F.col("total").isNotNull()).select(
        "key", "doc", "pos", "n",
        (F.col("first") & (F.col("first_part").isNull() | (F.col("first_part") == F.col("part")))).alias("first"))


def _with_end(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from (b for b in batches if b.num_rows)
    yield None
    release_memory()


def _batch(data: np.ndarray, first: np.ndarray, state: np.ndarray, part: int, seen: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array(c) for c in data]
    return pa.RecordBatch.from_arrays(
        [*columns, pa.array(first), pa.array(state.astype(np.int32)), pa.array(np.full(len(first), part, np.int32)),
         pa.array(seen)], names=["key", "doc", "pos", "n", "first", "state", "part", "seen"])


def _count_row(key: int, seen: int, part: int) -> pa.RecordBatch:
    return _batch(np.array([[key], [0], [0], [0]], np.int64), np.array([False]), np.array([COUNT]), part,
                  np.array([seen], np.int64))
