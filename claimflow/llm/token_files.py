"""Token-id files compressed by a grammar.

Documents are encoded in ascending ``doc_id`` order and cut into shards of about
``SHARD_TOKENS`` ids. Each shard is compressed by Re-Pair: pairs of adjacent
symbols that recur in the shard are replaced by new symbols, again and again,
until no pair is left that is found ``MIN_PAIRS`` times. A shard is one row of a Parquet table, so
Spark's commit protocol makes the files complete even when executors are lost:

``part, shard``      place of the shard in the order of documents
``part_start``       ids of the same part before the shard
``doc_ids, doc_tokens``  the documents and their number of ids
``rules``            little-endian uint32 pairs; rule r defines symbol ``first_rule + r``
``rule_lengths``     ids that each rule expands to, as uint32
``symbols``          the compressed ids, of ``symbol_bytes`` bytes each

The expansion lengths give every symbol's offset in ids, so one document can be
decoded without expanding the others (``decode_document``).

A null text is an empty document, null ids come first, and rows with equal ids
follow each other ordered by text. Extra columns are not read. An empty table
gives no files' rows.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimflow.llm.bpe import load_bpe, ship_vocabulary
from claimflow.llm.text_batches import small_batches
from claimflow.session import work_dir

SHARD_TOKENS = 2_000_000
# A rule takes four numbers in the file, so it pays from about as many places on.
MIN_PAIRS = 4
# Cells that pairs are counted in before they are sorted, and the odd number that spreads pairs over them.
_CELL_BITS = 21
_CELL_MULTIPLIER = np.int64(0x1E3779B97F4A7C15)

SHARD_SCHEMA = ("part int, shard int, part_start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
                "first_rule int, rules binary, rule_lengths binary, symbol_bytes int, symbols binary")


def compress(ids: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    """Re-Pair: the remaining symbols and the rules, an array of symbol pairs."""
    symbols, rules, next_rule = ids.astype(np.int64), [np.empty((0, 2), np.int64)], first_rule
    # Whether the pair from here on may recur. One that is too rare stays so until one of its symbols is replaced.
    may_recur = np.ones(len(symbols), bool)
    may_recur[-1:] = False
    while may_recur.any():
        place = np.flatnonzero(may_recur)
        pairs = symbols[place] << 32 | symbols[place + 1]
        # Several pairs share a cell, so a cell met too seldom rules all of its pairs out; only the others are sorted.
        cells = ((pairs * _CELL_MULTIPLIER).view(np.uint64) >> np.uint64(64 - _CELL_BITS)).view(np.int64)
        often = (np.bincount(cells) >= MIN_PAIRS)[cells]
        may_recur[place[~often]] = False
        place, pairs = place[often], pairs[often]
        ordered = np.sort(pairs)
        starts = np.flatnonzero(np.diff(ordered, prepend=-1))
        counts = np.diff(starts, append=len(ordered))
        recurs = counts >= MIN_PAIRS
        chosen = _compatible(ordered[starts[recurs]], counts[recurs])
        if not len(chosen):
            break
        stands_left, stands_right = np.zeros((2, next_rule), bool)
        stands_left[chosen >> 32], stands_right[chosen & 0xFFFFFFFF] = True, True
        fits = np.flatnonzero(stands_left[symbols[place]] & stands_right[symbols[place + 1]])
        rule = np.minimum(np.searchsorted(chosen, pairs[fits]), len(chosen) - 1)
        found = chosen[rule] == pairs[fits]
        at, rule = place[fits[found]], rule[found]
        # Only a pair of equal symbols can overlap itself; every second one of such a run is taken.
        run_start = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        taken = (np.arange(len(at)) - np.repeat(run_start, np.diff(run_start, append=len(at)))) % 2 == 0
        at = at[taken]
        symbols[at] = next_rule + rule[taken]
        rules.append(np.stack([chosen >> 32, chosen & 0xFFFFFFFF], axis=1))
        next_rule += len(chosen)
        may_recur[at] = may_recur[np.maximum(at - 1, 0)] = True
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, may_recur = symbols[kept], may_recur[kept]
        may_recur[-1] = False
    return symbols, np.concatenate(rules)


def _compatible(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent pairs in which each symbol stands only left or only right, so that no two overlap; sorted."""
    left, right, chosen = set(), set(), []
    for pair in pairs[np.argsort(-counts, kind="stable")].tolist():
        a, b = pair >> 32, pair & 0xFFFFFFFF
        if a in right or b in left or (a == b and (a in left or b in right)):
            continue
        left.add(a)
        right.add(b)
        chosen.append(pair)
    return np.sort(np.array(chosen, np.int64))


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """Ids that every rule expands to; a rule refers only to earlier ones."""
    is_rule = rules >= first_rule
    parts = np.where(is_rule, rules - first_rule, 0)
    lengths = np.zeros(len(rules), np.int64)
    unknown = np.arange(len(rules))
    while len(unknown):  # once for each level of rules within rules
        sizes = np.where(is_rule[unknown], lengths[parts[unknown]], 1)
        known = sizes.all(axis=1)
        lengths[unknown[known]] = sizes[known].sum(axis=1)
        unknown = unknown[~known]
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that the symbols stand for; only the rules that these symbols use are expanded."""

    def sizes(some: np.ndarray) -> np.ndarray:
        found = np.ones(len(some), np.int64)
        is_rule = some >= first_rule
        found[is_rule] = lengths[some[is_rule] - first_rule]
        return found

    taken = sizes(symbols)
    ids, place = np.empty(int(taken.sum()), np.int64), np.cumsum(taken) - taken
    while len(symbols):  # all rules of a level give way to their two symbols at once
        is_rule = symbols >= first_rule
        ids[place[~is_rule]] = symbols[~is_rule]
        left, right = rules[symbols[is_rule] - first_rule].T
        place = place[is_rule]
        symbols, place = np.concatenate([left, right]), np.concatenate([place, place + sizes(left)])
    return ids


def decode_document(shard: dict, position: int) -> np.ndarray:
    """The ids of the shard's document at ``position``, expanding only the symbols that hold them."""
    symbols, rules, lengths = _parts(shard)
    first = shard["first_rule"]
    sizes = np.ones(len(symbols), np.int64)
    sizes[symbols >= first] = lengths[symbols[symbols >= first] - first]
    ends = np.cumsum(sizes)
    start = int(sum(shard["doc_tokens"][:position]))
    stop = start + shard["doc_tokens"][position]
    a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
    before = int(ends[a - 1]) if a else 0
    return expand(symbols[a:b], rules, lengths, first)[start - before : stop - before]


def _parts(shard: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    packed = np.frombuffer(shard["symbols"], np.uint8).reshape(-1, shard["symbol_bytes"])
    symbols = np.pad(packed, ((0, 0), (0, 4 - shard["symbol_bytes"]))).view("<u4").ravel().astype(np.int64)
    rules = np.frombuffer(shard["rules"], "<u4").astype(np.int64).reshape(-1, 2)
    return symbols, rules, np.frombuffer(shard["rule_lengths"], "<u4").astype(np.int64)


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int,
                      shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode the documents in doc_id order, ``end_id`` after each, and write compressed shards to ``path``."""
    name = ship_vocabulary(docs.sparkSession, vocabulary)
    first_rule = max(Tokenizer.from_file(vocabulary).get_vocab_size(), end_id + 1)

    def shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, part = load_bpe(name), TaskContext.get().partitionId()
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        size = written = number = 0

        def close() -> pa.RecordBatch:
            ids, counts, docs = (np.concatenate(x) for x in zip(*held))
            symbols, rules = compress(ids, first_rule)
            width = (int(first_rule + len(rules)).bit_length() + 7) // 8
            row = {"part": part, "shard": number, "part_start": written, "n_tokens": len(ids), "doc_ids": docs,
                   "doc_tokens": counts, "first_rule": first_rule, "rules": rules.astype("<u4").tobytes(),
                   "rule_lengths": rule_lengths(rules, first_rule).astype("<u4").tobytes(), "symbol_bytes": width,
                   "symbols": symbols.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width].tobytes()}
            return pa.RecordBatch.from_pylist([row], schema=_ARROW_SCHEMA)

        for batch in small_batches(batches, max_bytes=2 * shard_tokens):
            ids, counts = bpe.encode_texts(batch.column("text"))
            held.append((np.insert(ids, np.cumsum(counts), end_id).astype(np.int32), counts + 1,
                         np.array(batch.column("doc_id").to_pylist(), object)))
            size += len(held[-1][0])
            if size >= shard_tokens:
                yield close()
                written, number, size = written + size, number + 1, 0
                held.clear()
        if held:
            yield close()

    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.parquet(path)


_ARROW_SCHEMA = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("part_start", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("first_rule", pa.int32()),
    ("rules", pa.binary()), ("rule_lengths", pa.binary()), ("symbol_bytes", pa.int32()), ("symbols", pa.binary()),
])


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: each document's first id, number of ids and a CRC-32 of its ids (uint32 bytes)."""

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                symbols, rules, lengths = _parts(shard)
                ids = expand(symbols, rules, lengths, shard["first_rule"]).astype("<u4")
                counts = np.array(shard["doc_tokens"], np.int64)
                ends = np.cumsum(counts)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - counts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard["doc_ids"], pa.int64()), pa.array(np.full(len(counts), shard["part"], np.int32)),
                     pa.array(shard["part_start"] + ends - counts), pa.array(counts), pa.array(sums, pa.int64())],
                    names=["doc_id", "part", "start", "n_tokens", "ids_crc32"])

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One row per written part: small whatever the number of documents.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = parts.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before"))
    return (
        shards.mapInArrow(unpack, "doc_id long, part int, start long, n_tokens long, ids_crc32 long")
        .join(F.broadcast(before), "part")
        .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
    )


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as compressed token files under the shared work folder and index them from the files."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary, path, end_id=2)
    return read_token_index(spark, path)
