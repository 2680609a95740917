"""Score documents by how much better a target language model predicts them than a background model.

Both models are interpolated word bigram models over all words with the same
smoothing, so that their losses differ only by what the corpora say. A document's
score is the mean difference of the two losses per word: the lower, the more it
reads like the target corpus.

Documents are grouped into blocks of some megabytes. A block asks for the counts of
its distinct words and bigrams, packed by ranges of their 64-bit hashes. Each range
adds up what all blocks hold and replies in the order asked, so that a count crosses
the network once each way, and no table of bigrams is stored, joined or collected. A
frequent word or bigram is one entry a block.

Null and empty texts have no words and a null score. Rows with equal id and text
give one result. Rows with a null id are scored by themselves. Extra columns are
not read. An empty target corpus leaves the target model uniform.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.text_batches import distinct, hash_strings, keyed_texts, mix, small_batches, split_words

SMOOTHING = 100.0
# Text of a block, and words whose counts one range adds up.
BLOCK_BYTES = 4 << 20
RANGE_WORDS = 2_000_000
# Words that a task remembers having counted for the size of the vocabulary.
SEEN_WORDS = 2_000_000
# Stands for the word before a document's first.
START = np.uint64(0)
COUNTS = ("n", "t", "n_last", "t_last")
REPLIED = pa.schema([(name, pa.int64()) for name in ("range", "block", "size")] + [(name, pa.binary()) for name in COUNTS])
ASKED = REPLIED.append(pa.field("keys", pa.binary()))
REPLIED_SQL = "range long, block long, size long, n binary, t binary, n_last binary, t_last binary"
ASKED_SQL = f"{REPLIED_SQL}, keys binary"


@dataclass
class Terms:
    """A block's distinct bigrams and words, START last.

    ``counts`` has a row for each of ``COUNTS``: how often a term is found in all and in target documents, and how
    often as a document's last word. START is found once in each document that has words.
    """

    keys: np.ndarray
    counts: np.ndarray
    doc: np.ndarray
    bigram: np.ndarray
    word_of: np.ndarray
    before_of: np.ndarray


def terms_of(texts: pa.Array, in_target: np.ndarray) -> Terms:
    """The terms of ``texts``; ``doc`` and ``bigram`` tell each word's document and bigram.

    ``word_of`` and ``before_of`` give the places of each bigram's two words among the terms.
    """
    words = split_words(texts)
    doc, word = words.doc_of_word, words.codes.astype(np.int64)
    hashes = np.append(hash_strings(words.distinct), START)
    start = len(hashes) - 1
    before = np.append(start, word[:-1])[: len(word)].astype(np.int64)
    filled = np.flatnonzero(np.diff(words.offsets))
    before[words.offsets[filled]] = start
    pairs, first, bigram = np.unique(mix(mix(hashes)[before] * np.uint64(3) + hashes[word]), return_index=True, return_inverse=True)
    keys = np.append(pairs, mix(hashes * np.uint64(5) + np.uint64(1)))
    found = np.concatenate([bigram, len(pairs) + word, np.full(len(filled), len(keys) - 1)])
    last = len(pairs) + word[words.offsets[filled + 1] - 1]
    counts = np.array([np.bincount(places, minlength=len(keys)) for places in (
        found, found[in_target[np.concatenate([doc, doc, filled])]], last, last[in_target[filled]])])
    return Terms(keys, counts, doc, bigram, len(pairs) + word[first], len(pairs) + before[first])


def corpus_size(texts: DataFrame, targets: DataFrame) -> tuple[int, int, int, int]:
    """Distinct words, words, words of the target documents, and bytes of text."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, np.uint64)
        for batch in small_batches(batches):
            words = split_words(batch.column("text"))
            new = distinct(hash_strings(words.distinct))
            new = new[~np.isin(new, seen, assume_unique=True)]
            seen = np.concatenate([seen, new]) if len(seen) + len(new) <= SEEN_WORDS else new
            none = np.zeros(len(new), np.int64)
            lengths = pc.binary_length(batch.column("text")).cast(pa.int64()).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(new) + batch.num_rows) < len(new)),
                 pa.concat_arrays([pa.array(new.view(np.int64)), batch.column("doc_id")]),
                 pa.array(np.concatenate([none, np.diff(words.offsets)])), pa.array(np.concatenate([none, lengths]))],
                names=["is_word", "id", "words", "bytes"])

    rows = texts.select("doc_id", "text").mapInArrow(count, "is_word boolean, id long, words long, bytes long")
    marks = targets.select(F.lit(False).alias("is_word"), F.col("doc_id").alias("id"), F.lit(0).alias("words"), F.lit(0).alias("bytes"))
    summed = rows.withColumn("in_target", F.lit(False)).unionByName(marks.withColumn("in_target", F.lit(True))).groupBy("is_word", "id").agg(
        F.sum("words").alias("words"), F.sum("bytes").alias("bytes"), F.max("in_target").alias("in_target"))
    return tuple(n or 0 for n in summed.agg(
        F.count_if("is_word"), F.sum("words"), F.sum(F.when(F.col("in_target"), F.col("words"))), F.sum("bytes")).first())


def _pack(values: np.ndarray) -> bytes:
    """All lowest bytes, then all next ones and so on, without zeros at the end: short where values are small."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes().rstrip(b"\0")


def _unpack(column: pa.ChunkedArray, sizes: np.ndarray) -> list[np.ndarray]:
    """The 64-bit values of every row."""
    return [np.frombuffer(data.ljust(8 * size, b"\0"), np.uint8).reshape(8, size).T.copy().view(np.uint64).ravel()
            for data, size in zip(column.to_pylist(), sizes.tolist())]


def _block_terms(block: pa.Table) -> tuple[pa.Table, Terms]:
    """The documents of a block, one of each key, and their terms."""
    targets = block.filter(block["is_mark"])["doc_id"]
    docs = block.filter(pc.invert(block["is_mark"])).sort_by([("doc_key", "ascending")])
    in_target = pc.and_(pc.is_valid(docs["doc_id"]), pc.is_in(docs["doc_id"], value_set=targets.combine_chunks()))
    return docs, terms_of(docs["text"].combine_chunks(), in_target.to_numpy().astype(bool))


def cross_entropy_difference(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Score ``docs`` against those whose ``doc_id`` is in ``target_ids``: doc_id, n_words, score."""
    texts = keyed_texts(docs)
    targets = target_ids.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null")
    vocabulary, *totals, size = corpus_size(texts, targets)
    n_blocks, n_ranges = size // BLOCK_BYTES + 1, totals[0] // RANGE_WORDS + 1

    # The target ids travel to the blocks of their documents, which spares the texts a join.
    marks = targets.select(F.lit(0).cast("long").alias("doc_key"), "doc_id", F.lit("").alias("text"), F.lit(True).alias("is_mark"))
    block = F.pmod(F.when(F.col("doc_id").isNull(), F.col("doc_key")).otherwise(F.xxhash64("doc_id")), F.lit(n_blocks))
    blocks = texts.withColumn("is_mark", F.lit(False)).unionByName(marks).withColumn("block", block)

    def ask(table: pa.Table) -> pa.Table:
        _, terms = _block_terms(table)
        order = np.argsort(terms.keys)
        keys = terms.keys[order]
        part = ((keys >> np.uint64(32)) * np.uint64(n_ranges) >> np.uint64(32)).astype(np.int64)
        bounds = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
        cuts = list(pairwise(bounds.tolist()))
        counts = {name: [_pack(count[a:b]) for a, b in cuts] for name, count in zip(COUNTS, terms.counts[:, order])}
        steps = [_pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in cuts]
        return pa.table({"range": part[bounds[:-1]], "block": np.full(len(cuts), table["block"][0].as_py()),
                         "size": np.diff(bounds), "keys": steps, **counts}, schema=ASKED)

    def reply(table: pa.Table) -> pa.Table:
        sizes = table["size"].to_numpy()
        _, term = np.unique(np.concatenate([np.cumsum(k, dtype=np.uint64) for k in _unpack(table["keys"], sizes)]), return_inverse=True)
        cuts = list(pairwise(np.append(0, np.cumsum(sizes)).tolist()))
        replies = {}
        for name in COUNTS:
            own = np.concatenate(_unpack(table[name], sizes)).view(np.int64)
            # What the other blocks hold is mostly nothing, which packs well.
            others = np.bincount(term, own)[term].astype(np.int64) - own
            replies[name] = [_pack(others[a:b]) for a, b in cuts]
        return pa.table({**{name: table[name] for name in ("range", "block", "size")}, **replies}, schema=REPLIED)

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        found, terms = _block_terms(table)
        replies = replies.sort_by("range")
        sizes = replies["size"].to_numpy()
        counts = terms.counts
        counts[:, np.argsort(terms.keys)] += np.array([np.concatenate(_unpack(replies[name], sizes)).view(np.int64) for name in COUNTS])
        losses = []
        for count, last, total in zip(counts[:2], counts[2:], totals):
            alone = (count[terms.word_of] + 1) / (total + vocabulary)
            followed = (count - last)[terms.before_of]
            losses.append(np.log((count[: len(alone)] + SMOOTHING * alone) / (followed + SMOOTHING)))
        n_words = np.bincount(terms.doc, minlength=len(found))
        sums = np.bincount(terms.doc, (losses[0] - losses[1])[terms.bigram], minlength=len(found))
        scores = pa.array(sums / np.maximum(n_words, 1), mask=n_words == 0)
        keys = found["doc_key"].to_numpy()
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        return pa.table({"doc_id": found["doc_id"], "n_words": n_words, "score": scores}).take(first)

    asked = blocks.groupBy("block").applyInArrow(ask, ASKED_SQL)
    replies = asked.groupBy("range").applyInArrow(reply, REPLIED_SQL)
    return blocks.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(score, "doc_id long, n_words long, score double")


def run_cross_entropy_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents against those labelled as good."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return cross_entropy_difference(spark.read.parquet(f"{tables_dir}/documents.parquet"), labels.where("quality = 1"))
