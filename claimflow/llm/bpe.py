"""Byte-pair encoding and decoding of whole documents.

Every word keeps a segment tree over the ranks of its adjacent symbol pairs.
The root names the leftmost pair of the lowest rank; merging it changes at most
three leaves, each repaired in logarithmic time, until no mergeable pair
remains. The trees of all distinct words of a batch are rows of one array, so a
step merges one pair in each of thousands of words at once.

The vocabulary is a ``tokenizers`` JSON file of the word-end kind: NFC, lower
case, letters / single digits / other signs as pieces, byte-level symbols and a
``</w>`` suffix on a piece's last symbol. Special tokens are recognised in the
text as the library does. Null and empty texts have no ids. Equal rows get equal
results; extra columns of the input are not read.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.text_batches import ranges, small_batches, split_words

NO_PAIR = np.iinfo(np.int64).max
WORD_END = "</w>"
# Pieces of words whose ids a worker process remembers: some 150 bytes each.
KEPT_PIECES = 600_000
PIECE = regex.compile(r"[\n\r\t]|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
# Chunks hold no ASCII white space, so these signs can stand for a chunk's end and the special tokens.
CHUNK_END, SPECIAL_SIGNS = "\n", "\r\t"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shown = {b: chr(b) for b in printable}
    hidden = (b for b in range(256) if b not in shown)
    shown.update({b: chr(256 + n) for n, b in enumerate(hidden)})
    return [shown[b] for b in range(256)]


class WordEndBpe:
    """Encoder and decoder for one vocabulary file's content."""

    def __init__(self, content: str):
        spec = json.loads(content)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self.specials = [(t["content"], t["id"]) for t in spec["added_tokens"]]
        if len(self.specials) > len(SPECIAL_SIGNS):
            raise ValueError("more special tokens than this encoder has signs for")
        self.size = max([*vocab.values(), *(i for _, i in self.specials)]) + 1
        self.tokens = np.full(self.size, "", object)
        for token, i in [*vocab.items(), *self.specials]:
            self.tokens[i] = token
        self.inner = np.array([vocab[s] for s in byte_symbols()])
        self.last = np.array([vocab[s + WORD_END] for s in byte_symbols()])
        merges = [m if isinstance(m, list) else m.split(" ") for m in merges]
        pairs = np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges])
        # Pieces met before: their place in the ragged array of ids below. A chunk's end has place 0 and no ids.
        signs = dict(zip(SPECIAL_SIGNS, (i for _, i in self.specials)))
        self.known: dict[str, int] = {sign: n for n, sign in enumerate([CHUNK_END, *signs])}
        self.known_ids = np.array(list(signs.values()), np.int64)
        self.known_counts = np.array([0] + [1] * len(signs), np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each symbol pair, or NO_PAIR; a missing neighbour is -1."""
        pairs = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pairs) & (left >= 0) & (right >= 0), self.ranks[at], NO_PAIR)

    def merge_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every word, one after another, and the number of ids of each word."""
        blob = words.cast(pa.binary())
        offsets = np.frombuffer(blob.buffers()[1], np.int32, len(blob) + 1, blob.offset * 4).astype(np.int64)
        data = np.frombuffer(blob.buffers()[2] or b"", np.uint8)
        lengths = np.diff(offsets)
        counts = np.zeros(len(words), np.int64)
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        width = 2
        while width // 2 < max(lengths.max(initial=0), 2):
            chosen = np.flatnonzero((lengths <= width) & (lengths > (width // 2 if width > 2 else 0)))
            # Few long words at a time, so that the trees of a step stay within some tens of megabytes.
            for rows in np.array_split(chosen, max(1, len(chosen) * width >> 20)) if len(chosen) else []:
                symbols = self._merge_block(data, offsets[rows], lengths[rows], width)
                alive = symbols >= 0
                counts[rows] = alive.sum(axis=1)
                parts.append((rows, symbols[alive]))
            width *= 2
        starts = np.cumsum(counts) - counts
        ids = np.empty(int(counts.sum()), np.int64)
        for rows, values in parts:
            ids[ranges(starts[rows], counts[rows])] = values
        return ids, counts

    def _merge_block(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
        """Merge words of at most ``width`` bytes; returns their symbols, -1 where none is left."""
        n, columns = len(starts), np.arange(width)
        inside = columns < lengths[:, None]
        symbols = np.where(inside, self.inner[data[np.minimum(starts[:, None] + columns, len(data) - 1)]], -1)
        every = np.arange(n)
        symbols[every, lengths - 1] = self.last[data[starts + lengths - 1]]
        following = np.where(columns + 1 < lengths[:, None], columns + 1, -1)
        previous = np.tile(columns - 1, (n, 1))
        tree = np.full((n, 2 * width), NO_PAIR)
        ranks = self.pair_ranks(symbols[:, :-1], symbols[:, 1:])
        tree[:, width : 2 * width - 1] = np.where(ranks == NO_PAIR, NO_PAIR, ranks * width + columns[:-1])
        half = width // 2
        while half:
            tree[:, half : 2 * half] = np.minimum(tree[:, 2 * half : 4 * half : 2], tree[:, 2 * half + 1 : 4 * half : 2])
            half //= 2
        row = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(row):
            rank, at = np.divmod(tree[row, 1], width)
            new, gone = self.merged[rank], following[row, at]
            after, before = following[row, gone], previous[row, at]
            symbols[row, at], symbols[row, gone] = new, -1
            following[row, at] = after
            linked = after >= 0
            previous[row[linked], after[linked]] = at[linked]
            self._set_leaf(tree, row, gone, np.full(len(row), NO_PAIR), width)
            right = np.where(linked, symbols[row, after], -1)
            self._set_leaf(tree, row, at, self.pair_ranks(new, right), width)
            left = before >= 0
            changed = row[left]
            self._set_leaf(tree, changed, before[left], self.pair_ranks(symbols[changed, before[left]], new[left]), width)
            row = row[tree[row, 1] != NO_PAIR]
        return symbols

    @staticmethod
    def _set_leaf(tree: np.ndarray, row: np.ndarray, at: np.ndarray, rank: np.ndarray, width: int) -> None:
        """Put a pair's new rank into its leaf and repair the path to the root."""
        node = at + width
        tree[row, node] = np.where(rank == NO_PAIR, NO_PAIR, rank * width + at)
        while width > 1:
            node >>= 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
            width //= 2

    def encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids and their number for strings without ASCII white space."""
        if not len(chunks):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        whole = pa.ListArray.from_arrays(pa.array([0, len(chunks)], pa.int32()), chunks)
        joined = pc.binary_join(whole, CHUNK_END)[0].as_py() + CHUNK_END
        for sign, (content, _) in zip(SPECIAL_SIGNS, self.specials):
            joined = joined.replace(content, sign)
        # Character by character, as the library lowers: no special form for a final sigma.
        joined = unicodedata.normalize("NFC", joined).replace("Σ", "σ").lower()
        pieces = PIECE.findall(joined)
        place, ids, counts = self._look_up(pieces)
        starts, piece_counts = (np.cumsum(counts) - counts)[place], counts[place]
        flat = ids[ranges(starts, piece_counts)]
        totals = np.concatenate([[0], np.cumsum(piece_counts)])[np.flatnonzero(place == 0) + 1]
        return flat, np.diff(totals, prepend=0)

    def _look_up(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each piece's place in a ragged array of ids; pieces not met before are merged and, up to a bound, kept."""
        place = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        unknown = np.flatnonzero(place < 0)
        if not len(unknown):
            return place, self.known_ids, self.known_counts
        new = pa.array([pieces[i] for i in unknown], pa.string()).dictionary_encode()
        new_ids, new_counts = self.merge_words(new.dictionary)
        before = len(self.known_counts)
        place[unknown] = before + new.indices.to_numpy(zero_copy_only=False)
        ids, counts = np.concatenate([self.known_ids, new_ids]), np.concatenate([self.known_counts, new_counts])
        if len(counts) <= KEPT_PIECES:
            self.known.update(zip(new.dictionary.to_pylist(), range(before, len(counts))))
            self.known_ids, self.known_counts = ids, counts
        return place, ids, counts

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the number of ids of each text."""
        words = split_words(texts)
        ids, counts = self.encode_chunks(words.distinct)
        starts, codes = np.cumsum(counts) - counts, words.codes
        word_counts = counts[codes]
        flat = ids[ranges(starts[codes], word_counts)]
        totals = np.concatenate([[0], np.cumsum(word_counts)])[words.offsets]
        return flat, np.diff(totals)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of the ids with a space between them; special tokens stay."""
        return " ".join(self.tokens[ids])


@lru_cache(maxsize=2)
def load_bpe(name: str) -> WordEndBpe:
    """The encoder of a vocabulary file that the session shipped to this worker, built once per process."""
    with open(SparkFiles.get(name), encoding="utf-8") as file:
        return WordEndBpe(file.read())


def ship_vocabulary(spark: SparkSession, path: str) -> str:
    """Send a vocabulary file to every executor; returns the name that tasks open it by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Add ``ids`` (array of int) to the documents' doc_id and text, in one pass without a shuffle."""
    name = ship_vocabulary(docs.sparkSession, vocabulary)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(name)
        for batch in small_batches(batches):
            ids, counts = bpe.encode_texts(batch.column("text"))
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["doc_id", "text", "ids"])

    return _texts(docs).mapInArrow(encode, "doc_id long, text string, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Turn ``ids`` back into text: doc_id, ids and ``decoded``."""
    name = ship_vocabulary(encoded.sparkSession, vocabulary)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(name)
        for batch in batches:
            lists = batch.column("ids")
            flat, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
            texts = [bpe.decode(flat[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(texts, pa.string())],
                                             names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids")).mapInArrow(
        decode, "doc_id long, ids array<int>, decoded string")


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every document; return the number of ids and a digest of ids and decoded text.

    Ids are digested as little-endian unsigned 32-bit integers, text as UTF-8. Doing both steps in one
    pass keeps the ids, several times the size of the text, out of the exchange with the workers.
    """
    name = ship_vocabulary(docs.sparkSession, vocabulary)
    return _texts(docs).mapInArrow(_digest_with(lambda: load_bpe(name)),
                                   "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _digest_with(load: Callable[[], WordEndBpe]):
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load()
        for batch in small_batches(batches):
            ids, counts = bpe.encode_texts(batch.column("text"))
            ends = np.cumsum(counts)
            ids = ids.astype("<u4")
            encoded, decoded = [], []
            for start, end in zip(ends - counts, ends):
                encoded.append(hashlib.sha256(ids[start:end]).hexdigest())
                decoded.append(hashlib.sha256(bpe.decode(ids[start:end]).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts), pa.array(encoded, pa.string()),
                                              pa.array(decoded, pa.string())],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return digest


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def run_token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids under the word-end vocabulary of ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), vocabulary)
