"""Find documents that contain benchmark questions, also with other numbers or names.

Texts become templates: numbers, units and names turn into typed placeholders.
Windows of template words are hash-joined with those of the benchmark, and so are
windows of the words as written, whatever their capitals. For each
document and question, windows that replace a value otherwise than most others do
are left out as chance matches of templates. Windows without changed values always
count, and different values may get the same replacement.

A question counts as leaked when a run of ``MIN_RUN_WORDS`` of its words, or half
of its windows, is found. Questions of fewer words than a window are too short to
recognise and never match, nor do null or empty texts. Repeated questions match
alike; repeated documents are reported once. Documents with a null id are found
by ``drop_contaminated`` but have no id to report. Extra columns are kept there
whatever their names. Without a benchmark nothing is contaminated.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.text_batches import hash_strings, keyed_texts, row_key, small_batches, window_hashes

WINDOW_WORDS = 8
MIN_RUN_WORDS = 13
MIN_SHARE = 0.5
FILTER_BUCKETS = 1 << 22
# Templates are lists of Python strings, so fewer texts are held at a time.
BATCH_BYTES = 1 << 20
# Kinds of words; all but plain ones have a placeholder.
PLAIN, NUMBER, UNIT, NAME = range(4)
PLACEHOLDERS = hash_strings(pa.array(["", "<number>", "<unit>", "<name>"]))
UNITS = frozenset(
    "mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres g kg mg lb lbs oz "
    "gram grams kilogram kilograms pound pounds ounce ounces ton tons l ml liter liters litre litres gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years "
    "dollar dollars cent cents euro euros percent mph kmh degrees".split())
PIECE = regex.compile(r"(?P<number>\p{N}+(?:[.,:/]\p{N}+)*)|(?P<word>[\p{L}\p{M}]+)|(?P<stop>[.!?\n])")
ROWS = "key long, doc long, pos long, slots array<string>"


def template(text: str) -> tuple[list[str], list[int]]:
    """The text's words in lower case, and their kinds.

    A unit is a unit word right after a number. A name is a capitalised word that does not begin a
    sentence, in a sentence or line that is not all capitals.
    """
    words: list[str] = []
    kinds: list[int] = []
    opening, begin, names = True, 0, []

    def close(end: int) -> None:
        if names and text[begin:end].isupper():
            for at in names:
                kinds[at] = PLAIN
        names.clear()

    for piece in PIECE.finditer(text):
        value = piece[0]
        if piece.lastgroup == "stop":
            close(piece.start())
            opening, begin = True, piece.end()
            continue
        lower = value.lower()
        if piece.lastgroup == "number":
            kind = NUMBER
        elif lower in UNITS and kinds and kinds[-1] == NUMBER:
            kind = UNIT
        elif value[0].isupper() and not opening:
            kind = NAME
            names.append(len(words))
        else:
            kind = PLAIN
        words.append(lower)
        kinds.append(kind)
        opening = False
    close(len(text))
    return words, kinds


def template_windows(texts: DataFrame, known: Broadcast | None = None) -> DataFrame:
    """Windows of the words of ``doc_key, text``: their hash, document, position and slot values.

    Each window is given as written, without slots; with placeholders for all values; and with
    placeholders for all but names, which capitals do not always tell. Where more than half of a window
    would be placeholders they say too little, so such a window only matches equal values.
    ``known`` is a bit map of hash buckets; windows outside it are left out.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if known is None else np.unpackbits(known.value)
        for batch in small_batches(batches, max_bytes=BATCH_BYTES):
            templates = [template(t) for t in batch.column("text").to_pylist()]
            lengths = np.array([len(w) for w, _ in templates])
            words = [w for own, _ in templates for w in own]
            kinds = np.array([k for _, own in templates for k in own], np.int64)
            flat = pa.array(words, pa.string()).dictionary_encode()
            written = hash_strings(flat.dictionary)[flat.indices.to_numpy(zero_copy_only=False)]
            doc = np.repeat(np.arange(len(lengths)), lengths)
            begin = np.cumsum(lengths) - lengths
            at = np.arange(len(doc))
            fits = at[at + WINDOW_WORDS <= (begin + lengths)[doc]]
            keys = batch.column("doc_key").to_numpy()
            # A window with no more slots than the last time has been given already.
            last = np.full(len(fits), -1)
            for hidden in (kinds < PLAIN, (kinds == NUMBER) | (kinds == UNIT), kinds != PLAIN):
                before = np.concatenate([[0], np.cumsum(hidden)])
                slots = before[fits + WINDOW_WORDS] - before[fits]
                hashes = window_hashes(np.where(hidden, PLACEHOLDERS[kinds], written), WINDOW_WORDS)
                chosen = (slots > last) & (2 * slots <= WINDOW_WORDS)
                if bits is not None:
                    chosen &= bits[(hashes[fits] % np.uint64(FILTER_BUCKETS)).astype(np.int64)] > 0
                at, last = fits[chosen], slots
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[at].view(np.int64)), pa.array(keys[doc[at]]), pa.array(at - begin[doc[at]]),
                     pa.array([[words[j] for j in range(i, i + WINDOW_WORDS) if hidden[j]] for i in at.tolist()], pa.list_(pa.string()))],
                    names=["key", "doc", "pos", "slots"])

    return texts.mapInArrow(find, ROWS)


def agreeing_windows(hits: list[dict]) -> set[int]:
    """Positions of the windows whose values are unchanged or replaced as in most windows of the place.

    ``hits`` has position, asked and given values of each window.
    """
    votes = Counter(pair for hit in hits for pair in zip(hit["asked"], hit["given"]))
    chosen: dict[str, str] = {}
    for asked, given in sorted(votes, key=lambda pair: (-votes[pair], pair[0] != pair[1], pair)):
        chosen.setdefault(asked, given)
    return {hit["item_pos"] for hit in hits
            if hit["asked"] == hit["given"] or all(chosen[a] == g for a, g in zip(hit["asked"], hit["given"]))}


def count_places(places: DataFrame) -> DataFrame:
    """The agreeing windows of each place, and whether any value was changed there."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            positions, changed = [], []
            for hits in batch.column("hits").to_pylist():
                positions.append(sorted(agreeing_windows(hits)))
                changed.append(any(hit["asked"] != hit["given"] for hit in hits))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("item_key"), pa.array(positions, pa.list_(pa.int64())), pa.array(changed, pa.bool_())],
                names=["doc", "item_key", "positions", "changed"])

    return places.mapInArrow(count, "doc long, item_key long, positions array<long>, changed boolean")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Leaked questions: doc_key, doc_id, item_id, matched windows, their share, and whether values were changed."""
    spark = docs.sparkSession
    items = benchmark.where(F.col("text").isNotNull()).select(
        row_key("item_id").alias("doc_key"), F.col("item_id"), "text").dropDuplicates(["doc_key"])
    asked = template_windows(items.select("doc_key", "text"))
    # The bit map has a fixed size whatever the benchmark's; a full one only lets more windows through to the join.
    buckets = np.zeros(FILTER_BUCKETS, bool)
    signed = asked.select(F.pmod("key", F.lit(FILTER_BUCKETS)).cast("int").alias("bucket")).distinct().toArrow()
    buckets[signed["bucket"].to_numpy()] = True
    known = spark.sparkContext.broadcast(np.packbits(buckets))

    windows = asked.select("key", F.col("doc").alias("item_key"), F.col("pos").alias("item_pos"), F.col("slots").alias("item_slots"))
    sizes = asked.groupBy(F.col("doc").alias("item_key")).agg(F.count_distinct("pos").alias("windows"))
    texts = keyed_texts(docs)
    found = template_windows(texts, known).join(windows, "key")
    # One row per place where a question may lie: at most as many rows as the question has windows.
    places = found.groupBy("doc", "item_key", (F.col("pos") - F.col("item_pos")).alias("shift")).agg(
        F.collect_set(F.struct("item_pos", F.col("item_slots").alias("asked"), F.col("slots").alias("given"))).alias("hits"))
    leaks = (
        count_places(places).groupBy("doc", "item_key")
        .agg(F.size(F.array_distinct(F.flatten(F.collect_list("positions")))).alias("matched"),
             F.max(F.size("positions")).alias("longest"), F.max("changed").alias("changed_values"))
        .join(sizes, "item_key")
        .where((F.col("longest") >= MIN_RUN_WORDS - WINDOW_WORDS + 1) | (F.col("matched") >= MIN_SHARE * F.col("windows")))
        .join(items.select(F.col("doc_key").alias("item_key"), "item_id"), "item_key")
    )
    ids = texts.select("doc_key", "doc_id").dropDuplicates(["doc_key"])
    return leaks.join(ids, leaks["doc"] == ids["doc_key"]).select(
        "doc_key", "doc_id", "item_id", "matched", (F.col("matched") / F.col("windows")).alias("share"), "changed_values")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that contain a benchmark question."""
    leaked = contaminated(docs, benchmark).select("doc_key").distinct()
    rows = docs.select(row_key().alias("doc_key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    return rows.join(leaked, "doc_key", "left_anti").select(*(F.col(f"row.`{c}`").alias(c) for c in docs.columns))


def run_contaminated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that contains a benchmark question, with the question."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return contaminated(docs, benchmark).drop("doc_key")
