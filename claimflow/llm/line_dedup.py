"""Drop lines that many documents share.

Hashes of all lines are range-partitioned and sorted by document and position;
each task streams them and finds the keys that enough documents hold. What comes
back per document is a compressed bitmap of the lines to keep, never text.

A line's key is the line without ASCII white space at its ends and with A-Z
lower-cased. Null and empty texts are one empty line. Rows with equal id and
text are one document: they count once and lose the same lines. Rows with a null
id are documents of their own. Extra columns are kept by ``drop_shared_lines``
whatever their names. An empty table gives an empty result.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.shared_keys import rows_of_shared_keys
from claimflow.llm.text_batches import keyed_texts, row_key

WHITE_SPACE = " \t\n\x0b\f\r"
MIN_DOCUMENTS = 10


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def keep_bitmaps(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = 1,
                 keep_first: bool = False) -> DataFrame:
    """Bitmaps of the lines to keep, for documents that lose any: doc_key, n_dropped, ``kept``.

    A line goes when its key has at least ``min_chars`` characters and is found in at least
    ``min_documents`` documents; with ``keep_first`` its first occurrence by document id and position
    stays. ``kept`` is a zlib-compressed bit string, first line first, that ends with the last
    dropped line; all later lines stay.
    """
    lines = keyed_texts(docs).select(
        "doc_key", F.coalesce("doc_id", "doc_key").alias("doc"), F.posexplode(F.split("text", "\n", -1)).alias("pos", "line")
    ).select("doc_key", "doc", "pos", line_key(F.col("line")).alias("line")).where(F.length("line") >= min_chars)
    shared = rows_of_shared_keys(
        lines.select(F.xxhash64("line").alias("key"), "doc", "pos", F.col("doc_key").alias("n")),
        min_documents, per_document=True, name="shared-lines")
    if keep_first:
        shared = shared.where(~F.col("first"))
    dropped = shared.groupBy(F.col("n").alias("doc_key")).agg(F.collect_set("pos").alias("dropped"))

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for positions in batch.column("dropped").to_pylist():
                bits = np.ones(max(positions) + 1, bool)
                bits[positions] = False
                # Bits beyond the last dropped line are padding and stand for kept lines.
                kept.append(zlib.compress((~np.packbits(~bits)).tobytes()))
                counts.append(len(positions))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_key"), pa.array(counts, pa.int64()), pa.array(kept, pa.binary())],
                names=["doc_key", "n_dropped", "kept"])

    return dropped.mapInArrow(pack, "doc_key long, n_dropped long, kept binary")


def keep_lines(text: str, kept: bytes) -> str:
    """The lines of ``text`` that the bitmap keeps."""
    bits = np.unpackbits(np.frombuffer(zlib.decompress(kept), np.uint8)).astype(bool)
    return "\n".join(line for n, line in enumerate(text.split("\n")) if n >= len(bits) or bits[n])


def with_kept_text(docs: DataFrame, **options) -> DataFrame:
    """Every row of ``docs`` as struct ``row`` with ``kept_text`` and ``n_dropped``."""
    rows = docs.select(row_key().alias("doc_key"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
                       F.coalesce("text", F.lit("")).alias("kept_text"))
    joined = rows.join(keep_bitmaps(docs, **options), "doc_key", "left")

    @F.pandas_udf("string")
    def cut(texts, bitmaps):
        return texts.combine(bitmaps, lambda text, kept: text if kept is None else keep_lines(text, kept))

    return joined.select("row", F.coalesce("n_dropped", F.lit(0)).alias("n_dropped"),
                         F.when(F.col("kept").isNull(), F.col("kept_text")).otherwise(cut("kept_text", "kept")).alias("kept_text"))


def drop_shared_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with shared lines removed from ``text``; ``n_chars``, if there is one, follows the new text."""
    cut = with_kept_text(docs, **options)
    values = {c: F.col(f"row.`{c}`") for c in docs.columns}
    values["text"] = F.when(F.col("row.text").isNotNull(), F.col("kept_text"))
    if "n_chars" in values:
        values["n_chars"] = F.length(values["text"]).cast(docs.schema["n_chars"].dataType)
    return cut.select(*(value.alias(name) for name, value in values.items()))


def run_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, the lines dropped and a digest of the kept text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return with_kept_text(docs).select(
        "row.doc_id",
        F.size(F.split(F.coalesce("row.text", F.lit("")), "\n", -1)).cast("long").alias("n_lines"),
        "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
