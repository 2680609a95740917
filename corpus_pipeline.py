"""Clean a corpus for language-model training in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is
written as Parquet and read again as the next stage's documents. All but the last
return the columns they were given; the last returns token counts and digests.
``tables_dir`` holds the stages' side inputs: labels and the benchmark.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimflow.llm.bpe import token_digests
from claimflow.llm.decontaminate import drop_contaminated
from claimflow.llm.jaccard_join import keep_one_of_each_group
from claimflow.llm.line_dedup import drop_shared_lines
from claimflow.llm.toxicity import drop_toxic, fit_toxicity
from claimflow.session import work_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share, but for each line's first occurrence.

    So one copy of a text that is found often keeps its lines.
    """
    return drop_shared_lines(docs, keep_first=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark question."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token counts and digests of the documents that are left."""
    return token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written to the shared work folder before the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
