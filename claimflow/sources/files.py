"""CSV and Parquet folders: reading every column as text, and writing with replace semantics.

CSV options matter for claims: codes carry leading zeros, padding and tabs, so
nothing is inferred and no white space is trimmed on either side, and quotes are
escaped by doubling them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
}


class MissingInputError(FileNotFoundError):
    """An input folder, file or sheet that a job needs does not exist."""


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _check_input(spark: SparkSession, path: str, missing_ok: bool) -> bool:
    if path_exists(spark, path):
        return True
    if missing_ok:
        return False
    raise MissingInputError(f"input not found: {path}")


def read_csv_folder(
    spark: SparkSession,
    path: str,
    *,
    columns: list[str] | None = None,
    missing_ok: bool = False,
    empty_as_null: bool = True,
) -> DataFrame | None:
    """Read a folder of CSV files with a header, every column as text, white space kept.

    ``columns``, when given, fixes the expected header instead of reading it
    first. A file whose header differs fails the read. Empty fields read as NULL (quoted empty strings too, unless
    ``empty_as_null`` is false). A missing folder raises MissingInputError, or
    gives None with ``missing_ok``.
    """
    if not _check_input(spark, path, missing_ok):
        return None
    # Every file's header is compared with the schema: a file with its columns in another order fails
    # the job instead of filling the wrong columns.
    reader = spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false")
    if columns is not None:
        reader = reader.schema(StructType([StructField(c, StringType()) for c in columns]))
    df = reader.csv(path)
    if empty_as_null:
        df = df.select([F.nullif(F.col(c), F.lit("")).alias(c) for c in df.columns])
    return df


def read_parquet_folder(spark: SparkSession, path: str, *, missing_ok: bool = False) -> DataFrame | None:
    """Read a Parquet folder; a missing folder raises MissingInputError, or gives None with ``missing_ok``."""
    if not _check_input(spark, path, missing_ok):
        return None
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str, *, mode: str = "overwrite", partitions: int | None = None) -> None:
    """Write CSV with a header that keeps leading zeros, padding and quotes; replaces earlier output by default."""
    if partitions:
        df = df.repartition(partitions)
    (
        df.write.mode(mode)
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k != "multiLine"})
        .option("emptyValue", "")
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str, *, partitions: int | None = None, partition_by: list[str] | None = None,
                  mode: str = "overwrite") -> None:
    """Write Parquet, replacing earlier output by default.

    Without ``partitions`` each task writes its own files; with it the rows are
    first spread round-robin over exactly that many partitions.
    """
    if partitions:
        df = df.repartition(partitions)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def complete_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders in ``path`` that start with ``prefix`` and that Spark has marked complete."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    names = [s.getPath().getName() for s in folder.getFileSystem(
        spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)]
    return [n for n in names if n.startswith(prefix) and path_exists(spark, f"{path}/{n}/_SUCCESS")]


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Complete versions of a published table, oldest first."""
    return sorted(complete_folders(spark, path, "version-"))


def prepare_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as the next version of the table at ``path``, which readers don't see yet; returns its folder.

    The rows can be checked there before ``release_version`` makes them current.
    """
    versions = _versions(df.sparkSession, path)
    number = int(versions[-1].split("-")[1]) + 1 if versions else 1
    folder = f"{path}/version-{number:09d}-{uuid.uuid4().hex[:8]}"
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(folder)
    return folder


def release_version(spark: SparkSession, folder: str) -> None:
    """Make a prepared version current: readers take a folder for complete once it holds this one empty file."""
    jvm = spark.sparkContext._jvm
    mark = jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark, True).close()


def publish(df: DataFrame, path: str) -> None:
    """Make ``df`` the current version of the table at ``path``, or leave the table as it was.

    Each version is a folder of its own that readers see only once it is marked complete, so a
    write that fails half-way changes nothing. Earlier versions stay for readers still using them.
    """
    release_version(df.sparkSession, prepare_version(df, path))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a published table."""
    versions = _versions(spark, path)
    if not versions:
        raise MissingInputError(f"nothing was published at {path}")
    return spark.read.parquet(f"{path}/{versions[-1]}")
