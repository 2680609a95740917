"""Account history: every version of a backend account with the period in which it was in force.

The stored table is split into buckets of accounts. Merging a batch of versions reads
and rewrites only the buckets that its new versions fall in, and in them recomputes only
the accounts that gained a version: a late version splits the period it falls in. Readers
see all of a merge or nothing of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.plans.identity import ACCOUNT_COLUMNS
from claimflow.session import materialize, work_dir
from claimflow.sources import tables
from claimflow.sources.buckets import bucket_of, buckets_in, read_buckets, replace_buckets

HISTORY_COLUMNS = [*ACCOUNT_COLUMNS[:-1], "valid_from", "valid_to", "version", "is_current"]
VALUE_COLUMNS = ACCOUNT_COLUMNS[1:-1]


def distinct_versions(versions: DataFrame) -> DataFrame:
    """One row per account and time. Copies count once; of differing rows with one stamp the greatest counts, in any order."""
    return versions.groupBy("account_id", "valid_from").agg(F.max(F.struct(*VALUE_COLUMNS)).alias("_values")).select(
        "account_id", *(F.col(f"_values.{c}").alias(c) for c in VALUE_COLUMNS), "valid_from")


def validity_periods(versions: DataFrame) -> DataFrame:
    """Distinct versions with the end of their period (exclusive; NULL for the latest), number and ``is_current``."""
    by_time = Window.partitionBy("account_id").orderBy("valid_from")
    return versions.select("*", F.lead("valid_from").over(by_time).alias("valid_to"), F.row_number().over(by_time).alias("version")).select(
        "*", F.col("valid_to").isNull().alias("is_current")).select(*HISTORY_COLUMNS)


def merge_account_history(spark: SparkSession, batch: DataFrame, path: str) -> list[int]:
    """Merge a batch of account versions into the history at ``path``; returns the buckets that changed.

    Batches may come in any order, overlap or come twice: the periods are the same. A table has one writer at a time.
    """
    new = materialize(distinct_versions(batch.select(*ACCOUNT_COLUMNS[:-1], F.col("updated_at").alias("valid_from"))), "account-versions")
    bucket = bucket_of("account_id")
    touched = buckets_in(new, bucket)
    stored = read_buckets(spark, path, touched)
    if stored is None:
        replace_buckets(validity_periods(new), path, bucket, touched)
        return touched
    known = stored.select("account_id", "valid_from", F.struct(*VALUE_COLUMNS).alias("_known"))
    new = new.join(known, ["account_id", "valid_from"], "left").where(
        F.col("_known").isNull() | (F.struct(*VALUE_COLUMNS) > F.col("_known"))).drop("_known")
    touched = buckets_in(new, bucket)
    if touched:
        stored = stored.where(bucket.isin(touched))
        accounts = new.select("account_id").distinct()
        versions = stored.join(accounts, "account_id", "left_semi").select(*new.columns).unionByName(new)
        others = stored.join(accounts, "account_id", "left_anti").select(*HISTORY_COLUMNS)
        replace_buckets(validity_periods(distinct_versions(versions)).unionByName(others), path, bucket, touched)
    return touched


def accounts_as_of(records: DataFrame, history: DataFrame, account: str, at: str) -> DataFrame:
    """``records`` with the account's version in force at their time as the struct ``account_then``.

    It is NULL for records without an account or time, or from before the account's first version.
    """
    then = history.select(F.struct(*HISTORY_COLUMNS).alias("account_then"))
    start, end = F.col("account_then.valid_from"), F.col("account_then.valid_to")
    return records.join(then, (records[account] == F.col("account_then.account_id")) & (start <= records[at])
                        & (end.isNull() | (records[at] < end)), "left")


def run_account_history(spark: SparkSession, root: str) -> DataFrame:
    """The account log merged year by year, as it grew."""
    path = work_dir(spark, "account-history")
    log = tables.accounts(spark, root)
    years = [r[0] for r in log.select(F.year("updated_at")).distinct().collect()]
    for year in sorted(years):
        merge_account_history(spark, log.where(F.year("updated_at") == year), path)
    history = read_buckets(spark, path)
    return validity_periods(log.withColumnRenamed("updated_at", "valid_from")) if history is None else history


# Reference SQL (DuckDB)
ACCOUNT_HISTORY_SQL = """SELECT * EXCLUDE (updated_at), updated_at AS valid_from,
  lead(updated_at) OVER w AS valid_to, CAST(row_number() OVER w AS INTEGER) AS version,
  lead(updated_at) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT * FROM member_accounts) WINDOW w AS (PARTITION BY account_id ORDER BY updated_at)"""
