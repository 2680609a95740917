"""De-duplication, unpivoting and stringifying."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions import strip_ws


def dedup_rows(df: DataFrame) -> DataFrame:
    """Keep one of each set of rows equal in every column (NULL equals NULL).

    Runs as a partial aggregate on every input partition followed by a final
    aggregate after the shuffle, so copies collapse before they are shuffled and
    a value repeated a billion times costs one row per map task.
    """
    return df.distinct()


def stringify_columns(df: DataFrame) -> DataFrame:
    """Cast every column to text; NULL stays NULL."""
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows, with their columns made before anything that follows.

    Spark moves a filter on a computed column below the projection that makes it, and there computes it a second time.
    It moves no filter below a generator. Use this where computing is costly and all columns are needed.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def unpivot_slots(
    df: DataFrame,
    ids: Sequence[str],
    slots: Sequence[str],
    value_name: str,
    *,
    drop_empty: bool = False,
) -> DataFrame:
    """Turn several slot columns into one column, one row per input row and slot.

    The slot name is dropped. NULL and empty slots are kept unless
    ``drop_empty``, which drops values that are NULL, empty or only white
    space. Rows are not de-duplicated here.
    """
    long = df.unpivot(list(ids), list(slots), "_slot", value_name).drop("_slot")
    if drop_empty:
        long = long.where(F.length(strip_ws(value_name)) > 0)
    return long


def sort_by_patient(df: DataFrame, col: str = "Patient_ID") -> DataFrame:
    """Order rows by patient ID compared as text ('1' < '10' < '2'), as the last step before a sink.

    A global sort is a range-partitioned shuffle; use it only where file order matters.
    The other columns follow as tie-breakers, so the range bounds can fall inside
    one patient's rows and a patient with a large share of rows is spread over
    several tasks instead of one; the order by patient is unchanged.
    """
    others = [F.col(c).asc_nulls_first() for c in df.columns if c != col]
    return df.orderBy(F.col(col).asc_nulls_first(), *others)
