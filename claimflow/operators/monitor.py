"""Volume monitoring: arrivals per day or week against a trailing baseline, and arrival lateness.

Counting is a partial aggregate per period. Empty periods are filled from a
calendar spine built with sequence() per table, so a day with no arrivals counts
as 0 rather than disappearing. The per-period table has one row per table and
calendar day (it grows with the calendar, not with the data), so the trailing
windows over it are cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _spine(counts: DataFrame, period_col: str, step: str) -> DataFrame:
    bounds = counts.groupBy("table_name").agg(F.min(period_col).alias("_lo"), F.max(period_col).alias("_hi"))
    days = bounds.select(
        "table_name",
        F.explode(F.sequence("_lo", "_hi", F.expr(f"INTERVAL 1 {step}"))).alias(period_col),
    )
    return days.join(counts, ["table_name", period_col], "left").select(
        "table_name", period_col, F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


def arrivals_per_period(tagged: DataFrame, ts_col: str, period: str) -> DataFrame:
    """Rows per table_name and period of ``ts_col`` ('day' or 'week', weeks starting Monday), gaps as 0."""
    if period == "day":
        key, step = F.to_date(ts_col), "DAY"
        name = "received_date"
    elif period == "week":
        key, step = F.to_date(F.date_trunc("week", ts_col)), "WEEK"
        name = "week_start"
    else:
        raise ValueError(f"unknown period: {period}")
    counts = tagged.groupBy("table_name", key.alias(name)).agg(F.count(F.lit(1)).alias("row_count"))
    return _spine(counts, name, step)


def daily_volume_alerts(
    tagged: DataFrame, ts_col: str = "Received_At", weeks: int = 4, tolerance: float = 0.5, min_baseline: float = 10.0
) -> DataFrame:
    """Days whose arrivals deviate from the same weekday over the previous ``weeks`` weeks.

    baseline = mean count 7, 14, ... 7*weeks days before; a day needs 7*weeks
    earlier days. It alerts when baseline >= min_baseline and
    |count - baseline| > tolerance * baseline.
    """
    daily = arrivals_per_period(tagged, ts_col, "day")
    w = Window.partitionBy("table_name").orderBy("received_date")
    lags = [F.lag("row_count", 7 * k).over(w) for k in range(1, weeks + 1)]
    baseline = sum(lags[1:], lags[0]) / F.lit(float(weeks))
    scored = daily.select(
        "table_name", "received_date", "row_count",
        F.row_number().over(w).alias("_pos"), baseline.alias("baseline"),
    )
    return scored.where(
        (F.col("_pos") > 7 * weeks)
        & (F.col("baseline") >= min_baseline)
        & (F.abs(F.col("row_count") - F.col("baseline")) > tolerance * F.col("baseline"))
    ).select("table_name", "received_date", "row_count", "baseline",
             (F.col("row_count") / F.col("baseline")).alias("ratio"))


def weekly_volume_alerts(
    tagged: DataFrame, ts_col: str = "Received_At", history: int = 4, tolerance: float = 0.3
) -> DataFrame:
    """Weeks (starting Monday) whose arrivals deviate from the mean of the previous ``history`` weeks."""
    weekly = arrivals_per_period(tagged, ts_col, "week")
    w = Window.partitionBy("table_name").orderBy("week_start")
    baseline = F.avg("row_count").over(w.rowsBetween(-history, -1))
    scored = weekly.select(
        "table_name", "week_start", "row_count", F.row_number().over(w).alias("_pos"), baseline.alias("baseline")
    )
    return scored.where(
        (F.col("_pos") > history) & (F.abs(F.col("row_count") - F.col("baseline")) > tolerance * F.col("baseline"))
    ).select(
        "table_name", "week_start", "row_count", "baseline",
        F.when(F.col("baseline") != 0, F.col("row_count") / F.col("baseline")).alias("ratio"),
    )


def late_arrivals(dated: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per table_name and month of the event date: rows, rows arriving more than ``late_after_days`` late,
    and the largest lag in days. Expects columns table_name, event_date and Received_At."""
    lag = F.datediff(F.to_date("Received_At"), "event_date")
    return dated.groupBy("table_name", F.trunc("event_date", "month").alias("event_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > late_after_days).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def weekday_bounds(daily: DataFrame, keys: list[str], weeks: int = 4, tolerance: float = 0.5) -> DataFrame:
    """Daily counts with what earlier weeks let expect: ``baseline``, ``lower_bound`` and ``upper_bound``.

    ``daily`` has one row per ``keys`` and ``received_date`` without gaps. The baseline is the mean count on the same
    weekday of the previous ``weeks`` weeks, and NULL for dates without that many weeks before them.
    """
    w = Window.partitionBy(*keys).orderBy("received_date")
    lags = [F.lag("row_count", 7 * k).over(w) for k in range(1, weeks + 1)]
    baseline = sum(lags[1:], lags[0]) / F.lit(float(weeks))
    return daily.select("*", baseline.alias("baseline")).select(
        "*", (F.col("baseline") * (1 - tolerance)).alias("lower_bound"), (F.col("baseline") * (1 + tolerance)).alias("upper_bound"))
