"""What claims volumes should be: bounds for each cleaning layer's daily rows, and how complete recent months are.

Both jobs reduce the claims to one row per day or month and lag in a single aggregate. All
later steps work on those small tables, whose size follows the calendar and not the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators.monitor import weekday_bounds
from claimflow.operators.reshape import dedup_rows
from claimflow.plans import curate, quality
from claimflow.plans.sql_text import REJECT_MEDICAL_SQL, REJECT_PHARMACY_SQL
from claimflow.session import work_dir
from claimflow.sources import tables

LAYERS = ["deduplicated", "valid", "rejected"]
MIN_BASELINE = 10.0
# Completeness is judged as of this day.
COMPLETION_AS_OF = dt.date(2016, 12, 31)


# ---------------------------------------------------------------------------
# Bounds for each layer's daily rows
# ---------------------------------------------------------------------------


def layer_counts_per_day(name: str, raw: DataFrame, checked: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``table_name, layer, received_date, row_count`` for every day from the table's first arrival to its last."""
    counts = checked(dedup_rows(raw)).groupBy(F.to_date("Received_At").alias("received_date")).agg(
        F.count(F.lit(1)).alias("deduplicated"), F.count_if("valid").alias("valid"), F.count_if(~F.col("valid")).alias("rejected"))
    days = counts.agg(F.min("received_date").alias("first"), F.max("received_date").alias("last")).where(
        F.col("first").isNotNull()).select(F.explode(F.sequence("first", "last")).alias("received_date"))
    filled = days.join(counts, "received_date", "left").na.fill(0, LAYERS)
    return filled.unpivot(["received_date"], LAYERS, "layer", "row_count").select(F.lit(name).alias("table_name"), "layer", "received_date", "row_count")


def layer_volume_metrics(medical: DataFrame, pharmacy: DataFrame) -> DataFrame:
    """Each layer's daily rows with their bounds and whether they leave them (``alert``)."""
    daily = layer_counts_per_day(tables.MEDICAL, medical, curate.reject_invalid_medical).unionByName(
        layer_counts_per_day(tables.PHARMACY, pharmacy, curate.reject_invalid_pharmacy))
    outside = (F.col("row_count") < F.col("lower_bound")) | (F.col("row_count") > F.col("upper_bound"))
    return weekday_bounds(daily, ["table_name", "layer"]).withColumn(
        "alert", F.coalesce((F.col("baseline") >= MIN_BASELINE) & outside, F.lit(False)))


def run_layer_volume_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Record all counts and bounds in the metrics table, then return the alerting ones from it."""
    path = work_dir(spark, "layer-volumes")
    quality.append_metrics(layer_volume_metrics(tables.medical(spark, root), tables.pharmacy(spark, root)), path, quality.DEFAULT_RUN_ID)
    return spark.read.parquet(path).where(F.col("alert") & (F.col("run_id") == quality.DEFAULT_RUN_ID)).select(
        "table_name", "layer", "received_date", "row_count", "baseline", (F.col("row_count") / F.col("baseline")).alias("ratio"))


# ---------------------------------------------------------------------------
# Completeness of recent months
# ---------------------------------------------------------------------------


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def arrival_triangle(claims: DataFrame, as_of: dt.date) -> DataFrame:
    """Curated ``claim_type, event_date, Received_At`` counted by month, months of lag and the month's age at ``as_of``."""
    lag = F.greatest(_month_number(F.col("Received_At")) - _month_number(F.col("event_date")), F.lit(0))
    age = F.lit(as_of.year * 12 + as_of.month) - _month_number(F.col("event_date"))
    known = claims.where((F.to_date("Received_At") <= F.lit(as_of)) & (age >= 0))
    return known.groupBy("claim_type", F.trunc("event_date", "month").alias("month"), age.alias("age"), lag.alias("lag")).count()


def claims_completion(triangle: DataFrame) -> DataFrame:
    """Per claim type and month: claims that arrived, claims to expect in the end, and the share that is there.

    Chain ladder: from months old enough to show it, growth(k) tells by what factor the claims with a lag of up to k months
    grow in the month after. A month of age a is still to grow by growth(a), growth(a + 1) and so on.
    """
    # A count takes part in every step k that its month is old enough for and that begins no earlier than a month before it.
    steps = triangle.where("age > 0 AND lag <= age").select(
        "claim_type", "lag", "count", F.explode(F.sequence(F.greatest(F.col("lag") - 1, F.lit(0)), F.col("age") - 1)).alias("k"))
    growth = steps.groupBy("claim_type", "k").agg(
        F.sum("count").alias("after"), F.sum(F.when(F.col("lag") <= F.col("k"), F.col("count"))).alias("before")).select(
        F.col("claim_type").alias("of_type"), "k", F.coalesce(F.try_divide("after", "before"), F.lit(1.0)).alias("growth"))
    months = triangle.groupBy("claim_type", "month", "age").agg(F.sum("count").alias("arrived"))
    ahead = (F.col("claim_type") == F.col("of_type")) & (F.col("k") >= F.col("age"))
    return months.join(growth, ahead, "left").groupBy("claim_type", "month", "arrived").agg(
        F.coalesce(F.product("growth"), F.lit(1.0)).alias("growth")).select(
        "claim_type", "month", "arrived", (F.col("arrived") * F.col("growth")).alias("expected"), (1 / F.col("growth")).alias("completeness"))


def run_claims_completion(spark: SparkSession, root: str) -> DataFrame:
    medical = curate.curate_medical(tables.medical(spark, root))
    pharmacy = curate.curate_pharmacy(tables.pharmacy(spark, root))
    claims = medical.select(F.lit("medical").alias("claim_type"), F.col("Service_Date").alias("event_date"), "Received_At").unionByName(
        pharmacy.select(F.lit("pharmacy").alias("claim_type"), F.col("Fill_Date").alias("event_date"), "Received_At"))
    return claims_completion(arrival_triangle(claims, COMPLETION_AS_OF))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------


def _layer_volume_sql(table: str, checked: str) -> str:
    return f"""SELECT '{table}' AS table_name, layer, day AS received_date, coalesce(n, 0) AS row_count
FROM (SELECT CAST(unnest(generate_series(min(Received_At)::DATE, max(Received_At)::DATE, INTERVAL 1 DAY)) AS DATE) AS day FROM {table})
CROSS JOIN (SELECT unnest(['deduplicated', 'valid', 'rejected']) AS layer)
LEFT JOIN (SELECT layer, Received_At::DATE AS day, count(*) AS n
  FROM (SELECT Received_At, unnest(['deduplicated', CASE WHEN valid THEN 'valid' ELSE 'rejected' END]) AS layer
        FROM ({checked.replace(f'FROM {table}', f'FROM (SELECT DISTINCT * FROM {table})')})) GROUP BY ALL) USING (layer, day)"""


LAYER_VOLUME_ALERTS_SQL = f"""WITH daily AS ({_layer_volume_sql(tables.MEDICAL, REJECT_MEDICAL_SQL)}
UNION ALL {_layer_volume_sql(tables.PHARMACY, REJECT_PHARMACY_SQL)}),
scored AS (SELECT *, (lag(row_count, 7) OVER w + lag(row_count, 14) OVER w + lag(row_count, 21) OVER w + lag(row_count, 28) OVER w) / 4.0
  AS baseline FROM daily WINDOW w AS (PARTITION BY table_name, layer ORDER BY received_date))
SELECT table_name, layer, received_date, row_count, CAST(baseline AS DOUBLE) AS baseline, CAST(row_count / baseline AS DOUBLE) AS ratio
FROM scored WHERE baseline >= 10 AND abs(row_count - baseline) > 0.5 * baseline"""

CLAIMS_COMPLETION_SQL = f"""WITH claims AS (
  SELECT 'medical' AS claim_type, Service_Date AS d, Received_At AS r FROM ({curate.CURATE_MEDICAL_SQL})
  UNION ALL SELECT 'pharmacy', Fill_Date, Received_At FROM ({curate.CURATE_PHARMACY_SQL})),
aged AS (SELECT claim_type, CAST(date_trunc('month', d) AS DATE) AS month, greatest(date_diff('month', d, r::DATE), 0) AS lag,
  date_diff('month', d, DATE '{COMPLETION_AS_OF}') AS age FROM claims WHERE r::DATE <= DATE '{COMPLETION_AS_OF}'),
known AS (SELECT * FROM aged WHERE age >= 0),
steps AS (SELECT claim_type, k, count(*) FILTER (WHERE lag <= k + 1) AS after, count(*) FILTER (WHERE lag <= k) AS before
  FROM known JOIN (SELECT unnest(range((SELECT max(age) FROM known))) AS k) ON age >= k + 1 GROUP BY ALL),
months AS (SELECT claim_type, month, age, count(*) AS arrived FROM known GROUP BY ALL),
grown AS (SELECT m.claim_type, month, arrived, coalesce(product(CASE WHEN before > 0 THEN after / before ELSE 1 END), 1) AS growth
  FROM months m LEFT JOIN steps s ON m.claim_type = s.claim_type AND s.k >= m.age GROUP BY ALL)
SELECT claim_type, month, arrived, arrived * growth AS expected, 1 / growth AS completeness FROM grown"""
