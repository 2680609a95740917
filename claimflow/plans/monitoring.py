"""Monitoring jobs: arrival volume alerts, arrival lateness and approximate profiles of the claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.functions import clean_ndc, parse_amount, parse_claim_date, strip_ws
from claimflow.operators import monitor, sketches
from claimflow.operators.reshape import dedup_rows, unpivot_slots
from claimflow.plans.sql_text import amount_sql, clean_ndc_sql, date_sql, strip_sql
from claimflow.sources import tables


def arrivals(medical: DataFrame, pharmacy: DataFrame) -> DataFrame:
    """Arrival times of both claim tables, tagged with the table name; repeats included."""
    return medical.select(F.lit(tables.MEDICAL).alias("table_name"), "Received_At").unionByName(
        pharmacy.select(F.lit(tables.PHARMACY).alias("table_name"), "Received_At")
    )


def event_dates(medical: DataFrame, pharmacy: DataFrame) -> DataFrame:
    """Distinct rows of both tables whose service or fill date parses, with event_date and Received_At."""
    med = dedup_rows(medical).select(
        F.lit(tables.MEDICAL).alias("table_name"), parse_claim_date("Service_Date").alias("event_date"), "Received_At"
    )
    rx = dedup_rows(pharmacy).select(
        F.lit(tables.PHARMACY).alias("table_name"), parse_claim_date("Fill_Date").alias("event_date"), "Received_At"
    )
    return med.unionByName(rx).where(F.col("event_date").isNotNull())


def run_daily_volume_alerts(spark: SparkSession, root: str) -> DataFrame:
    return monitor.daily_volume_alerts(arrivals(tables.medical(spark, root), tables.pharmacy(spark, root)))


def run_weekly_volume_alerts(spark: SparkSession, root: str) -> DataFrame:
    return monitor.weekly_volume_alerts(arrivals(tables.medical(spark, root), tables.pharmacy(spark, root)))


def run_late_claims_report(spark: SparkSession, root: str) -> DataFrame:
    return monitor.late_arrivals(event_dates(tables.medical(spark, root), tables.pharmacy(spark, root)))


def approx_patients_per_drug(pharmacy: DataFrame) -> DataFrame:
    """Per cleaned drug code: exact fills and estimated distinct patients (all rows, repeats included)."""
    fills = pharmacy.select(clean_ndc("NDC").alias("NDC"), "Patient_ID").where(
        F.col("NDC").isNotNull() & F.col("Patient_ID").isNotNull() & (F.col("Patient_ID") != "")
    )
    return sketches.approx_distinct_per_group(fills, ["NDC"], "Patient_ID", "fills", "patients_est")


def approx_daily_distinct_patients(pharmacy: DataFrame) -> DataFrame:
    """Per arrival date: exact rows and estimated distinct non-empty patients."""
    pid = F.when(F.col("Patient_ID") != "", F.col("Patient_ID"))
    return sketches.approx_distinct_per_group(
        pharmacy, [F.to_date("Received_At").alias("received_date")], pid, "rows", "patients_est"
    )


def approx_paid_quantiles(medical: DataFrame) -> DataFrame:
    """Per service month: exact claims and approximate median and 95th percentile of the paid amount."""
    parsed = dedup_rows(medical).select(
        parse_claim_date("Service_Date").alias("_date"), parse_amount("Amount_Paid").alias("_paid")
    ).where(F.col("_date").isNotNull() & F.col("_paid").isNotNull())
    q = sketches.approx_quantiles_per_group(
        parsed, F.trunc("_date", "month").alias("month"), "_paid", [0.5, 0.95], ["p50", "p95"]
    )
    return q.select("month", F.col("n").alias("claims"), "p50", "p95")


# Share of all diagnosis entries that makes a code frequent.
FREQUENT_SHARE = 0.01


def approx_top_diagnoses(medical: DataFrame, share: float = FREQUENT_SHARE) -> DataFrame:
    """Diagnosis codes (trimmed, upper-cased) making up at least ``share`` of all entries, with counts."""
    entries = unpivot_slots(medical, [], tables.DIAGNOSIS_SLOTS, "_value", drop_empty=True).select(
        F.upper(strip_ws("_value")).alias("Diagnosis_Code")
    )
    frequent = sketches.frequent_values(entries, "Diagnosis_Code", share)
    return frequent.select("Diagnosis_Code", F.col("count").alias("est_entries"))


def run_approx_patients_per_drug(spark: SparkSession, root: str) -> DataFrame:
    return approx_patients_per_drug(tables.pharmacy(spark, root))


def run_approx_daily_distinct_patients(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_distinct_patients(tables.pharmacy(spark, root))


def run_approx_paid_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_paid_quantiles(tables.medical(spark, root))


def run_approx_top_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    return approx_top_diagnoses(tables.medical(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_ARRIVALS = """arr AS (SELECT 'medical_claims' AS table_name, CAST(Received_At AS DATE) AS d FROM medical_claims
              UNION ALL SELECT 'pharmacy_claims', CAST(Received_At AS DATE) FROM pharmacy_claims)"""

DAILY_VOLUME_ALERTS_SQL = f"""WITH {_ARRIVALS},
cnt AS (SELECT table_name, d, count(*) AS c FROM arr GROUP BY ALL),
b AS (SELECT table_name, min(d) AS lo, max(d) AS hi FROM cnt GROUP BY 1),
spine AS (SELECT table_name, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM b),
full_ AS (SELECT s.table_name, s.d, coalesce(c.c, 0) AS c FROM spine s LEFT JOIN cnt c USING (table_name, d)),
sc AS (SELECT f.table_name, f.d, f.c,
         (SELECT avg(g.c) FROM full_ g WHERE g.table_name = f.table_name
            AND g.d IN (f.d - 7, f.d - 14, f.d - 21, f.d - 28)) AS baseline,
         (SELECT min(d) FROM full_ g WHERE g.table_name = f.table_name) AS first_d
       FROM full_ f)
SELECT table_name, d AS received_date, CAST(c AS BIGINT) AS row_count, baseline, c / baseline AS ratio
FROM sc WHERE d - first_d >= 28 AND baseline >= 10 AND abs(c - baseline) > 0.5 * baseline"""

WEEKLY_VOLUME_ALERTS_SQL = f"""WITH {_ARRIVALS},
cnt AS (SELECT table_name, CAST(date_trunc('week', d) AS DATE) AS w, count(*) AS c FROM arr GROUP BY ALL),
b AS (SELECT table_name, min(w) AS lo, max(w) AS hi FROM cnt GROUP BY 1),
spine AS (SELECT table_name, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS w FROM b),
full_ AS (SELECT s.table_name, s.w, coalesce(c.c, 0) AS c FROM spine s LEFT JOIN cnt c USING (table_name, w)),
sc AS (SELECT table_name, w, c,
         avg(c) OVER (PARTITION BY table_name ORDER BY w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS baseline,
         row_number() OVER (PARTITION BY table_name ORDER BY w) AS pos FROM full_)
SELECT table_name, w AS week_start, CAST(c AS BIGINT) AS row_count, baseline,
       CASE WHEN baseline <> 0 THEN c / baseline END AS ratio
FROM sc WHERE pos > 4 AND abs(c - baseline) > 0.3 * baseline"""

LATE_CLAIMS_REPORT_SQL = f"""WITH ev AS (
  SELECT 'medical_claims' AS table_name, {date_sql('Service_Date')} AS e, Received_At
  FROM (SELECT DISTINCT * FROM medical_claims)
  UNION ALL
  SELECT 'pharmacy_claims', {date_sql('Fill_Date')}, Received_At FROM (SELECT DISTINCT * FROM pharmacy_claims))
SELECT table_name, CAST(date_trunc('month', e) AS DATE) AS event_month, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE CAST(Received_At AS DATE) - e > 30) AS BIGINT) AS late_rows,
       CAST(max(CAST(Received_At AS DATE) - e) AS INTEGER) AS max_lag_days
FROM ev WHERE e IS NOT NULL GROUP BY ALL"""

TOP_DIAGNOSES_SQL = f"""WITH e AS (
  SELECT upper({strip_sql('v')}) AS code FROM (
    SELECT Diagnosis_Code_1 AS v FROM medical_claims UNION ALL SELECT Diagnosis_Code_2 FROM medical_claims
    UNION ALL SELECT Diagnosis_Code_3 FROM medical_claims UNION ALL SELECT Diagnosis_Code_4 FROM medical_claims)
  WHERE v IS NOT NULL AND length({strip_sql('v')}) > 0),
c AS (SELECT code, count(*) AS n FROM e GROUP BY 1)
SELECT code AS Diagnosis_Code, CAST(n AS BIGINT) AS est_entries FROM c
WHERE n >= 0.01 * (SELECT count(*) FROM e)"""

# Exact values that the estimates are held against.
PATIENTS_PER_DRUG_EXACT_SQL = f"""SELECT {clean_ndc_sql('NDC')} AS NDC, CAST(count(*) AS BIGINT) AS fills,
  CAST(count(DISTINCT Patient_ID) AS BIGINT) AS patients FROM pharmacy_claims
WHERE NDC IS NOT NULL AND Patient_ID IS NOT NULL AND Patient_ID <> '' GROUP BY 1"""

DAILY_DISTINCT_PATIENTS_EXACT_SQL = """SELECT CAST(Received_At AS DATE) AS received_date, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT CASE WHEN Patient_ID <> '' THEN Patient_ID END) AS BIGINT) AS patients
FROM pharmacy_claims GROUP BY 1"""

PAID_AMOUNTS_BY_MONTH_SQL = f"""SELECT CAST(date_trunc('month', d) AS DATE) AS month, list(paid ORDER BY paid) AS paid
FROM (SELECT {date_sql('Service_Date')} AS d, {amount_sql('Amount_Paid')} AS paid
      FROM (SELECT DISTINCT * FROM medical_claims))
WHERE d IS NOT NULL AND paid IS NOT NULL GROUP BY 1"""


# ---------------------------------------------------------------------------
# Feed profiles
# ---------------------------------------------------------------------------

# A day is flagged when its share of repeated rows is this many times the table's overall share and its
# repeat count is this many binomial standard deviations above what that share predicts.
REPEAT_SHARE_FACTOR = 3.0
REPEAT_SIGMAS = 4.0


def duplicate_deliveries(medical: DataFrame, pharmacy: DataFrame, factor: float = REPEAT_SHARE_FACTOR) -> DataFrame:
    """Per table and arrival date: rows, distinct rows and the share of exact repeats; days far above the
    table's usual repeat share (a batch loaded twice) are flagged.

    Flagged: share > factor x usual share, and repeats > rows x usual + 4
    binomial standard deviations, so a tiny day with one repeat is not flagged.

    Exact copies share their Received_At, so copies always fall on one date.
    Each table is grouped once by all its columns (map-side combined), then per
    date; the per-date table is bounded by the calendar.
    """
    def per_day(df: DataFrame, name: str) -> DataFrame:
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        return copies.groupBy(F.to_date("Received_At").alias("received_date")).agg(
            F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
        ).withColumn("table_name", F.lit(name))

    days = per_day(medical, tables.MEDICAL).unionByName(per_day(pharmacy, tables.PHARMACY))
    whole = Window.partitionBy("table_name")
    usual = (F.sum("rows").over(whole) - F.sum("distinct_rows").over(whole)) / F.sum("rows").over(whole)
    repeats = F.col("rows") - F.col("distinct_rows")
    share = repeats / F.col("rows")
    expected = F.col("rows") * usual
    spread = F.sqrt(F.col("rows") * usual * (1 - usual))
    return days.select(
        "table_name", "received_date", F.col("rows").cast("bigint").alias("rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"), share.alias("repeat_share"),
        ((share > factor * usual) & (repeats > expected + REPEAT_SIGMAS * spread)).alias("flagged"),
    )


def ndc_format_profile(pharmacy: DataFrame) -> DataFrame:
    """Per arrival month and raw drug-code format: fills, and how many of them carried outer white space."""
    t = strip_ws("NDC")
    fmt = (
        F.when(F.col("NDC").isNull(), F.lit("null"))
        .when(t == "", F.lit("empty"))
        .when(t.rlike(r"\A[0-9]{11}\z"), F.lit("digits_11"))
        .when(t.rlike(r"\A[0-9]{5}-[0-9]{4}-[0-9]{2}\z"), F.lit("dashed_5_4_2"))
        .when(t.rlike(r"\A[0-9]{4}-[0-9]{4}-[0-9]{2}\z"), F.lit("dashed_4_4_2"))
        .when(t.rlike(r"\A[0-9]{5}-[0-9]{3}-[0-9]{2}\z"), F.lit("dashed_5_3_2"))
        .when(t.rlike(r"\A[0-9]{5}-[0-9]{4}-[0-9]\z"), F.lit("dashed_5_4_1"))
        .when(t.rlike(r"\A[0-9]{1,10}\z"), F.lit("short_digits"))
        .otherwise(F.lit("other"))
    )
    return pharmacy.groupBy(F.trunc("Received_At", "month").alias("received_month"), fmt.alias("ndc_format")).agg(
        F.count(F.lit(1)).alias("fills"),
        F.count_if(F.col("NDC") != t).alias("padded_fills"),
    )


def patient_id_quality(medical: DataFrame, pharmacy: DataFrame) -> DataFrame:
    """Per table and arrival date: rows with a NULL, empty or white-space-padded patient ID."""
    def one(df: DataFrame, name: str) -> DataFrame:
        pid = F.col("Patient_ID")
        return df.groupBy(F.lit(name).alias("table_name"), F.to_date("Received_At").alias("received_date")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(pid.isNull()).alias("null_ids"),
            F.count_if(pid == "").alias("empty_ids"),
            F.count_if((pid != "") & (strip_ws(pid) != pid)).alias("padded_ids"),
        )

    return one(medical, tables.MEDICAL).unionByName(one(pharmacy, tables.PHARMACY))


def run_duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_deliveries(tables.medical(spark, root), tables.pharmacy(spark, root))


def run_ndc_format_profile(spark: SparkSession, root: str) -> DataFrame:
    return ndc_format_profile(tables.pharmacy(spark, root))


def run_patient_id_quality(spark: SparkSession, root: str) -> DataFrame:
    return patient_id_quality(tables.medical(spark, root), tables.pharmacy(spark, root))


def _per_day_sql(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, CAST(Received_At AS DATE) AS received_date, sum(n) AS rows,
  count(*) AS distinct_rows FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) GROUP BY 2"""


DUPLICATE_DELIVERIES_SQL = f"""WITH d AS ({_per_day_sql('medical_claims')} UNION ALL {_per_day_sql('pharmacy_claims')}),
u AS (SELECT table_name, (sum(rows) - sum(distinct_rows)) / sum(rows) AS usual FROM d GROUP BY 1)
SELECT d.table_name, received_date, CAST(rows AS BIGINT) AS rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
  (rows - distinct_rows) / rows AS repeat_share,
  (rows - distinct_rows) / rows > {REPEAT_SHARE_FACTOR} * usual
    AND rows - distinct_rows > rows * usual + {REPEAT_SIGMAS} * sqrt(rows * usual * (1 - usual)) AS flagged
FROM d JOIN u USING (table_name)"""

_T = strip_sql("NDC")
NDC_FORMAT_PROFILE_SQL = f"""SELECT CAST(date_trunc('month', Received_At) AS DATE) AS received_month,
  CASE WHEN NDC IS NULL THEN 'null' WHEN {_T} = '' THEN 'empty'
       WHEN regexp_full_match({_T}, '[0-9]{{11}}') THEN 'digits_11'
       WHEN regexp_full_match({_T}, '[0-9]{{5}}-[0-9]{{4}}-[0-9]{{2}}') THEN 'dashed_5_4_2'
       WHEN regexp_full_match({_T}, '[0-9]{{4}}-[0-9]{{4}}-[0-9]{{2}}') THEN 'dashed_4_4_2'
       WHEN regexp_full_match({_T}, '[0-9]{{5}}-[0-9]{{3}}-[0-9]{{2}}') THEN 'dashed_5_3_2'
       WHEN regexp_full_match({_T}, '[0-9]{{5}}-[0-9]{{4}}-[0-9]') THEN 'dashed_5_4_1'
       WHEN regexp_full_match({_T}, '[0-9]{{1,10}}') THEN 'short_digits' ELSE 'other' END AS ndc_format,
  CAST(count(*) AS BIGINT) AS fills, CAST(count(*) FILTER (WHERE NDC <> {_T}) AS BIGINT) AS padded_fills
FROM pharmacy_claims GROUP BY 1, 2"""


def _pid_sql(table: str) -> str:
    return f"""SELECT '{table}' AS table_name, CAST(Received_At AS DATE) AS received_date, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE Patient_ID IS NULL) AS BIGINT) AS null_ids,
  CAST(count(*) FILTER (WHERE Patient_ID = '') AS BIGINT) AS empty_ids,
  CAST(count(*) FILTER (WHERE Patient_ID <> '' AND {strip_sql('Patient_ID')} <> Patient_ID) AS BIGINT) AS padded_ids
FROM {table} GROUP BY 1, 2"""


PATIENT_ID_QUALITY_SQL = f"{_pid_sql('medical_claims')} UNION ALL {_pid_sql('pharmacy_claims')}"
