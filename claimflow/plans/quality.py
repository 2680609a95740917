"""Quality gates, staging, row-count reconciliation and layer metrics.

A gate checks the exact rows it publishes: the candidate rows are first written
to a staging copy, the checks run over that copy, and only when every check
passes (and there is at least one row) is the copy published to the next layer.
On failure nothing is published and the earlier published table stays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from claimflow.functions import clean_ndc
from claimflow.operators import checks
from claimflow.operators.reshape import dedup_rows
from claimflow.plans import cohort, curate
from claimflow.plans.sql_text import (
    COHORT_CTES,
    REJECT_MEDICAL_SQL,
    REJECT_PHARMACY_SQL,
    amount_sql,
    blank_sql,
    clean_ndc_sql,
    date_sql,
    is_ndc11_sql,
)
from claimflow.session import work_dir
from claimflow.sources import tables
from claimflow.sources.files import publish, write_parquet

# ---------------------------------------------------------------------------
# Gates
# ---------------------------------------------------------------------------

def medical_gate_checks() -> dict:
    """Failure conditions of the medical gate, over distinct raw medical rows."""
    return {
        "required_fields": checks.required_fields_failure(curate.MEDICAL_REQUIRED),
        "valid_date": checks.date_failure("Service_Date"),
        "billed_ge_paid": checks.billed_vs_paid_failure("Amount_Billed", "Amount_Paid"),
    }


def pharmacy_gate_checks(raw_ndc: str = "_raw_NDC") -> dict:
    """Failure conditions of the pharmacy gate, over distinct fills with NDC cleaned and the raw code kept."""
    return {
        "required_fields": checks.required_fields_failure(["Patient_ID", raw_ndc, "Fill_Date"]),
        "valid_date": checks.date_failure("Fill_Date"),
        "ndc_11_digits": checks.ndc_digits_failure("NDC"),
    }


def gate_report(rows: DataFrame, failures: dict) -> list[tuple[str, int, int]]:
    """Run the fused checks plus not_empty and the overall gate; returns report tuples."""
    totals = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in failures.items()],
    ).first()
    n = int(totals["rows"])
    out = [("not_empty", n, 0 if n > 0 else 1)]
    out += [(name, n, int(totals[name])) for name in failures]
    failing = sum(1 for _, _, f in out if f > 0)
    out.append(("gate", len(out), failing))
    return out


def quality_gate(
    spark: SparkSession,
    candidate: DataFrame,
    failures: dict,
    publish_path: str,
    staging_path: str,
    report_path: str | None = None,
    run_id: str = "run",
    publish_columns: list[str] | None = None,
) -> DataFrame:
    """Stage, check and conditionally publish ``candidate``; returns the report.

    The published table is read with ``read_published``; until a new version is complete, and
    whenever a check fails, that is the earlier one.

    ``publish_columns`` selects what is published from the staged rows (helper
    columns used only by the checks can be left out).
    """
    write_parquet(candidate, staging_path)
    staged = spark.read.parquet(staging_path)
    rows = checks.report(spark, gate_report(staged, failures))
    passed = rows.where("check = 'gate'").first()["passed"]
    if passed:
        publish(staged.select(*(publish_columns or staged.columns)), publish_path)
    if report_path:
        (
            rows.withColumn("run_id", F.lit(run_id))
            .withColumn("published", F.lit(bool(passed)))
            .write.mode("overwrite")
            .partitionBy("run_id")
            .parquet(report_path)
        )
    return rows


def medical_gate_input(medical: DataFrame) -> DataFrame:
    return dedup_rows(medical)


def pharmacy_gate_input(pharmacy: DataFrame) -> DataFrame:
    """Distinct fills with NDC cleaned; the raw code rides along for the required-field check."""
    return dedup_rows(pharmacy).select(
        *[clean_ndc("NDC").alias("NDC") if c == "NDC" else F.col(c) for c in pharmacy.columns],
        F.col("NDC").alias("_raw_NDC"),
    )


def run_medical_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "medical-gate")
    return quality_gate(
        spark, medical_gate_input(tables.medical(spark, root)), medical_gate_checks(),
        f"{out}/published", f"{out}/staging", f"{out}/reports",
    )


def run_pharmacy_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "pharmacy-gate")
    pharmacy = tables.pharmacy(spark, root)
    return quality_gate(
        spark, pharmacy_gate_input(pharmacy), pharmacy_gate_checks(),
        f"{out}/published", f"{out}/staging", f"{out}/reports", publish_columns=pharmacy.columns,
    )


# ---------------------------------------------------------------------------
# Single checks over the tables
# ---------------------------------------------------------------------------


def run_check_dates(spark: SparkSession, root: str) -> DataFrame:
    med = checks.check_dates(dedup_rows(tables.medical(spark, root)), "Service_Date", "medical_claims.Service_Date")
    rx = checks.check_dates(dedup_rows(tables.pharmacy(spark, root)), "Fill_Date", "pharmacy_claims.Fill_Date")
    return med.unionByName(rx)


def run_check_ndc_digits(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_ndc_digits(cohort.clean_fills(dedup_rows(tables.pharmacy(spark, root))))


def run_check_billed_vs_paid(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_billed_vs_paid(dedup_rows(tables.medical(spark, root)))


def audit_ndc_formats(fills: DataFrame, offenders_path: str) -> DataFrame:
    """The format report of cleaned drug codes; the rows that fail it are written to ``offenders_path``."""
    write_parquet(checks.ndc_format_offenders(fills), offenders_path)
    return checks.ndc_format_audit(fills)


def run_ndc_format_audit(spark: SparkSession, root: str) -> DataFrame:
    fills = cohort.clean_fills(dedup_rows(tables.pharmacy(spark, root)))
    return audit_ndc_formats(fills, f"{work_dir(spark, 'ndc-audit')}/offenders")


def cohort_output_audit(drugs: DataFrame) -> DataFrame:
    """The format report over all cohort pairs, from the number of pairs of each drug (``NDC, pairs``)."""
    wrong = F.col("NDC").isNull() | (F.length("NDC") != 11)
    dashed = F.coalesce(F.contains("NDC", F.lit("-")), F.lit(False))

    def pairs_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("pairs"))), F.lit(0)).cast("bigint")

    return drugs.agg(
        pairs_where(F.lit(True)).alias("rows"), pairs_where(wrong).alias("wrong_length"), pairs_where(dashed).alias("with_dash")
    ).withColumn("passed", (F.col("wrong_length") == 0) & (F.col("with_dash") == 0))


def run_cohort_output_audit(spark: SparkSession, root: str) -> DataFrame:
    return cohort_output_audit(cohort.run_cohort_drug_summary(spark, root))


# ---------------------------------------------------------------------------
# Staging and reconciliation
# ---------------------------------------------------------------------------

# Run id used when the tables are staged as one run.
DEFAULT_RUN_ID = "r20170101"


def stage_raw(sources: dict[str, DataFrame], run_id: str) -> DataFrame:
    """All source rows unchanged, unioned by column name, tagged with source and run_id."""
    staged = None
    for name, df in sources.items():
        tagged = df.withColumn("source", F.lit(name))
        staged = tagged if staged is None else staged.unionByName(tagged, allowMissingColumns=True)
    columns = [c for c in staged.columns if c != "source"]
    return staged.select(*columns, "source", F.lit(run_id).alias("run_id"))


def write_staged(staged: DataFrame, path: str) -> None:
    """Write staged rows partitioned by run_id, replacing only the runs being written.

    Dynamic partition overwrite writes to a hidden staging folder and moves whole
    partitions in at commit, so a stopped run leaves no partial partition
    visible and a rerun of a run id replaces only that partition.
    """
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(path)
    )


def run_stage_raw_claims(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "staging")
    staged = stage_raw(
        {tables.MEDICAL: tables.medical(spark, root), tables.PHARMACY: tables.pharmacy(spark, root)}, DEFAULT_RUN_ID
    )
    write_staged(staged, out)
    back = spark.read.parquet(out).where(F.col("run_id") == DEFAULT_RUN_ID)
    return back.select(*staged.columns)


def run_check_row_counts(spark: SparkSession, root: str) -> DataFrame:
    sources = {tables.MEDICAL: tables.medical(spark, root), tables.PHARMACY: tables.pharmacy(spark, root)}
    out = work_dir(spark, "staging")
    write_staged(stage_raw(sources, DEFAULT_RUN_ID), out)
    staged = spark.read.parquet(out).where(F.col("run_id") == DEFAULT_RUN_ID)
    return checks.check_row_counts(sources, staged)


# ---------------------------------------------------------------------------
# Layer metrics
# ---------------------------------------------------------------------------

METRICS_SCHEMA = StructType(
    [StructField("table_name", StringType()), StructField("layer", StringType()), StructField("row_count", LongType())]
)


def layer_counts(raw: DataFrame, checker, std_columns: list[str]) -> dict[str, int]:
    """Row counts of the raw, deduplicated, valid, rejected and curated layers of one table.

    Two passes: one aggregate over the distinct rows (carrying each row's copy
    count) gives the first four counts; one more gives the curated count.
    """
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    checked = checker(copies, keep=["_copies"])
    totals = checked.agg(
        F.sum("_copies").alias("raw"),
        F.count(F.lit(1)).alias("deduplicated"),
        F.count_if("valid").alias("valid"),
        F.count_if(~F.col("valid")).alias("rejected"),
    ).first()
    curated = checked.where("valid").select(*std_columns).distinct().count()
    return {
        "raw": int(totals["raw"] or 0),
        "deduplicated": int(totals["deduplicated"]),
        "valid": int(totals["valid"]),
        "rejected": int(totals["rejected"]),
        "curated": int(curated),
    }


def layer_metrics(spark: SparkSession, medical: DataFrame, pharmacy: DataFrame,
                  as_of: dt.date = curate.AS_OF) -> DataFrame:
    """Row counts per table and layer of the cleaning flow."""
    rows = []
    for name, raw, checker, cols in [
        (tables.MEDICAL, medical, curate.reject_invalid_medical, curate.MEDICAL_STD_COLUMNS),
        (tables.PHARMACY, pharmacy, curate.reject_invalid_pharmacy, curate.PHARMACY_STD_COLUMNS),
    ]:
        counts = layer_counts(raw, lambda df, keep, c=checker: c(df, as_of, keep=keep), cols)
        rows += [(name, layer, n) for layer, n in counts.items()]
    return spark.createDataFrame(rows, METRICS_SCHEMA)


def append_metrics(metrics: DataFrame, path: str, run_id: str) -> None:
    """Add a run's counts to the metrics table; rerunning a run id replaces that run's rows."""
    (
        metrics.withColumn("recorded_at", F.current_timestamp())
        .withColumn("run_id", F.lit(run_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(path)
    )


def run_layer_metrics(spark: SparkSession, root: str) -> DataFrame:
    metrics = layer_metrics(spark, tables.medical(spark, root), tables.pharmacy(spark, root))
    out = work_dir(spark, "layer-metrics")
    append_metrics(metrics, out, DEFAULT_RUN_ID)
    return spark.read.parquet(out).where(F.col("run_id") == DEFAULT_RUN_ID).select("table_name", "layer", "row_count")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_DM = "(SELECT DISTINCT * FROM medical_claims)"


def _with_passed(sql: str) -> str:
    return f'SELECT "check", checked, failed, failed = 0 AS passed FROM ({sql})'


def _audit_passed(sql: str) -> str:
    return f"SELECT *, wrong_length = 0 AND with_dash = 0 AS passed FROM ({sql})"

_DP = "(SELECT DISTINCT * FROM pharmacy_claims)"

CHECK_DATES_SQL = _with_passed(f"""
SELECT 'valid_date:medical_claims.Service_Date' AS "check", CAST(count(*) AS BIGINT) AS checked,
       CAST(count(*) FILTER (WHERE {date_sql('Service_Date')} IS NULL) AS BIGINT) AS failed FROM {_DM}
UNION ALL
SELECT 'valid_date:pharmacy_claims.Fill_Date', CAST(count(*) AS BIGINT),
       CAST(count(*) FILTER (WHERE {date_sql('Fill_Date')} IS NULL) AS BIGINT) FROM {_DP}""")

CHECK_NDC_DIGITS_SQL = _with_passed(f"""SELECT 'ndc_11_digits' AS "check", CAST(count(*) AS BIGINT) AS checked,
  CAST(count(*) FILTER (WHERE NOT {is_ndc11_sql(clean_ndc_sql('NDC'))}) AS BIGINT) AS failed FROM {_DP}""")

CHECK_BILLED_VS_PAID_SQL = _with_passed(f"""SELECT 'billed_ge_paid' AS "check", CAST(count(*) AS BIGINT) AS checked,
  CAST(count(*) FILTER (WHERE {amount_sql('Amount_Billed')} IS NULL OR {amount_sql('Amount_Paid')} IS NULL
                        OR {amount_sql('Amount_Paid')} > {amount_sql('Amount_Billed')}) AS BIGINT) AS failed
FROM {_DM}""")

NDC_FORMAT_AUDIT_SQL = _audit_passed(f"""SELECT CAST(count(*) AS BIGINT) AS checked,
  CAST(count(*) FILTER (WHERE n IS NULL OR length(n) <> 11) AS BIGINT) AS wrong_length,
  CAST(count(*) FILTER (WHERE n LIKE '%-%') AS BIGINT) AS with_dash
FROM (SELECT {clean_ndc_sql('NDC')} AS n FROM {_DP})""")

COHORT_OUTPUT_AUDIT_SQL = _audit_passed(f"""WITH {COHORT_CTES}, pairs AS (
  SELECT d.NDC AS n FROM cond_p c JOIN drug_p d ON c.Patient_ID = d.Patient_ID)
SELECT CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE n IS NULL OR length(n) <> 11) AS BIGINT) AS wrong_length,
  CAST(count(*) FILTER (WHERE n LIKE '%-%') AS BIGINT) AS with_dash FROM pairs""")

MEDICAL_QUALITY_GATE_SQL = _with_passed(f"""WITH t AS (SELECT
  count(*) AS n,
  count(*) FILTER (WHERE {' OR '.join(blank_sql(c) for c in curate.MEDICAL_REQUIRED)}) AS req,
  count(*) FILTER (WHERE {date_sql('Service_Date')} IS NULL) AS dt,
  count(*) FILTER (WHERE {amount_sql('Amount_Billed')} IS NULL OR {amount_sql('Amount_Paid')} IS NULL
                   OR {amount_sql('Amount_Paid')} > {amount_sql('Amount_Billed')}) AS bp
  FROM {_DM})
SELECT * FROM (
  SELECT 'not_empty' AS "check", n AS checked, CASE WHEN n = 0 THEN 1 ELSE 0 END AS failed FROM t
  UNION ALL SELECT 'required_fields', n, req FROM t
  UNION ALL SELECT 'valid_date', n, dt FROM t
  UNION ALL SELECT 'billed_ge_paid', n, bp FROM t
  UNION ALL SELECT 'gate', 4, (n = 0)::INT + (req > 0)::INT + (dt > 0)::INT + (bp > 0)::INT FROM t)""")

PHARMACY_QUALITY_GATE_SQL = _with_passed(f"""WITH t AS (SELECT
  count(*) AS n,
  count(*) FILTER (WHERE {' OR '.join(blank_sql(c) for c in ['Patient_ID', 'NDC', 'Fill_Date'])}) AS req,
  count(*) FILTER (WHERE {date_sql('Fill_Date')} IS NULL) AS dt,
  count(*) FILTER (WHERE NOT {is_ndc11_sql(clean_ndc_sql('NDC'))}) AS nd
  FROM {_DP})
SELECT * FROM (
  SELECT 'not_empty' AS "check", n AS checked, CASE WHEN n = 0 THEN 1 ELSE 0 END AS failed FROM t
  UNION ALL SELECT 'required_fields', n, req FROM t
  UNION ALL SELECT 'valid_date', n, dt FROM t
  UNION ALL SELECT 'ndc_11_digits', n, nd FROM t
  UNION ALL SELECT 'gate', 4, (n = 0)::INT + (req > 0)::INT + (dt > 0)::INT + (nd > 0)::INT FROM t)""")

STAGE_RAW_CLAIMS_SQL = f"""SELECT Patient_ID, Diagnosis_Code_1, Diagnosis_Code_2, Diagnosis_Code_3, Diagnosis_Code_4,
  Service_Date, Amount_Paid, Amount_Billed, Received_At, NULL AS NDC, NULL AS Fill_Date, NULL AS Quantity,
  NULL AS Days_Supply, NULL AS Drug_Name, NULL AS Pharmacy_ID, 'medical_claims' AS source, '{DEFAULT_RUN_ID}' AS run_id
FROM medical_claims
UNION ALL
SELECT Patient_ID, NULL, NULL, NULL, NULL, NULL, Amount_Paid, NULL, Received_At, NDC, Fill_Date, Quantity,
  Days_Supply, Drug_Name, Pharmacy_ID, 'pharmacy_claims', '{DEFAULT_RUN_ID}' FROM pharmacy_claims"""

CHECK_ROW_COUNTS_SQL = _with_passed("""SELECT 'row_count:medical_claims' AS "check", CAST(count(*) AS BIGINT) AS checked,
  CAST(0 AS BIGINT) AS failed FROM medical_claims
UNION ALL SELECT 'row_count:pharmacy_claims', CAST(count(*) AS BIGINT), CAST(0 AS BIGINT) FROM pharmacy_claims""")

LAYER_METRICS_SQL = f"""
SELECT 'medical_claims' AS table_name, 'raw' AS layer, CAST(count(*) AS BIGINT) AS row_count FROM medical_claims
UNION ALL SELECT 'medical_claims', 'deduplicated', count(*) FROM {_DM}
UNION ALL SELECT 'medical_claims', 'valid', count(*) FILTER (WHERE valid)
  FROM ({REJECT_MEDICAL_SQL.replace('FROM medical_claims', 'FROM ' + _DM)})
UNION ALL SELECT 'medical_claims', 'rejected', count(*) FILTER (WHERE NOT valid)
  FROM ({REJECT_MEDICAL_SQL.replace('FROM medical_claims', 'FROM ' + _DM)})
UNION ALL SELECT 'medical_claims', 'curated', count(*) FROM ({curate.CURATE_MEDICAL_SQL})
UNION ALL SELECT 'pharmacy_claims', 'raw', count(*) FROM pharmacy_claims
UNION ALL SELECT 'pharmacy_claims', 'deduplicated', count(*) FROM {_DP}
UNION ALL SELECT 'pharmacy_claims', 'valid', count(*) FILTER (WHERE valid)
  FROM ({REJECT_PHARMACY_SQL.replace('FROM pharmacy_claims', 'FROM ' + _DP)})
UNION ALL SELECT 'pharmacy_claims', 'rejected', count(*) FILTER (WHERE NOT valid)
  FROM ({REJECT_PHARMACY_SQL.replace('FROM pharmacy_claims', 'FROM ' + _DP)})
UNION ALL SELECT 'pharmacy_claims', 'curated', count(*) FROM ({curate.CURATE_PHARMACY_SQL})"""
