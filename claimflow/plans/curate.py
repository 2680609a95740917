"""The cleaning layers: drop incomplete rows, standardise formats, reject invalid rows, store marts.

Order of the described flow: blank values become NULL and incomplete rows are
dropped, every value is put in its accepted type and format, invalid rows are
rejected with a reason (quarantined, not lost), and the rest is stored as one
curated row per claim in a Parquet mart. Every step is a projection or filter
except the final one-row-per-claim aggregate, which is a partial plus final
hash aggregate on the standardised columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions import (
    blank_to_null,
    clean_ndc,
    is_ndc11,
    parse_amount,
    parse_claim_date,
    parse_days_supply,
    parse_quantity,
    std_diagnosis,
    std_text,
)
from claimflow.operators.reshape import computed_once
from claimflow.plans.sql_text import REJECT_MEDICAL_SQL, REJECT_PHARMACY_SQL, STD_MEDICAL_SQL, STD_PHARMACY_SQL, blank_sql
from claimflow.session import work_dir
from claimflow.sources import tables
from claimflow.sources.files import write_parquet

# Latest acceptable service or fill date: later dates are rejected as future dates.
AS_OF = dt.date(2017, 12, 31)

MEDICAL_REQUIRED = ["Patient_ID", "Diagnosis_Code_1", "Service_Date", "Amount_Paid", "Amount_Billed"]
PHARMACY_REQUIRED = ["Patient_ID", "NDC", "Fill_Date"]
MEDICAL_STD_COLUMNS = tables.MEDICAL_COLUMNS[:-1]
PHARMACY_STD_COLUMNS = tables.PHARMACY_COLUMNS[:-1]


def drop_null_rows(df: DataFrame, required: list[str]) -> DataFrame:
    """Blank text (NULL, empty, only white space) becomes NULL; rows lacking a required value are dropped.

    Non-blank values are not trimmed.
    """
    text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    cleaned = df.select([blank_to_null(c).alias(c) if c in text_cols else F.col(c) for c in df.columns])
    return cleaned.na.drop(how="any", subset=required)


def standardize_medical(medical: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Medical claims in their accepted types: trimmed text, upper-cased codes without dots, dates, decimals.

    ``keep`` names extra columns passed through unchanged at the end.
    """
    return medical.select(
        std_text("Patient_ID").alias("Patient_ID"),
        *[std_diagnosis(c).alias(c) for c in tables.DIAGNOSIS_SLOTS],
        parse_claim_date("Service_Date").alias("Service_Date"),
        parse_amount("Amount_Paid").alias("Amount_Paid"),
        parse_amount("Amount_Billed").alias("Amount_Billed"),
        F.col("Received_At"),
        *keep,
    )


def standardize_pharmacy(pharmacy: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Pharmacy fills in their accepted types: cleaned 11-character codes, dates, numbers, upper-cased names.

    ``keep`` names extra columns passed through unchanged at the end.
    """
    return pharmacy.select(
        std_text("Patient_ID").alias("Patient_ID"),
        clean_ndc(std_text("NDC")).alias("NDC"),
        parse_claim_date("Fill_Date").alias("Fill_Date"),
        parse_quantity("Quantity").alias("Quantity"),
        parse_days_supply("Days_Supply").alias("Days_Supply"),
        F.upper(std_text("Drug_Name")).alias("Drug_Name"),
        F.col("Pharmacy_ID"),
        parse_amount("Amount_Paid").alias("Amount_Paid"),
        F.col("Received_At"),
        *keep,
    )


def _any_null(cols: list[str]):
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def reject_invalid_medical(medical: DataFrame, as_of: dt.date = AS_OF, keep: list[str] = ()) -> DataFrame:
    """Standardised medical claims with ``reason`` (missing_field, future_date or NULL) and ``valid``."""
    std = standardize_medical(medical, keep)
    reason = F.when(_any_null(MEDICAL_REQUIRED), F.lit("missing_field")).when(
        F.col("Service_Date") > F.lit(as_of), F.lit("future_date")
    )
    return std.withColumn("reason", reason).select(*std.columns, F.col("reason").isNull().alias("valid"), "reason")


def reject_invalid_pharmacy(pharmacy: DataFrame, as_of: dt.date = AS_OF, keep: list[str] = ()) -> DataFrame:
    """Standardised fills with ``reason`` (missing_field, bad_ndc, future_date or NULL) and ``valid``."""
    std = standardize_pharmacy(pharmacy, keep)
    reason = (
        F.when(_any_null(PHARMACY_REQUIRED), F.lit("missing_field"))
        .when(~is_ndc11("NDC"), F.lit("bad_ndc"))
        .when(F.col("Fill_Date") > F.lit(as_of), F.lit("future_date"))
    )
    return std.withColumn("reason", reason).select(*std.columns, F.col("reason").isNull().alias("valid"), "reason")


def one_row_per_claim(valid: DataFrame, columns: list[str]) -> DataFrame:
    return valid.groupBy(*columns).agg(F.min("Received_At").alias("Received_At")).select(*columns, "Received_At")


def curate_medical(medical: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """One curated row per distinct standardised valid claim, with its earliest arrival."""
    checked = computed_once(reject_invalid_medical(medical, as_of))
    return one_row_per_claim(checked.where("valid"), MEDICAL_STD_COLUMNS)


def curate_pharmacy(pharmacy: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """One curated row per distinct standardised valid fill, with its earliest arrival."""
    checked = computed_once(reject_invalid_pharmacy(pharmacy, as_of))
    return one_row_per_claim(checked.where("valid"), PHARMACY_STD_COLUMNS)


def split_layers(checked: DataFrame, path: str) -> tuple[str, str]:
    """Write checked rows once, partitioned by validity: valid rows form the clean layer, rejected rows
    (with their reason) the quarantine. Returns (clean_path, quarantine_path).

    One pass standardises and checks every row; together the two layers hold
    every input row exactly once. A rerun replaces both.
    """
    checked.write.mode("overwrite").partitionBy("valid").parquet(path)
    return f"{path}/valid=true", f"{path}/valid=false"


def read_layers(spark: SparkSession, checked: DataFrame, path: str) -> DataFrame:
    """Both layers written by ``split_layers`` from ``checked``, read back with its schema.

    The schema is given rather than inferred, so ``valid`` comes back as a boolean (partition
    inference would make it a string) and a folder where no row landed reads as empty.
    A filter on ``valid`` prunes to one layer's files.
    """
    return spark.read.schema(checked.schema).parquet(path).select(*checked.columns)


def curate_job(checked: DataFrame, std_columns: list[str], out_dir: str) -> str:
    """Quarantine rejected rows, keep the clean layer and store the curated mart; a rerun replaces all three.

    Returns the mart path.
    """
    layers = f"{out_dir}/layers"
    split_layers(checked, layers)
    clean = read_layers(checked.sparkSession, checked, layers).where("valid")
    mart = f"{out_dir}/mart"
    write_parquet(one_row_per_claim(clean, std_columns), mart)
    return mart


def monthly_claim_totals(curated_medical: DataFrame, curated_pharmacy: DataFrame) -> DataFrame:
    """Per claim type and month of service or fill: claims, patients and exact paid and billed sums."""
    med = curated_medical.select(
        F.lit("medical").alias("claim_type"),
        F.trunc("Service_Date", "month").alias("month"),
        "Patient_ID",
        "Amount_Paid",
        "Amount_Billed",
    )
    rx = curated_pharmacy.select(
        F.lit("pharmacy").alias("claim_type"),
        F.trunc("Fill_Date", "month").alias("month"),
        "Patient_ID",
        "Amount_Paid",
        F.lit(None).cast("decimal(12,2)").alias("Amount_Billed"),
    )
    return (
        med.unionByName(rx)
        .groupBy("claim_type", "month")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.count_distinct("Patient_ID").alias("patients"),
            F.sum("Amount_Paid").cast("decimal(22,2)").alias("amount_paid"),
            F.sum("Amount_Billed").cast("decimal(22,2)").alias("amount_billed"),
        )
    )


# ---------------------------------------------------------------------------
# Jobs over a tables folder
# ---------------------------------------------------------------------------


def run_drop_null_rows(spark: SparkSession, root: str) -> DataFrame:
    return drop_null_rows(tables.medical(spark, root), MEDICAL_REQUIRED)


def run_standardize_medical_formats(spark: SparkSession, root: str) -> DataFrame:
    return standardize_medical(tables.medical(spark, root))


def run_standardize_pharmacy_formats(spark: SparkSession, root: str) -> DataFrame:
    return standardize_pharmacy(tables.pharmacy(spark, root))


def run_reject_invalid_medical(spark: SparkSession, root: str) -> DataFrame:
    """Split into the clean layer and quarantine, then return both layers read back, with valid and reason."""
    checked = reject_invalid_medical(tables.medical(spark, root))
    path = work_dir(spark, "reject-medical")
    split_layers(checked, path)
    return read_layers(spark, checked, path)


def run_reject_invalid_pharmacy(spark: SparkSession, root: str) -> DataFrame:
    checked = reject_invalid_pharmacy(tables.pharmacy(spark, root))
    path = work_dir(spark, "reject-pharmacy")
    split_layers(checked, path)
    return read_layers(spark, checked, path)


def run_curate_medical_claims(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "curate-medical")
    mart = curate_job(reject_invalid_medical(tables.medical(spark, root)), MEDICAL_STD_COLUMNS, out)
    return spark.read.parquet(mart)


def run_curate_pharmacy_claims(spark: SparkSession, root: str) -> DataFrame:
    out = work_dir(spark, "curate-pharmacy")
    mart = curate_job(reject_invalid_pharmacy(tables.pharmacy(spark, root)), PHARMACY_STD_COLUMNS, out)
    return spark.read.parquet(mart)


def run_monthly_claim_totals(spark: SparkSession, root: str) -> DataFrame:
    return monthly_claim_totals(
        curate_medical(tables.medical(spark, root)), curate_pharmacy(tables.pharmacy(spark, root))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

DROP_NULL_ROWS_SQL = f"""SELECT {', '.join(
    f"CASE WHEN {blank_sql(c)} THEN NULL ELSE {c} END AS {c}" for c in tables.MEDICAL_COLUMNS[:-1])}, Received_At
FROM medical_claims WHERE NOT ({' OR '.join(blank_sql(c) for c in MEDICAL_REQUIRED)})"""

STANDARDIZE_MEDICAL_SQL = STD_MEDICAL_SQL
STANDARDIZE_PHARMACY_SQL = STD_PHARMACY_SQL
REJECT_INVALID_MEDICAL_SQL = REJECT_MEDICAL_SQL
REJECT_INVALID_PHARMACY_SQL = REJECT_PHARMACY_SQL

CURATE_MEDICAL_SQL = f"""SELECT {', '.join(MEDICAL_STD_COLUMNS)}, min(Received_At) AS Received_At
FROM ({REJECT_MEDICAL_SQL}) WHERE valid GROUP BY ALL"""

CURATE_PHARMACY_SQL = f"""SELECT {', '.join(PHARMACY_STD_COLUMNS)}, min(Received_At) AS Received_At
FROM ({REJECT_PHARMACY_SQL}) WHERE valid GROUP BY ALL"""

MONTHLY_CLAIM_TOTALS_SQL = f"""WITH m AS ({CURATE_MEDICAL_SQL}), p AS ({CURATE_PHARMACY_SQL})
SELECT 'medical' AS claim_type, CAST(date_trunc('month', Service_Date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS claims, CAST(count(DISTINCT Patient_ID) AS BIGINT) AS patients,
       CAST(sum(Amount_Paid) AS DECIMAL(22,2)) AS amount_paid, CAST(sum(Amount_Billed) AS DECIMAL(22,2)) AS amount_billed
FROM m GROUP BY 1, 2
UNION ALL
SELECT 'pharmacy', CAST(date_trunc('month', Fill_Date) AS DATE), CAST(count(*) AS BIGINT),
       CAST(count(DISTINCT Patient_ID) AS BIGINT), CAST(sum(Amount_Paid) AS DECIMAL(22,2)), NULL
FROM p GROUP BY 1, 2"""
