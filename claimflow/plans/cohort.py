"""The cohort: claims for a listed diagnosis paired with the same patient's fills of a listed drug.

The job, step by step:

1. Medical claims lose exact repeats and are unpivoted into one line per
   diagnosis slot (NULL and empty slots included); equal lines count once.
2. Condition lines are the lines whose code is on the diagnosis list, matched
   exactly: case and padding count.
3. Pharmacy fills lose exact repeats *before* their drug code is cleaned, so a
   fill resent with another spelling survives. Each fill joins every distinct
   raw row of the drug list with the same cleaned code, so a drug listed in two
   spellings yields its fills twice.
4. Cohort pairs join condition lines to drug fills on the patient, many to many;
   NULL and empty patient IDs never match.

Plan notes. Both code lists are tiny and are broadcast after a bounded count.
Filtering by the lists happens before de-duplication (a filter on row values
commutes with DISTINCT), so only listed rows are shuffled. The drug list's
spelling count rides along as a column and multiplies rows only after the
patient join. The patient join is salted for hot patients. Summaries aggregate
each side per patient first and never build the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.functions import clean_ndc, parse_claim_date, parse_days_supply, proper_ndc, strip_ws
from claimflow.operators.joins import broadcast_if_small, salted_join
from claimflow.operators.reshape import dedup_rows, sort_by_patient, stringify_columns, unpivot_slots
from claimflow.plans.sql_text import COHORT_CTES, clean_ndc_sql, date_sql, days_supply_sql, strip_sql
from claimflow.session import materialize
from claimflow.sources import tables

LINE_COLUMNS = ["Patient_ID", "Diagnosis_Code", "Service_Date", "Med_Amount_Paid", "Med_Amount_Billed"]

# Code lists are expected to hold hundreds of rows; this bounds what is broadcast.
LIST_MAX_ROWS = 1_000_000


# ---------------------------------------------------------------------------
# Medical side
# ---------------------------------------------------------------------------


def _raw_lines(medical: DataFrame, drop_empty: bool = False) -> DataFrame:
    long = unpivot_slots(
        medical,
        ["Patient_ID", "Service_Date", "Amount_Paid", "Amount_Billed"],
        tables.DIAGNOSIS_SLOTS,
        "Diagnosis_Code",
        drop_empty=drop_empty,
    )
    return long.select(
        "Patient_ID",
        "Diagnosis_Code",
        "Service_Date",
        F.col("Amount_Paid").alias("Med_Amount_Paid"),
        F.col("Amount_Billed").alias("Med_Amount_Billed"),
    )


def medical_lines(medical: DataFrame, *, drop_empty: bool = False) -> DataFrame:
    """Distinct medical lines: one per claim and diagnosis slot, values unchanged.

    DISTINCT(UNPIVOT(DISTINCT(claims))) equals DISTINCT(UNPIVOT(claims)) because
    the lines drop Received_At and a line's multiplicity is discarded, so one
    aggregate suffices.
    """
    return dedup_rows(_raw_lines(medical, drop_empty))


def condition_lines(medical: DataFrame, diagnosis_list: DataFrame, *, trim_keys: bool = False) -> DataFrame:
    """Distinct medical lines whose code is on the diagnosis list.

    The match is exact unless ``trim_keys``, which compares both sides trimmed
    and upper-cased. The list's own column is not returned.
    """
    lines = _raw_lines(medical)
    if trim_keys:
        codes = diagnosis_list.select(F.upper(strip_ws("diagnosis_code")).alias("_code")).distinct()
        key = F.upper(strip_ws("Diagnosis_Code"))
    else:
        codes = diagnosis_list.select(F.col("diagnosis_code").alias("_code")).distinct()
        key = F.col("Diagnosis_Code")
    codes = broadcast_if_small(codes, LIST_MAX_ROWS)
    kept = lines.join(codes, key == codes["_code"], "left_semi")
    return dedup_rows(kept)


# ---------------------------------------------------------------------------
# Pharmacy side
# ---------------------------------------------------------------------------


def clean_fills(pharmacy: DataFrame) -> DataFrame:
    """Every fill with NDC replaced by its cleaned form; all else unchanged."""
    return pharmacy.withColumn("NDC", clean_ndc("NDC"))


def ndc_list_clean(ndc_list: DataFrame) -> DataFrame:
    """Distinct raw list values, each cleaned; a code listed in two spellings appears twice."""
    return ndc_list.select("ndc").distinct().select(clean_ndc("ndc").alias("ndc"))


def listed_spellings(ndc_list: DataFrame) -> DataFrame:
    """Cleaned list codes with the number of distinct raw list values that clean to each."""
    return (
        ndc_list.select("ndc")
        .distinct()
        .groupBy(clean_ndc("ndc").alias("_list_ndc"))
        .agg(F.count(F.lit(1)).alias("_spellings"))
    )


def _listed_fills(pharmacy: DataFrame, ndc_list: DataFrame) -> DataFrame:
    """Distinct raw fills of a listed drug, NDC cleaned, with the list spelling count."""
    spellings = broadcast_if_small(listed_spellings(ndc_list), LIST_MAX_ROWS)
    listed = pharmacy.join(spellings, clean_ndc("NDC") == spellings["_list_ndc"], "left_semi")
    distinct_fills = dedup_rows(listed)
    return (
        distinct_fills.join(spellings, clean_ndc(distinct_fills["NDC"]) == spellings["_list_ndc"], "inner")
        .withColumn("NDC", F.col("_list_ndc"))
        .drop("_list_ndc")
    )


def drug_fills(pharmacy: DataFrame, ndc_list: DataFrame) -> DataFrame:
    """Distinct fills (repeats removed before cleaning) joined to every list spelling of their drug."""
    fills = _listed_fills(pharmacy, ndc_list)
    return fills.select(
        *[F.col(c) for c in pharmacy.columns],
        F.explode(F.sequence(F.lit(1), F.col("_spellings"))).alias("_copy"),
    ).drop("_copy")


def drug_fills_clean_dedup(pharmacy: DataFrame, ndc_list: DataFrame) -> DataFrame:
    """Listed fills with repeats removed after cleaning: respelled copies and doubly listed drugs count once."""
    codes = broadcast_if_small(ndc_list_clean(ndc_list).distinct(), LIST_MAX_ROWS)
    cleaned = clean_fills(pharmacy)
    return dedup_rows(cleaned.join(codes, cleaned["NDC"] == codes["ndc"], "left_semi"))


# ---------------------------------------------------------------------------
# The cohort
# ---------------------------------------------------------------------------


def _with_patient(df: DataFrame) -> DataFrame:
    return df.where(F.col("Patient_ID").isNotNull() & (F.col("Patient_ID") != ""))


def cohort_pairs(
    medical: DataFrame, pharmacy: DataFrame, ndc_list: DataFrame, diagnosis_list: DataFrame
) -> DataFrame:
    """One row per condition line and drug fill of the same patient; rows may repeat."""
    cond = _with_patient(condition_lines(medical, diagnosis_list))
    fills = _with_patient(_listed_fills(pharmacy, ndc_list))
    pairs = salted_join(materialize(cond, "condition-lines"), materialize(fills, "cohort-fills"), "Patient_ID")
    return pairs.select(
        *LINE_COLUMNS,
        *[F.col(c) for c in pharmacy.columns if c != "Patient_ID"],
        F.explode(F.sequence(F.lit(1), F.col("_spellings"))).alias("_copy"),
    ).drop("_copy")


def cohort_patients(
    medical: DataFrame, pharmacy: DataFrame, ndc_list: DataFrame, diagnosis_list: DataFrame
) -> DataFrame:
    """Distinct patients with both a listed diagnosis and a fill of a listed drug."""
    codes = broadcast_if_small(diagnosis_list.select(F.col("diagnosis_code").alias("_code")).distinct(), LIST_MAX_ROWS)
    dx_patients = (
        _with_patient(_raw_lines(medical))
        .join(codes, F.col("Diagnosis_Code") == codes["_code"], "left_semi")
        .select("Patient_ID")
        .distinct()
    )
    spellings = broadcast_if_small(listed_spellings(ndc_list), LIST_MAX_ROWS)
    rx_patients = (
        _with_patient(pharmacy)
        .join(spellings, clean_ndc("NDC") == spellings["_list_ndc"], "left_semi")
        .select("Patient_ID")
        .distinct()
    )
    return dx_patients.join(rx_patients, "Patient_ID", "left_semi")


def _patient_sides(medical, pharmacy, ndc_list, diagnosis_list):
    cond = _with_patient(condition_lines(medical, diagnosis_list))
    fills = _with_patient(_listed_fills(pharmacy, ndc_list))
    return cond, fills


def cohort_fanout(
    medical: DataFrame, pharmacy: DataFrame, ndc_list: DataFrame, diagnosis_list: DataFrame
) -> DataFrame:
    """Per patient with both sides: condition lines n, drug rows m and the n x m pairs they make."""
    cond, fills = _patient_sides(medical, pharmacy, ndc_list, diagnosis_list)
    n = cond.groupBy("Patient_ID").agg(F.count(F.lit(1)).alias("condition_rows"))
    m = fills.groupBy("Patient_ID").agg(F.sum("_spellings").cast("bigint").alias("drug_rows"))
    return n.join(m, "Patient_ID").select(
        "Patient_ID", "condition_rows", "drug_rows", (F.col("condition_rows") * F.col("drug_rows")).alias("pairs")
    )


def cohort_patient_summary(
    medical: DataFrame, pharmacy: DataFrame, ndc_list: DataFrame, diagnosis_list: DataFrame
) -> DataFrame:
    """Per cohort patient: distinct listed diagnoses and drugs, and the first dates of each."""
    cond, fills = _patient_sides(medical, pharmacy, ndc_list, diagnosis_list)
    dx = cond.groupBy("Patient_ID").agg(
        F.count_distinct("Diagnosis_Code").alias("diagnoses"),
        F.min(parse_claim_date("Service_Date")).alias("first_service_date"),
    )
    rx = fills.groupBy("Patient_ID").agg(
        F.count_distinct("NDC").alias("drugs"),
        F.min(parse_claim_date("Fill_Date")).alias("first_fill_date"),
    )
    return dx.join(rx, "Patient_ID").select("Patient_ID", "diagnoses", "drugs", "first_service_date", "first_fill_date")


def cohort_drug_summary(
    medical: DataFrame, pharmacy: DataFrame, ndc_list: DataFrame, diagnosis_list: DataFrame
) -> DataFrame:
    """Per listed drug filled by a cohort patient: patients, their fills and the cohort pairs it makes.

    pairs = sum over the drug's fills of (list spellings x the patient's condition lines),
    computed from per-patient counts instead of the pairs themselves.
    """
    cond, fills = _patient_sides(medical, pharmacy, ndc_list, diagnosis_list)
    n = cond.groupBy("Patient_ID").agg(F.count(F.lit(1)).alias("_n"))
    return (
        fills.join(n, "Patient_ID")
        .groupBy("NDC")
        .agg(
            F.count_distinct("Patient_ID").alias("patients"),
            F.count(F.lit(1)).alias("fills"),
            F.sum(F.col("_spellings") * F.col("_n")).cast("bigint").alias("pairs"),
        )
    )


def cohort_diagnosis_summary(
    medical: DataFrame, pharmacy: DataFrame, ndc_list: DataFrame, diagnosis_list: DataFrame
) -> DataFrame:
    """Per listed diagnosis among cohort patients: patients, condition lines and cohort pairs."""
    cond, fills = _patient_sides(medical, pharmacy, ndc_list, diagnosis_list)
    m = fills.groupBy("Patient_ID").agg(F.sum("_spellings").cast("bigint").alias("_m"))
    return (
        cond.join(m, "Patient_ID")
        .groupBy("Diagnosis_Code")
        .agg(
            F.count_distinct("Patient_ID").alias("patients"),
            F.count(F.lit(1)).alias("condition_lines"),
            F.sum("_m").cast("bigint").alias("pairs"),
        )
    )


# Fills up to this many days after the service date pair with a condition line.
FILL_WINDOW_DAYS = 365


def cohort_fill_after_diagnosis(
    medical: DataFrame,
    pharmacy: DataFrame,
    ndc_list: DataFrame,
    diagnosis_list: DataFrame,
    *,
    window_days: int = FILL_WINDOW_DAYS,
) -> DataFrame:
    """Condition lines paired with the same patient's listed fills 0 to ``window_days`` days later.

    Time is cut into buckets of window_days + 1 days. A fill in the window lies
    in the line's bucket or the next one, so each line is offered to two buckets
    and the join runs on (patient, bucket): a range join made an equi-join, with
    hot (patient, bucket) keys salted.
    """
    cond, fills = _patient_sides(medical, pharmacy, ndc_list, diagnosis_list)
    width = window_days + 1
    lines = (
        cond.select("Patient_ID", "Diagnosis_Code", parse_claim_date("Service_Date").alias("Service_Date"))
        .where(F.col("Service_Date").isNotNull())
        .distinct()
        .withColumn("_b0", F.floor(F.unix_date("Service_Date") / width))
        .select(
            "Patient_ID", "Diagnosis_Code", "Service_Date",
            F.explode(F.array(F.col("_b0"), F.col("_b0") + 1)).alias("_bucket"),
        )
    )
    drugs = (
        fills.select("Patient_ID", "NDC", parse_claim_date("Fill_Date").alias("Fill_Date"))
        .where(F.col("Fill_Date").isNotNull())
        .distinct()
        .withColumn("_bucket", F.floor(F.unix_date("Fill_Date") / width))
    )
    joined = salted_join(materialize(lines, "dated-lines"), materialize(drugs, "dated-fills"), ["Patient_ID", "_bucket"])
    days = F.datediff("Fill_Date", "Service_Date")
    return joined.where((days >= 0) & (days <= window_days)).select(
        "Patient_ID", "Diagnosis_Code", "Service_Date", "NDC", "Fill_Date", days.cast("int").alias("days_after")
    )


# ---------------------------------------------------------------------------
# Drug-code studies
# ---------------------------------------------------------------------------


# Adherence is measured over this many days from a patient's first fill of a drug.
ADHERENCE_PERIOD_DAYS = 365
# A proportion of days covered at or above this counts as adherent.
ADHERENT_PDC = 0.8


def fill_adherence(
    medical: DataFrame,
    pharmacy: DataFrame,
    ndc_list: DataFrame,
    diagnosis_list: DataFrame,
    period_days: int = ADHERENCE_PERIOD_DAYS,
    adherent_pdc: float = ADHERENT_PDC,
) -> DataFrame:
    """Proportion of days covered (PDC) per cohort patient and listed drug.

    A fill with a parsable fill date and a positive days supply covers the days
    from its fill date to fill date + supply - 1; overlapping fills cover a day
    once. The period runs ``period_days`` days from the patient's first such
    fill of the drug. Columns: Patient_ID, NDC (cleaned), first_fill_date,
    fill_days (days in the period with a fill), days_covered, pdc =
    days_covered / period_days, adherent = pdc >= ``adherent_pdc``. Only
    patients with a condition line (the cohort) are reported.

    Fills are never expanded into days. Each fill adds +1 on its fill date and
    -1 on the day its supply ends; a partial aggregate sums these per patient,
    drug and day, so repeated and overlapping fills collapse before the
    shuffle. A running sum over one patient's and drug's event days (at most
    two per calendar day, whatever the number of fills) then gives the covered
    stretches, clipped to the period.
    """
    cond, fills = _patient_sides(medical, pharmacy, ndc_list, diagnosis_list)
    supply = fills.select(
        "Patient_ID", "NDC",
        parse_claim_date("Fill_Date").alias("_start"),
        # A longer supply covers no more of the period, and a mistyped one could overflow the date.
        F.when(parse_days_supply("Days_Supply") > period_days, period_days)
        .otherwise(parse_days_supply("Days_Supply")).alias("_days"),
    ).where(F.col("_start").isNotNull() & (F.col("_days") > 0))
    events = supply.select(
        "Patient_ID", "NDC",
        F.explode(F.array(
            F.struct(F.col("_start").alias("day"), F.lit(1).alias("delta"), F.lit(1).alias("starts")),
            F.struct(F.date_add("_start", F.col("_days")).alias("day"), F.lit(-1).alias("delta"),
                     F.lit(0).alias("starts")),
        )).alias("_e"),
    )
    per_day = (
        events.groupBy("Patient_ID", "NDC", F.col("_e.day").alias("day"))
        .agg(F.sum("_e.delta").alias("delta"), F.sum("_e.starts").alias("starts"))
        .join(cond.select("Patient_ID").distinct(), "Patient_ID", "left_semi")
    )
    key = Window.partitionBy("Patient_ID", "NDC")
    ordered = key.orderBy("day")
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.min("day").over(key)
    stretches = per_day.select(
        "Patient_ID", "NDC", "day", "starts",
        first.alias("_first"),
        F.sum("delta").over(running).alias("_active"),
        F.lead("day").over(ordered).alias("_next"),
    ).withColumn("_end", F.date_add("_first", period_days))
    covered = F.when(
        (F.col("_active") > 0) & (F.col("day") < F.col("_end")),
        F.datediff(F.least(F.coalesce("_next", "_end"), F.col("_end")), F.col("day")),
    )
    out = stretches.groupBy("Patient_ID", "NDC").agg(
        F.min("_first").alias("first_fill_date"),
        F.count_if((F.col("starts") > 0) & (F.col("day") < F.col("_end"))).alias("fill_days"),
        F.coalesce(F.sum(covered), F.lit(0)).cast("bigint").alias("days_covered"),
    )
    pdc = F.col("days_covered") / F.lit(float(period_days))
    return out.select(
        "Patient_ID", "NDC", "first_fill_date", "fill_days", "days_covered",
        pdc.alias("pdc"), (pdc >= F.lit(adherent_pdc)).alias("adherent"),
    )


def drug_list_coverage(pharmacy: DataFrame, ndc_list: DataFrame) -> DataFrame:
    """Per cleaned list code: its raw list spellings, and the distinct fills and patients matching it."""
    spellings = broadcast_if_small(listed_spellings(ndc_list), LIST_MAX_ROWS)
    listed = dedup_rows(pharmacy.join(spellings, clean_ndc("NDC") == spellings["_list_ndc"], "left_semi"))
    per_code = listed.groupBy(clean_ndc("NDC").alias("_code")).agg(
        F.count(F.lit(1)).alias("fills"),
        F.count_distinct(F.when((F.col("Patient_ID") != ""), F.col("Patient_ID"))).alias("patients"),
    )
    return (
        spellings.join(per_code, spellings["_list_ndc"] == per_code["_code"], "left")
        .select(
            F.col("_list_ndc").alias("NDC"),
            F.col("_spellings").cast("bigint").alias("list_spellings"),
            F.coalesce("fills", F.lit(0)).cast("bigint").alias("fills"),
            F.coalesce("patients", F.lit(0)).cast("bigint").alias("patients"),
        )
    )


# How many drugs the most-prescribed report lists.
TOP_DRUGS = 20


def top_drugs_by_patients(pharmacy: DataFrame, top: int = TOP_DRUGS) -> DataFrame:
    """The drugs filled by the most distinct patients (listed or not), ranked; ties by code."""
    fills = clean_fills(dedup_rows(pharmacy))
    per_drug = (
        _with_patient(fills)
        .where(F.col("NDC").isNotNull())
        .groupBy("NDC")
        .agg(F.count_distinct("Patient_ID").alias("patients"), F.count(F.lit(1)).alias("fills"))
    )
    best = per_drug.orderBy(F.col("patients").desc(), F.col("NDC").asc()).limit(top)
    # The window runs over at most ``top`` rows.
    order = Window.orderBy(F.col("patients").desc(), F.col("NDC").asc())
    return best.select(F.row_number().over(order).alias("rank"), "NDC", "patients", "fills")


def ndc_misread_spellings(pharmacy: DataFrame) -> DataFrame:
    """Raw drug codes whose standard cleaning disagrees with what their dash groups mean."""
    per_raw = pharmacy.where(F.col("NDC").isNotNull()).groupBy(F.col("NDC").alias("ndc_raw")).agg(
        F.count(F.lit(1)).alias("fills")
    )
    return (
        per_raw.select(
            "ndc_raw", clean_ndc("ndc_raw").alias("cleaned"), proper_ndc("ndc_raw").alias("proper"), "fills"
        )
        .where(F.col("proper").isNotNull() & (F.col("proper") != F.col("cleaned")))
    )


def respelled_duplicate_fills(pharmacy: DataFrame) -> DataFrame:
    """Cleaned fills that come from two or more distinct raw rows, i.e. survive de-duplication by spelling."""
    cleaned = clean_fills(dedup_rows(pharmacy))
    cols = pharmacy.columns
    return (
        cleaned.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("spellings"))
        .where(F.col("spellings") >= 2)
    )


# ---------------------------------------------------------------------------
# Jobs over a tables folder
# ---------------------------------------------------------------------------


def _four(spark: SparkSession, root: str):
    return (
        tables.medical(spark, root),
        tables.pharmacy(spark, root),
        tables.ndc_list(spark, root),
        tables.diagnosis_list(spark, root),
    )


def run_medical_claims_long(spark: SparkSession, root: str) -> DataFrame:
    return medical_lines(tables.medical(spark, root))


def run_medical_claims_long_nonblank(spark: SparkSession, root: str) -> DataFrame:
    return medical_lines(tables.medical(spark, root), drop_empty=True)


def run_sort_by_patient(spark: SparkSession, root: str) -> DataFrame:
    """The claim lines, written so that the files in name order are sorted by patient, and returned in that order.

    Spark reads large files first, so the rows that come back are put in order once more.
    """
    return sort_by_patient(materialize(sort_by_patient(run_medical_claims_long(spark, root)), "sorted-lines"))


def run_stringify_columns(spark: SparkSession, root: str) -> DataFrame:
    return stringify_columns(tables.accounts(spark, root))


def run_condition_claims(spark: SparkSession, root: str) -> DataFrame:
    return condition_lines(tables.medical(spark, root), tables.diagnosis_list(spark, root))


def run_condition_claims_trimmed(spark: SparkSession, root: str) -> DataFrame:
    return condition_lines(tables.medical(spark, root), tables.diagnosis_list(spark, root), trim_keys=True)


def run_drug_fills(spark: SparkSession, root: str) -> DataFrame:
    return drug_fills(tables.pharmacy(spark, root), tables.ndc_list(spark, root))


def run_drug_fills_clean_dedup(spark: SparkSession, root: str) -> DataFrame:
    return drug_fills_clean_dedup(tables.pharmacy(spark, root), tables.ndc_list(spark, root))


def run_clean_pharmacy_ndc(spark: SparkSession, root: str) -> DataFrame:
    return clean_fills(tables.pharmacy(spark, root))


def run_ndc_list_clean(spark: SparkSession, root: str) -> DataFrame:
    return ndc_list_clean(tables.ndc_list(spark, root))


def run_dedup_medical_claims(spark: SparkSession, root: str) -> DataFrame:
    return dedup_rows(tables.medical(spark, root))


def run_dedup_pharmacy_claims(spark: SparkSession, root: str) -> DataFrame:
    return dedup_rows(tables.pharmacy(spark, root))


def run_cohort_pairs(spark: SparkSession, root: str) -> DataFrame:
    return cohort_pairs(*_four(spark, root))


def run_cohort_patients(spark: SparkSession, root: str) -> DataFrame:
    return cohort_patients(*_four(spark, root))


def run_cohort_fanout(spark: SparkSession, root: str) -> DataFrame:
    return cohort_fanout(*_four(spark, root))


def run_cohort_patient_summary(spark: SparkSession, root: str) -> DataFrame:
    return cohort_patient_summary(*_four(spark, root))


def run_cohort_drug_summary(spark: SparkSession, root: str) -> DataFrame:
    return cohort_drug_summary(*_four(spark, root))


def run_cohort_diagnosis_summary(spark: SparkSession, root: str) -> DataFrame:
    return cohort_diagnosis_summary(*_four(spark, root))


def run_cohort_fill_after_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return cohort_fill_after_diagnosis(*_four(spark, root))


def run_fill_adherence(spark: SparkSession, root: str) -> DataFrame:
    return fill_adherence(*_four(spark, root))


def run_drug_list_coverage(spark: SparkSession, root: str) -> DataFrame:
    return drug_list_coverage(tables.pharmacy(spark, root), tables.ndc_list(spark, root))


def run_top_drugs_by_patients(spark: SparkSession, root: str) -> DataFrame:
    return top_drugs_by_patients(tables.pharmacy(spark, root))


def run_ndc_misread_spellings(spark: SparkSession, root: str) -> DataFrame:
    return ndc_misread_spellings(tables.pharmacy(spark, root))


def run_respelled_duplicate_fills(spark: SparkSession, root: str) -> DataFrame:
    return respelled_duplicate_fills(tables.pharmacy(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above
# ---------------------------------------------------------------------------

MEDICAL_LINES_SQL = f"WITH {COHORT_CTES} SELECT * FROM lines"

MEDICAL_LINES_NONBLANK_SQL = (
    f"WITH {COHORT_CTES} SELECT * FROM lines WHERE length({strip_sql('Diagnosis_Code')}) > 0"
)

CONDITION_LINES_SQL = f"WITH {COHORT_CTES} SELECT * FROM cond"

CONDITION_LINES_TRIMMED_SQL = f"""WITH {COHORT_CTES}
SELECT * FROM lines WHERE upper({strip_sql('Diagnosis_Code')})
      IN (SELECT upper({strip_sql('diagnosis_code')}) FROM diagnosis_codes)"""

DRUG_FILLS_SQL = f"WITH {COHORT_CTES} SELECT * FROM drug"

DRUG_FILLS_CLEAN_DEDUP_SQL = f"""WITH {COHORT_CTES}
SELECT DISTINCT * FROM (SELECT * REPLACE ({clean_ndc_sql('NDC')} AS NDC) FROM pharmacy_claims)
WHERE NDC IN (SELECT ndc FROM list)"""

CLEAN_PHARMACY_NDC_SQL = f"SELECT * REPLACE ({clean_ndc_sql('NDC')} AS NDC) FROM pharmacy_claims"

NDC_LIST_CLEAN_SQL = f"WITH {COHORT_CTES} SELECT ndc FROM list"

DEDUP_MEDICAL_SQL = "SELECT DISTINCT * FROM medical_claims"

DEDUP_PHARMACY_SQL = "SELECT DISTINCT * FROM pharmacy_claims"

COHORT_PAIRS_SQL = f"""WITH {COHORT_CTES}
SELECT c.Patient_ID, c.Diagnosis_Code, c.Service_Date, c.Med_Amount_Paid, c.Med_Amount_Billed,
       d.NDC, d.Fill_Date, d.Quantity, d.Days_Supply, d.Drug_Name, d.Pharmacy_ID, d.Amount_Paid, d.Received_At
FROM cond_p c JOIN drug_p d ON c.Patient_ID = d.Patient_ID"""

COHORT_PATIENTS_SQL = f"""WITH {COHORT_CTES}
SELECT DISTINCT Patient_ID FROM cond_p WHERE Patient_ID IN (SELECT Patient_ID FROM drug_p)"""

COHORT_FANOUT_SQL = f"""WITH {COHORT_CTES},
n AS (SELECT Patient_ID, count(*) AS condition_rows FROM cond_p GROUP BY 1),
m AS (SELECT Patient_ID, count(*) AS drug_rows FROM drug_p GROUP BY 1)
SELECT Patient_ID, CAST(condition_rows AS BIGINT) AS condition_rows, CAST(drug_rows AS BIGINT) AS drug_rows,
       CAST(condition_rows * drug_rows AS BIGINT) AS pairs
FROM n JOIN m USING (Patient_ID)"""

COHORT_PATIENT_SUMMARY_SQL = f"""WITH {COHORT_CTES},
dx AS (SELECT Patient_ID, count(DISTINCT Diagnosis_Code) AS diagnoses,
              min({date_sql('Service_Date')}) AS first_service_date FROM cond_p GROUP BY 1),
rx AS (SELECT Patient_ID, count(DISTINCT NDC) AS drugs,
              min({date_sql('Fill_Date')}) AS first_fill_date FROM drug_p GROUP BY 1)
SELECT Patient_ID, CAST(diagnoses AS BIGINT) AS diagnoses, CAST(drugs AS BIGINT) AS drugs,
       first_service_date, first_fill_date
FROM dx JOIN rx USING (Patient_ID)"""

COHORT_DRUG_SUMMARY_SQL = f"""WITH {COHORT_CTES},
cohort AS (SELECT DISTINCT Patient_ID FROM cond_p WHERE Patient_ID IN (SELECT Patient_ID FROM drug_p)),
distinct_fills AS (SELECT * FROM fills WHERE Patient_ID IN (SELECT Patient_ID FROM cohort)
                   AND NDC IN (SELECT ndc FROM list)),
pairs AS (SELECT d.NDC, count(*) AS pairs FROM cond_p c JOIN drug_p d USING (Patient_ID) GROUP BY 1)
SELECT f.NDC, CAST(count(DISTINCT f.Patient_ID) AS BIGINT) AS patients, CAST(count(*) AS BIGINT) AS fills,
       CAST(any_value(p.pairs) AS BIGINT) AS pairs
FROM distinct_fills f JOIN pairs p USING (NDC) GROUP BY f.NDC"""

COHORT_DIAGNOSIS_SUMMARY_SQL = f"""WITH {COHORT_CTES},
cohort AS (SELECT DISTINCT Patient_ID FROM cond_p WHERE Patient_ID IN (SELECT Patient_ID FROM drug_p)),
lines_c AS (SELECT * FROM cond_p WHERE Patient_ID IN (SELECT Patient_ID FROM cohort)),
pairs AS (SELECT c.Diagnosis_Code, count(*) AS pairs FROM cond_p c JOIN drug_p d USING (Patient_ID) GROUP BY 1)
SELECT l.Diagnosis_Code, CAST(count(DISTINCT l.Patient_ID) AS BIGINT) AS patients,
       CAST(count(*) AS BIGINT) AS condition_lines, CAST(any_value(p.pairs) AS BIGINT) AS pairs
FROM lines_c l JOIN pairs p USING (Diagnosis_Code) GROUP BY l.Diagnosis_Code"""

COHORT_FILL_AFTER_DIAGNOSIS_SQL = f"""WITH {COHORT_CTES},
c AS (SELECT DISTINCT Patient_ID, Diagnosis_Code, {date_sql('Service_Date')} AS Service_Date FROM cond_p),
d AS (SELECT DISTINCT Patient_ID, NDC, {date_sql('Fill_Date')} AS Fill_Date FROM drug_p)
SELECT DISTINCT c.Patient_ID, c.Diagnosis_Code, c.Service_Date, d.NDC, d.Fill_Date,
       CAST(d.Fill_Date - c.Service_Date AS INTEGER) AS days_after
FROM c JOIN d ON c.Patient_ID = d.Patient_ID
WHERE c.Service_Date IS NOT NULL AND d.Fill_Date IS NOT NULL
  AND d.Fill_Date - c.Service_Date BETWEEN 0 AND {FILL_WINDOW_DAYS}"""

DRUG_LIST_COVERAGE_SQL = f"""WITH {COHORT_CTES},
spell AS (SELECT ndc AS NDC, count(*) AS list_spellings FROM list GROUP BY 1),
per AS (SELECT NDC, count(*) AS fills, count(DISTINCT CASE WHEN Patient_ID <> '' THEN Patient_ID END) AS patients
        FROM fills GROUP BY 1)
SELECT s.NDC, CAST(s.list_spellings AS BIGINT) AS list_spellings, CAST(coalesce(p.fills, 0) AS BIGINT) AS fills,
       CAST(coalesce(p.patients, 0) AS BIGINT) AS patients
FROM spell s LEFT JOIN per p USING (NDC)"""

TOP_DRUGS_BY_PATIENTS_SQL = f"""WITH {COHORT_CTES},
per AS (SELECT NDC, count(DISTINCT Patient_ID) AS patients, count(*) AS fills FROM fills
        WHERE NDC IS NOT NULL AND Patient_ID IS NOT NULL AND Patient_ID <> '' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY patients DESC, NDC) AS INTEGER) AS rank, NDC,
       CAST(patients AS BIGINT) AS patients, CAST(fills AS BIGINT) AS fills
FROM per ORDER BY patients DESC, NDC LIMIT {TOP_DRUGS}"""

def _proper_ndc_sql(x: str) -> str:
    t = strip_sql(x)
    p = f"string_split({t}, '-')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{4}}-[0-9]{{2}}') THEN '0' || replace({t}, '-', '') "
        f"WHEN regexp_full_match({t}, '[0-9]{{5}}-[0-9]{{3}}-[0-9]{{2}}') THEN {p}[1] || '0' || {p}[2] || {p}[3] "
        f"WHEN regexp_full_match({t}, '[0-9]{{5}}-[0-9]{{4}}-[0-9]') THEN {p}[1] || {p}[2] || '0' || {p}[3] "
        f"WHEN regexp_full_match({t}, '[0-9]{{5}}-[0-9]{{4}}-[0-9]{{2}}') THEN replace({t}, '-', '') "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,11}}') THEN lpad({t}, 11, '0') END)"
    )


NDC_MISREAD_SPELLINGS_SQL = f"""SELECT ndc_raw, cleaned, proper, fills FROM (
  SELECT NDC AS ndc_raw, {clean_ndc_sql('NDC')} AS cleaned, {_proper_ndc_sql('NDC')} AS proper,
         CAST(count(*) AS BIGINT) AS fills
  FROM pharmacy_claims WHERE NDC IS NOT NULL GROUP BY NDC)
WHERE proper IS NOT NULL AND proper <> cleaned"""

RESPELLED_DUPLICATE_FILLS_SQL = f"""WITH {COHORT_CTES}
SELECT *, CAST(count(*) AS BIGINT) AS spellings FROM fills
GROUP BY ALL HAVING count(*) >= 2"""

FILL_ADHERENCE_SQL = f"""WITH {COHORT_CTES},
s AS (SELECT DISTINCT Patient_ID, NDC, {date_sql('Fill_Date')} AS start, {days_supply_sql('Days_Supply')} AS days
      FROM drug_p WHERE Patient_ID IN (SELECT Patient_ID FROM cond_p)),
v AS (SELECT * FROM s WHERE start IS NOT NULL AND days > 0),
f AS (SELECT Patient_ID, NDC, min(start) AS first_fill_date FROM v GROUP BY ALL),
k AS (SELECT Patient_ID, NDC, start, unnest(range(0, days)) AS k FROM v),
covered AS (SELECT k.Patient_ID, k.NDC, count(DISTINCT k.start + CAST(k.k AS INTEGER)) AS days_covered
            FROM k JOIN f USING (Patient_ID, NDC)
            WHERE k.start + CAST(k.k AS INTEGER) < f.first_fill_date + {ADHERENCE_PERIOD_DAYS} GROUP BY ALL),
filled AS (SELECT v.Patient_ID, v.NDC, count(DISTINCT v.start) AS fill_days FROM v JOIN f USING (Patient_ID, NDC)
           WHERE v.start < f.first_fill_date + {ADHERENCE_PERIOD_DAYS} GROUP BY ALL)
SELECT f.Patient_ID, f.NDC, f.first_fill_date, CAST(filled.fill_days AS BIGINT) AS fill_days,
       CAST(covered.days_covered AS BIGINT) AS days_covered,
       covered.days_covered / {float(ADHERENCE_PERIOD_DAYS)} AS pdc,
       covered.days_covered / {float(ADHERENCE_PERIOD_DAYS)} >= {ADHERENT_PDC} AS adherent
FROM f JOIN filled USING (Patient_ID, NDC) JOIN covered USING (Patient_ID, NDC)"""
