"""Studies over curated claims: treated patients, their costs, comparison patients, side effects and research extracts.

A study starts from the curated claims (``claimflow.plans.curate``) and the two study
lists. List entries are cleaned like the claims: diagnoses trimmed, upper-cased and
without dots, drug codes in their 11-character form. A listed diagnosis may stand in any
slot of a claim. Claims and fills of a patient are never paired with each other: each side
is reduced to what a question needs, such as a first date, before the sides meet.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.functions import clean_ndc, is_ndc11, std_diagnosis
from claimflow.plans import curate
from claimflow.plans.sql_text import STD_PHARMACY_SQL, clean_ndc_sql, is_ndc11_sql, std_diagnosis_sql
from claimflow.session import materialize, work_dir
from claimflow.sources import tables

# Days on either side of the first fill over which costs are compared.
COST_DAYS = 180
# Names a session setting with the secret for patient tokens. Spark hides settings with "secret" in their name from its logs.
SECRET_SETTING = "spark.claimflow.extract.secret"


def study_drugs(ndc_list: DataFrame) -> DataFrame:
    """The listed drugs, once each in their standard form."""
    return ndc_list.select(clean_ndc("ndc").alias("NDC")).distinct()


def study_diagnoses(diagnosis_list: DataFrame) -> DataFrame:
    """The listed diagnoses, once each in the form that curated claims have."""
    return diagnosis_list.select(std_diagnosis("diagnosis_code").alias("Diagnosis_Code")).distinct()


def diagnosis_dates(medical: DataFrame) -> DataFrame:
    """``Patient_ID, Diagnosis_Code, Service_Date`` for every filled slot of the curated claims."""
    return medical.select("Patient_ID", "Service_Date", F.explode(F.array(*tables.DIAGNOSIS_SLOTS)).alias("Diagnosis_Code")).where(
        F.col("Diagnosis_Code").isNotNull())


def listed_diagnosis_dates(medical: DataFrame, diagnosis_list: DataFrame) -> DataFrame:
    """Distinct patients, listed diagnoses and dates."""
    return diagnosis_dates(medical).join(study_diagnoses(diagnosis_list), "Diagnosis_Code", "left_semi").distinct()


def listed_fills(pharmacy: DataFrame, ndc_list: DataFrame) -> DataFrame:
    """The curated fills of listed drugs, each once."""
    return pharmacy.join(study_drugs(ndc_list), "NDC", "left_semi")


# ---------------------------------------------------------------------------
# Costs before and after treatment starts
# ---------------------------------------------------------------------------


def treatment_cost_change(medical: DataFrame, pharmacy: DataFrame, ndc_list: DataFrame, diagnosis_list: DataFrame,
                          days: int = COST_DAYS) -> DataFrame:
    """Claims and paid amounts in the ``days`` before each treated patient's first listed fill and from that day on.

    Treated patients have a listed diagnosis and a listed fill on any dates. ``observed`` tells whether all patients'
    claims reach over both periods, so that a patient without claims had none rather than being out of sight.
    """
    starts = listed_fills(pharmacy, ndc_list).groupBy("Patient_ID").agg(F.min("Fill_Date").alias("start_date")).join(
        listed_diagnosis_dates(medical, diagnosis_list).select("Patient_ID"), "Patient_ID", "left_semi")
    day = F.datediff("Service_Date", "start_date")
    before, after = day.between(-days, -1), day.between(0, days - 1)
    reach = medical.agg(F.min("Service_Date").alias("first_claim"), F.max("Service_Date").alias("last_claim")).first()

    def total(column: str, period: Column, kind: str) -> Column:
        return F.coalesce(F.sum(F.when(period, F.col(column))), F.lit(0)).cast(kind)

    # One row per patient and day meets the starts, however many claims a patient has. The starts stay on the
    # left, so patients without claims in either period keep their row.
    by_day = medical.groupBy("Patient_ID", "Service_Date").agg(F.count(F.lit(1)).alias("claims"), F.sum("Amount_Paid").alias("paid"))
    return starts.join(by_day, "Patient_ID", "left").groupBy("Patient_ID", "start_date").agg(
        total("claims", before, "bigint").alias("claims_before"), total("paid", before, "decimal(22,2)").alias("paid_before"),
        total("claims", after, "bigint").alias("claims_after"), total("paid", after, "decimal(22,2)").alias("paid_after"),
    ).withColumn("observed", (F.date_sub("start_date", days) >= F.lit(reach["first_claim"]))
                 & (F.date_add("start_date", days - 1) <= F.lit(reach["last_claim"])))


# ---------------------------------------------------------------------------
# Comparison patients and possible side effects
# ---------------------------------------------------------------------------


def matched_controls(medical: DataFrame, pharmacy: DataFrame, ndc_list: DataFrame, diagnosis_list: DataFrame) -> DataFrame:
    """Each treated patient with an untreated one who first got the same listed diagnosis in the same quarter, or NULL.

    Both groups are numbered within diagnosis and quarter, and equal numbers meet: no control serves twice and none is
    left over while a treated patient has none. Numbers are given in two steps, within hash buckets of patients and then
    across buckets, so that a common diagnosis is not numbered by one task.
    """
    first = listed_diagnosis_dates(medical, diagnosis_list).groupBy("Patient_ID").agg(
        F.min(F.struct("Service_Date", "Diagnosis_Code")).alias("first"))
    treated = listed_fills(pharmacy, ndc_list).select("Patient_ID", F.lit(True).alias("treated")).distinct()
    patients = first.join(treated, "Patient_ID", "left").select(
        "Patient_ID", F.col("first.Diagnosis_Code").alias("diagnosis"),
        F.trunc("first.Service_Date", "quarter").alias("quarter"), F.coalesce("treated", F.lit(False)).alias("treated"),
        F.pmod(F.xxhash64("Patient_ID"), F.lit(64)).alias("bucket"))
    group = ["diagnosis", "quarter", "treated"]
    numbered = materialize(patients.withColumn(
        "number", F.row_number().over(Window.partitionBy(*group, "bucket").orderBy("Patient_ID"))), "study-patients")
    sizes = numbered.groupBy(*group, "bucket").agg(F.count(F.lit(1)).alias("size"))
    offsets = sizes.select(*group, "bucket", (F.sum("size").over(Window.partitionBy(*group).orderBy("bucket")) - F.col("size")).alias("before"))
    ranked = numbered.join(offsets, [*group, "bucket"]).select(*group, "Patient_ID", (F.col("number") + F.col("before")).alias("rank"))
    controls = ranked.where(~F.col("treated")).select("diagnosis", "quarter", "rank", F.col("Patient_ID").alias("control_id"))
    return ranked.where("treated").join(controls, ["diagnosis", "quarter", "rank"], "left").select(
        "Patient_ID", "diagnosis", "quarter", "control_id")


def diagnoses_after_drug_start(medical: DataFrame, pharmacy: DataFrame, ndc_list: DataFrame) -> DataFrame:
    """For each listed drug and each diagnosis: patients who first got it after, before and on the day they started the drug.

    First dates are found on either side before they meet, so a patient counts once however many claims they have.
    """
    started = listed_fills(pharmacy, ndc_list).groupBy("Patient_ID", "NDC").agg(F.min("Fill_Date").alias("started"))
    got = diagnosis_dates(medical).groupBy("Patient_ID", "Diagnosis_Code").agg(F.min("Service_Date").alias("got"))
    return started.join(got, "Patient_ID").groupBy("NDC", "Diagnosis_Code").agg(
        F.count_if(F.col("got") > F.col("started")).alias("patients_after"),
        F.count_if(F.col("got") < F.col("started")).alias("patients_before"),
        F.count_if(F.col("got") == F.col("started")).alias("patients_same_day"),
    ).withColumn("ratio", F.try_divide("patients_after", "patients_before"))


# ---------------------------------------------------------------------------
# Drug codes recovered from drug names
# ---------------------------------------------------------------------------


def recover_drug_codes(pharmacy: DataFrame, ndc_list: DataFrame) -> DataFrame:
    """Fills rejected only for their drug code, with the code that most valid fills of the same drug name have.

    The code needs more than half of the name's valid fills; otherwise it stays NULL. ``already_valid`` marks fills that
    were also delivered with the right code: adding those again would count them twice.
    """
    checked = materialize(curate.reject_invalid_pharmacy(pharmacy), "checked-fills")
    columns = curate.PHARMACY_STD_COLUMNS
    valid = checked.where("valid").select(*columns).distinct()
    votes = valid.where(F.col("Drug_Name").isNotNull()).groupBy("Drug_Name", "NDC").count()
    winners = votes.groupBy("Drug_Name").agg(F.max_by("NDC", "count").alias("recovered_NDC"), F.max("count").alias("most"),
                                             F.sum("count").alias("total")).where("2 * most > total").select("Drug_Name", "recovered_NDC")
    only_code = F.col("Patient_ID").isNotNull() & (F.col("Fill_Date") <= F.lit(curate.AS_OF)) & ~is_ndc11("NDC")
    faulty = checked.where(only_code).groupBy(*columns).agg(F.min("Received_At").alias("Received_At"))
    proposed = faulty.join(winners, "Drug_Name", "left")
    listed = study_drugs(ndc_list).select(F.col("NDC").alias("recovered_NDC"), F.lit(True).alias("listed"))
    others = [c for c in columns if c != "NDC"]
    twins = valid.select(F.col("NDC").alias("_ndc"), *(F.col(c).alias(f"_{c}") for c in others), F.lit(True).alias("already_valid"))
    same = F.col("recovered_NDC") == F.col("_ndc")
    for c in others:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return proposed.join(listed, "recovered_NDC", "left").join(twins, same, "left").select(
        *columns, "Received_At", "recovered_NDC", F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("already_valid", F.lit(False)).alias("already_valid"))


# ---------------------------------------------------------------------------
# Research extract
# ---------------------------------------------------------------------------


def patient_tokens(patients: DataFrame, secret: str) -> DataFrame:
    """``Patient_ID`` and its ``patient_token``, a keyed hash (HMAC-SHA-256) that can't be made without the secret.

    The secret travels with the function, not as a column, so it stands in no plan, log or file.
    """
    if not secret:
        raise ValueError("patient tokens need a secret")

    def tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [hmac.new(secret.encode(), p.encode(), hashlib.sha256).hexdigest() for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made, pa.string())], names=["Patient_ID", "patient_token"])

    return patients.select("Patient_ID").mapInArrow(tokens, "Patient_ID string, patient_token string")


def research_extract(medical: DataFrame, pharmacy: DataFrame, ndc_list: DataFrame, diagnosis_list: DataFrame, secret: str) -> DataFrame:
    """The listed diagnoses and fills of patients who have both, by token and by day since the patient's first of them."""
    events = materialize(
        listed_diagnosis_dates(medical, diagnosis_list).select(
            "Patient_ID", F.lit("diagnosis").alias("event"), F.col("Diagnosis_Code").alias("code"), F.col("Service_Date").alias("date"))
        .unionByName(listed_fills(pharmacy, ndc_list).select(
            "Patient_ID", F.lit("fill").alias("event"), F.col("NDC").alias("code"), F.col("Fill_Date").alias("date")).distinct()),
        "study-events")
    both = events.groupBy("Patient_ID").agg(F.min("date").alias("first"), F.min("event").alias("one"), F.max("event").alias("other")).where(
        "one != other").select("Patient_ID", "first")
    return events.join(both.join(patient_tokens(both, secret), "Patient_ID"), "Patient_ID").select(
        "patient_token", "event", "code", F.datediff("date", "first").alias("day"))


# ---------------------------------------------------------------------------
# Jobs over a tables folder
# ---------------------------------------------------------------------------


def _curated(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Curated claims and fills, each written once because studies read them several times."""
    return (materialize(curate.curate_medical(tables.medical(spark, root)), "curated-medical"),
            materialize(curate.curate_pharmacy(tables.pharmacy(spark, root)), "curated-pharmacy"))


def run_treatment_cost_change(spark: SparkSession, root: str) -> DataFrame:
    return treatment_cost_change(*_curated(spark, root), tables.ndc_list(spark, root), tables.diagnosis_list(spark, root))


def run_matched_controls(spark: SparkSession, root: str) -> DataFrame:
    return matched_controls(*_curated(spark, root), tables.ndc_list(spark, root), tables.diagnosis_list(spark, root))


def run_diagnoses_after_drug_start(spark: SparkSession, root: str) -> DataFrame:
    return diagnoses_after_drug_start(*_curated(spark, root), tables.ndc_list(spark, root))


def run_recover_drug_codes(spark: SparkSession, root: str) -> DataFrame:
    return recover_drug_codes(tables.pharmacy(spark, root), tables.ndc_list(spark, root))


def run_research_extract(spark: SparkSession, root: str) -> DataFrame:
    """Write the extract and read it back. Without a secret in the session's settings, tokens hold for this extract only."""
    secret = spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    out = f"{work_dir(spark, 'research')}/extract"
    research_extract(*_curated(spark, root), tables.ndc_list(spark, root), tables.diagnosis_list(spark, root), secret).write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_STUDY_CTES = f"""m AS ({curate.CURATE_MEDICAL_SQL}), p AS ({curate.CURATE_PHARMACY_SQL}),
drugs AS (SELECT DISTINCT {clean_ndc_sql('ndc')} AS NDC FROM ndc_codes),
listed AS (SELECT DISTINCT {std_diagnosis_sql('diagnosis_code')} AS code FROM diagnosis_codes),
slots AS (SELECT Patient_ID, Service_Date, unnest([Diagnosis_Code_1, Diagnosis_Code_2, Diagnosis_Code_3, Diagnosis_Code_4]) AS code FROM m),
diagnoses AS (SELECT DISTINCT * FROM slots WHERE code IN (SELECT code FROM listed)),
fills AS (SELECT * FROM p WHERE NDC IN (SELECT NDC FROM drugs))"""

TREATMENT_COST_CHANGE_SQL = f"""WITH {_STUDY_CTES},
starts AS (SELECT Patient_ID, min(Fill_Date) AS start_date FROM fills
           WHERE Patient_ID IN (SELECT Patient_ID FROM diagnoses) GROUP BY Patient_ID),
days AS (SELECT s.*, m.Amount_Paid AS paid, m.Service_Date - s.start_date AS day FROM starts s LEFT JOIN m USING (Patient_ID))
SELECT Patient_ID, start_date, count(*) FILTER (WHERE day BETWEEN -{COST_DAYS} AND -1) AS claims_before,
  CAST(coalesce(sum(paid) FILTER (WHERE day BETWEEN -{COST_DAYS} AND -1), 0) AS DECIMAL(22,2)) AS paid_before,
  count(*) FILTER (WHERE day BETWEEN 0 AND {COST_DAYS - 1}) AS claims_after,
  CAST(coalesce(sum(paid) FILTER (WHERE day BETWEEN 0 AND {COST_DAYS - 1}), 0) AS DECIMAL(22,2)) AS paid_after,
  (SELECT min(Service_Date) FROM m) <= start_date - {COST_DAYS}
    AND (SELECT max(Service_Date) FROM m) >= start_date + {COST_DAYS - 1} AS observed
FROM days GROUP BY Patient_ID, start_date"""

DIAGNOSES_AFTER_DRUG_START_SQL = f"""WITH {_STUDY_CTES},
started AS (SELECT Patient_ID, NDC, min(Fill_Date) AS started FROM fills GROUP BY ALL),
got AS (SELECT Patient_ID, code, min(Service_Date) AS got FROM slots WHERE code IS NOT NULL GROUP BY ALL),
counted AS (SELECT NDC, code AS Diagnosis_Code, count(*) FILTER (WHERE got > started) AS patients_after,
  count(*) FILTER (WHERE got < started) AS patients_before, count(*) FILTER (WHERE got = started) AS patients_same_day
  FROM started JOIN got USING (Patient_ID) GROUP BY ALL)
SELECT *, CASE WHEN patients_before > 0 THEN patients_after / patients_before END AS ratio FROM counted"""

RECOVER_DRUG_CODES_SQL = f"""WITH {_STUDY_CTES},
votes AS (SELECT Drug_Name, NDC, count(*) AS n, sum(count(*)) OVER (PARTITION BY Drug_Name) AS total
          FROM p WHERE Drug_Name IS NOT NULL GROUP BY Drug_Name, NDC),
winners AS (SELECT Drug_Name, NDC AS recovered_NDC FROM votes WHERE 2 * n > total),
faulty AS (SELECT {', '.join(curate.PHARMACY_STD_COLUMNS)}, min(Received_At) AS Received_At FROM ({STD_PHARMACY_SQL})
           WHERE Patient_ID IS NOT NULL AND Fill_Date <= DATE '{curate.AS_OF}' AND NOT {is_ndc11_sql('NDC')} GROUP BY ALL)
SELECT f.*, w.recovered_NDC, coalesce(w.recovered_NDC IN (SELECT NDC FROM drugs), false) AS listed,
  EXISTS (SELECT 1 FROM p WHERE p.NDC = w.recovered_NDC AND {' AND '.join(
      f'p.{c} IS NOT DISTINCT FROM f.{c}' for c in curate.PHARMACY_STD_COLUMNS if c != 'NDC')}) AS already_valid
FROM faulty f LEFT JOIN winners w ON f.Drug_Name = w.Drug_Name"""

# The extract without its tokens, whose values are open.
RESEARCH_EVENTS_SQL = f"""WITH {_STUDY_CTES},
events AS (SELECT Patient_ID, 'diagnosis' AS event, code, Service_Date AS date FROM diagnoses
           UNION SELECT Patient_ID, 'fill', NDC, Fill_Date FROM fills),
both_kinds AS (SELECT Patient_ID, min(date) AS first FROM events GROUP BY Patient_ID HAVING count(DISTINCT event) = 2)
SELECT event, code, CAST(date - first AS INTEGER) AS day FROM events JOIN both_kinds USING (Patient_ID)"""

# Treated patients by diagnosis and quarter, and how many of them get a control.
MATCHED_CONTROL_COUNTS_SQL = f"""WITH {_STUDY_CTES},
firsts AS (SELECT Patient_ID, min((Service_Date, code)) AS f FROM diagnoses GROUP BY Patient_ID),
grouped AS (SELECT f[2] AS diagnosis, CAST(date_trunc('quarter', f[1]) AS DATE) AS quarter,
  count(*) FILTER (WHERE Patient_ID IN (SELECT Patient_ID FROM fills)) AS treated,
  count(*) FILTER (WHERE Patient_ID NOT IN (SELECT Patient_ID FROM fills)) AS candidates FROM firsts GROUP BY ALL)
SELECT diagnosis, quarter, treated, least(treated, candidates) AS matched FROM grouped WHERE treated > 0"""
