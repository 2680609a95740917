"""DuckDB spellings of the cleaning rules, for the reference SQL kept beside each job.

The reference SQL states what a job returns in a second engine; tests run it in
DuckDB over the same tables and compare. These helpers return SQL expression
text that mirrors ``claimflow.functions`` rule by rule.
"""

from __future__ import annotations

from claimflow.functions.text import WHITESPACE

# The white space set as a DuckDB string expression, one chr() per character.
WS_SQL = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def strip_sql(x: str) -> str:
    return f"trim({x}, {WS_SQL})"


def clean_ndc_sql(x: str) -> str:
    s = f"replace({strip_sql(x)}, '-', '')"
    return f"(CASE WHEN length({s}) >= 11 THEN {s} ELSE lpad({s}, 11, '0') END)"


def is_ndc11_sql(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '[0-9]{{11}}'), false)"


def date_sql(x: str) -> str:
    t = strip_sql(x)
    parts = f"string_split({t}, '/')"
    mdy = (
        f"try_cast('20' || {parts}[3] || '-' || lpad({parts}[1], 2, '0') || '-' || lpad({parts}[2], 2, '0') AS DATE)"
    )
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}') THEN {mdy} "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({t} AS DATE) END)"
    )


def amount_sql(x: str) -> str:
    t = f"regexp_replace({strip_sql(x)}, '^\\$', '')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]{{1,2}})?') "
        f"THEN try_cast({t} AS DECIMAL(12,2)) END)"
    )


def blank_sql(x: str) -> str:
    return f"({x} IS NULL OR length({strip_sql(x)}) = 0)"


# Common table expressions shared by the cohort reference SQL: distinct medical
# lines, condition lines, cleaned distinct fills and the cleaned list with the
# number of distinct raw spellings per cleaned code.
COHORT_CTES = f"""
med AS (SELECT DISTINCT * FROM medical_claims),
lines AS (
  SELECT DISTINCT * FROM (
    SELECT Patient_ID, Diagnosis_Code_1 AS Diagnosis_Code, Service_Date,
           Amount_Paid AS Med_Amount_Paid, Amount_Billed AS Med_Amount_Billed FROM med
    UNION ALL SELECT Patient_ID, Diagnosis_Code_2, Service_Date, Amount_Paid, Amount_Billed FROM med
    UNION ALL SELECT Patient_ID, Diagnosis_Code_3, Service_Date, Amount_Paid, Amount_Billed FROM med
    UNION ALL SELECT Patient_ID, Diagnosis_Code_4, Service_Date, Amount_Paid, Amount_Billed FROM med)),
cond AS (SELECT l.* FROM lines l WHERE l.Diagnosis_Code IN (SELECT diagnosis_code FROM diagnosis_codes)),
fills AS (SELECT * REPLACE ({clean_ndc_sql('NDC')} AS NDC) FROM (SELECT DISTINCT * FROM pharmacy_claims)),
list AS (SELECT {clean_ndc_sql('ndc')} AS ndc FROM (SELECT DISTINCT ndc FROM ndc_codes)),
drug AS (SELECT f.* FROM fills f JOIN list l ON f.NDC = l.ndc),
cond_p AS (SELECT * FROM cond WHERE Patient_ID <> ''),
drug_p AS (SELECT * FROM drug WHERE Patient_ID <> '')
"""


def std_text_sql(x: str) -> str:
    return f"nullif({strip_sql(x)}, '')"


def std_diagnosis_sql(x: str) -> str:
    return f"nullif(upper(replace({strip_sql(x)}, '.', '')), '')"


def quantity_sql(x: str) -> str:
    t = strip_sql(x)
    return f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') THEN try_cast({t} AS DECIMAL(12,3)) END)"


def days_supply_sql(x: str) -> str:
    t = strip_sql(x)
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]+') THEN try_cast({t} AS INTEGER) END)"


STD_MEDICAL_SQL = f"""SELECT {std_text_sql('Patient_ID')} AS Patient_ID,
  {std_diagnosis_sql('Diagnosis_Code_1')} AS Diagnosis_Code_1, {std_diagnosis_sql('Diagnosis_Code_2')} AS Diagnosis_Code_2,
  {std_diagnosis_sql('Diagnosis_Code_3')} AS Diagnosis_Code_3, {std_diagnosis_sql('Diagnosis_Code_4')} AS Diagnosis_Code_4,
  {date_sql('Service_Date')} AS Service_Date, {amount_sql('Amount_Paid')} AS Amount_Paid,
  {amount_sql('Amount_Billed')} AS Amount_Billed, Received_At FROM medical_claims"""

STD_PHARMACY_SQL = f"""SELECT {std_text_sql('Patient_ID')} AS Patient_ID, {clean_ndc_sql(std_text_sql('NDC'))} AS NDC,
  {date_sql('Fill_Date')} AS Fill_Date, {quantity_sql('Quantity')} AS Quantity,
  {days_supply_sql('Days_Supply')} AS Days_Supply, upper({std_text_sql('Drug_Name')}) AS Drug_Name, Pharmacy_ID,
  {amount_sql('Amount_Paid')} AS Amount_Paid, Received_At FROM pharmacy_claims"""

REJECT_MEDICAL_SQL = f"""SELECT * EXCLUDE (reason), reason IS NULL AS valid, reason FROM (SELECT *,
  CASE WHEN Patient_ID IS NULL OR Diagnosis_Code_1 IS NULL OR Service_Date IS NULL OR Amount_Paid IS NULL
            OR Amount_Billed IS NULL THEN 'missing_field'
       WHEN Service_Date > DATE '2017-12-31' THEN 'future_date' END AS reason FROM ({STD_MEDICAL_SQL}))"""

REJECT_PHARMACY_SQL = f"""SELECT * EXCLUDE (reason), reason IS NULL AS valid, reason FROM (SELECT *,
  CASE WHEN Patient_ID IS NULL OR NDC IS NULL OR Fill_Date IS NULL THEN 'missing_field'
       WHEN NOT {is_ndc11_sql('NDC')} THEN 'bad_ndc'
       WHEN Fill_Date > DATE '2017-12-31' THEN 'future_date' END AS reason FROM ({STD_PHARMACY_SQL}))"""
