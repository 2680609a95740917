"""Studies over curated claims, on small made-up patients and against reference SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest

from claimflow.plans import curate, studies
from claimflow.sources import tables
from tests.compare import assert_same_rows

START = dt.date(2015, 6, 1)
AT = dt.datetime(2015, 7, 1)
DRUG, OTHER_DRUG = "00000001234", "00000009999"


@pytest.fixture(scope="module")
def lists(spark):
    return (spark.createDataFrame([("1234",), ("0-1234",), ("00000001234",)], "ndc string"),
            spark.createDataFrame([("v10  ",), ("25.0",)], "diagnosis_code string"))


def claims(spark, rows):
    """Curated claims from (patient, days after START, code, paid); the code stands in the second slot."""
    return spark.createDataFrame(
        [(p, "999", code, None, None, START + dt.timedelta(d), Decimal(paid), Decimal(500), AT) for p, d, code, paid in rows],
        "Patient_ID string, Diagnosis_Code_1 string, Diagnosis_Code_2 string, Diagnosis_Code_3 string, Diagnosis_Code_4 string, "
        "Service_Date date, Amount_Paid decimal(12,2), Amount_Billed decimal(12,2), Received_At timestamp_ntz")


def fills(spark, rows):
    return spark.createDataFrame([(p, ndc, START + dt.timedelta(d)) for p, d, ndc in rows], "Patient_ID string, NDC string, Fill_Date date")


def test_costs_count_from_180_days_before_to_179_after(spark, lists):
    medical = claims(spark, [("a", d, None, f"{2 ** n}.10") for n, d in enumerate([-181, -180, -1, 0, 179, 180])]
                     + [("a", 900, "V10", "1000"), ("b", -400, "250", "-3"), ("c", 0, None, "7"), ("a", 0, None, "-0.60")])
    pharmacy = fills(spark, [("a", 0, DRUG), ("a", 50, DRUG), ("a", -90, OTHER_DRUG), ("b", 800, DRUG), ("c", 0, DRUG), ("d", 0, DRUG)])
    got = {r.Patient_ID: tuple(r)[1:] for r in studies.treatment_cost_change(medical, pharmacy, *lists).collect()}
    assert got == {"a": (START, 2, Decimal("6.20"), 3, Decimal("23.60"), True),
                   "b": (START + dt.timedelta(800), 0, Decimal("0.00"), 0, Decimal("0.00"), False)}


def test_each_control_serves_once_and_none_is_wasted(spark, lists):
    """Made-up patients: 30 treated and 20 not in one quarter, 2 and 5 in the next."""
    people = [(f"t{n}", 0) for n in range(30)] + [(f"u{n}", 29) for n in range(20)] + [(f"x{n}", 30) for n in range(2)] + [
        (f"y{n}", 100) for n in range(5)]
    medical = claims(spark, [(p, d, "250", "1") for p, d in people] + [("t1", 5, "V10", "1"), ("u1", 29, "V10", "1")])
    pharmacy = fills(spark, [(p, 400, DRUG) for p, _ in people if p[0] in "tx"] + [("stranger", 0, DRUG)])
    got = studies.matched_controls(medical, pharmacy, *lists).collect()
    assert sorted(r.Patient_ID for r in got) == sorted(p for p, _ in people if p[0] in "tx")
    used = [r.control_id for r in got if r.control_id]
    assert len(used) == len(set(used)) == 22
    assert all(r.control_id is None or (r.Patient_ID[0], r.control_id[0]) in {("t", "u"), ("x", "y")} for r in got)


def test_matches_are_as_many_as_possible_in_every_group(spark, small_dir, duck_small):
    matched = studies.run_matched_controls(spark, small_dir)
    matched.createOrReplaceTempView("matched_patients")
    counts = spark.sql("SELECT diagnosis, quarter, count(*), count(control_id) FROM matched_patients GROUP BY ALL")
    assert assert_same_rows(counts, duck_small, studies.MATCHED_CONTROL_COUNTS_SQL) > 0


def test_a_code_needs_more_than_half_of_the_votes(spark, lists):
    """Made-up fills: CLEAR has two votes of three, HALF two of four, TIE one of two."""
    votes = {"CLEAR": [DRUG, DRUG, OTHER_DRUG], "HALF": [DRUG, DRUG, OTHER_DRUG, "11111111111"], "TIE": [DRUG, OTHER_DRUG], None: [DRUG]}
    rows = [(f"p{n}", ndc, "6/1/15", "30", None, name, "PH1", "5", AT) for name, codes in votes.items() for n, ndc in enumerate(codes)]
    faulty = [("p0", "N/A", "6/1/15", "30.0", "", name, "PH1", "$5.00", at) for name in [*votes, "UNSEEN"] for at in (AT, AT - dt.timedelta(1))]
    never = [(None, "N/A", "6/1/15", "30", None, "CLEAR", "PH1", "5", AT), ("p0", None, "6/1/35", "30", None, "CLEAR", "PH1", "5", AT)]
    missing = [("p9", None, "6/1/15", "30", None, "clear ", "PH1", "5", AT)]
    pharmacy = spark.createDataFrame(rows + faulty + never + missing, ", ".join(f"{c} string" for c in tables.PHARMACY_COLUMNS[:-1]) + ", Received_At timestamp_ntz")
    got = studies.recover_drug_codes(pharmacy, lists[0]).collect()
    assert {(r.Patient_ID, r.Drug_Name): (r.recovered_NDC, r.listed, r.already_valid) for r in got} == {
        ("p0", "CLEAR"): (DRUG, True, True), ("p9", "CLEAR"): (DRUG, True, False), ("p0", "HALF"): (None, False, False),
        ("p0", "TIE"): (None, False, False), ("p0", None): (None, False, False), ("p0", "UNSEEN"): (None, False, False)}
    assert {r.Received_At for r in got} == {AT, AT - dt.timedelta(1)} and len(got) == 6


def test_extract_names_no_patient_and_keeps_its_secret(spark, small_dir, duck_small):
    inputs = (curate.curate_medical(tables.medical(spark, small_dir)), curate.curate_pharmacy(tables.pharmacy(spark, small_dir)),
              tables.ndc_list(spark, small_dir), tables.diagnosis_list(spark, small_dir))
    secret = "made-up secret for this test"
    extract = studies.research_extract(*inputs, secret)
    assert_same_rows(extract.drop("patient_token"), duck_small, studies.RESEARCH_EVENTS_SQL)
    plan = extract._jdf.queryExecution().toString()
    assert secret not in plan and secret.encode().hex() not in plan
    rows, again = extract.collect(), studies.research_extract(*inputs, secret).collect()
    assert Counter(rows) == Counter(again)
    tokens = {r.patient_token for r in rows}
    assert tokens.isdisjoint(r.patient_token for r in studies.research_extract(*inputs, "another").collect())
    patients = {r[0] for r in inputs[0].select("Patient_ID").collect()}
    assert not patients & {str(value) for row in rows for value in row} and {t for _, t in extract.dtypes} == {"string", "int"}
    assert min(r.day for r in rows) == 0


def test_tokens_need_a_secret(spark):
    with pytest.raises(ValueError):
        studies.patient_tokens(spark.createDataFrame([("1",)], "Patient_ID string"), "")
