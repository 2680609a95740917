"""The layered claims flow: a fault at each layer stops what follows, leaves published tables alone, and reruns add nothing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimflow.plans import layers, quality
from claimflow.sources import tables
from claimflow.sources.files import read_published

AT = dt.datetime(2015, 2, 1)
MEDICAL = ", ".join(f"{c} string" for c in tables.MEDICAL_COLUMNS[:-1]) + ", Received_At timestamp_ntz"
PHARMACY = ", ".join(f"{c} string" for c in tables.PHARMACY_COLUMNS[:-1]) + ", Received_At timestamp_ntz"


def claims(spark, paid: str = "5.00"):
    """Made-up claims: one with two diagnoses, one without a patient."""
    return spark.createDataFrame(
        [("1", "250", "V10", None, None, "1/2/15", paid, "9.00", AT), (None, "250", None, None, None, "1/2/15", "1", "2", AT)], MEDICAL)


def fills(spark, *patients: str):
    return spark.createDataFrame([(p, "12345678901", "1/5/15", "30", "30", "DRUG", "PH000001", "5", AT) for p in patients], PHARMACY)


def run(spark, path, medical, pharmacy, run_id="one"):
    report = layers.layered_claims_run(spark, {tables.MEDICAL: medical, tables.PHARMACY: pharmacy}, path, run_id).collect()
    return {table: [tuple(r)[2:] for r in report if r.table_name == table] for table in (tables.MEDICAL, tables.PHARMACY)}


def stored(spark, path, table) -> list[int]:
    own = f"{path}/{table}"
    return [*(read_published(spark, f"{own}/{layer}").count() for layer in layers.LAYERS[:3]), spark.read.parquet(f"{own}/warehouse/fact").count()]


def test_clean_input_passes_and_a_rerun_adds_nothing(spark, scratch):
    want = {tables.MEDICAL: [(2, 0, "passed"), (1, 0, "passed"), (1, 0, "passed"), (2, 0, "passed")],
            tables.PHARMACY: [(2, 0, "passed")] * 4}
    for run_id in ("one", "two"):
        assert run(spark, scratch, claims(spark), fills(spark, "1", "2"), run_id) == want
        assert stored(spark, scratch, tables.MEDICAL) == [2, 1, 1, 2] and stored(spark, scratch, tables.PHARMACY) == [2, 2, 2, 2]
    rejected = spark.read.parquet(f"{scratch}/{tables.MEDICAL}/quarantine")
    assert {(r.run_id, r.reason) for r in rejected.collect()} == {("one", "missing_field"), ("two", "missing_field")}
    runs = spark.read.parquet(f"{scratch}/report").groupBy("run_id").count()
    assert {tuple(r) for r in runs.collect()} == {("one", 8), ("two", 8)}


def test_an_empty_table_fails_at_once(spark, scratch):
    got = run(spark, scratch, claims(spark).limit(0), fills(spark, "1"))
    assert got[tables.MEDICAL] == [(0, 1, "failed")] + [(None, None, "not_run")] * 3
    assert got[tables.PHARMACY][-1] == (1, 0, "passed")


def test_a_rerun_replaces_only_its_own_metrics(spark, scratch):
    report = spark.createDataFrame([("t", "staged", 1, 0, "passed")], layers.REPORT_SCHEMA)
    quality.append_metrics(report, scratch, "a")
    quality.append_metrics(report, scratch, "b")
    quality.append_metrics(report, scratch, "b")
    assert spark.read.parquet(scratch).where(F.col("row_count") == 1).count() == 2
