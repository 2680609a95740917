"""Cleaning layers, gates, staging and the warehouse: publish rules, reruns and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from claimflow.operators import checks
from claimflow.plans import curate, quality
from claimflow.sources import tables
from claimflow.sources.files import publish, read_published


def test_reject_splits_every_row_once(spark, small_dir, scratch):
    checked = curate.reject_invalid_pharmacy(tables.pharmacy(spark, small_dir))
    clean_path, quarantine_path = curate.split_layers(checked, f"{scratch}/layers")
    clean = spark.read.parquet(clean_path).count()
    rejected = spark.read.parquet(quarantine_path)
    assert clean + rejected.count() == tables.pharmacy(spark, small_dir).count()
    assert rejected.where(F.col("reason").isNull()).count() == 0
    assert {r.reason for r in rejected.select("reason").distinct().collect()} <= {"missing_field", "bad_ndc", "future_date"}


def test_curate_rerun_replaces_the_mart(spark, small_dir, scratch):
    checked = curate.reject_invalid_medical(tables.medical(spark, small_dir))
    first = spark.read.parquet(curate.curate_job(checked, curate.MEDICAL_STD_COLUMNS, scratch)).count()
    second = spark.read.parquet(curate.curate_job(checked, curate.MEDICAL_STD_COLUMNS, scratch)).count()
    assert first == second > 0


def test_gate_publishes_only_when_every_check_passes(spark, scratch):
    good = spark.createDataFrame(
        [("1", "250", None, None, None, "1/1/15", "5.39", "12.32", None)],
        ", ".join(f"{c} string" if c != "Received_At" else f"{c} timestamp_ntz" for c in tables.MEDICAL_COLUMNS),
    )
    target = f"{scratch}/published"
    report = quality.quality_gate(spark, good, quality.medical_gate_checks(), target, f"{scratch}/s1")
    assert report.where("check = 'gate'").first()["passed"]
    assert read_published(spark, target).count() == 1

    # Paid above billed fails the gate: nothing is published and the earlier table stays.
    bad = good.withColumn("Amount_Paid", F.lit("99.00"))
    report = quality.quality_gate(spark, bad, quality.medical_gate_checks(), target, f"{scratch}/s2")
    rows = {r["check"]: r for r in report.collect()}
    assert rows["billed_ge_paid"]["failed"] == 1 and not rows["gate"]["passed"]
    assert read_published(spark, target).first()["Amount_Paid"] == "5.39"

    # A write that fails half-way leaves the earlier table readable.
    with pytest.raises(Exception):
        publish(spark.range(9).select(F.raise_error(F.lit("disk full")).cast("string").alias("Amount_Paid")), target)
    assert read_published(spark, target).first()["Amount_Paid"] == "5.39"

    # An empty input fails too.
    report = quality.quality_gate(spark, good.limit(0), quality.medical_gate_checks(), target, f"{scratch}/s3")
    rows = {r["check"]: r for r in report.collect()}
    assert rows["not_empty"]["failed"] == 1 and not rows["gate"]["passed"]


def test_staging_rerun_replaces_only_its_run(spark, small_dir, scratch):
    sources = {tables.MEDICAL: tables.medical(spark, small_dir)}
    quality.write_staged(quality.stage_raw(sources, "r1"), scratch)
    quality.write_staged(quality.stage_raw(sources, "r2"), scratch)
    quality.write_staged(quality.stage_raw(sources, "r1"), scratch)
    counts = {r.run_id: r["count"] for r in spark.read.parquet(scratch).groupBy("run_id").count().collect()}
    n = sources[tables.MEDICAL].count()
    assert counts == {"r1": n, "r2": n}
    assert not [p for p in os.listdir(scratch) if p.startswith(".spark-staging")]


def test_row_counts_name_an_empty_source(spark):
    staged = spark.createDataFrame([("b",)], "source string")
    report = checks.check_row_counts({"a": spark.range(0), "b": spark.range(1)}, staged).collect()
    assert sorted((r["check"], r["checked"], r["passed"]) for r in report) == [("row_count:a", 0, True), ("row_count:b", 1, True)]


def test_format_audits_keep_offenders_and_weigh_drugs_by_pairs(spark, scratch):
    fills = spark.createDataFrame([("00000000001",), ("1-2",), (None,), ("123456789012",)], "NDC string")
    report = quality.audit_ndc_formats(fills, f"{scratch}/offenders").first()
    assert tuple(report) == (4, 3, 1, False)
    assert {r.NDC for r in spark.read.parquet(f"{scratch}/offenders").collect()} == {"1-2", None, "123456789012"}
    drugs = spark.createDataFrame([("00000000001", 5), ("1-2", 3), ("123456789012", 2)], "NDC string, pairs long")
    assert tuple(quality.cohort_output_audit(drugs).first()) == (10, 5, 3, False)
    assert tuple(quality.cohort_output_audit(drugs.limit(0)).first()) == (0, 0, 0, True)
