"""Streaming jobs: results equal the batch jobs, and a stop and restart neither loses nor repeats rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimflow.operators.reshape import dedup_rows
from claimflow.plans import cohort
from claimflow.sources import tables
from claimflow.streaming import stream_jobs as sj


def _split(spark, df, folder, parts):
    """Add ``parts`` new files to the watched folder, as a feed delivers them."""
    df.repartition(parts).write.mode("append").parquet(folder)


def test_stage_and_clean_survive_a_restart(spark, small_dir, scratch):
    pharmacy = tables.pharmacy(spark, small_dir)
    first, second = pharmacy.randomSplit([0.5, 0.5], seed=3)
    _split(spark, first, f"{scratch}/in", 2)
    sj.run_to_end(sj.stage_claims(spark, f"{scratch}/in", pharmacy.schema, f"{scratch}/staged", f"{scratch}/ck1"))
    sj.run_to_end(sj.clean_fills(spark, f"{scratch}/in", pharmacy.schema, f"{scratch}/clean", f"{scratch}/ck2", 1))
    # New files arrive; both queries restart from their checkpoints.
    _split(spark, second, f"{scratch}/in", 3)
    sj.run_to_end(sj.stage_claims(spark, f"{scratch}/in", pharmacy.schema, f"{scratch}/staged", f"{scratch}/ck1"))
    sj.run_to_end(sj.clean_fills(spark, f"{scratch}/in", pharmacy.schema, f"{scratch}/clean", f"{scratch}/ck2", 1))
    # And a restart with nothing new adds nothing.
    sj.run_to_end(sj.stage_claims(spark, f"{scratch}/in", pharmacy.schema, f"{scratch}/staged", f"{scratch}/ck1"))

    staged = spark.read.parquet(f"{scratch}/staged")
    assert staged.exceptAll(pharmacy).count() == 0 and pharmacy.exceptAll(staged).count() == 0
    clean = spark.read.parquet(f"{scratch}/clean")
    want = cohort.clean_fills(dedup_rows(pharmacy))
    assert clean.exceptAll(want).count() == 0 and want.exceptAll(clean).count() == 0


def test_cohort_stream_equals_batch(spark, small_dir, scratch):
    med, rx = tables.medical(spark, small_dir), tables.pharmacy(spark, small_dir)
    _split(spark, med, f"{scratch}/med", 3)
    _split(spark, rx, f"{scratch}/rx", 3)
    ndc, dx = tables.ndc_list(spark, small_dir), tables.diagnosis_list(spark, small_dir)
    sj.run_to_end(sj.cohort_updates(spark, f"{scratch}/med", f"{scratch}/rx", ndc, dx, f"{scratch}/out",
                                    f"{scratch}/ck", max_files=1))
    got = spark.read.parquet(f"{scratch}/out")
    want = cohort.cohort_pairs(med, rx, ndc, dx)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_only_the_newest_snapshots_of_a_run_are_kept(spark, scratch):
    snapshots = sj.Snapshots(f"{scratch}/out")
    for number in (8, 9, 10, 11, 12):
        snapshots.add(spark.range(number), number)
    assert sj.read_snapshot(spark, f"{scratch}/out").count() == 12
    assert len(sj.complete_folders(spark, f"{scratch}/out", "batch_id=")) == sj.KEPT_SNAPSHOTS


def test_claims_off_the_lists_leave_no_state(spark, scratch):
    """Made-up claims: no listed code, no listed drug, or no patient."""
    med = spark.createDataFrame([("1", "999"), ("", "250"), (None, "250")], "Patient_ID string, Diagnosis_Code_1 string")
    rx = spark.createDataFrame([("1", "999"), ("", "1234"), (None, "1234")], "Patient_ID string, NDC string")
    for df, columns, folder in ((med, tables.MEDICAL_COLUMNS, "med"), (rx, tables.PHARMACY_COLUMNS, "rx")):
        full = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("timestamp_ntz" if c == "Received_At" else "string").alias(c)
                           for c in columns])
        _split(spark, full, f"{scratch}/{folder}", 1)
    query = sj.cohort_updates(spark, f"{scratch}/med", f"{scratch}/rx", spark.createDataFrame([("1234",)], "ndc string"),
                              spark.createDataFrame([("250",)], "diagnosis_code string"), f"{scratch}/out", f"{scratch}/ck")
    sj.run_to_end(query)
    operators = [o for progress in query.recentProgress for o in progress["stateOperators"]]
    assert operators and all(o["numRowsTotal"] == 0 for o in operators)
