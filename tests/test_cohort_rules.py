"""Cohort rules on small hand-made rows: fan-out, NULL keys, exact matching, list spellings, salting."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimflow.operators.joins import broadcast_if_small, row_count_at_most, salted_join
from claimflow.operators.reshape import dedup_rows
from claimflow.plans import cohort
from claimflow.sources import tables

MED_SCHEMA = ", ".join(f"{c} {'timestamp_ntz' if c == 'Received_At' else 'string'}" for c in tables.MEDICAL_COLUMNS)
RX_SCHEMA = ", ".join(f"{c} {'timestamp_ntz' if c == 'Received_At' else 'string'}" for c in tables.PHARMACY_COLUMNS)


def _med(spark, rows):
    return spark.createDataFrame([(*r, None) for r in rows], MED_SCHEMA)


def _rx(spark, rows):
    return spark.createDataFrame([(*r, None, None, "PH000001", None, None) for r in rows], RX_SCHEMA)


def test_pairs_are_n_times_m_and_null_ids_never_match(spark):
    # Patient 1: two listed lines and three listed fills -> six pairs. NULL and empty ids on both sides.
    med = _med(spark, [
        ("1", "250", None, None, None, "1/1/15", "1", "2"),
        ("1", "401", None, None, None, "1/2/15", "1", "2"),
        (None, "250", None, None, None, "1/1/15", "1", "2"),
        ("", "250", None, None, None, "1/1/15", "1", "2"),
    ])
    rx = _rx(spark, [
        ("1", "1234567", "1/3/15", "30"),
        ("1", "12345-6789-01", "1/4/15", "30"),
        ("1", "00001234567", "1/5/15", "30"),
        (None, "1234567", "1/3/15", "30"),
        ("", "1234567", "1/3/15", "30"),
    ])
    ndc = spark.createDataFrame([("1234567",), ("12345678901",)], "ndc string")
    dx = spark.createDataFrame([("250",), ("401",)], "diagnosis_code string")
    pairs = cohort.cohort_pairs(med, rx, ndc, dx)
    assert pairs.count() == 6
    assert pairs.columns[:6] == ["Patient_ID", "Diagnosis_Code", "Service_Date", "Med_Amount_Paid",
                                 "Med_Amount_Billed", "NDC"]
    fan = cohort.cohort_fanout(med, rx, ndc, dx).collect()
    assert [(r.Patient_ID, r.condition_rows, r.drug_rows, r.pairs) for r in fan] == [("1", 2, 3, 6)]


def test_codes_match_exactly_unless_trimmed(spark):
    med = _med(spark, [("1", "V571", "v571", "V571    ", "", "1/1/15", "1", "2")])
    dx = spark.createDataFrame([("V571    ",)], "diagnosis_code string")
    exact = {r.Diagnosis_Code for r in cohort.condition_lines(med, dx).collect()}
    trimmed = {r.Diagnosis_Code for r in cohort.condition_lines(med, dx, trim_keys=True).collect()}
    assert exact == {"V571    "}
    assert trimmed == {"V571", "v571", "V571    "}


def test_unpivot_keeps_blank_slots_and_collapses_repeated_codes(spark):
    med = _med(spark, [("1", "250", "250", None, "", "1/1/15", "1", "2")])
    assert {r.Diagnosis_Code for r in cohort.medical_lines(med).collect()} == {"250", None, ""}
    assert [r.Diagnosis_Code for r in cohort.medical_lines(med, drop_empty=True).collect()] == ["250"]


def test_drug_listed_in_two_spellings_doubles_fills(spark):
    rx = _rx(spark, [("1", "1234567", "1/3/15", "30"), ("1", " 1234567\t", "1/3/15", "30")])
    ndc = spark.createDataFrame([("1234567",), ("00001234567",), ("1234567",)], "ndc string")
    fills = cohort.drug_fills(rx, ndc)
    # Two raw fills survive de-duplication (spelled differently), each joined to two list spellings.
    assert fills.count() == 4
    assert {r.NDC for r in fills.collect()} == {"00001234567"}
    assert cohort.drug_fills_clean_dedup(rx, ndc).count() == 1


def test_dedup_is_idempotent_and_keeps_one_of_each(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", "x"), (None, None), (None, None)], "k string, v string")
    once = dedup_rows(df)
    assert once.count() == 3
    assert dedup_rows(once).count() == 3
    assert df.exceptAll(df).count() == 0 and once.subtract(df).count() == 0


def test_salted_join_equals_plain_join_when_every_key_is_hot(spark):
    left = spark.range(0, 300).select((F.col("id") % 3).alias("k"), F.col("id").alias("l"))
    right = spark.range(0, 200).select((F.col("id") % 4).alias("k"), F.col("id").alias("r"))
    plain = left.join(right, "k").select("k", "l", "r")
    salted = salted_join(left, right, "k", pairs_per_task=100, hot_rows=10)
    assert salted.count() == plain.count() == 100 * 50 * 3
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_salted_join_multiple_keys_and_null_keys(spark):
    left = spark.createDataFrame([(1, "a", 1), (1, "a", 2), (None, "a", 3), (2, None, 4)], "k1 int, k2 string, l int")
    right = spark.createDataFrame([(1, "a", 10), (1, "a", 11), (None, "a", 12), (2, None, 13)],
                                  "k1 int, k2 string, r int")
    got = sorted(tuple(r) for r in salted_join(left, right, ["k1", "k2"], pairs_per_task=1, hot_rows=1).collect())
    assert got == [(1, "a", 1, 10), (1, "a", 1, 11), (1, "a", 2, 10), (1, "a", 2, 11)]


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(5)
    assert row_count_at_most(small, 5) and not row_count_at_most(small, 4)
    plan = small.join(broadcast_if_small(spark.range(3), 3), "id")._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan


def test_sort_by_patient_compares_text(spark):
    from claimflow.operators.reshape import sort_by_patient

    df = spark.createDataFrame([("2",), ("10",), ("1",)], "Patient_ID string")
    assert [r.Patient_ID for r in sort_by_patient(df).collect()] == ["1", "10", "2"]


def test_join_fanout_is_n_times_m(spark):
    from claimflow.operators.joins import join_fanout

    a = spark.createDataFrame([("J",), ("J",), ("K",)], "x string")
    b = spark.createDataFrame([("J",), ("J",), ("J",), ("L",)], "y string")
    rows = join_fanout(a, b, "x", "y", "J").collect()
    assert [(r.key, r.left_rows, r.right_rows, r.joined_rows) for r in rows] == [("J", 2, 3, 6)]
    assert a.join(b, a.x == b.y).where("x = 'J'").count() == 6


def _rx_supply(spark, rows):
    """Fills given as (patient, drug code, fill date, days supply)."""
    return spark.createDataFrame([(p, n, f, None, d, None, "PH000001", None, None) for p, n, f, d in rows], RX_SCHEMA)


def _brute_adherence(fills, period=365, threshold=0.8):
    """Covered days counted one by one, from (patient, ndc, fill date, supply) tuples."""
    import datetime as dt
    by_key = {}
    for pid, ndc, start, days in fills:
        by_key.setdefault((pid, ndc), []).append((start, days))
    out = {}
    for key, items in by_key.items():
        first = min(s for s, _ in items)
        end = first + dt.timedelta(days=period)
        covered = {s + dt.timedelta(days=k) for s, d in items for k in range(d)}
        days_covered = sum(1 for d in covered if d < end)
        fill_days = len({s for s, _ in items if s < end})
        out[key] = (first, fill_days, days_covered, days_covered / period, days_covered / period >= threshold)
    return out


def test_fill_adherence_counts_each_covered_day_once(spark):
    import datetime as dt
    # Made-up fills: patient 1 has overlapping, repeated and respelled fills and a fill running past the
    # period end; patient 2 has a gap and an unreadable supply; patient 3 has no listed diagnosis.
    med = _med(spark, [
        ("1", "250", None, None, None, "1/1/15", "1", "2"),
        ("2", "250", None, None, None, "1/1/15", "1", "2"),
        ("3", "999", None, None, None, "1/1/15", "1", "2"),
    ])
    rx = _rx_supply(spark, [
        ("1", "1234567", "1/1/15", "30"),
        ("1", "1234567", "1/1/15", "30"),
        ("1", "0000-1234-567", "1/1/15", "30"),
        ("1", "1234567", "1/20/15", "30"),
        ("1", "1234567", "3/1/15", "90"),
        ("1", "1234567", "12/20/15", "90"),
        ("1", "1234567", "2016-06-01", "30"),
        ("1", "12345678901", "2/1/15", "7"),
        ("2", "1234567", "1/1/15", "30"),
        ("2", "1234567", "6/1/15", "60"),
        ("2", "1234567", "7/1/15", "x"),
        ("2", "1234567", "7/2/15", "0"),
        ("2", "1234567", "2/30/15", "30"),
        ("3", "1234567", "1/1/15", "30"),
    ])
    ndc = spark.createDataFrame([("1234567",), ("12345678901",)], "ndc string")
    dx = spark.createDataFrame([("250",)], "diagnosis_code string")
    d = dt.date
    fills = [
        ("1", "00001234567", d(2015, 1, 1), 30), ("1", "00001234567", d(2015, 1, 20), 30),
        ("1", "00001234567", d(2015, 3, 1), 90), ("1", "00001234567", d(2015, 12, 20), 90),
        ("1", "00001234567", d(2016, 6, 1), 30), ("1", "12345678901", d(2015, 2, 1), 7),
        ("2", "00001234567", d(2015, 1, 1), 30), ("2", "00001234567", d(2015, 6, 1), 60),
    ]
    want = _brute_adherence(fills)
    got = {(r.Patient_ID, r.NDC): (r.first_fill_date, r.fill_days, r.days_covered, r.pdc, r.adherent)
           for r in cohort.fill_adherence(med, rx, ndc, dx).collect()}
    assert set(got) == set(want)
    for key, (first, fill_days, days_covered, pdc, adherent) in want.items():
        g = got[key]
        assert g[:3] == (first, fill_days, days_covered) and abs(g[3] - pdc) < 1e-12 and g[4] == adherent


def test_sort_by_patient_spreads_a_hot_patient(spark):
    from claimflow.operators.reshape import sort_by_patient
    # Made-up rows: one patient holds most of them.
    rows = [("hot", i) for i in range(400)] + [(str(i), i) for i in range(40)] + [(None, 1)]
    df = spark.createDataFrame(rows, "Patient_ID string, n int").repartition(4)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        out = sort_by_patient(df)
        ids = [r.Patient_ID for r in out.collect()]
        per_task = out.rdd.glom().map(lambda part: sum(1 for r in part if r.Patient_ID == "hot")).collect()
    finally:
        spark.conf.set(key, before)
    assert ids == sorted(ids, key=lambda x: (x is not None, x or ""))
    assert sum(per_task) == 400 and max(per_task) < 400


def test_mistyped_days_supply_does_not_overflow(spark):
    medical = spark.createDataFrame([("1", "250")], "Patient_ID string, Diagnosis_Code_1 string").select(
        "*", *[F.lit(None).cast("string").alias(c) for c in (
            "Diagnosis_Code_2", "Diagnosis_Code_3", "Diagnosis_Code_4", "Amount_Paid", "Amount_Billed")],
        F.lit("1/2/15").alias("Service_Date"))
    fills = spark.createDataFrame([("1", "00000000011", "1/3/15", "2147483647")],
                                  "Patient_ID string, NDC string, Fill_Date string, Days_Supply string")
    got = cohort.fill_adherence(medical, fills, spark.createDataFrame([("11",)], "ndc string"),
                                spark.createDataFrame([("250",)], "diagnosis_code string")).collect()
    assert [r.days_covered for r in got] == [365]


def test_sorted_lines_come_back_in_order_from_several_files(spark, mid_dir):
    merging, packing = "spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(packing)
    spark.conf.set(merging, "false")
    spark.conf.set(packing, "64k")
    try:
        patients = [r.Patient_ID for r in cohort.run_sort_by_patient(spark, mid_dir).select("Patient_ID").collect()]
    finally:
        spark.conf.unset(merging)
        spark.conf.set(packing, before)
    known = [p for p in patients if p is not None]
    assert known == sorted(known) and patients[len(patients) - len(known):] == known


def test_every_column_becomes_text_that_keeps_its_value(spark):
    import datetime as dt

    from claimflow.operators.reshape import stringify_columns

    rows = [(2**40, " A b ", None, 0.1 + 0.2, -1e-7, dt.datetime(2015, 1, 2, 3, 4, 5, 600)), (7, "", "nan", None, 41.0, dt.datetime(2015, 1, 2))]
    df = spark.createDataFrame(rows, "account_id long, first_name string, last_name string, latitude double, longitude double, updated_at timestamp_ntz")
    text = stringify_columns(df)
    assert text.columns == df.columns and {kind for _, kind in text.dtypes} == {"string"}
    got = [tuple(r) for r in text.collect()]
    assert [(int(r[0]), r[1], r[2], r[3] and float(r[3]), float(r[4]), dt.datetime.fromisoformat(r[5])) for r in got] == rows
    assert got[0][5] == "2015-01-02 03:04:05.0006"
