"""Approximate profiles stay within their stated error bounds against exact answers."""

from __future__ import annotations

import math

from claimflow.plans import monitoring
from claimflow.sources import tables
from tests.compare import duck_views


def _within(est: dict, exact: dict, share_5pct: float = 0.95) -> None:
    assert set(est) == set(exact)
    errors = [abs(est[k] - exact[k]) / exact[k] for k in exact if exact[k]]
    assert all(e <= 0.10 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= share_5pct * len(errors)


def test_patients_per_drug(spark, mid_dir):
    got = monitoring.run_approx_patients_per_drug(spark, mid_dir).collect()
    exact = duck_views(mid_dir).sql(monitoring.PATIENTS_PER_DRUG_EXACT_SQL).fetchall()
    assert {r.NDC: r.fills for r in got} == {n: f for n, f, _ in exact}
    _within({r.NDC: r.patients_est for r in got}, {n: p for n, _, p in exact})


def test_daily_distinct_patients(spark, mid_dir):
    got = monitoring.run_approx_daily_distinct_patients(spark, mid_dir).collect()
    exact = duck_views(mid_dir).sql(monitoring.DAILY_DISTINCT_PATIENTS_EXACT_SQL).fetchall()
    assert {r.received_date: r.rows for r in got} == {d: n for d, n, _ in exact}
    _within({r.received_date: r.patients_est for r in got}, {d: p for d, _, p in exact})


def test_paid_quantiles_rank_error(spark, mid_dir):
    got = {r.month: r for r in monitoring.run_approx_paid_quantiles(spark, mid_dir).collect()}
    months = dict(duck_views(mid_dir).sql(monitoring.PAID_AMOUNTS_BY_MONTH_SQL).fetchall())
    assert set(got) == set(months)
    for month, values in months.items():
        n = len(values)
        assert got[month].claims == n
        for q, est in ((0.5, got[month].p50), (0.95, got[month].p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks, (month, est)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n


def test_frequent_diagnoses_are_all_found(spark, small_dir):
    rows = monitoring.run_approx_top_diagnoses(spark, small_dir).collect()
    assert rows and all(r.est_entries > 0 for r in rows)
    entries = monitoring.approx_top_diagnoses(tables.medical(spark, small_dir), share=0.0).count()
    assert entries >= len(rows)
