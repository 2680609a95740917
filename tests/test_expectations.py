"""Bounds for daily volumes and completeness of months, against plain Python on made-up arrivals."""

from __future__ import annotations

import datetime as dt
import math
import random

from claimflow.plans import expectations
from claimflow.sources import tables

AS_OF = dt.date(2016, 12, 31)
SCHEMA = "claim_type string, event_date date, Received_At timestamp_ntz"


def made_up_claims() -> list[tuple]:
    rng = random.Random(4)
    rows = []
    for _ in range(800):
        event = dt.date(2016, 1, 1) + dt.timedelta(rng.randrange(380))
        arrived = event + dt.timedelta(int(rng.expovariate(1 / 40)) - 2)
        rows.append((rng.choice(["medical", "pharmacy"]), event, dt.datetime.combine(arrived, dt.time(23, 59))))
    return rows + [("rare", dt.date(2016, 2, 1), dt.datetime(2016, 9, 1))]


def plain_completion(rows: list[tuple], as_of: dt.date) -> dict:
    def months(a: dt.date, b: dt.date) -> int:
        return (b.year - a.year) * 12 + b.month - a.month

    known = [(kind, d.replace(day=1), max(months(d, r.date()), 0), months(d, as_of)) for kind, d, r in rows if r.date() <= as_of]
    known = [row for row in known if row[3] >= 0]

    def growth(kind: str, k: int) -> float:
        old = [lag for other, _, lag, age in known if other == kind and age >= k + 1]
        before = sum(lag <= k for lag in old)
        return sum(lag <= k + 1 for lag in old) / before if before else 1.0

    result = {}
    for kind, month, _, age in set(known):
        arrived = sum(row[:2] == (kind, month) for row in known)
        result[kind, month] = (arrived, arrived * math.prod(growth(kind, k) for k in range(age, 30)))
    return result


def test_completion_equals_a_plain_triangle_and_ignores_later_rows(spark):
    rows = made_up_claims()
    later = [("medical", dt.date(2016, 12, 1), dt.datetime(2017, 1, 1))] * 50
    want = plain_completion(rows, AS_OF)
    for claims in (rows, rows + later):
        triangle = expectations.arrival_triangle(spark.createDataFrame(claims, SCHEMA), AS_OF)
        got = {(r.claim_type, r.month): r for r in expectations.claims_completion(triangle).collect()}
        assert got.keys() == want.keys()
        for key, (arrived, expected) in want.items():
            assert got[key].arrived == arrived and math.isclose(got[key].expected, expected) and got[key].expected >= arrived
            assert math.isclose(got[key].completeness, arrived / expected)


def test_a_quiet_day_leaves_its_bounds_in_each_layer(spark):
    """Made-up fills: twelve a day, a quarter without a patient; the 36th day brings one, the 38th none."""
    start = dt.datetime(2016, 3, 1, 8)
    per_day = [12] * 35 + [1, 12, 0, 12]
    rows = [(None if n % 4 == 3 else f"{d}-{n}", "12345678901", "3/1/16", "1", str(n), "D", "PH000001", "1", start + dt.timedelta(d))
            for d, many in enumerate(per_day) for n in range(many)]
    pharmacy = spark.createDataFrame(rows + rows[:20], ", ".join(f"{c} string" for c in tables.PHARMACY_COLUMNS[:-1]) + ", Received_At timestamp_ntz")
    medical = spark.createDataFrame([], ", ".join(f"{c} string" for c in tables.MEDICAL_COLUMNS[:-1]) + ", Received_At timestamp_ntz")
    metrics = expectations.layer_volume_metrics(medical, pharmacy).collect()
    assert len(metrics) == 3 * len(per_day)
    alerts = {(r.layer, (r.received_date - start.date()).days): (r.row_count, r.baseline, r.lower_bound, r.upper_bound) for r in metrics if r.alert}
    assert alerts == {("deduplicated", 35): (1, 12.0, 6.0, 18.0), ("deduplicated", 37): (0, 12.0, 6.0, 18.0)}
    assert {r.baseline for r in metrics if r.layer == "valid"} == {None, 9.0}
