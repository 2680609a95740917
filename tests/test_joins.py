"""Join operators checked against brute force in Python on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from claimflow.operators.joins import asof_join, salted_join


def brute_asof(left, right):
    out = {}
    for lid, key, t in left:
        best = None
        if key is not None and t is not None:
            for rkey, rt, val in right:
                if rkey == key and rt <= t and (best is None or rt > best[0]):
                    best = (rt, val)
        out[lid] = best
    return out


@pytest.mark.parametrize("time_type", ["timestamp", "timestamp_ntz"])
def test_asof_join_matches_brute_force(spark, time_type):
    rng = random.Random(7)
    base = dt.datetime(2020, 1, 1)
    right = []
    # Made-up versions: key 1 is hot (many versions over many days), key 2 has one, key 3 none.
    for i in range(300):
        right.append((1, base + dt.timedelta(hours=rng.randrange(0, 24 * 60), minutes=rng.randrange(60)), f"v1-{i}"))
    right.append((2, base + dt.timedelta(days=10), "v2"))
    right = list({(k, t): (k, t, v) for k, t, v in right}.values())
    left = []
    for i in range(500):
        key = rng.choice([1, 1, 1, 2, 3, None])
        t = base + dt.timedelta(hours=rng.randrange(-48, 24 * 70), minutes=rng.randrange(60))
        left.append((i, key, t))
    # Exact ties with a version time, a NULL time, and times far after the last version.
    left += [(1000 + j, k, t) for j, (k, t, _) in enumerate(right[:20])]
    left += [(2000, 1, None), (2001, 2, base + dt.timedelta(days=400)), (2002, 2, base + dt.timedelta(days=10))]
    ldf = spark.createDataFrame(left, f"lid int, k int, t {time_type}")
    rdf = spark.createDataFrame(right, f"k int, rt {time_type}, val string")
    got = {r.lid: (r._asof.rt, r._asof.val) if r._asof else None
           for r in asof_join(ldf, rdf, "k", "t", "rt").collect()}
    want = brute_asof(left, right)
    assert len(got) == len(left)
    assert got == want


def test_salted_join_equals_plain_join_with_hot_keys(spark):
    rng = random.Random(3)
    left = [(rng.choice([1, 1, 1, 1, 2, 3, None]), i) for i in range(400)]
    right = [(rng.choice([1, 1, 2, 4, None]), 1000 + i) for i in range(300)]
    ldf = spark.createDataFrame(left, "k int, a int")
    rdf = spark.createDataFrame(right, "k int, b int")
    got = sorted(tuple(r) for r in salted_join(ldf, rdf, "k", pairs_per_task=500, hot_rows=50).collect())
    want = sorted((k, a, b) for k, a in left for k2, b in right if k is not None and k == k2)
    assert got == want
