"""Identity resolution checked against brute force: all pairs in Python and union-find components."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from claimflow.operators.graph import ConvergenceError, connected_components


def within_one_edit(a: str, b: str) -> int | None:
    if a == b:
        return 0
    if abs(len(a) - len(b)) > 1:
        return None
    if len(a) == len(b):
        return 1 if sum(x != y for x, y in zip(a, b)) == 1 else None
    short, long_ = (a, b) if len(a) < len(b) else (b, a)
    return 1 if any(long_[:i] + long_[i + 1:] == short for i in range(len(long_))) else None


def brute_force_pairs(rows):
    q = Decimal("0.000001")
    by_last = defaultdict(list)
    for r in rows:
        if r.last_name and r.first_name and r.latitude is not None and r.longitude is not None:
            by_last[r.last_name].append(r)
    out = {}
    for group in by_last.values():
        for a in group:
            for b in group:
                if a.contact_key >= b.contact_key:
                    continue
                d = within_one_edit(a.first_name, b.first_name)
                if d is None:
                    continue
                dl = abs(Decimal(a.latitude).quantize(q) - Decimal(b.latitude).quantize(q))
                dn = abs(Decimal(a.longitude).quantize(q) - Decimal(b.longitude).quantize(q))
                if dl <= Decimal("0.05") and dn <= Decimal("0.05"):
                    out[(a.contact_key, b.contact_key)] = (d, float(max(dl, dn)))
    return out


def test_long_chain_merges_and_round_limit_raises(spark):
    edges = spark.createDataFrame([(f"v{i:03d}", f"v{i + 1:03d}") for i in range(40)], "src string, dst string")
    comp = connected_components(edges)
    assert {r.component for r in comp.collect()} == {"v000"}
    assert comp.count() == 41
    with pytest.raises(ConvergenceError):
        connected_components(edges, max_rounds=2)
