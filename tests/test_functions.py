"""Column functions: the drug-code cleaning, date and amount parsing, code readings."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimflow.functions import (
    WHITESPACE,
    clean_ndc,
    is_ndc11,
    parse_amount,
    parse_claim_date,
    parse_days_supply,
    parse_quantity,
    proper_ndc,
    std_diagnosis,
    strip_ws,
)

# Input, cleaned code, passes the 11-character audit, passes the 11-digit check.
NDC_CASES = [
    ("12345678901", "12345678901", True, True),
    ("12345-6789-01", "12345678901", True, True),
    ("1234-5678-90", "01234567890", True, True),
    ("12345-678-90", "01234567890", True, True),
    ("1234567", "00001234567", True, True),
    (" 12345678\t", "00012345678", True, True),
    (" 1234567\n", "00001234567", True, True),
    ("1234-5678-9012", "123456789012", False, False),
    ("123 456", "0000123 456", True, False),
    ("- 123", "0000000 123", True, False),
    ("", "00000000000", True, True),
    ("N/A", "00000000N/A", True, False),
    ("12345678.0", "012345678.0", True, False),
    (None, None, False, False),
]


def _one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_clean_ndc_cases(spark):
    rows = _one_column(spark, [c[0] for c in NDC_CASES]).select(
        "x", clean_ndc("x").alias("c"), is_ndc11(clean_ndc("x")).alias("digits"),
        (F.length(clean_ndc("x")) == 11).alias("eleven"),
    ).collect()
    got = {r.x: (r.c, r.digits, bool(r.eleven)) for r in rows}
    for raw, cleaned, eleven, digits in NDC_CASES:
        assert got[raw] == (cleaned, digits, eleven), raw


def _python_clean(x: str) -> str:
    s = x.strip().replace("-", "")
    return s if len(s) >= 11 else s.rjust(11, "0")


def test_clean_ndc_agrees_with_python_and_is_idempotent(spark):
    rng = random.Random(7)
    alphabet = "0123456789-- ab/." + WHITESPACE
    values = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 16))) for _ in range(2000)]
    rows = _one_column(spark, values).select("x", clean_ndc("x").alias("c"), clean_ndc(clean_ndc("x")).alias("cc"))
    for r in rows.collect():
        assert r.c == _python_clean(r.x), repr(r.x)
        # Idempotent unless deleting a dash uncovers outer white space in a value left unpadded.
        if r.c[:1] not in WHITESPACE and r.c[-1:] not in WHITESPACE:
            assert r.cc == r.c


def test_clean_ndc_idempotent_on_the_tables(spark, mid_dir):
    df = spark.read.parquet(f"{mid_dir}/pharmacy_claims.parquet")
    assert df.where(clean_ndc(clean_ndc("NDC")) != clean_ndc("NDC")).count() == 0


def test_strip_matches_python(spark):
    values = [WHITESPACE + "a b" + WHITESPACE, "\x1c\x1dx　", "  ", "​x"]
    for r in _one_column(spark, values).select("x", strip_ws("x").alias("s")).collect():
        assert r.s == r.x.strip()


DATE_CASES = [
    ("4/9/15", dt.date(2015, 4, 9)),
    ("04/09/15", dt.date(2015, 4, 9)),
    (" 12/31/16 ", dt.date(2016, 12, 31)),
    ("2015-06-01", dt.date(2015, 6, 1)),
    ("2/29/16", dt.date(2016, 2, 29)),
    ("2/30/15", None),
    ("2/29/15", None),
    ("13/1/16", None),
    ("31/12/2015", None),
    ("2015-6-1", None),
    ("N/A", None),
    ("", None),
    (None, None),
    ("1/1/35", dt.date(2035, 1, 1)),
]


def test_parse_claim_date(spark):
    rows = _one_column(spark, [c[0] for c in DATE_CASES]).select("x", parse_claim_date("x").alias("d")).collect()
    got = {r.x: r.d for r in rows}
    for raw, want in DATE_CASES:
        assert got[raw] == want, raw


AMOUNT_CASES = [
    ("58.04", Decimal("58.04")),
    ("60", Decimal("60.00")),
    ("$1204.5", Decimal("1204.50")),
    (" 12.32 ", Decimal("12.32")),
    ("-5.00", Decimal("-5.00")),
    ("$-5", Decimal("-5.00")),
    ("-$5", None),
    ("$$5", None),
    ("5.123", None),
    ("5.", None),
    ("abc", None),
    ("", None),
    (None, None),
]


def test_parse_amount(spark):
    rows = _one_column(spark, [c[0] for c in AMOUNT_CASES]).select("x", parse_amount("x").alias("a")).collect()
    got = {r.x: r.a for r in rows}
    for raw, want in AMOUNT_CASES:
        assert got[raw] == want, raw


def test_quantity_and_days_supply(spark):
    rows = _one_column(spark, ["30", "90.0", "-30", "7.5", "x", None, " 14 "]).select(
        "x", parse_quantity("x").alias("q"), parse_days_supply("x").alias("d")
    ).collect()
    got = {r.x: (r.q, r.d) for r in rows}
    assert got["30"] == (Decimal("30.000"), 30)
    assert got["90.0"] == (Decimal("90.000"), None)
    assert got["-30"] == (Decimal("-30.000"), None)
    assert got["7.5"] == (Decimal("7.500"), None)
    assert got["x"] == (None, None)
    assert got[None] == (None, None)
    assert got[" 14 "] == (Decimal("14.000"), 14)


def test_std_diagnosis(spark):
    rows = _one_column(spark, [" 250.01 ", "v5861   ", ".", None, "V571"]).select(
        "x", std_diagnosis("x").alias("d")
    ).collect()
    got = {r.x: r.d for r in rows}
    assert got[" 250.01 "] == "25001"
    assert got["v5861   "] == "V5861"
    assert got["."] is None
    assert got[None] is None
    assert got["V571"] == "V571"


@pytest.mark.parametrize(
    "raw,proper",
    [
        ("1234-5678-90", "01234567890"),
        ("12345-678-90", "12345067890"),
        ("12345-6789-0", "12345678900"),
        ("12345-6789-01", "12345678901"),
        ("1234567", "00001234567"),
        (" 00332396347\t", "00332396347"),
        ("123456789012", None),
        ("N/A", None),
        ("1234-567-89", None),
    ],
)
def test_proper_ndc(spark, raw, proper):
    assert _one_column(spark, [raw]).select(proper_ndc("x")).first()[0] == proper
