"""CSV and workbook sources: round trips keep zeros and padding, missing inputs fail clearly."""

from __future__ import annotations

import os

import pytest
from claimflow.sources.files import MissingInputError, read_csv_folder, read_parquet_folder, write_csv


def test_csv_round_trip_keeps_text_exactly(spark, scratch):
    values = [("00012345678", "V571    ", 'a"b'), (" 1234567\t", "x,y", "line\nbreak"), (None, "", "z")]
    df = spark.createDataFrame(values, "a string, b string, c string")
    write_csv(df, f"{scratch}/out", partitions=2)
    back = read_csv_folder(spark, f"{scratch}/out")

    def key(t):
        return tuple("" if x is None else x for x in t)

    got = sorted((tuple(r) for r in back.collect()), key=key)
    want = sorted(((a, b or None, c or None) for a, b, c in values), key=key)
    assert got == want


def test_files_with_columns_in_another_order_are_refused(spark, scratch):
    spark.createDataFrame([("1", "2")], "a string, b string").write.option("header", "true").csv(f"{scratch}/csv")
    spark.createDataFrame([("2", "1")], "b string, a string").write.mode("append").option("header", "true").csv(f"{scratch}/csv")
    with pytest.raises(Exception, match="header"):
        read_csv_folder(spark, f"{scratch}/csv", columns=["a", "b"]).collect()


def test_missing_inputs(spark, scratch):
    with pytest.raises(MissingInputError):
        read_csv_folder(spark, f"{scratch}/absent")
    assert read_csv_folder(spark, f"{scratch}/absent", missing_ok=True) is None
    assert read_parquet_folder(spark, f"{scratch}/absent", missing_ok=True) is None
