"""Fill-in-the-middle examples against plain string slicing, on small made-up texts."""

from __future__ import annotations

import hashlib

import pytest

from claimflow.llm import fill_in_middle as fim
from tests.conftest import tables_dir

TEXTS = ["", None, "a", "ab", "two\nlines\r\n", "😀👍🏽 日本語 é é", "holds <S> a mark", "< P><", "$1 \\2 (a+)+ {3}",
         "<P", "<S<", "x" * 70_000, "word \U0001f600 " * 9_000, " \x85\x00 odd spaces"]


def expected(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k:8 * k + 8], 16) for k in range(4))
    n = len(text)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_slices_and_restore_the_text(spark):
    rows = [(None if n % 17 == 5 else n, TEXTS[n % len(TEXTS)], "x") for n in range(160)]
    rows += rows[:3]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    made = fim.fill_in_middle(docs)
    got = made.select("doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output", fim.restore_text().alias("back")).collect()
    assert len(got) == len(rows)
    for (doc_id, text, _), row in zip(rows, got):
        assert row.doc_id == doc_id and row.back == (text or "")
        assert tuple(row)[2:7] == expected(doc_id, text)
    assert {row.form for row in got} == {"plain", "psm", "spm"}


def test_digests_of_a_whole_table(spark):
    folder = tables_dir("sf0.001")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = fim.run_fill_in_middle(spark, folder).collect()
    assert len(got) == len(texts)
    for row in got:
        n, form, prefix, middle, output = expected(row.doc_id, texts[row.doc_id])
        assert (row.n, row.form, row.prefix_chars, row.middle_chars) == (n, form, prefix, middle)
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == hashlib.sha256((texts[row.doc_id] or "").encode()).hexdigest()


@pytest.mark.parametrize("percent, form", [(100, "plain"), (0, "psm")])
def test_shares_are_parameters_and_an_empty_table_stays_empty(spark, percent, form):
    docs = spark.createDataFrame([(n, "some text") for n in range(20)], "doc_id long, text string")
    assert {r.form for r in fim.fill_in_middle(docs, plain_percent=percent, suffix_first_percent=0).collect()} == {form}
    assert fim.fill_in_middle(docs.limit(0)).count() == 0
