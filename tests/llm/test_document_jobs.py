"""Document jobs against brute force, exact round trips and held-out labels on small made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from claimflow.llm import (
    bpe, decontaminate, licenses, line_dedup, lm_score, quality, substring_dedup, token_files, toxicity)
from tests.conftest import tables_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, doc_key string, score string"


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts() -> list[str | None]:
    """Invented texts: near and exact copies, shared passages and lines, null, empty and one very long text."""
    rng = random.Random(5)
    words = [f"w{n}" for n in range(400)]

    def text(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    passage, line, base = text(45), "A shared line", text(120).split()
    texts: list[str | None] = [None, None, "", "  \n\t", "one two", "one  two\n", "a b " * 60, text(20_000)]
    for _ in range(30):
        copy = list(base)
        copy[rng.randrange(120)] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(base)] * 5
    texts += [f"{text(40)}\n{line} \n{text(20)} {passage} {text(5)}" for _ in range(12)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns clash with names that the jobs use themselves; one row has no id.
    rows = [(None if n == 9 else n, text, "x", None) for n, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_bpe_equals_the_library_and_round_trips(spark, docs, empty):
    library = Tokenizer.from_file(vocabulary())
    odd = ["It's 12ab ３４ ΣΑΣ İß é", "<|endoftext|>x<|ENDOFTEXT|>", "a" * 3000, "\x85\xa0 😀👍🏽 日本語", None, "Don't we'LL 's"]
    frame = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    encoded = bpe.encode_documents(frame, vocabulary())
    decoded = by_id(bpe.decode_documents(encoded, vocabulary()))
    digests = by_id(bpe.token_digests(frame, vocabulary()))
    for n, text in enumerate(odd):
        ids = library.encode(text or "", add_special_tokens=False).ids
        plain = library.decode(ids, skip_special_tokens=False)
        assert decoded[n].ids == ids and decoded[n].decoded == plain
        assert digests[n].n_tokens == len(ids) and digests[n].decoded_sha256 == digest(plain)
    assert bpe.token_digests(docs, vocabulary()).count() == docs.count()
    assert bpe.token_digests(empty, vocabulary()).count() == 0


def test_grammar_expands_to_the_same_ids():
    rng = np.random.default_rng(1)
    for ids in (rng.integers(0, 9, 5000), np.full(999, 7), np.array([3]), np.tile([1, 2, 1, 1, 3], 400)):
        symbols, rules = token_files.compress(ids, 100)
        lengths = token_files.rule_lengths(rules, 100)
        assert (token_files.expand(symbols.astype(np.int64), rules, lengths, 100) == ids).all()
        assert len(ids) < 10 or len(symbols) < len(ids)


def test_only_rules_in_use_are_expanded():
    rules = np.array([[7, 8]] + [[100 + n, 100 + n] for n in range(50)], np.int64)  # each rule is twice the one before
    lengths = token_files.rule_lengths(rules, 100)
    assert lengths.tolist() == [2 << n for n in range(51)]
    assert token_files.expand(np.array([5, 102, 6]), rules, lengths, 100).tolist() == [5] + [7, 8] * 4 + [6]


def test_token_files_hold_documents_in_order(spark, docs, scratch, empty):
    token_files.write_token_files(docs.where("doc_id is not null"), vocabulary(), f"{scratch}/files", end_id=2, shard_tokens=500)
    library, start = Tokenizer.from_file(vocabulary()), 0
    index = by_id(token_files.read_token_index(spark, f"{scratch}/files"))
    shards = {i: (shard.asDict(), n) for shard in spark.read.parquet(f"{scratch}/files").collect() for n, i in enumerate(shard.doc_ids)}
    for n, text in enumerate(made_up_texts()):
        if n == 9:
            continue
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (index[n].start, index[n].n_tokens) == (start, len(ids))
        assert token_files.decode_document(*shards[n]).tolist() == ids
        start += len(ids)
    token_files.write_token_files(empty, vocabulary(), f"{scratch}/none", end_id=2)
    assert token_files.read_token_index(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("least", [1, 3, 12])
def test_shared_lines_go_in_every_document(docs, least):
    texts = {n: t or "" for n, t in enumerate(made_up_texts()) if n != 9}

    def key(line: str) -> str:
        return line.strip(" \t\n\x0b\f\r").lower()

    counts = Counter(k for text in [*texts.values(), made_up_texts()[9]] for k in {key(x) for x in text.split("\n")} if k)
    found = {row.row.doc_id: row for row in line_dedup.with_kept_text(docs, min_documents=least).collect()}
    for n, text in texts.items():
        kept = [x for x in text.split("\n") if not key(x) or counts[key(x)] < least]
        assert found[n].kept_text == "\n".join(kept), n
        assert found[n].n_dropped == len(text.split("\n")) - len(kept)


def test_first_line_can_stay_and_columns_are_kept(docs, empty):
    kept = line_dedup.drop_shared_lines(docs, min_documents=2, keep_first=True)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert sum("A shared line" in (row.text or "") for row in kept.collect()) == 1
    assert line_dedup.drop_shared_lines(empty).count() == 0


def test_repeated_passages_equal_brute_force(docs, empty):
    words = {n: WORD.findall(t or "") for n, t in enumerate(made_up_texts())}
    for window in (35, 8):
        counts = Counter(tuple(w[i : i + window]) for w in words.values() for i in range(len(w) - window + 1))
        found = by_id(substring_dedup.remove_duplicate_passages(docs, window))
        for n, own in words.items():
            gone = {j for i in range(len(own) - window + 1) if counts[tuple(own[i : i + window])] > 1 for j in range(i, i + window)}
            row = found[None if n == 9 else n]
            assert row.kept_text == " ".join(w for i, w in enumerate(own) if i not in gone), (window, n)
    assert substring_dedup.remove_duplicate_passages(empty).count() == 0


def test_leaked_and_reworded_questions_are_found(spark, empty):
    # Made-up questions and documents.
    question = "A train leaves the old station at 9 and travels 120 km to Norville before it meets the second train near the river"
    changed = question.replace("120", "340").replace("Norville", "Eastham")
    mixed = "We bought 5 pears and 5 plums so then there were 5 fruits of each kind in the basket"
    benchmark = spark.createDataFrame([(1, question), (2, mixed), (3, None), (4, "too short")], "item_id long, text string")
    texts = ["Some words first. " + question, changed + " and more", mixed.replace("5 plums", "7 plums"),
             "An unrelated text about trains and rivers in the old days of the second century", None, "", "too short"]
    docs = spark.createDataFrame([(n, t, "x", None) for n, t in enumerate(texts)], SCHEMA)
    found = {(r.doc_id, r.item_id): r.changed_values for r in decontaminate.contaminated(docs, benchmark).collect()}
    assert found == {(0, 1): False, (1, 1): True, (2, 2): True}
    kept = decontaminate.drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5, 6}
    assert decontaminate.contaminated(empty, benchmark).count() == 0
    assert decontaminate.contaminated(docs, benchmark.where("item_id > 5")).count() == 0


def test_numbers_may_become_equal_or_different(spark):
    # Made-up questions; their reworded copies have coinciding or parted numbers.
    questions = ["Maria has 5 apples in the first basket and then she puts 7 more apples into it before lunch",
                 "There are 6 boats on the lake when the sun comes up and after a long windy morning 6 people walk home"]
    copies = [questions[0].replace("5", "4").replace("7", "4"), questions[1].replace("6 boats", "8 boats").replace("6 people", "9 people")]
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, benchmark).collect()} == {(0, 0), (1, 1)}


def test_quality_measures_equal_brute_force(docs, empty):
    found = by_id(quality.score_quality(docs))
    for n, text in enumerate(made_up_texts()):
        own, row = WORD.findall(text or ""), found[None if n == 9 else n]
        counts = Counter(tuple(own[i : i + 3]) for i in range(len(own) - 2))
        repeated = {j for i in range(len(own) - 2) if counts[tuple(own[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        assert (row.n_words, row.n_repeat_words, row.word_chars) == (len(own), len(repeated), sum(map(len, own))), n
        assert row.base_failed == (len(own) < 50 or 2 * len(repeated) > len(own)) and not (row.base_failed and row.kept)
    assert quality.score_quality(empty).count() == 0


def test_votes_recover_the_rules_accuracy():
    rng, patterns = random.Random(3), Counter()
    for _ in range(5000):
        good = rng.random() < 0.8
        patterns[tuple((1 if good else -1) * (1 if rng.random() < p else -1) for p in (0.95, 0.9, 0.8))] += 1
    share, right = quality.estimate_accuracies(list(patterns.items()), 3)
    assert abs(share - 0.8) < 0.05
    assert all(abs(found[0] - p) < 0.05 for found, p in zip(right, (0.95, 0.9, 0.8)))


def test_license_notices(spark, empty):
    texts = ["x\nreleased under the  MIT license\ny", "Licensed under CC BY-NC 4.0.", "The license was revoked by the court.", None, "",
             "intro\n\nPermission to use, copy, modify, and/or distribute this software for any purpose\nwith or without fee is hereby "
             "granted, provided that the above copyright notice and this\npermission notice appear in all copies.\n\nend"]
    found = licenses.scan_licenses(spark.createDataFrame([(n, t, "x", None) for n, t in enumerate(texts)], SCHEMA)).collect()
    assert {(r.doc_id, r.license) for r in found} == {(0, "MIT"), (1, "CC-BY-NC-4.0"), (5, "ISC")}
    assert licenses.scan_licenses(empty).count() == 0


def test_toxic_documents_are_found_in_held_out_rows(spark, mid_dir, empty):
    scored = toxicity.run_toxicity(spark, tables_dir("sf0.1")).where("held_out").join(
        spark.read.parquet(f"{tables_dir('sf0.1')}/labels.parquet"), "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in scored]) > 0.98
    assert np.mean([r.predicted for r in scored if r.toxic]) > 0.9


def test_marginals_equal_brute_force_and_spans_name_the_words():
    chain = toxicity.ToxicChain({"vile": 3.0}, -3.0, 1.5, np.array([[0.0, -0.4], [-0.7, 0.9]]))
    text = "a b vile c vile vile, d"
    evidence = chain.word_evidence(text.split())
    emitted, step = chain.emissions(evidence), np.exp(chain.steps)
    total, toxic = 0.0, np.zeros(len(evidence))
    for labels in itertools.product((0, 1), repeat=len(evidence)):
        weight = np.prod([emitted[i, y] for i, y in enumerate(labels)]) * np.prod([step[a, b] for a, b in itertools.pairwise(labels)])
        total, toxic = total + weight, toxic + weight * np.array(labels)
    features, spans = toxicity.mark_batch(chain, pa.array([text, "", None, "a b"]))
    assert features[:, 0] == pytest.approx([(toxic / total).max(), 0, 0, 0])
    assert [text[s["start"] : s["end"]] for s in spans[0]] == ["vile", "vile", "vile,"]


def test_scores_prefer_texts_like_the_target(spark, mid_dir, docs, empty):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet").where("doc_id % 2 = 0 and quality = 1")
    scored = lm_score.cross_entropy_difference(spark.read.parquet(f"{mid_dir}/documents.parquet"), labels)
    rest = scored.join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id").where("doc_id % 2 = 1").toPandas()
    assert rest.score[rest.quality == 1].median() < rest.score[rest.quality == 0].median()
    assert lm_score.cross_entropy_difference(docs, labels.limit(0)).count() == docs.count()
    assert lm_score.cross_entropy_difference(empty, labels).count() == 0


def test_pipeline_keeps_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, small_dir)
    assert 0.6 * docs.count() < result.count() < docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), small_dir).columns == docs.columns


def test_pipeline_keeps_one_copy_of_a_frequent_text(spark, small_dir):
    text = "\n".join(f"Line {n} of a text that many documents repeat word for word" for n in range(8))
    docs = spark.createDataFrame([(n, text) for n in range(12)], "doc_id long, text string")
    for stage in (corpus_pipeline.drop_common_lines, corpus_pipeline.drop_near_duplicates):
        docs = stage(spark, docs, small_dir)
    assert [row.text for row in docs.collect() if row.text.strip()] == [text]


def test_questions_in_capitals_are_found_beside_other_text(spark):
    # A made-up question; one copy has another number.
    question = "A farmer keeps 12 hens in the yard and each of them lays two eggs on every day of the week"
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    texts = [f"Some lower-case words.\n{question.upper()}\nand more", f"Read this:\n{question.replace('12', '15').upper()}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.changed_values for r in decontaminate.contaminated(docs, benchmark).collect()} == {0: False, 1: True}


def test_questions_full_of_names_or_numbers_are_found(spark):
    # Made-up questions and documents; the last document has other values in the same places.
    questions = ["Which Of These Famous Old Rivers Flows Through The Largest Number Of Countries In Europe",
                 "Add 12 34 56 78 90 11 and 13 17 19 23 29 31 then 5 7", "Anna Berg Carl Dahl Emma Falk Gustav Holm Ida Jonsson Karl Lind"]
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    texts = [f"So: {q} and so on" for q in questions] + ["Add 21 43 65 87 99 10 and 14 18 20 24 30 32 then 6 8"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.changed_values) for r in decontaminate.contaminated(docs, benchmark).collect()}
    assert found == {(0, 0, False), (1, 1, False), (2, 2, False)}


@pytest.mark.parametrize("block_bytes, range_words", [(1, 200), (900, 1), (1 << 21, 2_000_000)])
def test_scores_equal_brute_force_with_every_word(monkeypatch, spark, block_bytes, range_words):
    monkeypatch.setattr(lm_score, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lm_score, "RANGE_WORDS", range_words)
    rng = random.Random(2)
    # Most words are rare: a few common ones, and many that stand in one or two texts.
    texts = [" ".join(rng.choice(["the", "of", f"r{rng.randrange(900)}"]) for _ in range(60)) for _ in range(20)]
    target = {0, 3, 4, 9}
    pairs, words, before = ([Counter(), Counter()] for _ in range(3))
    for n, text in enumerate(texts):
        own = text.split()
        for corpus in (0, 1) if n in target else (0,):
            pairs[corpus].update(zip([None, *own], own))
            words[corpus].update(own)
            before[corpus].update([None, *own[:-1]])

    def loss(corpus: int, first: str | None, word: str) -> float:
        alone = (words[corpus][word] + 1) / (words[corpus].total() + len(words[0]))
        return -np.log((pairs[corpus][first, word] + lm_score.SMOOTHING * alone) / (before[corpus][first] + lm_score.SMOOTHING))

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(lm_score.cross_entropy_difference(docs, docs.where(F.col("doc_id").isin(*target))))
    for n, text in enumerate(texts):
        own = text.split()
        assert found[n].score == pytest.approx(np.mean([loss(1, a, b) - loss(0, a, b) for a, b in zip([None, *own], own)])), n
        assert found[n].n_words == len(own)


def test_license_headers_sentences_and_full_texts(spark):
    # Made-up notices in the usual wordings.
    header = ("This {} is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\n"
              "the Free Software Foundation; either version {} of the License, or\n(at your option) any later version.")
    folder = os.path.join(os.path.dirname(licenses.__file__), "license_texts")
    cases = [("GPL-2.0", header.format("program", "General Public License", "2")),
             ("LGPL-2.1", header.format("library", "Lesser General Public License", "2.1")),
             ("AGPL-3.0", header.format("program", "Affero General Public License", "3")),
             ("MIT", "Copyright 2020 Foo. Licensed under the MIT License. All rights reserved."),
             ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.")]
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name), encoding="utf-8") as file:
            cases.append((name.removesuffix(".txt"), file.read().replace("<copyright holder>", "Foo Ltd")))
    docs = spark.createDataFrame([(n, text) for n, (_, text) in enumerate(cases)], "doc_id long, text string")
    best = {}
    for row in licenses.scan_licenses(docs).collect():
        best[row.doc_id] = max(best.get(row.doc_id, (0, "")), (len(row.notice), row.license))
    assert {n: name for n, (_, name) in best.items()} == {n: name for n, (name, _) in enumerate(cases)}


def test_passages_repeated_a_few_times_are_compressed():
    rng = np.random.default_rng(4)
    passage = rng.integers(0, 40_000, 300)
    ids = np.concatenate([part for _ in range(20) for part in (rng.integers(0, 40_000, 5000), passage)])
    symbols, rules = token_files.compress(ids, 50_000)
    assert len(symbols) < 20 * 5000 + 20 * 30
    assert (token_files.expand(symbols, rules, token_files.rule_lengths(rules, 50_000), 50_000) == ids).all()
