"""Removed bytes equal those that a search through all passages finds."""

from __future__ import annotations

import random

import pytest

from citygauge.llm.repeated_text import BLOCK_BYTES, without_repeats


def expected(rows):
    earliest = {}
    for doc_id, text in rows:
        for n in range(len(text) - 49):
            passage = text[n : n + 50]
            earliest[passage] = min(doc_id, earliest.get(passage, doc_id))
    for doc_id, text in rows:
        gone = [False] * len(text)
        for n in range(len(text) - 49):
            if earliest[text[n : n + 50]] < doc_id:
                gone[n : n + 50] = [True] * 50
        spans = sum(now and not before for before, now in zip([False] + gone, gone))
        yield doc_id, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)


@pytest.mark.parametrize("block_bytes", [600, BLOCK_BYTES])
def test_matches_search_through_all_passages(spark, block_bytes):
    chance = random.Random(6)
    shared = ["".join(chance.choices("abc dé", k=k)) for k in (30, 49, 50, 51, 70, 120, 400)] + ["a" * 90]
    rows = [(n, "".join(chance.choice([chance.choice(shared), chance.choice(shared)[5:60], "".join(chance.choices("xyz ", k=20))]) for _ in range(chance.randint(0, 9)))) for n in range(120)]
    rows += [(500, rows[3][1]), (501, "é" * 24), (502, "é" * 25), (503, "é" * 25), (3, rows[3][1])]
    chance.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, first int")
    found = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs, block_bytes=block_bytes).collect())
    assert found == sorted(expected([(i, t.encode()) for i, t in rows]))


def test_missing_values_and_empty_table(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(1, None), (None, "x" * 80), (None, "x" * 80), (2, "x" * 80)], schema)
    assert sorted((str(r.doc_id), r.n_removed) for r in without_repeats(docs).collect()) == [("1", 0), ("2", 0), ("None", 0), ("None", 0)]
    assert without_repeats(spark.createDataFrame([], schema)).collect() == []
