"""Benchmark passages are found whole or lightly changed, and nothing else is."""

from __future__ import annotations

import random
from collections import Counter

from citygauge.llm.decontamination import benchmark_passages, without_benchmark_passages

DOCS = "doc_id long, text string, item_id string, words int"
ITEMS = "item_id long, text string, doc_id int"


def test_planted_passages(spark):
    chance = random.Random(1)
    word = lambda: "".join(chance.choices("aeioustrnl", k=chance.randint(3, 8)))
    items = [[word() for _ in range(n)] for n in (16, 30, 45, 59)]
    rows = [(n, " ".join(word() for _ in range(200)), "x", 1) for n in range(20)]
    for n, item in enumerate(items):
        rows.append((100 + n, " ".join([word() for _ in range(n * 30)] + item + [word()]).upper(), "x", 1))
    changed = items[3][:20] + ["other"] + items[3][21:]
    rows += [(200, " ".join(changed), None, 1), (201, " ".join(items[3][:30]), "x", 1), (202, None, "x", 1), (203, "", "x", 1)]
    rows += [(100, rows[20][1], "x", 1), (None, rows[20][1], "x", 1)]
    benchmark = spark.createDataFrame([(n, " ".join(i), 1) for n, i in enumerate(items)] + [(8, None, 1), (9, "too short", 1), (10, " ", 1)], ITEMS)
    docs = spark.createDataFrame(rows, DOCS)
    found = benchmark_passages(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(100, 0), (101, 1), (102, 2), (103, 3), (200, 3)]
    assert {r.doc_id: r.start for r in found}[102] == 60
    assert without_benchmark_passages(docs, benchmark).count() == len(rows) - 6


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert benchmark_passages(docs, items).collect() == []


def test_short_items_are_found_whole(spark):
    rows = [(1, "We met in the Old  Town hall"), (2, "old hall town"), (3, "town"), (4, "the old town"), (5, "in the old town, hall")]
    docs = spark.createDataFrame([(n, text, "x", 1) for n, text in rows], DOCS)
    benchmark = spark.createDataFrame([(1, "old town", 1), (2, "Town", 1), (3, "in the old town", 1)], ITEMS)
    found = {(r.doc_id, r.item_id, r.start, r.similarity) for r in benchmark_passages(docs, benchmark).collect()}
    assert found == {(1, 1, 4, 1.0), (4, 1, 1, 1.0), (1, 2, 5, 1.0), (2, 2, 2, 1.0), (3, 2, 0, 1.0), (4, 2, 2, 1.0), (1, 3, 2, 1.0)}
    assert without_benchmark_passages(docs, benchmark).count() == len(rows)


def test_same_as_comparing_every_window(spark):
    chance = random.Random(5)
    word = lambda: "".join(chance.choices("aeioustrnl", k=chance.randint(3, 8)))
    items = [[word() for _ in range(chance.randint(15, 60))] for _ in range(30)]
    texts = []
    for n in range(500):
        passage = list(chance.choice(items))
        for _ in range(chance.randint(0, 3)):
            at = chance.randrange(len(passage))
            passage[at : at + chance.randint(0, 1)] = [word()] * chance.randint(0, 1)
        texts.append([word() for _ in range(chance.randint(0, 40))] + passage + [word() for _ in range(chance.randint(0, 40))])

    def shingled(words):
        return Counter(tuple(words[n : n + 5]) for n in range(len(words) - 4))

    def similarity(text, item):
        wanted = shingled(item)
        windows = [shingled(text[n : n + len(item)]) for n in range(len(text))]
        return max((w & wanted).total() / (w | wanted).total() for w in windows)

    expected = {(n, i) for n, text in enumerate(texts) for i, item in enumerate(items) if set(text) & set(item) and similarity(text, item) >= 0.75}
    docs = spark.createDataFrame([(n, " ".join(text), "x", 1) for n, text in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(n, " ".join(item), 1) for n, item in enumerate(items)], ITEMS)
    found = {(r.doc_id, r.item_id) for r in benchmark_passages(docs, benchmark).collect()}
    assert len(expected) > 200 and found <= expected
    assert len(found) >= 0.99 * len(expected), f"{len(found)} of {len(expected)}"
