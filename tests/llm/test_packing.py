"""Packing holds every token once, in gapless sequences, and wastes little room."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from citygauge.llm import packing

SCHEMA = "doc_id long, text string, length string, open int"


@pytest.fixture(scope="module")
def vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


# Made-up texts with contractions, special-token look-alikes, accents and control characters.
ODD = [
    None, "", " \n\t", "don't we'll 's", "<|endoftext|> a <|startoftext|>", "É́tude naïve ÿ ß ẞ", "ΑΣ İstanbul ſ", "a\x1cb\x85c d",
    "1234 12²½ x_y __ a-b...", "한국 日本語 🙂", "word " * 9000, "Word, word. WORD!", "​á é", "`[x]~{y}^|z", "ª º µ × ÷",
]


def check(rows, texts, vocabulary, capacity):
    tokenizer = Tokenizer.from_str(vocabulary)
    expected = defaultdict(int)
    for doc_id, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, at in enumerate(range(0, len(ids), capacity)):
            own = ids[at : at + capacity]
            expected[doc_id, piece, at, len(own), zlib.crc32(np.array(own, "<u4").tobytes())] += 1
    got = defaultdict(int)
    sequences = defaultdict(list)
    for r in rows:
        got[r.doc_id, r.piece, r.start, r.length, r.ids_crc32] += 1
        sequences[r.sequence_id].append((r.offset, r.length))
    assert got == expected
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences), sum(r.length for r in rows)


def test_odd_texts_keep_all_their_tokens(spark, vocabulary):
    texts = [(n, t) for n, t in enumerate(ODD)] + [(3, ODD[3]), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA)
    check(packing.pack_documents(docs, vocabulary).collect(), texts, vocabulary, 4096)


def test_sequences_are_nearly_full(spark, vocabulary):
    chance = random.Random(5)
    texts = [(n, " ".join(chance.choices(["tree", "city", "heat"], k=int(chance.paretovariate(1) * 5)))) for n in range(3000)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA).repartition(16)
    sequences, tokens = check(packing.pack_documents(docs, vocabulary, 128, merged=50).collect(), texts, vocabulary, 128)
    assert sequences <= 1.01 * tokens / 128 + 1


def test_texts_stored_apart_by_length_are_packed_together(spark, vocabulary):
    # Two long texts never share a sequence, so each needs a short one from the other partition.
    texts = [(n, "tree " * (79 if n < 400 else 47)) for n in range(800)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA).repartitionByRange(2, "doc_id")
    sequences, _ = check(packing.pack_documents(docs, vocabulary, 128).collect(), texts, vocabulary, 128)
    assert sequences == 400


def test_empty_table(spark, vocabulary):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), vocabulary).collect() == []


def test_best_fit_prefers_the_fullest_sequence_that_fits():
    bins, places, filled = packing.best_fit(np.array([5, 8, 2]), 10)
    assert sorted(filled) == [5, 10]
    assert bins[1] == bins[2] and places[2] == 8
