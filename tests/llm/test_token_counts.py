"""Token counts equal those of the whole text encoded at once, wherever chunks are joined."""

from __future__ import annotations

import random

import pytest

from citygauge.llm import vocabularies as V
from citygauge.llm.token_counts import PartCounts, count_tokens

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]

# Made-up texts: runs of spaces, special strings, combining marks, words without end, scripts without spaces.
ODD = [
    "", " ", "  ", "a ", " a", "a\n\n b", "\n", "don't 'Tis we'll ", "x<|endoftext|>y <|startoftext|> <s> </s>", "é ́a a ́",
    "漢字かな" * 30, "a" * 700, "ab  c  d  e", "▁ ▁a b▁", "\U0001f642 " * 50, "1 22 333 4,444.5",
    "ΣαΣ İİ", "tab\tand\r\nline\x0b\x1c end\x85 .",
]


def whole(vocabulary, text):
    return vocabulary.encode([text])[0]


def random_text(rng, length):
    pieces = ["word", "Wor", " ", " ", "  ", "\n", "'s", ",", "12", "é", "é", "漢", "<|endoftext|>", "zzqx", "\U0001f642", "_"]
    return "".join(rng.choices(pieces, k=length))


@pytest.mark.parametrize("name", FILES)
def test_parts_and_chunks_give_the_ids_of_the_whole(name):
    vocabulary = V.load(V.read_vocabulary(name))
    counts = PartCounts(vocabulary)
    assert counts.separate
    rng = random.Random(4)
    texts = ODD + [random_text(rng, n) for n in (5, 50, 400, 3000) for _ in range(15)]
    assert counts.count(texts) == [len(whole(vocabulary, t)) for t in texts]
    for text in texts:
        for chunk, overlap in ((300, 140), (1000, 200)):
            ids = [int(i) for found in V.spliced(text, vocabulary.spans, chunk, overlap) for i in found]
            assert ids == whole(vocabulary, text)


@pytest.mark.parametrize("name", FILES)
def test_overlaps_widen_until_chunks_agree(name):
    vocabulary = V.load(V.read_vocabulary(name))
    asked = []

    def spans(text):
        asked.append(len(text))
        return vocabulary.spans(text)

    text = "some words here " * 40 + "é" * 900 + " and more words " * 40
    ids = [int(i) for found in V.spliced(text, spans, 300, 140) for i in found]
    assert ids == whole(vocabulary, text)
    assert max(asked) > 300  # some chunk had to grow


def test_counts_of_a_table(spark):
    vocabulary = V.read_vocabulary("word_bpe_49k.json")
    texts = ODD + [None, "word " * 3000, "long text, " * 9000]
    rows = [(n, t, "x", 1) for n, t in enumerate(texts)] + [(3, ODD[3], "x", 1), (None, "no id", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, batch int")
    got = count_tokens(docs, vocabulary).collect()
    loaded = V.load(vocabulary)

    def expected(doc_id, text):
        n = len(whole(loaded, text or ""))
        return doc_id, len((text or "").encode()), n, n > 2048

    assert sorted(map(str, map(tuple, got))) == sorted(str(expected(i, t)) for i, t, *_ in rows)
    assert count_tokens(docs.limit(0), vocabulary).collect() == []
