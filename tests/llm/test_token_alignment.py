"""Alignments equal those worked out byte by byte on whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from citygauge.llm import token_alignment as A
from citygauge.llm import vocabularies as V

# Made-up texts: characters split into bytes, special strings, runs of spaces, the mark that pieces use for a space.
ODD = [
    None, "", " ", "  ", "a ", " a", "word", "漢字かな漢 漢", "\U0001f642\U0001f642 x\U0001f468‍\U0001f469", "a\n\n b\n", "<|endoftext|> <s>x</s>",
    "real ▁ mark", "é é ñandú ⅷ", "don't stop", "x  y   z", "\x00\x01 \x7f", "a" * 300, "١٢٣ हिन्दी", "\xa0 \xa0a\x85",
]


def brute_force(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [c for c in range(256) if 33 <= c < 127 or 161 <= c < 256 and c != 173]
    letters = {chr(c): c for c in printable}
    letters |= {chr(256 + n): c for n, c in enumerate(sorted(set(range(256)) - set(printable)))}

    def piece(i):
        return bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()

    found, holders = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [piece(i) for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            found.append(([], [], [], []))
            continue
        of_a = [n for n, x in enumerate(a_bytes) for _ in x]
        of_b = [n for n, x in enumerate(b_bytes) for _ in x]
        links = sorted(set(zip(of_a, of_b)))
        ends = [p for p in range(1, len(of_a) + 1) if p == len(of_a) or (of_a[p] != of_a[p - 1] and of_b[p] != of_b[p - 1])]
        groups, start = [], 0
        for end in ends:
            groups.append(",".join(str(a[n]) for n in sorted(set(of_a[start:end]))) + "|" + ",".join(str(b[n]) for n in sorted(set(of_b[start:end]))))
            start = end
        pairs = [(a[i], b[j]) for i, j in links]
        holders.update(set(pairs))
        found.append((a, b, groups, pairs))
    best = defaultdict(int)
    for (a, _), n in holders.items():
        best[a] = max(best[a], n)
    return [(
        len(a), len(b), len(groups), len(pairs), sum(holders[p] == best[p[0]] for p in pairs), sum(holders[p] for p in pairs),
        hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
    ) for a, b, groups, pairs in found]


def test_forgotten_parts_are_aligned_again():
    both = A.Aligner(V.read_vocabulary("byte_bpe_50k.json"), V.read_vocabulary("piece_bpe_32k.model"))
    texts = ["one two three", "two three four five", "one two three", "a b c d e f g h"]
    before = str(both.documents(texts))
    both.MOST = 5  # fewer than the parts of all texts, and than those of the last one
    both.forget()
    assert str(both.documents(texts)) == before
    assert len(both.texts) <= 5


@pytest.mark.parametrize("pairs_per_task, docs_per_task", [(5_000_000, 50_000), (40, 13)])
def test_equals_brute_force(spark, pairs_per_task, docs_per_task):
    rng = random.Random(7)
    pieces = ["the", "Größe", " ", " ", "  ", "\n", "'s", ",", "12", "漢字", "\U0001f642", "zzqx", "ing", "."]
    texts = ODD + ["".join(rng.choices(pieces, k=rng.randrange(1, 120))) for _ in range(40)] + ["the end"] * 3
    rows = [(n, t, "x", 1) for n, t in enumerate(texts)] + [(None, "no id", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string, row int")
    first, second = V.read_vocabulary("byte_bpe_50k.json"), V.read_vocabulary("piece_bpe_32k.model")
    got = A.align_vocabularies(docs, first, second, pairs_per_task=pairs_per_task, docs_per_task=docs_per_task).collect()
    expected = [(i, *found) for (i, *_), found in zip(rows, brute_force([r[1] for r in rows]))]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert A.align_vocabularies(docs.limit(0), first, second).collect() == []
