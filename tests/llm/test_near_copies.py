"""Near-copy groups equal those of a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from citygauge.llm.near_copies import (
    WordHashes, mixed, near_copy_groups, pairs_between_groups, parity_bits, rarest_shingles, shingle_sets, without_near_copies,
)

SCHEMA = "doc_id long, text string, node string, component int"


def expected(rows):
    sets = {}
    for doc_id, text in rows:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        width = min(5, len(words))
        sets[doc_id] = {tuple(words[n : n + width]) for n in range(len(words) - width + 1)} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    return {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


def made_up_texts():
    chance = random.Random(3)
    words = ["tree", "park", "Heat", "river", "été", "stone", "lamp", "road"]
    rows = [(900, None), (901, ""), (902, " \t\n"), (903, "two words"), (904, "TWO words"), (905, "two")]
    for n in range(12):
        text = chance.choices(words, k=chance.choice([6, 40, 80, 400]))
        for copy in range(chance.choice([1, 2, 7])):
            text = list(text)
            for _ in range(chance.choice([0, 1, 2])):
                text[chance.randrange(len(text))] = chance.choice(words)
            rows.append((n * 10 + copy, " ".join(text)))
    return rows


def test_groups_match_all_pairs(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    found = near_copy_groups(docs).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == expected(rows)


def test_crowds_that_share_a_passage_are_told_apart(spark):
    # Made-up texts: half of each is one common passage, and every tenth has a near copy that isn't its neighbour.
    chance = random.Random(11)
    passage = " ".join(f"common{n}" for n in range(60))
    rows = []
    for n in range(200):
        own = [f"own{n}x{k}" for k in range(60)]
        rows.append((n, passage + " " + " ".join(own)))
        if n % 10 == 0:
            own[chance.randrange(60)] = "changed"
            rows.append((1000 - n, passage + " " + " ".join(own)))
    found = near_copy_groups(spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)).collect()
    copies = {1000 - n: n for n in range(0, 200, 10)}
    assert {r.doc_id: r.component_id for r in found} == {i: copies.get(i, i) for i, _ in rows}


def sets_of(spark, rows):
    docs = spark.createDataFrame([(i, (t or "").encode()) for i, t in rows], "doc_id long, text binary")
    return shingle_sets(docs).filter("n_shingles > 0").withColumnRenamed("doc_id", "node")


def test_versions_too_far_apart_are_not_paired(spark):
    # Made-up texts: versions of one text with up to seven changed words.  Up to four leave a version like the original.
    chance = random.Random(7)
    rows = []
    for n in range(400):
        text = [f"word{k}" for k in range(150)]
        for place in chance.sample(range(4, 146, 5), n % 8):
            text[place] = f"own{n}x{place}"
        rows.append((n, " ".join(text)))
    texts = sets_of(spark, rows).withColumn("component", F.when(F.col("node") % 8 <= 4, F.lit(0).cast("long")).otherwise(F.col("node")))
    assert pairs_between_groups(rarest_shingles(texts)).count() <= len(rows)


def test_every_pair_of_similar_texts_is_compared(spark):
    texts = sets_of(spark, made_up_texts()).withColumn("component", F.col("node")).cache()
    sets = {r.node: set(r.shingles) for r in texts.collect()}
    alike = {(a, b) for a in sets for b in sets if a > b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert len(alike) > 20
    assert alike <= {(r.a, r.b) for r in pairs_between_groups(rarest_shingles(texts)).collect()}


def test_parity_bits_halve_and_bound_the_difference():
    sets = [np.unique(mixed(np.arange(first, last, dtype=np.uint64))) for first, last in [(0, 0), (0, 1), (0, 300), (40, 330), (0, 70_000)]]
    for one in sets:
        bits = np.unpackbits(parity_bits(one).view(np.uint8))
        assert len(bits) >= max(64, 2 * len(one))
        half = bits[: len(bits) // 2] ^ bits[len(bits) // 2 :]
        odd = np.bincount((one % np.uint64(len(half))).astype(np.int64), minlength=len(half)) % 2
        assert (half == odd).all()
    apart = np.unpackbits((parity_bits(sets[2]) ^ parity_bits(sets[3])).view(np.uint8)).sum()
    assert 0 < apart <= len(np.setxor1d(sets[2], sets[3]))


def test_remembered_words_stay_few():
    hashes = WordHashes()
    for n in range(250_000):
        hashes[b"%d" % n]
    assert len(hashes) <= 100_001


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(5, "a b c d e f", None, 1)] * 2 + [(7, "A b c d e f", "x", None), (None, "a b c d e f", "x", 1)], SCHEMA)
    found = sorted(map(tuple, near_copy_groups(docs).collect()), key=str)
    assert found == [(5, 2, 5, True), (5, 2, 5, True), (7, 2, 5, False), (None, 2, None, True)]
    assert sorted(str(r.doc_id) for r in without_near_copies(docs).collect()) == ["5", "5", "None"]


def test_empty_table(spark):
    assert near_copy_groups(spark.createDataFrame([], SCHEMA)).collect() == []
