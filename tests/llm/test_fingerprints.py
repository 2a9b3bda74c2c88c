"""Sketches recover exactly the sentences that differ."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from citygauge.llm.fingerprints import CELLS, compare_versions, document_fingerprints


def sentences(text):
    return {s for s in re.split(r"(?<=[.!?])[ \t]+|\n+", text) if s}


def likeness(one, other):
    one, other = sentences(one), sentences(other)
    return len(one & other) / len(one | other) if one | other else 1.0


def test_likeness_is_the_share_of_common_sentences(spark):
    chance = random.Random(8)
    sentence = lambda: " ".join(chance.choices(["tree", "été", "park", "🙂", "lamp"], k=5)) + "."
    rows = [(n * 3, " ".join(sentence() for _ in range(chance.choice([0, 1, 3, 20, 300])))) for n in range(60)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows] + [(500, None, 1)], "doc_id long, text string, row int")
    rows.append((500, ""))
    found = {r.doc_id: r for r in compare_versions(docs).collect()}
    assert len(found) == len(rows)
    for n, (doc_id, text) in enumerate(rows):
        after = rows[(n + 1) % len(rows)][1]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        row = found[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert abs(row.near_edited - likeness(text, edited)) < 1e-9 and abs(row.near_next - likeness(text, after)) < 1e-9
        assert (row.fingerprint == row.edited_fingerprint) == (text == edited)


def test_differing_sentences_are_returned_with_their_side(spark):
    lines = [[f"line {n}" for n in range(40)], [f"line {n}" for n in range(3, 45)], [f"other {n}" for n in range(400)]]
    digest = {r.line: r.digest for r in spark.createDataFrame([(x,) for x in {x for text in lines for x in text}], "line string").select("line", F.xxhash64("line").alias("digest")).collect()}
    docs = spark.createDataFrame([(n, "\n".join(text)) for n, text in enumerate(lines)], "doc_id long, text string")
    for row in compare_versions(docs).collect():
        own, after = set(lines[row.doc_id]), set(lines[(row.doc_id + 1) % 3])
        assert sorted(map(tuple, row.next_differing)) == sorted([(1, digest[x]) for x in own - after] + [(-1, digest[x]) for x in after - own])
        assert len(row.fingerprint.cells) == 3 * CELLS and sum(c.n for c in row.fingerprint.cells) == 3 * len(own)


def test_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(1, "a. b."), (1, "a. b."), (None, "c.")], schema)
    assert sorted(str(r.doc_id) for r in compare_versions(docs).collect()) == ["1", "1", "None"]
    assert compare_versions(spark.createDataFrame([], schema)).collect() == []


def test_documents_get_fingerprints_as_text(spark, scratch_dir):
    rows = [(1, "a. b."), (2, "a. b."), (3, "a. c."), (4, None), (5, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = document_fingerprints(spark, scratch_dir)
    assert dict(found.dtypes)["fingerprint"] == dict(found.dtypes)["edited_fingerprint"] == "string"
    prints = {r.doc_id: r.fingerprint for r in found.collect()}
    assert prints[1] == prints[2] != prints[3] and prints[4] == prints[5]
    # Length, hash, and up to three cells for each of two sentences.
    assert 4 <= len(prints[1].split(" ")) <= 8 and len(prints[4].split(" ")) == 2
