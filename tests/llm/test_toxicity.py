"""Terms are found misspelled, quotations weigh less, and held-out texts are told apart."""

from __future__ import annotations

import random
import zlib

from citygauge.llm.toxicity import TermAutomaton, score_texts, term_counts


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_finds_what_edit_distance_says():
    terms = ["badger", "banter", "rat", "ratter", "tren*"]
    automaton = TermAutomaton(terms)
    chance = random.Random(2)
    for _ in range(20_000):
        word = list(chance.choice(terms).rstrip("*"))
        for _ in range(chance.randint(0, 3)):
            at = chance.randrange(len(word) + 1)
            word[at : at + chance.randint(0, 1)] = chance.choice(["", "a", "t", "r", "e"])
        word = "".join(word)
        expected = {n for n, t in enumerate(terms) if (word.startswith(t[:-1]) if t.endswith("*") else word == t or len(t) >= 5 and edits(word, t) == 1)}
        assert {n for n, _ in automaton.matches(word)} == expected, word


def test_quotation_weighs_less():
    automaton = TermAutomaton(["badger"])
    assert term_counts("You badger!", automaton) == ({0: 1.0}, 2)
    assert term_counts('He said "you badger" to them', automaton)[0][0] < 0.5
    # Abuse between two quotations, and after a mark that is never closed, counts in full.
    assert term_counts('"Hello" she smiled. You badger! "Bye" she left.', automaton)[0] == {0: 1.0}
    assert term_counts('A 5" pipe.\nYou badger! The "end".', automaton)[0] == {0: 1.0}
    assert term_counts("Then „ein badger“ went", automaton)[0] == {0: 0.25}


def test_digits_in_place_of_letters():
    automaton = TermAutomaton(["badger"])
    assert term_counts("You b4dger, badg3r", automaton)[0] == {0: 1.5}
    assert term_counts("42 badger 42", automaton)[0] == {0: 1.0}


def test_held_out_texts(spark):
    # Made-up abuse: "badger" and "weasel" stand for abusive words.
    chance = random.Random(4)
    rows = []
    for n in range(400):
        words = chance.choices(["tree", "park", "river", "stone", "lamp", "road", "cloud"], k=30)
        if n % 4 == 0:
            words[chance.randrange(30)] = chance.choice(["badger", "weasel"])
        rows.append((n, " ".join(words), "x", 1))
    rows += [(1000, None, "x", 1), (1001, "", None, 1), (None, "you badger", "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic string, score int")
    labels = spark.createDataFrame([(n, None if n == 1 else int(n % 4 == 0)) for n in range(400)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_texts(docs, labels).collect()}
    assert len(found) == len(rows)
    for n in range(400):
        assert found[n].held_out == (zlib.crc32(str(n).encode()) % 4 == 2)
        assert found[n].predicted == int(n % 4 == 0)
    assert found[1000].predicted == found[1001].predicted == 0 and found[None].predicted == 1


def test_empty_tables(spark):
    docs, labels = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "doc_id long, toxic int")
    assert score_texts(docs, labels).collect() == []
