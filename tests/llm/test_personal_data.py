"""Spans equal those of the plain patterns, applied text by text."""

from __future__ import annotations

import random
import re

from citygauge.llm.personal_data import personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(reversed(number))) % 10 == 0


def valid(kind: str, match: str) -> bool:
    number = re.sub("[^0-9]", "", match)
    return {
        "email": lambda: True, "ip": lambda: all(int(p) <= 255 for p in match.split(".")),
        "card": lambda: 12 <= len(number) <= 19 and luhn(number), "phone": lambda: 9 <= len(number) <= 15,
    }[kind]()


def test_spans_match_the_plain_patterns(spark):
    # Made-up fragments that resemble personal data.
    parts = ["a.b@c.de", "%x@y", ".fr", "@", "1.2.3.4", ".5", "256.1.1.1", "0001.02.3.255", "4111 1111 1111 1111", "4111-1111", "+33 (0)1.23 45", " 67 89", "+1", " ", "é🙂", "tel ", "-", "000000000000", "\n"]
    chance = random.Random(9)
    texts = ["".join(chance.choices(parts, k=chance.randint(1, 12))) for _ in range(1500)] + ["", "7 " * 30_000, "a" * 60_000 + "@b.c"]
    docs = spark.createDataFrame([(n, t, 1) for n, t in enumerate(texts)] + [(-1, None, 1)], "doc_id long, text string, spans int")
    for row in personal_data(docs).collect():
        text = texts[row.doc_id] if row.doc_id >= 0 else ""
        expected = sorted((m.start(), n, m.end()) for n, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if valid(kind, m[0]))
        assert [(s.start, s.order, s.end) for s in row.spans if s.kind in PLAIN] == expected, text[:200]


def test_checksums_and_context_decide(spark):
    texts = ["account DE89 3704 0044 0532 0130 00.", "account DE88 3704 0044 0532 0130 00.", "call 01 23 45 67 89 now", "sum 01 23 45 67 89 now"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kinds = {r.doc_id: [s.kind for s in r.spans if s.kind not in PLAIN] for r in personal_data(docs).collect()}
    assert kinds == {0: ["iban"], 1: [], 2: ["local_phone"], 3: []}


def test_words_after_an_account_number_do_not_hide_it(spark):
    # Specimen account numbers in made-up sentences.
    numbers = ["ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "BE68539007547034", "NO93 8601 1117 947"]
    docs = spark.createDataFrame([(n, f"pay {number} {after}") for n, (number, after) in enumerate(zip(numbers, ["BIC CAIXESBB", "EUR 20", "EUR", "NOK"]))], "doc_id long, text string")
    spans = {r.doc_id: [(s.start, s.end) for s in r.spans if s.kind == "iban"] for r in personal_data(docs).collect()}
    assert spans == {n: [(4, 4 + len(number))] for n, number in enumerate(numbers)}


def test_empty_table(spark):
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
