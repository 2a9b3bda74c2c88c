"""Score texts for toxicity by the abusive terms they hold.

Labelled texts yield a lexicon of whole words and word beginnings that toxic
texts favour.  The lexicon is a trie.  Levenshtein automata run over it in
step, so one walk along a word finds terms with one wrong letter too.  What
stands around a hit decides whether it abuses or quotes, and a logistic
regression weighs the terms.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge.llm.storage import read_table, stage

THRESHOLD = 0.3
# The model learns from at most this many labelled texts, chosen by a hash of their id.
TRAINING_TEXTS = 20_000
LEXICON_TERMS = 400
# Misspelled terms are looked for from this length on: shorter ones resemble too many words.
FUZZY_LETTERS = 5
STEM_LETTERS = (3, 4, 5, 6, 7)
# Letters before a hit that are searched for a reporting verb.
CONTEXT = 40

# Digits and signs between letters belong to the word: they often stand for a letter.
WORD = re.compile(r"[^\W\d_]+(?:[\d$@][^\W\d_]+)*")
# Rows whose share of the curvature is added up at a time.
BLOCK_ROWS = 1_000
# A quotation opens and closes on one line.
QUOTATION = re.compile(r"[\"“„«][^\"“”»\n]*[\"“”»]")
REPORTING = re.compile(r"\b(?:said|says|called|quoted?|wrote|the word|the term)\b")

SCORES = "doc_id long, score double, terms array<string>"


class TermAutomaton:
    """The lexicon trie together with Levenshtein automata for one edit.

    A state is the set of (trie node, edits left) that the letters so far can
    lead to.  States are worked out when first met.  Most words end in the
    dead state after a few letters.  A term ending in ``*`` matches every word
    that begins with it, without edits.
    """

    MOST = 300_000

    def __init__(self, terms: list[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.word_at: dict[int, int] = {}
        self.stem_at: dict[int, int] = {}
        self.fuzzy: set[int] = {0}
        for number, term in enumerate(terms):
            node = 0
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
                if not term.endswith("*") and len(term) >= FUZZY_LETTERS:
                    self.fuzzy.add(node)
            (self.stem_at if term.endswith("*") else self.word_at)[node] = number
        self.long = {node for node, number in self.word_at.items() if len(terms[number]) >= FUZZY_LETTERS}
        self.start = self.with_skips({(0, 1)})
        self.steps: dict[tuple[frozenset, str], frozenset] = {}
        self.known: dict[str, tuple[tuple[int, bool], ...]] = {}

    def with_skips(self, states: set[tuple[int, int]]) -> frozenset:
        """Also the states after leaving out one letter of a term."""
        skipped = {(child, 0) for node, left in states if left for child in self.children[node].values() if child in self.fuzzy}
        return frozenset(states | {(n, e) for n, e in skipped if (n, 1) not in states})

    def step(self, states: frozenset, letter: str) -> frozenset:
        after = set()
        for node, left in states:
            child = self.children[node].get(letter)
            # Beginnings are matched without edits: only the exact path may leave the fuzzy terms.
            if child is not None and (left or child in self.fuzzy):
                after.add((child, left))
            if left and node in self.fuzzy:
                after.add((node, 0))
                after.update((other, 0) for other in self.children[node].values() if other in self.fuzzy and other != child)
        return self.with_skips(after)

    def matches(self, word: str) -> tuple[tuple[int, bool], ...]:
        """(term number, misspelled) for every term that the word matches."""
        found = self.known.get(word)
        if found is not None:
            return found
        hits = {}
        states = self.start
        for letter in word:
            key = (states, letter)
            after = self.steps.get(key)
            if after is None:
                if len(self.steps) > self.MOST:
                    self.steps.clear()
                after = self.steps[key] = self.step(states, letter)
            states = after
            if not states:
                break
            for node, left in states:
                if left and node in self.stem_at:
                    hits[self.stem_at[node]] = False
        for node, left in states:
            if node in self.word_at and (left or node in self.long):
                number = self.word_at[node]
                hits[number] = hits.get(number, True) and not left
        if len(self.known) > self.MOST:
            self.known.clear()
        found = self.known[word] = tuple(hits.items())
        return found


def quoted(text: str, start: int, end: int, quotations: list[tuple[int, int]]) -> bool:
    """Whether a hit is reported speech: inside quotation marks or after a reporting verb."""
    before = text[max(0, start - CONTEXT) : start]
    return bool(REPORTING.search(before)) or any(first < start and end < last for first, last in quotations)


def term_counts(text: str | None, automaton: TermAutomaton) -> tuple[dict[int, float], int]:
    """How often each term occurs, and the number of words.  A quoted hit counts a quarter, a misspelled one three quarters."""
    text = (text or "").lower()
    counts: dict[int, float] = {}
    words = 0
    quotations = None
    for found in WORD.finditer(text):
        words += 1
        hits = automaton.matches(found[0])
        if hits:
            if quotations is None:
                quotations = [q.span() for q in QUOTATION.finditer(text)]
            share = 0.25 if quoted(text, *found.span(), quotations) else 1.0
            for number, misspelled in hits:
                counts[number] = counts.get(number, 0.0) + share * (0.75 if misspelled else 1.0)
    return counts, words


def features(counts: dict[int, float], words: int, terms: int) -> np.ndarray:
    """Per term, how often it occurs and how dense it is."""
    row = np.zeros(2 * terms)
    for number, count in counts.items():
        row[number] = np.log1p(count)
        row[terms + number] = min(1.0, 20 * count / (words + 20))
    return row


def held_out(doc_id):
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def training_texts(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """(text, toxic) of labelled documents outside the held-out quarter.

    At most ``most`` labels are chosen, so they are sent to the texts, which stay where they are.
    """
    marks = labels.filter(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def learn_lexicon(training: DataFrame, most: int) -> list[str]:
    """The words and word beginnings that tell toxic texts best, at most ``most``."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{3,40})"), F.lit(1)))
    stems = [F.transform(F.filter(words, lambda w, n=n: F.length(w) > n), lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in STEM_LETTERS]
    terms = training.select("toxic", F.explode(F.array_distinct(F.concat(words, *stems))).alias("term"))
    totals = training.agg(F.sum("toxic").alias("bad"), F.count("*").alias("texts")).first()
    bad, good = totals.bad or 0, totals.texts - (totals.bad or 0)
    if not bad or not good:
        return []
    counted = terms.groupBy("term").agg(F.sum("toxic").alias("in_bad"), F.sum(1 - F.col("toxic")).alias("in_good"))
    one, other = F.col("in_bad") / bad, F.col("in_good") / good
    pooled = (F.col("in_bad") + F.col("in_good") + 1) / (bad + good + 2)
    gain = (one - other) / F.sqrt(pooled * (1 - pooled) * (1 / bad + 1 / good))
    best = counted.filter("in_bad >= 3").select("term", gain.alias("gain")).filter("gain > 3").orderBy(F.desc("gain"), "term").limit(most)
    return [r.term for r in best.collect()]


def learn_weights(found: list[tuple[dict[int, float], int]], toxic: np.ndarray, terms: int, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Logistic regression with a ridge penalty, by Newton's method; the last weight is the constant.

    Texts hold few of the terms, so only some rows at a time are written out in full.
    """
    weights = np.zeros(2 * terms + 1)
    ridge = np.full(len(weights), penalty)
    ridge[-1] = 1e-3
    for _ in range(steps):
        slope, curve = ridge * weights, np.diag(ridge)
        for at in range(0, len(found), BLOCK_ROWS):
            rows = np.array([np.append(features(counts, words, terms), 1.0) for counts, words in found[at : at + BLOCK_ROWS]])
            chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
            slope += rows.T @ (chance - toxic[at : at + BLOCK_ROWS])
            curve += (rows * (chance * (1 - chance) + 1e-6)[:, None]).T @ rows
        change = np.linalg.solve(curve, slope)
        weights -= change
        if np.abs(change).max() < 1e-4:
            break
    return weights


def learn(docs: DataFrame, labels: DataFrame, most_texts: int = TRAINING_TEXTS, most_terms: int = LEXICON_TERMS) -> tuple[list[str], np.ndarray]:
    """The lexicon and its weights.  Without labels of both kinds no text is toxic."""
    training = stage(training_texts(docs, labels, most_texts), "training-texts")
    terms = learn_lexicon(training, most_terms)
    if not terms:
        return [], np.array([-3.0])

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = TermAutomaton(terms)
        for part in parts:
            found = [term_counts(text, automaton) for text in part["text"]]
            yield pd.DataFrame({
                "toxic": part["toxic"], "words": [words for _, words in found],
                "terms": [list(counts) for counts, _ in found], "counts": [list(counts.values()) for counts, _ in found],
            })

    seen = training.mapInPandas(count, "toxic long, words long, terms array<int>, counts array<double>").collect()
    found = [(dict(zip(r.terms, r.counts)), r.words) for r in seen]
    return terms, learn_weights(found, np.array([r.toxic for r in seen], float), len(terms))


def score_texts(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, held_out, score, predicted, terms) for every row of ``docs``.

    Null and empty texts get the score of a text without any term.  Repeated
    rows are scored each.  ``terms`` lists the lexicon terms found.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    terms, weights = learn(docs, labels.select("doc_id", "toxic"))

    def score(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = TermAutomaton(terms)
        for part in parts:
            found = [term_counts(text, automaton) for text in part["text"]]
            sums = [features(counts, words, len(terms)) @ weights[:-1] + weights[-1] for counts, words in found]
            yield pd.DataFrame({
                "doc_id": part["doc_id"].astype("Int64"), "score": 1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30))),
                "terms": [[terms[n] for n in sorted(counts)] for counts, _ in found],
            })

    scored = docs.mapInPandas(score, SCORES)
    out = F.coalesce(held_out(F.col("doc_id")), F.lit(False))
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "terms")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that are predicted toxic; rows without an id stay."""
    toxic = score_texts(docs, labels).filter("predicted = 1").select(F.col("doc_id").alias("_toxic")).distinct()
    return docs.join(toxic, F.col("doc_id") == F.col("_toxic"), "left_anti")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learned from ``labels``."""
    return score_texts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
