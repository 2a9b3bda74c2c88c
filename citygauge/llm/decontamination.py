"""Find benchmark passages in training texts.

A passage can only resemble an item if it shares a shingle with it.  Each such
shingle places a window of the item's length on the text.  Windows and items
get 64-bit SimHash fingerprints, cut into 16 blocks.  Two fingerprints that
differ in at most 15 bits agree in a block, so joining on the blocks finds all
of them.  The share of common shingles, counted with repeats, then decides.
An item of fewer than five words is a single shingle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge.llm.storage import read_table, stage
from citygauge.llm.words import SHINGLE_WORDS, shingles, words

SIMILAR_PERCENT = 75
# Shingles of the items are broadcast up to this number (about 40 MB), and joined by shuffling beyond it.
BROADCAST_ROWS = 1_000_000

# A bit of the fingerprint is set if it is set in most of the words' hashes.
BLOCKS = """
transform(sequence(0, 15), block -> aggregate(sequence(0, 3), 0, (value, bit) ->
    2 * value + if(2 * aggregate(hashes, 0L, (n, h) -> n + (shiftright(h, 4 * block + bit) & 1L)) > size(hashes), 1, 0)))
"""


def fingerprinted(pieces: DataFrame) -> DataFrame:
    """``pieces`` (with ``words``) and their ``shingles`` and SimHash ``blocks``."""
    hashed = pieces.withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
    own = F.when(F.size("words") < SHINGLE_WORDS, F.array(F.xxhash64("words"))).otherwise(shingles("words"))
    return hashed.withColumn("blocks", F.expr(BLOCKS)).withColumn("shingles", own).drop("hashes", "words")


def shared_shingles(one: str, other: str):
    """Size of the intersection of two shingle lists, counted with repeats."""
    held = lambda name, x: F.size(F.filter(name, lambda y: y == x))
    return F.aggregate(F.array_distinct(one), F.lit(0), lambda n, x: n + F.least(held(one, x), held(other, x)))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, similarity, start, n_words): the best passage for every item that a document holds.

    ``start`` counts words from 0.  Items under five words are found where all
    their words follow each other.  Rows without an id or words are ignored.  Rows
    that share an id are one document.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("words")).filter("item_id is not null and size(words) > 0")
    items = stage(fingerprinted(items.withColumn("n_words", F.size("words"))), "benchmark-items")
    anchors = items.select("n_words", F.posexplode("shingles").alias("back", "shingle")).distinct()
    if anchors.count() <= BROADCAST_ROWS:
        anchors = F.broadcast(anchors)

    texts = docs.filter("doc_id is not null").select("doc_id", words(F.col("text")).alias("words"))
    # The few lengths of short items, usually none, each need runs of their own.
    short = [row.n_words for row in items.filter(F.col("n_words") < SHINGLE_WORDS).select("n_words").distinct().collect()]
    runs = [texts.select("doc_id", F.posexplode(shingles("words", length)).alias("at", "shingle")) for length in (SHINGLE_WORDS, *short)]
    placed = reduce(DataFrame.union, runs).join(anchors, "shingle")
    start = F.greatest(F.col("at") - F.col("back"), F.lit(0))
    windows = placed.groupBy("doc_id").agg(F.collect_set(F.struct(start.alias("start"), "n_words")).alias("windows"))
    windows = stage(windows, "benchmark-windows")

    cut = F.transform("windows", lambda w: F.struct(w["start"].alias("start"), w["n_words"].alias("n_words"), F.slice("words", w["start"] + 1, w["n_words"]).alias("words")))
    pieces = fingerprinted(texts.join(windows, "doc_id").select("doc_id", F.explode(cut).alias("w")).select("doc_id", "w.*"))
    one = pieces.select("doc_id", "start", "n_words", "shingles", F.posexplode("blocks").alias("block", "value"))
    other = items.select("item_id", "n_words", F.col("shingles").alias("of_item"), F.posexplode("blocks").alias("block", "value"))
    shared = shared_shingles("shingles", "of_item")
    similarity = shared / (F.size("shingles") + F.size("of_item") - shared)
    return (
        one.join(other, ["n_words", "block", "value"])
        .select("doc_id", "item_id", "start", "n_words", similarity.alias("similarity"))
        .filter(100 * F.col("similarity") >= SIMILAR_PERCENT)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("start")).alias("before"), "n_words")).alias("best"))
        .select("doc_id", "item_id", "best.similarity", (-F.col("best.before")).alias("start"), "best.n_words")
    )


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage.

    A few common words prove no leak, so items under five words remove nothing.
    """
    found = benchmark_passages(docs, benchmark).filter(F.col("n_words") >= SHINGLE_WORDS).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(found, F.col("doc_id") == F.col("_leak"), "left_anti")


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of ``benchmark`` in ``documents``."""
    return benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
