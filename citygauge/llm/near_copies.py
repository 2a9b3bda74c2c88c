"""Find near copies among documents with one-permutation MinHash.

Each text becomes its set of five-word shingles.  One hash function deals the
shingles into bins, the smallest of each bin is kept, and an empty bin borrows
from the first filled one in its own random order (optimal densification).
Bands of bins are bucket keys.  In each bucket every text is compared with one
centre only, so the number of pairs grows with the bucket and not with its
square.

Buckets that still hold texts of different groups are mostly crowds that share
a passage without being alike.  Their texts are compared through their rarest
shingles: two texts that are alike share one among the rarest quarter of their
sets, and what a crowd has in common is not rare.  How late that shingle comes
in each set limits what both can share, so most texts of a crowd never meet.
Every comparison ends on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citygauge.llm.components import connected_components
from citygauge.llm.storage import read_table, stage

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
# At a similarity of 0.75, 48 bands of 5 bins miss a pair with a chance of 2 in a million.
BANDS = 48
BAND_BINS = 5

# Sizes of one class differ by about a fortieth.
SIZE_CLASSES = 40

SETS = "doc_id long, n_shingles long, digest binary, shingles array<long>, bands array<long>, parity array<long>"
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a fixed number."""

    MOST = 100_000

    def __missing__(self, word: bytes) -> int:
        if len(self) > self.MOST:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: bytes, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle."""
    words = text.translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for n in range(width):
        total = mixed(total + values[n : n + len(total)])
    return np.unique(total)


def borrowing_order(bins: int) -> np.ndarray:
    """For every bin, the rank at which it tries each other bin."""
    return np.random.default_rng(20_171).random((bins, bins)).argsort(axis=1).argsort(axis=1).astype(np.int32)


def band_keys(shingles: np.ndarray, order: np.ndarray) -> np.ndarray:
    bins = len(order)
    places = ((shingles >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    filled, first = np.unique(places, return_index=True)  # the set is sorted: the first of a bin is its smallest
    lowest = shingles[first][order[:, filled.astype(np.int64)].argmin(axis=1)]
    own = np.searchsorted(filled, np.arange(bins, dtype=np.uint64)).clip(max=len(filled) - 1)
    lowest = np.where(filled[own] == np.arange(bins), shingles[first][own], lowest).reshape(BANDS, BAND_BINS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for n in range(BAND_BINS):
        keys = mixed(keys + lowest[:, n])
    return keys


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """For every cell of a hash table whether it holds an odd number of the shingles.

    There are at least two cells for each shingle.  Their number is a power of
    two, so that the two halves of a table, combined by XOR, make the next smaller one.
    """
    cells = 1 << max(6, (2 * len(shingles) - 1).bit_length())
    held = np.bincount((shingles & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.packbits(held.astype(np.uint8) & 1).view(np.int64)


def shingle_sets(docs: DataFrame) -> DataFrame:
    def sets(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, order = WordHashes(), borrowing_order(BANDS * BAND_BINS)
        schema = pa.schema([
            ("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()),
            ("shingles", pa.list_(pa.int64())), ("bands", pa.list_(pa.int64())),
            ("parity", pa.list_(pa.int64())),
        ])
        for part in parts:
            for at in range(0, part.num_rows, 200):
                rows = []
                for doc_id, text in zip(part.column(0)[at : at + 200], part.column(1)[at : at + 200]):
                    own = shingle_set(text.as_py() or b"", hashes)
                    bands = band_keys(own, order) if len(own) else own
                    digest = xxhash.xxh128_digest(own.tobytes()) if len(own) else None
                    rows.append((doc_id.as_py(), len(own), digest, own.view(np.int64), bands.view(np.int64), parity_bits(own)))
                yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)

    return docs.mapInArrow(sets, SETS)


def may_be_alike() -> Column:
    """Whether sizes and parity bits of two texts leave room for the similarity; it is false for no similar pair.

    Every bit that differs stands for a shingle that only one of both has.
    """
    def folded(own: str, other: str) -> Column:
        half = F.size(other)
        return F.when(F.size(own) > half, F.zip_with(F.slice(own, 1, half), F.slice(own, half + 1, half), lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(own))

    differing = F.zip_with(folded("bits_a", "bits_b"), folded("bits_b", "bits_a"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(differing, F.lit(0), lambda total, n: total + n)
    close = 100 * F.least("n_a", "n_b") >= SIMILAR_PERCENT * F.greatest("n_a", "n_b")
    return close & ((100 + SIMILAR_PERCENT) * apart <= (100 - SIMILAR_PERCENT) * (F.col("n_a") + F.col("n_b")))


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    side = lambda name: texts.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("parity").alias(f"bits_{name}"))
    # Full sets are moved only for the few pairs that pass on the small tables.
    left = stage(pairs.join(side("a"), "a").join(side("b"), "b").filter(may_be_alike()).select("a", "b"), "candidates")
    full = lambda name: texts.join(left.select(F.col(name).alias("node")).distinct(), "node", "left_semi").select(
        F.col("node").alias(name), F.col("shingles").alias(f"of_{name}")
    )
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - shared
    return left.join(full("a"), "a").join(full("b"), "b").filter(100 * shared >= SIMILAR_PERCENT * union).select("a", "b")


def rarest_shingles(texts: DataFrame) -> DataFrame:
    """The rarest shingles of each text that texts of other groups hold too, with their rank in the whole set.

    The order is the same for all texts: first what only one group holds, then
    by the number of texts.  Texts that are alike differ in few shingles, so
    the first one they share has a low rank in both sets.
    """
    all_rows = texts.select("node", "digest", "component", F.size("shingles").cast("long").alias("size"), F.explode("shingles").alias("shingle"))
    held = all_rows.groupBy("shingle", "component").agg(F.count("*").alias("held")).groupBy("shingle").agg(
        F.sum("held").alias("held"), F.max(F.struct("held", "component")).alias("most"), F.count("*").alias("groups")
    )
    held = held.filter("groups > 1").select("shingle", "held", F.col("most.component").alias("largest"))
    own = Window.partitionBy("node", "digest")
    before = F.row_number().over(own.orderBy("held", "shingle")) - 1 + F.col("size") - F.count("*").over(own)
    ranked = all_rows.join(held, "shingle").withColumn("rank", before)
    return ranked.filter(100 * F.col("rank") <= (100 - SIMILAR_PERCENT) * F.col("size")).drop("held", "digest")


def pairs_between_groups(rows: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts of different groups that share a rare shingle and enough of the sets behind it.

    The smaller text of a pair (x) has at most the size of the larger one (y).
    If a shingle is the first they share, they have no more in common than
    either holds from there on.  That limits the rank in the smaller text, and
    for each rank in the larger text the sizes that can match.  Sizes are part
    of the join key, so texts that can't match never meet.  The largest group
    at a shingle meets only the others.
    """
    share, whole = SIMILAR_PERCENT, 100 + SIMILAR_PERCENT
    size_class = lambda size: F.floor(F.log(size.cast("double")) * SIZE_CLASSES).cast("int")
    size, rank, outside = F.col("size"), F.col("rank"), F.col("component") != F.col("largest")
    small = rows.filter(whole * (size - rank) >= 2 * share * size).select(
        "shingle", size_class(size).alias("class"), outside.alias("outside"),
        F.col("node").alias("x"), F.col("component").alias("of_x"), F.col("size").alias("size_x"), F.col("rank").alias("rank_x"),
    )
    most = F.least(size, F.floor(whole * (size - rank) / share) - size)
    least = F.ceil(share * size / 100)
    large = rows.filter(most >= least).select(
        "shingle", F.explode(F.sequence(size_class(least), size_class(most))).alias("class"),
        F.when(outside, F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True))).alias("sides"),
        F.col("node").alias("y"), F.col("component").alias("of_y"), F.col("size").alias("size_y"), F.col("rank").alias("rank_y"),
    ).withColumn("outside", F.explode("sides")).drop("sides")
    common = F.least(F.col("size_x") - F.col("rank_x"), F.col("size_y") - F.col("rank_y"))
    enough = whole * common >= share * (F.col("size_x") + F.col("size_y"))
    both = small.join(large, ["shingle", "class", "outside"]).filter((F.col("of_x") != F.col("of_y")) & (F.col("size_x") <= F.col("size_y")) & enough)
    return both.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct()


def near_copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Texts without words (null, empty, blank) are linked with nothing.  Rows
    that share an id are one document.  Rows without an id take part in no
    group; their component is null and they are kept.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    sets = stage(shingle_sets(texts), "shingles")
    filled = sets.filter("digest is not null and doc_id is not null")
    # Equal sets need no comparison: the smallest id stands for all of them.
    equal = stage(filled.groupBy("digest").agg(F.min("doc_id").alias("node")), "equal-sets")
    nodes = filled.join(equal.withColumnRenamed("node", "doc_id"), ["digest", "doc_id"], "left_semi").withColumnRenamed("doc_id", "node")
    rows = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    rows = stage(rows.join(shared.select("bucket", "low"), "bucket"), "buckets")
    texts = filled.select(F.col("doc_id").alias("node"), "n_shingles", "digest", "shingles", "parity")

    pairs = rows.filter("node > low").select(F.col("node").alias("a"), F.col("low").alias("b")).distinct()
    links = stage(confirmed(pairs, texts), "links")
    groups = stage(connected_components(links), "groups")

    labelled = rows.select("node", "bucket").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    spans = labelled.groupBy("bucket").agg(F.min("component").alias("first"), F.max("component").alias("last"), F.count("*").alias("held"))
    # In a bucket of two texts the centre was compared with the only other one.
    undecided = labelled.join(spans.filter("first < last and held > 2").select("bucket"), "bucket").select("node", "component").distinct()
    # Written first, so that Spark knows their size before it chooses whether to move the full sets.
    undecided = texts.join(stage(undecided, "undecided"), "node").groupBy("node", "digest").agg(
        F.first("component").alias("component"), F.first("shingles").alias("shingles")
    )
    rare = stage(rarest_shingles(undecided), "rare-shingles")
    more = stage(confirmed(pairs_between_groups(rare), texts), "links")
    if not more.isEmpty():
        groups = stage(connected_components(links.unionByName(more)), "groups")

    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id"))
    return (
        sets.select("doc_id", "n_shingles", "digest")
        .join(equal, "digest", "left")
        .join(groups.withColumnRenamed("node", "root"), F.col("node") == F.col("root"), "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
    )


def without_near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id."""
    dropped = near_copy_groups(docs, id_column, text_column).filter("not kept").select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(dropped, F.col(id_column).cast("long") == F.col("_copy"), "left_anti")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of the table ``documents``."""
    return near_copy_groups(read_table(spark, data_dir, "documents"))
