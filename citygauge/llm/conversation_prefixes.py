"""The trie of shared conversation beginnings.

Identical conversations collapse into one weighted sequence first, so a
conversation that occurs a million times costs as much as one.  Sequences that
are a proper prefix of another are found by an anti-join; the others are the
leaves.  Every node then follows from sums over the weighted sequences that pass
through it.

A prefix is known by its length and 128 bits that turns can be added to in any
order: each turn's hash covers its position, and the hashes are combined by
exclusive or.  Sums along a conversation are taken block by block, so a very long one
isn't gathered in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citygauge.llm.storage import read_table, stage

GROUP = 20  # neighbouring conversations that may share a beginning
SHARED_TURNS = 4  # a conversation takes over fewer turns than this
TURNS_PER_BLOCK = 1_000
IDS_PER_BLOCK = 10_000
# Nodes with more children than this share of all are at most its inverse in number.
CROWDED = 1 / 1_000
WORDS = r"[^\x20\x09-\x0D]+"
NODE = ["depth", "k1", "k2"]


def added_up(turns: DataFrame, key: str, block: Column, order: list[Column], sums: dict[str, Column]) -> DataFrame:
    """Running values along each ``key``, whose rows may be too many for one task.

    ``block`` must rise with the order.  Rows are added up within a block, and
    the blocks' totals, far fewer, along the whole key.
    """
    names = list(sums)
    inside = Window.partitionBy(key, "block").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    combined = {name: F.bit_xor if name.startswith("k") else F.sum for name in names}

    def plus(name: str, a: Column, b: Column) -> Column:
        return a.bitwiseXOR(b) if name.startswith("k") else a + b

    blocks = turns.withColumn("block", block)
    running = blocks.withColumns({f"{n}_here": combined[n](sums[n]).over(inside) for n in names})
    totals = blocks.groupBy(key, "block").agg(*[combined[n](sums[n]).alias(n) for n in names])
    carried = totals.select(key, "block", *[F.coalesce(combined[n](n).over(before), F.lit(0)).alias(f"{n}_before") for n in names])
    joined = running.drop(*names).join(carried, [key, "block"])
    values = {n: plus(n, F.col(f"{n}_here"), F.col(f"{n}_before")) for n in names}
    return joined.withColumns(values).drop("block", *[f"{n}_here" for n in names], *[f"{n}_before" for n in names])


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, position, h1, h2, words): the turns in order, without their texts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.xxhash64(F.lit(1), role, text).alias("h1"), F.xxhash64(F.lit(2), role, text).alias("h2"),
        F.regexp_count(text, F.lit(WORDS)).cast("long").alias("words"),
    )
    block = F.coalesce(F.floor(F.col("turn") / TURNS_PER_BLOCK), F.lit(-(2**62)))
    order = [F.col("turn").asc_nulls_first(), F.col("h1"), F.col("h2")]
    return added_up(turns, "conv_id", block, order, {"position": F.lit(1)}).drop("turn")


def rebuilt(turns: DataFrame, group: int = GROUP, shared: int = SHARED_TURNS) -> DataFrame:
    """Every conversation with its first turns taken from the first conversation of its group.

    How many turns it takes, below ``shared``, follows from its id.  It has one
    more row, at position 0, that holds no turn.
    """
    taken = F.crc32(F.col("conv_id").cast("string")) % shared
    ids = turns.select("conv_id").distinct().select("conv_id", taken.alias("taken"))
    first = F.col("conv_id") - F.pmod("conv_id", F.lit(group))
    heads = turns.filter((F.col("position") < shared) & (F.col("conv_id") == first)).select(
        F.col("conv_id").alias("first"), "position", "h1", "h2", "words"
    )
    borrowed = ids.withColumn("first", first).join(heads, "first").filter("position <= taken").drop("first", "taken")
    lengths = heads.groupBy("first").agg(F.count("*").alias("available"))
    own = turns.withColumns({"taken": taken, "first": first}).filter("position > taken").join(lengths, "first", "left")
    moved = F.col("position") - F.col("taken") + F.least(F.col("taken"), F.coalesce("available", F.lit(0)))
    own = own.withColumn("position", moved).select(*borrowed.columns)
    nothing = F.lit(0).cast("long")
    roots = ids.select("conv_id", *[nothing.alias(c) for c in ("position", "h1", "h2", "words")])
    return borrowed.unionByName(own).unionByName(roots)


def with_prefix_keys(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, k1, k2, p1, p2, words, so_far): each turn with the keys of its prefix and of the one before."""
    hashes = [F.when(F.col("position") > 0, F.xxhash64("position", h)).otherwise(F.lit(0)) for h in ("h1", "h2")]
    turns = turns.select("conv_id", F.col("position").alias("depth"), hashes[0].alias("t1"), hashes[1].alias("t2"), "words")
    sums = {"k1": F.col("t1"), "k2": F.col("t2"), "so_far": F.col("words")}
    found = added_up(turns.withColumns(sums), "conv_id", F.floor(F.col("depth") / TURNS_PER_BLOCK), [F.col("depth")], sums)
    return found.withColumns({"p1": F.col("k1").bitwiseXOR(F.col("t1")), "p2": F.col("k2").bitwiseXOR(F.col("t2"))}).drop("t1", "t2")


def hashed_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 over the ids of all conversations that end at a node, in ascending order.

    Ids are first joined in blocks by as many tasks as there are.  A hash reads
    its input in order, so one task goes over a node's blocks, one at a time.
    """
    block = F.floor(F.col("conv_id") / IDS_PER_BLOCK)
    ids = F.transform(F.array_sort(F.collect_set("conv_id")), lambda i: i.cast("string"))
    blocks = ends.groupBy(*NODE, block.alias("block")).agg(F.array_join(ids, ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(NODE, node), ends_sha256=digest.hexdigest())])

        for batch in batches:
            for *at, ids in zip(*(batch.column(n).to_pylist() for n in (*NODE, "ids"))):
                if at != node:
                    if node is not None:
                        yield row()
                    node, digest = at, hashlib.sha256(ids.encode())
                else:
                    digest.update(b"," + ids.encode())
        if node is not None:
            yield row()

    dealt = blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids")
    return dealt.mapInArrow(digests, "depth long, k1 long, k2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row per distinct beginning of the rebuilt conversations; see ``conversation_trie``."""
    turns = stage(with_prefix_keys(turns), "prefixes")
    # Whole sequences: a conversation's longest prefix, and how many conversations are that sequence.
    longest = turns.groupBy("conv_id").agg(F.max(F.struct(*NODE, "so_far")).alias("end")).select("conv_id", "end.*")
    longest = stage(longest, "ends")
    sequences = longest.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.first("so_far").alias("total")
    )
    paths = turns.join(sequences.select("conv_id", "weight", "total", F.col("depth").alias("length")), "conv_id")
    paths = stage(paths, "paths")
    # A leaf is a sequence that no longer one starts with.
    inner = paths.filter("depth < length").select(*NODE).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    nodes = stage(paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("member"), F.sum("weight").alias("n_convs"), F.first("p1").alias("p1"), F.first("p2").alias("p2"),
    ), "nodes")
    # A node belongs to the path of its smallest member.  Each path owns its nodes from some depth on, so
    # the words of all distinct nodes below a node are sums along paths too.
    owned = nodes.groupBy("member").agg(F.min("depth").alias("owned_from"))
    branches = paths.join(owned.withColumnRenamed("member", "conv_id"), "conv_id", "left").join(leaves, "conv_id", "left")
    before_owned = branches.filter("depth = owned_from").select("conv_id", (F.col("so_far") - F.col("words")).alias("not_owned"))
    from_here = F.col("total") - F.col("so_far") + F.col("words")
    owned_words = F.least(from_here, F.col("total") - F.col("not_owned"))
    distinct_words = F.when(F.col("not_owned").isNull(), 0).otherwise(owned_words)
    sums = branches.join(before_owned, "conv_id", "left").groupBy(*NODE).agg(
        F.sum(F.col("weight") * from_here - distinct_words).alias("saved_tokens"),
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
    )
    up = [F.col("depth") - 1, F.col("p1"), F.col("p2")]
    children = nodes.filter("depth > 0").groupBy(*[c.alias(n) for c, n in zip(up, NODE)]).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(sums, NODE).join(children, NODE, "left").join(hashed_ends(longest), NODE, "left").fillna(0, ["n_children"])
    nodes = stage(nodes.fillna({"ends_sha256": hashlib.sha256().hexdigest()}), "trie")

    # Parents with very many children are few, and are sent to all tasks; the others are joined by key.
    crowded = int(nodes.count() * CROWDED)
    parents = nodes.select(*[F.col(c).alias(f"parent_{c}") for c in NODE], F.col("member").alias("parent"), "n_children")
    same = [c.eqNullSafe(F.col(f"parent_{n}")) for c, n in zip(up, NODE)]
    few = F.broadcast(parents.filter(F.col("n_children") > crowded).drop("n_children").withColumnRenamed("parent", "near"))
    many = parents.filter(F.col("n_children") <= crowded).drop("n_children").withColumnRenamed("parent", "far")
    drop = [f"parent_{c}" for c in NODE]
    near = nodes.join(few, same, "left").drop(*drop)
    rest = near.filter("near IS NULL AND depth > 0").join(many, same).drop(*drop)
    found = near.filter("near IS NOT NULL OR depth = 0").withColumn("far", F.lit(None).cast("long")).unionByName(rest)
    return found.select(
        F.col("member").alias("conv_id"), "depth", F.coalesce("near", "far").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", "ends_sha256",
    )


def conversation_trie(conversations: DataFrame, group: int = GROUP, shared: int = SHARED_TURNS) -> DataFrame:
    """All shared beginnings of conversations, and what storing each of them once would save.

    A node is a distinct sequence of first turns (role and text) of a rebuilt
    conversation, from the empty one at depth 0.  ``conv_id`` is its smallest
    member, ``n_convs`` the number of members, ``n_leaves`` the childless nodes
    below it, itself included, and ``saved_tokens`` the words that its members
    repeat from there on.  ``ends_sha256`` covers the ids of those that end there.

    Null roles and texts count as empty.  Null turns come first; turns that
    share a number follow in a fixed order of their content, and repeated rows
    are turns of their own.  Rows without a conv_id are left out, an empty table
    has no nodes, and columns other than conv_id, turn, role and text are ignored.
    """
    return prefix_trie(rebuilt(stage(numbered_turns(conversations), "turns"), group, shared))


def shared_beginnings(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversation_trie(read_table(spark, data_dir, "conversations"))
