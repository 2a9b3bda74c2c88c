"""Compare versions of a document by sketches of their sentences.

A sketch is an invertible Bloom lookup table: every sentence digest is added
to one cell in each of three tables.  Subtracting two sketches cancels what
the texts share.  Cells left with a single digest give it away, and taking it
out of its other cells uncovers more, until all differences are known.  Where
too much differs for that, the digests are dealt into several sketches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge.llm.storage import read_table, stage

# Cells in each of a sketch's three tables: enough for about 25 differing sentences.
CELLS = 12
# A comparison that fails is made again with its digests dealt into sketches of about this many.
DIGESTS = 16
# How many sketches one failure is dealt into; those that fail are dealt again.
LEAST_PARTS, MOST_PARTS = 4, 64
# Runs of neighbouring ids for each shuffle partition.
RUNS = 8

FOUND = "array<struct<n:int,digest:bigint>>"
# A digest's check and its cell in each table.
PLACES = f"""
'digest', {{digest}}, 'check', xxhash64({{digest}}, 'check'), 'one', pmod(xxhash64({{digest}}, 0), {CELLS}L),
'two', {CELLS} + pmod(xxhash64({{digest}}, 1), {CELLS}L), 'three', {2 * CELLS} + pmod(xxhash64({{digest}}, 2), {CELLS}L)
"""
TABLE = f"""
transform(sequence({{first}}, {{first}} + {CELLS - 1}), i -> aggregate(filter(own, d -> d.{{table}} = i),
    named_struct('n', 0, 'digest', 0L, 'check', 0L),
    (c, d) -> named_struct('n', c.n + d.n, 'digest', c.digest ^ d.digest, 'check', c.check ^ d.check)))
"""
TABLES = f"concat({', '.join(TABLE.format(table=table, first=n * CELLS) for n, table in enumerate(('one', 'two', 'three')))})"
# The one-element arrays make Spark work out the digests and their cells once and not for every cell.
SKETCH = f"transform(array(transform({{digests}}, d -> named_struct('n', 1, {PLACES.format(digest='d')}))), own -> {TABLES})[0]"
SUBTRACTED = "zip_with({one}, {other}, (a, b) -> named_struct('n', a.n - b.n, 'digest', a.digest ^ b.digest, 'check', a.check ^ b.check))"
# Each step reads the cells that hold one digest and takes those digests out everywhere.  What eight steps leave is dealt anew.
PEELED = f"""
aggregate(sequence(1, 8), named_struct('left', {{difference}}, 'found', cast(array() as {FOUND}), 'going', true),
    (s, step) -> if(not s.going, s, transform(array(transform(array_distinct(transform(
        filter(s.left, c -> abs(c.n) = 1 and xxhash64(c.digest, 'check') = c.check), c -> named_struct('n', c.n, 'digest', c.digest))),
        d -> named_struct('n', d.n, {PLACES.format(digest="d.digest")}))),
        own -> if(size(own) = 0, named_struct('left', s.left, 'found', s.found, 'going', false), named_struct(
            'left', {SUBTRACTED.format(one="s.left", other=TABLES)},
            'found', concat(s.found, transform(own, d -> named_struct('n', d.n, 'digest', d.digest))), 'going', true)))[0]))
"""
# One attempt at each open comparison: what its cells give away, and whether that is everything.
ATTEMPTS = f"""
transform(open, p -> transform(array({PEELED.format(difference="{difference}")}), s -> named_struct('of', p.of, 'digests', p.digests,
    'found', s.found, 'solved', not exists(s.left, c -> c.n != 0 or c.digest != 0)))[0])
"""
FIRST_ATTEMPTS = ATTEMPTS.format(difference="p.difference")
# Adding the other side's digests with n = -1 gives the same cells as subtracting its sketch.
LATER_ATTEMPTS = ATTEMPTS.format(difference=f"""
transform(array(transform(p.digests, d -> named_struct('n', d.n, {PLACES.format(digest="d.digest")}))), own -> {TABLES})[0]
""")
SOLVED = """
concat(found, flatten(transform(filter(attempts, a -> a.solved), a -> transform(a.found, f -> named_struct('of', a.of, 'n', f.n, 'digest', f.digest)))))
"""
# Every failed comparison, dealt into smaller ones by another hash of the digests each time.
DEALT = f"""
flatten(transform(filter(attempts, a -> not a.solved), a -> transform(
    array(int(least({MOST_PARTS}, greatest({LEAST_PARTS}, ceil(size(a.digests) / {DIGESTS}))))),
    parts -> transform(array(transform(a.digests, d -> named_struct('n', d.n, 'digest', d.digest, 'part', pmod(xxhash64(d.digest, {{depth}}, 'part'), parts)))),
        own -> transform(sequence(0, parts - 1), k -> named_struct('of', a.of, 'digests',
            transform(filter(own, d -> d.part = k), d -> named_struct('n', d.n, 'digest', d.digest)))))[0])[0]))
"""


def sentence_digests(text: Column) -> Column:
    """Digests of the distinct sentences and lines of a text."""
    parts = F.filter(F.split(text, r"(?<=[.!?])[ \t]+|\n+"), lambda part: part != "")
    return F.array_distinct(F.transform(parts, lambda part: F.xxhash64(part)))


def fingerprint(text: str, cells: str) -> Column:
    """The length and hash of a text and the cells (n, digest, check) of its sentences.  Any two fingerprints can be subtracted."""
    return F.struct(F.length(text).alias("n_chars"), F.xxhash64(text).alias("hash"), F.col(cells).alias("cells"))


def written(fingerprint: str) -> Column:
    """A fingerprint as text: length, hash, and number:n:digest:check of each cell in use."""
    cells = F.transform(f"{fingerprint}.cells", lambda cell, i: F.when(
        (cell["n"] != 0) | (cell["digest"] != 0), F.concat_ws(":", i, cell["n"], F.hex(cell["digest"]), F.hex(cell["check"]))
    ))
    return F.concat_ws(" ", F.col(f"{fingerprint}.n_chars"), F.hex(f"{fingerprint}.hash"), cells)


def attempted(rows: DataFrame, attempts: str, depth: int) -> DataFrame:
    """``rows`` with the differences that one attempt finds added to ``found``, and what failed dealt anew in ``open``."""
    tried = rows.withColumn("attempts", F.expr(attempts)).drop("open")
    return tried.withColumns({"found": F.expr(SOLVED), "open": F.expr(DEALT.format(depth=depth))}).drop("attempts")


def differing(rows: DataFrame) -> DataFrame:
    """``rows`` with ``found`` (of, n, digest): the digests that only one side of a comparison holds.

    ``open`` lists a row's comparisons: a number ``of``, the ``difference`` of
    two sketches, and the ``digests`` (n, digest) of both sides, where n is 1 for
    one side and -1 for the other.  The digests are looked at only where the
    sketches are too small for the difference.
    """
    rows = rows.withColumn("found", F.expr("cast(array() as array<struct<of:int,n:int,digest:bigint>>)"))
    rows = attempted(rows, FIRST_ATTEMPTS, 0)
    done, depth = [], 0
    while True:
        depth += 1
        rows = stage(attempted(rows, LATER_ATTEMPTS, depth), "compared")
        done.append(rows.filter("size(open) = 0").drop("open"))
        rows = rows.filter("size(open) > 0")
        if rows.isEmpty():
            return reduce(DataFrame.union, done)


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def run_starts(docs: DataFrame) -> list[int]:
    """The first ids of runs of neighbouring ids with about equally many rows, a few for each shuffle partition."""
    runs = RUNS * shuffle_partitions(docs)
    ids = docs.select("doc_id").filter("doc_id is not null")
    cuts = ids.agg(F.percentile_approx("doc_id", [n / runs for n in range(1, runs)], 10 * runs)).first()[0] or []
    return sorted(row.start for row in ids.groupBy(place(sorted(set(cuts)))).agg(F.min("doc_id").alias("start")).collect())


def place(starts: list[int]) -> Column:
    """How many of the ascending ``starts`` are at most doc_id, by halving steps."""
    steps = [2**n for n in reversed(range(len(starts).bit_length()))]
    known = F.array(*map(F.lit, starts)).cast("array<bigint>")
    return F.aggregate(F.array(*map(F.lit, steps)).cast("array<int>"), F.lit(0), lambda at, step: F.when(F.get(known, at + step - 1) <= F.col("doc_id"), at + step).otherwise(at))


def with_next(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) with digests, cells and the ``next`` document's (text, digests, cells).

    Texts move once, to the run of neighbouring ids they belong to.  The first
    document of a run also goes to the end of the run before it.
    """
    starts = run_starts(docs)
    run, runs = F.col("run"), F.lit(max(len(starts), 1))
    # Rows without an id are spread by their text.
    placed = docs.withColumn("run", F.when(F.col("doc_id").isNull(), -1 - F.pmod(F.xxhash64("text"), runs)).otherwise(place(starts) - 1).cast("int"))
    begins = F.get(F.array(*map(F.lit, starts)).cast("array<bigint>"), F.greatest(run, F.lit(0))) == F.col("doc_id")
    both = F.when(begins, F.array(run, F.pmod(run - 1, runs))).otherwise(F.array(run))
    # Sketches take far longer than reading, so small partitions are not to be merged: hence the number.
    dealt = placed.select("doc_id", "text", F.posexplode(both).alias("guest", "run")).repartition(shuffle_partitions(docs), "run")
    sketched = dealt.withColumn("digests", sentence_digests(F.col("text"))).withColumn("cells", F.expr(SKETCH.format(digests="digests")))
    order = "over (partition by run order by guest, doc_id, text)"
    # Only the first row of each id can be a next document.
    first = sketched.withColumn("first", F.expr(f"not (lag(doc_id) {order} <=> doc_id and lag(guest) {order} <=> guest)"))
    following = F.expr(f"lead(if(first, struct(text, digests, cells), null)) ignore nulls {order}")
    return first.withColumn("next", following).filter("guest = 0").drop("guest", "run", "first")


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text of ``docs`` (doc_id, text) and of an edited version, and how alike they are.

    The edit replaces the second half of a text by the beginning of the next
    document's.  Likeness is the share of sentences in common, 1 for two empty
    texts.  ``edited_differing`` and ``next_differing`` list the digests of the
    other sentences: n is 1 for those only the text holds, -1 for those only the
    edited version or the next text holds.  Ids are whole numbers.  Null texts count as empty.  Of rows that share an id, the smallest
    text is the one that others see as next; rows without an id have an empty
    next text.
    """
    texts = with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    has_next = F.col("doc_id").isNotNull()
    no_digests = F.array().cast("array<bigint>")
    texts = texts.select(
        "doc_id", "text", "digests", "cells", F.when(has_next, F.col("next.text")).otherwise("").alias("next_text"),
        F.when(has_next, F.col("next.digests")).otherwise(no_digests).alias("next_digests"),
        F.when(has_next, F.col("next.cells")).otherwise(F.expr(SKETCH.format(digests="cast(array() as array<bigint>)"))).alias("next_cells"),
    )
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next_text"), F.lit(1), half))
    texts = texts.withColumn("edited", edited).withColumn("edited_digests", sentence_digests(F.col("edited")))
    texts = texts.withColumn("edited_cells", F.expr(SKETCH.format(digests="edited_digests")))
    comparisons = F.expr("array({}, {})".format(*[f"""
        named_struct('of', {n}, 'digests', concat(transform(digests, d -> named_struct('n', 1, 'digest', d)), transform({other}_digests, d -> named_struct('n', -1, 'digest', d))),
            'difference', {SUBTRACTED.format(one="cells", other=f"{other}_cells")})
    """ for n, other in enumerate(("edited", "next"))]))
    compared = differing(texts.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint("text", "cells").alias("fingerprint"), fingerprint("edited", "edited_cells").alias("edited_fingerprint"),
        (F.size("digests") + F.size("edited_digests")).alias("edited_total"), (F.size("digests") + F.size("next_digests")).alias("next_total"),
        comparisons.alias("open"),
    ))
    for n, other in enumerate(("edited", "next")):
        compared = compared.withColumn(f"{other}_differing", F.expr(f"array_sort(transform(filter(found, f -> f.of = {n}), f -> struct(f.n, f.digest)))"))

    def likeness(other: str) -> Column:
        # Of all sentences of both, those in common count twice and the differing ones once.
        total, found = F.col(f"{other}_total"), F.size(f"{other}_differing")
        return F.when(total == 0, 1.0).otherwise((total - found) / (total + found))

    return compared.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("edited").alias("near_edited"), likeness("next").alias("near_next"), "edited_differing", "next_differing",
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all texts of ``documents`` and of an edited version of each, as text."""
    compared = compare_versions(read_table(spark, data_dir, "documents"))
    return compared.withColumns({name: written(name) for name in ("fingerprint", "edited_fingerprint")})
