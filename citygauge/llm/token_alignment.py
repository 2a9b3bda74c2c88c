"""Align the tokens of two vocabularies over the same text.

Both vocabularies start a new token at a space that follows a visible character,
so texts are aligned part by part and equal parts only once.  Inside a part, the
character offsets that the two libraries report give coarse cuts.  Where a
character has several bytes, tokens may end inside it; there the bytes of the
tokens refine the cuts.

How many documents link a pair of ids is counted over all documents.  The
counts, gathered by first id, then meet the documents in as many tasks as needed:
each holds a bounded share of the counts and goes over its documents one by one.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge.llm import vocabularies as V
from citygauge.llm.storage import read_table, stage

# A pair of ids is one number: the first id times this, plus the second.
WIDTH = 1 << 20
PAIRS_AT_ONCE = 4_000_000  # pairs that a task gathers before it adds them up
PAIRS_PER_TASK = 5_000_000  # counts that a task holds while it goes over documents
DOCS_PER_TASK = 50_000

ALIGNED = pa.schema([
    ("row", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("n_links", pa.int64()), ("groups_sha256", pa.string()), ("pairs", pa.binary()), ("times", pa.binary()),
    ("pair", pa.int64()), ("docs", pa.int64()),
])
ALIGNED_SQL = (
    "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, "
    "times binary, pair long, docs long"
)


class Tokens(NamedTuple):
    ids: list[int]
    ends: list[int]  # character offset at which each token, or the character that it is a part of, ends
    sizes: list[int]  # bytes


class Alignment(NamedTuple):
    n_a: int
    n_b: int
    groups: list[tuple[list[int], list[int]]]
    links: list[int]

    def text(self) -> str:
        return ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in self.groups)


def byte_level_bytes(vocabulary: V.JsonVocabulary) -> list[bytes]:
    """The bytes of every token of a vocabulary that writes each byte as one printable character."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    letters = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}
    by_id = {i: token for token, i in vocabulary.tokenizer.get_vocab().items()}
    return [bytes(letters[c] for c in by_id[i]) if i in by_id else b"" for i in range(max(by_id) + 1)]


def piece_bytes(vocabulary: V.PieceVocabulary) -> list[bytes]:
    """The bytes of every piece: U+2581 is a space, and <0xHH> one byte."""
    def decoded(piece: str) -> bytes:
        if re.fullmatch("<0x[0-9A-F]{2}>", piece):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode("utf-8")

    model = vocabulary.processor
    return [decoded(model.id_to_piece(i)) for i in range(model.get_piece_size())]


class Aligner:
    MOST = 400_000  # parts kept at a time

    def __init__(self, first: bytes, second: bytes) -> None:
        self.first, self.second = V.load(first, True), V.load(second)
        self.first_bytes, self.second_bytes = byte_level_bytes(self.first), piece_bytes(self.second)
        self.first_sizes, self.second_sizes = ([len(x) for x in b] for b in (self.first_bytes, self.second_bytes))
        self.separate = V.has_separate_parts(self.first) and V.has_separate_parts(self.second)
        self.known: dict[str, int] = {}
        self.forget()

    def forget(self) -> None:
        self.known.clear()
        self.texts: list[str] = []
        # n_a, n_b, n_groups, n_links and whether the bytes are those of the text
        self.sizes = np.zeros((self.MOST, 5), np.int64)
        self.links: list[np.ndarray] = []

    def tokens(self, texts: list[str]) -> Iterator[tuple[Tokens, Tokens]]:
        """Both sides' tokens of texts that start with a space, which the second library adds by itself."""
        firsts = self.first.tokenizer.encode_batch(texts, add_special_tokens=False)
        seconds = self.second.processor.encode([text[1:] for text in texts], return_type="offset_mapping", num_threads=1)
        for first, second in zip(firsts, seconds):
            a, b, offsets = first.ids, second["ids"], second["offsets"]
            ends = [end + 1 for _, end in offsets]
            # All but the last byte token of a character have empty spans.
            for n in range(len(offsets) - 2, -1, -1):
                if offsets[n][0] == offsets[n][1]:
                    ends[n] = ends[n + 1]
            yield (
                Tokens(a, [end for _, end in first.offsets], [self.first_sizes[i] for i in a]),
                Tokens(b, ends, [self.second_sizes[i] for i in b]),
            )

    def align(self, text: str, a: Tokens, b: Tokens) -> Alignment | None:
        """Groups and links of a text that starts with a space; None if the tokens don't spell it."""
        spelled = text.encode("utf-8")
        if b"".join(self.first_bytes[i] for i in a.ids) != spelled or b"".join(self.second_bytes[i] for i in b.ids) != spelled:
            return None
        groups, links = [], []
        for (a0, a1), (b0, b1) in common_cuts(a.ends, b.ends):
            a_ends, b_ends = running(a.sizes[a0:a1]), running(b.sizes[b0:b1])
            for (c0, c1), (d0, d1) in common_cuts(a_ends, b_ends):
                groups.append((a.ids[a0 + c0 : a0 + c1], b.ids[b0 + d0 : b0 + d1]))
            links += [a.ids[a0 + i] * WIDTH + b.ids[b0 + j] for i, j in overlaps(a_ends, b_ends)]
        return Alignment(len(a.ids), len(b.ids), groups, links)

    def learn(self, new: list[str]) -> None:
        """Align parts that weren't met before.

        In plain ASCII every character is one byte, so tokens end where their sizes
        say, and the parts are encoded together.
        """
        plain = [part for part in new if part.isascii()]
        firsts, seconds = self.first.after_space(plain), self.second.after_space(plain)
        for part, a, b in zip(plain, firsts, seconds):
            spelled = (" " + part).encode()
            same = b"".join(map(self.first_bytes.__getitem__, a)) == spelled == b"".join(map(self.second_bytes.__getitem__, b))
            self.add(part, *(self.walked(a, b) if same else ("", 0, [])), len(a), len(b), same)
        others = [part for part in new if not part.isascii()]
        for part, (a, b) in zip(others, self.tokens([" " + part for part in others])):
            found = self.align(" " + part, a, b)
            if found:
                self.add(part, found.text(), len(found.groups), found.links, found.n_a, found.n_b, True)
            else:
                self.add(part, "", 0, [], 0, 0, False)

    def walked(self, a: list[int], b: list[int]) -> tuple[str, int, list[int]]:
        """Text and number of the groups, and the links, in one walk along both sides."""
        if len(a) == 1 or len(b) == 1:
            return f"{','.join(map(str, a))}|{','.join(map(str, b))}", 1, [x * WIDTH + y for x in a for y in b]
        sizes_a, sizes_b = self.first_sizes, self.second_sizes
        i = j = i0 = j0 = 0
        end_a, end_b = sizes_a[a[0]], sizes_b[b[0]]
        groups, links = [], []
        while True:
            links.append(a[i] * WIDTH + b[j])
            if end_a < end_b:
                i += 1
                end_a += sizes_a[a[i]]
            elif end_b < end_a:
                j += 1
                end_b += sizes_b[b[j]]
            else:
                i, j = i + 1, j + 1
                groups.append(f"{','.join(map(str, a[i0:i]))}|{','.join(map(str, b[j0:j]))}")
                if i == len(a):
                    return ";".join(groups), len(groups), links
                i0, j0 = i, j
                end_a += sizes_a[a[i]]
                end_b += sizes_b[b[j]]

    def add(self, part: str, text: str, groups: int, links: list[int], n_a: int, n_b: int, spelled: bool) -> None:
        n = self.known[part] = len(self.texts)
        self.texts.append(text)
        self.sizes[n] = (n_a, n_b, groups, len(links), spelled)
        self.links.append(np.array(links, np.int64))

    def documents(self, texts: list[str | None]) -> list[tuple[list[int], str, np.ndarray, np.ndarray]]:
        """Sizes, hash of the groups, and the linked pairs with the number of their links, of each text."""
        none = [0, 0, 0, 0], "", np.zeros(0, np.int64), np.zeros(0, np.int64)
        cut = [V.parts(text) if text and self.separate else [] for text in texts]
        new = set().union(*cut).difference(self.known)
        if len(self.texts) + len(new) > self.MOST:
            self.forget()
            new = set().union(*cut)
        if len(new) > self.MOST:
            if len(texts) == 1:
                return [self.whole(texts[0], none)]
            return [found for text in texts for found in self.documents([text])]
        self.learn(list(new))
        return [
            none if not text else self.joined(text, parts, none) if parts else self.whole(text, none)
            for text, parts in zip(texts, cut)
        ]

    def joined(self, text: str, parts: list[str], none: tuple) -> tuple:
        numbers = [self.known[part] for part in parts]
        different, often = np.unique(numbers, return_counts=True)
        sizes = self.sizes[different]
        if not sizes[:, 4].all():
            return self.whole(text, none)
        digest = hashlib.sha256(";".join([self.texts[n] for n in numbers]).encode()).hexdigest()
        links = [self.links[n] for n in different]
        pairs, places = np.unique(np.concatenate(links), return_inverse=True)
        times = np.bincount(places, np.repeat(often, [len(x) for x in links])).astype(np.int64)
        return (often @ sizes[:, :4]).tolist(), digest, pairs, times

    def whole(self, text: str, none: tuple) -> tuple:
        found = self.align(" " + text, *next(self.tokens([" " + text])))
        if found is None:
            return none
        pairs, times = np.unique(np.array(found.links, np.int64), return_counts=True)
        sizes = [found.n_a, found.n_b, len(found.groups), len(found.links)]
        return sizes, hashlib.sha256(found.text().encode()).hexdigest(), pairs, times


def running(sizes: list[int]) -> list[int]:
    ends, at = [], 0
    for size in sizes:
        at += size
        ends.append(at)
    return ends


def common_cuts(a: list[int], b: list[int]) -> Iterator[tuple[tuple[int, int], tuple[int, int]]]:
    """Ranges of tokens between the offsets at which tokens of both sides end."""
    i = j = i0 = j0 = 0
    while i < len(a) and j < len(b):
        if a[i] < b[j]:
            i += 1
        elif b[j] < a[i]:
            j += 1
        else:
            end = a[i]
            while i < len(a) and a[i] == end:
                i += 1
            while j < len(b) and b[j] == end:
                j += 1
            yield (i0, i), (j0, j)
            i0, j0 = i, j


def overlaps(a: list[int], b: list[int]) -> Iterator[tuple[int, int]]:
    """Pairs of tokens whose byte ranges overlap, given where tokens end."""
    i = j = 0
    while i < len(a) and j < len(b):
        yield i, j
        first, second = a[i], b[j]
        i += first <= second
        j += second <= first


@lru_cache(maxsize=1)
def aligner(first: bytes, second: bytes) -> Aligner:
    return Aligner(first, second)


def aligned_documents(docs: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """A row per document with its packed pairs, and rows with how many documents of a task hold a pair."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        both = aligner(first, second)
        row = TaskContext.get().partitionId() << 33
        waiting: list[np.ndarray] = []

        def counted() -> Iterator[pa.RecordBatch]:
            pairs, docs = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            yield from filled({"pair": pairs, "docs": docs}).to_batches(max_chunksize=100_000)

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                few = batch.slice(at, 500)
                found = both.documents(few.column(1).to_pylist())
                sizes = np.array([f[0] for f in found], np.int64).reshape(-1, 4)
                yield from filled({
                    "row": np.arange(row, row + len(found)), "doc_id": few.column(0),
                    **{name: sizes[:, n] for n, name in enumerate(("n_a", "n_b", "n_groups", "n_links"))},
                    "groups_sha256": [f[1] for f in found],
                    "pairs": [f[2].tobytes() for f in found], "times": [f[3].astype("<u4").tobytes() for f in found],
                }).to_batches()
                row += len(found)
                waiting += [f[2] for f in found]
                if sum(map(len, waiting)) > PAIRS_AT_ONCE:
                    yield from counted()
        if waiting:
            yield from counted()

    return docs.mapInArrow(rows, ALIGNED_SQL)


def filled(columns: dict) -> pa.Table:
    """The given columns of ``ALIGNED``; the others are null."""
    length = len(next(iter(columns.values())))
    return pa.table([
        pa.array(columns[f.name], f.type) if f.name in columns and not isinstance(columns[f.name], pa.Array)
        else columns.get(f.name, pa.nulls(length, f.type)) for f in ALIGNED
    ], schema=ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, docs): for each first id, its second ids and how many documents link them."""
    counts = aligned.filter("pair IS NOT NULL").groupBy("pair").agg(F.sum("docs").alias("docs"))
    return counts.groupBy(F.floor(F.col("pair") / WIDTH).alias("a")).agg(F.collect_list(F.struct("pair", "docs")).alias("found"))


def in_shares(linked: DataFrame, shares: int) -> DataFrame:
    """Each document's pairs, split by the share of the counts that holds them."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, pairs, times in zip(*(column.to_pylist() for column in batch.columns)):
                pairs, times = np.frombuffer(pairs, np.int64), np.frombuffer(times, "<u4")
                share = pairs // WIDTH % shares
                out += [(row, pairs[share == n].tobytes(), times[share == n].tobytes(), int(n)) for n in np.unique(share)]
            if out:
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.binary(), pa.binary(), pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "pairs", "times", "share"])

    return linked.mapInArrow(split, "row long, pairs binary, times binary, share int")


def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over each document's links; a slot's counts come before its documents."""
    slot, pairs, docs, best = None, [], [], []
    ready = None
    for batch in batches:
        slots, rows = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        out: list[tuple[int, int, int]] = []
        for n, (own, row) in enumerate(zip(slots, rows)):
            if own != slot:
                slot, pairs, docs, best, ready = own, [], [], [], None
            if row is None:
                found = batch.column(4)[n].values
                pairs.append(found.field("pair").to_numpy())
                docs.append(found.field("docs").to_numpy())
                best.append(np.full(len(found), docs[-1].max()))
                continue
            if ready is None:
                order = np.argsort(np.concatenate(pairs)) if pairs else []
                ready = [np.concatenate(x)[order] if x else np.zeros(0, np.int64) for x in (pairs, docs, best)]
                pairs, docs, best = [], [], []
            keys = np.frombuffer(batch.column(2)[n].as_py(), np.int64)
            times = np.frombuffer(batch.column(3)[n].as_py(), "<u4").astype(np.int64)
            at = np.minimum(np.searchsorted(ready[0], keys), max(len(ready[0]) - 1, 0))
            here = ready[0][at] == keys if len(ready[0]) else np.zeros(len(keys), bool)
            counts, times, highest = ready[1][at[here]], times[here], ready[2][at[here]]
            out.append((row, int(times[counts == highest].sum()), int(times @ counts)))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["row", "n_best", "count_sum"])


def align_vocabularies(
    docs: DataFrame, first: bytes, second: bytes, id_column: str = "doc_id", text_column: str = "text",
    pairs_per_task: int = PAIRS_PER_TASK, docs_per_task: int = DOCS_PER_TASK,
) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up, per document.

    ``first`` is the content of a ``tokenizers`` file, which encodes the text after
    a space, and ``second`` that of a ``sentencepiece`` file, which adds this space
    itself.  ``groups_sha256`` covers the groups of ids between places where tokens
    of both end.  Links are pairs of tokens that share bytes.  ``count_sum`` adds up
    how many documents hold each link's pair of ids, and ``n_best`` counts the links
    to the partner that most documents link to the first id.

    Null and empty texts, and those that a vocabulary can't spell exactly, have no
    tokens: their counts are 0 and their hash is an empty string.  Repeated rows
    are documents of their own, an empty table gives no rows, and columns other
    than the id and the text are ignored.
    """
    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    aligned = stage(aligned_documents(chosen, first, second), "aligned")
    documents = aligned.filter("row IS NOT NULL")
    counts = stage(link_counts(aligned), "link-counts")
    size = counts.agg(F.coalesce(F.sum(F.size("found")), F.lit(0))).first()[0]
    shares, deals = max(1, ceil(size / pairs_per_task)), max(1, ceil(documents.count() / docs_per_task))

    empty = F.lit(None)
    share = F.pmod("a", F.lit(shares))
    table = counts.select(
        F.explode(F.sequence(F.lit(0), F.lit(deals - 1))).alias("deal"), share.alias("share"), empty.cast("long").alias("row"),
        empty.cast("binary").alias("pairs"), empty.cast("binary").alias("times"), "found",
    )
    linked = documents.filter("n_links > 0").select("row", "pairs", "times")
    linked = linked.withColumn("share", F.lit(0)) if shares == 1 else in_shares(linked, shares)
    asked = linked.select(
        F.pmod(F.xxhash64("row"), F.lit(deals)).alias("deal"), "share", "row", "pairs", "times",
        empty.cast("array<struct<pair:long,docs:long>>").alias("found"),
    )
    slot = (F.col("deal") * shares + F.col("share")).cast("long").alias("slot")
    both = table.unionByName(asked).select(slot, "row", "pairs", "times", "found")
    dealt = both.repartition(shares * deals, "slot").sortWithinPartitions("slot", F.col("row").asc_nulls_first())
    sums = dealt.mapInArrow(looked_up, "row long, n_best long, count_sum long")
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return documents.join(sums, "row", "left").fillna(0, ["n_best", "count_sum"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the two vocabularies over the table ``documents``."""
    names = ("byte_bpe_50k.json", "piece_bpe_32k.model")
    return align_vocabularies(read_table(spark, data_dir, "documents"), *(V.read_vocabulary(n, tokenizer_dir) for n in names))
