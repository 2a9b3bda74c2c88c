"""Remove long passages that an earlier document already holds.

A passage is a string of 50 bytes.  The smallest hash among the short strings
inside it is its anchor, so equal passages have equal anchors wherever they
stand.  Neighbouring passages with one anchor form a chunk.

Texts lie in blocks, which exchange packed hashes in three steps: anchors first,
then the chunks whose anchor occurs again, and last the single passages of
chunks that share an anchor but differ.  Each answer is one byte for a hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge.llm.near_copies import mixed
from citygauge.llm.storage import read_table, stage

PASSAGE_BYTES = 50
ANCHOR_BYTES = 24
# Texts are hashed in blocks of about this many bytes, to bound memory.
BLOCK_BYTES = 1 << 21
# Hashes are compared in this many groups, by their first bits.
GROUP_BITS = 10

CODES = np.random.default_rng(50).integers(1, 2**63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)

ANCHOR = np.dtype([("hash", "u4")])
PASSAGE = np.dtype([("hash", "u8"), ("doc_id", "i8")])
CHUNK = np.dtype([("hash", "u8"), ("doc_id", "i8"), ("anchor", "u4")])
# Answers: an earlier document has the same, or something else has the same anchor.
KNOWN, OPEN = 1, 2

BLOCKS = pa.schema([("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("text", pa.binary())])
ITEMS = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("items", pa.binary())])
RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def powers(base: int, count: int) -> np.ndarray:
    row = np.full(count, base, np.uint64)
    row[:1] = 1
    return np.multiply.accumulate(row)


def packed_blocks(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Put texts together until they have ``size`` bytes."""
    def block(ids: list[int], texts: list[bytes]) -> pa.RecordBatch:
        text = pa.compress(b"".join(texts), codec="zstd", asbytes=True)
        return pa.record_batch([[ids], [[len(t) for t in texts]], [text]], schema=BLOCKS)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = [], [], 0
        for part in parts:
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                ids.append(doc_id)
                texts.append(text.as_py())
                held += len(texts[-1])
                if held >= size:
                    yield block(ids, texts)
                    ids, texts, held = [], [], 0
        if ids:
            yield block(ids, texts)

    return run


def distinct(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct hashes, where each occurs first, its smallest id, and the place of every hash among them."""
    found, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    lowest = np.full(len(found), np.iinfo(np.int64).max)
    np.minimum.at(lowest, which, ids)
    return found, first, lowest, which


class Block:
    """The texts of a block, one after the other, and their chunks."""

    def __init__(self, row: dict) -> None:
        self.name, self.ids, self.sizes = row["block"], np.array(row["doc_ids"]), np.array(row["sizes"])
        self.ends = np.cumsum(self.sizes)
        self.text = np.frombuffer(pa.decompress(row["text"], int(self.sizes.sum()), codec="zstd"), np.uint8)
        self.sums = np.zeros(len(self.text) + 1, np.uint64)
        np.cumsum(CODES[self.text] * powers(BASE, len(self.text)), dtype=np.uint64, out=self.sums[1:])
        self.back = powers(INVERSE, len(self.text) + 1)
        # Passages don't reach from one text into the next.
        inside = np.zeros(len(self.text) + 1, np.int8)
        long = self.sizes >= PASSAGE_BYTES
        inside[(self.ends - self.sizes)[long]] += 1
        inside[self.ends[long] - PASSAGE_BYTES + 1] -= 1
        passages = np.flatnonzero(np.cumsum(inside[:-1]))
        anchors = self.smallest_short_hashes()[passages] if len(passages) else passages.astype(np.uint64)
        # A chunk ends where the anchor changes, and where the next text begins.
        first = np.flatnonzero((np.diff(anchors, prepend=~anchors[:1]) != 0) | (np.diff(passages, prepend=-1) != 1))
        self.starts, self.lengths, self.anchor = passages[first], np.diff(first, append=len(passages)), mixed(anchors[first])
        self.doc_id = self.ids[np.searchsorted(self.ends, self.starts, side="right")]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))

    def smallest_short_hashes(self) -> np.ndarray:
        """For every place, the smallest hash of a short string inside the passage that starts there."""
        low = mixed((self.sums[ANCHOR_BYTES:] - self.sums[:-ANCHOR_BYTES]) * self.back[:-ANCHOR_BYTES])
        width, wanted = 1, PASSAGE_BYTES - ANCHOR_BYTES + 1
        while width < wanted:
            step = min(width, wanted - width)
            low = np.minimum(low[:-step], low[step:])
            width += step
        return low

    def anchors(self) -> np.ndarray:
        return np.unique(self.anchor)

    def shared_chunks(self, answers: list[dict] | None) -> tuple[np.ndarray, ...]:
        """The chunks whose anchor occurs again, and their distinct hashes in the groups of their anchors."""
        anchors, which, times = np.unique(self.anchor, return_inverse=True, return_counts=True)
        chosen = np.flatnonzero(((received(anchors, answers) > 0) | (times > 1))[which])
        starts, group = self.starts[chosen], np.uint64(64 - GROUP_BITS)
        hashes = self.hashes(starts, starts + self.lengths[chosen] - 1 + PASSAGE_BYTES)
        return chosen, *distinct((self.anchor[chosen] >> group << group) | (hashes >> np.uint64(GROUP_BITS)), self.doc_id[chosen])

    def passages(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the passages of these chunks start, and their documents."""
        count = self.lengths[chunks]
        starts = np.repeat(self.starts[chunks] - np.cumsum(count) + count, count) + np.arange(count.sum())
        return starts, np.repeat(self.doc_id[chunks], count)


def per_block(work: Callable[[Block, dict], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for n in range(part.num_rows):
                row = part.slice(n, 1).to_pylist()[0]
                yield work(Block(row), row)

    return run


def bounds(hashes: np.ndarray) -> np.ndarray:
    """Where each group begins in sorted hashes, and the end."""
    firsts = np.arange(1 << GROUP_BITS, dtype=np.uint64) << np.uint64(64 - GROUP_BITS)
    return np.append(np.searchsorted(hashes, firsts), len(hashes))


def sent(block: Block, hashes: np.ndarray, items: np.ndarray) -> pa.RecordBatch:
    """One row for each group of these sorted hashes, with its packed items."""
    edges = bounds(hashes)
    parts = np.flatnonzero(np.diff(edges))
    offsets = np.append(edges[parts], len(hashes)).astype(np.int32) * items.itemsize
    rows = pa.Array.from_buffers(pa.binary(), len(parts), [None, pa.py_buffer(offsets), pa.py_buffer(items.tobytes())])
    return pa.record_batch([pa.array(parts, pa.int32()), pa.array(np.full(len(parts), block.name)), rows], schema=ITEMS)


def received(hashes: np.ndarray, answers: list[dict] | None) -> np.ndarray:
    """The answers for the same sorted hashes."""
    found, edges = np.zeros(len(hashes), np.uint8), bounds(hashes)
    for answer in answers or []:
        found[edges[answer["part"]] : edges[answer["part"] + 1]] = np.frombuffer(answer["items"], np.uint8)
    return found


def packed(kind: np.dtype, *columns: np.ndarray) -> np.ndarray:
    items = np.empty(len(columns[0]), kind)
    for name, column in zip(kind.names, columns):
        items[name] = column
    return items


def first_bits(hashes: np.ndarray) -> np.ndarray:
    """The 32 bits after those that name the group."""
    return (hashes >> np.uint64(32 - GROUP_BITS)).astype(np.uint32)


def compared(items: np.ndarray) -> np.ndarray:
    """The answer for every item of a group."""
    if items.dtype == ANCHOR:
        _, which, times = np.unique(items["hash"], return_inverse=True, return_counts=True)
        return np.where(times > 1, KNOWN, 0)[which]
    _, first, lowest, which = distinct(items["hash"], items["doc_id"])
    known = items["doc_id"] > lowest[which]
    if items.dtype == PASSAGE:
        return np.where(known, KNOWN, 0)
    anchors, chunks = np.unique(items["anchor"][first], return_counts=True)
    differing = (chunks > 1)[np.searchsorted(anchors, items["anchor"])]
    return np.where(known, KNOWN, np.where(differing, OPEN, 0))


def answers(blocks: DataFrame, ask: Callable[[Block, dict], pa.RecordBatch], kind: np.dtype, name: str) -> DataFrame:
    """``blocks`` with the answers to what each of them asks, as the column ``name``."""
    def compare(group: pa.Table) -> pa.Table:
        rows = [np.frombuffer(row.as_buffer(), kind) for row in group.column("items")]
        found = np.split(compared(np.concatenate(rows)).astype(np.uint8), np.cumsum([len(row) for row in rows])[:-1])
        found = pa.array([row.tobytes() if row.any() else None for row in found], pa.binary())
        return pa.table([group.column("part"), group.column("block"), found], schema=ITEMS)

    schema = "part int, block long, items binary"
    found = blocks.mapInArrow(per_block(ask), schema).groupBy("part").applyInArrow(compare, schema).filter("items is not null")
    found = found.groupBy("block").agg(F.collect_list(F.struct("part", "items")).alias(name))
    return blocks.join(stage(found, name), "block", "left")


def ask_anchors(block: Block, row: dict) -> pa.RecordBatch:
    return sent(block, block.anchors(), packed(ANCHOR, first_bits(block.anchors())))


def ask_chunks(block: Block, row: dict) -> pa.RecordBatch:
    chosen, hashes, first, lowest, _ = block.shared_chunks(row["anchors"])
    return sent(block, hashes, packed(CHUNK, hashes, lowest, first_bits(block.anchor[chosen][first])))


def decided(block: Block, row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The chunks that an earlier document holds whole, and those whose passages must be compared."""
    chosen, hashes, _, lowest, which = block.shared_chunks(row["anchors"])
    answer = received(hashes, row["chunks"])[which]
    known = (answer == KNOWN) | (block.doc_id[chosen] > lowest[which])
    return chosen[known], chosen[(answer == OPEN) & ~known]


def ask_passages(block: Block, row: dict) -> pa.RecordBatch:
    starts, ids = block.passages(decided(block, row)[1])
    hashes, _, lowest, _ = distinct(block.hashes(starts, starts + PASSAGE_BYTES), ids)
    return sent(block, hashes, packed(PASSAGE, hashes, lowest))


def cut(block: Block, row: dict) -> pa.RecordBatch:
    """What is left of each text of a block."""
    whole, compare = decided(block, row)
    starts, ids = block.passages(compare)
    hashes, _, lowest, which = distinct(block.hashes(starts, starts + PASSAGE_BYTES), ids)
    removed = starts[(received(hashes, row["passages"])[which] == KNOWN) | (ids > lowest[which])]

    size = len(block.text) + 1
    begins, ends = np.append(block.starts[whole], removed), np.append((block.starts + block.lengths - 1)[whole], removed) + PASSAGE_BYTES
    gone = np.cumsum(np.bincount(begins, minlength=size) - np.bincount(ends, minlength=size))[:-1] > 0
    opens = gone & ~np.append(False, gone[:-1])[: len(gone)]
    heads = (block.ends - block.sizes)[block.sizes > 0]
    opens[heads] = gone[heads]

    def per_text(marks: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(marks))
        return total[block.ends] - total[block.ends - block.sizes]

    n_removed = per_text(gone)
    offsets = np.append(0, np.cumsum(block.sizes - n_removed)).astype(np.int32)
    kept = pa.Array.from_buffers(pa.binary(), len(block.ids), [None, pa.py_buffer(offsets), pa.py_buffer(block.text[~gone].tobytes())])
    return pa.record_batch([pa.array(block.ids), pa.array(block.sizes), pa.array(n_removed), pa.array(per_text(opens)), kept], schema=RESULT)


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row, ``kept`` being the remaining bytes.

    A byte goes if a passage covering it also starts in a document with a
    smaller id.  Null texts count as empty.  Rows without an id stay whole and
    take nothing from others; rows with equal ids take nothing from each other.
    """
    text = F.coalesce(F.col(text_column).cast("binary"), F.lit(b""))
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"))
    blocks = texts.filter("doc_id is not null").mapInArrow(packed_blocks(block_bytes), "doc_ids array<long>, sizes array<long>, text binary")
    blocks = stage(blocks.withColumn("block", F.monotonically_increasing_id()), "blocks")
    blocks = answers(blocks, ask_anchors, ANCHOR, "anchors")
    blocks = answers(blocks, ask_chunks, CHUNK, "chunks")
    blocks = answers(blocks, ask_passages, PASSAGE, "passages")

    none = F.lit(0).cast("long")
    unnamed = texts.filter("doc_id is null").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), F.col("text").alias("kept")
    )
    return blocks.mapInArrow(per_block(cut), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary").unionByName(unnamed)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeats in ``documents``, with a digest of what remains of each text."""
    found = without_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
