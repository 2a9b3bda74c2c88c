"""Pack tokenised documents into training sequences of a fixed length.

Packing is hierarchical.  Pieces of documents are dealt to tasks by hash, so that
each gets the same mix of lengths wherever the texts were stored, and every task
packs its own by best fit.  Sequences that come out nearly full are final.  The emptiest of
the others go up a tree as single items: fewer tasks each take more of them
and pack them again, until one small task has seen what is left.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge.llm.storage import read_table, stage

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1

# A sequence with less room than this share is final at once.
NEARLY_FULL = 0.99
# Pieces or sequences that one task of the tree packs.  Every task hands at most a
# tenth of that up, its emptiest ones, so each level has a tenth of the tasks;
# the others are final as they are.  This bounds memory and drops no row.
MERGED_PER_TASK = 20_000

PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, filled long, open boolean"
ARROW = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("filled", pa.int64()), ("open", pa.bool_()),
])


class WordTokens(dict):
    """Token ids (little-endian bytes) of white-space separated words.

    The vocabulary drops white space, so a text's ids are those of its words
    in a row, and frequent words are looked up instead of encoded again.
    Words of plain Latin letters, digits and marks go straight to the merge
    model; all others take the tokenizer's whole pipeline.
    """

    MOST = 400_000
    # Latin-1 letters, digits and marks, without ' and < (they start contractions and special tokens).
    PLAIN = re.compile(r"[0-9A-Za-zÀ-ÖØ-öø-ÿ!-&(-/:;=>?@\[-`{-~]+")
    PARTS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^0-9a-zß-öø-ÿ]+")

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merge = self.tokenizer.model.tokenize
        self.parts: dict[str, bytes] = {}
        # Byte-level vocabularies write each byte as one printable character.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.letters = {b: chr(b) for b in shown} | {b: chr(256 + n) for n, b in enumerate(hidden)}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > self.MOST:
            self.clear()
        text = word.decode("utf-8", "replace")
        if self.PLAIN.fullmatch(text):
            ids = b"".join(self.part(p) for p in self.PARTS.findall(text.lower()))
        else:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def part(self, text: str) -> bytes:
        ids = self.parts.get(text)
        if ids is None:
            if len(self.parts) > self.MOST:
                self.parts.clear()
            seen = text if text.isascii() else text.encode().decode("latin-1").translate(self.letters)
            ids = self.parts[text] = array("I", [t.id for t in self.merge(seen)]).tobytes()
        return ids


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best fit, largest first: each item's sequence and place, and each sequence's fill."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some sequence has r tokens left
    filled: list[int] = []
    bins = np.zeros(len(sizes), np.int64)
    places = np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            chosen = len(filled)
            filled.append(0)
        bins[item] = chosen
        places[item] = filled[chosen]
        filled[chosen] += size
        left = capacity - filled[chosen]
        if left:
            if not by_room[left]:
                rooms |= 1 << left
            by_room[left].append(chosen)
    return bins, places, np.array(filled, np.int64)


def still_open(filled: np.ndarray, capacity: int, most: int) -> np.ndarray:
    """Which sequences go up the tree: the emptiest of those that aren't nearly full."""
    chosen = np.flatnonzero(filled < NEARLY_FULL * capacity)
    chosen = chosen[np.argsort(filled[chosen], kind="stable")][:most]
    marks = np.zeros(len(filled), bool)
    marks[chosen] = True
    return marks


def sequence_base(level: int) -> int:
    """First sequence number of this task: distinct for every level and partition."""
    from pyspark import TaskContext

    return (level << 56) | (TaskContext.get().partitionId() << 32)


def batches(columns: dict[str, np.ndarray]) -> list[pa.RecordBatch]:
    return pa.table(columns, schema=ARROW).to_batches(max_chunksize=100_000)


def tokenized_pieces(docs: DataFrame, tokenizer_json: str, capacity: int) -> DataFrame:
    """Tokenise the texts and cut the long ones.  Every piece is a sequence of its own, final if nearly full."""

    def pieces_of(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(tokenizer_json)
        end = array("I", [END_OF_TEXT]).tobytes()
        doc_ids, pieces, starts, lengths, sums = [], array("i"), array("q"), array("q"), array("q")
        for part in parts:
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                ids = b"".join(map(tokens.__getitem__, (text.as_py() or b"").split())) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at : at + 4 * capacity]
                    doc_ids.append(doc_id)
                    pieces.append(piece)
                    starts.append(at // 4)
                    lengths.append(len(own) // 4)
                    sums.append(zlib.crc32(own))
        if not doc_ids:
            return
        sizes = np.array(lengths)
        yield from batches({
            "doc_id": doc_ids, "piece": np.array(pieces), "start": np.array(starts), "length": sizes,
            "ids_crc32": np.array(sums), "sequence_id": np.arange(len(sizes)) + sequence_base(0),
            "offset": np.zeros(len(sizes), np.int64), "filled": sizes, "open": sizes < NEARLY_FULL * capacity,
        })

    return docs.mapInArrow(pieces_of, PACKED)


def packed_again(packed: DataFrame, level: int, tasks: int, capacity: int, merged: int) -> DataFrame:
    """Pack whole sequences into fewer ones, each task those that it is dealt."""

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(parts) if (parts := list(parts)) else None
        if table is None or not table.num_rows:
            return
        columns = {name: table[name].to_numpy() for name in ("sequence_id", "offset", "filled")}
        _, first, items = np.unique(columns["sequence_id"], return_index=True, return_inverse=True)
        bins, places, filled = best_fit(columns["filled"][first], capacity)
        own = bins[items]
        yield from batches({name: table[name] for name in table.column_names} | {
            "sequence_id": own + sequence_base(level), "offset": columns["offset"] + places[items],
            "filled": filled[own], "open": still_open(filled, capacity, merged // 10)[own],
        })

    return packed.repartition(tasks, "sequence_id").mapInArrow(pack, PACKED)


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = SEQUENCE_TOKENS,
    merged: int = MERGED_PER_TASK,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every document's tokens with their place in a sequence of at most ``capacity`` tokens.

    A document's ids are its tokens and one end-of-text id.  Only documents
    longer than a sequence are cut.  Null and empty texts are one end-of-text
    id.  Repeated rows are packed as often as they occur, an empty table gives
    no rows, and columns other than the id and the text are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text"))
    packed = stage(tokenized_pieces(texts, tokenizer_json, capacity), "pieces")
    done = [packed.filter(~F.col("open"))]
    level = 0
    while True:
        waiting = packed.filter("open")
        sequences = waiting.filter("offset = 0").count()
        if not sequences:
            break
        level += 1
        tasks = math.ceil(sequences / merged)
        packed = stage(packed_again(waiting, level, tasks, capacity, merged), "packed")
        if tasks == 1:
            done.append(packed)
            break
        done.append(packed.filter(~F.col("open")))
    return reduce(DataFrame.union, done).drop("filled", "open")


def vocabulary(tokenizer_dir: str | None = None) -> str:
    """The 49k-word vocabulary of ``tokenizer_dir``, or of the folder that TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the table ``documents``."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary(tokenizer_dir))
