"""Count the tokens of every text exactly, however long it is.

Texts of ordinary length are sums over their parts between spaces, and each
distinct part is encoded once.  Huge texts are encoded in overlapping chunks
that are joined where both agree (see ``vocabularies.spliced``), so a task
never holds more than a few chunks of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge.llm import vocabularies as V
from citygauge.llm.storage import read_table

COUNTED = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
TOKEN_LIMIT = 2048


class PartCounts:
    """Token counts of texts, from those of their parts."""

    MOST = 1_000_000  # parts kept at a time
    TOGETHER = 256  # texts whose new parts are encoded in one call

    def __init__(self, vocabulary: V.JsonVocabulary | V.PieceVocabulary) -> None:
        self.vocabulary = vocabulary
        self.separate = V.has_separate_parts(vocabulary)
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        if not self.separate:
            return [len(ids) for ids in self.vocabulary.encode(texts)]
        cut = [V.parts(text) for text in texts]
        heads = self.vocabulary.encode([first for first, *_ in cut])
        new = set().union(*(found[1:] for found in cut)).difference(self.known)
        if len(self.known) + len(new) > self.MOST:
            self.known.clear()
            new = set().union(*(found[1:] for found in cut))
        ordered = list(new)
        self.known.update(zip(ordered, map(len, self.vocabulary.after_space(ordered))))
        return [len(head) + sum(map(self.known.__getitem__, found[1:])) for head, found in zip(heads, cut)]


@lru_cache(maxsize=2)
def part_counts(vocabulary: bytes) -> PartCounts:
    return PartCounts(V.load(vocabulary))


def count_tokens(
    docs: DataFrame, vocabulary: bytes, limit: int = TOKEN_LIMIT, chunk: int = V.CHUNK_CHARACTERS,
    overlap: int = V.OVERLAP_CHARACTERS, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``limit`` tokens.

    ``vocabulary`` is the content of a ``tokenizers`` or ``sentencepiece`` file.
    No begin, end or other special tokens are added, and nothing is cut off.  A
    null text counts as empty and has no tokens, repeated rows are counted each,
    an empty table gives no rows, and columns other than the id and the text are
    ignored.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = part_counts(vocabulary)

        def tokens(texts: list[str]) -> list[int]:
            short = iter(counts.count([t for t in texts if len(t) <= chunk]))
            return [
                next(short) if len(t) <= chunk else sum(map(len, V.spliced(t, counts.vocabulary.spans, chunk, overlap)))
                for t in texts
            ]

        for batch in batches:
            found: list[int] = []
            for at in range(0, batch.num_rows, counts.TOGETHER):
                found += tokens([t or "" for t in batch.column(1).slice(at, counts.TOGETHER).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(found, pa.int64()), pa.array([n > limit for n in found], pa.bool_())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    chosen = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes")
    )
    return chosen.mapInArrow(counted, COUNTED)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of the table ``documents``."""
    return count_tokens(read_table(spark, data_dir, "documents"), V.read_vocabulary("word_bpe_49k.json", tokenizer_dir))
