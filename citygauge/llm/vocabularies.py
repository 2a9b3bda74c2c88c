"""Public tokenizer files, and texts of any length encoded piece by piece.

Two facts let a text be encoded in pieces with the ids that it has as a whole:

* Neither kind of vocabulary here holds a token that goes on after a space, so
  a space that follows a visible character always starts a new token.  ``parts``
  cuts there, and equal parts are encoded once.
* Byte-pair merges only look at neighbouring tokens.  When two overlapping
  chunks both start a word at the same place, the first chunk's tokens before
  it and the second one's after it are those of the whole text.  ``spliced``
  joins chunks at such places.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

CHUNK_CHARACTERS = 32_768
OVERLAP_CHARACTERS = 1_024
# Longer than any special string of the vocabularies, and than what their patterns look ahead.
MARGIN = 64

# Piece vocabularies write a space as U+2581, so that character counts as one.
SPACE_AFTER_SPACE = re.compile(r"[\s\u2581] ")
CUT = re.compile(r"(?<=[^\s\u2581]) ")
# Text with everything that could depend on what stands before a space.
PROBE = "It's  a\n\n b.c <|endoftext|> 12 3,4\t d 'S e'll é  x y f\n g 漢字 漢 ... h "


class Spans(NamedTuple):
    """Tokens with their character offsets; ``fresh`` marks those that start a word of their own."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    fresh: np.ndarray


class JsonVocabulary:
    """A ``tokenizers`` file, without added special tokens.

    Special strings inside texts become special tokens, or with ``plain`` ordinary text.
    """

    def __init__(self, content: bytes, plain: bool = False) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_str(content.decode("utf-8"))
        self.tokenizer.encode_special_tokens = plain

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def after_space(self, parts: list[str]) -> list[list[int]]:
        """Ids of each part with the space before it, inside a text."""
        return self.encode([" " + part for part in parts])

    def spans(self, text: str) -> Spans:
        found = self.tokenizer.encode(text, add_special_tokens=False)
        offsets = np.array(found.offsets, np.int64).reshape(-1, 2)
        words = np.array([-1 if w is None else w for w in found.word_ids], np.int64)
        fresh = np.ones(len(words), bool)
        fresh[1:] = (words[1:] != words[:-1]) | (words[1:] < 0)
        return Spans(np.array(found.ids, np.int64), offsets[:, 0], offsets[:, 1], fresh)


class PieceVocabulary:
    """A ``sentencepiece`` file, without begin and end tokens."""

    def __init__(self, content: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=content)
        self.context = len(self.processor.encode("a"))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.processor.encode(texts, num_threads=1)

    def after_space(self, parts: list[str]) -> list[list[int]]:
        # A leading character keeps the processor from adding a space of its own.
        return [ids[self.context :] for ids in self.encode(["a " + part for part in parts])]

    def spans(self, text: str) -> Spans:
        found = self.processor.encode(text, return_type="offset_mapping")
        offsets = np.array(found["offsets"], np.int64).reshape(-1, 2)
        # All but the last byte token of a character have empty spans.
        fresh = offsets[:, 1] > offsets[:, 0]
        fresh[1:] &= fresh[:-1]
        return Spans(np.array(found["ids"], np.int64), offsets[:, 0], offsets[:, 1], fresh)


@lru_cache(maxsize=4)
def load(content: bytes, plain: bool = False) -> JsonVocabulary | PieceVocabulary:
    """Loaded once in every Python process, which serves many tasks."""
    return JsonVocabulary(content, plain) if content.lstrip()[:1] == b"{" else PieceVocabulary(content)


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file of ``folder``, or of the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def parts(text: str) -> list[str]:
    """A text cut at every space that follows a visible character; those spaces are left out."""
    return CUT.split(text) if text[:1] == " " or SPACE_AFTER_SPACE.search(text) else text.split(" ")


def has_separate_parts(vocabulary: JsonVocabulary | PieceVocabulary) -> bool:
    """Whether the parts of a text have the same ids inside it as by themselves."""
    first, *others = parts(PROBE)
    separate = vocabulary.encode([first])[0] + [i for ids in vocabulary.after_space(others) for i in ids]
    return separate == vocabulary.encode([PROBE])[0]


def spliced(
    text: str, spans: Callable[[str], Spans], chunk: int = CHUNK_CHARACTERS, overlap: int = OVERLAP_CHARACTERS
) -> Iterator[np.ndarray]:
    """The token ids of a text of any length, some at a time.

    Each chunk overlaps the one before it.  They are joined at the last place
    of the overlap where both start a word with the same token.  Without such a
    place the overlap doubles; once it takes up the chunk, the chunk itself
    doubles, at worst to the whole text.
    """
    start, end, joined = 0, min(chunk, len(text)), 0
    left = spans(text[:end])
    while end < len(text):
        width, place = overlap, None
        while place is None and width < end - start:
            begin = end - width
            right = spans(text[begin : begin + max(chunk, 2 * width)])
            place = common_start(text, left, start, right, begin, max(joined + 1, begin + MARGIN), end - MARGIN)
            width *= 2
        if place is None:
            end = min(len(text), start + 2 * (end - start))
            left = spans(text[start:end])
            continue
        yield tokens_between(left, start, joined, place)
        start, end, joined, left = begin, min(len(text), begin + max(chunk, width)), place, right
    yield tokens_between(left, start, joined, len(text) + 1)


def tokens_between(found: Spans, start: int, first: int, last: int) -> np.ndarray:
    """Ids of the tokens that start from ``first`` up to before ``last``, counted in the whole text."""
    low = np.searchsorted(found.starts, first - start) if first else 0
    return found.ids[low : np.searchsorted(found.starts, last - start)]


def common_start(text: str, left: Spans, left_at: int, right: Spans, right_at: int, low: int, high: int) -> int | None:
    """The last place in [low, high) where both chunks start a word with the same token.

    It must hold an ASCII character, which no normal form joins to the one before.
    """
    one = {int(s) + left_at: int(i) for s, i in zip(left.starts[left.fresh], left.ids[left.fresh]) if low <= s + left_at < high}
    other = {int(s) + right_at: int(i) for s, i in zip(right.starts[right.fresh], right.ids[right.fresh]) if s + right_at < high}
    shared = [place for place, token in one.items() if other.get(place) == token and text[place].isascii()]
    return max(shared, default=None)
