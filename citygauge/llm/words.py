"""Words and word shingles as column expressions."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5


def words(text: Column) -> Column:
    """The blank-separated words, A-Z in lower case; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.filter(F.split(lowered, r"[ \t-\r]+"), lambda word: word != "")


def shingles(words_column: str, length: int = SHINGLE_WORDS) -> Column:
    """Hashes of all runs of ``length`` words, in order; none for shorter texts."""
    last = F.size(words_column) - length + 1
    starts = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda n: F.xxhash64(F.slice(words_column, n, length)))


def bound(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function`` of ``value``, which is worked out once however often the function's inner loops use it."""
    return F.get(F.transform(F.array(value), function), F.lit(0))
