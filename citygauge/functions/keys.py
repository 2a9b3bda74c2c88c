"""District keys.

Raw datasets name a district in three different ways: a label such as
``PARIS 12E ARRDT`` (trees), a postcode prefix (green spaces) and a loosely
typed postcode that may arrive as a number (cooling sites).  Each is cleaned by
its own rule into the five-character key ``75001`` .. ``75020``; anything else
becomes NULL.  All rules are plain Spark expressions, so they run inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The twenty Paris districts: keys 75001..75020.
DISTRICT_NUMBERS = range(1, 21)
DISTRICT_KEYS = [f"750{n:02d}" for n in DISTRICT_NUMBERS]

# Literal fragments removed from tree labels, in this order.
LABEL_PREFIX = "PARIS "
LABEL_SUFFIXES = ("E ARRDT", "ER ARRDT")


def _in_domain(n: Column) -> Column:
    return n.between(min(DISTRICT_NUMBERS), max(DISTRICT_NUMBERS))


def key_from_number(n: Column) -> Column:
    """District number -> ``'750'`` + at least two digits, no range check.

    NULL stays NULL (an unguarded ``format_string`` would print ``750null``).
    """
    return F.when(n.isNotNull(), F.format_string("750%02d", n.cast("int")))


def key_from_label(label: Column) -> Column:
    """Tree label key: ``PARIS 12E ARRDT`` -> ``75012``.

    Removes ``PARIS ``, then ``E ARRDT``, then ``ER ARRDT`` (literal,
    case-sensitive, every occurrence, no trimming).  The remainder must be one
    or two ASCII digits worth 1 to 20, so ``7`` and ``07`` pass while ``007``,
    ``75007``, padded or lower-case labels give NULL.
    """
    rest = F.replace(label, F.lit(LABEL_PREFIX), F.lit(""))
    for suffix in LABEL_SUFFIXES:
        rest = F.replace(rest, F.lit(suffix), F.lit(""))
    # One or two digits worth 1..20.  Unlike $, \z does not pass a final line break.
    in_domain = rest.rlike(r"^(0?[1-9]|1[0-9]|20)\z")
    return F.when(in_domain, F.concat(F.lit("750"), F.lpad(rest, 2, "0")))


def key_from_prefix(code: Column) -> Column:
    """Postcode-prefix key: the first five characters if they are a district.

    No trimming: ``' 75012'`` gives NULL while ``'75012.0'`` and ``'750123'``
    give ``'75012'``; ``'75116'`` is not a district.
    """
    prefix = F.substring(code.cast("string"), 1, 5)
    return F.when(prefix.isin(DISTRICT_KEYS), prefix)


# A finite decimal or scientific number, as text.
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def key_lenient(value: Column) -> Column:
    """Lenient postcode key for loosely typed input.

    After stripping surrounding white space: ``750`` followed by 01..20 gives
    the first five characters (``750123`` -> ``75012``).  Otherwise a finite
    decimal or scientific number is truncated toward zero and accepted when it
    lies in 75001..75020 (``75017.0``, ``7.5017e4``).  Everything else -
    ``inf``, ``7501``, ``17``, ``75116``, words, empty - gives NULL.
    """
    s = F.regexp_replace(value.cast("string"), r"^\s+|\s+$", "")
    prefix = F.substring(s, 1, 5)
    by_prefix = F.when(
        s.rlike(r"^750(0[1-9]|1[0-9]|20)"), prefix
    )
    number = F.when(s.rlike(_NUMBER_TEXT), s.try_cast("double"))
    # Truncate toward zero; huge or infinite values cannot be districts.
    finite = F.when(F.abs(number) < F.lit(1e15), number)
    truncated = (F.signum(finite) * F.floor(F.abs(finite))).cast("long")
    by_number = F.when(
        truncated.between(75000 + min(DISTRICT_NUMBERS), 75000 + max(DISTRICT_NUMBERS)),
        truncated.cast("string"),
    )
    return F.coalesce(by_prefix, by_number)


def district_domain(spark: SparkSession, column: str = "arrondissement") -> DataFrame:
    """The twenty district keys as a one-column DataFrame (the join spine).

    Generated inside the JVM, so using it needs no Python worker.
    """
    first, last = min(DISTRICT_NUMBERS), max(DISTRICT_NUMBERS)
    return spark.range(first, last + 1, numPartitions=1).select(key_from_number(F.col("id")).alias(column))
