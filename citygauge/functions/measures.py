"""Scalar measures: unit conversion, ratios, the air-quality index and text.

All functions map Columns to a Column and use only built-in Spark
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SQUARE_METRES_PER_KM2 = 1e6

# Air-quality categories (day-count field suffixes) and their index weights.
AIR_WEIGHTS = {
    "bonne": 1.5,
    "moyenne": 3.0,
    "degradee": 4.0,
    "mauvaise": 4.0,
    "tres_mauvaise": 5.0,
    "extremement_mauvaise": 5.0,
}
AIR_COUNT_PREFIX = "ind_jour_qa_"

# Quality bands: label for an index up to (and including) the bound; above the
# last bound the index is 'Mauvais'; a missing index is 'Inconnu'.
AIR_BANDS = [(2.0, "Bon"), (3.0, "Moyen"), (4.0, "Dégradé")]
AIR_BAND_ABOVE = "Mauvais"
AIR_BAND_UNKNOWN = "Inconnu"


def km2(area_m2: Column) -> Column:
    """Square metres to square kilometres."""
    return area_m2 / F.lit(SQUARE_METRES_PER_KM2)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``; NULL when the denominator is NULL or 0."""
    return F.try_divide(numerator.cast("double"), F.when(denominator != 0, denominator.cast("double")))


def air_index(counts: dict[str, Column], weights: dict[str, float] = AIR_WEIGHTS) -> Column:
    """Weighted mean of day counts per category.

    Missing counts read as 0; the divisor is the sum of the counts, so a zero
    total gives NULL.  The result lies between the smallest and largest weight.
    """
    filled = {k: F.coalesce(counts[k].cast("double"), F.lit(0.0)) for k in weights}
    weighted = sum((F.lit(w) * filled[k] for k, w in weights.items()), F.lit(0.0))
    total = sum(filled.values(), F.lit(0.0))
    return ratio(weighted, total)


def air_band(index: Column) -> Column:
    """Quality label of an air index; bounds are inclusive."""
    band = F.when(index.isNull(), F.lit(AIR_BAND_UNKNOWN))
    for bound, label in AIR_BANDS:
        band = band.when(index <= bound, F.lit(label))
    return band.otherwise(F.lit(AIR_BAND_ABOVE))


def title_case(text: Column) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest.

    Runs are maximal sequences of Unicode letters, so words restart after
    hyphens, apostrophes and spaces (``île-aux-saules`` -> ``Île-Aux-Saules``).
    Other characters are kept as they are.
    """
    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    cased = F.transform(
        tokens,
        lambda t: F.when(
            t.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
        ).otherwise(t),
    )
    return F.when(text.isNotNull(), F.array_join(cased, ""))


def fixed_decimals(value: Column, digits: int) -> Column:
    """Plain decimal text with exactly ``digits`` decimals and no grouping."""
    return F.format_string(f"%.{digits}f", value.cast("double"))
