"""Generic table steps: densify a key domain, keep the latest row per key,
validate keys, rank, and add positions to ordered series.

Aggregations here are algebraic (count, sum, max of a struct), so Spark runs
them as a partial aggregate on every task before the shuffle; a key holding a
large share of the rows is collapsed map-side instead of landing whole in one
reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def densify(domain: DataFrame, aggregate: DataFrame, key: str, fill: dict[str, object]) -> DataFrame:
    """Left-join an aggregate onto the full key domain and zero-fill measures.

    The aggregate must already be restricted to domain keys, so its size is
    bounded by the domain and it is broadcast rather than shuffled.
    """
    joined = domain.join(F.broadcast(aggregate), on=key, how="left")
    return joined.na.fill(fill) if fill else joined


def latest_per_key(df: DataFrame, key: str, order_col: str) -> DataFrame:
    """One whole row per key: the one with the largest ``order_col``.

    NULL orders oldest.  Ties keep one of the tied rows whole (the largest by
    the remaining columns, so the choice is deterministic).  Implemented as
    ``max`` over a struct, which Spark aggregates partially on each task: a
    key with many rows never has to be gathered in one place.
    """
    others = [c for c in df.columns if c != key]
    packed = F.struct(
        F.col(order_col).isNotNull().alias("__has"),
        F.col(order_col).alias("__ord"),
        F.struct(*[F.col(c) for c in others]).alias("__row"),
    )
    return df.groupBy(key).agg(F.max(packed).alias("__best")).select(key, "__best.__row.*")


def key_problems(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``rows``, ``null_keys`` (rows with a NULL key part) and
    ``duplicate_keys`` (key values held by more than one row)."""
    has_null = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    per_key = (
        df.select(*keys, has_null.alias("__null"))
        .groupBy(*keys, "__null")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    return per_key.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("__null"), F.col("__n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count(F.when(~F.col("__null") & (F.col("__n") > 1), True)).cast("long").alias("duplicate_keys"),
    )


def position(order: Sequence[Column], start: int = 1) -> Column:
    """Row position in a small, already reduced series (one global order).

    Only used on series bounded by the district domain or by years, where a
    single ordered partition is the intended result.
    """
    w = Window.orderBy(*order)
    return (F.row_number().over(w) - 1 + start).cast("int")


def strict_rank(value: Column) -> Column:
    """1 + number of rows with a strictly larger value; NULL values get NULL
    and are not counted (``rank`` over descending values, nulls excluded)."""
    w = Window.partitionBy(value.isNull()).orderBy(value.desc())
    return F.when(value.isNotNull(), F.rank().over(w)).cast("int")
