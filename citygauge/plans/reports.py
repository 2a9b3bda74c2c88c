"""Dashboard figures and chart series derived from the indicator results.

Inputs are the published indicator results: twenty rows per district
indicator and one row per year.  Orderings and positions therefore run over a
single, already reduced series; nothing here touches raw-row volumes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citygauge.functions import measures as M
from citygauge.operators.tables import position, strict_rank

KEY = "arrondissement"
NOT_AVAILABLE = "N/A"


def dashboard_kpis(air: DataFrame, green: DataFrame, trees: DataFrame, cooling: DataFrame) -> DataFrame:
    """The five headline figures in one row, with 0 and 'N/A' defaults.

    The four inputs are stacked into one tagged table and reduced by a single
    global aggregate, which always yields exactly one row.
    """
    stacked = (
        air.select(F.lit("air").alias("src"), F.col("avg_code_qual").alias("v"), F.lit(None).cast("string").alias("k"),
                   F.lit(None).cast("long").alias("n"))
        .unionByName(green.select(F.lit("green").alias("src"), F.col("area_km2").alias("v"),
                                  F.lit(None).cast("string").alias("k"), F.lit(None).cast("long").alias("n")))
        .unionByName(trees.select(F.lit("trees").alias("src"), F.col("tree_density").alias("v"),
                                  F.lit(None).cast("string").alias("k"), F.col("tree_count").cast("long").alias("n")))
        .unionByName(cooling.select(F.lit("cooling").alias("src"), F.lit(None).cast("double").alias("v"),
                                    F.col(KEY).alias("k"), F.col("cooling_space_count").cast("long").alias("n")))
    )
    src = F.col("src")
    positive_green = F.when((src == "green") & (F.col("v") > 0), F.col("v"))
    # Largest count first, then the lowest key: min over (-count, key).
    top = F.min(F.when(src == "cooling", F.struct((-F.col("n")).alias("neg"), F.col("k").alias("k"))))
    return stacked.agg(
        F.coalesce(F.avg(F.when(src == "air", F.col("v"))), F.lit(0.0)).alias("avg_air_quality"),
        F.coalesce(F.sum(positive_green), F.lit(0.0)).alias("total_green_area"),
        F.coalesce(F.avg(F.when((src == "trees") & (F.col("n") > 0), F.col("v"))), F.lit(0.0)).alias(
            "avg_tree_density"
        ),
        F.coalesce(top["k"], F.lit(NOT_AVAILABLE)).alias("max_cooling_spaces_arr"),
        F.coalesce(F.avg(positive_green), F.lit(0.0)).alias("avg_area_km2"),
    )


def kpi_format(kpis: DataFrame) -> DataFrame:
    """The KPI row as display text: two decimals, code copied."""
    def two(c: str):
        return M.fixed_decimals(F.col(c), 2).alias(c)

    return kpis.select(
        two("avg_air_quality"),
        two("total_green_area"),
        two("avg_tree_density"),
        F.col("max_cooling_spaces_arr"),
        two("avg_area_km2"),
    )


def green_series(green: DataFrame) -> DataFrame:
    """Bar series: positive green areas by district with one-decimal labels."""
    return green.where(F.col("area_km2") > 0).select(
        position([F.col(KEY).asc()]).alias("position"),
        KEY,
        "area_km2",
        M.fixed_decimals(F.col("area_km2"), 1).alias("label"),
    )


def density_vs_green(green: DataFrame, trees: DataFrame) -> DataFrame:
    """Scatter series: green area against tree density, by green area."""
    joined = green.select(KEY, F.col("area_km2").alias("green_area_km2")).join(
        trees.select(KEY, "tree_count", "tree_density"), on=KEY, how="inner"
    ).where((F.col("green_area_km2") > 0) & (F.col("tree_count") > 0))
    return joined.select(
        position([F.col("green_area_km2").asc(), F.col(KEY).asc()]).alias("position"),
        KEY,
        "green_area_km2",
        "tree_density",
    )


def cooling_series(cooling: DataFrame) -> DataFrame:
    """Radar series: positive counts in key order, angles, and a closing point."""
    positive = cooling.where(F.col("cooling_space_count") > 0)
    whole = Window.partitionBy()
    ranked = positive.select(
        position([F.col(KEY).asc()], start=0).alias("position"),
        KEY,
        F.col("cooling_space_count").cast("long"),
        F.count(F.lit(1)).over(whole).alias("n"),
    )
    points = ranked.select(
        "position", KEY, "cooling_space_count",
        (F.lit(2 * math.pi) * F.col("position") / F.col("n")).alias("angle"),
    )
    closing = ranked.where(F.col("position") == 0).select(
        F.col("n").cast("int").alias("position"), KEY, "cooling_space_count", F.lit(0.0).alias("angle")
    )
    return points.unionByName(closing)


def air_trend(air: DataFrame) -> DataFrame:
    """Line series: index by year with the overall mean as a baseline."""
    return air.select(
        "year", "avg_code_qual", F.avg("avg_code_qual").over(Window.partitionBy()).alias("series_mean")
    )


def top_cooling_district(cooling: DataFrame) -> DataFrame:
    """District with the most cooling sites (ties to the lowest key)."""
    best = F.min(F.struct((-F.col("cooling_space_count")).alias("neg"), F.col(KEY).alias("k")))
    return (
        cooling.agg(best.alias("b"))
        .where(F.col("b").isNotNull())
        .select(F.col("b.k").alias(KEY), (-F.col("b.neg")).cast("long").alias("cooling_space_count"))
    )


def preview_rows(air: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` yearly rows, ordered by year then index (nulls last)."""
    w = Window.orderBy(F.col("year").asc(), F.col("avg_code_qual").asc_nulls_last())
    return (
        air.select(F.row_number().over(w).cast("int").alias("position"), "year", "avg_code_qual", "lib_qual")
        .where(F.col("position") <= n)
    )


def district_indicator_panel(
    domain: DataFrame, trees: DataFrame, green: DataFrame, cooling: DataFrame, dimension: DataFrame
) -> DataFrame:
    """One wide row per district joining every indicator, with per-area ratios."""
    panel = (
        domain.join(trees.select(KEY, "tree_count", F.col("area_km2").alias("district_area_km2"), "tree_density"),
                    on=KEY, how="left")
        .join(green.select(KEY, F.col("area_km2").alias("green_area_km2")), on=KEY, how="left")
        .join(cooling.select(KEY, "cooling_space_count"), on=KEY, how="left")
        .join(dimension.select(KEY, "name"), on=KEY, how="left")
    )
    return panel.select(
        KEY,
        "name",
        "district_area_km2",
        F.col("tree_count").cast("long"),
        "tree_density",
        "green_area_km2",
        M.ratio(F.col("green_area_km2"), F.col("district_area_km2")).alias("green_share"),
        F.col("cooling_space_count").cast("long"),
        M.ratio(F.col("cooling_space_count"), F.col("district_area_km2")).alias("cooling_per_km2"),
    )


def indicator_rankings(panel: DataFrame) -> DataFrame:
    """Competition ranks (1 + strictly larger values) on three indicators."""
    return panel.select(
        KEY,
        strict_rank(F.col("tree_density")).alias("rank_tree_density"),
        strict_rank(F.col("green_area_km2")).alias("rank_green_area"),
        strict_rank(F.col("cooling_space_count")).alias("rank_cooling"),
    )
