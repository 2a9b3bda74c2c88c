"""The dashboard's figures and charts, served from published tables.

All tables come from one version of the table store.  So the figures of a page
belong together even while a refresh publishes new ones, and raw data is never
read again to answer a request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citygauge.plans import reports as R
from citygauge.plans.versions import Snapshot, TableStore

KEY = "arrondissement"
# Columns that the dashboard reads, for tables that were never published.
COLUMNS = {
    "tree_density": "arrondissement string, tree_count bigint, area_km2 double, tree_density double",
    "green_spaces": "arrondissement string, area_m2 double, area_km2 double",
    "air_quality": "year int, avg_code_qual double, lib_qual string",
    "cooling_spaces_counts": "arrondissement string, cooling_space_count bigint",
}


def published(store: TableStore, snapshot: Snapshot | None = None) -> dict[str, DataFrame]:
    """The dashboard's tables in one version; empty ones for those never published."""
    snapshot = snapshot or store.snapshot()
    found = {name: store.read(name, snapshot) for name in COLUMNS}
    return {name: store.spark.createDataFrame([], COLUMNS[name]) if df is None else df for name, df in found.items()}


def dashboard(tables: dict[str, DataFrame]) -> DataFrame:
    """(panel, item, x, y, text): one row per headline figure and chart point."""
    air, green = tables["air_quality"], tables["green_spaces"]
    trees, cooling = tables["tree_density"], tables["cooling_spaces_counts"]

    def points(df: DataFrame, panel: str, item: Column, y: str, x: str | None = None) -> DataFrame:
        nothing = F.lit(None)
        return df.select(
            F.lit(panel).alias("panel"), item.cast("string").alias("item"),
            (F.col(x) if x else nothing).cast("double").alias("x"), F.col(y).cast("double").alias("y"),
            nothing.cast("string").alias("text"),
        )

    kpis = R.dashboard_kpis(air, green, trees, cooling)
    named = "max_cooling_spaces_arr"
    figures = F.array(*[
        F.struct(
            F.lit(c).alias("item"), (F.lit(None) if c == named else F.col(c)).cast("double").alias("y"),
            (F.col(c) if c == named else F.lit(None)).cast("string").alias("text"),
        ) for c in kpis.columns
    ])
    stats = kpis.select(F.explode(figures).alias("f")).select(
        F.lit("stats").alias("panel"), "f.item", F.lit(None).cast("double").alias("x"), "f.y", "f.text"
    )
    district = F.col(KEY)
    return (
        stats.unionByName(points(green.where("area_km2 > 0"), "green_spaces", district, "area_km2"))
        .unionByName(points(
            R.density_vs_green(green, trees), "tree_density_vs_green_spaces", district, "tree_density", "green_area_km2"
        ))
        .unionByName(points(cooling.where("cooling_space_count > 0"), "cooling_spaces", district, "cooling_space_count"))
        .unionByName(points(air, "air_quality_trend", F.col("year"), "avg_code_qual"))
    )
