"""District boundaries: projected points, measured areas, tree locations and
geometry normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citygauge.functions import geometry as G
from citygauge.functions import keys as K
from citygauge.functions import measures as M
from citygauge.operators import spatial as S
from citygauge.plans import transforms as T
from citygauge.sources import exports as X

KEY = "arrondissement"


def district_points_l93(districts: DataFrame) -> DataFrame:
    """Every boundary point of parsed districts, closed rings, in Lambert-93."""
    shapes = T.district_shapes(districts)
    parts = shapes.select(KEY, F.posexplode(F.transform("geometry", lambda poly: poly[0])).alias("part", "ring"))
    points = parts.select(KEY, "part", F.posexplode(G.close_ring(F.col("ring"))).alias("point", "p"))
    xy = G.LAMBERT_93.project(F.col("p.x"), F.col("p.y"))
    return points.select(
        KEY,
        F.col("part").cast("int"),
        F.col("point").cast("int"),
        F.col("p.x").alias("lon"),
        F.col("p.y").alias("lat"),
        xy["x"].alias("x"),
        xy["y"].alias("y"),
    )


def district_boundary_area(districts: DataFrame) -> DataFrame:
    """Declared district surface against the area measured from the boundary."""
    shapes = T.district_shapes(districts)
    measured = M.km2(G.geometry_area_m2(F.col("geometry")))
    return shapes.select(
        KEY,
        F.col("area_km2").alias("declared_km2"),
        measured.alias("measured_km2"),
    ).withColumn("ratio", M.ratio(F.col("measured_km2"), F.col("declared_km2")))


def locate_trees(trees: DataFrame, districts: DataFrame) -> DataFrame:
    """Tree rows with a full point, with ``label_key`` and ``location_key``."""
    bands = S.shape_bands(T.district_shapes(districts), KEY, "geometry")
    pts = trees.where(
        F.col("geo_point_2d").isNotNull()
        & F.col("geo_point_2d.lat").isNotNull()
        & F.col("geo_point_2d.lon").isNotNull()
    ).select(
        K.key_from_label(F.col("arrondissement")).alias("label_key"),
        F.col("geo_point_2d.lon").alias("lon"),
        F.col("geo_point_2d.lat").alias("lat"),
    )
    return S.assign_points(pts, "lon", "lat", bands, "location_key")


def tree_counts_by_location(trees: DataFrame, districts: DataFrame) -> DataFrame:
    """Trees per district by where they stand, plus a row for no district."""
    located = locate_trees(trees, districts)
    counts = located.groupBy(F.col("location_key").alias(KEY)).agg(F.count(F.lit(1)).alias("tree_count"))
    domain = K.district_domain(trees.sparkSession, KEY).unionByName(
        trees.sparkSession.createDataFrame([(None,)], f"{KEY} string")
    )
    joined = domain.join(counts, on=domain[KEY].eqNullSafe(counts[KEY]), how="left")
    return joined.select(domain[KEY].alias(KEY), F.coalesce(counts["tree_count"], F.lit(0)).cast("long").alias("tree_count"))


def label_vs_location_mismatch(trees: DataFrame, districts: DataFrame) -> DataFrame:
    """Cross-tab of label district against location district."""
    located = locate_trees(trees, districts)
    return located.groupBy("label_key", "location_key").agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        "label_key",
        "location_key",
        "row_count",
        F.coalesce(F.col("label_key") == F.col("location_key"), F.lit(False)).alias("agrees"),
    )


def geom_normalize(export_lines: DataFrame, districts: DataFrame, dataset: str = "green-spaces") -> DataFrame:
    """Canonical WKT for export geometry cells and district boundaries."""
    rows = X.export_rows(export_lines.where(F.col("dataset") == dataset))
    cells = rows.select(
        F.lit("export").alias("source"),
        F.col("line_id").cast("string").alias("ref"),
        X.cell(F.col("names"), F.col("cells"), "Géométrie").alias("text"),
    )
    dims = T.district_dimension(districts).select(
        F.lit("district").alias("source"), F.col(KEY).alias("ref"), F.col("geometry").alias("text")
    )
    both = cells.unionByName(dims)
    return G.with_normalized_wkt(both, "text", "wkt").select("source", "ref", "wkt")
