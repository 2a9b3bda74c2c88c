"""Where trees stand, what they are, how they changed, and where relief from heat is missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citygauge.functions import geometry as G
from citygauge.functions import keys as K
from citygauge.functions import measures as M
from citygauge.operators.grid import nearest_distance, shapes_holding
from citygauge.operators.spatial import point_in_edges, ring_edges
from citygauge.plans import transforms as T

KEY = T.KEY
CELL_M = 200
# Girths (cm) and heights (m) from here on are typing errors, not trees.
ABSURD = 999
STATE = ["arrondissement", "circonferenceencm", "hauteurenm", "stadedeveloppement", "remarquable"]


def located(df: DataFrame, point: str, *columns: str) -> DataFrame:
    """Rows with a valid point, as ``lon`` and ``lat``."""
    found = df.select(*columns, F.col(f"{point}.lon").alias("lon"), F.col(f"{point}.lat").alias("lat"))
    return found.where(F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90))


def district_tree_species(trees: DataFrame) -> DataFrame:
    """The most common species of each district, and its share of the district's tree rows.

    Labels are counted before they are cleaned, so a label that holds many rows
    collapses on every task.  Ties go to the first genre, then species, by code point.
    """
    species = F.when(F.col("genre").isNotNull() & F.col("espece").isNotNull(), F.struct("genre", "espece"))
    counted = trees.groupBy("arrondissement", species.alias("species")).agg(F.count("*").alias("n"))
    keyed = counted.withColumn(KEY, K.key_from_label(F.col("arrondissement"))).where(F.col(KEY).isNotNull())
    per_species = keyed.groupBy(KEY, "species").agg(F.sum("n").alias("n"))
    named = F.col("species").isNotNull()
    first = F.min(F.when(named, F.struct((-F.col("n")).alias("less"), "species"))).alias("first")
    per_district = per_species.groupBy(KEY).agg(F.sum("n").alias("tree_count"), first)
    dense = K.district_domain(trees.sparkSession, KEY).join(F.broadcast(per_district), KEY, "left")
    count = F.coalesce(-F.col("first.less"), F.lit(0)).cast("long")
    total = F.coalesce("tree_count", F.lit(0)).cast("long")
    return dense.select(
        KEY, "first.species.genre", "first.species.espece", count.alias("species_count"), total.alias("tree_count"),
        M.ratio(count, total).alias("share"),
    )


def tree_size_outliers(trees: DataFrame) -> DataFrame:
    """Tree rows whose girth or height can't be right, with their district."""
    def flag(value: Column) -> Column:
        return F.when(value <= 0, "low").when(value >= ABSURD, "high")

    flagged = trees.select(
        "idbase", "record_timestamp", "circonferenceencm", "hauteurenm", K.key_from_label(F.col("arrondissement")).alias(KEY),
        flag(F.col("circonferenceencm")).alias("girth_flag"), flag(F.col("hauteurenm")).alias("height_flag"),
    )
    return flagged.where("girth_flag IS NOT NULL OR height_flag IS NOT NULL")


def outliers_per_district(outliers: DataFrame) -> DataFrame:
    return outliers.groupBy(KEY).agg(F.count("*").alias("outlier_count"))


def cooling_open_hours(cooling: DataFrame) -> DataFrame:
    """Cooling sites per district by whether they never close, however that status is spelled."""
    words = F.regexp_replace(F.lower("fields.ouvert_24h"), r"(?U)\s+", " ")
    status = F.nullif(F.trim(words), F.lit(""))
    sites = cooling.groupBy(F.col("fields.arrondissement").alias("raw"), status.alias("open_status")).agg(F.count("*").alias("n"))
    keyed = sites.select(K.key_lenient(F.col("raw")).alias(KEY), "open_status", "n").where(F.col(KEY).isNotNull())
    return keyed.groupBy(KEY, "open_status").agg(F.sum("n").cast("long").alias("site_count"))


def tree_history(trees: DataFrame) -> DataFrame:
    """Every dated state of every tree with the period in which it held.

    A state ends where the tree's next one begins, so a late row shortens the
    period it falls into, whatever the order of arrival.  Periods are worked out
    month by month, and months are then joined, so a tree with very many states is
    spread over tasks.
    """
    states = trees.select("idbase", F.col("record_timestamp").alias("valid_from"), *STATE).distinct()
    month = F.date_trunc("month", "valid_from").alias("month")
    dates = states.select("idbase", month, "valid_from").distinct()
    firsts = dates.groupBy("idbase", "month").agg(F.min("valid_from").alias("first"))
    by_month = Window.partitionBy("idbase").orderBy("month")
    following = firsts.select("idbase", "month", F.lead("first").over(by_month).alias("following"))
    within = Window.partitionBy("idbase", "month").orderBy("valid_from")
    periods = dates.withColumn("next", F.lead("valid_from").over(within)).join(following, ["idbase", "month"])
    periods = periods.select("idbase", "valid_from", F.coalesce("next", "following").alias("valid_to"))
    return states.join(periods, ["idbase", "valid_from"]).select("idbase", "valid_from", "valid_to", *STATE)


def green_space_tree_cover(trees: DataFrame, green: DataFrame) -> DataFrame:
    """Trees that stand in each green space; one in several overlapping spaces counts in each.

    Trees recorded at one place only are added up cell by cell.  The others are
    listed, because a space may hold several of their places.
    """
    spaces = T.green_space_areas(green)
    shapes = G.with_geometry(
        green.select("recordid", F.col("fields.geom.coordinates").alias("coordinates")).dropDuplicates(["recordid"]),
        "coordinates", "geometry",
    )
    rings = shapes.select("recordid", F.explode("geometry").alias("polygon")).select("recordid", F.col("polygon")[0].alias("ring"))
    points = located(trees, "geo_point_2d", "idbase").repartition("idbase").distinct()
    points = points.withColumn("settled", F.count("*").over(Window.partitionBy("idbase")) == 1)
    inside = shapes_holding(points, rings, "lon", "lat", summed="settled")
    # Trees that were only counted have no row of their own, so "settled" is null.
    listed = inside.groupBy("recordid", "settled", "idbase").agg(F.sum("held").alias("held"))
    counts = listed.groupBy("recordid").agg(F.sum(F.when(F.col("settled").isNull(), F.col("held")).otherwise(1)).alias("n"))
    count = F.when(F.col("geom_kind").isNotNull(), F.coalesce("n", F.lit(0))).cast("long")
    return spaces.join(counts, "recordid", "left").select(
        "recordid", KEY, "area_m2", count.alias("tree_count"), M.ratio(count, F.col("area_m2") / 1e6).alias("trees_per_km2")
    )


def city_cells(districts: DataFrame, cell: int = CELL_M) -> DataFrame:
    """(cell_x, cell_y, x, y, district): squares of the projected plane whose centre (x, y) lies in a district."""
    base = districts.select(K.key_from_number(F.col("fields.c_ar")).alias(KEY), F.col("fields.geom.coordinates").alias("coordinates"))
    polygons = G.with_geometry(base, "coordinates", "geometry", rings="geojson").select(KEY, F.explode("geometry").alias("polygon"))
    # Exploding a one-element array keeps the projection from being copied into every use of it.
    projected = F.array(F.transform("polygon", lambda ring: G.project_ring(ring)))
    polygons = polygons.select(KEY, F.explode(projected).alias("polygon"))

    def cells(axis: str) -> Column:
        values = F.transform(F.col("polygon")[0], lambda p: p[axis])
        low, high = (F.floor(v / cell).cast("long") for v in (F.array_min(values), F.array_max(values)))
        return F.explode(F.sequence(low, high))

    # Even-odd over the edges of all rings: inside the exterior and outside the holes, or on any boundary.
    squares = (
        polygons.withColumn("edges", F.explode(F.array(F.flatten(F.transform("polygon", ring_edges)))))
        .withColumn("i", cells("x")).withColumn("j", cells("y"))
        .select(KEY, "edges", (F.col("i") * cell).alias("cell_x"), (F.col("j") * cell).alias("cell_y"))
        .withColumns({"x": F.col("cell_x") + cell / 2, "y": F.col("cell_y") + cell / 2})
    )
    inside = squares.where(point_in_edges(F.col("x"), F.col("y"), F.col("edges")))
    return inside.groupBy("cell_x", "cell_y", "x", "y").agg(F.min(KEY).alias(KEY))


def heat_gap_map(trees: DataFrame, cooling: DataFrame, districts: DataFrame, cell: int = CELL_M) -> DataFrame:
    """Trees in each cell of the city, and the distance from its centre to the nearest cooling site."""
    def projected(df: DataFrame) -> DataFrame:
        point = G.LAMBERT_93.project(F.col("lon"), F.col("lat"))
        return df.withColumn("p", point).withColumns({"x": F.col("p.x"), "y": F.col("p.y")}).drop("p", "lon", "lat")

    at = [(F.floor(F.col(axis) / cell) * cell).cast("long").alias(f"cell_{axis}") for axis in ("x", "y")]
    counts = projected(located(trees, "geo_point_2d", "idbase")).select("idbase", *at).distinct()
    counts = counts.groupBy("cell_x", "cell_y").agg(F.count("*").alias("tree_count"))
    sites = projected(located(cooling, "fields.geo_point_2d"))
    cells = nearest_distance(city_cells(districts, cell), sites, ["cell_x", "cell_y"], "nearest_site_m", float(cell))
    return cells.join(counts, ["cell_x", "cell_y"], "left").select(
        "cell_x", "cell_y", KEY, F.coalesce("tree_count", F.lit(0)).cast("long").alias("tree_count"), "nearest_site_m"
    )
