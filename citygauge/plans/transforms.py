"""The five indicator transforms and the per-row views they are built from.

Each transform is one lazy plan: scan, project, clean the key, filter to the
district domain, partial aggregate, shuffle the (at most twenty) keys, final
aggregate, and small joins against the key domain and the district table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge.functions import geometry as G
from citygauge.functions import keys as K
from citygauge.functions import measures as M
from citygauge.operators.tables import densify, latest_per_key
from citygauge.sources.files import MissingColumns

KEY = "arrondissement"


def require_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Refuse a table that lacks required (possibly nested, dotted) columns.

    Extra columns pass.  The check reads only the schema, so it costs no job.
    """
    missing = []
    for name in names:
        dtype = df.schema
        for part in name.split("."):
            fields = {f.name: f.dataType for f in getattr(dtype, "fields", [])}
            if part not in fields:
                missing.append(name)
                break
            dtype = fields[part]
    if missing:
        raise MissingColumns(f"missing required columns: {', '.join(missing)}")
    return df


# --------------------------------------------------------------------------
# Keys attached to raw rows
# --------------------------------------------------------------------------

def tree_label_keys(trees: DataFrame) -> DataFrame:
    """Every tree row with its raw label and cleaned district key."""
    return trees.select(
        "idbase",
        "record_timestamp",
        F.col("arrondissement").alias("raw_label"),
        K.key_from_label(F.col("arrondissement")).alias(KEY),
    )


def green_postcode_keys(green: DataFrame) -> DataFrame:
    """Every green-space row with its raw postcode and prefix key."""
    code = F.col("fields.adresse_codepostal")
    return green.select("recordid", code.alias("raw_postcode"), K.key_from_prefix(code).alias(KEY))


def cooling_postcode_keys(cooling: DataFrame) -> DataFrame:
    """Every cooling-site row with its raw value and lenient key."""
    raw = F.col("fields.arrondissement")
    return cooling.select("recordid", raw.alias("raw_value"), K.key_lenient(raw).alias(KEY))


def district_areas(districts: DataFrame) -> DataFrame:
    """District key and declared area (km2), one row per district record."""
    return districts.select(
        K.key_from_number(F.col("fields.c_ar")).alias(KEY),
        M.km2(F.col("fields.surface")).alias("area_km2"),
    )


def district_keys(districts: DataFrame) -> DataFrame:
    """Key, title-cased name and area for every district row."""
    return districts.select(
        F.col("fields.c_ar").alias("c_ar"),
        K.key_from_number(F.col("fields.c_ar")).alias(KEY),
        M.title_case(F.col("fields.l_aroff")).alias("name"),
        M.km2(F.col("fields.surface")).alias("area_km2"),
    )


# --------------------------------------------------------------------------
# Trees
# --------------------------------------------------------------------------

def count_by_cleaned_key(df: DataFrame, raw: Column, clean, name: str) -> DataFrame:
    """Rows per cleaned key, counting every row.

    Rows are first counted per raw value (partial aggregation on every task),
    and the cleaning rule then runs once per distinct raw value instead of
    once per row; a raw value held by a large share of the rows collapses to
    one entry per task before any shuffle.
    """
    per_raw = df.groupBy(raw.alias("__raw")).agg(F.count(F.lit(1)).alias("__n"))
    keyed = per_raw.select(clean(F.col("__raw")).alias(KEY), "__n").where(F.col(KEY).isNotNull())
    return keyed.groupBy(KEY).agg(F.sum("__n").cast("long").alias(name))


def tree_counts(trees: DataFrame) -> DataFrame:
    """Rows per district key (repeats and revisions all count)."""
    return count_by_cleaned_key(trees, F.col("arrondissement"), K.key_from_label, "tree_count")


def density_from_counts(spark: SparkSession, counts: DataFrame, districts: DataFrame) -> DataFrame:
    """Densify counts over the twenty keys and attach area and density.

    The district table is a dimension keyed by district; repeated district
    rows repeat the key, as a plain left join does.
    """
    dense = densify(K.district_domain(spark, KEY), counts, KEY, {"tree_count": 0})
    joined = dense.join(district_areas(districts), on=KEY, how="left")
    return joined.select(
        KEY,
        F.col("tree_count").cast("long").alias("tree_count"),
        F.col("area_km2"),
        M.ratio(F.col("tree_count"), F.col("area_km2")).alias("tree_density"),
    )


def tree_density(trees: DataFrame, districts: DataFrame) -> DataFrame:
    """Trees per km2 for each of the twenty districts, empty districts at 0."""
    return density_from_counts(trees.sparkSession, tree_counts(trees), districts)


def tree_current_state(trees: DataFrame) -> DataFrame:
    """One latest row per tree id (NULL timestamps oldest)."""
    return latest_per_key(trees, "idbase", "record_timestamp").select(*trees.columns)


def tree_density_distinct(trees: DataFrame, districts: DataFrame) -> DataFrame:
    """Tree density counting each tree once, by its latest records.

    A tree counts once for every distinct key given by any of its records
    with the largest timestamp.  Rows are reduced map-side to one entry per
    (id, timestamp); the latest timestamp per id is then joined back on
    (id, timestamp), so even a heavily revised id spreads over many tasks.
    """
    # NULL timestamps order oldest: map them below every real instant.
    ts = F.coalesce(F.col("record_timestamp"), F.lit("0001-01-01 00:00:00").cast("timestamp"))
    # One row per (id, timestamp) with the set of district keys its records
    # give; a label key is one of the twenty districts or NULL (dropped by
    # collect_set), so each set holds at most twenty values.
    per_time = trees.groupBy("idbase", ts.alias("ts")).agg(
        F.collect_set(K.key_from_label(F.col("arrondissement"))).alias("keys")
    )
    latest = per_time.groupBy("idbase").agg(F.max("ts").alias("ts"))
    # per_time is already partitioned by (id, timestamp), so only the latest
    # timestamps move for this join.
    counts = (
        per_time.join(latest, on=["idbase", "ts"], how="left_semi")
        .select(F.explode("keys").alias(KEY))
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("tree_count"))
    )
    return density_from_counts(trees.sparkSession, counts, districts)


# --------------------------------------------------------------------------
# Green spaces
# --------------------------------------------------------------------------

def green_space_areas(green: DataFrame, rings: str = "parts") -> DataFrame:
    """Projected area of each distinct green space, with its district.

    Equal record ids are identical copies, so every copy yields the same
    narrow result row; rows are parsed where they are and only the narrow
    results are shuffled to drop the copies (the coordinate text, often
    kilobytes, never crosses the network).
    """
    base = green.select(
        "recordid",
        F.col("fields.nsq_espace_vert").alias("nsq_espace_vert"),
        K.key_from_prefix(F.col("fields.adresse_codepostal")).alias(KEY),
        F.col("fields.geom.coordinates").alias("coordinates"),
    )
    parsed = G.with_geometry(base, "coordinates", "geometry", rings=rings)
    measured = parsed.select(
        "recordid",
        "nsq_espace_vert",
        KEY,
        G.geometry_kind(F.col("geometry")).alias("geom_kind"),
        # A shape that does not parse has no parts.
        F.coalesce(F.when(F.col("geometry").isNotNull(), F.size(F.col("geometry"))), F.lit(0)).cast("int").alias("parts"),
        G.geometry_area_m2(F.col("geometry")).alias("area_m2"),
    )
    return measured.dropDuplicates(["recordid"])


def green_area(green: DataFrame, rings: str = "parts") -> DataFrame:
    """Projected green area per district (m2 and km2), empty districts at 0.

    Every row counts, repeats included.  Rows are filtered to district keys
    before their coordinates are parsed, so shapes outside Paris cost nothing.
    """
    spark = green.sparkSession
    keyed = green.select(
        K.key_from_prefix(F.col("fields.adresse_codepostal")).alias(KEY),
        F.col("fields.geom.coordinates").alias("coordinates"),
    ).where(F.col(KEY).isNotNull())
    parsed = G.with_geometry(keyed, "coordinates", "geometry", rings=rings)
    sums = parsed.groupBy(KEY).agg(F.sum(G.geometry_area_m2(F.col("geometry"))).alias("area_m2"))
    dense = densify(K.district_domain(spark, KEY), sums, KEY, {"area_m2": 0.0})
    return dense.select(KEY, F.col("area_m2").cast("double"), M.km2(F.col("area_m2")).alias("area_km2"))


# --------------------------------------------------------------------------
# Air quality, cooling sites, districts
# --------------------------------------------------------------------------

def air_quality(air: DataFrame) -> DataFrame:
    """Weighted air index and band for every yearly record (not grouped)."""
    counts = {k: F.col(f"fields.{M.AIR_COUNT_PREFIX}{k}") for k in M.AIR_WEIGHTS}
    index = M.air_index(counts)
    return air.select(
        F.col("fields.annee").cast("int").alias("year"),
        index.alias("avg_code_qual"),
        M.air_band(index).alias("lib_qual"),
    )


def cooling_counts(cooling: DataFrame) -> DataFrame:
    """Cooling sites per district after lenient cleaning, empty districts at 0."""
    require_columns(cooling, ["fields.arrondissement"])
    spark = cooling.sparkSession
    counts = count_by_cleaned_key(
        cooling, F.col("fields.arrondissement"), K.key_lenient, "cooling_space_count"
    )
    dense = densify(K.district_domain(spark, KEY), counts, KEY, {"cooling_space_count": 0})
    return dense.select(KEY, F.col("cooling_space_count").cast("long"))


def district_shapes(districts: DataFrame) -> DataFrame:
    """Districts whose boundary parses (parts rule), with the parsed geometry.

    Columns: arrondissement, name, area_km2, surface, geometry.
    """
    base = districts.select(
        K.key_from_number(F.col("fields.c_ar")).alias(KEY),
        M.title_case(F.col("fields.l_aroff")).alias("name"),
        M.km2(F.col("fields.surface")).alias("area_km2"),
        F.col("fields.geom.coordinates").alias("coordinates"),
    )
    parsed = G.with_geometry(base, "coordinates", "geometry", rings="parts")
    return parsed.where(F.col("geometry").isNotNull()).drop("coordinates")


def district_dimension(districts: DataFrame) -> DataFrame:
    """Key, title-cased name, declared area and WKT boundary; bad shapes dropped."""
    return district_shapes(districts).select(
        KEY, "name", "area_km2", G.geometry_to_wkt(F.col("geometry")).alias("geometry")
    )


def indicators(
    trees: DataFrame, green: DataFrame, cooling: DataFrame, districts: DataFrame, air: DataFrame
) -> dict[str, DataFrame]:
    """The five indicator results, keyed by published table name."""
    return {
        "tree_density": tree_density(trees, districts),
        "green_spaces": green_area(green),
        "air_quality": air_quality(air),
        "cooling_spaces_counts": cooling_counts(cooling),
        "arrondissements": district_dimension(districts),
    }
