"""Runnable jobs.  Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the raw tables as ``<name>.parquet``.  Jobs that publish
or stream write under the output root resolved by
:meth:`citygauge.plans.publish.Outputs.for_session` and return a reader over
what they wrote; the others return their lazy result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge.functions import keys as K
from citygauge.plans import analysis as A
from citygauge.plans import audits as U
from citygauge.plans import dashboard as D
from citygauge.plans import geography as Geo
from citygauge.plans import ingest as I
from citygauge.plans import publish as Pub
from citygauge.plans import reports as R
from citygauge.plans import state as St
from citygauge.plans import transforms as T
from citygauge.plans import vegetation as V
from citygauge.sources import exports as X
from citygauge.sources import pages as P
from citygauge.sources.raw import RawTables
from citygauge.streaming import jobs as S

# Published table name -> processed output name.
PROCESSED = {
    "tree_density": "processed_tree_density",
    "green_spaces": "processed_green_spaces",
    "air_quality": "processed_air_quality",
    "cooling_spaces_counts": "processed_cooling_spaces",
    "arrondissements": "processed_arrondissements",
}


def _raw(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(spark, data_dir)


def _outputs(spark: SparkSession, data_dir: str) -> Pub.Outputs:
    return Pub.Outputs.for_session(spark, scope=data_dir)


def _five(raw: RawTables) -> dict[str, DataFrame]:
    return T.indicators(raw.trees(), raw.green(), raw.cooling(), raw.districts(), raw.air())


# --------------------------------------------------------------------------
# Indicator transforms (published with their processed CSV)
# --------------------------------------------------------------------------

def _publish(spark, data_dir, name, df) -> DataFrame:
    return Pub.publish_one(spark, df, name, _outputs(spark, data_dir), processed=PROCESSED[name])


def tree_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trees per km2 for each of the twenty districts (empty districts at 0); publishes the table and its CSV."""
    raw = _raw(spark, data_dir)
    return _publish(spark, data_dir, "tree_density", T.tree_density(raw.trees(), raw.districts()))


def green_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected green-space area per district in m2 and km2 (empty districts at 0); publishes the table and its CSV."""
    return _publish(spark, data_dir, "green_spaces", T.green_area(_raw(spark, data_dir).green()))


def air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted air-quality index and band for every yearly record; publishes the table and its CSV."""
    return _publish(spark, data_dir, "air_quality", T.air_quality(_raw(spark, data_dir).air()))


def cooling_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cooling sites per district after lenient postcode cleaning; publishes the table and its CSV."""
    return _publish(spark, data_dir, "cooling_spaces_counts", T.cooling_counts(_raw(spark, data_dir).cooling()))


def district_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """District key, title-cased name, declared area and WKT boundary; publishes the table and its CSV."""
    return _publish(spark, data_dir, "arrondissements", T.district_dimension(_raw(spark, data_dir).districts()))


def green_area_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green area per district with coordinates read as GeoJSON: holes subtracted, multipolygons kept."""
    return T.green_area(_raw(spark, data_dir).green(), rings="geojson")


def green_space_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected area, shape kind and part count of every distinct green space, with its district."""
    return T.green_space_areas(_raw(spark, data_dir).green())


def tree_density_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree density counting each tree once, by the district keys of its latest records."""
    raw = _raw(spark, data_dir)
    return T.tree_density_distinct(raw.trees(), raw.districts())


def tree_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert tree rows into the current-state table keyed by id.

    Rows are merged into a bucketed state table (latest row per id wins), so
    applying the same input again leaves it unchanged.
    """
    trees = _raw(spark, data_dir).trees()
    out = _outputs(spark, data_dir)
    return St.merge_latest(spark, trees, "idbase", "record_timestamp", out.state("trees")).select(*trees.columns)


# --------------------------------------------------------------------------
# Keys and audits
# --------------------------------------------------------------------------

def tree_label_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tree row with its raw district label and the key it cleans to."""
    return T.tree_label_keys(_raw(spark, data_dir).trees())


def green_postcode_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every green-space row with its raw postcode and the postcode-prefix key."""
    return T.green_postcode_keys(_raw(spark, data_dir).green())


def cooling_postcode_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cooling-site row with its raw district value and the lenient key."""
    return T.cooling_postcode_keys(_raw(spark, data_dir).cooling())


def district_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every district row: number, key, title-cased name and area in km2."""
    return T.district_keys(_raw(spark, data_dir).districts())


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows surviving each cleaning step of each transform."""
    r = _raw(spark, data_dir)
    return U.cleaning_audit(r.trees(), r.green(), r.cooling(), r.districts(), r.air())


def label_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw tree label with the key it cleans to and its row count."""
    return U.label_key_audit(_raw(spark, data_dir).trees())


def postcode_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw postcode of green spaces and cooling sites with its key and row count."""
    r = _raw(spark, data_dir)
    return U.postcode_key_audit(r.green(), r.cooling())


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every rejected raw row to the quarantine table and return it."""
    r = _raw(spark, data_dir)
    rejected = U.quarantine_rows(r.trees(), r.green(), r.cooling(), r.districts())
    store = _outputs(spark, data_dir).store(spark)
    return Pub.replace_table(store, "quarantine", rejected, ("dataset",)).select("dataset", "ref", "raw_value", "reason")


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifiers that repeat or are missing in the raw tables, exact repeats told from conflicts."""
    r = _raw(spark, data_dir)
    return U.duplicate_key_audit(r.trees(), r.green(), r.cooling(), r.districts(), r.air())


def green_ring_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ring-by-ring verdicts on green-space coordinates: valid, or the first failed check."""
    return U.green_ring_audit(_raw(spark, data_dir).green())


# --------------------------------------------------------------------------
# Geometry
# --------------------------------------------------------------------------

def district_points_l93(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every boundary point of the parsed districts, projected to Lambert-93 metres."""
    return Geo.district_points_l93(_raw(spark, data_dir).districts())


def district_boundary_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared district surface against the area measured from the boundary."""
    return Geo.district_boundary_area(_raw(spark, data_dir).districts())


def tree_counts_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trees per district by where their point stands, plus trees outside every district."""
    r = _raw(spark, data_dir)
    return Geo.tree_counts_by_location(r.trees(), r.districts())


def label_vs_location_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tab of each tree's label district against the district its point falls in."""
    r = _raw(spark, data_dir)
    return Geo.label_vs_location_mismatch(r.trees(), r.districts())


def geom_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical WKT for the geometry cells of green-space exports and for district boundaries."""
    r = _raw(spark, data_dir)
    return Geo.geom_normalize(r.export_lines(), r.districts())


# --------------------------------------------------------------------------
# Pages and exports
# --------------------------------------------------------------------------

def paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every record of every usable page, partitioned by dataset."""
    records = P.page_records(_raw(spark, data_dir).pages())
    store = _outputs(spark, data_dir).store(spark)
    return Pub.replace_table(store, "page_records", records, ("dataset",)).select(
        "run_id", "dataset", "page_id", "start_offset", "position", "recordid", "record_timestamp", "fields"
    )


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green-space records from usable pages as plain columns, nested geometry included."""
    pages = _raw(spark, data_dir).pages().where(F.col("dataset") == "green-spaces")
    return P.flatten_green(P.page_records(pages))


def page_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared record total against what the landed pages hold, per run and dataset."""
    return I.page_completeness(_raw(spark, data_dir).pages())


def page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected page offsets that are missing, short or landed twice, per run and dataset."""
    return I.page_gaps(_raw(spark, data_dir).pages())


def ingest_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and dataset: keep the pages or fall back to the bulk export, and the rows it yields."""
    r = _raw(spark, data_dir)
    return I.ingest_reconcile(r.pages(), r.export_lines(), r.trees())


def bulk_export_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk export lines parsed into (line, header column, value) cells."""
    return X.bulk_cells(_raw(spark, data_dir).export_lines())


def append_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """New page records and saved green-space records combined by column name, all rows kept."""
    r = _raw(spark, data_dir)
    return I.append_pages(r.pages(), r.green())


def cooling_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cooling sites per run from complete pages, else from the bulk export, keys left raw."""
    r = _raw(spark, data_dir)
    return I.cooling_landing(r.pages(), r.export_lines())


# --------------------------------------------------------------------------
# Publishing and exports
# --------------------------------------------------------------------------

def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the five results and replace only the tables that pass."""
    # Kept in memory, so that cleaning a result doesn't copy its transform into the cleaning rules.
    results = {name: df.persist() for name, df in _five(_raw(spark, data_dir)).items()}
    try:
        return Pub.publish_tables(spark, results, _outputs(spark, data_dir))
    finally:
        for df in results.values():
            df.unpersist()


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five transforms, write processed outputs, publish all tables.

    Every candidate is validated before any table is replaced; one failure
    fails the job and leaves every table as it was.  Each result (one row per
    district or year) is kept in memory, so that its transform runs once.
    """
    out = _outputs(spark, data_dir)
    results = {name: df.persist() for name, df in _five(_raw(spark, data_dir)).items()}
    try:
        report = Pub.publish_tables(spark, results, out, fail_on_reject=True)
        Pub.publish_processed(out.store(spark), {PROCESSED[name]: df for name, df in results.items()})
    finally:
        for df in results.values():
            df.unpersist()
    return report.select("table_name", "row_count")


def published_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five tables, then serve every dashboard figure and chart point from them alone."""
    publish_tables(spark, data_dir)
    return D.dashboard(D.published(_outputs(spark, data_dir).store(spark)))


def schema_drift_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the tree density table, recreating it if its columns changed."""
    raw = _raw(spark, data_dir)
    return Pub.reload_with_drift(
        spark, T.tree_density(raw.trees(), raw.districts()), "tree_density_loaded", "arrondissement", _outputs(spark, data_dir)
    )


def air_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly air quality as JSON objects that keep NULL fields; also writes the JSON export."""
    air = T.air_quality(_raw(spark, data_dir).air())
    Pub.publish_json(_outputs(spark, data_dir).store(spark), air, "air_quality_json", Pub.write_json_export)
    return Pub.air_json(air)


def green_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive green areas by district as CSV lines; also writes the CSV export."""
    green = T.green_area(_raw(spark, data_dir).green())
    Pub.publish_csv(
        _outputs(spark, data_dir).store(spark), green.where(F.col("area_km2") > 0).select("arrondissement", "area_km2"),
        "green_spaces_csv", Pub.write_csv_export,
    )
    return Pub.green_csv_lines(green)


# --------------------------------------------------------------------------
# Reports
# --------------------------------------------------------------------------

def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five headline dashboard figures in one row, with 0 and 'N/A' defaults."""
    r = _raw(spark, data_dir)
    return R.dashboard_kpis(
        T.air_quality(r.air()), T.green_area(r.green()), T.tree_density(r.trees(), r.districts()),
        T.cooling_counts(r.cooling()),
    )


def kpi_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard figures as display text with two decimals."""
    return R.kpi_format(dashboard_kpis(spark, data_dir))


def green_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar series of positive green area by district, with one-decimal labels."""
    return R.green_series(T.green_area(_raw(spark, data_dir).green()))


def density_vs_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scatter series of green area against tree density, ordered by green area."""
    r = _raw(spark, data_dir)
    return R.density_vs_green(T.green_area(r.green()), T.tree_density(r.trees(), r.districts()))


def cooling_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radar series of positive cooling counts with angles and a closing point."""
    return R.cooling_series(T.cooling_counts(_raw(spark, data_dir).cooling()))


def air_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line series of the air index by year with the overall mean as a baseline."""
    return R.air_trend(T.air_quality(_raw(spark, data_dir).air()))


def top_cooling_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """The district with the most cooling sites (ties to the lowest key)."""
    return R.top_cooling_district(T.cooling_counts(_raw(spark, data_dir).cooling()))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three earliest yearly air-quality rows, for a quick look."""
    return R.preview_rows(T.air_quality(_raw(spark, data_dir).air()))


def district_indicator_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per district joining every indicator, with per-area ratios."""
    r = _raw(spark, data_dir)
    return R.district_indicator_panel(
        K.district_domain(spark),
        T.tree_density(r.trees(), r.districts()),
        T.green_area(r.green()),
        T.cooling_counts(r.cooling()),
        T.district_dimension(r.districts()),
    )


def indicator_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Competition ranks of the districts on tree density, green area and cooling sites."""
    return R.indicator_rankings(district_indicator_panel(spark, data_dir))


# --------------------------------------------------------------------------
# Statistics
# --------------------------------------------------------------------------

def approx_tree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct trees per district from a mergeable distinct-count sketch."""
    return A.approx_tree_counts(_raw(spark, data_dir).trees())


def green_area_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of green-space area per district."""
    return A.green_area_quantiles(T.green_space_areas(_raw(spark, data_dir).green()))


def green_density_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of green area and tree density across districts."""
    return A.green_density_correlation(density_vs_green(spark, data_dir))


def cooling_density_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of cooling sites and tree density across districts."""
    r = _raw(spark, data_dir)
    return A.cooling_density_correlation(T.cooling_counts(r.cooling()), T.tree_density(r.trees(), r.districts()))


def air_index_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of the air index and next year's forecast."""
    return A.linear_forecast(T.air_quality(_raw(spark, data_dir).air()))


# --------------------------------------------------------------------------
# Trees, green spaces and heat
# --------------------------------------------------------------------------

def district_tree_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most common tree species of each district, with its share."""
    return V.district_tree_species(_raw(spark, data_dir).trees())


def tree_size_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree rows with an absurd girth or height; publishes their number per district."""
    store = _outputs(spark, data_dir).store(spark)
    outliers = Pub.replace_table(store, "tree_size_outliers", V.tree_size_outliers(_raw(spark, data_dir).trees()))
    Pub.replace_table(store, "tree_size_outliers_per_district", V.outliers_per_district(outliers))
    return outliers


def cooling_open_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cooling sites per district by whether they are open around the clock."""
    return V.cooling_open_hours(_raw(spark, data_dir).cooling())


def tree_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dated state of every tree with its period of validity."""
    return V.tree_history(_raw(spark, data_dir).trees())


def green_space_tree_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trees standing in each green space, and their density."""
    r = _raw(spark, data_dir)
    return V.green_space_tree_cover(r.trees(), r.green())


def heat_gap_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trees and distance to the nearest cooling site for each 200 m cell of the city."""
    r = _raw(spark, data_dir)
    return V.heat_gap_map(r.trees(), r.cooling(), r.districts())


# --------------------------------------------------------------------------
# Streams
# --------------------------------------------------------------------------

def _stream_paths(spark: SparkSession, data_dir: str, name: str) -> S.StreamPaths:
    return S.StreamPaths(_outputs(spark, data_dir).stream(name))


def tree_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree density kept current as tree rows arrive; restartable from its checkpoint."""
    return S.tree_counts_stream(
        spark, data_dir, _raw(spark, data_dir).districts(), _stream_paths(spark, data_dir, "tree_counts")
    )


def cooling_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cooling counts kept current as cooling records arrive; restartable."""
    return S.cooling_counts_stream(spark, data_dir, _stream_paths(spark, data_dir, "cooling_counts"))


def green_area_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green area kept current as green-space records arrive; restartable."""
    return S.green_area_stream(spark, data_dir, _stream_paths(spark, data_dir, "green_area"))


def tree_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current tree state merged from arriving rows; late or repeated rows never win."""
    return S.tree_state_stream(spark, data_dir, _stream_paths(spark, data_dir, "tree_state"))


def page_records_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every usable landed page, landed as the page log grows."""
    return S.page_records_stream(spark, data_dir, _stream_paths(spark, data_dir, "page_records"))


def resumable_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree records landed from the page log by a restartable stream."""
    return S.resumable_ingest(spark, data_dir, _stream_paths(spark, data_dir, "tree_pages"))
