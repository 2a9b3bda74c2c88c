"""Run the transforms from saved raw files instead of tables.

A folder holds one CSV file, or a folder of them, per dataset:
``<table>.csv``, with a header whose names match the raw tables' columns
(``fields.c_ar`` for nested ones).  Cooling sites are read from the JSON array
``cooling_site_records.json`` when it exists.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge.functions import measures as M
from citygauge.plans import transforms as T
from citygauge.plans.publish import publish_processed
from citygauge.plans.versions import TableStore
from citygauge.sources.files import read_raw_csv
from citygauge.sources.raw import SCHEMAS

# Columns without which a file is refused.
REQUIRED = {
    "tree_records": ["arrondissement"],
    "green_space_records": ["fields.adresse_codepostal", "fields.geom.coordinates"],
    "cooling_site_records": ["fields.arrondissement"],
    "district_records": ["fields.c_ar", "fields.l_aroff", "fields.surface", "fields.geom.coordinates"],
    "air_quality_records": ["fields.annee", *[f"fields.{M.AIR_COUNT_PREFIX}{name}" for name in M.AIR_WEIGHTS]],
}
ROW_KEYS = {"air_quality": "year"}
LONG_FORM = "table_name string, row_key string, column_name string, number double, text string"


def raw_file(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_raw_csv(spark, f"{folder}/{name}.csv", SCHEMAS[name], REQUIRED[name])


def cooling_file(spark: SparkSession, folder: str) -> DataFrame:
    """Cooling sites from the JSON array, or from the CSV file when there is none."""
    name = "cooling_site_records"
    path = f"{folder}/{name}.json"
    try:
        found = spark.read.option("multiLine", True).json(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return raw_file(spark, folder, name)
    T.require_columns(found, REQUIRED[name])
    return spark.read.schema(SCHEMAS[name]).option("multiLine", True).json(path)


def long_form(name: str, result: DataFrame) -> DataFrame:
    """One row per value of a result, other than its key and geometry."""
    key = ROW_KEYS.get(name, T.KEY)
    texts = {field for field, kind in result.dtypes if kind == "string"}
    values = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), (F.lit(None) if c in texts else F.col(c)).cast("double").alias("number"),
            (F.col(c) if c in texts else F.lit(None)).cast("string").alias("text"),
        ) for c in result.columns if c not in (key, "geometry")
    ])
    return result.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"), F.inline(values))


def refresh_from_files(store: TableStore, folder: str, processed: dict[str, str]) -> DataFrame:
    """Run the five transforms on raw files, publish their processed CSV outputs, and list all values.

    ``processed`` names the output of each table.
    """
    spark, folder = store.spark, folder.rstrip("/")
    trees, green, districts, air = (
        raw_file(spark, folder, name) for name in ("tree_records", "green_space_records", "district_records", "air_quality_records")
    )
    written = {name: store.read(store.write(df)) for name, df in T.indicators(trees, green, cooling_file(spark, folder), districts, air).items()}
    publish_processed(store, {processed[name]: df for name, df in written.items()})
    rows = spark.createDataFrame([], LONG_FORM)
    for name, df in written.items():
        rows = rows.unionByName(long_form(name, df))
    return rows
