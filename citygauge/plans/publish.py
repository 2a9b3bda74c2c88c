"""Validated publishing of indicator tables, processed outputs and exports.

A candidate table is written once, to a folder of its own, and validated there
(required columns, key without NULLs or repeats).  Only then does it become the
published table, by switching the pointer of :mod:`citygauge.plans.versions`.
A rejected candidate never touches the published copy, jobs that publish at the
same time don't disturb each other, and readers keep the files they started
with.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge.functions import geometry as G
from citygauge.functions import keys as K
from citygauge.operators.tables import key_problems, position
from citygauge.plans.versions import ConcurrentWrite, Snapshot, Table, TableStore, together

OUTPUT_DIR_CONF = "spark.citygauge.output.dir"
# Optional catalog database in which published tables are registered.
DATABASE_CONF = "spark.citygauge.database"
# Layout version of tables and stream state under an output root; a change of
# layout starts from fresh state instead of resuming incompatible state.
LAYOUT = "layout2"


def default_root(spark: SparkSession) -> str:
    """The folder ``citygauge`` under the warehouse or, where that is out of the executors' reach, under the checkpoint folder.

    Unless it is set, the warehouse is in the working folder of one machine.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    on_this_machine = warehouse.removeprefix("file:").lstrip("/") == f"{os.getcwd()}/spark-warehouse".lstrip("/")
    master = spark.sparkContext.master
    if not on_this_machine or master.split("[")[0] == "local":
        return f"{warehouse}/citygauge"
    # The context's own folder is a new one in every application; the one above it stays.
    shared = spark.conf.get("spark.checkpoint.dir", None) or os.path.dirname(spark.sparkContext.getCheckpointDir() or "")
    if not shared and master.startswith("local-cluster"):  # its executors are on this machine too
        return f"{warehouse}/citygauge"
    if not shared:
        raise ValueError(f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a folder that all executors share")
    return f"{shared.rstrip('/')}/citygauge"


@dataclass(frozen=True)
class Outputs:
    """Where a job writes: tables, processed CSV, exports, stream state."""

    root: str
    checkpoint_root: str

    @classmethod
    def for_session(cls, spark: SparkSession, scope: str = "") -> "Outputs":
        """Resolve the output locations from the session.

        The root is ``spark.citygauge.output.dir`` if set, else that of
        :func:`default_root`.  Stream checkpoints go under the
        cluster's ``spark.checkpoint.dir`` when it is set; the setting itself
        is read, because the context's own checkpoint folder is a new one in
        every application and a stream could not resume from it.  ``scope`` (the
        input directory) gives every input its own namespace, so state kept
        for one input never mixes with another's.
        """
        root = (spark.conf.get(OUTPUT_DIR_CONF, None) or default_root(spark)).rstrip("/")
        cp = spark.conf.get("spark.checkpoint.dir", None)
        cp_root = (cp.rstrip("/") + "/citygauge") if cp else root + "/_checkpoints"
        if scope:
            tag = hashlib.sha1(f"{LAYOUT}:{scope.rstrip('/')}".encode()).hexdigest()[:12]
            root, cp_root = f"{root}/{tag}", f"{cp_root}/{tag}"
        return cls(root, cp_root)

    def store(self, spark: SparkSession) -> TableStore:
        """Published tables; processed outputs and exports lie beside them."""
        return TableStore(spark, f"{self.root}/tables")

    def state(self, name: str) -> str:
        return f"{self.root}/state/{name}"

    def stream(self, name: str) -> str:
        return f"{self.checkpoint_root}/streams/{name}"


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return None
        raise


def write_processed_csv(df: DataFrame, path: str) -> None:
    """One CSV file with a header; quotes doubled, cells not trimmed."""
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


# How the CSV files that this module writes are read back.
CSV_OPTIONS = {"header": "true", "escape": '"'}


def publish_csv(store: TableStore, df: DataFrame, name: str, save: Callable[[DataFrame, str], None]) -> None:
    store.publish({name: store.write_with(lambda path: save(df, path), df.schema, "csv", **CSV_OPTIONS)})


def publish_json(store: TableStore, df: DataFrame, name: str, save: Callable[[DataFrame, str], None]) -> None:
    store.publish({name: store.write_with(lambda path: save(df, path), df.schema, "json")})


def publish_processed(store: TableStore, results: dict[str, DataFrame]) -> None:
    """Replace the processed CSV outputs, all at once."""
    def written(df: DataFrame) -> Table:
        return store.write_with(lambda path: write_processed_csv(df, path), df.schema, "csv", **CSV_OPTIONS)

    store.publish(dict(zip(results, together(store.spark, (lambda df=df: written(df) for df in results.values())))))


def replace_table(store: TableStore, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace a table that needs no validation and return its new rows."""
    table = store.write(df, partition_by=partition_by)
    store.publish({name: table})
    return store.read(table)


# --------------------------------------------------------------------------
# Validation
# --------------------------------------------------------------------------

# Published tables: required columns and primary key.
PUBLISHED_TABLES = {
    "tree_density": (["arrondissement", "tree_count", "area_km2", "tree_density"], ["arrondissement"]),
    "green_spaces": (["arrondissement", "area_m2", "area_km2"], ["arrondissement"]),
    "air_quality": (["year", "avg_code_qual", "lib_qual"], ["year"]),
    "cooling_spaces_counts": (["arrondissement", "cooling_space_count"], ["arrondissement"]),
    "arrondissements": (["arrondissement", "name", "area_km2", "geometry"], ["arrondissement"]),
}


def validate(df: DataFrame, required: list[str], key: list[str]) -> tuple[str | None, int]:
    """(first failed check or None, row count), from one aggregate job.

    Checks in order: ``missing_columns``, ``null_key``, ``duplicate_key``.
    """
    if any(c not in df.columns for c in required + key):
        return "missing_columns", 0
    problems = key_problems(df, key).first()
    if problems["null_keys"] > 0:
        return "null_key", problems["rows"]
    if problems["duplicate_keys"] > 0:
        return "duplicate_key", problems["rows"]
    return None, problems["rows"]


def clean_for_publish(name: str, df: DataFrame) -> DataFrame:
    """Re-clean keys before loading: lenient district key, readable geometry."""
    if "arrondissement" in df.columns:
        df = df.withColumn("arrondissement", K.key_lenient(F.col("arrondissement"))).where(
            F.col("arrondissement").isNotNull()
        )
    if name == "arrondissements" and "geometry" in df.columns:
        df = G.with_normalized_wkt(df, "geometry", "geometry").where(F.col("geometry").isNotNull())
    return df


def register_table(spark: SparkSession, database: str, name: str, path: str, fmt: str = "parquet") -> None:
    """Expose a published table in the session catalog as ``database.name``.

    An existing entry with the same columns is pointed at the new files; one
    with other columns is recreated.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    qualified = f"`{database}`.`{name}`"
    columns = spark.read.format(fmt).load(path).columns
    if spark.catalog.tableExists(name, database):
        known = [c.name for c in spark.catalog.listColumns(name, database)]
        if set(known) == set(columns):
            escaped = path.replace("'", "\\'")
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{escaped}'")
            spark.catalog.refreshTable(f"{database}.{name}")
            return
        spark.sql(f"DROP TABLE {qualified}")
    spark.catalog.createTable(f"{database}.{name}", path=path, source=fmt)


def _register(store: TableStore, tables: dict[str, Table]) -> None:
    database = store.spark.conf.get(DATABASE_CONF, None)
    if database:
        for name, table in tables.items():
            register_table(store.spark, database, name, store.paths(table)[0], table.fmt)


def _candidate(store: TableStore, name: str, df: DataFrame) -> tuple[Table, str | None, int]:
    """Clean and write a candidate; its first failed check and row count, read from the files."""
    table = store.write(clean_for_publish(name, df))
    return table, *validate(store.read(table), *PUBLISHED_TABLES[name])


def publish_tables(
    spark: SparkSession, candidates: dict[str, DataFrame], outputs: Outputs, fail_on_reject: bool = False
) -> DataFrame:
    """Validate every candidate, then replace the tables that pass, all at once.

    Returns one row per table: status ``replaced`` or ``rejected``, the first
    failed check, and the rows the table holds afterwards.  With
    ``fail_on_reject`` nothing is replaced when any candidate fails.
    """
    store = outputs.store(spark)
    names = list(candidates)
    written = dict(zip(names, together(spark, (lambda n=n: _candidate(store, n, candidates[n]) for n in names))))
    passed = {name: table for name, (table, reason, _) in written.items() if reason is None}
    rejected = {name: reason for name, (_, reason, _) in written.items() if reason is not None}
    for name in names if fail_on_reject and rejected else rejected:
        store.give_up(written[name][0])
    if fail_on_reject and rejected:
        raise ValueError(f"tables failed validation: {', '.join(f'{n} ({r})' for n, r in rejected.items())}")
    snapshot = store.publish(passed) if passed else store.snapshot()
    _register(store, passed)
    rows = []
    for name, (_, reason, n_rows) in written.items():
        if reason is None:
            rows.append((name, "replaced", None, n_rows))
        else:
            kept = store.read(name, snapshot)
            rows.append((name, "rejected", reason, 0 if kept is None else kept.count()))
    return spark.createDataFrame(rows, "table_name string, status string, reason string, row_count bigint")


def publish_one(
    spark: SparkSession, df: DataFrame, name: str, outputs: Outputs, processed: str | None = None
) -> DataFrame:
    """Write one indicator result, its processed CSV, and publish it if valid.

    The result is written once, so the transform runs once.  The processed
    CSV is always published.  The table is replaced only when the result,
    cleaned as in :func:`publish_tables`, passes validation; otherwise it is
    left as it was.  Returns the result as computed, read from a copy that no
    later run changes.
    """
    store = outputs.store(spark)
    result = store.read(store.write(df))
    if processed:
        publish_processed(store, {processed: result})
    table, reason, _ = _candidate(store, name, result)
    if reason is None:
        store.publish({name: table})
        _register(store, {name: table})
    else:
        store.give_up(table)
    return result


def reload_with_drift(spark: SparkSession, df: DataFrame, name: str, key: str, outputs: Outputs) -> DataFrame:
    """Load rows into a table, recreating it when its column names changed.

    When the column names match, the rows join the existing ones by column
    name and replace those with the same ``key``, so loading twice repeats
    nothing.  Otherwise (or when the table does not exist) it is recreated
    from the input.  If another job changes the table meanwhile, the rows are
    merged again with its new content.
    Returns one row: table, action, columns and rows held afterwards.
    """
    store = outputs.store(spark)

    def load(before: Snapshot) -> tuple[str, DataFrame]:
        old = store.read(name, before)
        if old is None:
            action, rows = "created", df
        elif set(old.columns) == set(df.columns):
            action = "appended"
            kept = old.join(df.select(key).distinct(), key, "left_anti").select(*old.columns)
            rows = kept.unionByName(df.select(*old.columns))
        else:
            action, rows = "recreated", df
        table = store.write(rows)
        try:
            store.publish({name: table}, since=before)
        except ConcurrentWrite:
            store.give_up(table)
            raise
        return action, store.read(table)

    action, after = store.update(load)
    return spark.createDataFrame(
        [(name, action, ",".join(after.columns), after.count())],
        "table_name string, action string, columns string, row_count bigint",
    )


# --------------------------------------------------------------------------
# Exports
# --------------------------------------------------------------------------

def air_json(air: DataFrame) -> DataFrame:
    """Each yearly row as a JSON object that keeps NULL fields."""
    obj = F.to_json(F.struct("year", "avg_code_qual", "lib_qual"), {"ignoreNullFields": "false"})
    return air.select("year", obj.alias("json"))


def write_json_export(air: DataFrame, path: str) -> None:
    air.select("year", "avg_code_qual", "lib_qual").write.mode("overwrite").option("ignoreNullFields", False).json(path)


def green_csv_lines(green: DataFrame) -> DataFrame:
    """Positive green areas as CSV lines (header at line 0), by district."""
    spark = green.sparkSession
    body = green.where(F.col("area_km2") > 0).select(
        position([F.col("arrondissement").asc()]).alias("line_no"),
        F.concat_ws(",", F.col("arrondissement"), F.col("area_km2").cast("string")).alias("line"),
    )
    header = spark.createDataFrame([(0, "arrondissement,area_km2")], "line_no int, line string")
    return header.unionByName(body)


def write_csv_export(green: DataFrame, path: str) -> None:
    (
        green.where(F.col("area_km2") > 0)
        .select("arrondissement", "area_km2")
        .orderBy("arrondissement")
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .csv(path)
    )
