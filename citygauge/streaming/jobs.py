"""Restartable streaming jobs.

Each job reads its raw table as a file stream, keeps its progress (and, for
aggregations, its running state) in a checkpoint, and writes a results table.
Stopping a job and starting it again with the same checkpoint resumes after
the last committed micro-batch: committed input is neither lost nor counted
twice.

Aggregating jobs run in ``complete`` mode: the running totals live in the
state store, and each micro-batch replaces the small results table with the
full, densified totals through ``foreachBatch``.  The new files become the
table in one step, so readers always find a whole one, and a batch repeated
after a stop replaces it with the same content.  Landing
jobs append to a file sink, whose commit log makes them exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citygauge.functions import geometry as G
from citygauge.functions import keys as K
from citygauge.plans import transforms as T
from citygauge.plans.publish import read_if_exists
from citygauge.plans.state import merge_latest, read_state
from citygauge.plans.versions import Table, TableStore
from citygauge.sources import pages as P
from citygauge.sources.raw import SCHEMAS

KEY = "arrondissement"
RESULTS = "results"
# Optional cap on files per micro-batch, so a large backlog is drained in
# bounded batches rather than one.
MAX_FILES_CONF = "spark.citygauge.stream.maxFilesPerTrigger"


@dataclass(frozen=True)
class StreamPaths:
    """Checkpoint and results locations of one streaming job."""

    base: str

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/checkpoint"

    @property
    def results(self) -> str:
        return f"{self.base}/results"


def read_stream(spark: SparkSession, source_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of one raw table from a landing directory.

    The path is the glob ``<source_dir>/<table>*.parquet``: it matches a
    table landed as one file, as a folder of part files, or in numbered
    pieces, and it is listed again on every trigger so new pieces are picked
    up.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    max_files = max_files or spark.conf.get(MAX_FILES_CONF, None)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(f"{source_dir.rstrip('/')}/{table}*.parquet")


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input, surfacing errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# --------------------------------------------------------------------------
# Aggregating streams
# --------------------------------------------------------------------------

def _complete_to_table(
    agg: DataFrame, paths: StreamPaths, finish: Callable[[DataFrame], DataFrame], name: str
) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(agg.sparkSession, paths.results)
        store.publish({RESULTS: store.write(finish(batch))})

    return (
        agg.writeStream.queryName(name)
        .outputMode("complete")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )


def _results_or(spark: SparkSession, paths: StreamPaths, empty: Callable[[], DataFrame]) -> DataFrame:
    df = TableStore(spark, paths.results).read(RESULTS)
    return empty() if df is None else df


def _counts_by_cleaned_key(counts: DataFrame, clean, name: str) -> DataFrame:
    """Running counts per raw value -> counts per cleaned district key."""
    keyed = counts.select(clean(F.col("__raw")).alias(KEY), "__n").where(F.col(KEY).isNotNull())
    return keyed.groupBy(KEY).agg(F.sum("__n").cast("long").alias(name))


def tree_counts_stream(spark: SparkSession, source_dir: str, districts: DataFrame, paths: StreamPaths) -> DataFrame:
    """Per-district tree counts kept current while tree rows arrive.

    The running state is a count per distinct raw label (a few dozen rows,
    whatever the volume); labels are cleaned to keys when results are written.
    """
    trees = read_stream(spark, source_dir, "tree_records")
    agg = trees.groupBy(F.col("arrondissement").alias("__raw")).agg(F.count(F.lit(1)).alias("__n"))

    def finish(counts: DataFrame) -> DataFrame:
        keyed = _counts_by_cleaned_key(counts, K.key_from_label, "tree_count")
        return T.density_from_counts(spark, keyed, districts)

    run_to_completion(_complete_to_table(agg, paths, finish, "tree_counts_stream"))
    return _results_or(spark, paths, lambda: finish(spark.createDataFrame([], "__raw string, __n bigint")))


def cooling_counts_stream(spark: SparkSession, source_dir: str, paths: StreamPaths) -> DataFrame:
    """Per-district cooling-site counts kept current while records arrive.

    The running state is a count per distinct raw district value.
    """
    cooling = read_stream(spark, source_dir, "cooling_site_records")
    agg = cooling.groupBy(F.col("fields.arrondissement").alias("__raw")).agg(F.count(F.lit(1)).alias("__n"))

    def finish(counts: DataFrame) -> DataFrame:
        keyed = _counts_by_cleaned_key(counts, K.key_lenient, "cooling_space_count")
        dense = K.district_domain(spark, KEY).join(F.broadcast(keyed), on=KEY, how="left")
        return dense.select(KEY, F.coalesce("cooling_space_count", F.lit(0)).cast("long").alias("cooling_space_count"))

    run_to_completion(_complete_to_table(agg, paths, finish, "cooling_counts_stream"))
    return _results_or(spark, paths, lambda: finish(spark.createDataFrame([], "__raw string, __n bigint")))


def green_area_stream(spark: SparkSession, source_dir: str, paths: StreamPaths) -> DataFrame:
    """Per-district green area kept current while green-space records arrive."""
    green = read_stream(spark, source_dir, "green_space_records")
    keyed = green.select(
        K.key_from_prefix(F.col("fields.adresse_codepostal")).alias(KEY),
        F.col("fields.geom.coordinates").alias("coordinates"),
    ).where(F.col(KEY).isNotNull())
    parsed = G.with_geometry(keyed, "coordinates", "geometry")
    agg = parsed.groupBy(KEY).agg(F.sum(G.geometry_area_m2(F.col("geometry"))).alias("area_m2"))

    def finish(sums: DataFrame) -> DataFrame:
        dense = K.district_domain(spark, KEY).join(F.broadcast(sums), on=KEY, how="left")
        area = F.coalesce(F.col("area_m2"), F.lit(0.0)).cast("double")
        return dense.select(KEY, area.alias("area_m2"), (area / F.lit(1e6)).alias("area_km2"))

    run_to_completion(_complete_to_table(agg, paths, finish, "green_area_stream"))
    return _results_or(spark, paths, lambda: finish(spark.createDataFrame([], f"{KEY} string, area_m2 double")))


def tree_state_stream(spark: SparkSession, source_dir: str, paths: StreamPaths) -> DataFrame:
    """Current state per tree id, merged from arriving rows.

    Each micro-batch is merged into the bucketed state table (see
    :mod:`citygauge.plans.state`): only buckets holding the batch's ids are
    rewritten, and the latest row per id wins, so a late, older or repeated
    row never replaces newer state whatever the arrival order.  The stream
    itself keeps no state; its checkpoint records which files are merged, and
    the state records the last batch it holds.
    """
    trees = read_stream(spark, source_dir, "tree_records")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_latest(spark, batch, "idbase", "record_timestamp", paths.results, batch=(paths.checkpoint, batch_id))

    query = (
        trees.writeStream.queryName("tree_state_stream")
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(merge_batch)
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    cols = ["idbase", "arrondissement", "hauteurenm", "stadedeveloppement", "record_timestamp"]
    state = read_state(spark, paths.results)
    return (state if state is not None else spark.createDataFrame([], SCHEMAS["tree_records"])).select(*cols)


# --------------------------------------------------------------------------
# Landing streams
# --------------------------------------------------------------------------

def _append_files(df: DataFrame, paths: StreamPaths, name: str, partition_by: list[str] | None = None) -> StreamingQuery:
    writer = (
        df.writeStream.queryName(name)
        .outputMode("append")
        .format("parquet")
        .option("checkpointLocation", paths.checkpoint)
        .option("path", paths.results)
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start()


P_RECORDS_SCHEMA = (
    "run_id bigint, dataset string, page_id bigint, start_offset bigint, position int, "
    "recordid string, record_timestamp timestamp, fields string"
)


def page_records_stream(spark: SparkSession, source_dir: str, paths: StreamPaths) -> DataFrame:
    """Records of every usable landed page, partitioned by dataset."""
    pages = read_stream(spark, source_dir, "api_pages")
    records = P.page_records(pages)
    run_to_completion(_append_files(records, paths, "page_records_stream", ["dataset"]))
    landed = read_if_exists(spark, paths.results)
    cols = ["run_id", "dataset", "page_id", "start_offset", "position", "recordid", "record_timestamp", "fields"]
    if landed is None:
        return spark.createDataFrame([], P_RECORDS_SCHEMA)
    return landed.select(*cols)


def tree_page_records(records: DataFrame) -> DataFrame:
    """Tree records from pages as typed columns."""
    m = F.from_json(F.col("fields"), "map<string,string>")
    return records.select(
        "page_id",
        "position",
        "recordid",
        "record_timestamp",
        P.whole_number(m["idbase"]).alias("idbase"),
        m["arrondissement"].alias("arrondissement"),
        P.whole_number(m["hauteurenm"]).cast("int").alias("hauteurenm"),
    )


RESUMABLE_SCHEMA = (
    "page_id bigint, position int, recordid string, record_timestamp timestamp, idbase bigint, "
    "arrondissement string, hauteurenm int"
)


def last_batch(spark: SparkSession, paths: StreamPaths) -> int:
    """Number of the last batch that the stream's checkpoint holds as committed, -1 if none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{paths.checkpoint}/commits")
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not files.exists(folder):
        return -1
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return max((int(name) for name in names if name.isdigit()), default=-1)


def is_finished(spark: SparkSession, paths: StreamPaths) -> bool:
    """Whether the landed table is whole: nothing was committed since a run came to its end."""
    finished = TableStore(spark, f"{paths.base}/finished").snapshot().tables.get("run")
    return finished is not None and finished.note["batch"] == last_batch(spark, paths)


def resumable_ingest(spark: SparkSession, source_dir: str, paths: StreamPaths, dataset: str = "trees") -> DataFrame:
    """Land tree records from the page log; a stopped run resumes where it left.

    Progress is the checkpoint's offset and commit logs.  A run that comes to
    its end notes the last batch it committed, and :func:`is_finished` compares
    that note with the checkpoint, so a later run that is stopped half-way
    never passes for a finished one.
    """
    pages = read_stream(spark, source_dir, "api_pages").where(F.col("dataset") == dataset)
    landed = tree_page_records(P.page_records(pages))
    run_to_completion(_append_files(landed, paths, "resumable_ingest"))
    note = Table([], landed.schema.json(), note={"batch": last_batch(spark, paths)})
    TableStore(spark, f"{paths.base}/finished").publish({"run": note})
    out = read_if_exists(spark, paths.results)
    if out is None:
        return spark.createDataFrame([], RESUMABLE_SCHEMA)
    return out.select("page_id", "position", "recordid", "record_timestamp", "idbase", "arrondissement", "hauteurenm")
