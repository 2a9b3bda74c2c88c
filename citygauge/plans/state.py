"""Current-state tables kept by merging new rows into hash buckets.

The state holds one latest row per key, dealt to buckets by a hash of the key.
A merge reads only the buckets that the incoming keys touch, keeps the latest
row per key over old and new rows, and writes new files for just those buckets.
They become the state when the table's pointer is switched
(:mod:`citygauge.plans.versions`), so a merge that stops at any step leaves the
old state whole.

Merging the same rows again, rows in another order, or older rows never changes
newer state.  Batches of a stream carry their number, which is published with
the state they led to: a batch that the stream repeats after a stop is
recognised and skipped.  The number of buckets follows the number of rows, so
every bucket stays small enough for one task.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citygauge.operators.tables import latest_per_key
from citygauge.plans.versions import ConcurrentWrite, Snapshot, Table, TableStore

BUCKET = "bucket"
STATE = "state"
# Rows a bucket may hold on average before the table is dealt to more buckets.
ROWS_PER_BUCKET = 2_000_000


def buckets_for(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """A power of two, so that growth deals all rows anew only at each doubling."""
    buckets = 8
    while buckets * rows_per_bucket < rows:
        buckets *= 2
    return buckets


def merge_latest(
    spark: SparkSession, incoming: DataFrame, key: str, order_col: str, location: str,
    batch: tuple[str, int] | None = None, rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Merge rows into the state under ``location`` and return the state.

    ``batch`` names the stream and the number of its batch, if the rows are one.
    When another job changes the state meanwhile, the merge starts again from
    the new one.
    """
    store = TableStore(spark, location)

    def merge(before: Snapshot) -> Table:
        old = before.tables.get(STATE)
        done = dict(old.note["batches"]) if old else {}
        if batch is not None:
            if done.get(batch[0], -1) >= batch[1]:
                return old
            done[batch[0]] = batch[1]
        merged = _merged(store, old, incoming, key, order_col, rows_per_bucket)
        merged = replace(merged, note=merged.note | {"batches": done})
        try:
            store.publish({STATE: merged}, since=before)
        except ConcurrentWrite:
            store.give_up(replace(merged, folders=sorted(set(merged.folders) - set(old.folders if old else []))))
            raise
        return merged

    return store.read(store.update(merge))


def read_state(spark: SparkSession, location: str) -> DataFrame | None:
    return TableStore(spark, location).read(STATE)


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _merged(
    store: TableStore, old: Table | None, incoming: DataFrame, key: str, order_col: str, rows_per_bucket: int
) -> Table:
    held = store.read(old) if old else None
    rows = incoming.count() + (held.count() if old else 0)
    if old and old.note["buckets"] >= buckets_for(rows, rows_per_bucket):
        buckets = old.note["buckets"]
        touched = {r[0] for r in incoming.select(_bucket(key, buckets)).distinct().collect()}
        kept = [folder for folder in old.folders if _number(folder) not in touched]
        open_folders = [folder for folder in old.folders if _number(folder) in touched]
        held = store.read(replace(old, folders=open_folders))
    else:
        buckets, touched, kept = buckets_for(rows, rows_per_bucket), None, []
    if touched is not None and not touched:
        return old
    both = incoming if held is None else held.unionByName(incoming)
    latest = latest_per_key(both, key, order_col).select(*incoming.columns).withColumn(BUCKET, _bucket(key, buckets))
    dealt = latest.repartition(len(touched) if touched is not None else buckets, BUCKET)
    written = store.write(dealt, partition_by=(BUCKET,))
    return Table(
        kept + store.subfolders(written), incoming.schema.json(), note={"buckets": buckets}
    )


def _number(folder: str) -> int:
    return int(folder.rsplit("=", 1)[1])
