"""Streams stopped and restarted over files that land in several steps.

Each table is split into parts; the first run sees only some of them, later
runs resume from the same checkpoint after more parts land.  The final
results must equal the batch jobs over the whole table: nothing lost,
nothing counted twice, whatever the arrival order.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from citygauge import jobs
from citygauge.plans import transforms as T
from citygauge.sources.raw import RawTables
from citygauge.streaming import jobs as S
from tests.compare import assert_same_rows


def split_table(src_dir: str, name: str, parts: int, out_dir: str, reverse: bool = False) -> list[str]:
    table = pq.read_table(f"{src_dir}/{name}.parquet")
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        p = os.path.join(out_dir, f"{name}_{i:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), p)
        paths.append(p)
    return list(reversed(paths)) if reverse else paths


@pytest.fixture
def dirs():
    base = tempfile.mkdtemp(prefix="citygauge-stream-")
    parts, landing = os.path.join(base, "parts"), os.path.join(base, "landing")
    os.makedirs(parts)
    os.makedirs(landing)
    return base, parts, landing


def land(paths, landing):
    for p in paths:
        shutil.copy(p, landing)


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_tree_counts_resume(spark, root, dirs, dataset):
    base, parts_dir, landing = dirs
    data = f"{root}/{dataset}"
    parts = split_table(data, "tree_records", 4, parts_dir)
    districts = RawTables(spark, data).districts()
    paths = S.StreamPaths(os.path.join(base, "stream"))
    land(parts[:1], landing)
    first = rows(S.tree_counts_stream(spark, landing, districts, paths))
    assert sum(r[1] for r in first) < sum(r[1] for r in rows(jobs.tree_density(spark, data))) or len(parts) == 1
    land(parts[1:3], landing)
    S.tree_counts_stream(spark, landing, districts, paths)
    # A run with nothing new changes nothing.
    S.tree_counts_stream(spark, landing, districts, paths)
    land(parts[3:], landing)
    final = rows(S.tree_counts_stream(spark, landing, districts, paths))
    assert_same_rows(final, rows(jobs.tree_density(spark, data)))


def test_cooling_and_green_resume(spark, root, dirs):
    base, parts_dir, landing = dirs
    data = f"{root}/odd"
    cparts = split_table(data, "cooling_site_records", 3, parts_dir)
    gparts = split_table(data, "green_space_records", 3, parts_dir)
    cpaths = S.StreamPaths(os.path.join(base, "cooling"))
    gpaths = S.StreamPaths(os.path.join(base, "green"))
    for i in range(3):
        land([cparts[i], gparts[i]], landing)
        cool = rows(S.cooling_counts_stream(spark, landing, cpaths))
        green = rows(S.green_area_stream(spark, landing, gpaths))
    assert_same_rows(cool, rows(jobs.cooling_counts(spark, data)))
    assert_same_rows(green, rows(jobs.green_area(spark, data)))


def test_tree_state_any_arrival_order(spark, root, dirs):
    base, parts_dir, landing = dirs
    data = f"{root}/odd"
    parts = split_table(data, "tree_records", 3, parts_dir, reverse=True)
    paths = S.StreamPaths(os.path.join(base, "state"))
    for p in parts:
        land([p], landing)
        state = rows(S.tree_state_stream(spark, landing, paths))
    # Landing an old part again under a new name: repeats never replace newer state.
    shutil.copy(parts[0], os.path.join(landing, "tree_records_again.parquet"))
    again = rows(S.tree_state_stream(spark, landing, paths))
    expected = T.tree_current_state(RawTables(spark, data).trees()).select(
        "idbase", "arrondissement", "hauteurenm", "stadedeveloppement", "record_timestamp"
    )
    assert_same_rows(state, rows(expected))
    assert_same_rows(again, rows(expected))


def test_page_streams_resume(spark, root, dirs):
    base, parts_dir, landing = dirs
    data = f"{root}/sf0.01"
    parts = split_table(data, "api_pages", 3, parts_dir)
    rec_paths = S.StreamPaths(os.path.join(base, "records"))
    tree_paths = S.StreamPaths(os.path.join(base, "trees"))
    for p in parts:
        land([p], landing)
        recs = rows(S.page_records_stream(spark, landing, rec_paths))
        trees = rows(S.resumable_ingest(spark, landing, tree_paths))
    assert_same_rows(recs, rows(jobs.paged_scan(spark, data)))
    batch_trees = S.tree_page_records(
        jobs.paged_scan(spark, data).where("dataset = 'trees'")
    )
    assert_same_rows(trees, rows(batch_trees))
    assert S.is_finished(spark, tree_paths)
    # A later run that commits a batch and is then stopped leaves the table unfinished.
    last = S.last_batch(spark, tree_paths)
    commits = os.path.join(tree_paths.checkpoint, "commits")
    shutil.copy(os.path.join(commits, str(last)), os.path.join(commits, str(last + 1)))
    assert not S.is_finished(spark, tree_paths)


def test_backlog_in_bounded_batches(spark, root, dirs):
    base, parts_dir, landing = dirs
    data = f"{root}/odd"
    parts = split_table(data, "tree_records", 5, parts_dir)
    land(parts, landing)
    spark.conf.set("spark.citygauge.stream.maxFilesPerTrigger", "2")
    try:
        paths = S.StreamPaths(os.path.join(base, "state"))
        state = rows(S.tree_state_stream(spark, landing, paths))
    finally:
        spark.conf.unset("spark.citygauge.stream.maxFilesPerTrigger")
    expected = T.tree_current_state(RawTables(spark, data).trees()).select(
        "idbase", "arrondissement", "hauteurenm", "stadedeveloppement", "record_timestamp"
    )
    assert_same_rows(state, rows(expected))
    # Five files at two per batch: three committed micro-batches.
    assert sorted(os.listdir(os.path.join(paths.checkpoint, "commits")))[-1] == "2"
