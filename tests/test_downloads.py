"""Whole downloads against a made-up portal, raw CSV files and the dashboard's published tables."""

from __future__ import annotations

import os

import pytest

from citygauge import jobs
from citygauge.plans import dashboard as D
from citygauge.plans.publish import Outputs
from citygauge.plans.versions import TableStore
from citygauge.sources import files
from citygauge.sources.raw import SCHEMAS
from tests.compare import assert_same_rows

PORTAL = "tests.fake_portal:{}"


def test_csv_columns_are_matched_by_name(spark, scratch_dir):
    # Made-up file: columns in another order, one more column, a quoted line break and separators.
    path = os.path.join(scratch_dir, "air.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('note,fields.c_ar,fields.l_aroff,recordid\n"a ""b"", c",3,"Île\nd\'été, nord",r1\n,,"",r2\n')
    got = files.read_raw_csv(spark, path, SCHEMAS["district_records"], ["fields.c_ar"]).select("recordid", "fields.c_ar", "fields.l_aroff")
    assert_same_rows(got.collect(), [("r1", 3, "Île\nd'été, nord"), ("r2", None, None)])
    with pytest.raises(files.MissingColumns, match="fields.surface"):
        files.read_raw_csv(spark, path, SCHEMAS["district_records"], ["fields.c_ar", "fields.surface"])


def test_dashboard_reads_published_tables_only(spark, root):
    data = f"{root}/sf0.001"
    got = jobs.published_dashboard(spark, data)
    read = got.inputFiles()
    location = Outputs.for_session(spark, scope=data).store(spark).location
    assert read and all(location in path for path in read)
    rows = {(r.panel, r.item): (r.x, r.y, r.text) for r in got.collect()}
    kpis = jobs.dashboard_kpis(spark, data).first().asDict()
    for name, value in kpis.items():
        x, y, text = rows["stats", name]
        assert x is None and (text == value if isinstance(value, str) else y == pytest.approx(value))
    for panel, job, y in (
        ("green_spaces", jobs.green_series, "area_km2"), ("tree_density_vs_green_spaces", jobs.density_vs_green, "tree_density"),
    ):
        assert {k[1]: v[1] for k, v in rows.items() if k[0] == panel} == pytest.approx({r.arrondissement: r[y] for r in job(spark, data).collect()})
    trend = {k[1]: v[1] for k, v in rows.items() if k[0] == "air_quality_trend"}
    assert trend == {str(r.year): r.avg_code_qual for r in jobs.air_quality(spark, data).collect()}


def test_dashboard_of_an_empty_store(spark, scratch_dir):
    rows = [tuple(r) for r in D.dashboard(D.published(TableStore(spark, scratch_dir))).collect()]
    assert sorted(rows, key=str) == sorted([
        ("stats", "avg_air_quality", None, 0.0, None), ("stats", "total_green_area", None, 0.0, None),
        ("stats", "avg_tree_density", None, 0.0, None), ("stats", "max_cooling_spaces_arr", None, None, "N/A"),
        ("stats", "avg_area_km2", None, 0.0, None),
    ], key=str)
