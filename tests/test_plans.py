"""Plan checks: every job stays inside the JVM (no Python UDF in any plan),
joins only on keys (no pair-producing joins), and the flagship scan reads
only the column it needs."""

from __future__ import annotations

import pytest

from citygauge import jobs
from citygauge.plans import transforms as T
from citygauge.sources.raw import RawTables

# Jobs that return their lazy plan (the others write and return a reader).
LAZY_JOBS = [
    "green_area_geojson", "green_space_areas", "tree_density_distinct", "tree_label_keys", "green_postcode_keys",
    "cooling_postcode_keys", "district_keys", "cleaning_audit", "label_key_audit", "postcode_key_audit",
    "duplicate_key_audit", "green_ring_audit", "district_points_l93", "district_boundary_area",
    "tree_counts_by_location", "label_vs_location_mismatch", "geom_normalize", "flatten_records",
    "page_completeness", "page_gaps", "ingest_reconcile", "bulk_export_scan", "append_pages", "cooling_landing",
    "dashboard_kpis", "kpi_format", "green_series", "density_vs_green", "cooling_series", "air_trend",
    "top_cooling_district", "preview_rows", "district_indicator_panel", "indicator_rankings",
    "approx_tree_counts", "green_area_quantiles", "green_density_correlation", "cooling_density_correlation",
    "air_index_forecast",
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_or_pair_joins_in_plan(spark, root, name):
    plan = physical(getattr(jobs, name)(spark, f"{root}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan, name
    # Every join is an equi-join: no cartesian product or nested-loop join.
    for marker in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan, name


def test_transforms_stay_in_jvm_and_prune_columns(spark, root):
    raw = RawTables(spark, f"{root}/sf0.001")
    plans = {
        "tree_density": physical(T.tree_density(raw.trees(), raw.districts())),
        "green_area": physical(T.green_area(raw.green())),
        "air_quality": physical(T.air_quality(raw.air())),
        "cooling_counts": physical(T.cooling_counts(raw.cooling())),
        "district_dimension": physical(T.district_dimension(raw.districts())),
    }
    for name, plan in plans.items():
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
    # The tree scan reads only the label column.
    assert "ReadSchema: struct<arrondissement:string>" in plans["tree_density"]
    # District counts are shuffled once, as a partial then final aggregate.
    assert "partial_count" in plans["tree_density"]
