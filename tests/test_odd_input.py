"""Input that is rare but must not give wrong values or end an executor."""

from pyspark.sql import functions as F

from citygauge.functions import geometry as G
from citygauge.operators.spatial import shape_bands
from citygauge.plans.publish import Outputs, reload_with_drift
from citygauge.sources.exports import clean_cell, split_cells


def one(spark, text, expression):
    return spark.createDataFrame([(text,)], "t string").select(expression(F.col("t"))).first()[0]


def cells(spark, text):
    return one(spark, text, lambda t: F.transform(split_cells(t), lambda c: clean_cell(c)))


def test_separators_inside_quotes_do_not_split(spark):
    assert cells(spark, 'x"a;b"y;z') == ['x"a;b"y', "z"]
    assert cells(spark, '"a;""b""";c;') == ['a;"b"', "c", None]
    assert cells(spark, 'never"closed;c') == ['never"closed', "c"]


def test_very_many_quotes_and_parts(spark):
    assert cells(spark, '"' + '""' * 50_000 + '"') == ['"' * 50_000]
    part = "((0 0, 1 0, 1 1, 0 0))"
    text = "MULTIPOLYGON (" + ", ".join([part] * 50_000) + ")"
    assert one(spark, text, lambda t: F.size(G.geometry_from_wkt(t))) == 50_000


def test_text_after_a_json_value(spark):
    ring = "[[1,2],[3,4],[5,7]]"
    for rings in ("parts", "geojson"):
        good = ring if rings == "parts" else f"[{ring}]"
        df = spark.createDataFrame([(good,), (good + " xyz",), (good + good,)], "t string")
        found = [r.g is not None for r in G.with_geometry(df, "t", "g", rings).collect()]
        assert found == [True, False, False]


def test_stray_boundary_point(spark):
    shape = [[[(2.0, 48.0), (2.1, 48.0), (2.1, 4886000.0), (2.0, 48.1)]]]
    df = spark.createDataFrame([(1, shape)], "k int, g array<array<array<struct<x:double,y:double>>>>")
    assert shape_bands(df, "k", "g").count() < 50_000


def test_loading_twice_keeps_one_row_per_key(spark, tmp_path):
    out = Outputs(str(tmp_path), str(tmp_path))
    first = spark.createDataFrame([(1, 10), (2, 20)], "k int, v int")
    second = spark.createDataFrame([(2, 21), (3, 30)], "k int, v int")
    for df in (first, second, second):
        reload_with_drift(spark, df, "loaded", "k", out)
    assert sorted(map(tuple, out.store(spark).read("loaded").collect())) == [(1, 10), (2, 21), (3, 30)]


def test_stream_state_has_one_place_in_every_application(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = Outputs.for_session(spark).checkpoint_root
    assert root == f"{configured}/citygauge" if configured else root.endswith("/_checkpoints")
