"""Column functions on small hand-built rows, including odd ones."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from citygauge.functions import geometry as G
from citygauge.functions import keys as K
from citygauge.functions import measures as M

RING_A = [[2.35, 48.85], [2.351, 48.85], [2.351, 48.851], [2.35, 48.851]]
RING_B = [[2.3502, 48.8502], [2.3504, 48.8502], [2.3504, 48.8504], [2.3502, 48.8504]]
AREA_A = 8159.7047
AREA_B = 326.3894


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_label_key(spark):
    cases = {
        "PARIS 1ER ARRDT": "75001", "PARIS 20E ARRDT": "75020", "PARIS 21E ARRDT": None, "paris 5e arrdt": None,
        "BOIS DE VINCENNES": None, "7": "75007", "07": "75007", "007": None, "75017": None, " PARIS 3E ARRDT": None,
        "PARIS 12E ARRDT": None, "": None, None: None, "0": None,
    }
    assert one_col(spark, list(cases), K.key_from_label) == list(cases.values())


def test_prefix_key(spark):
    cases = {"75017": "75017", "75017.0": "75017", "750123": "75012", " 75012": None, "75116": None, "75000": None,
             "75021": None, "": None, None: None, "7501": None}
    assert one_col(spark, list(cases), K.key_from_prefix) == list(cases.values())


def test_lenient_key(spark):
    cases = {
        "75017": "75017", "75017.0": "75017", "75017.9": "75017", " 75017 ": "75017", "\t75017": "75017",
        "7.5017e4": "75017", "750123": "75012", "7501": None, "inf": None, "17": None, "75116": None,
        "unknown": None, "": None, None: None, "75000": None, "75021": None, "nan": None, "-75017": None,
        "75020.99": "75020", "1e400": None,
    }
    assert one_col(spark, list(cases), K.key_lenient) == list(cases.values())


def test_number_key(spark):
    assert one_col(spark, [7, 12, None, 123], K.key_from_number, "int") == ["75007", "75012", None, "750123"]


def test_title_case(spark):
    cases = {"île-aux-saules": "Île-Aux-Saules", "berges-de-l'écluse": "Berges-De-L'Écluse",
             "halles d'ambre": "Halles D'Ambre", "ABC def": "Abc Def", "": "", None: None, "x2y": "X2Y"}
    assert one_col(spark, list(cases), M.title_case) == list(cases.values())


def test_air_index_and_band(spark):
    rows = [(None,) * 6, (2, 1, 0, 0, 0, 0), (0, 1, 0, 0, 0, 0), (0, 0, 0, 1, 0, 0), (0, 0, 0, 0, 1, None),
            (5, 281, 55, 24, 0, 0), (3, 253, 64, 43, 1, 0), (5, 281, 51, 25, 2, 0)]
    names = list(M.AIR_WEIGHTS)
    df = spark.createDataFrame(rows, ", ".join(f"{n} int" for n in names))
    idx = M.air_index({n: F.col(n) for n in names})
    got = df.select(idx.alias("i"), M.air_band(idx).alias("b")).collect()
    assert [r.b for r in got] == ["Inconnu", "Bon", "Moyen", "Dégradé", "Mauvais", "Dégradé", "Dégradé", "Dégradé"]
    assert got[0].i is None
    assert [r.i for r in got[1:5]] == [2.0, 3.0, 4.0, 5.0]
    assert got[5].i == pytest.approx(3.195890410958904, rel=1e-15)
    assert got[6].i == pytest.approx(3.287087912087912, rel=1e-15)
    assert got[7].i == pytest.approx(3.1991758241758244, rel=1e-15)


def test_projection_control_points(spark):
    df = spark.createDataFrame([(3.0, 46.5), (2.35, 48.85)], "lon double, lat double")
    got = df.select(G.LAMBERT_93.project(F.col("lon"), F.col("lat")).alias("p")).collect()
    assert got[0].p.x == pytest.approx(700000, abs=1e-3) and got[0].p.y == pytest.approx(6600000, abs=1e-3)
    assert got[1].p.x == pytest.approx(652301.565, abs=1e-3) and got[1].p.y == pytest.approx(6861302.726, abs=1e-3)


def areas(spark, texts, rings="parts"):
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    parsed = G.with_geometry(df, "c", "g", rings=rings)
    return [(r.k, r.a) for r in parsed.select(G.geometry_kind(F.col("g")).alias("k"),
                                               G.geometry_area_m2(F.col("g")).alias("a")).collect()]


def test_ring_shapes_parts_rule(spark):
    a_closed = RING_A + [RING_A[0]]
    texts = [json.dumps(RING_A), json.dumps([RING_A]), json.dumps(list(reversed(a_closed))),
             json.dumps([RING_A, RING_B]), json.dumps([[RING_A]]), json.dumps([RING_A, [[2.3, 48.8], [2.31, 48.8]]]),
             json.dumps([RING_A, 5]), json.dumps([[2.3, 48.8, 1.0], [2.31, 48.8, 1.0], [2.31, 48.81, 1.0]]),
             '[["2.3","48.8"],[2.31,48.8],[2.31,48.81]]', "[[2.3,48.8],[2.3,48.8],[2.31,48.81]]",
             "[]", "{}", "not json", None, "[[true,1],[2,3],[4,5]]", "[[2.3,48.8],[2.31,48.8],[2.31," ]
    got = areas(spark, texts)
    for k, a in got[:3]:
        assert k == "Polygon" and a == pytest.approx(AREA_A, abs=1e-3)
    assert got[3][0] == "MultiPolygon" and got[3][1] == pytest.approx(AREA_A + AREA_B, abs=2e-3)
    assert got[4] == (None, None)
    assert got[5][0] == "Polygon" and got[5][1] == pytest.approx(AREA_A, abs=1e-3)
    assert all(g == (None, None) for g in got[6:])


def test_ring_shapes_geojson_rule(spark):
    texts = [json.dumps(RING_A), json.dumps([RING_A]), json.dumps([RING_A, RING_B]), json.dumps([[RING_A]]),
             json.dumps([[RING_A], [RING_B]]), json.dumps([RING_A, 5]), json.dumps([[[[2.3, 48.8]]], [RING_A]]),
             json.dumps([[RING_A], 5])]
    got = areas(spark, texts, rings="geojson")
    assert got[0][1] == pytest.approx(AREA_A, abs=1e-3) and got[1][1] == pytest.approx(AREA_A, abs=1e-3)
    assert got[2][0] == "Polygon" and got[2][1] == pytest.approx(AREA_A - AREA_B, abs=2e-3)
    assert got[3][1] == pytest.approx(AREA_A, abs=1e-3)
    assert got[4][0] == "MultiPolygon" and got[4][1] == pytest.approx(AREA_A + AREA_B, abs=2e-3)
    assert got[5] == (None, None)
    # An invalid exterior voids only its own polygon.
    assert got[6][0] == "Polygon" and got[6][1] == pytest.approx(AREA_A, abs=1e-3)
    assert got[7] == (None, None)


def test_area_ignores_direction_start_and_closure(spark):
    base = RING_A
    variants = [base, base[1:] + base[:1], list(reversed(base)), base + [base[0]]]
    got = areas(spark, [json.dumps(v) for v in variants])
    assert all(a == pytest.approx(got[0][1], rel=1e-9) for _, a in got)


def test_wkt_round_trip_and_normalize(spark):
    texts = ["POLYGON ((0 0, 1 0, 1 1, 0 0))", '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1]]]}',
             "0 0, 1 0, 1 1", "POINT (1 2)", None, "garbage", "0 0, 1 0",
             "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5)))",
             "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 1))",
             '{"type":"Polygon","coordinates":[[[0,0],[4,0],[4,4],[0,4]],[[1,1],[2,1],[2,2]]]}',
             '{"type":"LineString","coordinates":[[0,0],[1,1]]}', "POLYGON ((0 0, 1e-4 0, 1 1.5, 0 0))"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.w for r in G.with_normalized_wkt(df, "t", "w").select("w").collect()]
    tri = "POLYGON ((0 0, 1 0, 1 1, 0 0))"
    assert got[:3] == [tri, tri, tri]
    assert got[3:7] == [None, None, None, None]
    assert got[7] == "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5)))"
    assert got[8] == "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 1))"
    assert got[9] == got[8]
    assert got[10] is None
    assert [float(x) for x in got[11].replace("POLYGON ((", "").replace("))", "").replace(",", " ").split()] == [
        0, 0, 1e-4, 0, 1, 1.5, 0, 0]


def test_point_in_ring(spark):
    square = [{"x": 0.0, "y": 0.0}, {"x": 2.0, "y": 0.0}, {"x": 2.0, "y": 2.0}, {"x": 0.0, "y": 2.0}]
    pts = [(1.0, 1.0, True), (2.0, 1.0, True), (0.0, 0.0, True), (3.0, 1.0, False), (1.0, 2.0, True),
           (-0.1, 1.0, False), (1.0, 2.0000001, False)]
    df = spark.createDataFrame([(x, y) for x, y, _ in pts], "x double, y double").withColumn(
        "ring", F.lit(None).cast(G.RING_TYPE)
    )
    ring = F.array(*[F.struct(F.lit(p["x"]).alias("x"), F.lit(p["y"]).alias("y")) for p in square])
    got = [r[0] for r in df.select(G.point_in_ring(F.col("x"), F.col("y"), ring)).collect()]
    assert got == [e for _, _, e in pts]


def test_fixed_decimals(spark):
    got = one_col(spark, [3.2274, 0.0, 1597.169487, 12.0], lambda c: M.fixed_decimals(c, 2), "double")
    assert got == ["3.23", "0.00", "1597.17", "12.00"]
    assert math.isclose(float(got[2]), 1597.17)


def test_label_key_rejects_final_line_breaks(spark):
    labels = ["7\n", "12\r", "PARIS 12E ARRDT\n", "7\r\n", "7"]
    assert one_col(spark, labels, K.key_from_label) == [None, None, None, None, "75007"]
