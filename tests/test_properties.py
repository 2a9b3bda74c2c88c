"""Property checks on generated input: key rules and ring geometry.

Each example is a whole batch of generated values checked in one Spark job.
"""

from __future__ import annotations

import json
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from citygauge.functions import geometry as G
from citygauge.functions import keys as K
from citygauge.functions import measures as M
from tests import rules as ref

# CITYGAUGE_EXAMPLES raises the number of generated batches for a deeper run.
SETTINGS = settings(max_examples=int(os.environ.get("CITYGAUGE_EXAMPLES", "15")), deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# Fragments that the key rules react to, mixed with arbitrary text.
FRAGMENTS = ["PARIS ", "E ARRDT", "ER ARRDT", "750", "7", "1", "2", "0", "20", "21", " ", "\t", ".", "e", "E", "+",
             "-", "inf", "nan", "paris", "x", " ", "5"]
labels = st.one_of(
    st.none(),
    st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join),
    st.text(max_size=8),
    st.integers(min_value=-100, max_value=80000).map(str),
    st.floats(allow_nan=False, allow_infinity=False, width=64).map(repr),
)


def run_keys(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


@SETTINGS
@given(values=st.lists(labels, min_size=1, max_size=60))
def test_label_key_matches_rule(spark, values):
    assert run_keys(spark, values, K.key_from_label) == [ref.label_key(v) for v in values]


@SETTINGS
@given(values=st.lists(labels, min_size=1, max_size=60))
def test_prefix_key_matches_rule(spark, values):
    assert run_keys(spark, values, K.key_from_prefix) == [ref.prefix_key(v) for v in values]


@SETTINGS
@given(values=st.lists(labels, min_size=1, max_size=60))
def test_lenient_key_matches_rule(spark, values):
    assert run_keys(spark, values, K.key_lenient) == [ref.lenient_key(v) for v in values]


coord = st.floats(min_value=2.2, max_value=2.5, allow_nan=False)
lat = st.floats(min_value=48.8, max_value=48.9, allow_nan=False)
point = st.one_of(
    st.tuples(coord, lat).map(list),
    st.just([2.3, 48.8]),
    st.just(["2.3", 48.8]),
    st.just([2.3, 48.8, 1.0]),
    st.just([True, 48.8]),
)
ring = st.lists(point, max_size=6)
shape = st.one_of(ring, st.lists(ring, max_size=3), st.lists(st.lists(ring, max_size=2), max_size=2),
                  st.lists(st.one_of(ring, st.integers()), max_size=3))


@SETTINGS
@given(shapes=st.lists(shape, min_size=1, max_size=25))
def test_parts_and_geojson_areas_match_rule(spark, shapes):
    texts = [json.dumps(s) for s in shapes]
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    for rule, expect in (("parts", ref.parts_geometry), ("geojson", ref.geojson_geometry)):
        got = [r[0] for r in G.with_geometry(df, "c", "g", rings=rule)
               .select(G.geometry_area_m2(F.col("g"))).collect()]
        for text, g in zip(texts, got):
            e = ref.area_m2(expect(text))
            assert (g is None) == (e is None), (rule, text)
            if e is not None:
                assert abs(g - e) <= 1e-6 * max(1.0, abs(e)), (rule, text)


# Export cells: plain text, text needing quotes, padding and empty cells.
cell_text = st.text(alphabet=st.sampled_from(list('ab ;"xé1,')), max_size=8)


@st.composite
def export_line(draw):
    cells = draw(st.lists(cell_text, min_size=1, max_size=5))
    parts = []
    for c in cells:
        quoted = ";" in c or '"' in c or draw(st.booleans())
        text = '"' + c.replace('"', '""') + '"' if quoted else c.strip()
        pad = " " * draw(st.integers(0, 2))
        parts.append(pad + text + pad)
    return ";".join(parts) + draw(st.sampled_from(["", "\r"]))


@SETTINGS
@given(lines=st.lists(export_line(), min_size=1, max_size=30))
def test_export_cells_match_rule(spark, lines):
    from citygauge.sources import exports as X

    df = spark.createDataFrame([(ln,) for ln in lines], "line string")
    got = [r[0] for r in df.select(
        F.transform(X.split_cells(X.strip_cr(F.col("line"))), lambda c: X.clean_cell(c))
    ).collect()]
    expected = [[ref.clean_cell(c) for c in ref.split_line(ln[:-1] if ln.endswith("\r") else ln)] for ln in lines]
    assert got == expected


num = st.one_of(
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False),
    st.integers(min_value=-1000, max_value=1000).map(float),
    st.sampled_from([1e-4, -2.5e-7, 0.0, 123456.789]),
)
wkt_ring = st.lists(st.tuples(num, num), min_size=3, max_size=6)
wkt_geometry = st.lists(st.lists(wkt_ring, min_size=1, max_size=3), min_size=1, max_size=3)


@SETTINGS
@given(geoms=st.lists(wkt_geometry, min_size=1, max_size=15), pad=st.sampled_from(["", " ", "  "]))
def test_wkt_round_trip(spark, geoms, pad):
    """Geometry -> WKT -> geometry keeps every number, ring and polygon."""
    rows = [([[[{"x": x, "y": y} for x, y in r] for r in poly] for poly in g],) for g in geoms]
    df = spark.createDataFrame(rows, f"g {G.GEOMETRY_TYPE}")
    text = G.geometry_to_wkt(F.col("g"))
    spaced = F.regexp_replace(F.regexp_replace(text, ",", pad + "," + pad), r"\(", "(" + pad)
    back = df.select(G.geometry_from_wkt(spaced).alias("b"), "g").collect()
    for b, g in back:
        assert b is not None
        closed = [[ref.closed([[p["x"], p["y"]] for p in r]) for r in poly] for poly in g]
        got = [[[[p["x"], p["y"]] for p in r] for r in poly] for poly in b]
        assert got == closed


name_text = st.text(alphabet=st.sampled_from(list("aéÎöß-' 2xZçœΣσ") + ["\u0301"]), max_size=12)


@SETTINGS
@given(names=st.lists(name_text, min_size=1, max_size=40))
def test_title_case_matches_rule(spark, names):
    assert run_keys(spark, names, M.title_case) == [ref.title(n) for n in names]
