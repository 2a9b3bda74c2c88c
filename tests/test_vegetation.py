"""Jobs about trees, green spaces and heat, against plain Python versions that compare every pair."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from citygauge import jobs
from citygauge.operators.grid import nearest_distance, shapes_holding
from citygauge.plans import vegetation as V
from tests import rules as ref
from tests.compare import assert_same_rows


@pytest.fixture(params=["sf0.001", "odd"])
def data(request, root):
    return f"{root}/{request.param}"


def rows(df):
    return [tuple(r) for r in df.collect()]


def value(v):
    """pandas writes a missing number as NaN."""
    return None if v is None or (isinstance(v, float) and math.isnan(v)) or v != v else v


def points(table, *path):
    for key, cell in zip(table["idbase"] if "idbase" in table else table["recordid"], table[path[0]]):
        point = ref.get(cell, *path[1:]) if path[1:] else cell
        lon, lat = value(ref.get(point, "lon")), value(ref.get(point, "lat"))
        if lon is not None and lat is not None:
            yield key, lon, lat


def test_tree_species_sizes_and_history(spark, data):
    trees = ref.load(data, "tree_records").astype(object)
    species, totals, outliers, dates, states = defaultdict(Counter), Counter(), [], defaultdict(set), set()
    flag = lambda v: None if v is None else "low" if v <= 0 else "high" if v >= 999 else None
    for t in trees.to_dict("records"):
        t = {k: value(v) if not isinstance(v, dict) else v for k, v in t.items()}
        key = ref.label_key(t["arrondissement"])
        if key:
            totals[key] += 1
            if t["genre"] is not None and t["espece"] is not None:
                species[key][t["genre"], t["espece"]] += 1
        girth, height = t["circonferenceencm"], t["hauteurenm"]
        if flag(girth) or flag(height):
            outliers.append((t["idbase"], t["record_timestamp"], girth, height, key, flag(girth), flag(height)))
        dates[t["idbase"]].add(t["record_timestamp"])
        states.add((t["idbase"], t["record_timestamp"], t["arrondissement"], girth, height, t["stadedeveloppement"], t["remarquable"]))
    expected = []
    for key in ref.KEYS:
        best = min(species[key].items(), key=lambda kv: (-kv[1], kv[0]), default=((None, None), 0))
        expected.append((key, *best[0], best[1], totals[key], best[1] / totals[key] if totals[key] else None))
    assert_same_rows(rows(jobs.district_tree_species(spark, data)), expected)
    whole = lambda r: tuple(int(v) if isinstance(v, float) else v for v in r)
    assert_same_rows(rows(jobs.tree_size_outliers(spark, data)), [whole(r) for r in outliers])
    following = {(i, a): b for i, found in dates.items() for a, b in zip(sorted(found), [*sorted(found)[1:], None])}
    history = [whole((i, at, following[i, at], *rest)) for i, at, *rest in states]
    assert_same_rows(rows(jobs.tree_history(spark, data)), history)


def test_cooling_open_hours(spark, data):
    expected = Counter()
    for f in ref.load(data, "cooling_site_records")["fields"]:
        key, status = ref.lenient_key(ref.get(f, "arrondissement")), value(ref.get(f, "ouvert_24h"))
        if key:
            expected[key, re.sub(r"\s+", " ", status).strip().lower() or None if status is not None else None] += 1
    got = rows(jobs.cooling_open_hours(spark, data))
    assert_same_rows(got, [(*k, n) for k, n in expected.items()])


def test_green_space_tree_cover(spark, data):
    trees = set(points(ref.load(data, "tree_records"), "geo_point_2d"))
    green = ref.load(data, "green_space_records")
    shapes = {r: ref.parts_geometry(ref.get(f, "geom", "coordinates")) for r, f in zip(green["recordid"], green["fields"])}
    expected = []
    for recordid, _, key, _, _, area in ref.green_space_areas(green):
        rings = [[(float(p[0]), float(p[1])) for p in poly[0]] for poly in shapes[recordid] or []]
        boxes = [(min(x for x, _ in r), max(x for x, _ in r), min(y for _, y in r), max(y for _, y in r)) for r in rings]
        inside = {
            i for i, x, y in trees
            if any(a <= x <= b and c <= y <= d and ref.point_in_ring(x, y, r) for r, (a, b, c, d) in zip(rings, boxes))
        }
        count = len(inside) if rings else None
        expected.append((recordid, key, area, count, count / (area / 1e6) if area and count is not None else None))
    assert_same_rows(rows(jobs.green_space_tree_cover(spark, data)), expected)


def test_heat_gap_map(spark, data):
    cell = 500  # fewer cells to compare with every site
    counts = defaultdict(set)
    for i, lon, lat in points(ref.load(data, "tree_records"), "geo_point_2d"):
        x, y = ref.project(lon, lat)
        counts[x // cell * cell, y // cell * cell].add(i)
    sites = {ref.project(lon, lat) for _, lon, lat in points(ref.load(data, "cooling_site_records"), "fields", "geo_point_2d")}
    found = {}
    for f in ref.load(data, "district_records")["fields"]:
        key = ref.number_key(ref.get(f, "c_ar"))
        for poly in ref.geojson_geometry(ref.get(f, "geom", "coordinates")) or []:
            rings = [[ref.project(float(p[0]), float(p[1])) for p in ring] for ring in poly]
            xs, ys = [p[0] for p in rings[0]], [p[1] for p in rings[0]]
            for x in range(int(min(xs) // cell * cell), int(max(xs)) + 1, cell):
                for y in range(int(min(ys) // cell * cell), int(max(ys)) + 1, cell):
                    centre = (x + cell / 2, y + cell / 2)
                    if ref.point_in_ring(*centre, rings[0]) and not any(ref.point_in_ring(*centre, hole) for hole in rings[1:]):
                        found[x, y] = min(filter(None, (found.get((x, y)), key)), default=None)
    expected = [
        (x, y, key, len(counts[x, y]), min((math.dist((x + cell / 2, y + cell / 2), s) for s in sites), default=None))
        for (x, y), key in found.items()
    ]
    raw = jobs.RawTables(spark, data)
    assert len(expected) > 100
    assert_same_rows(rows(V.heat_gap_map(raw.trees(), raw.cooling(), raw.districts(), cell)), expected, digits=8)


def test_far_sites_and_shapes_of_all_sizes(spark):
    places = spark.createDataFrame([(0, 10.0, 10.0), (1, 5000.0, 5.0), (2, -90000.0, 3.0)], "id int, x double, y double")
    sites = spark.createDataFrame([(4990.0, 5.0), (4990.0, 5.0), (9000.0, 9000.0)], "x double, y double")
    got = {r.id: r.d for r in nearest_distance(places, sites, ["id"], "d", 200.0).collect()}
    assert got == pytest.approx({0: math.dist((10, 10), (4990, 5)), 1: 10.0, 2: math.dist((-90000, 3), (4990, 5))})
    assert [r.d for r in nearest_distance(places, sites.limit(0), ["id"], "d", 200.0).collect()] == [None] * 3

    def square(name, x, y, side):
        return name, [(x, y), (x + side, y), (x + side, y + side), (x, y + side)]

    rings = spark.createDataFrame(
        [square("tiny", 2.0, 48.0, 1e-5), square("park", 1.9, 47.9, 0.2), square("world", -170.0, -80.0, 340.0)],
        "name string, ring array<struct<x:double,y:double>>",
    )
    trees = spark.createDataFrame([(1, 2.0, 48.0), (2, 2.05, 48.1), (3, 2.2, 48.0), (4, 100.0, 0.0)], "id int, lon double, lat double")
    got = {(r.id, r.name) for r in shapes_holding(trees, rings, "lon", "lat").select("id", "name").collect()}
    assert got == {(1, "tiny"), (1, "park"), (1, "world"), (2, "park"), (2, "world"), (3, "world"), (4, "world")}


def test_points_are_counted_without_a_row_for_each(spark, monkeypatch):
    monkeypatch.setattr("citygauge.operators.grid.POINTS_AT_ONCE", 50)
    chance = random.Random(5)
    # Places on a coarse lattice, so that many lie on edges and corners.
    place = lambda: (2.3 + chance.randrange(-8, 48) / 8000, 48.8 + chance.randrange(-8, 48) / 8000)
    shapes = [(f"shape{n % 9}", [place() for _ in range(chance.choice([1, 3, 4, 9]))]) for n in range(24)]
    shapes.append(("city", [(2.0, 48.0), (3.0, 48.0), (3.0, 49.0), (2.0, 49.0)]))
    trees = [(n, *place(), n % 10 > 0) for n in range(3000)]
    rings = spark.createDataFrame(shapes, "name string, ring array<struct<x:double,y:double>>")
    found = shapes_holding(
        spark.createDataFrame(trees, "id int, lon double, lat double, settled boolean"), rings, "lon", "lat", summed="settled"
    ).collect()
    counted, listed = Counter(), set()
    for name in {name for name, _ in shapes}:
        for i, x, y, settled in trees:
            if any(ref.point_in_ring(x, y, ring) for other, ring in shapes if other == name):
                if settled:
                    counted[name] += 1
                else:
                    listed.add((i, name))
    got = Counter()
    for r in found:
        if r.id is None:
            got[r.name] += r.held
    assert got == counted
    assert sorted((r.id, r.name) for r in found if r.id is not None) == sorted(listed)
    assert len(found) - len(listed) < sum(counted.values()) / 10
