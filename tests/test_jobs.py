"""Each job against a plain-Python statement of its result.

Runs on the smallest scale and on the tables with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import collections
import json
import math
import os

import pandas as pd
import pytest

from citygauge import jobs
from citygauge.plans.publish import Outputs
from tests import rules as ref
from tests.compare import assert_same_rows

DATASETS = [d for d in os.environ.get("CITYGAUGE_TEST_SETS", "sf0.001,odd").split(",") if d]


@pytest.fixture(params=DATASETS)
def data(request, root):
    return f"{root}/{request.param}"


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_tree_density(spark, data):
    out = jobs.tree_density(spark, data)
    assert out.columns == ["arrondissement", "tree_count", "area_km2", "tree_density"]
    assert_same_rows(rows(out), ref.tree_density(ref.load(data, "tree_records"), ref.load(data, "district_records")))


def test_tree_density_distinct(spark, data):
    expected = ref.tree_density_distinct(ref.load(data, "tree_records"), ref.load(data, "district_records"))
    assert_same_rows(rows(jobs.tree_density_distinct(spark, data)), expected)


def test_green_space_areas(spark, data):
    assert_same_rows(rows(jobs.green_space_areas(spark, data)), ref.green_space_areas(ref.load(data, "green_space_records")))


def test_green_area(spark, data):
    assert_same_rows(rows(jobs.green_area(spark, data)), ref.green_area(ref.load(data, "green_space_records")))


def test_green_area_geojson(spark, data):
    expected = ref.green_area(ref.load(data, "green_space_records"), ref.geojson_geometry)
    assert_same_rows(rows(jobs.green_area_geojson(spark, data)), expected)


def test_air_quality(spark, data):
    assert_same_rows(rows(jobs.air_quality(spark, data)), ref.air_rows(ref.load(data, "air_quality_records")))


def test_cooling_counts(spark, data):
    assert_same_rows(rows(jobs.cooling_counts(spark, data)), ref.cooling_counts(ref.load(data, "cooling_site_records")))


def test_district_dimension(spark, data):
    got = {r[0]: r for r in rows(jobs.district_dimension(spark, data))}
    exp = {r[0]: r for r in ref.district_dimension(ref.load(data, "district_records"))}
    assert got.keys() == exp.keys()
    for k, e in exp.items():
        g = got[k]
        assert g[1:3] == e[1:3]
        assert g[3].split("(")[0] == e[3].split("(")[0]
        assert ref.wkt_numbers(g[3]) == pytest.approx(ref.wkt_numbers(e[3]), rel=1e-12)


def test_key_views(spark, data):
    trees = ref.load(data, "tree_records")
    exp = [(i, t, none_str(lab), ref.label_key(none_str(lab)))
           for i, t, lab in zip(trees["idbase"], trees["record_timestamp"], trees["arrondissement"])]
    assert_same_rows(rows(jobs.tree_label_keys(spark, data)), exp)
    green = ref.load(data, "green_space_records")
    exp = [(r, ref.get(f, "adresse_codepostal"), ref.prefix_key(ref.get(f, "adresse_codepostal")))
           for r, f in zip(green["recordid"], green["fields"])]
    assert_same_rows(rows(jobs.green_postcode_keys(spark, data)), exp)
    cool = ref.load(data, "cooling_site_records")
    exp = [(r, ref.get(f, "arrondissement"), ref.lenient_key(ref.get(f, "arrondissement")))
           for r, f in zip(cool["recordid"], cool["fields"])]
    assert_same_rows(rows(jobs.cooling_postcode_keys(spark, data)), exp)
    d = ref.load(data, "district_records")
    exp = [(ref.get(f, "c_ar"), ref.number_key(ref.get(f, "c_ar")), ref.title(ref.get(f, "l_aroff")),
            None if ref.get(f, "surface") is None else ref.get(f, "surface") / 1e6) for f in d["fields"]]
    assert_same_rows(rows(jobs.district_keys(spark, data)), exp)


def none_str(v):
    return ref.none(v)


def test_label_and_postcode_audits(spark, data):
    trees = ref.load(data, "tree_records")
    counts = collections.Counter(none_str(v) for v in trees["arrondissement"])
    exp = [(k, ref.label_key(k), n) for k, n in counts.items()]
    got = rows(jobs.label_key_audit(spark, data))
    assert_same_rows(got, exp)
    assert sum(r[2] for r in got) == len(trees)
    green = ref.load(data, "green_space_records")
    cool = ref.load(data, "cooling_site_records")
    g = collections.Counter(ref.get(f, "adresse_codepostal") for f in green["fields"])
    c = collections.Counter(ref.get(f, "arrondissement") for f in cool["fields"])
    exp = [("green", k, ref.prefix_key(k), n) for k, n in g.items()] + [
        ("cooling", k, ref.lenient_key(k), n) for k, n in c.items()
    ]
    assert_same_rows(rows(jobs.postcode_key_audit(spark, data)), exp)


def test_cleaning_audit(spark, data):
    trees = ref.load(data, "tree_records")
    green = ref.load(data, "green_space_records")
    cool = ref.load(data, "cooling_site_records")
    dist = ref.load(data, "district_records")
    air = ref.load(data, "air_quality_records")
    gk = [ref.prefix_key(ref.get(f, "adresse_codepostal")) for f in green["fields"]]
    gg = [k is not None and ref.parts_geometry(ref.get(f, "geom", "coordinates")) is not None
          for k, f in zip(gk, green["fields"])]
    exp = [
        ("trees", "read", 1, len(trees)),
        ("trees", "key_valid", 2, sum(ref.label_key(none_str(v)) is not None for v in trees["arrondissement"])),
        ("green", "read", 1, len(green)),
        ("green", "key_valid", 2, sum(k is not None for k in gk)),
        ("green", "geometry_valid", 3, sum(gg)),
        ("cooling", "read", 1, len(cool)),
        ("cooling", "key_valid", 2, sum(ref.lenient_key(ref.get(f, "arrondissement")) is not None for f in cool["fields"])),
        ("districts", "read", 1, len(dist)),
        ("districts", "geometry_valid", 2, sum(ref.parts_geometry(ref.get(f, "geom", "coordinates")) is not None for f in dist["fields"])),
        ("air", "read", 1, len(air)),
        ("air", "index_known", 2, sum(r[1] is not None for r in ref.air_rows(air))),
    ]
    assert_same_rows(rows(jobs.cleaning_audit(spark, data)), exp)


def test_quarantine_rows(spark, data):
    trees = ref.load(data, "tree_records")
    green = ref.load(data, "green_space_records")
    cool = ref.load(data, "cooling_site_records")
    dist = ref.load(data, "district_records")
    exp = [("trees", str(i), none_str(lab), "bad_key") for i, lab in zip(trees["idbase"], trees["arrondissement"])
           if ref.label_key(none_str(lab)) is None]
    for rid, f in zip(green["recordid"], green["fields"]):
        code = ref.get(f, "adresse_codepostal")
        coords = ref.get(f, "geom", "coordinates")
        if ref.prefix_key(code) is None:
            exp.append(("green", rid, code, "bad_key"))
        elif ref.parts_geometry(coords) is None:
            exp.append(("green", rid, coords, "bad_geometry"))
    exp += [("cooling", rid, ref.get(f, "arrondissement"), "bad_key") for rid, f in zip(cool["recordid"], cool["fields"])
            if ref.lenient_key(ref.get(f, "arrondissement")) is None]
    exp += [("districts", str(ref.get(f, "c_ar")), ref.get(f, "geom", "coordinates"), "bad_geometry")
            for f in dist["fields"] if ref.parts_geometry(ref.get(f, "geom", "coordinates")) is None]
    assert_same_rows(rows(jobs.quarantine_rows(spark, data)), exp)


def test_green_ring_audit(spark, data):
    green = ref.load(data, "green_space_records").drop_duplicates("recordid")
    exp = []
    for rid, f in zip(green["recordid"], green["fields"]):
        v, ok = ref.parse_json(ref.get(f, "geom", "coordinates"))
        if not ok or not isinstance(v, list) or not v:
            exp.append((rid, None, None, False, "unreadable"))
        elif ref.is_ring(v):
            exp.append((rid, 0, len(v), True, None))
        elif not all(isinstance(e, list) for e in v):
            exp.append((rid, None, None, False, "mixed"))
        else:
            for i, e in enumerate(v):
                reason = ref.ring_reason(e)
                exp.append((rid, i, len(e), reason is None, reason))
    assert_same_rows(rows(jobs.green_ring_audit(spark, data)), exp)


def test_duplicate_key_audit(spark, data):
    exp = []

    def check(df, table, col, values):
        whole = [json.dumps(r, default=str, sort_keys=True) for r in df.to_dict("records")]
        groups = collections.defaultdict(list)
        for v, w in zip(values, whole):
            groups[None if v is None else str(v)].append(w)
        for v, ws in groups.items():
            if len(ws) >= 2 or v is None:
                exp.append((table, col, v, len(ws), len(set(ws))))

    t = ref.load(data, "tree_records")
    check(t, "tree_records", "idbase", [none_str(v) for v in t["idbase"]])
    g = ref.load(data, "green_space_records")
    check(g, "green_space_records", "recordid", list(g["recordid"]))
    check(g, "green_space_records", "fields.nsq_espace_vert", [ref.get(f, "nsq_espace_vert") for f in g["fields"]])
    c = ref.load(data, "cooling_site_records")
    check(c, "cooling_site_records", "recordid", list(c["recordid"]))
    check(c, "cooling_site_records", "fields.identifiant", [ref.get(f, "identifiant") for f in c["fields"]])
    d = ref.load(data, "district_records")
    check(d, "district_records", "fields.c_ar", [ref.get(f, "c_ar") for f in d["fields"]])
    a = ref.load(data, "air_quality_records")
    check(a, "air_quality_records", "fields.annee", [ref.get(f, "annee") for f in a["fields"]])
    assert_same_rows(rows(jobs.duplicate_key_audit(spark, data)), exp)


def test_paged_scan_and_flatten(spark, data):
    pages = ref.load(data, "api_pages")
    recs = ref.page_records(pages)
    got = jobs.paged_scan(spark, data).collect()
    exp = [(r["run_id"], r["dataset"], r["page_id"], r["start_offset"], r["position"], r["recordid"],
            r["record_timestamp"]) for r in recs]
    assert_same_rows([tuple(r)[:7] for r in got], exp)
    by_key = {(r["page_id"], r["position"]): r["fields"] for r in recs}
    for r in got:
        assert (None if r["fields"] is None else json.loads(r["fields"])) == by_key[(r["page_id"], r["position"])]
    flat = jobs.flatten_records(spark, data).collect()
    exp = []
    for r in recs:
        if r["dataset"] != "green-spaces":
            continue
        f = r["fields"] if isinstance(r["fields"], dict) else {}
        n = f.get("nsq_espace_vert")
        geom = f.get("geom") if isinstance(f.get("geom"), dict) else {}
        exp.append((r["page_id"], r["position"], r["recordid"],
                    int(n) if isinstance(n, (int, float)) and not isinstance(n, bool) and float(n).is_integer() else None,
                    ref.json_text(f.get("nom_ev")), ref.json_text(f.get("adresse_codepostal")),
                    ref.json_text(geom.get("type"))))
    assert_same_rows([tuple(r)[:7] for r in flat], exp)
    coords = {(r["page_id"], r["position"]): (r["fields"] or {}).get("geom", {}) for r in recs
              if r["dataset"] == "green-spaces" and isinstance(r["fields"], dict)}
    for r in flat:
        geom = coords.get((r["page_id"], r["position"])) or {}
        expected = geom.get("coordinates") if isinstance(geom, dict) else None
        assert (None if r["geom_coordinates"] is None else json.loads(r["geom_coordinates"])) == expected


def test_page_checks(spark, data):
    pages = ref.load(data, "api_pages")
    assert_same_rows(rows(jobs.page_completeness(spark, data)), ref.page_completeness(pages))
    assert_same_rows(rows(jobs.page_gaps(spark, data)), ref.page_gaps(pages))
    lines = ref.load(data, "export_lines")
    data_lines = collections.Counter(
        (r.run_id, r.dataset) for r in lines.itertuples() if r.line_no > 0 and r.line.rstrip("\r") != ""
    )
    n_trees = len(ref.load(data, "tree_records"))
    exp = []
    for (run, ds), (use_export, landed) in ref.use_export(pages).items():
        if use_export:
            exp.append((run, ds, "export", n_trees if ds == "trees" else data_lines.get((run, ds), 0)))
        else:
            exp.append((run, ds, "pages", landed))
    assert_same_rows(rows(jobs.ingest_reconcile(spark, data)), exp)


def test_bulk_export_scan(spark, data):
    assert_same_rows(rows(jobs.bulk_export_scan(spark, data)), ref.bulk_export_scan(ref.load(data, "export_lines")))


def test_cooling_landing(spark, data):
    pages = ref.load(data, "api_pages")
    decisions = ref.use_export(pages)
    headers, lines = ref.export_tables(ref.load(data, "export_lines"))
    exp = []
    for r in ref.page_records(pages):
        if r["dataset"] == "cool-spots" and not decisions[(r["run_id"], "cool-spots")][0]:
            f = r["fields"] if isinstance(r["fields"], dict) else {}
            exp.append((r["run_id"], "pages", ref.json_text(f.get("identifiant")), ref.json_text(f.get("type")),
                        ref.json_text(f.get("arrondissement"))))
    for run, ds, _, _, cells in lines:
        if ds != "cool-spots" or not decisions.get((run, ds), (False,))[0]:
            continue
        names = headers[(run, ds)]

        def cell(n):
            i = names.index(n) if n in names else -1
            return cells[i] if 0 <= i < len(cells) else None

        exp.append((run, "export", cell("Identifiant"), cell("Type"), cell("Arrondissement")))
    assert_same_rows(rows(jobs.cooling_landing(spark, data)), exp)


def test_append_pages(spark, data):
    got = jobs.append_pages(spark, data)
    recs = [r for r in ref.page_records(ref.load(data, "api_pages")) if r["dataset"] == "green-spaces"]
    green = ref.load(data, "green_space_records")
    counts = dict(got.groupBy("source").count().collect())
    assert counts.get("pages", 0) == len(recs)
    assert counts.get("saved", 0) == len(green)
    assert got.where("source = 'saved' and page_id is not null").count() == 0
    saved = [tuple(r)[2:] for r in got.where("source = 'saved'").collect()]
    exp = [(rid, ref.get(f, "nsq_espace_vert"), ref.get(f, "adresse_codepostal"), ref.get(f, "geom", "coordinates"))
           for rid, f in zip(green["recordid"], green["fields"])]
    assert_same_rows(saved, exp)


def test_tree_current_state(spark, data):
    trees = ref.load(data, "tree_records")
    got = jobs.tree_current_state(spark, data)
    assert got.columns == list(trees.columns)
    rows = got.collect()
    assert len(rows) == trees["idbase"].nunique()

    def norm(v):
        v = ref.none(v) if not isinstance(v, dict) else {k: norm(x) for k, x in v.items()}
        if hasattr(v, "item"):
            v = v.item()
        if isinstance(v, float) and v.is_integer():
            v = int(v)
        if isinstance(v, pd.Timestamp):
            v = v.tz_convert("UTC").isoformat()
        return v

    def key(values):
        return json.dumps([norm(v) for v in values], default=str, sort_keys=True)

    # The kept row is one whole row of that tree carrying its latest timestamp.
    latest = {}
    for rec in trees.to_dict("records"):
        ts = ref.none(rec["record_timestamp"])
        order = (ts is not None, ts.value if ts is not None else 0)
        best = latest.get(rec["idbase"])
        if best is None or order > best[0]:
            latest[rec["idbase"]] = (order, {key(rec.values())})
        elif order == best[0]:
            best[1].add(key(rec.values()))
    for r in rows:
        values = list(r.asDict(recursive=True).values())
        values[-1] = None if values[-1] is None else pd.Timestamp(values[-1], tz="UTC")
        assert key(values) in latest[r.idbase][1]
    # Applying the same input again leaves the state unchanged.
    before = sorted(map(repr, rows))
    again = sorted(map(repr, jobs.tree_current_state(spark, data).collect()))
    assert again == before


def test_reports(spark, data):
    trees = ref.load(data, "tree_records")
    dist = ref.load(data, "district_records")
    green = ref.green_area(ref.load(data, "green_space_records"))
    density = ref.tree_density(trees, dist)
    cool = ref.cooling_counts(ref.load(data, "cooling_site_records"))
    air = ref.air_rows(ref.load(data, "air_quality_records"))

    def mean(xs):
        xs = [x for x in xs if x is not None]
        return sum(xs) / len(xs) if xs else None

    positive = [a for _, _, a in green if a > 0]
    top = min(cool, key=lambda r: (-r[1], r[0]))
    kpi = (mean([r[1] for r in air]) or 0.0, sum(positive), mean([r[3] for r in density if r[1] > 0]) or 0.0,
           top[0], mean(positive) or 0.0)
    assert_same_rows(rows(jobs.dashboard_kpis(spark, data)), [kpi])
    fmt = rows(jobs.kpi_format(spark, data))[0]
    assert fmt[3] == kpi[3]
    for text, v in zip([fmt[0], fmt[1], fmt[2], fmt[4]], [kpi[0], kpi[1], kpi[2], kpi[4]]):
        assert abs(float(text) - v) <= 0.005 + 1e-9 and len(text.split(".")[1]) == 2

    series = rows(jobs.green_series(spark, data))
    exp = [(i + 1, k, a) for i, (k, _, a) in enumerate(r for r in green if r[2] > 0)]
    assert_same_rows([r[:3] for r in series], exp)
    assert all(abs(float(r[3]) - r[2]) <= 0.05 + 1e-9 for r in series)

    dens = {r[0]: r for r in density}
    pairs = sorted([(a, k) for k, _, a in green if a > 0 and dens[k][1] > 0])
    exp = [(i + 1, k, a, dens[k][3]) for i, (a, k) in enumerate(pairs)]
    assert_same_rows(rows(jobs.density_vs_green(spark, data)), exp)

    pos = [r for r in cool if r[1] > 0]
    exp = [(i, k, c, 2 * math.pi * i / len(pos)) for i, (k, c) in enumerate(pos)]
    if pos:
        exp.append((len(pos), pos[0][0], pos[0][1], 0.0))
    assert_same_rows(rows(jobs.cooling_series(spark, data)), exp)

    m = mean([r[1] for r in air])
    assert_same_rows(rows(jobs.air_trend(spark, data)), [(y, v, m) for y, v, _ in air])
    assert_same_rows(rows(jobs.top_cooling_district(spark, data)), [top])
    first = sorted(air, key=lambda r: (r[0], r[1] is None, r[1] or 0))[:3]
    assert_same_rows(rows(jobs.preview_rows(spark, data)), [(i + 1, *r) for i, r in enumerate(first)])


def test_panel_and_rankings(spark, data):
    trees = ref.load(data, "tree_records")
    dist = ref.load(data, "district_records")
    density = {r[0]: r for r in ref.tree_density(trees, dist)}
    green = {r[0]: r for r in ref.green_area(ref.load(data, "green_space_records"))}
    cool = dict(ref.cooling_counts(ref.load(data, "cooling_site_records")))
    names = {r[0]: r[1] for r in ref.district_dimension(dist)}
    exp = []
    for k in ref.KEYS:
        _, tc, area, td = density[k]
        g = green[k][2]
        ok = area not in (None, 0)
        exp.append((k, names.get(k), area, tc, td, g, g / area if ok else None, cool[k], cool[k] / area if ok else None))
    panel = rows(jobs.district_indicator_panel(spark, data))
    assert_same_rows(panel, exp)

    def rank(values):
        return [None if v is None else 1 + sum(1 for w in values if w is not None and w > v) for v in values]

    cols = list(zip(*exp))
    exp_rank = list(zip(cols[0], rank(cols[4]), rank(cols[5]), rank(cols[7])))
    assert_same_rows(rows(jobs.indicator_rankings(spark, data)), exp_rank)


def test_statistics(spark, data):
    trees = ref.load(data, "tree_records")
    distinct = collections.defaultdict(set)
    for i, lab in zip(trees["idbase"], trees["arrondissement"]):
        k = ref.label_key(none_str(lab))
        if k:
            distinct[k].add(i)
    for k, est in rows(jobs.approx_tree_counts(spark, data)):
        exact = len(distinct.get(k, ()))
        assert (est == 0) if exact == 0 else abs(est - exact) <= 0.03 * exact

    spaces = collections.defaultdict(list)
    for r in ref.green_space_areas(ref.load(data, "green_space_records")):
        if r[2] is not None and r[5] is not None:
            spaces[r[2]].append(r[5])
    got = {r[0]: r for r in rows(jobs.green_area_quantiles(spark, data))}
    assert got.keys() == spaces.keys()
    for k, areas in spaces.items():
        areas.sort()
        n = len(areas)
        assert got[k][1] == n
        for q, v in ((0.5, got[k][2]), (0.9, got[k][3])):
            positions = [i + 1 for i, a in enumerate(areas) if a == pytest.approx(v, rel=1e-9)]
            assert any(abs(p - q * n) <= 0.01 * n + 1 for p in positions)

    air = ref.air_rows(ref.load(data, "air_quality_records"))
    train = [(y, v) for y, v, _ in air if v is not None]
    got = rows(jobs.air_index_forecast(spark, data))[0]
    n = len(train)
    assert got[0] == n
    if n >= 2:
        xs, ys = zip(*train)
        mx, my = sum(xs) / n, sum(ys) / n
        slope = sum((x - mx) * (y - my) for x, y in train) / sum((x - mx) ** 2 for x in xs)
        nxt = max(xs) + 1
        assert got[1] == nxt
        assert got[2] == pytest.approx(slope, rel=1e-9)
        assert got[3] == pytest.approx(my - slope * mx + slope * nxt, rel=1e-9)


def pearson(pairs):
    n = len(pairs)
    if n < 2:
        return n, None
    xs, ys = zip(*pairs)
    mx, my = sum(xs) / n, sum(ys) / n
    vx = sum((x - mx) ** 2 for x in xs)
    vy = sum((y - my) ** 2 for y in ys)
    if vx == 0 or vy == 0:
        return n, None
    return n, sum((x - mx) * (y - my) for x, y in pairs) / math.sqrt(vx * vy)


def test_correlations(spark, data):
    trees = ref.load(data, "tree_records")
    dist = ref.load(data, "district_records")
    density = {r[0]: r for r in ref.tree_density(trees, dist)}
    green = ref.green_area(ref.load(data, "green_space_records"))
    pairs = [(a, density[k][3]) for k, _, a in green if a > 0 and density[k][1] > 0 and density[k][3] is not None]
    assert_same_rows(rows(jobs.green_density_correlation(spark, data)), [pearson(pairs)])
    cool = ref.cooling_counts(ref.load(data, "cooling_site_records"))
    pairs = [(c, density[k][3]) for k, c in cool if density[k][3] is not None]
    assert_same_rows(rows(jobs.cooling_density_correlation(spark, data)), [pearson(pairs)])


def test_exports(spark, data):
    air = ref.air_rows(ref.load(data, "air_quality_records"))
    got = rows(jobs.air_json_export(spark, data))
    assert_same_rows([(y, tuple(sorted(json.loads(j).items()))) for y, j in got],
                     [(y, tuple(sorted({"year": y, "avg_code_qual": v, "lib_qual": b}.items()))) for y, v, b in air])
    green = ref.green_area(ref.load(data, "green_space_records"))
    lines = sorted(rows(jobs.green_csv_export(spark, data)))
    assert lines[0] == (0, "arrondissement,area_km2")
    exp = [(k, a) for k, _, a in green if a > 0]
    assert [(i, ln.split(",")[0]) for i, ln in lines[1:]] == [(i + 1, k) for i, (k, _) in enumerate(exp)]
    for (_, ln), (_, a) in zip(lines[1:], exp):
        assert float(ln.split(",")[1]) == pytest.approx(a, rel=1e-12)


def test_locations(spark, data):
    trees = ref.load(data, "tree_records")
    dist = ref.load(data, "district_records")
    parts = []
    for f in dist["fields"]:
        g = ref.parts_geometry(ref.get(f, "geom", "coordinates"))
        if g is not None:
            parts += [(ref.number_key(ref.get(f, "c_ar")), [(float(x), float(y)) for x, y in poly[0]]) for poly in g]
    parts.sort(key=lambda p: p[0])
    counts = collections.Counter()
    pairs = collections.Counter()
    for lab, pt in zip(trees["arrondissement"], trees["geo_point_2d"]):
        lon, lat = ref.get(pt, "lon"), ref.get(pt, "lat")
        if lon is None or lat is None:
            continue
        loc = next((k for k, ring in parts if ref.point_in_ring(lon, lat, ring)), None)
        counts[loc] += 1
        pairs[(ref.label_key(none_str(lab)), loc)] += 1
    exp = [(k, counts.get(k, 0)) for k in ref.KEYS + [None]]
    assert_same_rows(rows(jobs.tree_counts_by_location(spark, data)), exp)
    exp = [(a, b, n, a is not None and a == b) for (a, b), n in pairs.items()]
    assert_same_rows(rows(jobs.label_vs_location_mismatch(spark, data)), exp)


def test_district_geometry(spark, data):
    dist = ref.load(data, "district_records")
    exp_pts, exp_area = [], []
    for f in dist["fields"]:
        g = ref.parts_geometry(ref.get(f, "geom", "coordinates"))
        if g is None:
            continue
        k = ref.number_key(ref.get(f, "c_ar"))
        for pi, poly in enumerate(g):
            for qi, (lon, lat) in enumerate(ref.closed(poly[0])):
                exp_pts.append((k, pi, qi, float(lon), float(lat), *ref.project(float(lon), float(lat))))
        s = ref.get(f, "surface")
        declared = None if s is None else s / 1e6
        measured = ref.area_m2(g) / 1e6
        exp_area.append((k, declared, measured, None if not declared else measured / declared))
    assert_same_rows(rows(jobs.district_points_l93(spark, data)), exp_pts, digits=11)
    assert_same_rows(rows(jobs.district_boundary_area(spark, data)), exp_area)


def test_geom_normalize(spark, data):
    got = {(r[0], r[1]): r[2] for r in rows(jobs.geom_normalize(spark, data))}
    headers, lines = ref.export_tables(ref.load(data, "export_lines"))
    n_export = 0
    for run, ds, line_id, _, cells in lines:
        if ds != "green-spaces":
            continue
        n_export += 1
        names = headers[(run, ds)]
        i = names.index("Géométrie") if "Géométrie" in names else -1
        text = cells[i] if 0 <= i < len(cells) else None
        wkt = got[("export", str(line_id))]
        obj, ok = ref.parse_json(text)
        if not ok or not isinstance(obj, dict) or obj.get("type") not in ("Polygon", "MultiPolygon"):
            continue
        coords = obj.get("coordinates")
        polys = [coords] if obj["type"] == "Polygon" else coords
        flat = [float(c) for poly in polys for ring in poly for p in ref.closed(ring) for c in p]
        if wkt is not None:
            assert ref.wkt_numbers(wkt) == pytest.approx(flat, rel=1e-12)
    dims = ref.district_dimension(ref.load(data, "district_records"))
    assert len(got) == n_export + len(dims)
    for k, _, _, wkt in dims:
        assert ref.wkt_numbers(got[("district", k)]) == pytest.approx(ref.wkt_numbers(wkt), rel=1e-12)


def test_streams_match_batch(spark, data):
    assert_same_rows(rows(jobs.tree_counts_stream(spark, data)), rows(jobs.tree_density(spark, data)))
    assert_same_rows(rows(jobs.cooling_counts_stream(spark, data)), rows(jobs.cooling_counts(spark, data)))
    assert_same_rows(rows(jobs.green_area_stream(spark, data)), rows(jobs.green_area(spark, data)))
    assert_same_rows(rows(jobs.page_records_stream(spark, data)), rows(jobs.paged_scan(spark, data)))
    state = jobs.tree_current_state(spark, data).select(
        "idbase", "arrondissement", "hauteurenm", "stadedeveloppement", "record_timestamp"
    )
    assert_same_rows(rows(jobs.tree_state_stream(spark, data)), rows(state))
    landed = rows(jobs.resumable_ingest(spark, data))
    recs = [r for r in ref.page_records(ref.load(data, "api_pages")) if r["dataset"] == "trees"]
    assert len(landed) == len(recs)
    # A second run over the same input finds nothing new and changes nothing.
    assert_same_rows(rows(jobs.tree_counts_stream(spark, data)), rows(jobs.tree_density(spark, data)))
    assert len(rows(jobs.resumable_ingest(spark, data))) == len(recs)


def test_publishing(spark, data):
    report = {r[0]: r for r in rows(jobs.publish_tables(spark, data))}
    assert set(report) == {"tree_density", "green_spaces", "air_quality", "cooling_spaces_counts", "arrondissements"}
    air_years = [r[0] for r in ref.air_rows(ref.load(data, "air_quality_records"))]
    if len(set(air_years)) == len(air_years) and None not in air_years:
        assert report["air_quality"][1:3] == ("replaced", None)
    assert report["cooling_spaces_counts"][1:] == ("replaced", None, 20)
    refreshed = {r[0]: r[1] for r in rows(jobs.refresh_all(spark, data))} if report["air_quality"][1] == "replaced" else {}
    if refreshed:
        assert refreshed["tree_density"] == len(ref.tree_density(ref.load(data, "tree_records"), ref.load(data, "district_records")))


def test_schema_drift_reload(spark, data):
    density = rows(jobs.tree_density(spark, data))
    store = Outputs.for_session(spark, scope=data).store(spark)
    columns = "arrondissement,tree_count,area_km2,tree_density"
    for action in ("created", "appended"):
        assert rows(jobs.schema_drift_reload(spark, data)) == [("tree_density_loaded", action, columns, len(density))]
        assert_same_rows(rows(store.read("tree_density_loaded")), density)
    # A column was renamed since: the table is built anew, with the incoming names.
    renamed = store.read("tree_density_loaded").withColumnRenamed("tree_count", "trees")
    store.publish({"tree_density_loaded": store.write(renamed)})
    assert rows(jobs.schema_drift_reload(spark, data)) == [("tree_density_loaded", "recreated", columns, len(density))]
    assert_same_rows(rows(store.read("tree_density_loaded")), density)
