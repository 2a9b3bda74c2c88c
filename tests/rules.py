"""Plain-Python statements of what the jobs compute, for brute-force checks.

Written row by row with the standard library and pandas, independently of
the Spark code, and only ever run on small test tables.
"""

from __future__ import annotations

import collections
import json
import math
import re

import pandas as pd
import regex as uregex

KEYS = [f"750{n:02d}" for n in range(1, 21)]

# Lambert-93 closed form (GRS80, parallels 44N/49N, origin 3E 46.5N).
E = 0.08181919104281579
N = 0.7256077650532686
C = 11754255.426096005
YS = 12655612.04987599


def load(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def none(v):
    """pandas missing values -> None."""
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        if pd.isna(v) is True:
            return None
    except (TypeError, ValueError):
        pass
    return v


def get(d, *path):
    for p in path:
        if d is None:
            return None
        d = d.get(p) if isinstance(d, dict) else None
    return none(d)


# --------------------------------------------------------------------------
# Keys
# --------------------------------------------------------------------------

def label_key(s):
    if s is None:
        return None
    r = s.replace("PARIS ", "").replace("E ARRDT", "").replace("ER ARRDT", "")
    if re.fullmatch(r"[0-9]{1,2}", r) and 1 <= int(r) <= 20:
        return "750%02d" % int(r)
    return None


def prefix_key(s):
    if s is None:
        return None
    p = str(s)[:5]
    return p if p in KEYS else None


def lenient_key(s):
    if s is None:
        return None
    t = str(s).strip(" \t\n\r\x0b\x0c")
    if re.match(r"750(0[1-9]|1[0-9]|20)", t):
        return t[:5]
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        v = float(t)
        if math.isfinite(v):
            n = math.trunc(v)
            if 75001 <= n <= 75020:
                return str(n)
    return None


def number_key(n):
    return None if n is None else "750%02d" % int(n)


# --------------------------------------------------------------------------
# Geometry
# --------------------------------------------------------------------------

def parse_json(text):
    if text is None:
        return None, False
    try:
        return json.loads(text, parse_constant=lambda c: float("nan")), True
    except (ValueError, RecursionError):
        return None, False


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool) and math.isfinite(v)


def good_point(p):
    return isinstance(p, list) and len(p) == 2 and all(is_number(c) for c in p)


def is_ring(v):
    if not isinstance(v, list) or len(v) < 3:
        return False
    if not all(good_point(p) for p in v):
        return False
    return len({(float(p[0]), float(p[1])) for p in v}) >= 3


def ring_reason(v):
    if not isinstance(v, list) or len(v) < 3:
        return "too_few_points"
    if not all(good_point(p) for p in v):
        return "bad_point"
    if len({(float(p[0]), float(p[1])) for p in v}) < 3:
        return "degenerate"
    return None


def parts_geometry(text):
    """List of polygons (each a list of rings) under the parts rule, or None."""
    v, ok = parse_json(text)
    if not ok:
        return None
    if is_ring(v):
        return [[v]]
    if isinstance(v, list) and v and all(isinstance(e, list) for e in v):
        parts = [[e] for e in v if is_ring(e)]
        return parts or None
    return None


def depth(v):
    d = 0
    while isinstance(v, list):
        d += 1
        v = v[0] if v else None
    return d


def geojson_geometry(text):
    v, ok = parse_json(text)
    if not ok or not isinstance(v, list) or not v:
        return None
    if is_ring(v):
        return [[v]]

    def polygon(rings):
        if not isinstance(rings, list) or not rings or not all(isinstance(r, list) for r in rings):
            return "void"
        if not is_ring(rings[0]):
            return None
        return [rings[0]] + [r for r in rings[1:] if is_ring(r)]

    d = depth(v)
    if d == 3:
        p = polygon(v)
        return None if p in (None, "void") else [p]
    if d == 4:
        if not all(isinstance(e, list) for e in v):
            return None
        polys = [polygon(e) for e in v]
        if any(p == "void" for p in polys):
            return None
        polys = [p for p in polys if p]
        return polys or None
    return None


def project(lon, lat):
    s = math.sin(math.radians(lat))
    iso = math.atanh(s) - E * math.atanh(E * s)
    r = C * math.exp(-N * iso)
    t = N * math.radians(lon - 3.0)
    return 700000 + r * math.sin(t), YS - r * math.cos(t)


def ring_area(ring):
    pts = [project(float(p[0]), float(p[1])) for p in ring]
    x0, y0 = pts[0]
    s = 0.0
    for i in range(len(pts)):
        a = pts[i]
        b = pts[(i + 1) % len(pts)]
        s += (a[0] - x0) * (b[1] - y0) - (b[0] - x0) * (a[1] - y0)
    return abs(s) / 2


def area_m2(geometry):
    if geometry is None:
        return None
    total = 0.0
    for poly in geometry:
        total += ring_area(poly[0]) - sum(ring_area(h) for h in poly[1:])
    return total


def closed(ring):
    return ring if list(ring[-1]) == list(ring[0]) else ring + [ring[0]]


def point_in_ring(px, py, ring):
    n = len(ring)
    inside = False
    for i in range(n):
        ax, ay = ring[i]
        bx, by = ring[(i + 1) % n]
        cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
        if cross == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by):
            return True
        if (ay > py) != (by > py) and px < (bx - ax) * (py - ay) / (by - ay) + ax:
            inside = not inside
    return inside


def wkt_numbers(text):
    return [float(x) for x in re.findall(r"[-+]?[0-9.]+(?:[eE][-+]?[0-9]+)?", text or "")]


def to_wkt(geometry):
    def ring(r):
        return "(" + ", ".join(f"{float(p[0])!r} {float(p[1])!r}" for p in closed(r)) + ")"

    polys = ["(" + ", ".join(ring(r) for r in poly) + ")" for poly in geometry]
    if len(polys) == 1:
        return "POLYGON " + polys[0]
    return "MULTIPOLYGON (" + ", ".join(polys) + ")"


# --------------------------------------------------------------------------
# Air quality
# --------------------------------------------------------------------------

WEIGHTS = [("bonne", 1.5), ("moyenne", 3), ("degradee", 4), ("mauvaise", 4), ("tres_mauvaise", 5),
           ("extremement_mauvaise", 5)]


def air_rows(air: pd.DataFrame):
    out = []
    for f in air["fields"]:
        counts = [none(f.get(f"ind_jour_qa_{k}")) or 0 for k, _ in WEIGHTS]
        total = sum(counts)
        idx = None if total == 0 else sum(c * w for c, (_, w) in zip(counts, WEIGHTS)) / total
        if idx is None:
            band = "Inconnu"
        elif idx <= 2:
            band = "Bon"
        elif idx <= 3:
            band = "Moyen"
        elif idx <= 4:
            band = "Dégradé"
        else:
            band = "Mauvais"
        out.append((none(f.get("annee")), idx, band))
    return out


# --------------------------------------------------------------------------
# Indicators
# --------------------------------------------------------------------------

def district_area_rows(districts):
    return [(number_key(get(f, "c_ar")), None if get(f, "surface") is None else get(f, "surface") / 1e6)
            for f in districts["fields"]]


def density_rows(counts: dict, districts):
    areas = collections.defaultdict(list)
    for k, a in district_area_rows(districts):
        areas[k].append(a)
    out = []
    for k in KEYS:
        c = counts.get(k, 0)
        for a in areas.get(k, [None]):
            out.append((k, c, a, None if a in (None, 0) else c / a))
    return out


def tree_density(trees, districts):
    counts = collections.Counter(label_key(none(s)) for s in trees["arrondissement"])
    return density_rows(counts, districts)


def tree_density_distinct(trees, districts):
    latest = {}
    for idb, ts, lab in zip(trees["idbase"], trees["record_timestamp"], trees["arrondissement"]):
        ts = none(ts)
        key = (ts is not None, ts.value if ts is not None else 0)
        cur = latest.get(idb)
        if cur is None or key > cur[0]:
            latest[idb] = (key, {label_key(none(lab))})
        elif key == cur[0]:
            cur[1].add(label_key(none(lab)))
    counts = collections.Counter()
    for _, keys in latest.values():
        for k in keys:
            if k is not None:
                counts[k] += 1
    return density_rows(counts, districts)


def green_space_areas(green):
    seen = {}
    for rid, f in zip(green["recordid"], green["fields"]):
        if rid in seen:
            continue
        g = parts_geometry(get(f, "geom", "coordinates"))
        seen[rid] = (
            rid,
            get(f, "nsq_espace_vert"),
            prefix_key(get(f, "adresse_codepostal")),
            None if g is None else ("Polygon" if len(g) == 1 else "MultiPolygon"),
            0 if g is None else len(g),
            area_m2(g),
        )
    return list(seen.values())


def green_area(green, rule=parts_geometry):
    sums = collections.defaultdict(float)
    for f in green["fields"]:
        k = prefix_key(get(f, "adresse_codepostal"))
        if k is None:
            continue
        a = area_m2(rule(get(f, "geom", "coordinates")))
        if a is not None:
            sums[k] += a
    return [(k, sums.get(k, 0.0), sums.get(k, 0.0) / 1e6) for k in KEYS]


def cooling_counts(cooling):
    counts = collections.Counter(lenient_key(get(f, "arrondissement")) for f in cooling["fields"])
    return [(k, counts.get(k, 0)) for k in KEYS]


def title(s):
    """Upper-case the first letter of every run of Unicode letters (\\p{L})."""
    if s is None:
        return None
    return "".join(t[:1].upper() + t[1:].lower() if uregex.match(r"\p{L}", t) else t
                   for t in uregex.findall(r"\p{L}+|\P{L}+", s))


def district_dimension(districts):
    out = []
    for f in districts["fields"]:
        g = parts_geometry(get(f, "geom", "coordinates"))
        if g is None:
            continue
        s = get(f, "surface")
        out.append((number_key(get(f, "c_ar")), title(get(f, "l_aroff")), None if s is None else s / 1e6, to_wkt(g)))
    return out


# --------------------------------------------------------------------------
# Pages and exports
# --------------------------------------------------------------------------

def usable_records(body, status):
    if status != 200 or body is None:
        return None
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    if not isinstance(obj, dict) or not isinstance(obj.get("records"), list):
        return None
    return obj["records"]


def page_records(pages):
    out = []
    for row in pages.itertuples(index=False):
        recs = usable_records(none(row.body), row.status_code)
        if recs is None:
            continue
        for i, r in enumerate(recs):
            r = r if isinstance(r, dict) else {}
            rid = r.get("recordid")
            ts = r.get("record_timestamp")
            try:
                tsv = pd.Timestamp(ts).tz_convert("UTC") if isinstance(ts, str) else None
            except (ValueError, TypeError):
                tsv = None
            out.append(dict(run_id=row.run_id, dataset=row.dataset, page_id=row.page_id,
                            start_offset=row.start_offset, position=i,
                            recordid=None if rid is None else (rid if isinstance(rid, str) else json.dumps(rid)),
                            record_timestamp=tsv, fields=r.get("fields"), rows_requested=row.rows_requested))
    return out


def page_completeness(pages):
    groups = collections.defaultdict(lambda: dict(declared=None, landed=0, ids=set(), failed=0, offsets=set()))
    recs = collections.defaultdict(list)
    for row in pages.itertuples(index=False):
        g = groups[(row.run_id, row.dataset)]
        r = usable_records(none(row.body), row.status_code)
        if row.status_code == 200 and row.rows_requested == 0 and none(row.nhits) is not None:
            g["declared"] = max(g["declared"] or 0, int(row.nhits)) if g["declared"] is not None else int(row.nhits)
        if r is None:
            g["failed"] += 1
            continue
        if row.rows_requested > 0:
            g["landed"] += len(r)
            g["offsets"].add(row.start_offset)
            for x in r:
                rid = x.get("recordid") if isinstance(x, dict) else None
                if rid is not None:
                    g["ids"].add(rid if isinstance(rid, str) else json.dumps(rid))
    out = []
    for (run, ds), g in groups.items():
        out.append((run, ds, g["declared"], g["landed"], len(g["ids"]), g["failed"], len(g["offsets"]),
                    g["declared"] is not None and len(g["ids"]) == g["declared"]))
    return out


def page_gaps(pages):
    declared = {}
    size = collections.defaultdict(int)
    landed = collections.defaultdict(list)
    for row in pages.itertuples(index=False):
        key = (row.run_id, row.dataset)
        size[key] = max(size[key], int(row.rows_requested))
        if row.status_code == 200 and row.rows_requested == 0 and none(row.nhits) is not None:
            declared[key] = int(row.nhits)
        r = usable_records(none(row.body), row.status_code)
        if r is not None and row.rows_requested > 0:
            landed[(row.run_id, row.dataset, row.start_offset)].append(len(r))
    out = []
    for key, t in declared.items():
        p = size[key]
        if not p:
            continue
        for off in range(0, t, p):
            exp = min(p, t - off)
            got = landed.get((*key, off), [])
            if not got:
                out.append((*key, off, "missing", exp, 0))
            elif max(got) < exp:
                out.append((*key, off, "short", exp, max(got)))
            elif len(got) >= 2:
                out.append((*key, off, "repeated", exp, max(got)))
    return out


def use_export(pages):
    comp = {(r[0], r[1]): r for r in page_completeness(pages)}
    missing = {(r[0], r[1]) for r in page_gaps(pages) if r[3] == "missing"}
    out = {}
    for key, (run, ds, declared, landed, _, failed, _, _) in comp.items():
        exp = (declared is None or (ds == "trees" and declared > 9000) or (ds == "trees" and failed > 0)
               or key in missing or landed < declared)
        out[key] = (exp, landed)
    return out


def split_line(line):
    cells, i, n = [], 0, len(line)
    while True:
        j = i
        while j < n and line[j] == " ":
            j += 1
        if j < n and line[j] == '"':
            k = j + 1
            while k < n:
                if line[k] == '"':
                    if k + 1 < n and line[k + 1] == '"':
                        k += 2
                        continue
                    break
                k += 1
            m = k + 1
            while m < n and line[m] == " ":
                m += 1
            if k < n and (m == n or line[m] == ";"):
                cells.append(line[i:m])
                i = m
            else:
                e = line.find(";", i)
                e = n if e < 0 else e
                cells.append(line[i:e])
                i = e
        else:
            e = line.find(";", i)
            e = n if e < 0 else e
            cells.append(line[i:e])
            i = e
        if i >= n:
            return cells
        i += 1  # skip the separator
        if i == n:
            cells.append("")
            return cells


def clean_cell(c):
    t = c.strip(" ")
    if len(t) >= 2 and t[0] == '"' and t[-1] == '"' and re.fullmatch(r'"(?:[^"]|"")*"', t):
        t = t[1:-1].replace('""', '"')
    return t or None


def export_tables(lines):
    headers, data = {}, []
    for row in lines.itertuples(index=False):
        text = re.sub(r"\r$", "", row.line)
        if text == "":
            continue
        if row.line_no == 0:
            headers[(row.run_id, row.dataset)] = [
                (clean_cell(c) or "").strip(" ").replace(" ", "_") for c in split_line(text.lstrip("\ufeff"))
            ]
        else:
            data.append((row.run_id, row.dataset, row.line_id, row.line_no, [clean_cell(c) for c in split_line(text)]))
    return headers, data


def bulk_export_scan(lines):
    headers, data = export_tables(lines)
    out = []
    for run, ds, _, no, cells in data:
        names = headers.get((run, ds))
        if names is None:
            continue
        for i, name in enumerate(names):
            out.append((run, ds, no, name, cells[i] if i < len(cells) else None))
    return out


def json_text(v):
    """Text of a JSON member the way the jobs render it."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)
