"""Polygon geometry as native Spark array expressions.

Shapes are held as plain nested arrays so that every step stays inside the
JVM (no per-row Python, no geometry library):

* point    ``struct<x: double, y: double>`` (longitude, latitude, or metres)
* ring     ``array<point>``
* polygon  ``array<ring>``; the first ring is the exterior, the rest holes
* geometry ``array<polygon>``; one polygon is a Polygon, more a MultiPolygon

Coordinates arrive as JSON text.  Two reading rules are offered:

``parts`` (default)
    A bare ring is one polygon.  A list whose elements are all lists gives one
    single-ring polygon per valid ring among them (holes become parts and add
    area); no valid ring gives NULL.  Anything else gives NULL.
``geojson``
    Nesting depth decides: a ring is a polygon, a list of rings is one polygon
    (exterior then holes), a list of polygons is a multipolygon.  An invalid
    exterior voids its polygon, invalid holes are skipped, a non-list element
    voids the whole value.

A ring is valid when it has at least three points, every point is exactly two
finite JSON numbers (quoted numbers and booleans fail) and at least three
points are distinct.

Parsing happens in staged ``select`` steps so that each JSON text is decoded
once; higher-order functions then work on the decoded arrays.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POINT_TYPE = "struct<x:double,y:double>"
RING_TYPE = f"array<{POINT_TYPE}>"
GEOMETRY_TYPE = f"array<array<{RING_TYPE}>>"

_JSON_LIST = "array<string>"
_JSON_RING = "array<array<double>>"
_MAX_DOUBLE = 1.7976931348623157e308


# --------------------------------------------------------------------------
# Rings
# --------------------------------------------------------------------------

def _finite(c: Column) -> Column:
    # NaN and +-Infinity fall outside the closed range of finite doubles.
    return c.between(-_MAX_DOUBLE, _MAX_DOUBLE)


def _valid_point(p: Column) -> Column:
    return (F.size(p) == 2) & _finite(p[0]) & _finite(p[1])


def _as_points(typed_ring: Column) -> Column:
    return F.transform(typed_ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))


def ring_from_typed(typed_ring: Column) -> Column:
    """``array<array<double>>`` -> ring, or NULL when the ring is not valid."""
    points = _as_points(typed_ring)
    valid = (
        typed_ring.isNotNull()
        & (F.size(typed_ring) >= 3)
        & F.forall(typed_ring, _valid_point)
        & (F.size(F.array_distinct(points)) >= 3)
    )
    return F.when(valid, points)


def ring_reason(element_count: Column, typed_ring: Column) -> Column:
    """First failing ring check, or NULL for a valid ring.

    ``too_few_points`` (under three elements), ``bad_point`` (an element that
    is not exactly two finite numbers), ``degenerate`` (under three distinct
    points).
    """
    all_points_ok = typed_ring.isNotNull() & F.forall(typed_ring, _valid_point)
    return (
        F.when(element_count < 3, F.lit("too_few_points"))
        .when(~all_points_ok, F.lit("bad_point"))
        .when(F.size(F.array_distinct(_as_points(typed_ring))) < 3, F.lit("degenerate"))
    )


def _is_json_list(text: Column) -> Column:
    return text.isNotNull() & F.ltrim(text).startswith("[")


def _nesting_depth(text: Column) -> Column:
    """Number of opening brackets before the first non-bracket character."""
    lead = F.regexp_extract(text, r"^[\s\[]*", 0)
    return F.length(F.regexp_replace(lead, r"\s", ""))


# --------------------------------------------------------------------------
# Parsing coordinate text
# --------------------------------------------------------------------------

def _single_value(text: Column) -> Column:
    """``text`` if it is one whole JSON value, else NULL: ``from_json`` ignores what follows the first value."""
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"end":1}'))
    return F.when(F.from_json(wrapped, "struct<end:int>")["end"] == 1, text)


def with_geometry(df: DataFrame, text_col: str, out_col: str, rings: str = "parts") -> DataFrame:
    """Add ``out_col`` (geometry or NULL) parsed from the JSON text column.

    ``rings`` is ``'parts'`` or ``'geojson'`` (see the module docstring).
    Work is staged so each JSON text is decoded exactly once per level.
    """
    staged = df.withColumn("__json", _single_value(F.col(text_col)))
    if rings == "parts":
        return _with_parts(staged, "__json", out_col).drop("__json")
    if rings == "geojson":
        return _with_geojson(staged, "__json", out_col).drop("__json")
    raise ValueError(f"unknown ring rule: {rings!r}")


def _with_parts(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    t = F.col(text_col)
    staged = df.withColumn("__top_typed", F.from_json(t, _JSON_RING))
    staged = staged.withColumn("__top_ring", ring_from_typed(F.col("__top_typed"))).withColumn(
        "__elems", F.when(F.col("__top_ring").isNull(), F.from_json(t, _JSON_LIST))
    )
    elems = F.col("__elems")
    all_lists = (F.size(elems) > 0) & F.forall(elems, _is_json_list)
    staged = staged.withColumn(
        "__typed", F.when(all_lists, F.transform(elems, lambda e: F.from_json(e, _JSON_RING)))
    )
    staged = staged.withColumn(
        "__parts", F.filter(F.transform(F.col("__typed"), ring_from_typed), lambda r: r.isNotNull())
    )
    parts = F.col("__parts")
    geometry = (
        F.when(F.col("__top_ring").isNotNull(), F.array(F.array(F.col("__top_ring"))))
        .when(F.size(parts) > 0, F.transform(parts, lambda r: F.array(r)))
    )
    return staged.withColumn(out_col, geometry).drop("__top_typed", "__top_ring", "__elems", "__typed", "__parts")


def _polygon_from_typed(typed_rings: Column) -> Column:
    """Typed rings (exterior first) -> polygon, NULL when the exterior fails."""
    exterior = ring_from_typed(typed_rings[0])
    holes = F.filter(
        F.transform(F.slice(typed_rings, 2, F.greatest(F.size(typed_rings) - 1, F.lit(0))), ring_from_typed),
        lambda r: r.isNotNull(),
    )
    return F.when(exterior.isNotNull(), F.concat(F.array(exterior), holes))


def _with_geojson(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    t = F.col(text_col)
    depth = _nesting_depth(t)
    staged = df.withColumn("__depth", F.when(t.isNotNull(), depth)).withColumn(
        "__elems", F.when(F.col("__depth").isin(3, 4), F.from_json(t, _JSON_LIST))
    )
    elems = F.col("__elems")
    all_lists = (F.size(elems) > 0) & F.forall(elems, _is_json_list)
    # Depth 3: one polygon, elements are rings.  Depth 4: elements are polygons.
    staged = staged.withColumn(
        "__inner",
        F.when(
            (F.col("__depth") == 4) & all_lists,
            F.transform(elems, lambda e: F.from_json(e, _JSON_LIST)),
        ),
    )
    inner = F.col("__inner")
    inner_ok = F.forall(inner, lambda p: (F.size(p) > 0) & F.forall(p, _is_json_list))
    staged = staged.withColumn(
        "__typed",
        F.when(
            F.col("__depth") == 2, F.array(F.array(F.from_json(t, _JSON_RING)))
        ).when(
            (F.col("__depth") == 3) & all_lists,
            F.array(F.transform(elems, lambda e: F.from_json(e, _JSON_RING))),
        ).when(
            (F.col("__depth") == 4) & inner_ok,
            F.transform(inner, lambda p: F.transform(p, lambda e: F.from_json(e, _JSON_RING))),
        ),
    )
    staged = staged.withColumn(
        "__polygons", F.filter(F.transform(F.col("__typed"), _polygon_from_typed), lambda p: p.isNotNull())
    )
    geometry = F.when(F.size(F.col("__polygons")) > 0, F.col("__polygons"))
    return staged.withColumn(out_col, geometry).drop("__depth", "__elems", "__inner", "__typed", "__polygons")


def with_ring_audit(df: DataFrame, text_col: str) -> DataFrame:
    """Explode coordinate text into one row per candidate ring with a verdict.

    Adds ``ring_index``, ``point_count``, ``valid`` and ``reason`` following
    the ``parts`` rule: unreadable values and lists holding a non-list give a
    single row with a NULL ring index.
    """
    t = F.col(text_col)
    staged = df.withColumn("__elems", F.from_json(t, _JSON_LIST)).withColumn(
        "__top_typed", F.from_json(t, _JSON_RING)
    )
    elems = F.col("__elems")
    staged = staged.withColumn(
        "__rings",
        F.transform(
            elems,
            lambda e: F.struct(
                F.from_json(e, _JSON_RING).alias("typed"), F.size(F.from_json(e, _JSON_LIST)).alias("n")
            ),
        ),
    )

    def verdict(idx, count, reason):
        return F.struct(
            idx.cast("int").alias("ring_index"),
            count.cast("int").alias("point_count"),
            reason.isNull().alias("valid"),
            reason.cast("string").alias("reason"),
        )

    per_ring = F.transform(
        F.col("__rings"), lambda r, i: verdict(i, r["n"], ring_reason(r["n"], r["typed"]))
    )
    none = F.lit(None)
    verdicts = (
        F.when(elems.isNull() | (F.size(elems) == 0), F.array(verdict(none, none, F.lit("unreadable"))))
        .when(ring_from_typed(F.col("__top_typed")).isNotNull(), F.array(verdict(F.lit(0), F.size(elems), none)))
        .when(~F.forall(elems, _is_json_list), F.array(verdict(none, none, F.lit("mixed"))))
        .otherwise(per_ring)
    )
    return staged.withColumn("__v", F.explode(verdicts)).select(*df.columns, "__v.*")


# --------------------------------------------------------------------------
# Projection to Lambert-93 (EPSG:2154)
# --------------------------------------------------------------------------

@dataclass(frozen=True)
class LambertConformalConic:
    """Lambert conformal conic with two standard parallels (ellipsoidal form).

    Constants follow the textbook formulation (Snyder, Map Projections: A
    Working Manual, 1987) and are derived from the published parameters.
    """

    semi_major: float
    inverse_flattening: float
    parallel_1: float
    parallel_2: float
    origin_lat: float
    origin_lon: float
    false_easting: float
    false_northing: float

    @property
    def e(self) -> float:
        f = 1.0 / self.inverse_flattening
        return math.sqrt(2 * f - f * f)

    def _m(self, lat: float) -> float:
        s = math.sin(math.radians(lat))
        return math.cos(math.radians(lat)) / math.sqrt(1 - (self.e * s) ** 2)

    def _iso(self, lat: float) -> float:
        """Isometric latitude."""
        s = math.sin(math.radians(lat))
        return math.atanh(s) - self.e * math.atanh(self.e * s)

    @property
    def n(self) -> float:
        return (math.log(self._m(self.parallel_1)) - math.log(self._m(self.parallel_2))) / (
            self._iso(self.parallel_2) - self._iso(self.parallel_1)
        )

    @property
    def c(self) -> float:
        """Radius scale: rho = c * exp(-n * isometric latitude)."""
        return self.semi_major * self._m(self.parallel_1) / self.n * math.exp(
            self.n * self._iso(self.parallel_1)
        )

    @property
    def y_s(self) -> float:
        return self.false_northing + self.c * math.exp(-self.n * self._iso(self.origin_lat))

    def project(self, lon: Column, lat: Column) -> Column:
        """(longitude, latitude) in degrees -> ``struct<x, y>`` in metres."""
        e, n, c, ys = self.e, self.n, self.c, self.y_s
        s = F.sin(F.radians(lat))
        iso = F.atanh(s) - F.lit(e) * F.atanh(F.lit(e) * s)
        rho = F.lit(c) * F.exp(F.lit(-n) * iso)
        theta = F.lit(n) * F.radians(lon - F.lit(self.origin_lon))
        return F.struct(
            (F.lit(self.false_easting) + rho * F.sin(theta)).alias("x"),
            (F.lit(ys) - rho * F.cos(theta)).alias("y"),
        )


# EPSG:2154 (RGF93 / Lambert-93): GRS80 ellipsoid, standard parallels 44N and
# 49N, origin 3E 46.5N, false easting 700000 m, false northing 6600000 m.
LAMBERT_93 = LambertConformalConic(
    semi_major=6378137.0,
    inverse_flattening=298.257222101,
    parallel_1=44.0,
    parallel_2=49.0,
    origin_lat=46.5,
    origin_lon=3.0,
    false_easting=700000.0,
    false_northing=6600000.0,
)


def project_ring(ring: Column, projection: LambertConformalConic = LAMBERT_93) -> Column:
    return F.transform(ring, lambda p: projection.project(p["x"], p["y"]))


# --------------------------------------------------------------------------
# Measures and predicates
# --------------------------------------------------------------------------

def _next_points(ring: Column) -> Column:
    """The ring rotated by one: point i+1 for every i, wrapping to the first."""
    return F.concat(F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))), F.slice(ring, 1, 1))


def ring_area(ring: Column) -> Column:
    """Absolute planar shoelace area of a ring, open or closed.

    Coordinates are taken relative to the first point, which keeps the sum
    well conditioned for projected metres.
    """
    x0 = ring[0]["x"]
    y0 = ring[0]["y"]
    cross = F.zip_with(
        ring,
        _next_points(ring),
        lambda a, b: (a["x"] - x0) * (b["y"] - y0) - (b["x"] - x0) * (a["y"] - y0),
    )
    return F.abs(F.aggregate(cross, F.lit(0.0), lambda acc, v: acc + v)) / 2.0


def polygon_area(polygon: Column) -> Column:
    """Exterior area minus hole areas."""
    signed = F.transform(polygon, lambda r, i: F.when(i == 0, ring_area(r)).otherwise(-ring_area(r)))
    return F.aggregate(signed, F.lit(0.0), lambda acc, a: acc + a)


def geometry_area_m2(geometry: Column, projection: LambertConformalConic = LAMBERT_93) -> Column:
    """Planar area in square metres after projecting every point.

    Polygons are summed, so overlapping parts count twice.
    """
    projected = F.transform(geometry, lambda poly: F.transform(poly, lambda r: project_ring(r, projection)))
    return F.aggregate(F.transform(projected, polygon_area), F.lit(0.0), lambda acc, a: acc + a)


def geometry_kind(geometry: Column) -> Column:
    return F.when(F.size(geometry) == 1, F.lit("Polygon")).when(F.size(geometry) > 1, F.lit("MultiPolygon"))


def close_ring(ring: Column) -> Column:
    """Append the first point when the last one differs from it."""
    last = F.element_at(ring, -1)
    return F.when(
        (last["x"] == ring[0]["x"]) & (last["y"] == ring[0]["y"]), ring
    ).otherwise(F.concat(ring, F.slice(ring, 1, 1)))


def point_in_ring(px: Column, py: Column, ring: Column) -> Column:
    """True when (px, py) is inside the ring or on its boundary.

    Even-odd ray casting along +x with straight edges; the boundary test uses
    the exact cross product of the edge and the point.
    """
    edges = F.zip_with(ring, _next_points(ring), lambda a, b: F.struct(a.alias("a"), b.alias("b")))

    def crosses(e):
        a, b = e["a"], e["b"]
        straddles = (a["y"] > py) != (b["y"] > py)
        x_at = (b["x"] - a["x"]) * (py - a["y"]) / (b["y"] - a["y"]) + a["x"]
        return straddles & (px < x_at)

    def on_edge(e):
        a, b = e["a"], e["b"]
        cross = (b["x"] - a["x"]) * (py - a["y"]) - (b["y"] - a["y"]) * (px - a["x"])
        return (
            (cross == 0)
            & px.between(F.least(a["x"], b["x"]), F.greatest(a["x"], b["x"]))
            & py.between(F.least(a["y"], b["y"]), F.greatest(a["y"], b["y"]))
        )

    odd = (F.size(F.filter(edges, crosses)) % 2) == 1
    return odd | F.exists(edges, on_edge)


# --------------------------------------------------------------------------
# Well-known text
# --------------------------------------------------------------------------

def wkt_number(v: Column) -> Column:
    """Shortest round-trip text of a double; integral values lose ``.0``."""
    integral = (v == F.floor(v)) & (F.abs(v) < F.lit(1e15))
    return F.when(integral, v.cast("long").cast("string")).otherwise(v.cast("string"))


def _ring_wkt(ring: Column) -> Column:
    pts = F.transform(close_ring(ring), lambda p: F.concat_ws(" ", wkt_number(p["x"]), wkt_number(p["y"])))
    return F.concat(F.lit("("), F.array_join(pts, ", "), F.lit(")"))


def _polygon_wkt(polygon: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(polygon, _ring_wkt), ", "), F.lit(")"))


def geometry_to_wkt(geometry: Column) -> Column:
    """``POLYGON ((x y, ...))`` for one polygon, ``MULTIPOLYGON`` for more.

    Rings are closed; NULL or empty geometry gives NULL.
    """
    return (
        F.when(F.size(geometry) == 1, F.concat(F.lit("POLYGON "), _polygon_wkt(geometry[0])))
        .when(
            F.size(geometry) > 1,
            F.concat(
                F.lit("MULTIPOLYGON ("), F.array_join(F.transform(geometry, _polygon_wkt), ", "), F.lit(")")
            ),
        )
    )


_NUM = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_PAIR_RE = rf"^\s*{_NUM}\s+{_NUM}\s*$"
_RING_TEXT = r"\([^()]*\)"
# Skeletons: rings replaced by R, then polygons by P.  Repetition happens on
# the short skeleton only, never once per coordinate.
_POLY_SKELETON = r"\(\s*R(?:\s*,\s*R)*+\s*\)"
_POLYGON_RE = r"(?i)^\s*POLYGON\s*\(\s*R(?:\s*,\s*R)*+\s*\)\s*$"
_MULTI_RE = r"(?i)^\s*MULTIPOLYGON\s*\(\s*P(?:\s*,\s*P)*+\s*\)\s*$"


def _pairs_ok(text: Column, minimum: int = 1) -> Column:
    """Every comma-separated item is an ``x y`` number pair."""
    pairs = F.split(text, ",")
    return (F.size(pairs) >= minimum) & F.forall(pairs, lambda p: p.rlike(_PAIR_RE))


def _pairs_to_ring(text: Column) -> Column:
    """``'x y, x y, ...'`` -> ring (numbers parsed as doubles)."""
    pairs = F.split(F.trim(text), r"\s*,\s*")
    return F.transform(
        pairs,
        lambda p: (lambda xy: F.struct(xy[0].cast("double").alias("x"), xy[1].cast("double").alias("y")))(
            F.split(F.trim(p), r"\s+")
        ),
    )


def _ring_texts(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\(([^()]*)\)"), 1)


def geometry_from_wkt(text: Column) -> Column:
    """Read WKT ``POLYGON`` or ``MULTIPOLYGON``; other text gives NULL."""
    rings_skeleton = F.regexp_replace(text, _RING_TEXT, "R")
    polys_skeleton = F.regexp_replace(rings_skeleton, _POLY_SKELETON, "P")
    rings_ok = F.forall(_ring_texts(text), lambda r: _pairs_ok(r, 3))
    polygons = F.regexp_extract_all(text, F.lit(r"\(\s*(\([^()]*\)(?:\s*,\s*\([^()]*\))*+)\s*\)"), 1)
    def as_rings(t: Column) -> Column:
        return F.transform(_ring_texts(t), _pairs_to_ring)

    return (
        F.when(rings_skeleton.rlike(_POLYGON_RE) & rings_ok, F.array(as_rings(text)))
        .when(polys_skeleton.rlike(_MULTI_RE) & rings_ok, F.transform(polygons, as_rings))
    )


def _geojson_ring(typed_ring: Column) -> Column:
    ok = (F.size(typed_ring) >= 3) & F.forall(typed_ring, _valid_point)
    return F.when(ok, _as_points(typed_ring))


def _geojson_polygon(typed_polygon: Column) -> Column:
    rings = F.transform(typed_polygon, _geojson_ring)
    ok = (F.size(typed_polygon) > 0) & F.forall(rings, lambda r: r.isNotNull())
    return F.when(ok, rings)


def geometry_from_geojson(text: Column) -> Column:
    """Read a GeoJSON ``Polygon`` or ``MultiPolygon`` object (holes kept)."""
    obj = F.from_json(text, "struct<type:string,coordinates:string>")
    single = _geojson_polygon(F.from_json(obj["coordinates"], "array<array<array<double>>>"))
    multi = F.transform(
        F.from_json(obj["coordinates"], "array<array<array<array<double>>>>"), _geojson_polygon
    )
    return (
        F.when((obj["type"] == "Polygon") & single.isNotNull(), F.array(single))
        .when(
            (obj["type"] == "MultiPolygon") & (F.size(multi) > 0) & F.forall(multi, lambda p: p.isNotNull()),
            multi,
        )
    )


def geometry_from_pairs(text: Column) -> Column:
    """Read ``'x y, x y, ...'`` as one ring of at least three points."""
    return F.when(_pairs_ok(text, 3), F.array(F.array(_pairs_to_ring(text))))


def with_normalized_wkt(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: mixed geometry text as canonical closed-ring WKT.

    Tries WKT, then GeoJSON, then bare coordinate pairs; unreadable text,
    other geometry types and NULL give NULL.  The parsed geometry is staged
    in its own column so the writer does not repeat the readers.
    """
    t = F.col(text_col)
    g = F.coalesce(geometry_from_wkt(t), geometry_from_geojson(t), geometry_from_pairs(t))
    return df.withColumn("__g", g).withColumn(out_col, geometry_to_wkt(F.col("__g"))).drop("__g")
