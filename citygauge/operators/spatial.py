"""Point-in-polygon assignment as a band-indexed equi-join.

Spark has no spatial join, and a cross join of points with shapes would test
every pair.  Instead the edges of every shape ring are registered in the
horizontal latitude bands they span.  Even-odd ray casting along +x from a
point only ever meets edges whose latitude range contains the point's
latitude, and all of those lie in the point's own band; so each point joins
exactly one band row (an equi-join on the band number, no fan-out) holding,
per candidate ring, its key, bounding box and the few edges in that band.
The exact test then runs in-row as one ``aggregate`` over those edges, and
the first containing candidate (candidates are sorted by key) wins.

The band table is derived from the shapes only, so its size does not grow
with the points.  It is joined without a hint: adaptive query execution
measures it once its own shuffle has run and broadcasts it only when it is
small, keeping a shuffle join on the band (with skew splitting) otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Band height in degrees of latitude (about 220 m).
BAND_DEGREES = 0.002


def _band(v: Column, size: float) -> Column:
    # Division and floor are monotonic, so an edge whose latitude range holds
    # a point's latitude always spans the point's band.  Values off the globe
    # fall into the outermost bands, so a stray point doesn't span millions.
    inside = F.greatest(F.least(v, F.lit(90.0)), F.lit(-90.0))
    return F.floor(inside / F.lit(size)).cast("long")


def ring_edges(ring: Column) -> Column:
    """A ring's edges, the one from its last point to its first included."""
    following = F.concat(F.slice(ring, 2, F.greatest(F.size(ring) - 1, F.lit(0))), F.slice(ring, 1, 1))
    return F.zip_with(
        ring, following,
        lambda a, b: F.struct(a["x"].alias("ax"), a["y"].alias("ay"), b["x"].alias("bx"), b["y"].alias("by")),
    )


def shape_bands(shapes: DataFrame, key: str, geometry: str, size: float = BAND_DEGREES) -> DataFrame:
    """Band table: band -> candidate rings sorted by key and part.

    Every exterior ring of every polygon is one candidate (holes are not
    subtracted).  A candidate carries its key, part number, bounding box and
    the ring edges that span the band.
    """
    # Identical rings of one key (repeated shape rows) are kept once; distinct
    # rings get distinct ids so their edges never mix.
    rings = shapes.select(
        F.col(key).alias("k"),
        F.posexplode(F.transform(F.col(geometry), lambda poly: poly[0])).alias("part", "ring"),
    ).dropDuplicates(["k", "ring"]).select(
        "k",
        "part",
        F.xxhash64("ring").alias("rid"),
        F.array_min(F.transform("ring", lambda p: p["x"])).alias("x0"),
        F.array_max(F.transform("ring", lambda p: p["x"])).alias("x1"),
        F.array_min(F.transform("ring", lambda p: p["y"])).alias("y0"),
        F.array_max(F.transform("ring", lambda p: p["y"])).alias("y1"),
        ring_edges(F.col("ring")).alias("edges"),
    )
    edges = rings.select("k", "part", "rid", "x0", "x1", "y0", "y1", F.explode("edges").alias("e"))
    banded = edges.select(
        "k", "part", "rid", "x0", "x1", "y0", "y1", "e",
        F.explode(
            F.sequence(_band(F.least("e.ay", "e.by"), size), _band(F.greatest("e.ay", "e.by"), size))
        ).alias("band"),
    )
    per_ring = banded.groupBy("band", "k", "part", "rid", "x0", "x1", "y0", "y1").agg(
        F.collect_list("e").alias("edges")
    )
    return per_ring.groupBy("band").agg(
        F.sort_array(F.collect_list(F.struct("k", "part", "rid", "x0", "x1", "y0", "y1", "edges"))).alias("cands")
    )


def point_in_edges(px: Column, py: Column, edges: Column) -> Column:
    """Inside-or-on-boundary test of (px, py) against a ring's edges.

    One pass: the accumulator carries the crossing parity and an on-edge flag.
    Edges must include every ring edge whose latitude range holds ``py``.
    """

    def step(acc, e):
        straddles = (e["ay"] > py) != (e["by"] > py)
        x_at = (e["bx"] - e["ax"]) * (py - e["ay"]) / (e["by"] - e["ay"]) + e["ax"]
        crosses = straddles & (px < x_at)
        cross = (e["bx"] - e["ax"]) * (py - e["ay"]) - (e["by"] - e["ay"]) * (px - e["ax"])
        on = (
            (cross == 0)
            & px.between(F.least(e["ax"], e["bx"]), F.greatest(e["ax"], e["bx"]))
            & py.between(F.least(e["ay"], e["by"]), F.greatest(e["ay"], e["by"]))
        )
        return F.struct((acc["odd"] != crosses).alias("odd"), (acc["on"] | on).alias("on"))

    start = F.struct(F.lit(False).alias("odd"), F.lit(False).alias("on"))
    result = F.aggregate(edges, start, step)
    return result["odd"] | result["on"]


def assign_points(
    points: DataFrame, lon: str, lat: str, bands: DataFrame, out: str, size: float = BAND_DEGREES
) -> DataFrame:
    """Add ``out``: the lowest key whose ring contains (lon, lat), else NULL.

    Points on a ring's boundary count as inside.
    """
    keyed = points.withColumn("__band", _band(F.col(lat), size))
    joined = keyed.join(bands.withColumnRenamed("band", "__band"), on="__band", how="left")
    px, py = F.col(lon), F.col(lat)
    hits = F.filter(
        F.col("cands"),
        lambda c: px.between(c["x0"], c["x1"]) & py.between(c["y0"], c["y1"]) & point_in_edges(px, py, c["edges"]),
    )
    return joined.withColumn(out, F.try_element_at(hits, F.lit(1))["k"]).drop("__band", "cands")
