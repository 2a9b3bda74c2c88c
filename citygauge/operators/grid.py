"""Spatial joins over square cells: every shape that holds a point, and the nearest site.

Both are equi-joins on cell numbers, so no point meets shapes or sites that are
far away.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

# Side of the cells in which points meet shapes, in degrees.
SHAPE_CELL = 0.001
# Cells are drawn this much larger when shapes are cut, so that rounding moves no point out of its cell.
MARGIN = 1e-9
# The points of a more crowded cell are dealt to several tasks.
POINTS_AT_ONCE = 50_000
TESTS_AT_ONCE = 500_000


def _cell(value: Column, size: Column) -> Column:
    return F.floor(value / size).cast("long")


def edges_by_cell(xs: np.ndarray, ys: np.ndarray, cell_x: np.ndarray, cell_y: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each cell that a ring reaches, its place and the edges that decide what the ring holds there.

    Rays run to the right, so these are the edges level with the cell that don't
    end left of it.  A cell that lies inside as a whole comes without edges.
    ``cell_x`` is sorted.
    """
    edges = np.stack([xs, ys, np.roll(xs, -1), np.roll(ys, -1)])
    x0, x1 = np.minimum(edges[0], edges[2]), np.maximum(edges[0], edges[2])
    y0, y1 = np.minimum(edges[1], edges[3]), np.maximum(edges[1], edges[3])
    first = np.searchsorted(cell_x, np.floor(x0.min() / SHAPE_CELL) - 1)
    last = np.searchsorted(cell_x, np.floor(x1.max() / SHAPE_CELL) + 1, "right")
    level = cell_y[first:last]
    near = (level >= np.floor(y0.min() / SHAPE_CELL) - 1) & (level <= np.floor(y1.max() / SHAPE_CELL) + 1)
    for n in (first + np.flatnonzero(near)).tolist():
        left, right = cell_x[n] * SHAPE_CELL - MARGIN, (cell_x[n] + 1) * SHAPE_CELL + MARGIN
        low, high = cell_y[n] * SHAPE_CELL - MARGIN, (cell_y[n] + 1) * SHAPE_CELL + MARGIN
        ahead = (y1 >= low) & (y0 <= high) & (x1 >= left)
        if (ahead & (x0 <= right)).any():
            yield n, edges[:, ahead]
        elif (ahead & ((edges[1] > low) != (edges[3] > low))).sum() % 2:
            yield n, edges[:, :0]


def held_by_edges(px: np.ndarray, py: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Even-odd test of points against edges; a point on an edge is inside."""
    ax, ay, bx, by = edges[:, :, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        crossed = ((ay > py) != (by > py)) & (px < (bx - ax) * (py - ay) / (by - ay) + ax)
    on = (bx - ax) * (py - ay) - (by - ay) * (px - ax) == 0
    on &= (px >= np.minimum(ax, bx)) & (px <= np.maximum(ax, bx)) & (py >= np.minimum(ay, by)) & (py <= np.maximum(ay, by))
    return (crossed.sum(axis=0) % 2 == 1) | on.any(axis=0)


def shapes_holding(points: DataFrame, rings: DataFrame, x: str, y: str, summed: str | None = None) -> DataFrame:
    """Pairs of rows (point, shape) where a ring's inside or boundary holds the point.

    ``rings`` has a column ``ring``, an array of points; rings that agree in all
    other columns are one shape.  Points for which the column ``summed`` is true
    are only counted: their rows have null for the point, and ``held`` says how
    many points the row stands for.

    Rings are cut at the cells that hold points, so a point is tested against
    the edges near it.  The driver gets the number of points of each such cell.
    """
    own, named = points.columns, [c for c in rings.columns if c != "ring"]
    in_cells = points.withColumns({"cx": _cell(F.col(x), F.lit(SHAPE_CELL)), "cy": _cell(F.col(y), F.lit(SHAPE_CELL))})
    cells = in_cells.groupBy("cx", "cy").agg(F.count("*").alias("n")).toPandas().sort_values("cx")
    cell_x, cell_y = cells["cx"].to_numpy(np.int64), cells["cy"].to_numpy(np.int64)
    parts = -(-cells["n"].to_numpy(np.int64) // POINTS_AT_ONCE)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for n, ring in enumerate(batch.column("ring")):
                if not ring.is_valid or not len(ring):
                    continue
                xs, ys = (ring.values.field(axis).to_numpy(zero_copy_only=False) for axis in ("x", "y"))
                for cell, edges in edges_by_cell(xs, ys, cell_x, cell_y):
                    found += [(n, cell_x[cell], cell_y[cell], part, edges.tobytes()) for part in range(parts[cell])]
            if found:
                row, *columns = zip(*found)
                kept = [batch.column(c).take(pa.array(row)) for c in named]
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    kept + [pa.array(c, kind) for c, kind in zip(columns, kinds)], names=[*named, "cx", "cy", "part", "edges"]
                )

    def meet(near: pa.Table, pieces: pa.Table) -> pa.Table:
        order = np.argsort(near[y].to_numpy())
        px, py = near[x].to_numpy()[order], near[y].to_numpy()[order]
        counted = near[summed].to_numpy()[order].astype(bool) if summed else np.zeros(len(px), bool)
        shapes = defaultdict(list)
        for n, row in enumerate(pieces.select(named).to_pylist()):
            shapes[tuple(row.values())].append(n)
        edges = pieces["edges"].to_pylist()
        point, shape, held = [np.zeros(0, np.int64)], [], []
        for members in shapes.values():
            inside = np.zeros(len(px), bool)
            for n in members:
                sides = np.frombuffer(edges[n]).reshape(4, -1)
                if not sides.size:
                    inside[:] = True
                    break
                first, last = np.searchsorted(py, sides[1::2].min()), np.searchsorted(py, sides[1::2].max(), "right")
                step = max(1, TESTS_AT_ONCE // sides.shape[1])
                for at in range(first, last, step):
                    few = slice(at, min(at + step, last))
                    inside[few] |= held_by_edges(px[few], py[few], sides)
            listed, total = order[inside & ~counted], int((inside & counted).sum())
            point += [listed, [-1]] if total else [listed]
            held += [1] * len(listed) + [total] * bool(total)
            shape += [members[0]] * (len(listed) + bool(total))
        point = np.concatenate(point).astype(np.int64)
        chosen = pa.array(point, mask=point < 0)
        return pa.table(
            [near[c].take(chosen) for c in own] + [pieces[c].take(pa.array(shape, pa.int64())) for c in named]
            + [pa.array(held, pa.int64())], names=[*own, *named, "held"],
        )

    part = F.lit(0)
    if (parts > 1).any():
        crowded = [(int(cx), int(cy), int(n)) for cx, cy, n in zip(cell_x, cell_y, parts) if n > 1]
        crowded = points.sparkSession.createDataFrame(crowded, "cx long, cy long, parts long")
        in_cells = in_cells.join(F.broadcast(crowded), ["cx", "cy"], "left")
        part = F.pmod(F.xxhash64(*own), F.coalesce("parts", F.lit(1)))
    near = in_cells.select(*own, "cx", "cy", part.cast("long").alias("part"))
    columns = [rings.schema[c] for c in named]
    place = [StructField(c, LongType()) for c in ("cx", "cy", "part")]
    pieces = rings.mapInArrow(cut, StructType([*columns, *place]).add("edges", "binary"))
    nullable = [StructField(f.name, f.dataType) for f in [*points.schema, *columns]]
    both = near.groupBy("cx", "cy", "part").cogroup(pieces.groupBy("cx", "cy", "part"))
    return both.applyInArrow(meet, StructType([*nullable, StructField("held", LongType())]))


def nearest_distance(places: DataFrame, sites: DataFrame, key: list[str], out: str, cell: float) -> DataFrame:
    """Add ``out``: the planar distance from each place (x, y) to the nearest site (x, y).

    Around each place, squares of three by three cells grow, by doubling the
    cells, until one holds a site.  The nearest site then lies within three cell
    sides, so it is among those of the square with cells four times as large.
    ``out`` is null when there are no sites.
    """
    sites = sites.select(F.col("x").alias("sx"), F.col("y").alias("sy")).distinct()
    both = places.select("x", "y").unionByName(sites.select(F.col("sx").alias("x"), F.col("sy").alias("y")))
    width, height = both.agg(F.max("x") - F.min("x"), F.max("y") - F.min("y")).first()
    top = max(0, ceil(log2(max(width or 0.0, height or 0.0, cell) / cell)))  # its square spans everything
    size = F.lit(float(cell)) * F.pow(F.lit(2.0), F.col("level"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(top + 2)))

    def around(df: DataFrame) -> DataFrame:
        near = F.explode(F.sequence(F.lit(-1), F.lit(1)))
        moved = df.withColumn("dx", near).withColumn("dy", near)
        return moved.withColumns({
            "cx": _cell(F.col("x"), size) + F.col("dx"), "cy": _cell(F.col("y"), size) + F.col("dy"),
        }).drop("dx", "dy")

    in_cells = sites.withColumn("level", levels).withColumns({"cx": _cell(F.col("sx"), size), "cy": _cell(F.col("sy"), size)})
    occupied = in_cells.select("level", "cx", "cy").distinct()
    asked = around(places.select(*key, "x", "y").withColumn("level", levels).where(F.col("level") <= top))
    first = asked.join(occupied, ["level", "cx", "cy"]).groupBy(*key, "x", "y").agg((F.min("level") + 2).alias("level"))
    distance = F.sqrt(F.pow(F.col("x") - F.col("sx"), F.lit(2)) + F.pow(F.col("y") - F.col("sy"), F.lit(2)))
    best = around(first).join(in_cells, ["level", "cx", "cy"]).groupBy(*key).agg(F.min(distance).alias(out))
    return places.join(best, key, "left")
