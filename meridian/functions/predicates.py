"""Exact planar predicates and distances on geometry structs (JVM expressions).

Two geometries intersect when an edge of one meets an edge of the other
(touching counts), or a vertex of one lies inside or on the other.  Points are
treated as zero-length edges, so point/line and point/point cases need no
special code.  Holes are outside their polygon; a hole's boundary belongs to
the polygon.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meridian.functions.geometry import bbox, is_polygonal


def _orient(a, b, c):
    return F.signum((b["x"] - a["x"]) * (c["y"] - a["y"]) - (b["y"] - a["y"]) * (c["x"] - a["x"]))


def _within_box(a, b, p):
    return ((p["x"] >= F.least(a["x"], b["x"])) & (p["x"] <= F.greatest(a["x"], b["x"]))
            & (p["y"] >= F.least(a["y"], b["y"])) & (p["y"] <= F.greatest(a["y"], b["y"])))


def on_segment(a, b, p):
    return (_orient(a, b, p) == 0) & _within_box(a, b, p)


def segments_meet(s, t):
    """Closed segments s=(a, b) and t=(a, b) share at least one point."""
    p1, p2, q1, q2 = s["a"], s["b"], t["a"], t["b"]
    o1, o2 = _orient(p1, p2, q1), _orient(p1, p2, q2)
    o3, o4 = _orient(q1, q2, p1), _orient(q1, q2, p2)
    proper = (o1 * o2 < 0) & (o3 * o4 < 0)
    return (proper | ((o1 == 0) & _within_box(p1, p2, q1)) | ((o2 == 0) & _within_box(p1, p2, q2))
            | ((o3 == 0) & _within_box(q1, q2, p1)) | ((o4 == 0) & _within_box(q1, q2, p2)))


def _ring_edges(ring):
    n = F.size(ring)
    pairs = F.zip_with(F.slice(ring, 1, n - 1), F.slice(ring, 2, n - 1),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    single = F.array(F.struct(F.get(ring, 0).alias("a"), F.get(ring, 0).alias("b")))
    return F.when(n == 1, single).otherwise(pairs)


def edges(shape: Column) -> Column:
    """Every edge of every ring; a lone vertex becomes a zero-length edge."""
    return F.flatten(F.flatten(F.transform(shape["parts"], lambda part: F.transform(
        part, _ring_edges))))


def _crosses(s, p):
    """The ray from p to greater x crosses the segment."""
    return (((s["a"]["y"] > p["y"]) != (s["b"]["y"] > p["y"]))
            & (p["x"] < (s["b"]["x"] - s["a"]["x"]) * (p["y"] - s["a"]["y"])
               / (s["b"]["y"] - s["a"]["y"]) + s["a"]["x"]))


def _ring_contains(ring, p):
    """Crossing-number test: p strictly inside or on the ring."""
    n = F.size(ring)
    segs = F.zip_with(F.slice(ring, 1, n - 1), F.slice(ring, 2, n - 1),
                      lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    crossings = F.aggregate(segs, F.lit(0), lambda acc, s: acc + F.when(_crosses(s, p), 1).otherwise(0))
    return crossings % 2 == 1


def _ring_boundary(ring, p):
    return F.exists(_ring_edges(ring), lambda s: on_segment(s["a"], s["b"], p))


def polygon_covers(shape: Column, p) -> Column:
    """p lies inside or on a polygon or multipolygon (holes excluded)."""
    def part_covers(part):
        shell = F.get(part, 0)
        in_shell = _ring_boundary(shell, p) | _ring_contains(shell, p)
        holes = F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(1)))
        in_hole = F.when(F.size(part) > 1, F.exists(
            holes, lambda h: _ring_contains(h, p) & ~_ring_boundary(h, p))).otherwise(False)
        return in_shell & ~in_hole
    return F.exists(shape["parts"], part_covers)


def _first_vertices(shape: Column) -> Column:
    return F.flatten(F.transform(shape["parts"], lambda part: F.transform(
        part, lambda ring: F.get(ring, 0))))


def prepare(shape: Column) -> Column:
    """The edges of every ring of a geometry, its ring start vertices and its box, computed once.

    Joins add this column on each side before pairing rows, so the nested
    loops of the exact tests read precomputed arrays.
    """
    rings = F.transform(shape["parts"], lambda part: F.transform(part, _ring_edges))
    return F.struct(rings.alias("parts"), _first_vertices(shape).alias("starts"),
                    is_polygonal(shape).alias("polygonal"), bbox(shape).alias("box"))


def holds_start(a: Column, b: Column) -> Column:
    """A polygon of one geometry covers the first vertex of a ring of the other."""
    covers = lambda shape, other: is_polygonal(shape) & F.exists(_first_vertices(other), lambda v: polygon_covers(shape, v))
    return covers(a, b) | covers(b, a)


def _meets_box(s, box):
    """The box around a segment shares a point with ``box``."""
    a, b = s["a"], s["b"]
    return (((a["x"] <= box["xmax"]) | (b["x"] <= box["xmax"])) & ((a["x"] >= box["xmin"]) | (b["x"] >= box["xmin"]))
            & ((a["y"] <= box["ymax"]) | (b["y"] <= box["ymax"])) & ((a["y"] >= box["ymin"]) | (b["y"] >= box["ymin"])))


def _any_edge(p: Column, test) -> Column:
    return F.exists(p["parts"], lambda part: F.exists(part, lambda ring: F.exists(ring, test)))


def _surrounds(p: Column, v) -> Column:
    """A vertex that is on no edge of a prepared polygon lies inside it."""
    def odd(ring):
        return F.aggregate(ring, F.lit(False), lambda inside, s: F.when(_crosses(s, v), ~inside).otherwise(inside))
    holes = lambda part: F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(1)))
    return F.exists(p["parts"], lambda part: odd(F.get(part, 0)) & ~F.exists(holes(part), odd))


def intersects_prepared(pa: Column, pb: Column) -> Column:
    """Exact intersection test of two prepared geometries.

    Only edges near the other geometry are compared.  Where no edges meet, no
    vertex is on an edge, so counting crossings tells what lies inside.
    """
    edges_meet = _any_edge(pb, lambda t: _meets_box(t, pa["box"]) & _any_edge(pa, lambda s: segments_meet(s, t)))
    a_in_b = pb["polygonal"] & F.exists(pa["starts"], lambda v: _surrounds(pb, v))
    b_in_a = pa["polygonal"] & F.exists(pb["starts"], lambda v: _surrounds(pa, v))
    return edges_meet | a_in_b | b_in_a


def intersects(a: Column, b: Column) -> Column:
    """Exact intersection test of two geometries (boundary contact counts)."""
    return intersects_prepared(prepare(a), prepare(b))


def _point_segment_d2(p, s):
    dx, dy = s["b"]["x"] - s["a"]["x"], s["b"]["y"] - s["a"]["y"]
    len2 = dx * dx + dy * dy
    t = F.when(len2 == 0, 0.0).otherwise(F.least(F.greatest(
        ((p["x"] - s["a"]["x"]) * dx + (p["y"] - s["a"]["y"]) * dy) / len2, F.lit(0.0)), F.lit(1.0)))
    ex, ey = p["x"] - (s["a"]["x"] + t * dx), p["y"] - (s["a"]["y"] + t * dy)
    return ex * ex + ey * ey


def _segments_d2(s, t):
    return F.least(_point_segment_d2(s["a"], t), _point_segment_d2(s["b"], t),
                   _point_segment_d2(t["a"], s), _point_segment_d2(t["b"], s))


def distance_prepared(pa: Column, pb: Column) -> Column:
    """Planar distance of two prepared geometries (0 when they intersect)."""
    ea, eb = (F.flatten(F.flatten(p["parts"])) for p in (pa, pb))
    d2 = F.aggregate(ea, F.lit(float("inf")), lambda acc, s: F.aggregate(
        eb, acc, lambda acc2, t: F.least(acc2, _segments_d2(s, t))))
    return F.when(intersects_prepared(pa, pb), F.lit(0.0)).otherwise(F.sqrt(d2))


def distance(a: Column, b: Column) -> Column:
    """Planar distance: 0 when the geometries intersect, else the closest approach."""
    return distance_prepared(prepare(a), prepare(b))
