"""Planar geometry on the geometry struct, as JVM higher-order expressions.

A geometry is ``struct<kind, srid, parts: array<array<array<struct<x, y>>>>>``:
parts hold rings, rings hold vertices; for polygon kinds the first ring of a
part is its shell and later rings are holes.  Points and linestrings use one
part with one ring.  ``x`` is longitude.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Web-mercator (EPSG:3857) sphere: half the equator length and the radius, in metres.
MERCATOR_HALF_WORLD = 20037508.342789244
MERCATOR_RADIUS = 6378137.0
# Spatial reference ids read as plain longitude/latitude degrees.
DEGREE_SRIDS = (4326, 4269)
SUPPORTED_SRIDS = (4326, 4269, 3857)


def _map_vertices(shape: Column, fn) -> Column:
    return F.transform(shape["parts"], lambda part: F.transform(
        part, lambda ring: F.transform(ring, fn)))


def to_degrees(shape: Column) -> Column:
    """Bring a 4326, 4269 or 3857 shape to longitude/latitude degrees (srid 4326).

    Other SRIDs give null; callers quarantine those rows first.
    """
    def merc(v):
        lon = v["x"] * 180.0 / MERCATOR_HALF_WORLD
        lat = F.lit(360.0 / math.pi) * F.atan(F.exp(v["y"] / MERCATOR_RADIUS)) - 90.0
        return F.struct(lon.alias("x"), lat.alias("y"))

    srid = shape["srid"]
    parts = (F.when(srid.isin(*DEGREE_SRIDS), shape["parts"])
             .when(srid == 3857, _map_vertices(shape, merc)))
    return F.when(parts.isNotNull(), F.struct(
        shape["kind"].alias("kind"), F.lit(4326).alias("srid"), parts.alias("parts")))


def polygon_from_ring(ring: Column) -> Column:
    """A one-part polygon (srid 4326) from an array of [x, y] coordinate pairs."""
    verts = F.transform(ring, lambda c: F.struct(
        F.get(c, 0).alias("x"), F.get(c, 1).alias("y")))
    return F.struct(F.lit("polygon").alias("kind"), F.lit(4326).alias("srid"),
                    F.array(F.array(verts)).alias("parts"))


def _rings(shape: Column) -> Column:
    """All rings, flagged with whether each is a shell (first ring of its part)."""
    return F.flatten(F.transform(shape["parts"], lambda part: F.transform(
        part, lambda ring, i: F.struct((i == 0).alias("shell"), ring.alias("ring")))))


def _segments(ring: Column) -> Column:
    n = F.size(ring)
    return F.zip_with(F.slice(ring, 1, n - 1), F.slice(ring, 2, n - 1),
                      lambda a, b: F.struct(a.alias("a"), b.alias("b")))


def segments(shape: Column) -> Column:
    """Every edge of every ring, as struct<a: point, b: point>."""
    return F.flatten(F.transform(_rings(shape), lambda r: _segments(r["ring"])))


def vertices(shape: Column) -> Column:
    return F.flatten(F.flatten(shape["parts"]))


def _sum(arr: Column, fn) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + fn(x))


def is_polygonal(shape: Column) -> Column:
    return shape["kind"].isin("polygon", "multipolygon")


def centroid(shape: Column) -> Column:
    """Planar centroid as struct<cx, cy>.

    Polygons: area-weighted over all parts with holes subtracting.  Lines (and
    polygons of zero area): length-weighted mean of segment midpoints.  Zero
    length (points): mean of the vertices.
    """
    rings = _rings(shape)

    def ring_terms(r):
        segs = _segments(r["ring"])
        cross = lambda s: s["a"]["x"] * s["b"]["y"] - s["b"]["x"] * s["a"]["y"]
        area2 = _sum(segs, cross)
        sx = _sum(segs, lambda s: (s["a"]["x"] + s["b"]["x"]) * cross(s))
        sy = _sum(segs, lambda s: (s["a"]["y"] + s["b"]["y"]) * cross(s))
        sign = F.when(r["shell"], 1.0).otherwise(-1.0) * F.signum(area2)
        return F.struct((F.abs(area2) * F.when(r["shell"], 1.0).otherwise(-1.0)).alias("w"),
                        (sx * sign).alias("sx"), (sy * sign).alias("sy"))

    terms = F.transform(rings, ring_terms)
    w = _sum(terms, lambda t: t["w"])
    area_cx = _sum(terms, lambda t: t["sx"]) / (3.0 * w)
    area_cy = _sum(terms, lambda t: t["sy"]) / (3.0 * w)

    segs = segments(shape)
    seg_len = lambda s: F.sqrt((s["b"]["x"] - s["a"]["x"]) ** 2 + (s["b"]["y"] - s["a"]["y"]) ** 2)
    total = _sum(segs, seg_len)
    line_cx = _sum(segs, lambda s: seg_len(s) * (s["a"]["x"] + s["b"]["x"]) / 2.0) / total
    line_cy = _sum(segs, lambda s: seg_len(s) * (s["a"]["y"] + s["b"]["y"]) / 2.0) / total

    verts = vertices(shape)
    n = F.size(verts)
    pt_cx = _sum(verts, lambda v: v["x"]) / n
    pt_cy = _sum(verts, lambda v: v["y"]) / n

    use_area = is_polygonal(shape) & (w != 0)
    cx = F.when(use_area, area_cx).when(total > 0, line_cx).otherwise(pt_cx)
    cy = F.when(use_area, area_cy).when(total > 0, line_cy).otherwise(pt_cy)
    return F.struct(cx.alias("cx"), cy.alias("cy"))


def bbox(shape: Column) -> Column:
    """struct<xmin, ymin, xmax, ymax> over all vertices."""
    verts = vertices(shape)
    xs = F.transform(verts, lambda v: v["x"])
    ys = F.transform(verts, lambda v: v["y"])
    return F.struct(F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
                    F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax"))


def _fmt(v: Column) -> Column:
    return F.concat_ws(" ", v["x"].cast("string"), v["y"].cast("string"))


def _ring_text(ring: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(ring, _fmt), ", "), F.lit(")"))


def _part_text(part: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(part, _ring_text), ", "), F.lit(")"))


def geometry_to_wkt(shape: Column) -> Column:
    """Well-known text of a geometry (the srid is not part of WKT)."""
    kind = shape["kind"]
    parts = shape["parts"]
    first_ring = F.get(F.get(parts, 0), 0)
    return (F.when(F.size(parts) == 0, F.concat(F.upper(kind), F.lit(" EMPTY")))
            .when(kind == "point", F.concat(F.lit("POINT "), _ring_text(first_ring)))
            .when(kind == "linestring", F.concat(F.lit("LINESTRING "), _ring_text(first_ring)))
            .when(kind == "polygon", F.concat(F.lit("POLYGON "), _part_text(F.get(parts, 0))))
            .when(kind == "multipolygon", F.concat(
                F.lit("MULTIPOLYGON ("), F.array_join(F.transform(parts, _part_text), ", "),
                F.lit(")"))))


PARTS_DDL = "array<array<array<struct<x: double, y: double>>>>"


def geometry_from_wkt(text: Column) -> Column:
    """The geometry that well-known text describes, taken as degrees (srid 4326).

    Points, linestrings, polygons and multipolygons, in any letter case; the
    lists of the text are rewritten as JSON arrays, so every digit is kept.
    Null and text of any other form give null.
    """
    kind = F.lower(F.regexp_extract(text, r"^\s*([A-Za-z]+)", 1))
    body = F.regexp_extract(text, r"(?s)^\s*[A-Za-z]+\s*(\(.*\))\s*$", 1)
    digits = F.regexp_replace(body, r"(?<!\d)\.(?=\d)", "0.")
    vertices = F.regexp_replace(digits, r"([-+.\dEe]+)\s+([-+.\dEe]+)", r'{"x":$1,"y":$2}')
    lists = F.translate(vertices, "()", "[]")
    # Kinds with fewer levels of brackets get the missing ones around them.
    nested = (F.when(kind.isin("point", "linestring"), F.concat(F.lit("[["), lists, F.lit("]]")))
              .when(kind == "polygon", F.concat(F.lit("["), lists, F.lit("]")))
              .when(kind == "multipolygon", lists))
    empty = nested.isNotNull() & F.upper(text).rlike(r"^\s*[A-Z]+\s+EMPTY\s*$")
    parts = F.from_json(F.when(empty, "[]").when(body != "", nested), PARTS_DDL)
    return F.when(parts.isNotNull(), F.struct(
        kind.alias("kind"), F.lit(4326).alias("srid"), parts.alias("parts")))
