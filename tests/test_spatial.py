import math
import random

from pyspark.sql import functions as F

from meridian.functions.edges import edge_distance, edge_numbers
from meridian.functions.geometry import bbox, centroid, to_degrees
from meridian.functions.predicates import distance, edges, holds_start, intersects, prepare
from meridian.operators.spatial import (
    GRID_DEGREES, cell_size, covering_join, intersection_join, near_pairs, nearest_join)
from meridian.sources.tables import GEOMETRY_DDL


def v(x, y):
    return {"x": float(x), "y": float(y)}


def poly(*rings, kind="polygon"):
    return {"kind": kind, "srid": 4326, "parts": [[[v(x, y) for x, y in r] for r in rings]]}


def multi(*parts):
    return {"kind": "multipolygon", "srid": 4326,
            "parts": [[[v(x, y) for x, y in r] for r in p] for p in parts]}


def point(x, y):
    return {"kind": "point", "srid": 4326, "parts": [[[v(x, y)]]]}


def line(*pts):
    return {"kind": "linestring", "srid": 4326, "parts": [[[v(x, y) for x, y in pts]]]}


SQUARE = [(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)]
HOLE = [(1, 1), (3, 1), (3, 3), (1, 3), (1, 1)]
DONUT = poly(SQUARE, HOLE)

# (shape, expected intersection with DONUT)
CASES = [
    (point(0.5, 0.5), True), (point(2, 2), False), (point(1, 2), True), (point(4, 4), True),
    (point(5, 5), False), (line((-1, 2), (5, 2)), True), (line((1.5, 1.5), (2.5, 2.5)), False),
    (poly([(1.5, 1.5), (2.5, 1.5), (2.5, 2.5), (1.5, 2.5), (1.5, 1.5)]), False),
    (poly([(-1, -1), (5, -1), (5, 5), (-1, 5), (-1, -1)]), True),
    (poly([(4, 0), (6, 0), (6, 4), (4, 4), (4, 0)]), True),
    (poly([(2, -1), (3, 5), (2.5, 5), (2, -1)]), True),
    (multi([[(10, 10), (11, 10), (11, 11), (10, 10)]], [[(3.5, 3.5), (5, 3.5), (5, 5), (3.5, 3.5)]]), True),
    (line((5, 0), (6, 1)), False),
]


def test_intersects_cases(spark):
    df = spark.createDataFrame([(i, c[0], DONUT) for i, c in enumerate(CASES)],
                               f"i int, a {GEOMETRY_DDL}, b {GEOMETRY_DDL}")
    got = {r.i: r.hit for r in df.select("i", intersects(F.col("a"), F.col("b")).alias("hit")).collect()}
    assert got == {i: c[1] for i, c in enumerate(CASES)}
    sym = {r.i: r.hit for r in df.select("i", intersects(F.col("b"), F.col("a")).alias("hit")).collect()}
    assert sym == got


def test_centroid_and_distance(spark):
    shapes = [DONUT, point(3, 7), line((0, 0), (2, 0), (2, 2)),
              poly([(0, 0), (2, 0), (2, 2), (0, 0)])]
    df = spark.createDataFrame([(s,) for s in shapes], f"g {GEOMETRY_DDL}")
    rows = df.select(centroid(F.col("g")).alias("c")).collect()
    assert (rows[0].c.cx, rows[0].c.cy) == (2.0, 2.0)
    assert (rows[1].c.cx, rows[1].c.cy) == (3.0, 7.0)
    assert math.isclose(rows[2].c.cx, 1.5) and math.isclose(rows[2].c.cy, 0.5)
    assert math.isclose(rows[3].c.cx, 4 / 3) and math.isclose(rows[3].c.cy, 2 / 3)
    pair = spark.createDataFrame([(point(7, 2), DONUT), (point(2, 2), DONUT)],
                                 f"a {GEOMETRY_DDL}, b {GEOMETRY_DDL}")
    d = [r.d for r in pair.select(distance(F.col("a"), F.col("b")).alias("d")).collect()]
    assert d == [3.0, 1.0]


def test_mercator_to_degrees(spark):
    m = {"kind": "point", "srid": 3857, "parts": [[[{"x": 20037508.342789244 / 2, "y": 0.0}]]]}
    bad = {"kind": "point", "srid": 2163, "parts": [[[{"x": 1.0, "y": 1.0}]]]}
    df = spark.createDataFrame([(m,), (bad,)], f"g {GEOMETRY_DDL}")
    rows = df.select(to_degrees(F.col("g")).alias("d")).collect()
    v = rows[0].d.parts[0][0][0]
    assert rows[0].d.srid == 4326 and math.isclose(v.x, 90.0) and abs(v.y) < 1e-9
    assert rows[1].d is None


def _random_shapes(rng, n, prefix):
    out = []
    for i in range(n):
        x, y = rng.uniform(-5, 5), rng.uniform(-5, 5)
        k = rng.random()
        if k < 0.4:
            g = point(round(x, 1), round(y, 1))
        elif k < 0.6:
            g = line((x, y), (x + rng.uniform(-2, 2), y + rng.uniform(-2, 2)))
        else:
            r = rng.uniform(0.2, 2)
            g = poly([(x, y), (x + r, y), (x + r, y + r), (x, y + r), (x, y)])
        out.append((f"{prefix}{i}", g))
    return out


def test_grid_join_equals_brute_force(spark):
    rng = random.Random(7)
    left = spark.createDataFrame(_random_shapes(rng, 60, "a"), f"lid string, ls {GEOMETRY_DDL}")
    right = spark.createDataFrame(_random_shapes(rng, 40, "b"), f"rid string, rs {GEOMETRY_DDL}")
    brute = {(r.lid, r.rid) for r in left.crossJoin(right)
             .where(intersects(F.col("ls"), F.col("rs"))).collect()}
    for size in (0.3, 1.0, 4.0):
        got = [(r.lid, r.rid) for r in intersection_join(left, right, "ls", "rs", size).collect()]
        assert len(got) == len(set(got)) and set(got) == brute


def test_nearest_join_equals_brute_force(spark):
    rng = random.Random(11)
    left = spark.createDataFrame(_random_shapes(rng, 30, "a"), f"lid string, ls {GEOMETRY_DDL}")
    right = spark.createDataFrame(_random_shapes(rng, 12, "b"), f"rid string, rs {GEOMETRY_DDL}")
    all_pairs = left.crossJoin(right).withColumn("d", distance(F.col("ls"), F.col("rs"))).collect()
    best = {}
    for r in all_pairs:
        best[r.lid] = min(best.get(r.lid, math.inf), r.d)
    brute = {(r.lid, r.rid) for r in all_pairs if r.d == best[r.lid]}
    got = [(r.lid, r.rid) for r in nearest_join(left, right, ["lid"], "ls", "rs", 0.1).collect()]
    assert len(got) == len(set(got)) and set(got) == brute


def test_near_pairs_stay_few_where_geometries_are_dense(spark, tmp_path):
    # All lie within half a degree, beside one far away.
    rng = random.Random(3)
    spots = lambda n: [(i, point(rng.uniform(0, 0.5), rng.uniform(0, 0.5))) for i in range(n)]
    left = spark.createDataFrame(spots(200), f"_left long, ls {GEOMETRY_DDL}").withColumn("_box", bbox(F.col("ls")))
    right = spark.createDataFrame([*spots(3000), (3000, point(90, 40))], f"_right long, rs {GEOMETRY_DDL}")
    pairs = near_pairs(left, right.withColumn("_box", bbox(F.col("rs"))), "ls", "rs", 0.0, f"{tmp_path}/nodes")
    assert pairs.select("_left").distinct().count() == 200
    assert pairs.count() < 200 * 5


def test_edge_distance_equals_distance(spark):
    rng = random.Random(5)
    left = spark.createDataFrame(_random_shapes(rng, 30, "a"), f"lid string, ls {GEOMETRY_DDL}")
    right = spark.createDataFrame([*_random_shapes(rng, 30, "b"), ("donut", DONUT)], f"rid string, rs {GEOMETRY_DDL}")
    a, b = F.col("ls"), F.col("rs")
    got = left.crossJoin(right).select(
        distance(a, b).alias("expected"), holds_start(a, b).alias("inside"),
        edge_distance(edge_numbers(edges(a)), edge_numbers(edges(b))).alias("gap")).collect()
    assert all(r.expected == (0.0 if r.inside else r.gap) for r in got)


def test_covering_join_counts_edges(spark):
    pts = spark.createDataFrame([("p", 4.0, 2.0), ("q", 2.0, 2.0), ("r", 0.5, 0.5)],
                                "pid string, x double, y double")
    polys = spark.createDataFrame([(1, DONUT)], f"cid int, shape {GEOMETRY_DDL}")
    got = {r.pid for r in covering_join(pts, polys, "x", "y", "shape").collect()}
    assert got == {"p", "r"}


def test_spatial_plans_have_no_nested_loops(spark, sf0001):
    from meridian.plans import hazard
    for df in (hazard.assets_in_alert_areas(spark, sf0001), hazard.asset_cell_forecast(spark, sf0001)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_covering_join_cells_follow_the_polygons(spark):
    # Many small squares in one place: wide cells would pair each point with all of them.
    squares = [(i, i % 40 / 100, i // 40 / 100) for i in range(1600)]
    polys = spark.createDataFrame(
        [(i, poly([(x, y), (x + 0.02, y), (x + 0.02, y + 0.02), (x, y + 0.02), (x, y)])) for i, x, y in squares],
        f"pid int, shape {GEOMETRY_DDL}")
    assert math.isclose(cell_size(polys, "shape"), 0.02, rel_tol=1e-9)
    assert cell_size(polys.limit(0), "shape") == cell_size(spark.createDataFrame(
        [(1, point(1, 1))], polys.schema), "shape") == GRID_DEGREES
    pts = [(k, 0.005 + k % 21 / 50, 0.013 + k // 21 / 50) for k in range(400)]
    got = {(r.k, r.pid) for r in covering_join(spark.createDataFrame(pts, "k int, px double, py double"),
                                               polys, "px", "py", "shape").collect()}
    assert got == {(k, i) for k, px, py in pts for i, x, y in squares if x <= px <= x + 0.02 and y <= py <= y + 0.02}


def test_prepared_geometries_hold_each_edge_once(spark):
    prepared = spark.createDataFrame([(DONUT,)], f"g {GEOMETRY_DDL}").select(prepare(F.col("g")).alias("p")).first().p
    assert [[len(ring) for ring in part] for part in prepared.parts] == [[4, 4]]
    assert tuple(prepared.box) == (0.0, 0.0, 4.0, 4.0) and "shape" not in prepared
