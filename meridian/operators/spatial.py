"""Distributed spatial joins over geometry structs.

Spark has no spatial index, and a bare predicate in a join condition plans a
nested loop.  Exploded geometry sides are large and their size estimate is
not, so the grid joins ask for a shuffled hash join; adaptive execution can
still switch to a broadcast once the measured side turns out small.  The
grid joins first cover every geometry's bounding box with the cells of a regular grid and equi-join on the cell, so each exact test runs
only for pairs that share a cell.  A pair sharing several cells is kept only
in the cell holding the lower-left corner of the two boxes' overlap, so each
pair is tested and emitted once without a distinct step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.functions.edges import edge_distance, edge_numbers
from meridian.functions.geometry import bbox
from meridian.functions.predicates import edges, holds_start, intersects_prepared, polygon_covers, prepare
from meridian.operators.joins import broadcast_if_small
from meridian.session import run_dir, ship_package

GRID_DEGREES = 0.5
# Numbers of narrower cells would not fit an int.
LEAST_CELL = 1e-6
# Depths that a tree of boxes may have; the cells of the last are a millionth as wide as all.
DEPTHS = 10
# Geometries in a cell, seen from one of them, up to which cells are not divided further.
CROWD = 4
# Rows of a tree's depth that are copied to every executor.
BROADCAST_NODES = 50_000
# Left rows of a nearest join in one task.
ROWS_PER_TASK = 50_000


def _cells(box, size: float, pad=None):
    pad = F.lit(0.0) if pad is None else pad
    x0 = F.floor((box["xmin"] - pad) / size).cast("int")
    x1 = F.floor((box["xmax"] + pad) / size).cast("int")
    y0 = F.floor((box["ymin"] - pad) / size).cast("int")
    y1 = F.floor((box["ymax"] + pad) / size).cast("int")
    return F.flatten(F.transform(F.sequence(x0, x1), lambda i: F.transform(
        F.sequence(y0, y1), lambda j: F.struct(i.alias("gx"), j.alias("gy")))))


def _boxed(df: DataFrame, shape_col: str, prefix: str, size: float, pad=None) -> DataFrame:
    out = df.withColumn(f"{prefix}box", bbox(F.col(shape_col)))
    cells = _cells(F.col(f"{prefix}box"), size, pad)
    return out.withColumn("_cell", F.explode(cells)).select(
        "*", F.col("_cell.gx").alias("gx"), F.col("_cell.gy").alias("gy")).drop("_cell")


def _box_gap(a, b):
    """Least distance between two boxes (0 when they overlap): a lower bound."""
    dx = F.greatest(b["xmin"] - a["xmax"], a["xmin"] - b["xmax"], F.lit(0.0))
    dy = F.greatest(b["ymin"] - a["ymax"], a["ymin"] - b["ymax"], F.lit(0.0))
    return F.sqrt(dx * dx + dy * dy)


def _overlap_owner(lbox, rbox, size: float, lpad=None):
    lpad = F.lit(0.0) if lpad is None else lpad
    lx0, ly0 = lbox["xmin"] - lpad, lbox["ymin"] - lpad
    lx1, ly1 = lbox["xmax"] + lpad, lbox["ymax"] + lpad
    overlap = ((lx0 <= rbox["xmax"]) & (rbox["xmin"] <= lx1)
               & (ly0 <= rbox["ymax"]) & (rbox["ymin"] <= ly1))
    ox = F.floor(F.greatest(lx0, rbox["xmin"]) / size).cast("int")
    oy = F.floor(F.greatest(ly0, rbox["ymin"]) / size).cast("int")
    return overlap & (ox == F.col("gx")) & (oy == F.col("gy"))


def intersection_join(left: DataFrame, right: DataFrame, left_shape: str, right_shape: str,
                      size: float = GRID_DEGREES) -> DataFrame:
    """Inner join of rows whose geometries intersect (boundary contact counts).

    Column names other than the shapes must differ between the sides.
    """
    lb = _boxed(left, left_shape, "_l", size).withColumn("_lp", prepare(F.col(left_shape)))
    rb = _boxed(right, right_shape, "_r", size).withColumn("_rp", prepare(F.col(right_shape)))
    pairs = lb.join(rb.hint("shuffle_hash"), ["gx", "gy"]).where(_overlap_owner(F.col("_lbox"), F.col("_rbox"), size))
    return pairs.where(intersects_prepared(F.col("_lp"), F.col("_rp"))) \
        .drop("gx", "gy", "_lbox", "_rbox", "_lp", "_rp")


def cell_size(shapes: DataFrame, shape_col: str) -> float:
    """Width of grid cells of which a shape's box covers about four on average.

    Wider cells would bring each point together with ever more shapes as these get denser.
    """
    box = bbox(F.col(shape_col))
    mean = (shapes.select((box["xmax"] - box["xmin"]).alias("w"), (box["ymax"] - box["ymin"]).alias("h"))
            .agg(F.greatest(F.avg("w"), F.avg("h"), F.sqrt(F.avg(F.col("w") * F.col("h"))))).first()[0])
    return max(mean, LEAST_CELL) if mean else GRID_DEGREES


def covering_join(points: DataFrame, polygons: DataFrame, x: str, y: str, polygon_shape: str,
                  size: float | None = None) -> DataFrame:
    """Pairs of points and polygons that contain them (edges included).

    Cells of the grid are as wide as the polygons unless ``size`` is given.
    """
    size = size or cell_size(polygons, polygon_shape)
    cell_x = F.floor(F.col(x) / size).cast("int").alias("gx")
    cell_y = F.floor(F.col(y) / size).cast("int").alias("gy")
    pts = points.select("*", cell_x, cell_y)
    polys = _boxed(polygons, polygon_shape, "_r", size)
    p = F.struct(F.col(x).alias("x"), F.col(y).alias("y"))
    return (pts.join(polys.hint("shuffle_hash"), ["gx", "gy"])
            .where((F.col(x) >= F.col("_rbox.xmin")) & (F.col(x) <= F.col("_rbox.xmax"))
                   & (F.col(y) >= F.col("_rbox.ymin")) & (F.col(y) <= F.col("_rbox.ymax")))
            .where(polygon_covers(F.col(polygon_shape), p))
            .drop("gx", "gy", "_rbox"))


def _vertex(shape):
    """The first vertex, which is a point of the geometry."""
    return F.get(F.get(F.get(shape["parts"], 0), 0), 0)


def _box_tree(boxes: DataFrame, deepest: int, path: str) -> tuple[DataFrame, int]:
    """(nodes, depth) of a tree of boxes over ``boxes``, each of which lies in one cell by its centre.

    A cell is divided into 4 x 4 cells of the next depth.  A node has the box
    around all that lies in its cell, and one point of it.  The depth follows
    from how crowded the cells are, so dense regions are told apart however
    large the sparse ones are; geometries in one place cannot be told apart.
    """
    cells = F.explode(F.array(*(F.struct(F.lit(d).alias("depth"), _above("gx", DEPTHS - d), _above("gy", DEPTHS - d))
                                for d in range(1, deepest + 1))))
    x, y = F.col("c.point.x"), F.col("c.point.y")
    corners = [agg(f"c.box.{c}").alias(c) for agg, c in ((F.min, "xmin"), (F.min, "ymin"), (F.max, "xmax"), (F.max, "ymax"))]
    (boxes.select(cells.alias("cell"), "c").groupBy("cell.depth", "cell.gx", "cell.gy")
     .agg(*corners, F.min(x).alias("x"), F.min_by(y, x).alias("y"), F.count("*").cast("double").alias("n"))
     .select("depth", "gx", "gy", "n", F.struct(F.struct("xmin", "ymin", "xmax", "ymax").alias("box"),
                                               F.struct("x", "y").alias("point")).alias("c")).write.parquet(path))
    nodes = boxes.sparkSession.read.parquet(path)
    n = F.col("n")
    crowds = dict(nodes.groupBy("depth").agg(F.sum(n * n) / F.sum(n)).collect())
    return nodes, min(d for d, crowd in crowds.items() if crowd <= CROWD + 2 * crowds[deepest])


def _above(cell: str, levels: int):
    """The number of the cell ``levels`` higher up."""
    return F.shiftright(cell, 2 * levels).alias(cell)


def _nearer(found: DataFrame, below: DataFrame) -> DataFrame:
    """Left rows with what lies in their cells, unless its box is farther away than a point already seen."""
    a, b = F.col("_at"), F.col("c.point")
    dx, dy = a["x"] - b["x"], a["y"] - b["y"]
    pairs = (found.join(broadcast_if_small(below, BROADCAST_NODES), ["gx", "gy"])
             .withColumn("_lo", _box_gap(F.col("_lbox"), F.col("c.box"))).withColumn("_hi", F.sqrt(dx * dx + dy * dy))
             .withColumn("_cut", F.min("_hi").over(Window.partitionBy("_left"))))
    # The slack keeps ties whose bounds differ by rounding.
    return pairs.where(F.col("_lo") <= F.col("_cut") * (1 + 1e-9))


def near_pairs(left: DataFrame, right: DataFrame, left_shape: str, right_shape: str, size: float,
               path: str) -> DataFrame:
    """(_left, _right, _lo, _rs) of the pairs that can be nearest: ids, a lower bound of the distance and the right shape.

    Both sides have their id and ``_box``.  The tree of boxes is written to ``path``.
    """
    ext = right.agg(F.min("_box.xmin").alias("x0"), F.min("_box.ymin").alias("y0"),
                    F.max("_box.xmax").alias("x1"), F.max("_box.ymax").alias("y1")).first()
    width = max(ext["x1"] - ext["x0"], ext["y1"] - ext["y0"]) or 1.0
    deepest = max([1, *(d for d in range(1, DEPTHS + 1) if width / 4 ** d >= size)])

    def place(axis: str, start: float):
        centre = (F.col(f"_box.{axis}min") + F.col(f"_box.{axis}max")) / 2
        return F.least(F.floor((centre - start) / width * 4 ** DEPTHS), F.lit(4 ** DEPTHS - 1)).cast("int").alias(f"g{axis}")

    members = right.select("_right", F.col(right_shape).alias("_rs"), place("x", ext["x0"]), place("y", ext["y0"]),
                           F.struct(F.col("_box").alias("box"), _vertex(F.col(right_shape)).alias("point")).alias("c"))
    nodes, depth = _box_tree(members.select("gx", "gy", "c"), deepest, path)

    found = left.select("_left", F.col("_box").alias("_lbox"), _vertex(F.col(left_shape)).alias("_at"),
                        F.lit(0).alias("gx"), F.lit(0).alias("gy"))
    for d in range(1, depth + 1):
        below = nodes.where(F.col("depth") == d).select(
            _above("gx", 1), _above("gy", 1), F.struct("gx", "gy", "c.*").alias("c"))
        found = _nearer(found, below).select("_left", "_lbox", "_at", "c.gx", "c.gy")
    members = members.withColumns({"gx": _above("gx", DEPTHS - depth), "gy": _above("gy", DEPTHS - depth)})
    return _nearer(found, members).select("_left", "_right", "_lo", "_rs")


def nearest_join(left: DataFrame, right: DataFrame, left_key: Sequence[str], left_shape: str,
                 right_shape: str, size: float = 0.0, job: str = "nearest") -> DataFrame:
    """Each left row with every right row at the least distance (ties kept).

    Left rows go down a tree of boxes around the right geometries, one depth
    at a time, so each meets few of them however many there are, and only
    those get an exact distance.  Pairs carry ids and boxes; the other columns
    are joined to the result.  Cells of the tree are not divided below
    ``size``.  Adds a ``distance`` column.  Left rows with a null in their key
    have no result.
    """
    spark = left.sparkSession
    ship_package(spark)
    out = run_dir(spark, job)
    for name, table, shape in (("left", left.dropna(subset=list(left_key)), left_shape), ("right", right, right_shape)):
        (table.withColumn(f"_{name}", F.monotonically_increasing_id()).withColumn("_box", bbox(F.col(shape)))
         .where("_box.xmin is not null and _box.ymin is not null").write.parquet(f"{out}/{name}"))
    left, right = (spark.read.parquet(f"{out}/{name}") for name in ("left", "right"))
    columns = [*left.drop("_left", "_box").columns, *right.drop("_right", "_box").columns]
    if right.isEmpty():
        fields = {f.name: f for f in left.schema.fields + right.schema.fields}
        return spark.createDataFrame([], T.StructType(
            [fields[c] for c in columns] + [T.StructField("distance", T.DoubleType())]))
    # Distances cost more than their bytes suggest, so the rows are spread by their number.
    tasks = max(2 * spark.sparkContext.defaultParallelism, left.count() // ROWS_PER_TASK)
    rows = left.repartition(tasks, "_left")
    pairs = near_pairs(rows, right, left_shape, right_shape, size, f"{out}/nodes")
    shapes = rows.select("_left", F.col(left_shape).alias("_ls"), edge_numbers(edges(F.col(left_shape))).alias("_le"))
    # Only shapes whose boxes overlap can lie one inside the other.
    inside = (F.col("_lo") == 0) & holds_start(F.col("_ls"), F.col("_rs"))
    exact = (shapes.join(pairs.withColumn("_re", edge_numbers(edges(F.col("_rs")))), "_left")
             .select("_left", "_right", inside.alias("_inside"), edge_distance(F.col("_le"), F.col("_re")).alias("_gap"))
             .select("_left", "_right", F.when(F.col("_inside"), 0.0).otherwise(F.col("_gap")).alias("distance")))
    (exact.withColumn("_least", F.min("distance").over(Window.partitionBy("_left")))
     .where("distance = _least").drop("_least").write.parquet(f"{out}/nearest"))
    return (spark.read.parquet(f"{out}/nearest").join(left.drop("_box"), "_left").join(right.drop("_box"), "_right")
            .select(*columns, "distance"))
