"""Map layers, the well-known text they are written in, and outage risk per day."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from meridian.functions.geometry import geometry_from_wkt
from meridian.plans import hazard
from meridian.sources.csv_io import read_csv, write_csv
from meridian.sources.tables import GEOMETRY_DDL


def shape(kind, *parts):
    return {"kind": kind, "srid": 4326,
            "parts": [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in part] for part in parts]}


SHELL, HOLE = [(0, 0), (4, 0), (4, 4), (0, 0)], [(1, 0.1), (2, 0.1), (2, 1 / 3), (1, 0.1)]
SHAPES = [
    shape("point", [[(-93.12345678901234, 1e-17)]]), shape("point", [[(1.7976931348623157e308, -0.0)]]),
    shape("linestring", [[(0, 0), (0.1, 0.2), (1e-5, 12345678.9)]]), shape("polygon", [SHELL, HOLE]),
    shape("multipolygon", [SHELL, HOLE], [SHELL]), shape("multipolygon"), shape("polygon"), None]


def test_geometry_survives_csv(spark, tmp_path):
    df = spark.createDataFrame(list(enumerate(SHAPES)), f"id int, shape {GEOMETRY_DDL}")
    write_csv(df, str(tmp_path / "shapes"))
    back = read_csv(spark, str(tmp_path / "shapes"), df.schema)
    got = {r.id: r.shape and r.shape.asDict(recursive=True) for r in back.collect()}
    assert got == dict(enumerate(SHAPES))
    assert str(got[1]["parts"][0][0][0]["y"]) == "-0.0"


def test_text_of_other_tools(spark):
    texts = {"point(1 2)": shape("point", [[(1, 2)]]),
             " Polygon((0 0,4 0,4 4,0 0),(1 .5,2 .5,2 -.1,1 .5)) ":
                 shape("polygon", [SHELL, [(1, 0.5), (2, 0.5), (2, -0.1), (1, 0.5)]]),
             "POLYGON ((0 0,4 0,\n4 4,0 0))": shape("polygon", [SHELL]),
             "CIRCLE (1 2)": None, "POINT (1": None, "": None, "EMPTY": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    read = df.select("t", geometry_from_wkt(F.col("t")).alias("g"))
    got = {r.t: r.g and r.g.asDict(recursive=True) for r in read.collect()}
    assert got == texts


@pytest.fixture(scope="module")
def layers(spark, data_root, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("layers"))
    return out, hazard.hazard_map_layers(spark, os.path.join(data_root, "sf0.1"), out).collect()


def test_map_layers_equal_the_stage_tables(spark, layers):
    out, rows = layers
    want = [(name, *r) for name, layer in hazard.map_layers(spark, out).items() for r in layer.collect()]
    clean = lambda r: (r[0], r[1], r[2] or None, r[3])
    assert sorted(map(repr, map(clean, rows))) == sorted(map(repr, map(clean, want)))
    assert {r.layer for r in rows} == {"area", "plant", "cell"}


def test_outage_risk_counts_each_plant_once_a_day(spark):
    at = lambda day, hour=0: dt.datetime(2024, 3, day, hour)
    sightings = spark.createDataFrame([
        (["001"], at(1, 23), at(1), at(3), at(1)),    # onset on the 1st, ends on the 3rd
        (["1", "2"], None, at(3), None, at(4)),       # sent on the 3rd, last seen on the 4th
        (["2"], at(9), at(9), at(8), at(9)),          # ends before it starts
        (["0", None], at(1), at(1), at(1), at(1)),    # no usable code
    ], "geocode array<string>, onset timestamp, sent timestamp, ends timestamp, fetched_at timestamp")
    pairs = spark.createDataFrame([
        ("way", 1, "1", "A", "0.1 MW"), ("way", 1, "2", "A", "0.1 MW"), ("way", 2, "1", "A", "200 kW"),
        ("way", 3, "2", "B", "0.0003 GW"), ("way", 4, "2", None, "about 5 MW"), ("way", 5, "3", "A", "1 GW"),
    ], "element_type string, osmid bigint, code string, operator string, plant_output string")
    got = {(r.day.day, r.operator): (r.plants, r.capacity_mw, r.rank)
           for r in hazard.outage_risk(pairs, hazard.code_days(sightings)).collect()}
    both = {("A", 2, 0.3, 1), ("B", 1, 0.3, 1), (None, 1, 0.0, 3)}
    want = {(1, "A", 2, 0.3, 1), (2, "A", 2, 0.3, 1), (9, "A", 1, 0.1, 2), (9, "B", 1, 0.3, 1), (9, None, 1, 0.0, 3)}
    want |= {(day, *r) for day in (3, 4) for r in both}
    assert got == {r[:2]: r[2:] for r in want}
