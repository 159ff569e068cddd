import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.operators.relational import clip, columns_of_type, keyed_fanout
from meridian.operators.series import in_range
from meridian.plans import tracks
from meridian.sources.tables import read_table


def test_columns_of_type(spark, sf0001):
    df = tracks.tracks(spark, sf0001)
    text = columns_of_type(df, "string")
    assert text == ["genre", "artist_name", "track_name"]
    assert set(columns_of_type(df, "string", exclude=True)) == set(df.columns) - set(text)


def test_clip_keeps_nulls(spark):
    df = spark.createDataFrame([(-1.0,), (0.5,), (9.0,), (None,)], "v double")
    got = [r.c for r in df.select(clip(F.col("v"), F.lit(0.0), F.lit(1.0)).alias("c")).collect()]
    assert got == [0.0, 0.5, 1.0, None]


def test_keyed_fanout_rows_and_errors(spark):
    keys = spark.createDataFrame([("a", 2), ("b", 0), ("c", -1)], "k string, n int")

    def fn(key):
        if key["n"] < 0:
            raise ValueError("negative")
        return [{"k": key["k"], "i": i} for i in range(key["n"])]

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("i", T.LongType())])
    rows = keyed_fanout(keys, fn, schema, partitions=2).collect()
    ok = sorted((r.k, r.i) for r in rows if r.error is None)
    bad = [r.error for r in rows if r.error is not None]
    assert ok == [("a", 0), ("a", 1)] and bad == ["ValueError: negative"]


def test_series_range_is_pushed_down(spark, sf0001):
    df = in_range(read_table(spark, sf0001, "grid_readings"), "2024-11-10T00", "2024-11-11T00")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(period" in plan
    periods = {r.period[:10] for r in df.select("period").distinct().collect()}
    assert periods == {"2024-11-10"}


@pytest.mark.parametrize("name", ["posts", "grid_readings"])
def test_scans_prune_columns(spark, sf0001, name):
    df = read_table(spark, sf0001, name).select(read_table(spark, sf0001, name).columns[0])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ReadSchema: struct<") == 1 and "," not in plan.split("ReadSchema: struct<")[1].split(">")[0]
