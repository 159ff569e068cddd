"""Stream jobs stopped and resumed while rows land late give the batch result."""

import os

import pytest
from pyspark.sql import functions as F

from meridian.plans import hazard, news
from meridian.sources.tables import read_table
from meridian.streaming import jobs

OLDEST_FIRST, NEWEST_FIRST = (0, 1, 2), (2, 1, 0)


def rows(df, *columns):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r)
                   for r in df.select(*columns).collect()), key=repr)


def resumed(spark, query, source, table, time, folder, order):
    """Result of ``query`` called after each third of ``table``, by time, has landed.

    Every third also repeats some rows of the one before it.
    """
    os.makedirs(folder)
    for name in os.listdir(source):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(source, name), os.path.join(folder, name))
    data = read_table(spark, source, table)
    key = F.unix_micros(time)
    cuts = data.select(key.alias("t")).approxQuantile("t", [1 / 3, 2 / 3], 0.0)
    third = F.when(key <= cuts[0], 0).when(key <= cuts[1], 1).otherwise(2)
    landed = None
    for part in order:
        new = data.where(third == part)
        again = new if landed is None else new.unionByName(landed.limit(20))
        again.coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{table}.parquet"))
        result = query(spark, str(folder), f"{folder}/out")
        landed = new
    return result


def test_alert_sightings(spark, sf0001, tmp_path):
    got = resumed(spark, jobs.alert_stream_ingest, sf0001, "alert_fetches", "fetched_at", tmp_path / "d", NEWEST_FIRST)
    want = jobs.alert_stream_ingest(spark, sf0001)
    assert rows(got, *want.columns) == rows(want, *want.columns) != []


def test_hourly_counts(spark, sf0001, tmp_path):
    got = resumed(spark, jobs.outlet_hourly_post_counts, sf0001, "posts", "created_at", tmp_path / "d", NEWEST_FIRST)
    want = (news.unique_posts(spark, sf0001)
            .groupBy("account", F.date_trunc("hour", "created_at").alias("window_start"))
            .agg(F.count("*").alias("posts"), F.count_if("is_reply").alias("replies")))
    assert rows(got, *want.columns) == rows(want, *want.columns) != []


def test_topic_sentiment(spark, sf0001, tmp_path):
    got = resumed(spark, jobs.topic_sentiment_stream, sf0001, "posts", "created_at", tmp_path / "d", NEWEST_FIRST)
    want = jobs.topic_sentiment_stream(spark, sf0001)
    assert rows(got, *want.columns) == rows(want, *want.columns) != []


def test_hazard_exposure(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.1")
    got = resumed(spark, jobs.hazard_exposure_stream, tables, "alert_fetches", "fetched_at", tmp_path / "d", NEWEST_FIRST)
    want = hazard.hazard_exposure(spark, tables)
    assert rows(got, *want.columns) == rows(want, *want.columns) != []
    topic = spark.read.parquet(f"{tmp_path}/d/out/topic").select("element_type", "osmid", "cell_id")
    assert topic.count() == topic.distinct().count()
