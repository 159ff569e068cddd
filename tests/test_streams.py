from pyspark.sql import functions as F

from meridian.operators.sentiment import score_posts
from meridian.plans import news
from meridian.sources.tables import read_table
from meridian.streaming import jobs


def test_hourly_counts_stream_equals_batch(spark, sf0001):
    posts = read_table(spark, sf0001, "posts").dropDuplicates(["post_id"])
    w = F.window("created_at", "1 hour")
    want = {(r.account, r.ws): (r.posts, r.replies) for r in posts.groupBy("account", w.alias("w")).agg(
        F.count("*").alias("posts"), F.count(F.when(F.col("is_reply"), 1)).alias("replies"))
        .select("account", F.col("w.start").alias("ws"), "posts", "replies").collect()}
    got = {(r.account, r.window_start): (r.posts, r.replies)
           for r in jobs.outlet_hourly_post_counts(spark, sf0001).collect()}
    assert got == want


def test_topic_sentiment_stream_equals_batch(spark, sf0001):
    posts = news.unique_posts(spark, sf0001).where(
        (F.col("lang") == "en") & F.col("text").isNotNull() & (F.col("text") != ""))
    m = news.topic_matches(posts, read_table(spark, sf0001, "topics"))
    s = score_posts(posts, read_table(spark, sf0001, "lexicon"), keep=("account",))
    want = {(r.account, r.topic): (r.posts, round(r.mean_score, 9)) for r in m.join(s, "post_id")
            .groupBy("account", "topic").agg(F.count("*").alias("posts"),
                                             F.avg("score").alias("mean_score")).collect()}
    got = {(r.account, r.topic): (r.posts, round(r.mean_score, 9))
           for r in jobs.topic_sentiment_stream(spark, sf0001).collect()}
    assert got == want


def test_alert_sightings_stream(spark, sf0001):
    rows = jobs.alert_stream_ingest(spark, sf0001).collect()
    assert len({(r.state, r.alert_id) for r in rows}) == len(rows)
    assert all(r.first_seen <= r.last_seen and r.fetches >= 1 for r in rows)


def test_hazard_rerun_publishes_nothing_twice(spark, data_root, tmp_path):
    import os
    from meridian.plans import hazard
    sf = os.path.join(data_root, "sf0.1")
    out = str(tmp_path / "hazard")
    first = {tuple(r) for r in hazard.hazard_exposure_job(spark, sf, out).collect()}
    again = {tuple(r) for r in hazard.hazard_exposure_job(spark, sf, out).collect()}
    topic = spark.read.parquet(f"{out}/topic")
    assert first == again and len(first) > 0
    assert topic.count() == topic.select("element_type", "osmid", "cell_id").distinct().count() == len(first)
    decoded = topic.select(F.from_json(F.decode("value", "UTF-8"),
                                       "asset_name string, detailed_forecast string").alias("m"))
    assert decoded.where(F.col("m.detailed_forecast").isNull()).count() == 0


def test_alert_ingest_rerun_replaces(spark, sf0001, tmp_path):
    from meridian.plans import hazard
    out = str(tmp_path / "alerts")
    a = hazard.alert_ingest_job(spark, sf0001, out).count()
    b = hazard.alert_ingest_job(spark, sf0001, out).count()
    assert a == b == spark.read.parquet(f"{out}/alerts").count()
