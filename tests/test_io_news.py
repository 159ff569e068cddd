from pyspark.sql import functions as F

from meridian.plans import news
from meridian.sources.csv_io import read_csv, write_csv
from meridian.sources.tables import SCHEMAS


def test_csv_roundtrip_odd_text(spark, tmp_path):
    # Made-up posts with quotes, commas, newlines, padding and emoji.
    texts = ['say "hi", then', "line1\nline2\r\nline3", "  padded  ", "emoji 😀 é", "", None, '""']
    rows = [(i, "acct", None, None, "en", i % 2 == 0, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMAS["posts"]).withColumn(
        "created_at", F.lit("2024-11-03T04:05:06.123456Z").cast("timestamp"))
    path = str(tmp_path / "csv")
    write_csv(df, path)
    back = {r.post_id: r for r in read_csv(spark, path, df.schema).collect()}
    for r in df.collect():
        b = back[r.post_id]
        assert (b.text == r.text) or (r.text == "" and b.text is None)
        assert b.created_at == r.created_at and b.is_reply == r.is_reply


def test_csv_arrays_roundtrip(spark, tmp_path):
    df = spark.createDataFrame([(1, ["017033", "000000"]), (2, [])], "id bigint, codes array<string>")
    write_csv(df, str(tmp_path / "a"))
    back = {r.id: r.codes for r in read_csv(spark, str(tmp_path / "a"), df.schema).collect()}
    assert back == {1: ["017033", "000000"], 2: []}


def test_topic_matches_brute_force(spark):
    import re
    posts = spark.createDataFrame(
        [(1, "Lune-Summit today"), (2, "summit of LUNE"), (3, "lunesummit"), (4, None),
         (5, "Ferro Bridge, Lune summit"), (6, "ferro")], "post_id bigint, text string")
    topics = spark.createDataFrame([("  lune   summit ",), ("Ferro Bridge",), ("never",)], "topic string")
    got = {(r.post_id, r.topic) for r in news.topic_matches(posts, topics).collect()}
    want = set()
    for pid, text in [(r.post_id, r.text) for r in posts.collect()]:
        toks = set(re.findall("[a-z]+", (text or "").lower()))
        for (t,) in [tuple(r) for r in topics.collect()]:
            if set(t.strip().lower().split()) <= toks:
                want.add((pid, t))
    assert got == want


def test_posting_rates_cap_and_zero(spark, sf001):
    rates = news.posting_rates_table(spark, sf001).collect()
    outlets = news.read_table(spark, sf001, "outlets").count()
    assert len(rates) == outlets
    assert all(0 <= r.tweets_w <= 5000 for r in rates) and any(r.tweets_w == 0 for r in rates)


def test_timeline_positions(spark, sf001):
    t = news.timeline_capped(spark, sf001)
    bad = t.groupBy("agency").agg(F.max("position").alias("m"), F.count("*").alias("n")) \
        .where(F.col("m") != F.col("n")).count()
    assert bad == 0


def test_language_and_reply_filters_reach_the_scan(spark, sf0001):
    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()

    assert "EqualTo(lang,en)" in plan(news.topic_search(spark, sf0001))
    assert "Not(EqualTo(is_reply,true))" in plan(news.timeline_capped(spark, sf0001))
