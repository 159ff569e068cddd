"""News sentiment: posting rates, topic search and mean sentiment per outlet.

Posts land with copies (equal ``post_id`` rows are identical), so every job
filters its posts at the scan and then keeps one row per ``post_id``.  That shuffle is on ``post_id`` and the
topic match, the sentiment scoring and the joins back to the posts all
reuse its partitioning.

Topic match: a post matches a topic when every white-space word of the
trimmed, lower-cased topic equals one of the post's tokens (maximal runs of
a-z in the lower-cased text).  It is computed as an equi-join of post tokens
to topic words, followed by a per (post, topic) count of matched words, so no
post is ever compared with every topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.text import letter_tokens, topic_words
from meridian.operators.dedup import distinct_on, limit_per_key
from meridian.operators.joins import broadcast_if_small
from meridian.operators.sentiment import score_posts
from meridian.session import run_dir
from meridian.sources.csv_io import read_csv, write_csv
from meridian.sources.tables import SCHEMAS, read_table

TIMELINE_CAP = 5000
SEARCH_CAP = 1000
ENGLISH, NO_REPLY = "lang = 'en'", "not is_reply"
POSITIVE, NEGATIVE = 0.05, -0.05


def newest_first():
    return (F.col("created_at").desc(), F.col("post_id").desc())


def unique_posts(spark: SparkSession, data_dir: str, condition: str = "true") -> DataFrame:
    """One row per post that meets the SQL ``condition``."""
    return distinct_on(read_table(spark, data_dir, "posts").where(condition), ["post_id"])


def followed_posts(spark: SparkSession, data_dir: str, condition: str) -> DataFrame:
    """One row per post of a followed outlet that meets the SQL ``condition``."""
    accounts = read_table(spark, data_dir, "outlets").select("account")
    posts = (read_table(spark, data_dir, "posts").where(condition)
             .join(broadcast_if_small(accounts), "account", "left_semi"))
    return distinct_on(posts, ["post_id"])


def outlet_topic_pairs(outlets: DataFrame, topics: DataFrame) -> DataFrame:
    """Every followed outlet with every search topic.

    Both inputs are configuration tables and their product is, by definition,
    the report's row set; the planner broadcasts a side only if it is small.
    """
    return outlets.select("account").crossJoin(topics.select("topic"))


def topic_matches(posts: DataFrame, topics: DataFrame) -> DataFrame:
    """(post_id, topic) for every post containing all words of a topic."""
    tokens = posts.select("post_id", F.explode(F.array_distinct(letter_tokens(F.col("text"))))
                          .alias("word"))
    words = topics.select("topic", F.explode(topic_words(F.col("topic"))).alias("word"),
                          F.size(topic_words(F.col("topic"))).alias("n_words"))
    hits = tokens.join(broadcast_if_small(words), "word")
    return (hits.groupBy("post_id", "topic")
            .agg(F.count("*").alias("matched"), F.any_value("n_words").alias("n_words"))
            .where(F.col("matched") == F.col("n_words"))
            .select("post_id", "topic"))


def search_posts(spark: SparkSession, data_dir: str, cap: int | None = SEARCH_CAP) -> DataFrame:
    """Each outlet's English posts matching a topic, newest ``cap`` per pair."""
    topics = read_table(spark, data_dir, "topics")
    posts = followed_posts(spark, data_dir, ENGLISH)
    matched = posts.join(topic_matches(posts, topics), "post_id")
    if cap is not None:
        matched = limit_per_key(matched, ["account", "topic"], newest_first(), cap)
    return matched


def topic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per outlet and topic, the newest 1,000 matching English posts."""
    return search_posts(spark, data_dir).select(
        F.col("account").alias("agency"), "topic", "post_id", "created_at", "text")


def outlet_topic_mentions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = search_posts(spark, data_dir)
    grouped = kept.groupBy("account", "topic").agg(
        F.count("*").alias("tweet_count"),
        F.sort_array(F.collect_list(F.struct(
            F.col("created_at"), F.col("post_id"), F.col("text"))), asc=False).alias("_posts"))
    pairs = outlet_topic_pairs(read_table(spark, data_dir, "outlets"),
                               read_table(spark, data_dir, "topics"))
    return (pairs.join(grouped, ["account", "topic"], "left")
            .select(F.col("account").alias("agency"), "topic",
                    F.coalesce("tweet_count", F.lit(0)).cast("bigint").alias("tweet_count"),
                    F.coalesce(F.transform("_posts", lambda p: p["text"]),
                               F.array().cast("array<string>")).alias("tweet_content")))


def outlet_topic_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and texts of each outlet's matching posts per topic, all pairs kept.

    Also writes the exploded content table (one row per pair and post) as
    header CSV next to the run's other outputs.
    """
    table = outlet_topic_mentions_table(spark, data_dir)
    out = run_dir(spark, "outlet_topic_mentions")
    exploded = table.select("agency", "topic", "tweet_count",
                            F.explode("tweet_content").alias("tweet_content"))
    write_csv(exploded, f"{out}/content_csv")
    table.write.parquet(f"{out}/mentions")
    return spark.read.parquet(f"{out}/mentions")


def posting_rates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = (unique_posts(spark, data_dir, NO_REPLY)
              .groupBy("account").agg(F.count("*").alias("n")))
    outlets = read_table(spark, data_dir, "outlets").select("account", "period_days")
    n = F.least(F.coalesce(F.col("n"), F.lit(0)), F.lit(TIMELINE_CAP)).cast("bigint")
    p = F.col("period_days").cast("double")
    return (outlets.join(counts, "account", "left")
            .select(F.col("account").alias("agency"), n.alias("tweets_w"),
                    (n / p).alias("tweets_d"), (n / (p * 24.0)).alias("tweets_h")))


def outlet_posting_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly, daily and hourly posting rate per followed outlet, via header CSV."""
    table = posting_rates_table(spark, data_dir)
    path = f"{run_dir(spark, 'outlet_posting_rates')}/rates_csv"
    write_csv(table, path)
    return read_csv(spark, path, table.schema)


def timeline_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each followed outlet's newest 5,000 non-reply posts with their position."""
    posts = followed_posts(spark, data_dir, NO_REPLY)
    kept = limit_per_key(posts, ["account"], newest_first(), TIMELINE_CAP, position_col="position")
    return kept.select(F.col("account").alias("agency"), "post_id", "created_at",
                       "position", "text")


def unique_scores(spark: SparkSession, data_dir: str, condition: str, *keep: str) -> DataFrame:
    """One score per post that meets the SQL ``condition``; copies go after scoring, so no text is moved."""
    posts = read_table(spark, data_dir, "posts").where(condition)
    return distinct_on(score_posts(posts, read_table(spark, data_dir, "lexicon"), keep=keep), ["post_id"])


def post_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound sentiment score of every distinct post with non-empty text."""
    return unique_scores(spark, data_dir, "true", "account")


def topic_sentiment_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Content, per-post score and mean tables of the topic sentiment job."""
    lexicon = read_table(spark, data_dir, "lexicon")
    content = search_posts(spark, data_dir).where(
        F.col("text").isNotNull() & (F.col("text") != ""))
    scores = score_posts(distinct_on(content.select("post_id", "text"), ["post_id"]), lexicon)
    scored = content.join(scores, "post_id")
    means = scored.groupBy("account", "topic").agg(
        F.count("*").alias("posts"), F.avg("score").alias("mean_score"))
    return {
        "content": content.select(F.col("account").alias("agency"), "topic", "post_id",
                                  "created_at", "text"),
        "scores": scores,
        "means": means.select(F.col("account").alias("agency"), "topic", "posts",
                              "mean_score"),
    }


def topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentiment of each outlet's matching English posts per topic.

    Writes the content, score and mean tables; the mean table is returned as
    read back from storage.
    """
    out = run_dir(spark, "topic_sentiment")
    tables = topic_sentiment_tables(spark, data_dir)
    tables["content"].write.parquet(f"{out}/content")
    content = spark.read.parquet(f"{out}/content")
    lexicon = read_table(spark, data_dir, "lexicon")
    scores = score_posts(distinct_on(content.select("post_id", "text"), ["post_id"]), lexicon)
    scores.write.parquet(f"{out}/scores")
    scored = content.join(spark.read.parquet(f"{out}/scores"), "post_id")
    (scored.groupBy("agency", "topic")
     .agg(F.count("*").alias("posts"), F.avg("score").alias("mean_score"))
     .write.parquet(f"{out}/means"))
    return spark.read.parquet(f"{out}/means")


def outlet_topic_slant(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each outlet's mean score on a topic lies from that of all other outlets.

    ``z`` sets the gap in relation to what chance would give for as many posts.
    """
    content = search_posts(spark, data_dir, cap=None).where("text != ''").select("account", "topic", "post_id", "text")
    path = run_dir(spark, "outlet_topic_slant")
    content.write.parquet(path)
    content = spark.read.parquet(path)
    scores = score_posts(distinct_on(content.select("post_id", "text"), ["post_id"]),
                         read_table(spark, data_dir, "lexicon"))
    own = content.join(scores, "post_id").groupBy("account", "topic").agg(
        F.count("*").alias("posts"), F.avg("score").alias("mean_score"), F.var_samp("score").alias("variance"),
        F.sum("score").alias("total"), F.sum(F.col("score") * F.col("score")).alias("squares"),
        F.min("score").alias("low"), F.max("score").alias("high"))

    # The other outlets of a topic are the rows before and after this one.
    rows = Window.partitionBy("topic").orderBy("account")
    before = rows.rowsBetween(Window.unboundedPreceding, -1)
    after = rows.rowsBetween(1, Window.unboundedFollowing)

    def others(column: str) -> Column:
        return sum(F.coalesce(F.sum(column).over(w), F.lit(0)) for w in (before, after))

    pooled = own.select(
        "*", others("posts").alias("n"), others("total").alias("others_total"),
        others("squares").alias("others_squares"),
        F.least(*(F.min("low").over(w) for w in (before, after))).alias("others_low"),
        F.greatest(*(F.max("high").over(w) for w in (before, after))).alias("others_high"))
    mean = F.when(F.col("n") > 0, F.col("others_total") / F.col("n"))
    spread = (F.col("others_squares") - F.col("others_total") * mean) / (F.col("n") - 1)
    varied = (F.col("low") < F.col("high")) & (F.col("others_low") < F.col("others_high"))
    gap = F.col("mean_score") - mean
    return pooled.select(
        F.col("account").alias("agency"), "topic", "posts", "mean_score", F.col("n").alias("others_posts"),
        mean.alias("others_mean"), gap.alias("gap"),
        F.when(varied, gap / F.sqrt(F.col("variance") / F.col("posts") + spread / F.col("n"))).alias("z"))


def utc_day(ts):
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def outlet_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentiment per account and UTC day of English posts."""
    scored = unique_scores(spark, data_dir, ENGLISH, "account", "created_at")
    return (scored.withColumn("day", utc_day(F.col("created_at")))
            .groupBy("account", "day")
            .agg(F.count("*").alias("posts"), F.avg("score").alias("mean_score"),
                 F.count(F.when(F.col("score") >= POSITIVE, 1)).alias("positive"),
                 F.count(F.when(F.col("score") <= NEGATIVE, 1)).alias("negative")))


def posts_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every posts row as header CSV and read it back with the declared schema."""
    path = f"{run_dir(spark, 'posts_csv')}/posts_csv"
    write_csv(read_table(spark, data_dir, "posts"), path)
    return read_csv(spark, path, SCHEMAS["posts"])


def utc_week(ts):
    """Monday of the UTC week of an instant."""
    day = utc_day(ts)
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def outlet_topic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly share of each followed outlet's English posts that match each topic.

    One row per outlet, topic and UTC week (starting Monday) with at least one
    match: ``posts`` matched, ``total`` English posts of the outlet that week,
    and ``share`` = posts / total.  No per-pair cap applies, so coverage can be
    compared across outlets of different volume.
    """
    posts = followed_posts(spark, data_dir, ENGLISH).withColumn("week", utc_week(F.col("created_at")))
    totals = posts.groupBy("account", "week").agg(F.count("*").alias("total"))
    matched = (posts.join(topic_matches(posts, read_table(spark, data_dir, "topics")), "post_id")
               .groupBy("account", "topic", "week").agg(F.count("*").alias("posts")))
    return (matched.join(totals, ["account", "week"])
            .select(F.col("account").alias("agency"), "topic", "week", "posts", "total",
                    (F.col("posts") / F.col("total")).alias("share")))


SURGE_HOURS = 168


def topic_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a topic drew more English posts than in any hour of the week before.

    The first week of the table has no full week to compare with and gives no rows.
    """
    hour = lambda ts: F.floor(F.unix_seconds(ts) / 3600)
    start = read_table(spark, data_dir, "posts").agg(F.min(hour(F.col("created_at")))).first()[0]
    posts = unique_posts(spark, data_dir, ENGLISH)
    matched = posts.join(topic_matches(posts, read_table(spark, data_dir, "topics")), "post_id")
    hourly = matched.groupBy("topic", hour(F.col("created_at")).alias("h")).agg(
        F.count("*").alias("posts"), F.count_distinct("account").alias("accounts"),
        F.min(F.struct("created_at", "post_id", "account"))["account"].alias("first_account"))
    # Hours without a match have no row, so the window is over hours, not rows.
    week = Window.partitionBy("topic").orderBy("h").rangeBetween(-SURGE_HOURS, -1)
    return (hourly.withColumn("week_max", F.coalesce(F.max("posts").over(week), F.lit(0)))
            .withColumn("week_mean", F.coalesce(F.sum("posts").over(week), F.lit(0)) / SURGE_HOURS)
            .where((F.col("posts") > F.col("week_max")) & (F.col("h") - F.lit(start) >= SURGE_HOURS))
            .select("topic", F.timestamp_seconds(F.col("h") * 3600).alias("hour"), "posts", "accounts",
                    "week_max", "week_mean", "first_account"))
