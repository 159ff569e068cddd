"""Checkpointed streaming versions of the alert, news and hazard jobs.

Each job reads a landed table as a file stream and hands the rows that have not
arrived before to ordinary batch code.  Per-batch outputs go to folders named
after the batch id, so a batch replayed after a restart overwrites its own
output; the final tables combine the per-batch partial results, so they do not
depend on the order in which rows land.

``out`` holds a job's checkpoint and outputs.  A later call with the same folder
resumes where the last one stopped; without it each call starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators.sentiment import score_posts
from meridian.plans.hazard import (
    PLANT_KEY, _areas, _cells, _plants, exposure_pairs_for, plant_area_pairs,
    publish_pairs)
from meridian.plans.news import topic_matches
from meridian.session import run_dir
from meridian.sources.alerts import IMMEDIATE, SEVERE, alert_codes, alert_features, split_fetches
from meridian.sources.tables import read_stream, read_table
from meridian.streaming.runner import batch_folder, foreach_batch


# -- alert sightings --------------------------------------------------------------------

def alert_stream_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """First and last sighting, fetch count and latest severity per (state, alert)."""
    out = out or run_dir(spark, "alert_stream")

    def sink(batch: DataFrame, batch_id: int) -> None:
        good, bad = split_fetches(batch)
        bad.write.mode("overwrite").parquet(batch_folder(f"{out}/rejects", batch_id))
        feats = alert_features(good).dropDuplicates(["fetch_id", "alert_id"])
        (feats.groupBy("state", "alert_id").agg(
            F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
            F.count("*").alias("fetches"),
            F.max(F.struct("fetched_at", "fetch_id", "severity", "event")).alias("latest"))
         .write.mode("overwrite").parquet(batch_folder(f"{out}/partials", batch_id)))

    foreach_batch(read_stream(spark, data_dir, "alert_fetches"), sink, f"{out}/checkpoint",
                  keys=("fetch_id",))
    parts = spark.read.parquet(f"{out}/partials")
    return parts.groupBy("state", "alert_id").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum("fetches").cast("bigint").alias("fetches"), F.max("latest").alias("latest")
    ).select("state", "alert_id", "first_seen", "last_seen", "fetches",
             F.col("latest.severity").alias("severity"), F.col("latest.event").alias("event"))


# -- news ---------------------------------------------------------------------------------

def topic_sentiment_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Running mean sentiment per (account, topic) over English posts as they land."""
    out = out or run_dir(spark, "topic_sentiment_stream")
    topics = read_table(spark, data_dir, "topics")
    lexicon = read_table(spark, data_dir, "lexicon")
    posts = read_stream(spark, data_dir, "posts").where(
        (F.col("lang") == "en") & F.col("text").isNotNull() & (F.col("text") != ""))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        matched = topic_matches(batch, topics)
        scores = score_posts(batch, lexicon, keep=("account",))
        (matched.join(scores, "post_id").groupBy("account", "topic")
         .agg(F.count("*").alias("n"), F.sum("score").alias("total"))
         .write.mode("overwrite").parquet(batch_folder(f"{out}/partials", batch_id)))
        batch.unpersist()

    foreach_batch(posts, sink, f"{out}/checkpoint", keys=("post_id",))
    parts = spark.read.parquet(f"{out}/partials")
    return parts.groupBy("account", "topic").agg(F.sum("n").alias("posts"),
                                                 F.sum("total").alias("_t")) \
        .select("account", "topic", F.col("posts").cast("bigint"),
                (F.col("_t") / F.col("posts")).alias("mean_score"))


def outlet_hourly_post_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Posts and replies per account and UTC creation hour, late posts included."""
    out = out or run_dir(spark, "hourly_post_counts")

    def sink(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("account", F.window("created_at", "1 hour").alias("w"))
         .agg(F.count("*").alias("posts"), F.count(F.when(F.col("is_reply"), 1)).alias("replies"))
         .select("account", F.col("w.start").alias("window_start"), "posts", "replies")
         .write.mode("overwrite").parquet(batch_folder(f"{out}/partials", batch_id)))

    foreach_batch(read_stream(spark, data_dir, "posts"), sink, f"{out}/checkpoint", keys=("post_id",))
    return spark.read.parquet(f"{out}/partials").groupBy("account", "window_start").agg(
        F.sum("posts").alias("posts"), F.sum("replies").alias("replies"))


# -- hazard exposure ------------------------------------------------------------------------

def hazard_exposure_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Publish each newly exposed plant and nearest-cell forecast as alerts land.

    Areas, plants and forecasts are static.  Each micro-batch looks for plants
    only in areas that no earlier batch named.  If it finds any, the nearest
    cells are derived again for all exposed plants, since a new candidate cell
    can be nearer to an old plant, and pairs never published are published.
    Batches that name no new area write nothing, so there are at most as many
    folders of codes and plants as there are areas.
    """
    out = out or run_dir(spark, "hazard_exposure_stream")
    areas, plant_rows = _areas(spark, data_dir), _plants(spark, data_dir)
    # Every batch reads the cells several times, so their documents are parsed once before.
    _cells(spark, data_dir).write.mode("overwrite").parquet(f"{out}/cell_forecasts")
    cells = spark.read.parquet(f"{out}/cell_forecasts")

    def sink(batch: DataFrame, batch_id: int) -> None:
        good, bad = split_fetches(batch)
        bad.write.mode("overwrite").parquet(batch_folder(f"{out}/rejects", batch_id))
        alerts = alert_features(good).where((F.col("severity") == SEVERE)
                                            & (F.col("urgency") == IMMEDIATE))
        codes = alert_codes(alerts).select("code").distinct()
        if batch_id > 0:
            earlier = spark.read.parquet(f"{out}/codes").where(F.col("batch_id") < batch_id)
            codes = codes.join(earlier, "code", "left_anti")
        codes = codes.persist()
        if batch_id > 0 and codes.isEmpty():
            codes.unpersist()
            return
        codes.write.mode("overwrite").parquet(batch_folder(f"{out}/codes", batch_id))
        named = areas.join(codes, "code", "left_semi")
        found = batch_folder(f"{out}/exposed", batch_id)
        (plant_area_pairs(plant_rows, named).groupBy(*PLANT_KEY)
         .agg(F.any_value("name").alias("name"), F.any_value("shape").alias("shape"))
         .write.mode("overwrite").parquet(found))
        codes.unpersist()
        if batch_id > 0 and spark.read.parquet(found).isEmpty():
            return
        exposed = (spark.read.parquet(f"{out}/exposed").where(F.col("batch_id") <= batch_id)
                   .drop("batch_id").dropDuplicates(list(PLANT_KEY)))
        result = exposure_pairs_for(spark, exposed, cells, f"hazard_stream_nearest_{batch_id}")
        pairs = batch_folder(f"{out}/pairs", batch_id)
        result.write.mode("overwrite").parquet(pairs)
        publish_pairs(spark.read.parquet(pairs), f"{out}/topic")

    foreach_batch(read_stream(spark, data_dir, "alert_fetches"), sink, f"{out}/checkpoint",
                  keys=("fetch_id",))
    pairs = spark.read.parquet(f"{out}/pairs")
    last = pairs.agg(F.max("batch_id")).first()[0]
    return pairs.where(F.col("batch_id") == last).drop("batch_id")
