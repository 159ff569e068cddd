"""Landed responses of the active-alerts service, parsed with a declared schema.

A fetch is usable when its status is 200 and its body is JSON with a
``features`` array; every other fetch goes to quarantine with a reason.
Copies of a fetch (same ``fetch_id``) are identical and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.functions.text import strip_leading_zeros
from meridian.operators.dedup import distinct_on

S = T.StringType()
ALERT_PROPERTIES = T.StructType([
    T.StructField("id", S), T.StructField("areaDesc", S), T.StructField("event", S),
    T.StructField("sent", S), T.StructField("onset", S), T.StructField("ends", S),
    T.StructField("geocode", T.StructType([T.StructField("SAME", T.ArrayType(S)),
                                           T.StructField("UGC", T.ArrayType(S))])),
    T.StructField("severity", S), T.StructField("certainty", S), T.StructField("urgency", S),
    T.StructField("headline", S), T.StructField("description", S),
])
ALERT_BODY = T.StructType([T.StructField("features", T.ArrayType(T.StructType([
    T.StructField("id", S), T.StructField("properties", ALERT_PROPERTIES)])))])

SEVERE = "Severe"
IMMEDIATE = "Immediate"


def utc_instant(text):
    """ISO-8601 text with an offset as an instant; bad or null text gives null."""
    return text.try_cast("timestamp")


def fetch_problem(status, body, doc):
    """Why a fetch is unusable, or null.  The body is parsed once (``doc``);
    the text is re-read only to tell a malformed body from one lacking features."""
    return (F.when(status != 200, F.concat(F.lit("status "), status.cast("string")))
            .when(body.isNull(), "null body")
            .when(doc["features"].isNull(), F.when(
                F.get_json_object(body, "$").isNull(), "unparseable body")
                .otherwise("no features array")))


def classify_fetches(fetches: DataFrame) -> DataFrame:
    """Each fetch once, with its parsed body ``doc`` and a ``reason`` if unusable."""
    once = distinct_on(fetches, ["fetch_id"])
    parsed = once.withColumn("doc", F.when(F.col("status") == 200,
                                           F.from_json("body", ALERT_BODY)))
    return parsed.withColumn("reason", fetch_problem(F.col("status"), F.col("body"),
                                                     F.col("doc")))


def split_fetches(fetches: DataFrame, classified: bool = False) -> tuple[DataFrame, DataFrame]:
    """(usable fetches with parsed body, quarantine with fetch_id and reason).

    ``classified`` says ``fetches`` already went through :func:`classify_fetches`.
    """
    flagged = fetches if classified else classify_fetches(fetches)
    good = flagged.where(F.col("reason").isNull()).drop("reason")
    bad = flagged.where(F.col("reason").isNotNull()).select(
        "fetch_id", "state", "fetched_at", "status", "reason")
    return good, bad


def alert_features(good: DataFrame) -> DataFrame:
    """One row per feature of every usable fetch (severity not yet filtered)."""
    f = good.select("fetch_id", "state", "fetched_at", F.explode("doc.features").alias("f"))
    p = F.col("f.properties")
    return f.select(
        "fetch_id", "state", "fetched_at", p["id"].alias("alert_id"),
        p["areaDesc"].alias("area"), p["event"].alias("event"),
        utc_instant(p["sent"]).alias("sent"), utc_instant(p["onset"]).alias("onset"),
        utc_instant(p["ends"]).alias("ends"), p["geocode"]["SAME"].alias("geocode"),
        p["severity"].alias("severity"), p["certainty"].alias("certainty"),
        p["urgency"].alias("urgency"), p["headline"].alias("headline"),
        p["description"].alias("descr"))


def severe_alerts(fetches: DataFrame) -> DataFrame:
    """One row per usable fetch and distinct severe alert id."""
    good, _ = split_fetches(fetches)
    feats = alert_features(good).where(F.col("severity") == SEVERE)
    return distinct_on(feats, ["fetch_id", "alert_id"])


def alert_codes(alerts: DataFrame, matchable_only: bool = True) -> DataFrame:
    """Alerts exploded to one row per SAME element, ``code`` its zero-stripped text.

    With ``matchable_only`` rows whose code is null or '' (which never match
    an area) are dropped.
    """
    out = (alerts.select("*", F.explode("geocode").alias("_same"))
           .withColumn("code", strip_leading_zeros(F.col("_same"))).drop("_same"))
    if matchable_only:
        out = out.where(F.col("code").isNotNull() & (F.col("code") != ""))
    return out
