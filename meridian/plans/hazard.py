"""Hazard exposure: power plants under severe weather alerts and their forecasts.

Alerts name areas by zero-padded codes; areas are matched on the code with
leading zeros removed.  Plants are matched to alert areas by an exact
intersection test behind a grid equi-join, to forecast cells by a
point-in-polygon lookup of their centroid, and to the nearest cell polygon by
a search in a tree of boxes.  Nothing is gathered on the driver: each stage is
a DataFrame, and the whole job can write every stage table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.functions.geometry import centroid, to_degrees
from meridian.functions.text import wrap_text
from meridian.operators.dedup import distinct_on, first_per_key, merge_intervals
from meridian.operators.spatial import covering_join, intersection_join, nearest_join
from meridian.session import run_dir
from meridian.sources.alerts import (
    IMMEDIATE, SEVERE, alert_codes, alert_features, classify_fetches, severe_alerts, split_fetches)
from meridian.sources.csv_io import read_csv, write_csv
from meridian.sources.geo_tables import (
    latest_cell_forecasts, plants, split_areas, split_forecasts)
from meridian.sources.relay import FORECASTS_TOPIC, encode_message
from meridian.sources.tables import read_table

ALERT_COLUMNS = ("fetch_id", "alert_id", "state", "area", "event", "sent", "onset", "ends",
                 "geocode", "severity", "certainty", "urgency", "headline", "descr")
PLANT_KEY = ("element_type", "osmid")
TEXT_ATTRIBUTES = ("name", "operator", "plant_source", "plant_method", "plant_output", "source")
MISSING_TEXT = "NA"
WRAP_WIDTH = 500
# Units of stated plant output, in megawatts.
CAPACITY_UNITS = {"kW": 0.001, "MW": 1.0, "GW": 1000.0}


def _alerts(spark, data_dir):
    return severe_alerts(read_table(spark, data_dir, "alert_fetches"))


def _areas(spark, data_dir):
    return split_areas(read_table(spark, data_dir, "areas"))[0]


def _plants(spark, data_dir):
    return plants(read_table(spark, data_dir, "map_features"))


def _cells(spark, data_dir):
    good, _ = split_forecasts(read_table(spark, data_dir, "forecast_docs"))
    return latest_cell_forecasts(good)


def alert_areas(alerts: DataFrame, areas: DataFrame) -> DataFrame:
    """Area rows whose stripped code is named by at least one of ``alerts``."""
    codes = alert_codes(alerts).select("code").distinct()
    return areas.join(codes, "code", "left_semi")


def plant_area_pairs(plant_rows: DataFrame, areas: DataFrame) -> DataFrame:
    """(plant, area row) pairs whose geometries intersect."""
    a = areas.select("code", "area_code", "area_name", F.col("shape").alias("area_shape"))
    return intersection_join(plant_rows, a, "shape", "area_shape")


# -- ingest ------------------------------------------------------------------------

def alert_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severe alerts per fetch with UTC times; failed fetches quarantined."""
    return alert_ingest_job(spark, data_dir, run_dir(spark, "alert_ingest"))


def alert_ingest_job(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write the quarantine and alert tables under ``out``; a rerun replaces them."""
    good, bad = split_fetches(read_table(spark, data_dir, "alert_fetches"))
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    feats = alert_features(good).where(F.col("severity") == SEVERE)
    distinct_on(feats, ["fetch_id", "alert_id"]).select(*ALERT_COLUMNS) \
        .write.mode("overwrite").parquet(f"{out}/alerts")
    return spark.read.parquet(f"{out}/alerts")


def affected_area_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct zero-stripped SAME codes of severe alerts ('' included)."""
    codes = alert_codes(_alerts(spark, data_dir), matchable_only=False)
    return codes.where(F.col("code").isNotNull()).select("code").distinct()


def area_shape_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable area rows with shapes in degrees; unusable rows quarantined."""
    out = run_dir(spark, "area_shape_ingest")
    good, bad = split_areas(read_table(spark, data_dir, "areas"))
    bad.select("area_code", "area_name", "state", "reason").write.parquet(f"{out}/quarantine")
    return good.select("area_code", "code", "area_name", "state", "shape")


def affected_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area rows named by at least one severe alert."""
    return alert_areas(_alerts(spark, data_dir), _areas(spark, data_dir)).select(
        "area_code", "area_name", "state", "shape")


def alert_area_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per (code, event, area), left-joined to its area rows."""
    codes = alert_codes(_alerts(spark, data_dir), matchable_only=False)
    order = [F.when(F.col("urgency") == IMMEDIATE, 0).otherwise(1), F.col("sent").desc_nulls_last(),
             F.col("alert_id"), F.col("state"), F.col("fetch_id")]
    one = first_per_key(codes, ["code", "event", "area"], order)
    areas = _areas(spark, data_dir).select("code", "area_code", "area_name")
    joined = one.join(areas, (one["code"] == areas["code"])
                      & (one["code"] != ""), "left")
    return joined.select(one["code"], "event", "area", "alert_id", "state", "urgency", "sent",
                         "area_code", "area_name")


def power_asset_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power plants with the tags the hazard job reads as columns."""
    return _plants(spark, data_dir).drop("fetched_at")


def asset_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planar centroid of every distinct map feature."""
    feats = distinct_on(read_table(spark, data_dir, "map_features"), list(PLANT_KEY))
    c = centroid(F.col("shape"))
    return feats.select(*PLANT_KEY, c["cx"].alias("cx"), c["cy"].alias("cy"))


def fill_missing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant text attributes with missing values as 'NA'; other columns untouched."""
    p = _plants(spark, data_dir)
    return p.select(*PLANT_KEY, *[F.coalesce(F.col(c), F.lit(MISSING_TEXT)).alias(c)
                                  for c in TEXT_ATTRIBUTES], "fetched_at")


def description_wrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severe alert descriptions wrapped into lines of at most 500 characters."""
    alerts = distinct_on(_alerts(spark, data_dir), ["alert_id"])
    return alerts.select("alert_id", wrap_text(F.col("descr"), WRAP_WIDTH).alias("wrapped"))


def forecast_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-period weather per usable forecast document; failures quarantined."""
    out = run_dir(spark, "forecast_ingest")
    good, bad = split_forecasts(read_table(spark, data_dir, "forecast_docs"))
    bad.write.parquet(f"{out}/quarantine")
    return good


def stage_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severe-alert rows written as header CSV and read back with their schema."""
    rows = _alerts(spark, data_dir).select("fetch_id", "alert_id", "state", "geocode", "descr")
    path = f"{run_dir(spark, 'stage_csv_export')}/alerts_csv"
    write_csv(rows, path)
    return read_csv(spark, path, rows.schema)


def alert_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and event: distinct severe alerts, immediate ones, codes, sent range."""
    alerts = _alerts(spark, data_dir)
    per_alert = alerts.select("state", "event", "alert_id", "urgency", "sent", "geocode")
    codes = alert_codes(per_alert).groupBy("state", "event").agg(
        F.count_distinct("code").alias("codes"))
    base = per_alert.groupBy("state", "event").agg(
        F.count_distinct("alert_id").alias("alerts"),
        F.count_distinct(F.when(F.col("urgency") == IMMEDIATE, F.col("alert_id"))).alias("immediate"),
        F.min("sent").alias("first_sent"), F.max("sent").alias("last_sent"))
    return (base.join(codes, ["state", "event"], "left")
            .select("state", "event", "alerts", "immediate",
                    F.coalesce("codes", F.lit(0)).cast("bigint").alias("codes"),
                    "first_sent", "last_sent"))


# -- spatial matches -----------------------------------------------------------------

def exposed_pairs(spark: SparkSession, data_dir: str, immediate_only: bool = False) -> DataFrame:
    alerts = _alerts(spark, data_dir)
    if immediate_only:
        alerts = alerts.where(F.col("urgency") == IMMEDIATE)
    return plant_area_pairs(_plants(spark, data_dir), alert_areas(alerts, _areas(spark, data_dir)))


def assets_in_alert_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plant paired with every severe-alert area row it touches."""
    pairs = exposed_pairs(spark, data_dir)
    return pairs.select(*PLANT_KEY, "area_code", "area_name").distinct()


def assets_touching_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plant once if it touches any severe-alert area."""
    pairs = exposed_pairs(spark, data_dir)
    return pairs.groupBy(*PLANT_KEY).agg(F.any_value("name").alias("name"))


def operator_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per operator: exposed plants and their summed stated capacity in MW."""
    exposed = exposed_pairs(spark, data_dir).groupBy(*PLANT_KEY).agg(
        F.any_value("operator").alias("operator"), F.any_value("plant_output").alias("out"))
    m = F.regexp_extract(F.col("out"), r"^([0-9]+(?:\.[0-9]+)?) (kW|MW|GW)$", 1)
    unit = F.regexp_extract(F.col("out"), r"^([0-9]+(?:\.[0-9]+)?) (kW|MW|GW)$", 2)
    factor = F.when(unit == "kW", CAPACITY_UNITS["kW"]).when(unit == "MW", CAPACITY_UNITS["MW"]) \
        .when(unit == "GW", CAPACITY_UNITS["GW"])
    mw = F.when(m != "", m.cast("double") * factor)
    return exposed.groupBy("operator").agg(
        F.count("*").alias("plants"), F.coalesce(F.sum(mw), F.lit(0.0)).alias("capacity_mw"))


def immediate_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plants under an immediate severe alert, with the governing alert and centroid."""
    alerts = _alerts(spark, data_dir).where(F.col("urgency") == IMMEDIATE)
    pairs = plant_area_pairs(_plants(spark, data_dir), alert_areas(alerts, _areas(spark, data_dir)))
    c = centroid(F.col("shape"))
    plant_codes = pairs.select(*PLANT_KEY, "code", "name", "operator", c["cx"].alias("cx"), c["cy"].alias("cy"))
    governing = governing_alerts(alert_codes(alerts))
    gov = first_per_key(plant_codes.join(governing, "code"), list(PLANT_KEY), governing_order())
    na = lambda col: F.coalesce(col, F.lit(MISSING_TEXT))
    return gov.select(*PLANT_KEY, na(F.col("name")).alias("name"),
                      na(F.col("operator")).alias("operator"), na(F.col("alert_id")).alias("alert_id"),
                      na(F.col("event")).alias("event"), "sent", na(F.col("descr")).alias("descr"), "cx", "cy")


def governing_order() -> list[Column]:
    """Of several alerts, the first in this order governs."""
    return [F.col("sent").desc_nulls_last(), F.col("alert_id")]


def governing_alerts(codes: DataFrame) -> DataFrame:
    """The alert that governs each code, with its description wrapped.

    An alert that governs a plant governs one of its codes too, so plants need
    not be paired with every alert.
    """
    first = first_per_key(codes.select("code", "alert_id", "event", "sent", "descr"), ["code"], governing_order())
    return first.withColumn("descr", wrap_text(F.col("descr"), WRAP_WIDTH))


def _plant_centroids(plant_rows: DataFrame) -> DataFrame:
    # Generated rows are not recomputed by the filters of later joins, so each centroid is found once.
    return plant_rows.select("*", F.inline(F.array(centroid(F.col("shape")))))


def _cell_polygons(cells: DataFrame) -> DataFrame:
    return cells.select("cell_id", "doc_id", "detailed_forecast", "temperature",
                        F.col("polygon").alias("cell_shape"))


def asset_cell_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plant's centroid resolved to its forecast cell (lowest id on an edge)."""
    pts = _plant_centroids(_plants(spark, data_dir)).select(*PLANT_KEY, "cx", "cy")
    hits = covering_join(pts, _cell_polygons(_cells(spark, data_dir)), "cx", "cy", "cell_shape")
    best = first_per_key(hits, list(PLANT_KEY), [F.col("cell_id")])
    return best.select(*PLANT_KEY, "cell_id", "doc_id", "detailed_forecast", "temperature")


def asset_nearest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plant with the nearest forecast cell polygon(s), ties kept."""
    plant_rows = _plants(spark, data_dir).select(*PLANT_KEY, "shape")
    pairs = nearest_join(plant_rows, _cell_polygons(_cells(spark, data_dir)), PLANT_KEY,
                         "shape", "cell_shape", job="asset_nearest_forecast")
    return pairs.select(*PLANT_KEY, "cell_id", "doc_id", "distance", "detailed_forecast")


def exposure_pairs_for(spark: SparkSession, exposed: DataFrame, cells: DataFrame,
                       job: str) -> DataFrame:
    """Exposed plants with their nearest candidate cell.

    Candidates are the cells that contain some exposed plant's centroid.
    """
    pts = _plant_centroids(exposed).select(*PLANT_KEY, "cx", "cy")
    polys = _cell_polygons(cells)
    candidate_ids = covering_join(pts, polys, "cx", "cy", "cell_shape").select("cell_id").distinct()
    candidates = polys.join(candidate_ids, "cell_id", "left_semi")
    pairs = nearest_join(exposed.select(*PLANT_KEY, "name", "shape"), candidates, PLANT_KEY,
                         "shape", "cell_shape", job=job)
    return pairs.select(*PLANT_KEY, F.col("name").alias("asset_name"), "cell_id",
                        "detailed_forecast")


def publish_pairs(pairs: DataFrame, topic: str) -> None:
    """Append one {asset_name, detailed_forecast} message per pair not yet published."""
    spark = pairs.sparkSession
    messages = pairs.select(*PLANT_KEY, "cell_id", F.lit(FORECASTS_TOPIC).alias("topic"),
                            encode_message("asset_name", "detailed_forecast").alias("value"))
    # An empty append makes sure the topic folder exists before it is read.
    spark.createDataFrame([], messages.schema).write.mode("append").parquet(topic)
    done = spark.read.schema(messages.schema).parquet(topic).select(*PLANT_KEY, "cell_id")
    messages.join(done, [*PLANT_KEY, "cell_id"], "left_anti").write.mode("append").parquet(topic)


def exposure_stages(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Write each stage table of the exposure job under ``out``; returns the pairs."""
    # The quarantine and the alerts both come from one parse of the bodies.
    flagged = classify_fetches(read_table(spark, data_dir, "alert_fetches")).persist()
    good, bad = split_fetches(flagged, classified=True)
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    feats = alert_features(good).where((F.col("severity") == SEVERE)
                                       & (F.col("urgency") == IMMEDIATE))
    distinct_on(feats, ["fetch_id", "alert_id"]).write.mode("overwrite").parquet(f"{out}/alerts")
    flagged.unpersist()
    alerts = spark.read.parquet(f"{out}/alerts")
    alert_areas(alerts, _areas(spark, data_dir)).write.mode("overwrite").parquet(f"{out}/areas")
    areas = spark.read.parquet(f"{out}/areas")
    pairs = plant_area_pairs(_plants(spark, data_dir), areas)
    exposed = pairs.groupBy(*PLANT_KEY).agg(F.any_value("name").alias("name"),
                                            F.any_value("shape").alias("shape"))
    exposed.write.mode("overwrite").parquet(f"{out}/exposed_assets")
    _cells(spark, data_dir).write.mode("overwrite").parquet(f"{out}/cell_forecasts")
    result = exposure_pairs_for(spark, spark.read.parquet(f"{out}/exposed_assets"),
                                spark.read.parquet(f"{out}/cell_forecasts"), "hazard_nearest")
    result.write.mode("overwrite").parquet(f"{out}/pairs")
    return spark.read.parquet(f"{out}/pairs")


def hazard_exposure_job(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Run the whole job under ``out`` and publish the pairs not yet published."""
    pairs = exposure_stages(spark, data_dir, out)
    publish_pairs(pairs, f"{out}/topic")
    return pairs


def hazard_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plants under immediate severe alerts with their nearest cell's forecast."""
    return hazard_exposure_job(spark, data_dir, run_dir(spark, "hazard_exposure"))


def plant_alert_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each plant was under a severe alert, as merged time intervals.

    An alert covers a plant when the plant touches an area the alert names;
    its interval runs from onset (or sent, when onset is missing) to ends.
    Alerts without an end or with an empty interval are left out.  Overlapping
    or touching intervals of one plant merge; ``alert_ids`` counts the
    distinct alerts in each merged interval.
    """
    alerts = _alerts(spark, data_dir)
    pairs = exposed_pairs(spark, data_dir).select(*PLANT_KEY, "name", "code").distinct()
    spans = (alert_codes(alerts).select("code", "alert_id",
                                        F.coalesce("onset", "sent").alias("start"),
                                        F.col("ends").alias("end"))
             .where(F.col("start").isNotNull() & F.col("end").isNotNull()
                    & (F.col("end") > F.col("start"))).distinct())
    return covered_times(pairs, spans)


def covered_times(pairs: DataFrame, spans: DataFrame) -> DataFrame:
    """Merged intervals per plant from its area codes and the alerts' spans per code.

    Plants in the same areas share their intervals, which are merged once for
    each set of codes and not for each plant.
    """
    sited = pairs.groupBy(*PLANT_KEY, "name").agg(F.array_sort(F.collect_set("code")).alias("codes"))
    sets = sited.select("codes").distinct()
    covered = sets.select("codes", F.explode("codes").alias("code")).join(spans, "code").drop("code")
    merged = merge_intervals(covered, ["codes"], "start", "end", "alert_id")
    return sited.join(merged, "codes").select(*PLANT_KEY, "name", "interval_start", "interval_end",
                                              F.col("alert_ids").cast("bigint"))


# -- map layers, change feed and outage risk ------------------------------------------------

def map_layers(spark: SparkSession, stages: str) -> dict[str, DataFrame]:
    """Layers of the exposure job's stage tables: id, name and shape in degrees."""
    table = lambda name: spark.read.parquet(f"{stages}/{name}")
    cells = table("cell_forecasts").join(table("pairs").select("cell_id").distinct(), "cell_id", "left_semi")
    return {
        "area": table("areas").select(F.col("area_code").alias("id"), F.col("area_name").alias("name"), "shape"),
        "plant": table("exposed_assets").select(F.concat_ws("/", *PLANT_KEY).alias("id"), "name",
                                                to_degrees(F.col("shape")).alias("shape")),
        "cell": cells.select(F.col("cell_id").cast("string").alias("id"),
                             F.lit(None).cast("string").alias("name"), F.col("polygon").alias("shape")),
    }


def hazard_map_layers(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Alert areas, exposed plants and forecast cells as CSV for mapping tools, read back.

    Each layer is a folder of header CSV under ``out``/layers with its
    geometry as WKT, which desktop mapping tools open directly.
    """
    out = out or run_dir(spark, "hazard_map_layers")
    exposure_stages(spark, data_dir, out)
    for name, layer in map_layers(spark, out).items():
        rows = layer.select(F.lit(name).alias("layer"), "*")
        write_csv(rows, f"{out}/layers/{name}", mode="overwrite")
    return read_csv(spark, f"{out}/layers/*", rows.schema)


def alert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severe alerts that appeared or ended between a state's consecutive usable fetches."""
    return alert_changes(split_fetches(read_table(spark, data_dir, "alert_fetches"))[0])


def alert_changes(good: DataFrame) -> DataFrame:
    """One row per usable fetch and alert listed in only one of it and the fetch before.

    The fetches of a state are numbered; an alert is new where its previous
    number is missing and gone at the fetch after its last number in a row.
    """
    severe = F.filter("doc.features", lambda f: (f["properties"]["severity"] == SEVERE)
                      & f["properties"]["id"].isNotNull())
    # Sorted so that the first entry of an alert has its least event, nulls last.
    listed = F.array_sort(F.transform(severe, lambda f: F.struct(
        f["properties"]["id"].alias("id"), f["properties"]["event"].isNull().alias("unnamed"),
        f["properties"]["event"].alias("event"))))
    by_time = Window.partitionBy("state").orderBy("fetched_at", "fetch_id")
    fetches = (good.select("fetch_id", "state", "fetched_at", listed.alias("listed"))
               .withColumn("n", F.row_number().over(by_time))
               .withColumn("next", F.lead(F.struct("fetch_id", "fetched_at")).over(by_time)))
    once = F.filter("listed", lambda a, i: (i == 0) | (F.get("listed", i - 1)["id"] != a["id"]))
    alerts = (fetches.withColumn("alert", F.explode(once))
              .select("fetch_id", "state", "fetched_at", "n", "next", F.col("alert.id").alias("alert_id"),
                      F.col("alert.event").alias("event")))
    by_fetch = Window.partitionBy("state", "alert_id").orderBy("n")
    n = F.col("n")
    new = F.coalesce(F.lag("n").over(by_fetch) != n - 1, F.lit(True))
    gone = F.col("next").isNotNull() & F.coalesce(F.lead("n").over(by_fetch) != n + 1, F.lit(True))
    changes = F.array_compact(F.array(
        F.when(new, F.struct(F.lit("new").alias("change"), "fetch_id", "fetched_at")),
        F.when(gone, F.struct(F.lit("gone").alias("change"), F.col("next.fetch_id").alias("fetch_id"),
                              F.col("next.fetched_at").alias("fetched_at")))))
    return (alerts.select("alert_id", "state", "event", changes.alias("changes"))
            .withColumn("c", F.explode("changes"))
            .select("c.fetch_id", "alert_id", "state", "c.fetched_at", "c.change", "event"))


def plant_outage_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and operator: plants and capacity under immediate severe alerts, ranked."""
    good, _ = split_fetches(read_table(spark, data_dir, "alert_fetches"))
    sightings = alert_features(good).where((F.col("severity") == SEVERE) & (F.col("urgency") == IMMEDIATE))
    days = code_days(sightings)
    areas = _areas(spark, data_dir).join(days.select("code").distinct(), "code", "left_semi")
    return outage_risk(plant_area_pairs(_plants(spark, data_dir), areas), days)


def code_days(sightings: DataFrame) -> DataFrame:
    """Distinct (code, UTC day) under an alert, from its start to its end."""
    day = lambda t: F.date_from_unix_date(F.floor(F.unix_seconds(t) / 86400).cast("int"))
    spans = alert_codes(sightings).select(
        "code", day(F.coalesce("onset", "sent", "fetched_at")).alias("start"),
        day(F.coalesce("ends", "fetched_at")).alias("end")).distinct()
    # An alert that ends before it starts covers its first day.
    return spans.select("code", F.explode(F.sequence("start", F.greatest("start", "end"))).alias("day")).distinct()


def outage_risk(pairs: DataFrame, days: DataFrame) -> DataFrame:
    """Exposure per day and operator from (plant, area code) pairs and the codes' days.

    Capacity is summed as a decimal, so equal sums share a rank.
    """
    stated = r"^([0-9]+(?:\.[0-9]+)?) (kW|MW|GW)\z"
    unit = F.regexp_extract("plant_output", stated, 2)
    kilowatts = F.when(unit == "kW", 1).when(unit == "MW", 1000).when(unit == "GW", 1000000)
    amount = F.regexp_extract("plant_output", stated, 1).try_cast("decimal(24,9)")
    exposed = (pairs.select(*PLANT_KEY, "code", "operator", "plant_output").distinct()
               .join(days, "code").dropDuplicates(["day", *PLANT_KEY]))
    sums = exposed.groupBy("day", "operator").agg(
        F.count("*").alias("plants"), F.coalesce(F.sum(amount * kilowatts), F.lit(0)).alias("kw"))
    rank = F.rank().over(Window.partitionBy("day").orderBy(F.col("kw").desc()))
    return sums.select("day", "operator", "plants", (F.col("kw").cast("double") / 1000).alias("capacity_mw"),
                       rank.alias("rank"))
