"""Area boundaries, map features and forecast documents as geometry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.functions.geometry import SUPPORTED_SRIDS, polygon_from_ring, to_degrees
from meridian.functions.text import strip_leading_zeros
from meridian.operators.dedup import first_per_key

# Map-feature tags widened into columns: (tag key, column name).
ASSET_TAGS = (("name", "name"), ("operator", "operator"), ("plant:source", "plant_source"),
              ("plant:method", "plant_method"), ("plant:output:electricity", "plant_output"),
              ("source", "source"), ("power", "power"))
PLANT = "plant"


def split_areas(areas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable areas in degrees with stripped ``code``, quarantined rows with a reason)."""
    srid = F.col("shape.srid")
    reason = (F.when(F.col("shape").isNull(), "null shape")
              .when(srid.isNull() | ~srid.isin(*SUPPORTED_SRIDS), "unsupported srid"))
    flagged = areas.withColumn("reason", reason)
    good = (flagged.where(F.col("reason").isNull())
            .select("area_code", strip_leading_zeros(F.col("area_code")).alias("code"),
                    "area_name", "state", to_degrees(F.col("shape")).alias("shape")))
    return good, flagged.where(F.col("reason").isNotNull())


def plants(features: DataFrame) -> DataFrame:
    """Distinct power plants, (element_type, osmid), with the hazard tags widened."""
    rows = (features.where(F.try_element_at(F.col("tags"), F.lit("power")) == PLANT)
            .groupBy("element_type", "osmid")
            .agg(F.any_value("tags").alias("tags"), F.any_value("shape").alias("shape"),
                 F.max("fetched_at").alias("fetched_at")))
    tag_cols = [F.try_element_at(F.col("tags"), F.lit(k)).alias(c) for k, c in ASSET_TAGS]
    return rows.select("element_type", "osmid", *tag_cols, "shape", "fetched_at")


S = T.StringType()
FORECAST_BODY = T.StructType([
    T.StructField("geometry", T.StructType([
        T.StructField("coordinates", T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))])),
    T.StructField("properties", T.StructType([
        T.StructField("elevation", T.StructType([T.StructField("value", T.DoubleType())])),
        T.StructField("periods", T.ArrayType(T.StructType([
            T.StructField("number", T.IntegerType()), T.StructField("name", S),
            T.StructField("startTime", S), T.StructField("temperature", T.IntegerType()),
            T.StructField("windSpeed", S),
            T.StructField("probabilityOfPrecipitation", T.StructType([
                T.StructField("value", T.IntegerType())])),
            T.StructField("shortForecast", S), T.StructField("detailedForecast", S)]))),
    ])),
])


def strip_unit_suffix(col):
    """Drop the last four characters: '5 to 10 mph' -> '5 to 10', 'Calm' -> ''."""
    return F.when(col.isNull(), col).otherwise(
        F.substring(col, 1, F.greatest(F.length(col) - 4, F.lit(0))))


def split_forecasts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(first-period weather per usable document, quarantine with a reason)."""
    parsed = docs.withColumn("doc", F.from_json("body", FORECAST_BODY))
    periods = F.col("doc.properties.periods")
    reason = (F.when(F.col("status") != 200, F.concat(F.lit("status "), F.col("status").cast("string")))
              .when(F.col("body").isNull(), "null body")
              .when(F.coalesce(F.size(periods), F.lit(-1)) < 1, F.when(
                  F.get_json_object("body", "$").isNull(), "unparseable body")
                  .otherwise("no periods")))
    flagged = parsed.withColumn("reason", reason)
    first = F.get(periods, 0)
    good = flagged.where(F.col("reason").isNull()).select(
        "doc_id", "cell_id", "fetched_at",
        first["detailedForecast"].alias("detailed_forecast"),
        first["shortForecast"].alias("short_forecast"),
        first["temperature"].alias("temperature"),
        strip_unit_suffix(first["windSpeed"]).alias("wind_speed"),
        first["probabilityOfPrecipitation"]["value"].alias("chance_of_precipitation"),
        F.col("doc.properties.elevation.value").alias("elevation"),
        polygon_from_ring(F.get(F.col("doc.geometry.coordinates"), 0)).alias("polygon"))
    bad = flagged.where(F.col("reason").isNotNull()).select("doc_id", "cell_id", "status", "reason")
    return good, bad


def latest_cell_forecasts(forecasts: DataFrame) -> DataFrame:
    """Each cell's latest usable document (latest fetched_at, then lowest doc_id)."""
    return first_per_key(forecasts, ["cell_id"], [F.col("fetched_at").desc(), F.col("doc_id")])
