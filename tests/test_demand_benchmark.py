"""Demand forecasts are compared over common hours and never see the held-out values."""

from pyspark.sql import functions as F
from meridian.plans import series
from meridian.sources.tables import SCHEMAS


def test_only_common_hours_count(spark):
    rows = [("a", 1, 10.0, 11.0, 13.0, None), ("a", 2, 10.0, 12.0, 10.0, None), ("a", 3, 10.0, 50.0, None, None),
            ("b", 1, 5.0, 6.0, 4.0, 6.0), ("b", 2, 5.0, 9.0, 5.0, None), ("c", 1, 5.0, 7.0, None, None),
            ("d", 1, 5.0, 7.0, 5.0, None), ("d", 2, 5.0, 7.0, None, 5.0)]
    hours = spark.createDataFrame(rows, "respondent string, period int, demand double, model double, "
                                        "published double, last_week double")
    got = {tuple(r) for r in series.compare_forecasts(hours).collect()}
    assert got == {("a", 2, 1.5, 1.5, None, "model"), ("b", 1, 1.0, 1.0, 1.0, "model"),
                   ("c", 1, 2.0, None, None, "model")}


def readings(spark, folder, test_factor):
    """Made-up demand of 300 hours, its last 72 multiplied, and a published forecast of 40 of them."""
    hour = F.col("id")
    wave = 100 + 10 * F.sin(hour / 4) + hour % 7
    demand = F.when(hour >= 228, wave * test_factor).otherwise(wave)
    stamp = F.date_format(F.timestamp_seconds(1_700_006_400 + hour * 3600), "yyyy-MM-dd'T'HH")
    table = lambda ids, name, value: ids.select(
        stamp.alias("period"), F.lit("X").alias("respondent"), F.lit("X").alias("respondent_name"),
        F.lit(name).alias("type"), F.lit(name).alias("type_name"), value.cast("string").alias("value"),
        F.lit("MWh").alias("value_units"))
    both = table(spark.range(300), series.DEMAND, demand).union(
        table(spark.range(260, 300), series.PUBLISHED_DEMAND, wave + 1))
    both.select(*SCHEMAS["grid_readings"].fieldNames()).write.parquet(f"{folder}/grid_readings.parquet")
    return str(folder)
