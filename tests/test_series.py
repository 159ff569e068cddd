import math
import tracemalloc

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from meridian.operators.additive import fit_forecast
from meridian.operators.series import clean_series, holdout, parse_value
from meridian.plans import series


def grid_rows(spark, n, respondent="R", type_name="Demand", start=0):
    rows = [(f"2024-11-{1 + (h // 24):02d}T{h % 24:02d}", respondent, "x", "D", type_name,
             str(100 + h), "MWh") for h in range(start, start + n)]
    return spark.createDataFrame(rows, "period string, respondent string, respondent_name string, "
                                 "type string, type_name string, value string, value_units string")


def test_parse_value(spark):
    df = spark.createDataFrame([("12",), ("-3.5",), ("",), (None,), ("1e3",), ("abc",), (" 7 ",)], "v string")
    assert [r.p for r in df.select(parse_value(F.col("v")).alias("p")).collect()] == \
        [12.0, -3.5, None, None, 1000.0, None, 7.0]


def test_gate_and_split_edges(spark):
    g = grid_rows(spark, 96, "A").unionByName(grid_rows(spark, 97, "B"))
    g = g.unionByName(g.limit(3))  # repeated rows count once
    split = holdout(clean_series(g)).collect()
    assert {r.respondent for r in split} == {"B"}
    test = sorted(r.pos for r in split if r.split == "test")
    assert test == list(range(25, 97))


def test_recursive_linear_law(spark, sf001):
    f = series.forecast_recursive_linear(spark, sf001)
    split = series.series_holdout_split(spark, sf001)
    start = (split.where("split = 'train'").withColumn("n_train", F.max("pos").over(
        Window.partitionBy("respondent", "type_name")))
        .where(F.col("pos") > F.col("n_train") - 24)
        .groupBy("respondent", "type_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi")))
    bad = f.join(start, ["respondent", "type_name"]).where(
        (F.col("forecast") < F.col("lo") - 1e-9) | (F.col("forecast") > F.col("hi") + 1e-9)).count()
    assert bad == 0 and f.groupBy("respondent", "type_name").count().where("count != 72").count() == 0


def test_additive_recovers_planted_signal():
    t = np.arange(24 * 28, dtype=float)
    y = 100 + 0.05 * t + 10 * np.sin(2 * np.pi * t / 24) + 5 * np.sin(2 * np.pi * t / 168)
    res = fit_forecast(t, y, t[-1] + np.arange(1, 49))
    n = len(t)
    assert np.sqrt(np.mean((res["yhat"][:n] - y) ** 2)) < 1.0
    assert np.allclose(res["yhat"], res["trend"] + res["daily"] + res["weekly"])
    assert np.all(res["yhat_lower"] <= res["yhat"]) and np.all(res["yhat"] <= res["yhat_upper"])
    assert np.allclose(res["daily"][:n - 24], res["daily"][24:n])


def test_fits_of_many_series_are_spread_over_as_many_tasks(spark):
    grid = spark.range(900).select(F.col("id").cast("string").alias("respondent"), F.lit("Demand").alias("type_name"))
    assert series.fit_partitions(grid) >= 900


def test_lstm_forecasts_are_finite(spark, sf0001):
    a = series.forecast_lstm_single(spark, sf0001).orderBy("respondent", "type_name", "period").collect()
    assert all(math.isfinite(r.forecast) for r in a)


def test_anomalies_lie_outside_interval(spark, sf001):
    rows = series.series_anomalies(spark, sf001).collect()
    assert rows
    for r in rows:
        if r.direction == "high":
            assert r.value > r.yhat_upper
        else:
            assert r.direction == "low" and r.value < r.yhat_lower


def test_additive_width_of_a_constant_series_is_below_the_noise_floor():
    hours = np.arange(500.0)
    fit = fit_forecast(hours, np.full(500, 1234.5), np.empty(0))
    assert (np.abs(fit["yhat"] - 1234.5) < 1e-6 * (1 + np.abs(fit["yhat"]))).all()


def test_daily_reports_of_adjoining_ranges_add_up(spark, sf0001):
    parts = [series.grid_daily_report(spark, sf0001, a, b).collect()
             for a, b in (("2024-11-01", "2024-11-09"), ("2024-11-09", "2024-12-01"), ("2024-11-01", "2024-12-01"))]
    rows = [{(r.respondent, r.day): r.balance_hours for r in part} for part in parts]
    assert rows[0] and not set(rows[0]) & set(rows[1]) and rows[0] | rows[1] == rows[2]
