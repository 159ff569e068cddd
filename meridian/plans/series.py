"""Grid series: ingest, data quality, holdout, scaling, windows and forecasts.

A series is (respondent, type_name): up to one reading per UTC hour.  Model
fits run once per series inside a grouped pandas function, so the work is
spread over series and no series is ever gathered on the driver.  Times are
passed to the fits as whole hours since the epoch and turned back into
instants in Spark, so results do not depend on the session time zone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.operators.additive import Z80, fit_forecast
from meridian.operators.joins import broadcast_if_small
from meridian.operators.recurrent import LSTMConfig, LSTMRegressor, make_windows, seed_for
from meridian.operators.series import (
    HORIZON, SERIES_KEY, WINDOW, add_hours, clean_series, holdout, hours_between,
    in_range, lag_windows, minmax_scaled, parse_period, parse_value, per_series_train_range,
    series_window, with_positions)
from meridian.session import run_dir
from meridian.sources.tables import read_table

# Measures forecast by the additive model: names starting with this prefix, and one more.
ADDITIVE_PREFIX = "CO2 Emissions"
ADDITIVE_EXTRA = "Generated CO2 Emissions Rate"
# Measures forecast by the recurrent model.
LSTM_MEASURES = ("Consumed Electricity", "Demand", "Day-ahead demand forecast",
                 "Net generation", "Total interchange")
FUTURE_HOURS = 720

SINGLE_LAYER = LSTMConfig(units=(50,), dropout=0.2, epochs=50, batch_size=32)
STACKED = LSTMConfig(units=(128, 64), dropout=0.3, epochs=50, batch_size=32,
                     validation_fraction=0.2)

HOUR_MICROS = 3_600_000_000


def fit_partitions(grid: DataFrame) -> int:
    """Tasks for per-series fits: one a series on average, and enough for every core.

    Adaptive execution would merge the small input of the fits into a single
    task; an explicit partition count keeps every core busy with fits.  Series
    are dealt by hash, so with few tasks some would get twice their share of
    fits and run on while other cores are idle.
    """
    series = grid.select(*SERIES_KEY).distinct().count()
    return max(4 * grid.sparkSession.sparkContext.defaultParallelism, series)


def model_family():
    tn = F.col("type_name")
    return (F.when(tn.startswith(ADDITIVE_PREFIX) | (tn == ADDITIVE_EXTRA), "additive")
            .when(tn.isin(*LSTM_MEASURES), "lstm"))


def clean(spark: SparkSession, data_dir: str, for_fits: bool = False) -> DataFrame:
    grid = read_table(spark, data_dir, "grid_readings")
    return clean_series(grid, fit_partitions(grid) if for_fits else None)


def _epoch_hours(col):
    return F.floor(F.unix_micros(col) / HOUR_MICROS).cast("bigint")


def _from_epoch_hours(col):
    return F.timestamp_micros(col * HOUR_MICROS)


# -- ingest and quality ---------------------------------------------------------

def series_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed readings, one per series and hour, written partitioned by measure.

    Rows whose period or value does not parse go to a quarantine table with a
    reason.  The returned table is the written one, read back.
    """
    out = run_dir(spark, "series_ingest")
    grid = read_table(spark, data_dir, "grid_readings")
    period, value = parse_period(F.col("period")), parse_value(F.col("value"))
    reason = (F.when(period.isNull(), "bad period")
              .when(F.col("value").isNull() | (F.trim(F.col("value")) == ""), "missing value")
              .when(value.isNull(), "unparseable value"))
    grid.withColumn("reason", reason).where(F.col("reason").isNotNull()) \
        .write.parquet(f"{out}/quarantine")
    table = clean_series(grid).select(*SERIES_KEY, "period", "value",
                                      model_family().alias("model"), "value_units")
    table.write.partitionBy("type_name").parquet(f"{out}/readings")
    return spark.read.parquet(f"{out}/readings").select(
        "respondent", "type_name", "period", "value", "model", "value_units")


def series_gap_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: rows, repeats, unusable values, span, present and missing hours."""
    grid = read_table(spark, data_dir, "grid_readings")
    cols = grid.columns
    distinct_rows = (grid.repartition(*SERIES_KEY).groupBy(*cols)
                     .agg(F.count("*").alias("copies")))
    period, value = parse_period(F.col("period")), parse_value(F.col("value"))
    good_period = F.when(value.isNotNull(), period)
    agg = distinct_rows.groupBy(*SERIES_KEY).agg(
        F.sum("copies").alias("rows"), F.count("*").alias("distinct_rows"),
        F.count(F.when(value.isNull(), 1)).alias("bad"),
        F.min(good_period).alias("first"), F.max(good_period).alias("last"),
        F.count_distinct(good_period).alias("present"))
    span = F.coalesce(hours_between(F.col("first"), F.col("last")) + 1, F.lit(0))
    return agg.select(*SERIES_KEY, F.col("rows").cast("bigint"),
                      (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("repeats"),
                      F.col("bad").cast("bigint"), "first", "last",
                      F.col("present").cast("bigint"),
                      (span - F.col("present")).cast("bigint").alias("missing"))


def series_length_gate(spark: SparkSession, data_dir: str, window: int = WINDOW,
                       horizon: int = HORIZON) -> DataFrame:
    """Whether each series has more than window + horizon clean rows."""
    return (clean(spark, data_dir).groupBy(*SERIES_KEY).agg(F.count("*").alias("n"))
            .withColumn("kept", F.col("n") > window + horizon))


def series_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last 72 rows of each long-enough series are test, the rest train."""
    return holdout(clean(spark, data_dir)).select(*SERIES_KEY, "period", "value", "pos", "split")


def series_minmax_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale by one [lo, hi] range per measure across all its series."""
    rows = clean(spark, data_dir)
    ranges = rows.groupBy("type_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    return (rows.join(broadcast_if_small(ranges), "type_name")
            .select(*SERIES_KEY, "period", "value", "lo", "hi",
                    minmax_scaled(F.col("value"), F.col("lo"), F.col("hi")).alias("scaled")))


def series_minmax_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each kept series by the range of its training rows."""
    rows = per_series_train_range(holdout(clean(spark, data_dir)))
    return rows.select(*SERIES_KEY, "period", "split", "lo", "hi",
                       minmax_scaled(F.col("value"), F.col("lo"), F.col("hi")).alias("scaled"))


def lag_sequences(spark: SparkSession, data_dir: str, window: int = WINDOW) -> DataFrame:
    """Supervised samples: the previous ``window`` values and the current one."""
    return lag_windows(clean(spark, data_dir), window).select(
        *SERIES_KEY, "period", "window", F.col("value").alias("target"))


def future_calendar(spark: SparkSession, data_dir: str, horizon: int = FUTURE_HOURS) -> DataFrame:
    """The ``horizon`` hourly instants after each series' last clean period."""
    last = clean(spark, data_dir).groupBy(*SERIES_KEY).agg(F.max("period").alias("last"))
    steps = last.select(*SERIES_KEY, "last",
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return steps.select(*SERIES_KEY, F.col("step").cast("int"),
                        add_hours(F.col("last"), F.col("step")).alias("period"))


# -- forecasts ------------------------------------------------------------------

def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE and RMSE of a persistence forecast (last training value) over the holdout."""
    rows = holdout(clean(spark, data_dir))
    w = series_window(order=False)
    last_train = F.max_by(F.when(F.col("split") == "train", F.col("value")),
                          F.when(F.col("split") == "train", F.col("pos"))).over(w)
    e = F.col("value") - F.col("forecast")
    return (rows.withColumn("forecast", last_train).where(F.col("split") == "test")
            .groupBy(*SERIES_KEY)
            .agg(F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse")))


def forecast_recursive_linear(spark: SparkSession, data_dir: str, window: int = WINDOW,
                              horizon: int = HORIZON) -> DataFrame:
    """Recursive forecast with a fixed one-step model: the mean of the window.

    Each series contributes only its last ``window`` training rows and its
    ``horizon`` test rows to the per-series arrays, so a group stays small.
    """
    rows = holdout(clean(spark, data_dir), window, horizon).where(
        F.col("pos") >= F.col("n") - horizon - window)
    g = rows.groupBy(*SERIES_KEY).agg(F.sort_array(F.collect_list(
        F.struct("pos", "split", "value", "period"))).alias("r"))
    start = F.transform(F.filter("r", lambda s: s["split"] == "train"), lambda s: s["value"])
    test_periods = F.transform(F.filter("r", lambda s: s["split"] == "test"), lambda s: s["period"])
    init = F.struct(start.alias("w"), F.array().cast("array<double>").alias("p"))

    def step(acc, _):
        m = F.aggregate(acc["w"], F.lit(0.0), lambda a, v: a + v) / F.size(acc["w"])
        return F.struct(F.concat(F.slice(acc["w"], 2, window - 1), F.array(m)).alias("w"),
                        F.concat(acc["p"], F.array(m)).alias("p"))

    preds = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, step)["p"]
    paired = g.select(*SERIES_KEY, F.posexplode(F.arrays_zip(
        test_periods.alias("period"), preds.alias("forecast"))).alias("i", "z"))
    return paired.select(*SERIES_KEY, (F.col("i") + 1).cast("int").alias("step"),
                         F.col("z.period").alias("period"), F.col("z.forecast").alias("forecast"))


_FORECAST_SCHEMA = "respondent string, type_name string, hour bigint, forecast double"


def _recurrent_fit(config: LSTMConfig, window: int, horizon: int, clip: bool):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        train = pdf.loc[pdf["split"] == "train", "value"].to_numpy(dtype=float)
        test_hours = pdf.loc[pdf["split"] == "test", "hour"].to_numpy()
        resp, tname = str(pdf["respondent"].iloc[0]), str(pdf["type_name"].iloc[0])
        lo, hi = float(train.min()), float(train.max())
        rng = hi - lo
        scaled = np.zeros_like(train) if rng == 0 else (train - lo) / rng
        X, y = make_windows(scaled, window)
        model = LSTMRegressor(config, seed_for(resp, tname)).fit(X, y)
        pred = model.forecast(scaled[-window:], horizon) * rng + lo
        if clip:
            pred = np.clip(pred, lo, hi)
        return pd.DataFrame({"respondent": resp, "type_name": tname,
                             "hour": test_hours[:len(pred)], "forecast": pred[:len(test_hours)]})
    return fit


def recurrent_forecasts(rows: DataFrame, config: LSTMConfig, window: int = WINDOW,
                        horizon: int = HORIZON, clip: bool = False) -> DataFrame:
    """Fit one recurrent model per kept series and forecast its test hours.

    Test values are blanked before the fit, so they cannot affect forecasts.
    """
    split = holdout(rows, window, horizon)
    inputs = split.select(*SERIES_KEY, "pos", "split",
                          F.when(F.col("split") == "train", F.col("value")).alias("value"),
                          _epoch_hours(F.col("period")).alias("hour"))
    out = inputs.groupBy(*SERIES_KEY).applyInPandas(
        _recurrent_fit(config, window, horizon, clip), _FORECAST_SCHEMA)
    return out.select(*SERIES_KEY, _from_epoch_hours(F.col("hour")).alias("period"), "forecast")


def forecast_lstm_single(spark: SparkSession, data_dir: str, horizon: int = HORIZON) -> DataFrame:
    """Single-layer recurrent forecast of every kept series, clipped to its training range."""
    return recurrent_forecasts(clean(spark, data_dir, for_fits=True), SINGLE_LAYER, WINDOW, horizon, clip=True)


def forecast_lstm_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-layer recurrent forecast (with dropout and validation hold-out) per kept series."""
    return recurrent_forecasts(clean(spark, data_dir, for_fits=True), STACKED)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the stacked recurrent model on the recurrent-model measures.

    Writes the forecast table (one row per test row at its own period), the
    evaluation table and a log of skipped short series; returns the evaluation.
    """
    out = run_dir(spark, "forecast_backtest")
    rows = clean(spark, data_dir, for_fits=True).where(F.col("type_name").isin(*LSTM_MEASURES))
    sized = with_positions(rows)
    (sized.where(F.col("n") <= WINDOW + HORIZON).groupBy(*SERIES_KEY)
     .agg(F.any_value("n").alias("n"))
     .withColumn("reason", F.lit(f"at most {WINDOW + HORIZON} clean rows"))
     .write.parquet(f"{out}/skipped"))
    recurrent_forecasts(rows, STACKED).select("period", *SERIES_KEY, "forecast") \
        .write.parquet(f"{out}/forecasts")
    forecasts = spark.read.parquet(f"{out}/forecasts")
    actual = rows.select(*SERIES_KEY, "period", "value")
    e = F.col("value") - F.col("forecast")
    (forecasts.join(actual, [*SERIES_KEY, "period"])
     .groupBy(*SERIES_KEY).agg(F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"))
     .write.parquet(f"{out}/evaluation"))
    return spark.read.parquet(f"{out}/evaluation")


_ADDITIVE_SCHEMA = ("name string, type_name string, hour bigint, yhat double, "
                    "yhat_lower double, yhat_upper double, trend double, daily double, "
                    "weekly double, additive_terms double")


def _additive_fit(periods: int):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("hour")
        hours = pdf["hour"].to_numpy(dtype=float)
        y = pdf["value"].to_numpy(dtype=float)
        future = hours.max() + np.arange(1, periods + 1, dtype=float)
        res = fit_forecast(hours, y, future)
        frame = pd.DataFrame({k: v for k, v in res.items() if k != "hours"})
        frame.insert(0, "hour", res["hours"].astype("int64"))
        frame.insert(0, "type_name", str(pdf["type_name"].iloc[0]))
        frame.insert(0, "name", str(pdf["respondent"].iloc[0]))
        return frame
    return fit


def forecast_additive(spark: SparkSession, data_dir: str, periods: int = FUTURE_HOURS) -> DataFrame:
    """Trend + daily + weekly fit per additive-model series, history plus future hours."""
    rows = clean(spark, data_dir, for_fits=True).where(model_family() == "additive")
    sized = rows.withColumn("n", F.count("*").over(series_window(order=False))).where(F.col("n") >= 2)
    inputs = sized.select(*SERIES_KEY, _epoch_hours(F.col("period")).alias("hour"), "value")
    out = inputs.groupBy(*SERIES_KEY).applyInPandas(_additive_fit(periods), _ADDITIVE_SCHEMA)
    return out.select("name", "type_name", _from_epoch_hours(F.col("hour")).alias("ds"),
                      "yhat", "yhat_lower", "yhat_upper", "trend", "daily", "weekly",
                      "additive_terms")


def series_anomalies(spark: SparkSession, data_dir: str, deviations: float = 3.0) -> DataFrame:
    """Hours whose reading lies ``deviations`` residual deviations or more from its series' fit.

    Uses the additive fit of each additive-model series over its own history
    (no future hours); ``direction`` tells whether the reading is above or
    below the interval.  Rounding noise of a constant series is no anomaly.
    """
    fitted = forecast_additive(spark, data_dir, periods=0)
    width = F.greatest((F.col("yhat_upper") - F.col("yhat")) / Z80 * deviations, 1e-6 * (1 + F.abs("yhat")))
    fitted = fitted.withColumns({"yhat_lower": F.col("yhat") - width, "yhat_upper": F.col("yhat") + width})
    actual = clean(spark, data_dir).select(F.col("respondent").alias("name"), "type_name",
                                           F.col("period").alias("ds"), "value")
    joined = fitted.join(actual, ["name", "type_name", "ds"])
    direction = (F.when(F.col("value") > F.col("yhat_upper"), "high")
                 .when(F.col("value") < F.col("yhat_lower"), "low"))
    return (joined.withColumn("direction", direction).where(F.col("direction").isNotNull())
            .select(F.col("name").alias("respondent"), "type_name", F.col("ds").alias("period"),
                    "value", "yhat", "yhat_lower", "yhat_upper", "direction"))


def grid_daily_report(spark: SparkSession, data_dir: str, start: str = "2024-11-01",
                      end: str = "2024-12-01") -> DataFrame:
    """Energy and emissions per balancing area and UTC date, for dates from ``start`` and before ``end``.

    ``imbalance`` is what generation exceeds interchange and demand by, over the
    hours that have all three; ``co2_rate`` is emissions per generated unit, over
    the hours that have both.
    """
    measures = {"demand": "Demand", "generation": "Net generation", "interchange": "Total interchange",
                "co2": "CO2 Emissions Generated"}
    readings = in_range(read_table(spark, data_dir, "grid_readings"), start, end).where(
        F.col("type_name").isin(*measures.values()))
    readings = readings.select(
        "respondent", "type_name", parse_period(F.col("period")).alias("period"),
        parse_value(F.col("value")).alias("value")).where("period is not null and value is not null")
    # Repeated readings of an hour are copies, so one value for each measure removes them.
    hours = readings.groupBy("respondent", "period").agg(
        *(F.max(F.when(F.col("type_name") == name, F.col("value"))).alias(c) for c, name in measures.items()))
    balance = F.expr("generation - interchange - demand")
    both = F.expr("co2 is not null and generation is not null")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("period") / 86400).cast("int"))
    return hours.groupBy("respondent", day.alias("day")).agg(
        *(F.sum(c).alias(c) for c in measures), F.count(balance).alias("balance_hours"),
        F.sum(balance).alias("imbalance"),
        F.try_divide(F.sum(F.when(both, F.col("co2"))), F.sum(F.when(both, F.col("generation")))).alias("co2_rate"))


# -- forecasts against simpler ones, and complete series ----------------------------------------

DEMAND, PUBLISHED_DEMAND = "Demand", "Day-ahead demand forecast"
WEEK_HOURS = 168
# Forecasts of demand that are compared; on a tie the earlier one is best.
CONTENDERS = ("model", "published", "last_week")


def demand_test_hours(rows: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Held-out demand hours with the model's, the published and last week's value."""
    demand = holdout(rows.where(F.col("type_name") == DEMAND))
    week_ago = demand.where(F.col("split") == "train").select(
        "respondent", add_hours(F.col("period"), F.lit(WEEK_HOURS)).alias("period"),
        F.col("value").alias("last_week"))
    published = rows.where(F.col("type_name") == PUBLISHED_DEMAND).select(
        "respondent", "period", F.col("value").alias("published"))
    hour = ["respondent", "period"]
    return (demand.where(F.col("split") == "test").select(*hour, F.col("value").alias("demand"))
            .join(forecasts.select(*hour, F.col("forecast").alias("model")), hour, "left")
            .join(published, hour, "left").join(week_ago, hour, "left")
            .select(*hour, "demand", *CONTENDERS))


def compare_forecasts(hours: DataFrame) -> DataFrame:
    """Mean absolute error per respondent and contender over the hours that all cover.

    A contender without a value in any of a respondent's hours is left out
    there: its error is null and it does not narrow the hours.
    """
    own = Window.partitionBy("respondent")
    usable = F.lit(True)
    for c in CONTENDERS:
        usable = usable & (F.col(c).isNotNull() | (F.count(c).over(own) == 0))
    errors = (hours.withColumn("_usable", usable).where("_usable").groupBy("respondent")
              .agg(F.count("*").alias("hours"),
                   *[F.avg(F.abs(F.col("demand") - F.col(c))).alias(f"{c}_mae") for c in CONTENDERS]))
    least = F.least(*[F.col(f"{c}_mae") for c in CONTENDERS])
    best = F.coalesce(*[F.when(F.col(f"{c}_mae") == least, c) for c in CONTENDERS])
    return errors.withColumn("best", best)


def demand_forecast_benchmark(spark: SparkSession, data_dir: str, config: LSTMConfig = STACKED) -> DataFrame:
    """Does the recurrent demand model beat the published forecast and a repeat of last week?

    Writes the held-out hours with demand and every forecast, then scores them.
    """
    out = run_dir(spark, "demand_forecast_benchmark")
    rows = clean(spark, data_dir, for_fits=True)
    recurrent_forecasts(rows.where(F.col("type_name") == DEMAND), config).write.parquet(f"{out}/forecasts")
    demand_test_hours(rows, spark.read.parquet(f"{out}/forecasts")).write.parquet(f"{out}/test_hours")
    return compare_forecasts(spark.read.parquet(f"{out}/test_hours"))


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every series with one value an hour; missing hours lie on a line between their neighbours."""
    return fill_gaps(clean(spark, data_dir))


def fill_gaps(rows: DataFrame) -> DataFrame:
    """Clean rows completed to whole hours, ``gap_hours`` being the length of a filled run."""
    after = F.lead(F.struct("period", "value")).over(series_window())
    runs = (rows.select(*SERIES_KEY, "period", "value", after.alias("after"))
            .withColumn("gap", F.coalesce(hours_between(F.col("period"), F.col("after.period")) - 1, F.lit(0)))
            .withColumn("i", F.explode(F.sequence(F.lit(0).cast("bigint"), "gap"))))
    a, b, filled = F.col("value"), F.col("after.value"), F.col("i") > 0
    share = F.col("i") / (F.col("gap") + 1)
    # Rounding must not carry a value past its neighbours.
    between = F.greatest(F.least(a, b), F.least(F.greatest(a, b), a * (1 - share) + b * share))
    return runs.select(*SERIES_KEY, add_hours(F.col("period"), F.col("i")).alias("period"),
                       F.when(filled, between).otherwise(a).alias("value"), filled.alias("filled"),
                       F.when(filled, F.col("gap")).otherwise(0).cast("int").alias("gap_hours"))
