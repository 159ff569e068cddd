"""Operators over long hourly series tables keyed by (respondent, type_name).

Every operator keeps the series key as the leading partitioning, so the
cleaning shuffle is the only one: windows by series, holdout positions,
per-series scaling and the grouped model fits all reuse it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES_KEY = ("respondent", "type_name")
WINDOW = 24
HORIZON = 72

_NUMBER = r"^\s*[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


def in_range(df: DataFrame, start: str | None = None, end: str | None = None,
             col: str = "period") -> DataFrame:
    """Rows whose ``col`` lies in [start, end), bounds given as ISO text.

    The comparison is on the landed text form, so it reaches the Parquet scan
    as a pushed filter (and prunes partitions when the table is stored by
    period).
    """
    if start is not None:
        df = df.where(F.col(col) >= F.lit(start))
    if end is not None:
        df = df.where(F.col(col) < F.lit(end))
    return df


def parse_value(col: Column) -> Column:
    """A decimal number given as text, as double; anything else gives null."""
    return F.when(col.rlike(_NUMBER), col.cast("double"))


def parse_period(col: Column) -> Column:
    """'YYYY-MM-DDTHH' as the UTC instant of that hour; bad text gives null."""
    return F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}$"),
                  F.concat(col, F.lit(":00:00Z")).try_cast("timestamp"))


def hours_between(a: Column, b: Column) -> Column:
    return ((F.unix_micros(b) - F.unix_micros(a)) / 3_600_000_000).cast("bigint")


def add_hours(ts: Column, n: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + n.cast("bigint") * 3_600_000_000)


def series_window(order: bool = True):
    w = Window.partitionBy(*SERIES_KEY)
    return w.orderBy("period") if order else w


def clean_series(grid: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per (respondent, type_name, period) with a parseable value.

    Rows are first clustered by series; the copy removal and every later
    per-series window then run without another shuffle.  A fixed
    ``partitions`` count keeps adaptive execution from merging the
    partitions, which matters when each series then feeds a costly model fit.
    """
    parsed = grid.select(*SERIES_KEY, parse_period(F.col("period")).alias("period"),
                         parse_value(F.col("value")).alias("value"), "value_units")
    good = parsed.where(F.col("period").isNotNull() & F.col("value").isNotNull())
    clustered = (good.repartition(partitions, *SERIES_KEY) if partitions
                 else good.repartition(*SERIES_KEY))
    return (clustered
            .dropDuplicates([*SERIES_KEY, "period"]))


def with_positions(clean: DataFrame) -> DataFrame:
    """Add ``pos`` (0-based row number in period order) and ``n`` (series length)."""
    return (clean.withColumn("pos", (F.row_number().over(series_window()) - 1).cast("int"))
            .withColumn("n", F.count("*").over(series_window(order=False))))


def holdout(clean: DataFrame, window: int = WINDOW, horizon: int = HORIZON) -> DataFrame:
    """Rows of series longer than window + horizon, the last ``horizon`` as 'test'."""
    pos = with_positions(clean).where(F.col("n") > window + horizon)
    return pos.withColumn("split", F.when(F.col("pos") >= F.col("n") - horizon, "test")
                          .otherwise("train"))


def minmax_scaled(value: Column, lo: Column, hi: Column) -> Column:
    """(value - lo)/(hi - lo), or 0 for a constant range."""
    return F.when(hi == lo, F.lit(0.0)).otherwise((value - lo) / (hi - lo))


def per_series_train_range(split: DataFrame) -> DataFrame:
    w = series_window(order=False)
    train_v = F.when(F.col("split") == "train", F.col("value"))
    return (split.withColumn("lo", F.min(train_v).over(w))
            .withColumn("hi", F.max(train_v).over(w)))


def lag_windows(clean: DataFrame, window: int = WINDOW) -> DataFrame:
    """Samples of the previous ``window`` values (oldest first) and the current value."""
    w = series_window().rowsBetween(-window, -1)
    return (clean.withColumn("window", F.collect_list("value").over(w))
            .where(F.size("window") == window))
