"""Deduplication operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Groups of map tasks that rank a key's rows apart before their best are ranked together.
MAP_GROUPS = 256


def distinct_on(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows equal in ``keys`` are copies.

    Copies are identical, so any survivor is right; the shuffle is on the
    key, and the key's partitioning is reused by later joins and groups.
    """
    return df.dropDuplicates(list(keys))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order`` (which must break every tie)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1).drop("_rn"))


def limit_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                  position_col: str | None = None) -> DataFrame:
    """Keep the first ``n`` rows per key under ``order`` (which must break every tie).

    Rows are ranked twice: within a key's rows from one group of map tasks,
    then within the key.  A hot key is thus spread over ``MAP_GROUPS`` tasks,
    and the last one ranks at most ``n`` rows of each.
    """
    col, group = position_col or "_rn", "_map_group"
    rank = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    out = (df.withColumn(group, F.spark_partition_id() % MAP_GROUPS)
           .withColumn(col, rank(*keys, group)).where(F.col(col) <= n).drop(group)
           .withColumn(col, rank(*keys)).where(F.col(col) <= n))
    return out if position_col else out.drop(col)


def merge_intervals(df: DataFrame, keys: Sequence[str], start: str, end: str,
                    count_distinct: str | None = None) -> DataFrame:
    """Merge overlapping or touching [start, end) intervals per key.

    Gaps-and-islands: within a key, ordered by start, an interval opens a new
    island when it starts after every earlier interval has ended; a running
    sum of those openings numbers the islands.  Returns ``keys``,
    ``interval_start``, ``interval_end`` and, if asked, the number of
    distinct ``count_distinct`` values per island.
    """
    w = Window.partitionBy(*keys).orderBy(start, end)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    opened = F.when(F.max(end).over(before).isNull() | (F.col(start) > F.max(end).over(before)), 1) \
        .otherwise(0)
    islands = (df.withColumn("_open", opened)
               .withColumn("_island", F.sum("_open").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    aggs = [F.min(start).alias("interval_start"), F.max(end).alias("interval_end")]
    if count_distinct:
        aggs.append(F.count_distinct(count_distinct).alias(count_distinct + "s"))
    return islands.groupBy(*keys, "_island").agg(*aggs).drop("_island")
