"""Small relational helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def columns_of_type(df: DataFrame, *type_names: str, exclude: bool = False) -> list[str]:
    """Names of the columns whose simple type is (or, with ``exclude``, is not) listed.

    ``columns_of_type(df, "string")`` gives the text columns;
    ``columns_of_type(df, "string", exclude=True)`` gives the rest.
    """
    wanted = set(type_names)
    return [f.name for f in df.schema.fields
            if (f.dataType.simpleString() in wanted) != exclude]


def clip(col: Column, lo: Column, hi: Column) -> Column:
    """Bound a value to [lo, hi]; a null value stays null."""
    return F.when(col < lo, lo).when(col > hi, hi).otherwise(col)


def keyed_fanout(keys: DataFrame, fn: Callable[[dict], list[dict]], schema: T.StructType,
                 partitions: int | None = None) -> DataFrame:
    """Apply ``fn`` to every key row, giving 0..n output rows per key.

    Runs as Arrow batches in the executors (``mapInPandas``); keys are spread
    over ``partitions`` tasks first.  A key whose call raises gives one row
    with only the ``error`` column set, so one bad key never fails the job.
    ``schema`` lists ``fn``'s output fields; an ``error`` string field is added.
    """
    out_schema = T.StructType(list(schema.fields) + [T.StructField("error", T.StringType())])
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for key in pdf.to_dict("records"):
                try:
                    rows.extend({**{n: r.get(n) for n in names}, "error": None} for r in fn(key))
                except Exception as exc:  # recorded per key in the output
                    rows.append({**{n: None for n in names}, "error": f"{type(exc).__name__}: {exc}"})
            yield pd.DataFrame(rows, columns=names + ["error"])

    spread = keys.repartition(partitions) if partitions else keys
    return spread.mapInPandas(run, out_schema)
