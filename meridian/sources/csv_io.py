"""Header CSV in and out, faithful for multi-line, quoted and padded text.

Arrays, maps and structs are written as JSON text, geometries in degrees as WKT,
and both are read back.  Timestamps are ISO-8601 in UTC with microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.functions.geometry import geometry_from_wkt, geometry_to_wkt

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


_NESTED = (T.ArrayType, T.MapType, T.StructType)


def _is_geometry(data_type: T.DataType) -> bool:
    return isinstance(data_type, T.StructType) and {"kind", "srid", "parts"} <= set(data_type.fieldNames())


def _encode_for_csv(df: DataFrame) -> DataFrame:
    cols = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if _is_geometry(field.dataType):
            c = geometry_to_wkt(c)
        elif isinstance(field.dataType, _NESTED):
            c = F.to_json(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One distributed header-CSV write; each task writes its own part file."""
    _encode_for_csv(df).write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read header CSV written by :func:`write_csv` back into ``schema``.

    Records may span lines, so quoted newlines survive.
    """
    text_schema = T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, _NESTED) else f.dataType)
        for f in schema.fields])
    raw = (spark.read.schema(text_schema).options(**_CSV_OPTIONS)
           .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if _is_geometry(f.dataType):
            c = geometry_from_wkt(c)
        elif isinstance(f.dataType, _NESTED):
            c = F.from_json(c, f.dataType)
        cols.append(c.alias(f.name))
    return raw.select(*cols)
