"""Declared schemas of the landed tables and a reader that enforces them.

Reading with a declared schema keeps zero-padded codes as text, never infers
types from a sample, and lets the Parquet scan prune to the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Vertex -> ring -> part: a polygon part's first ring is its shell, later rings holes.
POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("srid", T.IntegerType()),
    T.StructField("parts", T.ArrayType(T.ArrayType(T.ArrayType(POINT)))),
])

GEOMETRY_DDL = "struct<kind:string,srid:int,parts:array<array<array<struct<x:double,y:double>>>>>"


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


S, L, I, D, TS, B = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                     T.TimestampType(), T.BooleanType())

SCHEMAS: dict[str, T.StructType] = {
    "alert_fetches": _schema(("fetch_id", L), ("state", S), ("fetched_at", TS),
                             ("status", I), ("body", S)),
    "areas": _schema(("area_code", S), ("area_name", S), ("state", S),
                     ("land_sq_km", D), ("shape", GEOMETRY)),
    "map_features": _schema(("osmid", L), ("element_type", S),
                            ("tags", T.MapType(S, S)), ("shape", GEOMETRY),
                            ("fetched_at", TS)),
    "forecast_docs": _schema(("doc_id", L), ("cell_id", L), ("fetched_at", TS),
                             ("status", I), ("body", S)),
    "posts": _schema(("post_id", L), ("account", S), ("created_at", TS),
                     ("fetched_at", TS), ("lang", S), ("is_reply", B), ("text", S)),
    "outlets": _schema(("account", S), ("display_name", S), ("period_days", I),
                       ("added_at", TS)),
    "topics": _schema(("topic", S), ("added_at", TS)),
    "lexicon": _schema(("token", S), ("valence", D), ("kind", S)),
    "grid_readings": _schema(("period", S), ("respondent", S), ("respondent_name", S),
                             ("type", S), ("type_name", S), ("value", S),
                             ("value_units", S)),
    "track_features": _schema(
        ("unnamed_0", L), ("unnamed_0_1", L), ("genre", S), ("artist_name", S),
        ("track_name", S), ("popularity", D), ("acousticness", D), ("danceability", D),
        ("energy", D), ("instrumentalness", D), ("liveness", D), ("loudness", D),
        ("speechiness", D), ("tempo", D), ("valence", D), ("duration_ms", L),
        ("key", I), ("mode", I)),
    "play_pages": _schema(("page_id", L), ("game_code", S), ("seen_at", TS), ("html", S)),
    "relay_messages": _schema(("topic", S), ("broker_partition", I), ("broker_offset", L),
                              ("ts", TS), ("value", T.BinaryType())),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a file stream; files landing later are new input.

    The trailing glob lets the same call read a single landed file or a
    folder of part files.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(data_dir, name) + "*")
