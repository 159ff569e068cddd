"""Corpus reports: one function per query, each over the whole of its table.

Every function takes (spark, data_dir) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import (contamination, copy_groups, line_quality, secret_scan, sequence_packing, shingle_join,
                           token_planes, toxicity, web_archive, whitening)
from meridian.session import run_dir


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _listing(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of each pattern and where they stand."""
    found = secret_scan.find_secrets(_documents(spark, data_dir).select("doc_id", "text"))
    patterns = F.filter("secrets", lambda s: s["kind"] != "token")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in secret_scan.KINDS]
    return found.select("doc_id", *counts[:3], F.sha2(_listing(patterns), 256).alias("base_sha256"),
                        _listing(F.col("secrets")).alias("spans"), counts[3])


def line_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of the line-first quality rules for every document."""
    return line_quality.clean_lines(_documents(spark, data_dir).select("doc_id", "text"), keep_text=False)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token planes, read them back, and give place and checksum of each."""
    path = run_dir(spark, "token_planes")
    token_planes.write_ids(_documents(spark, data_dir), path, end_id=2)
    return token_planes.read_ids(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 4,096 tokens."""
    path = run_dir(spark, "token_pieces")
    pieces = sequence_packing.cut_pieces(_documents(spark, data_dir), end_id=1)
    pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids").write.parquet(path)
    return sequence_packing.pack(spark.read.parquet(path))


def archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives and read every record back."""
    path = run_dir(spark, "web_archives")
    web_archive.write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)

    def page(record: str) -> Column:
        return F.expr(f"try_cast(regexp_extract({record}, '<urn:page:(-?[0-9]+)>', 1) as bigint)")

    records = web_archive.read_archives(spark, path, payload=False).where("record_type is not null")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicates that every document belongs to."""
    return shingle_join.link_documents(_documents(spark, data_dir))


def copy_groups_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of copies that every document belongs to, and which one of each group to keep."""
    return copy_groups.group_copies(_documents(spark, data_dir))


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test items that each document holds, as they are or edited."""
    return contamination.find_copies(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated toxicity of every document."""
    return toxicity.score_toxicity(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four strongest components of every embedding, uncorrelated and of variance 1.

    Entries are taken in steps of 1/256; equal embeddings count once in the fit.
    """
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").where(whitening.usable(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(256 * c.cast("double"))).alias("steps"))
    path = run_dir(spark, "embeddings")
    rows.select("steps").distinct().write.parquet(path)
    distinct = spark.read.parquet(path)
    model = whitening.fit(distinct, "steps")
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    error = whitening.identity_error(distinct, "steps", model, 4)
    share = model.variance / (model.variance.sum() or 1.0)
    total = F.array(*(F.lit(int(s)) for s in model.total))
    # Squares of sums over many vectors pass 64 bits before they are added up.
    away = F.zip_with("steps", total, lambda x, s: (F.lit(model.n) * x - s).cast("decimal(19,0)"))
    deviation = F.aggregate(away, F.lit(0).cast("decimal(38,0)"), lambda a, d: (a + d * d).cast("decimal(38,0)"))
    white = whitening.whiten(rows.withColumn("deviation", deviation.cast("long")), "steps", model, 4)
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"),
        "deviation", "whitened", F.get(F.array(*map(F.lit, share[:4].tolist())), F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"))
