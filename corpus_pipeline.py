"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before it kept, and its result is written before
the next one starts, so a failure costs no more than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm import contamination, line_quality, secret_scan, sequence_packing, shingle_join
from meridian.session import run_dir

END_OF_TEXT = 1


def _with_text(docs: DataFrame, cleaned: DataFrame, text: str) -> DataFrame:
    """The columns of ``docs`` with a new text and its length."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return cleaned.select(*(new[c].alias(c) if c in new else F.col(c) for c in docs.columns))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop failing lines, and documents that are too short, repetitive or mostly such lines.

    That includes null and empty texts; repeated rows are judged alike.
    """
    return _with_text(docs, line_quality.clean_lines(docs).where("kept"), "clean_text")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates.

    Of rows that share an id one stays; a row without an id always stays.
    """
    path = run_dir(spark, "near_duplicates")
    shingle_join.link_documents(docs).write.parquet(path)
    links = spark.read.parquet(path)
    copies = links.where("doc_id != component_id").select("doc_id").distinct()
    repeated = links.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = docs.join(copies.unionByName(repeated).distinct(), "doc_id", "left_anti")
    again = docs.join(repeated.join(copies, "doc_id", "left_anti"), "doc_id", "left_semi")
    return once.unionByName(again.dropDuplicates(["doc_id"])).select(*docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, as it is or edited.

    Null and empty texts hold none and stay, and so do documents without an id.
    """
    path = run_dir(spark, "benchmark_copies")
    contamination.find_copies(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).write.parquet(path)
    held = spark.read.parquet(path).select("doc_id").distinct()
    return docs.join(held, "doc_id", "left_anti").select(*docs.columns)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts with markers; every document stays, repeated ones and null texts as they are."""
    return _with_text(docs, secret_scan.find_secrets(docs, redact=True), "redacted_text")


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, cut and placed in training sequences of 4,096 tokens.

    Texts that are null count as empty and have an end token alone; repeated
    rows are placed each on its own.
    """
    path = run_dir(spark, "pieces")
    sequence_packing.cut_pieces(docs, END_OF_TEXT).withColumn("number", F.monotonically_increasing_id()).write.parquet(
        path)
    pieces = spark.read.parquet(path)
    places = sequence_packing.pack(pieces.drop("ids"), keys=("number",))
    return places.join(pieces.select("number", "ids"), "number").drop("number")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_decontamination", benchmark_decontamination),
    ("secret_scans", secret_scans),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table under ``sf_dir``."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
