"""Groups of near-duplicate documents by SuperMinHash signatures.

Signatures are cut into bands; documents that agree in a whole band are
candidates.  Two similar documents share no band with a probability below 3e-6
at the threshold, and far below that above it.  Every link is confirmed on the full shingle
sets.

The members of a bucket are first compared with one of them, which joins most
copies in a number of steps that grows with the bucket.  Members that this
leaves apart are then compared with the bucket in blocks, by sketches that bound
how far two sets differ, so that only pairs at the threshold are looked up in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm import minhash
from meridian.llm import textbytes as tb
from meridian.llm.close_pairs import close_pairs, sketch
from meridian.llm.shingle_join import components
from meridian.operators.joins import broadcast_if_small
from meridian.session import run_dir

SHINGLE = 4  # words
SIMILAR = 80  # percent of the union that two sets have in common
BAND = 5  # places of the signature
ROUNDS = 2  # of comparing with single members
MOST_SENT = 1_000_000  # keys of 8 bytes that are broadcast; more are joined by a shuffle


def _signed(docs: DataFrame) -> DataFrame:
    """Size, set key, bands and text of every document; copies within a batch hold only the first two."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.text_batches(batches, "text"):
            shingles, offsets = minhash.shingle_sets(batch.column("text"), SHINGLE)
            sizes = np.diff(offsets)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(tb.mix(shingles))])[offsets]
            keys = tb.mix(np.diff(sums) + sizes.astype(np.uint64)).view(np.int64)
            first = np.zeros(len(keys), dtype=bool)
            first[np.unique(keys, return_index=True)[1]] = True
            first &= sizes > 0
            kept = np.repeat(first, sizes)
            ends = np.concatenate([[0], np.cumsum(sizes[first])])
            signed = minhash.signatures(shingles[kept], ends)
            bands = np.zeros((len(signed), minhash.PLACES // BAND), dtype=np.uint64)
            bands += np.arange(bands.shape[1], dtype=np.uint64)
            for k in range(BAND):
                bands = tb.mix(bands) + signed[:, k::BAND]
            lists = pa.ListArray.from_arrays(np.arange(len(bands) + 1, dtype=np.int32) * bands.shape[1],
                                             bands.view(np.int64).ravel())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "key": keys, "n": sizes,
                "bands": lists.take(pa.array(np.cumsum(first) - 1, mask=~first)),
                "text": batch.column("text").take(pa.array(np.arange(len(keys)), mask=~first))})

    return tb.map_arrow(docs, run, "doc_id long, key long, n long, bands array<long>, text string")


def _full_sets(texts: DataFrame) -> DataFrame:
    """Shingles and sketch of every text."""
    def measure(column: pa.Array) -> dict[str, pa.Array]:
        shingles, offsets = minhash.shingle_sets(column, SHINGLE)
        parts = [sketch(shingles[a:b], int(b - a)) for a, b in zip(offsets[:-1], offsets[1:])]
        return {"shingles": pa.ListArray.from_arrays(offsets.astype(np.int32), shingles.view(np.int64)),
                "sketch": pa.array(parts, pa.binary())}

    return tb.map_texts(texts, "text", "shingles array<long>, sketch binary", measure, keep_text=False)


def group_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents link when at least 80% of the union of their 4-word shingle sets is
    common to both; ``component_id`` is the smallest doc_id reachable by links,
    and that document is ``kept``.  A null text or one without words has no
    shingles, is linked with nothing and kept.  Repeated rows are all returned; a
    document without an id takes part as any other and is never kept.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "copy_groups")
    _signed(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))).write.parquet(
        f"{folder}/documents", compression="zstd")
    signed = spark.read.parquet(f"{folder}/documents")

    buckets = signed.select("key", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.min("key").alias("x"), F.max("key").alias("y")).where("x != y")
    buckets.join(shared.select("bucket"), "bucket").distinct().write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    # Few documents have candidates; a small table of their keys spares the others' texts the way to them.
    candidates = broadcast_if_small(entries.select("key").distinct(), MOST_SENT)
    texts = signed.where("text is not null").join(candidates, "key", "left_semi").dropDuplicates(["key"])
    _full_sets(texts.select("key", "n", "text")).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    def confirm(pairs: DataFrame, name: str) -> DataFrame:
        left, right = (sets.select(F.col("key").alias(side), F.col("n").alias(f"n_{side}"),
                                   F.col("shingles").alias(f"set_{side}")) for side in "ab")
        common = F.size(F.array_intersect("set_a", "set_b"))
        (pairs.join(right, "b").join(left, "a").withColumn("common", common)
         .where(100 * F.col("common") >= SIMILAR * (F.col("n_a") + F.col("n_b") - F.col("common")))
         .select("a", "b").write.parquet(f"{folder}/{name}"))
        return spark.read.parquet(f"{folder}/{name}")

    links, entries = spark.createDataFrame([], "a long, b long"), entries.withColumn("label", F.col("key"))
    for turn in range(ROUNDS):
        # The same order in all buckets, so that buckets of the same members choose the same one.
        order = F.xxhash64("key", F.lit(turn))
        chosen = entries.groupBy("bucket").agg(
            F.min_by(F.struct(F.col("key").alias("chosen"), F.col("label").alias("home")), order).alias("c"))
        star = entries.join(chosen.select("bucket", "c.*"), "bucket").where("label != home").select(
            F.least("chosen", "key").alias("a"), F.greatest("chosen", "key").alias("b")).distinct()
        links = links.unionByName(confirm(star, f"links{turn}"))
        label = components(links, f"{folder}/labels{turn}").withColumnRenamed("node", "key")
        labelled = entries.drop("label").join(label, "key", "left").withColumn("label", F.coalesce("label", "key"))
        apart = labelled.groupBy("bucket").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x != y")
        labelled.join(apart.select("bucket"), "bucket").write.parquet(f"{folder}/apart{turn}")
        entries = spark.read.parquet(f"{folder}/apart{turn}")

    close_pairs(entries, sets.withColumn("unsketched", F.lit(0)), SIMILAR).write.parquet(f"{folder}/close")
    links = links.unionByName(confirm(spark.read.parquet(f"{folder}/close"), "links_close"))
    label = components(links, f"{folder}/labels").withColumnRenamed("node", "key")
    members = signed.select("doc_id", F.col("n").alias("n_shingles"), "key").join(label, "key", "left")
    members = members.withColumn("label", F.coalesce("label", "key"))
    smallest = members.groupBy("label").agg(F.min("doc_id").alias("smallest"))
    component = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
    return members.join(smallest, "label").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"))
