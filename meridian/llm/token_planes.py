"""Token ids as byte planes: a compact, splittable binary format for training data.

Ids are cut into fixed-size blocks.  A block's 32-bit ids are transposed into
four byte planes, each compressed with zstandard, so the nearly constant high
bytes take no room.  Consecutive documents share a segment; a segment's row
carries its own index (documents, their lengths, and where each block's planes
lie), so any document can be read by decoding a few blocks.

Segments are stored as Parquet rows.  Spark writes them through its commit
protocol, so a lost executor leaves no partial shard on any file system.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.llm import textbytes as tb
from meridian.llm import token_ids

BLOCK = 16_384  # ids in a block; a segment's last block may be shorter
SEGMENT = 1 << 18  # a segment ends with the document that brings it to this many ids
SEGMENT_SCHEMA = ("shard int, first long, n_ids long, doc_ids array<long>, doc_lengths array<long>, "
                  "plane_sizes array<int>, planes binary")


def pack(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Compressed sizes of all planes, four for each block, and the planes."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    planes = [squeeze(np.ascontiguousarray(ids[k:k + BLOCK].astype("<u4").view(np.uint8).reshape(-1, 4)[:, b]))
              for k in range(0, len(ids), BLOCK) for b in range(4)]
    return [len(p) for p in planes], b"".join(planes)


def unpack(n_ids: int, sizes: list[int], planes: bytes, start: int = 0, end: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``end`` of a segment; only the blocks that hold them are decoded."""
    end = n_ids if end is None else end
    edges = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    expand = zstandard.ZstdDecompressor().decompress
    first, out = start // BLOCK, []
    for block in range(first, -(-end // BLOCK)):
        n = min(BLOCK, n_ids - block * BLOCK)
        ids = np.empty((n, 4), dtype=np.uint8)
        for b in range(4):
            a, z = edges[4 * block + b:4 * block + b + 2]
            ids[:, b] = np.frombuffer(expand(planes[a:z], max_output_size=n), np.uint8)
        out.append(ids.reshape(-1).view("<u4"))
    whole = np.concatenate(out) if out else np.zeros(0, "<u4")
    return whole[start - first * BLOCK:end - first * BLOCK]


def write_ids(docs: DataFrame, path: str, end_id: int, doc_id: str = "doc_id", text: str = "text",
              tokenizer: str | None = None) -> None:
    """Encode every text, append ``end_id`` to each, and write the ids in document order.

    Shards follow ``doc_id`` (nulls first; rows that share an id lie next to
    each other, ordered by a hash of their text).  A null text counts as empty
    and leaves just the end id.
    """
    tokenizer = tokenizer or token_ids.default_tokenizer()
    end = np.array([end_id], dtype="<u4").tobytes()
    ordered = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    ordered = ordered.repartitionByRange(*order).sortWithinPartitions(*order)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first = TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        held: list[bytes] = []

        def segment() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            sizes, planes = pack(ids)
            row = {"shard": shard, "first": first, "n_ids": len(ids), "doc_ids": keys,
                   "doc_lengths": [len(h) // 4 for h in held], "plane_sizes": sizes, "planes": planes}
            return pa.RecordBatch.from_pylist([row], schema)

        size = 0
        for batch in tb.text_batches(batches, "text"):
            ids, edges = token_ids.encode(batch.column("text"), tokenizer)
            for key, a, b in zip(batch.column("doc_id").to_pylist(), edges[:-1], edges[1:]):
                keys.append(key)
                held.append(ids[a:b].tobytes() + end)
                size += int(b - a) + 1
                if size >= SEGMENT:
                    yield segment()
                    first, size, keys, held = first + size, 0, [], []
        if held:
            yield segment()

    longs = pa.list_(pa.int64())
    schema = pa.schema([("shard", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()), ("doc_ids", longs),
                        ("doc_lengths", longs), ("plane_sizes", pa.list_(pa.int32())), ("planes", pa.binary())])
    tb.map_arrow(ordered, run, SEGMENT_SCHEMA).write.option("compression", "none").parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """One row per written document: ``doc_id``, ``start`` (ids of all before it), ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    segments = spark.read.parquet(path)
    # One row per shard, so the running total over all shards stays small.
    shards = segments.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = unpack(row["n_ids"], row["plane_sizes"], row["planes"]).tobytes()
                edges = np.concatenate([[0], np.cumsum(row["doc_lengths"], dtype=np.int64)])
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([row["shard"]] * len(row["doc_ids"]), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(row["first"] + edges[:-1], pa.int64()),
                    "ids": pa.array([ids[4 * a:4 * b] for a, b in zip(edges[:-1], edges[1:])], pa.binary())})

    docs = tb.map_arrow(segments, run, "shard int, doc_id long, start long, ids binary")
    return (docs.join(F.broadcast(bases), "shard")
            .select("doc_id", (F.col("base") + F.col("start")).alias("start"), "ids"))
