"""Near-duplicate documents: an exact Jaccard join on word shingles.

Sets are joined by prefixes over one global order of shingles, rarest first.
Rare shingles are indexed one by one.  A document with too few of them extends
its prefix into the frequent class, which is indexed by combinations: two
shingles that follow each other in the order.  Documents that merely share a
common passage therefore never meet, and every pair above the threshold shares
an indexed entry:

* of the first ``n // 4 + 1`` shingles of a set, one is in any similar set;
* if no rare shingle is shared, sets differ only so much in the frequent class
  that one of the first ``n // 2 + 1`` neighbouring pairs is common to both.

Candidates are verified exactly.  Large groups are first compared with a few of
their members; only documents that this leaves apart are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm import textbytes as tb
from meridian.llm.close_pairs import close_pairs, sketch
from meridian.session import run_dir, ship_package

SHINGLE = 5  # words
SIMILAR = 75  # percent of the union that two sets have in common
RARE = 24  # a shingle of more documents belongs to the frequent class
ROUNDS = 2  # of comparing with single members before the rest is compared in full
PIVOTS = 8  # different members that a large group is compared with in a round
_TEXTS = 4096  # texts in a slice; their numbers take the low 12 bits of a packed shingle
_NUMBER = np.uint64(_TEXTS - 1)
_DOCS_PER_BUCKET = 2048
_REPLY = "slice long, ids array<long>, keys binary, sizes binary, lone binary, shingles binary, counts binary"


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Packed (52-bit shingle hash, text number) values, sorted and distinct, and each set's size.

    A text of fewer than five words has its whole sequence as one shingle; one
    without words has none.
    """
    data, offsets = tb.utf8(column)
    data = tb.LOWER[data]
    start, end, text = tb.words(data, offsets)
    hashes = tb.span_hashes(data, start, end)
    grams = tb.windows(hashes, SHINGLE)
    whole = text[SHINGLE - 1:] == text[:len(grams)]
    n_words = np.bincount(text, minlength=len(column))
    packed = [(grams[whole] & ~_NUMBER) | text[:len(grams)][whole].astype(np.uint64)]
    for i in np.flatnonzero((n_words > 0) & (n_words < SHINGLE)):
        few = hashes[text == i]
        packed.append((tb.windows(few, len(few)) & ~_NUMBER) | np.uint64(i))
    packed = np.unique(np.concatenate(packed))
    return packed, np.bincount((packed & _NUMBER).astype(np.int64), minlength=len(column))


def _spread(docs: DataFrame, buckets: int) -> DataFrame:
    """Shingles by bucket of their hash, and one row of document facts per slice."""
    bits = np.uint64(64 - (buckets.bit_length() - 1))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for large in tb.text_batches(batches, "text"):
            for k in range(0, large.num_rows, _TEXTS):
                batch = large.slice(k, _TEXTS)
                packed, sizes = shingle_sets(batch.column("text"))
                which = (packed & _NUMBER).astype(np.int64)
                order = np.argsort(which.astype(np.uint16), kind="stable")
                sums = np.concatenate([[np.uint64(0)], np.cumsum(tb.mix(packed & ~_NUMBER)[order])])
                edges = np.concatenate([[0], np.cumsum(sizes)])
                keys = tb.mix(sums[edges[1:]] - sums[edges[:-1]] + sizes.astype(np.uint64)).view(np.int64)
                # Copies within the slice send their shingles once.
                lone = np.zeros(len(keys), dtype=bool)
                lone[np.unique(keys, return_index=True)[1]] = True
                packed = packed[lone[which]]
                rows = [{"bucket": number % buckets, "slice": number, "ids": batch.column("doc_id").to_pylist(),
                         "keys": keys.tobytes(), "sizes": sizes.tobytes(), "lone": lone.tobytes()}]
                cuts = np.searchsorted(packed >> bits if buckets > 1 else packed * 0, np.arange(buckets + 1))
                rows += [{"bucket": b, "slice": number, "shingles": packed[i:j].tobytes()}
                         for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if j > i]
                yield pa.RecordBatch.from_pylist(rows, schema)
                number += 1

    kinds = [("bucket", pa.int32()), ("slice", pa.int64()), ("ids", pa.list_(pa.int64())),
             *((c, pa.binary()) for c in ("keys", "sizes", "lone", "shingles", "counts"))]
    schema = pa.schema(kinds)
    return tb.map_arrow(docs, run, "bucket int, " + _REPLY)


def _count(group: pd.DataFrame) -> pd.DataFrame:
    """Send every slice its shingles that stand in other sets too, with their numbers of sets."""
    facts, sent = group[group["shingles"].isna()], group[group["shingles"].notna()]
    out = [facts.drop(columns="bucket")]
    if len(sent):
        parts = [np.frombuffer(s, np.uint64) for s in sent["shingles"]]
        packed = np.concatenate(parts)
        origin = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        order = np.argsort(packed, kind="stable")
        shingle = packed[order] >> np.uint64(12)
        first = np.flatnonzero(np.append(True, shingle[1:] != shingle[:-1]))
        times = np.diff(np.append(first, len(shingle)))
        counts = np.empty(len(packed), dtype=np.int64)
        counts[order] = np.repeat(times, times)
        shared = counts > 1
        edges = np.searchsorted(origin, np.arange(len(parts) + 1))
        for name, a, b in zip(sent["slice"], edges[:-1], edges[1:]):
            at = a + np.flatnonzero(shared[a:b])
            if len(at):
                out.append(pd.DataFrame({"slice": [name], "shingles": [packed[at].tobytes()],
                                         "counts": [counts[at].tobytes()]}))
    columns = ["slice", "ids", "keys", "sizes", "lone", "shingles", "counts"]
    replies = pd.concat(out).reindex(columns=columns).astype(object)
    return replies.where(replies.notna(), None)


def signatures(shingles: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index entries of a set and their places, from its shared shingles and their numbers of sets.

    Shingles of no other set come first in the order; they fill the prefix but
    need no entry.  The overlap of two sets lies behind the place of the first
    entry that they share; combinations only tell that it lies behind the
    shingles of no other set.
    """
    alone, needed = size - len(shingles), size // 4 + 1
    if alone >= needed:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int32)
    order = np.lexsort((shingles, counts))
    ranked, rare = shingles[order], int((counts <= RARE).sum())
    if alone + rare >= needed:
        return ranked[:needed - alone], np.arange(alone, needed, dtype=np.int32)
    frequent = ranked[rare:]
    pairs = tb.windows(frequent, 2)[:max(1, size // 2 + 1 - 2 * (alone + rare))]
    # A set of one frequent shingle has no pair; its only equals are copies.
    places = np.concatenate([np.arange(alone, alone + rare), np.full(len(pairs), alone)])
    return np.concatenate([ranked[:rare], pairs]), places.astype(np.int32)


def _index(group: pd.DataFrame) -> pd.DataFrame:
    """One row per document of a slice; index entries and shared shingles for distinct sets."""
    facts = group[group["keys"].notna()].iloc[0]
    keys, sizes = np.frombuffer(facts["keys"], np.int64), np.frombuffer(facts["sizes"], np.int64)
    lone = np.frombuffer(facts["lone"], bool)
    sent = group[group["shingles"].notna()]
    packed = np.frombuffer(b"".join(sent["shingles"]), np.uint64)
    counts = np.frombuffer(b"".join(sent["counts"]), np.int64)
    which = (packed & _NUMBER).astype(np.int64)
    order = np.lexsort((packed, which))
    packed, counts = packed[order] >> np.uint64(12), counts[order]
    edges = np.concatenate([[0], np.cumsum(np.bincount(which, minlength=len(keys)))])
    entries, places, sets, bits = ([None] * len(keys) for _ in range(4))
    for i in np.flatnonzero(lone & (sizes - np.diff(edges) < sizes // 4 + 1) & (sizes > 0)):
        a, b = edges[i], edges[i + 1]
        found, places[i] = signatures(packed[a:b], counts[a:b], int(sizes[i]))
        entries[i] = found.view(np.int64)
        sets[i] = packed[a:b].view(np.int64)
        bits[i] = sketch(packed[a:b], int(sizes[i]))
    return pd.DataFrame({"doc_id": pd.array(list(facts["ids"]), dtype="Int64"), "key": keys, "n_shingles": sizes,
                         "entries": entries, "places": places, "shared": sets, "sketch": bits})


def components(edges: DataFrame, folder: str) -> DataFrame:
    """Smallest member (``label``) reachable from every ``node`` of the edges (a, b).

    Alternating large and small stars; each round is written to ``folder``, so
    a lost executor costs no more than the round.
    """
    spark = edges.sparkSession
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    before, turn = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small.unionByName(low.withColumnRenamed("m", "b")).distinct().write.parquet(f"{folder}/stars{turn}")
        edges = spark.read.parquet(f"{folder}/stars{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
        before, turn = state, turn + 1


def link_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Words are lower-cased (A-Z) and split at ASCII white space.  Two documents
    link when their shingle sets have a Jaccard similarity of 0.75 or more;
    ``component_id`` is the smallest doc_id reachable by links.  A null text or
    one without words has no shingles and is linked with nothing.  Repeated
    rows are all returned; a document without an id takes part as any other.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "shingle_join")
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    buckets = 1 << max(0, (docs.count() // _DOCS_PER_BUCKET).bit_length())
    ship_package(spark)
    counted = _spread(docs, buckets).groupBy("bucket").applyInPandas(tb.tidy(_count), _REPLY)
    counted.groupBy("slice").applyInPandas(
        tb.tidy(_index), "doc_id long, key long, n_shingles long, entries array<long>, places array<int>, "
        "shared array<long>, sketch binary"
    ).write.parquet(f"{folder}/documents")
    indexed = spark.read.parquet(f"{folder}/documents")

    # Distinct sets only; equal keys are equal sets.
    sets = indexed.where("size(entries) > 0").dropDuplicates(["key"]).select(
        "key", F.col("n_shingles").alias("n"), "entries", "places", "shared", "sketch",
        (F.col("n_shingles") - F.size("shared")).alias("unsketched"))
    sets.write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    entries = sets.select("key", "n", F.explode(F.arrays_zip("entries", "places")).alias("e")).select(
        F.col("e.entries").alias("entry"), F.col("e.places").alias("place"), "key", "n")
    met = entries.groupBy("entry").agg(F.min("key").alias("x"), F.max("key").alias("y")).where("x != y")
    entries.join(met.select("entry"), "entry").write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries").withColumn("label", F.col("key"))

    def verify(pairs: DataFrame, name: str) -> DataFrame:
        left = sets.select(F.col("key").alias("a"), F.col("n").alias("n_a"), F.col("shared").alias("set_a"))
        right = sets.select(F.col("key").alias("b"), F.col("n").alias("n_b"), F.col("shared").alias("set_b"))
        common = F.size(F.array_intersect("set_a", "set_b"))
        (pairs.join(right, "b").join(left, "a").withColumn("common", common)
         .where(f"100 * common >= {SIMILAR} * (n_a + n_b - common)").select("a", "b").write.parquet(f"{folder}/{name}"))
        return spark.read.parquet(f"{folder}/{name}")

    # Members of an entry are compared with one of them, another one each time, as long as that joins many.
    links = spark.createDataFrame([], "a long, b long")
    for turn in range(ROUNDS):
        # First the set with the fewest shingles of its own: copies and texts around a passage differ least from it.
        order = F.struct(F.col("place") if turn == 0 else F.lit(0), F.xxhash64("key", F.pmod("entry", F.lit(PIVOTS))))
        pivots = entries.groupBy("entry").agg(F.min_by(F.struct(F.col("key").alias("pivot"), F.col("label").alias(
            "home")), order).alias("p")).select("entry", "p.pivot", "p.home")
        star = entries.join(pivots, "entry").where("label != home")
        star = star.select(F.least("pivot", "key").alias("a"), F.greatest("pivot", "key").alias("b")).distinct()
        links = links.unionByName(verify(star, f"links{turn}"))
        label = components(links, f"{folder}/labels{turn}").withColumnRenamed("node", "key")
        labelled = entries.drop("label").join(label, "key", "left").withColumn("label", F.coalesce("label", "key"))
        apart = labelled.groupBy("entry").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x != y")
        labelled.join(apart.select("entry"), "entry").write.parquet(f"{folder}/apart{turn}")
        entries = spark.read.parquet(f"{folder}/apart{turn}")

    # What is still apart under an entry is searched by sketches of the shared shingles.
    close_pairs(entries.withColumn("bucket", F.col("entry")), sets, SIMILAR).write.parquet(f"{folder}/close")
    rest = spark.read.parquet(f"{folder}/close")
    label = components(links.unionByName(verify(rest, "links_apart")), f"{folder}/labels")

    members = indexed.select("doc_id", "n_shingles", "key").join(
        label.withColumnRenamed("node", "key"), "key", "left").withColumn("label", F.coalesce("label", "key"))
    smallest = members.groupBy("label").agg(F.min("doc_id").alias("smallest"))
    return members.join(smallest, "label").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
        .alias("component_id"))
