"""Pairs of sets at a wanted similarity within buckets of any size.

Sketches bound how far two sets differ, so a bucket is searched in blocks
without looking its members' sets up, and only pairs that may be similar
enough leave a block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm import textbytes as tb
from meridian.session import ship_package

SLICE = 1024  # members of a bucket in one block
_LEAST_BITS, _MOST_BITS = 64, 1 << 15  # of a sketch


def sketch(values: np.ndarray, size: int) -> bytes:
    """Bits that tell for every hash value whether an odd number of ``values`` has it.

    Two sketches differ in at most as many bits as their sets in members.  They
    hold 8 to 16 bits for each of ``size`` members, up to a bound; halves laid
    over each other give the smaller sketch of the same set.
    """
    bits = min(_MOST_BITS, max(_LEAST_BITS, 1 << (8 * max(1, size) - 1).bit_length()))
    flags = np.bincount((values & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flags.astype(bool), bitorder="little").tobytes()


def _near_threshold(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of an asking and a listed member of a block whose sketches allow the wanted similarity."""
    found, similar = [np.zeros((0, 2), np.int64)], int(rows["similar"].iloc[0])
    rows = rows.assign(width=rows["sketch"].str.len()).sort_values(["bucket", "row", "column", "asks", "width"])
    block = rows[["bucket", "row", "column"]].to_numpy()
    sketches, n, unsketched, key, label, asks, width = (
        rows[c].to_numpy() for c in ("sketch", "n", "unsketched", "key", "label", "asks", "width"))
    fresh = np.append(True, (block[1:] != block[:-1]).any(axis=1))
    turn = fresh | np.append(True, (asks[1:] != asks[:-1]) | (width[1:] != width[:-1]))
    starts = np.flatnonzero(turn)
    block = np.cumsum(fresh)
    listed, current = {}, 0
    # Members of a block that play the same part and have sketches of one width follow each other, listed ones first.
    for a, b in zip(starts.tolist(), np.append(starts[1:], len(rows)).tolist()):
        if block[a] != current:
            listed, current = {}, block[a]
        own = np.frombuffer(b"".join(sketches[a:b]), np.uint64).reshape(b - a, -1)
        half = own.shape[1] // 2
        if not asks[a]:
            listed[own.shape[1]] = slice(a, b), own
            continue
        for other in {half, own.shape[1], 2 * own.shape[1]} & set(listed):
            them, bits = listed[other]
            one = own
            if other > own.shape[1]:
                bits = bits[:, :own.shape[1]] ^ bits[:, own.shape[1]:]
            elif other < own.shape[1]:
                one = own[:, :half] ^ own[:, half:]
            for k in range(b - a):
                # With a union of u members and s of them in common, two sets differ in u - s members.
                size = n[a + k]
                apart = np.bitwise_count(bits ^ one[k]).sum(axis=1, dtype=np.int64) + unsketched[them] + unsketched[a + k]
                fits = (100 + similar) * apart <= (100 - similar) * (n[them] + size)
                if fits.any():
                    fits &= (label[them] != label[a + k]) & (
                        100 * np.minimum(n[them], size) >= similar * np.maximum(n[them], size))
                    near = key[them][fits]
                    found.append(np.column_stack([np.minimum(near, key[a + k]), np.maximum(near, key[a + k])]))
    pairs = np.unique(np.concatenate(found), axis=0)
    return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})


def close_pairs(entries: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """Pairs (a, b) of keys in a bucket that may have ``similar`` percent of their union in common.

    No pair that has is missing, unless both keys bear the same label.

    entries: bucket, key, label.
    sets: key, n (members), sketch, unsketched (members of no other set, left out of the sketch).

    Members of a bucket's most frequent label don't ask; they are only compared
    with the others.  A large bucket is cut into rows of asking and columns of
    listed members.
    """
    entries = entries.select("bucket", "key", "label")
    counts = entries.groupBy("bucket", "label").count()
    top = counts.groupBy("bucket").agg(F.max_by("label", F.struct("count", "label")).alias("top"),
                                       F.max("count").alias("most"), F.sum("count").alias("members"))
    slices = top.select("bucket", "top", F.ceil((F.col("members") - F.col("most")) / SLICE).alias("rows"),
                        F.ceil(F.col("members") / SLICE).alias("columns"))
    placed = entries.join(slices, "bucket").join(sets.select("key", "n", "sketch", "unsketched"), "key")

    def dealt(asks: bool) -> DataFrame:
        own, across = ("row", "column") if asks else ("column", "row")
        return (placed.where("label != top") if asks else placed).select(
            "bucket", "key", "label", "n", "sketch", "unsketched", F.lit(similar).alias("similar"),
            F.lit(asks).alias("asks"), F.pmod(F.xxhash64("key", F.lit(own)), f"{own}s").alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{across}s") - 1)).alias(across))

    tasks = max(1, entries.count() // SLICE)
    ship_package(entries.sparkSession)
    return dealt(True).unionByName(dealt(False)).groupBy(
        F.pmod(F.xxhash64("bucket", "row", "column"), F.lit(tasks))).applyInPandas(
        tb.tidy(_near_threshold), "a long, b long").distinct()
