"""Packing documents into fixed-length training sequences by the sum-of-squares rule.

Each piece goes where the squared numbers of open sequences per remaining gap
add up to the least.  That keeps gaps of all sizes in supply, so later pieces
find an exact fit and few sequences stay part-filled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm import textbytes as tb
from meridian.llm import token_ids
from meridian.session import ship_package

GROUP = 40_000  # pieces packed together; each group leaves at most a few part-filled sequences


def cut_pieces(docs: DataFrame, end_id: int, capacity: int = 4096, doc_id: str = "doc_id", text: str = "text",
               tokenizer: str | None = None) -> DataFrame:
    """Encode each text, append ``end_id``, and cut what is longer than ``capacity``.

    One row per piece: doc_id, piece (from 0), start (ids of the document
    before it), length, and ids as little-endian unsigned 32-bit integers.  A
    null text counts as empty and makes one piece of just the end id.
    """
    tokenizer = tokenizer or token_ids.default_tokenizer()
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.text_batches(batches, "text"):
            ids, edges = token_ids.encode(batch.column("text"), tokenizer)
            data = ids.tobytes()
            rows = [(key, k // capacity, k, min(capacity, b - a - k), data[4 * (a + k):4 * min(a + k + capacity, b - 1)]
                     + end * (a + k + capacity >= b))
                    for key, a, b in zip(batch.column("doc_id").to_pylist(), edges[:-1].tolist(), (edges[1:] + 1).tolist())
                    for k in range(0, b - a, capacity)]
            # The last place of every document, one behind its ids, belongs to the end id.
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return tb.map_arrow(source, run, "doc_id long, piece int, start long, length long, ids binary")


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest pieces first.

    With n open sequences of a gap, moving one of them to a smaller gap that m
    have changes the sum of squares by 2 (m - n) + 2; a new sequence adds
    2 m + 1 and a closed one leaves the sum.
    """
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, dtype=np.int64)
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        before, after = count[size:], count[:capacity + 1 - size]
        change = np.where(before > 0, 2 * (after - before) + 2, np.iinfo(np.int64).max)
        change[0] = 1 - 2 * before[0] if before[0] else change[0]  # an exact fit closes the sequence
        gap = size + int(np.argmin(change))
        if before[gap - size] == 0:
            gap = capacity
            open_at[gap].append(made)
            count[gap] += 1
            made += 1
        chosen = open_at[gap].pop()
        count[gap] -= 1
        sequence[i], offset[i] = chosen, capacity - gap
        if gap > size:
            open_at[gap - size].append(chosen)
            count[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 4096, keys: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece of at most ``capacity`` tokens.

    Pieces are dealt at random, but repeatably, into groups that are packed
    side by side.  Offsets in a sequence run without gaps from 0.  ``pieces``
    is read twice and should be a stored table; no pieces give no rows.
    """
    groups = max(1, round(pieces.count() / GROUP))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", *keys], ascending=False, kind="stable", ignore_index=True)
        sequence, offset = pack_lengths(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=sequence * groups + group["_group"], offset=offset).drop(columns="_group")

    ship_package(pieces.sparkSession)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(tb.tidy(run), f"{schema}, sequence_id long, offset long")
