"""Words, lines and their hashes, computed on whole Arrow batches of text.

The helpers work on the UTF-8 buffer of a string column, so no Python string
is made per word.  White space is the ASCII kind (space and \\x09-\\x0D), which
never occurs inside a multi-byte character.
"""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from meridian.session import ship_package

SLICE_BYTES = 4 << 20  # text handled at once; a longer single text is handled alone
_SPAN = 1 << 18  # bytes hashed at once, so that the work arrays stay in cache
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over 64 output bits (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


_POWER = _powers(int(_BASE), _SPAN + 1)
_INVERSE = _powers(pow(int(_BASE), -1, 1 << 64), _SPAN + 1)
_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LEADING = (np.arange(256) & 0xC0) != 0x80  # first byte of a character
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_batches(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``SLICE_BYTES`` of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes) // SLICE_BYTES
        cuts = np.flatnonzero(np.diff(part)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            if b > a:
                yield batch.slice(a, b - a)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the n + 1 offsets of its rows (null: empty)."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.string())
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets.astype(np.int64) - int(offsets[0])


def per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many places of ``mask`` are set in each text."""
    return np.diff(np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])[offsets])


def runs(solid: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each run of set bytes; runs end with their text."""
    begin, end = solid.copy(), solid.copy()
    begin[1:] &= ~solid[:-1]
    end[:-1] &= ~solid[1:]
    filled = np.diff(offsets) > 0
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begin[first], end[last] = solid[first], solid[last]
    start = np.flatnonzero(begin)
    return start, np.flatnonzero(end) + 1, np.searchsorted(offsets, start, "right") - 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word (a run without white space)."""
    return runs(~SPACE[data], offsets)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ascending, non-overlapping byte span.

    Prefix sums of byte values times powers of an odd base give every span's
    polynomial hash by one subtraction; the base's inverse removes the position.
    """
    out = np.empty(len(start), dtype=np.uint64)
    a = 0
    while a < len(start):
        origin = start[a]
        b = max(a + 1, int(np.searchsorted(end, origin + _SPAN, "right")))
        if end[b - 1] - origin <= _SPAN:
            seg = data[origin:end[b - 1]]
            sums = np.zeros(len(seg) + 1, dtype=np.uint64)
            np.cumsum(_VALUE[seg] * _POWER[:len(seg)], out=sums[1:])
            out[a:b] = (sums[end[a:b] - origin] - sums[start[a:b] - origin]) * _INVERSE[start[a:b] - origin]
        else:  # one span longer than the table of powers
            total, scale = 0, 1
            for k in range(int(origin), int(end[a]), _SPAN):
                seg = data[k:min(k + _SPAN, int(end[a]))]
                total += int(np.sum(_VALUE[seg] * _POWER[:len(seg)], dtype=np.uint64)) * scale
                scale = scale * int(_POWER[_SPAN]) % (1 << 64)
            out[a] = total % (1 << 64)
        a = b
    return mix(out + (end - start).astype(np.uint64) * _BASE)


def windows(values: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive values, by the first one's place."""
    if len(values) < n:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(len(values) - n + 1, dtype=np.uint64)
    for k in range(n):
        out = out * _BASE + values[k:len(values) - n + 1 + k]
    return mix(out)


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers live on between tasks, and allocators keep some hundred MB in
    each of them, which idle workers would hold for nothing.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU library has it
    if trim:
        trim(0)


def tidy(run: Callable[[pd.DataFrame], pd.DataFrame]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function for ``applyInPandas`` that leaves no freed memory behind."""
    @functools.wraps(run)
    def whole(group: pd.DataFrame) -> pd.DataFrame:
        try:
            return run(group)
        finally:
            release_memory()

    return whole


def map_arrow(rows: DataFrame, run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: StructType | str) -> DataFrame:
    """``mapInArrow`` with this package at hand on the executors; no freed memory stays behind a batch."""
    def tidily(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in run(batches):
            yield batch
            del batch
            release_memory()

    ship_package(rows.sparkSession)
    return rows.mapInArrow(tidily, schema)


def map_texts(docs: DataFrame, text: str, added: str,
              measure: Callable[[pa.Array], dict[str, pa.Array]], keep_text: bool = True) -> DataFrame:
    """Add to every row the columns ``added`` that ``measure`` makes of its text.

    Clashing columns of the input are replaced.  Without ``keep_text`` the text
    itself is not sent back from the Python worker.
    """
    new = StructType.fromDDL(added)
    docs = docs.drop(*(c for c in docs.columns if c != text and c.lower() in {n.lower() for n in new.names}))
    own = [f for f in docs.schema.fields if keep_text or f.name != text]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, text):
            kept = {f.name: batch.column(f.name) for f in own}
            yield pa.RecordBatch.from_pydict(kept | measure(batch.column(text)))

    return map_arrow(docs, run, StructType(own + new.fields))
