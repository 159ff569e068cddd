"""SuperMinHash signatures of shingle sets, many texts at a time.

Every shingle deals out the places of the signature in a random order of its
own; where it comes ``j``-th it offers ``j`` plus a random fraction, and a place
keeps the least offer.  As one shingle never offers the same rank twice, places
depend on each other in a way that lowers the variance of the estimate.  A rank
above all that a text has kept can't change it, so its later ranks are skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from meridian.llm import textbytes as tb

PLACES = 160
_AT_ONCE = 1 << 16  # shingles whose orders are kept at once
_STEP = 0xD1342543DE82EF95
_HALF = np.uint64(32)


def shingle_sets(column: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, ascending, and the n + 1 offsets of the texts.

    Words are lower-cased (A-Z) and split at ASCII white space.  A text with
    fewer than ``n_words`` words has its whole sequence as one shingle, one
    without words has none.
    """
    data, offsets = tb.utf8(column)
    data = tb.LOWER[data]
    start, end, text = tb.words(data, offsets)
    hashes = tb.span_hashes(data, start, end)
    grams = tb.windows(hashes, n_words)
    whole = text[n_words - 1:] == text[:len(grams)]
    values, owner = [grams[whole]], [text[:len(grams)][whole]]
    counts = np.bincount(text, minlength=len(column))
    for i in np.flatnonzero((counts > 0) & (counts < n_words)):
        few = hashes[text == i]
        values.append(tb.windows(few, len(few)))
        owner.append(np.array([i]))
    values, owner = np.concatenate(values), np.concatenate(owner)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    fresh = np.append(True, (values[1:] != values[:-1]) | (owner[1:] != owner[:-1]))[:len(values)]
    return values[fresh], np.concatenate([[0], np.cumsum(np.bincount(owner[fresh], minlength=len(column)))])


def signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``PLACES`` values per set; empty sets share a row that no other set has."""
    out = np.full((len(offsets) - 1, PLACES), np.iinfo(np.uint64).max, dtype=np.uint64)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    cells = out.ravel()
    # Rank 0 is dealt to all shingles at once; few texts need more ranks from many shingles.
    draws = tb.mix(shingles)
    first = ((draws >> _HALF) * np.uint64(PLACES) >> _HALF).astype(np.int64)
    np.minimum.at(cells, owner * PLACES + first, draws & np.uint64(0xFFFFFFFF))
    a = 0
    while a < len(shingles):
        b = min(len(shingles), a + _AT_ONCE)
        _later_ranks(shingles[a:b], owner[a:b], first[a:b], out)
        a = b
    return out


def _later_ranks(shingles: np.ndarray, owner: np.ndarray, first: np.ndarray, out: np.ndarray) -> None:
    cells, rank = out.ravel(), 1
    texts = np.unique(owner)
    open_ = np.zeros(len(out), dtype=bool)
    open_[texts] = out[texts].max(axis=1) >> _HALF >= rank
    active = np.flatnonzero(open_[owner])
    orders = np.tile(np.arange(PLACES, dtype=np.uint8), (len(active), 1))
    rows = np.arange(len(active))
    orders[rows, first[active]] = 0
    orders[rows, 0] = first[active]
    shingles, owner = shingles[active], owner[active]
    while len(rows) and rank < PLACES:
        draws = tb.mix(shingles + np.uint64(rank * _STEP % (1 << 64)))
        pick = rank + ((draws >> _HALF) * np.uint64(PLACES - rank) >> _HALF).astype(np.int64)
        place = orders[rows, pick]
        orders[rows, pick] = orders[rows, rank]
        np.minimum.at(cells, owner * PLACES + place, np.uint64(rank) << _HALF | draws & np.uint64(0xFFFFFFFF))
        rank += 1
        texts = texts[out[texts].max(axis=1) >> _HALF >= rank]
        open_[:] = False
        open_[texts] = True
        left = open_[owner]
        if not left.all():
            rows, shingles, owner = rows[left], shingles[left], owner[left]
