"""Benchmark decontamination: n-gram seeds, then local alignment.

Seeds are the three-word sequences of a test item that few other items hold, so
phrases that many questions begin with lead nowhere.  Where two of them lie in a
text about as far apart as in the item, a Smith-Waterman alignment of the words scores the passage, so
edited and paraphrased copies are found as well.  How many documents hold a seed
does not matter: a passage that was copied often is found in every one of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm import textbytes as tb

SEED = 3  # words
MIN_SIMILARITY = 0.5
MIN_WORDS = 8  # that an alignment has in common at least; all of them in a shorter item
BLOCK = 20_000  # test items searched for at once; more are taken in turn
MATCH, MISMATCH, GAP = 2, 1, 1
_SLACK = 8  # words by which an alignment may stray from its seeds' diagonal, besides an eighth of the item
_PAIRS = 256  # passages aligned at once,
_CELLS = 1 << 20  # and the words that they have together, unless a single one is longer

_WORD = np.zeros(256, dtype=bool)
_WORD[48:58] = _WORD[65:91] = _WORD[97:123] = _WORD[128:] = True


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words without case and punctuation, and the n + 1 offsets of the texts."""
    data, offsets = tb.utf8(column)
    data = tb.LOWER[data]
    latin = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
    data[latin] += 32  # À to Þ
    start, end, text = tb.runs(_WORD[data], offsets)
    return tb.span_hashes(data, start, end), np.searchsorted(text, np.arange(len(column) + 1))


class Items:
    """Word hashes and seeds of a block of test items."""

    def __init__(self, rows: pd.DataFrame):
        self.ids = [None if pd.isna(i) else int(i) for i in rows["item_id"]]
        self.words, self.edges = word_hashes(pa.array(rows["text"], pa.string()))
        grams = tb.windows(self.words, SEED)
        place = np.arange(len(grams))
        item = np.searchsorted(self.edges, place, "right") - 1
        whole = place + SEED <= self.edges[item + 1] if len(grams) else place.astype(bool)
        # Rare seeds only: those that hardly more items hold than the item's rarest one.
        _, which, held = np.unique(grams[whole], return_inverse=True, return_counts=True)
        least = np.full(len(self.ids) + 1, len(grams) + 1)
        np.minimum.at(least, item[whole], held[which])
        whole[np.flatnonzero(whole)[held[which] > 2 * least[item[whole]] + 2]] = False
        order = np.argsort(grams[whole], kind="stable")
        self.item, self.place, seeds = item[whole][order], place[whole][order], grams[whole][order]
        self.seeds, self.first = np.unique(seeds, return_index=True)
        self.uses = np.diff(np.append(self.first, len(seeds)))
        self.hint = np.zeros(1 << 20, dtype=bool)
        self.hint[self.seeds >> np.uint64(44)] = True

    def find(self, words: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place, text and seed number of every seed in the texts."""
        grams = tb.windows(words, SEED)
        place = np.flatnonzero(self.hint[grams >> np.uint64(44)])
        seed = np.searchsorted(self.seeds, grams[place])
        hit = (seed < len(self.seeds)) & (self.seeds[np.minimum(seed, len(self.seeds) - 1)] == grams[place])
        place, seed = place[hit], seed[hit]
        text = np.searchsorted(edges, place, "right") - 1
        inside = place + SEED <= edges[text + 1]
        return place[inside], text[inside], seed[inside]


def align(passages: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Best Smith-Waterman score of each row of ``passages`` with the same row of ``items``.

    Rows are padded with 0 (passages) and 1 (items), which match nothing.
    """
    steps = GAP * np.arange(passages.shape[1] + 1)
    above = np.zeros((len(passages), passages.shape[1] + 1), dtype=np.int32)
    best = np.zeros(len(passages), dtype=np.int32)
    for k in range(items.shape[1]):
        here = np.maximum(above - GAP, 0)
        score = np.where(passages == items[:, k:k + 1], MATCH, -MISMATCH)
        here[:, 1:] = np.maximum(here[:, 1:], above[:, :-1] + score)
        above = (np.maximum.accumulate(here + steps, axis=1) - steps).astype(np.int32)
        np.maximum(best, above.max(axis=1), out=best)
    return best


def _matches(column: pa.Array, items: Items) -> pd.DataFrame:
    """Text number, item number and similarity of the copies in a slice of texts."""
    words, edges = word_hashes(column)
    place, text, seed = items.find(words, edges)
    # One row for each item that a seed belongs to, on the diagonal where both texts would align.
    times = items.uses[seed]
    use = np.repeat(items.first[seed] - np.cumsum(times) + times, times) + np.arange(times.sum())
    hits = pd.DataFrame({"text": np.repeat(text, times), "item": items.item[use],
                         "start": np.repeat(place, times) - items.place[use] + items.edges[items.item[use]],
                         "use": use})
    hits = hits.sort_values(["text", "item", "start"], ignore_index=True)
    length = np.diff(items.edges)[hits["item"]]
    slack = _SLACK + length // 8
    apart = (hits["text"].diff() != 0) | (hits["item"].diff() != 0) | (hits["start"].diff() > slack)
    spots = hits.groupby(apart.cumsum()).agg(
        text=("text", "first"), item=("item", "first"), low=("start", "min"), high=("start", "max"),
        seeds=("use", "nunique"))
    length = np.diff(items.edges)[spots["item"]]
    spots = spots[(spots["seeds"] >= 2) | (length < 2 * SEED)]
    length = np.diff(items.edges)[spots["item"]]
    slack = _SLACK + length // 8
    low = np.maximum(spots["low"] - slack, edges[spots["text"]]).to_numpy()
    high = np.minimum(spots["high"] + length + slack, edges[spots["text"] + 1]).to_numpy()
    scores = np.zeros(len(spots))
    order = np.argsort(high - low, kind="stable")
    item_start = items.edges[spots["item"]]

    def padded(source: np.ndarray, start: np.ndarray, size: np.ndarray, filler: int) -> np.ndarray:
        column = np.arange(size.max())
        place = np.minimum(start[:, None] + column, len(source) - 1)
        return np.where(column < size[:, None], source[place], np.uint64(filler))

    k = 0
    while k < len(order):
        some = order[k:k + _PAIRS]
        some = some[:max(1, _CELLS // int((high - low)[some[-1]]))]
        k += len(some)
        passages = padded(words, low[some], (high - low)[some], 0)
        wanted = padded(items.words, item_start[some], length[some], 1)
        scores[some] = align(passages, wanted)
    enough = scores >= MATCH * np.minimum(length, MIN_WORDS)
    spots = spots.assign(similarity=np.where(enough, scores / (MATCH * length), 0))
    found = spots[spots["similarity"] >= MIN_SIMILARITY]
    return found.groupby(["text", "item"], as_index=False)["similarity"].max()


def find_copies(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (doc_id, item_id, similarity) for each test item that a document holds.

    ``similarity`` is the alignment score as a share of the item's best
    possible one.  A copy has at least eight words in common with its item, or
    all words of a shorter one.  ``benchmark`` has item_id and text.  Null and empty texts
    match nothing, nor do items of fewer than three words; repeated rows
    match each on its own.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    blocks = -(-benchmark.count() // BLOCK)
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, similarity double")
    for block in range(blocks):
        chosen = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        items = Items(chosen.toPandas())
        if len(items.seeds):
            found = found.unionByName(_search(docs, items))
    return found


def _search(docs: DataFrame, items: Items) -> DataFrame:
    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.text_batches(batches, "text"):
            found = _matches(batch.column("text"), items)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(found["text"], pa.int64())),
                pa.array([items.ids[i] for i in found["item"]], pa.int64()),
                pa.array(found["similarity"], pa.float64())], ["doc_id", "item_id", "similarity"])

    return tb.map_arrow(docs, match, "doc_id long, item_id long, similarity double")
