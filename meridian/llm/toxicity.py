"""Toxicity scores: boosted trees over dense features, calibrated.

A lexicon of words and word beginnings is weighed from labelled documents.  The
trees see how dense its hits are and how strong, how near they stand to someone
addressed, and how a text uses capitals, punctuation and obfuscated spellings.
An isotonic fit on other documents turns their output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm import textbytes as tb

MAX_LABELLED = 20_000  # labelled documents that training reads at most, by a hash of their ids
MAX_TERMS = 20_000  # size of the lexicon
BEGINNINGS = (4, 5, 6)  # bytes; catch inflected forms
MIN_WEIGHT = 2.0  # log odds from which a term belongs to the lexicon
NEAR = 5  # words
# Second person in English, German, French and Spanish.
ADDRESSED = ("you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
             "tu", "toi", "te", "ton", "ta", "tes", "vous", "votre", "tú", "ti", "usted", "ustedes", "vosotros")
FEATURES = ("hit_density", "weight_density", "strongest", "hits", "near_addressed", "capitals", "shouted",
            "exclamation", "punctuation", "obfuscated", "n_words_log")

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_DISGUISE = np.zeros(256, dtype=bool)  # stands for letters inside a word: 1d10t, i*iot, $tupid
_DISGUISE[list(b"0123456789@$*!")] = True


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, offsets, and per letter run its text, length and term hashes (whole and beginnings)."""
    data, offsets = tb.utf8(column)
    start, end, text = tb.runs(_LETTER[data], offsets)
    low = tb.LOWER[data]
    hashes = [tb.span_hashes(low, start, end)]
    hashes += [tb.span_hashes(low, start, np.minimum(start + k, end)) for k in BEGINNINGS]
    return data, offsets, start, text, np.stack(hashes)


def _features(column: pa.Array, terms: np.ndarray, weights: np.ndarray) -> dict[str, pa.Array]:
    data, offsets, start, text, hashes = _terms(column)
    n = len(column)
    weight = np.zeros(len(text))
    if len(terms):
        for row in hashes:
            at = np.minimum(np.searchsorted(terms, row), len(terms) - 1)
            np.maximum(weight, np.where(terms[at] == row, weights[at], 0), out=weight)
    hit = np.flatnonzero(weight)
    addressed = np.flatnonzero(np.isin(hashes[0], _ADDRESSED))
    near = np.zeros(len(hit), dtype=bool)
    if len(addressed):
        for side in (-1, 0):
            at = addressed[np.clip(np.searchsorted(addressed, hit) + side, 0, len(addressed) - 1)]
            near |= (np.abs(at - hit) <= NEAR) & (text[at] == text[hit])
    strongest = np.zeros(n)
    np.maximum.at(strongest, text[hit], weight[hit])
    w_start, w_end, w_text = tb.words(data, offsets)
    n_words = np.bincount(w_text, minlength=n)

    def within(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.int32)])
        return sums[w_end] - sums[w_start]

    size, letters, upper, disguise = w_end - w_start, within(_LETTER), within(_UPPER), within(_DISGUISE)
    # Trailing marks are punctuation; a disguise has letters behind it.
    inner = (disguise > 0) & (letters >= 2) & _LETTER[data[w_end - 1]] if len(data) else disguise > 0
    words, hits = np.maximum(n_words, 1), np.bincount(text[hit], minlength=n)
    values = (
        hits / words, np.bincount(text[hit], weight[hit], minlength=n) / words, strongest, np.log1p(hits),
        np.log1p(np.bincount(text[hit[near]], minlength=n)),
        np.bincount(w_text, upper, minlength=n) / np.maximum(np.bincount(w_text, letters, minlength=n), 1),
        np.bincount(w_text, (upper == size) & (size > 2), minlength=n) / words,
        tb.per_text(data == 33, offsets) / words, np.bincount(w_text, size - letters, minlength=n) / words,
        np.bincount(w_text, inner, minlength=n) / words, np.log1p(n_words))
    return {name: pa.array(np.asarray(v, dtype=np.float64)) for name, v in zip(FEATURES, values)}


def _word_hashes(words: Iterable[str]) -> np.ndarray:
    data, offsets = tb.utf8(pa.array(list(words)))
    return tb.span_hashes(data, offsets[:-1], offsets[1:])


_ADDRESSED = _word_hashes(ADDRESSED)


def learn_lexicon(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted term hashes and their weights, from rows of (text, toxic)."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.text_batches(batches, "text"):
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False) == 1
            _, _, _, text, hashes = _terms(batch.column("text"))
            pairs = np.unique(np.stack([hashes.ravel(), np.tile(text, len(hashes)).astype(np.uint64)]), axis=1)
            terms, which = np.unique(pairs[0], return_inverse=True)
            bad = toxic[pairs[1].astype(np.int64)]
            yield pa.RecordBatch.from_pydict({
                "term": terms.view(np.int64), "bad": np.bincount(which, bad, len(terms)).astype(np.int64),
                "good": np.bincount(which, ~bad, len(terms)).astype(np.int64)})

    totals = labelled.agg(F.sum("toxic"), F.count("*")).first()
    bad, good = totals[0] or 0, totals[1] - (totals[0] or 0)
    counts = tb.map_arrow(labelled.select("text", "toxic"), count, "term long, bad long, good long")
    odds = F.log((F.col("bad") + 0.1) / (bad + 0.2)) - F.log((F.col("good") + 0.5) / (good + 1.0))
    terms = (counts.groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
             .where("bad >= 2").select("term", "bad", odds.alias("weight")).where(F.col("weight") >= MIN_WEIGHT)
             .orderBy(F.desc("weight"), F.desc("bad"), "term").limit(MAX_TERMS).toPandas())
    hashes = terms["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], terms["weight"].to_numpy(np.float64)[order]


def score_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1), predicted (1 from 0.5).

    Documents whose crc32(doc_id) is divisible by 5 are held out: their labels
    are never read.  The remainders of the others part them into documents for
    the lexicon, the trees and the calibration.  Null labels are ignored, of
    repeated ones the highest counts, and null texts are empty.  Without
    labelled documents of both kinds, every score is the share of toxic ones.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    chosen = (labels.where("toxic is not null and doc_id is not null").where(fold != 0)
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    labelled = docs.join(F.broadcast(chosen), "doc_id").withColumn("fold", fold).persist()
    kinds = {(r["fold"] == 1, r["fold"] == 2, r["toxic"]) for r in labelled.groupBy("fold", "toxic").count().collect()}
    if len(kinds) < 6:
        rate = labelled.agg(F.avg("toxic")).first()[0] or 0.0
        labelled.unpersist()
        return docs.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"),
                           F.lit(rate).alias("score"), F.lit(int(rate >= 0.5)).alias("predicted"))
    terms, weights = learn_lexicon(labelled.where("fold > 2"))

    def measured(rows: DataFrame) -> DataFrame:
        added = ", ".join(f"{f} double" for f in FEATURES)
        dense = tb.map_texts(rows, "text", added, lambda c: _features(c, terms, weights), keep_text=False)
        return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(dense)

    trees = GBTClassifier(labelCol="toxic", maxDepth=3, maxIter=20, stepSize=0.2, seed=7).fit(
        measured(labelled.where("fold = 2")).select("features", "toxic").coalesce(4))
    chance = vector_to_array("probability")[1]
    steps = IsotonicRegression(featuresCol="chance", labelCol="toxic", predictionCol="step").fit(
        trees.transform(measured(labelled.where("fold = 1"))).select(chance.alias("chance"), "toxic"))
    labelled.unpersist()
    scored = steps.transform(trees.transform(measured(docs)).select("doc_id", chance.alias("chance")))
    # The trees' own output orders documents on one step of the calibration.
    score = F.least(F.greatest(0.99 * F.col("step") + 0.01 * F.col("chance"), F.lit(0.0)), F.lit(1.0))
    return scored.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), score.alias("score"),
                         (score >= 0.5).cast("int").alias("predicted"))
