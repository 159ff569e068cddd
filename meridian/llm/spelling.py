"""Spelling variants: rare words grouped under the frequent word they differ from by one letter.

Two words that differ by one edit agree in their first or in their last half,
so only words that share a half are compared.  There a bit-sliced index holds,
for every position and letter, the set of words with that letter in that place.
Reading a word letter by letter, a few operations on whole sets keep track of
the words that match so far without an error and of those with one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meridian.llm import textbytes as tb
from meridian.session import run_dir, ship_package

BLOCK = 1024  # words in one index; each set of them takes 128 bytes
GROUP = 8192  # words compared in one task; a larger group is split

# Letters are A-Z, a-z and À to ÿ, whose first byte is 0xC3.
_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[65:91] = _ASCII_LETTER[97:123] = True


def word_counts(docs: DataFrame, text: str = "text", shortest: int = 7) -> DataFrame:
    """How often each word of at least ``shortest`` letters stands in all texts: word, n.

    Words are maximal runs of A-Z, a-z and À to ÿ, with A-Z lower-cased.  A null
    text has none; repeated rows count as often as they stand there.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.text_batches(batches, text):
            data, offsets = tb.utf8(batch.column(text))
            data = tb.LOWER[data]
            accent = data == 0xC3
            letter = _ASCII_LETTER[data] | accent
            letter[1:] |= accent[:-1]
            start, end, _ = tb.runs(letter, offsets)
            accents = np.concatenate([[0], np.cumsum(accent, dtype=np.int32)])
            long = end - start - (accents[end] - accents[start]) >= shortest
            start, end = start[long], end[long]
            _, first, times = np.unique(tb.span_hashes(data, start, end), return_index=True, return_counts=True)
            raw = data.tobytes()
            words = [raw[a:b] for a, b in zip(start[first].tolist(), end[first].tolist())]
            yield pa.RecordBatch.from_pydict({"word": pa.array(words, pa.binary()).cast(pa.string()), "n": times})

    counted = tb.map_arrow(docs.select(text), run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _packed(flags: np.ndarray) -> np.ndarray:
    """Rows of flags as rows of 64-bit words."""
    return np.packbits(flags, axis=1, bitorder="little").view(np.uint64)


def _one_edit(letters: np.ndarray, size: np.ndarray, group: np.ndarray, asking: np.ndarray,
              shorter: int, by_end: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asking word, found word) of one group that differ by one edit.

    Asking words have ``shorter`` letters, found ones as many or one more.
    Pairs grouped ``by_end`` that share their first half too are left out; they
    meet by their beginning.
    """
    asked, found = [], []
    alphabet = int(letters.max()) + 1
    for a in range(0, len(letters), BLOCK):
        b = min(a + BLOCK, len(letters))
        # Sets are padded to whole 64-bit words.
        width = -(-(b - a) // 64) * 64

        def sets(values: np.ndarray, codes: np.ndarray) -> np.ndarray:
            flags = np.zeros((len(codes), width), dtype=bool)
            flags[:, :b - a] = values == codes[:, None]
            return _packed(flags)

        places = [sets(letters[a:b, p], np.arange(alphabet)) for p in range(shorter + 1)]
        same, longer = sets(size[a:b], np.array([shorter, shorter + 1]))
        low, high = np.searchsorted(asking_group := group[asking], [group[a], group[b - 1] + 1])
        for q in range(low, high, BLOCK):
            some = asking[q:min(q + BLOCK, high)]
            known, which = np.unique(asking_group[q:q + len(some)], return_inverse=True)
            exact = sets(group[a:b], known)[which]
            changed, inserted, both = np.zeros_like(exact), np.zeros_like(exact), None
            for p in range(shorter):
                here, next_place = places[p][letters[some, p]], places[p + 1][letters[some, p]]
                changed = changed & here | exact & ~here
                inserted = (inserted | exact) & next_place
                exact = exact & here
                if by_end and p == shorter // 2 - 1:
                    both = exact
            near = changed & same | (inserted | exact) & longer
            if both is not None:
                near &= ~both
            row, word = np.nonzero(near)
            bits = np.unpackbits(near[row, word][:, None].view(np.uint8), axis=1, bitorder="little")
            pair, bit = np.nonzero(bits)
            asked.append(some[row[pair]])
            found.append(a + 64 * word[pair] + bit)
    return np.concatenate(asked), np.concatenate(found)


def _near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """Per word of one task: how many near words it has here, and the most frequent of them."""
    out = []
    for (shorter, by_end), part in rows.groupby(["shorter", "by_end"]):
        part = part.assign(group=part.groupby(["half", "slice"]).ngroup()).sort_values("group", kind="stable")
        words, n = part["word"].to_numpy(), part["n"].to_numpy()
        size = part["size"].to_numpy()
        codes = np.zeros((len(words), shorter + 1), dtype=np.uint32)
        flat = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        codes[np.arange(shorter + 1) < size[:, None]] = flat
        # Letter 0 fills up the shorter words; no word asks for it.
        seen, letters = np.unique(codes, return_inverse=True)
        letters = letters.reshape(codes.shape) + (seen[0] != 0)
        # Of a split group, some rows are only asking and others only there to be found.
        asking = np.flatnonzero((size == shorter) & part["asks"].to_numpy())
        if not len(asking):
            continue
        one, two = _one_edit(letters, np.where(part["listed"], size, 0), part["group"].to_numpy(), asking,
                             int(shorter), bool(by_end))
        # The longer word of a pair doesn't ask itself.
        longer = size[two] > size[one]
        word, near = np.concatenate([one, two[longer]]), np.concatenate([two, one[longer]])
        if len(word):
            found = pd.DataFrame({"word": words[word], "near": words[near], "near_n": n[near]})
            found = found.sort_values(["word", "near_n", "near"], ascending=[True, False, True])
            out.append(found.groupby("word").agg(n_near=("near", "size"), near_n=("near_n", "first"),
                                                 near=("near", "first")).reset_index())
    columns = ["word", "n_near", "near_n", "near"]
    return pd.concat(out)[columns] if out else pd.DataFrame({c: [] for c in columns})


def near_words(words: DataFrame) -> DataFrame:
    """Words that differ from another by one inserted, deleted or replaced letter.

    Takes distinct ``word`` values with their frequency ``n``; returns word,
    n_near (number of near words), and near and near_n, the most frequent near
    word (of equally frequent ones the first in code-point order).
    """
    size = F.length("word")
    words = words.select("word", "n", size.alias("size")).where(size > 0)
    # The shorter word of a pair has as many letters as this one, or one less.
    halves = words.withColumn("shorter", F.explode(F.array("size", F.col("size") - 1))).where("shorter > 0")
    first = F.floor(F.col("shorter") / 2).cast("int")
    last = F.col("shorter") - first
    halves = halves.withColumn("half", F.explode(F.array(
        F.struct(F.lit(False).alias("by_end"), F.substring("word", F.lit(1), first).alias("half")),
        F.struct(F.lit(True).alias("by_end"), F.substring("word", F.col("size") - last + 1, last).alias("half")))))
    # A single letter has no first half, so all its pairs meet there.
    halves = halves.select("word", "n", "size", "shorter", "half.by_end", "half.half").where("shorter > 1 or not by_end")

    # A large group is split in slices; every word that asks visits all of them.
    key = ["shorter", "by_end", "half"]
    total = halves.groupBy(*key).agg(F.count("*").alias("members"))
    large = total.where(F.col("members") > GROUP).select(*key, F.ceil(F.col("members") / GROUP).alias("slices"))
    halves = halves.join(large, key, "left")
    own = F.pmod(F.xxhash64("word"), F.coalesce("slices", F.lit(1)))
    visits = F.when(F.col("slices").isNull() | (F.col("size") > F.col("shorter")), F.array(own)).otherwise(
        F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))
    halves = halves.withColumn("own", own).withColumn("slice", F.explode(visits)).select(
        "word", "n", "size", *key, "slice", (F.col("size") == F.col("shorter")).alias("asks"),
        (F.col("slice") == F.col("own")).alias("listed"))
    tasks = max(1, 4 * words.count() // GROUP)
    ship_package(words.sparkSession)
    found = halves.groupBy(F.pmod(F.xxhash64(*key, "slice"), F.lit(tasks))).applyInPandas(
        tb.tidy(_near_words), "word string, n_near long, near_n long, near string")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))


def group_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The usual form of every word: word, n, form, form_n, n_near, root.

    ``form`` is the most frequent word one edit away if it is at least ``ratio``
    times as frequent, else null; ``root`` is where the forms of forms end, the
    word itself if it has none.  Takes distinct ``word`` values with ``n``.
    """
    spark, folder = words.sparkSession, run_dir(words.sparkSession, "spelling")
    words.select("word", "n").where("word is not null").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    usual = F.col("near_n") >= ratio * F.col("n")
    words.join(near_words(words), "word", "left").select(
        "word", "n", F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n"),
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near")).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")

    # Forms grow more frequent at each step, so following them ends; every turn doubles the steps taken.
    roots, turn = forms.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")
        ).write.parquet(f"{folder}/roots{turn}")
        roots = spark.read.parquet(f"{folder}/roots{turn}")
        if roots.where("moved").isEmpty():
            break
        roots, turn = roots.drop("moved"), turn + 1
    return forms.join(roots.drop("moved"), "word", "left").withColumn("root", F.coalesce("root", "word"))
