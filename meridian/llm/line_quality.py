"""Line-first document cleaning.

Each line is judged on its own: too much markup-like punctuation, navigation
(separator-ridden menus) and boilerplate phrases.  Failing lines are removed,
and a document that loses too much of its text is rejected, as is one that is
very short or mostly repeats itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meridian.llm import textbytes as tb

# Phrases that mark a line as boilerplate wherever they stand in a short line.
BOILERPLATE = (
    "all rights reserved", "licensed under the", "released under the", "terms of service",
    "terms of use", "privacy policy", "cookie policy", "accept cookies", "use of cookies",
    "subscribe to our newsletter", "sign up for our", "click here", "read more", "share this",
    "powered by", "javascript is disabled", "enable javascript", "lorem ipsum",
)
SYMBOLS = "#*$%&|<>"
BOILERPLATE_WORDS = 25  # a longer line is prose that happens to hold the phrase
MAX_SYMBOLS_PER_WORD = 0.3
MIN_SEPARATORS = 3  # '|', '>' or '*' standing alone between the items of a menu
MAX_LOST = 0.5  # share of a document's characters that its failing lines may hold
MIN_WORDS = 50
MAX_REPEATED = 0.5  # share of words in three-word windows that occur more than once

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, lost_share double")


def _table(characters: str) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    out[[ord(c) for c in characters]] = True
    return out


_SYMBOL, _SEPARATOR = _table(SYMBOLS), _table("|>*")


def _repeated_words(hashes: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Words per text that stand in a three-word window found twice or more in it."""
    covered = np.zeros(len(hashes), dtype=bool)
    if len(hashes) >= 3:
        whole = text[2:] == text[:-2]
        keys = tb.mix(tb.windows(hashes, 3) + text[:-2].astype(np.uint64))
        place = np.flatnonzero(whole)
        order = place[np.argsort(keys[place])]
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(order), dtype=bool)
        twice[1:] |= same
        twice[:-1] |= same
        for k in range(3):
            covered[order[twice] + k] = True
    return np.bincount(text[covered], minlength=n_texts)


def measure(column: pa.Array) -> dict[str, pa.Array]:
    """``MEASURES`` and the cleaned text, for a column of texts."""
    data, offsets = tb.utf8(column)
    n = len(column)
    solid, leading, symbol = ~tb.SPACE[data], tb.LEADING[data], _SYMBOL[data]
    start, end, text = tb.words(data, offsets)
    n_words = np.bincount(text, minlength=n)
    repeated = _repeated_words(tb.span_hashes(data, start, end), text, n)

    # Lines keep their newline, so that dropping whole lines leaves a well-formed text.
    breaks = np.flatnonzero(data == 10) + 1
    edges = np.unique(np.concatenate([offsets, breaks]))
    line_text = np.searchsorted(offsets, edges[:-1], "right") - 1
    stop = edges[1:] - (data[edges[1:] - 1] == 10)
    line_words = np.bincount(np.searchsorted(edges, start, "right") - 1, minlength=len(edges) - 1)
    keys = tb.mix(tb.span_hashes(data, edges[:-1], stop) + line_text.astype(np.uint64))
    wordy = np.flatnonzero(line_words > 0)
    _, first = np.unique(keys[wordy], return_index=True)
    again = np.ones(len(wordy), dtype=bool)
    again[first] = False
    dup_lines = np.bincount(line_text[wordy[again]], minlength=n)

    lines = pa.StringArray.from_buffers(
        len(edges) - 1, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data)))
    phrase = pc.match_substring_regex(lines, "|".join(BOILERPLATE), ignore_case=True)
    boilerplate = phrase.to_numpy(zero_copy_only=False).astype(bool) & (line_words <= BOILERPLATE_WORDS)
    alone = (end - start == 1) & _SEPARATOR[data[start]]
    separators = np.bincount(np.searchsorted(edges, start[alone], "right") - 1, minlength=len(edges) - 1)
    navigation = (separators >= MIN_SEPARATORS) & (4 * separators >= line_words)
    punctuation = tb.per_text(symbol, edges) > MAX_SYMBOLS_PER_WORD * line_words
    failed = (boilerplate | navigation | punctuation) & (line_words > 0)

    chars = tb.per_text(solid & leading, edges)
    word_chars = np.bincount(line_text, chars, minlength=n).astype(np.int64)
    lost = np.bincount(line_text[failed], chars[failed], minlength=n) / np.maximum(word_chars, 1)
    base_failed = (n_words < MIN_WORDS) | (repeated > MAX_REPEATED * n_words)
    stay = np.repeat(~failed, np.diff(edges))
    left = np.concatenate([[0], np.cumsum(stay)])[offsets].astype(np.int32)
    clean = pa.StringArray.from_buffers(n, pa.py_buffer(left), pa.py_buffer(data[stay]))
    return {
        "n_words": pa.array(n_words, pa.int64()), "word_chars": pa.array(word_chars, pa.int64()),
        "n_symbols": pa.array(tb.per_text(symbol, offsets), pa.int64()),
        "n_dup_lines": pa.array(dup_lines, pa.int64()), "n_repeat_words": pa.array(repeated, pa.int64()),
        "base_failed": pa.array(base_failed), "kept": pa.array(~base_failed & (lost <= MAX_LOST)),
        "lost_share": pa.array(lost), "clean_text": clean,
    }


def clean_lines(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add each document's measures, verdict and cleaned text (``MEASURES``, ``clean_text``).

    Every row comes back once; clashing columns of the input are replaced.  A
    null or empty text has no words, so it fails the length rule and its
    cleaned text is empty.  Without ``keep_text`` only the measures are added
    and the text is dropped.
    """
    if keep_text:
        return tb.map_texts(docs, text, MEASURES + ", clean_text string", measure)
    return tb.map_texts(docs, text, MEASURES, lambda column: {
        k: v for k, v in measure(column).items() if k != "clean_text"}, keep_text=False)
