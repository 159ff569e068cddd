"""Token ids of whole texts, each distinct word encoded once per worker.

A tokenizer that drops white space and cuts between letters and punctuation
gives a run of either the same ids wherever it stands.  Runs are told apart by
their hashes over the Arrow buffer, and only unseen ones go to the tokenizer.
Other tokenizers encode every text as a whole.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import pyarrow as pa

from meridian.llm import textbytes as tb

MAX_RUNS = 600_000  # remembered per worker process; the memory is emptied when full

# Bytes of letters: ASCII, and the two-byte characters À to ɿ (all letters but × and ÷).
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[0x80:0xC0] = _LETTER[0xC3:0xCA] = True
# Punctuation that no special token and no contraction holds.
_MARK = np.zeros(256, dtype=bool)
_MARK[list(b".,;:!?#$%&*()")] = True


class _Runs(dict):
    """Ids of known runs by their hashes, as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # How the merge rules spell each letter, and the same merges for words spelled out already.
        # Some capitals have their small letter far away, such as Ⱥ, so the table is made from the small letters.
        small = {c for i in range(33, 0x280) for c in chr(i).lower()}
        self.spelling = {ord(c): to_bytes.pre_tokenize_str(c)[0][0] for c in small}
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.merges.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for piece, i in vocabulary.items() if piece.endswith("</w>")]] = True

    def learn_plain(self, keys: list[int], runs: list[bytes]) -> None:
        """Runs of letters or of marks, many at a time; some id ends each of them."""
        lines = [b" ".join(runs[i:i + 500]).decode().lower().translate(self.spelling) for i in range(0, len(runs), 500)]
        ids = np.concatenate([e.ids for e in self.merges.encode_batch_fast(lines, add_special_tokens=False)])
        edges = (4 * np.concatenate([[0], np.flatnonzero(self.ends[ids]) + 1])).tolist()
        packed = ids.astype("<u4").tobytes()
        self.update(zip(keys, map(packed.__getitem__, map(slice, edges[:-1], edges[1:]))))

    def learn_whole(self, keys: list[int], words: list[bytes]) -> None:
        """Words that the tokenizer has to take apart itself."""
        found = self.tokenizer.encode_batch([w.decode() for w in words], add_special_tokens=False)
        self.update(zip(keys, (np.array(e.ids, "<u4").tobytes() for e in found)))


def _cut(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every run, and whether it is a plain one."""
    start, end, text = tb.words(data, offsets)
    letter = _LETTER[data]
    strange = ~(letter | _MARK[data] | tb.SPACE[data])
    following = np.append(data[1:], 0)
    strange |= (data == 0xC3) & ((following == 0x97) | (following == 0xB7)) | (data == 0xC4) & (following == 0xB0)
    sums = np.concatenate([[0], np.cumsum(strange, dtype=np.int32)])
    plain = sums[end] == sums[start]
    turn = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    word = np.searchsorted(start, turn, "left") - 1  # the word that began before the turn
    turn = turn[(word >= 0) & (turn < end[word]) & plain[word]] if len(start) else turn[:0]
    begin = np.sort(np.concatenate([start, turn]))
    word = np.searchsorted(start, begin, "right") - 1
    return begin, np.sort(np.concatenate([end, turn])), text[word], plain[word]


def _drops_space(path: str) -> bool:
    """Whether the tokenizer file describes lower-cased, separately encoded words."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
    normal = [s["type"] for s in (spec.get("normalizer") or {}).get("normalizers", [])]
    return (normal == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in steps] == ["Split", "ByteLevel"]
            and steps[0]["behavior"] == "Removed" and steps[0]["invert"] and not steps[1]["add_prefix_space"]
            and spec["model"].get("end_of_word_suffix") == "</w>"
            and "[\\p{L}]+" in steps[0]["pattern"].get("Regex", ""))


@functools.lru_cache(maxsize=1)
def _runs(path: str) -> _Runs:
    return _Runs(path)


@functools.lru_cache(maxsize=1)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    return None if _drops_space(path) else Tokenizer.from_file(path)


def encode(column: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after the other, without special tokens, and the n + 1 offsets of the texts.

    A null text counts as empty and has no ids.
    """
    whole = _tokenizer(path)
    if whole is not None:
        ids = [e.ids for e in whole.encode_batch([t or "" for t in column.to_pylist()], add_special_tokens=False)]
        return (np.array([i for row in ids for i in row], dtype="<u4"),
                np.concatenate([[0], np.cumsum([len(row) for row in ids], dtype=np.int64)]))
    data, offsets = tb.utf8(column)
    start, end, text, plain = _cut(data, offsets)
    if not len(start):
        return np.zeros(0, "<u4"), np.zeros(len(column) + 1, np.int64)
    hashes = tb.span_hashes(np.where(_LETTER[data], tb.LOWER[data], data), start, end)
    hashes[~plain] = tb.mix(tb.span_hashes(data, start[~plain], end[~plain]))
    distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    known, keys = _runs(path), distinct.tolist()
    new = np.array([k not in known for k in keys], dtype=bool)
    if len(known) + int(new.sum()) > MAX_RUNS:
        known.clear()
        new[:] = True
    buffer = data.tobytes()
    for learn, chosen in ((known.learn_plain, new & plain[first]), (known.learn_whole, new & ~plain[first])):
        at = first[chosen]
        if len(at):
            learn(distinct[chosen].tolist(), [buffer[a:b] for a, b in zip(start[at].tolist(), end[at].tolist())])
    found = [known[k] for k in keys]
    sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
    pool, begins = np.frombuffer(b"".join(found), "<u4"), np.cumsum(sizes) - sizes
    per_run = sizes[which]
    stops = np.cumsum(per_run)
    ids = pool[np.repeat(begins[which] - stops + per_run, per_run) + np.arange(stops[-1])]
    runs_before = np.searchsorted(text, np.arange(len(column) + 1), "left")
    return ids, np.concatenate([[0], stops])[runs_before]


def default_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
