"""Secret detection: credential patterns and a token-efficiency test.

Patterns find assigned credentials, access keys and long hexadecimal runs.
Beyond them, a byte-pair vocabulary tells random strings from language: it
needs a token for every character or two of a random string, and far fewer for
anything that people write.  Known digests and identifiers are not secrets.
"""

from __future__ import annotations

import base64
import functools
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from meridian.llm import textbytes as tb

KINDS = ("assign", "access", "hex", "token")  # also the order of spans that start together
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX, MIN_RANDOM = 12, 18, 16, 16
MAX_CHARS_PER_TOKEN = 2.0  # random strings lie near 1.5, prose and names above 2.5
MAX_WORDLIKE = 1.7  # the same for letters of one case, since long words of some languages lie near 1.8

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?((?-i:[A-Za-z0-9+/_.=-]+))""",
    re.ASCII | re.IGNORECASE)
_ASSIGN_HINT = r"""(password|passwd|secret|token|api_?key)["']? *[:=]"""
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]+")
# Not secrets, wherever they stand in a run: digests by their lengths (MD5, SHA-1, SHA-2) and UUIDs.
_KNOWN = re.compile(
    rb"(?<![0-9A-Za-z])(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}"
    rb"|[0-9a-fA-F]{128}|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12})(?![0-9A-Za-z])")
_PART = re.compile(rb"(?![0-9]+(?![0-9A-Za-z]))[0-9A-Za-z]{5,}")  # of a run; not a number
_SEPARATOR = re.compile(rb"[/_+=-]")
_CASE_CHANGE = re.compile(rb"[a-z][A-Z]")
_CONSONANTS = re.compile(rb"[b-df-hj-np-tv-xz]{5}", re.IGNORECASE)  # in a row, as few words have them
# Split pattern that belongs to the rank files.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


_BODY = np.array([re.match(rb"[A-Za-z0-9+/_=\-]", bytes([i])) is not None for i in range(256)])


@functools.lru_cache(maxsize=2)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})


def is_random(run: bytes, vocabulary: str) -> bool:
    """Whether a run of key characters reads as random under the vocabulary.

    Known identifiers are left out first.  What is left needs enough letters and
    digits in parts of some length, unlike dates, paths and numbered names.

    Without digits it may also be a long word, or short ones joined by
    separators.  So at most an eighth may be separators, and letters of one case
    need a lower ratio or a row of consonants.
    """
    run = _KNOWN.sub(b"", run)
    if sum(map(len, _PART.findall(run))) < MIN_RANDOM:
        return False
    letters_only = not re.search(rb"[0-9]", run)
    if letters_only and 8 * len(_SEPARATOR.findall(run)) > len(run):
        return False
    ratio = len(run) / len(_encoding(vocabulary).encode_ordinary(run.decode()))
    wordlike = letters_only and not _CASE_CHANGE.search(run) and not _CONSONANTS.search(run)
    return ratio < (MAX_WORDLIKE if wordlike else MAX_CHARS_PER_TOKEN)


def _spans(column: pa.Array, vocabulary: str) -> list[list[tuple[int, int, int]]]:
    """(start, kind number, end) in code points per text, sorted."""
    data, offsets = tb.utf8(column)
    out: list[list[tuple[int, int, int]]] = [[] for _ in range(len(column))]
    hint = pc.fill_null(pc.match_substring_regex(column, _ASSIGN_HINT, ignore_case=True), False)
    for i in np.flatnonzero(hint.to_numpy(zero_copy_only=False)):
        out[i] += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(column[i].as_py())
                   if len(m[2]) >= MIN_ASSIGNED]

    # Every other span lies within a run of key characters.
    start, end, text = tb.runs(_BODY[data], offsets)
    long = end - start >= MIN_HEX
    position = np.concatenate([[0], np.cumsum(tb.LEADING[data], dtype=np.int64)])
    for a, b, i in zip(start[long].tolist(), end[long].tolist(), text[long].tolist()):
        run, at = data[a:b].tobytes(), int(position[a] - position[offsets[i]])
        found = [(at + m.start(), kind, at + m.end())
                 for kind, pattern, least in ((1, _ACCESS, MIN_ACCESS), (2, _HEX, MIN_HEX))
                 for m in pattern.finditer(run) if m.end() - m.start() >= least]
        covered = any(s < at + len(run) and at < e for s, _, e in out[i]) or found
        out[i] += found
        if not covered and is_random(run, vocabulary):
            out[i].append((at, 3, at + len(run)))
    return [sorted(spans) for spans in out]


def _redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]} removed]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def default_vocabulary() -> str:
    """The byte-pair rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def find_secrets(docs: DataFrame, text: str = "text", vocabulary: str | None = None,
                 redact: bool = False) -> DataFrame:
    """Add ``secrets``: an array of (kind, start, end) over each whole text.

    Positions are code points, the end is exclusive, and spans are sorted by
    start and then in the order of ``KINDS``.  A null text counts as empty and
    has no secrets.  With ``redact``, ``redacted_text`` holds the text with
    each secret replaced by a marker (null stays null); otherwise the text is
    dropped.  ``vocabulary`` is a rank file that every executor can open.
    """
    vocabulary = vocabulary or default_vocabulary()

    def measure(column: pa.Array) -> dict[str, pa.Array]:
        spans = _spans(column, vocabulary)
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        out = {"secrets": pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in s] for s in spans],
                                   pa.list_(kind))}
        if redact:
            hit = np.array([bool(s) for s in spans], dtype=bool)
            texts = [_redact(column[int(i)].as_py(), spans[i]) for i in np.flatnonzero(hit)]
            out["redacted_text"] = pc.replace_with_mask(column, pa.array(hit), pa.array(texts, column.type))
        return out

    added = "secrets array<struct<kind: string, start: long, end: long>>"
    return tb.map_texts(docs, text, added + ", redacted_text string" * redact, measure, keep_text=redact)
