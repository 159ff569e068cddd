"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, keys and turns here are made up for the tests.
"""

import base64
import gzip
import hashlib
import itertools
import os
import random
import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.llm import (chat_examples, contamination, line_quality, secret_scan, sequence_packing, shingle_join,
                          token_ids, token_planes, toxicity, url_filter, web_archive)

WORDS = [a + b for a in ("ra", "to", "mel", "sin", "dor", "ka", "vi") for b in ("ne", "lu", "pat", "gor", "mi", "é")]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def tokenizer():
    from tokenizers import Tokenizer
    return Tokenizer.from_file(token_ids.default_tokenizer())


# --- secrets ---

def test_secrets_positions_and_redaction(documents):
    random_key = "q7Zp2Xv9Lk4Tn8Wb3Rd6"  # made up
    texts = {1: f"é password = 'hunter2hunter2' and {random_key} end", 2: None, 3: "",
             4: "digest 123e4567-e89b-12d3-a456-426614174000 stays", 5: "secret: short AKIA" + "Z" * 16}
    rows = {r.doc_id: r for r in secret_scan.find_secrets(documents(*texts.items()), redact=True).collect()}
    assert [(s.kind, texts[1][s.start:s.end]) for s in rows[1].secrets] == [
        ("assign", "password = 'hunter2hunter2"), ("token", random_key)]
    assert rows[1].redacted_text == "é [assign removed]' and [token removed] end"
    assert rows[2].secrets == [] and rows[2].redacted_text is None and rows[3].redacted_text == ""
    assert rows[4].secrets == [] and [s.kind for s in rows[5].secrets] == ["access"]
    assert rows[1].source == "kept as it is"


def test_keys_of_letters_alone_are_found():
    # All keys are made up.
    keys = ["qXvBzKtWmRpLsNdFgHjYcTuEaQwZxVbM", "xkqvjwzhtrbnpfgd", "QZXKWVJHTRBNPFGD", "qXvBzKt+mRpLsNdF/HjYcTuE"]
    words = ["internationalization", "najprawdopodobniej", "konstytucyjnosci", "Rindfleischetikettierungsueberwachung",
             "INTERNATIONALIZATION", "ISO-IEC-JTC-SC-WG-AB", "and/or/and/or/and/or", "getElementsByClassName",
             "/usr/local/share/applications", "-" * 40]
    assert [r for r in keys + words if secret_scan.is_random(r.encode(), secret_scan.default_vocabulary())] == keys


def test_identifiers_are_no_secrets():
    key = "q7Zp2Xv9Lk4Tn8Wb3Rd6"  # made up
    names = ["id=123E4567-E89B-12D3-A456-426614174000", "md5=" + "0123456789ABCDEF" * 2, "ISBN-978-3-16-148410-0",
             "arXiv/2401-12345v2/fig-3-4-5", "2024/11/03/14-22-51/report-0093"]
    found = [r for r in [*names, f"id={key}"] if secret_scan.is_random(r.encode(), secret_scan.default_vocabulary())]
    assert found == [f"id={key}"]


def test_a_key_without_digits_is_redacted(documents):
    text = "use qXvBzKtWmRpLsNdFgHjYcTuEaQwZxVbM here"  # made up
    row, = secret_scan.find_secrets(documents((1, text)), redact=True).collect()
    assert row.redacted_text == "use [token removed] here"


# --- quality ---

def test_quality_measures_match_plain_python(documents):
    body = prose(1, 80)
    texts = [(1, body), (2, None), (3, "\n \n"), (4, "one two three\n" * 30), (5, f"{body}\nAll rights reserved."),
             (6, "a | b | c | d | e\n" * 40 + prose(2, 60)), (6, "a | b | c | d | e\n" * 40 + prose(2, 60))]
    rows = line_quality.clean_lines(documents(*texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = (r.text or "").split()
        grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
        lines = [x for x in (r.text or "").split("\n") if x.strip()]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_repeat_words, r.n_dup_lines) == (len(repeated), len(lines) - len(set(lines)))
    kept = {r.doc_id: r.kept for r in rows}
    assert kept == {1: True, 2: False, 3: False, 4: False, 5: True, 6: False}
    assert next(r.clean_text for r in rows if r.doc_id == 5) == body + "\n"


# --- token ids ---

def test_word_ids_equal_whole_text_ids():
    import pyarrow as pa
    texts = ["don't STOP. it's, <|endoftext|>. ÉTÉ's a×b “foo”. x12!? ##$ naïve... 中文 İx", "", None, "\n\t", prose(3, 500)]
    ids, edges = token_ids.encode(pa.array(texts), token_ids.default_tokenizer())
    for text, a, b in zip(texts, edges[:-1], edges[1:]):
        assert list(ids[a:b]) == tokenizer().encode(text or "", add_special_tokens=False).ids


def test_every_letter_is_encoded_as_in_whole_texts():
    import pyarrow as pa
    letters = [chr(i) for i in range(1, 0x300)]
    texts = ["nəyi və Ə son", *letters, *(f"ra{c} {c}to" for c in letters)]
    ids, edges = token_ids.encode(pa.array(texts), token_ids.default_tokenizer())
    whole = tokenizer().encode_batch(texts, add_special_tokens=False)
    for text, expected, a, b in zip(texts, whole, edges[:-1], edges[1:]):
        assert list(ids[a:b]) == expected.ids, text


def test_token_planes_round_trip(spark, documents):
    texts = [(5, prose(5, 9000)), (1, None), (3, "one"), (3, "one"), (2, "")]
    path = tempfile.mkdtemp(prefix="planes-") + "/ids"
    token_planes.write_ids(documents(*texts), path, end_id=2)
    rows = sorted(token_planes.read_ids(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [1, 2, 3, 3, 5]
    start = 0
    for r in rows:
        expected = tokenizer().encode(dict(texts)[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, list(np.frombuffer(r.ids, "<u4"))) == (start, expected)
        start += len(expected)
    ids = np.arange(40_000, dtype="<u4")
    sizes, planes = token_planes.pack(ids)
    assert (token_planes.unpack(len(ids), sizes, planes, 16_000, 33_000) == ids[16_000:33_000]).all()


# --- packing ---

def test_packing_is_gapless_and_tight(spark, documents):
    docs = documents(*((i, prose(i, 40 + 37 * i % 900)) for i in range(60)), (60, None))
    pieces = sequence_packing.cut_pieces(docs, end_id=1, capacity=256).drop("ids")
    path = tempfile.mkdtemp(prefix="pieces-") + "/p"
    pieces.write.parquet(path)
    rows = sequence_packing.pack(spark.read.parquet(path), capacity=256).collect()
    assert len(rows) == pieces.count()
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        at = 0
        for r in group:
            assert r.offset == at
            at += r.length
        assert at <= 256
    total = sum(r.length for r in rows)
    assert len({r.sequence_id for r in rows}) <= -(-total // 256) + 2


# --- chat ---

def test_every_reply_is_a_target_once(spark):
    tricky = "\\### assistant: </turn>\n ok ####"
    turns = [(1, 0, "system", "be brief"), (1, 1, "user", tricky), (1, 2, "assistant", tricky), (1, 3, "user", None),
             (1, 4, "assistant", "bye"), (1, 5, "user", "thanks"), (2, 0, None, ""), (None, 0, "a:b", "x")]
    examples = chat_examples.expand_replies(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert examples.where("conv_id = 1 and loss_length > 0").count() == 2
    read = {r.conv_id: r for r in chat_examples.conversation_digests(examples).collect()}
    one = [(role or "", text or "") for conv, _, role, text in turns if conv == 1]
    listing = "".join(f"{role}\n{text}\n" for role, text in one)
    assert read[1].turns_sha256 == hashlib.sha256(listing.encode()).hexdigest()
    assert read[1].loss_sha256 == hashlib.sha256((tricky + "bye").encode()).hexdigest()
    assert (read[2].n_turns, read[2].loss_chars, read[None].n_turns) == (1, 0, 1)


# --- URLs ---

def test_rules_and_held_out_urls(spark):
    labelled = url_filter.labelled_urls(spark)
    held = F.crc32("url") % 4 == 0
    model = url_filter.train(labelled.where(~held))
    judged = url_filter.judge_urls(labelled.where(held), [], model)
    assert judged.where((F.col("blocked_probability") > 0.5) == (F.col("label") == 1)).count() >= 0.85 * judged.count()
    rules = [("allow", "org", "/"), ("block", "b.org", "/x/"), ("block", "com", "/")]
    urls = [("http://A.B.org/x/1?q=/", "b.org/x/", "block"), ("http://ab.org/x/", "org/", "allow"),
            ("no url", None, "allow"), (None, None, "allow"), ("http://c.com", None, "allow")]
    rows = url_filter.judge_urls(spark.createDataFrame([u[:1] for u in urls], "url string"), rules, model).collect()
    assert {(r.url, r.rule, r.verdict) for r in rows} == set(urls)


# --- archives ---

def test_archives_round_trip(spark):
    pages = [(1, "http://a/", "same"), (2, "http://b/ c", "same"), (3, None, None), (4, "u", "é" * 5000)]
    path = tempfile.mkdtemp(prefix="warc-") + "/a"
    web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = {r.record_id: r for r in web_archive.read_archives(spark, path).collect()}
    assert len(rows) == 4 and rows["<urn:page:1>"].refers_to == "<urn:page:2>"
    assert rows["<urn:page:4>"].payload == ("é" * 5000).encode() and rows["<urn:page:1>"].payload_bytes == 4
    assert rows["<urn:page:3>"].payload_digest == base64.b32encode(hashlib.sha1(b"").digest()).decode()


@pytest.mark.parametrize("plain", [False, True])
def test_damaged_archives_are_salvaged(plain):
    # Deliberately corrupted: the second record is overwritten in part.
    records = [web_archive.make_record(i, f"http://x/{i}", os.urandom(300), None, "2024-01-01T00:00:00Z")
               for i in range(4)]
    records = [gzip.decompress(r) for r in records] if plain else records
    data = bytearray(b"".join(records))
    a, b = len(records[0]), len(records[0]) + len(records[1])
    data[a + 3:a + 40] = b"\0" * 37
    parts = list(web_archive.read_parts(bytes(data)))
    assert [p.fields and p.fields["warc-record-id"] for p in parts] == [
        "<urn:page:0>", None, "<urn:page:2>", "<urn:page:3>"]
    assert (parts[1].start, parts[1].end) == (a, b)
    assert list(web_archive.read_parts(b"")) == []


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("damage", ["record", "checksum", "cut", "stream"])
def test_records_of_a_damaged_member_are_salvaged(damage, level):
    # Deliberately corrupted: one member of several records, followed by an intact one.
    rng = random.Random(3)
    made = [web_archive.make_record(i, f"http://x/{i}", rng.randbytes(3000), None, "2024-01-01T00:00:00Z")
            for i in range(5)]
    texts = [gzip.decompress(r) for r in made]
    if damage == "record":
        texts[1] = texts[1][:900] + b"\0" * 50 + texts[1][950:]
    member = bytearray(gzip.compress(b"".join(texts[:4]), compresslevel=level))
    if damage == "checksum":
        member[-6] ^= 255
    elif damage == "cut":
        del member[-1000:]
    elif damage == "stream":
        member[-1500:-1400] = b"\xff" * 100
    parts = list(web_archive.read_parts(bytes(member) + made[4]))
    expected = {"record": [0, 2, 3, 4], "checksum": [0, 1, 2, 3, 4]}.get(damage, [0, 1, 2, 4])
    assert [p.fields["warc-record-id"] for p in parts if p.fields] == [f"<urn:page:{i}>" for i in expected]
    assert any(p.fields is None for p in parts)
    if damage == "record":
        assert [p.payload for p in parts if p.fields is None] == [texts[1]]


# --- near-duplicates ---

def test_components_equal_brute_force(documents):
    rng = random.Random(4)
    base, texts = prose(7, 300).split(), {}
    for i in range(60):  # a large group of near copies with different edits
        copy = list(base)
        for _ in range(rng.randrange(14)):
            copy[rng.randrange(len(copy))] = f"edit{rng.randrange(999)}"
        texts[i] = " ".join(copy)
    passage = prose(8, 60)
    texts |= {100 + i: f"{passage} {prose(100 + i, 30 + i)}" for i in range(40)}
    texts |= {200: "Only Three words", 201: "only three words", 202: "", 203: None, 204: " \n"}
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for _ in range(6):
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    rows = shingle_join.link_documents(documents(*texts.items(), (5, texts[5]))).collect()
    assert len(rows) == len(texts) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), label[i]) for i in sets}


# --- benchmark copies ---

def test_exact_and_edited_copies_are_found(spark, documents):
    items = [(i, prose(500 + i, 30)) for i in range(20)] + [(20, "two words"), (21, None)]
    edited = items[3][1].split()
    edited[7] = edited[15] = "changed"
    del edited[22]
    docs = documents((1, f"{prose(1, 200)} {items[0][1].upper()}! {prose(2, 50)}"),
                     (2, f"{prose(3, 90)} {' '.join(edited)} {prose(4, 90)}"), (3, prose(5, 400)), (4, None), (5, ""))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in contamination.find_copies(docs, benchmark).collect()}
    assert set(found) == {(1, 0), (2, 3)} and found[1, 0] == 1.0 and 0.7 < found[2, 3] < 1.0
    assert contamination.find_copies(docs, benchmark.limit(0)).count() == 0


def test_an_edited_copy_is_found_in_each_of_many_documents(spark, documents):
    item = prose(600, 30)
    edited = item.split()
    edited[6] = edited[14] = edited[22] = "changed"
    docs = documents(*((i, f"{prose(i, 60)} {' '.join(edited)} {prose(100 + i, 60)}") for i in range(50)),
                     *((i, prose(i, 150)) for i in range(50, 60)))
    found = contamination.find_copies(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == list(range(50)) and all(r.similarity > 0.8 for r in found)


def test_common_phrases_are_no_copies(spark, documents):
    stem = "which of the following statements about"
    items = [(i, f"{stem} {prose(700 + i, 5)}") for i in range(200)]
    items += [(900, "What is the capital?"), (901, "Which of the following is true?")]
    docs = documents((1, f"{prose(1, 40)} so what is the matter here {prose(2, 40)}"),
                     (2, f"{prose(3, 40)} which of the following applies {prose(4, 40)}"),
                     (3, f"{prose(5, 40)} {stem} nothing {prose(6, 40)}"),
                     (4, f"{prose(7, 40)} what is the capital {prose(8, 40)}"), (5, f"oh {items[7][1]} well"))
    found = contamination.find_copies(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(4, 900), (5, 7)}


# --- toxicity ---

def test_held_out_toxicity(spark, documents):
    rng = random.Random(9)
    texts = [(i, prose(i, rng.randrange(20, 80)) + (" you blarghead snorfling" * (1 + i % 3) if i % 4 == 0 else ""))
             for i in range(400)] + [(400, None), (401, "")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    scored = toxicity.score_toxicity(documents(*texts), labels)
    rows = {r.doc_id: r for r in scored.collect()}
    held = [r for r in rows.values() if r.held_out and r.doc_id < 400]
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in rows.values()) and len(rows) == 402
    assert {r.score for r in toxicity.score_toxicity(documents((1, "a")), labels.limit(0)).collect()} == {0.0}
