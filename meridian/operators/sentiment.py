"""Rule-based compound sentiment scores computed inside the JVM.

A post's words are looked up in the lexicon, only the matched words are kept
per post, and the context rules are evaluated with higher-order functions over
that short list of hits.  A lexicon of proven small size is a constant table in
which each row looks up its own words, so that no post is taken apart or moved;
a larger one is joined with the words.  The rules:

* each lexicon ``word`` of valence v: capitals add 0.733*sign(v) when the word
  is all upper-case and some other word is not; each ``booster`` among the
  three preceding words adds b*sign(v) damped by 1, 0.95, 0.9 with distance;
  a ``negation`` among the three preceding words multiplies by -0.74;
  words before the first 'but' are halved and words after it count 1.5 times;
* s sums the word values, then gains 0.292*sign(s) per '!' (up to four);
* the score is s / sqrt(s^2 + 15) rounded half away from zero to 4 places.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Constants of the compound score (Hutto and Gilbert, 2014).
CAPS_INCREMENT = 0.733
NEGATION_SCALAR = -0.74
BOOSTER_DAMPING = (1.0, 0.95, 0.9)
BUT_BEFORE, BUT_AFTER = 0.5, 1.5
EXCLAMATION_INCREMENT, EXCLAMATION_MAX = 0.292, 4
NORMALISATION_ALPHA = 15.0

# Lexicon entries that are looked up in a constant table.
TABLE_MAX_ENTRIES = 50_000

_PUNCT_EDGES = r"^\p{Punct}+|\p{Punct}+$"


def words(text_col: str):
    """White-space words with outer ASCII punctuation stripped, empties dropped."""
    raw = F.split(F.col(text_col), r"\s+")
    stripped = F.transform(raw, lambda w: F.regexp_replace(w, _PUNCT_EDGES, ""))
    return F.filter(stripped, lambda w: w != F.lit(""))


def _is_caps(w):
    return (w == F.upper(w)) & (w != F.lower(w))


def _hit(pos, entry, word) -> Column:
    return F.struct(pos.alias("pos"), entry["kind"].alias("kind"), entry["val"].alias("val"),
                    _is_caps(word).alias("caps"))


def _looked_up(entries: list) -> Column:
    """The hits of the words ``_w``, in their order, from a constant table of buckets by token hash."""
    size = max(2 * len(entries), 1)
    buckets: list[list] = [[] for _ in range(size)]
    for e in entries:
        buckets[e["hash"] % size].append({"token": e["token"], "kind": e["kind"], "val": e["val"]})
    table = F.from_json(F.lit(json.dumps(buckets)), "array<array<struct<token: string, kind: string, val: double>>>")

    def find(word, pos):
        token = F.lower(word)
        bucket = F.get(table, F.pmod(F.xxhash64(token), F.lit(size)).cast("int"))
        return F.transform(F.filter(bucket, lambda e: e["token"] == token), lambda e: _hit(pos, e, word))

    return F.flatten(F.transform("_w", find))


def _joined(prepared: DataFrame, lexicon: DataFrame, id_col: str, kept: list[str]) -> DataFrame:
    """Add the hits of each text by a join of its words with the lexicon."""
    words = prepared.select(id_col, *kept, F.posexplode_outer("_w").alias("_pos", "_word"))
    joined = words.join(lexicon, F.lower(F.col("_word")) == F.col("token"), "left")
    hit = F.when(F.col("token").isNotNull(), _hit(F.col("_pos"), {"kind": F.col("kind"), "val": F.col("val")},
                                                  F.col("_word")))
    return joined.groupBy(id_col).agg(*[F.any_value(c).alias(c) for c in kept], F.collect_list(hit).alias("_hits"))


def score_posts(posts: DataFrame, lexicon: DataFrame, id_col: str = "post_id",
                text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Score every row of ``posts`` whose text is non-empty.

    Rows equal in ``id_col`` must be copies; the result may hold them once or
    as often as they come.  Returns ``id_col``, the ``keep`` columns and ``score``.
    """
    prepared = (
        posts.where(F.col(text_col).isNotNull() & (F.col(text_col) != ""))
        .select(id_col, *keep, words(text_col).alias("_w"),
                (F.length(text_col) - F.length(F.replace(F.col(text_col), F.lit("!"), F.lit(""))))
                .alias("_bangs"))
        .withColumn("_mixed", F.exists("_w", lambda w: ~_is_caps(w)))
        .withColumn("_but", F.array_position(F.transform("_w", F.lower), "but") - 1)
    )
    lex = lexicon.where(F.col("kind").isin("word", "booster", "negation")).select(
        "token", "kind", F.col("valence").cast("double").alias("val"))
    entries = lex.withColumn("hash", F.xxhash64("token")).limit(TABLE_MAX_ENTRIES + 1).collect()
    if len(entries) <= TABLE_MAX_ENTRIES:
        found = prepared.withColumn("_hits", _looked_up(entries))
    else:
        found = _joined(prepared, lex, id_col, [*keep, "_bangs", "_mixed", "_but"])
    return found.select(id_col, *keep, compound_score(
        F.col("_hits"), F.col("_mixed"), F.col("_but"), F.col("_bangs")).alias("score"))


def compound_score(hits, mixed, but_pos, bangs):
    """Score from the list of lexicon hits (pos, kind, val, caps) of one text.

    Each rule is one ``transform`` over the word hits, so every intermediate
    value is a lambda variable and no sub-expression is repeated in the plan.
    """
    d1, d2, d3 = BOOSTER_DAMPING

    def before(x, kind):
        return lambda h: (h["kind"] == kind) & (h["pos"] >= x["pos"] - 3) & (h["pos"] < x["pos"])

    def caps(x):
        sign = F.signum(x["val"])
        bonus = F.when(x["caps"] & mixed, F.lit(CAPS_INCREMENT) * sign).otherwise(0.0)
        return F.struct(x["pos"].alias("pos"), sign.alias("sign"), (x["val"] + bonus).alias("v"))

    def boost(x):
        add = F.aggregate(F.filter(hits, before(x, "booster")), F.lit(0.0),
                          lambda acc, b: acc + b["val"] * x["sign"] * F.when(
                              x["pos"] - b["pos"] == 1, d1).when(x["pos"] - b["pos"] == 2, d2)
                          .otherwise(d3))
        return F.struct(x["pos"].alias("pos"), (x["v"] + add).alias("v"))

    def negate(x):
        return F.struct(x["pos"].alias("pos"), F.when(
            F.exists(hits, before(x, "negation")), x["v"] * NEGATION_SCALAR)
            .otherwise(x["v"]).alias("v"))

    def contrast(x):
        return (F.when((but_pos >= 0) & (x["pos"] < but_pos), x["v"] * BUT_BEFORE)
                .when((but_pos >= 0) & (x["pos"] > but_pos), x["v"] * BUT_AFTER)
                .otherwise(x["v"]))

    words = F.filter(hits, lambda h: h["kind"] == "word")
    values = F.transform(F.transform(F.transform(F.transform(words, caps), boost), negate), contrast)

    def finish(s):
        s2 = F.when(s != 0, s + F.signum(s) * EXCLAMATION_INCREMENT
                    * F.least(bangs, F.lit(EXCLAMATION_MAX))).otherwise(s)
        return s2

    total = F.aggregate(values, F.lit(0.0), lambda a, v: a + v, finish)
    return F.aggregate(F.array(total), F.lit(0.0), lambda a, s: s,
                       lambda s: F.round(s / F.sqrt(s * s + NORMALISATION_ALPHA), 4))
