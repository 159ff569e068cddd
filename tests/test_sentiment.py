import math
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from meridian.operators import sentiment
from meridian.operators.sentiment import score_posts

# A small made-up lexicon: words with valence, boosters and negations.
LEXICON = [("good", 2.0, "word"), ("bad", -2.5, "word"), ("great", 3.1, "word"),
           ("calm", 0.9, "word"), ("very", 0.293, "booster"), ("barely", -0.293, "booster"),
           ("not", -0.74, "negation"), ("never", -0.74, "negation")]

PUNCT = re.escape("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")


def brute_score(text):
    lex = {t: (v, k) for t, v, k in LEXICON}
    words = [re.sub(f"^[{PUNCT}]+|[{PUNCT}]+$", "", w) for w in text.split()]
    words = [w for w in words if w]
    is_caps = [w.isupper() for w in words]
    mixed = any(not c for c in is_caps)
    lowers = [w.lower() for w in words]
    but = lowers.index("but") if "but" in lowers else -1
    vals = []
    for i, w in enumerate(lowers):
        if w not in lex or lex[w][1] != "word":
            continue
        v = lex[w][0]
        sign = math.copysign(1, v) if v else 0
        if is_caps[i] and mixed:
            v += 0.733 * sign
        for d, damp in ((1, 1.0), (2, 0.95), (3, 0.9)):
            j = i - d
            if j >= 0 and lowers[j] in lex and lex[lowers[j]][1] == "booster":
                v += lex[lowers[j]][0] * sign * damp
        if any(i - d >= 0 and lowers[i - d] in lex and lex[lowers[i - d]][1] == "negation"
               for d in (1, 2, 3)):
            v *= -0.74
        if but >= 0 and i < but:
            v *= 0.5
        elif but >= 0 and i > but:
            v *= 1.5
        vals.append(v)
    if not vals:
        return 0.0
    s = sum(vals)
    if s != 0:
        s += math.copysign(1, s) * 0.292 * min(text.count("!"), 4)
    score = s / math.sqrt(s * s + 15)
    return float(Decimal(repr(score)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


# Made-up posts covering each rule, odd spacing and punctuation.
TEXTS = ["good", "not good", "very good", "barely  bad!!", "GOOD day", "GOOD GREAT",
         "it was good but bad", "never very very good", "nothing here", "  calm,  CALM!!!!!! ",
         "good!!!!!!!", "'great'... but, not bad", "", "!!!", "very", "bad good not great calm"]


def test_rule_examples(spark):
    lex = spark.createDataFrame([("good", 2.0, "word")], "token string, valence double, kind string")
    posts = spark.createDataFrame([(1, "good"), (2, "not good"), (3, "nothing")],
                                  "post_id bigint, text string")
    neg = spark.createDataFrame([("not", -0.74, "negation")], "token string, valence double, kind string")
    got = {r.post_id: r.score for r in score_posts(posts, lex.unionByName(neg)).collect()}
    assert got == {1: 0.4588, 2: -0.357, 3: 0.0}


def test_matches_brute_force(spark):
    lex = spark.createDataFrame(LEXICON, "token string, valence double, kind string")
    posts = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)] + [(99, None)],
                                  "post_id bigint, text string")
    got = {r.post_id: r.score for r in score_posts(posts, lex).collect()}
    want = {i: brute_score(t) for i, t in enumerate(TEXTS) if t}
    assert got == want


def test_no_python_udf_in_plan(spark):
    lex = spark.createDataFrame(LEXICON, "token string, valence double, kind string")
    posts = spark.createDataFrame([(1, "good")], "post_id bigint, text string")
    plan = score_posts(posts, lex)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_score_range_on_tables(spark, sf001):
    from meridian.plans import news
    r = news.post_sentiment_scores(spark, sf001).agg(
        F.min("score"), F.max("score"), F.count("*"), F.count_distinct("post_id")).first()
    assert -1 <= r[0] <= r[1] <= 1 and r[2] == r[3]


def test_large_lexicons_give_the_same_scores(spark, monkeypatch):
    lex = spark.createDataFrame(LEXICON, "token string, valence double, kind string")
    posts = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "post_id bigint, text string")
    monkeypatch.setattr(sentiment, "TABLE_MAX_ENTRIES", 2)
    assert {r.post_id: r.score for r in score_posts(posts, lex).collect()} == {
        i: brute_score(t) for i, t in enumerate(TEXTS) if t}


def test_scoring_moves_no_text(spark):
    lex = spark.createDataFrame(LEXICON, "token string, valence double, kind string")
    posts = spark.createDataFrame([(1, "good")], "post_id bigint, text string")
    plan = score_posts(posts, lex)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Generate" not in plan
