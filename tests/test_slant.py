"""Sentiment gaps between outlets, worked out post by post."""

import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from meridian.plans import news


def test_gaps_equal_statistics_of_single_posts(spark, sf001):
    scores = {r.post_id: r.score for r in news.post_sentiment_scores(spark, sf001).select(
        "post_id", F.col("score")).collect()}
    found = defaultdict(list)
    for r in news.search_posts(spark, sf001, cap=None).where("text != ''").collect():
        found[r.topic, r.account].append(scores[r.post_id])
    rows = {(r.topic, r.agency): r for r in news.outlet_topic_slant(spark, sf001).collect()}
    assert set(rows) == set(found) and len(found) > 20
    for (topic, account), own in found.items():
        row = rows[topic, account]
        rest = [x for (t, a), xs in found.items() if t == topic and a != account for x in xs]
        assert (row.posts, row.others_posts) == (len(own), len(rest))
        assert row.mean_score == pytest.approx(statistics.fmean(own))
        assert row.others_mean == (pytest.approx(statistics.fmean(rest)) if rest else None)
        if len(set(own)) > 1 and len(set(rest)) > 1:
            error = (statistics.variance(own) / len(own) + statistics.variance(rest) / len(rest)) ** 0.5
            assert row.z == pytest.approx((statistics.fmean(own) - statistics.fmean(rest)) / error)
        else:
            assert row.z is None
