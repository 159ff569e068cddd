"""URL filtering: host and path rules first, then a trained classifier.

A rule names a host, which stands for all its subdomains, and the start of a
path; the longest fitting rule decides.  Other URLs are judged by a logistic
regression on hashed character n-grams of host and path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words in addresses of sites that a text corpus leaves out, and of sites that it wants.
UNWANTED = ("casino", "poker", "betting", "jackpot", "slots", "porn", "xxx", "escort", "hookup", "webcam-girls",
            "viagra", "cialis", "pharma-discount", "replica-watches", "payday-loan", "quick-cash", "torrent",
            "warez", "keygen", "cracked-apk", "free-followers", "click-win", "crypto-doubler", "miracle-diet")
WANTED = ("news", "library", "museum", "university", "school", "weather", "recipes", "garden", "history", "science",
          "docs", "wiki", "journal", "travel", "health", "council", "parks", "football", "music", "books",
          "repair", "energy", "maps", "language")
# Ways in which such a word stands in a URL.
SHAPES = ("https://{}.example.com/", "http://www.{}-online.net/en/{n}", "https://blog.site{n}.example.org/{}/{n}",
          "https://m.page{n}.net/de/{}?id={n}", "http://{}{n}.com/index.html", "https://shop.example.net/fr/{n}/{}")

GRAM = 4
FEATURES = 1 << 14
BLOCK_ABOVE = 0.8  # probability; addresses that say little about their site stay


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The small labelled table (url, label) that the words and shapes above spell out."""
    rows = [(shape.format(word, n=7 * i + k), float(label))
            for label, terms in ((1, UNWANTED), (0, WANTED)) for i, word in enumerate(terms)
            for k, shape in enumerate(SHAPES)]
    # Addresses that say nothing about their content are wanted.
    rows += [(f"https://{sub}.example.{top}/{lang}/{n}", 0.0) for n, sub in enumerate(("www", "blog", "m", "en", "a"))
             for top in ("com", "org", "net") for lang in ("en", "de", "fr", "es")]
    return spark.createDataFrame(rows, "url string, label double")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, each marked with its part."""
    def of(part: Column, mark: str) -> Column:
        text = F.concat(F.lit("^"), part, F.lit("$"))
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - GRAM + 1, F.lit(1))),
                           lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(GRAM))))
    return F.concat(of(host, "h"), of(path, "p"))


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the classifier on (url, label) rows; label 1 marks unwanted URLs."""
    rows = labelled.select("label", _grams(*split_url(F.col("url"))).alias("_grams"))
    return Pipeline(stages=[
        HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True),
        LogisticRegression(featuresCol="_features", regParam=0.003, maxIter=40, rawPredictionCol="_raw",
                           probabilityCol="_probability", predictionCol="_prediction")]).fit(rows)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Text and verdict of the longest (verdict, host, path) rule that fits; null if none does.

    Rules are configuration and become part of the query plan.  Of two equally
    long ones, that with the longer host wins.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, of, start in sorted(rules, key=lambda r: (len(r[1]) + len(r[2]), len(r[1]), r)):
        fits = ((host == of) | host.endswith("." + of)) & path.startswith(start)
        name, verdict = F.when(fits, F.lit(of + start)).otherwise(name), F.when(fits, F.lit(decision)).otherwise(verdict)
    return name, verdict


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], model: PipelineModel,
               url: str = "url") -> DataFrame:
    """Add host, path, rule, blocked_probability and verdict (``allow`` or ``block``) to every row.

    Clashing columns of the input are replaced.  A null or malformed URL has
    an empty host and path, fits no rule and is judged by the classifier.
    """
    host, path = split_url(F.col(url))
    parts = pages.withColumns({"_host": host, "_path": path})
    parts = parts.withColumn("_grams", _grams(F.col("_host"), F.col("_path")))
    rule, verdict = matching_rule(F.col("_host"), F.col("_path"), rules)
    blocked = vector_to_array("_probability")[1]
    own = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "blocked_probability", "verdict")]
    return model.transform(parts).select(
        *own, F.col("_host").alias("host"), F.col("_path").alias("path"), rule.alias("rule"),
        blocked.alias("blocked_probability"),
        F.coalesce(verdict, F.when(blocked > BLOCK_ABOVE, "block").otherwise("allow")).alias("verdict"))
