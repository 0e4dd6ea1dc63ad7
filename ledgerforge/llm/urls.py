"""URL filter: host and path rules first, a classifier of character n-grams for the rest."""

from __future__ import annotations

import string

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty where the url is null or has no ``://``."""
    at = F.coalesce(F.instr("url", "://"), F.lit(0))
    rest = F.when(at > 0, F.substring("url", at + 3, F.length("url"))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase), "path": path})


def best_rule(rules: list[tuple[str, str]]) -> Column:
    """The longest fitting rule as (length, rule, verdict), or null.

    Rules are (verdict, host and path). One fits its host and all subdomains
    where the path starts with the rule's. The list is part of the plan, so it
    is meant for hundreds of rules.
    """
    fitting = []
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        fitting.append(F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fitting))


def grams(size: int = 4) -> Column:
    """Character n-grams of host and path, with marks at both ends."""
    whole = F.concat(F.lit("^"), "host", "path", F.lit("$"))
    last = F.greatest(F.length(whole) - (size - 1), F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(whole, i, F.lit(size)))


def with_features(rows: DataFrame) -> DataFrame:
    """Add ``features``: which of 2**14 hash buckets the n-grams fall in."""
    hashing = HashingTF(numFeatures=1 << 14, binary=True, inputCol="grams", outputCol="features")
    return hashing.transform(rows.withColumn("grams", grams()))


def train(labelled: DataFrame) -> LogisticRegressionModel | None:
    """Fit the classifier on a small table of host, path and ``blocked`` (0 or 1); None if it has only one class."""
    if labelled.agg(F.count_distinct("blocked")).first()[0] < 2:
        return None
    fit = LogisticRegression(labelCol="blocked", regParam=0.01, maxIter=30).fit
    return fit(with_features(labelled).select("features", "blocked"))


def judge(pages: DataFrame, rules: list[tuple[str, str]], sample_rows: int = 5_000) -> DataFrame:
    """page_id, host, path, rule, verdict and the classifier's probability of a block for every page.

    A rule's verdict is final. Where none fits, the classifier decides; it is
    trained on at most ``sample_rows`` distinct urls that rules have labelled,
    picked by hash. Without rules for both verdicts there is no classifier and
    the rest is allowed.
    """
    pages = with_host_and_path(pages.select("page_id", "url")).withColumn("best", best_rule(rules))
    labelled = pages.filter("best is not null").select("host", "path", (F.col("best.verdict") == "block").cast("double").alias("blocked"))
    labelled = labelled.distinct().orderBy(F.xxhash64("host", "path"), "host", "path").limit(sample_rows)
    model = train(labelled)
    if model:
        scored = model.transform(with_features(pages))
        scored = scored.withColumn("p_block", vector_to_array("probability")[1])
    else:
        scored = pages.withColumn("p_block", F.lit(0.0))
    own = F.when(F.col("p_block") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce("best.verdict", own).alias("verdict"), "p_block")
