"""URL filter: explicit rules first, a trained classifier for the urls that no rule covers.

The classifier is a logistic regression on hashed character n-grams of host and
path. It learns from a small table of labelled urls.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import table_path

# (rule, blocks): a rule is a host followed by the start of a path.
RULES = (("net/", True), ("example.net/en/", False), ("example.com/de/", True), ("org/fr/", False))
GRAMS = (3, 4, 5)
BUCKETS = 1 << 16
MAX_TRAINING_URLS = 20_000
STEPS = 150
# Pull of the weights towards zero, for each labelled url.
DECAY = 1e-4


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for a null url or one without ``://``."""
    text, pattern = F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(text, pattern, 1), ascii_uppercase, ascii_lowercase)
    return host, F.regexp_extract(text, pattern, 2)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits the host or a parent domain and the start of the path, else null."""
    found = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: len(r[0])):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def grams(host: str, path: str) -> np.ndarray:
    """Buckets of the distinct n-grams of host and path, each field with marked ends."""
    found = set()
    for mark, field in ((b"h", host), (b"p", path)):
        text = b"^" + field.encode("utf-8", "replace") + b"$"
        for n in GRAMS:
            found.update(crc32(mark + text[i : i + n]) % BUCKETS for i in range(max(1, len(text) - n + 1)))
    return np.fromiter(found, np.int64, len(found))


def _rows(hosts, paths) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and bucket of every feature, and its value: each url has length 1."""
    features = [grams(h, p) for h, p in zip(hosts, paths, strict=True)]
    sizes = np.array([len(f) for f in features], np.int64)
    buckets = np.concatenate([*features, np.array([], np.int64)])
    return np.repeat(np.arange(len(sizes)), sizes), buckets, np.repeat(1 / np.sqrt(np.maximum(sizes, 1)), sizes)


def train(hosts: list[str], paths: list[str], blocked: list[bool]) -> np.ndarray:
    """Weights of the buckets, the intercept last; descent with momentum on the log loss.

    With no labels, or labels of one kind only, the weights are zero but for an
    intercept that gives that kind (without labels: allow).
    """
    weights = np.zeros(BUCKETS + 1)
    target = np.array(blocked, float)
    if len(set(blocked)) < 2:
        weights[-1] = 1.0 if len(target) and target[0] else -1.0
        return weights
    rows, buckets, values = _rows(hosts, paths)
    velocity, rate = np.zeros_like(weights), 4.0
    for _ in range(STEPS):
        ahead = weights + 0.9 * velocity
        score = np.bincount(rows, ahead[buckets] * values, len(target)) + ahead[-1]
        error = 1 / (1 + np.exp(-score)) - target
        slope = np.append(np.bincount(buckets, error[rows] * values, BUCKETS), error.sum()) / len(target)
        velocity = 0.9 * velocity - rate * (slope + DECAY * ahead)
        weights = weights + velocity
    return weights


def score(hosts, paths, weights: np.ndarray) -> np.ndarray:
    """Log odds that each url is to be blocked."""
    rows, buckets, values = _rows(hosts, paths)
    return np.bincount(rows, weights[buckets] * values, len(hosts)) + weights[-1]


def judge_urls(pages: DataFrame, labelled: DataFrame, url: str = "url", rules=RULES) -> DataFrame:
    """Add host, path, rule and verdict (``allow`` or ``block``) to the pages.

    ``labelled`` has host, path and ``blocked``. At most ``MAX_TRAINING_URLS`` of its
    distinct urls, picked by hash, train the classifier. The added columns replace
    any of the same name.
    """
    sample = (
        labelled.groupBy("host", "path")
        .agg(F.max("blocked").alias("blocked"))
        .orderBy(F.xxhash64("host", "path"), "host", "path")
        .limit(MAX_TRAINING_URLS)
        .toPandas()
    )
    weights = train(list(sample["host"]), list(sample["path"]), [bool(b) for b in sample["blocked"]])

    @F.pandas_udf("double")
    def log_odds(host: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series(score(host, path, weights))

    host, path = host_and_path(F.col(url))
    blocks = F.create_map(*[F.lit(x) for rule in rules for x in rule])
    by_rule = F.element_at(blocks, F.col("rule"))
    return (
        pages.withColumns({"host": host, "path": path})
        .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
        .withColumn("verdict", F.when(F.coalesce(by_rule, log_odds("host", "path") > 0), "block").otherwise("allow"))
    )


def rule_labels(pages: DataFrame, url: str = "url", rules=RULES) -> DataFrame:
    """Labelled urls: those that a rule covers, with the rule's verdict."""
    host, path = host_and_path(F.col(url))
    blocks = F.create_map(*[F.lit(x) for rule in rules for x in rule])
    return (
        pages.select(host.alias("host"), path.alias("path"))
        .withColumn("blocked", F.element_at(blocks, matching_rule(F.col("host"), F.col("path"), rules)))
        .where("blocked is not null")
    )


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the url of every page; the urls under a rule teach the classifier."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url")
    return judge_urls(pages, rule_labels(pages)).select("page_id", "host", "path", "rule", "verdict")
