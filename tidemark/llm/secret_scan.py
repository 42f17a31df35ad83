"""Finding secrets: fixed patterns, and strings that a battery of tests finds random.

A long string of letters and digits is a candidate. Its encoding gives the
alphabet; over it, a chi-squared test of uniform use, a runs test and a test of
serial correlation must all be consistent with chance. How far ordinary text of
that length would lie from uniform use gives the candidate's p-value, and the
Benjamini-Hochberg procedure over all candidates of a text bounds the share of
false discoveries. Short strings therefore need better evidence than long ones.
"""

from __future__ import annotations

import re
from math import erf, sqrt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.tables import table_path

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEX = re.compile("[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}")
ENCODINGS = (
    (re.compile("[0-9a-f]+|[0-9A-F]+"), "0123456789abcdef"),
    (re.compile("[A-Z2-7]+"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (re.compile("[A-Za-z0-9]+"), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"),
    (re.compile("[A-Za-z0-9+/_-]+"), "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
BINS = 8
# Lower-case words use about 3 of the 8 bins: chi-squared grows by this much a character.
TEXT_EXCESS = 1.6
RANDOM_LEVEL = 0.001
FALSE_DISCOVERY_RATE = 0.01

SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("start", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
        ]
    )
)


def _upper_tail(z: float) -> float:
    return 0.5 * (1 - erf(z / sqrt(2)))


def randomness(candidate: str) -> tuple[bool, float]:
    """Whether the string passes all tests of randomness, and the p-value against ordinary text."""
    alphabet = next(letters for form, letters in ENCODINGS if form.fullmatch(candidate))
    lowered = candidate.lower() if len(alphabet) == 16 else candidate.replace("-", "+").replace("_", "/")
    values = [alphabet.index(c) / len(alphabet) for c in lowered]
    n = len(values)
    widths = [0] * BINS
    for i in range(len(alphabet)):
        widths[i * BINS // len(alphabet)] += 1
    counts = [0] * BINS
    for v in values:
        counts[int(v * BINS)] += 1
    chi = sum((c - n * w / len(alphabet)) ** 2 / (n * w / len(alphabet)) for c, w in zip(counts, widths, strict=True))
    # Wilson and Hilferty's cube root makes chi-squared nearly normal.
    free = BINS - 1
    uniform = _upper_tail(((chi / free) ** (1 / 3) - 1 + 2 / (9 * free)) / sqrt(2 / (9 * free)))
    high = [v >= 0.5 for v in values]
    above = sum(high)
    runs = 1 + sum(a != b for a, b in zip(high, high[1:], strict=False))
    mean = 1 + 2 * above * (n - above) / n
    spread = sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    runs_p = 2 * _upper_tail(abs(runs - mean) / spread)
    middle = sum(values) / n
    around = [v - middle for v in values]
    power = sum(v * v for v in around) or 1e-9
    serial_p = 2 * _upper_tail(abs(sum(a * b for a, b in zip(around, around[1:], strict=False))) / power * sqrt(n))
    expected = free + n * TEXT_EXCESS
    as_text = _upper_tail((expected - chi) / sqrt(2 * (free + 2 * n * TEXT_EXCESS)))
    return min(uniform, runs_p, serial_p) > RANDOM_LEVEL, as_text


def random_spans(text: str) -> list[tuple[int, int]]:
    """Spans of the strings that pass the battery, at a bounded false-discovery rate."""
    tested = []
    for match in CANDIDATE.finditer(text):
        found = match[0]
        if any(c.isdigit() for c in found) and not found.isdigit() and any(c.isalpha() for c in found):
            passes, p = randomness(found)
            tested.append((p if passes else 1.0, match.span()))
    tested.sort()
    last = max((k for k, (p, _) in enumerate(tested, 1) if p <= FALSE_DISCOVERY_RATE * k / len(tested)), default=0)
    return [span for _, span in tested[:last]]


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """All secrets of a text by start, then kind; starts and ends count code points.

    Matches of one pattern don't overlap. A random string counts only where no
    pattern has found anything. A null or empty text has none.
    """
    if not text:
        return []
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = list(spans)
    spans += [("random", a, b) for a, b in random_spans(text) if all(b <= s or e <= a for _, s, e in known)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


@F.pandas_udf(SPANS)
def secret_spans(text: pd.Series) -> pd.Series:
    return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_spans(t)] for t in text])


@F.pandas_udf(T.StringType())
def without_secrets(text: pd.Series) -> pd.Series:
    """The text with each stretch of overlapping secrets replaced by ``[secret]``."""

    def clean(t: str | None) -> str | None:
        out, done = [], 0
        for _, start, end in find_spans(t):
            if start >= done:
                out += [t[done:start], "[secret]"]
            done = max(done, end)
        return "".join([*out, t[done:]]) if out else t

    return pd.Series([clean(t) for t in text], dtype=object)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets of every document."""
    docs = spark.read.parquet(table_path(root, "documents"))
    found = docs.select("doc_id", secret_spans("text").alias("found"))

    def listed(spans: Column) -> Column:
        places = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(places, ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("found", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(listed(fixed), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with every secret replaced; n_chars follows the new text."""
    return docs.withColumn("text", without_secrets("text")).withColumn("n_chars", F.char_length("text").cast("long"))
