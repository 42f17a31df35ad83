"""Quality rules whose cutoffs come with a guarantee against rejecting good documents.

Each rule compares one share of a text (symbols, exclamation marks, repeated
lines, repeated three-word passages) with a cutoff. Labelled documents decide the
cutoffs: per stratum (a language, say), the rules get stricter step by step, as long
as an exact binomial bound shows that together they reject at most
``max_false_rejection`` of the good documents. The bad documents alone set the order
of the steps, and the first step that fails is the last. So each stratum counts as one
test, however many steps it has, and the error probability is divided among strata only.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import stored
from tidemark.sources.tables import table_path

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

RULES = ("symbols", "exclamations", "repeated_lines", "repeated_passages")
# Candidate cutoffs, as parts per thousand; a text fails a rule above the cutoff.
CUTOFFS = (5, 10, 20, 40, 80, 160, 320)
MAX_FALSE_REJECTION = 0.02
ERROR_PROBABILITY = 0.05
# Among admitted cutoffs, losing a share of the good documents weighs this many times as much
# as missing the same share of the bad ones.
GOOD_WEIGHT = 100

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_lines")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the column ``quality``: a struct of counts over the whole text.

    A null or empty text has all counts 0. Other columns stay as they are,
    whatever their names. Three-word windows are compared by a 64-bit hash. Store the
    result before filtering by it: a filter on the counts would compute them again.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(body, SPACE), "")
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    parts = docs.select(row.alias("row"), body.alias("body"), words.alias("words"), lines.alias("lines"))
    windows = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)),
    )
    hashed = parts.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        (F.char_length("body") - F.char_length(F.replace("body", F.lit("!")))).cast("long").alias("n_marks"),
        F.size("lines").cast("long").alias("n_lines"),
        windows.alias("windows"),
    )
    has_repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = hashed.withColumn(
        "windows",
        F.when(has_repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    )

    def repeated(window: Column, k: Column) -> Column:
        before, after = F.get("windows", k - 1), F.get("windows", k + 1)
        return F.coalesce(before["h"] == window["h"], F.lit(False)) | F.coalesce(
            after["h"] == window["h"], F.lit(False)
        )

    covered = F.flatten(
        F.transform(F.filter("windows", repeated), lambda w: F.array(w["i"], w["i"] + 1, w["i"] + 2))
    )
    n_repeat = F.coalesce(F.size(F.array_distinct(covered)).cast("long"), F.lit(0).cast("long"))
    counted = ordered.withColumn(
        "n_repeat_words", F.when(F.col("windows").isNull(), F.lit(0).cast("long")).otherwise(n_repeat)
    )
    return counted.select(
        *[F.col("row").getField(c).alias(c) for c in docs.columns],
        F.struct(*MEASURES).alias("quality"),
    )


def base_failed(quality: str | Column = "quality") -> Column:
    """Too few words, or more than half of them in passages that the text repeats."""
    q = F.col(quality) if isinstance(quality, str) else quality
    return (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEAT_PERCENT * q["n_words"])


def _shares() -> Column:
    """One (rule, parts per thousand) pair for each rule."""
    q = F.col("quality")

    def share(rule: str, part: str, whole: str) -> Column:
        value = F.when(q[whole] > 0, 1000.0 * q[part] / q[whole]).otherwise(F.lit(0.0))
        return F.struct(F.lit(rule).alias("rule"), value.alias("value"))

    return F.array(
        share("symbols", "n_symbols", "word_chars"),
        share("exclamations", "n_marks", "word_chars"),
        share("repeated_lines", "n_dup_lines", "n_lines"),
        share("repeated_passages", "n_repeat_words", "n_words"),
    )


def _stratum(name: str) -> Column:
    """Rows without a stratum form one of their own, the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def binomial_log_tail(rejected: Column, good: Column, rate: float) -> Column:
    """ln P(X <= rejected) for X binomial over ``good`` trials, for rejected < rate * good.

    The last term of the sum is taken in logarithms; the terms before it follow
    as ratios, nested from the first to the last.
    """
    r, n = rejected.cast("double"), good.cast("double")
    steps = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(
        F.array().cast("array<bigint>")
    )
    log_choose = F.aggregate(steps, F.lit(0.0), lambda acc, i: acc + F.log((n - i + 1) / i))
    odds = (1 - rate) / rate
    nested = F.aggregate(steps, F.lit(1.0), lambda acc, i: 1.0 + acc * i / (n - i + 1) * odds)
    return log_choose + r * F.log(F.lit(rate)) + (n - r) * F.log(F.lit(1 - rate)) + F.log(nested)


def stricter_steps(bad: Counter[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Ever stricter cutoffs for all rules, one rule and one cutoff at a time.

    ``bad`` counts documents by the number of cutoffs that each of their shares
    exceeds. A step holds, per rule, the place of its cutoff in ``CUTOFFS`` from 1;
    one more than the last place stands for none. The rule to tighten, and how far,
    is that which rejects most further documents for each cutoff passed.
    """
    places, steps, left = [len(CUTOFFS) + 1] * len(RULES), [], bad
    while True:
        choices = []
        for rule, place in enumerate(places):
            for new in range(place - 1, 0, -1):
                rejected = sum(n for passed, n in left.items() if passed[rule] >= new)
                choices.append((rejected / (place - new), new, -rule))
        best, new, rule = max(choices, default=(0, 0, 0))
        if not best:
            return steps
        while places[-rule] > new:
            places[-rule] -= 1
            steps.append(tuple(places))
        left = Counter({passed: n for passed, n in left.items() if passed[-rule] < new})


def _rejected(counts: Counter[tuple[int, ...]], places: tuple[int, ...]) -> int:
    return sum(n for passed, n in counts.items() if any(p >= at for p, at in zip(passed, places, strict=True)))


def calibrate(
    measured: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = MAX_FALSE_REJECTION,
    error_probability: float = ERROR_PROBABILITY,
) -> DataFrame:
    """Admitted cutoffs: one row (stratum, rule, cutoff) for each rule that a stratum may use.

    ``measured`` needs doc_id, the stratum and ``quality``; ``labels`` has doc_id and
    quality (1 good, 0 bad). Null or repeated labels of a document count once, as
    good if any says so. Of the admitted steps, the one that best separates bad from
    good documents is taken. A stratum without bad labels takes its steps from those
    of all strata; one with too few good labels gets no row, so nothing is rejected
    there beyond the fixed rules.
    """
    marks = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(
        F.max("quality").alias("good")
    )
    cutoffs = F.array(*[F.lit(float(c)) for c in CUTOFFS])
    passed = F.transform(_shares(), lambda s: F.size(F.filter(cutoffs, lambda c: s["value"] > c)))
    cells = (
        measured.where(~base_failed())
        .select("doc_id", _stratum(stratum).alias("stratum"), passed.alias("passed"))
        .join(marks, "doc_id")
        .groupBy("stratum", "passed", (F.col("good") == 1).alias("is_good"))
        .count()
    )
    good, bad, all_bad = defaultdict(Counter), defaultdict(Counter), Counter()
    for r in cells.collect():  # no more rows than hand-made labels
        (good if r["is_good"] else bad)[r["stratum"]][tuple(r["passed"])] += r["count"]
        if not r["is_good"]:
            all_bad[tuple(r["passed"])] += r["count"]
    rows = []
    for name, own_good in good.items():
        own_bad = bad.get(name, all_bad)
        for step, places in enumerate(stricter_steps(own_bad)):
            limits = [float(CUTOFFS[at - 1]) if at <= len(CUTOFFS) else None for at in places]
            lost, n_good = _rejected(own_good, places), own_good.total()
            gain = _rejected(own_bad, places) / own_bad.total() - GOOD_WEIGHT * lost / n_good
            rows.append((name, step, lost, n_good, gain, limits))
    steps = measured.sparkSession.createDataFrame(
        rows, "stratum string, step int, lost long, n_good long, gain double, limits array<double>"
    )
    certain = F.log(F.lit(error_probability / max(1, len(good.keys() | bad.keys()))))
    holds = (F.col("lost") < max_false_rejection * F.col("n_good")) & (
        binomial_log_tail(F.col("lost"), F.col("n_good"), max_false_rejection) <= certain
    )
    so_far = Window.partitionBy("stratum").orderBy("step")
    best = F.max(F.struct("gain", "step", "limits"))["limits"].alias("limits")
    return (
        steps.withColumn("admitted", F.min(holds).over(so_far))
        .where("admitted and gain > 0")
        .groupBy("stratum")
        .agg(best)
        .select("stratum", F.posexplode("limits").alias("rule", "cutoff"))
        .where("cutoff is not null")
        .select("stratum", F.get(F.array(*map(F.lit, RULES)), F.col("rule")).alias("rule"), "cutoff")
    )


def judge(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``kept``: false if the fixed rules fail or any share lies above its stratum's cutoff.

    The cutoffs are broadcast: a stratum gets any only with hundreds of labels, so
    they are far fewer than the hand-made labels.
    """
    limits = cutoffs.groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("quality_limits")
    ).withColumnRenamed("stratum", "quality_stratum")
    above = F.exists(
        _shares(), lambda s: F.coalesce(s["value"] > F.element_at("quality_limits", s["rule"]), F.lit(False))
    )
    joined = measured.join(F.broadcast(limits), _stratum(stratum) == F.col("quality_stratum"), "left")
    kept = ~base_failed() & ~F.coalesce(above, F.lit(False))
    return joined.withColumn("kept", kept).drop("quality_limits", "quality_stratum")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document below ``root``."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text", "lang")
    measured = stored(spark, measure(docs).drop("text"), "quality")
    cutoffs = calibrate(measured, spark.read.parquet(table_path(root, "labels")))
    return judge(measured, cutoffs).select(
        "doc_id",
        *[F.col("quality").getField(m).alias(m) for m in MEASURES[:5]],
        base_failed().alias("base_failed"),
        "kept",
    )


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that pass, with their own columns; labels below ``root`` set the cutoffs."""
    measured = stored(spark, measure(docs), "quality")
    cutoffs = calibrate(measured.select("doc_id", "lang", "quality"), spark.read.parquet(table_path(root, "labels")))
    return judge(measured, cutoffs).where("kept").select(docs.columns)
