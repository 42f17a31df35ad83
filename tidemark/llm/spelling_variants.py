"""Spelling variants: words of a corpus that differ by one letter, and the form they come from.

Every word gets an end mark and is turned letter by letter, so that each of its letters
comes last once. Words that differ in one letter then start alike up to that last letter,
and a word that lacks the letter has this start as a whole rotation. With all rotations
sorted, such words are neighbours in a short group. As start and last letter make up the
word, a group never has more rows than the alphabet has letters, plus one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.terms import word_counts
from tidemark.session import stored

MIN_LETTERS = 6
MIN_USES = 5
# A word comes from a near one that is used at least this many times as often.
FORM_FACTOR = 5
# Rotations of words with more letters are compared by their SHA-256.
LONG_WORD = 64

# Letters of ASCII and the characters U+00C0 to U+00FF, as UTF-8.
LETTERS = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\xbf])+")


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter[bytes] = Counter()
        for text in batch["text"].cast(pa.binary()):
            counts.update(word_counts(LETTERS, text.as_py()))
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array(counts, pa.binary()).cast(pa.string()), "n": pa.array(counts.values(), pa.int64())}
        )


def used_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_uses: int = MIN_USES) -> DataFrame:
    """(word, n) for the words of all whole texts that are long and frequent enough; only A-Z are lower-cased."""
    counts = docs.where("text is not null").select("text").mapInArrow(_count_batches, "word string, n long")
    long_ones = counts.where(F.char_length("word") >= min_letters)
    return long_ones.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_uses)


def _comparable(words: DataFrame) -> DataFrame:
    """The words without very long ones that are alone at their length, as no other can be near them."""
    lengths = words.withColumn("letters", F.char_length("word"))
    letters = F.col("letters")
    around = lengths.where(letters >= LONG_WORD).select(
        F.explode(F.array(letters - 1, letters, letters + 1)).alias("letters")
    )
    shared = around.groupBy("letters").count().where("count > 1")
    long_ones = lengths.where(letters > LONG_WORD).join(shared, "letters", "left_semi")
    return lengths.where(letters <= LONG_WORD).unionByName(long_ones)


def near_words(words: DataFrame) -> DataFrame:
    """(id, n_near, nearest) for words with another one at one inserted, deleted or replaced letter.

    ``words`` has one row (id, word, n) per word. ``nearest`` is the near word with the
    largest n (ties: the smallest id), as a struct of -n and id. The work for a word grows
    with the square of its length.
    """
    marked, place = F.concat("word", F.lit("$")), F.col("place")
    turned = _comparable(words).select("*", F.explode(F.sequence(F.lit(0), F.col("letters"))).alias("place"))
    # The rotation that ends with letter number `place`; with 0, the one that ends with the mark.
    rotation = F.concat(F.substr(marked, place + 1), F.substr(marked, F.lit(1), place))
    letter, before = F.substr("word", place, F.lit(1)), F.substr("word", place - 1, F.lit(1))

    def start(text: Column) -> Column:
        return F.when(F.col("letters") > LONG_WORD, F.sha2(text, 256)).otherwise(text).alias("start")

    whole = F.struct(start(rotation), F.lit(True).alias("whole"), F.lit(False).alias("drops"))
    # Without one of several equal letters in a row a word is the same; the first stands for all.
    drops = ((place == 1) | (letter != before)).alias("drops")
    cut = F.struct(start(F.substr(rotation, F.lit(1), F.col("letters"))), F.lit(False).alias("whole"), drops)
    rotations = turned.select(
        F.struct((-F.col("n")).alias("less"), "id").alias("entry"),
        F.inline(F.when(place == 0, F.array(whole)).otherwise(F.array(whole, cut))),
    )
    ordered = Window.partitionBy("start").orderBy("whole", "entry")
    group = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cut_entry = F.when(~F.col("whole"), F.col("entry"))
    scanned = rotations.select(
        "entry",
        "whole",
        F.count(cut_entry).over(group).alias("replaced"),
        F.first(cut_entry).over(group).alias("best"),
        F.lead(cut_entry).over(ordered).alias("second"),
        F.count(F.when(F.col("drops"), 1)).over(group).alias("longer"),
        F.min(F.when(F.col("drops"), F.col("entry"))).over(group).alias("best_longer"),
        F.when(F.col("drops"), F.max(F.when(F.col("whole"), F.col("entry"))).over(group)).alias("shorter"),
    )
    other = F.when(F.col("best") == F.col("entry"), F.col("second")).otherwise(F.col("best"))
    neighbours = scanned.select(
        F.col("entry.id").alias("id"),
        F.when(F.col("whole"), F.col("longer"))
        .otherwise(F.col("replaced") - 1 + F.col("shorter").isNotNull().cast("long"))
        .alias("near"),
        F.when(F.col("whole"), F.col("best_longer")).otherwise(F.least(other, "shorter")).alias("nearest"),
    )
    found = neighbours.where("near > 0").groupBy("id")
    return found.agg(F.sum("near").alias("n_near"), F.min("nearest").alias("nearest"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for all words with a form. A form is used far more often than its word, so no path turns back."""
    paths = stored(forms.sparkSession, forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = paths.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        longer = stored(forms.sparkSession, paths.join(onward, "root", "left"), "forms")
        paths = longer.select("word", F.coalesce("beyond", "root").alias("root"))
        if longer.where("beyond is not null").isEmpty():
            return paths


def spelling_variants(
    docs: DataFrame, min_letters: int = MIN_LETTERS, min_uses: int = MIN_USES, factor: int = FORM_FACTOR
) -> DataFrame:
    """Every long and frequent word of the texts with its near words and the form it comes from.

    ``docs`` has a column text; texts of any length count whole, null and empty ones have
    no words, repeated rows count each. Columns: word, form (the near word used most, if
    that is at least ``factor`` times as often as the word; else null), root (the last one
    when following the forms, or the word itself), n (uses), n_near (near words), form_n
    (uses of the form).
    """
    spark = docs.sparkSession
    # Numbered in order of code points, so that words are compared by their numbers.
    used = used_words(docs, min_letters, min_uses).orderBy("word")
    words = stored(spark, used.withColumn("id", F.monotonically_increasing_id()), "words")
    enough = -F.col("nearest.less") >= factor * F.col("n")
    found = words.join(near_words(words), "id", "left").select(
        "word",
        F.when(enough, F.col("nearest.id")).alias("form_id"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, -F.col("nearest.less")).alias("form_n"),
    )
    names = words.select(F.col("id").alias("form_id"), F.col("word").alias("form"))
    found = stored(spark, found.join(names, "form_id", "left"), "variants")
    return found.join(_roots(found.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
