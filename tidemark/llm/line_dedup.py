"""Removing repeated lines, also those that differ a little.

Lines are compared by their words: case and spacing don't count. A line's words are dealt
over five blocks by their hashes, and each block of its SimHash is the vote of that block's
own words. A replaced word therefore changes two blocks at most, however long the line is,
and a join on pairs of blocks (on three where two hold few words) finds the line; an edit
similarity over the words then decides. Of every connected group of lines, the first
occurrence stays.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components, stored
from tidemark.session import keep_row_numbers
from tidemark.sources.tables import table_path

MIN_PERCENT = 80
# Shorter lines can't differ in a word and still be similar enough.
LEAST_WORDS = 5
BLOCKS = 5
# Words that two blocks must hold to be a key, and those that three must hold otherwise.
PAIR_WORDS, TRIPLE_WORDS = 4, 3
# A block's 18 bits, three in each ten. Lanes of three bits hold the votes of ``FEWEST`` words in one sum, lanes
# of 10 bits those of ``FEW`` words in three. For more words, every sum is dealt over three with lanes of 30 bits,
# which no array can fill.
STARTS = (0, 1, 2)
FEWEST, FEW = 7, 1_000
# A block's number stands above this many bits of a word's hash.
HASH_BITS = 60
# A line with so many different long words is told by these alone.
LONG_WORD, LONG_WORDS = 6, 12
# Letters in a piece of a text, for a quick upper bound of its edits.
PIECE = 1_000


def line_words(docs: DataFrame) -> DataFrame:
    """Every line with a word: row_id, doc_id, line (from 0), words."""
    rows = docs.select(
        F.monotonically_increasing_id().alias("row_id"), F.col("doc_id").cast("long").alias("doc_id"), "text"
    )
    lines = rows.select("row_id", "doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    words = F.array_remove(F.split(F.lower(F.trim("content")), " "), "")
    # A condition on the words themselves would split every line a second time.
    return lines.where("trim(content) <> ''").select("row_id", "doc_id", "line", words.alias("words"))


def _letter(value: Column) -> Column:
    """One of 90 printable characters, by hash."""
    return F.chr((F.lit(33) + F.pmod(F.xxhash64(value), F.lit(90))).cast("long"))


def described(lines: DataFrame) -> DataFrame:
    """The lines with a hash of their words, and a text with one letter for each word."""
    letters = F.array_join(F.transform("words", _letter), "")
    return lines.withColumns({"line_hash": F.xxhash64("words"), "letters": letters})


def _majority(hashes: Column, held: Column, width: int, starts: tuple[int, ...]) -> Column:
    """The SimHash: the bits that more than half of the hashes have set, counted in lanes of ``width`` bits."""
    lanes = F.lit(sum(1 << i for i in range(0, HASH_BITS, width)))
    # Adding what is missing to half of the words carries into a lane's top bit where more have the bit set.
    missing = (F.lit((1 << width - 1) - 1) - F.shiftright(held, 1)).cast("long") * lanes

    def more(start: int) -> Column:
        votes = F.aggregate(hashes, missing, lambda n, h: n + F.shiftrightunsigned(h, start).bitwiseAND(lanes))
        return F.shiftleft(F.shiftrightunsigned(votes, width - 1).bitwiseAND(lanes), start)

    return reduce(Column.bitwiseOR, [more(start) for start in starts])


def _majority_of_fewest(voters: Column, first: Column, held: Column) -> Column:
    """The SimHash of up to ``FEWEST`` hashes from place ``first`` on, which are read one by one without a function for each."""
    lanes = sum(1 << i for i in range(0, HASH_BITS, 10))
    apart = sum(lanes << 3 * start for start in STARTS)

    def spread(h: Column) -> Column:
        return reduce(Column.bitwiseOR, [F.shiftleft(h.bitwiseAND(F.lit(lanes << start)), 2 * start) for start in STARTS])

    votes = [F.when(held > k, spread(F.get(voters, first + k))).otherwise(F.lit(0).cast("long")) for k in range(FEWEST)]
    missing = (F.lit(3) - F.shiftright(held, 1)).cast("long") * F.lit(apart)
    more = F.shiftrightunsigned(reduce(Column.__add__, votes, missing), 2).bitwiseAND(F.lit(apart))
    return reduce(Column.bitwiseOR, [F.shiftrightunsigned(more, 2 * start).bitwiseAND(F.lit(lanes << start)) for start in STARTS])


def _simhash(voters: Column, first: Column, held: Column) -> Column:
    wide = tuple(start + lane for lane in (0, 10, 20) for start in STARTS)
    hashes = F.slice(voters, first + 1, held)
    return (
        F.when(held <= FEWEST, _majority_of_fewest(voters, first, held))
        .when(held <= FEW, _majority(hashes, held, 10, STARTS))
        .when(held > FEW, _majority(hashes, held, 30, wide))
    )


def _numbered(word: Column) -> Column:
    """A word's hash with the number of its block on top."""
    block = F.pmod(F.shiftrightunsigned(F.xxhash64(word), 52), F.lit(BLOCKS))
    return F.shiftleft(block, HASH_BITS).bitwiseOR(F.xxhash64(word).bitwiseAND(F.lit((1 << HASH_BITS) - 1)))


def fingerprints(lines: DataFrame) -> DataFrame:
    """The lines with, instead of their words, line_hash and b0, n0, b1, n1, ...: SimHash and number of words of each block.

    The blocks of lines with fewer than ``LEAST_WORDS`` words are null.
    """

    # They stand before each block and at the end, when the hashes are sorted.
    bounds = [F.lit(b << HASH_BITS) for b in range(BLOCKS + 1)]

    def bounded(hashes: Column) -> Column:
        return F.array_distinct(F.concat(hashes, F.array(*bounds)))

    kept = [c for c in lines.columns if c not in ("words", "line_hash")] + ["line_hash"]
    # A short word counts as the first bound, which is there anyway.
    long = bounded(F.transform("words", lambda w: F.when(F.char_length(w) >= LONG_WORD, _numbered(w)).otherwise(bounds[0])))
    voters = F.when(F.size("long") >= LONG_WORDS + len(bounds), F.col("long")).when(
        F.size("words") >= LEAST_WORDS, bounded(F.transform("words", _numbered))
    )
    dealt = (
        lines.withColumns({"line_hash": F.xxhash64("words"), "long": long})
        .select(*kept, voters.alias("voters"))
        .select(*kept, F.sort_array("voters").alias("voters"))
        .select(*kept, "voters", *[F.array_position("voters", bound).cast("int").alias(f"p{b}") for b, bound in enumerate(bounds)])
        .select(*kept, "voters", *[c for b in range(BLOCKS) for c in (f"p{b}", (F.col(f"p{b + 1}") - F.col(f"p{b}") - 1).alias(f"n{b}"))])
    )
    return dealt.select(
        *kept, *[c for b in range(BLOCKS) for c in (_simhash(F.col("voters"), F.col(f"p{b}"), F.col(f"n{b}")).alias(f"b{b}"), f"n{b}")]
    )


def _block_keys() -> Column:
    """A key for each pair of blocks with enough words, and for each three blocks of which no pair has enough; null for the others."""

    def held(blocks: tuple[int, ...]) -> Column:
        return sum((F.col(f"n{b}") for b in blocks[1:]), F.col(f"n{blocks[0]}"))

    def key(blocks: tuple[int, ...]) -> Column:
        return F.xxhash64(F.lit("".join(map(str, blocks))), *[F.col(f"b{b}") for b in blocks])

    keys = [F.when(held(pair) >= PAIR_WORDS, key(pair)) for pair in combinations(range(BLOCKS), 2)]
    for three in combinations(range(BLOCKS), 3):
        most = F.greatest(*[held(pair) for pair in combinations(three, 2)])
        keys.append(F.when((most < PAIR_WORDS) & (held(three) >= TRIPLE_WORDS), key(three)))
    return F.array(*keys)


def _edits_by_piece(a: Column, b: Column) -> Column:
    """The edits that turn each piece of a into the piece of b at the same place: never fewer than a needs as a whole."""
    pieces = F.ceil(F.greatest(F.length(a), F.length(b)) / PIECE)

    def piece(text: Column, i: Column) -> Column:
        start, end = (F.floor(F.length(text) * k / pieces).cast("int") for k in (i, i + 1))
        return F.substring(text, start + 1, end - start)

    return F.aggregate(
        F.sequence(F.lit(0).cast("long"), pieces - 1), F.lit(0), lambda n, i: n + F.call_function("levenshtein", piece(a, i), piece(b, i))
    )


def _edit_similar(a: Column, b: Column) -> Column:
    """Whether enough of the letters agree, in order."""
    longer = F.greatest(F.length(a), F.length(b))
    allowed = F.floor(longer * (100 - MIN_PERCENT) / 100).cast("int")
    # The time for a whole text grows with the square of its length. Where the pieces need few enough
    # edits, so does the whole, which saves this time for most similar lines and changes no result.
    surely = (longer > PIECE) & (_edits_by_piece(a, b) <= allowed)
    return surely | (F.call_function("levenshtein", a, b, allowed) >= 0)


def _similar(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of line hashes that are similar in their words."""
    candidates = pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    left, right = (lines.select(*(F.col(c).alias(f"{c}_{x}") for c in ("line_hash", "letters"))) for x in "ab")
    met = candidates.join(left, F.col("a") == F.col("line_hash_a")).join(right, F.col("b") == F.col("line_hash_b"))
    return met.where(_edit_similar(F.col("letters_a"), F.col("letters_b"))).select("a", "b")


def _linked(spark: SparkSession, prints: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Links (a, b) between the hashes of similar lines, the groups that they connect, and the links between these groups.

    A key with many lines doesn't yield all their pairs: first its first and last line
    meet all others, then those not connected with its smallest component meet the rest.
    """
    # The keys of every line are dealt out once, for both the counting and the join.
    keys = prints.select(F.col("line_hash").alias("a"), F.explode(_block_keys()).alias("key"))
    keyed = keys.where("key is not null").repartition("key")
    ends = keyed.groupBy("key").agg(F.min("a").alias("low"), F.max("a").alias("high")).where("low < high")
    # Few keys have several lines, so these are looked up instead of sorting the keys of all lines.
    shared = stored(spark, keyed.join(ends.hint("shuffle_hash"), "key"), "lines")
    met = shared.select("a", F.explode(F.array("low", "high")).alias("b"))
    links = stored(spark, _similar(met, lines), "links")
    groups = connected_components(spark, links)
    placed = (
        shared.join(groups.withColumnRenamed("node", "a"), "a", "left")
        .select("key", "a", F.coalesce("component", "a").alias("component"))
    )
    main = placed.groupBy("key").agg(F.min("component").alias("main"), F.max("component").alias("last"), F.count("*").alias("n"))
    open_ = stored(spark, placed.join(main.where("main < last and n > 2"), "key"), "lines")
    others = open_.select("key", F.col("a").alias("b"), F.col("component").alias("component_b"))
    rest = open_.where("component <> main").join(others, "key").where("component <> component_b")
    return links, groups, _similar(rest.select("a", "b"), lines)


def similar_lines(spark: SparkSession, prints: DataFrame, lines: DataFrame) -> DataFrame:
    """Links (a, b) between the hashes of similar lines; enough of them to connect every group.

    ``prints`` has the lines' fingerprints, ``lines`` their letters.
    """
    links, _, more = _linked(spark, prints, lines)
    return links.union(more)


def with_groups(spark: SparkSession, distinct: DataFrame) -> DataFrame:
    """The distinct lines with their component, which similar lines share; null for a line without similar ones."""
    _, groups, more = _linked(spark, distinct, distinct)
    # Later links join whole groups, so only the groups' names are connected again.
    for end in "ab":
        named = groups.select(F.col("node").alias(end), F.col("component").alias("name"))
        more = more.join(named, end, "left").withColumn(end, F.coalesce("name", end)).drop("name")
    joined = connected_components(spark, more).select(F.col("node").alias("name"), F.col("component").alias("whole"))
    placed = distinct.join(groups.withColumnRenamed("node", "line_hash").hint("shuffle_hash"), "line_hash", "left")
    named = placed.withColumn("name", F.coalesce("component", "line_hash")).join(joined.hint("shuffle_hash"), "name", "left")
    return named.withColumn("component", F.coalesce("whole", "component")).drop("name", "whole")


def repeated_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(row_id, line) of every line that repeats an earlier one; rows are numbered as monotonically_increasing_id does."""
    keep_row_numbers(spark)
    lines = stored(spark, fingerprints(described(line_words(docs))), "lines")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row_id", "line")
    prints = [c for b in range(BLOCKS) for c in (f"b{b}", f"n{b}")]
    # Equal lines have equal prints and letters, so these come along with the first place.
    first = F.min(F.struct(place.alias("place"), "letters", *prints)).alias("first")
    distinct = stored(spark, lines.groupBy("line_hash").agg(first, F.count("*").alias("n")).select("line_hash", "first.*", "n"), "lines")
    # Most lines occur once and resemble no other.
    grouped = with_groups(spark, distinct).where("component is not null or n > 1").select(
        "line_hash", F.coalesce("component", "line_hash").alias("component"), "place", "n"
    )
    firsts = grouped.groupBy("component").agg(F.min("place").alias("first")).select("component", "first")
    several = grouped.select("line_hash", "component").join(firsts, "component").select("line_hash", "first")
    return lines.join(several.hint("shuffle_hash"), "line_hash").where(place != F.col("first")).select("row_id", "line")


def remove_lines(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents without repeated lines; n_chars, if there is one, follows the text.

    The first occurrence of a line is the one in the smallest doc_id, there the highest
    up. Empty lines stay. A document of which no line is left goes,
    unless it was empty before. ``docs`` is to be a stored table.
    """
    gone = repeated_lines(spark, docs).groupBy(F.col("row_id").alias("gone_row")).agg(F.collect_list("line").alias("gone"))
    rows = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    lines = F.split("doc.text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")
    )
    cleaned = (
        rows.join(gone.hint("shuffle_hash"), F.col("row") == F.col("gone_row"), "left")
        .withColumn("lines", F.when(F.col("gone").isNotNull(), lines))
        # A condition on a plain column would put every text together a second time.
        .select("doc", "gone", F.explode(F.array(text)).alias("new_text"))
        .where("gone is null or trim(new_text) <> ''")
    )
    new = {"text": F.col("new_text"), "n_chars": F.char_length("new_text").cast("long")}
    return cleaned.select(*[new.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns])


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents below ``root``, each line of text only where it occurs first."""
    return remove_lines(spark, spark.read.parquet(table_path(root, "documents")))


def keep_first_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The given documents without repeated lines."""
    return remove_lines(spark, docs)
