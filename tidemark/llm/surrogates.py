"""Replacing personal data by surrogates.

E-mail addresses, phone and card numbers, network addresses and names after a title
are detected in whole texts, and so are all other mentions of such a name in its text.
Each distinct one gets one surrogate, derived from a secret key, so mentions of one person still belong together and those of two stay
apart. A surrogate keeps type, layout, script and case of what it replaces. Titles
stay, and with them the gender. Surrogates that would equal another
one, or something real in the corpus, are drawn again, after a few attempts from
longer ones, so that there are always enough.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import stored
from tidemark.session import keep_row_numbers
from tidemark.sources.tables import table_path

TITLES = "Mr|Mrs|Ms|Herrn?|Frau|Monsieur|Madame|Señor|Señora"
NAME = rf"(?!(?:{TITLES})(?!\p{{L}}))\p{{Lu}}(?:['’]\p{{Lu}})?\p{{L}}+"
# Initials and particles may stand before each word of a name.
# Repeated groups are possessive here and below: others need a call for each repetition, too many in a long text.
NAME_PART = rf"(?:\p{{Lu}}\. ?|(?:van|von|der|den|de|del|la|le|du|di|da) )*+{NAME}"
TITLED = rf"(?<!\p{{L}})(?:{TITLES})\.? ({NAME_PART}(?:[ -]{NAME_PART})*+)"
ENTITY = "|".join(
    [
        # An address starts only where a run of its characters does, so that no run is searched again and again.
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
        # Phone numbers: with a country code, of three, three and four digits, and with a leading zero.
        r"\+?\d{1,3}[ .-]?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}",
        r"\+(?=\d(?:[ ()./-]{0,2}\d){7})\d{1,3}[ ./-]?(?:\(\d{1,5}\)[ ./-]?)?(?:\d{1,4}[ ./-]){0,4}\d{2,12}(?!\d)",
        r"(?<![\d.-])(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
        r"(?<![\d.,+-])(?!\d\d[./-]\d\d[./-]\d{4}(?!\d))(?=\(?\d(?:[ ()./-]{0,2}\d){8})"
        r"\(?0[1-9]\d{0,3}\)?[ ./-](?:\d{2,4}[ .-]){0,4}\d{2,8}(?!\d)",
        r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)",
        r"(?<!\d)(?:\d{4}[ -]?){3}\d{4}(?!\d)",
    ]
)
# Anything that is replaced has one of these, or stands in a text with one.
HINT = rf"[@(+]|\d[ ./-]\d|\d{{4}}|(?:{TITLES})\.? \p{{L}}"
# A character is replaced by one of the same row.
ALPHABETS = (
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "àáâäçèéêëíîïñóôöùúûü",
    "ÀÁÂÄÇÈÉÊËÍÎÏÑÓÔÖÙÚÛÜ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдежзиклмнопрстуфхцчшэюя",
)
# Characters outside these rows are replaced by one of the first row whose pattern they match.
OTHER_CHARACTERS = (
    (r"\p{IsHan}", "王李张刘陈杨黄赵吴周徐孙马朱胡郭何高林罗"),
    (r"\p{Lu}", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    (r"\p{L}", "abcdefghijklmnopqrstuvwxyz"),
    (r"\p{N}", "0123456789"),
)
# Attempts at a surrogate as long as the entity.
SAME_LENGTH_ATTEMPTS = 3


def entity_pattern(text: Column) -> Column:
    """What to replace in a text: ``ENTITY``, and each word of a name that follows a title anywhere in it."""
    titled = F.array_join(F.regexp_extract_all(text, F.lit(TITLED), F.lit(1)), " ")
    names = F.array_join(F.array_distinct(F.regexp_extract_all(titled, F.lit(NAME), F.lit(0))), "|")
    with_names = F.concat(F.lit(ENTITY + r"|(?<![\p{L}\p{N}])(?:"), names, F.lit(r")(?![\p{L}\p{N}])"))
    return F.when(names != "", with_names).otherwise(F.lit(ENTITY))


def _like(text: Column, seed: Column) -> Column:
    """Each letter and digit replaced within its alphabet, as the seed decides; other characters stay."""

    def draw(char: Column, i: Column) -> Column:
        rows = [((char != "") & F.contains(F.lit(letters), char), letters) for letters in ALPHABETS]
        rows += [(char.rlike(pattern), letters) for pattern, letters in OTHER_CHARACTERS]
        out = char
        for same, letters in reversed(rows):
            place = F.pmod(F.xxhash64(seed, i), F.lit(len(letters))).cast("int") + 1
            out = F.when(same, F.substring(F.lit(letters), place, F.lit(1))).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(text, ""), draw), "")


def surrogate(entity: Column, key: str, attempt: int) -> Column:
    """The replacement of an entity: addresses move to example.org, parts of network addresses stay below 256.

    From attempt ``SAME_LENGTH_ATTEMPTS`` on, there are more surrogates with each
    attempt: addresses move to longer and longer subdomains, names and numbers get
    more characters, and parts of network addresses may have any three digits.
    """
    seed = F.sha2(F.concat_ws("\n", F.lit(key), F.lit(str(attempt)), entity), 256)
    more = 2 * max(0, attempt + 1 - SAME_LENGTH_ATTEMPTS)
    parts = F.lit(1000 if more else 256)
    network = F.array_join(
        F.transform(F.sequence(F.lit(1), F.lit(4)), lambda i: F.pmod(F.xxhash64(seed, i), parts).cast("string")), "."
    )
    domain = F.concat(F.lit("@"), F.substring(seed, 1, 2 * more), F.lit(".example.org" if more else "example.org"))
    longer = F.concat(entity, F.repeat(F.right(entity, F.lit(1)), F.lit(more)))
    return (
        F.when(F.instr(entity, "@") > 0, F.concat(_like(F.substring_index(entity, "@", 1), seed), domain))
        .when(entity.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), network)
        .otherwise(_like(longer, seed))
    )


def assign_surrogates(spark: SparkSession, entities: DataFrame, key: str) -> DataFrame:
    """(entity, surrogate) for distinct entities; no surrogate occurs twice or is itself an entity."""
    real = entities.select(F.col("entity").alias("surrogate"))
    done, waiting, attempt = None, entities, 0
    while True:
        drawn = stored(spark, waiting.select("entity", surrogate(F.col("entity"), key, attempt).alias("surrogate")), "surrogates")
        free = drawn.join(real, "surrogate", "left_anti")
        if done is not None:
            free = free.join(done.select("surrogate"), "surrogate", "left_anti")
        fresh = free.groupBy("surrogate").agg(F.min("entity").alias("entity")).select("entity", "surrogate")
        done = stored(spark, fresh if done is None else done.union(fresh), "surrogates")
        waiting = drawn.join(done, "entity", "left_anti").select("entity")
        if waiting.isEmpty():
            return done
        attempt += 1


def replace_personal_data(spark: SparkSession, docs: DataFrame, key: str) -> DataFrame:
    """The documents with surrogates in their texts, and ``n_replaced``, which replaces a column of that name.

    A null text stays null. ``docs`` is to be a stored table.
    """
    keep_row_numbers(spark)
    found = F.when(F.col("text").rlike(HINT), F.regexp_extract_all("text", entity_pattern(F.col("text")), F.lit(0)))
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), "text")
    mentions = stored(spark, rows.select("row_id", F.posexplode(found).alias("place", "entity")), "mentions")
    chosen = assign_surrogates(spark, mentions.select("entity").distinct(), key)
    new = (
        mentions.join(chosen, "entity")
        .groupBy(F.col("row_id").alias("changed_row"))
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "surrogate"))), lambda s: s["surrogate"]).alias("new"))
    )
    own = docs.drop("n_replaced")
    joined = own.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).join(
        new, F.col("row") == F.col("changed_row"), "left"
    )
    pieces = F.split("doc.text", entity_pattern(F.col("doc.text")))
    text = F.array_join(F.transform(pieces, lambda piece, i: F.concat(piece, F.coalesce(F.get("new", i), F.lit("")))), "")
    changed = F.when(F.col("new").isNull(), F.col("doc.text")).otherwise(text)
    columns = [changed.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in own.columns]
    return joined.select(*columns, F.coalesce(F.size("new"), F.lit(0)).cast("long").alias("n_replaced"))


def documents_with_surrogates(spark: SparkSession, root: str, key: str = "surrogates") -> DataFrame:
    """All documents below ``root`` without personal data; give a secret ``key`` for data that leave the house."""
    return replace_personal_data(spark, spark.read.parquet(table_path(root, "documents")), key)
