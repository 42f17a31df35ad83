"""Parsing the landed station feed: pages, roster, bulk records and their rejects.

The feed table holds every attempt at every page of the two paged endpoints
(``station_ids`` = roster, ``station_data`` = bulk records) per run day. The
final attempt of a page is its latest ``fetched_at`` (ties: highest
``response_id``); a page is accepted when that attempt has status 200 and a
body that is a JSON array. Re-landed copies of a row share its
``response_id`` and never change the outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json_records import (
    accept_repeated_keys,
    array_elements,
    integer_station_id,
    record_fields,
    record_from_fields,
)
from tidemark.sources.tables import read_table

ROSTER_ENDPOINT = "station_ids"
BULK_ENDPOINT = "station_data"


def final_attempts(feed: DataFrame) -> DataFrame:
    """The final attempt of each (run_day, endpoint, page)."""
    best = F.max(F.struct("fetched_at", "response_id", "http_status", "body")).alias("a")
    return (
        feed.groupBy("run_day", "endpoint", "page")
        .agg(best)
        .select("run_day", "endpoint", "page", "a.*")
    )


def parse_feed(feed: DataFrame) -> DataFrame:
    """The landed feed parsed once: one row per element of an accepted page, one per rejected page.

    Columns: the final attempt's ``run_day, endpoint, page, response_id,
    fetched_at, http_status``; ``page_reason`` (NULL when accepted, else
    ``'http_status'`` or ``'not_array'``); for element rows ``position``
    (0-based), ``station_id`` (the element's integer id, else NULL), and for
    bulk elements ``data``, ``last_updated``, ``record_reason`` (NULL for a
    valid record) and ``element`` (JSON text, rejected records only).
    Rejected pages and empty accepted pages have a NULL ``position``.

    Each body is parsed once and each element converted once; jobs that use
    the result several times checkpoint it instead of parsing again.
    """
    accept_repeated_keys(feed.sparkSession)
    pages = final_attempts(feed).select(
        "run_day", "endpoint", "page", "response_id", "fetched_at", "http_status",
        F.when(F.col("http_status") == 200, array_elements(F.col("body"))).alias("_elements"),
    )
    exploded = pages.select(
        "run_day", "endpoint", "page", "response_id", "fetched_at", "http_status",
        F.when(F.col("http_status") != 200, F.lit("http_status"))
        .when(F.col("_elements").isNull(), F.lit("not_array"))
        .alias("page_reason"),
        F.posexplode_outer("_elements").alias("position", "_element"),
    )
    bulk = F.col("endpoint") == BULK_ENDPOINT
    fields = exploded.withColumn("_fields", F.when(bulk, record_fields(F.col("_element"))))
    checked = fields.select(
        "run_day", "endpoint", "page", "response_id", "fetched_at", "http_status", "page_reason",
        F.col("position").cast("int").alias("position"),
        "_element",
        record_from_fields(F.col("_fields")).alias("_r"),
    )
    return checked.select(
        "run_day", "endpoint", "page", "response_id", "fetched_at", "http_status", "page_reason",
        "position",
        F.when(bulk, F.col("_r.station_id"))
        .otherwise(integer_station_id(F.col("_element")))
        .alias("station_id"),
        F.when(bulk, F.col("_r.data")).alias("data"),
        F.when(bulk, F.col("_r.last_updated")).alias("last_updated"),
        F.when(bulk & F.col("position").isNotNull(), F.col("_r.reason")).alias("record_reason"),
        F.when(bulk & F.col("_r.reason").isNotNull(), F.to_json("_element")).alias("element"),
    )


def _elements_of(parsed: DataFrame, endpoint: str) -> DataFrame:
    """Element rows of one endpoint; only accepted pages have elements (a non-NULL position)."""
    return parsed.where((F.col("endpoint") == endpoint) & F.col("position").isNotNull())


def rejected_pages(feed: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Pages whose final attempt failed (``'http_status'``) or is not a JSON array (``'not_array'``)."""
    parsed = parse_feed(feed) if parsed is None else parsed
    return parsed.where(F.col("page_reason").isNotNull()).select(
        "run_day", "endpoint", "page", "response_id", "http_status",
        F.col("page_reason").alias("reason"),
    )


def roster_entries(feed: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """(run_day, station_id) of every roster entry with an integer id, repeats kept."""
    parsed = parse_feed(feed.where(F.col("endpoint") == ROSTER_ENDPOINT)) if parsed is None else parsed
    return _elements_of(parsed, ROSTER_ENDPOINT).where(F.col("station_id").isNotNull()).select(
        "run_day", "station_id"
    )


def parse_roster(feed: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """The set of expected station ids per run day."""
    return roster_entries(feed, parsed).distinct()


def _bulk(feed: DataFrame, parsed: DataFrame | None) -> DataFrame:
    if parsed is None:
        parsed = parse_feed(feed.where(F.col("endpoint") == BULK_ENDPOINT))
    return _elements_of(parsed, BULK_ENDPOINT)


def parse_bulk_records(feed: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """One row per valid bulk record, with its page and 0-based position."""
    return _bulk(feed, parsed).where(F.col("record_reason").isNull()).select(
        "run_day", "response_id", "position", "fetched_at", "station_id", "data", "last_updated"
    )


def rejected_records(feed: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Elements of accepted bulk pages that are not valid records, with the first reason."""
    return _bulk(feed, parsed).where(F.col("record_reason").isNotNull()).select(
        "run_day", "response_id", "position", F.col("record_reason").alias("reason"), "element"
    )


def missing_stations(roster: DataFrame, bulk: DataFrame) -> DataFrame:
    """Roster stations per run day that the day's valid bulk records did not deliver.

    The roster and the delivered ids are sets, and neither holds a NULL id,
    so the set difference is an anti join against the distinct delivered ids.
    """
    delivered = bulk.select("run_day", "station_id").distinct()
    return roster.join(delivered, ["run_day", "station_id"], "left_anti").select(
        "run_day", "station_id"
    )


def off_roster_stations(roster: DataFrame, bulk: DataFrame) -> DataFrame:
    """Delivered stations not on the day's roster, with their valid record count."""
    counts = bulk.groupBy("run_day", "station_id").agg(F.count(F.lit(1)).alias("records"))
    return counts.join(roster, ["run_day", "station_id"], "left_anti")


def arrival_order(prefix: str = "") -> list[str]:
    """Columns giving the order in which bulk records are applied."""
    return [f"{prefix}fetched_at", f"{prefix}response_id", f"{prefix}position"]


def duplicate_feed_records(bulk: DataFrame) -> DataFrame:
    """Stations with two or more valid records on a run day, and the winning timestamp."""
    last = F.max(F.struct(*arrival_order(), "last_updated")).last_updated
    return (
        bulk.groupBy("run_day", "station_id")
        .agg(F.count(F.lit(1)).alias("records"), last.alias("winning_last_updated"))
        .where(F.col("records") >= 2)
    )


def approx_daily_feed_coverage(
    feed: DataFrame, relative_sd: float = 0.02, parsed: DataFrame | None = None
) -> DataFrame:
    """Approximate distinct roster and delivered stations per run day (HyperLogLog++).

    Estimates come straight from the parsed elements, so no exact distinct
    set is ever shuffled; with the default 2% relative standard deviation the
    estimate stays within 5% of the exact count with about 95% confidence.
    """
    parsed = parse_feed(feed) if parsed is None else parsed
    days = feed.select("run_day").distinct()
    roster = roster_entries(feed, parsed).groupBy("run_day").agg(
        F.approx_count_distinct("station_id", relative_sd).alias("roster_stations")
    )
    bulk = parse_bulk_records(feed, parsed).groupBy("run_day").agg(
        F.approx_count_distinct("station_id", relative_sd).alias("bulk_stations")
    )
    return (
        days.join(roster, "run_day", "left")
        .join(bulk, "run_day", "left")
        .select(
            "run_day",
            F.coalesce(F.col("roster_stations"), F.lit(0)).cast("double").alias("roster_stations"),
            F.coalesce(F.col("bulk_stations"), F.lit(0)).cast("double").alias("bulk_stations"),
        )
    )


# ---------------------------------------------------------------- table jobs


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_responses")


def parse_roster_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return parse_roster(_feed(spark, root))


def parse_bulk_records_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return parse_bulk_records(_feed(spark, root))


def rejected_pages_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return rejected_pages(_feed(spark, root))


def rejected_records_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return rejected_records(_feed(spark, root))


def missing_stations_from_tables(spark: SparkSession, root: str) -> DataFrame:
    parsed = parse_feed(_feed(spark, root))
    return missing_stations(parse_roster(None, parsed), parse_bulk_records(None, parsed))


def off_roster_stations_from_tables(spark: SparkSession, root: str) -> DataFrame:
    parsed = parse_feed(_feed(spark, root))
    return off_roster_stations(parse_roster(None, parsed), parse_bulk_records(None, parsed))


def duplicate_feed_records_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_feed_records(parse_bulk_records(_feed(spark, root)))


def approx_daily_feed_coverage_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_feed_coverage(_feed(spark, root))


# ------------------------------------------------ reference SQL (DuckDB dialect)
# Common steps: final attempt per page, page verdict, elements with positions,
# and the record rules, over a view named feed_responses.

FEED_CTES = """
final AS (
    SELECT * FROM feed_responses
    QUALIFY ROW_NUMBER() OVER (PARTITION BY run_day, endpoint, page
                               ORDER BY fetched_at DESC, response_id DESC) = 1
),
pages AS (
    SELECT *, CASE WHEN http_status <> 200 THEN 'http_status'
                   WHEN body IS NULL THEN 'not_array'
                   WHEN NOT json_valid(body) THEN 'not_array'
                   WHEN json_type(body) <> 'ARRAY' THEN 'not_array' END AS reason
    FROM final
),
elements AS (
    SELECT run_day, endpoint, response_id, fetched_at,
           CAST(UNNEST(generate_series(0, CAST(json_array_length(body) AS BIGINT) - 1)) AS INTEGER) AS position,
           UNNEST(json_extract(body, '$[*]')) AS el
    FROM pages WHERE reason IS NULL
),
checked AS (
    SELECT *,
        CASE WHEN json_type(el) <> 'OBJECT' THEN 'not_object'
             WHEN COALESCE(json_type(el, '$.station_id'), 'ABSENT') NOT IN ('UBIGINT', 'BIGINT')
                  THEN 'bad_station_id'
             WHEN json_type(el, '$.data') IS NULL THEN 'missing_data'
             WHEN json_type(el, '$.last_updated') IS NULL THEN 'missing_last_updated'
             WHEN json_type(el, '$.last_updated') = 'NULL' THEN NULL
             WHEN json_type(el, '$.last_updated') <> 'VARCHAR'
                  OR NOT regexp_full_match(el ->> '$.last_updated',
                                           '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
                  OR try_strptime(replace(el ->> '$.last_updated', 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NULL
                  THEN 'bad_last_updated' END AS record_reason,
        CASE WHEN json_type(el) = 'OBJECT'
              AND json_type(el, '$.station_id') IN ('UBIGINT', 'BIGINT')
             THEN CAST(json_extract(el, '$.station_id') AS BIGINT) END AS station_id
    FROM elements
),
roster AS (
    SELECT DISTINCT run_day, station_id FROM checked
    WHERE endpoint = 'station_ids' AND station_id IS NOT NULL
),
bulk AS (
    SELECT run_day, response_id, position, fetched_at, station_id,
           CASE WHEN json_type(el, '$.data') <> 'NULL' THEN CAST(json_extract(el, '$.data') AS VARCHAR) END AS data,
           CAST(strptime(replace(el ->> '$.last_updated', 'T', ' '), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
               AS last_updated
    FROM checked WHERE endpoint = 'station_data' AND record_reason IS NULL
)
"""

REJECTED_PAGES_SQL = f"""
WITH {FEED_CTES}
SELECT run_day, endpoint, page, response_id, http_status, reason FROM pages WHERE reason IS NOT NULL
"""

PARSE_ROSTER_SQL = f"WITH {FEED_CTES} SELECT run_day, station_id FROM roster"

PARSE_BULK_RECORDS_SQL = f"""
WITH {FEED_CTES}
SELECT run_day, response_id, position, fetched_at, station_id, data, last_updated FROM bulk
"""

REJECTED_RECORDS_SQL = f"""
WITH {FEED_CTES}
SELECT run_day, response_id, position, record_reason AS reason, CAST(el AS VARCHAR) AS element
FROM checked WHERE endpoint = 'station_data' AND record_reason IS NOT NULL
"""

MISSING_STATIONS_SQL = f"""
WITH {FEED_CTES}
SELECT run_day, station_id FROM roster
EXCEPT
SELECT run_day, station_id FROM bulk
"""

OFF_ROSTER_STATIONS_SQL = f"""
WITH {FEED_CTES}
SELECT b.run_day, b.station_id, COUNT(*) AS records
FROM bulk b ANTI JOIN roster r ON b.run_day = r.run_day AND b.station_id = r.station_id
GROUP BY b.run_day, b.station_id
"""

DUPLICATE_FEED_RECORDS_SQL = f"""
WITH {FEED_CTES}
SELECT run_day, station_id, COUNT(*) AS records,
       arg_max(last_updated, (fetched_at, response_id, position)) AS winning_last_updated
FROM bulk GROUP BY run_day, station_id HAVING COUNT(*) >= 2
"""
