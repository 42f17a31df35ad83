"""The daily gap-filling load of station state, and what it reports.

One run day: upsert the day's valid bulk records into the keyed station state
(last arrival wins), find the roster stations the feed left out, fetch each
from the per-station endpoint with retries, and upsert the records that come
back (stored under the id in the answer), in ascending requested id.

Because every applied record simply overwrites its station, any number of
run days compose into one set-based step: order all updates by
(run day, bulk before fetched, arrival order) and keep the last per station.
The whole load is therefore a single aggregation and one outer join with the
state, however many stations or days it covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.json_records import canonical_json
from tidemark.functions.predicates import DateLike
from tidemark.operators.upsert import upsert
from tidemark.plans import station_feed as feedp
from tidemark.session import checkpoint_dir, work_dir
from tidemark.sources import versioned
from tidemark.sources.station_endpoint import DEFAULT_MAX_ATTEMPTS, fetch_attempts, fetch_outcomes
from tidemark.sources.tables import SCHEMAS, read_table

STATE_KEYS = ["station_id"]
STATE_VALUES = ["data", "last_updated"]


def _order(run_day: Column, phase: int, t: Column, a: Column, b: Column) -> Column:
    return F.struct(
        run_day.alias("run_day"),
        F.lit(phase).alias("phase"),
        t.cast("timestamp_ntz").alias("t"),
        a.cast("bigint").alias("a"),
        b.cast("bigint").alias("b"),
    )


def bulk_updates(bulk: DataFrame) -> DataFrame:
    """Valid bulk records as state updates, ordered by arrival within the day."""
    return bulk.select(
        "station_id", "data", "last_updated",
        _order(F.col("run_day"), 0, F.col("fetched_at"), F.col("response_id"), F.col("position"))
        .alias("_order"),
    )


def fetched_updates(outcomes: DataFrame) -> DataFrame:
    """Successful fetches as state updates, keyed by the id in the answer, after the bulk."""
    return outcomes.where(F.col("ok")).select(
        F.col("record_station_id").alias("station_id"), "data", "last_updated",
        _order(F.col("run_day"), 1, F.lit(None), F.col("station_id"), F.lit(0)).alias("_order"),
    )


def apply_updates(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Station state after applying ``updates`` in their ``_order``."""
    return upsert(state, updates, STATE_KEYS, STATE_VALUES, order=F.col("_order"))


class DayInputs:
    """The parsed feed and fetch outcomes of a set of run days (all when None).

    With ``materialize`` the parsed feed and the fetch outcomes are
    checkpointed into the shared checkpoint folder once, because every report
    and the upsert read them again; each body is then parsed and each key
    looked up exactly once.
    """

    def __init__(
        self,
        feed: DataFrame,
        attempts: DataFrame,
        run_days: list | None = None,
        max_attempts: int = DEFAULT_MAX_ATTEMPTS,
        materialize: bool = False,
    ):
        if run_days is not None:
            days = [str(d) for d in run_days]
            feed = feed.where(F.col("run_day").isin(days))
            attempts = attempts.where(F.col("run_day").isin(days))
        parsed = feedp.parse_feed(feed)
        if materialize:
            checkpoint_dir(feed.sparkSession)
            parsed = parsed.checkpoint(eager=True)
        self.feed = feed
        self.parsed = parsed
        self.roster = feedp.parse_roster(None, parsed)
        self.bulk = feedp.parse_bulk_records(None, parsed)
        self.missing = feedp.missing_stations(self.roster, self.bulk)
        outcomes = fetch_outcomes(self.missing, attempts, max_attempts)
        self.outcomes = outcomes.checkpoint(eager=True) if materialize else outcomes

    def rejected_pages(self) -> DataFrame:
        return feedp.rejected_pages(None, self.parsed)

    def rejected_records(self) -> DataFrame:
        return feedp.rejected_records(None, self.parsed)

    def updates(self) -> DataFrame:
        return bulk_updates(self.bulk).unionByName(fetched_updates(self.outcomes))

    def quarantine(self) -> DataFrame:
        """Rejected pages, rejected records and failed fetches as one table (one write)."""
        return quarantine_rows(self.rejected_pages(), self.rejected_records(), self.outcomes)


def quarantine_rows(
    rejected_pages: DataFrame, rejected_records: DataFrame, outcomes: DataFrame | None = None
) -> DataFrame:
    """What a load set aside, one row each, with ``kind`` naming the cause.

    Columns: kind (``rejected_page``, ``rejected_record``, ``failed_fetch``),
    run_day, endpoint, page, response_id, position, station_id, attempts,
    reason (page reason, record reason or fetch error) and element (the
    rejected record's JSON text).
    """
    none = {
        "endpoint": F.lit(None).cast("string"), "page": F.lit(None).cast("int"),
        "response_id": F.lit(None).cast("bigint"), "position": F.lit(None).cast("int"),
        "station_id": F.lit(None).cast("bigint"), "attempts": F.lit(None).cast("int"),
        "element": F.lit(None).cast("string"),
    }
    columns = ["kind", "run_day", "endpoint", "page", "response_id", "position", "station_id",
               "attempts", "reason", "element"]

    def shaped(df: DataFrame, kind: str, present: list[str]) -> DataFrame:
        return df.select(
            *[F.lit(kind).alias(c) if c == "kind" else (F.col(c) if c in present or c in ("run_day", "reason")
              else none[c].alias(c)) for c in columns]
        )

    parts = [
        shaped(rejected_pages, "rejected_page", ["endpoint", "page", "response_id"]),
        shaped(rejected_records, "rejected_record", ["response_id", "position", "element"]),
    ]
    if outcomes is not None:
        failed = outcomes.where(~F.col("ok")).withColumnRenamed("error", "reason")
        parts.append(shaped(failed, "failed_fetch", ["station_id", "attempts"]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def station_gap_fill_run(
    spark: SparkSession,
    feed: DataFrame,
    attempts: DataFrame,
    state: DataFrame,
    run_days: list,
    out_root: str,
    max_attempts: int = DEFAULT_MAX_ATTEMPTS,
) -> DataFrame:
    """Run the load for ``run_days`` and publish the new station state under ``out_root``.

    Writes, each as a committed version: ``quarantine`` (rejected pages,
    rejected records and keys that still failed, see ``quarantine_rows``) and
    ``station_state``. The parsed feed and the fetch outcomes are
    checkpointed first, as the upsert and the quarantine both read them.
    Returns the published state.
    """
    inputs = DayInputs(feed, attempts, run_days, max_attempts, materialize=True)
    versioned.publish(inputs.quarantine(), f"{out_root}/quarantine")
    path = versioned.publish(apply_updates(state, inputs.updates()), f"{out_root}/station_state")
    return spark.read.schema(SCHEMAS["station_state"]).parquet(path)


def station_gap_fill_run_live(
    spark: SparkSession,
    feed: DataFrame,
    fetch,
    state: DataFrame,
    run_days: list,
    out_root: str,
    max_attempts: int = DEFAULT_MAX_ATTEMPTS,
    parallelism: int | None = None,
    backoff_seconds: float = 1.0,
) -> DataFrame:
    """The daily load against a live per-station endpoint.

    The missing stations are fetched with ``fetch_attempts``, which records every attempt
    in ``out_root/attempts``: a load that has failed may start again without repeating a
    recorded call. The rest is ``station_gap_fill_run`` over those attempts.
    """
    days = [str(d) for d in run_days]
    day_feed = feed.where(F.col("run_day").isin(days))
    parsed = feedp.parse_feed(day_feed)
    missing = feedp.missing_stations(
        feedp.parse_roster(None, parsed), feedp.parse_bulk_records(None, parsed)
    )
    attempts = fetch_attempts(
        missing,
        fetch,
        max_attempts,
        backoff_seconds=backoff_seconds,
        parallelism=parallelism,
        journal=f"{out_root}/attempts",
    )
    return station_gap_fill_run(spark, feed, attempts, state, run_days, out_root, max_attempts)


def upsert_bulk_records(state: DataFrame, bulk: DataFrame) -> DataFrame:
    """State after applying the valid bulk records in arrival order."""
    return apply_updates(state, bulk_updates(bulk))


def failed_station_fetches(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(~F.col("ok")).select("run_day", "station_id", "attempts", "error")


def mismatched_station_responses(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(
        F.col("ok") & (F.col("record_station_id") != F.col("station_id"))
    ).select(
        "run_day",
        F.col("station_id").alias("requested_station_id"),
        "record_station_id",
    )


def _count_if(condition: Column) -> Column:
    return F.count(F.when(condition, F.lit(1)))


def gap_fill_run_summary(feed: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row of counts per run day present in the feed (0 when none).

    Page and record counts come from one conditional aggregation over the
    parsed feed; distinct station counts from the (day, station) sets;
    missing, recovered and failed from the fetch outcomes (one row per
    missing station); off-roster stations from one anti join.
    """
    inputs = DayInputs(feed, attempts, materialize=True)
    days = feed.select("run_day").distinct()
    p = inputs.parsed
    rejected_page = F.col("page_reason").isNotNull()
    element = F.col("position").isNotNull()
    roster = F.col("endpoint") == feedp.ROSTER_ENDPOINT
    bulk = F.col("endpoint") == feedp.BULK_ENDPOINT
    valid = bulk & element & F.col("record_reason").isNull()

    parsed_counts = p.groupBy("run_day").agg(
        _count_if(rejected_page & roster).alias("roster_pages_rejected"),
        _count_if(rejected_page & bulk).alias("bulk_pages_rejected"),
        _count_if(valid).alias("valid_records"),
        _count_if(bulk & element & F.col("record_reason").isNotNull()).alias("rejected_records"),
    )
    # Distinct stations from deduplicated (day, station) sets: no row expansion.
    roster_counts = inputs.roster.groupBy("run_day").agg(F.count(F.lit(1)).alias("roster_stations"))
    bulk_counts = (
        inputs.bulk.select("run_day", "station_id")
        .distinct()
        .groupBy("run_day")
        .agg(F.count(F.lit(1)).alias("bulk_stations"))
    )
    fetch_counts = inputs.outcomes.groupBy("run_day").agg(
        F.count(F.lit(1)).alias("missing"),
        _count_if(F.col("ok")).alias("recovered"),
        _count_if(~F.col("ok")).alias("failed"),
    )
    off_roster = feedp.off_roster_stations(inputs.roster, inputs.bulk).groupBy("run_day").agg(
        F.count(F.lit(1)).alias("off_roster")
    )
    out = days
    for part in (parsed_counts, roster_counts, bulk_counts, fetch_counts, off_roster):
        out = out.join(part, "run_day", "left")
    columns = [
        "roster_pages_rejected", "bulk_pages_rejected", "roster_stations", "valid_records",
        "rejected_records", "bulk_stations", "missing", "recovered", "failed", "off_roster",
    ]
    return out.select(
        "run_day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in columns]
    )


def fetch_attempt_stats(outcomes: DataFrame) -> DataFrame:
    """Per run day: stations fetched, recovered at once or after retries, failed, attempts used.

    Sizes the retry budget of the per-station endpoint: how many recoveries
    needed retries, and how many attempts a day's gap filling costs.
    """
    return outcomes.groupBy("run_day").agg(
        F.count(F.lit(1)).alias("fetched"),
        _count_if(F.col("ok") & (F.col("attempts") == 1)).alias("recovered_first_attempt"),
        _count_if(F.col("ok") & (F.col("attempts") > 1)).alias("recovered_after_retry"),
        _count_if(~F.col("ok")).alias("failed"),
        F.sum("attempts").cast("bigint").alias("attempts_used"),
    )


def station_state_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per station in either state: inserted, updated or unchanged, with both timestamps."""
    o = old.select(
        "station_id", canonical_json(F.col("data")).alias("_od"),
        F.col("last_updated").alias("old_last_updated"), F.lit(True).alias("_in_old"),
    )
    n = new.select(
        "station_id", canonical_json(F.col("data")).alias("_nd"),
        F.col("last_updated").alias("new_last_updated"),
    )
    j = o.join(n, "station_id", "full")
    changed = ~F.col("_od").eqNullSafe(F.col("_nd")) | ~F.col("old_last_updated").eqNullSafe(
        F.col("new_last_updated")
    )
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("inserted"))
        .when(changed, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select("station_id", change.alias("change"), "old_last_updated", "new_last_updated")


def last_updated_regressions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Stations whose stored last-update time went backwards."""
    o = old.select("station_id", F.col("last_updated").alias("old_last_updated"))
    n = new.select("station_id", F.col("last_updated").alias("new_last_updated"))
    return o.join(n, "station_id").where(F.col("new_last_updated") < F.col("old_last_updated"))


# ---------------------------------------------------------------- table jobs


def _inputs(spark: SparkSession, root: str):
    return (
        read_table(spark, root, "feed_responses"),
        read_table(spark, root, "station_responses"),
        read_table(spark, root, "station_state"),
    )


def fetch_missing_stations_from_tables(spark: SparkSession, root: str) -> DataFrame:
    feed, attempts, _ = _inputs(spark, root)
    return DayInputs(feed, attempts, materialize=True).outcomes


def failed_station_fetches_from_tables(spark: SparkSession, root: str) -> DataFrame:
    feed, attempts, _ = _inputs(spark, root)
    return failed_station_fetches(DayInputs(feed, attempts, materialize=True).outcomes)


def mismatched_station_responses_from_tables(spark: SparkSession, root: str) -> DataFrame:
    feed, attempts, _ = _inputs(spark, root)
    return mismatched_station_responses(DayInputs(feed, attempts, materialize=True).outcomes)


def station_fetch_attempt_stats_from_tables(spark: SparkSession, root: str) -> DataFrame:
    feed, attempts, _ = _inputs(spark, root)
    return fetch_attempt_stats(DayInputs(feed, attempts, materialize=True).outcomes)


def gap_fill_run_summary_from_tables(spark: SparkSession, root: str) -> DataFrame:
    feed, attempts, _ = _inputs(spark, root)
    return gap_fill_run_summary(feed, attempts)


def station_gap_fill_run_from_tables(
    spark: SparkSession, root: str, run_day: DateLike, out_root: str | None = None
) -> DataFrame:
    """The load of ``run_day`` on the stored state."""
    feed, attempts, state = _inputs(spark, root)
    target = out_root or work_dir(spark, "gap_fill")
    return station_gap_fill_run(spark, feed, attempts, state, [run_day], target)


def upsert_bulk_records_from_tables(
    spark: SparkSession, root: str, run_day: DateLike, out_root: str | None = None
) -> DataFrame:
    """Upsert one run day's bulk records and publish the state as a new version."""
    feed, _, state = _inputs(spark, root)
    day_feed = feed.where(F.col("run_day") == F.lit(str(run_day)).cast("date"))
    target = out_root or work_dir(spark, "bulk_upsert")
    checkpoint_dir(spark)
    parsed = feedp.parse_feed(day_feed).checkpoint(eager=True)
    versioned.publish(
        quarantine_rows(feedp.rejected_pages(None, parsed), feedp.rejected_records(None, parsed)),
        f"{target}/quarantine",
    )
    new_state = upsert_bulk_records(state, feedp.parse_bulk_records(None, parsed))
    path = versioned.publish(new_state, f"{target}/station_state")
    return spark.read.schema(SCHEMAS["station_state"]).parquet(path)


def station_state_diff_from_tables(spark: SparkSession, root: str, run_day: DateLike) -> DataFrame:
    feed, attempts, state = _inputs(spark, root)
    new = station_gap_fill_run_from_tables(spark, root, run_day)
    return station_state_diff(state, new)


def last_updated_regressions_from_tables(spark: SparkSession, root: str, run_day: DateLike) -> DataFrame:
    feed, attempts, state = _inputs(spark, root)
    new = station_gap_fill_run_from_tables(spark, root, run_day)
    return last_updated_regressions(state, new)


# ------------------------------------------------ reference SQL (DuckDB dialect)
# Over views feed_responses, station_responses and station_state. The single-day
# statements use the first run day in the feed.

_TIMESTAMP_TEXT_SQL = "'[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}'"

FETCH_CTES = feedp.FEED_CTES + f""",
missing AS (
    SELECT run_day, station_id FROM roster
    EXCEPT
    SELECT run_day, station_id FROM bulk
),
answers AS (
    SELECT *,
        CASE WHEN http_status <> 200 OR body IS NULL THEN FALSE
             WHEN NOT json_valid(body) THEN FALSE
             WHEN json_type(body) <> 'OBJECT' THEN FALSE
             WHEN COALESCE(json_type(body, '$.station_id'), 'ABSENT') NOT IN ('UBIGINT', 'BIGINT') THEN FALSE
             WHEN json_type(body, '$.data') IS NULL THEN FALSE
             WHEN json_type(body, '$.last_updated') IS NULL THEN FALSE
             WHEN json_type(body, '$.last_updated') = 'NULL' THEN TRUE
             WHEN json_type(body, '$.last_updated') <> 'VARCHAR' THEN FALSE
             WHEN NOT regexp_full_match(body ->> '$.last_updated', {_TIMESTAMP_TEXT_SQL}) THEN FALSE
             WHEN try_strptime(replace(body ->> '$.last_updated', 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NULL
                  THEN FALSE
             ELSE TRUE END AS ok
    FROM station_responses WHERE attempt BETWEEN 1 AND 6
),
tries AS (
    SELECT m.run_day, m.station_id, a.http_status, a.body, a.ok,
           ROW_NUMBER() OVER (PARTITION BY m.run_day, m.station_id ORDER BY a.attempt, a.response_id) AS n
    FROM missing m JOIN answers a ON a.run_day = m.run_day AND a.requested_station_id = m.station_id
),
firsts AS (
    SELECT run_day, station_id, MIN(n) FILTER (WHERE ok) AS ok_n, MAX(n) AS last_n
    FROM tries GROUP BY run_day, station_id
),
outcomes AS (
    SELECT m.run_day, m.station_id,
           CAST(COALESCE(f.ok_n, f.last_n, 0) AS INTEGER) AS attempts,
           f.ok_n IS NOT NULL AS ok,
           CASE WHEN f.ok_n IS NOT NULL THEN CAST(json_extract(t.body, '$.station_id') AS BIGINT) END
               AS record_station_id,
           CASE WHEN f.ok_n IS NOT NULL AND json_type(t.body, '$.data') <> 'NULL'
                THEN CAST(json_extract(t.body, '$.data') AS VARCHAR) END AS data,
           CASE WHEN f.ok_n IS NOT NULL
                THEN CAST(try_strptime(replace(t.body ->> '$.last_updated', 'T', ' '), '%Y-%m-%d %H:%M:%S')
                          AS TIMESTAMP) END AS last_updated,
           CASE WHEN f.ok_n IS NOT NULL THEN NULL
                WHEN f.last_n IS NULL THEN 'no_response'
                WHEN t.http_status = 200 THEN 'invalid_record'
                ELSE 'http_error' END AS error
    FROM missing m
    LEFT JOIN firsts f ON f.run_day = m.run_day AND f.station_id = m.station_id
    LEFT JOIN tries t ON t.run_day = m.run_day AND t.station_id = m.station_id
                     AND t.n = COALESCE(f.ok_n, f.last_n)
)
"""

FETCH_MISSING_STATIONS_SQL = f"WITH {FETCH_CTES} SELECT * FROM outcomes"

FAILED_STATION_FETCHES_SQL = f"""
WITH {FETCH_CTES} SELECT run_day, station_id, attempts, error FROM outcomes WHERE NOT ok
"""

MISMATCHED_STATION_RESPONSES_SQL = f"""
WITH {FETCH_CTES}
SELECT run_day, station_id AS requested_station_id, record_station_id
FROM outcomes WHERE ok AND record_station_id <> station_id
"""

_GAP_FILL_CTES = FETCH_CTES + """,
first_day AS (SELECT MIN(run_day) AS d FROM feed_responses),
updates AS (
    SELECT station_id, data, last_updated, 0 AS phase, fetched_at, response_id AS a, position AS b
    FROM bulk WHERE run_day = (SELECT d FROM first_day)
    UNION ALL
    SELECT record_station_id, data, last_updated, 1, NULL, station_id, 0
    FROM outcomes WHERE ok AND run_day = (SELECT d FROM first_day) AND {fetched}
),
last_update AS (
    SELECT * FROM updates
    QUALIFY ROW_NUMBER() OVER (PARTITION BY station_id
                               ORDER BY phase DESC, fetched_at DESC NULLS LAST, a DESC, b DESC) = 1
),
new_state AS (
    SELECT COALESCE(u.station_id, s.station_id) AS station_id,
           CASE WHEN u.station_id IS NULL THEN s.data ELSE u.data END AS data,
           CASE WHEN u.station_id IS NULL THEN s.last_updated ELSE u.last_updated END AS last_updated
    FROM station_state s FULL JOIN last_update u ON s.station_id = u.station_id
)
"""

STATION_GAP_FILL_RUN_SQL = f"WITH {_GAP_FILL_CTES.replace('{fetched}', 'TRUE')} SELECT * FROM new_state"

UPSERT_BULK_RECORDS_SQL = f"WITH {_GAP_FILL_CTES.replace('{fetched}', 'FALSE')} SELECT * FROM new_state"

LAST_UPDATED_REGRESSIONS_SQL = f"""
WITH {_GAP_FILL_CTES.replace('{fetched}', 'TRUE')}
SELECT s.station_id, s.last_updated AS old_last_updated, n.last_updated AS new_last_updated
FROM station_state s JOIN new_state n ON s.station_id = n.station_id
WHERE n.last_updated < s.last_updated
"""

GAP_FILL_RUN_SUMMARY_SQL = f"""
WITH {FETCH_CTES},
days AS (SELECT DISTINCT run_day FROM feed_responses),
page_counts AS (
    SELECT run_day,
           COUNT(*) FILTER (WHERE endpoint = 'station_ids') AS roster_pages_rejected,
           COUNT(*) FILTER (WHERE endpoint = 'station_data') AS bulk_pages_rejected
    FROM pages WHERE reason IS NOT NULL GROUP BY run_day
),
roster_counts AS (SELECT run_day, COUNT(*) AS roster_stations FROM roster GROUP BY run_day),
bulk_counts AS (
    SELECT run_day, COUNT(*) AS valid_records, COUNT(DISTINCT station_id) AS bulk_stations
    FROM bulk GROUP BY run_day
),
rejected_counts AS (
    SELECT run_day, COUNT(*) AS rejected_records FROM checked
    WHERE endpoint = 'station_data' AND record_reason IS NOT NULL GROUP BY run_day
),
fetch_counts AS (
    SELECT run_day, COUNT(*) AS missing, COUNT(*) FILTER (WHERE ok) AS recovered,
           COUNT(*) FILTER (WHERE NOT ok) AS failed
    FROM outcomes GROUP BY run_day
),
off_counts AS (
    SELECT run_day, COUNT(DISTINCT station_id) AS off_roster FROM bulk b
    WHERE NOT EXISTS (SELECT 1 FROM roster r WHERE r.run_day = b.run_day AND r.station_id = b.station_id)
    GROUP BY run_day
)
SELECT d.run_day,
       COALESCE(roster_pages_rejected, 0) AS roster_pages_rejected,
       COALESCE(bulk_pages_rejected, 0) AS bulk_pages_rejected,
       COALESCE(roster_stations, 0) AS roster_stations,
       COALESCE(valid_records, 0) AS valid_records,
       COALESCE(rejected_records, 0) AS rejected_records,
       COALESCE(bulk_stations, 0) AS bulk_stations,
       COALESCE(missing, 0) AS missing,
       COALESCE(recovered, 0) AS recovered,
       COALESCE(failed, 0) AS failed,
       COALESCE(off_roster, 0) AS off_roster
FROM days d
LEFT JOIN page_counts USING (run_day) LEFT JOIN roster_counts USING (run_day)
LEFT JOIN bulk_counts USING (run_day) LEFT JOIN rejected_counts USING (run_day)
LEFT JOIN fetch_counts USING (run_day) LEFT JOIN off_counts USING (run_day)
"""

STATION_FETCH_ATTEMPT_STATS_SQL = f"""
WITH {FETCH_CTES}
SELECT run_day, COUNT(*) AS fetched,
       COUNT(*) FILTER (WHERE ok AND attempts = 1) AS recovered_first_attempt,
       COUNT(*) FILTER (WHERE ok AND attempts > 1) AS recovered_after_retry,
       COUNT(*) FILTER (WHERE NOT ok) AS failed,
       SUM(attempts) AS attempts_used
FROM outcomes GROUP BY run_day
"""

STATION_STATE_DIFF_SQL = f"""
WITH {_GAP_FILL_CTES.replace('{fetched}', 'TRUE')}
SELECT COALESCE(n.station_id, s.station_id) AS station_id,
       CASE WHEN s.station_id IS NULL THEN 'inserted'
            WHEN json(s.data) IS DISTINCT FROM json(n.data)
              OR s.last_updated IS DISTINCT FROM n.last_updated THEN 'updated'
            ELSE 'unchanged' END AS change,
       s.last_updated AS old_last_updated, n.last_updated AS new_last_updated
FROM station_state s FULL JOIN new_state n ON s.station_id = n.station_id
"""

# Every run day applied in order, starting from station_state.
STATION_FEED_STREAM_SQL = f"""
WITH {FETCH_CTES},
updates AS (
    SELECT station_id, data, last_updated, run_day, 0 AS phase, fetched_at, response_id AS a, position AS b
    FROM bulk
    UNION ALL
    SELECT record_station_id, data, last_updated, run_day, 1, NULL, station_id, 0 FROM outcomes WHERE ok
),
last_update AS (
    SELECT * FROM updates
    QUALIFY ROW_NUMBER() OVER (PARTITION BY station_id
                               ORDER BY run_day DESC, phase DESC, fetched_at DESC NULLS LAST, a DESC, b DESC) = 1
)
SELECT COALESCE(u.station_id, s.station_id) AS station_id,
       CASE WHEN u.station_id IS NULL THEN s.data ELSE u.data END AS data,
       CASE WHEN u.station_id IS NULL THEN s.last_updated ELSE u.last_updated END AS last_updated
FROM station_state s FULL JOIN last_update u ON s.station_id = u.station_id
"""
