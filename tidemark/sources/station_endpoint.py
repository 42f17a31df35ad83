"""The per-station endpoint: attempts, retries and the outcome per key.

An *attempt* row has the shape of the recorded endpoint answers
(``run_day, requested_station_id, attempt, fetched_at, http_status, body``,
plus ``response_id``). Outcomes are derived from attempts the same way
whether they were recorded earlier (a table of answers) or made now by
``fetch_attempts`` against a live endpoint.

Per key, attempts 1 to ``max_attempts`` are tried in attempt order (ties:
lower ``response_id``); an attempt succeeds with status 200 and a body that is
one valid station record; the first success ends the key.
"""

from __future__ import annotations

import datetime as _dt
import json
import re
import time
from collections.abc import Callable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.json_records import (
    TIMESTAMP_TEXT,
    accept_repeated_keys,
    parse_element,
    record_fields,
    record_from_fields,
)
from tidemark.session import stored, work_dir
from tidemark.sources.tables import SCHEMAS

# One initial try plus five retries.
DEFAULT_MAX_ATTEMPTS = 6

NO_RESPONSE = "no_response"
INVALID_RECORD = "invalid_record"
HTTP_ERROR = "http_error"

# Keys of which the attempts are recorded together.
GROUP_KEYS = 10_000
JOURNAL = T.StructType([*SCHEMAS["station_responses"], T.StructField("is_record", T.BooleanType())])


def fetch_outcomes(
    missing: DataFrame, attempts: DataFrame, max_attempts: int = DEFAULT_MAX_ATTEMPTS
) -> DataFrame:
    """One outcome row per (run_day, station_id) of ``missing``.

    Columns: run_day, station_id, attempts (rows tried; 0 without any), ok,
    record_station_id / data / last_updated of the success, and error:
    NULL when ok, ``no_response`` without rows, ``invalid_record`` when the
    last tried attempt had status 200, ``http_error`` otherwise. Attempts of
    one key share a partition, so ranking and rollup need one shuffle.
    """
    accept_repeated_keys(attempts.sparkSession)
    keys = ["run_day", "requested_station_id"]
    wanted = missing.select("run_day", F.col("station_id").alias("requested_station_id"))
    rows = (
        attempts.where(F.col("attempt").between(1, max_attempts))
        .join(wanted, keys, "left_semi")
        .select(
            *keys, "attempt", "response_id", "http_status",
            record_fields(parse_element(F.col("body"))).alias("_fields"),
        )
        .select(
            *keys, "attempt", "response_id", "http_status",
            record_from_fields(F.col("_fields")).alias("r"),
        )
        .withColumn("_ok", (F.col("http_status") == 200) & F.col("r.reason").isNull())
    )
    order = Window.partitionBy(*keys).orderBy("attempt", "response_id")
    earlier_ok = F.max(F.col("_ok")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    tried = rows.withColumn("_earlier_ok", F.coalesce(earlier_ok, F.lit(False))).where(
        ~F.col("_earlier_ok")
    )
    rolled = tried.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("_tried"),
        F.max(F.when(F.col("_ok"), F.col("r"))).alias("_success"),
        F.max(F.struct("attempt", "response_id", "http_status")).http_status.alias("_last_status"),
    )
    joined = wanted.join(rolled, keys, "left")
    ok = F.col("_success").isNotNull()
    return joined.select(
        "run_day",
        F.col("requested_station_id").alias("station_id"),
        F.coalesce(F.col("_tried"), F.lit(0)).alias("attempts"),
        ok.alias("ok"),
        F.col("_success.station_id").alias("record_station_id"),
        F.col("_success.data").alias("data"),
        F.col("_success.last_updated").alias("last_updated"),
        F.when(ok, F.lit(None).cast("string"))
        .when(F.col("_tried").isNull(), F.lit(NO_RESPONSE))
        .when(F.col("_last_status") == 200, F.lit(INVALID_RECORD))
        .otherwise(F.lit(HTTP_ERROR))
        .alias("error"),
    )


Fetch = Callable[[_dt.date, int, int], tuple[int, str | None]]


def is_record(body: str | None) -> bool:
    """Whether an answer is a valid station record, by the rules of ``record_from_fields``."""
    try:
        value = json.loads(body or "")
    except ValueError:
        return False
    if not isinstance(value, dict) or not {"station_id", "data", "last_updated"} <= value.keys():
        return False
    station_id, updated = value["station_id"], value["last_updated"]
    if type(station_id) is not int or not -(2**63) <= station_id < 2**63:
        return False
    if updated is None:
        return True
    if not isinstance(updated, str) or not re.search(TIMESTAMP_TEXT, updated, re.ASCII):
        return False
    try:
        _dt.datetime.fromisoformat(updated)
    except ValueError:
        return False
    return True


def _call_once(batches: Iterator[pd.DataFrame], fetch: Fetch, attempt: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for run_day, station_id in zip(batch["run_day"], batch["station_id"], strict=True):
            try:
                status, body = fetch(run_day, int(station_id), attempt)
            except Exception as exc:  # a failed request is a failed attempt
                status, body = 0, str(exc)
            now = _dt.datetime.now(_dt.UTC).replace(tzinfo=None)
            out.append((None, run_day, int(station_id), attempt, now, int(status), body, status == 200 and is_record(body)))
        yield pd.DataFrame(out, columns=JOURNAL.fieldNames())


def fetch_attempts(
    keys: DataFrame,
    fetch: Fetch,
    max_attempts: int = DEFAULT_MAX_ATTEMPTS,
    backoff_seconds: float = 1.0,
    max_backoff_seconds: float = 60.0,
    parallelism: int | None = None,
    sleep: Callable[[float], None] = time.sleep,
    journal: str | None = None,
    group_keys: int = GROUP_KEYS,
) -> DataFrame:
    """Call a live endpoint for each (run_day, station_id) key, with retries.

    ``fetch(run_day, station_id, attempt)`` returns ``(http_status, body)`` and may
    raise, which counts as a failed attempt (status 0). All keys are tried once, then
    those without a record again after a pause that doubles each time, at most
    ``max_attempts`` times. ``parallelism`` bounds the requests made at once (default: one
    per core of the cluster).

    Every attempt is written to the folder ``journal`` before its key is tried again, after
    groups of ``group_keys`` keys. A load that starts again with the same journal makes no
    recorded attempt twice; a lost task costs the calls of its group at most. Returns the
    recorded attempts of the keys, in the shape of recorded answers.
    """
    spark = keys.sparkSession
    journal = journal or work_dir(spark, "attempts")
    parallelism = parallelism or spark.sparkContext.defaultParallelism
    names = ["run_day", "station_id"]
    asked = stored(spark, keys.select(*names).distinct(), "fetch_keys")
    groups = -(-asked.count() // group_keys) or 1
    spark.createDataFrame([], JOURNAL).write.mode("append").parquet(journal)

    def recorded() -> DataFrame:
        return spark.read.schema(JOURNAL).parquet(journal).withColumn("station_id", F.col("requested_station_id"))

    pause = 0.0
    for attempt in range(1, max_attempts + 1):
        done = recorded().where(F.col("is_record") | (F.col("attempt") >= attempt)).select(*names)
        open_keys = asked.join(done, names, "left_anti")
        if open_keys.isEmpty():
            continue
        if pause:
            sleep(pause)
        for group in range(groups):
            own = open_keys.where(F.pmod(F.xxhash64(*names), F.lit(groups)) == group).repartition(parallelism, *names)
            answers = own.mapInPandas(partial(_call_once, fetch=fetch, attempt=attempt), JOURNAL)
            number = F.xxhash64("run_day", "requested_station_id", "attempt")
            answers.withColumn("response_id", number).write.mode("append").parquet(journal)
        pause = min(2 * pause or backoff_seconds, max_backoff_seconds)
    return recorded().join(asked, names, "left_semi").select(*SCHEMAS["station_responses"].fieldNames())


def station_url(template: str, run_day: _dt.date, station_id: int) -> str:
    """Fill ``{station_id}`` (and optionally ``{run_day}``) into a URL template."""
    return template.format(station_id=station_id, run_day=run_day)


def http_fetch(template: str, timeout_seconds: float = 30.0) -> Fetch:
    """A fetch function calling ``template`` over HTTP(S), for ``fetch_attempts``.

    Returns the status and body of each answer; an HTTP error status is
    returned as such, a connection failure raises (a failed attempt).
    """
    import urllib.error
    import urllib.request

    def fetch(run_day: _dt.date, station_id: int, attempt: int) -> tuple[int, str | None]:
        url = station_url(template, run_day, station_id)
        try:
            with urllib.request.urlopen(url, timeout=timeout_seconds) as answer:
                return answer.status, answer.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            body = err.read().decode("utf-8", errors="replace") if err.fp else None
            return err.code, body

    return fetch
