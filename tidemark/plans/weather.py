"""Weather series: monthly summaries, missing days, and typed station readings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.gap_fill import DayInputs, bulk_updates, fetched_updates
from tidemark.sources.tables import read_table

_NUMBER = r"(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\s*\d+\))"


def monthly_station_weather(history: DataFrame) -> DataFrame:
    """Per station and month: days observed, mean and extreme temperatures, precipitation."""
    return history.groupBy("station_id", F.trunc("obs_day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("observed_days"),
        F.avg("temp_min_c").alias("mean_temp_min_c"),
        F.avg("temp_max_c").alias("mean_temp_max_c"),
        F.min("temp_min_c").alias("lowest_temp_c"),
        F.max("temp_max_c").alias("highest_temp_c"),
        F.sum("precip_mm").alias("precip_mm"),
    )


def observation_gaps(history: DataFrame, staging: DataFrame) -> DataFrame:
    """Per station, the runs of days without an observation, and how many of them staged loads can fill.

    A station's days run from its first observation to the last day of the whole
    history. Staged days count towards the gap after the observation before them.
    """
    last_day = history.agg(F.max("obs_day")).scalar()
    days = (
        history.select("station_id", "obs_day", F.lit(True).alias("observed"))
        .union(staging.select("station_id", "obs_day", F.lit(False)))
        .where("station_id is not null and obs_day is not null")
        .groupBy("station_id", "obs_day")
        .agg(F.max("observed").alias("observed"))
        .where(F.col("obs_day") <= last_day)
    )
    along = Window.partitionBy("station_id").orderBy("obs_day")
    seen = F.last(F.when(F.col("observed"), F.col("obs_day")), ignorenulls=True).over(along)
    runs = (
        days.withColumn("seen", seen)
        .where("seen is not null")
        .groupBy("station_id", "seen")
        .agg(F.count_if(~F.col("observed")).alias("staged_days"))
    )
    following = F.lead("seen").over(Window.partitionBy("station_id").orderBy("seen"))
    return (
        runs.withColumn("gap_start", F.date_add("seen", 1))
        .withColumn("gap_end", F.coalesce(F.date_sub(following, 1), last_day))
        .where("gap_start <= gap_end")
        .select(
            "station_id",
            "gap_start",
            "gap_end",
            (F.datediff("gap_end", "gap_start") + 1).cast("long").alias("days"),
            "staged_days",
        )
    )


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _median(values: Column) -> Column:
    """The median of an array without NULLs; the mean of the two middle values for an even count."""

    def middle(ordered: Column) -> Column:
        size = F.size(ordered)
        return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2

    return _with(F.sort_array(values), middle)


def suspect_observations(
    history: DataFrame, window_days: int = 15, min_days: int = 10, factor: float = 5.0
) -> DataFrame:
    """Daily temperatures that lie far from those of the same station on the days around.

    A value is suspect if it differs from the median of the other values within
    ``window_days`` by more than ``factor`` times their median deviation from it. With
    fewer than ``min_days`` other values it isn't judged.
    """
    values = history.select(
        "station_id",
        "obs_day",
        F.inline(F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in ("temp_min_c", "temp_max_c")))),
    ).where("value is not null")
    days = F.unix_date("obs_day")
    around = Window.partitionBy("station_id", "measure").orderBy(days).rangeBetween(-window_days, window_days)
    near = F.filter(F.collect_list(F.struct("obs_day", "value")).over(around), lambda x: x["obs_day"] != F.col("obs_day"))

    def deviation(near: Column) -> Column:
        def measured(median: Column) -> Column:
            return F.struct(median.alias("median"), _median(F.transform(near, lambda x: F.abs(x - median))).alias("spread"))

        return F.when(F.size(near) >= min_days, _with(_median(near), measured))

    judged = values.withColumn("usual", _with(F.transform(near, lambda x: x["value"]), deviation))
    off = F.abs(F.col("value") - F.col("usual.median")) - factor * F.col("usual.spread")
    return judged.where(off > 1e-9).select("station_id", "obs_day", "measure", "value", "usual.median", "usual.spread")


def _typed(data: Column, path: str, kind: str, to: str) -> Column:
    """The value at ``path`` if it is of the JSON kind that the pattern names, else NULL."""
    value = F.try_variant_get(data, path, "variant")
    return F.when(F.schema_of_variant(value).rlike(f"^{kind}$"), F.try_variant_get(data, path, to))


def station_readings(inputs: DayInputs) -> DataFrame:
    """The last record of every station and run day, with its readings as typed columns.

    Bulk records come first, in order of arrival, then those fetched one by one. A
    reading that is absent or of another kind is NULL.
    """
    records = bulk_updates(inputs.bulk).unionByName(fetched_updates(inputs.outcomes))
    last = records.groupBy(F.col("_order.run_day").alias("run_day"), "station_id").agg(
        F.max(F.struct("_order", "last_updated", "data")).alias("record")
    )
    rows = last.select(
        "run_day", "station_id", "record.last_updated", F.try_parse_json("record.data").alias("data")
    )
    data = F.col("data")
    numbers = {
        "temp_c": "$.temp_c",
        "rh_pct": "$.rh_pct",
        "wind_speed_ms": "$.wind.speed_ms",
        "wind_dir_deg": "$.wind.dir_deg",
        "pressure_hpa": "$.pressure_hpa",
        "precip_mm": "$.precip_mm",
    }
    return rows.select(
        "run_day",
        "station_id",
        "last_updated",
        *[_typed(data, path, _NUMBER, "double").alias(name) for name, path in numbers.items()],
        _typed(data, "$.remarks", "STRING", "string").alias("remarks"),
        _typed(data, "$.sensors", rf"ARRAY<({_NUMBER}|VOID)>", "array<double>").alias("sensors"),
    )


# ---------------------------------------------------------------- table jobs


def monthly_station_weather_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return monthly_station_weather(read_table(spark, root, "obs_history"))


def suspect_observations_from_tables(
    spark: SparkSession, root: str, window_days: int = 15, min_days: int = 10, factor: float = 5.0
) -> DataFrame:
    return suspect_observations(read_table(spark, root, "obs_history"), window_days, min_days, factor)


def observation_gaps_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return observation_gaps(read_table(spark, root, "obs_history"), read_table(spark, root, "obs_staging"))


def station_readings_from_tables(spark: SparkSession, root: str) -> DataFrame:
    feed, answers = read_table(spark, root, "feed_responses"), read_table(spark, root, "station_responses")
    return station_readings(DayInputs(feed, answers, materialize=True))


# ------------------------------------------------ reference SQL (DuckDB dialect)

MONTHLY_STATION_WEATHER_SQL = """
SELECT station_id, DATE_TRUNC('month', obs_day)::DATE AS month, COUNT(*) AS observed_days,
       AVG(temp_min_c) AS mean_temp_min_c, AVG(temp_max_c) AS mean_temp_max_c,
       MIN(temp_min_c) AS lowest_temp_c, MAX(temp_max_c) AS highest_temp_c, SUM(precip_mm) AS precip_mm
FROM obs_history GROUP BY ALL
"""

OBSERVATION_GAPS_SQL = """
WITH firsts AS (SELECT station_id, MIN(obs_day) AS a FROM obs_history GROUP BY station_id),
days AS (
    SELECT station_id, UNNEST(GENERATE_SERIES(a, (SELECT MAX(obs_day) FROM obs_history), INTERVAL 1 DAY))::DATE AS obs_day
    FROM firsts
),
missing AS (
    SELECT d.*, s.station_id IS NOT NULL AS staged
    FROM days d ANTI JOIN obs_history h ON h.station_id = d.station_id AND h.obs_day = d.obs_day
    LEFT JOIN (SELECT DISTINCT station_id, obs_day FROM obs_staging) s ON s.station_id = d.station_id AND s.obs_day = d.obs_day
),
runs AS (
    SELECT *, obs_day - ROW_NUMBER() OVER (PARTITION BY station_id ORDER BY obs_day)::INT AS run FROM missing
)
SELECT station_id, MIN(obs_day) AS gap_start, MAX(obs_day) AS gap_end, COUNT(*) AS days,
       COUNT(*) FILTER (staged) AS staged_days
FROM runs GROUP BY station_id, run
"""
