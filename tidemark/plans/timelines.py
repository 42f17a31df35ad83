"""Status and plan coverage over time, and whole histories as pages.

An object may hold a large share of all periods, so nothing here sorts or gathers
one object's history in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.predicates import DateLike
from tidemark.operators.slices import numbered
from tidemark.operators.timeline import in_force
from tidemark.sources.tables import read_table

PAGE_SIZE = 1000
LAST_DATE = "9999-12-31"


def _usable(history: DataFrame, objects: DataFrame, codes: DataFrame) -> DataFrame:
    """Periods with a start, of known objects and with known codes."""
    return (
        history.where("valid_from is not null")
        .join(codes.select("status_code"), "status_code", "left_semi")
        .join(objects.select("object_id"), "object_id", "left_semi")
    )


def status_timeline(history: DataFrame, objects: DataFrame, codes: DataFrame) -> DataFrame:
    """Each object's status without overlaps or repeats: one row per longest stretch with one code.

    The period that started last is in force (ties: the highest ``status_id``); when it
    ends, an older one still running is in force again.
    """
    stretches = in_force(_usable(history, objects, codes), "object_id", "valid_from", "valid_to", "status_id", "status_code")
    return (
        stretches.join(codes.select("status_code", "status_text"), "status_code")
        .join(objects.select("object_id", "object_number"), "object_id")
        .select("object_id", "object_number", "status_code", "status_text", "valid_from", "valid_to")
    )


def open_periods_at_day_end(history: DataFrame, objects: DataFrame, codes: DataFrame) -> DataFrame:
    """Per day and status, the objects that are in it just before midnight.

    A stretch of an object's timeline adds one on its first day and takes it away after
    its last, so a long period costs two changes, not a row for every day.
    """
    usable = _usable(history, objects, codes)
    last_day = usable.agg(F.to_date(F.max("valid_from"))).scalar()
    stretches = in_force(usable, "object_id", "valid_from", "valid_to", "status_id", "status_code")
    changes = stretches.select(
        "status_code",
        F.inline(
            F.array(
                F.struct(F.to_date("valid_from").alias("day"), F.lit(1).alias("change")),
                F.struct(F.to_date("valid_to").alias("day"), F.lit(-1).alias("change")),
            )
        ),
    )
    daily = changes.where("day is not null").groupBy("status_code", "day").agg(F.sum("change").alias("change"))
    along = Window.partitionBy("status_code").orderBy("day")
    levels = daily.where(F.col("day") <= last_day).select(
        "status_code",
        "day",
        F.sum("change").over(along).alias("objects"),
        F.coalesce(F.date_sub(F.lead("day").over(along), 1), last_day).alias("until"),
    )
    return (
        levels.where("objects > 0")
        .select("status_code", "objects", F.explode(F.sequence("day", "until")).alias("day"))
        .join(codes.select("status_code", "status_text"), "status_code")
        .select("day", "status_code", "status_text", "objects")
    )


def _plan_starts(plans: DataFrame) -> DataFrame:
    """Per object and day, the last day of the plans that start then; LAST_DATE if one has no end."""
    last = F.lit(LAST_DATE).cast("date")
    return (
        plans.where("object_id is not null and valid_from is not null and (valid_to is null or valid_to >= valid_from)")
        .groupBy("object_id", F.to_date("valid_from").alias("day"))
        .agg(F.max(F.coalesce(F.to_date("valid_to"), last)).alias("until"))
    )


def plan_coverage_gaps(objects: DataFrame, plans: DataFrame) -> DataFrame:
    """Per object, the longest runs of days without a valid plan since its first one.

    A plan is valid on all days from its start to its end. Plans that start on one day
    count as the longest of them, so an object has at most a row a day to sort.
    """
    last, starts = F.lit(LAST_DATE).cast("date"), _plan_starts(plans)
    along = Window.partitionBy("object_id").orderBy("day")
    covered = starts.select(
        "object_id", F.max("until").over(along).alias("covered"), F.lead("day").over(along).alias("next")
    )
    gaps = covered.where((F.col("covered") < last) & (F.col("next").isNull() | (F.col("next") > F.date_add("covered", 1))))
    return gaps.join(objects.select("object_id", "object_number"), "object_id").select(
        "object_id", "object_number", F.date_add("covered", 1).alias("gap_start"), F.date_sub("next", 1).alias("gap_end")
    )


def plan_periods(plans: DataFrame) -> DataFrame:
    """Per object, the longest stretches of time in which at least one of its plans is valid.

    A plan is valid from the day of its start to the day of its end, both included. The
    end of a stretch is the first moment after it, NULL if it has none.
    """
    last, starts = F.lit(LAST_DATE).cast("date"), _plan_starts(plans)
    along = Window.partitionBy("object_id").orderBy("day")
    before = F.max("until").over(along.rowsBetween(Window.unboundedPreceding, -1))
    fresh = before.isNull() | (F.date_add(before, 1) < F.col("day"))
    runs = starts.withColumn("fresh", fresh.cast("int")).withColumn("run", F.sum("fresh").over(along))
    end = F.when(F.max("until") < last, F.date_add(F.max("until"), 1).cast("timestamp_ntz"))
    return runs.groupBy("object_id", "run").agg(F.min("day").cast("timestamp_ntz").alias("start"), end.alias("end")).drop("run")


def status_plan_timeline(history: DataFrame, objects: DataFrame, codes: DataFrame, plans: DataFrame) -> DataFrame:
    """The status timeline, cut where the object gains or loses a valid plan.

    An object has at most one stretch of valid plans for every other day, so they come to
    its rows as a list, and no row meets those of other rows.
    """
    covered = plan_periods(plans).groupBy("object_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("covered"))
    rows = status_timeline(history, objects, codes).join(covered, "object_id", "left")
    edges = F.flatten(F.transform("covered", lambda c: F.array(c["start"], c["end"])))
    inside = F.filter(edges, lambda t: (t > F.col("valid_from")) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
    cuts = rows.withColumn("cuts", F.concat(F.array("valid_from"), F.coalesce(inside, F.array().cast("array<timestamp_ntz>"))))

    def piece(start: Column, i: Column) -> Column:
        valid = F.exists("covered", lambda c: (c["start"] <= start) & (c["end"].isNull() | (c["end"] > start)))
        return F.struct(
            F.coalesce(valid, F.lit(False)).alias("plan_valid"),
            start.alias("valid_from"),
            F.coalesce(F.get("cuts", i + 1), "valid_to").alias("valid_to"),
        )

    return cuts.select("object_id", "object_number", "status_code", "status_text", F.inline(F.transform("cuts", piece)))


def status_survival(history: DataFrame, objects: DataFrame, codes: DataFrame, as_of: DateLike) -> DataFrame:
    """Kaplan-Meier estimate of how long objects stay in each status, as known at the start of ``as_of``.

    One row per status and length in whole days at which a stay ended. Unfinished stays
    count as at risk up to their length so far.
    """
    now = F.lit(str(as_of)).cast("date").cast("timestamp_ntz")
    over = F.coalesce(F.col("valid_to") <= now, F.lit(False))
    length = F.extract(F.lit("DAY"), F.when(over, F.col("valid_to")).otherwise(now) - F.col("valid_from"))
    stays = (
        status_timeline(history, objects, codes)
        .where(F.col("valid_from") < now)
        .groupBy("status_code", "status_text", length.cast("long").alias("days"))
        .agg(F.count(F.lit(1)).alias("stays"), F.count(F.when(over, 1)).alias("ended"))
    )
    of_code = Window.partitionBy("status_code", "status_text")
    at_risk = F.sum("stays").over(of_code.orderBy(F.desc("days")))
    left = F.product(1 - F.col("ended") / F.col("at_risk")).over(of_code.orderBy("days"))
    return (
        stays.withColumn("at_risk", at_risk)
        .where("ended > 0")
        .select("status_code", "status_text", "days", "at_risk", "ended", left.alias("surviving"))
    )


def _pages(children: DataFrame, row_id: str, fields: list[str], name: str, page_size: int) -> DataFrame:
    rows = numbered(children.where("object_id is not null"), "object_id", ["valid_from", row_id], "number")
    page = F.floor((F.col("number") - 1) / page_size) + 1
    return (
        rows.groupBy("object_id", page.alias("page"))
        .agg(F.sort_array(F.collect_list(F.struct("number", F.struct(*fields).alias("row")))).alias("listed"))
        .select("object_id", "page", F.transform("listed", lambda x: x["row"]).alias(name))
    )


def object_history_pages(
    objects: DataFrame, history: DataFrame, plans: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Every object with its status periods and plans, in numbered pages of bounded size."""
    status_fields = ["status_id", "status_code", "valid_from", "valid_to"]
    plan_fields = ["plan_id", "valid_from", "valid_to"]
    statuses = _pages(history, "status_id", status_fields, "statuses", page_size)
    planned = _pages(plans, "plan_id", plan_fields, "plans", page_size)
    pages = statuses.join(planned, ["object_id", "page"], "full")

    def filled(name: str):
        return F.coalesce(F.col(name), F.array().cast(T.ArrayType(pages.schema[name].dataType.elementType, False))).alias(name)

    return objects.join(pages, "object_id", "left").select(
        "object_id", "object_number", F.coalesce("page", F.lit(1)).cast("long").alias("page"), filled("statuses"), filled("plans")
    )


# ---------------------------------------------------------------- table jobs


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


def status_timeline_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return status_timeline(*_tables(spark, root, "status_history", "objects", "status_codes"))


def open_periods_at_day_end_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return open_periods_at_day_end(*_tables(spark, root, "status_history", "objects", "status_codes"))


def status_plan_timeline_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return status_plan_timeline(*_tables(spark, root, "status_history", "objects", "status_codes", "plans"))


def status_survival_from_tables(spark: SparkSession, root: str, as_of: DateLike) -> DataFrame:
    return status_survival(*_tables(spark, root, "status_history", "objects", "status_codes"), as_of)


def plan_coverage_gaps_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return plan_coverage_gaps(*_tables(spark, root, "objects", "plans"))


def object_history_pages_from_tables(spark: SparkSession, root: str, page_size: int = PAGE_SIZE) -> DataFrame:
    return object_history_pages(*_tables(spark, root, "objects", "status_history", "plans"), page_size)


# ------------------------------------------------ reference SQL (DuckDB dialect)

STATUS_TIMELINE_SQL = """
WITH used AS (
    SELECT h.* FROM status_history h SEMI JOIN objects USING (object_id) SEMI JOIN status_codes USING (status_code)
    WHERE h.valid_from IS NOT NULL AND (h.valid_to IS NULL OR h.valid_to > h.valid_from)
),
moments AS (
    SELECT object_id, valid_from AS t FROM used UNION SELECT object_id, valid_to FROM used WHERE valid_to IS NOT NULL
),
pieces AS (SELECT object_id, t, LEAD(t) OVER (PARTITION BY object_id ORDER BY t) AS until FROM moments),
ruled AS (
    SELECT p.object_id, p.t, p.until, ARG_MAX(u.status_code, (u.valid_from, u.status_id)) AS status_code
    FROM pieces p JOIN used u ON u.object_id = p.object_id AND u.valid_from <= p.t AND (u.valid_to IS NULL OR u.valid_to > p.t)
    GROUP BY ALL
),
marked AS (
    SELECT *, CASE WHEN LAG(until) OVER w = t AND LAG(status_code) OVER w = status_code THEN 0 ELSE 1 END AS fresh
    FROM ruled WINDOW w AS (PARTITION BY object_id ORDER BY t)
),
runs AS (SELECT *, SUM(fresh) OVER (PARTITION BY object_id ORDER BY t) AS run FROM marked)
SELECT r.object_id, o.object_number, r.status_code, c.status_text, MIN(r.t) AS valid_from,
       CASE WHEN BOOL_OR(r.until IS NULL) THEN NULL ELSE MAX(r.until) END AS valid_to
FROM runs r JOIN objects o USING (object_id) JOIN status_codes c USING (status_code)
GROUP BY r.object_id, o.object_number, r.status_code, c.status_text, r.run
"""

OPEN_PERIODS_AT_DAY_END_SQL = """
WITH used AS (
    SELECT h.* FROM status_history h SEMI JOIN objects USING (object_id) SEMI JOIN status_codes USING (status_code)
    WHERE h.valid_from IS NOT NULL
),
days AS (
    SELECT UNNEST(GENERATE_SERIES(MIN(valid_from)::DATE, MAX(valid_from)::DATE, INTERVAL 1 DAY))::DATE AS day FROM used
),
ruled AS (
    SELECT d.day, u.object_id, ARG_MAX(u.status_code, (u.valid_from, u.status_id)) AS status_code
    FROM days d JOIN used u ON u.valid_from < d.day + INTERVAL 1 DAY
         AND (u.valid_to IS NULL OR u.valid_to >= d.day + INTERVAL 1 DAY)
    GROUP BY ALL
)
SELECT day, status_code, status_text, COUNT(*) AS objects
FROM ruled JOIN status_codes USING (status_code) GROUP BY ALL
"""

PLAN_COVERAGE_GAPS_SQL = """
WITH used AS (
    SELECT object_id, valid_from::DATE AS a, valid_to::DATE AS b FROM plans SEMI JOIN objects USING (object_id)
    WHERE valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to >= valid_from)
),
ends AS (
    SELECT DISTINCT object_id, b + 1 AS gap_start FROM used u
    WHERE b IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM used v WHERE v.object_id = u.object_id AND v.a <= u.b + 1 AND (v.b IS NULL OR v.b > u.b)
    )
)
SELECT e.object_id, o.object_number, e.gap_start,
       (SELECT MIN(a) - 1 FROM used v WHERE v.object_id = e.object_id AND v.a > e.gap_start) AS gap_end
FROM ends e JOIN objects o USING (object_id)
"""
