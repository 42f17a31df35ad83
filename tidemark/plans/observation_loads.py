"""Staged observation loads applied one after the other, and what each of them did.

A load is all staged rows with one ``loaded_at``. Exact copies count once. If a load has
different rows for one station and day, none of them is applied. Any other row replaces
the history's row with its key, or is inserted; a NULL key never matches. Nothing is deleted.

The loads aren't run in a loop: the stored row of a key and its staged rows form a chain
in order of ``loaded_at``, in which each row is compared with the one before.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.plans.observations import (
    OBS_COLUMNS,
    OBS_KEYS,
    OBS_VALUES,
    history_versions,
    key_present,
    opened_history,
    touched_days,
)
from tidemark.session import stored, work_dir
from tidemark.sources import versioned
from tidemark.sources.part_versions import PartVersions
from tidemark.sources.tables import read_table

KEEP_VERSIONS = 3


def load_outcomes(history: DataFrame, staging: DataFrame) -> DataFrame:
    """What became of every row: the history's columns, ``loaded_at``, ``outcome``, ``rows`` and ``replaced_at``.

    The outcome is ``stored`` for rows of the history, else ``inserted``, ``updated``,
    ``unchanged`` or ``conflicting``; ``rows`` counts the staged rows (one line stands for
    all conflicting rows of a key and load). ``replaced_at`` is the load that replaced an
    inserted, updated or stored row, NULL while it is in force.
    """
    keyed = staging.where(key_present()).distinct()
    of_load = keyed.groupBy(*OBS_KEYS, "loaded_at").agg(
        F.count(F.lit(1)).alias("rows"), F.first(F.struct(*OBS_VALUES)).alias("values")
    )
    chained = history.where(key_present()).select(
        *OBS_KEYS, F.lit(None).cast("timestamp_ntz").alias("loaded_at"), F.lit(0).cast("long").alias("rows"),
        F.struct(*OBS_VALUES).alias("values"), F.lit(0).alias("turn"),
    ).unionByName(of_load.where("rows = 1").withColumn("turn", F.lit(1)))

    of_key = Window.partitionBy(*OBS_KEYS)
    before = F.lag("values").over(of_key.orderBy("turn", "loaded_at"))
    later = of_key.orderBy(F.desc("turn"), F.desc("loaded_at")).rowsBetween(Window.unboundedPreceding, -1)
    compared = chained.withColumn(
        "outcome",
        F.when(F.col("turn") == 0, "stored")
        .when(before.isNull(), "inserted")
        .when(before.eqNullSafe(F.col("values")), "unchanged")
        .otherwise("updated"),
    ).withColumn("replaced_at", F.last(F.when(F.col("outcome") == "updated", F.col("loaded_at")), True).over(later))

    def shaped(rows: DataFrame) -> DataFrame:
        return rows.select(*OBS_COLUMNS, "loaded_at", "outcome", "rows", "replaced_at")

    def alone(rows: DataFrame, outcome: str) -> DataFrame:
        return shaped(
            rows.withColumns({"outcome": F.lit(outcome), "replaced_at": F.lit(None).cast("timestamp_ntz")})
        )

    unkeyed = staging.where(~key_present()).distinct().withColumn("rows", F.lit(1).cast("long"))
    kept = history.where(~key_present()).withColumns(
        {"loaded_at": F.lit(None).cast("timestamp_ntz"), "rows": F.lit(0).cast("long")}
    )
    return (
        shaped(compared.select("*", "values.*"))
        .unionByName(alone(of_load.where("rows > 1").select("*", "values.*"), "conflicting"))
        .unionByName(alone(unkeyed, "inserted"))
        .unionByName(alone(kept, "stored"))
    )


def _versions_of_rows(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("outcome").isin("stored", "inserted", "updated")).select(
        *OBS_COLUMNS, F.col("loaded_at").alias("known_from"), F.col("replaced_at").alias("known_to")
    )


def observation_revisions(history: DataFrame, staging: DataFrame) -> DataFrame:
    """Every version of each observation with the loads that brought it (``known_from``) and replaced it (``known_to``)."""
    days = staging.where(key_present()).select("obs_day").distinct()
    untouched = history.join(days, "obs_day", "left_anti").select(
        *OBS_COLUMNS, *(F.lit(None).cast("timestamp_ntz").alias(c) for c in ("known_from", "known_to"))
    )
    touched = history.join(days, "obs_day", "left_semi")
    return _versions_of_rows(load_outcomes(touched, staging)).unionByName(untouched)


def load_changes(outcomes: DataFrame) -> DataFrame:
    """Per load and observation day, the staged rows that were inserted, updated, unchanged and conflicting."""
    return (
        outcomes.where("outcome <> 'stored'")
        .groupBy("loaded_at", "obs_day")
        .agg(
            *(
                F.coalesce(F.sum(F.when(F.col("outcome") == name, F.col("rows"))), F.lit(0)).alias(name)
                for name in ("inserted", "updated", "unchanged", "conflicting")
            )
        )
    )


def _publish_after(history: PartVersions, revisions: DataFrame, load: _dt.datetime | None, days: list[_dt.date]) -> None:
    """Publish the history as it is after a load that changed ``days``; rows without a day are added to the others."""
    at = F.lit(load).cast("timestamp_ntz")
    in_force = (F.col("known_from").isNull() | (F.col("known_from") <= at)) & (
        F.col("known_to").isNull() | (F.col("known_to") > at)
    )
    new = F.when(F.col("obs_day").isNull(), F.col("known_from") == at).otherwise(in_force & F.col("obs_day").isin(days))
    history.publish(revisions.where(new), replaced=days, note={"loaded_at": str(load)})


def apply_loads(history: PartVersions, staging: DataFrame, conflicts_root: str) -> DataFrame:
    """Bring the history up to date with all staged loads; returns what each load did, per observation day.

    The new history appears as one version, in which only days with inserted or updated
    rows are written. Conflicting rows are set aside as a table below ``conflicts_root``.
    """
    spark = history.spark
    before = history.read(parts=touched_days(staging))
    outcomes = stored(spark, load_outcomes(before, staging), "load_outcomes")
    conflicts = outcomes.where("outcome = 'conflicting'").select(*OBS_KEYS, "loaded_at")
    versioned.publish(staging.distinct().join(conflicts, [*OBS_KEYS, "loaded_at"], "left_semi"), conflicts_root)
    changed = outcomes.where("outcome in ('inserted', 'updated')")
    days = [day for (day,) in changed.select("obs_day").distinct().collect() if day is not None]
    current = _versions_of_rows(outcomes).where("known_to is null")
    new = F.col("obs_day").isin(days) | (F.col("obs_day").isNull() & F.col("known_from").isNotNull())
    history.publish(current.where(new), replaced=days)
    return load_changes(outcomes)


def publish_every_load(history: PartVersions, staging: DataFrame) -> None:
    """Publish a version after each staged load, in their order, even if it changed nothing."""
    before = history.read(parts=touched_days(staging))
    outcomes = stored(history.spark, load_outcomes(before, staging), "load_outcomes")
    changed = F.when(F.col("outcome").isin("inserted", "updated"), F.col("obs_day"))
    loads = outcomes.where("outcome <> 'stored'").groupBy("loaded_at").agg(F.collect_set(changed).alias("days"))
    revisions = _versions_of_rows(outcomes)
    for load, days in sorted(loads.collect()):
        _publish_after(history, revisions, load, days)


# ---------------------------------------------------------------- table jobs


def observation_load_changes_from_tables(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    out_root = out_root or work_dir(spark, "observations")
    history = opened_history(spark, root, out_root)
    return apply_loads(history, read_table(spark, root, "obs_staging"), f"{out_root}/conflicting_observations")


def observation_revisions_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return observation_revisions(read_table(spark, root, "obs_history"), read_table(spark, root, "obs_staging"))


def expire_history_versions_from_tables(
    spark: SparkSession, root: str, keep: int = KEEP_VERSIONS, out_root: str | None = None
) -> DataFrame:
    """Publish a version per staged load, remove all but the newest ``keep``; returns the rows of those left."""
    history = history_versions(spark, out_root or work_dir(spark, "observations"))
    history.publish(read_table(spark, root, "obs_history"))
    publish_every_load(history, read_table(spark, root, "obs_staging"))
    history.expire(keep)
    rows = None
    for version in history.versions():
        load = F.lit(history.note(version).get("loaded_at")).cast("timestamp_ntz")
        own = history.read(version).select(load.alias("version_loaded_at"), *OBS_COLUMNS)
        rows = own if rows is None else rows.union(own)
    return rows
