"""One value at any moment, from periods that overlap, repeat and leave gaps.

Of the periods of a key that cover a moment, the one that started last is in force
(ties: the highest row id). When it ends, an older one still running is in force
again. In order of start that is a stack: a new period goes on top and removes those
that end no later, since they can't come back.

A key with very many periods is cut into slices by start. A slice also gets the
earlier periods that may still come back in it, and ends where the next one starts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tidemark.operators.slices import range_slices
from tidemark.session import stored

# The greatest timestamp stands for "without end"; as a number of microseconds it is FOREVER.
_NO_END = "timestamp_ntz'+294247-01-10 04:00:54.775807'"
FOREVER = 2**63 - 1


class _Sweep:
    """Walks through the periods of one slice after the other and gathers stretches."""

    def __init__(self):
        self.group, self.done = None, []

    def begin(self, group: tuple) -> None:
        self.group, self.running, self.now = group, [], None
        self.until, self.cut, self.stretches = FOREVER, False, 0
        self.last = None

    def advance(self, limit: int) -> None:
        """Everything in force from the present moment up to ``limit``."""
        while self.running and self.now < limit:
            end, value = self.running[-1]
            if end <= self.now:
                self.running.pop()
                continue
            stop = min(end, limit)
            if self.last and self.last[1] == value and self.last[3] == self.now:
                self.last[3] = stop
            else:
                self.flush(False)
                self.last = [self.group[1], value, self.now, stop]
            self.now = stop
        self.now = limit

    def flush(self, final: bool) -> None:
        """Hand over the latest stretch; the first and last of a cut key may go on in another slice."""
        if self.last:
            self.done.append((*self.last, self.cut and (final or self.stretches == 0)))
            self.stretches += 1

    def start(self, moment: int, end: int, value) -> None:
        self.advance(moment)
        while self.running and self.running[-1][0] <= end:
            self.running.pop()
        self.running.append((end, value))

    def finish(self) -> None:
        if self.group is not None:
            self.advance(self.until)
            self.flush(True)


def _sweep_slices(batches: Iterator[pa.RecordBatch], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    names = ["_key", "_value", "_start", "_end", "_edge"]
    moment = pa.timestamp("us")

    def handed_over() -> pa.RecordBatch:
        columns = list(zip(*sweep.done, strict=True)) or [()] * 5
        sweep.done = []
        ends = [None if end == FOREVER else end for end in columns[3]]
        arrays = [
            pa.array(columns[0], types[0]),
            pa.array(columns[1], types[1]),
            pa.array(columns[2], pa.int64()).cast(moment),
            pa.array(ends, pa.int64()).cast(moment),
            pa.array(columns[4], pa.bool_()),
        ]
        return pa.RecordBatch.from_arrays(arrays, names)

    sweep = _Sweep()
    for batch in batches:
        columns = [
            (c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c).to_pylist()
            for c in (batch.column(n) for n in ("_slice", "_key", "_bound", "_from", "_end", "_value"))
        ]
        for part, key, bound, moment_from, end, value in zip(*columns, strict=True):
            if sweep.group != (part, key):
                sweep.finish()
                sweep.begin((part, key))
            if bound:
                sweep.until, sweep.cut = end, True
            else:
                sweep.start(moment_from, end, value)
        yield handed_over()
    sweep.finish()
    yield handed_over()


def in_force(
    periods: DataFrame, key: str, start: str, end: str, row_id: str, value: str, partitions: int | None = None
) -> DataFrame:
    """The longest stretches of time (key, value, start, end) with one value in force.

    A period covers the time from its start up to, but not including, its end; NULL
    means without end. Rows without key or start, and those that end no later than
    they start, cover nothing. Stretches of a key never overlap, and touching ones
    differ in value.
    """
    no_end = F.expr(_NO_END)
    rows = periods.where(
        F.col(key).isNotNull() & F.col(start).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start)))
    ).select(
        F.col(key).alias("_key"),
        F.col(start).alias("_start"),
        F.col(row_id).alias("_id"),
        F.coalesce(F.col(end), no_end).alias("_end"),
        F.col(value).alias("_value"),
    )
    sliced = range_slices(rows, ["_key", "_start", "_id"], partitions)

    # One row for every slice of a key that has several: where it starts, how far it reaches, and the next one's start.
    of_key = Window.partitionBy("_key")
    slices = (
        sliced.groupBy("_key", "_slice")
        .agg(F.min("_start").alias("_first"), F.max("_end").alias("_reach"))
        .withColumn("_slices", F.count(F.lit(1)).over(of_key))
        .withColumn("_until", F.coalesce(F.lead("_first").over(of_key.orderBy("_slice")), no_end))
        .where("_slices > 1")
    )
    chains = slices.groupBy("_key").agg(F.sort_array(F.collect_list(F.struct("_slice", "_first", "_reach"))).alias("_chain"))

    # A period may come back in later slices until one of them has a period that ends no earlier.
    later = (
        Window.partitionBy("_slice", "_key")
        .orderBy(F.desc("_start"), F.desc("_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    lasting = sliced.withColumn("_covered", F.max("_end").over(later)).where("_covered is null or _end > _covered")
    ahead = F.expr("filter(_chain, s -> s._slice > _slice and s._first < _end)")
    stop = F.expr("array_min(transform(filter(_ahead, s -> s._reach >= _end), s -> s._slice))")
    carried = (
        lasting.join(chains, "_key")
        .withColumn("_ahead", ahead)
        .withColumn("_stop", stop)
        .withColumn("_in", F.explode(F.expr("filter(_ahead, s -> _stop is null or s._slice <= _stop)")))
    )

    columns = ["_slice", "_key", "_bound", "_start", "_id", "_from", "_end", "_value"]
    own = sliced.withColumns({"_bound": F.lit(False), "_from": F.col("_start")}).select(*columns)
    older = carried.withColumns({"_bound": F.lit(False), "_slice": F.col("_in._slice"), "_from": F.col("_in._first")})
    bounds = slices.select(
        "_slice", "_key", F.lit(True).alias("_bound"), F.col("_first").alias("_start"),
        F.lit(None).cast(rows.schema["_id"].dataType).alias("_id"), F.col("_first").alias("_from"),
        F.col("_until").alias("_end"), F.lit(None).cast(rows.schema["_value"].dataType).alias("_value"),
    )
    ordered = (
        own.union(older.select(*columns))
        .union(bounds)
        .repartition("_slice", "_key")
        .sortWithinPartitions("_slice", "_key", F.desc("_bound"), "_start", "_id")
    )

    types = [to_arrow_type(rows.schema[c].dataType) for c in ("_key", "_value")]
    fields = [T.StructField(c, rows.schema[c].dataType) for c in ("_key", "_value", "_start", "_end")]
    schema = T.StructType([*fields, T.StructField("_edge", T.BooleanType())])
    stretches = stored(
        periods.sparkSession, ordered.mapInArrow(lambda batches: _sweep_slices(batches, types), schema), "stretches"
    )

    # Stretches that a cut between slices has divided become one again.
    along = Window.partitionBy("_key").orderBy("_start")
    goes_on = F.lag("_end").over(along).eqNullSafe(F.col("_start")) & F.lag("_value").over(along).eqNullSafe(F.col("_value"))
    joined = (
        stretches.where("_edge")
        .withColumn("_new", F.when(goes_on, 0).otherwise(1))
        .withColumn("_run", F.sum("_new").over(along))
        .groupBy("_key", "_run", "_value")
        .agg(F.min("_start").alias("_start"), F.max_by("_end", "_start").alias("_end"))
    )
    names = {"_key": key, "_value": value, "_start": start, "_end": end}
    return (
        stretches.where("not _edge").select(*names).union(joined.select(*names)).withColumnsRenamed(names)
    )
