"""Rows that carry arrays: many small records for one partition travel as one row.

Jobs that exchange a record for every word or passage of a corpus would spend
most of their time on the rows around the records. Here each task packs its
records by target partition, one row each, with a binary column for each field.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

Arrays = dict[str, np.ndarray]


class Parcels:
    """Packs records whose fields have the given numpy types. A record may have only some of the fields."""

    def __init__(self, **kinds: str):
        self.kinds = kinds
        self.schema = ", ".join(["part int", *(f"`{name}` binary" for name in kinds)])

    def pack(self, part: np.ndarray, records: Arrays) -> pa.RecordBatch:
        """One row for each part that has records; their order within a part stays."""
        order = np.argsort(part, kind="stable")
        part = part[order]
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[: len(part)])
        columns = [pa.array(part[starts].astype(np.int32))]
        for name, kind in self.kinds.items():
            if name not in records:
                columns.append(pa.nulls(len(starts), pa.binary()))
                continue
            data = np.ascontiguousarray(records[name][order].astype(kind, copy=False))
            places = (np.append(starts, len(part)) * data.itemsize).astype(np.int32)
            buffers = [None, pa.py_buffer(places), pa.py_buffer(data)]
            columns.append(pa.Array.from_buffers(pa.binary(), len(starts), buffers))
        return pa.RecordBatch.from_arrays(columns, names=["part", *self.kinds])

    def unpack(self, rows: pa.Table) -> Arrays:
        """The records of all rows, field by field."""
        return {
            name: np.frombuffer(b"".join(b for b in rows[name].to_pylist() if b), kind)
            for name, kind in self.kinds.items()
        }


def part_count(scanned: DataFrame) -> int:
    """Parts for what a scan yields: a few for each of its partitions, so a part stays small as data grow."""
    return 4 * max(1, scanned.rdd.getNumPartitions())
