"""Versions of a table that share what they have in common.

The rows are stored in parts, one folder for each value of an expression (a day, say). A
version is a small manifest that names its folders, so a load writes only the parts that
it touches; the others stay where they are, and both versions name them. A manifest
appears under its name only when everything is in place: readers see a whole version or
none, and a failed load leaves the last one as it was. One writer works at a time.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PART = "part_value"
NONE = "none"


class PartVersions:
    """The versions of one table below ``root``, in parts by ``part`` (of a type with a plain text form)."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, part: Column):
        self.spark, self.root, self.schema, self.part = spark, root.rstrip("/"), schema, part
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def _names(self, folder: str) -> list[str]:
        path = self._path(f"{self.root}/{folder}")
        return sorted(s.getPath().getName() for s in self._fs.listStatus(path)) if self._fs.exists(path) else []

    def versions(self) -> list[str]:
        """Names of all whole versions, oldest first."""
        return [n for n in self._names("versions") if n.endswith(".json")]

    def _manifest(self, version: str) -> dict[str, Any]:
        source = self._fs.open(self._path(f"{self.root}/versions/{version}"))
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
        finally:
            source.close()

    def folders(self, version: str) -> dict[str, list[str]]:
        """The folders of each part of a version, relative to the table's root."""
        return self._manifest(version)["parts"]

    def note(self, version: str | None = None) -> dict[str, Any]:
        """What the writer noted with a version (default: the newest); empty if there is none."""
        names = self.versions()
        return self._manifest(version or names[-1])["note"] if names else {}

    def read(self, version: str | None = None, parts: Iterable[Any] | None = None) -> DataFrame:
        """All rows of a version (default: the newest), or those of the given parts."""
        names = self.versions()
        folders = self.folders(version or names[-1]) if names else {}
        wanted = folders if parts is None else {_text(p) for p in parts} & folders.keys()
        paths = [f"{self.root}/{f}" for part in sorted(wanted) for f in folders[part]]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def publish(self, rows: DataFrame, replaced: Iterable[Any] | None = None, note: dict[str, Any] | None = None) -> str:
        """Write ``rows`` as the next version's new content; returns the version's name.

        The parts in ``replaced`` consist of these rows alone; to any other part they are
        added, without touching what it has. Without ``replaced`` the version has no other rows.
        """
        names = self.versions()
        kept = self.folders(names[-1]) if names and replaced is not None else {}
        gone = {_text(p) for p in replaced or ()}
        parts = {part: list(folders) for part, folders in kept.items() if part not in gone}

        name = f"{time.time_ns() // 1_000_000:013d}-{uuid.uuid4().hex[:8]}"
        text = F.coalesce(self.part.cast("string"), F.lit(NONE))
        shaped = rows.select(*self.schema.fieldNames(), text.alias(_PART))
        shaped.hint("rebalance", _PART).write.partitionBy(_PART).parquet(f"{self.root}/data/{name}")
        for folder in self._names(f"data/{name}"):
            if folder.startswith(f"{_PART}="):
                parts.setdefault(folder.partition("=")[2], []).append(f"data/{name}/{folder}")
                self._made.add(f"data/{name}/{folder}")

        version = f"{name}.json"
        written, final = (self._path(f"{self.root}/versions/{n}") for n in (f".{name}", version))
        out = self._fs.create(written, False)
        out.write(bytearray(json.dumps({"note": note or {}, "parts": parts}).encode()))
        out.close()
        if not self._fs.rename(written, final):
            raise RuntimeError(f"could not publish {final}")
        self._made.add(f"versions/{version}")
        return version

    def unused(self, keep: int) -> tuple[list[str], list[str]]:
        """The versions before the newest ``keep`` ones, and the folders that only these name.

        The folders of a version that is just being written are in no manifest, so they
        are never among them.
        """
        if keep < 1:
            raise ValueError("at least one version must stay")
        names = self.versions()
        old, new = names[:-keep], names[-keep:]
        used = {f for n in new for folders in self.folders(n).values() for f in folders}
        named = {f for n in old for folders in self.folders(n).values() for f in folders}
        return old, sorted(named - used)

    def expire(self, keep: int) -> list[str]:
        """Remove the versions before the newest ``keep`` ones, as far as this object has published them.

        Versions and folders of earlier runs stay; ``unused`` names them. A version's
        manifest goes before its folders, so that nobody finds it half removed.
        """
        versions, folders = self.unused(keep)
        removed = [v for v in versions if f"versions/{v}" in self._made]
        left = {f for v in set(versions) - set(removed) for own in self.folders(v).values() for f in own}
        for path in [*(f"versions/{v}" for v in removed), *(f for f in folders if f in self._made - left)]:
            self._fs.delete(self._path(f"{self.root}/{path}"), True)
            self._made.discard(path)
        return removed


def _text(part: Any) -> str:
    return NONE if part is None else str(part)
