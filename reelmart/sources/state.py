"""Tables kept by merging landed days into them, one complete version at a time."""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmart.sources.storage import _hadoop_path, committed, list_dirs


class DayState:
    """A table and the days merged into it, stored as versions under one folder.

    A merge writes a new version beside the last one.  It counts once its list of
    days is written, which comes last, so a merge that stops halfway leaves the
    last version in place and is simply done again.  Versions that later merges
    of the same run replace are removed; those of earlier runs stay for readers
    that still hold them.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self._written: list[str] = []

    def _version(self) -> str | None:
        for name in reversed(list_dirs(self.spark, self.root)):
            if name.startswith("v-") and committed(self.spark, f"{self.root}/{name}/days"):
                return f"{self.root}/{name}"
        return None

    def rows(self) -> DataFrame:
        """The newest complete version; empty before the first merge."""
        version = self._version()
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{version}/rows")

    def days(self) -> dict[dt.date, str]:
        """Merged days with the digest of the input that was merged."""
        version = self._version()
        if version is None:
            return {}
        return dict(map(tuple, self.spark.read.schema("day date, digest string").parquet(f"{version}/days").collect()))

    def replace(self, rows: DataFrame, days: dict[dt.date, str]) -> None:
        """Store ``rows``, which may read the last version, as the next one."""
        version = f"{self.root}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(f"{version}/rows")
        merged = self.spark.createDataFrame(sorted(days.items()), "day date, digest string")
        merged.coalesce(1).write.parquet(f"{version}/days")
        while self._written:
            fs, path = _hadoop_path(self.spark, self._written.pop())
            fs.delete(path, True)
        self._written.append(version)

    def merge(self, landed: dict[dt.date, str], merged: Callable[[DataFrame, list[dt.date]], DataFrame],
              replaces: bool) -> list[dt.date]:
        """Merge the landed days that are missing or were landed anew; returns them.

        ``merged(rows, days)`` gives the table after merging ``days``.  A table
        whose merge can't take a day back (``replaces`` false) starts again from
        all days when a merged one was landed anew.
        """
        known = self.days()
        todo = [day for day, digest in landed.items() if known.get(day) != digest]
        if not todo and known.keys() <= landed.keys():
            return []
        rows = self.rows()
        if known.keys() - landed.keys() or (not replaces and any(day in known for day in todo)):
            rows, todo = self.spark.createDataFrame([], self.schema), list(landed)
        self.replace(merged(rows, todo), landed)
        return todo
