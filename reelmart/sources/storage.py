"""Warehouse storage: day-partitioned raw tables and versioned curated snapshots.

Raw tables are session-catalog Parquet tables partitioned by ``ingest_date``
at a fixed location.  A day is always written with a static-partition
``INSERT OVERWRITE``, so reloading a day replaces exactly that day (an
empty batch leaves it empty) and never appends a second copy.

Curated tables are rebuilt whole.  Each rebuild is written to a new
version folder; readers take the newest version whose write committed
(its ``_SUCCESS`` marker exists), so a failed rebuild leaves the previous
version readable and a rerun produces an identical new version.  Earlier
versions stay in place for readers that still hold them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.session import job_dir

SUCCESS_MARKER = "_SUCCESS"


def _hadoop_path(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its success marker exists)."""
    fs, p = _hadoop_path(spark, path.rstrip("/") + "/" + SUCCESS_MARKER)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (none when it does not exist)."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def file_stamp(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of a table's files, down to two levels of partition folders."""
    found = []
    for depth in range(4):
        fs, pattern = _hadoop_path(spark, path.rstrip("/") + "/*" * depth)
        # One call returns all entries as text; reading a file changes its access time only.
        found.append(re.sub(r"access_time=\d+", "", spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(fs.globStatus(pattern))))
    return hashlib.sha1("".join(found).encode()).hexdigest()


def _sql_type(data_type) -> str:
    return data_type.simpleString()


class Warehouse:
    """Raw and curated tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._prefix = "wh_" + hashlib.sha1(self.root.encode()).hexdigest()[:10]

    # ------------------------------------------------------------ raw tables

    def raw_path(self, name: str) -> str:
        return f"{self.root}/raw/{name}"

    def raw_table_name(self, name: str) -> str:
        return f"{self._prefix}_{name}"

    def create_raw(self, name: str, schema_of: DataFrame, by: str | None = None, buckets: int = 0) -> str:
        """Create the day-partitioned table ``name`` with the columns of ``schema_of``.

        With ``by``, each day is stored in ``buckets`` buckets of that column, and
        joins and groupings by it read them as they lie, without a shuffle.
        """
        table = self.raw_table_name(name)
        columns = ", ".join(f"`{f.name}` {_sql_type(f.dataType)}"
                            for f in schema_of.schema.fields if f.name != "ingest_date")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns}, ingest_date DATE) USING parquet "
            f"PARTITIONED BY (ingest_date) {f'CLUSTERED BY ({by}) INTO {buckets} BUCKETS' if by else ''} "
            f"LOCATION '{self.raw_path(name)}'")
        return table

    def replace_day(self, name: str, batch: DataFrame, day: dt.date, by: str | None = None, buckets: int = 0) -> None:
        """Make the day partition of ``name`` hold exactly ``batch`` (its other columns)."""
        table = self.create_raw(name, batch, by, buckets)
        if by:
            batch = batch.repartition(buckets, by)  # one file per bucket
        columns = [f.name for f in self.spark.table(table).schema.fields if f.name != "ingest_date"]
        view = f"{table}_batch_{uuid.uuid4().hex[:8]}"
        batch.select(*columns).createOrReplaceTempView(view)
        try:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (ingest_date = DATE'{day.isoformat()}') "
                f"SELECT {', '.join(f'`{c}`' for c in columns)} FROM {view}")
        finally:
            self.spark.catalog.dropTempView(view)

    def append_day(self, name: str, batch: DataFrame, day: dt.date) -> None:
        """Append ``batch`` to the day partition of ``name`` (a retried append lands twice)."""
        table = self.create_raw(name, batch)
        columns = [f.name for f in self.spark.table(table).schema.fields if f.name != "ingest_date"]
        view = f"{table}_append_{uuid.uuid4().hex[:8]}"
        batch.select(*columns).createOrReplaceTempView(view)
        try:
            self.spark.sql(
                f"INSERT INTO TABLE {table} PARTITION (ingest_date = DATE'{day.isoformat()}') "
                f"SELECT {', '.join(f'`{c}`' for c in columns)} FROM {view}")
        finally:
            self.spark.catalog.dropTempView(view)

    def replace_days(self, name: str, rows: DataFrame) -> None:
        """Replace every day partition that ``rows`` holds (dynamic partitions)."""
        table = self.create_raw(name, rows)
        columns = [f.name for f in self.spark.table(table).schema.fields]
        view = f"{table}_rows_{uuid.uuid4().hex[:8]}"
        rows.select(*columns).createOrReplaceTempView(view)
        previous = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            self.spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION (ingest_date) "
                f"SELECT {', '.join(f'`{c}`' for c in columns)} FROM {view}")
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
            self.spark.catalog.dropTempView(view)

    def raw(self, name: str) -> DataFrame:
        """The stored table; its catalog schema also reads a table whose days are all empty."""
        table = self.raw_table_name(name)
        reader = self.spark.read
        if self.spark.catalog.tableExists(table):
            reader = reader.schema(self.spark.table(table).schema)
        return reader.parquet(self.raw_path(name))

    def raw_days(self, name: str) -> list[dt.date]:
        """Day partitions present in storage (one value per day), whichever session wrote them."""
        if not list_dirs(self.spark, self.raw_path(name)):
            return []
        rows = self.raw(name).select("ingest_date").distinct().collect()
        return sorted(row[0] for row in rows)

    def expire_before(self, name: str, keep_from: dt.date) -> list[dt.date]:
        """Empty every day partition older than ``keep_from``; returns the days removed."""
        table = self.raw_table_name(name)
        expired = [d for d in self.raw_days(name) if d < keep_from]
        schema = self.spark.table(table).schema
        empty = self.spark.createDataFrame([], schema)
        for day in expired:
            self.replace_day(name, empty, day)
        return expired

    # -------------------------------------------------------- curated tables

    def curated_path(self, name: str) -> str:
        return f"{self.root}/curated/{name}"

    def publish(self, name: str, df: DataFrame, *partition_by: str) -> str:
        """Write a new version of curated table ``name``; returns its folder."""
        version = f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.curated_path(name)}/{version}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return path

    def current_version(self, name: str) -> str | None:
        for version in reversed(list_dirs(self.spark, self.curated_path(name))):
            path = f"{self.curated_path(name)}/{version}"
            if version.startswith("v-") and committed(self.spark, path):
                return path
        return None

    def curated(self, name: str) -> DataFrame:
        path = self.current_version(name)
        if path is None:
            raise FileNotFoundError(f"no committed version of {name} under {self.curated_path(name)}")
        return self.spark.read.parquet(path)


def default_warehouse(spark: SparkSession, raw_root: str) -> Warehouse:
    """The warehouse kept for one raw folder under the session's shared folder."""
    key = hashlib.sha1(raw_root.rstrip("/").encode()).hexdigest()[:12]
    return Warehouse(spark, job_dir(spark, "warehouse", key))


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per frame, counted by Spark."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in frames.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
