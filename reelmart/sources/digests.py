"""Digests of landed days, by which jobs tell finished work from work to do."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from reelmart.session import job_dir
from reelmart.sources import raw as r
from reelmart.sources.storage import committed, file_stamp

# Tables that a day's fact is built from.
FACT_SOURCES = [r.NOW_PLAYING, r.UPCOMING, r.MOVIE_DETAILS, r.MOVIE_CREDITS, r.PERSON_CREDITS]


def table_digests(raw: r.RawTables, name: str) -> dict[dt.date, str]:
    """Per landed day of a table, a digest of its rows in any order.

    The rows are read once per state of the table's files: digests are kept
    under the files' names, sizes and times, and looked up while these stay.
    """
    spark = raw.spark
    path = job_dir(spark, "digests", name, file_stamp(spark, raw.path(name)))
    if not committed(spark, path):
        table = raw.table(name)
        days = table.groupBy("ingest_date").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.xxhash64(*table.columns).cast("decimal(20,0)")).cast("string").alias("total"))
        days.coalesce(1).write.mode("overwrite").parquet(path)
    rows = spark.read.schema("ingest_date date, rows long, total string").parquet(path).collect()
    return {row["ingest_date"]: f"{row['rows']}:{row['total']}" for row in rows}


def day_digests(raw: r.RawTables, names: list[str], days_of: str | None = None) -> dict[dt.date, str]:
    """Per landed day, in date order, a digest of that day's rows in all the tables.

    The days are those of the table ``days_of``, by default those of any table.
    """
    found = {name: table_digests(raw, name) for name in names}
    days = found[days_of] if days_of else set().union(*found.values())
    return {day: hashlib.sha1("|".join(f"{name}:{found[name].get(day)}" for name in names).encode()).hexdigest()[:16]
            for day in sorted(days)}
