"""Validation reports over the landed raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions import dates
from reelmart.sources import raw as r

DATED_TABLES = [r.NOW_PLAYING, r.UPCOMING, r.MOVIE_DETAILS, r.COMPANY_RESULTS]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def release_date_quality(spark: SparkSession, raw_root: str) -> DataFrame:
    """Rows per table, day and release-date status (valid, empty, null, malformed)."""
    raw = r.RawTables(spark, raw_root)
    parts = []
    for name in DATED_TABLES:
        rows = raw.table(name)
        if name == r.COMPANY_RESULTS:
            rows = rows.where(F.col("id").isNotNull())
        parts.append(rows.select(F.lit(name).alias("table_name"), "ingest_date",
                                 dates.release_status(F.col("release_date")).alias("status")))
    return _union(parts).groupBy("table_name", "ingest_date", "status").agg(
        F.count(F.lit(1)).alias("row_count"))


def duplicate_rows_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per table and day: rows, distinct rows ignoring fetch time, and repeats."""
    raw = r.RawTables(spark, raw_root)
    parts = []
    for name in r.RAW_TABLES:
        table = raw.table(name)
        columns = [c for c in table.columns if c != "fetched_at"]
        copies = table.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
        parts.append(copies.groupBy("ingest_date").agg(
            F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(name).alias("table_name"), "ingest_date", "row_count", "distinct_rows"))
    return _union(parts).withColumn("repeated_rows", F.col("row_count") - F.col("distinct_rows"))


def late_rows_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per table and day: rows fetched on a later UTC day than their partition."""
    raw = r.RawTables(spark, raw_root)
    parts = []
    for name in r.RAW_TABLES:
        delay = F.datediff(dates.utc_day(F.col("fetched_at")), F.col("ingest_date"))
        parts.append(raw.table(name).select("ingest_date", delay.alias("delay"))
                     .groupBy("ingest_date").agg(
                         F.count(F.lit(1)).alias("row_count"),
                         F.count(F.when(F.col("delay") > 0, 1)).alias("late_rows"),
                         F.max(F.when(F.col("delay") > 0, F.col("delay"))).alias("max_delay"))
                     .select(F.lit(name).alias("table_name"), "ingest_date", "row_count", "late_rows",
                             F.coalesce("max_delay", F.lit(0)).cast("int").alias("max_delay_days")))
    return _union(parts)


def movie_version_conflicts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Titles landed in two or more versions on the same day."""
    raw = r.RawTables(spark, raw_root)
    # Partitioned by (day, title): the deduplication and the count share one shuffle.
    records = (raw.table(r.MOVIE_DETAILS).select("ingest_date", *r.DETAIL_FIELDS)
               .repartition("ingest_date", "id").distinct())
    return (records.groupBy("ingest_date", "id").agg(F.count(F.lit(1)).alias("versions"))
            .where(F.col("versions") >= 2))


def genre_name_changes(spark: SparkSession, raw_root: str) -> DataFrame:
    """Genres whose name differs between ingestion days, with the days of each name."""
    raw = r.RawTables(spark, raw_root)
    named = (raw.table(r.GENRE_LIST).groupBy("id", "name")
             .agg(F.min("ingest_date").alias("first_day"), F.max("ingest_date").alias("last_day"),
                  F.count_distinct("ingest_date").alias("days")))
    renamed = named.groupBy("id").agg(F.count(F.lit(1)).alias("names")).where(F.col("names") >= 2)
    return named.join(renamed.select("id"), "id", "left_semi")


def company_page_completeness(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per company and day: expected, landed, missing, repeated and extra result pages."""
    raw = r.RawTables(spark, raw_root)
    rows = raw.table(r.COMPANY_RESULTS)
    page_groups = rows.select("producer_id", "ingest_date", "page", "fetched_at").distinct()
    expected = rows.groupBy("producer_id", "ingest_date").agg(
        F.max("total_pages").alias("expected_pages"))
    per_page = page_groups.groupBy("producer_id", "ingest_date", "page").agg(
        F.count(F.lit(1)).alias("groups"))
    joined = per_page.join(expected, ["producer_id", "ingest_date"])
    in_range = (F.col("page") >= 1) & (F.col("page") <= F.col("expected_pages"))
    summary = joined.groupBy("producer_id", "ingest_date", "expected_pages").agg(
        F.count(F.when(in_range, 1)).alias("landed_pages"),
        F.sum(F.col("groups") - 1).alias("repeated_pages"),
        F.count(F.when(F.col("page") > F.col("expected_pages"), 1)).alias("extra_pages"))
    return summary.select(
        "producer_id", "ingest_date", F.col("expected_pages").cast("int"),
        F.col("landed_pages").cast("int"),
        (F.col("expected_pages") - F.col("landed_pages")).cast("int").alias("missing_pages"),
        F.col("repeated_pages").cast("bigint"), F.col("extra_pages").cast("int"))


def company_page_gaps(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per company, day and release year: titles that later days list and this day misses.

    Days are compared as short arrays per title, so no title is joined with other titles.
    """
    raw = r.RawTables(spark, raw_root)
    rows = raw.table(r.COMPANY_RESULTS)
    listed = rows.where("page between 1 and total_pages and id is not null").select(
        "producer_id", "id", "ingest_date", F.year(dates.strict_date(F.col("release_date"))).alias("release_year"))
    by_year = listed.groupBy("producer_id", "id", "release_year").agg(
        F.max("ingest_date").alias("last_day"), F.collect_set("ingest_date").alias("days"))
    titles = by_year.groupBy("producer_id", "id").agg(
        F.flatten(F.collect_list("days")).alias("days"), F.collect_list(F.struct("release_year", "last_day")).alias("years"))
    fetched = rows.groupBy("producer_id").agg(F.collect_set("ingest_date").alias("fetched"))
    missed = (titles.join(fetched, "producer_id")
              .select("producer_id", "id", F.array_except("fetched", "days").alias("absent"), F.inline("years"))
              .where("release_year is not null")
              .select("producer_id", "release_year", "last_day", F.explode("absent").alias("ingest_date"))
              .where("ingest_date < last_day"))
    key = ["producer_id", "ingest_date", "release_year"]
    counts = listed.groupBy(*key).agg(F.count_distinct("id").alias("listed_titles"))
    return (missed.groupBy(*key).agg(F.count(F.lit(1)).alias("missing_titles")).join(counts, key, "left")
            .select(*key, F.coalesce("listed_titles", F.lit(0)).alias("listed_titles"), "missing_titles"))
