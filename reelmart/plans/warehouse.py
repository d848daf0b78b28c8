"""Warehouse jobs: land raw days, rebuild the curated tables, expire and export.

Each job takes the folder of landed raw tables and writes under a warehouse
folder.  Jobs called with only the raw folder use a warehouse under the
session's shared folder (``spark.checkpoint.dir``), so every executor can
read what the others wrote.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelmart.functions import dates, literals
from reelmart.plans import extract, marts
from reelmart.session import fresh_dir, job_dir
from reelmart.sources import raw as r
from reelmart.sources.digests import FACT_SOURCES, day_digests
from reelmart.sources.storage import Warehouse, committed, default_warehouse, row_counts

# Raw tables of the warehouse, as the daily extraction writes them.
RAW_LAYER = {
    "now_playing_raw": "listing rows of the day",
    "upcoming_movies_raw": "listing rows of the day",
    "producers_details_raw": "companies credited on the day's listed titles",
    "director_details_raw": "person records of the day's directors, once per listed title",
    "movies_x_director_raw": "title to director bridge",
    "genres_with_counts_raw": "listed genres with five-year totals",
    "movies_details_raw": "detail records of the day's history titles",
}
# Curated tables, rebuilt whole for each run day.
CURATED_LAYER = ["movies", "producers_details", "genres_with_counts", "director_details", "movies_details"]


def raw_day_frames(raw: r.RawTables, run_date: dt.date, pages: int | None = None) -> dict[str, DataFrame]:
    """The seven raw partitions of one day, derived from the landed responses.

    ``pages`` limits the listings to their first pages; by default all are kept.
    """
    listed = F.lit(True) if pages is None else F.col("page") <= pages
    directors = extract.seed_director_counts(raw, run_date)
    history = extract.history_ids_frame(raw, run_date)
    listing = {name: raw.day(name, run_date).where(listed).select(*r.LISTING_FIELDS)
               for name in (r.NOW_PLAYING, r.UPCOMING)}
    return {
        "now_playing_raw": listing[r.NOW_PLAYING],
        "upcoming_movies_raw": listing[r.UPCOMING],
        "producers_details_raw": marts.producers_frame(raw, run_date),
        "director_details_raw": (raw.day(r.PERSON_DETAILS, run_date).select(*r.PERSON_FIELDS)
                                 .join(directors.select(F.col("director_id").alias("id")), "id", "left_semi")),
        "movies_x_director_raw": extract.director_bridge_frame(raw, run_date),
        "genres_with_counts_raw": marts.genre_counts_frame(raw, run_date),
        "movies_details_raw": (raw.day(r.MOVIE_DETAILS, run_date).select(*r.DETAIL_FIELDS)
                               .join(history.select(F.col("movie_id").alias("id")), "id", "left_semi")),
    }


def create_warehouse_tables(spark: SparkSession, raw_root: str, warehouse: Warehouse | None = None,
                            run_date=None) -> list[str]:
    """Create the seven day-partitioned raw tables (curated tables are versioned folders)."""
    raw = r.RawTables(spark, raw_root)
    warehouse = warehouse or default_warehouse(spark, raw_root)
    frames = raw_day_frames(raw, raw.run_date(run_date))
    return [warehouse.create_raw(name, df) for name, df in frames.items()]


def extract_raw_day(spark: SparkSession, raw_root: str, run_date=None,
                    warehouse: Warehouse | None = None, pages: int | None = None) -> DataFrame:
    """Write the seven raw partitions of the run day; report their row counts."""
    raw = r.RawTables(spark, raw_root)
    day = raw.run_date(run_date)
    warehouse = warehouse or default_warehouse(spark, raw_root)
    frames = raw_day_frames(raw, day, pages)
    for name, df in frames.items():
        warehouse.replace_day(name, df, day)
    written = {name: warehouse.raw(name).where(F.col("ingest_date") == F.lit(day)) for name in frames}
    return row_counts(written)


def curated_frames(raw: r.RawTables, run_date: dt.date, today: dt.date | None = None) -> dict[str, DataFrame]:
    """The five curated tables of one run day, by table name."""
    return {
        "movies": marts.movies_frame(raw, run_date, today),
        "producers_details": marts.producers_frame(raw, run_date),
        "genres_with_counts": marts.genre_counts_frame(raw, run_date),
        "director_details": marts.directors_frame(raw, run_date, today),
        "movies_details": marts.fact_frame(raw, run_date),
    }


def refresh_warehouse(spark: SparkSession, raw_root: str, run_date=None, today=None,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Rebuild the five curated tables for the run day; report rows written per table."""
    raw = r.RawTables(spark, raw_root)
    day = raw.run_date(run_date)
    warehouse = warehouse or default_warehouse(spark, raw_root)
    published = {}
    for name, df in curated_frames(raw, day, r.as_date(today)).items():
        published[name] = spark.read.parquet(warehouse.publish(name, df))
    return row_counts(published)


def load_raw_day(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    """Land every day of the details table in date order, reload the last day, read back.

    Each load replaces exactly its own day partition, so the reload of the
    last day (as a restart would do) leaves one copy of every landed row.
    """
    raw = r.RawTables(spark, raw_root)
    source = raw.table(r.MOVIE_DETAILS)
    warehouse = Warehouse(spark, target or fresh_dir(spark, "load_raw_day"))
    days = sorted(row[0] for row in source.select("ingest_date").distinct().collect())
    for day in days + days[-1:]:
        warehouse.replace_day(r.MOVIE_DETAILS, source.where(F.col("ingest_date") == F.lit(day)), day)
    return warehouse.raw(r.MOVIE_DETAILS).select(*source.columns)


def expire_raw_partitions(spark: SparkSession, raw_root: str, today=None, keep_days: int = 7,
                          target: str | None = None) -> DataFrame:
    """Land the nine raw tables by day, drop days older than ``keep_days``, report what is kept."""
    raw = r.RawTables(spark, raw_root)
    warehouse = Warehouse(spark, target or fresh_dir(spark, "expire_raw_partitions"))
    as_of = r.as_date(today) or raw.latest_day(*r.RAW_TABLES)
    keep_from = as_of - dt.timedelta(days=keep_days)
    for name in r.RAW_TABLES:
        warehouse.replace_days(name, raw.table(name))
        warehouse.expire_before(name, keep_from)
    kept = [warehouse.raw(name).groupBy("ingest_date").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "ingest_date", "row_count")
            for name in r.RAW_TABLES]
    out = kept[0]
    for part in kept[1:]:
        out = out.unionByName(part)
    return out


def backfilled_facts(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    """The fact of every landed day with a ``run_date`` column, building days not yet written.

    Each day is written to a folder named after the day and a digest of its
    source rows; a day counts as done once that write committed.  A stopped
    backfill resumes where it left off, and a day whose source was reloaded
    with other rows is built again.
    """
    raw = r.RawTables(spark, raw_root)
    key = hashlib.sha1(raw.root.encode()).hexdigest()[:12]
    target = (target or job_dir(spark, "backfill_fact", key)).rstrip("/")
    paths = {day: f"{target}/run_date={day.isoformat()}/source={digest}" for day, digest in day_digests(raw, FACT_SOURCES, r.MOVIE_DETAILS).items()}
    for day, path in paths.items():
        if not committed(spark, path):
            marts.fact_frame(raw, day).write.mode("overwrite").parquet(path)
    schema = marts.fact_frame(raw, next(iter(paths))).schema
    facts = spark.read.schema(schema).option("basePath", target).parquet(*paths.values())
    return facts.withColumn("run_date", F.col("run_date").cast("date")).drop("source")


def backfill_fact_days(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    """Build the fact for every landed day, skipping days already written; report daily totals.

    A day without facts has a row too, with counts of zero and null sums.
    """
    facts = backfilled_facts(spark, raw_root, target)
    days = r.RawTables(spark, raw_root).table(r.MOVIE_DETAILS).select(F.col("ingest_date").alias("run_date")).distinct()
    totals = facts.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.count_distinct("id").alias("movies"),
        F.sum("budget_split").alias("budget"), F.sum("revenue_split").alias("revenue"),
        F.sum("profit_split").alias("profit"))
    return days.join(totals, "run_date", "left").na.fill(0, ["fact_rows", "movies"])


def producer_share_changes(spark: SparkSession, raw_root: str, target: str | None = None) -> DataFrame:
    """Each producer's daily shares next to its previous landed day's, from the backfilled facts.

    A producer's days form one small window (one row per day after the
    aggregation), so even the busiest company is a short ordered list.
    """
    facts = backfilled_facts(spark, raw_root, target).where(F.col("producer_id").isNotNull())
    daily = facts.groupBy("producer_id", "run_date").agg(
        F.count_distinct("id").alias("movies"), F.sum("budget_split").alias("budget"),
        F.sum("revenue_split").alias("revenue"), F.sum("profit_split").alias("profit"))
    by_day = Window.partitionBy("producer_id").orderBy("run_date")
    out = daily.withColumn("previous_run_date", F.lag("run_date").over(by_day))
    for measure in ("movies", "budget", "revenue", "profit"):
        out = out.withColumn(f"{measure}_change", F.col(measure) - F.lag(measure).over(by_day))
    return out


def bad_date_titles(details: DataFrame) -> DataFrame:
    """Per day, the titles that would reach the fact with a malformed release date.

    Titles without a decoded company never reach it, so they make no day bad.
    """
    text = F.col("release_date")
    bad = text.isNotNull() & dates.strict_date(text).isNull()
    credited = F.size(literals.companies(F.col("production_companies"))) > 0
    return details.groupBy(F.col("ingest_date").alias("run_date")).agg(
        F.count_distinct(F.when(bad, F.when(credited, F.col("id")))).alias("bad_titles"))


def strict_fact_load(spark: SparkSession, raw_root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load each landed day's fact in turn, refusing days with a malformed release date.

    A day is checked before the table is touched, so a refused day leaves the
    last good fact in place.  Reports one row per day: whether it was loaded,
    its bad titles, and the day and size of the table afterwards.
    """
    raw = r.RawTables(spark, raw_root)
    warehouse = warehouse or default_warehouse(spark, raw_root)
    report, table_date, table_rows = [], None, 0
    for day, bad in sorted(tuple(row) for row in bad_date_titles(raw.table(r.MOVIE_DETAILS)).collect()):
        if not bad:
            path = warehouse.publish("movies_details_strict", marts.fact_frame(raw, day))
            table_date, table_rows = day, spark.read.parquet(path).count()
        report.append((day, not bad, bad, table_date, table_rows))
    return spark.createDataFrame(
        report, "run_date date, loaded boolean, bad_titles bigint, table_date date, table_rows bigint")


def daily_frames(raw: r.RawTables, run_date: dt.date) -> dict[str, DataFrame]:
    """The seven raw tables of a daily run: the day's rows as landed, and what is derived from them."""
    landed = {name: raw.day(name, run_date).select(*r.LISTING_FIELDS) for name in (r.NOW_PLAYING, r.UPCOMING)}
    return landed | {
        "producers_details_raw": marts.producers_frame(raw, run_date),
        "genres_with_counts_raw": marts.genre_counts_frame(raw, run_date),
        "movies_x_director_raw": extract.director_bridge_frame(raw, run_date),
        "director_details_raw": raw.day(r.PERSON_DETAILS, run_date).select(*r.PERSON_FIELDS),
        "movies_details_raw": raw.day(r.MOVIE_DETAILS, run_date).select(*r.DETAIL_FIELDS),
    }


def daily_warehouse_run(spark: SparkSession, raw_root: str, run_date=None, schema: str = "film_warehouse") -> DataFrame:
    """Rebuild all twelve warehouse tables for one day; report the columns and rows of each.

    Tables are read by name, as ``<schema>.<table>``.  A run writes all of them
    to a new folder and switches the names only when everything is written, so
    a name always gives the newest complete rebuild.
    """
    raw = r.RawTables(spark, raw_root)
    day = raw.run_date(run_date)
    build = Warehouse(spark, fresh_dir(spark, "daily_warehouse"))
    sources = {}
    for name, df in daily_frames(raw, day).items():
        build.replace_day(name, df, day)
        sources[name] = build.raw_table_name(name)
    for name, df in curated_frames(raw, day).items():
        sources[name] = f"parquet.`{build.publish(name, df)}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    for name, source in sources.items():
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS SELECT * FROM {source}")
    tables = {name: spark.table(f"{schema}.{name}") for name in sources}
    columns = spark.createDataFrame([(name, df.columns) for name, df in tables.items()],
                                    "table_name string, columns array<string>")
    return columns.join(row_counts(tables), "table_name")


# Options that make the flat files round-trip: nulls are written as \N so
# they stay apart from empty strings, surrounding spaces are kept and values
# may span lines.
_CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true", "encoding": "UTF-8", "dateFormat": "yyyy-MM-dd",
}

FLAT_MOVIES_SCHEMA = T.StructType([
    T.StructField("genre_ids", T.StringType()), T.StructField("id", T.LongType()),
    T.StructField("original_language", T.StringType()), T.StructField("original_title", T.StringType()),
    T.StructField("popularity", T.DoubleType()), T.StructField("release_date", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()), T.StructField("is_now_playing", T.BooleanType()),
    T.StructField("is_upcoming", T.BooleanType()), T.StructField("execution_date", T.DateType()),
    T.StructField("created_at", T.DateType()),
])


def export_movies_flat(spark: SparkSession, raw_root: str, run_date=None, out_dir: str | None = None) -> DataFrame:
    """Write the run day's merged title table as CSV (lists as JSON text) and read it back."""
    raw = r.RawTables(spark, raw_root)
    key = hashlib.sha1(raw.root.encode()).hexdigest()[:12]
    out_dir = out_dir or job_dir(spark, "exports", "movies_flat", key)
    movies = marts.movies_frame(raw, raw.run_date(run_date))
    flat = movies.withColumn("genre_ids", F.to_json("genre_ids"))
    flat.write.mode("overwrite").options(**_CSV_OPTIONS).csv(out_dir)
    return spark.read.schema(FLAT_MOVIES_SCHEMA).options(**_CSV_OPTIONS).csv(out_dir)
