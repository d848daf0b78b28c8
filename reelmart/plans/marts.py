"""The curated star schema: titles, producers, genres, directors and the fact.

Every builder reads only the run day's partitions of the raw tables (the
filter reaches the Parquet scan) and returns a DataFrame; writing the
curated tables is done by :mod:`reelmart.plans.warehouse`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions import dates, literals
from reelmart.operators.allocation import rounded_share
from reelmart.operators.merge import merge_with_flags
from reelmart.plans import extract
from reelmart.sources import raw as r
from reelmart.sources.storage import Warehouse, default_warehouse


def movies_frame(raw: r.RawTables, run_date: dt.date, today: dt.date | None = None) -> DataFrame:
    """Both listings of the run day merged into one row per joined pair.

    Whole-row deduplication within each listing keeps two versions of one id,
    and both versions take part in the outer join, as the listings promise
    nothing about uniqueness.
    """
    now = raw.day(r.NOW_PLAYING, run_date).select(*r.LISTING_FIELDS).distinct()
    upcoming = raw.day(r.UPCOMING, run_date).select(*r.LISTING_FIELDS).distinct()
    merged = merge_with_flags(now, upcoming, "id", r.LISTING_FIELDS, "is_now_playing", "is_upcoming")
    return merged.withColumns({
        "execution_date": F.lit(run_date),
        "created_at": F.lit(today or run_date),
    })


def producers_frame(raw: r.RawTables, run_date: dt.date) -> DataFrame:
    """Distinct (id, name) of companies credited on the run day's seed titles."""
    details = raw.day(r.MOVIE_DETAILS, run_date).select("id", "production_companies")
    seeded = (details.join(extract.seed_titles(raw, run_date), "id", "left_semi")
              .repartition("id").distinct())
    companies = seeded.select(F.explode(literals.companies(F.col("production_companies"))).alias("c"))
    return (companies.where(F.col("c.id").isNotNull())
            .select(F.col("c.id").alias("id"), F.col("c.name").alias("name")).distinct())


def genre_counts_frame(raw: r.RawTables, run_date: dt.date, years: int = 5) -> DataFrame:
    """Listed genres with the service's title totals over the last ``years`` years."""
    y = run_date.year
    listed = raw.day(r.GENRE_LIST, run_date).select("id", "name").distinct()
    totals = (raw.day(r.GENRE_TOTALS, run_date)
              .where((F.col("year") >= y - years + 1) & (F.col("year") <= y))
              .select("genre_id", "year", "total_results").distinct()
              .groupBy(F.col("genre_id").alias("id"))
              .agg(F.sum("total_results").alias("total")))
    return (listed.join(totals, "id", "left")
            .select("id", "name", F.coalesce("total", F.lit(0)).cast("bigint").alias("count")))


def directors_frame(raw: r.RawTables, run_date: dt.date, today: dt.date | None = None) -> DataFrame:
    """The run day's distinct person records, stamped with a creation date."""
    people = raw.day(r.PERSON_DETAILS, run_date).select(*r.PERSON_FIELDS).distinct()
    return people.withColumn("created_at", F.lit(today or run_date))


def fact_from(details: DataFrame, bridge: DataFrame, dedupe_bridge: bool = False,
              stored_by_title: bool = False) -> DataFrame:
    """Split each title's budget and revenue equally over producer x director rows.

    ``details`` holds the nine detail fields of one day; ``bridge`` holds
    (movie_id, director_id) pairs.  Each distinct detail record becomes one
    row per decoded company (titles whose list is null, empty or undecodable
    drop out), then a left join to the bridge gives producer x director rows
    (no director: one row with a null director).  The divisor of a title is
    its number of rows: companies x max(1, bridge rows).

    Plan shape: detail rows are hash-partitioned by id once, and the bridge
    by title; deduplication, the company explode and both per-title counts
    reuse those partitionings.  The counts are taken on each input before
    the join (a title's companies, a title's bridge rows) and multiplied per
    row afterwards, so the joined producer x director rows are never
    regrouped.  Inputs that are stored in buckets of the title
    (``stored_by_title``) need no partitioning at all.
    """
    records = details.select(*r.DETAIL_FIELDS)
    records = (records if stored_by_title else records.repartition("id")).distinct()
    per_title = Window.partitionBy("id")
    by_company = (records
                  .select(*[c for c in r.DETAIL_FIELDS if c != "production_companies"],
                          F.explode(literals.companies(F.col("production_companies"))).alias("c"))
                  .withColumn("producer_id", F.col("c.id")).drop("c")
                  .withColumn("_companies", F.count(F.lit(1)).over(per_title)))
    bridge = bridge.select("movie_id", "director_id")
    if dedupe_bridge:
        bridge = bridge.distinct()
    bridge = bridge.withColumn("_directors", F.count(F.lit(1)).over(Window.partitionBy("movie_id")))
    rows = (by_company.join(bridge, by_company["id"] == bridge["movie_id"], "left")
            .withColumn("_parts", F.col("_companies") * F.coalesce("_directors", F.lit(1))))
    budget, revenue = rounded_share("budget", "_parts"), rounded_share("revenue", "_parts")
    return rows.select(
        "budget", "genres", "id", "original_title", "production_countries", "revenue", "title",
        "producer_id", "director_id", budget.alias("budget_split"), revenue.alias("revenue_split"),
        (revenue - budget).alias("profit_split"),
        dates.strict_date(F.col("release_date")).alias("release_date"),
    )


def fact_frame(raw: r.RawTables, run_date: dt.date, dedupe_bridge: bool = False) -> DataFrame:
    """The run day's fact from its detail records and director bridge."""
    details = raw.day(r.MOVIE_DETAILS, run_date)
    bridge = extract.director_bridge_frame(raw, run_date)
    return fact_from(details, bridge, dedupe_bridge)


def shares_by(fact: DataFrame, key: str) -> DataFrame:
    """Distinct titles and summed shares per key (null keys excluded)."""
    return (fact.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count_distinct("id").alias("movies"),
                 F.sum("budget_split").alias("budget"),
                 F.sum("revenue_split").alias("revenue"),
                 F.sum("profit_split").alias("profit")))


# ---------------------------------------------------------------- queries
#
# The query functions below build a table for the run day, store it the way
# the warehouse keeps it (curated tables as a new committed version, raw
# layers as a replaced day partition) and return what was stored.  Pass a
# ``warehouse`` to choose where; the default lives under the shared folder.


def _stored(raw: r.RawTables, warehouse: Warehouse | None) -> Warehouse:
    return warehouse or default_warehouse(raw.spark, raw.root)


def build_movies(spark: SparkSession, raw_root: str, run_date=None, today=None,
                 warehouse: Warehouse | None = None) -> DataFrame:
    """Merged title table of the run day with listing flags and audit dates; replaces ``movies``."""
    raw = r.RawTables(spark, raw_root)
    movies = movies_frame(raw, raw.run_date(run_date), r.as_date(today))
    return spark.read.parquet(_stored(raw, warehouse).publish("movies", movies))


def build_producers(spark: SparkSession, raw_root: str, run_date=None,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Producer dimension: companies credited on the run day's listed titles.

    Writes the day's ``producers_details_raw`` partition and replaces
    ``producers_details``.
    """
    raw = r.RawTables(spark, raw_root)
    day = raw.run_date(run_date)
    wh = _stored(raw, warehouse)
    wh.replace_day("producers_details_raw", producers_frame(raw, day), day)
    day_rows = wh.raw("producers_details_raw").where(F.col("ingest_date") == F.lit(day)).select("id", "name")
    return spark.read.parquet(wh.publish("producers_details", day_rows))


def build_genres(spark: SparkSession, raw_root: str, run_date=None,
                 warehouse: Warehouse | None = None) -> DataFrame:
    """Genre dimension with five-year title totals.

    Writes the day's ``genres_with_counts_raw`` partition and replaces
    ``genres_with_counts``.
    """
    raw = r.RawTables(spark, raw_root)
    day = raw.run_date(run_date, r.GENRE_LIST)
    wh = _stored(raw, warehouse)
    wh.replace_day("genres_with_counts_raw", genre_counts_frame(raw, day), day)
    day_rows = (wh.raw("genres_with_counts_raw").where(F.col("ingest_date") == F.lit(day))
                .select("id", "name", "count"))
    return spark.read.parquet(wh.publish("genres_with_counts", day_rows))


def build_directors(spark: SparkSession, raw_root: str, run_date=None, today=None,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Director dimension: distinct person records of the run day; replaces ``director_details``."""
    raw = r.RawTables(spark, raw_root)
    people = directors_frame(raw, raw.run_date(run_date, r.PERSON_DETAILS), r.as_date(today))
    return spark.read.parquet(_stored(raw, warehouse).publish("director_details", people))


def build_fact(spark: SparkSession, raw_root: str, run_date=None,
               warehouse: Warehouse | None = None) -> DataFrame:
    """Fact table of the run day, amounts split over producer x director rows; replaces ``movies_details``."""
    raw = r.RawTables(spark, raw_root)
    fact = fact_frame(raw, raw.run_date(run_date))
    return spark.read.parquet(_stored(raw, warehouse).publish("movies_details", fact))


def fact_by_title(spark: SparkSession, raw_root: str, run_date=None, warehouse: Warehouse | None = None) -> DataFrame:
    """The run day's fact from details and bridge that are stored by title.

    Writes both day partitions in as many buckets of the title id as shuffles have
    partitions.  The fact, and any later join on the title, then reads them bucket
    by bucket and shuffles nothing.
    """
    raw = r.RawTables(spark, raw_root)
    day, wh = raw.run_date(run_date), _stored(raw, warehouse)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    inputs = {"details": (raw.day(r.MOVIE_DETAILS, day), "id"), "bridge": (extract.director_bridge_frame(raw, day), "movie_id")}
    stored = {}
    for name, (rows, title) in inputs.items():
        table = f"{name}_by_title_{buckets}"
        wh.replace_day(table, rows, day, title, buckets)
        stored[name] = spark.table(wh.raw_table_name(table)).where(F.col("ingest_date") == F.lit(day))
    return fact_from(stored["details"], stored["bridge"], stored_by_title=True)


def build_fact_distinct_bridge(spark: SparkSession, raw_root: str, run_date=None) -> DataFrame:
    """Fact variant weighting every director once (bridge deduplicated)."""
    raw = r.RawTables(spark, raw_root)
    return fact_frame(raw, raw.run_date(run_date), dedupe_bridge=True)


def director_shares(spark: SparkSession, raw_root: str, run_date=None) -> DataFrame:
    """Budget, revenue and profit of the run day's fact per director (bridge repeats included)."""
    raw = r.RawTables(spark, raw_root)
    return shares_by(fact_frame(raw, raw.run_date(run_date)), "director_id")


def producer_shares(spark: SparkSession, raw_root: str, run_date=None) -> DataFrame:
    """Budget, revenue and profit of the run day's fact per producer."""
    raw = r.RawTables(spark, raw_root)
    return shares_by(fact_frame(raw, raw.run_date(run_date)), "producer_id")
