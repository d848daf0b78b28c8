"""Extraction: from the day's listings to the titles and people to look up.

The source service is asked one key at a time: the listed titles drive the
company and director lookups, which drive the history lookups.  Here every
per-key loop is a join over landed responses, and the key lists are
one-column DataFrames that are never collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions import dates
from reelmart.operators.skew import dealt_join
from reelmart.sources import raw as r
from reelmart.sources.storage import Warehouse, default_warehouse

DIRECTOR_JOB = "Director"


def seed_titles(raw: r.RawTables, run_date: dt.date) -> DataFrame:
    """Distinct non-null title ids of both listings on the run day."""
    ids = (raw.day(r.NOW_PLAYING, run_date).select("id")
           .unionByName(raw.day(r.UPCOMING, run_date).select("id")))
    return ids.where(F.col("id").isNotNull()).distinct()


def title_directors(credits: DataFrame) -> DataFrame:
    """(movie_id, director_id) from title credit responses; job exactly 'Director'."""
    crew = credits.select(F.col("id").alias("movie_id"), F.explode("crew").alias("c"))
    return (crew.where((F.col("c.job") == DIRECTOR_JOB) & F.col("c.id").isNotNull())
            .select("movie_id", F.col("c.id").alias("director_id")))


def person_directed(person_credits: DataFrame) -> DataFrame:
    """(director_id, movie_id) from person credit responses; job exactly 'Director'."""
    crew = person_credits.select(F.col("id").alias("director_id"), F.explode("crew").alias("c"))
    return (crew.where((F.col("c.job") == DIRECTOR_JOB) & F.col("c.id").isNotNull())
            .select("director_id", F.col("c.id").alias("movie_id")))


def seed_director_counts(raw: r.RawTables, run_date: dt.date) -> DataFrame:
    """Directors of the seed titles and how many seed titles each directs."""
    credits = raw.day(r.MOVIE_CREDITS, run_date).join(
        seed_titles(raw, run_date), "id", "left_semi")
    pairs = title_directors(credits).distinct()
    return pairs.groupBy("director_id").agg(F.count(F.lit(1)).alias("occurrences"))


def seed_director_titles(raw: r.RawTables, run_date: dt.date) -> DataFrame:
    """Distinct (movie_id, director_id) of the seed directors' titles, with how many seed titles each directs.

    The counts are one row per seed director; a busy director's titles are dealt
    over many tasks to meet them.
    """
    # Partitioned by title so that joins on the title can reuse it.
    directed = person_directed(raw.day(r.PERSON_CREDITS, run_date)).repartition("movie_id").distinct()
    return dealt_join(directed, seed_director_counts(raw, run_date), ["director_id"], F.col("movie_id"))


def director_bridge_frame(raw: r.RawTables, run_date: dt.date) -> DataFrame:
    """Title-to-director bridge of the run day, one copy per seed title directed.

    A director of k seed titles is looked up k times by the source, so each of
    their titles appears k times; the multiplicity is kept on purpose.
    """
    return (seed_director_titles(raw, run_date)
            .select("movie_id", "director_id",
                    F.explode(F.array_repeat(F.lit(0), F.col("occurrences").cast("int"))).alias("_copy"))
            .drop("_copy"))


def producer_history_frame(raw: r.RawTables, run_date: dt.date, years: int = 10) -> DataFrame:
    """(movie_id, producer_id) from the day's company result pages.

    Only pages 1..total_pages count; titles must be released on or after
    1 January of the year ``years - 1`` before the run year.
    """
    start = dt.date(run_date.year - (years - 1), 1, 1)
    pages = raw.day(r.COMPANY_RESULTS, run_date).where(
        (F.col("page") >= 1) & (F.col("page") <= F.col("total_pages")) & F.col("id").isNotNull())
    dated = pages.where(dates.strict_date(F.col("release_date")) >= F.lit(start))
    return dated.select(F.col("id").alias("movie_id"), "producer_id").distinct()


def history_ids_frame(raw: r.RawTables, run_date: dt.date) -> DataFrame:
    """Distinct titles of the producer histories and the director bridge."""
    producers = producer_history_frame(raw, run_date).select("movie_id")
    directors = director_bridge_frame(raw, run_date).select("movie_id")
    return producers.unionByName(directors).distinct()


def history_lookup_frame(raw: r.RawTables, run_date: dt.date) -> DataFrame:
    """History titles with whether their details landed on the run day."""
    landed = (raw.day(r.MOVIE_DETAILS, run_date).select(F.col("id").alias("movie_id"))
              .distinct().withColumn("found", F.lit(True)))
    return (history_ids_frame(raw, run_date).join(landed, "movie_id", "left")
            .select("movie_id", F.coalesce("found", F.lit(False)).alias("found")))


# ---------------------------------------------------------------- queries


def seed_movie_ids(spark: SparkSession, raw_root: str, run_date=None) -> DataFrame:
    """Distinct titles listed as now playing or upcoming on the run day."""
    raw = r.RawTables(spark, raw_root)
    return seed_titles(raw, raw.run_date(run_date))


def seed_director_ids(spark: SparkSession, raw_root: str, run_date=None) -> DataFrame:
    """Directors of the run day's listed titles with the number of those titles."""
    raw = r.RawTables(spark, raw_root)
    return seed_director_counts(raw, raw.run_date(run_date))


def director_bridge(spark: SparkSession, raw_root: str, run_date=None,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Every title the seed directors directed, once per seed title they direct.

    Writes the run day's ``movies_x_director_raw`` partition and returns it.
    """
    raw = r.RawTables(spark, raw_root)
    day = raw.run_date(run_date)
    wh = warehouse or default_warehouse(spark, raw_root)
    wh.replace_day("movies_x_director_raw", director_bridge_frame(raw, day), day)
    return (wh.raw("movies_x_director_raw").where(F.col("ingest_date") == F.lit(day))
            .select("movie_id", "director_id"))


def producer_history(spark: SparkSession, raw_root: str, run_date=None, years: int = 10) -> DataFrame:
    """Ten years of titles per run-day producer, from the landed result pages."""
    raw = r.RawTables(spark, raw_root)
    return producer_history_frame(raw, raw.run_date(run_date, r.COMPANY_RESULTS), years)


def history_movie_ids(spark: SparkSession, raw_root: str, run_date=None) -> DataFrame:
    """Titles whose details the run day needs: producer histories and the bridge."""
    raw = r.RawTables(spark, raw_root)
    return history_ids_frame(raw, raw.run_date(run_date))


def history_details_lookup(spark: SparkSession, raw_root: str, run_date=None,
                           warehouse: Warehouse | None = None) -> DataFrame:
    """Whether each history title's details landed on the run day.

    The found details go to the day's ``movies_details_raw`` partition and
    the rejected ids to the day's ``rejected_history_ids`` partition, so the
    two are reported apart.
    """
    raw = r.RawTables(spark, raw_root)
    day = raw.run_date(run_date)
    wh = warehouse or default_warehouse(spark, raw_root)
    # Stored once, as the two partitions below and the result all read it.
    wh.replace_day("history_lookups", history_lookup_frame(raw, day), day)
    lookup = wh.raw("history_lookups").where(F.col("ingest_date") == F.lit(day)).select("movie_id", "found")
    found = (raw.day(r.MOVIE_DETAILS, day).select(*r.DETAIL_FIELDS)
             .join(lookup.where("found").select(F.col("movie_id").alias("id")), "id", "left_semi"))
    wh.replace_day("movies_details_raw", found, day)
    wh.replace_day("rejected_history_ids", lookup.where(~F.col("found")).select("movie_id"), day)
    return lookup


def listing_first_pages(spark: SparkSession, raw_root: str, run_date=None,
                        max_pages: int | None = 1) -> DataFrame:
    """The run day's listing rows on pages up to ``max_pages`` (None reads all)."""
    raw = r.RawTables(spark, raw_root)
    day = raw.run_date(run_date)
    parts = []
    for name in (r.NOW_PLAYING, r.UPCOMING):
        rows = raw.day(name, day)
        if max_pages is not None:
            rows = rows.where(F.col("page") <= max_pages)
        parts.append(rows.select(F.lit(r.LISTING_NAMES[name]).alias("listing"), *r.LISTING_FIELDS))
    return parts[0].unionByName(parts[1])


def movie_crew(spark: SparkSession, raw_root: str) -> DataFrame:
    """One row per landed title credit: person and job, per day."""
    raw = r.RawTables(spark, raw_root)
    crew = raw.table(r.MOVIE_CREDITS).select(
        "ingest_date", F.col("id").alias("movie_id"), F.explode("crew").alias("c"))
    return (crew.where(F.col("c").isNotNull())
            .select("ingest_date", "movie_id", F.col("c.id").alias("person_id"),
                    F.col("c.name").alias("name"), F.col("c.department").alias("department"),
                    F.col("c.job").alias("job"))
            .distinct())


def person_filmography(spark: SparkSession, raw_root: str) -> DataFrame:
    """One row per landed person credit: title and job, per day."""
    raw = r.RawTables(spark, raw_root)
    crew = raw.table(r.PERSON_CREDITS).select(
        "ingest_date", F.col("id").alias("person_id"), F.explode("crew").alias("c"))
    return (crew.where(F.col("c").isNotNull())
            .select("ingest_date", "person_id", F.col("c.id").alias("movie_id"),
                    F.col("c.title").alias("title"), F.col("c.release_date").alias("release_date"),
                    F.col("c.department").alias("department"), F.col("c.job").alias("job"))
            .distinct())


def company_movie_results(spark: SparkSession, raw_root: str) -> DataFrame:
    """Clean company-to-title pairs per day with the first page showing each."""
    raw = r.RawTables(spark, raw_root)
    return clean_company_pairs(raw.table(r.COMPANY_RESULTS))


def clean_company_pairs(results: DataFrame) -> DataFrame:
    """In-range result rows as (day, company, title) with the first page showing the title."""
    pages = results.where((F.col("page") >= 1) & (F.col("page") <= F.col("total_pages"))
                          & F.col("id").isNotNull())
    return (pages.groupBy("ingest_date", "producer_id", F.col("id").alias("movie_id"))
            .agg(F.min("page").alias("first_page")))
