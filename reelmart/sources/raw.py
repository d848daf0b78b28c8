"""The nine landed raw tables and their day partitions.

A raw table is stored as ``<root>/<name>.parquet`` (a file or a folder of
files, optionally partitioned by ``ingest_date``).  Every job reads through
:class:`RawTables` so that the day filter and the column list reach the
Parquet scan (partition / row-group pruning and column pruning).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Field lists of the landed records, in the order the curated tables use.
LISTING_FIELDS = [
    "genre_ids", "id", "original_language", "original_title", "popularity",
    "release_date", "title", "vote_average", "vote_count",
]
DETAIL_FIELDS = [
    "budget", "genres", "id", "original_title", "production_companies",
    "production_countries", "release_date", "revenue", "title",
]
PERSON_FIELDS = [
    "adult", "also_known_as", "biography", "birthday", "deathday", "gender",
    "homepage", "id", "imdb_id", "known_for_department", "name",
    "place_of_birth", "popularity", "profile_path",
]

NOW_PLAYING = "now_playing_raw"
UPCOMING = "upcoming_movies_raw"
MOVIE_DETAILS = "movie_details_raw"
MOVIE_CREDITS = "movie_credits_raw"
PERSON_DETAILS = "person_details_raw"
PERSON_CREDITS = "person_credits_raw"
COMPANY_RESULTS = "company_results_raw"
GENRE_LIST = "genre_list_raw"
GENRE_TOTALS = "genre_year_totals_raw"
# Archived responses as received; not part of the daily tables below.
API_RESPONSES = "api_responses_raw"

RAW_TABLES = [
    NOW_PLAYING, UPCOMING, MOVIE_DETAILS, MOVIE_CREDITS, PERSON_DETAILS,
    PERSON_CREDITS, COMPANY_RESULTS, GENRE_LIST, GENRE_TOTALS,
]

_LISTING_DDL = (
    "id BIGINT, ingest_date DATE, page INT, genre_ids ARRAY<BIGINT>, original_language STRING, "
    "original_title STRING, popularity DOUBLE, release_date STRING, title STRING, "
    "vote_average DOUBLE, vote_count BIGINT, adult BOOLEAN, video BOOLEAN, overview STRING, "
    "poster_path STRING, backdrop_path STRING, fetched_at TIMESTAMP")

# Declared schemas of the landed tables: reads bind columns by name, skip
# schema inference and ignore fields a newer landing may add.
SCHEMAS = {
    NOW_PLAYING: _LISTING_DDL,
    UPCOMING: _LISTING_DDL,
    MOVIE_DETAILS: (
        "id BIGINT, ingest_date DATE, budget BIGINT, genres STRING, original_title STRING, "
        "production_companies STRING, production_countries STRING, release_date STRING, "
        "revenue BIGINT, title STRING, fetched_at TIMESTAMP"),
    MOVIE_CREDITS: (
        "id BIGINT, ingest_date DATE, crew ARRAY<STRUCT<id: BIGINT, name: STRING, "
        "department: STRING, job: STRING>>, fetched_at TIMESTAMP"),
    PERSON_DETAILS: (
        "id BIGINT, ingest_date DATE, adult BOOLEAN, also_known_as ARRAY<STRING>, biography STRING, "
        "birthday STRING, deathday STRING, gender BIGINT, homepage STRING, imdb_id STRING, "
        "known_for_department STRING, name STRING, place_of_birth STRING, popularity DOUBLE, "
        "profile_path STRING, fetched_at TIMESTAMP"),
    PERSON_CREDITS: (
        "id BIGINT, ingest_date DATE, crew ARRAY<STRUCT<id: BIGINT, title: STRING, "
        "release_date: STRING, department: STRING, job: STRING>>, fetched_at TIMESTAMP"),
    COMPANY_RESULTS: (
        "producer_id BIGINT, ingest_date DATE, page INT, total_pages INT, total_results BIGINT, "
        "position INT, id BIGINT, title STRING, original_language STRING, release_date STRING, "
        "popularity DOUBLE, vote_count BIGINT, vote_average DOUBLE, genre_ids ARRAY<BIGINT>, "
        "overview STRING, poster_path STRING, fetched_at TIMESTAMP"),
    GENRE_LIST: "id BIGINT, name STRING, ingest_date DATE, fetched_at TIMESTAMP",
    GENRE_TOTALS: (
        "genre_id BIGINT, year INT, total_results BIGINT, ingest_date DATE, fetched_at TIMESTAMP"),
    API_RESPONSES: (
        "response_id BIGINT, ingest_date DATE, endpoint STRING, page INT, movie_id BIGINT, person_id BIGINT, "
        "status INT, body STRING, fetched_at TIMESTAMP"),
}

# Listing name as reported by the jobs, per source table.
LISTING_NAMES = {NOW_PLAYING: "now_playing", UPCOMING: "upcoming"}


def columns_of(spark: SparkSession, name: str) -> list[str]:
    """Column names of a landed table, in stored order."""
    return spark.createDataFrame([], SCHEMAS[name]).columns


def as_date(value: dt.date | str | None) -> dt.date | None:
    """A date from a date or ISO text; None stays None."""
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


class RawTables:
    """Access to the raw tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """The whole table (file listing and schema are read once per instance)."""
        if name not in self._tables:
            reader = self.spark.read
            if name in SCHEMAS:
                reader = reader.schema(SCHEMAS[name])
            self._tables[name] = reader.parquet(self.path(name))
        return self._tables[name]

    def day(self, name: str, run_date: dt.date) -> DataFrame:
        """Rows landed into one day partition (pushed to the scan)."""
        return self.table(name).where(F.col("ingest_date") == F.lit(run_date))

    def listing(self, name: str) -> DataFrame:
        """A listing table with a ``listing`` column naming it."""
        return self.table(name).withColumn("listing", F.lit(LISTING_NAMES[name]))

    def listings(self) -> DataFrame:
        """Both listings, stacked, with a ``listing`` column."""
        return self.listing(NOW_PLAYING).unionByName(self.listing(UPCOMING))

    def newest(self, *names: str) -> DataFrame:
        """The latest ingest day of the tables as one row, read from Parquet footers instead of the column."""
        settings = {"spark.sql.sources.useV1SourceList": "", "spark.sql.parquet.aggregatePushdown": "true"}
        before = {key: self.spark.conf.get(key) for key in settings}
        latest = F.max("ingest_date").alias("ingest_date")
        try:
            for key, value in settings.items():
                self.spark.conf.set(key, value)
            tables = [self.spark.read.schema("ingest_date DATE").parquet(self.path(name)).agg(latest) for name in names]
            newest = reduce(DataFrame.unionByName, tables).agg(latest)
            newest._jdf.queryExecution().executedPlan()  # planned while the settings hold
            return newest
        finally:
            for key, value in before.items():
                self.spark.conf.set(key, value)

    def latest_day(self, *names: str) -> dt.date:
        """Latest ingest day present in the given tables, by default in the listings."""
        names = names or (NOW_PLAYING, UPCOMING)
        latest = self.newest(*names).first()[0]
        if latest is None:
            raise ValueError(f"no landed rows in {', '.join(names)}")
        return latest

    def run_date(self, run_date: dt.date | str | None, *names: str) -> dt.date:
        """The given run date, or the latest landed day of the tables."""
        return as_date(run_date) or self.latest_day(*names)

