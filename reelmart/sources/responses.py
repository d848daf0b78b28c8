"""Reading landed JSON responses of the catalogue service into raw-table rows.

Each kind of response is a folder of JSON Lines, one response per line, with
the landing fields ``ingest_date`` and ``fetched_at`` (and, for company
result pages, the company asked for) added by the lander.  Schemas are
declared, unknown fields are ignored and every reader returns the columns of
the matching raw table, so the jobs run unchanged on rows read from
responses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.sources import raw as r

_LANDING = "ingest_date DATE, fetched_at TIMESTAMP"

RESPONSE_SCHEMAS = {
    "listing": (
        "page INT, results ARRAY<STRUCT<id: BIGINT, genre_ids: ARRAY<BIGINT>, original_language: STRING, "
        "original_title: STRING, popularity: DOUBLE, release_date: STRING, title: STRING, "
        "vote_average: DOUBLE, vote_count: BIGINT, adult: BOOLEAN, video: BOOLEAN, overview: STRING, "
        f"poster_path: STRING, backdrop_path: STRING>>, {_LANDING}"),
    "movie_credits": (
        f"id BIGINT, crew ARRAY<STRUCT<id: BIGINT, name: STRING, department: STRING, job: STRING>>, {_LANDING}"),
    "person_credits": (
        "id BIGINT, crew ARRAY<STRUCT<id: BIGINT, title: STRING, release_date: STRING, department: STRING, "
        f"job: STRING>>, {_LANDING}"),
    "company_page": (
        "producer_id BIGINT, page INT, total_pages INT, total_results BIGINT, results ARRAY<STRUCT<"
        "id: BIGINT, title: STRING, original_language: STRING, release_date: STRING, popularity: DOUBLE, "
        "vote_count: BIGINT, vote_average: DOUBLE, genre_ids: ARRAY<BIGINT>, overview: STRING, "
        f"poster_path: STRING>>, {_LANDING}"),
    "genre_list": f"genres ARRAY<STRUCT<id: BIGINT, name: STRING>>, {_LANDING}",
    "genre_total": f"genre_id BIGINT, year INT, total_results BIGINT, {_LANDING}",
}

# Title fields of a company result page element.
_COMPANY_TITLE_FIELDS = ["id", "title", "original_language", "release_date", "popularity", "vote_count",
                         "vote_average", "genre_ids", "overview", "poster_path"]


def read_responses(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The landed responses of one kind under ``path``."""
    return spark.read.schema(RESPONSE_SCHEMAS[kind]).json(path)


def listing_rows(responses: DataFrame, max_pages: int | None = None) -> DataFrame:
    """One row per listed title, in the listing table's columns; pages up to ``max_pages``."""
    if max_pages is not None:
        responses = responses.where(F.col("page") <= max_pages)
    rows = responses.select("page", "ingest_date", "fetched_at", F.inline("results"))
    return rows.select(*r.columns_of(responses.sparkSession, r.NOW_PLAYING))


def credit_rows(responses: DataFrame) -> DataFrame:
    """Credit responses (title or person credits) with their crew list as landed."""
    return responses.select("id", "ingest_date", "crew", "fetched_at")


def company_page_rows(responses: DataFrame) -> DataFrame:
    """One row per title of a company result page; a page without results gives one row of nulls."""
    rows = responses.select("producer_id", "ingest_date", "page", "total_pages", "total_results",
                            "fetched_at", F.posexplode_outer("results").alias("position", "t"))
    rows = rows.select("*", *[F.col("t")[c].alias(c) for c in _COMPANY_TITLE_FIELDS]).drop("t")
    return rows.select(*r.columns_of(responses.sparkSession, r.COMPANY_RESULTS))


def genre_list_rows(responses: DataFrame) -> DataFrame:
    """One row per genre of each landed genre list."""
    return responses.select("ingest_date", "fetched_at", F.inline("genres")).select(
        "id", "name", "ingest_date", "fetched_at")


def genre_total_rows(responses: DataFrame) -> DataFrame:
    """Genre-year totals in the raw table's columns."""
    return responses.select("genre_id", "year", "total_results", "ingest_date", "fetched_at")
