"""Archived service responses: typed title and person records, and which listing pages arrived."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.plans.decode import write_quarantine
from reelmart.sources import raw as r

# Strict JSON: what a lenient parser would repair counts as a damaged response.
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

TITLE_BODY = (
    "id BIGINT, title STRING, original_title STRING, original_language STRING, release_date STRING, "
    "budget BIGINT, revenue BIGINT, popularity DOUBLE, vote_average DOUBLE, vote_count BIGINT, "
    "genres ARRAY<STRUCT<id: BIGINT, name: STRING>>, production_companies ARRAY<STRUCT<id: BIGINT, "
    "logo_path: STRING, name: STRING, origin_country: STRING>>, "
    "production_countries ARRAY<STRUCT<iso_3166_1: STRING, name: STRING>>")
PERSON_BODY = (
    "adult BOOLEAN, also_known_as ARRAY<STRING>, biography STRING, birthday STRING, deathday STRING, "
    "gender BIGINT, homepage STRING, id BIGINT, imdb_id STRING, known_for_department STRING, name STRING, "
    "place_of_birth STRING, popularity DOUBLE, profile_path STRING")
LISTING_BODY = "page INT, total_pages INT, total_results BIGINT, results ARRAY<STRUCT<id: BIGINT>>"


def json_object(text: Column, fields: str) -> Column:
    """The one JSON object that makes up the whole ``text``, as a struct; null for any other text.

    Read as the only element of a list, so that text after the object makes it fail.
    """
    elements = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{fields}>>", _STRICT_JSON)
    return F.when(F.size(elements) == 1, F.get(elements, F.lit(0)))


def _records(spark: SparkSession, raw_root: str, endpoint: str, asked_for: str, fields: str) -> DataFrame:
    """Distinct records of one endpoint per day; responses without a record go to the quarantine."""
    raw = r.RawTables(spark, raw_root)
    responses = (raw.table(r.API_RESPONSES).where(F.col("endpoint") == endpoint)
                 .select("response_id", asked_for, "ingest_date", json_object(F.col("body"), fields).alias("record")))
    rejected = responses.where(F.col("record.id").isNull()).select("response_id", asked_for, "ingest_date")
    write_quarantine(spark, rejected, f"{endpoint}_responses", raw_root)
    return responses.where(F.col("record.id").isNotNull()).select("ingest_date", "record.*").distinct()


def title_response_records(spark: SparkSession, raw_root: str) -> DataFrame:
    """Typed title records of all archived title responses, one row per distinct record and day."""
    return _records(spark, raw_root, "title", "movie_id", TITLE_BODY)


def person_response_records(spark: SparkSession, raw_root: str) -> DataFrame:
    """Typed person records of all archived person responses, one row per distinct record and day."""
    return _records(spark, raw_root, "person", "person_id", PERSON_BODY)


def listing_page_completeness(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per listing and day: pages and titles the service announced next to those that arrived.

    A day's page numbers are at most its page count, so they fit in one array.
    """
    raw = r.RawTables(spark, raw_root)
    key = ["listing", "ingest_date"]
    parsed = (raw.table(r.API_RESPONSES).where(F.col("endpoint").isin("now_playing", "upcoming"))
              .select(F.col("endpoint").alias("listing"), "ingest_date", "response_id",
                      json_object(F.col("body"), LISTING_BODY).alias("p")))
    is_page = F.col("p.page").isNotNull() & F.col("p.total_pages").isNotNull()
    days = parsed.groupBy(*key).agg(
        F.max(F.when(is_page, F.col("p.total_pages"))).alias("expected_pages"),
        F.collect_set(F.when(is_page, F.col("p.page"))).alias("pages"),
        F.max(F.when(is_page, F.col("p.total_results"))).alias("announced_titles"),
        F.count_distinct(F.when(~is_page, F.col("response_id"))).alias("failed_responses"))
    titles = (parsed.where(is_page).select(*key, "p.page", F.explode("p.results.id").alias("id"))
              .where("id is not null").distinct()
              .join(days.select(*key, "expected_pages"), key).where("page between 1 and expected_pages")
              .groupBy(*key).agg(F.count_distinct("id").alias("listed_titles")))
    announced = F.when(F.col("expected_pages") >= 1, F.sequence(F.lit(1), "expected_pages")).when(
        F.col("expected_pages").isNotNull(), F.array().cast("array<int>"))
    return days.join(titles, key, "left").select(
        *key, "expected_pages", F.array_except(announced, "pages").alias("missing_pages"), "announced_titles",
        F.coalesce("listed_titles", F.lit(0)).alias("listed_titles"), "failed_responses")
