"""Typed views of the raw records: decoded lists and parsed dates."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions import dates, literals
from reelmart.sources import raw as r
from reelmart.session import job_dir

LIST_DECODERS = {
    "genres": literals.genres,
    "production_companies": literals.companies,
    "production_countries": literals.countries,
}


def distinct_texts(rows: DataFrame, keys: list[str], *texts: str) -> DataFrame:
    """Distinct (keys, texts) rows, hash-partitioned by ``keys``.

    List text is decoded after this step: repeated landings are decoded
    once, the decoding runs spread over the shuffle partitions, and any later
    deduplication that includes ``keys`` reuses the partitioning.
    """
    return rows.select(*keys, *texts).repartition(*keys).distinct()


def quarantined_lists(details: DataFrame, column: str) -> DataFrame:
    """Rows whose list text in ``column`` is present but does not decode."""
    decoded = LIST_DECODERS[column](F.col(column))
    return (details.where(literals.undecodable(F.col(column), decoded))
            .select("id", "ingest_date", F.lit(column).alias("column_name"),
                    F.col(column).alias("text")))


def write_quarantine(spark: SparkSession, rows: DataFrame, name: str, raw_root: str) -> str:
    """Store rows set aside from one raw folder under the shared folder; returns the folder."""
    path = job_dir(spark, "quarantine", name, hashlib.sha1(raw_root.rstrip("/").encode()).hexdigest()[:12])
    rows.write.mode("overwrite").parquet(path)
    return path


def company_elements(details: DataFrame) -> DataFrame:
    """(ingest_date, movie_id, company fields) for every decoded list element."""
    texts = distinct_texts(details, ["ingest_date", "id"], "production_companies")
    elements = texts.select("ingest_date", F.col("id").alias("movie_id"),
                              F.explode(literals.companies(F.col("production_companies"))).alias("c"))
    return (elements.where(F.col("c").isNotNull())
            .select("ingest_date", "movie_id", F.col("c.id").alias("company_id"),
                    F.col("c.name").alias("name"), F.col("c.logo_path").alias("logo_path"),
                    F.col("c.origin_country").alias("origin_country")))


def movie_companies(spark: SparkSession, raw_root: str, quarantine: bool = True) -> DataFrame:
    """One row per title, day and credited company; undecodable text is set aside."""
    raw = r.RawTables(spark, raw_root)
    details = raw.table(r.MOVIE_DETAILS).select("id", "ingest_date", "production_companies")
    if quarantine:
        write_quarantine(spark, quarantined_lists(details, "production_companies"), "movie_companies", raw_root)
    return company_elements(details).distinct()


def movie_genres(spark: SparkSession, raw_root: str) -> DataFrame:
    """One row per title, day and decoded genre."""
    raw = r.RawTables(spark, raw_root)
    texts = distinct_texts(raw.table(r.MOVIE_DETAILS), ["ingest_date", "id"], "genres")
    rows = texts.select(
        "ingest_date", F.col("id").alias("movie_id"), F.explode(literals.genres(F.col("genres"))).alias("g"))
    return (rows.where(F.col("g").isNotNull())
            .select("ingest_date", "movie_id", F.col("g.id").alias("genre_id"),
                    F.col("g.name").alias("genre_name")).distinct())


def movie_countries(spark: SparkSession, raw_root: str) -> DataFrame:
    """One row per title, day and decoded production country."""
    raw = r.RawTables(spark, raw_root)
    texts = distinct_texts(raw.table(r.MOVIE_DETAILS), ["ingest_date", "id"], "production_countries")
    rows = texts.select(
        "ingest_date", F.col("id").alias("movie_id"),
        F.explode(literals.countries(F.col("production_countries"))).alias("c"))
    return (rows.where(F.col("c").isNotNull())
            .select("ingest_date", "movie_id", F.col("c.iso_3166_1").alias("iso_3166_1"),
                    F.col("c.name").alias("country_name")).distinct())


def typed_details_frame(details: DataFrame) -> DataFrame:
    """Distinct detail records per day with decoded lists and a strict release date."""
    records = distinct_texts(details, ["ingest_date", "id"],
                             *[c for c in r.DETAIL_FIELDS if c != "id"])
    return records.select(
        "id", "ingest_date", "budget", "revenue", "title", "original_title",
        dates.strict_date(F.col("release_date")).alias("release_date"),
        literals.genres(F.col("genres")).alias("genres"),
        literals.companies(F.col("production_companies")).alias("production_companies"),
        literals.countries(F.col("production_countries")).alias("production_countries"))


def typed_movie_details(spark: SparkSession, raw_root: str, quarantine: bool = True) -> DataFrame:
    """Distinct landed detail records with native nested lists and a real date."""
    raw = r.RawTables(spark, raw_root)
    details = raw.table(r.MOVIE_DETAILS)
    if quarantine:
        bad = None
        for column in LIST_DECODERS:
            part = quarantined_lists(details, column)
            bad = part if bad is None else bad.unionByName(part)
        write_quarantine(spark, bad.distinct(), "typed_movie_details", raw_root)
    return typed_details_frame(details)


def typed_people(spark: SparkSession, raw_root: str) -> DataFrame:
    """Distinct landed person records per day with parsed birth and death days."""
    raw = r.RawTables(spark, raw_root)
    people = raw.table(r.PERSON_DETAILS).select("ingest_date", *r.PERSON_FIELDS).distinct()
    return people.select(
        "id", "ingest_date", "name", "also_known_as",
        dates.strict_date(F.col("birthday")).alias("birthday"),
        dates.strict_date(F.col("deathday")).alias("deathday"),
        "gender", "known_for_department", "place_of_birth", "popularity", "adult", "biography",
        "homepage", "imdb_id", "profile_path")


def company_name_conflicts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Companies credited under two or more distinct names."""
    raw = r.RawTables(spark, raw_root)
    details = raw.table(r.MOVIE_DETAILS).select("id", "ingest_date", "production_companies")
    elements = company_elements(details).where(F.col("company_id").isNotNull())
    names = (elements.where(F.col("name").isNotNull()).select("company_id", "name").distinct()
             .groupBy("company_id").agg(F.array_sort(F.collect_list("name")).alias("names"))
             .where(F.size("names") >= 2))
    titles = elements.groupBy("company_id").agg(F.count_distinct("movie_id").alias("titles"))
    return names.join(titles, "company_id").select("company_id", "names", "titles")


def undecodable_detail_lists(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per day and list column: detail rows whose list text does not decode, and distinct titles."""
    raw = r.RawTables(spark, raw_root)
    details = raw.table(r.MOVIE_DETAILS)
    bad = None
    for column in LIST_DECODERS:
        part = quarantined_lists(details, column)
        bad = part if bad is None else bad.unionByName(part)
    return bad.groupBy("ingest_date", "column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("titles"))
