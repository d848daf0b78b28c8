"""Reports over the run day's fact: history totals, rankings and the star view."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions import dates, literals
from reelmart.operators.ranking import top_k
from reelmart.plans import marts
from reelmart.sources import raw as r


def _listed_ids(raw: r.RawTables, name: str, run_date: dt.date) -> DataFrame:
    return raw.day(name, run_date).where(F.col("id").isNotNull()).select("id").distinct()


def history_totals(raw: r.RawTables, run_date: dt.date, key: str, years: int,
                   as_of: int | None = None) -> DataFrame:
    """Totals per ``key`` over ``years`` calendar years, for keys with a title now playing.

    One pass over the fact: each row carries whether its title is now playing
    and whether it falls in the window; the aggregate keeps keys with at
    least one now-playing title and at least one row in the window.  Partial
    aggregation absorbs hot keys before the shuffle.
    """
    start = dt.date((as_of or run_date.year) - years + 1, 1, 1)
    fact = marts.fact_frame(raw, run_date).where(F.col(key).isNotNull())
    now_playing = _listed_ids(raw, r.NOW_PLAYING, run_date).withColumn("_np", F.lit(True))
    flagged = (fact.join(now_playing, "id", "left")
               .withColumn("_in", F.coalesce(F.col("release_date") >= F.lit(start), F.lit(False))))
    inside = F.col("_in")
    totals = flagged.groupBy(key).agg(
        F.max(F.coalesce("_np", F.lit(False))).alias("_scoped"),
        F.max(inside).alias("_any"),
        F.count_distinct(F.when(inside, F.col("id"))).alias("movies"),
        F.sum(F.when(inside, F.col("budget_split"))).alias("budget"),
        F.sum(F.when(inside, F.col("revenue_split"))).alias("revenue"),
        F.sum(F.when(inside, F.col("profit_split"))).alias("profit"))
    return (totals.where(F.col("_scoped") & F.col("_any"))
            .select(key, "movies", "budget", "revenue", "profit"))


def report_producer_history(spark: SparkSession, raw_root: str, run_date=None,
                            as_of: int | None = None, years: int = 10) -> DataFrame:
    """Ten-year totals of producers with a title now playing on the run day."""
    raw = r.RawTables(spark, raw_root)
    return history_totals(raw, raw.run_date(run_date), "producer_id", years, as_of)


def report_long_history_producers(spark: SparkSession, raw_root: str, run_date=None,
                                  as_of: int | None = None) -> DataFrame:
    """Twenty-year totals of producers with a title now playing on the run day."""
    raw = r.RawTables(spark, raw_root)
    return history_totals(raw, raw.run_date(run_date), "producer_id", 20, as_of)


def report_long_history_directors(spark: SparkSession, raw_root: str, run_date=None,
                                  as_of: int | None = None) -> DataFrame:
    """Twenty-year totals of directors with a title now playing on the run day."""
    raw = r.RawTables(spark, raw_root)
    return history_totals(raw, raw.run_date(run_date), "director_id", 20, as_of)


def genre_volume_pairs(raw: r.RawTables, run_date: dt.date, years: int = 5,
                       as_of: int | None = None) -> DataFrame:
    """Distinct (genre id, title id) of the run day's details released in the window."""
    y = as_of or run_date.year
    details = raw.day(r.MOVIE_DETAILS, run_date).select("id", "genres", "release_date")
    year = F.year(dates.strict_date(F.col("release_date")))
    recent = details.where((year >= y - years + 1) & (year <= y)).select("id", "genres")
    recent = recent.repartition("id").distinct()
    return (recent.select("id", F.explode(literals.genres(F.col("genres"))).alias("g"))
            .select(F.col("g.id").alias("genre_id"), "id").where(F.col("genre_id").isNotNull())
            .distinct())


def listed_genres(raw: r.RawTables, run_date: dt.date) -> DataFrame:
    """Distinct (id, name) of the genre list landed on the run day."""
    return raw.day(r.GENRE_LIST, run_date).select("id", "name").distinct()


def report_genre_volume(spark: SparkSession, raw_root: str, run_date=None,
                        as_of: int | None = None) -> DataFrame:
    """Titles per listed genre released in the last five calendar years."""
    raw = r.RawTables(spark, raw_root)
    day = raw.run_date(run_date, r.MOVIE_DETAILS, r.GENRE_LIST)
    counts = (genre_volume_pairs(raw, day, 5, as_of).groupBy(F.col("genre_id").alias("id"))
              .agg(F.count(F.lit(1)).alias("n")))
    return (listed_genres(raw, day).join(counts, "id", "left")
            .select("id", "name", F.coalesce("n", F.lit(0)).cast("bigint").alias("count")))


def report_star_view(spark: SparkSession, raw_root: str, run_date=None) -> DataFrame:
    """The run day's fact with producer and director names and listing flags."""
    raw = r.RawTables(spark, raw_root)
    day = raw.run_date(run_date)
    fact = marts.fact_frame(raw, day)
    producers = marts.producers_frame(raw, day).select(
        F.col("id").alias("producer_id"), F.col("name").alias("producer_name"))
    directors = (raw.day(r.PERSON_DETAILS, day)
                 .select(F.col("id").alias("director_id"), F.col("name").alias("director_name"))
                 .distinct())
    flags = (_listed_ids(raw, r.NOW_PLAYING, day).withColumn("is_now_playing", F.lit(True))
             .join(_listed_ids(raw, r.UPCOMING, day).withColumn("is_upcoming", F.lit(True)),
                   "id", "full_outer"))
    view = (fact.join(producers, "producer_id", "left")
            .join(directors, "director_id", "left")
            .join(flags, "id", "left"))
    return view.select(
        "id", "title", "release_date", "producer_id", "producer_name", "director_id",
        "director_name",
        F.coalesce("is_now_playing", F.lit(False)).alias("is_now_playing"),
        F.coalesce("is_upcoming", F.lit(False)).alias("is_upcoming"),
        "budget_split", "revenue_split", "profit_split")


def producer_rankings(spark: SparkSession, raw_root: str, run_date=None, k: int = 10) -> DataFrame:
    """Top producers of the run day's fact by total profit share."""
    raw = r.RawTables(spark, raw_root)
    shares = marts.shares_by(marts.fact_frame(raw, raw.run_date(run_date)), "producer_id")
    ranked = top_k(shares.where(F.col("profit").isNotNull()), k,
                   [F.col("profit").desc(), F.col("producer_id").asc()])
    return ranked.select("rank", "producer_id", "movies", "profit")


def director_rankings(spark: SparkSession, raw_root: str, run_date=None, k: int = 10) -> DataFrame:
    """Top directors of the run day's fact by total revenue share."""
    raw = r.RawTables(spark, raw_root)
    shares = marts.shares_by(marts.fact_frame(raw, raw.run_date(run_date)), "director_id")
    ranked = top_k(shares.where(F.col("revenue").isNotNull()), k,
                   [F.col("revenue").desc(), F.col("director_id").asc()])
    return ranked.select("rank", "director_id", "movies", "revenue")


def genre_profit(spark: SparkSession, raw_root: str, run_date=None) -> DataFrame:
    """Fact shares per genre; a title counts fully in each of its genres."""
    raw = r.RawTables(spark, raw_root)
    fact = marts.fact_frame(raw, raw.run_date(run_date))
    # A title's rows are summed before its genres are decoded: the fact is keyed by title already.
    splits = ["budget_split", "revenue_split", "profit_split"]
    titles = fact.groupBy("id", "genres").agg(*[F.sum(c).alias(c) for c in splits])
    genre_ids = F.array_distinct(F.transform(literals.genres(F.col("genres")), lambda g: g["id"]))
    per_genre = (titles.select("id", *splits, F.explode(genre_ids).alias("genre_id"))
                 .where(F.col("genre_id").isNotNull()))
    return marts.shares_by(per_genre, "genre_id")


def yearly_producer_totals(spark: SparkSession, raw_root: str, run_date=None) -> DataFrame:
    """Fact shares per producer and release year, plus an all-years row per producer."""
    raw = r.RawTables(spark, raw_root)
    fact = (marts.fact_frame(raw, raw.run_date(run_date)).where(F.col("producer_id").isNotNull())
            .withColumn("release_year", F.year("release_date")))
    levels = [["producer_id", "release_year"], ["producer_id"]]
    rolled = fact.groupingSets(levels, "producer_id", "release_year").agg(
        F.grouping_id().alias("_level"),
        F.count_distinct("id").alias("movies"),
        F.sum("budget_split").alias("budget"),
        F.sum("revenue_split").alias("revenue"),
        F.sum("profit_split").alias("profit"))
    # Level 0: producer and year; level 1: producer over all years.
    keep = ((F.col("_level") == 0) & F.col("release_year").isNotNull()) | (F.col("_level") == 1)
    return rolled.where(keep).select("producer_id", "release_year", "movies", "budget", "revenue", "profit")


def producer_director_pairs(spark: SparkSession, raw_root: str, run_date=None) -> DataFrame:
    """Distinct titles and revenue share per producer and director pair."""
    raw = r.RawTables(spark, raw_root)
    fact = marts.fact_frame(raw, raw.run_date(run_date))
    return (fact.where(F.col("producer_id").isNotNull() & F.col("director_id").isNotNull())
            .groupBy("producer_id", "director_id")
            .agg(F.count_distinct("id").alias("movies"), F.sum("revenue_split").alias("revenue")))


def unmatched_fact_keys(spark: SparkSession, raw_root: str, run_date=None) -> DataFrame:
    """Fact rows whose producer or director has no row in its dimension."""
    raw = r.RawTables(spark, raw_root)
    day = raw.run_date(run_date)
    keys = F.inline(F.array(F.struct(F.lit("producer").alias("dimension"), F.col("producer_id").alias("key")),
                            F.struct(F.lit("director").alias("dimension"), F.col("director_id").alias("key"))))
    used = (marts.fact_frame(raw, day).select(keys).where(F.col("key").isNotNull())
            .groupBy("dimension", "key").agg(F.count(F.lit(1)).alias("rows")))
    known = [rows.select(F.lit(name).alias("dimension"), F.col("id").alias("key")) for name, rows in (
        ("producer", marts.producers_frame(raw, day)), ("director", raw.day(r.PERSON_DETAILS, day)))]
    known = known[0].unionByName(known[1]).distinct().withColumn("known", F.lit(True))
    missing = F.col("known").isNull()
    counts = used.join(known, ["dimension", "key"], "left").groupBy("dimension").agg(
        F.sum("rows").alias("fact_rows"), F.sum(F.when(missing, F.col("rows"))).alias("unmatched_rows"),
        F.count_if(missing).alias("unmatched_keys"))
    both = spark.createDataFrame([("producer",), ("director",)], "dimension string")
    return both.join(counts, "dimension", "left").na.fill(0)


def genre_count_gap(spark: SparkSession, raw_root: str, run_date=None) -> DataFrame:
    """Per listed genre: the service's five-year total next to the titles counted from details.

    The service counts a title once per year it matches, the catalogue
    count once per title, and the catalogue only holds titles the pipeline
    looked up; the gap shows how much of each genre the landed details cover.
    """
    raw = r.RawTables(spark, raw_root)
    day = raw.run_date(run_date)
    service = marts.genre_counts_frame(raw, day).withColumnRenamed("count", "service_count")
    counted = report_genre_volume(spark, raw_root, day).withColumnRenamed("count", "catalogue_count")
    return (service.join(counted, ["id", "name"], "full_outer")
            .select("id", "name", F.coalesce("service_count", F.lit(0)).alias("service_count"),
                    F.coalesce("catalogue_count", F.lit(0)).alias("catalogue_count"),
                    (F.coalesce("service_count", F.lit(0)) - F.coalesce("catalogue_count", F.lit(0)))
                    .alias("gap")))
