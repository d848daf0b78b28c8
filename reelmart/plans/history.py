"""Listing and record history across ingestion days."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart.functions import dates
from reelmart.operators.ranking import top_k_per_group
from reelmart.operators.versions import best_row, day_runs, nulls_last
from reelmart.plans.extract import DIRECTOR_JOB
from reelmart.session import job_dir
from reelmart.sources import raw as r
from reelmart.sources.digests import day_digests
from reelmart.sources.state import DayState

CURRENT_FIELDS = ["title", "original_language", "release_date", "popularity", "vote_average", "vote_count"]


def listing_ids(raw: r.RawTables) -> DataFrame:
    """Distinct (listing, ingest_date, id) with non-null ids."""
    return (raw.listings().where(F.col("id").isNotNull())
            .select("listing", "ingest_date", "id").distinct())


def listing_membership_daily(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per day: distinct titles now playing, upcoming, in both and in either."""
    raw = r.RawTables(spark, raw_root)
    per_title = listing_ids(raw).groupBy("ingest_date", "id").agg(
        F.max(F.col("listing") == "now_playing").alias("np"),
        F.max(F.col("listing") == "upcoming").alias("up"))
    counts = per_title.groupBy("ingest_date").agg(
        F.count(F.when(F.col("np"), 1)).alias("now_playing"),
        F.count(F.when(F.col("up"), 1)).alias("upcoming"),
        F.count(F.when(F.col("np") & F.col("up"), 1)).alias("both"),
        F.count(F.lit(1)).alias("either"))
    # A day whose rows all lack an id is still a landed day, with zero titles.
    days = raw.listings().select("ingest_date").distinct()
    return days.join(counts, "ingest_date", "left").select(
        "ingest_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("now_playing", "upcoming", "both", "either")])


def current_folds() -> dict[str, Column]:
    """Aggregates that keep a title's state: sightings, and its best row under the order of :func:`movies_current`.

    All of them are extremes, so rows may come in any order and more than once.
    """
    order = [
        nulls_last(F.unix_date(F.col("ingest_date")), descending=True),
        nulls_last(F.unix_micros(F.col("fetched_at")), descending=True),
        nulls_last(F.when(F.col("listing") == "now_playing", 0).otherwise(1)),
        nulls_last(F.col("popularity"), descending=True),
        nulls_last(F.col("vote_count"), descending=True),
        nulls_last(F.col("vote_average"), descending=True),
        nulls_last(F.col("title")),
        nulls_last(F.col("release_date")),
    ]
    return {
        "first_seen": F.min("ingest_date"),
        "last_seen": F.max("ingest_date"),
        "np_last": F.max(F.when(F.col("listing") == "now_playing", F.col("ingest_date"))),
        "up_last": F.max(F.when(F.col("listing") == "upcoming", F.col("ingest_date"))),
        "best": best_row(order, [F.col(c).alias(c) for c in CURRENT_FIELDS]),
    }


def current_state(rows: DataFrame) -> DataFrame:
    """Listing rows folded into one state per title."""
    return rows.where(F.col("id").isNotNull()).groupBy("id").agg(
        *[fold.alias(name) for name, fold in current_folds().items()])


def merge_states(*states: DataFrame) -> DataFrame:
    """Merge folded states; merging a state with itself changes nothing."""
    stacked = states[0]
    for more in states[1:]:
        stacked = stacked.unionByName(more)
    return stacked.groupBy("id").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.max("np_last").alias("np_last"), F.max("up_last").alias("up_last"),
        F.min("best").alias("best"))


TITLE_STATE = ("id long, first_seen date, last_seen date, np_last date, up_last date, best struct<"
               "k0: struct<n: boolean, v: int>, k1: struct<n: boolean, v: bigint>, k2: struct<n: boolean, v: int>, "
               "k3: struct<n: boolean, v: double>, k4: struct<n: boolean, v: bigint>, k5: struct<n: boolean, v: double>, "
               "k6: struct<n: boolean, v: string>, k7: struct<n: boolean, v: string>, title: string, "
               "original_language: string, release_date: string, popularity: double, vote_average: double, "
               "vote_count: bigint>")


def _kept(raw: r.RawTables, name: str, schema: str, state_dir: str | None) -> DayState:
    """The stored state ``name`` of one raw folder."""
    key = hashlib.sha1(raw.root.encode()).hexdigest()[:12]
    return DayState(raw.spark, state_dir or job_dir(raw.spark, "state", name, key), schema)


def current_table(state: DataFrame) -> DataFrame:
    """The current-state title table from a folded state."""
    last_listing = (F.when(F.col("np_last") == F.col("up_last"), "both")
                    .when(F.col("np_last") == F.col("last_seen"), "now_playing")
                    .otherwise("upcoming"))
    return state.select("id", *[F.col("best")[c].alias(c) for c in CURRENT_FIELDS],
                        "first_seen", "last_seen", last_listing.alias("last_listing"))


def movies_current(spark: SparkSession, raw_root: str, state_dir: str | None = None) -> DataFrame:
    """Current-state title table: latest values, first and last sighting per id.

    The table is kept from run to run.  Only days that landed since the last run
    are read and merged into it, one row per title; the order in which days
    arrive and days landed twice make no difference.
    """
    raw = r.RawTables(spark, raw_root)
    state = _kept(raw, "movies_current", TITLE_STATE, state_dir)

    def merged(titles: DataFrame, days: list[dt.date]) -> DataFrame:
        rows = raw.listings().where(F.col("ingest_date").isin(days))
        return merge_states(titles, current_state(
            rows.select("listing", "id", "ingest_date", "fetched_at", *CURRENT_FIELDS)))

    state.merge(day_digests(raw, [r.NOW_PLAYING, r.UPCOMING]), merged, replaces=False)
    return current_table(state.rows())


def listing_runs(spark: SparkSession, raw_root: str) -> DataFrame:
    """Maximal runs of consecutive days a title stayed in a listing."""
    raw = r.RawTables(spark, raw_root)
    days = listing_ids(raw).withColumnRenamed("ingest_date", "day")
    return day_runs(days, ["listing", "id"]).select("listing", "id", "start_date", "end_date", "days")


def popularity_trend(spark: SparkSession, raw_root: str) -> DataFrame:
    """Day-over-day popularity change of each now-playing title."""
    raw = r.RawTables(spark, raw_root)
    daily = (raw.table(r.NOW_PLAYING).where(F.col("id").isNotNull())
             .groupBy("id", "ingest_date").agg(F.max("popularity").alias("popularity")))
    previous = F.lag("popularity").over(Window.partitionBy("id").orderBy("ingest_date"))
    return (daily.withColumn("previous_popularity", previous)
            .withColumn("change", F.col("popularity") - F.col("previous_popularity")))


def listing_turnover(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per listing and day: titles that entered, left or stayed since the previous day."""
    raw = r.RawTables(spark, raw_root)
    today = listing_ids(raw).withColumn("_today", F.lit(True))
    yesterday = (listing_ids(raw).withColumn("ingest_date", F.date_add("ingest_date", 1))
                 .withColumn("_yesterday", F.lit(True)))
    moves = today.join(yesterday, ["listing", "ingest_date", "id"], "full_outer")
    counts = moves.groupBy("listing", "ingest_date").agg(
        F.count(F.when(F.col("_today") & F.col("_yesterday").isNull(), 1)).alias("entered"),
        F.count(F.when(F.col("_today").isNull() & F.col("_yesterday"), 1)).alias("left"),
        F.count(F.when(F.col("_today") & F.col("_yesterday"), 1)).alias("stayed"))
    present = raw.listings().select("listing", "ingest_date").distinct()
    first = present.groupBy("listing").agg(F.min("ingest_date").alias("_first"))
    days = present.join(first, "listing").where(F.col("ingest_date") > F.col("_first")).select(
        "listing", "ingest_date")
    return counts.join(days, ["listing", "ingest_date"], "inner").select(
        "listing", "ingest_date", "entered", "left", "stayed")


def orphan_director_credits(spark: SparkSession, raw_root: str) -> DataFrame:
    """Director credits of titles whose details never landed, with days seen."""
    raw = r.RawTables(spark, raw_root)
    credits = raw.table(r.PERSON_CREDITS).select("ingest_date", "id", "crew")
    with_day = (credits.select("ingest_date", F.col("id").alias("director_id"), F.explode("crew").alias("c"))
                .where((F.col("c.job") == DIRECTOR_JOB) & F.col("c.id").isNotNull())
                .select("ingest_date", "director_id", F.col("c.id").alias("movie_id")))
    landed = raw.table(r.MOVIE_DETAILS).select(F.col("id").alias("movie_id")).distinct()
    return (with_day.join(landed, "movie_id", "left_anti")
            .groupBy("movie_id", "director_id").agg(F.count_distinct("ingest_date").alias("days")))


def director_filmography_span(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per director: titles directed and the span of their release years."""
    raw = r.RawTables(spark, raw_root)
    credits = raw.table(r.PERSON_CREDITS).select(F.col("id").alias("director_id"), F.explode("crew").alias("c"))
    directed = (credits.where((F.col("c.job") == DIRECTOR_JOB) & F.col("c.id").isNotNull())
                .select("director_id", F.col("c.id").alias("movie_id"),
                        F.year(dates.strict_date(F.col("c.release_date"))).alias("year")))
    return directed.groupBy("director_id").agg(
        F.count_distinct("movie_id").alias("directed"),
        F.min("year").alias("first_year"), F.max("year").alias("last_year"))


def title_revenue_growth(spark: SparkSession, raw_root: str) -> DataFrame:
    """Revenue of each title on its first and last landed day, and the change."""
    raw = r.RawTables(spark, raw_root)
    daily = (raw.table(r.MOVIE_DETAILS).groupBy("id", "ingest_date")
             .agg(F.max("revenue").alias("revenue")))
    per_title = daily.groupBy("id").agg(
        F.min("ingest_date").alias("first_day"), F.max("ingest_date").alias("last_day"),
        F.min_by("revenue", "ingest_date").alias("first_revenue"),
        F.max_by("revenue", "ingest_date").alias("last_revenue"))
    return per_title.withColumn("growth", F.col("last_revenue") - F.col("first_revenue"))


def record_sets(records: DataFrame, key: str, fields: list[str], day: str = "ingest_date") -> DataFrame:
    """Per key and day, the sorted set of distinct records (one small array per pair)."""
    keep = [day] + ([key] if key not in fields else []) + fields
    # Partitioned by key: deduplication, grouping and windows over a key's days share one shuffle.
    distinct = records.select(*keep).repartition(key).distinct()
    return distinct.groupBy(key, day).agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias("records"))


def change_feed_frame(details: DataFrame) -> DataFrame:
    """'new', 'gone' or 'changed' per title and day, comparing each day's record set with the day before."""
    sets = record_sets(details, "id", r.DETAIL_FIELDS)
    by_day = Window.partitionBy("id").orderBy("ingest_date")
    held = sets.select("id", "ingest_date", "records", F.lag("ingest_date").over(by_day).alias("last_day"),
                       F.lag("records").over(by_day).alias("last_records"),
                       F.lead("ingest_date").over(by_day).alias("next_day"))
    kept_on = F.col("last_day").eqNullSafe(F.date_sub("ingest_date", 1))
    change = F.when(~kept_on, "new").when(~F.col("records").eqNullSafe(F.col("last_records")), "changed")
    following = F.date_add("ingest_date", 1)
    gone = F.when(~F.col("next_day").eqNullSafe(following), "gone")
    changes = held.select("id", F.explode(F.array(
        F.struct("ingest_date", change.alias("change")),
        F.struct(following.alias("ingest_date"), gone.alias("change")))).alias("c")).select(
            "c.ingest_date", "id", "c.change").where(F.col("change").isNotNull())
    # The earliest day and the set of landed days are one scalar and one
    # row per day: tiny next to the records, whatever the scale.
    earliest = details.agg(F.min("ingest_date")).first()[0]
    return (changes.where(F.col("ingest_date") > F.lit(earliest))
            .join(details.select("ingest_date").distinct(), "ingest_date", "left_semi"))


def details_change_feed(spark: SparkSession, raw_root: str, out_dir: str | None = None) -> DataFrame:
    """New, changed and vanished title records between consecutive days.

    The feed is written partitioned by ingest_date and read back, so downstream
    merges can pick up one day.  A rerun replaces it as a whole.
    """
    raw = r.RawTables(spark, raw_root)
    key = hashlib.sha1(raw.root.encode()).hexdigest()[:12]
    out_dir = out_dir or job_dir(spark, "details_change_feed", key)
    feed = change_feed_frame(raw.table(r.MOVIE_DETAILS))
    (feed.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("ingest_date").parquet(out_dir))
    return spark.read.schema("id bigint, change string, ingest_date date").parquet(out_dir).select("ingest_date", "id", "change")


VERSION_FIELDS = ["name", "also_known_as", "biography", "birthday", "deathday", "gender", "homepage",
                  "imdb_id", "known_for_department", "place_of_birth", "profile_path"]


# One row per person and run of landed days on which the person's records stay the same.
PERSON_STATE = ("id long, days array<date>, records array<struct<name: string, also_known_as: array<string>, "
                "biography: string, birthday: string, deathday: string, gender: bigint, homepage: string, "
                "imdb_id: string, known_for_department: string, place_of_birth: string, profile_path: string>>")


def merge_person_days(runs: DataFrame, people: DataFrame, days: list[dt.date]) -> DataFrame:
    """Runs of unchanged records after ``days`` were landed, for the first time or anew.

    ``people`` holds the person records of these days.  What the runs hold of the
    days is taken out, and runs are cut where one of the days falls inside.  Then
    neighbours with the same records are joined again, which also mends cuts that
    weren't needed.  Records of other days are neither read nor compared one by
    one, and everything happens within a person, after one shuffle.
    """
    new_days = F.array(*[F.lit(day) for day in sorted(days)])
    parts = F.transform(F.sequence(F.lit(0), F.lit(len(days))), lambda k: F.filter(
        F.array_except("days", new_days),
        lambda day: F.size(F.filter(new_days, lambda new: new < day)) == k))
    kept = runs.select("id", F.explode(F.filter(parts, lambda part: F.size(part) > 0)).alias("days"), "records")
    landed = record_sets(people, "id", VERSION_FIELDS).select("id", F.array("ingest_date").alias("days"), "records")
    person = Window.partitionBy("id").orderBy(F.col("days")[0])
    differs = ~F.col("records").eqNullSafe(F.lag("records").over(person))
    runs = kept.unionByName(landed).repartition("id").withColumn("_new", differs)
    return (runs.withColumn("_run", F.count_if("_new").over(person)).groupBy("id", "_run")
            .agg(F.array_sort(F.flatten(F.collect_list("days"))).alias("days"), F.first("records").alias("records"))
            .drop("_run"))


def versions_of(runs: DataFrame) -> DataFrame:
    """One row per record of every run, valid until the day before the person's next run."""
    next_start = F.lead(F.col("days")[0]).over(Window.partitionBy("id").orderBy(F.col("days")[0]))
    return runs.select("id", F.col("days")[0].alias("valid_from"), F.date_sub(next_start, 1).alias("valid_to"),
                       "records").select("id", F.inline("records"), "valid_from", "valid_to").select(
        "id", "name", "birthday", "known_for_department", "valid_from", "valid_to")


def director_versions(spark: SparkSession, raw_root: str, state_dir: str | None = None) -> DataFrame:
    """Slowly changing director dimension: one row per record version.

    The dimension is kept from run to run, and only days landed since are merged
    into it.  A late day may split a version, and a day landed anew takes the
    place of what it brought before.
    """
    raw = r.RawTables(spark, raw_root)
    state = _kept(raw, "director_versions", PERSON_STATE, state_dir)

    def merged(runs: DataFrame, days: list[dt.date]) -> DataFrame:
        return merge_person_days(runs, raw.table(r.PERSON_DETAILS).where(F.col("ingest_date").isin(days)), days)

    state.merge(day_digests(raw, [r.PERSON_DETAILS]), merged, replaces=True)
    return versions_of(state.rows())


def producer_catalogue_by_year(spark: SparkSession, raw_root: str) -> DataFrame:
    """Distinct titles per company and release year over all result pages."""
    raw = r.RawTables(spark, raw_root)
    rows = raw.table(r.COMPANY_RESULTS).where(
        (F.col("page") >= 1) & (F.col("page") <= F.col("total_pages")) & F.col("id").isNotNull())
    dated = rows.select("producer_id", "ingest_date", "id",
                        F.year(dates.strict_date(F.col("release_date"))).alias("release_year"))
    return (dated.where(F.col("release_year").isNotNull())
            .groupBy("producer_id", "release_year")
            .agg(F.count_distinct("id").alias("titles"), F.count_distinct("ingest_date").alias("days")))


def listing_top_titles(spark: SparkSession, raw_root: str, k: int = 10) -> DataFrame:
    """The ``k`` most popular titles of each listing on each day.

    A title's popularity on a day is the largest value among its rows.  The
    rank filter lets Spark keep only each group's best ``k`` rows per task
    before the shuffle (a partial window group limit), so a large listing day
    never has to meet in one task whole.
    """
    raw = r.RawTables(spark, raw_root)
    best = (raw.listings().where(F.col("id").isNotNull() & F.col("popularity").isNotNull())
            .groupBy("listing", "ingest_date", "id").agg(F.max("popularity").alias("popularity")))
    return (top_k_per_group(best, k, ["listing", "ingest_date"],
                            [F.col("popularity").desc(), F.col("id").asc()])
            .select("listing", "ingest_date", F.col("rank").cast("int").alias("rank"), "id", "popularity"))
