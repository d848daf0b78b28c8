"""Title lookups next to archived responses: failed ones filled, and answers that differ from what landed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions import dates, literals
from reelmart.operators.merge import merge_with_flags
from reelmart.plans import extract
from reelmart.plans.archive import TITLE_BODY, json_object
from reelmart.plans.decode import LIST_DECODERS, typed_details_frame, write_quarantine
from reelmart.session import fresh_dir
from reelmart.sources import raw as r
from reelmart.sources.storage import Warehouse, default_warehouse

RECORD = ["budget", "revenue", "title", "original_title", "release_date", "genres", "production_companies",
          "production_countries"]


def title_answers(raw: r.RawTables) -> DataFrame:
    """Archived title responses that hold a record, as (response_id, ingest_date, fetched_at, record)."""
    rows = raw.table(r.API_RESPONSES).where(F.col("endpoint") == "title").select(
        "response_id", "ingest_date", "fetched_at", json_object(F.col("body"), TITLE_BODY).alias("record"))
    return rows.where(F.col("record.id").isNotNull())


def filled_history_details(spark: SparkSession, raw_root: str, run_date=None) -> DataFrame:
    """Detail records of every history title of the run day, from the best source that has any.

    The day's landed details come first, then the day's archived responses, then
    the title's last earlier landing.  Which source fills which title is settled
    on ids and days alone, so only the chosen records are read whole and decoded.
    Titles without any source are listed in the quarantine folder
    ``missing_history_details``.
    """
    raw = r.RawTables(spark, raw_root)
    day = raw.run_date(run_date)
    details = raw.table(r.MOVIE_DETAILS).where(F.col("ingest_date") <= F.lit(day))
    answers = title_answers(raw).where(F.col("ingest_date") == F.lit(day))
    last = details.groupBy(F.col("id").alias("movie_id")).agg(F.max("ingest_date").alias("last_day"))
    answered = answers.select(F.col("record.id").alias("movie_id")).distinct().withColumn("answered", F.lit(True))
    source = (F.when(F.col("last_day") == F.lit(day), "landed").when(F.col("answered"), "response")
              .when(F.col("last_day").isNotNull(), "earlier").otherwise("missing"))
    path = fresh_dir(spark, "history_sources")
    (extract.history_ids_frame(raw, day).join(last, "movie_id", "left").join(answered, "movie_id", "left")
     .select("movie_id", source.alias("source"),
             F.when(source == "response", F.lit(day)).when(source != "missing", F.col("last_day")).alias("source_date"))
     .write.parquet(path))
    sources = spark.read.parquet(path)
    missing = sources.where(F.col("source") == "missing")
    write_quarantine(spark, missing.select("movie_id"), "missing_history_details", raw_root)

    landed = (sources.where(F.col("source").isin("landed", "earlier"))
              .join(details.withColumnsRenamed({"id": "movie_id", "ingest_date": "source_date"}), ["movie_id", "source_date"]))
    typed = typed_details_frame(landed.withColumnsRenamed({"movie_id": "id", "source_date": "ingest_date"}))
    typed = typed.withColumn("source", F.when(F.col("ingest_date") == F.lit(day), "landed").otherwise("earlier"))
    responses = (answers.select("record.*", "ingest_date")
                 .join(sources.where(F.col("source") == "response").select(F.col("movie_id").alias("id"), "source"), "id")
                 .withColumn("release_date", dates.strict_date(F.col("release_date"))))
    columns = [F.col("id").alias("movie_id"), "source", F.col("ingest_date").alias("source_date"), *RECORD]
    filled = typed.select(*columns).unionByName(responses.select(*columns)).distinct()
    return filled.unionByName(missing, allowMissingColumns=True)


COMPARED = ["id", "budget", "genres", "original_title", "production_companies", "production_countries", "release_date",
            "revenue", "title"]


def late_response_records(spark: SparkSession, raw_root: str) -> DataFrame:
    """Archived title responses whose record differs from all landed details of the title and day.

    ``changed_fields`` names the fields whose value none of the landed rows has.
    A list that doesn't decode equals nothing.
    """
    raw = r.RawTables(spark, raw_root)
    answers = title_answers(raw).select("response_id", "ingest_date", "fetched_at", *[f"record.{c}" for c in COMPARED])
    key = ["ingest_date", "id"]
    landed = raw.table(r.MOVIE_DETAILS).groupBy("ingest_date", *r.DETAIL_FIELDS).agg(F.max("fetched_at").alias("landed_at"))
    lists = {name: decode(F.col(name)) for name, decode in LIST_DECODERS.items()}
    values = {name: lists.get(name, F.col(name)) for name in COMPARED if name != "id"}
    readable = {name: ~literals.undecodable(F.col(name), decoded) for name, decoded in lists.items()}
    landed = landed.select(*key, "landed_at", *[value.alias(f"landed_{name}") for name, value in values.items()],
                           *[flag.alias(f"readable_{name}") for name, flag in readable.items()])

    def same(name: str) -> Column:
        equal = F.col(name).eqNullSafe(F.col(f"landed_{name}"))
        return equal & F.col(f"readable_{name}") if name in readable else equal

    # One row per pair of response and landed version: a title has few versions a day.
    pairs = answers.join(landed, key).withColumns({f"same_{name}": same(name) for name in values})
    every = F.lit(True)
    for name in values:
        every &= F.col(f"same_{name}")
    changed = F.array_sort(F.filter(F.array(*[F.when(~F.col(f"any_{name}"), F.lit(name)) for name in sorted(values)]),
                                    lambda name: name.isNotNull()))
    kept = ["response_id", "ingest_date", "fetched_at", *COMPARED]
    return (pairs.groupBy(*kept).agg(
        F.max("landed_at").alias("landed_at"), F.max(every).alias("whole"),
        *[F.max(f"same_{name}").alias(f"any_{name}") for name in values])
        .where(~F.col("whole"))
        .select("response_id", "ingest_date", "fetched_at", "landed_at", *COMPARED, changed.alias("changed_fields")))


LISTING_PAGE = (
    "page STRING, total_pages STRING, results ARRAY<STRUCT<genre_ids: ARRAY<BIGINT>, id: BIGINT, original_language: STRING, "
    "original_title: STRING, popularity: DOUBLE, release_date: STRING, title: STRING, vote_average: DOUBLE, "
    "vote_count: BIGINT>>")


def replay_listing_archive(spark: SparkSession, raw_root: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Every day's title table, rebuilt from the archived listing responses alone.

    The recovered listing rows replace their days in ``recovered_listings``, all
    days in one pass.  Responses that are no listing page are listed in the
    quarantine folder ``listing_responses``.
    """
    raw = r.RawTables(spark, raw_root)
    wh = warehouse or default_warehouse(spark, raw_root)
    responses = raw.table(r.API_RESPONSES).where(F.col("endpoint").isin("now_playing", "upcoming")).select(
        "response_id", "endpoint", "page", "ingest_date", json_object(F.col("body"), LISTING_PAGE).alias("p"))
    is_page = F.col("p.page").isNotNull() & F.col("p.total_pages").isNotNull()
    rejected = responses.where(~F.coalesce(is_page, F.lit(False))).drop("p")
    write_quarantine(spark, rejected, "listing_responses", raw_root)
    listed = (responses.where(is_page).select("ingest_date", F.col("endpoint").alias("listing"), F.explode("p.results").alias("t"))
              .where(F.col("t").isNotNull()).select("listing", "t.*", "ingest_date").distinct())
    wh.replace_days("recovered_listings", listed)
    stored = wh.raw("recovered_listings").withColumnRenamed("ingest_date", "execution_date")
    fields = [*r.LISTING_FIELDS, "execution_date"]
    now, upcoming = (stored.where(F.col("listing") == name).select(*fields) for name in ("now_playing", "upcoming"))
    merged = merge_with_flags(now, upcoming, "id", fields, "is_now_playing", "is_upcoming", within="execution_date")
    return merged.select(*r.LISTING_FIELDS, "is_now_playing", "is_upcoming", "execution_date")
