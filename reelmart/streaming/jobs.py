"""Streaming jobs over arriving raw files.

Every job reads its tables as file streams, keeps its progress in a
checkpoint folder and runs with an ``availableNow`` trigger: it processes
whatever has arrived, stops, and picks up from the checkpoint next time.

Landing appends through the Parquet file sink, whose commit log makes a replayed
micro-batch invisible.  The other jobs fold all rows of a key into one: a count, a
smallest value, the latest record.  Spark keeps these folds in its streaming state
store, from which they are read back as a table.  The state has one entry per key
and no watermark, so a row counts however late it arrives, and the store removes
the files of past batches itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.plans import history
from reelmart.session import job_dir
from reelmart.sources import raw as r
from reelmart.sources.storage import _hadoop_path


@dataclass
class StreamPaths:
    """Where a streaming job keeps its output and its progress."""
    output: str
    checkpoint: str

    @classmethod
    def under(cls, spark: SparkSession, name: str, raw_root: str) -> "StreamPaths":
        key = hashlib.sha1(raw_root.rstrip("/").encode()).hexdigest()[:12]
        base = job_dir(spark, "streams", name, key)
        return cls(base + "/output", base + "/checkpoint")


def table_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A stream of the rows of the Parquet files arriving at ``path``.

    ``path`` may be one file or a folder of files; the schema is fixed from
    the files present when the stream is defined.
    """
    fs, p = _hadoop_path(spark, path)
    # A stream's source is a folder or a pattern; this one matches the one file only.
    source = path if fs.exists(p) and fs.getFileStatus(p).isDirectory() else f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(spark.read.parquet(source).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def folded(rows: DataFrame, keys: list[str], folds: dict[str, Column], checkpoint: str) -> DataFrame:
    """One row per key with the folds of all its rows so far, after taking in what has arrived.

    ``folds`` are aggregates whose running value is their result, such as counts,
    sums and extremes.  The state store reads as (key, value) structs, the values
    in the order of the folds.
    """
    totals = rows.groupBy(*keys).agg(*[fold.alias(name) for name, fold in folds.items()])
    _run(totals.writeStream.outputMode("update").format("noop"), checkpoint)
    types = {field.name: field.dataType.simpleString() for field in totals.schema}

    def named(struct: str, names: Iterable[str]) -> Column:
        return F.col(struct).cast("struct<" + ", ".join(f"{n}: {types[n]}" for n in names) + ">").alias(struct)

    state = rows.sparkSession.read.format("statestore").load(checkpoint)
    return state.select(named("key", keys), named("value", folds)).select("key.*", "value.*")


def listing_streams(spark: SparkSession, sources: dict[str, str], max_files: int | None) -> DataFrame:
    """Both listing streams stacked, with a ``listing`` column."""
    streams = [table_stream(spark, path, max_files).withColumn("listing", F.lit(listing))
               for listing, path in sources.items()]
    return reduce(DataFrame.unionByName, streams)


def default_listing_sources(raw_root: str) -> dict[str, str]:
    """Listing name -> path of its landed table under ``raw_root``."""
    raw_root = raw_root.rstrip("/")
    return {"now_playing": f"{raw_root}/{r.NOW_PLAYING}.parquet",
            "upcoming": f"{raw_root}/{r.UPCOMING}.parquet"}


# ------------------------------------------------------------------ landing

LANDED_COLUMNS = ["listing", "id", "ingest_date", "page", "genre_ids", "original_language",
                  "original_title", "popularity", "release_date", "title", "vote_average",
                  "vote_count", "fetched_at"]


def land_listings(spark: SparkSession, sources: dict[str, str], paths: StreamPaths,
                  max_files: int | None = None) -> DataFrame:
    """Append arriving listing rows to storage partitioned by their ingest day."""
    rows = listing_streams(spark, sources, max_files).select(*LANDED_COLUMNS)
    _run(rows.writeStream.format("parquet").partitionBy("ingest_date").option("path", paths.output),
         paths.checkpoint)
    return spark.read.parquet(paths.output).select(*LANDED_COLUMNS)


def stream_listing_landing(spark: SparkSession, raw_root: str) -> DataFrame:
    """Land both listings continuously into day partitions, exactly once."""
    return land_listings(spark, default_listing_sources(raw_root),
                         StreamPaths.under(spark, "listing_landing", raw_root))


# ------------------------------------------------------------------- counts

def count_listings(spark: SparkSession, sources: dict[str, str], checkpoint: str,
                   max_files: int | None = None) -> DataFrame:
    """Per listing and day: distinct titles and rows, updated as rows arrive."""
    per_id = folded(listing_streams(spark, sources, max_files), ["listing", "ingest_date", "id"],
                    {"rows": F.count(F.lit(1))}, checkpoint)
    return (per_id.groupBy("listing", "ingest_date")
            .agg(F.count("id").alias("titles"), F.sum("rows").cast("bigint").alias("rows")))


def stream_listing_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Streaming per-day listing counts that accept rows however late they come."""
    return count_listings(spark, default_listing_sources(raw_root),
                          StreamPaths.under(spark, "listing_counts_state", raw_root).checkpoint)


# ------------------------------------------------------------------- upsert

def upsert_movies(spark: SparkSession, sources: dict[str, str], checkpoint: str,
                  max_files: int | None = None) -> DataFrame:
    """Merge arriving listing rows into the current-state title table keyed by id.

    Each title's state is a fold that takes rows in any order, so batch
    boundaries, arrival order and restarts all end in the same table.
    """
    rows = listing_streams(spark, sources, max_files).where(F.col("id").isNotNull())
    return history.current_table(folded(rows, ["id"], history.current_folds(), checkpoint))


def stream_movies_upsert(spark: SparkSession, raw_root: str) -> DataFrame:
    """Streaming upsert of listing rows into the current-state title table."""
    return upsert_movies(spark, default_listing_sources(raw_root),
                         StreamPaths.under(spark, "movies_upsert_state", raw_root).checkpoint)


# ---------------------------------------------------------------- dedup

DETAIL_RECORD = ["id", "ingest_date", "budget", "genres", "original_title", "production_companies",
                 "production_countries", "release_date", "revenue", "title"]


def dedup_details(spark: SparkSession, source: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Distinct detail records with the earliest fetch time among their copies."""
    return folded(table_stream(spark, source, max_files), DETAIL_RECORD,
                  {"first_fetched_at": F.min("fetched_at")}, checkpoint)


def stream_details_dedup(spark: SparkSession, raw_root: str) -> DataFrame:
    """Streaming removal of repeated title detail records across batches and restarts."""
    return dedup_details(spark, f"{raw_root.rstrip('/')}/{r.MOVIE_DETAILS}.parquet",
                         StreamPaths.under(spark, "details_dedup_state", raw_root).checkpoint)


# ------------------------------------------------------------ company pages

def clean_company_results(spark: SparkSession, source: str, checkpoint: str,
                          max_files: int | None = None) -> DataFrame:
    """Company-to-title pairs per day with the first page showing them, as pages arrive."""
    rows = table_stream(spark, source, max_files).where(
        (F.col("page") >= 1) & (F.col("page") <= F.col("total_pages")) & F.col("id").isNotNull())
    return folded(rows.withColumn("movie_id", F.col("id")), ["ingest_date", "producer_id", "movie_id"],
                  {"first_page": F.min("page")}, checkpoint)


def stream_company_results(spark: SparkSession, raw_root: str) -> DataFrame:
    """Streaming cleanup of company result pages into company-to-title pairs per day."""
    return clean_company_results(spark, f"{raw_root.rstrip('/')}/{r.COMPANY_RESULTS}.parquet",
                                 StreamPaths.under(spark, "company_results_state", raw_root).checkpoint)
