"""Landed JSON responses read back into exactly the raw rows they were built from."""

import os
from functools import reduce

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelmart.sources import responses
from reelmart.sources.raw import RawTables
from tests.compare import spark_rows

LISTING_TITLE = ["id", "genre_ids", "original_language", "original_title", "popularity", "release_date",
                 "title", "vote_average", "vote_count", "adult", "video", "overview", "poster_path",
                 "backdrop_path"]
COMPANY_TITLE = ["id", "title", "original_language", "release_date", "popularity", "vote_count",
                 "vote_average", "genre_ids", "overview", "poster_path"]


def _land(df, folder):
    df.write.mode("overwrite").json(folder)
    return folder


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listing_responses_round_trip(spark, data_root, scratch, scale):
    raw = RawTables(spark, f"{data_root}/{scale}")
    rows = raw.table("now_playing_raw")
    # One response per landed page: its titles in landing order.
    pages = (rows.withColumn("_n", F.monotonically_increasing_id())
             .groupBy("ingest_date", "page", "fetched_at")
             .agg(F.array_sort(F.collect_list(F.struct("_n", *LISTING_TITLE))).alias("results"))
             .withColumn("results", F.transform("results", lambda t: t.dropFields("_n"))))
    landed = responses.read_responses(spark, _land(pages, os.path.join(scratch, "np")), "listing")
    assert spark_rows(responses.listing_rows(landed)) == spark_rows(rows)
    first = responses.listing_rows(landed, max_pages=1)
    assert spark_rows(first) == spark_rows(rows.where(F.col("page") <= 1))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_company_page_responses_round_trip(spark, data_root, scratch, scale):
    raw = RawTables(spark, f"{data_root}/{scale}")
    rows = raw.table("company_results_raw")
    keys = ["producer_id", "ingest_date", "page", "total_pages", "total_results", "fetched_at"]
    # Rows of an empty response carry no title fields; every other row is an element.
    has_title = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in COMPANY_TITLE])
    # A page landed twice at the same fetch time is two responses: number the copies.
    copy = F.row_number().over(Window.partitionBy(*keys, "position").orderBy(F.monotonically_increasing_id()))
    pages = (rows.withColumn("_copy", copy).groupBy(*keys, "_copy")
             .agg(F.array_sort(F.collect_list(F.when(has_title, F.struct("position", *COMPANY_TITLE))))
                  .alias("results"))
             .withColumn("results", F.transform("results", lambda t: t.dropFields("position")))
             .drop("_copy"))
    landed = responses.read_responses(spark, _land(pages, os.path.join(scratch, "cp")), "company_page")
    # Positions are re-derived from the order inside each response; the odd
    # tables repeat single rows inside a page, which no response can hold at
    # their original position, so there only the other columns are compared.
    got = responses.company_page_rows(landed)
    if scale == "odd":
        got, rows = got.drop("position"), rows.drop("position")
    assert spark_rows(got) == spark_rows(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_credit_and_genre_responses_round_trip(spark, data_root, scratch, scale):
    raw = RawTables(spark, f"{data_root}/{scale}")
    for table, kind in (("movie_credits_raw", "movie_credits"), ("person_credits_raw", "person_credits")):
        rows = raw.table(table)
        landed = responses.read_responses(spark, _land(rows, os.path.join(scratch, table)), kind)
        assert spark_rows(responses.credit_rows(landed)) == spark_rows(rows)
    genres = raw.table("genre_list_raw")
    lists = genres.groupBy("ingest_date", "fetched_at").agg(
        F.collect_list(F.struct("id", "name")).alias("genres"))
    landed = responses.read_responses(spark, _land(lists, os.path.join(scratch, "gl")), "genre_list")
    assert spark_rows(responses.genre_list_rows(landed)) == spark_rows(genres)
    totals = raw.table("genre_year_totals_raw")
    landed = responses.read_responses(spark, _land(totals, os.path.join(scratch, "gt")), "genre_total")
    assert spark_rows(responses.genre_total_rows(landed)) == spark_rows(totals)
