"""A hand-built day of landed responses walked through the whole extraction."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelmart.plans import extract, marts, warehouse
from reelmart.sources.raw import SCHEMAS, RawTables
from reelmart.sources.storage import Warehouse

RUN = dt.date(2021, 6, 7)
FETCHED = dt.datetime(2021, 6, 7, 12, 0)


def _write(spark, root, table, records):
    columns = spark.createDataFrame([], SCHEMAS[table]).columns
    rows = [tuple({"ingest_date": RUN, "fetched_at": FETCHED, **rec}.get(c) for c in columns) for rec in records]
    spark.createDataFrame(rows, SCHEMAS[table]).write.mode("overwrite").parquet(os.path.join(root, f"{table}.parquet"))


def _crew(*pairs):
    return [{"id": person, "name": f"p{person}", "department": "Directing", "job": job} for person, job in pairs]


def _credits(*pairs):
    return [{"id": movie, "title": f"t{movie}", "release_date": "2020-01-01", "department": "Directing", "job": job}
            for movie, job in pairs]


def _companies(*ids):
    return repr([{"id": i, "logo_path": None, "name": f"c{i}", "origin_country": "US"} for i in ids])


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("landed"))
    _write(spark, root, "now_playing_raw", [{"id": 1, "page": 1}, {"id": 2, "page": 1}])
    _write(spark, root, "upcoming_movies_raw", [{"id": 2, "page": 1}, {"id": 3, "page": 1}])
    _write(spark, root, "movie_details_raw", [
        {"id": 1, "budget": 100, "revenue": 10, "production_companies": _companies(10, 20), "release_date": "2021-05-01"},
        {"id": 2, "budget": 100, "revenue": 10, "production_companies": _companies(10), "release_date": "2021-05-01"},
        {"id": 3, "budget": 100, "revenue": 10, "production_companies": "[]", "release_date": "2021-05-01"},
    ])
    _write(spark, root, "movie_credits_raw", [
        {"id": 1, "crew": _crew((100, "Director"), (900, "Producer"))},
        {"id": 2, "crew": _crew((100, "Director"), (200, "Director"))},
        {"id": 3, "crew": _crew((901, "Assistant Director"), (902, "director"))},
    ])
    # The service is asked for a director once per listed title they direct.
    _write(spark, root, "person_details_raw", [{"id": 100, "name": "Ana"}, {"id": 100, "name": "Ana"},
                                               {"id": 200, "name": "Bo"}])
    _write(spark, root, "person_credits_raw", [
        {"id": 100, "crew": _credits((1, "Director"), (2, "Director"), (5, "Director"), (6, "Writer"))},
        {"id": 100, "crew": _credits((1, "Director"), (2, "Director"), (5, "Director"), (6, "Writer"))},
        {"id": 200, "crew": _credits((2, "Director"))},
    ])
    page = {"total_results": 3, "release_date": "2020-03-01"}
    _write(spark, root, "company_results_raw", [
        {"producer_id": 10, "page": 1, "total_pages": 2, "position": 0, "id": 1, **page},
        {"producer_id": 10, "page": 1, "total_pages": 2, "position": 1, "id": 2, **page},
        {"producer_id": 10, "page": 2, "total_pages": 2, "position": 0, "id": 5, **page},
        {"producer_id": 20, "page": 1, "total_pages": 0, "total_results": 0},
    ])
    _write(spark, root, "genre_list_raw", [{"id": 28, "name": "Action"}, {"id": 35, "name": "Comedy"}])
    totals = [{"genre_id": 28, "year": 2016, "total_results": 1000}]
    totals += [{"genre_id": 28, "year": y, "total_results": y - 2016} for y in range(2017, 2022)]
    totals += [{"genre_id": 35, "year": y, "total_results": 0} for y in range(2017, 2022)]
    _write(spark, root, "genre_year_totals_raw", totals)
    return root


def test_seeds_producers_and_directors(spark, landed):
    assert {r.id for r in extract.seed_movie_ids(spark, landed, RUN).collect()} == {1, 2, 3}
    producers = marts.producers_frame(RawTables(spark, landed), RUN).collect()
    assert {r.id for r in producers} == {10, 20}
    assert {(r.director_id, r.occurrences) for r in extract.seed_director_ids(spark, landed, RUN).collect()} == \
        {(100, 2), (200, 1)}


def test_bridge_repeats_each_director_once_per_seed_title(spark, landed, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    bridge = Counter((r.movie_id, r.director_id) for r in extract.director_bridge(spark, landed, RUN, wh).collect())
    assert bridge == Counter({(1, 100): 2, (2, 100): 2, (5, 100): 2, (2, 200): 1})


def test_history_lookup_and_genre_counts(spark, landed, tmp_path):
    history = {(r.movie_id, r.producer_id) for r in extract.producer_history(spark, landed, RUN).collect()}
    assert history == {(1, 10), (2, 10), (5, 10)}
    wh = Warehouse(spark, str(tmp_path))
    lookup = {r.movie_id: r.found for r in extract.history_details_lookup(spark, landed, RUN, wh).collect()}
    assert lookup == {1: True, 2: True, 5: False}
    assert {r.movie_id for r in wh.raw("rejected_history_ids").collect()} == {5}
    genres = {r.id: r["count"] for r in marts.genre_counts_frame(RawTables(spark, landed), RUN).collect()}
    assert genres == {28: 15, 35: 0}


def test_raw_day_and_director_dimension(spark, landed, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    counts = {r.table_name: r.row_count for r in warehouse.extract_raw_day(spark, landed, RUN, wh).collect()}
    assert counts["director_details_raw"] == 3
    assert counts["movies_x_director_raw"] == 7
    assert counts["producers_details_raw"] == 2
    assert counts["movies_details_raw"] == 2
    directors = marts.build_directors(spark, landed, RUN, warehouse=wh)
    assert directors.count() == 2
    assert directors.where(F.col("created_at") == F.lit(RUN)).count() == 2
