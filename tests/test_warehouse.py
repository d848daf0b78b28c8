"""Warehouse jobs: reference counts, reruns, failed rebuilds and resumable backfills."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelmart.plans import extract, extract_sql, history, marts, marts_sql, warehouse, warehouse_sql
from reelmart.sources import raw
from reelmart.sources.digests import FACT_SOURCES
from reelmart.sources.raw import LISTING_FIELDS as LISTING
from reelmart.sources.storage import Warehouse
from tests.compare import assert_same, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_refresh_counts_match_reference_and_rerun_is_stable(spark, data_root, scratch, scale):
    sf_dir = f"{data_root}/{scale}"
    wh = Warehouse(spark, scratch)
    first = warehouse.refresh_warehouse(spark, sf_dir, warehouse=wh)
    assert_same(first, warehouse_sql.REFRESH_WAREHOUSE, sf_dir)
    snapshot = {name: spark_rows(wh.curated(name)) for name in warehouse.CURATED_LAYER}
    second = warehouse.refresh_warehouse(spark, sf_dir, warehouse=wh)
    assert spark_rows(first) == spark_rows(second)
    assert snapshot == {name: spark_rows(wh.curated(name)) for name in warehouse.CURATED_LAYER}


def test_failed_rebuild_keeps_previous_version(spark, sf_dir, scratch):
    wh = Warehouse(spark, scratch)
    good = marts.build_movies(spark, sf_dir)
    path = wh.publish("movies", good)
    broken = good.withColumn("id", F.when(F.col("id").isNotNull(), F.raise_error(F.lit("stop"))))
    with pytest.raises(Exception):
        wh.publish("movies", broken)
    assert wh.current_version("movies") == path
    assert spark_rows(wh.curated("movies")) == spark_rows(good)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_load_raw_day_reload_keeps_one_copy(spark, data_root, scratch, scale):
    sf_dir = f"{data_root}/{scale}"
    assert_same(warehouse.load_raw_day(spark, sf_dir, target=scratch), warehouse_sql.LOAD_RAW_DAY, sf_dir)


def test_empty_batch_empties_its_day(spark, sf_dir, scratch):
    wh = Warehouse(spark, scratch)
    rows = spark.read.parquet(f"{sf_dir}/movie_details_raw.parquet")
    days = sorted(r[0] for r in rows.select("ingest_date").distinct().collect())
    wh.replace_days("movie_details_raw", rows)
    wh.replace_day("movie_details_raw", rows.where(F.lit(False)), days[0])
    left = Counter(r[0] for r in wh.raw("movie_details_raw").select("ingest_date").collect())
    assert days[0] not in left and set(left) == set(days[1:])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_expire_matches_reference_and_is_repeatable(spark, data_root, scratch, scale):
    sf_dir = f"{data_root}/{scale}"
    kept = warehouse.expire_raw_partitions(spark, sf_dir, target=scratch)
    assert_same(kept, warehouse_sql.EXPIRE_RAW_PARTITIONS, sf_dir)
    again = warehouse.expire_raw_partitions(spark, sf_dir, target=scratch)
    assert spark_rows(again) == spark_rows(kept)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_round_trips(spark, data_root, scratch, scale):
    sf_dir = f"{data_root}/{scale}"
    out = os.path.join(scratch, "movies_flat")
    assert_same(warehouse.export_movies_flat(spark, sf_dir, out_dir=out), warehouse_sql.EXPORT_MOVIES_FLAT, sf_dir)
    again = warehouse.export_movies_flat(spark, sf_dir, out_dir=out)
    assert_same(again, warehouse_sql.EXPORT_MOVIES_FLAT, sf_dir)


def test_backfill_matches_daily_facts_and_resumes(spark, sf_dir, scratch):
    target = os.path.join(scratch, "facts")
    first = spark_rows(warehouse.backfill_fact_days(spark, sf_dir, target=target))
    days = sorted(r[0] for r in spark.read.parquet(f"{sf_dir}/movie_details_raw.parquet")
                  .select("ingest_date").distinct().collect())
    expected = Counter()
    for day in days:
        fact = marts.build_fact(spark, sf_dir, run_date=day)
        row = fact.agg(F.count(F.lit(1)), F.count_distinct("id"), F.sum("budget_split"),
                       F.sum("revenue_split"), F.sum("profit_split")).first()
        expected[(day.isoformat(), *row)] += 1
    assert first == expected
    day_folder = os.path.join(target, f"run_date={days[0].isoformat()}")
    marker = os.path.join(day_folder, *os.listdir(day_folder), "_SUCCESS")
    stamp = os.stat(marker).st_mtime_ns
    assert spark_rows(warehouse.backfill_fact_days(spark, sf_dir, target=target)) == first
    assert os.stat(marker).st_mtime_ns == stamp


def test_backfill_builds_reloaded_days_again_and_reports_empty_ones(spark, sf_dir, scratch):
    root, target = os.path.join(scratch, "raw"), os.path.join(scratch, "facts")
    tables = raw.RawTables(spark, sf_dir)
    last = tables.latest_day()
    for name in FACT_SOURCES:
        tables.day(name, last).write.parquet(f"{root}/{name}.parquet")
    # A day with details of a title that no listing or history leads to: it has no facts.
    stray = tables.day(raw.MOVIE_DETAILS, last).limit(1).withColumn("id", F.lit(-1).cast("long")).withColumn(
        "ingest_date", F.date_sub("ingest_date", 1)).withColumn("production_companies", F.lit("[]"))
    details = f"{root}/{raw.MOVIE_DETAILS}.parquet"
    stray.write.mode("append").parquet(details)
    before = {r.run_date: r for r in warehouse.backfill_fact_days(spark, root, target=target).collect()}
    assert len(before) == 2 and min(before.items())[1].fact_rows == 0
    doubled = spark.read.parquet(details).withColumn("budget", F.col("budget") * 2).collect()
    spark.createDataFrame(doubled, spark.read.parquet(details).schema).write.mode("overwrite").parquet(details)
    after = {r.run_date: r for r in warehouse.backfill_fact_days(spark, root, target=target).collect()}
    assert after[last].fact_rows == before[last].fact_rows and after[last].budget > 1.9 * before[last].budget


def test_extract_raw_day_writes_seven_partitions(spark, sf_dir, scratch):
    wh = Warehouse(spark, scratch)
    counts = {r.table_name: r.row_count for r in warehouse.extract_raw_day(spark, sf_dir, warehouse=wh).collect()}
    assert set(counts) == set(warehouse.RAW_LAYER)
    assert counts["movies_x_director_raw"] == extract.director_bridge(spark, sf_dir).count()
    again = {r.table_name: r.row_count for r in warehouse.extract_raw_day(spark, sf_dir, warehouse=wh).collect()}
    assert again == counts


def test_bridge_and_lookup_store_their_day_partitions(spark, sf_dir, scratch):
    wh = Warehouse(spark, scratch)
    bridge = spark_rows(extract.director_bridge(spark, sf_dir, warehouse=wh))
    assert bridge == spark_rows(extract.director_bridge(spark, sf_dir, warehouse=wh))
    lookup = extract.history_details_lookup(spark, sf_dir, warehouse=wh).collect()
    rejected = {r.movie_id for r in wh.raw("rejected_history_ids").collect()}
    found_details = {r.id for r in wh.raw("movies_details_raw").collect()}
    assert rejected == {r.movie_id for r in lookup if not r.found}
    assert found_details == {r.movie_id for r in lookup if r.found}
    assert rejected and found_details


def test_dimensions_are_replaced_not_appended(spark, sf_dir, scratch):
    wh = Warehouse(spark, scratch)
    first = spark_rows(marts.build_producers(spark, sf_dir, warehouse=wh))
    second = spark_rows(marts.build_producers(spark, sf_dir, warehouse=wh))
    assert first == second == spark_rows(wh.curated("producers_details"))
    assert sum(first.values()) == wh.raw("producers_details_raw").count()


def test_change_feed_is_stored_by_day(spark, sf_dir, scratch):
    out = os.path.join(scratch, "feed")
    feed = spark_rows(history.details_change_feed(spark, sf_dir, out_dir=out))
    assert any(name.startswith("ingest_date=") for name in os.listdir(out))
    assert spark_rows(history.details_change_feed(spark, sf_dir, out_dir=out)) == feed


def test_append_adds_and_replace_restores_one_copy(spark, sf_dir, scratch):
    wh = Warehouse(spark, scratch)
    rows = spark.read.parquet(f"{sf_dir}/genre_list_raw.parquet")
    day = rows.agg(F.max("ingest_date")).first()[0]
    batch = rows.where(F.col("ingest_date") == F.lit(day))
    wh.append_day("genre_list_raw", batch, day)
    wh.append_day("genre_list_raw", batch, day)
    assert wh.raw("genre_list_raw").count() == 2 * batch.count()
    wh.replace_day("genre_list_raw", batch, day)
    assert spark_rows(wh.raw("genre_list_raw").select(*batch.columns)) == spark_rows(batch)


def test_extract_raw_day_partitions_match_their_jobs(spark, sf_dir, scratch):
    wh = Warehouse(spark, scratch)
    warehouse.extract_raw_day(spark, sf_dir, warehouse=wh)
    day = spark.read.parquet(f"{sf_dir}/now_playing_raw.parquet").agg(F.max("ingest_date")).first()[0]

    def stored(name, *columns):
        return wh.raw(name).where(F.col("ingest_date") == F.lit(day)).select(*columns)

    assert_same(stored("movies_x_director_raw", "movie_id", "director_id"), extract_sql.DIRECTOR_BRIDGE, sf_dir)
    assert_same(stored("producers_details_raw", "id", "name"), marts_sql.BUILD_PRODUCERS, sf_dir)
    assert_same(stored("genres_with_counts_raw", "id", "name", "count"), marts_sql.BUILD_GENRES, sf_dir)
    for name in ("now_playing_raw", "upcoming_movies_raw"):
        landed = spark.read.parquet(f"{sf_dir}/{name}.parquet").where(F.col("ingest_date") == F.lit(day))
        assert spark_rows(stored(name, *LISTING)) == spark_rows(landed.select(*LISTING))
    found = {r.movie_id for r in extract.history_details_lookup(spark, sf_dir).collect() if r.found}
    assert {r.id for r in stored("movies_details_raw", "id").collect()} == found


def test_listings_keep_all_their_pages(spark, data_root):
    tables = raw.RawTables(spark, f"{data_root}/sf0.1")
    day = tables.latest_day()
    listed = tables.day(raw.NOW_PLAYING, day)
    assert listed.where("page > 1").count() > 0
    assert warehouse.raw_day_frames(tables, day)["now_playing_raw"].count() == listed.count()
    first = warehouse.raw_day_frames(tables, day, pages=1)["now_playing_raw"]
    assert first.count() == listed.where("page = 1").count()


def test_producer_share_changes_follow_daily_shares(spark, sf_dir, scratch):
    got = {(r.producer_id, r.run_date): r for r in
           warehouse.producer_share_changes(spark, sf_dir, target=os.path.join(scratch, "facts")).collect()}
    days = sorted({d for _, d in got})
    daily = {}
    for day in days:
        for row in marts.producer_shares(spark, sf_dir, run_date=day).collect():
            daily[(row.producer_id, day)] = row
    assert set(got) == set(daily)
    last_seen = {}
    for producer, day in sorted(daily, key=lambda k: (k[0], k[1])):
        row, before = daily[(producer, day)], last_seen.get(producer)
        out = got[(producer, day)]
        assert (out.movies, out.budget, out.revenue, out.profit) == (row.movies, row.budget, row.revenue, row.profit)
        if before is None:
            assert out.previous_run_date is None and out.profit_change is None
        else:
            assert out.previous_run_date == before[0]
            assert out.movies_change == row.movies - before[1].movies
            expected = None if row.profit is None or before[1].profit is None else row.profit - before[1].profit
            assert out.profit_change == expected
        last_seen[producer] = (day, row)


def test_create_warehouse_tables_partitions_raw_tables_by_day(spark, sf_dir, scratch):
    wh = Warehouse(spark, scratch)
    tables = warehouse.create_warehouse_tables(spark, sf_dir, warehouse=wh)
    assert len(tables) == len(warehouse.RAW_LAYER)
    for table in tables:
        partitions = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
        assert partitions == ["ingest_date"]
        assert spark.table(table).count() == 0


def test_strict_load_refuses_bad_days(spark, data_root, scratch):
    sf_dir = f"{data_root}/sf0.01"
    days = [tuple(row) for row in warehouse.strict_fact_load(spark, sf_dir, Warehouse(spark, scratch)).orderBy("run_date").collect()]
    good, rows = None, 0
    for day, loaded, bad, table_date, table_rows in days:
        fact = marts.fact_frame(raw.RawTables(spark, sf_dir), day)
        texts = spark.read.parquet(f"{sf_dir}/movie_details_raw.parquet").where(F.col("ingest_date") == F.lit(day))
        titles = {row[0] for row in fact.select("id").distinct().collect()}
        assert bad == len({i for i, text in texts.select("id", "release_date").collect()
                           if i in titles and text is not None and not is_iso_date(text)})
        good, rows = (good, rows) if bad else (day, fact.count())
        assert (loaded, table_date, table_rows) == (not bad, good, rows)


def is_iso_date(text):
    try:
        return dt.date.fromisoformat(text).isoformat() == text
    except ValueError:
        return False


def test_daily_run_is_read_by_name(spark, data_root):
    sf_dir = f"{data_root}/odd"
    first = {row[0]: (row[1], row[2]) for row in warehouse.daily_warehouse_run(spark, sf_dir, schema="daily_test").collect()}
    again = {row[0]: (row[1], row[2]) for row in warehouse.daily_warehouse_run(spark, sf_dir, schema="daily_test").collect()}
    assert first == again and len(first) == 12
    fact = marts.build_fact(spark, sf_dir)
    assert first["movies_details"] == (fact.columns, fact.count())
    assert spark_rows(spark.table("daily_test.movies_details")) == spark_rows(fact)
    assert all(columns[-1] == "ingest_date" for name, (columns, _) in first.items() if name.endswith("_raw"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fact_from_tables_stored_by_title_shuffles_nothing(spark, data_root, scratch, scale):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = marts.fact_by_title(spark, f"{data_root}/{scale}", warehouse=Warehouse(spark, scratch))
        plan = fact._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan and plan.count("Bucketed: true") == 2
        assert_same(fact, marts_sql.BUILD_FACT, f"{data_root}/{scale}")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
