"""Streaming jobs: input arrives file by file, the job stops and restarts midway,
and the final result equals the whole-table reference."""

import os
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from reelmart.streaming import jobs, jobs_sql
from tests.compare import assert_same, spark_rows


def _arrivals(sf_dir, table):
    """The table split into files by the UTC day rows were fetched, in fetch order."""
    data = pq.read_table(os.path.join(sf_dir, f"{table}.parquet"))
    days = pc.cast(pc.cast(data["fetched_at"], "timestamp[us]"), "date32")
    parts = []
    for day in sorted(set(days.to_pylist())):
        parts.append(data.filter(pc.equal(days, day)))
    return parts


def _land(parts, folder, upto, start=0):
    os.makedirs(folder, exist_ok=True)
    for i in range(start, upto):
        pq.write_table(parts[i], os.path.join(folder, f"part-{i:04d}.parquet"))


def _run_in_two_halves(tables, scratch, run):
    """Land the first half of every table's files, run, land the rest, run twice more."""
    splits = {t: _arrivals(sf, t) for t, sf in tables.items()}
    folders = {t: os.path.join(scratch, "in", t) for t in tables}
    for t, parts in splits.items():
        _land(parts, folders[t], len(parts) // 2)
    run(folders)
    for t, parts in splits.items():
        _land(parts, folders[t], len(parts), len(parts) // 2)
    result = spark_rows(run(folders))
    assert spark_rows(run(folders)) == result
    return run(folders)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listing_landing_survives_restart(spark, data_root, scratch, scale):
    sf_dir = f"{data_root}/{scale}"
    paths = jobs.StreamPaths(os.path.join(scratch, "out"), os.path.join(scratch, "cp"))
    result = _run_in_two_halves(
        {"now_playing_raw": sf_dir, "upcoming_movies_raw": sf_dir}, scratch,
        lambda f: jobs.land_listings(spark, {"now_playing": f["now_playing_raw"],
                                             "upcoming": f["upcoming_movies_raw"]}, paths, max_files=2))
    assert_same(result, jobs_sql.STREAM_LISTING_LANDING, sf_dir)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_listing_counts_survive_restart(spark, data_root, scratch, scale):
    sf_dir = f"{data_root}/{scale}"
    result = _run_in_two_halves(
        {"now_playing_raw": sf_dir, "upcoming_movies_raw": sf_dir}, scratch,
        lambda f: jobs.count_listings(spark, {"now_playing": f["now_playing_raw"],
                                              "upcoming": f["upcoming_movies_raw"]}, scratch + "/cp", max_files=1))
    assert_same(result, jobs_sql.STREAM_LISTING_COUNTS, sf_dir)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_movies_upsert_matches_current_table(spark, data_root, scratch, scale):
    sf_dir = f"{data_root}/{scale}"
    result = _run_in_two_halves(
        {"now_playing_raw": sf_dir, "upcoming_movies_raw": sf_dir}, scratch,
        lambda f: jobs.upsert_movies(spark, {"now_playing": f["now_playing_raw"],
                                             "upcoming": f["upcoming_movies_raw"]}, scratch + "/cp", max_files=3))
    assert_same(result, jobs_sql.STREAM_MOVIES_UPSERT, sf_dir)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_details_dedup_survives_restart(spark, data_root, scratch, scale):
    sf_dir = f"{data_root}/{scale}"
    result = _run_in_two_halves(
        {"movie_details_raw": sf_dir}, scratch,
        lambda f: jobs.dedup_details(spark, f["movie_details_raw"], scratch + "/cp", max_files=2))
    assert_same(result, jobs_sql.STREAM_DETAILS_DEDUP, sf_dir)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_company_results_survive_restart(spark, data_root, scratch, scale):
    sf_dir = f"{data_root}/{scale}"
    result = _run_in_two_halves(
        {"company_results_raw": sf_dir}, scratch,
        lambda f: jobs.clean_company_results(spark, f["company_results_raw"], scratch + "/cp", max_files=2))
    assert_same(result, jobs_sql.STREAM_COMPANY_RESULTS, sf_dir)


def test_many_small_batches_leave_few_files(spark, sf_dir, scratch):
    """Fifty files, one per batch, with a restart halfway; the progress folder stops growing."""
    rows = pq.read_table(os.path.join(sf_dir, "company_results_raw.parquet"))
    size = -(-len(rows) // 50)
    files = []
    for start, stop in ((0, 25), (25, 50)):
        _land([rows.slice(i * size, size) for i in range(50)], f"{scratch}/in", stop, start)
        result = jobs.clean_company_results(spark, f"{scratch}/in", f"{scratch}/cp", max_files=1)
        time.sleep(3)  # the store tidies up in the background, here every second
        files.append(sum(len(names) for _, _, names in os.walk(f"{scratch}/cp/state")))
    assert_same(result, jobs_sql.STREAM_COMPANY_RESULTS, sf_dir)
    assert files[1] < files[0] * 1.2


def test_days_that_arrive_very_late_still_count(spark, sf_dir, scratch):
    """The newest day lands first, then days three and nine days older, with a restart after each."""
    jobs_of = {
        "counts": (["now_playing_raw", "upcoming_movies_raw"], jobs_sql.STREAM_LISTING_COUNTS, lambda f, p: jobs.count_listings(
            spark, {"now_playing": f["now_playing_raw"], "upcoming": f["upcoming_movies_raw"]}, p, max_files=1)),
        "details": (["movie_details_raw"], jobs_sql.STREAM_DETAILS_DEDUP,
                    lambda f, p: jobs.dedup_details(spark, f["movie_details_raw"], p, max_files=1)),
        "companies": (["company_results_raw"], jobs_sql.STREAM_COMPANY_RESULTS,
                      lambda f, p: jobs.clean_company_results(spark, f["company_results_raw"], p, max_files=1)),
    }
    for job, (tables, sql, run) in jobs_of.items():
        folders = {t: os.path.join(scratch, job, t) for t in tables}
        whole = {t: pq.read_table(os.path.join(sf_dir, f"{t}.parquet")) for t in tables}
        days = sorted(set(whole[tables[0]]["ingest_date"].to_pylist()))
        order = [[days[-1]], [days[-4]], [days[0]], [d for d in days[1:-1] if d != days[-4]]]
        checkpoint = os.path.join(scratch, job, "cp")
        for n, landed in enumerate(order):
            for t in tables:
                os.makedirs(folders[t], exist_ok=True)
                keep = pc.is_in(whole[t]["ingest_date"], value_set=pa.array(landed, pa.date32()))
                pq.write_table(whole[t].filter(keep), os.path.join(folders[t], f"part-{n}.parquet"))
            result = run(folders, checkpoint)
        assert_same(result, sql, sf_dir)
