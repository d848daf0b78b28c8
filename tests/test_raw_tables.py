"""Reading the landed tables."""

import datetime as dt

import pytest

from reelmart.sources import raw as r


def test_newest_day_comes_from_footers(spark, sf_dir, scratch):
    tables = r.RawTables(spark, sf_dir)
    plan = tables.newest(r.NOW_PLAYING, r.GENRE_LIST)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PushedAggregation: [MAX(ingest_date)]") == 2
    assert tables.latest_day() == dt.date(2026, 11, 30)
    tables.table(r.NOW_PLAYING).write.partitionBy("ingest_date").parquet(f"{scratch}/{r.NOW_PLAYING}.parquet")
    assert r.RawTables(spark, scratch).latest_day(r.NOW_PLAYING) == dt.date(2026, 11, 30)


def test_no_landed_rows(spark, scratch):
    spark.createDataFrame([], r.SCHEMAS[r.NOW_PLAYING]).write.parquet(f"{scratch}/{r.NOW_PLAYING}.parquet")
    with pytest.raises(ValueError):
        r.RawTables(spark, scratch).latest_day(r.NOW_PLAYING)
