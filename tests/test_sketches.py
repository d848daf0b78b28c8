"""Estimates of every span against exact counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelmart.functions import dates
from reelmart.plans import decode, sketches
from reelmart.sources import raw as r


def exact(spark, root):
    """Exact titles per (from, to, genre), from sets of title ids."""
    details = r.RawTables(spark, root).table(r.MOVIE_DETAILS)
    rows = details.select("ingest_date", "id", F.year(dates.strict_date(F.col("release_date"))).alias("year"),
                          F.explode(decode.LIST_DECODERS["genres"](F.col("genres"))["id"]).alias("genre"))
    found = [tuple(row) for row in rows.where("year is not null and genre is not null").distinct().collect()]
    days = sorted(row[0] for row in details.select("ingest_date").distinct().collect())
    counts = {}
    for start in days:
        for end in (day for day in days if day >= start):
            titles = {}
            for day, title, year, genre in found:
                if start <= day <= end and end.year - 4 <= year <= end.year:
                    titles.setdefault(genre, set()).add(title)
            counts |= {(start, end, genre): len(ids) for genre, ids in titles.items()}
    return counts


def check(got, expected):
    got = {(row["from_date"], row["to_date"], row["genre_id"]): row["titles"] for row in got.collect()}
    assert got.keys() == expected.keys()
    for key, n in expected.items():
        assert abs(got[key] - n) <= max(2, 0.05 * n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_span_is_close(spark, data_root, scale):
    root = f"{data_root}/{scale}"
    check(sketches.genre_volume_by_span(spark, root), exact(spark, root))


def test_spans_across_a_new_year_and_new_days(spark, scratch):
    """Made-up titles: 3,000 of one genre a day, half of them the day before's, and release years at the edge."""
    def land(days):
        rows = spark.range(3000 * days).select(
            "*", F.explode(F.sequence(F.lit(0), F.lit(1))).alias("again")).select(
            "id", F.expr("date_add(date'2025-12-29', cast(id div 3000 + again as int))").alias("ingest_date"),
            F.lit("[{'id': 5, 'name': 'Drama'}]").alias("genres"),
            F.concat((F.lit(2020) + F.col("id") % 8).cast("string"), F.lit("-03-01")).alias("release_date"))
        missing = [f for f in spark.createDataFrame([], r.SCHEMAS[r.MOVIE_DETAILS]).schema if f.name not in rows.columns]
        rows = rows.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])
        rows.write.mode("overwrite").parquet(f"{scratch}/raw/{r.MOVIE_DETAILS}.parquet")

    for days in (2, 5):
        land(days)
        got = sketches.genre_volume_by_span(spark, f"{scratch}/raw", target=f"{scratch}/sketches")
        check(got, exact(spark, f"{scratch}/raw"))
    assert dt.date(2026, 1, 3) in {row["to_date"] for row in got.select("to_date").distinct().collect()}


def test_spans_read_only_stored_summaries(spark, sf_dir, scratch):
    got = sketches.genre_volume_by_span(spark, sf_dir, target=scratch)
    assert not any(r.MOVIE_DETAILS in name for name in got.inputFiles())
