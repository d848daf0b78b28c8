"""Restated and incrementally kept facts against the fact built row by row in plain Python."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelmart.plans import changes
from reelmart.sources import raw as r
from tests import plain_fact


def known_in_time(row):
    return row["fetched_at"].date() <= row["ingest_date"]


def total(rows, column):
    values = [row[column] * n for row, n in rows.items() if row[column] is not None]
    return sum(values) if values else None


def by_title(rows):
    titles = {}
    for row, n in rows.items():
        titles.setdefault(row[2], Counter())[row] = n
    return titles


def change_rows(day, before, after):
    old, new = by_title(before), by_title(after)
    for title in old.keys() | new.keys():
        a, b = old.get(title, Counter()), new.get(title, Counter())
        if a != b:
            yield (day, title, "new" if not a else "gone" if not b else "changed", (a - b).total(), (b - a).total(),
                   (total(b, 10) or 0) - (total(a, 10) or 0), (total(b, 11) or 0) - (total(a, 11) or 0))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_restatement_equals_both_builds(spark, data_root, scale):
    tables = plain_fact.load(f"{data_root}/{scale}")
    expected = []
    for day in plain_fact.days(tables):
        first, final = plain_fact.fact(tables, day, known_in_time), plain_fact.fact(tables, day)
        changed = len(list(change_rows(day, first, final)))
        expected.append((day, first.total(), final.total(), total(first, 10), total(final, 10),
                         total(first, 11), total(final, 11), changed))
    assert sorted(map(tuple, changes.fact_restatement(spark, f"{data_root}/{scale}").collect())) == expected
    assert any(row[-1] for row in expected)


def copy_tables(spark, source, target, edit=lambda name, df: df):
    """The fact's tables under a new root, on their first four days, after ``edit``."""
    for name in plain_fact.TABLES:
        df = r.RawTables(spark, source).table(name).where(F.col("ingest_date") < F.lit(dt.date(2026, 11, 25)))
        edit(name, df).coalesce(1).write.parquet(f"{target}/{name}.parquet")


def test_restatement_without_late_rows(spark, data_root, scratch):
    copy_tables(spark, f"{data_root}/odd", scratch,
                lambda name, df: df.withColumn("fetched_at", F.col("ingest_date").cast("timestamp")))
    for row in changes.fact_restatement(spark, scratch).collect():
        assert (row["first_rows"], row["first_revenue"], row["first_profit"], row["changed_titles"]) == (
            row["final_rows"], row["final_revenue"], row["final_profit"], 0)


def edited(name, df):
    """Made-up edits of one day: titles dropped, revenues raised, a director's credits gone, rows repeated."""
    day, key = F.col("ingest_date") == F.lit(dt.date(2026, 11, 23)), F.xxhash64("id")
    if name == "movie_details_raw":
        df = df.where(~day | (key % 7 != 0)).withColumn("revenue", F.when(day & (key % 5 == 0), 1).otherwise(F.col("revenue")))
    elif name == "person_credits_raw":
        df = df.where(~day | (key % 4 != 0))
    return df.unionByName(df.where(key % 3 == 0))


def test_stored_fact_follows_the_input(spark, data_root, scratch):
    copy_tables(spark, f"{data_root}/odd", f"{scratch}/a")
    copy_tables(spark, f"{data_root}/odd", f"{scratch}/b", edited)
    for root in "ab":
        tables = plain_fact.load(f"{scratch}/{root}")
        stored = changes.StoredFact(r.RawTables(spark, f"{scratch}/{root}"), f"{scratch}/state")
        got = changes.incremental_fact(spark, f"{scratch}/{root}", f"{scratch}/state")
        expected, before = [], Counter()
        for day in plain_fact.days(tables):
            after = plain_fact.fact(tables, day)
            expected += change_rows(day, before, after)
            before = after
            assert Counter(map(tuple, stored.fact(day).collect())) == after
        assert sorted(map(tuple, got.collect())) == sorted(expected)
        assert stored.update() == []  # finished days aren't repeated


def test_only_changed_titles_are_decoded(spark, data_root):
    raw = r.RawTables(spark, f"{data_root}/odd")
    plan = changes.day_change(raw, dt.date(2026, 11, 29), dt.date(2026, 11, 30))._jdf.queryExecution().optimizedPlan()
    above, below = plan.toString().split("Filter (differs", 1)
    assert "Generate explode(CASE WHEN ((StartsWith(trim(production_companies" in above
    assert "trim(production_companies" not in below
