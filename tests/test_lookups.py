"""Filled lookups, late responses, replayed listings and erased people, against plain Python over the same rows."""

import ast
import datetime as dt
import json
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from reelmart.plans import erasure, extract, lookups
from reelmart.sources import raw as r
from reelmart.sources.storage import Warehouse
from tests.compare import norm, spark_rows
from tests.plain_fact import _date

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])
LISTS = {"genres": ["id", "name"], "production_companies": ["id", "logo_path", "name", "origin_country"],
         "production_countries": ["iso_3166_1", "name"]}


def rows_of(folder, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con.sql(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')").to_arrow_table().to_pylist()


def shaped(items, fields):
    return None if items is None else tuple(tuple(item.get(f) for f in fields) for item in items)


UNREADABLE = "unreadable"


def landed_list(text, fields):
    if text is None:
        return None
    try:
        return shaped(ast.literal_eval(text), fields)
    except (SyntaxError, ValueError):
        return UNREADABLE


def whole_object(body):
    try:
        value = json.loads(body)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def title_answers(folder):
    for row in rows_of(folder, r.API_RESPONSES):
        body = whole_object(row["body"]) if row["endpoint"] == "title" else None
        if body and type(body.get("id")) is int:
            yield row, {f: shaped(body.get(f), LISTS[f]) if f in LISTS else body.get(f) for f in lookups.COMPARED}


@SCALES
def test_filled_details(spark, data_root, scale):
    folder, day = f"{data_root}/{scale}", dt.date(2026, 11, 30)
    history = [row[0] for row in extract.history_movie_ids(spark, folder, day).collect()]
    landed, answered = {}, {}
    for row in rows_of(folder, r.MOVIE_DETAILS):
        record = tuple(_date(row[f]) if f == "release_date" else landed_list(row[f], LISTS[f]) if f in LISTS else row[f]
                       for f in lookups.RECORD)
        record = tuple(None if v == UNREADABLE else v for v in record)
        landed.setdefault(row["id"], {}).setdefault(row["ingest_date"], set()).add(record)
    for row, body in title_answers(folder):
        if row["ingest_date"] == day:
            answered.setdefault(body["id"], set()).add(
                tuple(_date(body[f]) if f == "release_date" else body[f] for f in lookups.RECORD))
    expected = Counter()
    for title in history:
        days = landed.get(title, {})
        last = max(days, default=None)
        if day in days:
            source, found = ("landed", day), days[day]
        elif title in answered:
            source, found = ("response", day), answered[title]
        elif last:
            source, found = ("earlier", last), days[last]
        else:
            source, found = ("missing", None), {(None,) * len(lookups.RECORD)}
        expected.update(norm((title, *source, *record)) for record in found)
    assert spark_rows(lookups.filled_history_details(spark, folder, day)) == expected


@SCALES
def test_late_responses(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    landed = {}
    for row in rows_of(folder, r.MOVIE_DETAILS):
        record = {f: landed_list(row[f], LISTS[f]) if f in LISTS else row[f] for f in lookups.COMPARED}
        landed.setdefault((row["ingest_date"], row["id"]), []).append((record, row["fetched_at"]))
    expected = set()
    for row, body in title_answers(folder):
        versions = landed.get((row["ingest_date"], body["id"]), [])
        if versions and all(version != body for version, _ in versions):
            changed = sorted(f for f in lookups.COMPARED if all(version[f] != body[f] for version, _ in versions))
            expected.add(norm((row["response_id"], row["ingest_date"], row["fetched_at"], max(at for _, at in versions),
                               *[body[f] for f in lookups.COMPARED], changed)))
    got = spark_rows(lookups.late_response_records(spark, folder))
    assert got == Counter(expected)


@SCALES
def test_replayed_listings(spark, data_root, scratch, scale):
    folder = f"{data_root}/{scale}"
    days = {}
    for row in rows_of(folder, r.API_RESPONSES):
        body = whole_object(row["body"]) if row["endpoint"] in ("now_playing", "upcoming") else None
        if body and body.get("page") is not None and body.get("total_pages") is not None:
            listings = days.setdefault(row["ingest_date"], {"now_playing": set(), "upcoming": set()})
            listings[row["endpoint"]] |= {norm([t.get(f) for f in r.LISTING_FIELDS]) for t in body.get("results") or [] if t}
    expected, at = Counter(), r.LISTING_FIELDS.index("id")
    for day, listings in days.items():
        now, upcoming = listings["now_playing"], listings["upcoming"]
        for a in now:
            partners = [b for b in upcoming if a[at] is not None and a[at] == b[at]] or [(None,) * len(a)]
            expected.update((*[x if x is not None else y for x, y in zip(a, b)], a[at] is not None, b[at] is not None,
                             day.isoformat()) for b in partners)
        ids = {a[at] for a in now} - {None}
        expected.update((*b, False, b[at] is not None, day.isoformat()) for b in upcoming if b[at] not in ids)
    warehouse = Warehouse(spark, scratch)
    for _ in range(2):  # a second replay replaces the days
        assert spark_rows(lookups.replay_listing_archive(spark, folder, warehouse)) == expected


def test_erased_people_are_gone(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    tables = {name: rows_of(folder, name) for name in erasure.TABLES}
    often = Counter(row["id"] for row in tables[r.PERSON_DETAILS])
    erased = min(often, key=lambda i: (-often[i], i))
    expected = {}
    for name, rows in tables.items():
        for row in rows:
            counts = expected.setdefault((name, row["ingest_date"]), [0, 0, 0])
            if name == r.MOVIE_CREDITS:
                gone, edited = False, any(c and c["id"] == erased for c in row["crew"] or [])
            elif name == r.API_RESPONSES:
                gone = row["endpoint"] == "person" and erased in (row["person_id"], (whole_object(row["body"]) or {}).get("id"))
                edited = False
            else:
                gone, edited = row["id"] == erased, False
            counts[0] += gone
            counts[1] += edited
            counts[2] += not gone
    warehouse = Warehouse(spark, scratch)
    report = erasure.erase_people(spark, folder, warehouse=warehouse)
    assert {(row[0], row[1]): list(row[2:]) for row in report.collect()} == expected
    for name in erasure.TABLES:
        stored = warehouse.curated(f"{name}_erased")
        again = erasure.marked(stored, name, [erased]).where(F.col("removed") | F.col("edited"))
        assert again.isEmpty()
        source = r.RawTables(spark, folder).table(name)
        unchanged = erasure.marked(source, name, [erased]).where("not removed and not edited").select(source.columns)
        kept = stored.select(source.columns)
        assert not spark_rows(unchanged) - spark_rows(kept)
        assert kept.count() == sum(counts[2] for (table, _), counts in expected.items() if table == name)
