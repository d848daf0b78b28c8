"""Recovered requests and the fields of responses, against reference SQL and a walk through parsed JSON."""

import datetime as dt
import json
from collections import defaultdict

import duckdb
import pytest

from reelmart.plans import requests, requests_sql
from reelmart.sources import raw as r
from tests.compare import assert_same


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recovery_matches_reference_sql(spark, data_root, scale):
    sf_dir = f"{data_root}/{scale}"
    assert_same(requests.failed_request_recovery(spark, sf_dir), requests_sql.FAILED_REQUEST_RECOVERY, sf_dir)


def response(i, day, endpoint, page, body, hour, **asked):
    row = {"response_id": i, "ingest_date": dt.date(2026, 1, day), "endpoint": endpoint, "page": page, "movie_id": None,
           "person_id": None, "status": 200, "body": body, "fetched_at": dt.datetime(2026, 1, day, hour)}
    return row | asked


def test_recovery_of_made_up_requests(spark, scratch):
    page = '{"page": 1, "total_pages": 2, "results": []}'
    rows = [response(1, 1, "upcoming", 1, None, 5), response(1, 1, "upcoming", 1, None, 5), response(2, 1, "upcoming", 1, "<html>", 7),
            response(3, 2, "upcoming", 1, page, 1), response(4, 3, "upcoming", 1, page, 1),
            response(5, 1, "upcoming", 2, '{"page": 2}', 5), response(6, 1, "now_playing", 1, page, 5),
            response(7, 1, "title", None, None, 5), response(8, 1, "title", None, '{"id": 3}', 6),
            response(9, 1, "title", None, '{"id": "3"}', 5, movie_id=3), response(10, 1, "title", None, '{"id": 3}', 5, movie_id=3)]
    spark.createDataFrame(rows, r.SCHEMAS[r.API_RESPONSES]).write.parquet(f"{scratch}/{r.API_RESPONSES}.parquet")
    got = {(row[0], row[1].day): tuple(row[2:]) for row in requests.failed_request_recovery(spark, scratch).collect()}
    assert got == {("upcoming", 1): (3, 3, 2, 19.0, 20.0), ("upcoming", 2): (1, 0, 0, None, None),
                   ("upcoming", 3): (1, 0, 0, None, None), ("now_playing", 1): (1, 0, 0, None, None),
                   ("title", 1): (4, 2, 0, None, None)}


def kind(value):
    return {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")


def members(value, path=""):
    if isinstance(value, dict):
        for key, inner in value.items():
            name = f"{path}.{key}" if path else key
            yield name, kind(inner)
            yield from members(inner, name)
    elif isinstance(value, list):
        for inner in value:
            yield from members(inner, path + "[]")


def good(endpoint, body):
    try:
        value = json.loads(body)
    except (TypeError, ValueError):
        return False
    needed = ["id"] if endpoint in ("title", "person") else ["page", "total_pages"]
    return isinstance(value, dict) and all(value.get(k) is not None for k in needed) and (
        endpoint not in ("title", "person") or type(value["id"]) is int)


def drift(rows):
    bodies, found = defaultdict(int), defaultdict(lambda: defaultdict(lambda: [0, set()]))
    for endpoint, day, body in sorted({row for row in rows if good(row[0], row[2])}):
        bodies[endpoint, day] += 1
        types = defaultdict(set)
        for name, of in members(json.loads(body)):
            types[name].add(of)
        for name, of in types.items():
            found[endpoint, name][day][0] += 1
            found[endpoint, name][day][1] |= of
    return sorted((endpoint, day, name, days[day][0] if day in days else 0, (days[day][0] if day in days else 0) / n,
                   sorted(days[day][1]) if day in days else [], day == min(days))
                  for (endpoint, name), days in ((k, dict(v)) for k, v in found.items())
                  for (e, day), n in bodies.items() if e == endpoint and day >= min(days))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_fields_equal_a_walk_through_the_bodies(spark, data_root, scale):
    sf_dir = f"{data_root}/{scale}"
    rows = duckdb.sql(f"SELECT endpoint, ingest_date, body FROM '{sf_dir}/{r.API_RESPONSES}.parquet' "
                      "WHERE endpoint IN ('now_playing', 'upcoming', 'title', 'person')").fetchall()
    got = sorted(tuple(row) for row in requests.response_field_drift(spark, sf_dir).collect())
    assert got == drift(rows)


def test_fields_of_made_up_bodies(spark, scratch):
    deep = '{"id": 1, "a": ' + '[{"b": ' * 6 + "null" + "}]" * 6 + "}"
    bodies = [(1, deep), (1, '{"id": 1, "A": 1, "a": {"b.c": [1, "x", [true]], "": 2.5}}'), (2, '{"id": 2}'), (2, '{"id": 2}'),
              (2, '{"id": 2} x'), (3, '{"id": 3, "a": "late", "new": []}')]
    rows = [response(i, day, "title", None, body, 1) for i, (day, body) in enumerate(bodies)]
    spark.createDataFrame(rows, r.SCHEMAS[r.API_RESPONSES]).write.parquet(f"{scratch}/{r.API_RESPONSES}.parquet")
    got = sorted(tuple(row) for row in requests.response_field_drift(spark, scratch).collect())
    assert got == drift([("title", dt.date(2026, 1, day), body) for day, body in bodies])
