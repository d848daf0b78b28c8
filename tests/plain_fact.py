"""The day's fact in plain Python, row by row, for tests of jobs that keep or compare facts."""

from __future__ import annotations

import ast
import datetime as dt
import re
from collections import Counter

import duckdb

from reelmart.sources.raw import DETAIL_FIELDS

TABLES = ["now_playing_raw", "upcoming_movies_raw", "movie_credits_raw", "person_credits_raw", "movie_details_raw"]


def load(folder: str) -> dict[str, list[dict]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return {name: con.sql(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')").to_arrow_table().to_pylist()
            for name in TABLES}


def _share(amount, parts):
    if amount is None:
        return None
    half_up = (abs(amount) * 2 + parts) // (parts * 2)
    return half_up if amount >= 0 else -half_up


def _date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def _companies(text):
    try:
        return [c["id"] for c in ast.literal_eval(text)]
    except (SyntaxError, ValueError, TypeError):
        return []


def _directed(rows):
    return {(row["id"], c["id"]) for row in rows for c in row["crew"] or []
            if c and c["job"] == "Director" and c["id"] is not None}


def fact(tables: dict[str, list[dict]], day: dt.date, known=lambda row: True) -> Counter:
    """The fact rows of ``day`` and how often each occurs, from the rows that ``known`` accepts."""
    rows = {name: [row for row in table if row["ingest_date"] == day and known(row)] for name, table in tables.items()}
    seeds = {row["id"] for name in TABLES[:2] for row in rows[name]}
    times = Counter(person for title, person in _directed(rows["movie_credits_raw"]) if title in seeds)
    bridge: dict[int, list[int]] = {}
    for person, title in _directed(rows["person_credits_raw"]):
        bridge.setdefault(title, []).extend([person] * times[person])
    out: dict[int, list[tuple]] = {}
    for record in {tuple(row[f] for f in DETAIL_FIELDS) for row in rows["movie_details_raw"]}:
        d = dict(zip(DETAIL_FIELDS, record))
        for company in _companies(d["production_companies"]):
            for person in bridge.get(d["id"]) or [None]:
                out.setdefault(d["id"], []).append((d, company, person))
    result = Counter()
    for title in out.values():
        for d, company, person in title:
            budget, revenue = _share(d["budget"], len(title)), _share(d["revenue"], len(title))
            profit = None if budget is None or revenue is None else revenue - budget
            result[(d["budget"], d["genres"], d["id"], d["original_title"], d["production_countries"], d["revenue"],
                    d["title"], company, person, budget, revenue, profit, _date(d["release_date"]))] += 1
    return result


def days(tables: dict[str, list[dict]]) -> list[dt.date]:
    return sorted({row["ingest_date"] for row in tables["movie_details_raw"]})
