"""Hand-built cases for the allocation, merge and decoding rules."""

import ast
import contextlib
import datetime as dt
import io
import os
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelmart.functions import dates, literals
from reelmart.operators.allocation import equal_split
from reelmart.plans import history, marts
from reelmart.sources.raw import LISTING_FIELDS, SCHEMAS, RawTables

DETAIL_DDL = ("budget BIGINT, genres STRING, id BIGINT, original_title STRING, production_companies STRING, "
              "production_countries STRING, release_date STRING, revenue BIGINT, title STRING")


def _details(spark, rows):
    full = [(b, "[]", i, f"t{i}", c, "[]", d, r, f"t{i}") for i, d, b, r, c in rows]
    return spark.createDataFrame(full, DETAIL_DDL)


ALLOCATION = [
    # id, released, budget, revenue, companies
    (1, "2021-05-26", 100, 400, "[{'id': 10, 'name': 'A'}, {'id': 20, 'name': 'B'}]"),
    (2, "2021-06-02", 10, 6, "[{'id': 10, 'name': 'A'}, {'id': 20, 'name': 'B'}]"),
    (3, "2021-07-01", 50, 0, "[{'id': 30, 'name': 'C'}]"),
    (4, "2021-05-01", 80, 90, "[]"),
    (5, "2012-01-01", 100, 200, "[{'id': 10, 'name': 'A'}]"),
    (6, "2011-12-31", None, 70, "[{'id': 20, 'name': 'B'}]"),
]
BRIDGE = [(1, 100), (2, 100), (2, 200), (4, 200), (5, 100), (5, 100), (5, 200), (99, 300)]


def _shares(fact):
    return sorted((r.id, r.producer_id, r.director_id, r.budget_split, r.revenue_split, r.profit_split)
                  for r in fact.collect())


def test_equal_split_rounds_half_away_from_zero(spark):
    details = _details(spark, ALLOCATION)
    bridge = spark.createDataFrame(BRIDGE, "movie_id BIGINT, director_id BIGINT")
    got = _shares(marts.fact_from(details, bridge))
    assert got == sorted([
        (1, 10, 100, 50, 200, 150), (1, 20, 100, 50, 200, 150),
        (2, 10, 100, 3, 2, -1), (2, 10, 200, 3, 2, -1), (2, 20, 100, 3, 2, -1), (2, 20, 200, 3, 2, -1),
        (3, 30, None, 50, 0, -50),
        (5, 10, 100, 33, 67, 34), (5, 10, 100, 33, 67, 34), (5, 10, 200, 33, 67, 34),
        (6, 20, None, None, 70, None),
    ], key=lambda t: tuple((x is None, x) for x in t))
    # An exact repeat of a detail row changes nothing.
    repeated = details.unionByName(details.where(F.col("id") == 2))
    assert _shares(marts.fact_from(repeated, bridge)) == got


def test_distinct_bridge_weights_each_director_once(spark):
    details = _details(spark, ALLOCATION)
    bridge = spark.createDataFrame(BRIDGE, "movie_id BIGINT, director_id BIGINT")
    got = [t for t in _shares(marts.fact_from(details, bridge, dedupe_bridge=True)) if t[0] == 5]
    assert got == [(5, 10, 100, 50, 100, 50), (5, 10, 200, 50, 100, 50)]
    assert marts.fact_from(details, bridge, dedupe_bridge=True).count() == 10


def test_two_versions_of_a_title_share_one_divisor(spark):
    rows = [(7, "2020-01-01", 90, 30, "[{'id': 1, 'name': 'A'}]"),
            (7, "2020-01-01", 90, 60, "[{'id': 1, 'name': 'A'}, {'id': 2, 'name': 'B'}]")]
    bridge = spark.createDataFrame([], "movie_id BIGINT, director_id BIGINT")
    got = _shares(marts.fact_from(_details(spark, rows), bridge))
    assert sorted(t[3] for t in got) == [30, 30, 30]
    assert sorted(t[4] for t in got) == [10, 20, 20]


def test_release_dates_are_strict(spark):
    texts = ["2021-06-07", "", "2021", "2021-02-30", "2021-2-3", " 2021-06-07", None, "2020-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r.d for r in df.select(dates.strict_date(F.col("t")).alias("d")).collect()]
    assert got == [dt.date(2021, 6, 7), None, None, None, None, None, None, dt.date(2020, 2, 29)]
    status = [r.s for r in df.select(dates.release_status(F.col("t")).alias("s")).collect()]
    assert status == ["valid", "empty", "malformed", "malformed", "malformed", "malformed", "null", "valid"]


def _write_listing(spark, path, rows):
    schema = SCHEMAS["now_playing_raw"]
    full = [(i, d, 1, [28], "en", "x", pop, "2021-01-01", "x", 5.0, votes, False, False, "", "", "",
             dt.datetime(2021, 6, 7, 12, 0)) for i, d, pop, votes in rows]
    spark.createDataFrame(full, schema).write.mode("overwrite").parquet(path)


def test_listing_merge(spark, scratch):
    run = dt.date(2021, 6, 7)
    _write_listing(spark, os.path.join(scratch, "now_playing_raw.parquet"), [
        (1, run, 10.5, 10), (1, run, 10.5, 10), (2, run, None, 20), (4, run, 1.0, 1), (4, run, 2.0, 1),
        (None, run, 0.5, 0), (9, dt.date(2021, 6, 6), 9.0, 9)])
    _write_listing(spark, os.path.join(scratch, "upcoming_movies_raw.parquet"), [
        (2, run, 7.0, 99), (3, run, 5.0, 0), (4, run, 3.0, 1)])
    movies = marts.build_movies(spark, scratch, run_date=run)
    got = sorted(((r.id, r.popularity, r.vote_count, r.is_now_playing, r.is_upcoming,
                   r.execution_date, r.created_at) for r in movies.collect()),
                 key=lambda t: (t[0] is None, t[0] or 0, t[1]))
    assert got == [
        (1, 10.5, 10, True, False, run, run), (2, 7.0, 20, True, True, run, run),
        (3, 5.0, 0, False, True, run, run), (4, 1.0, 1, True, True, run, run),
        (4, 2.0, 1, True, True, run, run), (None, 0.5, 0, False, False, run, run)]
    assert [f.name for f in movies.schema.fields][:9] == LISTING_FIELDS


DECODING = [
    ("[{'id': 1, 'logo_path': None, 'name': 'A'}]", [1]),
    ("[{'id': 2, 'logo_path': '/x', 'name': \"O'Hara\"}]", [2]),
    ("[{'id': 3, 'logo_path': None, 'name': 'None Such'}]", [3]),
    ("[{'id': 4, 'logo_path': None, 'name': 'a\\xa0b'}]", [4]),
    ("[{'id': 5, 'logo_path': None, 'name': 'a\\'b\"c'}]", [5]),
    ("[{'name': 'x: y, z', 'id': 6}]", [6]),
    ("[{'id': 8, 'logo_path': None, 'name': 'k: None, j', 'ok': True}]", [8]),
    ("[{'id': 9, 'name': 'a\\\\xb0'}]", [9]),
    ("[]", []),
    (None, None),
    ("[{'id': 10, 'name': 'cut off", None),
    ("{'id': 11, 'name': 'not a list'}", None),
]


def test_decoding_cases(spark):
    df = spark.createDataFrame([(t,) for t, _ in DECODING], "t STRING")
    decoded = df.select(literals.companies(F.col("t")).alias("c"),
                        literals.undecodable(F.col("t"), literals.companies(F.col("t"))).alias("bad"))
    got = [(None if r.c is None else [e.id for e in r.c], r.bad) for r in decoded.collect()]
    expected = [(ids, t is not None and ids is None) for t, ids in DECODING]
    assert got == expected
    names = [r.c[0].name for r in df.select(literals.companies(F.col("t")).alias("c")).collect()[:8]]
    assert names == [ast.literal_eval(t)[0]["name"] for t, _ in DECODING[:8]]


# Made-up company names for the round trip: quotes, backslashes, the word
# None, separators, non-breaking and other non-printable characters.
_NAME = st.lists(st.sampled_from(list("ab Z:,'\"\\{}[]é中\xa0\x07\t") + ["None", "True", "\\x41"]),
                 max_size=8).map("".join)
_COMPANY = st.fixed_dictionaries({"id": st.integers(-10**12, 10**12), "name": _NAME,
                                  "logo_path": st.one_of(st.none(), _NAME)})


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(_COMPANY, max_size=4), min_size=20, max_size=40))
def test_decoding_round_trips_python_repr(spark, lists):
    texts = [repr(items) for items in lists]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, t STRING")
    rows = df.select("i", literals.companies(F.col("t")).alias("c")).collect()
    for row in rows:
        expected = [(c["id"], c["logo_path"], c["name"]) for c in lists[row.i]]
        assert [(e.id, e.logo_path, e.name) for e in row.c] == expected, texts[row.i]


def test_decoding_characters_beyond_16_bits(spark):
    names = ["\U0001f3ac Films \U0001f3ac\U000e0001", "x\\U0001F3AC", "it's \U0010ffff \"9\""]
    texts = [(ascii([{"id": 1, "name": name}]),) for name in names] + [(r"[{'id': 1, 'name': '\U99999999'}]",)]
    got = spark.createDataFrame(texts, "t string").select(literals.companies(F.col("t"))["name"]).collect()
    assert [row[0] for row in got] == [[name] for name in names] + [None]


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
@pytest.mark.parametrize("column,decoder,fields", [
    ("production_companies", literals.companies, ("id", "logo_path", "name", "origin_country")),
    ("genres", literals.genres, ("id", "name")),
    ("production_countries", literals.countries, ("iso_3166_1", "name")),
])
def test_decoder_agrees_with_python_parser_on_whole_table(spark, data_root, scale, column, decoder, fields):
    details = spark.read.parquet(f"{data_root}/{scale}/movie_details_raw.parquet")
    rows = details.select(column, decoder(F.col(column)).alias("d")).distinct().collect()
    for row in rows:
        text = row[column]
        try:
            expected = ast.literal_eval(text) if text is not None else None
        except (ValueError, SyntaxError):
            expected = None
        if expected is not None:
            expected = [tuple(e.get(f) for f in fields) for e in expected]
        got = None if row.d is None else [tuple(e[f] for f in fields) for e in row.d]
        assert got == expected, text


def _formatted_plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_fact_plan_prunes_and_stays_in_jvm(spark, sf_dir):
    raw = RawTables(spark, sf_dir)
    fact = marts.fact_frame(raw, raw.latest_day())
    fact.write.format("noop").mode("overwrite").save()
    plan = _formatted_plan(fact)
    # The day filter reaches every raw scan and only needed columns are read.
    scans = [block for block in plan.split("\n\n") if block.lstrip().startswith("(") and "Scan parquet" in block]
    assert scans and all("EqualTo(ingest_date," in block for block in scans)
    details_scan = next(block for block in scans if "movie_details_raw" in block)
    assert "fetched_at" not in details_scan.split("ReadSchema:")[1]
    # No Python evaluation: decoding and allocation are JVM expressions.
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    # One window for the divisor; shuffles stay few.
    # Per-title counts are windows on the two inputs, never on the joined rows.
    assert plan.count("Window (") == 2
    shuffles = re.findall(r"(?<!Broadcast)Exchange \(", plan)
    assert len(shuffles) <= 6, plan


_TITLE = st.tuples(
    st.integers(1, 40),                                   # title id
    st.one_of(st.none(), st.integers(-10**9, 10**12)),    # budget
    st.one_of(st.none(), st.integers(0, 10**12)),         # revenue
    st.lists(st.integers(1, 9), max_size=4),              # company ids
)


@settings(max_examples=6, deadline=None)
@given(st.lists(_TITLE, min_size=1, max_size=25, unique_by=lambda t: t[0]),
       st.lists(st.tuples(st.integers(1, 45), st.integers(100, 104)), max_size=40))
def test_fact_rows_and_shares_follow_the_split_rule(spark, titles, bridge_rows):
    rows = [(i, "2020-01-01", b, rev, repr([{"id": c, "name": f"c{c}"} for c in companies]))
            for i, b, rev, companies in titles]
    details = _details(spark, rows)
    bridge = spark.createDataFrame(bridge_rows, "movie_id BIGINT, director_id BIGINT")
    fact = marts.fact_from(details, bridge).collect()
    per_title = {}
    for row in fact:
        per_title.setdefault(row.id, []).append(row)
    for i, budget, revenue, companies in titles:
        directors = sum(1 for m, _ in bridge_rows if m == i)
        expected_rows = len(companies) * max(1, directors)
        got = per_title.get(i, [])
        assert len(got) == expected_rows
        for amount, column in ((budget, "budget_split"), (revenue, "revenue_split")):
            shares = [row[column] for row in got]
            if amount is None or not got:
                assert all(s is None for s in shares)
            else:
                assert abs(sum(shares) - amount) <= len(got) / 2


def test_equal_split_operator(spark):
    rows = spark.createDataFrame([(1, 10), (1, 10), (1, 10), (2, 5), (3, None), (4, -5), (4, -5)],
                                 "k INT, amount BIGINT")
    got = sorted((r.k, r.amount_split) for r in equal_split(rows, "k", ["amount"]).collect())
    assert got == [(1, 3), (1, 3), (1, 3), (2, 5), (3, None), (4, -3), (4, -3)]


def test_a_day_with_only_null_ids_is_still_a_listing_day(spark, scratch):
    d1, d2, d3 = dt.date(2021, 6, 1), dt.date(2021, 6, 2), dt.date(2021, 6, 3)
    _write_listing(spark, os.path.join(scratch, "now_playing_raw.parquet"), [
        (1, d1, 1.0, 1), (2, d1, 1.0, 1), (None, d2, 1.0, 1), (2, d3, 1.0, 1), (3, d3, 1.0, 1)])
    _write_listing(spark, os.path.join(scratch, "upcoming_movies_raw.parquet"), [(2, d1, 1.0, 1)])
    membership = {r.ingest_date: (r.now_playing, r.upcoming, r.both, r.either)
                  for r in history.listing_membership_daily(spark, scratch).collect()}
    assert membership == {d1: (2, 1, 1, 2), d2: (0, 0, 0, 0), d3: (2, 0, 0, 2)}
    turnover = {(r.listing, r.ingest_date): (r.entered, r.left, r.stayed)
                for r in history.listing_turnover(spark, scratch).collect()}
    assert turnover == {("now_playing", d2): (0, 2, 0), ("now_playing", d3): (2, 0, 0)}
