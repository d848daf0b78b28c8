"""Graph jobs against brute-force walks; approximate jobs against exact counts."""

import math
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from reelmart.operators.graph import connected_components
from reelmart.plans import approx, marts, network
from reelmart.plans.decode import movie_companies
from reelmart.plans.duck import GENRE_JSON, decode
from reelmart.plans.reports_sql import REPORT_GENRE_VOLUME
from reelmart.sources.raw import RawTables
from tests.compare import duck_connection

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_components_match_union_find(spark, data_root, scale):
    sf_dir = f"{data_root}/{scale}"
    edges = {(r[0], r[1]) for r in marts.build_fact(spark, sf_dir)
             .where(F.col("producer_id").isNotNull() & F.col("director_id").isNotNull())
             .select("producer_id", "director_id").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for p, d in edges:
        a, b = find(("producer", p)), find(("director", d))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {}
    for nodes in members.values():
        label = min(n[1] for n in nodes if n[0] == "producer")
        for n in nodes:
            expected[n] = label
    got = {(r.node_type, r.node_id): r.component_id
           for r in network.collaboration_components(spark, sf_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_closure_matches_breadth_first_walk(spark, data_root, scale):
    sf_dir = f"{data_root}/{scale}"
    raw = RawTables(spark, sf_dir)
    day = raw.latest_day()
    links = {(r.movie_id, r.person_id) for r in network.director_links(raw, day).collect()}
    seeds = {r.id for r in spark.read.parquet(f"{sf_dir}/now_playing_raw.parquet")
             .unionByName(spark.read.parquet(f"{sf_dir}/upcoming_movies_raw.parquet"))
             .where((F.col("ingest_date") == F.lit(day)) & F.col("id").isNotNull()).select("id").collect()}
    by_title, by_person = defaultdict(set), defaultdict(set)
    for m, p in links:
        by_title[m].add(p)
        by_person[p].add(m)
    hops = {s: 0 for s in seeds}
    queue = deque(seeds)
    while queue:
        m = queue.popleft()
        for p in by_title[m]:
            for other in by_person[p]:
                if other not in hops:
                    hops[other] = hops[m] + 1
                    queue.append(other)
    got = {r.movie_id: r.hops for r in network.filmography_closure(spark, sf_dir).collect()}
    assert got == hops
    assert max(hops.values()) >= 1


@pytest.mark.parametrize("scale", SCALES)
def test_genre_volume_estimates_within_tolerance(spark, data_root, scale):
    sf_dir = f"{data_root}/{scale}"
    exact = {(r[0], r[1]): r[2] for r in duck_connection(sf_dir).execute(REPORT_GENRE_VOLUME).fetchall()}
    got = {(r.id, r.name): r["count"] for r in approx.approx_genre_volume(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= max(2, 0.05 * n), key
        assert n != 0 or got[key] == 0


@pytest.mark.parametrize("scale", SCALES)
def test_company_catalogue_estimates_within_tolerance(spark, data_root, scale):
    sf_dir = f"{data_root}/{scale}"
    exact = {r[0]: (r[1], r[2]) for r in duck_connection(sf_dir).execute(
        "SELECT producer_id, count(DISTINCT id), count(*) FROM company_results_raw "
        "WHERE page >= 1 AND page <= total_pages AND id IS NOT NULL GROUP BY producer_id").fetchall()}
    got = {r.producer_id: (r.titles, r.rows) for r in approx.approx_company_catalogue(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for key, (titles, rows) in exact.items():
        assert got[key][1] == rows
        assert abs(got[key][0] - titles) <= max(2, 0.05 * titles), key


@pytest.mark.parametrize("scale", SCALES)
def test_budget_quantiles_within_rank_tolerance(spark, data_root, scale):
    sf_dir = f"{data_root}/{scale}"
    con = duck_connection(sf_dir)
    rows = con.execute(f"""
        SELECT DISTINCT g.id AS genre_id, id, budget FROM (
          SELECT id, budget, unnest({decode('genres', GENRE_JSON)}) AS g FROM movie_details_raw
          WHERE ingest_date = (SELECT max(ingest_date) FROM movie_details_raw) AND budget > 0) t
        WHERE g.id IS NOT NULL""").fetchall()
    values = defaultdict(list)
    for genre, _, budget in rows:
        values[genre].append(budget)
    got = {r.genre_id: r for r in approx.approx_budget_quantiles(spark, sf_dir).collect()}
    assert set(got) == set(values)
    for genre, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[genre].titles == n
        for q, value in ((0.5, got[genre].p50), (0.9, got[genre].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1, (genre, q)


def test_components_of_a_long_chain_and_odd_edges(spark):
    # Made-up graph: a 300-node path given in shuffled direction, a repeated
    # edge, a self-loop, an edge with a null end, and a separate triangle.
    chain = [(i + 1, i) if i % 2 else (i, i + 1) for i in range(299)]
    odd = [(5, 6), (6, 5), (7, 7), (None, 3), (1000, 1001), (1001, 1002), (1002, 1000)]
    edges = spark.createDataFrame(chain + odd, "src BIGINT, dst BIGINT")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    expected = {i: 0 for i in range(300)}
    expected.update({1000: 1000, 1001: 1000, 1002: 1000})
    assert got == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_company_groups_match_merged_names(spark, data_root, scale):
    raw = RawTables(spark, f"{data_root}/{scale}")
    pairs = movie_companies(spark, raw.root, quarantine=False).select("company_id", "name").distinct().collect()
    groups: list[tuple[set, set]] = []
    for company, name in pairs:
        name = " ".join((name or "").lower().split())
        if company is None or not name:
            continue
        touched = [g for g in groups if company in g[0] or name in g[1]]
        groups = [g for g in groups if g not in touched] + [
            ({company}.union(*[g[0] for g in touched]), {name}.union(*[g[1] for g in touched]))]
    group_of = {c: sorted(ids) for ids, _ in groups for c in ids}
    expected: dict = {}
    for row in marts.fact_frame(raw, raw.run_date(None)).where("producer_id is not null").collect():
        ids = tuple(group_of.get(row["producer_id"], [row["producer_id"]]))
        held = expected.setdefault(ids, (set(), []))
        held[0].add(row["id"])
        held[1].append(row["revenue_split"])
    found = network.producer_group_shares(spark, raw.root).collect()
    assert {tuple(r["producer_ids"]): (r["movies"], r["revenue"]) for r in found} == {
        ids: (len(titles), sum(x for x in revenue if x is not None) if any(x is not None for x in revenue) else None)
        for ids, (titles, revenue) in expected.items()}
    assert all(r["group_id"] == r["producer_ids"][0] for r in found)
