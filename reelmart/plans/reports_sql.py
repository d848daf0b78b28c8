"""DuckDB reference SQL for the reports in :mod:`reelmart.plans.reports`."""

from reelmart.plans.duck import COMPANY_JSON, GENRE_JSON, RUN_DAY, decode, fact_ctes, strict_date
from reelmart.plans.marts_sql import BUILD_GENRES


def _history(key: str, years: int) -> str:
    return f"""WITH {fact_ctes()},
np AS (SELECT DISTINCT id FROM now_playing_raw, run WHERE ingest_date = run.d AND id IS NOT NULL),
scope AS (SELECT DISTINCT {key} FROM fact WHERE id IN (SELECT id FROM np) AND {key} IS NOT NULL)
SELECT {key}, count(DISTINCT id) AS movies, CAST(sum(budget_split) AS BIGINT) AS budget,
       CAST(sum(revenue_split) AS BIGINT) AS revenue, CAST(sum(profit_split) AS BIGINT) AS profit
FROM fact, run
WHERE {key} IN (SELECT {key} FROM scope)
  AND release_date >= make_date(CAST(year(run.d) AS INTEGER) - {years - 1}, 1, 1)
GROUP BY {key}"""


REPORT_PRODUCER_HISTORY = _history("producer_id", 10)
REPORT_LONG_HISTORY_PRODUCERS = _history("producer_id", 20)
REPORT_LONG_HISTORY_DIRECTORS = _history("director_id", 20)

REPORT_GENRE_VOLUME = f"""WITH {RUN_DAY},
listed AS (SELECT DISTINCT id, name FROM genre_list_raw, run WHERE ingest_date = run.d),
titles AS (
  SELECT m.id, unnest({decode('m.genres', GENRE_JSON)}) AS g
  FROM movie_details_raw m, run
  WHERE m.ingest_date = run.d
    AND year({strict_date('m.release_date')}) BETWEEN year(run.d) - 4 AND year(run.d)),
counts AS (SELECT g.id AS genre_id, count(DISTINCT id) AS n FROM titles WHERE g.id IS NOT NULL GROUP BY g.id)
SELECT l.id, l.name, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM listed l LEFT JOIN counts c ON l.id = c.genre_id"""

REPORT_STAR_VIEW = f"""WITH {fact_ctes()},
prod AS (
  SELECT DISTINCT c.id AS producer_id, c.name AS producer_name FROM (
    SELECT unnest({decode('production_companies', COMPANY_JSON)}) AS c
    FROM movie_details_raw m, run WHERE m.ingest_date = run.d AND m.id IN (SELECT id FROM seeds)) t
  WHERE c.id IS NOT NULL),
dirs AS (SELECT DISTINCT id AS director_id, name AS director_name
         FROM person_details_raw, run WHERE ingest_date = run.d)
SELECT f.id, f.title, f.release_date, f.producer_id, p.producer_name, f.director_id, d.director_name,
       f.id IN (SELECT id FROM now_playing_raw, run WHERE ingest_date = run.d AND id IS NOT NULL) AS is_now_playing,
       f.id IN (SELECT id FROM upcoming_movies_raw, run WHERE ingest_date = run.d AND id IS NOT NULL) AS is_upcoming,
       f.budget_split, f.revenue_split, f.profit_split
FROM fact f LEFT JOIN prod p ON f.producer_id = p.producer_id
LEFT JOIN dirs d ON f.director_id = d.director_id"""


def _shares(key: str) -> str:
    return f"""SELECT {key}, count(DISTINCT id) AS movies, CAST(sum(budget_split) AS BIGINT) AS budget,
       CAST(sum(revenue_split) AS BIGINT) AS revenue, CAST(sum(profit_split) AS BIGINT) AS profit
FROM fact WHERE {key} IS NOT NULL GROUP BY {key}"""


PRODUCER_RANKINGS = f"""WITH {fact_ctes()}, shares AS ({_shares('producer_id')})
SELECT CAST(row_number() OVER (ORDER BY profit DESC, producer_id) AS INTEGER) AS rank, producer_id, movies, profit
FROM shares WHERE profit IS NOT NULL ORDER BY profit DESC, producer_id LIMIT 10"""

DIRECTOR_RANKINGS = f"""WITH {fact_ctes()}, shares AS ({_shares('director_id')})
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, director_id) AS INTEGER) AS rank, director_id, movies, revenue
FROM shares WHERE revenue IS NOT NULL ORDER BY revenue DESC, director_id LIMIT 10"""

GENRE_PROFIT = f"""WITH {fact_ctes()},
per_genre AS (
  SELECT DISTINCT rid, id, budget_split, revenue_split, profit_split, g.id AS genre_id FROM (
    SELECT row_number() OVER () AS rid, id, budget_split, revenue_split, profit_split,
           unnest({decode('genres', GENRE_JSON)}) AS g
    FROM fact) t
  WHERE g.id IS NOT NULL)
SELECT genre_id, count(DISTINCT id) AS movies, CAST(sum(budget_split) AS BIGINT) AS budget,
       CAST(sum(revenue_split) AS BIGINT) AS revenue, CAST(sum(profit_split) AS BIGINT) AS profit
FROM per_genre GROUP BY genre_id"""

YEARLY_PRODUCER_TOTALS = f"""WITH {fact_ctes()},
f AS (SELECT *, CAST(year(release_date) AS INTEGER) AS release_year FROM fact WHERE producer_id IS NOT NULL)
SELECT producer_id, release_year, count(DISTINCT id) AS movies, CAST(sum(budget_split) AS BIGINT) AS budget,
       CAST(sum(revenue_split) AS BIGINT) AS revenue, CAST(sum(profit_split) AS BIGINT) AS profit
FROM f WHERE release_year IS NOT NULL GROUP BY producer_id, release_year
UNION ALL
SELECT producer_id, NULL, count(DISTINCT id), CAST(sum(budget_split) AS BIGINT),
       CAST(sum(revenue_split) AS BIGINT), CAST(sum(profit_split) AS BIGINT)
FROM f GROUP BY producer_id"""

PRODUCER_DIRECTOR_PAIRS = f"""WITH {fact_ctes()}
SELECT producer_id, director_id, count(DISTINCT id) AS movies, CAST(sum(revenue_split) AS BIGINT) AS revenue
FROM fact WHERE producer_id IS NOT NULL AND director_id IS NOT NULL GROUP BY producer_id, director_id"""

UNMATCHED_FACT_KEYS = f"""WITH {fact_ctes()},
prod AS (
  SELECT DISTINCT c.id FROM (
    SELECT unnest({decode('production_companies', COMPANY_JSON)}) AS c
    FROM movie_details_raw m, run WHERE m.ingest_date = run.d AND m.id IN (SELECT id FROM seeds)) t
  WHERE c.id IS NOT NULL),
dirs AS (SELECT DISTINCT id FROM person_details_raw, run WHERE ingest_date = run.d)
SELECT 'producer' AS dimension, count(*) AS fact_rows,
       count(*) FILTER (WHERE producer_id NOT IN (SELECT id FROM prod)) AS unmatched_rows,
       count(DISTINCT producer_id) FILTER (WHERE producer_id NOT IN (SELECT id FROM prod)) AS unmatched_keys
FROM fact WHERE producer_id IS NOT NULL
UNION ALL
SELECT 'director', count(*),
       count(*) FILTER (WHERE director_id NOT IN (SELECT id FROM dirs)),
       count(DISTINCT director_id) FILTER (WHERE director_id NOT IN (SELECT id FROM dirs))
FROM fact WHERE director_id IS NOT NULL"""

GENRE_COUNT_GAP = f"""WITH service AS ({BUILD_GENRES}),
counted AS ({REPORT_GENRE_VOLUME})
SELECT coalesce(s.id, c.id) AS id, coalesce(s.name, c.name) AS name, coalesce(s.count, 0) AS service_count,
       coalesce(c.count, 0) AS catalogue_count, coalesce(s.count, 0) - coalesce(c.count, 0) AS gap
FROM service s FULL OUTER JOIN counted c ON s.id = c.id AND s.name = c.name"""
