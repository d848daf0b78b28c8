"""DuckDB reference SQL for the star-schema builders in :mod:`reelmart.plans.marts`."""

from reelmart.plans.duck import (COMPANY_JSON, RUN_DAY, SEEDS, decode, fact_ctes,
                                 run_day_of)

_FACT_COLUMNS = """budget, genres, id, original_title, production_countries, revenue, title, producer_id,
       director_id, budget_split, revenue_split, profit_split, release_date"""

BUILD_FACT = f"""WITH {fact_ctes()} SELECT {_FACT_COLUMNS} FROM fact"""

BUILD_FACT_DISTINCT_BRIDGE = f"""WITH {fact_ctes('(SELECT DISTINCT movie_id, director_id FROM bridge)')}
SELECT {_FACT_COLUMNS} FROM fact"""

PRODUCER_SHARES = f"""WITH {fact_ctes()}
SELECT producer_id, count(DISTINCT id) AS movies, CAST(sum(budget_split) AS BIGINT) AS budget,
       CAST(sum(revenue_split) AS BIGINT) AS revenue, CAST(sum(profit_split) AS BIGINT) AS profit
FROM fact WHERE producer_id IS NOT NULL GROUP BY producer_id"""

BUILD_MOVIES = f"""WITH {RUN_DAY},
np AS (SELECT DISTINCT genre_ids, id, original_language, original_title, popularity, release_date, title,
                       vote_average, vote_count FROM now_playing_raw, run WHERE ingest_date = run.d),
up AS (SELECT DISTINCT genre_ids, id, original_language, original_title, popularity, release_date, title,
                       vote_average, vote_count FROM upcoming_movies_raw, run WHERE ingest_date = run.d)
SELECT coalesce(np.genre_ids, up.genre_ids) AS genre_ids, coalesce(np.id, up.id) AS id,
       coalesce(np.original_language, up.original_language) AS original_language,
       coalesce(np.original_title, up.original_title) AS original_title,
       coalesce(np.popularity, up.popularity) AS popularity,
       coalesce(np.release_date, up.release_date) AS release_date,
       coalesce(np.title, up.title) AS title, coalesce(np.vote_average, up.vote_average) AS vote_average,
       coalesce(np.vote_count, up.vote_count) AS vote_count,
       np.id IS NOT NULL AS is_now_playing, up.id IS NOT NULL AS is_upcoming,
       (SELECT d FROM run) AS execution_date, (SELECT d FROM run) AS created_at
FROM np FULL OUTER JOIN up ON np.id = up.id"""

BUILD_PRODUCERS = f"""WITH {RUN_DAY}, {SEEDS},
comp AS (
  SELECT unnest({decode('production_companies', COMPANY_JSON)}) AS c
  FROM movie_details_raw m, run WHERE m.ingest_date = run.d AND m.id IN (SELECT id FROM seeds))
SELECT DISTINCT c.id AS id, c.name AS name FROM comp WHERE c.id IS NOT NULL"""

BUILD_GENRES = f"""WITH {run_day_of('genre_list_raw')},
listed AS (SELECT DISTINCT id, name FROM genre_list_raw, run WHERE ingest_date = run.d),
totals AS (
  SELECT genre_id, sum(total_results) AS total FROM (
    SELECT DISTINCT genre_id, year, total_results FROM genre_year_totals_raw, run
    WHERE ingest_date = run.d AND year BETWEEN year(run.d) - 4 AND year(run.d)) t
  GROUP BY genre_id)
SELECT l.id, l.name, CAST(coalesce(t.total, 0) AS BIGINT) AS count
FROM listed l LEFT JOIN totals t ON l.id = t.genre_id"""

BUILD_DIRECTORS = f"""WITH {run_day_of('person_details_raw')}
SELECT DISTINCT adult, also_known_as, biography, birthday, deathday, gender, homepage, id, imdb_id,
       known_for_department, name, place_of_birth, popularity, profile_path, run.d AS created_at
FROM person_details_raw, run WHERE ingest_date = run.d"""

DIRECTOR_SHARES = f"""WITH {fact_ctes()}
SELECT director_id, count(DISTINCT id) AS movies, CAST(sum(budget_split) AS BIGINT) AS budget,
       CAST(sum(revenue_split) AS BIGINT) AS revenue, CAST(sum(profit_split) AS BIGINT) AS profit
FROM fact WHERE director_id IS NOT NULL GROUP BY director_id"""
