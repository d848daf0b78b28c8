"""DuckDB reference SQL for the extraction jobs in :mod:`reelmart.plans.extract`."""

from reelmart.plans.duck import BRIDGE, RUN_DAY, SEED_DIRECTORS, SEEDS, run_day_of, strict_date

SEED_MOVIE_IDS = f"""WITH {RUN_DAY}, {SEEDS} SELECT id FROM seeds"""

SEED_DIRECTOR_IDS = f"""WITH {RUN_DAY}, {SEEDS}, {SEED_DIRECTORS} SELECT director_id, occurrences FROM seed_dirs"""

DIRECTOR_BRIDGE = f"""WITH {RUN_DAY}, {SEEDS}, {SEED_DIRECTORS}, {BRIDGE} SELECT movie_id, director_id FROM bridge"""

_PRODUCER_HISTORY = f"""producer_hist AS (
  SELECT DISTINCT c.id AS movie_id, c.producer_id
  FROM company_results_raw c, run
  WHERE c.ingest_date = run.d AND c.page >= 1 AND c.page <= c.total_pages AND c.id IS NOT NULL
    AND {strict_date('c.release_date')} >= make_date(CAST(year(run.d) AS INTEGER) - 9, 1, 1))"""

PRODUCER_HISTORY = f"""WITH {run_day_of('company_results_raw')}, {_PRODUCER_HISTORY}
SELECT movie_id, producer_id FROM producer_hist"""

_HISTORY = f"""{RUN_DAY}, {SEEDS}, {SEED_DIRECTORS}, {BRIDGE}, {_PRODUCER_HISTORY},
hist AS (SELECT movie_id FROM producer_hist UNION SELECT movie_id FROM bridge)"""

HISTORY_MOVIE_IDS = f"""WITH {_HISTORY} SELECT movie_id FROM hist"""

HISTORY_DETAILS_LOOKUP = f"""WITH {_HISTORY}
SELECT h.movie_id, EXISTS (
  SELECT 1 FROM movie_details_raw m, run WHERE m.ingest_date = run.d AND m.id = h.movie_id) AS found
FROM hist h"""

LISTING_FIRST_PAGES = f"""WITH {RUN_DAY}
SELECT 'now_playing' AS listing, genre_ids, id, original_language, original_title, popularity,
       release_date, title, vote_average, vote_count
FROM now_playing_raw, run WHERE ingest_date = run.d AND page <= 1
UNION ALL
SELECT 'upcoming', genre_ids, id, original_language, original_title, popularity,
       release_date, title, vote_average, vote_count
FROM upcoming_movies_raw, run WHERE ingest_date = run.d AND page <= 1"""

MOVIE_CREW = """SELECT DISTINCT c.ingest_date, c.id AS movie_id, u.e.id AS person_id, u.e.name AS name,
       u.e.department AS department, u.e.job AS job
FROM movie_credits_raw c, LATERAL (SELECT unnest(c.crew) AS e) u
WHERE u.e IS NOT NULL"""

PERSON_FILMOGRAPHY = """SELECT DISTINCT p.ingest_date, p.id AS person_id, u.e.id AS movie_id, u.e.title AS title,
       u.e.release_date AS release_date, u.e.department AS department, u.e.job AS job
FROM person_credits_raw p, LATERAL (SELECT unnest(p.crew) AS e) u
WHERE u.e IS NOT NULL"""

COMPANY_MOVIE_RESULTS = """SELECT ingest_date, producer_id, id AS movie_id, min(page) AS first_page
FROM company_results_raw
WHERE page >= 1 AND page <= total_pages AND id IS NOT NULL
GROUP BY ingest_date, producer_id, id"""
