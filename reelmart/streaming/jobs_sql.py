"""DuckDB reference SQL: what each streaming job holds once all input has arrived."""

from reelmart.plans.extract_sql import COMPANY_MOVIE_RESULTS
from reelmart.plans.history_sql import MOVIES_CURRENT

# Timestamps are returned as naive UTC values, as Spark returns them in a UTC session.
_LANDED = ("id, ingest_date, page, genre_ids, original_language, original_title, popularity, "
           "release_date, title, vote_average, vote_count, fetched_at AT TIME ZONE 'UTC' AS fetched_at")

STREAM_LISTING_LANDING = (f"SELECT 'now_playing' AS listing, {_LANDED} FROM now_playing_raw "
                          f"UNION ALL SELECT 'upcoming', {_LANDED} FROM upcoming_movies_raw")

STREAM_LISTING_COUNTS = """SELECT 'now_playing' AS listing, ingest_date, count(DISTINCT id) AS titles, count(*) AS rows
FROM now_playing_raw GROUP BY ingest_date
UNION ALL
SELECT 'upcoming', ingest_date, count(DISTINCT id), count(*) FROM upcoming_movies_raw GROUP BY ingest_date"""

STREAM_MOVIES_UPSERT = MOVIES_CURRENT

STREAM_DETAILS_DEDUP = """SELECT id, ingest_date, budget, genres, original_title, production_companies,
       production_countries, release_date, revenue, title, min(fetched_at) AT TIME ZONE 'UTC' AS first_fetched_at
FROM movie_details_raw GROUP BY ALL"""

STREAM_COMPANY_RESULTS = COMPANY_MOVIE_RESULTS
