"""DuckDB reference SQL for the warehouse jobs in :mod:`reelmart.plans.warehouse`."""

from reelmart.plans.marts_sql import (BUILD_DIRECTORS, BUILD_FACT, BUILD_GENRES, BUILD_MOVIES,
                                      BUILD_PRODUCERS)
from reelmart.sources.raw import RAW_TABLES

REFRESH_WAREHOUSE = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql}) t"
    for name, sql in [("movies", BUILD_MOVIES), ("producers_details", BUILD_PRODUCERS),
                      ("genres_with_counts", BUILD_GENRES), ("director_details", BUILD_DIRECTORS),
                      ("movies_details", BUILD_FACT)])

# Timestamps are returned as naive UTC values, as Spark returns them in a UTC session.
LOAD_RAW_DAY = """SELECT id, ingest_date, budget, genres, original_title, production_companies,
       production_countries, release_date, revenue, title, fetched_at AT TIME ZONE 'UTC' AS fetched_at
FROM movie_details_raw"""

_LATEST = "(SELECT max(d) FROM (" + " UNION ALL ".join(
    f"SELECT max(ingest_date) AS d FROM {t}" for t in RAW_TABLES) + "))"

EXPIRE_RAW_PARTITIONS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, ingest_date, count(*) AS row_count FROM {t} "
    f"WHERE ingest_date >= {_LATEST} - INTERVAL 7 DAY GROUP BY ingest_date"
    for t in RAW_TABLES)

EXPORT_MOVIES_FLAT = f"""SELECT CAST(to_json(genre_ids) AS VARCHAR) AS genre_ids, * EXCLUDE (genre_ids)
FROM ({BUILD_MOVIES}) t"""
