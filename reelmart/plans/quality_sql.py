"""DuckDB reference SQL for the validation reports in :mod:`reelmart.plans.quality`."""

from reelmart.plans.duck import strict_date
from reelmart.sources.raw import RAW_TABLES


def _status(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN 'null' WHEN trim({col}) = '' THEN 'empty' "
            f"WHEN {strict_date(col)} IS NOT NULL THEN 'valid' ELSE 'malformed' END")


RELEASE_DATE_QUALITY = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, ingest_date, {_status('release_date')} AS status, count(*) AS row_count "
    f"FROM {t} {'WHERE id IS NOT NULL ' if t == 'company_results_raw' else ''}GROUP BY ALL"
    for t in ["now_playing_raw", "upcoming_movies_raw", "movie_details_raw", "company_results_raw"])

DUPLICATE_ROWS_REPORT = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, ingest_date, count(*) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (fetched_at) FROM {t} x WHERE x.ingest_date = o.ingest_date)) AS distinct_rows, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (fetched_at) FROM {t} x WHERE x.ingest_date = o.ingest_date)) AS repeated_rows "
    f"FROM {t} o GROUP BY ingest_date"
    for t in RAW_TABLES)

LATE_ROWS_REPORT = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, ingest_date, count(*) AS row_count, "
    f"count(*) FILTER (WHERE CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) > ingest_date) AS late_rows, "
    f"CAST(greatest(coalesce(max(date_diff('day', ingest_date, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE))), 0), 0) AS INTEGER) AS max_delay_days "
    f"FROM {t} GROUP BY ingest_date"
    for t in RAW_TABLES)

MOVIE_VERSION_CONFLICTS = """SELECT ingest_date, id, count(*) AS versions FROM (
  SELECT DISTINCT ingest_date, budget, genres, id, original_title, production_companies, production_countries,
         release_date, revenue, title FROM movie_details_raw) t
GROUP BY ingest_date, id HAVING count(*) >= 2"""

GENRE_NAME_CHANGES = """SELECT id, name, min(ingest_date) AS first_day, max(ingest_date) AS last_day,
       count(DISTINCT ingest_date) AS days
FROM genre_list_raw
WHERE id IN (SELECT id FROM genre_list_raw GROUP BY id HAVING count(DISTINCT name) >= 2)
GROUP BY id, name"""

COMPANY_PAGE_COMPLETENESS = """WITH groups AS (SELECT DISTINCT producer_id, ingest_date, page, fetched_at FROM company_results_raw),
expected AS (SELECT producer_id, ingest_date, max(total_pages) AS expected_pages
             FROM company_results_raw GROUP BY producer_id, ingest_date)
SELECT e.producer_id, e.ingest_date, e.expected_pages,
       CAST(count(DISTINCT g.page) FILTER (WHERE g.page BETWEEN 1 AND e.expected_pages) AS INTEGER) AS landed_pages,
       CAST(e.expected_pages - count(DISTINCT g.page) FILTER (WHERE g.page BETWEEN 1 AND e.expected_pages) AS INTEGER) AS missing_pages,
       count(*) - count(DISTINCT g.page) AS repeated_pages,
       CAST(count(DISTINCT g.page) FILTER (WHERE g.page > e.expected_pages) AS INTEGER) AS extra_pages
FROM expected e JOIN groups g ON e.producer_id = g.producer_id AND e.ingest_date = g.ingest_date
GROUP BY e.producer_id, e.ingest_date, e.expected_pages"""

COMPANY_PAGE_GAPS = f"""WITH listed AS (
  SELECT DISTINCT producer_id, id, ingest_date, year({strict_date('release_date')}) AS y
  FROM company_results_raw WHERE page BETWEEN 1 AND total_pages AND id IS NOT NULL),
days AS (SELECT DISTINCT producer_id, ingest_date FROM company_results_raw),
missed AS (
  SELECT d.producer_id, d.ingest_date, l.y, count(DISTINCT l.id) AS missing
  FROM days d JOIN listed l ON l.producer_id = d.producer_id AND l.ingest_date > d.ingest_date
  WHERE l.y IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM listed o WHERE o.producer_id = d.producer_id AND o.ingest_date = d.ingest_date AND o.id = l.id)
  GROUP BY ALL)
SELECT m.producer_id, m.ingest_date, m.y,
       (SELECT count(DISTINCT id) FROM listed l
        WHERE l.producer_id = m.producer_id AND l.ingest_date = m.ingest_date AND l.y = m.y), m.missing
FROM missed m"""
