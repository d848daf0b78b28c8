"""DuckDB reference SQL of the jobs over requests to the service."""

FAILED_REQUEST_RECOVERY = """WITH rows AS (
  SELECT DISTINCT * FROM api_responses_raw WHERE endpoint IN ('now_playing', 'upcoming', 'title', 'person')),
r AS MATERIALIZED (
  SELECT endpoint, ingest_date, fetched_at,
         CASE endpoint WHEN 'title' THEN movie_id WHEN 'person' THEN person_id ELSE page END AS asked,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND CASE
           WHEN endpoint IN ('title', 'person') THEN json_type(body, '$.id') IN ('BIGINT', 'UBIGINT')
           ELSE json_type(body, '$.page') <> 'NULL' AND json_type(body, '$.total_pages') <> 'NULL' END END, false) AS good
  FROM rows),
f AS (
  SELECT endpoint, ingest_date, good,
         CASE WHEN NOT good THEN (SELECT min(a.fetched_at) FROM r a WHERE a.good AND a.endpoint = r.endpoint
                                  AND a.asked = r.asked AND a.fetched_at > r.fetched_at) END - fetched_at AS wait
  FROM r)
SELECT endpoint, ingest_date, count(*), count(*) FILTER (NOT good), count(wait),
       avg(epoch_us(wait) / 3.6e9), max(epoch_us(wait) / 3.6e9)
FROM f GROUP BY ALL"""
