"""DuckDB reference SQL of the jobs over archived responses."""

_TITLE = ('{"id":"BIGINT","title":"VARCHAR","original_title":"VARCHAR","original_language":"VARCHAR","release_date":"VARCHAR",'
          '"budget":"BIGINT","revenue":"BIGINT","popularity":"DOUBLE","vote_average":"DOUBLE","vote_count":"BIGINT",'
          '"genres":[{"id":"BIGINT","name":"VARCHAR"}],'
          '"production_companies":[{"id":"BIGINT","logo_path":"VARCHAR","name":"VARCHAR","origin_country":"VARCHAR"}],'
          '"production_countries":[{"iso_3166_1":"VARCHAR","name":"VARCHAR"}]}')
_PERSON = ('{"adult":"BOOLEAN","also_known_as":["VARCHAR"],"biography":"VARCHAR","birthday":"VARCHAR","deathday":"VARCHAR",'
           '"gender":"BIGINT","homepage":"VARCHAR","id":"BIGINT","imdb_id":"VARCHAR","known_for_department":"VARCHAR",'
           '"name":"VARCHAR","place_of_birth":"VARCHAR","popularity":"DOUBLE","profile_path":"VARCHAR"}')


def _records(endpoint: str, structure: str) -> str:
    return f"""WITH objects AS MATERIALIZED (
  SELECT ingest_date, CAST(body AS JSON) AS body FROM api_responses_raw
  WHERE endpoint = '{endpoint}' AND CASE WHEN json_valid(body) THEN json_type(body, '$.id') IN ('BIGINT', 'UBIGINT') END)
SELECT ingest_date, unnest(record) FROM (
  SELECT DISTINCT ingest_date, from_json(body, '{structure}') AS record FROM objects)"""


TITLE_RESPONSE_RECORDS = _records("title", _TITLE)
PERSON_RESPONSE_RECORDS = _records("person", _PERSON)

LISTING_PAGE_COMPLETENESS = """WITH parsed AS MATERIALIZED (
  SELECT endpoint AS listing, ingest_date, response_id,
         CASE WHEN json_valid(body) THEN from_json(body,
           '{"page":"INTEGER","total_pages":"INTEGER","total_results":"BIGINT","results":[{"id":"BIGINT"}]}') END AS p
  FROM api_responses_raw WHERE endpoint IN ('now_playing', 'upcoming')),
pages AS (SELECT * FROM parsed WHERE p.page IS NOT NULL AND p.total_pages IS NOT NULL),
days AS (SELECT listing, ingest_date, max(p.total_pages) AS expected, max(p.total_results) AS announced,
                list(DISTINCT p.page) AS present
         FROM pages GROUP BY ALL),
titles AS (
  SELECT listing, ingest_date, count(DISTINCT t.id) AS listed FROM (
    SELECT listing, ingest_date, p.page AS page, unnest(p.results) AS t FROM pages) JOIN days USING (listing, ingest_date)
  WHERE page BETWEEN 1 AND expected GROUP BY ALL),
failed AS (SELECT listing, ingest_date, count(DISTINCT response_id) AS n FROM parsed
           WHERE p.page IS NULL OR p.total_pages IS NULL GROUP BY ALL)
SELECT k.listing, k.ingest_date, d.expected,
       CASE WHEN d.expected IS NOT NULL THEN list_filter(range(1, d.expected + 1), lambda n: NOT list_contains(d.present, n)) END,
       d.announced, coalesce(t.listed, 0), coalesce(f.n, 0)
FROM (SELECT DISTINCT listing, ingest_date FROM parsed) k LEFT JOIN days d USING (listing, ingest_date)
LEFT JOIN titles t USING (listing, ingest_date) LEFT JOIN failed f USING (listing, ingest_date)"""
