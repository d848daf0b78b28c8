"""Building blocks of the DuckDB reference SQL that tests compare jobs with.

The reference SQL states what a job returns in a second engine, with a
deliberately different method: lists are decoded by tokenizing the text
rather than by the Spark job's regular-expression rewrite, and shares are
rounded in floating point rather than integer arithmetic.  Each query's
SQL registers the raw tables as views under their own names.
"""

from __future__ import annotations

# The run day: the latest ingest day present in the two listings.
RUN_DAY = """run AS (
  SELECT max(ingest_date) AS d FROM (
    SELECT ingest_date FROM now_playing_raw UNION ALL SELECT ingest_date FROM upcoming_movies_raw))"""


def run_day_of(table: str) -> str:
    """The run day taken as the latest ingest day of one table."""
    return f"run AS (SELECT max(ingest_date) AS d FROM {table})"


# Element shapes of the three list columns, as DuckDB JSON structures.
COMPANY_JSON = '[{"id":"BIGINT","logo_path":"VARCHAR","name":"VARCHAR","origin_country":"VARCHAR"}]'
GENRE_JSON = '[{"id":"BIGINT","name":"VARCHAR"}]'
COUNTRY_JSON = '[{"iso_3166_1":"VARCHAR","name":"VARCHAR"}]'


def _tokens(text: str) -> str:
    # Quoted strings (either quote style, backslash escapes) and the runs between them.
    return f"""regexp_extract_all({text}, '''(?:[^''\\\\]|\\\\.)*''|"(?:[^"\\\\]|\\\\.)*"|[^''"]+')"""


def _json_token() -> str:
    pieces = r"""regexp_extract_all(x[2:-2], '\\x[0-9a-fA-F]{2}|\\.|[^\\]')"""
    piece = r"""CASE WHEN p[1:2] = '\x' THEN '\u00' || p[3:4] WHEN p = '\''' THEN '''' WHEN p = '"' THEN '\"' ELSE p END"""
    return (f"""CASE WHEN x[1] IN ('''', '"') THEN '"' || array_to_string(list_transform({pieces}, lambda p: {piece}), '') || '"' """
            r"""ELSE regexp_replace(regexp_replace(regexp_replace(x, '\bNone\b', 'null', 'g'), '\bTrue\b', 'true', 'g'), '\bFalse\b', 'false', 'g') END""")


def decode(text: str, structure: str) -> str:
    """SQL expression decoding Python-literal list text; null when it does not parse."""
    tokens = _tokens(text)
    as_json = f"array_to_string(list_transform({tokens}, lambda x: {_json_token()}), '')"
    whole = f"(array_to_string({tokens}, '') = {text} AND trim({text}) LIKE '[%]')"
    return f"(CASE WHEN {whole} AND json_valid({as_json}) THEN from_json({as_json}, '{structure}') END)"


def strict_date(text: str) -> str:
    """SQL expression: a real date written exactly yyyy-MM-dd, else null."""
    return (f"(CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) END)")


SEEDS = """seeds AS (
  SELECT DISTINCT l.id FROM (
    SELECT id, ingest_date FROM now_playing_raw UNION ALL SELECT id, ingest_date FROM upcoming_movies_raw) l, run
  WHERE l.ingest_date = run.d AND l.id IS NOT NULL)"""

SEED_DIRECTORS = """seed_dirs AS (
  SELECT director_id, count(*) AS occurrences FROM (
    SELECT DISTINCT c.id AS movie_id, u.e.id AS director_id
    FROM movie_credits_raw c, run, LATERAL (SELECT unnest(c.crew) AS e) u
    WHERE c.ingest_date = run.d AND c.id IN (SELECT id FROM seeds)
      AND u.e.job = 'Director' AND u.e.id IS NOT NULL) t
  GROUP BY director_id)"""

BRIDGE = """directed AS (
  SELECT DISTINCT p.id AS director_id, u.e.id AS movie_id
  FROM person_credits_raw p, run, LATERAL (SELECT unnest(p.crew) AS e) u
  WHERE p.ingest_date = run.d AND u.e.job = 'Director' AND u.e.id IS NOT NULL),
bridge AS (
  SELECT movie_id, director_id FROM (
    SELECT d.movie_id, d.director_id, unnest(range(s.occurrences)) AS copy_no
    FROM directed d JOIN seed_dirs s USING (director_id)) t)"""


def fact_ctes(bridge_source: str = "bridge") -> str:
    """CTEs ending in ``fact``: the run day's allocated fact rows."""
    return f"""{RUN_DAY},
{SEEDS},
{SEED_DIRECTORS},
{BRIDGE},
det AS (
  SELECT DISTINCT budget, genres, id, original_title, production_companies, production_countries,
         release_date, revenue, title
  FROM movie_details_raw, run WHERE ingest_date = run.d),
comp AS (
  SELECT budget, genres, id, original_title, production_countries, release_date, revenue, title,
         unnest({decode('production_companies', COMPANY_JSON)}) AS c
  FROM det),
joined AS (
  SELECT comp.*, b.director_id, count(*) OVER (PARTITION BY comp.id) AS n
  FROM comp LEFT JOIN {bridge_source} b ON comp.id = b.movie_id),
fact AS (
  SELECT budget, genres, id, original_title, production_countries, revenue, title,
         c.id AS producer_id, director_id,
         CAST(round(budget / n) AS BIGINT) AS budget_split,
         CAST(round(revenue / n) AS BIGINT) AS revenue_split,
         CAST(round(revenue / n) AS BIGINT) - CAST(round(budget / n) AS BIGINT) AS profit_split,
         {strict_date('release_date')} AS release_date
  FROM joined)"""
