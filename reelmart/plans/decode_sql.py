"""DuckDB reference SQL for the typed views in :mod:`reelmart.plans.decode`."""

from reelmart.plans.duck import COMPANY_JSON, COUNTRY_JSON, GENRE_JSON, decode, strict_date

_COMPANY_ELEMENTS = f"""elements AS (
  SELECT ingest_date, movie_id, c.id AS company_id, c.name AS name, c.logo_path AS logo_path,
         c.origin_country AS origin_country
  FROM (SELECT ingest_date, id AS movie_id, unnest({decode('production_companies', COMPANY_JSON)}) AS c
        FROM movie_details_raw) t
  WHERE c IS NOT NULL)"""

MOVIE_COMPANIES = f"""WITH {_COMPANY_ELEMENTS} SELECT DISTINCT * FROM elements"""

MOVIE_GENRES = f"""SELECT DISTINCT ingest_date, movie_id, g.id AS genre_id, g.name AS genre_name
FROM (SELECT ingest_date, id AS movie_id, unnest({decode('genres', GENRE_JSON)}) AS g FROM movie_details_raw) t
WHERE g IS NOT NULL"""

MOVIE_COUNTRIES = f"""SELECT DISTINCT ingest_date, movie_id, c.iso_3166_1 AS iso_3166_1, c.name AS country_name
FROM (SELECT ingest_date, id AS movie_id, unnest({decode('production_countries', COUNTRY_JSON)}) AS c
      FROM movie_details_raw) t
WHERE c IS NOT NULL"""

TYPED_MOVIE_DETAILS = f"""SELECT id, ingest_date, budget, revenue, title, original_title,
       {strict_date('release_date')} AS release_date,
       {decode('genres', GENRE_JSON)} AS genres,
       {decode('production_companies', COMPANY_JSON)} AS production_companies,
       {decode('production_countries', COUNTRY_JSON)} AS production_countries
FROM (SELECT DISTINCT ingest_date, budget, genres, id, original_title, production_companies,
             production_countries, release_date, revenue, title FROM movie_details_raw) t"""

TYPED_PEOPLE = f"""SELECT id, ingest_date, name, also_known_as, {strict_date('birthday')} AS birthday,
       {strict_date('deathday')} AS deathday, gender, known_for_department, place_of_birth, popularity,
       adult, biography, homepage, imdb_id, profile_path
FROM (SELECT DISTINCT ingest_date, adult, also_known_as, biography, birthday, deathday, gender, homepage,
             id, imdb_id, known_for_department, name, place_of_birth, popularity, profile_path
      FROM person_details_raw) t"""

COMPANY_NAME_CONFLICTS = f"""WITH {_COMPANY_ELEMENTS},
names AS (
  SELECT company_id, list_sort(list(DISTINCT name)) AS names FROM elements
  WHERE company_id IS NOT NULL AND name IS NOT NULL GROUP BY company_id
  HAVING count(DISTINCT name) >= 2)
SELECT n.company_id, n.names, (SELECT count(DISTINCT movie_id) FROM elements e
                               WHERE e.company_id = n.company_id) AS titles
FROM names n"""

UNDECODABLE_DETAIL_LISTS = " UNION ALL ".join(
    f"SELECT ingest_date, '{column}' AS column_name, count(*) AS rows, count(DISTINCT id) AS titles "
    f"FROM movie_details_raw WHERE {column} IS NOT NULL AND {decode(column, structure)} IS NULL "
    f"GROUP BY ingest_date"
    for column, structure in [("genres", GENRE_JSON), ("production_companies", COMPANY_JSON),
                              ("production_countries", COUNTRY_JSON)])
