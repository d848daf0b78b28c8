"""DuckDB reference SQL for the history views in :mod:`reelmart.plans.history`."""

from reelmart.plans.duck import strict_date

_LISTING_IDS = """ids AS (
  SELECT DISTINCT 'now_playing' AS listing, ingest_date, id FROM now_playing_raw WHERE id IS NOT NULL
  UNION
  SELECT DISTINCT 'upcoming', ingest_date, id FROM upcoming_movies_raw WHERE id IS NOT NULL)"""

LISTING_MEMBERSHIP_DAILY = f"""WITH {_LISTING_IDS},
landed AS (SELECT ingest_date FROM now_playing_raw UNION SELECT ingest_date FROM upcoming_movies_raw),
counted AS (
SELECT ingest_date,
       count(DISTINCT id) FILTER (WHERE listing = 'now_playing') AS now_playing,
       count(DISTINCT id) FILTER (WHERE listing = 'upcoming') AS upcoming,
       count(*) FILTER (WHERE listing = 'now_playing'
                        AND id IN (SELECT id FROM ids i WHERE i.listing = 'upcoming' AND i.ingest_date = ids.ingest_date)) AS both,
       count(DISTINCT id) AS either
FROM ids GROUP BY ingest_date)
SELECT l.ingest_date, coalesce(c.now_playing, 0) AS now_playing, coalesce(c.upcoming, 0) AS upcoming,
       coalesce(c.both, 0) AS both, coalesce(c.either, 0) AS either
FROM landed l LEFT JOIN counted c USING (ingest_date)"""

MOVIES_CURRENT = """WITH rows AS (
  SELECT 'now_playing' AS listing, 0 AS listing_rank, * FROM now_playing_raw WHERE id IS NOT NULL
  UNION ALL BY NAME
  SELECT 'upcoming' AS listing, 1 AS listing_rank, * FROM upcoming_movies_raw WHERE id IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ingest_date DESC NULLS LAST, fetched_at DESC NULLS LAST,
      listing_rank, popularity DESC NULLS LAST, vote_count DESC NULLS LAST, vote_average DESC NULLS LAST,
      title ASC NULLS LAST, release_date ASC NULLS LAST, original_language ASC NULLS FIRST) AS rn,
    min(ingest_date) OVER (PARTITION BY id) AS first_seen,
    max(ingest_date) OVER (PARTITION BY id) AS last_seen
  FROM rows),
last_lists AS (
  SELECT id, count(DISTINCT listing) AS lists, min(listing) AS one_listing FROM ranked
  WHERE ingest_date = last_seen GROUP BY id)
SELECT r.id, r.title, r.original_language, r.release_date, r.popularity, r.vote_average, r.vote_count,
       r.first_seen, r.last_seen, CASE WHEN l.lists = 2 THEN 'both' ELSE l.one_listing END AS last_listing
FROM ranked r JOIN last_lists l USING (id) WHERE r.rn = 1"""

LISTING_RUNS = f"""WITH {_LISTING_IDS},
islands AS (
  SELECT listing, id, ingest_date,
         ingest_date - CAST(row_number() OVER (PARTITION BY listing, id ORDER BY ingest_date) AS INTEGER) AS grp
  FROM ids)
SELECT listing, id, min(ingest_date) AS start_date, max(ingest_date) AS end_date,
       CAST(max(ingest_date) - min(ingest_date) + 1 AS INTEGER) AS days
FROM islands GROUP BY listing, id, grp"""

POPULARITY_TREND = """WITH daily AS (
  SELECT id, ingest_date, max(popularity) AS popularity FROM now_playing_raw WHERE id IS NOT NULL
  GROUP BY id, ingest_date)
SELECT id, ingest_date, popularity,
       lag(popularity) OVER (PARTITION BY id ORDER BY ingest_date) AS previous_popularity,
       popularity - lag(popularity) OVER (PARTITION BY id ORDER BY ingest_date) AS change
FROM daily"""

LISTING_TURNOVER = f"""WITH {_LISTING_IDS},
days AS (SELECT DISTINCT 'now_playing' AS listing, ingest_date FROM now_playing_raw
         UNION SELECT DISTINCT 'upcoming', ingest_date FROM upcoming_movies_raw),
eligible AS (SELECT listing, ingest_date FROM days d
             WHERE ingest_date > (SELECT min(ingest_date) FROM days x WHERE x.listing = d.listing))
SELECT e.listing, e.ingest_date,
  (SELECT count(*) FROM ids t WHERE t.listing = e.listing AND t.ingest_date = e.ingest_date
     AND t.id NOT IN (SELECT id FROM ids y WHERE y.listing = e.listing AND y.ingest_date = e.ingest_date - 1)) AS entered,
  (SELECT count(*) FROM ids y WHERE y.listing = e.listing AND y.ingest_date = e.ingest_date - 1
     AND y.id NOT IN (SELECT id FROM ids t WHERE t.listing = e.listing AND t.ingest_date = e.ingest_date)) AS "left",
  (SELECT count(*) FROM ids t WHERE t.listing = e.listing AND t.ingest_date = e.ingest_date
     AND t.id IN (SELECT id FROM ids y WHERE y.listing = e.listing AND y.ingest_date = e.ingest_date - 1)) AS stayed
FROM eligible e"""

ORPHAN_DIRECTOR_CREDITS = """SELECT u.e.id AS movie_id, p.id AS director_id, count(DISTINCT p.ingest_date) AS days
FROM person_credits_raw p, LATERAL (SELECT unnest(p.crew) AS e) u
WHERE u.e.job = 'Director' AND u.e.id IS NOT NULL
  AND u.e.id NOT IN (SELECT id FROM movie_details_raw WHERE id IS NOT NULL)
GROUP BY u.e.id, p.id"""

DIRECTOR_FILMOGRAPHY_SPAN = f"""SELECT p.id AS director_id, count(DISTINCT u.e.id) AS directed,
       CAST(min(year({strict_date('u.e.release_date')})) AS INTEGER) AS first_year,
       CAST(max(year({strict_date('u.e.release_date')})) AS INTEGER) AS last_year
FROM person_credits_raw p, LATERAL (SELECT unnest(p.crew) AS e) u
WHERE u.e.job = 'Director' AND u.e.id IS NOT NULL
GROUP BY p.id"""

TITLE_REVENUE_GROWTH = """WITH span AS (SELECT id, min(ingest_date) AS first_day, max(ingest_date) AS last_day
              FROM movie_details_raw GROUP BY id)
SELECT s.id, s.first_day, s.last_day,
       (SELECT max(revenue) FROM movie_details_raw m WHERE m.id = s.id AND m.ingest_date = s.first_day) AS first_revenue,
       (SELECT max(revenue) FROM movie_details_raw m WHERE m.id = s.id AND m.ingest_date = s.last_day) AS last_revenue,
       (SELECT max(revenue) FROM movie_details_raw m WHERE m.id = s.id AND m.ingest_date = s.last_day)
       - (SELECT max(revenue) FROM movie_details_raw m WHERE m.id = s.id AND m.ingest_date = s.first_day) AS growth
FROM span s"""

_RECORD = ("budget, genres, id, original_title, production_companies, production_countries, "
           "release_date, revenue, title")

DETAILS_CHANGE_FEED = f"""WITH rec AS (SELECT DISTINCT ingest_date, {_RECORD} FROM movie_details_raw),
prev AS (SELECT CAST(ingest_date + 1 AS DATE) AS ingest_date, {_RECORD} FROM rec),
days AS (SELECT DISTINCT ingest_date FROM rec WHERE ingest_date > (SELECT min(ingest_date) FROM rec)),
keys AS (SELECT DISTINCT id, ingest_date FROM rec UNION SELECT DISTINCT id, ingest_date FROM prev),
added AS (SELECT DISTINCT id, ingest_date FROM (SELECT ingest_date, {_RECORD} FROM rec
                                                 EXCEPT SELECT ingest_date, {_RECORD} FROM prev) t),
removed AS (SELECT DISTINCT id, ingest_date FROM (SELECT ingest_date, {_RECORD} FROM prev
                                                   EXCEPT SELECT ingest_date, {_RECORD} FROM rec) t),
classified AS (
  SELECT k.ingest_date, k.id,
    CASE WHEN NOT EXISTS (SELECT 1 FROM prev p WHERE p.id = k.id AND p.ingest_date = k.ingest_date) THEN 'new'
         WHEN NOT EXISTS (SELECT 1 FROM rec c WHERE c.id = k.id AND c.ingest_date = k.ingest_date) THEN 'gone'
         WHEN EXISTS (SELECT 1 FROM added a WHERE a.id = k.id AND a.ingest_date = k.ingest_date)
           OR EXISTS (SELECT 1 FROM removed x WHERE x.id = k.id AND x.ingest_date = k.ingest_date) THEN 'changed'
    END AS change
  FROM keys k WHERE k.ingest_date IN (SELECT ingest_date FROM days))
SELECT ingest_date, id, change FROM classified WHERE change IS NOT NULL"""

_VERSION = ("name, also_known_as, biography, birthday, deathday, gender, homepage, imdb_id, "
            "known_for_department, place_of_birth, profile_path")

_VERSION_FIELDS = ", ".join(f"{c} := {c}" for c in _VERSION.split(", "))

DIRECTOR_VERSIONS = f"""WITH rec AS (SELECT DISTINCT id, ingest_date, {_VERSION} FROM person_details_raw),
sets AS (
  SELECT id, ingest_date, list_sort(list(struct_pack({_VERSION_FIELDS}))) AS records
  FROM rec GROUP BY id, ingest_date),
flagged AS (
  SELECT *, lag(records) OVER (PARTITION BY id ORDER BY ingest_date) AS prev,
         row_number() OVER (PARTITION BY id ORDER BY ingest_date) AS pos
  FROM sets),
starts AS (SELECT id, ingest_date, records FROM flagged WHERE pos = 1 OR records IS DISTINCT FROM prev),
bounded AS (
  SELECT id, ingest_date AS valid_from,
         CAST(lead(ingest_date) OVER (PARTITION BY id ORDER BY ingest_date) - 1 AS DATE) AS valid_to, records
  FROM starts)
SELECT id, v.name, v.birthday, v.known_for_department, valid_from, valid_to
FROM bounded, LATERAL (SELECT unnest(records) AS v) u"""

PRODUCER_CATALOGUE_BY_YEAR = f"""SELECT producer_id, CAST(year({strict_date('release_date')}) AS INTEGER) AS release_year,
       count(DISTINCT id) AS titles, count(DISTINCT ingest_date) AS days
FROM company_results_raw
WHERE page >= 1 AND page <= total_pages AND id IS NOT NULL AND {strict_date('release_date')} IS NOT NULL
GROUP BY ALL"""

LISTING_TOP_TITLES = """WITH best AS (
  SELECT 'now_playing' AS listing, ingest_date, id, max(popularity) AS popularity FROM now_playing_raw
  WHERE id IS NOT NULL AND popularity IS NOT NULL GROUP BY ingest_date, id
  UNION ALL
  SELECT 'upcoming', ingest_date, id, max(popularity) FROM upcoming_movies_raw
  WHERE id IS NOT NULL AND popularity IS NOT NULL GROUP BY ingest_date, id),
ranked AS (
  SELECT listing, ingest_date,
         CAST(row_number() OVER (PARTITION BY listing, ingest_date ORDER BY popularity DESC, id) AS INTEGER) AS rank,
         id, popularity
  FROM best)
SELECT * FROM ranked WHERE rank <= 10"""
