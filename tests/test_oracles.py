"""Every job with reference SQL returns exactly the rows that SQL returns."""

import pytest

from reelmart.plans import extract, extract_sql, marts, marts_sql, reports, reports_sql
from tests.compare import assert_same

CASES = [
    (extract.seed_movie_ids, extract_sql.SEED_MOVIE_IDS),
    (extract.seed_director_ids, extract_sql.SEED_DIRECTOR_IDS),
    (extract.director_bridge, extract_sql.DIRECTOR_BRIDGE),
    (extract.producer_history, extract_sql.PRODUCER_HISTORY),
    (extract.history_movie_ids, extract_sql.HISTORY_MOVIE_IDS),
    (extract.history_details_lookup, extract_sql.HISTORY_DETAILS_LOOKUP),
    (extract.listing_first_pages, extract_sql.LISTING_FIRST_PAGES),
    (extract.movie_crew, extract_sql.MOVIE_CREW),
    (extract.person_filmography, extract_sql.PERSON_FILMOGRAPHY),
    (extract.company_movie_results, extract_sql.COMPANY_MOVIE_RESULTS),
    (marts.build_movies, marts_sql.BUILD_MOVIES),
    (marts.build_producers, marts_sql.BUILD_PRODUCERS),
    (marts.build_genres, marts_sql.BUILD_GENRES),
    (marts.build_directors, marts_sql.BUILD_DIRECTORS),
    (marts.build_fact, marts_sql.BUILD_FACT),
    (marts.build_fact_distinct_bridge, marts_sql.BUILD_FACT_DISTINCT_BRIDGE),
    (marts.producer_shares, marts_sql.PRODUCER_SHARES),
    (marts.director_shares, marts_sql.DIRECTOR_SHARES),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    sf_dir = f"{data_root}/{scale}"
    assert_same(job(spark, sf_dir), sql, sf_dir)


REPORT_CASES = [
    (reports.report_producer_history, reports_sql.REPORT_PRODUCER_HISTORY),
    (reports.report_long_history_producers, reports_sql.REPORT_LONG_HISTORY_PRODUCERS),
    (reports.report_long_history_directors, reports_sql.REPORT_LONG_HISTORY_DIRECTORS),
    (reports.report_genre_volume, reports_sql.REPORT_GENRE_VOLUME),
    (reports.report_star_view, reports_sql.REPORT_STAR_VIEW),
    (reports.producer_rankings, reports_sql.PRODUCER_RANKINGS),
    (reports.director_rankings, reports_sql.DIRECTOR_RANKINGS),
    (reports.genre_profit, reports_sql.GENRE_PROFIT),
    (reports.yearly_producer_totals, reports_sql.YEARLY_PRODUCER_TOTALS),
    (reports.producer_director_pairs, reports_sql.PRODUCER_DIRECTOR_PAIRS),
    (reports.unmatched_fact_keys, reports_sql.UNMATCHED_FACT_KEYS),
    (reports.genre_count_gap, reports_sql.GENRE_COUNT_GAP),
]


@pytest.mark.parametrize("job,sql", REPORT_CASES, ids=[c[0].__name__ for c in REPORT_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_match_reference_sql(spark, data_root, job, sql, scale):
    sf_dir = f"{data_root}/{scale}"
    assert_same(job(spark, sf_dir), sql, sf_dir)
