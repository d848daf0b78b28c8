"""Typed views, validations and history views against their reference SQL."""

import pytest

from reelmart.plans import decode, decode_sql, history, history_sql, quality, quality_sql
from tests.compare import assert_same

CASES = [
    (decode.movie_companies, decode_sql.MOVIE_COMPANIES),
    (decode.movie_genres, decode_sql.MOVIE_GENRES),
    (decode.movie_countries, decode_sql.MOVIE_COUNTRIES),
    (decode.typed_movie_details, decode_sql.TYPED_MOVIE_DETAILS),
    (decode.typed_people, decode_sql.TYPED_PEOPLE),
    (decode.company_name_conflicts, decode_sql.COMPANY_NAME_CONFLICTS),
    (decode.undecodable_detail_lists, decode_sql.UNDECODABLE_DETAIL_LISTS),
    (quality.release_date_quality, quality_sql.RELEASE_DATE_QUALITY),
    (quality.duplicate_rows_report, quality_sql.DUPLICATE_ROWS_REPORT),
    (quality.late_rows_report, quality_sql.LATE_ROWS_REPORT),
    (quality.movie_version_conflicts, quality_sql.MOVIE_VERSION_CONFLICTS),
    (quality.genre_name_changes, quality_sql.GENRE_NAME_CHANGES),
    (quality.company_page_completeness, quality_sql.COMPANY_PAGE_COMPLETENESS),
    (history.listing_membership_daily, history_sql.LISTING_MEMBERSHIP_DAILY),
    (history.movies_current, history_sql.MOVIES_CURRENT),
    (history.listing_runs, history_sql.LISTING_RUNS),
    (history.popularity_trend, history_sql.POPULARITY_TREND),
    (history.listing_turnover, history_sql.LISTING_TURNOVER),
    (history.orphan_director_credits, history_sql.ORPHAN_DIRECTOR_CREDITS),
    (history.director_filmography_span, history_sql.DIRECTOR_FILMOGRAPHY_SPAN),
    (history.title_revenue_growth, history_sql.TITLE_REVENUE_GROWTH),
    (history.details_change_feed, history_sql.DETAILS_CHANGE_FEED),
    (history.director_versions, history_sql.DIRECTOR_VERSIONS),
    (history.producer_catalogue_by_year, history_sql.PRODUCER_CATALOGUE_BY_YEAR),
    (history.listing_top_titles, history_sql.LISTING_TOP_TITLES),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_view_matches_reference_sql(spark, data_root, job, sql, scale):
    sf_dir = f"{data_root}/{scale}"
    assert_same(job(spark, sf_dir), sql, sf_dir)
