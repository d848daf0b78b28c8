"""Jobs over archived responses and landed result pages return what their reference SQL returns."""

import pytest

from reelmart.plans import archive, archive_sql, quality, quality_sql
from tests.compare import assert_same

CASES = [
    (archive.title_response_records, archive_sql.TITLE_RESPONSE_RECORDS),
    (archive.person_response_records, archive_sql.PERSON_RESPONSE_RECORDS),
    (archive.listing_page_completeness, archive_sql.LISTING_PAGE_COMPLETENESS),
    (quality.company_page_gaps, quality_sql.COMPANY_PAGE_GAPS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, scale):
    sf_dir = f"{data_root}/{scale}"
    assert_same(job(spark, sf_dir), sql, sf_dir)


def test_only_whole_objects_are_records(spark):
    # Bodies made up for this test: one good, the others damaged in one way each.
    bodies = ['{"id": 7,\n "title": "x"}', '{"id": 7} x', '{"id": 7}, {"id": 8}', '{"id": 7', "{'id': 7}", '{"id": "7"}',
              '[{"id": 7}]', "<html>", "", None, '{"title": "x"}']
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    found = [r[0] for r in rows.select(archive.json_object(rows["body"], "id BIGINT, title STRING")["id"]).collect()]
    assert found == [7] + [None] * 10
