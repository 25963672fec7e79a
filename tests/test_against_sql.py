"""Check that every job with reference SQL returns the same rows as DuckDB."""

import pytest

from sentimill.catalog import discover_jobs
from sentimill.errors import NotEnoughDataError
from sentimill.plans.drift import analyze_drift
from tests.support.comparison import assert_matches_sql
from tests.support.restated import get_reference_sql

pytestmark = pytest.mark.parametrize(
    "job",
    [
        pytest.param(job, id=name)
        for name, job in discover_jobs().items()
        if get_reference_sql(job)
    ],
)


def test_matches_sql_on_sample_data(spark, sample_data, job):
    assert_matches_sql(job(spark, sample_data), get_reference_sql(job), sample_data)


def test_matches_sql_on_edge_cases_with_many_partitions_and_non_utc_time_zone(
    spark, odd_data, many_partitions, configure, job
):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    assert_matches_sql(job(spark, odd_data), get_reference_sql(job), odd_data)


def test_handles_empty_tables(spark, empty_data, job):
    if job is analyze_drift:
        with pytest.raises(NotEnoughDataError, match="empty"):
            job(spark, empty_data)
    else:
        assert_matches_sql(job(spark, empty_data), get_reference_sql(job), empty_data)
