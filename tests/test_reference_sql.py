"""Each job with reference SQL returns exactly the rows the SQL returns."""

import pytest

from clickwork.jobs import reference_sql, reference_sql_names
from clickwork.jobs.catalog import JOBS
from tests.helpers import diff, duck_rows, spark_rows


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    cols, expected = duck_rows(sf001, reference_sql(name))
    assert df.columns == cols
    got = spark_rows(df)
    assert got == expected, diff(got, expected)
