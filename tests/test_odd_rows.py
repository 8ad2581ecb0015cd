"""Jobs with reference SQL on the small table copy with nulls, repeated rows
and repeated keys."""

import pytest

from clickwork.jobs import reference_sql, reference_sql_names
from clickwork.jobs.catalog import JOBS
from tests.helpers import diff, duck_rows, spark_rows

# Stream jobs are covered at full size in test_reference_sql; here the
# batch jobs meet the odd rows.
BATCH = [n for n in reference_sql_names() if not n.startswith("stream_")]


@pytest.mark.parametrize("name", BATCH)
def test_job_on_odd_rows(spark, odd_dir, name):
    df = JOBS[name](spark, odd_dir)
    cols, expected = duck_rows(odd_dir, reference_sql(name))
    assert df.columns == cols
    got = spark_rows(df)
    assert got == expected, diff(got, expected)
