"""Every Spark job with reference SQL gives the same multiset of rows as DuckDB over the same files."""

import pytest

from tests.helpers import data_dir, diff_summary, duckdb_rows, spark_rows
from tostador.plans import jobs, reference_sql


def job_for(name):
    return getattr(jobs, name, None) or getattr(jobs, name + "_rows")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale) if scale != "odd" else data_dir("odd")
    df = job_for(name)(spark, folder)
    got = spark_rows(df)
    expected = duckdb_rows(reference_sql.QUERIES[name], folder, df.columns)
    assert got == expected, diff_summary(got, expected)
