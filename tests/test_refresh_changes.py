"""The silver change feed equals the multiset difference of two independently computed silvers."""

import os
from collections import Counter

import duckdb

from tests.helpers import _norm, data_dir, spark_rows
from tostador.plans import jobs, reference_sql


def silver_counts(folder, where, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    path = os.path.join(folder, "pos_sales.parquet")
    con.execute(f"CREATE VIEW pos_sales AS SELECT * FROM read_parquet('{path}') WHERE {where}")
    rel = con.sql(reference_sql.CLEAN_SALES)
    idx = [rel.columns.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def test_change_feed_matches_two_rebuilds(spark):
    folder = data_dir("sf0.01")
    df = jobs.silver_refresh_changes(spark, folder)
    cols = [c for c in df.columns if c != "change_type"]
    old = silver_counts(folder, "ingest_datetime < TIMESTAMPTZ '2025-07-01 00:00:00+00'", cols)
    new = silver_counts(folder, "true", cols)
    expected = Counter()
    for row, n in (old - new).items():
        expected[row + (_norm("deleted"),)] = n
    for row, n in (new - old).items():
        expected[row + (_norm("inserted"),)] = n
    assert spark_rows(df, cols + ["change_type"]) == expected
