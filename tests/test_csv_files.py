"""Reading real CSV drop files from a folder, in batch."""

import datetime as dt
import os

import pytest

from tostador.plans import ingest, sales
from tostador.session import run_time_literal
from tostador.sources import csv_files, csv_lines

RUN = dt.datetime(2026, 1, 15, 10, 0, tzinfo=dt.timezone.utc)


def write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)
    return path


def test_folder_of_layouts_reads_like_the_lines_table(spark, scratch):
    # Made-up drop files for the test: two layouts, an empty line and a short line.
    write(scratch, "a/one.csv", "Transaction ID,Item,Quantity\nT1, Tea ,2\n\nT2,Cake\n")
    write(scratch, "b/two.csv", 'quantity,transaction_id,item,Till\r\n3,T3,"Wrap, Falafel",7\r\n')
    rows = {r["transaction_id"]: r for r in ingest.bronze_from_folder(spark, scratch, run_time_literal(RUN)).collect()}
    assert set(rows) == {"T1", "T2", "T3"}
    assert rows["T1"]["item"] == " Tea " and rows["T1"]["quantity"] == "2" and rows["T1"]["till"] is None
    assert rows["T2"]["_corrupt_record"] == "T2,Cake"
    assert rows["T3"]["item"] == "Wrap, Falafel" and rows["T3"]["till"] == "7"
    assert rows["T3"]["file_name"].endswith("/b/two.csv")
    lines = csv_files.lines(spark, scratch)
    by_lines = {r["transaction_id"]: r for r in ingest.bronze_rows(lines, run_time_literal(RUN)).collect()}
    assert {k: tuple(v) for k, v in by_lines.items()} == {k: tuple(v) for k, v in rows.items()}
    stats = {os.path.basename(r["file_path"]): r["empty_lines"] for r in csv_lines.file_stats(lines).collect()}
    assert stats == {"one.csv": 1, "two.csv": 0}


def test_sales_flow_from_a_real_file(spark, scratch):
    write(scratch, "f1.csv", "Transaction ID,Item,Quantity,Price Per Unit,Total Spent,Payment Method,Location,"
          "Transaction Date\nX05,Tea,2,,,Cash,In-store,2024-01-08\nX01,Tea,2,1.50,3.00,Cash,In-store,2024-01-01\n")
    bronze = ingest.bronze_from_folder(spark, scratch, run_time_literal(RUN))
    silver = sales.clean_sales(bronze, sales.master_prices(bronze), run_time_literal(RUN))
    got = sorted((r["transaction_id"], r["total_spent"]) for r in silver.collect())
    assert [(i, str(t)) for i, t in got] == [("X01", "3.00"), ("X05", "3.00")]


def test_fact_build_needs_no_shuffle(spark, scratch):
    silver_path = os.path.join(scratch, "silver")
    spark.createDataFrame(
        [("X1", "Tea", 1, None, None, "Cash", "In-store", dt.date(2024, 1, 1), None, None)],
        ", ".join(
            f"{c} {t}"
            for c, t in zip(
                sales.SILVER_COLUMNS,
                ["string", "string", "int", "decimal(18,2)", "decimal(18,2)", "string", "string", "date",
                 "timestamp", "timestamp"],
            )
        ),
    ).write.parquet(silver_path)
    plan = sales.fact_sales(spark.read.parquet(silver_path))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_per_file_parse_fails_on_colliding_header_names(spark):
    files = spark.createDataFrame([("/in/bad.csv", "a b,A_B\n1,2\n")], "file_path string, value string")
    with pytest.raises(Exception, match="'?a b'? and '?A_B'?|a b and A_B"):
        ingest.bronze_from_file_texts(files, run_time_literal(RUN)).collect()
