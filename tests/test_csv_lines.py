"""CSV drop files held as lines: splitting, header binding, malformed lines and statistics."""

import pytest
from pyspark.sql import functions as F

from tostador.plans import ingest
from tostador.session import run_time_literal
from tostador.sources import csv_lines


def lines_of(spark, files):
    rows = [(path, i + 1, line) for path, text in files.items() for i, line in enumerate(text)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


def test_quoted_fields_and_empty_values(spark):
    df = spark.createDataFrame(
        [('a,"x,y",c',), ('a,"He said ""hi""",c',), ("a,,c",), (" a ,b\t,c",), ('a,"open,b,c',)], "line string"
    )
    got = [r[0] for r in df.select(csv_lines.field_values(F.col("line"))).collect()]
    assert got[0] == ["a", "x,y", "c"]
    assert got[1] == ["a", 'He said "hi"', "c"]
    assert got[2] == ["a", None, "c"]
    assert got[3] == [" a ", "b\t", "c"]
    assert len(got[4]) == 2


def test_malformed_lines_keep_raw_text(spark):
    lines = lines_of(spark, {"/in/f.csv": ["k,a b,c", "1,2,x", "3,4", "4,5,y,extra", ""]})
    rows = csv_lines.bind_by_name(lines, ["k", "a_b", "c"]).orderBy("k").collect()
    assert len(rows) == 3
    assert [r["_corrupt_record"] for r in rows] == [None, "3,4", "4,5,y,extra"]
    assert rows[1]["c"] is None and rows[2]["c"] == "y"
    corrupt = csv_lines.corrupt_records(lines).collect()
    assert sorted(r["_corrupt_record"] for r in corrupt) == ["3,4", "4,5,y,extra"]


def test_layouts_align_by_name(spark):
    lines = lines_of(spark, {"/in/one.csv": ["k,a b,c", "1,2,3"], "/in/two.csv": ["c,k,a b,d", "30,10,20,40"]})
    cols = csv_lines.column_names(lines)
    assert set(cols) == {"k", "a_b", "c", "d"}
    rows = {r["k"]: r for r in csv_lines.bind_by_name(lines, cols).collect()}
    assert (rows["1"]["a_b"], rows["1"]["c"], rows["1"]["d"]) == ("2", "3", None)
    assert (rows["10"]["a_b"], rows["10"]["c"], rows["10"]["d"]) == ("20", "30", "40")
    assert {r["file_name"] for r in rows.values()} == {"/in/one.csv", "/in/two.csv"}


def test_header_collision_raises_naming_both(spark):
    lines = lines_of(spark, {"/in/bad.csv": ["a b,A_B", "1,2"]})
    with pytest.raises(ValueError, match="'A_B' and 'a b'"):
        csv_lines.check_header_collisions(lines)
    with pytest.raises(ValueError):
        ingest.bronze_rows(lines, run_time_literal(None))


def test_file_stats(spark):
    lines = lines_of(spark, {"/in/f.csv": ["k,a,c", "1,2,3", "", "3,4", '5,"x,6', "7,8,9"]})
    r = csv_lines.file_stats(lines).first()
    assert (r["header"], r["header_fields"], r["data_rows"], r["malformed_rows"], r["empty_lines"]) == (
        "k,a,c", 3, 4, 2, 1,
    )


def test_type_inference(spark):
    lines = lines_of(
        spark,
        {"/in/t.csv": ["Till,Qty,Price,Day,Big,Empty", "1,2,1.5,2024-01-01,9999999999,", "2,ERROR,2,2024-02-30,1,"]},
    )
    got = {r["column_name"]: r["data_type"] for r in csv_lines.infer_types(lines).collect()}
    assert got == {"till": "int", "qty": "string", "price": "double", "day": "string", "big": "bigint", "empty": "string"}


def test_scan_standard_reads_only_standard_files(spark):
    lines = lines_of(
        spark,
        {
            "/in/std.csv": [csv_lines.STANDARD_HEADER, "T1,Tea,1,1.5,1.5,Cash,In-store,2024-01-01"],
            "/in/other.csv": ["transaction_id,item", "T2,Cake"],
        },
    )
    rows = csv_lines.scan_standard(lines).collect()
    assert [r["transaction_id"] for r in rows] == ["T1"] and rows[0]["transaction_date"] == "2024-01-01"


def test_bronze_rows_schema(spark):
    lines = lines_of(spark, {"/in/f.csv": ["Transaction ID,Item,Till", "T1, Tea ,3", "T2"]})
    rows = {r["transaction_id"]: r for r in ingest.bronze_rows(lines, run_time_literal(None)).collect()}
    assert rows["T1"]["item"] == " Tea " and rows["T1"]["till"] == "3" and rows["T1"]["quantity"] is None
    assert rows["T2"]["_corrupt_record"] == "T2"
    assert ingest.bronze_rows(lines, run_time_literal(None)).columns == list(ingest.BRONZE_COLUMNS)
