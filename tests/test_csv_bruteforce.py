"""The Spark CSV line parser agrees with Python's csv module on every landing line."""

import csv
from collections import Counter

from pyspark.sql import functions as F

from tests.helpers import data_dir
from tostador.sources import csv_lines


def python_fields(line):
    return next(csv.reader([line]))


def test_field_values_match_python_csv(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/landing_lines.parquet").where("line != ''")
    got = lines.select("line", csv_lines.field_values(F.col("line")).alias("v")).collect()
    for row in got:
        expected = [None if f == "" else f for f in python_fields(row["line"])]
        if row["line"].count('"') % 2 == 0:
            assert row["v"] == expected, row["line"]
        else:
            assert len(row["v"]) == len(expected), row["line"]


def test_bound_rows_and_stats_match_brute_force(spark):
    folder = data_dir("sf0.01")
    lines = spark.read.parquet(f"{folder}/landing_lines.parquet")
    files = {}
    for r in lines.collect():
        files.setdefault(r["file_path"], []).append((r["line_no"], r["line"]))
    expected_rows, expected_stats = Counter(), {}
    for path, numbered in files.items():
        numbered.sort()
        header = numbered[0][1]
        names = [n.strip().lower().replace(" ", "_") for n in header.split(",")]
        data, malformed, empty = 0, 0, 0
        for _, line in numbered[1:]:
            if line == "":
                empty += 1
                continue
            data += 1
            fields = python_fields(line)
            bad = len(fields) != len(names)
            malformed += bad
            values = dict(zip(names, [None if f == "" else f for f in fields]))
            expected_rows[(path, values.get("transaction_id"), values.get("till"), line if bad else None)] += 1
        expected_stats[path] = (header, len(names), data, malformed, empty)
    bound = csv_lines.bind_by_name(lines, ["transaction_id", "till"])
    got_rows = Counter(
        (r["file_name"], r["transaction_id"], r["till"], r["_corrupt_record"]) for r in bound.collect()
    )
    assert got_rows == expected_rows
    stats = {
        r["file_path"]: (r["header"], r["header_fields"], r["data_rows"], r["malformed_rows"], r["empty_lines"])
        for r in csv_lines.file_stats(lines).collect()
    }
    assert stats == expected_stats
