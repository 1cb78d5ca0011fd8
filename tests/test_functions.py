import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tostador.functions import dates as D
from tostador.functions.keys import surrogate_key
from tostador.functions.numbers import parse_decimal, parse_int
from tostador.functions.text import is_blank, is_sentinel_loose, normalize_name, standardize_label, trim_spaces


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_int_accepts_only_plain_integers(spark):
    values = ["2", " 3", "3 ", "\t4\t", "-1", "+7", "0", "2.0", "1e1", "two", "3,50", "", None, "2147483648", "NaN"]
    got = one_column(spark, values, parse_int)
    assert got == [2, 3, 3, 4, -1, 7, 0, None, None, None, None, None, None, None, None]


def test_parse_decimal_rounds_half_away_and_rejects_junk(spark):
    values = ["3.50", "2.459", "2.455", "-2.455", "5.3", ".5", "7", " 1.10 ", "€3.50", "3,50", "NaN", "Infinity", "1e1", "3.", ""]
    got = one_column(spark, values, parse_decimal)
    expected = ["3.50", "2.46", "2.46", "-2.46", "5.30", "0.50", "7.00", "1.10", None, None, None, None, None, None, None]
    assert got == [Decimal(e) if e is not None else None for e in expected]


def test_sale_date_parsing(spark):
    values = [
        "2024-05-03", " 2024-05-03", "2024-5-3", "2024-05", "2024", "2024-05-03 14:22:10", "2024-05-03T10:00",
        "2024/05/03", "03/05/2024", "2024-02-30", "ERROR", "", None, "2024-02-29",
    ]
    got = one_column(spark, values, D.parse_sale_date)
    d = dt.date
    assert got == [
        d(2024, 5, 3), d(2024, 5, 3), d(2024, 5, 3), d(2024, 5, 1), d(2024, 1, 1), d(2024, 5, 3), d(2024, 5, 3),
        None, None, None, None, None, None, d(2024, 2, 29),
    ]


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(D.utc_date("ts")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_trim_keeps_tabs_and_inner_spaces(spark):
    got = one_column(spark, ["  Tea ", "Tea\t", " Ca fe ", "   ", None], trim_spaces)
    assert got == ["Tea", "Tea\t", "Ca fe", "", None]


def test_standardize_label_trimmed_and_untrimmed(spark):
    values = [None, "ERROR", " UNKNOWN ", "error", "", "Other", " Tea "]
    item = one_column(spark, values, lambda c: standardize_label(c, "Other", trim=True))
    assert item == ["Other", "Other", "Other", "error", "", "Other", "Tea"]
    cat = one_column(spark, values, lambda c: standardize_label(c, "Unknown"))
    assert cat == ["Unknown", "Unknown", " UNKNOWN ", "error", "", "Other", " Tea "]


def test_loose_sentinel_and_blank(spark):
    values = [" error", "UNKNOWN ", "Unknown", "ERRORS", "", "  ", "\t", None]
    assert one_column(spark, values, is_sentinel_loose) == [True, True, True, False, False, False, False, None]
    assert one_column(spark, values, is_blank) == [False, False, False, False, True, True, True, None]


def test_normalize_name(spark):
    values = ["Price Per Unit", "price_per_unit", "Transaction ID", " Till ", "a  b", "__X-Y__", "A_B"]
    assert one_column(spark, values, normalize_name) == [
        "price_per_unit", "price_per_unit", "transaction_id", "till", "a_b", "x_y", "a_b",
    ]


def test_surrogate_key_matches_sha256(spark):
    import hashlib

    values = ["Other", "Café", "Café", None]
    got = one_column(spark, values, surrogate_key)
    assert got[0] == "f97e9da0e3b879f0a9df979ae260a5f7e1371edb127c1862d4f861981166cdc1"
    assert got[1] == hashlib.sha256("Café".encode()).hexdigest()
    assert got[2] == hashlib.sha256("Café".encode()).hexdigest() != got[1]
    assert got[3] is None


def test_date_key_and_holidays(spark):
    days = [dt.date(2024, 1, 6), dt.date(2024, 12, 25), dt.date(2024, 3, 29), dt.date(1999, 10, 12)]
    assert one_column(spark, days, D.date_key, "date") == [20240106, 20241225, 20240329, 19991012]
    assert one_column(spark, days, D.holiday_name, "date") == [
        "Epifanía del Señor / Reyes", "Navidad", None, "Fiesta Nacional de España",
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_do_not_depend_on_ansi_mode(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        assert one_column(spark, ["x", "99999999999"], parse_int) == [None, None]
        assert one_column(spark, ["2024-02-30"], D.parse_sale_date) == [None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
