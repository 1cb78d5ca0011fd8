import datetime as dt

import pytest

from tostador.operators.calendar_days import calendar_dimension, date_spine


def test_example_range_counts(spark):
    cal = calendar_dimension(spark, "2024-01-01", "2025-12-31")
    rows = cal.collect()
    assert len(rows) == 731
    assert sum(r["is_holiday"] for r in rows) == 18
    assert sum(r["is_weekend"] for r in rows) == 208
    assert all(r["is_weekday"] != r["is_weekend"] for r in rows)


def test_longer_range_counts(spark):
    cal = calendar_dimension(spark, dt.date(1995, 1, 1), dt.date(2001, 12, 31))
    assert cal.count() == 2557
    assert cal.where("is_holiday").count() == 63
    assert cal.where("is_weekend").count() == 731


@pytest.mark.parametrize(
    "day, weekday, week, doy, quarter_year, holiday",
    [
        ("2024-01-06", "Saturday", 1, 6, "Q1 2024", "Epifanía del Señor / Reyes"),
        ("2024-02-29", "Thursday", 9, 60, "Q1 2024", None),
        ("2024-03-29", "Friday", 13, 89, "Q1 2024", None),
        ("2024-12-25", "Wednesday", 52, 360, "Q4 2024", "Navidad"),
        ("2024-12-30", "Monday", 1, 365, "Q4 2024", None),
    ],
)
def test_day_attributes(spark, day, weekday, week, doy, quarter_year, holiday):
    cal = calendar_dimension(spark, "2024-01-01", "2025-12-31")
    row = cal.where(f"date = DATE'{day}'").first()
    assert row["day_of_week"] == weekday
    assert row["week_of_year"] == week
    assert row["day_of_year"] == doy
    assert row["quarter_year"] == quarter_year
    assert row["holiday_name"] == holiday
    assert row["year"] == int(day[:4])
    assert row["date_key"] == int(day.replace("-", ""))


def test_bounds(spark):
    assert date_spine(spark, "2024-02-29", "2024-02-29").count() == 1
    with pytest.raises(ValueError):
        date_spine(spark, "2024-03-01", "2024-02-01")
    with pytest.raises(ValueError):
        date_spine(spark, None, "2024-02-01")
