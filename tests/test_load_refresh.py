"""Silver refreshed load by load equals a full rebuild after each refresh, and its changes add up."""

import datetime as dt
import random
from collections import Counter

import pytest

from tostador.plans import sales
from tostador.plans.load_refresh import CONTENT, LoadedSales
from tostador.session import run_time_literal

STAMP = dt.datetime(2026, 5, 1)
FIRST = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)


def made_up_sales(spark, days, per_day, seed=1):
    """Till rows invented for the test: few items and prices, so master prices move often."""
    rng = random.Random(seed)
    rows = []
    for day in range(days):
        for k in range(per_day):
            price = rng.choice([None, None, "1.00", "2.00", "2.50", "-1", "junk"])
            item = rng.choice(["Tea", " Tea ", "Cake", "ERROR", None, "Other", f"New {day // 4}"])
            row = (f"T{k}", item, rng.choice([None, "1", "2"]), price, rng.choice([None, "4.00"]), "Cash", "In-store", "2024-03-01")
            rows.append((*row, "/in/f.csv", FIRST + dt.timedelta(days=day, minutes=20 * (k % 3))))
    schema = ", ".join(f"{c} string" for c in sales.SALE_FIELDS) + ", file_name string, ingest_datetime timestamp"
    return spark.createDataFrame(rows, schema)


def counted(df, columns=CONTENT):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def rebuilt(raw, day):
    """Silver computed anew over all rows loaded up to a day."""
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
    so_far = raw.where(raw.ingest_datetime < run_time_literal(end))
    return counted(sales.clean_sales(so_far, sales.master_prices(so_far), run_time_literal(STAMP)))


def test_each_refresh_equals_a_rebuild_and_changes_add_up(spark, scratch, monkeypatch):
    raw = made_up_sales(spark, days=8, per_day=14).persist()
    loaded = LoadedSales(spark, scratch, "loads_each")
    days = [dt.date(2024, 3, 1) + dt.timedelta(days=k) for k in range(9)]
    for day in (days[0], days[1], days[4], days[5], days[8]):
        if day == days[4]:  # stopped after everything was written, and run again

            def stop(*_):
                raise InterruptedError

            with monkeypatch.context() as patched, pytest.raises(InterruptedError):
                patched.setattr(LoadedSales, "_show", stop)
                loaded.refresh(raw, run_time_literal(STAMP), day)
            assert loaded.applied() == days[1]
            assert counted(loaded.silver()) == rebuilt(raw, days[1])
        assert loaded.refresh(raw, run_time_literal(STAMP), day)
        assert counted(loaded.silver()) == rebuilt(raw, day)
    assert not loaded.refresh(raw, run_time_literal(STAMP))
    changes, before = loaded.changes().collect(), Counter()
    for day in days:
        after = rebuilt(raw, day)
        found = Counter((tuple(r[c] for c in CONTENT), r.change_type) for r in changes if r.load_date == day)
        expected = Counter({(row, "inserted"): n for row, n in (after - before).items()})
        expected.update({(row, "deleted"): n for row, n in (before - after).items()})
        assert found == expected
        before = after


def test_without_loads_there_is_nothing_to_do(spark, scratch):
    loaded = LoadedSales(spark, scratch, "loads_none")
    assert not loaded.refresh(made_up_sales(spark, 1, 1).where("false"), run_time_literal(STAMP))
    assert loaded.applied() is None


def test_sales_with_a_price_are_stored_once_and_still_listed_as_changes(spark, scratch):
    raw = made_up_sales(spark, 1, 14).where("price_per_unit = '2.00' and quantity is not null")
    loaded = LoadedSales(spark, scratch, "loads_final")
    assert loaded.refresh(raw, run_time_literal(STAMP))
    assert spark.read.table("loads_final.silver_changes").isEmpty()
    assert loaded.changes().where("change_type = 'inserted'").count() == raw.count() > 0
