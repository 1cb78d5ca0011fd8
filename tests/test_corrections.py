"""Corrected sales, recovered items, price periods, restatements and repair tests equal plain recomputation."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from tests.test_load_refresh import STAMP, made_up_sales
from tostador.functions.dates import utc_date
from tostador.plans import corrections, reports, sales
from tostador.session import run_time_literal

CENT = Decimal("0.01")


def rounded(value):
    return value.quantize(CENT, ROUND_HALF_UP)


def lower_median(values):
    return sorted(values)[(len(values) - 1) // 2] if values else None


def plain_repair(quantity, price, total, master):
    """The repair steps on one sale."""
    if price is None:
        price = master
    if total is None and quantity is not None and price is not None:
        total = rounded(quantity * price)
    if quantity is None and total is not None and price is not None and price > 0:
        quantity = int(total / price)
    if price is None and total is not None and quantity:
        price = rounded(total / quantity)
    return quantity, price, total


def till_rows(spark, rows):
    """Rows (item, quantity, price, total, date) as one till file; all values are invented for the test."""
    load = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    full = [(f"T{k}", i, q, p, t, "Cash", "In-store", d, "/f.csv", load) for k, (i, q, p, t, d) in enumerate(rows)]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in sales.SALE_FIELDS) + ", file_name string, ingest_datetime timestamp")


def test_contradicting_measures_are_corrected_one_at_a_time(spark):
    rows = [("Tea", "1", "1.40", "1.40", "2024-01-01")] * 9 + [
        ("Tea", "2", "0.00", "2.80", None),
        ("Tea", "-1", "1.40", "2.80", None),
        ("Tea", "2", "1.40", "3.00", None),
        ("Tea", "-2", "-1.00", "5.00", None),
        ("Tea", None, "1.40", "2.80", None),
    ]
    raw = till_rows(spark, rows)
    got = corrections.corrected_sales(raw, sales.master_prices(raw), run_time_literal(STAMP)).collect()
    found = {r.transaction_id: (r.quantity, str(r.price_per_unit), str(r.total_spent), r.corrected_field) for r in got}
    assert len(got) == len(rows) and found["T0"] == (1, "1.40", "1.40", None)
    assert found["T9"] == (2, "1.40", "2.80", "price_per_unit")
    assert found["T10"] == (2, "1.40", "2.80", "quantity")
    assert found["T11"] == (2, "1.40", "2.80", "total_spent")
    assert found["T12"] == (-2, "-1.00", "5.00", None)
    assert found["T13"] == (2, "1.40", "2.80", None)


def test_missing_items_are_named_only_by_a_majority(spark):
    rows = [("Tea", "1", "1.40", None, None)] * 3 + [("Cake", "1", "1.40", None, None)] * 2
    rows += [("Pie", "1", "2.00", None, None), ("Bun", "1", "2.00", None, None)]
    rows += [(None, "1", "1.40", None, None), (" ERROR ", "2", None, "2.80", None), ("UNKNOWN", "1", "2.00", None, None)]
    rows += [("Other", "1", "1.40", None, None), (None, "0", None, "2.80", None)]
    raw = till_rows(spark, rows)
    got = corrections.recovered_item_sales(raw, sales.master_prices(raw), run_time_literal(STAMP)).collect()
    found = {r.transaction_id: (r.item, r.item_recovered) for r in got}
    assert len(got) == len(rows)
    # Three of six votes at 1.40 are no majority, since the genuine item named Other votes too.
    assert found["T7"] == found["T8"] == found["T9"] == found["T11"] == ("Other", False)
    raw = till_rows(spark, [("Tea", "1", "1.40", None, None), *rows])
    got = corrections.recovered_item_sales(raw, sales.master_prices(raw), run_time_literal(STAMP)).collect()
    found = {r.transaction_id: (r.item, r.item_recovered) for r in got}
    assert found["T8"] == found["T9"] == ("Tea", True)
    assert found["T10"] == found["T11"] == found["T12"] == ("Other", False)


def test_repairs_are_tested_without_the_own_vote(spark):
    raw = made_up_sales(spark, days=12, per_day=14, seed=7).persist()
    votes = defaultdict(list)
    for r in sales.price_learning_rows(raw).collect():
        votes[r.item].append(r.price)
    marked = raw.withColumn("item_missing", sales.item_is_missing(raw.item))
    expected = defaultdict(lambda: [0, 0, 0, Decimal(0)])
    for r in sales.standardized(marked, carry=["item_missing"]).collect():
        truth = (r.parsed_quantity, r.parsed_price, r.parsed_total)
        if None in truth:
            continue
        others = list(votes[r.item])
        if not r.item_missing:
            others.remove(r.parsed_price)
        for name, hidden in corrections.HIDDEN.items():
            known = [None if c in hidden else r[c] for c in ("parsed_quantity", "parsed_price", "parsed_total")]
            q, p, t = plain_repair(*known, lower_median(others))
            row = expected[r.item, name]
            row[0] += 1
            if q is not None and t is not None:
                row[1] += 1
                row[3] += t - r.parsed_total
            row[2] += (q, p, t) == truth
    got = {(r.item, r.hidden): [*r[2:]] for r in corrections.repair_accuracy(raw).collect()}
    assert got == dict(expected) and len({item for item, _ in got}) > 3


def test_price_periods_cover_every_day_once(spark):
    tea = [("2024-01-05", "1.40"), ("2024-03-01", "1.40"), ("2024-03-02", "9"), ("2024-04-01", "1.55"), ("none", "7")]
    raw = till_rows(spark, [("Tea", "1", p, None, d) for d, p in tea] + [("Bun", "1", "2", None, "2024-02")])
    got = sorted(tuple(r)[:1] + tuple(r)[2:] for r in sales.dim_item_history(raw).collect())
    day = dt.date
    assert got == [
        ("Bun", Decimal("2.00"), day(2024, 2, 1), None, True),
        ("Tea", Decimal("1.40"), day(2024, 1, 1), day(2024, 3, 31), False),
        ("Tea", Decimal("1.55"), day(2024, 4, 1), None, True),
    ]


def test_restatements_equal_a_rebuild_for_each_month(spark):
    """Loads lie ten days apart, and two months have none."""
    raw = made_up_sales(spark, days=16, per_day=12, seed=5)
    later = "ingest_datetime + make_dt_interval(10 * datediff(ingest_datetime, date'2024-03-01') + if(ingest_datetime > '2024-03-12', 70, 0))"
    dated = "if(hash(transaction_id, ingest_datetime) % 3 = 0, transaction_date, null)"
    raw = raw.selectExpr(*(c for c in raw.columns if c not in ("ingest_datetime", "transaction_date")), f"{later} ingest_datetime", f"{dated} transaction_date").persist()
    loaded = utc_date(raw.ingest_datetime)
    last = raw.select(loaded.alias("d")).agg({"d": "max"}).first()[0]
    month, before, expected = dt.date(2024, 3, 1), {}, set()
    while month <= last:
        following = (month + dt.timedelta(days=32)).replace(day=1)
        so_far = raw.where(loaded < following)
        rows, revenue = Counter(), Counter()
        for r in sales.clean_sales(so_far, sales.master_prices(so_far), run_time_literal(STAMP)).collect():
            rows[r.transaction_date.replace(day=1)] += 1
            revenue[r.transaction_date.replace(day=1)] += r.total_spent
        for m in rows.keys() | before.keys():
            expected.add((month, m, rows[m], Decimal(revenue[m]), revenue[m] - before.get(m, 0)))
        before, month = {m: revenue[m] for m in rows}, following
    got = reports.revenue_restatements(raw).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 20
