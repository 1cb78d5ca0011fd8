"""The price change log equals medians taken anew after each load day."""

from collections import defaultdict

from tests.helpers import data_dir
from tests.test_load_refresh import made_up_sales
from tostador.functions.dates import utc_date
from tostador.plans import jobs, reports, sales


def plain_moves(raw):
    """Price moves by sorting all votes of an item after each day."""
    votes = sales.price_learning_rows(raw, carry=[utc_date(raw.ingest_datetime).alias("day")]).collect()
    by_item = defaultdict(list)
    for v in votes:
        by_item[v.item].append((v.day, v.price))
    found = set()
    for item, own in by_item.items():
        old = None
        for day in sorted({d for d, _ in own}):
            prices = sorted(p for d, p in own if d <= day)
            new = prices[(len(prices) - 1) // 2]
            if old is not None and new != old:
                found.add((item, day, old, new))
            old = new
    return found


def test_moves_equal_medians_taken_anew(spark):
    raw = made_up_sales(spark, days=25, per_day=12, seed=4)
    log = reports.price_change_log(raw).collect()
    assert {tuple(r) for r in log} == plain_moves(raw)
    assert len(log) == len(set(log)) > 5


def test_moves_lead_to_the_master_prices(spark):
    folder = data_dir("sf0.001")
    last = {}
    for r in sorted(jobs.price_change_log(spark, folder).collect(), key=lambda r: r.change_date):
        assert last.get(r.item, r.old_price) == r.old_price
        last[r.item] = r.new_price
    prices = {r.item: r.master_price for r in sales.master_prices(jobs.read(spark, folder, "pos_sales")).collect()}
    assert last and all(prices[item] == price for item, price in last.items())
