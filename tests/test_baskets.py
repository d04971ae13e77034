"""Items bought together, against the intersections of all baskets."""

import random
from decimal import Decimal as D

from tidemark.operators import baskets
from tidemark.operators.baskets import items_bought_together
from tidemark.schemas import CUSTOMER_ORDERS


def plain_sets(rows, customers):
    baskets = {}
    for customer, item, _ in rows:
        if customer is not None and item is not None:
            baskets.setdefault(customer, set()).add(item)
    shared = set()
    for basket in baskets.values():  # every listed set is what some customers have in common
        shared |= {frozenset(basket)} | {frozenset(basket & other) for other in shared}
    counts = {items: sum(items <= basket for basket in baskets.values()) for items in shared if len(items) > 1}
    return {tuple(sorted(items)): n for items, n in counts.items() if n >= customers}


def test_sets_equal_plain_search(spark):
    rng = random.Random(8)
    rows = [(rng.choice([None, *range(12)]), rng.choice([None, *range(14)]), D("-1.00")) for _ in range(110)]
    # Two customers share a list of forty items, one of them alone has a very large basket.
    rows += [(c, 100 + i, None) for c in (20, 21) for i in range(40)] + [(20, 1000 + i, D("2.00")) for i in range(500)]
    orders = spark.createDataFrame(rows + rows[:9], CUSTOMER_ORDERS)
    for customers in (None, 3):
        found = {tuple(r["items"]): r.customers for r in items_bought_together(orders, customers).collect()}
        assert found == plain_sets(rows, customers or 2)
    assert items_bought_together(orders.limit(0)).count() == 0


def test_sets_equal_plain_search_with_wide_baskets(spark, monkeypatch):
    monkeypatch.setattr(baskets, "WIDE", 6)
    rng = random.Random(3)
    rows = [(rng.randrange(9), rng.randrange(12), D("1.00")) for _ in range(80)]
    orders = spark.createDataFrame(rows, CUSTOMER_ORDERS)
    for customers in (2, 4):
        found = {tuple(r["items"]): r.customers for r in items_bought_together(orders, customers).collect()}
        assert found == plain_sets(rows, customers)


def test_one_customer_shares_thousands_of_items_with_others(spark):
    n = 4000
    rows = [(0, i, None) for i in range(n + 1)] + [(1 + i, i + step, None) for i in range(n) for step in (0, 1)]
    found = items_bought_together(spark.createDataFrame(rows, CUSTOMER_ORDERS), 2).collect()
    assert {tuple(r["items"]): r.customers for r in found} == {(i, i + 1): 2 for i in range(n)}
