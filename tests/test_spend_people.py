"""Customer spend, order-line parsing and friend statistics."""

from decimal import Decimal as D

import numpy as np

from tidemark.operators import people as P
from tidemark.operators import spend as S
from tidemark.schemas import CUSTOMER_ORDERS, ORDER_LINES, PEOPLE

# Made-up raw order lines covering every way a line can fail.
LINES = ["2,7,0.10", "1,8,19.99", "2,9,0.20", " 3 , x , 1.005 ", "4,,-2.50,web", "customer_id,item_id,price",
         "", "   ", "5,6", "abc,1,2.00", "6,1,abc", "7,1,1e3", "2,7,0.10"]


def test_parse_reasons(spark):
    rows = S.parse_order_lines(spark.createDataFrame([(v,) for v in LINES], ORDER_LINES)).collect()
    got = [(r.value, r.customer_id, r.item_id, r.price, r.reason) for r in rows]
    assert got == [
        ("2,7,0.10", 2, 7, D("0.10"), None), ("1,8,19.99", 1, 8, D("19.99"), None), ("2,9,0.20", 2, 9, D("0.20"), None),
        (" 3 , x , 1.005 ", 3, None, D("1.01"), None), ("4,,-2.50,web", 4, None, D("-2.50"), None),
        ("customer_id,item_id,price", None, None, None, "bad_customer"), ("", None, None, None, "empty"),
        ("   ", None, None, None, "empty"), ("5,6", None, None, None, "too_few_fields"),
        ("abc,1,2.00", None, None, None, "bad_customer"), ("6,1,abc", None, None, None, "bad_price"),
        ("7,1,1e3", None, None, None, "bad_price"), ("2,7,0.10", 2, 7, D("0.10"), None),
    ]


def test_spend_from_lines_equals_typed(spark):
    lines = spark.createDataFrame([(v,) for v in LINES], ORDER_LINES)
    from_lines = [tuple(r) for r in S.customer_spend_from_lines(lines).collect()]
    assert from_lines == [(1, D("19.99")), (2, D("0.40")), (3, D("1.01")), (4, D("-2.50"))]
    typed = S.customer_spend(S.usable_order_lines(lines)).collect()
    assert [tuple(r) for r in typed] == from_lines


def test_customer_spend_nulls_first_and_stats(spark):
    orders = spark.createDataFrame([(2, 7, D("0.10")), (1, 8, D("19.99")), (2, 9, D("-0.20")), (None, 1, D("5.00")),
                                    (3, 1, None)], CUSTOMER_ORDERS)
    assert [tuple(r) for r in S.customer_spend(orders).collect()] == [
        (None, D("5.00")), (1, D("19.99")), (2, D("-0.10")), (3, None)]
    stats = {r.customer_id: tuple(r)[1:] for r in S.customer_spend_stats(orders).collect()}
    assert stats[2] == (2, 1, D("-0.10"), -0.05, D("0.10"))
    assert stats[3] == (1, 0, None, None, None)
    top = [r.customer_id for r in S.top_spenders(orders, k=2).collect()]
    assert top == [1, 2]


def test_report_lines_format(spark):
    spend = spark.createDataFrame([(None, D("5.00")), (7, D("-1234567.50")), (8, None)], "customer_id bigint, total_spent decimal(28,2)")
    lines = [r.line for r in S.spend_report_lines(spend, "Customer of ID {customer_id} has spent {total} dollars").collect()]
    assert lines == ["Customer of ID null has spent 5.00 dollars", "Customer of ID 7 has spent -1234567.50 dollars",
                     "Customer of ID 8 has spent null dollars"]


def test_segments_cover_every_customer_once(spark):
    rows = [(c, i, D(str(c * 3 + i))) for c in range(1, 40) for i in range(c % 7 + 1)] + [(99, 1, D("-5.00"))]
    orders = spark.createDataFrame(rows, CUSTOMER_ORDERS)
    seg = S.customer_spend_segments(orders).collect()
    assert sorted(r.customer_id for r in seg) == sorted({r[0] for r in rows})
    by_id = {r.customer_id: r.segment for r in seg}
    assert by_id[99] == "refund_heavy" and by_id[39] == "top"


PEOPLE_ROWS = [(i, f"p{i}", 18, f) for i, f in enumerate([499, 397, 326, 418, 24, 417, 472, 194])] + \
    [(100 + i, "q", 20, f) for i, f in enumerate([1, 100, 384, 63, 277])] + \
    [(200 + i, "r", 63, f) for i, f in enumerate([342, 469, 380, 345])] + [(300, "s", None, 5), (300, "s2", 63, None)]


def test_avg_friends_golden(spark):
    got = {r.age: r.avg_friends for r in P.avg_friends_by_age(spark.createDataFrame(PEOPLE_ROWS, PEOPLE)).collect()}
    assert got == {18: 343.375, 20: 165.0, 63: 384.0, None: 5.0}


def test_stats_and_brackets(spark):
    df = spark.createDataFrame(PEOPLE_ROWS, PEOPLE)
    stats = {r.age: tuple(r)[1:] for r in P.friends_stats_by_age(df).collect()}
    assert stats[63] == (5, 5, 342, 469, 384.0)
    brackets = {r.bracket: (r.people, r.avg_friends) for r in P.friends_by_age_bracket(df).collect()}
    assert brackets[10] == (8, 343.375) and brackets[None] == (1, 5.0)


def test_regression_matches_numpy(spark):
    df = spark.createDataFrame(PEOPLE_ROWS, PEOPLE)
    row = P.friends_by_age_regression(df).collect()[0]
    xs = np.array([r[2] for r in PEOPLE_ROWS if r[2] is not None and r[3] is not None], dtype=float)
    ys = np.array([r[3] for r in PEOPLE_ROWS if r[2] is not None and r[3] is not None], dtype=float)
    slope, intercept = np.polyfit(xs, ys, 1)
    r2 = 1 - ((ys - (intercept + slope * xs)) ** 2).sum() / ((ys - ys.mean()) ** 2).sum()
    assert row.rows == len(xs)
    assert np.allclose([row.intercept, row.slope, row.r2], [intercept, slope, r2])


def test_regression_constant_age(spark):
    df = spark.createDataFrame([(1, "a", 30, 10), (2, "b", 30, 20)], PEOPLE)
    row = P.friends_by_age_regression(df).collect()[0]
    assert (row.slope, row.intercept, row.rows) == (0.0, 15.0, 2)
