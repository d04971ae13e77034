"""Daily stock per warehouse, against a day-by-day version."""

import datetime
import math
import random
from collections import defaultdict
from decimal import Decimal as D

import pytest

from tidemark.operators.stock_history import stock_level_shifts, warehouse_daily_stock
from tidemark.schemas import STOCK_POSITIONS, STOCK_READINGS

DAY = 86_400


def plain_daily_stock(positions, readings):
    totals = {}
    for day in {t // DAY for _, _, t in readings if t is not None}:
        end, found = (day + 1) * DAY, defaultdict(list)
        for p in {p for p, *_ in positions if p is not None}:
            known = [(t, a) for q, a, t in readings if q == p and t is not None and t < end]
            places = [(-(t if t is not None else -10**18), w is not None, w or "", x is not None, x or "")
                      for q, w, x, t in positions if q == p and (t is None or t < end)]
            amounts = [a for t, a in known if t == max(known)[0] and a is not None] if known else []
            if amounts and places:
                place = min(places)
                found[place[2].strip(" ").upper() if place[1] else None].append(max(amounts))
        for warehouse, amounts in found.items():
            totals[datetime.date(1970, 1, 1) + datetime.timedelta(day), warehouse] = (len(amounts), sum(amounts))
    return totals


def test_days_equal_plain_version(spark):
    rng = random.Random(9)
    positions = [(rng.choice([None, *range(1, 9)]), rng.choice(["W-1", " w-1", "W-2", None]), rng.choice(["P", None]), rng.choice([None, *range(0, 30 * DAY, 40_000)]))
                 for _ in range(25)]
    readings = [(rng.choice([None, *range(1, 10)]), rng.choice([D("0.00"), D("2.50"), D("7.25")]), rng.choice([None, *range(5 * DAY, 20 * DAY, 30_000)])) for _ in range(60)]
    readings += readings[:5] + [(1, D("1.00"), 25 * DAY), (2, None, 26 * DAY)]
    rows = warehouse_daily_stock(spark.createDataFrame(positions, STOCK_POSITIONS), spark.createDataFrame(readings, STOCK_READINGS)).collect()
    found = {(r.day, r.warehouse): (r.positions, r.total_amount) for r in rows}
    assert len(found) == len(rows) and found == plain_daily_stock(positions, readings)


def plain_shifts(rows):
    """Shifts of one position's (time, amount) rows by trying every division."""
    def deviation(part):
        mean = sum(a for _, a in part) / len(part)
        return sum((a - mean) ** 2 for _, a in part)

    def divide(part):
        whole, n = deviation(part), len(part)
        tried = [(round(deviation([r for r in part if r[0] < t]) + deviation([r for r in part if r[0] >= t]), 6), t) for t in sorted({t for t, _ in part})[1:]]
        if tried and whole > 1e-9 and whole - min(tried)[0] >= 3 * math.log(n) / n * whole:
            t = min(tried)[1]
            return divide([r for r in part if r[0] < t]) + divide([r for r in part if r[0] >= t])
        return [part]

    parts = divide(sorted(rows))
    means = [sum(a for _, a in part) / len(part) for part in parts]
    return [(part[0][0], before, after) for part, before, after in zip(parts[1:], means, means[1:])]


def test_shifts_equal_plain_search(spark):
    rng = random.Random(12)
    rows = []
    for position in range(1, 7):
        level = 50.0
        for i in range(60):
            level = rng.choice([10.0, 90.0, 400.0]) if rng.random() < 0.06 else level
            rows.append((position, D(str(round(level + rng.random() * (position - 1) * 4, 2))), 20_000 * (i // 2 if position == 3 else i)))
    rows += rows[:20] + [(1, None, 5), (None, D("1.00"), 5), (1, D("1.00"), None), (8, D("3.00"), 7)]
    found = {}
    for r in stock_level_shifts(spark.createDataFrame(rows, STOCK_READINGS)).orderBy("position_id", "shift_time").collect():
        found.setdefault(r.position_id, []).append((r.shift_time, r.mean_before, r.mean_after))
    for position in range(1, 9):
        wanted = plain_shifts({(t, float(a)) for p, a, t in rows if p == position and None not in (a, t)}) if position != 7 else []
        assert [s[0] for s in found.get(position, [])] == [s[0] for s in wanted]
        assert [s[1:] for s in found.get(position, [])] == [pytest.approx(s[1:]) for s in wanted]
    assert sum(map(len, found.values())) > 5
