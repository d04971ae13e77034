"""Sets of items that the same customers buy."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

# From this many items on, a basket is wide: it is not paired with itself if that can be avoided.
WIDE = 1000


def least_customers(orders: DataFrame) -> int:
    """One ten-thousandth of all customers, but two at least."""
    return max(2, math.ceil(orders.agg(F.count_distinct("customer_id")).first()[0] / 10_000))


def _sets_with(first: int, baskets: list, customers: int) -> list[tuple[list[int], int, int, int]]:
    """Sets of ``first`` and other items of its ``baskets`` that ``customers`` or more of them hold.

    A set is listed if none of the other items can be added without losing a basket; with it come
    the number of its baskets and the sums of their marks. ``baskets``: (mark1, mark2, items).
    Sets grow by one item at a time, in order; one that takes in an earlier item was found before.
    """
    holders: dict[int, int] = {}
    for place, basket in enumerate(baskets):
        for item in basket["items"]:
            holders[item] = holders.get(item, 0) | 1 << place
    others = sorted(item for item, held in holders.items() if held.bit_count() >= customers)
    marks = np.array([(basket["mark1"], basket["mark2"]) for basket in baskets], dtype="int64")
    found, waiting = [], [((1 << len(baskets)) - 1, frozenset(), 0)]
    while waiting:
        held, items, start = waiting.pop()
        for place in range(start, len(others)):
            both = held & holders[others[place]]
            if others[place] in items or both.bit_count() < customers:
                continue
            grown = frozenset(item for item in others if not both & ~holders[item])
            if any(item < others[place] for item in grown - items):
                continue
            waiting.append((both, grown, place + 1))
            bits = np.frombuffer(both.to_bytes(len(baskets) // 8 + 1, "little"), dtype="uint8")
            sums = marks[np.unpackbits(bits, count=len(baskets), bitorder="little").astype(bool)].sum(axis=0)
            found.append(([first, *grown], both.bit_count(), int(sums[0]), int(sums[1])))
    return found


def items_bought_together(orders: DataFrame, customers: int | None = None) -> DataFrame:
    """Largest sets of two or more items that lie whole in the baskets of ``customers`` or more.

    A basket holds the distinct items of a customer's orders, whatever their price. A set is
    listed if no item can be added without losing a basket; every smaller set is part of a listed
    one with as many customers. ``customers`` defaults to ``least_customers(orders)``.

    Items bought by fewer customers go first, and items that are in exactly the same baskets then
    count as one. Each set is searched for among the baskets of its rarest item, with only those
    other items that enough of these baskets hold, so the work is spread over tasks by item. A set
    held by ``customers`` baskets lies in one of them even if all but one are left out; so an
    item's widest baskets are only looked up for pairs that others of its baskets hold.
    """
    customers = customers or least_customers(orders)
    bought = cut_lineage(
        orders.where("customer_id IS NOT NULL AND item_id IS NOT NULL").select("customer_id", "item_id").distinct(), "bought"
    )
    # Two sums of hashes tell sets of baskets apart without gathering them; they are short enough to add up.
    marks = [F.shiftright(F.xxhash64("customer_id", F.lit(seed)), 28).alias(f"mark{seed}") for seed in (1, 2)]
    items = (
        bought.select("item_id", *marks).groupBy("item_id")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("mark1").alias("mark1"), F.sum("mark2").alias("mark2")).where(F.col("n") >= customers)
    )
    bundles = cut_lineage(
        items.groupBy("n", "mark1", "mark2").agg(F.min("item_id").alias("bundle"), F.array_sort(F.collect_list("item_id")).alias("members")), "bundles"
    )
    held = bought.join(bundles.select(F.col("bundle").alias("item_id"), "n"), "item_id").select("customer_id", F.col("item_id").alias("item"), "n")
    held = cut_lineage(held, "baskets")
    wide = held.groupBy("customer_id").agg(F.count(F.lit(1)).alias("width")).where(F.col("width") >= WIDE)
    widest = Window.partitionBy("item").orderBy(F.desc("width"), "customer_id")
    spared = cut_lineage(
        held.join(wide, "customer_id").withColumn("place", F.row_number().over(widest)).where(F.col("place") < customers).select("customer_id", "item"),
        "wide-baskets",
    )
    first = held.join(spared, ["customer_id", "item"], "left_anti").select("customer_id", F.col("item").alias("first"), F.col("n").alias("first_n"))
    pairs = (
        first.join(held, "customer_id").where("first_n < n OR first_n = n AND first < item")
        .groupBy("first", "item").agg(F.count(F.lit(1)).alias("together"))
        .join(spared.groupBy(F.col("item").alias("first")).agg(F.count(F.lit(1)).alias("spared")), "first", "left")
        .where(F.col("together") + F.coalesce("spared", F.lit(0)) >= customers).select("first", "item")
    )
    pairs = cut_lineage(pairs, "pairs")
    baskets = (
        pairs.join(held.select("customer_id", F.col("item").alias("first")), "first")
        .join(held.select("customer_id", "item"), ["customer_id", "item"], "left_semi")
        .groupBy("first", "customer_id").agg(F.collect_list("item").alias("items"))
        .groupBy("first").agg(F.collect_list(F.struct(*marks, "items")).alias("baskets"))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, held_by in zip(*(batch.column(c) for c in ("first", "baskets"))):
                found = _sets_with(first.as_py(), held_by.as_py(), customers)
                if found:
                    kinds = [pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.int64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names=["items", "n", "mark1", "mark2"])

    found = baskets.mapInArrow(search, "items array<long>, n long, mark1 long, mark2 long")
    # Of several sets in the same baskets, the largest holds the others.
    closed = found.unionByName(bundles.select(F.array("bundle").alias("items"), "n", "mark1", "mark2")).groupBy("n", "mark1", "mark2").agg(
        F.max_by("items", F.size("items")).alias("items"))
    return (
        closed.select("n", "mark1", "mark2", F.explode("items").alias("bundle"))
        .join(bundles.select("bundle", "members"), "bundle")
        .groupBy("n", "mark1", "mark2").agg(F.array_sort(F.flatten(F.collect_list("members"))).alias("items"))
        .where(F.size("items") > 1)
        .select("items", F.col("n").alias("customers"))
    )
