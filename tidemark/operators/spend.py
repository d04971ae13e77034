"""Customer spend from typed order rows or raw comma-separated order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import (
    is_integer,
    money_text,
    or_null_word,
    split_keep_empty,
    to_cents,
)


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Typed rows from ``customer_id,item_id,price`` lines, with why a line is unusable.

    Fields are split at every comma and trimmed of spaces. ``reason`` is the
    first failing check: 'empty', 'too_few_fields', 'bad_customer',
    'bad_price'; null for a usable line. Prices are rounded half up to cents;
    the item id is kept only when it is an integer.
    """
    fields = split_keep_empty(F.col("value"), ",")
    f1 = F.trim(F.get(F.col("_f"), 0))
    f2 = F.trim(F.get(F.col("_f"), 1))
    f3 = F.trim(F.get(F.col("_f"), 2))
    customer = F.when(is_integer(f1), f1).try_cast("bigint")
    price = to_cents(f3)
    reason = (
        F.when(F.trim("value") == "", F.lit("empty"))
        .when(F.size("_f") < 3, F.lit("too_few_fields"))
        .when(customer.isNull(), F.lit("bad_customer"))
        .when(price.isNull(), F.lit("bad_price"))
    )
    parsed = lines.select("value", fields.alias("_f")).withColumn("reason", reason)
    usable = F.col("reason").isNull()
    return parsed.select(
        "value",
        F.when(usable, customer).alias("customer_id"),
        F.when(usable, F.when(is_integer(f2), f2).try_cast("bigint")).alias("item_id"),
        F.when(usable, price).alias("price"),
        "reason",
    )


def usable_order_lines(lines: DataFrame) -> DataFrame:
    """``(customer_id, item_id, order_price)`` of the usable lines only."""
    return (
        parse_order_lines(lines)
        .where(F.col("reason").isNull())
        .select("customer_id", "item_id", F.col("price").alias("order_price"))
    )


def unusable_order_lines(lines: DataFrame) -> DataFrame:
    """``(value, reason)`` of the lines that cannot be used."""
    return parse_order_lines(lines).where(F.col("reason").isNotNull()).select("value", "reason")


def customer_spend(orders: DataFrame) -> DataFrame:
    """Exact total of order prices per customer (null id its own group), by id."""
    return (
        orders.groupBy("customer_id")
        .agg(F.sum("order_price").cast("decimal(28,2)").alias("total_spent"))
        .orderBy(F.asc_nulls_first("customer_id"))
    )


def customer_spend_from_lines(lines: DataFrame) -> DataFrame:
    """Exact total per customer over the usable raw order lines, by id."""
    return customer_spend(usable_order_lines(lines))


def customer_spend_stats(orders: DataFrame) -> DataFrame:
    """Per customer: orders, refunds, total, mean and largest price."""
    price = F.col("order_price")
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(price < 0, F.lit(1))).alias("refunds"),
            F.sum(price).cast("decimal(28,2)").alias("total_spent"),
            F.count(price).alias("_n"),
            F.max(price).alias("max_price"),
        )
        .select(
            "customer_id", "orders", "refunds", "total_spent",
            F.when(F.col("_n") > 0, F.col("total_spent").cast("double") / F.col("_n")).alias("avg_price"),
            "max_price",
        )
    )


def top_spenders(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest total spend, ties by id."""
    return (
        orders.groupBy("customer_id")
        .agg(F.sum("order_price").cast("decimal(28,2)").alias("total_spent"))
        .where(F.col("customer_id").isNotNull() & F.col("total_spent").isNotNull())
        .orderBy(F.desc("total_spent"), F.asc("customer_id"))
        .limit(k)
    )


def customer_spend_segments(orders: DataFrame) -> DataFrame:
    """Segments customers by order count and total spend.

    Thresholds are the approximate 50th and 90th percentiles of each measure
    over all customers (one small aggregate, used as a scalar):

    * ``refund_heavy``: at least half of the customer's orders are refunds;
    * ``top``: total spend at or above the 90th percentile;
    * ``loyal``: order count at or above the 90th percentile;
    * ``regular``: spend or order count at or above the median;
    * ``occasional``: everyone else, including customers without a priced order.
    """
    stats = customer_spend_stats(orders)
    # The thresholds are one row, attached as a scalar subquery (evaluated once, no join).
    cuts = stats.agg(
        F.struct(
            F.percentile_approx("total_spent", [0.5, 0.9], 10_000).alias("spend"),
            F.percentile_approx("orders", [0.5, 0.9], 10_000).alias("orders"),
        )
    ).scalar()
    spend_q = cuts.getField("spend")
    orders_q = cuts.getField("orders")
    segment = (
        F.when(
            (F.col("refunds") > 0) & (2 * F.col("refunds") >= F.col("orders")), F.lit("refund_heavy")
        )
        .when(F.col("total_spent") >= spend_q[1], F.lit("top"))
        .when(F.col("orders") >= orders_q[1], F.lit("loyal"))
        .when((F.col("total_spent") >= spend_q[0]) | (F.col("orders") >= orders_q[0]), F.lit("regular"))
        .otherwise(F.lit("occasional"))
    )
    return stats.select(
        "customer_id", "orders", "refunds", "total_spent",
        segment.alias("segment"),
        spend_q[0].cast("decimal(28,2)").alias("median_spend"),
        orders_q[0].cast("bigint").alias("median_orders"),
    )


def spend_report_lines(spend: DataFrame, template: str) -> DataFrame:
    """One sentence per customer in id order.

    ``template`` holds ``{customer_id}`` and ``{total}``; the total is printed
    with exactly two decimals and a missing value as 'null'.
    """
    head, rest = template.split("{customer_id}", 1)
    middle, tail = rest.split("{total}", 1)
    line = F.concat(
        F.lit(head), or_null_word(F.col("customer_id")), F.lit(middle),
        or_null_word(money_text(F.col("total_spent"))), F.lit(tail),
    )
    return spend.select("customer_id", "total_spent", line.alias("line")).orderBy(
        F.asc_nulls_first("customer_id")
    )
