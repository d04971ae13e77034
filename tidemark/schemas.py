"""Documented schemas of the raw tables, in column order."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TOTAL_MONEY = T.DecimalType(28, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STOCK_POSITIONS = _schema(
    ("position_id", T.LongType()),
    ("warehouse", T.StringType()),
    ("product", T.StringType()),
    ("event_time", T.LongType()),
)
STOCK_READINGS = _schema(
    ("position_id", T.LongType()),
    ("amount", MONEY),
    ("event_time", T.LongType()),
)
USER_DIR = _schema(
    ("user_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
)
MESSAGES = _schema(("user_id", T.LongType()), ("message_id", T.LongType()))
MESSAGE_DIR = _schema(("message_id", T.LongType()), ("text", T.StringType()))
RETWEETS = _schema(
    ("user_id", T.LongType()),
    ("subscriber_id", T.LongType()),
    ("message_id", T.LongType()),
)
CUSTOMER_ORDERS = _schema(
    ("customer_id", T.LongType()),
    ("item_id", T.LongType()),
    ("order_price", MONEY),
)
ORDER_LINES = _schema(("value", T.StringType()))
PEOPLE = _schema(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("age", T.IntegerType()),
    ("friends", T.IntegerType()),
)
NODE_NAMES = _schema(("id", T.LongType()), ("name", T.StringType()))
ADJACENCY = _schema(("value", T.StringType()))

RAW_TABLES: dict[str, T.StructType] = {
    "stock_positions": STOCK_POSITIONS,
    "stock_readings": STOCK_READINGS,
    "user_dir": USER_DIR,
    "messages": MESSAGES,
    "message_dir": MESSAGE_DIR,
    "retweets": RETWEETS,
    "customer_orders": CUSTOMER_ORDERS,
    "order_lines": ORDER_LINES,
    "people": PEOPLE,
    "node_names": NODE_NAMES,
    "adjacency": ADJACENCY,
}
