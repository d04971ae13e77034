"""Chat transcripts with tool calls, linked to their results and written as canonical JSON.

Messages are rows of (conv_id, turn, role, text, call_id, tool, arguments, after). A message with
role ``assistant`` and a ``call_id`` calls a tool with JSON ``arguments``; the message with role
``tool`` and the same ``call_id`` holds its result. ``after`` names a call of the same conversation
whose result the call needs. Every message gives one row; no conversation is gathered into one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

#: A tool's parameters: name to (JSON type, required). Types: string, integer, number, boolean.
Schema = dict[str, tuple[str, bool]]
SQL_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "DECIMAL.*|DOUBLE|FLOAT|BIGINT", "boolean": "BOOLEAN"}
COLUMNS = ("conv_id", "turn", "role", "text", "call_id", "tool", "arguments", "after")


def _fits(schema: Schema) -> Column:
    """Whether the parsed arguments are an object of known parameters of the right types."""
    known = F.array(*[F.lit(name) for name in schema]).cast("array<string>")
    fits = F.size(F.array_except(F.json_object_keys(F.to_json("_parsed")), known)) == 0
    for name, (kind, required) in schema.items():
        found = F.schema_of_variant(F.try_variant_get("_parsed", f"$['{name}']", "variant"))
        fits &= F.coalesce(found.rlike(f"^({SQL_TYPES[kind]})$"), F.lit(not required))
    return F.coalesce(fits, F.lit(False))


def check_arguments(calls: DataFrame, tools: dict[str, Schema]) -> DataFrame:
    """Add ``problem`` (unknown_tool, bad_arguments or null) and ``canonical`` arguments."""
    right = F.lit(None).cast("boolean")
    for tool, schema in tools.items():
        right = F.when(F.col("tool") == tool, _fits(schema)).otherwise(right)
    return (
        calls.withColumn("_parsed", F.try_parse_json("arguments"))
        .withColumn("_parsed", F.when(F.schema_of_variant("_parsed").startswith("OBJECT"), F.col("_parsed")))
        .withColumns({
            "problem": F.when(right.isNull(), "unknown_tool").when(~right, "bad_arguments"),
            "canonical": F.to_json("_parsed"),  # a parsed object keeps its keys in order
        }).drop("_parsed")
    )


def order_calls(calls: DataFrame) -> DataFrame:
    """Topological places of unique calls (conv_id, call_id, turn, after).

    A call stands at its own turn or right behind the call it needs, whichever is later: ``place``
    is that (turn, step). It is null for calls that need themselves through others. Each round
    doubles the reach along the chain of needed calls, so their number is the logarithm of the
    longest chain.
    """
    keys = ["conv_id", "call_id"]
    place = F.struct(F.col("turn").cast("long").alias("turn"), F.lit(0).cast("long").alias("step"))
    known = calls.select("conv_id", F.col("call_id").alias("needed"))
    state = cut_lineage(
        calls.select("conv_id", "call_id", place.alias("place"), F.col("after").alias("needed"))
        .join(known.withColumn("_exists", F.lit(True)), ["conv_id", "needed"], "left")
        .select("conv_id", "call_id", "place", F.when(F.col("_exists"), F.col("needed")).alias("needed")), "call-places")
    left, reach, most = state.where("needed IS NOT NULL").count(), 1, 2 * state.count()
    while left and reach <= most:
        ahead = state.select("conv_id", F.col("call_id").alias("needed"), F.col("place").alias("_place"), F.col("needed").alias("_needed"))
        later = F.struct(F.col("_place.turn").alias("turn"), (F.col("_place.step") + reach).alias("step"))
        state = cut_lineage(
            state.join(ahead, ["conv_id", "needed"], "left")
            .select("conv_id", "call_id", F.greatest("place", later).alias("place"), F.col("_needed").alias("needed")), "call-places")
        left, reach = state.where("needed IS NOT NULL").count(), 2 * reach
    return state.select(*keys, F.when(F.col("needed").isNull(), F.col("place")).alias("place"))


def format_chats(messages: DataFrame, tools: dict[str, Schema]) -> DataFrame:
    """Add ``order_turn``, ``order_step``, ``part``, ``status`` and ``message`` to each message.

    Sorting a conversation by the first three gives its transcript, each call behind the one it
    needs and each result behind its call. ``message`` is JSON without spaces, keys in order, null
    fields left out. ``status`` is ``ok`` or what is wrong: ``duplicate`` (an earlier call or
    result has the id), ``no_result``, ``no_call``, ``unknown_tool``, ``bad_arguments``, ``cycle``.
    Of equal rows all count as the first. Messages without a conversation are linked with nothing.
    Columns beside the eight that are read stay, unless they have one of the new names.
    """
    rows = messages.withColumns({
        "_call": F.coalesce((F.col("role") == "assistant") & F.col("call_id").isNotNull(), F.lit(False)),
        "_result": F.coalesce(F.col("role") == "tool", F.lit(False)),
        "_order": F.struct(F.coalesce(F.col("turn").cast("long"), F.lit(2**62)).alias("t"), F.xxhash64(*COLUMNS).alias("h")),
    })
    linked = rows.where("conv_id IS NOT NULL AND call_id IS NOT NULL AND (_call OR _result)")
    first = linked.groupBy("conv_id", "call_id").agg(
        F.min(F.when(F.col("_call"), F.col("_order"))).alias("_first_call"),
        F.min(F.when(F.col("_result"), F.col("_order"))).alias("_first_result"))
    first = cut_lineage(first, "call-ids")
    unique = (
        linked.where("_call").join(first, ["conv_id", "call_id"]).where("_order = _first_call")
        .groupBy("conv_id", "call_id").agg(F.min(F.coalesce(F.col("turn").cast("long"), F.lit(2**62))).alias("turn"), F.min("after").alias("after"))
    )
    links = cut_lineage(first.join(order_calls(cut_lineage(unique, "calls")), ["conv_id", "call_id"], "left"), "call-links")
    joined = (
        check_arguments(rows.drop("problem", "canonical"), tools)
        .join(links.select(F.col("conv_id").alias("_c"), F.col("call_id").alias("_i"), "_first_call", "_first_result", "place"),
              (F.col("conv_id") == F.col("_c")) & (F.col("call_id") == F.col("_i")), "left")
    )
    mine = F.when(F.col("_call"), F.col("_first_call")).otherwise(F.col("_first_result"))
    status = (
        F.when(~F.col("_call") & ~F.col("_result"), "ok")
        .when(F.col("_result") & F.col("_first_call").isNull(), "no_call")
        .when(F.col("_order") != mine, "duplicate")
        .when(F.col("_call") & F.col("problem").isNotNull(), F.col("problem"))
        .when(F.col("_call") & F.col("_first_result").isNull(), "no_result")
        .when(F.col("_first_call").isNotNull() & F.col("place").isNull(), "cycle").otherwise("ok")
    )
    sure = (F.col("_call") | F.col("_result")) & F.col("place").isNotNull() & (F.col("_order") == mine)
    call = F.when(F.col("_call"), F.struct(
        F.coalesce("canonical", "arguments").alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name")))
    return joined.withColumns({
        "order_turn": F.when(sure, F.col("place.turn")).otherwise(F.col("_order.t")),
        "order_step": F.when(sure, F.col("place.step")).otherwise(0).cast("long"),
        "part": F.when(F.col("_call"), 1).when(F.col("_result"), 2).otherwise(0),
        "status": status,
        "message": F.to_json(F.struct(
            F.col("text").alias("content"), "role", call.alias("tool_call"),
            F.when(F.col("_result"), F.col("call_id")).alias("tool_call_id"))),
    }).drop("_call", "_result", "_order", "_c", "_i", "_first_call", "_first_result", "place", "problem", "canonical")
