"""All conversations here are made up for the tests."""
import json
import random

from tidemark.llm.chat import format_chats

MESSAGES = "conv_id long, turn int, role string, text string, call_id string, tool string, arguments string, after string, status int"
TOOLS = {"search": {"query": ("string", True), "limit": ("integer", False)}, "now": {}}


def test_calls_results_and_faults(spark):
    rows = [
        (1, 0, "user", "Weather?", None, None, None, None),
        (1, 1, "assistant", None, "b", "search", '{"limit": 3, "query": "x"}', "a"),
        (1, 2, "tool", "rain", "b", None, None, None),
        (1, 3, "assistant", "", "a", "now", "{}", None),
        (1, 4, "tool", "noon", "a", None, None, None),
        (1, 5, "assistant", None, "a", "now", "{}", None),
        (1, 6, "assistant", None, "c", "search", '{"query": 5}', None),
        (1, 7, "assistant", None, "d", "search", '{"query": "x", "more": 1}', None),
        (1, 8, "assistant", None, "e", "fly", "{}", None),
        (1, 9, "assistant", None, "f", "now", "not json", None),
        (1, 10, "assistant", None, "g", "now", "{}", "gone"),
        (1, 11, "tool", "?", "zz", None, None, None),
        (2, 1, "assistant", None, "p", "now", "{}", "q"), (2, 2, "tool", "", "p", None, None, None),
        (2, 3, "assistant", None, "q", "now", "{}", "p"), (2, 4, "tool", "", "q", None, None, None),
        (None, None, None, None, None, None, None, None), (None, 1, "tool", "x", "a", None, None, None),
    ]
    got = {(r.conv_id, r.turn): r for r in format_chats(spark.createDataFrame([(*r, 7) for r in rows], MESSAGES), TOOLS).collect()}
    status = {k[1]: r.status for k, r in got.items() if k[0] == 1}
    assert status == {0: "ok", 1: "ok", 2: "ok", 3: "ok", 4: "ok", 5: "duplicate", 6: "bad_arguments", 7: "bad_arguments",
                      8: "unknown_tool", 9: "bad_arguments", 10: "no_result", 11: "no_call"}
    assert {r.status for k, r in got.items() if k[0] == 2} == {"cycle"}
    assert got[None, None].status == "ok" and got[None, 1].status == "no_call"
    transcript = sorted((r for k, r in got.items() if k[0] == 1), key=lambda r: (r.order_turn, r.order_step, r.part))
    assert [r.turn for r in transcript[:5]] == [0, 3, 4, 1, 2]
    assert got[1, 1].message == '{"role":"assistant","tool_call":{"arguments":"{\\"limit\\":3,\\"query\\":\\"x\\"}","id":"b","name":"search"}}'
    assert json.loads(got[1, 2].message) == {"content": "rain", "role": "tool", "tool_call_id": "b"}


def test_long_chains_follow_what_they_need(spark):
    rng = random.Random(7)
    turns = rng.sample(range(1000), 100)
    rows = [(1, t, "assistant", None, str(i), "now", "{}", str(i - 1) if i % 40 else None, 0) for i, t in enumerate(turns)]
    rows += [(1, 2000 + i, "tool", None, str(i), None, None, None, 0) for i in range(100)]
    places = {r.call_id: (r.order_turn, r.order_step) for r in format_chats(spark.createDataFrame(rows, MESSAGES), TOOLS).where("tool IS NOT NULL").collect()}
    want: dict = {}
    for i, t in enumerate(turns):
        turn, step = want.get(str(i - 1), (-1, 0)) if i % 40 else (-1, 0)
        want[str(i)] = max((t, 0), (turn, step + 1))
    assert places == want


def test_empty_table(spark):
    assert format_chats(spark.createDataFrame([], MESSAGES), TOOLS).count() == 0
