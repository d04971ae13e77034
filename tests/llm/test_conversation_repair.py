import hashlib
import itertools
import random
import re
from collections import defaultdict

from tidemark.llm.conversation_repair import FAULTS, ROLES, cheapest_edits, conversation_digests, re_pair, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")
WHITE = " \t\n\x0b\x0c\r"


def plain_edits(turns):
    """Cost and initials of the best of all edits of a few turns, given as (role initial, fault)."""
    inserts = ["", "I", "II"]
    best = (10**9, "")
    for choice in itertools.product(*[itertools.product(inserts, "D" if fault in ("blank", "duplicate") else "DKR") for _, fault in turns], inserts):
        audit = "".join(a + b for a, b in choice[:-1]) + choice[-1]
        cost = 3 * (audit.count("I") + audit.count("R")) + 4 * audit.count("D") + 3 * sum(
            fault == "truncated" and edit != "D" for (_, fault), (_, edit) in zip(turns, choice))
        if (cost, audit) >= best:
            continue
        roles = iter(role for role, _ in turns)
        kept = ""
        for edit in audit:
            role = None if edit == "I" else next(roles)
            if edit != "D":
                kept += role if edit == "K" else "*"
        texts = ("ua" * len(kept))[:len(kept)], ("s" + "ua" * len(kept))[:len(kept)]
        if any(SOUND.fullmatch(t) and all(k in ("*", c) and (k, c) != ("*", "s") for k, c in zip(kept, t)) for t in texts):
            best = (cost, audit)
    return best


def test_edits_equal_a_search_of_all():
    rng = random.Random(3)
    texts = [bytes(rng.randrange(16) if rng.random() < 0.3 else rng.choice([0, 4, 4, 8, 8]) for _ in range(rng.randint(0, 4))) for _ in range(130)]
    for text, (cost, audit) in zip(texts, cheapest_edits(texts)):
        assert (cost, audit) == plain_edits([(ROLES[s // 4], FAULTS[s % 4]) for s in text]), text


def state_by_state(text):
    """The same repair by one pass over the turns, keeping the best audit for each state as text."""
    follows, role_of = {0: 2, 1: 2, 2: 3, 3: 2}, " sua"
    best = {0: (0, "")}

    def insert(best):
        for _ in range(2):
            for state, (cost, audit) in list(best.items()):
                new = (cost + 3, audit + "I")
                best[follows[state]] = min(best.get(follows[state], new), new)

    for symbol in text:
        role, fault = ROLES[symbol // 4], FAULTS[symbol % 4]
        insert(best)
        after = defaultdict(lambda: (10**9, ""))
        for state, (cost, audit) in best.items():
            after[state] = min(after[state], (cost + 4, audit + "D"))
            if fault in ("none", "truncated"):
                more = 3 * (fault == "truncated")
                after[follows[state]] = min(after[follows[state]], (cost + 3 + more, audit + "R"))
                to = 1 if (state, role) == (0, "s") else follows[state]
                if role == role_of[to]:
                    after[to] = min(after[to], (cost + more, audit + "K"))
        best = dict(after)
    insert(best)
    return min(best[state] for state in (0, 3) if state in best)


def test_long_conversations():
    rng = random.Random(4)
    texts = [bytes(rng.choices([0, 4, 8, 12, 5, 9, 6, 11], [1, 20, 20, 1, 2, 2, 2, 2], k=rng.choice([5, 40, 900]))) for _ in range(60)]
    texts += [bytes([4] * 3000), bytes([8, 4] * 999)]
    assert cheapest_edits(texts) == [state_by_state(text) for text in texts]


def test_rules_spell_the_texts():
    rng = random.Random(6)
    texts = [bytes(rng.randrange(3) for _ in range(rng.randint(0, 60))) for _ in range(50)] + [b"\0" * 41]
    shortened, rules = re_pair(texts, 16)

    def spelled(symbol):
        return [symbol] if symbol < 16 else [s for part in rules[symbol - 16] for s in spelled(part)]

    assert [bytes(s for symbol in text for s in spelled(symbol)) for text in shortened] == texts
    pairs = [pair for text in shortened for pair in zip(text, text[1:]) if pair[0] != pair[1]]
    assert len(pairs) == len(set(pairs))


def plain_repair(turns):
    """The row of one conversation from its (turn, role, text) rows."""
    turns = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in turns), key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    seen, text = set(), []
    for _, role, said in turns:
        last = said.rstrip(WHITE)[-1:]
        fault = 2 if not last else 3 if (role, said) in seen else 0 if last in ".!?" else 1
        seen.add((role, said))
        text.append((ROLES.index(role[0]) if role[:1] in ("s", "u", "a") else 3) * 4 + fault)
    numbers = {t for t, _, _ in turns if t is not None}
    cost, audit = state_by_state(text)
    lines, rows = [], iter(turns)
    for edit in audit:
        _, role, said = (None, None, "") if edit == "I" else next(rows)
        if edit != "D":
            expected = "user" if not lines or not lines[-1].startswith("user") else "assistant"
            lines.append(f"{role if edit == 'K' else expected}:{said}")
    faults = [symbol % 4 for symbol in text]
    roles = [ROLES[symbol // 4] for symbol in text]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count(2), faults.count(3), faults.count(1),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_conversations(spark):
    rng = random.Random(7)
    # These conversations are made up for the test.
    rows = [(rng.choice([None, 1, 2, 3, 4, 5]), rng.choice([None, *range(40)]), rng.choice(["user", "assistant", "assistant", "user", "system", "tool", "", None]),
             rng.choice(["Yes.", "No", "\t", "", None, "Größe? \n", "a\nb!", "long " * 3000 + "."]) ) for _ in range(150)]
    rows += [(9, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(9000)]
    turns = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn int, role string, text string, place string")
    repaired = repair_conversations(turns)
    digests = {row.conv_id: row.sha256 for row in conversation_digests(repaired.turns).collect()}
    groups = defaultdict(list)
    for conv_id, *turn in rows:
        groups[conv_id].append(tuple(turn))
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, digests.get(r.conv_id, hashlib.sha256().hexdigest()))
             for r in repaired.conversations.collect()}
    assert found == {conv_id: plain_repair(turns) for conv_id, turns in groups.items()}
    assert found[9][6] == "K" * 9000


def test_no_turns(spark):
    repaired = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repaired.conversations.count() == 0 and conversation_digests(repaired.turns).count() == 0
