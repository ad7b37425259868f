"""Conversation repair against a search through all edits. All chat turns here are made up for the test."""

import hashlib
import heapq
import itertools
import random
import re

from marketlens.llm.conversation_repair import FAULTS, INITIALS, cheapest_edits, repair_report, repaired_turns

GOOD = re.compile("(s?(ua)+)?")


def code(initial, fault=""):
    return 4 * FAULTS.index(fault) + INITIALS.index(initial)


def search(messages):
    """Cheapest, then ASCII-least edits by trying all of them in order of cost."""
    queue, done = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(messages) and GOOD.fullmatch(roles):
            return cost, edits
        if (at, roles) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((at, roles))
        for role in "ua":
            heapq.heappush(queue, (cost + 5, edits + "I", at, roles + role))
        if at == len(messages):
            continue
        initial, fault = messages[at]
        heapq.heappush(queue, (cost + 2, edits + "D", at + 1, roles))
        if fault in ("blank", "duplicate"):
            continue
        extra = 5 * (fault == "truncated")
        if initial != "?":
            heapq.heappush(queue, (cost + extra, edits + "K", at + 1, roles + initial))
        for role in "ua":
            heapq.heappush(queue, (cost + extra + 1, edits + "R", at + 1, roles + role))


def test_edits_equal_an_exhaustive_search():
    kinds = list(itertools.product("sua?", ("", "blank", "truncated")))
    short = [list(m) for n in range(4) for m in itertools.product(kinds, repeat=n)]
    rng = random.Random(2)
    longer = [[(rng.choice("ssuuuaaa?"), rng.choice(FAULTS + ("", "", ""))) for _ in range(rng.randint(4, 9))] for _ in range(300)]
    for messages in short + longer:
        assert cheapest_edits(bytes(code(*m) for m in messages)) == search(messages), messages


def whole_strings(messages):
    """The same by keeping the best (cost, edits) of every state for the rest of the conversation."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    def with_inserts(best):
        for _ in range(2):
            best = {last: min([best[last]] + [(best[r][0] + 5, "I" + best[r][1]) for r in follows[last] if r != "s"]) for last in best}
        return best

    best = with_inserts({last: (0 if last in ("", "a") else 10**9, "") for last in follows})
    for initial, fault in reversed(messages):
        extra, here = 5 * (fault == "truncated"), {}
        for last in follows:
            ways = [(best[last][0] + 2, "D" + best[last][1])]
            for role in follows[last] if fault not in ("blank", "duplicate") else "":
                ways += [(best[role][0] + extra, "K" + best[role][1])] if role == initial else []
                ways += [(best[role][0] + extra + 1, "R" + best[role][1])] if role != "s" else []
            here[last] = min(ways)
        best = with_inserts(here)
    return best[""]


def test_long_conversations():
    rng = random.Random(4)
    for n in (99, 100, 101, 120, 121, 1000):
        messages = [(rng.choice("suuuaaa?"), rng.choice(FAULTS + ("",) * 6)) for _ in range(n)]
        assert cheapest_edits(bytes(code(*m) for m in messages)) == whole_strings(messages)


TURNS = [
    (1, 0, "system", "Be brief.", 7), (1, 1, "user", "Is it new?", 7), (1, 3, "assistant", "Yes.", 7),
    (2, None, "user", "Hello.", 7), (2, 1, "user", "Hello.", 7), (2, 1, "user", "Hello.", 7), (2, 2, "robot", "Hi!\n ", 7),
    (3, 5, None, None, 7), (3, 6, "user", " \t", 7),
    (4, 0, "user", "Any discount", 7), (4, 0, "user", "Any discount", 7),
    (None, 0, "assistant", "Sold.", 7), (6, 0, "", "No role.", 7),
]
SCHEMA = "conv_id long, turn long, role string, text string, place int"


def sha(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report_and_messages(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 6, None, 1)], "conv_id long")
    got = {row[0]: tuple(row[1:]) for row in repair_report(turns, ids).collect()}
    assert got == {
        1: (1, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.", "user:Is it new?", "assistant:Yes.")),
        2: (0, 0, 2, 0, 3, 5, "KDDR", sha("user:Hello.", "assistant:Hi!\n ")),
        3: (0, 2, 0, 0, 1, 4, "DD", sha("")),
        4: (0, 0, 1, 1, 1, 4, "DD", sha("")),
        5: (0, 0, 0, 0, 0, 0, "", sha("")),
        6: (0, 0, 0, 0, 0, 2, "D", sha("")),
        None: (0, 0, 0, 0, 0, 2, "D", sha("")),
    }
    rows = [tuple(r) for r in repaired_turns(turns).orderBy("conv_id", "place").collect()]
    assert rows == [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Is it new?"), (1, 2, "assistant", "Yes."),
        (2, 0, "user", "Hello."), (2, 1, "assistant", "Hi!\n "),
    ]
    assert repair_report(turns.limit(0)).collect() == []
