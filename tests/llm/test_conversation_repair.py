"""Cheapest repairs against a search through all edits, on conversations made up for the test."""

import heapq
import random
import re

from tillroll.llm import conversation_repair as repair

LEGAL = re.compile(r"(s?(ua)+)?")


def search(turns):
    """Cheapest edits of (role initial, must go, broken off) by Dijkstra's algorithm over letters and results."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(turns) and LEGAL.fullmatch(roles):
            return cost, audit
        # No repair needs more inserts than turns and two.
        if audit.count("I") <= len(turns) + 1:
            for role in "ua":
                heapq.heappush(queue, (cost + 3, audit + "I", at, roles + role))
        if at < len(turns):
            initial, must_go, broken = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, roles))
            if not must_go:
                heapq.heappush(queue, (cost + 3 * broken, audit + "K", at + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(queue, (cost + 3 + 3 * broken, audit + "R", at + 1, roles + role))
        queue = [entry for entry in queue if any(LEGAL.fullmatch(entry[3] + end) for end in ("", "a", "ua"))]
        heapq.heapify(queue)


def faults(rows):
    """First fault of each row in order: blank, duplicate, truncated or none."""
    seen, found = set(), []
    for role, text in rows:
        end = text.strip(repair.WHITE_SPACE)[-1:]
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    return found


def test_repairs_equal_a_search(spark):
    rng = random.Random(5)
    roles = ["user", "assistant", "system", "", "tool", "user", "assistant"]
    texts = ["Yes.", "No!", "open end", " \n", "", "Why? ", "a.", "b.", "c.", "d."]
    rows = [(c, t, rng.choice(roles), rng.choice(texts)) for c in range(150) for t in range(rng.randint(1, 6)) if rng.random() < 0.9]
    rows += [(500 + c, t, "user" if t % 2 == 0 else "assistant", f"{t}.") for c in range(80) for t in range(4)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    found = repair.repair_conversations(table).collect()
    assert len(found) == len({row[0] for row in rows})
    for row in found:
        said = [(r, t) for c, _, r, t in rows if c == row.conv_id]
        turns = [t for c, t, _, _ in rows if c == row.conv_id]
        kinds = faults(said)
        assert (row.blank, row.duplicate, row.truncated) == tuple(kinds.count(k) for k in ("blank", "duplicate", "truncated"))
        assert row.gaps == max(turns) - min(turns) + 1 - len(turns)
        initials = [r[:1] for r, _ in said]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        wanted = search([(r[:1] or "-", k in ("blank", "duplicate"), k == "truncated") for (r, _), k in zip(said, kinds)])
        assert (row.cost, row.audit) == wanted
        assert LEGAL.fullmatch("".join(turn.role[0] for turn in row.turns))
        kept = [text for (_, text), letter in zip(said, row.audit.replace("I", "")) if letter != "D"]
        assert [turn.text for turn in row.turns if turn.text] == kept


def test_rules_do_not_change_results():
    rules = ["ua", chr(repair.FIRST_RULE) * 2, "xu"]
    matrices = repair.evaluate(rules)
    rng = random.Random(2)
    for size in [0, 1, 2, 3, 5, 8, 400]:
        plain = "".join(rng.choices(repair.SYMBOLS, k=size)) + "ua" * size
        short = plain
        for i, pair in enumerate(rules):
            short = short.replace(pair, chr(repair.FIRST_RULE + i))
        assert repair.cheapest_repair(plain, matrices) == repair.cheapest_repair(short, matrices)


def test_null_repeated_and_missing_rows(spark):
    rows = [(1, None, "user", "Hi."), (1, None, "user", "Hi."), (1, 3, None, None), (2, 0, "assistant", None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as fault", "2 as said")
    one, two = sorted(repair.repair_conversations(table).collect())
    assert tuple(one)[:8] == (1, 0, 1, 1, 0, 2, 11, "KDDI") and [tuple(t) for t in one.turns] == [("user", "Hi."), ("assistant", "")]
    assert tuple(two)[1:] == (0, 1, 0, 0, 0, 4, "D", [])
    assert repair.repair_conversations(table.limit(0)).count() == 0
