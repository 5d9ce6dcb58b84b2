"""Repair of the turn order of conversations by the cheapest edits.

A repaired conversation may open with a system turn and then alternates between user and
assistant, ending with the assistant; it may also be empty. The edits of a turn are
written as letters:

- ``K`` keeps it, at no cost;
- ``R`` gives it the role that is due, user or assistant, for 3;
- ``D`` deletes it, for 4; blank and repeated turns must go;
- ``I`` inserts an empty turn of the role that is due, for 3.

A turn that stays although its text breaks off costs 3 more. Of equally cheap repairs
the one whose letters come first in ASCII order is taken.

Method: a turn is one symbol for its role and fault. Re-Pair learns a grammar over all
conversations: in each round the most frequent neighbours become a rule. What a symbol
does is a matrix over the four states a repair can be in, with the least cost and its
letters for every pair of states; the matrix of a rule is the min-plus product of its
two parts. Rules are evaluated once, bottom-up, and shared by all conversations, which
then multiply only the few symbols left of them. Letters are kept as ropes, pairs of
shorter ropes, so that a product never copies them. The grammar's size is bounded and
affects only speed.

Defined results for odd input: null roles and texts are empty. Turns are in order of
their number, null first, then of role and text; a turn is repeated if its role and text
came before. A role counts by its first letter. An empty table gives an empty result.
All turns of a conversation become one row, so they meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tillroll.llm.scratch import written

KEEP, CHANGE_ROLE, DELETE, INSERT, BROKEN_OFF = 0, 3, 4, 3, 3
WHITE_SPACE = " \t\n\x0b\x0c\r"

# States of a repair: nothing yet, after the system turn, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
ROLE_STATES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}

# Symbols of turns: first letter of the role (o: any other), upper case if the text breaks off, x if it must go.
SYMBOLS = "suaoSUAOx"

ROUNDS = 6
RULES_A_ROUND = 24
FIRST_RULE = 0x4E00


def letters(rope) -> Iterator[str]:
    """The letters of a rope in order; a rope is a string or a pair of ropes."""
    waiting = [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            yield from part
        else:
            waiting += (part[1], part[0])


def cheaper(one, other):
    """The better of two (cost, rope) entries; None is no way at all."""
    if one is None or other is None or one[0] != other[0]:
        return min((entry for entry in (one, other) if entry), key=lambda entry: entry[0], default=None)
    # Equally cheap letters between the same states never begin with one another.
    first = next(((a, b) for a, b in zip(letters(one[1]), letters(other[1])) if a != b), ("", ""))
    return one if first[0] <= first[1] else other


def product(left, right):
    """Min-plus product of two transfer matrices, joining the ropes of the cheapest ways."""
    def entry(i, j):
        ways = ((a[0] + b[0], (a[1], b[1])) for a, b in ((left[i][k], right[k][j]) for k in range(4)) if a and b)
        return reduce(cheaper, ways, None)

    return [[entry(i, j) for j in range(4)] for i in range(4)]


def inserting():
    """Matrix of the turns that may be inserted at one place."""
    matrix = [[(0, "") if i == j else None for j in range(4)] for i in range(4)]
    for i in range(4):
        state, inserts = DUE[i], 1
        while matrix[i][state] is None:
            matrix[i][state] = (inserts * INSERT, "I" * inserts)
            state, inserts = DUE[state], inserts + 1
    return matrix


def turn_matrix(symbol: str):
    """Matrix of one turn, with what is inserted before it."""
    edits = [[(DELETE, "D") if i == j else None for j in range(4)] for i in range(4)]
    if symbol != "x":
        fault, role = BROKEN_OFF * symbol.isupper(), ROLE_STATES.get(symbol.lower())
        for state in range(4):
            edits[state][DUE[state]] = cheaper(edits[state][DUE[state]], (CHANGE_ROLE + fault, "R"))
            if role == DUE[state] or (role == SYSTEM and state == START):
                edits[state][role] = cheaper(edits[state][role], (KEEP + fault, "K"))
    return product(inserting(), edits)


def evaluate(rules: list[str]) -> dict[str, list]:
    """Matrix of every symbol, rules last; a rule is the pair of symbols it stands for."""
    matrices = {symbol: turn_matrix(symbol) for symbol in SYMBOLS}
    for i, pair in enumerate(rules):
        matrices[chr(FIRST_RULE + i)] = product(matrices[pair[0]], matrices[pair[1]])
    return matrices


def cheapest_repair(symbols: str, matrices: dict[str, list]) -> tuple[int, str]:
    """Cost and letters of the best repair of a conversation given as symbols."""
    parts = [matrices[symbol] for symbol in symbols] + [inserting()]
    while len(parts) > 1:
        parts = [product(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
    cost, rope = cheaper(parts[0][START][START], parts[0][START][ASSISTANT])
    return cost, "".join(letters(rope))


def repaired_lines(symbols: str, audit: str) -> list[dict]:
    """The turns of a repaired conversation: place of the original turn (null: inserted) and new role (null: kept)."""
    lines, state, place = [], START, 0
    for letter in audit:
        if letter in "RI":
            state = DUE[state]
            lines.append({"place": None if letter == "I" else place, "role": NAMES[state]})
        elif letter == "K":
            state = ROLE_STATES[symbols[place].lower()]
            lines.append({"place": place, "role": None})
        place += letter != "I"
    return lines


def choose_pairs(counted: list[str], known: int) -> list[str]:
    """Of pairs by falling frequency those that cannot overlap a better one."""
    chosen: list[str] = []
    for pair in counted:
        if len(chosen) < known and all(pair[0] != other[1] and pair[1] != other[0] for other in chosen):
            chosen.append(pair)
    return chosen


def learn_grammar(sequences: DataFrame) -> list[str]:
    """Re-Pair rules for column ``symbols``, the most frequent pairs of each round; at most ``ROUNDS`` times ``RULES_A_ROUND``."""
    rules: list[str] = []
    rows = written(sequences.groupBy("symbols").agg(F.count(F.lit(1)).alias("uses")))
    for _ in range(ROUNDS):
        signs = F.split("symbols", "")
        pairs = F.transform(F.slice(signs, F.lit(2), F.size(signs)), lambda sign, i: F.concat(F.get(signs, i), sign))
        counts = rows.filter(F.length("symbols") > 1).select("uses", F.explode(pairs).alias("pair")).groupBy("pair").agg(F.sum("uses").alias("uses"))
        best = counts.filter("uses > 1").orderBy(F.desc("uses"), "pair").limit(4 * RULES_A_ROUND).collect()
        new = choose_pairs([row.pair for row in best], RULES_A_ROUND)
        if not new:
            break
        shorter = F.col("symbols")
        for pair in new:
            shorter = F.replace(shorter, F.lit(pair), F.lit(chr(FIRST_RULE + len(rules))))
            rules.append(pair)
        rows = written(rows.select(shorter.alias("symbols"), "uses"))
    return rules


def turn_symbol(role: Column, must_go: Column, broken_off: Column) -> Column:
    first = F.substring(role, 1, 1)
    known = F.when(first.isin(*ROLE_STATES), first).otherwise("o")
    return F.when(must_go, "x").when(broken_off, F.upper(known)).otherwise(known)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired turns.

    Columns: conv_id; gaps (turn numbers missing between the first and the last); blank,
    duplicate and truncated (turns by their first fault); illegal (neighbours out of
    order); cost; audit (the letters); turns (role and text of each).
    """
    rows = conversations.select(
        "conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    ).repartition("conv_id")
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    earlier = F.row_number().over(W.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(last == "", "blank").when(earlier, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    faults = rows.withColumn("fault", fault)
    must_go = F.coalesce(F.col("fault").isin("blank", "duplicate"), F.lit(False))
    symbol = turn_symbol(F.col("role"), must_go, F.coalesce(F.col("fault") == "truncated", F.lit(False)))
    grouped = faults.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))).alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", must_go.alias("must_go"), symbol.alias("symbol")))).alias("said"),
    )
    initials = F.array_join(F.transform("said", lambda t: F.rpad(F.substring(t["role"], 1, 1), 1, "-")), "")
    lined = written(
        grouped.withColumns({
            "gaps": F.coalesce("gaps", F.lit(0)).cast("long"),
            "illegal": F.size("said") - 1 - F.regexp_count(initials, F.lit("(?=su|ua|au)")).cast("long"),
            "symbols": F.array_join(F.transform("said", lambda t: t["symbol"]), ""),
        })
    )
    rules = learn_grammar(lined.select("symbols"))
    matrices = evaluate(rules)
    kind = "struct<cost: long, audit: string, lines: array<struct<place: int, role: string>>>"

    @F.arrow_udf(kind)
    def repair(column: pa.Array) -> pa.Array:
        originals = column.to_pylist()
        # One pass per rule over the whole batch; a line break is no symbol.
        text = "\n".join(originals)
        for i, pair in enumerate(rules):
            text = text.replace(pair, chr(FIRST_RULE + i))
        known: dict[str, dict] = {}
        for original, compressed in zip(originals, text.split("\n")):
            if original not in known:
                cost, audit = cheapest_repair(compressed, matrices)
                known[original] = {"cost": cost, "audit": audit, "lines": repaired_lines(original, audit)}
        line = pa.struct([("place", pa.int32()), ("role", pa.string())])
        return pa.array([known[original] for original in originals], pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("lines", pa.list_(line))]))

    def turn(line: Column) -> Column:
        old = F.get("said", line["place"])
        return F.struct(F.coalesce(line["role"], old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    return lined.withColumn("repair", repair("symbols")).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit",
        F.transform("repair.lines", turn).alias("turns"),
    )
