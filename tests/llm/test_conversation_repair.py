"""Conversation repair against all possible edits, on made-up chat turns."""

import hashlib
import re
from functools import lru_cache
from itertools import product

import numpy as np

from velocast.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn int, role string, text string, fault string, after int"


def frame(spark, conversations):
    rows = [(c, t, role, text, "extra", 7) for c, turns in conversations.items() for t, role, text in turns]
    return spark.createDataFrame(rows, SCHEMA)


def in_order(turns):
    """Turns with their faults; null roles and texts are one space."""
    turns = [(t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns]
    seen, out = set(), []
    for turn, role, text in sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2])):
        words = text.rstrip("\t\n\v\f\r ")
        fault = ("blank" if not words else "duplicate" if (role, text) in seen
                 else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
        out.append((turn, role, text, fault))
    return out


def every_repair(turns):
    """Cheapest edits by trying all: cost, audit, repaired lines."""
    inserts = [[("I", 3, c) for c in p] for n in range(3) for p in product("ua", repeat=n)]
    ways = []
    for _, role, text, fault in turns:
        cut = 3 * (fault == "truncated")
        own = [("D", 4, "")]
        if fault in (None, "truncated"):
            own += [("K", cut, role[:1] or "?"), ("R", 3 + cut, "u"), ("R", 3 + cut, "a")]
        ways.append([before + [edit] for before in inserts for edit in own])
    best = min((sum(e[1] for e in script), "".join(e[0] for e in script), script)
               for parts in product(*ways, inserts) for script in [sum(parts, [])]
               if re.fullmatch("(s?(ua)+)?", "".join(e[2] for e in script)))
    rows, lines = iter(turns), []
    for edit, _, role in best[2]:
        row = next(rows) if edit != "I" else None
        if edit != "D":
            name = row[1] if edit == "K" else {"u": "user", "a": "assistant"}[role]
            lines.append(f"{name}:{row[2] if row else ''}")
    return best[0], best[1], lines


def made_up_turns(draw, n):
    roles, texts = ["system", "user", "assistant", "tool", None, ""], ["Yes.", "No!", "cut off", " ", None, "Why? ", "Él"]
    number = lambda: None if draw.random() < 0.1 else int(draw.integers(0, 6))
    return [(number(), roles[draw.choice(6, p=[.15, .35, .35, .05, .05, .05])], texts[draw.integers(0, 7)]) for _ in range(n)]


def test_repairs_are_the_cheapest_of_all(spark):
    draw = np.random.default_rng(3)
    conversations = {i: made_up_turns(draw, i % 4) for i in range(48)}
    conversations[None] = [(1, "user", "Hm."), (1, "assistant", "Mm."), (9, "user", "Hm.")]
    ids = spark.createDataFrame([(i, "x") for i in conversations] * 2, "conv_id long, audit string")
    found = {r.conv_id: r for r in cr.repair_report(frame(spark, conversations), ids).collect()}
    assert len(found) == len(conversations)
    for conv, turns in conversations.items():
        turns, row = in_order(turns), found[conv]
        cost, audit, lines = every_repair(turns)
        assert (row.cost, row.audit) == (cost, audit), turns
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert [row.blank, row.duplicate, row.truncated] == [sum(t[3] == f for t in turns) for f in cr.FAULTS]
        numbers = {t[0] for t in turns} - {None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert row.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_runs_of_any_length_cost_the_same_as_single_steps(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        draw = np.random.default_rng(4)
        conversations = {}
        for c in range(12):
            kinds = [("user", "Go {}."), ("assistant", "Ok {}."), ("user", ""), ("system", "cut {}"), ("tool", "It {}!")]
            runs = [kinds[k] for k in draw.integers(0, 5, 6) for _ in range(draw.integers(1, 40))]
            conversations[c] = [(i, role, text.format(i)) for i, (role, text) in enumerate(runs)]
        rows = frame(spark, conversations)
        found = {r.conv_id: r for r in cr.repair_report(rows, rows).collect()}
        turns_after = cr.repaired_turns(rows).toPandas()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for c, turns in conversations.items():
        symbols = [(role[0] if role != "tool" else "?") + (fault or "-")[0] for _, role, _, fault in in_order(turns)]

        @lru_cache(maxsize=None)
        def cheapest(i, last, inserts=0):
            if i == len(symbols):
                ways = [(cr.AT_END[last], "I" * (cr.AT_END[last] // 3))]
            else:
                ways = [(cost + rest[0], edit + rest[1]) for edit, cost, then in cr.edits(symbols[i], last)
                        for rest in [cheapest(i + 1, then)]]
                if inserts < 3:
                    rest = cheapest(i, cr.NEXT[last], inserts + 1)
                    ways.append((3 + rest[0], "I" + rest[1]))
            return min(ways)

        assert (found[c].cost, found[c].audit) == cheapest(0, cr.START)
        own = turns_after[turns_after.conv_id == c]
        kept = own[own.place.notna()].sort_values("place")
        assert "".join(own.edit) == found[c].audit and kept.place.tolist() == list(range(1, len(kept) + 1))
        assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r in kept.role))
        text = "\n".join(f"{r}:{t}" for r, t in zip(kept.role, kept.text))
        assert hashlib.sha256(text.encode()).hexdigest() == found[c].repaired_sha256


def test_conversations_are_shuffled_once_and_may_be_missing(spark):
    rows = frame(spark, {1: [(0, "user", "Hi.")]})
    plan = cr.repaired_turns(rows)._jdf.queryExecution().toString().split("== Physical Plan ==")[1]
    assert plan.count("Exchange") == 1
    none = rows.limit(0)
    assert cr.repaired_turns(none).count() == 0 and cr.repair_report(none, none).count() == 0
    row = cr.repair_report(none, rows).first()
    assert (row.cost, row.audit, row.repaired_sha256) == (0, "", hashlib.sha256(b"").hexdigest())
