"""Cheapest repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty, or pairs of a user and an assistant turn after at most one system turn. The
turns of a conversation are symbols of role and fault. Equal neighbours collapse into runs, and a run
moves the costs of what follows it back to its start in one step, by the binary powers of its
symbol's min-plus transition, which are cached. The choices are then unrolled from the first turn on.

Each conversation is read twice in one task, backwards for the costs and forwards for the choices. Both passes
hold a few numbers, never the conversation, so Spark's sort may spill one of any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from velocast.llm.tasks import map_batches

SPACE = "\t\n\v\f\r "
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

# What a repaired conversation may hold last: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ALLOWED = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
AT_END = (0, 2 * INSERT, INSERT, 0)
NO_WAY = 1 << 40
FAULTS = ["blank", "duplicate", "truncated"]


def edits(symbol: str, last: int) -> list[tuple[str, int, int]]:
    """Edits of one turn after ``last``: their initial, cost, and what the conversation then holds last.

    A symbol is the initial of the role (or ``?``) and that of the fault (or ``-``).
    """
    role, fault = symbol
    found = [("D", DELETE, last)]
    if fault not in "bd":
        extra = CUT_OFF if fault == "t" else 0
        if last in ALLOWED.get(role, {}):
            found.append(("K", extra, ALLOWED[role][last]))
        found.append(("R", REROLE + extra, NEXT[last]))
    return found


def product(a: tuple, b: tuple) -> tuple:
    """Min-plus product of two transitions."""
    return tuple(tuple(min(x + b[k][j] for k, x in enumerate(row)) for j in range(4)) for row in a)


@lru_cache(maxsize=None)
def power(symbol: str, exponent: int) -> tuple:
    """Cheapest ways from each state to each other through ``2**exponent`` turns of one symbol."""
    if exponent:
        half = power(symbol, exponent - 1)
        return product(half, half)
    ways = [[NO_WAY] * 4 for _ in range(4)]
    for start in range(4):
        last = start
        for inserted in range(4):
            for _, cost, then in edits(symbol, last):
                ways[start][then] = min(ways[start][then], INSERT * inserted + cost)
            last = NEXT[last]
    return tuple(map(tuple, ways))


@lru_cache(maxsize=100_000)
def costs_before(symbol: str, turns: int, after: tuple) -> tuple:
    """Costs of the rest from each state before a run, given those after it, less the smallest of them."""
    exponent = 0
    while turns:
        if turns & 1:
            after = tuple(min(x + y for x, y in zip(row, after)) for row in power(symbol, exponent))
        turns >>= 1
        exponent += 1
    return tuple(x - min(after) for x in after)


@lru_cache(maxsize=100_000)
def choice(symbol: str, last: int, following: int, after: tuple) -> tuple[str, int, tuple[str, ...]]:
    """Edits at one turn of a run of which ``following`` more turns are left, the last state, and the roles made.

    Of equally cheap edits the one with the smallest initial is taken, so the whole audit is the smallest.
    """
    rest = costs_before(symbol, following, after)
    made, roles = "", []
    while True:
        ways = [(cost + rest[then], initial, then) for initial, cost, then in edits(symbol, last)]
        inserts, at = [], last
        for inserted in range(1, 4):
            at = NEXT[at]
            inserts += [INSERT * inserted + cost + rest[then] for _, cost, then in edits(symbol, at)]
        ways.append((min(inserts), "I", NEXT[last]))
        _, initial, then = min(ways)
        made += initial
        last = then
        if initial in "RI":
            roles.append(ROLES[then])
        if initial != "I":
            return made, last, tuple(roles)


def faulty_turns(conversations: DataFrame) -> DataFrame:
    """Turns of each conversation in one partition, with their ``fault`` (or null), ``symbol`` and ``copy`` number."""
    or_space = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    turns = conversations.select("conv_id", "turn", or_space("role"), or_space("text")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    words = F.rtrim("text", F.lit(SPACE))
    fault = (F.when(words == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(words, F.lit(1)).isin(".", "!", "?"), "truncated"))
    initial = F.left("role", F.lit(1))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("?")
    return (turns.withColumn("copy", F.row_number().over(same)).withColumn("fault", fault)
            .withColumn("symbol", F.concat(role, F.coalesce(F.left("fault", F.lit(1)), F.lit("-")))))


def in_order(backwards: bool = False) -> list[Column]:
    """Turns by number, nulls first; those of one number by role, text and copy."""
    keys = [F.col(c) for c in ("conv_id", "turn", "role", "text", "copy")]
    return [k.desc_nulls_last() if backwards else k.asc_nulls_first() for k in keys]


def run_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to turns in reverse order the costs ``after`` their run, and how many turns of the run are ``following``."""
    conversation, symbol, turns, after = object(), "", 0, AT_END
    for batch in batches:
        costs, following = [], []
        for (own, now), run in groupby(zip(batch.column("conv_id").to_pylist(), batch.column("symbol").to_pylist())):
            if own != conversation:
                conversation, symbol, turns, after = own, now, 0, AT_END
            elif now != symbol:
                symbol, turns, after = now, 0, costs_before(symbol, turns, after)
            length = sum(1 for _ in run)
            costs += [after] * length
            following += range(turns, turns + length)
            turns += length
        yield pa.record_batch([*batch.columns, pa.array(costs, pa.list_(pa.int32())), pa.array(following, pa.int64())],
                              names=[*batch.schema.names, "after", "following"])


def repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation's turns in order as ``conv_id, turn row, edits, made roles``, then one without a row for its end."""
    conversation, last = object(), None
    for batch in batches:
        for row in batch.to_pylist():
            if row["conv_id"] != conversation:
                if last is not None:
                    yield ending(conversation, last)
                conversation, last = row["conv_id"], START
            made, last, roles = choice(row["symbol"], last, row["following"], tuple(row["after"]))
            yield conversation, row, made, roles
    if last is not None:
        yield ending(conversation, last)


def ending(conversation: object, last: int) -> tuple:
    roles = []
    while AT_END[last]:
        last = NEXT[last]
        roles.append(ROLES[last])
    return conversation, None, "I" * len(roles), tuple(roles)


def repaired(row: dict | None, made: str, roles: tuple[str, ...]) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of the turns that stand where ``row`` stood; a deleted turn keeps its own."""
    roles = iter(roles)
    for edit in made:
        yield edit, row["role"] if edit in "KD" else next(roles), "" if edit == "I" else row["text"]


def with_costs(conversations: DataFrame) -> DataFrame:
    turns = faulty_turns(conversations)
    schema = StructType(turns.schema.fields).add("after", ArrayType(IntegerType())).add("following", LongType())
    turns = map_batches(turns.sortWithinPartitions(*in_order(backwards=True)), run_costs, schema)
    return turns.sortWithinPartitions(*in_order())


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, 5000)):
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """All turns after the cheapest repair: ``conv_id, place, edit, turn, role, text``.

    ``conversations`` has ``conv_id, turn, role, text``; other columns are ignored. ``edit`` is K for a kept turn, R for one
    with a new role, I for an inserted turn without text (its ``turn`` is null) and D for a deleted one, which is listed with
    a null ``place``. A null role or text counts as one space; rows without a conversation form one together.
    """
    key, number = (conversations.schema[c].dataType for c in ("conv_id", "turn"))
    schema = pa.schema([("conv_id", to_arrow_type(key)), ("place", pa.int64()), ("edit", pa.string()),
                        ("turn", to_arrow_type(number)), ("role", pa.string()), ("text", pa.string())])

    def rows(batches):
        for own, turns in groupby(repairs(batches), key=lambda x: x[0]):
            place = 0
            for _, row, made, roles in turns:
                for edit, role, text in repaired(row, made, roles):
                    place += edit != "D"
                    yield own, place if edit != "D" else None, edit, row["turn"] if edit != "I" else None, role, text

    return map_batches(with_costs(conversations), lambda batches: in_batches(rows(batches), schema),
                       f"conv_id {key.simpleString()}, place long, edit string, turn {number.simpleString()}, "
                       "role string, text string")


def repair_report(conversations: DataFrame, expected: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation, one row for each ``conv_id`` of ``expected``.

    ``gaps`` are missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault, and
    ``illegal`` neighbours whose roles don't follow each other. ``cost`` is that of the repair, ``audit`` lists its edits in
    order (K kept, R new role, D deleted, I inserted) and ``repaired_sha256`` is the digest of the repaired ``role:text``
    lines. A conversation without turns has zeros, an empty audit and the digest of an empty text.
    ``conversations`` is read as by :func:`repaired_turns`; turn numbers are integers.
    """
    counts = ["gaps", *FAULTS, "illegal", "cost"]
    key = conversations.schema["conv_id"].dataType
    schema = pa.schema([("found", to_arrow_type(key)), *((c, pa.int64()) for c in counts), ("audit", pa.string()),
                        ("repaired_sha256", pa.string())])

    def rows(batches):
        for own, turns in groupby(repairs(batches), key=lambda x: x[0]):
            seen = dict.fromkeys(counts, 0)
            audit, digest, between = bytearray(), hashlib.sha256(), b""
            before = low = high = None
            distinct = 0
            for _, row, made, roles in turns:
                audit += made.encode()
                for edit, role, text in repaired(row, made, roles):
                    seen["cost"] += {"D": DELETE, "R": REROLE, "I": INSERT, "K": 0}[edit]
                    seen["cost"] += CUT_OFF * (edit in "KR" and row["fault"] == "truncated")
                    if edit != "D":
                        digest.update(between + f"{role}:{text}".encode())
                        between = b"\n"
                if row is None:
                    continue
                if row["fault"]:
                    seen[row["fault"]] += 1
                role, turn = row["role"][:1], row["turn"]
                seen["illegal"] += before is not None and before + role not in ("su", "ua", "au")
                before = role
                if turn is not None:
                    distinct += turn != high
                    low, high = turn if low is None else low, turn
            seen["gaps"] = high - low + 1 - distinct if distinct else 0
            yield own, *seen.values(), audit.decode(), digest.hexdigest()

    found = map_batches(with_costs(conversations), lambda batches: in_batches(rows(batches), schema),
                        f"found {key.simpleString()}, " + ", ".join(f"{c} long" for c in counts)
                        + ", audit string, repaired_sha256 string")
    ids = expected.select("conv_id").distinct()
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return ids.join(found, F.col("conv_id").eqNullSafe(F.col("found")), "left").select(
        "conv_id", *(F.coalesce(c, F.lit(empty.get(c, 0))).alias(c) for c in [*counts, *empty]))
