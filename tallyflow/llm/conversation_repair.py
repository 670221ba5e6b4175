"""Repair conversations with the cheapest edits that make their roles alternate.

A conversation is read turn by turn on a lattice: one layer per turn, and in
each layer a node for what came last (nothing, system, user or assistant).
Edits are arcs with whole-number costs.  An auction finds the cheapest way to
the end: a path is extended along the arc that is cheapest at current node
prices, and where no arc is worth a node's price, the price rises and the path
is taken back by one node.  Taken from the last layer to the first, a path may
end at any node whose price has converged, so the work grows with the number of
turns.  All prices are then exact distances, every arc as expensive as the
drop in price lies on a cheapest way, and following the first of them by letter
gives the alphabetically first among equally cheap repairs.

Long conversations are cut into stretches of turns that tasks work on apart.
First each stretch states what it costs from every state to every state; those
small tables, chained backwards, give the prices at its end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm.batches import group_bounds, whole_groups
from tallyflow.session import checkpointed

STRETCH_TURNS = 4096
SPACE = r"\x20\x09-\x0D"
START, SYSTEM, USER, ASSISTANT = range(4)
NAMES = ("", "system", "user", "assistant")
# What an edit costs: a truncated turn that stays adds one.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
# The role that a new or renamed turn takes, by what came last.
FOLLOWING = (USER, USER, ASSISTANT, USER)
# A conversation must end with nothing or an assistant's turn: what inserts at its end cost, by what came last.
END_EDITS = ("", "II", "I", "")
END_COSTS = [INSERT * len(edits) for edits in END_EDITS]
UNREACHABLE = 1 << 40
# States that can still follow each one.
AHEAD = ((START, SYSTEM, USER, ASSISTANT), (SYSTEM, USER, ASSISTANT), (USER, ASSISTANT), (USER, ASSISTANT))
FAULTS = ("", "truncated", "blank", "duplicate")
_FIRST_TURN = -(1 << 63)


def _edits(role: int, fault: int) -> list[list[tuple[str, int, int, int]]]:
    """By what came last: the edits that a turn allows as letter, cost, turns consumed and what comes last then."""
    by_state = []
    for state, following in enumerate(FOLLOWING):
        edits = [("D", DELETE, 1, state), ("I", INSERT, 0, following)]
        if fault < 2:
            if role == following or (state, role) == (START, SYSTEM):
                edits.append(("K", fault * TRUNCATED, 1, role))
            edits.append(("R", REROLE + fault * TRUNCATED, 1, following))
        by_state.append(edits)
    return by_state


# By role and fault of a turn; role 0 is any that has no place in a conversation.
EDITS = [[_edits(role, fault) for fault in range(len(FAULTS))] for role in range(4)]


def auction_prices(turns: list[tuple[int, int]], end: list[int]) -> list[int]:
    """What the rest costs from each node, as layer * 4 + state; ``end`` holds the costs behind the last layer."""
    nodes = 4 * len(turns)
    # A state with no way to the end would drive prices up for ever.
    lost = [min(end[after] for after in ahead) >= UNREACHABLE for ahead in AHEAD]
    price = [UNREACHABLE] * nodes + list(end)
    settled = bytearray(lost) * len(turns) + b"\1" * 4
    for origin in range(nodes - 1, -1, -1):
        if origin & 3 == 3:
            # No layer is cheaper than the next at its cheapest, so bids start there.
            floor = min(price[origin + 1: origin + 5])
            price[origin - 3: origin + 1] = [UNREACHABLE if cut_off else floor for cut_off in lost]
        path = [origin]
        while not settled[path[-1]]:
            node = path[-1]
            role, fault = turns[node >> 2]
            best, after = min((cost + price[n], n) for _, cost, step, state in EDITS[role][fault][node & 3] for n in [(node & ~3) + 4 * step + state])
            if price[node] == best:
                path.append(after)
            else:
                price[node] = best
                if len(path) > 1:
                    path.pop()
        for node in path:
            settled[node] = 1
    return price


def cheapest_edits(turns: list[tuple[int, int]], price: list[int], state: int) -> tuple[str, int]:
    """The alphabetically first of the cheapest edits from a state, and the state that they end in."""
    letters, node = [], state
    while node < 4 * len(turns):
        role, fault = turns[node >> 2]
        for letter, cost, step, then in EDITS[role][fault][node & 3]:
            after = (node & ~3) + 4 * step + then
            if price[node] == cost + price[after]:
                letters.append(letter)
                node = after
                break
    return "".join(letters), node & 3


def repaired_conversations(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The turns of every conversation after repair, and the edits that led to them.

    A conversation's rows are taken by turn, null first, then by role and text.
    A role counts by its first letter: s, u or a.  Each row has one fault at
    most: ``blank`` (nothing but white space; null is empty), ``duplicate``
    (role and text occurred before) or ``truncated`` (its last character other
    than white space is none of ``.!?``).  Edits are Keep, Rerole to user or
    assistant, Delete, which blank and duplicate rows need, and Insert of an
    empty turn; the result is empty or a system turn, if any, and then pairs of
    user and assistant.

    Returns one row per ``conv`` and ``stretch`` (of turn numbers, in order; one
    for most conversations): ``turns`` as role and text, ``audit`` (the edits'
    first letters), ``cost``, the counts ``blank``, ``duplicate``,
    ``truncated`` and ``illegal`` (neighbours in roles other than su, ua, au),
    and ``low``, ``high`` and ``different``, its turn numbers.  Rows without a
    conversation id are left out.
    """
    rows = _judged(turns.select(F.col(conv).alias("conv"), F.col(turn).cast("bigint").alias("turn"), F.col(role).cast("string").alias("role"),
                                F.col(text).cast("string").alias("text")))
    rows = checkpointed(rows)
    ends = rows.groupBy("conv").agg(F.min("stretch").alias("first"), F.max("stretch").alias("last")).filter("first < last")
    plan = _long_plan(rows, ends)
    planned = (rows.join(plan, ["conv", "stretch"], "left") if plan is not None
               else rows.withColumns({"state": F.lit(None).cast("int"), "end": F.lit(None).cast("array<bigint>"), "closes": F.lit(None).cast("boolean")}))
    counts = ["cost", "blank", "duplicate", "truncated", "illegal", "low", "high", "different", "opens", "ends"]
    turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    stretches = _by_stretch(planned, _repair, "turns array<struct<role:string,text:string>>, audit string, " + ", ".join(f"{c} bigint" for c in counts),
                            [turn_type, pa.string(), *[pa.int64()] * len(counts)])
    if plan is not None:
        before = F.lag("ends").over(Window.partitionBy("conv").orderBy("stretch"))
        stretches = stretches.withColumn("illegal", F.col("illegal") + F.when(before.isNull() | _follows(before, F.col("opens")), 0).otherwise(1))
    return stretches.drop("opens", "ends").withColumnRenamed("conv", conv)


def _follows(before: Column, after: Column) -> Column:
    return F.when(before == USER, after == ASSISTANT).otherwise(before.isin(SYSTEM, ASSISTANT) & (after == USER))


def _judged(turns: DataFrame) -> DataFrame:
    """Every row with its stretch, role number and fault."""
    rows = turns.filter("conv is not null").select(
        "conv", "turn", F.coalesce("turn", F.lit(_FIRST_TURN)).alias("place"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    # Equal rows of one turn are counted, and looking for text and turn together spreads a text that is very common.
    kinds = rows.groupBy("conv", "turn", "place", "role", "text").agg(F.count(F.lit(1)).cast("int").alias("copies")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    first = kinds.groupBy("conv", "role", "digest").agg(F.min("place").alias("place")).withColumn("first", F.lit(True))
    each = kinds.join(first, ["conv", "role", "digest", "place"], "left").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank").when(F.col("first").isNull() | (F.col("copy") > 1), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated").otherwise(""))
    number = lambda value, names: F.coalesce(F.array_position(F.array(*map(F.lit, names)), value).cast("int") - 1, F.lit(0))
    initial = F.greatest(number(F.substring("role", 1, 1), [name[:1] or "-" for name in NAMES]), F.lit(0))
    return each.select("conv", "turn", "place", "role", "text", "copy", F.expr(f"place div {STRETCH_TURNS}").alias("stretch"),
                       initial.alias("who"), number(fault, FAULTS).alias("fault"))


def _by_stretch(rows: DataFrame, work: Callable, fields: str, types: list[pa.DataType]) -> DataFrame:
    """Apply ``work`` to the rows of each stretch, in order; it returns the values of ``fields`` with these types."""
    names = ["conv", "stretch", *(field.split()[0] for field in fields.split(", "))]

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "grp"):
            conv, stretch = table.column("conv").combine_chunks(), table.column("stretch").to_numpy()
            bounds = np.union1d(group_bounds(conv.dictionary_encode().indices.to_numpy()), group_bounds(stretch))
            found = []
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                part = table.slice(start, end - start)
                found.append((conv[start].as_py(), int(stretch[start]), *work(part)))
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*found), [conv.type, pa.int64(), *types])], names)

    schema = f"conv {rows.schema['conv'].dataType.simpleString()}, stretch bigint, {fields}"
    return (rows.withColumn("grp", F.xxhash64("conv", "stretch")).repartition("grp")
            .sortWithinPartitions("grp", "conv", "stretch", "place", "role", "text", "copy").mapInArrow(apply, schema))


def _kinds(part: pa.Table) -> list[tuple[int, int]]:
    return list(zip(part.column("who").to_pylist(), part.column("fault").to_pylist()))


def _repair(part: pa.Table) -> tuple:
    """Turns, audit, cost, counts, turn numbers and outer roles of one stretch."""
    kinds, state, closes = _kinds(part), part.column("state")[0].as_py() or START, part.column("closes")[0].as_py() is not False
    price = auction_prices(kinds, part.column("end")[0].as_py() or END_COSTS)
    audit, last = cheapest_edits(kinds, price, state)
    cost = price[state] - (0 if closes else price[4 * len(kinds) + last])
    audit += END_EDITS[last] if closes else ""
    roles, texts = part.column("role").to_pylist(), part.column("text").to_pylist()
    turns, row = [], 0
    for letter in audit:
        if letter == "K":
            turns.append({"role": roles[row], "text": texts[row]})
            state = kinds[row][0]
        elif letter != "D":
            state = FOLLOWING[state]
            turns.append({"role": NAMES[state], "text": texts[row] if letter == "R" else ""})
        row += letter != "I"
    who, faults = np.array(kinds).T
    legal = np.isin(who[:-1] * 4 + who[1:], [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])
    counts = [int((faults == FAULTS.index(name)).sum()) for name in ("blank", "duplicate", "truncated")]
    numbers = {t for t in part.column("turn").to_pylist() if t is not None}
    return turns, audit, cost, *counts, int((~legal).sum()), min(numbers, default=None), max(numbers, default=None), len(numbers), int(who[0]), int(who[-1])


def _long_plan(rows: DataFrame, ends: DataFrame) -> DataFrame | None:
    """For conversations of several stretches: the state that each starts in, and the prices at its end."""
    if ends.isEmpty():
        return None
    kind = rows.schema["conv"].dataType.simpleString()
    long = rows.join(ends.select("conv"), "conv", "left_semi")
    only = lambda state: [0 if s == state else UNREACHABLE for s in range(4)]
    crossing = lambda part: ([auction_prices(_kinds(part), only(state))[:4] for state in range(4)],)
    costs = _by_stretch(long, crossing, "costs array<array<bigint>>", [pa.list_(pa.list_(pa.int64()))])

    def backwards(group: pd.DataFrame) -> pd.DataFrame:
        group, end, found = group.sort_values("stretch", ascending=False), END_COSTS, []
        for costs in group["costs"]:
            found.append(end)
            end = [int(min(costs[then][state] + end[then] for then in range(4))) for state in range(4)]
        return pd.DataFrame({"conv": group["conv"], "stretch": group["stretch"], "end": found, "closes": [True] + [False] * (len(found) - 1)})

    prices = checkpointed(costs.groupBy("conv").applyInPandas(backwards, f"conv {kind}, stretch bigint, end array<bigint>, closes boolean"))

    def leaving(part: pa.Table) -> tuple:
        kinds = _kinds(part)
        price = auction_prices(kinds, part.column("end")[0].as_py())
        return ([cheapest_edits(kinds, price, state)[1] for state in range(4)],)

    def forwards(group: pd.DataFrame) -> pd.DataFrame:
        group, state, found = group.sort_values("stretch"), START, []
        for leaves in group["leaves"]:
            found.append(state)
            state = int(leaves[state])
        return pd.DataFrame({"conv": group["conv"], "stretch": group["stretch"], "state": found})

    leaves = _by_stretch(long.join(prices, ["conv", "stretch"]), leaving, "leaves array<bigint>", [pa.list_(pa.int64())])
    states = leaves.groupBy("conv").applyInPandas(forwards, f"conv {kind}, stretch bigint, state int")
    return checkpointed(states.join(prices, ["conv", "stretch"]))


def repair_report(turns: DataFrame, conv: str = "conv_id", **columns: str) -> DataFrame:
    """One row per conversation: faults, cost and edits of its repair, and a digest of the repaired turns.

    Columns: ``conv``, ``gaps`` (turn numbers missing between the lowest and
    the highest), the counts, ``cost`` and ``audit`` of
    :func:`repaired_conversations`, and ``repaired_sha256`` of the lines
    ``role:text``, joined by newlines.
    """
    repaired = checkpointed(repaired_conversations(turns, conv, **columns))
    total = lambda name: F.sum(name).cast("bigint").alias(name)
    audit = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("stretch", "audit"))), lambda part: part["audit"]), "")
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("different"), F.lit(0))
    counts = repaired.groupBy(conv).agg(gaps.cast("bigint").alias("gaps"), *map(total, ("blank", "duplicate", "truncated", "illegal", "cost")), audit.alias("audit"))
    lines = repaired.select(F.col(conv).alias("conv"), "stretch", F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])).alias("lines"))
    digests = lines.repartition("conv").sortWithinPartitions("conv", "stretch").mapInArrow(
        _digests, f"conv {turns.schema[conv].dataType.simpleString()}, repaired_sha256 string")
    return counts.join(digests.withColumnRenamed("conv", conv), conv)


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each conversation's lines as they come, so that its whole text is never held."""
    current, digest, empty = None, None, True
    for batch in batches:
        done = []
        for conv, lines in zip(batch.column("conv").to_pylist(), batch.column("lines").to_pylist()):
            if digest is None or conv != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest, empty = conv, hashlib.sha256(), True
            for line in lines:
                digest.update((line if empty else "\n" + line).encode())
                empty = False
        if done:
            yield _digest_batch(done, batch.schema.field("conv").type)
        kind = batch.schema.field("conv").type
    if digest is not None:
        yield _digest_batch([(current, digest.hexdigest())], kind)


def _digest_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    convs, digests = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(convs, kind), pa.array(digests)], ["conv", "repaired_sha256"])
