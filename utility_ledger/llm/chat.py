"""Repair the roles of conversations at least cost, and render them for training.

A legal conversation is an optional system turn followed by user and assistant
turns in alternation, the user first. For any other sequence, dynamic
programming over these states finds the cheapest repair: join a turn to the one
before it, give it another role, or insert an empty turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utility_ledger.llm.storage import table

ROLES = ("system", "user", "assistant")
#: Roles that may follow each role; None is the start.
FOLLOWS = {None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
JOIN, RELABEL, INSERT = 1.0, 2.0, 2.5
#: A turn without a known role has to get one anyway.
NAME = 0.5
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def repaired(roles: list[str | None]) -> tuple[float, list[tuple[str, int | None, bool]]]:
    """Least cost, and the legal turns as (role, index of the turn or None if inserted, joined to the one before)."""
    costs: dict[str | None, float] = {None: 0.0}
    trail: list[dict[str, tuple[str | None, tuple]]] = []
    for index, given in enumerate(roles):
        label = {role: 0.0 if role == given else RELABEL if given in ROLES else NAME for role in ROLES}
        step: dict[str, tuple[float, str | None, tuple]] = {}
        for state, cost in costs.items():
            ways = [(JOIN, state, ((state, index, True),))] if state else []
            for role in FOLLOWS[state]:
                ways.append((0.0, role, ((role, index, False),)))
                ways += [(INSERT, later, ((role, None, False), (later, index, False))) for later in FOLLOWS[role]]
            for extra, role, turns in ways:
                total = cost + extra + label[role]
                if role not in step or total < step[role][0]:
                    step[role] = (total, state, turns)
        costs = {role: way[0] for role, way in step.items()}
        trail.append({role: way[1:] for role, way in step.items()})
    state = min(costs, key=lambda role: (costs[role], ROLES.index(role) if role else -1))
    least, turns = costs[state], []
    for step in reversed(trail):
        state, added = step[state]
        turns += reversed(added)
    return least, turns[::-1]


def rendered(roles: list[str | None], texts: list[str | None]) -> tuple[str, float, list[str]]:
    """The repaired conversation as marked-up text, its cost and its roles; markers inside a text are broken up."""
    cost, turns = repaired(roles)
    parts: list[tuple[str, list[str]]] = []
    for role, index, joined in turns:
        text = "" if index is None else (texts[index] or "").replace("<|im_", "<| im_")
        if joined:
            parts[-1][1].append(text)
        else:
            parts.append((role, [text]))
    return "".join(f"{OPEN}{role}\n" + "\n".join(x) + f"{CLOSE}\n" for role, x in parts), cost, [role for role, _ in parts]


def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [rendered([t["role"] for t in turns], [t["text"] for t in turns]) for turns in batch.column("turns").to_pylist()]
        text, cost, roles = zip(*rows, strict=True) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([
            batch.column("conv_id"), batch.column("given"), pa.array([len(r) for r in roles], pa.int32()), pa.array(cost, pa.float64()),
            pa.array(roles, pa.list_(pa.string())), pa.array(text, pa.string())],
            names=["conv_id", "turns_in", "turns_out", "cost", "roles", "text"])


def formatted(turns: DataFrame) -> DataFrame:
    """One row per conversation: its repaired roles, what the repair cost, and the rendered text.

    Turns are ordered by number (null first), equal numbers by role and text;
    repeated rows count once. Turns without a conversation are taken as one-turn
    conversations with a null conv_id. A null text is empty, and roles are
    compared without case and outer spaces. A conversation has to fit in a row,
    as its rendered text does.
    """
    role = F.lower(F.trim("role"))
    rows = turns.select("conv_id", "turn", role.alias("role"), "text").distinct()
    alone = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    grouped = rows.groupBy("conv_id", alone.alias("alone")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"), F.count("*").cast("int").alias("given"))
    return grouped.select("conv_id", "given", "turns").mapInArrow(
        render_batches, "conv_id long, turns_in int, turns_out int, cost double, roles array<string>, text string")


def formatted_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation of the table, repaired and rendered."""
    return formatted(table(spark, tables_dir, "conversations"))
