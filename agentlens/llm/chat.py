"""Repairing the turns of conversations at the least cost, and writing them out for training.

A legal conversation may open with a system turn and then alternates between
user and assistant, starting with the user.  Each turn may keep its role, take
another one, or be merged into the turn before it; an empty turn may be put in
front of it.  Every choice has a cost, and dynamic programming over the states
of the conversation (what the last turn was) finds the cheapest repair.

The cost of a stretch of turns is a small matrix: from each state before it to
each state after it.  Long conversations are cut into stretches of bounded
length; their matrices are enough to fix the states at the cuts, and then each
stretch is repaired by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
NAMES = {state: role for role, state in ROLES.items()}
LEGAL = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE_COST, RELABEL_COST, INSERT_COST = 1.0, 3.0, 4.0
STRETCH_TURNS = 1024

Choice = tuple[float, str, tuple[int, ...]]


def _choices(role: int) -> dict[tuple[int, int], Choice]:
    """Cheapest way to take a turn of this role (0: unknown) from each state to each other: cost, action, roles written."""
    found: dict[tuple[int, int], Choice] = {}
    for before, nexts in LEGAL.items():
        for after in (SYSTEM, USER, ASSISTANT):
            relabel = 0.0 if role == after else RELABEL_COST if role else RELABEL_COST / 2
            # A guess should not turn a message into instructions.
            relabel *= 2 if after == SYSTEM else 1
            name = "keep" if role == after else "relabel"
            options = []
            if after in nexts:
                options.append((relabel, name, (after,)))
            options += [(relabel + INSERT_COST, f"insert+{name}", (between, after)) for between in nexts if after in LEGAL[between]]
            if after == before:
                options.append((relabel + MERGE_COST, "merge", ()))
            if options:
                found[before, after] = min(options, key=lambda x: x[0])
    return found


CHOICES = {role: _choices(role) for role in range(4)}
COSTS = np.full((4, 4, 4), np.inf)
for _role, _found in CHOICES.items():
    for _states, _choice in _found.items():
        COSTS[_role, *_states] = _choice[0]


def _after(costs: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Cheapest way through both: the product of two matrices with sums for products and minima for sums."""
    return (costs[:, :, None] + step[None]).min(axis=1)


def repair(roles: list[int], first: int = START, last: int | None = None) -> list[Choice]:
    """The cheapest choice for each turn from the state before them, to a given state if any."""
    costs = [np.where(np.arange(4) == first, 0.0, np.inf)]
    for role in roles:
        costs.append((costs[-1][:, None] + COSTS[role]).min(axis=0))
    state = int(costs[-1].argmin()) if last is None else last
    found = []
    for i in range(len(roles) - 1, -1, -1):
        before = int((costs[i] + COSTS[roles[i]][:, state]).argmin())
        found.append(CHOICES[roles[i]][before, state])
        state = before
    return found[::-1]


def _matrix(states: list[int]) -> list[float]:
    costs = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in states:
        costs = _after(costs, COSTS[role])
    return costs.ravel().tolist()


def _cuts(matrices: list[list[float]]) -> list[int]:
    """The states before, between and after the stretches of one conversation on its cheapest way."""
    steps = [np.array(x).reshape(4, 4) for x in matrices]
    costs = [np.where(np.arange(4) == START, 0.0, np.inf)]
    for step in steps:
        costs.append((costs[-1][:, None] + step).min(axis=0))
    states = [int(costs[-1].argmin())]
    for cost, step in zip(costs[-2::-1], steps[::-1], strict=True):
        states.append(int((cost + step[:, states[-1]]).argmin()))
    return states[::-1]


def _render(states: list[int], texts: list[str | None], first: int, last: int) -> list[dict]:
    """Role, action, cost and written form of each turn of a stretch."""
    state, found = first, []
    for text, (cost, action, turns) in zip(texts, repair(states, first, last), strict=True):
        state = turns[-1] if turns else state
        heads = "".join(f"<|{NAMES[turn]}|>\n" for turn in turns) or "\n"
        found.append({"role": NAMES[state], "action": action, "cost": cost, "rendered": f"{heads}{text or ''}\n"})
    return found


def _matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in batches:
        yield part[["conv_id", "stretch"]].assign(costs=part["states"].map(_matrix))


def _all_cuts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in batches:
        stretches = part["stretches"].map(lambda rows: [x["stretch"] for x in rows])
        cuts = part["stretches"].map(lambda rows: _cuts([x["costs"] for x in rows]))
        yield pd.DataFrame({"conv_id": part["conv_id"], "stretch": stretches, "first": cuts.map(lambda x: x[:-1]), "last": cuts.map(lambda x: x[1:])}).explode(["stretch", "first", "last"])


def _rendered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in batches:
        found = [_render([x["state"] for x in turns], [x["text"] for x in turns], first, last) for turns, first, last in zip(part["turns"], part["first"], part["last"], strict=True)]
        numbers = [[{"number": x["number"], "turn": x["turn"]} | more for x, more in zip(turns, own, strict=True)] for turns, own in zip(part["turns"], found, strict=True)]
        yield part[["conv_id", "stretch"]].assign(turns=numbers)


def format_conversations(conversations: DataFrame, stretch_turns: int = STRETCH_TURNS) -> DataFrame:
    """One row per turn: ``conv_id``, ``stretch``, ``number``, ``turn``, ``role``, ``action``, ``cost``, ``rendered``.

    The ``rendered`` texts of a conversation, joined in the order of ``stretch``
    and ``number``, are the repaired conversation: each turn is a line with its
    role and then its text, and merged turns are parted by an empty line.  Turns
    are ordered by ``turn`` (NULL last), then role and text; exact copies of a
    turn are one turn.  Roles are read without case or outer spaces, and a NULL
    or unknown role is cheaper to relabel than a known one.  A NULL text is an
    empty turn.  Turns without a ``conv_id`` belong to no conversation and are
    left out.
    """
    role = F.lower(F.trim("role"))
    state = F.coalesce(*(F.when(role == name, state) for name, state in ROLES.items()), F.lit(0))
    # A turn's number decides its stretch, so no task needs a whole conversation to order it.
    stretch = F.coalesce(F.floor(F.col("turn") / stretch_turns), F.lit(2**62)).cast("long")
    order = Window.partitionBy("conv_id", "stretch").orderBy("turn", "state", "text")
    turns = (
        conversations.where("conv_id IS NOT NULL")
        .select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), state.alias("state"), F.col("text").cast("string").alias("text"))
        .distinct()
        .withColumn("stretch", stretch)
        .withColumn("number", F.row_number().over(order))
    )
    # One row holds a stretch, never a whole conversation.
    stretches = turns.groupBy("conv_id", "stretch").agg(F.sort_array(F.collect_list(F.struct("number", "turn", "state", "text"))).alias("turns"))
    states = turns.groupBy("conv_id", "stretch").agg(F.sort_array(F.collect_list(F.struct("number", "state")))["state"].alias("states"))
    matrices = states.mapInPandas(_matrices, "conv_id long, stretch long, costs array<double>")
    together = matrices.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("stretch", "costs"))).alias("stretches"))
    cuts = together.mapInPandas(_all_cuts, "conv_id long, stretch long, first int, last int")
    turn = "struct<number:int,turn:bigint,role:string,action:string,cost:double,rendered:string>"
    written = stretches.join(cuts, ["conv_id", "stretch"]).mapInPandas(_rendered, f"conv_id long, stretch long, turns array<{turn}>")
    return written.select("conv_id", "stretch", F.inline("turns"))


def format_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation repaired and written out turn by turn."""
    return format_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))
