"""Repair of conversations made up for the tests."""

import random
from itertools import product

from agentlens.llm.chat import CHOICES, repair, format_conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def test_repair_costs_no_more_than_any_other_way():
    rng = random.Random(2)
    for _ in range(50):
        roles = [rng.randrange(4) for _ in range(4)]
        ways = []
        for states in product(range(4), repeat=4):
            steps = [CHOICES[role].get(step) for role, step in zip(roles, zip((0, *states), states, strict=False), strict=False)]
            if all(steps):
                ways.append(sum(step[0] for step in steps))
        assert sum(choice[0] for choice in repair(roles)) == min(ways)


def test_rendered_turns_alternate(spark):
    turns = [(1, 0, "user", "a"), (1, 1, " USER ", "b"), (1, 2, "assistant", None), (1, 2, "assistant", None), (2, 0, None, "c"), (None, 0, "user", "d"), (3, None, "assistant", "e")]
    rows = sorted(format_conversations(spark.createDataFrame(turns, SCHEMA)).collect(), key=lambda r: (r.conv_id, r.stretch, r.number))
    whole = {i: "".join(r.rendered for r in rows if r.conv_id == i) for i in (1, 2, 3)}
    assert whole == {1: "<|user|>\na\n\nb\n<|assistant|>\n\n", 2: "<|user|>\nc\n", 3: "<|user|>\ne\n"}
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_stretches_cost_as_much_as_the_whole(spark):
    rng = random.Random(1)
    turns = [(c, i, rng.choice(["user", "assistant", "system", None]), f"t{i}") for c in range(5) for i in range(30)]
    conversations = spark.createDataFrame(turns, SCHEMA)
    costs = [{r[0]: r[1] for r in format_conversations(conversations, n).groupBy("conv_id").sum("cost").collect()} for n in (7, 1000)]
    assert costs[0] == costs[1]
