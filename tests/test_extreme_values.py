"""Reports over latencies at the limits of 64-bit numbers, in events made up for the tests."""

from datetime import datetime

import pytest

from agentlens.functions.scope import ALL
from agentlens.operators import turns
from agentlens.plans import diagnostics
from agentlens.sources.events import LOG_SCHEMA, flatten
from agentlens.sources.pricing import PRICE_SCHEMA, model_pricing

LARGEST = 9223372036854775807


@pytest.fixture(scope="module")
def flat(spark):
    def event(day, kind, latency):
        return (datetime(2026, 1, day), kind, "a", "s", "t", "u", '{"tool": "search"}', "{}", f'{{"total_ms": {latency}}}', "OK", None)

    rows = [event(1, "LLM_RESPONSE", LARGEST), event(2, "TOOL_STARTING", 0), event(3, "TOOL_COMPLETED", LARGEST)]
    return flatten(spark.createDataFrame(rows, LOG_SCHEMA)), flatten(spark.createDataFrame([*rows, rows[2]], LOG_SCHEMA))


def test_overhead_is_never_below_zero(spark, flat):
    prices = model_pricing(spark.createDataFrame([], PRICE_SCHEMA))
    turn = turns.turn_summary(flat[0], prices).first()
    assert (turn.total_llm_latency_ms, turn.total_tool_latency_ms, turn.turn_overhead_ms) == (LARGEST, LARGEST, 0)
    assert diagnostics.latency_attribution(turns.turn_summary(flat[0], prices)).count() > 0


def test_tool_latency_means_do_not_overflow(flat):
    assert [r.avg_latency for r in diagnostics.slowest_tools(flat[1], ALL).collect()] == [float(LARGEST)]
    assert [(r.calls, r.avg_ms) for r in diagnostics.agent_tool_distribution(flat[1], ALL).collect()] == [(2, float(LARGEST))]
