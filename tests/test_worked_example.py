"""A hand-computed session: one user, one turn, a root agent and a helper.

The events, ids, model names and prices are made up for the test.
"""

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from agentlens.functions.scope import Scope
from agentlens.operators import activity, llm_calls, tools, turns
from agentlens.plans import diagnostics, drilldowns
from agentlens.sources.events import LOG_SCHEMA, flatten
from agentlens.sources.pricing import PRICE_SCHEMA, model_pricing
from decimal import Decimal

T0 = datetime(2026, 3, 10, 12, 0, 0, tzinfo=timezone.utc)


def _ev(ms, event_type, agent, content=None, attrs=None, latency=None, status="OK"):
    return (T0 + timedelta(milliseconds=ms), event_type, agent, "sess-1", "inv-1", "user-1",
            json.dumps(content) if content is not None else None,
            json.dumps(attrs) if attrs is not None else None,
            json.dumps(latency) if latency is not None else None, status, None)


def _usage(model, p, c, t):
    return {"root_agent_name": "root", "model_version": model,
            "usage_metadata": {"prompt_token_count": p, "candidates_token_count": c, "total_token_count": t}}


ROWS = [
    _ev(0, "USER_MESSAGE_RECEIVED", "root", {"text_summary": "hi"}, {"root_agent_name": "root"}),
    _ev(10, "LLM_REQUEST", "root", {"prompt": "p1"}, {"root_agent_name": "root"}),
    _ev(510, "LLM_RESPONSE", "root", None, _usage("model-a", 1000, 100, 1100),
        {"total_ms": 500, "time_to_first_token_ms": 120}),
    _ev(520, "TOOL_STARTING", "helper", {"tool": "search", "args": {"q": "x"}}, {"root_agent_name": "root"}),
    _ev(720, "TOOL_COMPLETED", "helper", {"tool": "search", "result": [1]}, {"root_agent_name": "root"},
        {"total_ms": 200}),
    _ev(730, "LLM_REQUEST", "helper", {"prompt": "p2"}, {"root_agent_name": "root"}),
    _ev(1530, "LLM_RESPONSE", "helper", {"response": {"text": "done"}}, _usage("model-b", 2000, 300, 2350),
        {"total_ms": 800, "time_to_first_token_ms": 300}),
    _ev(1550, "AGENT_COMPLETED", "helper", None, {"root_agent_name": "root"}),
]

# Per-token prices of the two made-up models: 0.30 and 2.50, and 1.25 and 10.00 USD per million tokens.
PRICES = [("model-a", Decimal("0.000000300000"), Decimal("0.000002500000")),
          ("model-b", Decimal("0.000001250000"), Decimal("0.000010000000"))]


@pytest.fixture(scope="module")
def example(spark):
    log = spark.createDataFrame(ROWS, LOG_SCHEMA)
    prices = model_pricing(spark.createDataFrame(PRICES, PRICE_SCHEMA))
    return flatten(log), prices


def test_session_summary(example):
    flat, prices = example
    (row,) = turns.session_summary(flat, prices).collect()
    assert row.session_duration_ms == 1550
    assert (row.total_turns, row.total_llm_calls, row.total_tools_executed, row.human_messages) == (1, 2, 1, 1)
    assert (row.session_prompt_tokens, row.session_completion_tokens, row.session_total_tokens) == (3000, 400, 3450)
    assert row.session_total_cost_usd == pytest.approx(0.00605, abs=1e-15)
    assert row.max_ttft_ms == 300


def test_turn_latency_split(example):
    flat, prices = example
    (row,) = turns.turn_summary(flat, prices).collect()
    assert (row.total_llm_latency_ms, row.total_tool_latency_ms, row.turn_overhead_ms) == (1300, 200, 50)
    assert row.turn_index == 1 and row.user_query == "hi" and row.tokens == 3450


def test_llm_calls_share_the_turn_prompt(example):
    flat, prices = example
    rows = llm_calls.llm_calls(flat, prices).orderBy("timestamp").collect()
    assert [r.calculated_usd_cost for r in rows] == [pytest.approx(0.00055), pytest.approx(0.0055)]
    assert [r.prompt for r in rows] == ['"p1"', '"p1"']
    assert rows[1].response == "done"
    # The first response has no payload, so its answer is NULL.
    assert rows[0].response is None


def test_tool_pair(example):
    flat, _ = example
    (row,) = tools.tool_usage(flat).collect()
    assert row.latency_ms == 200 and row.timestamp == (T0 + timedelta(milliseconds=720)).replace(tzinfo=None)
    assert json.loads(row.input_args) == {"q": "x"} and json.loads(row.output_result) == [1]


def test_conversation_gaps(example):
    flat, _ = example
    rows = drilldowns.conversation_flow(activity.session_transcript(flat)).collect()
    assert [(r.speaker, r.message, r.duration_ms) for r in rows] == [("Human", "hi", None), ("Agent", "done", 1530)]


def test_handoffs_count_the_root_agent(example):
    flat, _ = example
    rows = diagnostics.orchestrator_handoffs(activity.agent_routing(flat)).collect()
    assert {r.assigned_specialist: r["count"] for r in rows} == {"root": 1, "helper": 1}


def test_trace_labels_and_sub_agent_details(example):
    flat, _ = example
    rows = activity.session_chronology(flat).orderBy("time").collect()
    assert [r.step_type for r in rows] == ["human_input", "llm_request", "llm_response", "tool_start",
                                           "tool_result", "llm_request", "llm_response", "agent_done"]
    assert rows[1].technical_details == "Inference started (root)"
    # The helper is a sub-agent of root, so its response carries the payload.
    assert json.loads(rows[6].technical_details) == {"response": {"text": "done"}}
    assert rows[2].technical_details is None and rows[2]._full_details == "(No data)"


def test_scope_cuts_the_turn(example):
    flat, prices = example
    scope = Scope.of(start=T0 + timedelta(milliseconds=600), user="Select_User", session="All")
    (row,) = diagnostics.max_ttft(flat, scope).collect()
    assert row.max_ttft_ms == 300
    assert scope.user is None and scope.session is None
    empty = Scope.of(start=T0 + timedelta(seconds=5), end=T0)
    assert diagnostics.total_errors(flat, empty).first().total_errors == 0
    assert diagnostics.latency_attribution(turns.turn_summary(flat, prices), empty).count() == 3
