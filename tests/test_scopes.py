"""Scoped reports against DuckDB: library CTEs plus the scope as WHERE clauses.

Ranges start mid-period so they cut through sessions; users include the
heavy service account and ids with a quote, a space and upper case.
"""

from datetime import datetime, timezone

import pytest

from agentlens import jobs
from agentlens.functions.sqltext import FLAT_CTES, with_ctes
from agentlens.operators.activity import AGENT_ROUTING_CTE, SESSION_TRANSCRIPT_CTE, USER_INTENT_CTE
from agentlens.operators.llm_calls import LLM_CALLS_CTE
from agentlens.operators.tools import TOOL_USAGE_CTE
from agentlens.operators.turns import SESSION_SUMMARY_CTE, TURN_SUMMARY_CTE
from tests.compare import assert_same, duck

LO = datetime(2026, 3, 10, 0, 0, tzinfo=timezone.utc)
HI = datetime(2026, 3, 17, 12, 0, tzinfo=timezone.utc)
LO_SQL, HI_SQL = "TIMESTAMPTZ '2026-03-10 00:00:00+00'", "TIMESTAMPTZ '2026-03-17 12:00:00+00'"
SESSION = "e0e2242b-585d-4c84-b62f-00000000014d"


def q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def rng(col: str) -> str:
    return f"{col} >= {LO_SQL} AND {col} <= {HI_SQL}"


def sql(body: str, *ctes: str) -> str:
    return with_ctes(FLAT_CTES, *ctes) + body


@pytest.mark.parametrize("user", ["svc-nightly-eval", "o'hara-0", "usr 0", "ADMIN-0", "nobody-here"])
def test_usage_by_model_for_a_user(spark, sf001, user):
    got = jobs.usage_by_model(spark, sf001, start=LO, end=HI, user=user)
    exp = duck(sf001, sql(
        "SELECT model, CAST(sum(total_tokens) AS BIGINT) AS total_tokens, CAST(sum(call_cost) AS DOUBLE) AS "
        f"total_cost_usd FROM llm_calls WHERE {rng('timestamp')} AND user_id = {q(user)} GROUP BY model "
        "ORDER BY total_tokens DESC NULLS LAST, model NULLS FIRST", LLM_CALLS_CTE))
    assert_same(got, exp, ordered=True)


def test_placeholders_select_everything(spark, sf001):
    a = jobs.llm_cost(spark, sf001, user="Select_User", session="--").first().cost_usd
    b = jobs.llm_cost(spark, sf001, user="", session="All").first().cost_usd
    c = jobs.llm_cost(spark, sf001).first().cost_usd
    assert a == b == c and c is not None


def test_session_figures_count_sessions_started_in_range(spark, sf001):
    got = jobs.overview_tiles(spark, sf001, start=LO, end=HI)
    exp = duck(sf001, sql(
        f"SELECT (SELECT CAST(count(DISTINCT session_id) AS BIGINT) FROM session_summary WHERE {rng('session_start')}) "
        "AS total_sessions, "
        f"(SELECT CAST(count(*) AS BIGINT) FROM user_intent WHERE {rng('timestamp')}) AS total_questions, "
        f"(SELECT CAST(sum(session_total_tokens) AS BIGINT) FROM session_summary WHERE {rng('session_start')}) "
        "AS tokens, "
        f"(SELECT CAST(sum(session_total_cost_usd) AS DOUBLE) FROM session_summary WHERE {rng('session_start')}) "
        "AS usd_cost", SESSION_SUMMARY_CTE, USER_INTENT_CTE))
    assert_same(got, exp)
    tiles = got.first()
    assert tiles.total_sessions == jobs.total_sessions(spark, sf001, start=LO, end=HI).first().total_sessions
    assert tiles.usd_cost == pytest.approx(jobs.total_cost(spark, sf001, start=LO, end=HI).first().usd_cost)


def test_diagnostics_tiles_match_their_sources(spark, sf001):
    kw = dict(start=LO, end=HI, user="svc-nightly-eval")
    got = jobs.diagnostics_tiles(spark, sf001, **kw).first()
    assert got.total_errors == jobs.total_errors(spark, sf001, **kw).first().total_errors
    assert got.max_ttft_ms == jobs.max_ttft(spark, sf001, **kw).first().max_ttft_ms
    assert got.cost_usd == pytest.approx(jobs.llm_cost(spark, sf001, **kw).first().cost_usd)
    assert got.success_rate == pytest.approx(jobs.success_rate(spark, sf001, **kw).first().success_rate)
    exp = duck(sf001, sql(
        "SELECT CAST(count(*) FILTER (WHERE errors_in_turn = 0) AS DOUBLE) / NULLIF(count(*), 0) AS success_rate "
        f"FROM turn_summary WHERE {rng('turn_start')} AND user_id = 'svc-nightly-eval'", TURN_SUMMARY_CTE))
    assert got.success_rate == pytest.approx(exp.success_rate[0])


def test_user_questions_for_user_and_session(spark, sf001):
    got = jobs.user_questions(spark, sf001, user="svc-nightly-eval", session=SESSION)
    exp = duck(sf001, sql(
        f"SELECT timestamp AS time, raw_user_prompt FROM user_intent WHERE user_id = 'svc-nightly-eval' AND "
        f"session_id = {q(SESSION)} ORDER BY time DESC NULLS LAST", USER_INTENT_CTE))
    assert_same(got, exp)


@pytest.mark.parametrize("tool", [None, "search_KB", "search_kb"])
def test_slowest_tools_scoped(spark, sf001, tool):
    got = jobs.slowest_tools(spark, sf001, start=LO, end=HI, tool=tool)
    cond = f" AND tool_name = {q(tool)}" if tool else ""
    exp = duck(sf001, sql(
        f"SELECT tool_name, avg(latency_ms) AS avg_latency FROM tool_usage WHERE {rng('timestamp')}{cond} "
        "GROUP BY tool_name ORDER BY avg_latency DESC NULLS LAST, tool_name LIMIT 10", TOOL_USAGE_CTE))
    assert_same(got, exp, ordered=True)


def test_agent_tool_distribution_scoped(spark, sf001):
    got = jobs.agent_tool_distribution(spark, sf001, user="svc-nightly-eval", agent="concierge")
    exp = duck(sf001, sql(
        "SELECT agent, tool_name, CAST(count(*) AS BIGINT) AS calls, avg(latency_ms) AS avg_ms FROM tool_usage "
        "WHERE user_id = 'svc-nightly-eval' AND agent = 'concierge' GROUP BY agent, tool_name "
        "ORDER BY calls DESC, agent NULLS FIRST, tool_name", TOOL_USAGE_CTE))
    assert_same(got, exp, ordered=True)


def test_handoffs_for_an_agent(spark, sf001):
    got = jobs.orchestrator_handoffs(spark, sf001, start=LO, agent="billing_agent")
    exp = duck(sf001, sql(
        "SELECT assigned_specialist, CAST(count(*) AS BIGINT) AS count FROM agent_routing WHERE "
        f"event_type = 'LLM_REQUEST' AND timestamp >= {LO_SQL} AND assigned_specialist = 'billing_agent' "
        "GROUP BY 1", AGENT_ROUTING_CTE))
    assert_same(got, exp)


def test_conversation_flow_gaps_start_inside_the_range(spark, sf001):
    got = jobs.conversation_flow(spark, sf001, session=SESSION, start=LO, end=HI)
    exp = duck(sf001, sql(
        "SELECT session_id, timestamp AS time, speaker, message, "
        "CAST((epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w)) // 1000 AS BIGINT) AS duration_ms "
        f"FROM session_transcript WHERE session_id = {q(SESSION)} AND {rng('timestamp')} "
        "WINDOW w AS (PARTITION BY session_id ORDER BY timestamp, CASE WHEN speaker = 'Human' THEN 0 ELSE 1 END, "
        "message NULLS FIRST)", SESSION_TRANSCRIPT_CTE))
    assert_same(got, exp)


def test_user_session_picker(spark, sf001):
    assert jobs.user_session_ids(spark, sf001, user="Select_User").count() == 0
    got = jobs.user_session_ids(spark, sf001, user="o'hara-0", start=LO)
    exp = duck(sf001, sql(
        f"SELECT session_id, max(timestamp) AS last_event FROM flat WHERE user_id = 'o''hara-0' AND "
        f"timestamp >= {LO_SQL} GROUP BY session_id ORDER BY last_event DESC NULLS LAST, session_id NULLS FIRST "
        "LIMIT 1000"))
    assert_same(got, exp, ordered=True)


def test_session_drilldown_selects_one_session(spark, sf001):
    got = jobs.session_duration(spark, sf001, session=SESSION)
    exp = duck(sf001, sql(
        f"SELECT session_id, user_id, session_duration_ms FROM session_summary WHERE session_id = {q(SESSION)}",
        SESSION_SUMMARY_CTE))
    assert_same(got, exp)


def test_reversed_range_selects_nothing(spark, sf001):
    assert jobs.total_questions(spark, sf001, start=HI, end=LO).first().total_questions == 0
    assert jobs.llm_cost(spark, sf001, start=HI, end=LO).first().cost_usd is None
    rows = jobs.latency_attribution(spark, sf001, start=HI, end=LO).collect()
    assert [r.metric for r in rows] == ["LLM Reasoning", "Tool Execution", "Agent Overhead"]
    assert all(r.avg_ms is None and r.p95_ms is None for r in rows)
