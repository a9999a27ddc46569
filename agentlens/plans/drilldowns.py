"""Per-session drill-downs.

Each report keeps a leading ``session_id`` and is partitioned by it, so with
no session selected it computes every session in one job, and with one
selected it gives that session's panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens.functions.scope import ALL, Scope
from agentlens.functions.prefix import minute_slice, previous
from agentlens.functions.timeutil import elapsed_ms


def _sessions(df: DataFrame, scope: Scope, time_col: str | None = None) -> DataFrame:
    cond = F.col("session_id").isNotNull() & scope.ids(session="session_id")
    if time_col is not None:
        cond = cond & scope.time(time_col)
    return df.filter(cond)


def conversation_flow(transcript: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Chat replay with the gap since the previous message of the same session.

    The range is applied first, so the first message in range has no gap.
    The previous message is found per (session, minute) slice, so a long
    session is not replayed by a single task.
    """
    rows = _sessions(transcript, scope, "timestamp")
    human_first = (F.col("speaker") != F.lit("Human")).asc()
    order = [F.col("timestamp").asc_nulls_first(), human_first, F.col("message").asc_nulls_first()]
    with_prev = previous(rows, ["session_id"], order, "timestamp", minute_slice(F.col("timestamp")), "_prev")
    return with_prev.select(
        "session_id", F.col("timestamp").alias("time"), "speaker", "message",
        elapsed_ms(F.col("_prev"), F.col("timestamp")).alias("duration_ms"),
    ).orderBy("session_id", F.col("time").asc_nulls_first(), (F.col("speaker") != F.lit("Human")).asc(),
              F.col("message").asc_nulls_first())


def session_performance_profile(turn_rows: DataFrame, scope: Scope = ALL) -> DataFrame:
    """LLM, tool and overhead time per turn, labelled by the turn id's last 8 characters."""
    inv = F.col("invocation_id")
    label = F.when(F.length(inv) > 8, F.substring(inv, -8, 8)).otherwise(inv)
    return (_sessions(turn_rows, scope)
            .select("session_id", label.alias("turn"), F.col("total_llm_latency_ms").alias("llm_ms"),
                    F.col("total_tool_latency_ms").alias("tool_ms"), F.col("turn_overhead_ms").alias("overhead_ms"))
            .orderBy("session_id", F.col("turn").asc_nulls_first()))


def session_duration(sessions: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Duration of each session and user, user thinking time included."""
    return _sessions(sessions, scope).select("session_id", "user_id", "session_duration_ms")


def session_llm_call_count(sessions: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Model requests of each session and user."""
    return _sessions(sessions, scope).select("session_id", "user_id", "total_llm_calls")


def session_tool_call_count(sessions: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Completed tool calls of each session and user."""
    return _sessions(sessions, scope).select(
        "session_id", "user_id", F.col("total_tools_executed").alias("total_tool_calls"))


def session_trace(chronology: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Each session's step-by-step trace in time order."""
    return (_sessions(chronology, scope, "time")
            .select("session_id", "time", "step_type", "actor", "duration_ms", "message", "technical_details",
                    "status", "error_message")
            .orderBy("session_id", F.col("time").asc_nulls_first()))


def prompt_audit(calls: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Every call of each session with prompt and answer, in time order."""
    return (_sessions(calls, scope, "timestamp")
            .select("session_id", "timestamp", "agent", "model", "invocation_id", "prompt_tokens",
                    "completion_tokens", "total_tokens", "calculated_usd_cost", "prompt", "response")
            .orderBy("session_id", F.col("timestamp").asc_nulls_first()))


def session_tokens(calls: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Billable tokens of each session's calls in range."""
    return (_sessions(calls, scope, "timestamp").groupBy("session_id")
            .agg(F.try_sum("total_tokens").alias("total_tokens")))


def context_inflation(calls: DataFrame, turn_rows: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Largest prompt and completion per turn: how the context grows over a session."""
    c = _sessions(calls, scope).filter(F.col("invocation_id").isNotNull()).select(
        "session_id", "invocation_id", "prompt_tokens", "completion_tokens")
    t = _sessions(turn_rows, scope).filter(F.col("invocation_id").isNotNull()).select(
        "session_id", "invocation_id", "turn_index")
    return (c.join(t, ["session_id", "invocation_id"], "inner")
            .groupBy("session_id", "turn_index")
            .agg(F.max("prompt_tokens").alias("context_tokens"),
                 F.max("completion_tokens").alias("response_tokens"),
                 F.max("invocation_id").alias("invocation_id"))
            .orderBy("session_id", "turn_index")
            .select("session_id", F.col("turn_index").cast("string").alias("turn"), "context_tokens",
                    "response_tokens", "invocation_id"))


# Reference SQL (DuckDB, raw tables), every session and the whole range.
def _sql(body: str, *ctes: str) -> str:
    from agentlens.functions.sqltext import FLAT_CTES, with_ctes
    return with_ctes(FLAT_CTES, *ctes) + body


def _ctes():
    from agentlens.operators.activity import SESSION_CHRONOLOGY_CTE, SESSION_TRANSCRIPT_CTE
    from agentlens.operators.llm_calls import LLM_CALLS_CTE
    from agentlens.operators.turns import SESSION_SUMMARY_CTE, TURN_SUMMARY_CTE
    return SESSION_SUMMARY_CTE, TURN_SUMMARY_CTE, LLM_CALLS_CTE, SESSION_TRANSCRIPT_CTE, SESSION_CHRONOLOGY_CTE


_SS, _TS, _LC, _ST, _SC = _ctes()

CONVERSATION_FLOW_SQL = _sql(
    "SELECT session_id, timestamp AS time, speaker, message, "
    "CAST((epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w)) // 1000 AS BIGINT) AS duration_ms "
    "FROM session_transcript WHERE session_id IS NOT NULL "
    "WINDOW w AS (PARTITION BY session_id ORDER BY timestamp ASC NULLS FIRST, "
    "CASE WHEN speaker = 'Human' THEN 0 ELSE 1 END, message ASC NULLS FIRST)", _ST)
SESSION_PERFORMANCE_PROFILE_SQL = _sql(
    "SELECT session_id, CASE WHEN length(invocation_id) > 8 THEN right(invocation_id, 8) ELSE invocation_id END "
    "AS turn, total_llm_latency_ms AS llm_ms, total_tool_latency_ms AS tool_ms, turn_overhead_ms AS overhead_ms "
    "FROM turn_summary WHERE session_id IS NOT NULL ORDER BY session_id, turn NULLS FIRST", _TS)
SESSION_DURATION_SQL = _sql(
    "SELECT session_id, user_id, session_duration_ms FROM session_summary WHERE session_id IS NOT NULL", _SS)
SESSION_LLM_CALL_COUNT_SQL = _sql(
    "SELECT session_id, user_id, total_llm_calls FROM session_summary WHERE session_id IS NOT NULL", _SS)
SESSION_TOOL_CALL_COUNT_SQL = _sql(
    "SELECT session_id, user_id, total_tools_executed AS total_tool_calls FROM session_summary "
    "WHERE session_id IS NOT NULL", _SS)
SESSION_TRACE_SQL = _sql(
    "SELECT session_id, time, step_type, actor, duration_ms, message, technical_details, status, error_message "
    "FROM session_chronology WHERE session_id IS NOT NULL ORDER BY session_id, time NULLS FIRST", _SC)
PROMPT_AUDIT_SQL = _sql(
    "SELECT session_id, timestamp, agent, model, invocation_id, prompt_tokens, completion_tokens, total_tokens, "
    "calculated_usd_cost, prompt, response FROM llm_calls WHERE session_id IS NOT NULL "
    "ORDER BY session_id, timestamp NULLS FIRST", _LC)
SESSION_TOKENS_SQL = _sql(
    "SELECT session_id, CAST(sum(total_tokens) AS BIGINT) AS total_tokens FROM llm_calls "
    "WHERE session_id IS NOT NULL GROUP BY session_id", _LC)
CONTEXT_INFLATION_SQL = _sql(
    "SELECT c.session_id, CAST(t.turn_index AS VARCHAR) AS turn, max(c.prompt_tokens) AS context_tokens, "
    "max(c.completion_tokens) AS response_tokens, max(c.invocation_id) AS invocation_id "
    "FROM llm_calls c JOIN turn_summary t ON c.session_id = t.session_id AND c.invocation_id = t.invocation_id "
    "GROUP BY c.session_id, t.turn_index ORDER BY c.session_id, t.turn_index", _LC, _TS)
