"""Picker lists: the values a dashboard selection can take."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens.functions.scope import ALL, Scope
from agentlens.operators import tools

PICKER_LIMIT = 1000


def recent_users(sessions: DataFrame, scope: Scope = ALL, n: int = PICKER_LIMIT) -> DataFrame:
    """Up to ``n`` users by their latest session start."""
    return (sessions.filter(F.col("user_id").isNotNull() & scope.time("session_start"))
            .groupBy("user_id").agg(F.max("session_start").alias("last_session_start"))
            .orderBy(F.col("last_session_start").desc_nulls_last(), F.col("user_id").asc())
            .limit(n))


def recent_session_ids(flat: DataFrame, scope: Scope = ALL, n: int = PICKER_LIMIT) -> DataFrame:
    """Up to ``n`` sessions by their latest event, optionally for one user."""
    return (flat.filter(scope.where("timestamp", user="user_id"))
            .groupBy("session_id").agg(F.max("timestamp").alias("last_event"))
            .orderBy(F.col("last_event").desc_nulls_last(), F.col("session_id").asc_nulls_first())
            .limit(n))


def user_session_ids(flat: DataFrame, scope: Scope = ALL, n: int = PICKER_LIMIT) -> DataFrame:
    """A chosen user's sessions; no rows until a user is chosen."""
    if scope.user is None:
        flat = flat.filter(F.lit(False))
    return recent_session_ids(flat, Scope(start=scope.start, end=scope.end, user=scope.user), n)


def tool_names(flat: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Tools with at least one start/completion pair in scope."""
    t = tools.pair_totals(flat, Scope(start=scope.start, end=scope.end, user=scope.user, session=scope.session),
                          by_agent=False)
    return t.select("tool_name").distinct().orderBy("tool_name")


def agent_names(call_costs: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Agents that produced responses in scope, NULL first."""
    return (call_costs.filter(scope.where("timestamp", user="user_id", session="session_id"))
            .select("agent").distinct().orderBy(F.col("agent").asc_nulls_first()))


# Reference SQL (DuckDB, raw tables), whole range and no selection.
def _sql(body: str, *ctes: str) -> str:
    from agentlens.functions.sqltext import FLAT_CTES, with_ctes
    return with_ctes(FLAT_CTES, *ctes) + body


def _ctes():
    from agentlens.operators.llm_calls import LLM_CALLS_CTE
    from agentlens.operators.tools import TOOL_USAGE_CTE
    from agentlens.operators.turns import SESSION_SUMMARY_CTE
    return SESSION_SUMMARY_CTE, LLM_CALLS_CTE, TOOL_USAGE_CTE


_SS, _LC, _TU = _ctes()

RECENT_USERS_SQL = _sql(
    "SELECT user_id, max(session_start) AS last_session_start FROM session_summary WHERE user_id IS NOT NULL "
    "GROUP BY user_id ORDER BY last_session_start DESC NULLS LAST, user_id LIMIT 1000", _SS)
RECENT_SESSION_IDS_SQL = _sql(
    "SELECT session_id, max(timestamp) AS last_event FROM flat GROUP BY session_id "
    "ORDER BY last_event DESC NULLS LAST, session_id ASC NULLS FIRST LIMIT 1000")
USER_SESSION_IDS_SQL = _sql(
    "SELECT session_id, max(timestamp) AS last_event FROM flat WHERE false GROUP BY session_id")
TOOL_NAMES_SQL = _sql("SELECT DISTINCT tool_name FROM tool_usage ORDER BY tool_name", _TU)
AGENT_NAMES_SQL = _sql("SELECT DISTINCT agent FROM llm_calls ORDER BY agent NULLS FIRST", _LC)
