"""Log validation: how many rows fail each data check.

Run before derived tables are refreshed, so reports are only trusted on a
log whose problems are known.  All nine checks come from one aggregation:
rows are grouped by their eleven values (which also finds exact repeats,
after a partial aggregation that collapses repeats within each map task)
and the per-check counts are summed over the groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens.functions import json as J
from agentlens.sources.events import KNOWN_TYPES, LLM_RESPONSE, LOG_COLUMNS

CHECKS = [
    "null_timestamp", "null_session_id", "null_invocation_id", "unknown_event_type", "bad_content",
    "bad_attributes", "bad_latency", "bad_token_count", "repeated_rows",
]

_TOKEN_PATHS = ["$.usage_metadata.prompt_token_count", "$.usage_metadata.candidates_token_count",
                "$.usage_metadata.total_token_count"]


def _bad_json(col: str) -> F.Column:
    return F.col(col).isNotNull() & J.parse(col).isNull()


def _bad_count(av: F.Column, path: str) -> F.Column:
    sub = F.try_variant_get(av, path, "variant")
    present = sub.isNotNull() & ~F.is_variant_null(sub)
    return present & J.integer(av, path).isNull()


def _any_bad_count(av: F.Column) -> F.Column:
    out = F.lit(False)
    for path in _TOKEN_PATHS:
        out = out | F.coalesce(_bad_count(av, path), F.lit(False))
    return out


def log_quality_report(log: DataFrame) -> DataFrame:
    """One row per data check with the number of log rows failing it."""
    J.accept_repeated_keys(log.sparkSession)
    groups = log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    av = J.parse("attributes")
    flags = {
        "null_timestamp": F.col("timestamp").isNull(),
        "null_session_id": F.col("session_id").isNull(),
        "null_invocation_id": F.col("invocation_id").isNull(),
        "unknown_event_type": F.col("event_type").isNull() | ~F.col("event_type").isin(*KNOWN_TYPES),
        "bad_content": _bad_json("content"),
        "bad_attributes": _bad_json("attributes"),
        "bad_latency": _bad_json("latency_ms"),
        "bad_token_count": (F.col("event_type") == F.lit(LLM_RESPONSE)) & _any_bad_count(av),
    }
    sums = [F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long").alias(name)
            for name, cond in flags.items()]
    sums.append(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("repeated_rows"))
    totals = groups.agg(*sums)
    pairs = ", ".join(f"'{c}', `{c}`" for c in CHECKS)
    return totals.select(F.expr(f"stack({len(CHECKS)}, {pairs}) as (check, rows)"))


def multi_user_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions carrying more than one user (a NULL user counts as one).

    Session-based token and cost totals count such a session once per user.
    """
    return (sessions.filter(F.col("session_id").isNotNull()).groupBy("session_id")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.min("user_id").alias("first_user"), F.max("user_id").alias("last_user"),
                 F.count_if(F.col("user_id").isNull()).alias("null_user_rows"),
                 F.min("session_start").alias("session_start"))
            .filter(F.col("users") > 1)
            .orderBy(F.col("users").desc(), "session_id"))


# Reference SQL (DuckDB, raw tables).
def _quality_sql() -> str:
    from agentlens.functions.sqltext import integer
    tok = ["$.usage_metadata.prompt_token_count", "$.usage_metadata.candidates_token_count",
           "$.usage_metadata.total_token_count"]
    bad_tok = " OR ".join(
        f"(json_type(aj, '{p}') IS NOT NULL AND json_type(aj, '{p}') <> 'NULL' AND {integer('aj', p)} IS NULL)"
        for p in tok)
    return f"""
WITH src AS (SELECT *, CASE WHEN json_valid(attributes) THEN CAST(attributes AS JSON) END AS aj FROM agent_events),
c AS (SELECT
  count(*) FILTER (WHERE timestamp IS NULL) AS null_timestamp,
  count(*) FILTER (WHERE session_id IS NULL) AS null_session_id,
  count(*) FILTER (WHERE invocation_id IS NULL) AS null_invocation_id,
  count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('USER_MESSAGE_RECEIVED', 'AGENT_STARTING',
    'LLM_REQUEST', 'LLM_RESPONSE', 'TOOL_STARTING', 'TOOL_COMPLETED', 'AGENT_COMPLETED')) AS unknown_event_type,
  count(*) FILTER (WHERE content IS NOT NULL AND NOT json_valid(content)) AS bad_content,
  count(*) FILTER (WHERE attributes IS NOT NULL AND NOT json_valid(attributes)) AS bad_attributes,
  count(*) FILTER (WHERE latency_ms IS NOT NULL AND NOT json_valid(latency_ms)) AS bad_latency,
  count(*) FILTER (WHERE event_type = 'LLM_RESPONSE' AND ({bad_tok})) AS bad_token_count,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM agent_events)) AS repeated_rows
FROM src)
SELECT "check", CAST("rows" AS BIGINT) AS "rows" FROM (UNPIVOT c ON COLUMNS(*) INTO NAME "check" VALUE "rows")"""


LOG_QUALITY_REPORT_SQL = _quality_sql()


def _multi_user_sql() -> str:
    from agentlens.functions.sqltext import FLAT_CTES, with_ctes
    from agentlens.operators.turns import SESSION_SUMMARY_CTE
    return with_ctes(FLAT_CTES, SESSION_SUMMARY_CTE) + (
        "SELECT session_id, CAST(count(*) AS BIGINT) AS users, min(user_id) AS first_user, max(user_id) AS last_user, "
        "CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS null_user_rows, "
        "min(session_start) AS session_start FROM session_summary WHERE session_id IS NOT NULL "
        "GROUP BY session_id HAVING count(*) > 1 ORDER BY users DESC, session_id")


MULTI_USER_SESSIONS_SQL = _multi_user_sql()
