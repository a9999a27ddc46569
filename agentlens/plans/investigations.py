"""Reports for finding out what went wrong, and who handed over to whom.

They read raw events rather than the derived tables, because they need what
those leave out: errors of any event type, tool calls that never completed,
and the order of the agents within a turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens.functions import json as J
from agentlens.functions.prefix import minute_slice, previous
from agentlens.functions.sqltext import FLAT_CTES, scalar, with_ctes
from agentlens.sources.events import (
    ERROR_STATUS, LLM_REQUEST, LLM_RESPONSE, TOOL_COMPLETED, TOOL_STARTING, row_digest,
)

TURN = ["session_id", "invocation_id"]


def first_failures(flat: DataFrame) -> DataFrame:
    """Per turn with errors: their number, the first one, and whether the model answered after it.

    One aggregation finds all three, so only one row per turn and map task is
    shuffled.  Errors without a time come after all others.
    """
    is_error = F.col("status") == F.lit(ERROR_STATUS)
    is_answer = (F.col("event_type") == F.lit(LLM_RESPONSE)) & ~F.coalesce(is_error, F.lit(False))
    described = ["timestamp", "event_type", "agent", "tool_name", "error_message"]
    # Each value follows a flag that sorts NULL last.
    order = F.struct(*[c for name in described for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))])
    turns = (flat.filter((is_error | is_answer) & F.col("session_id").isNotNull() & F.col("invocation_id").isNotNull())
             .groupBy(*TURN)
             .agg(F.count_if(is_error).alias("errors"), F.min(F.when(is_error, order)).alias("first"),
                  F.max(F.when(is_answer, F.col("timestamp"))).alias("last_answer"))
             .filter(F.col("errors") > 0))
    return turns.select(
        *TURN, "errors", F.col("first.timestamp").alias("failed_at"), *[f"first.{c}" for c in described[1:]],
        F.coalesce(F.col("last_answer") > F.col("first.timestamp"), F.lit(False)).alias("answered"))


def unfinished_tool_calls(log: DataFrame, late: DataFrame) -> DataFrame:
    """Tools that a turn started more often than it completed, counting each distinct event of both deliveries once."""
    J.accept_repeated_keys(log.sparkSession)
    events = log.unionByName(late.select(*log.columns)).filter(
        F.col("event_type").isin(TOOL_STARTING, TOOL_COMPLETED) & F.col("invocation_id").isNotNull())
    started = F.col("event_type") == F.lit(TOOL_STARTING)
    once = (events.select("invocation_id", J.scalar(J.parse("content"), "$.tool").alias("tool_name"), "session_id",
                          "timestamp", "event_type", row_digest().alias("event"))
            .filter(F.col("tool_name").isNotNull()).distinct())
    return (once.groupBy("invocation_id", "tool_name")
            .agg(F.min(F.when(started, F.col("session_id"))).alias("session_id"),
                 F.count_if(started).alias("starts"), F.count_if(~started).alias("completions"),
                 F.max(F.when(started, F.col("timestamp"))).alias("last_start"))
            .filter(F.col("starts") > F.col("completions"))
            .select("invocation_id", "tool_name", "session_id", "starts", "completions",
                    (F.col("starts") - F.col("completions")).alias("unfinished"), "last_start"))


def agent_delegations(log: DataFrame) -> DataFrame:
    """How often one agent's model request directly follows another agent's within a turn."""
    at = F.struct("timestamp", "agent")
    requests = (log.filter((F.col("event_type") == F.lit(LLM_REQUEST)) & F.col("session_id").isNotNull()
                           & F.col("invocation_id").isNotNull() & F.col("agent").isNotNull()
                           & F.col("timestamp").isNotNull())
                .select(*TURN, "timestamp", at.alias("at")).distinct())
    steps = previous(requests, TURN, [F.col("at").asc()], "at", minute_slice(F.col("timestamp")), "before")
    return (steps.select(*TURN, F.col("before.agent").alias("from_agent"), F.col("at.agent").alias("to_agent"))
            .filter(F.col("from_agent") != F.col("to_agent"))
            .groupBy("from_agent", "to_agent", *TURN).agg(F.count(F.lit(1)).alias("n"))
            .groupBy("from_agent", "to_agent")
            .agg(F.sum("n").alias("handovers"), F.count(F.lit(1)).alias("turns")))


# Reference SQL (DuckDB, raw tables).
FIRST_FAILURES_SQL = with_ctes(FLAT_CTES, """
e AS (SELECT *, row_number() OVER (PARTITION BY session_id, invocation_id ORDER BY timestamp NULLS LAST,
        event_type NULLS LAST, agent NULLS LAST, tool_name NULLS LAST, error_message NULLS LAST) AS k,
        count(*) OVER (PARTITION BY session_id, invocation_id) AS errors
      FROM flat WHERE status = 'ERROR' AND session_id IS NOT NULL AND invocation_id IS NOT NULL)""") + """
SELECT session_id, invocation_id, errors, timestamp AS failed_at, event_type, agent, tool_name, error_message,
  EXISTS (SELECT 1 FROM flat a WHERE a.session_id = e.session_id AND a.invocation_id = e.invocation_id
    AND a.event_type = 'LLM_RESPONSE' AND a.status IS DISTINCT FROM 'ERROR' AND a.timestamp > e.timestamp) AS answered
FROM e WHERE k = 1"""

UNFINISHED_TOOL_CALLS_SQL = f"""
WITH merged AS (SELECT * FROM agent_events UNION SELECT * EXCLUDE (delivered_at) FROM late_agent_events),
t AS (SELECT *, {scalar('cj', '$.tool')} AS tool_name FROM (
  SELECT *, CASE WHEN json_valid(content) THEN CAST(content AS JSON) END AS cj FROM merged))
SELECT invocation_id, tool_name, min(session_id) FILTER (WHERE event_type = 'TOOL_STARTING') AS session_id,
  count(*) FILTER (WHERE event_type = 'TOOL_STARTING') AS starts,
  count(*) FILTER (WHERE event_type = 'TOOL_COMPLETED') AS completions, starts - completions AS unfinished,
  max(timestamp) FILTER (WHERE event_type = 'TOOL_STARTING') AS last_start
FROM t WHERE invocation_id IS NOT NULL AND tool_name IS NOT NULL GROUP BY ALL HAVING starts > completions"""

AGENT_DELEGATIONS_SQL = """
WITH r AS (SELECT session_id, invocation_id, agent AS to_agent,
    lag(agent) OVER (PARTITION BY session_id, invocation_id ORDER BY timestamp, agent) AS from_agent
  FROM agent_events WHERE event_type = 'LLM_REQUEST' AND session_id IS NOT NULL AND invocation_id IS NOT NULL
    AND agent IS NOT NULL AND timestamp IS NOT NULL)
SELECT from_agent, to_agent, count(*) AS handovers, count(DISTINCT (session_id, invocation_id)) AS turns
FROM r WHERE from_agent <> to_agent GROUP BY ALL"""
