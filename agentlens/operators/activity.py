"""Row-level views of the log: routing, user intent, transcript and chronology."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens.functions import json as J
from agentlens.functions.sqltext import FLAT_CTES, HUMAN_TEXT, RESPONSE_TEXT, first_jtext, scalar, with_ctes
from agentlens.sources.events import (
    AGENT_COMPLETED, AGENT_STARTING, KNOWN_TYPES, LLM_REQUEST, LLM_RESPONSE, TOOL_ARG_PATHS, TOOL_COMPLETED,
    TOOL_RESULT_PATHS, TOOL_STARTING, USER_MESSAGE, human_message, response_message,
)

# Display labels of the trace, one per known event type.
STEP_LABELS = {
    USER_MESSAGE: "human_input",
    AGENT_STARTING: "agent_start",
    LLM_REQUEST: "llm_request",
    LLM_RESPONSE: "llm_response",
    TOOL_STARTING: "tool_start",
    TOOL_COMPLETED: "tool_result",
    AGENT_COMPLETED: "agent_done",
}


def agent_routing(flat: DataFrame) -> DataFrame:
    """Each model request and agent completion with the root orchestrator and the handling agent."""
    return flat.filter(F.col("event_type").isin(LLM_REQUEST, AGENT_COMPLETED)).select(
        "timestamp", "session_id", "user_id", "invocation_id",
        F.col("root_agent_name").alias("orchestrator"),
        F.col("agent").alias("assigned_specialist"),
        "event_type",
    )


def user_intent(flat: DataFrame) -> DataFrame:
    """Every user message with its short summary and the user's time zone."""
    return flat.filter(F.col("event_type") == F.lit(USER_MESSAGE)).select(
        "timestamp", "session_id", "user_id",
        J.scalar(F.col("cv"), "$.text_summary").alias("raw_user_prompt"),
        "user_timezone",
    )


def session_transcript(flat: DataFrame) -> DataFrame:
    """Every user message plus the final model response of each turn.

    The final response of a (session_id, invocation_id) group is the latest
    one (a NULL time only when all are NULL), ties to the greatest message.
    It is picked with a partial aggregation, so only one candidate per turn
    and map task is shuffled.
    """
    cv = F.col("cv")
    human = flat.filter(F.col("event_type") == F.lit(USER_MESSAGE)).select(
        "timestamp", "session_id", "user_id", F.lit("Human").alias("speaker"), human_message(cv).alias("message"))
    msg = response_message(cv)
    pick = F.struct(
        F.col("timestamp").isNotNull().alias("k1"), F.col("timestamp").alias("ts"),
        msg.isNotNull().alias("k2"), msg.alias("message"), F.col("user_id").alias("user_id"))
    agent = (flat.filter(F.col("event_type") == F.lit(LLM_RESPONSE))
             .groupBy("session_id", "invocation_id").agg(F.max(pick).alias("pick"))
             .select(F.col("pick.ts").alias("timestamp"), "session_id", F.col("pick.user_id").alias("user_id"),
                     F.lit("Agent").alias("speaker"), F.col("pick.message").alias("message")))
    return human.unionByName(agent)


def session_chronology(flat: DataFrame, labels: dict[str, str] | None = None) -> DataFrame:
    """Step-by-step trace of every event of the known types."""
    labels = labels or STEP_LABELS
    cv = F.col("cv")
    et = F.col("event_type")
    step = F.lit(None).cast("string")
    for event_type in reversed(KNOWN_TYPES):
        step = F.when(et == F.lit(event_type), F.lit(labels[event_type])).otherwise(step)
    actor = F.coalesce(F.col("tool_name"), F.col("agent"), F.col("root_agent_name"), F.lit("System"))
    whole = J.whole_json(cv)
    root, agent = F.col("root_agent_name"), F.col("agent")
    sub_agent = root.isNotNull() & agent.isNotNull() & (agent != root) & (actor != root)
    message = (F.when(et == F.lit(USER_MESSAGE), human_message(cv))
               .when(et.isin(LLM_RESPONSE, AGENT_COMPLETED), response_message(cv)))
    details = (F.when(et == F.lit(LLM_REQUEST), F.concat(F.lit("Inference started ("), actor, F.lit(")")))
               .when(et == F.lit(TOOL_STARTING), F.coalesce(J.first_json(cv, TOOL_ARG_PATHS), whole))
               .when(et == F.lit(TOOL_COMPLETED), F.coalesce(J.first_json(cv, TOOL_RESULT_PATHS), whole))
               .when(et.isin(LLM_RESPONSE, AGENT_COMPLETED) & sub_agent, whole))
    return flat.filter(et.isin(*KNOWN_TYPES)).select(
        F.col("timestamp").alias("time"), "session_id", "user_id", "invocation_id", "event_type",
        step.alias("step_type"), actor.alias("actor"),
        F.coalesce(F.col("total_ms"), F.lit(0).cast("long")).alias("duration_ms"),
        "status", "error_message", message.alias("message"), details.alias("technical_details"),
        F.coalesce(whole, F.lit("(No data)")).alias("_full_details"),
    )


# Reference SQL (DuckDB, raw tables).
AGENT_ROUTING_CTE = """
agent_routing AS (
  SELECT timestamp, session_id, user_id, invocation_id, root_agent_name AS orchestrator,
    agent AS assigned_specialist, event_type
  FROM flat WHERE event_type IN ('LLM_REQUEST', 'AGENT_COMPLETED')
)
"""

USER_INTENT_CTE = f"""
user_intent AS (
  SELECT timestamp, session_id, user_id, {scalar('cj', '$.text_summary')} AS raw_user_prompt, user_timezone
  FROM flat WHERE event_type = 'USER_MESSAGE_RECEIVED'
)
"""

SESSION_TRANSCRIPT_CTE = f"""
st_agent AS (
  SELECT timestamp, session_id, user_id, message, row_number() OVER (PARTITION BY session_id, invocation_id
    ORDER BY timestamp DESC NULLS LAST, message DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
  FROM (SELECT *, {RESPONSE_TEXT} AS message FROM flat WHERE event_type = 'LLM_RESPONSE')
),
session_transcript AS (
  SELECT timestamp, session_id, user_id, 'Human' AS speaker, {HUMAN_TEXT} AS message
  FROM flat WHERE event_type = 'USER_MESSAGE_RECEIVED'
  UNION ALL
  SELECT timestamp, session_id, user_id, 'Agent' AS speaker, message FROM st_agent WHERE rn = 1
)
"""

_ACTOR = "COALESCE(tool_name, agent, root_agent_name, 'System')"
SESSION_CHRONOLOGY_CTE = f"""
session_chronology AS (
  SELECT timestamp AS time, session_id, user_id, invocation_id, event_type,
    CASE event_type WHEN 'USER_MESSAGE_RECEIVED' THEN 'human_input' WHEN 'AGENT_STARTING' THEN 'agent_start'
      WHEN 'LLM_REQUEST' THEN 'llm_request' WHEN 'LLM_RESPONSE' THEN 'llm_response'
      WHEN 'TOOL_STARTING' THEN 'tool_start' WHEN 'TOOL_COMPLETED' THEN 'tool_result'
      WHEN 'AGENT_COMPLETED' THEN 'agent_done' END AS step_type,
    {_ACTOR} AS actor,
    COALESCE(total_ms, 0) AS duration_ms, status, error_message,
    CASE WHEN event_type = 'USER_MESSAGE_RECEIVED' THEN {HUMAN_TEXT}
         WHEN event_type IN ('LLM_RESPONSE', 'AGENT_COMPLETED') THEN {RESPONSE_TEXT} END AS message,
    CASE WHEN event_type = 'LLM_REQUEST' THEN 'Inference started (' || {_ACTOR} || ')'
         WHEN event_type = 'TOOL_STARTING'
           THEN COALESCE({first_jtext('cj', ['$.args', '$.arguments', '$.parameters', '$.input'])}, CAST(cj AS VARCHAR))
         WHEN event_type = 'TOOL_COMPLETED'
           THEN COALESCE({first_jtext('cj', ['$.result', '$.response', '$.output'])}, CAST(cj AS VARCHAR))
         WHEN event_type IN ('LLM_RESPONSE', 'AGENT_COMPLETED') AND root_agent_name IS NOT NULL
           AND agent IS NOT NULL AND agent <> root_agent_name AND {_ACTOR} <> root_agent_name
           THEN CAST(cj AS VARCHAR) END AS technical_details,
    COALESCE(CAST(cj AS VARCHAR), '(No data)') AS _full_details
  FROM flat
  WHERE event_type IN ('USER_MESSAGE_RECEIVED', 'AGENT_STARTING', 'LLM_REQUEST', 'LLM_RESPONSE',
    'TOOL_STARTING', 'TOOL_COMPLETED', 'AGENT_COMPLETED')
)
"""

AGENT_ROUTING_SQL = with_ctes(FLAT_CTES, AGENT_ROUTING_CTE) + "SELECT * FROM agent_routing"
USER_INTENT_SQL = with_ctes(FLAT_CTES, USER_INTENT_CTE) + "SELECT * FROM user_intent"
SESSION_TRANSCRIPT_SQL = with_ctes(FLAT_CTES, SESSION_TRANSCRIPT_CTE) + "SELECT * FROM session_transcript"
SESSION_CHRONOLOGY_SQL = with_ctes(FLAT_CTES, SESSION_CHRONOLOGY_CTE) + "SELECT * FROM session_chronology"
