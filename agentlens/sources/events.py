"""The agent event log: its declared schema and the flattened form.

The log has eleven columns.  ``content``, ``attributes`` and ``latency_ms``
are JSON text whose shape depends on the event type and on the producer.
:func:`flatten` parses each JSON column once and exposes the fields every
report needs as typed columns; :func:`read_events` is its public projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agentlens.functions import json as J

LOG_COLUMNS = [
    "timestamp", "event_type", "agent", "session_id", "invocation_id", "user_id",
    "content", "attributes", "latency_ms", "status", "error_message",
]

LOG_SCHEMA = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("agent", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("invocation_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("attributes", T.StringType()),
    T.StructField("latency_ms", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
])

LATE_SCHEMA = T.StructType(LOG_SCHEMA.fields + [T.StructField("delivered_at", T.TimestampType())])

# The event types the reports interpret; other types still count towards
# session spans, error totals and row counts.
USER_MESSAGE = "USER_MESSAGE_RECEIVED"
AGENT_STARTING = "AGENT_STARTING"
LLM_REQUEST = "LLM_REQUEST"
LLM_RESPONSE = "LLM_RESPONSE"
TOOL_STARTING = "TOOL_STARTING"
TOOL_COMPLETED = "TOOL_COMPLETED"
AGENT_COMPLETED = "AGENT_COMPLETED"
KNOWN_TYPES = [USER_MESSAGE, AGENT_STARTING, LLM_REQUEST, LLM_RESPONSE, TOOL_STARTING, TOOL_COMPLETED,
               AGENT_COMPLETED]
ERROR_STATUS = "ERROR"

ENVELOPE = ["timestamp", "event_type", "agent", "session_id", "invocation_id", "user_id", "status",
            "error_message"]

# Keys holding tool arguments on starts and tool results on completions, in
# the order producers are tried.
TOOL_ARG_PATHS = ["$.args", "$.arguments", "$.parameters", "$.input"]
TOOL_RESULT_PATHS = ["$.result", "$.response", "$.output"]

PUBLIC_FIELDS = ENVELOPE + [
    "model_version", "prompt_tokens", "completion_tokens", "total_tokens", "total_ms", "ttft_ms",
    "tool_name", "root_agent_name", "user_timezone",
]


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read stored log files by column name with the declared schema."""
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def read_late(spark: SparkSession, path: str) -> DataFrame:
    """Read a late delivery by column name with its declared schema."""
    return spark.read.schema(LATE_SCHEMA).parquet(path)


def row_digest() -> "F.Column":
    """SHA-256 of a whole log row: equal for exact repeats only, NULLs counting as equal."""
    values = [F.unix_micros(c).alias(c) if c == "timestamp" else F.col(c) for c in LOG_COLUMNS]
    return F.sha2(F.to_json(F.struct(*values)), 256)


def flatten(log: DataFrame) -> DataFrame:
    """Envelope columns plus typed fields; keeps the parsed ``content`` as ``cv``.

    Each JSON column is parsed in its own projection so the parse is shared by
    every field read from it.  Columns that a report does not use are pruned
    by the optimizer, so cost reports never parse ``content``.
    """
    J.accept_repeated_keys(log.sparkSession)
    payloads = {"content": "cv", "attributes": "av", "latency_ms": "lv"}
    pairs = log.select(*ENVELOPE, *payloads, *[J.enclose(text).alias(f"_{text}") for text in payloads])
    parsed = pairs.select(
        *ENVELOPE,
        F.col("content").alias("content_text"),
        *[J.enclosed(F.col(f"_{text}"), text).alias(value) for text, value in payloads.items()],
    )
    av, lv, cv = F.col("av"), F.col("lv"), F.col("cv")
    return parsed.select(
        *ENVELOPE,
        J.scalar(av, "$.model_version").alias("model_version"),
        J.integer(av, "$.usage_metadata.prompt_token_count").alias("prompt_tokens"),
        J.integer(av, "$.usage_metadata.candidates_token_count").alias("completion_tokens"),
        J.integer(av, "$.usage_metadata.total_token_count").alias("total_tokens"),
        J.integer(lv, "$.total_ms").alias("total_ms"),
        J.integer(lv, "$.time_to_first_token_ms").alias("ttft_ms"),
        J.scalar(cv, "$.tool").alias("tool_name"),
        J.scalar(av, "$.root_agent_name").alias("root_agent_name"),
        J.scalar(av, '$.session_metadata.state.state["user:timezone"]').alias("user_timezone"),
        cv,
        "content_text",
    )


def read_events(log: DataFrame) -> DataFrame:
    """One typed row per log row, repeats kept (the flattened log)."""
    return flatten(log).select(*PUBLIC_FIELDS)


def response_message(cv) -> "F.Column":
    """Text of a model answer: ``response.text``, ``response`` or ``text``."""
    return F.coalesce(J.scalar(cv, "$.response.text"), J.scalar(cv, "$.response"), J.scalar(cv, "$.text"))


def human_message(cv) -> "F.Column":
    """Text of a user message: ``text``, else ``text_summary``."""
    return F.coalesce(J.scalar(cv, "$.text"), J.scalar(cv, "$.text_summary"))


# Reference SQL (DuckDB, raw tables) for read_events.
def _read_events_sql() -> str:
    from agentlens.functions.sqltext import FLAT_CTES, with_ctes
    return with_ctes(FLAT_CTES) + """SELECT timestamp, event_type, agent, session_id, invocation_id, user_id, status,
  error_message, model_version, prompt_tokens, completion_tokens, total_tokens, total_ms, ttft_ms, tool_name,
  root_agent_name, user_timezone FROM flat"""


READ_EVENTS_SQL = _read_events_sql()
