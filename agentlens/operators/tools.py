"""Tool calls: a start paired with a completion of the same tool in the same turn.

:func:`tool_usage` lists pairs.  With ``pairing="all"`` every start pairs with
every completion of its (invocation_id, tool_name) group, so a tool called
twice gives four rows; ``pairing="ordinal"`` pairs the nth start with the nth
completion only.

Aggregate reports over all pairings never build the pairs: for each group
they multiply the number of (filtered) starts by the completion totals, see
:func:`pair_totals`.  That keeps their cost linear in the log even when one
tool is repeated many times in one turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens.functions import json as J
from agentlens.functions.sqltext import FLAT_CTES, first_jtext, with_ctes
from agentlens.functions.prefix import minute_slice, position
from agentlens.functions.scope import Scope
from agentlens.sources.events import TOOL_ARG_PATHS, TOOL_COMPLETED, TOOL_RESULT_PATHS, TOOL_STARTING

GROUP = ["invocation_id", "tool_name"]
TOOL_COLUMNS = [
    "timestamp", "session_id", "invocation_id", "user_id", "agent", "tool_name", "status", "error_message",
    "latency_ms", "input_args", "output_result",
]


def _grouped(flat: DataFrame, event_type: str) -> DataFrame:
    return flat.filter((F.col("event_type") == F.lit(event_type))
                       & F.col("invocation_id").isNotNull() & F.col("tool_name").isNotNull())


def tool_starts(flat: DataFrame) -> DataFrame:
    """Tool starts with a turn and tool name, with their arguments."""
    return _grouped(flat, TOOL_STARTING).select(
        "timestamp", "session_id", "invocation_id", "user_id", "agent", "tool_name",
        J.first_json(F.col("cv"), TOOL_ARG_PATHS).alias("input_args"),
        F.col("content_text"),
    )


def tool_completions(flat: DataFrame) -> DataFrame:
    """Tool completions with a turn and tool name, with their results."""
    return _grouped(flat, TOOL_COMPLETED).select(
        "timestamp", "session_id", "user_id", "agent", "invocation_id", "tool_name", "status", "error_message",
        F.col("total_ms").alias("latency_ms"),
        J.first_json(F.col("cv"), TOOL_RESULT_PATHS).alias("output_result"),
        F.col("content_text"),
    )


def _numbered(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """Number rows 1, 2, ... within (invocation_id, tool_name), NULLs first.

    Numbering runs per (group, minute of the first order column), so one
    tool repeated very often in one turn is still numbered by many tasks.
    """
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    return position(df, GROUP, order, minute_slice(F.col(order_cols[0])), "n")


def tool_usage(flat: DataFrame, pairing: str = "all") -> DataFrame:
    """Pairs of a tool start and a completion of the same tool in the same turn.

    Ids, agent and arguments come from the start; time, status, error,
    latency and result from the completion.  Unmatched events give no row.
    """
    if pairing not in ("all", "ordinal"):
        raise ValueError("pairing must be 'all' or 'ordinal'")
    starts = tool_starts(flat)
    ends = tool_completions(flat).select(
        F.col("timestamp").alias("end_ts"), "invocation_id", "tool_name", "status", "error_message",
        "latency_ms", "output_result", "content_text",
        F.col("session_id").alias("end_session"), F.col("user_id").alias("end_user"),
        F.col("agent").alias("end_agent"))
    keys = list(GROUP)
    if pairing == "ordinal":
        # Ties by payload text, then by the other columns; exact repeats are
        # distinct events and each takes its own number.
        starts = _numbered(starts, ["timestamp", "content_text", "session_id", "user_id", "agent", "input_args"])
        ends = _numbered(ends, ["end_ts", "content_text", "end_session", "end_user", "end_agent", "status",
                                "error_message", "latency_ms", "output_result"])
        keys.append("n")
    s = starts.select(*keys, "session_id", "user_id", "agent", "input_args")
    e = ends.select(*keys, "end_ts", "status", "error_message", "latency_ms", "output_result")
    return s.join(e, keys, "inner").select(
        F.col("end_ts").alias("timestamp"), "session_id", "invocation_id", "user_id", "agent", "tool_name",
        "status", "error_message", "latency_ms", "input_args", "output_result",
    )


def pair_totals(flat: DataFrame, scope: Scope, by_agent: bool) -> DataFrame:
    """Per (invocation, tool[, agent]): pair count and latency totals over all pairings.

    Starts are filtered by the user, session, tool and agent selections and
    completions by the time range (a pair's time is its completion's).  A
    group of ``s`` starts and ``c`` completions contributes ``s * c`` pairs.
    """
    start_keys = GROUP + (["agent"] if by_agent else [])
    starts = (_grouped(flat, TOOL_STARTING)
              .filter(scope.ids(user="user_id", session="session_id", tool="tool_name", agent="agent"))
              .groupBy(*start_keys).agg(F.count(F.lit(1)).alias("starts")))
    ends = (_grouped(flat, TOOL_COMPLETED)
            .filter(scope.time("timestamp") & scope.ids(tool="tool_name"))
            .groupBy(*GROUP).agg(F.count(F.lit(1)).alias("ends"),
                                 F.count("total_ms").alias("lat_n"),
                                 F.sum(F.col("total_ms").cast("decimal(20,0)")).alias("lat_sum")))
    return starts.join(ends, GROUP, "inner").select(
        *start_keys,
        (F.col("starts") * F.col("ends")).alias("pairs"),
        (F.col("starts") * F.col("lat_n")).alias("lat_n"),
        (F.col("starts") * F.col("lat_sum")).alias("lat_sum"),
    )


# Reference SQL (DuckDB, raw tables).
_STARTS = f"""SELECT timestamp, session_id, invocation_id, user_id, agent, tool_name, content,
    {first_jtext('cj', ['$.args', '$.arguments', '$.parameters', '$.input'])} AS input_args
  FROM flat WHERE event_type = 'TOOL_STARTING' AND invocation_id IS NOT NULL AND tool_name IS NOT NULL"""
_ENDS = f"""SELECT timestamp, session_id, invocation_id, user_id, agent, tool_name, status, error_message, content,
    total_ms AS latency_ms, {first_jtext('cj', ['$.result', '$.response', '$.output'])} AS output_result
  FROM flat WHERE event_type = 'TOOL_COMPLETED' AND invocation_id IS NOT NULL AND tool_name IS NOT NULL"""

TOOL_USAGE_CTE = f"""
tu_starts AS ({_STARTS}),
tu_ends AS ({_ENDS}),
tool_usage AS (
  SELECT e.timestamp, s.session_id, s.invocation_id, s.user_id, s.agent, s.tool_name, e.status, e.error_message,
    e.latency_ms, s.input_args, e.output_result
  FROM tu_starts s JOIN tu_ends e ON s.invocation_id = e.invocation_id AND s.tool_name = e.tool_name
)
"""

TOOL_USAGE_ORDINAL_CTE = f"""
to_starts AS (
  SELECT *, row_number() OVER (PARTITION BY invocation_id, tool_name ORDER BY timestamp ASC NULLS FIRST,
    content ASC NULLS FIRST, session_id ASC NULLS FIRST, user_id ASC NULLS FIRST, agent ASC NULLS FIRST,
    input_args ASC NULLS FIRST) AS n FROM ({_STARTS})),
to_ends AS (
  SELECT *, row_number() OVER (PARTITION BY invocation_id, tool_name ORDER BY timestamp ASC NULLS FIRST,
    content ASC NULLS FIRST, session_id ASC NULLS FIRST, user_id ASC NULLS FIRST, agent ASC NULLS FIRST,
    status ASC NULLS FIRST, error_message ASC NULLS FIRST, latency_ms ASC NULLS FIRST,
    output_result ASC NULLS FIRST) AS n
  FROM ({_ENDS})),
tool_usage_ordinal AS (
  SELECT e.timestamp, s.session_id, s.invocation_id, s.user_id, s.agent, s.tool_name, e.status, e.error_message,
    e.latency_ms, s.input_args, e.output_result
  FROM to_starts s JOIN to_ends e ON s.invocation_id = e.invocation_id AND s.tool_name = e.tool_name AND s.n = e.n
)
"""

TOOL_USAGE_SQL = with_ctes(FLAT_CTES, TOOL_USAGE_CTE) + "SELECT * FROM tool_usage"
TOOL_USAGE_ORDINAL_SQL = with_ctes(FLAT_CTES, TOOL_USAGE_ORDINAL_CTE) + "SELECT * FROM tool_usage_ordinal"
