"""The price table and eight views that every SQL session on the catalog can read.

A view is kept in the catalog as SQL text, so it outlasts the session that made
it and is worked out again on each read.  Files added to the log later therefore
appear without a new set-up.  Every view gives the rows of the operator of its
name.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.functions.json import accept_repeated_keys
from agentlens.sources import store
from agentlens.sources.events import LOG_SCHEMA, TOOL_ARG_PATHS, TOOL_RESULT_PATHS
from agentlens.sources.pricing import PriceList

_log = logging.getLogger(__name__)

PRICE_TABLE = "model_pricing"


def _value(v: str, path: str) -> str:
    return f"try_variant_get({v}, '{path}', 'variant')"


def _scalar(v: str, path: str) -> str:
    """Text of a string, number or boolean; NULL for objects, arrays and JSON null."""
    return f"CASE WHEN substr(schema_of_variant({_value(v, path)}), 1, 1) NOT IN ('O', 'A', 'V') THEN try_variant_get({v}, '{path}', 'string') END"


def _integer(v: str, path: str) -> str:
    """A whole number, logged as a number or as text."""
    kind, text = f"schema_of_variant({_value(v, path)})", f"try_variant_get({v}, '{path}', 'string')"
    return f"CASE WHEN {kind} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT') OR {kind} = 'STRING' AND {text} RLIKE r'\\A[+-]?[0-9]+\\z' THEN try_cast({text} AS BIGINT) END"


def _first_json(paths: list[str]) -> str:
    return "coalesce(" + ", ".join(f"to_json({_value('cv', p)})" for p in paths) + ")"


_ANSWER = f"coalesce({_scalar('cv', '$.response.text')}, {_scalar('cv', '$.response')}, {_scalar('cv', '$.text')})"
_MESSAGE = f"coalesce({_scalar('cv', '$.text')}, {_scalar('cv', '$.text_summary')})"
_ENVELOPE = "timestamp, event_type, agent, session_id, invocation_id, user_id, status, error_message"


def _parsed(text: str) -> str:
    return f"CASE WHEN try_variant_get(_{text}, '$[1]', 'bigint') = xxhash64({text}) THEN try_variant_get(_{text}, '$[0]', 'variant') END"


def _enclosed(text: str) -> str:
    return f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']')) AS _{text}"


EVENTS = f"""
WITH pairs AS (
  SELECT {_ENVELOPE}, content, attributes, latency_ms, {_enclosed("content")}, {_enclosed("attributes")}, {_enclosed("latency_ms")}
  FROM {{log}}
),
parsed AS (SELECT {_ENVELOPE}, {_parsed("content")} AS cv, {_parsed("attributes")} AS av, {_parsed("latency_ms")} AS lv FROM pairs),
events AS (
  SELECT {_ENVELOPE}, cv,
    {_scalar("av", "$.model_version")} AS model_version,
    {_integer("av", "$.usage_metadata.prompt_token_count")} AS prompt_tokens,
    {_integer("av", "$.usage_metadata.candidates_token_count")} AS completion_tokens,
    {_integer("av", "$.usage_metadata.total_token_count")} AS total_tokens,
    {_integer("lv", "$.total_ms")} AS total_ms,
    {_integer("lv", "$.time_to_first_token_ms")} AS ttft_ms,
    {_scalar("cv", "$.tool")} AS tool_name,
    {_scalar("av", "$.root_agent_name")} AS root_agent_name,
    {_scalar("av", '$.session_metadata.state.state["user:timezone"]')} AS user_timezone
  FROM parsed
)"""

CALLS = """,
calls AS (
  SELECT e.*, CASE
      WHEN prompt_tokens IS NULL OR completion_tokens IS NULL THEN NULL
      WHEN p.model_version IS NULL THEN CAST(0 AS DECIMAL(38, 12))
      ELSE CAST(CAST(prompt_tokens AS DECIMAL(20, 0)) * p.input_cost_per_token + CAST(completion_tokens AS DECIMAL(20, 0)) * p.output_cost_per_token AS DECIMAL(38, 12))
    END AS cost
  FROM events e LEFT JOIN {prices} p ON e.model_version = p.model_version
  WHERE event_type = 'LLM_RESPONSE'
)"""

SESSION_SUMMARY = f"""{EVENTS}{CALLS},
usage AS (
  SELECT session_id, try_sum(total_tokens) AS tokens, try_sum(prompt_tokens) AS prompts, try_sum(completion_tokens) AS completions, sum(cost) AS cost
  FROM calls GROUP BY session_id
),
sessions AS (
  SELECT session_id, user_id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(DISTINCT invocation_id) AS total_turns,
    count_if(event_type = 'USER_MESSAGE_RECEIVED') AS human_messages, count_if(event_type = 'LLM_REQUEST') AS total_llm_calls,
    count_if(event_type = 'TOOL_COMPLETED') AS total_tools_executed, count_if(status = 'ERROR') AS total_errors, max(ttft_ms) AS max_ttft_ms
  FROM events GROUP BY session_id, user_id
)
SELECT s.session_id, user_id, session_start, session_end, (unix_micros(session_end) - unix_micros(session_start)) DIV 1000 AS session_duration_ms,
  total_turns, human_messages, total_llm_calls, total_tools_executed, total_errors, tokens AS session_total_tokens,
  prompts AS session_prompt_tokens, completions AS session_completion_tokens, CAST(cost AS DOUBLE) AS session_total_cost_usd, max_ttft_ms
FROM sessions s LEFT JOIN usage u ON s.session_id = u.session_id"""

TURN_SUMMARY = f"""{EVENTS}{CALLS},
usage AS (SELECT session_id, invocation_id, try_sum(total_tokens) AS tokens, sum(cost) AS cost FROM calls GROUP BY session_id, invocation_id),
asked AS (SELECT session_id, invocation_id, timestamp, {_scalar("cv", "$.text_summary")} AS text FROM events WHERE event_type = 'USER_MESSAGE_RECEIVED'),
questions AS (
  SELECT session_id, invocation_id, min(struct(timestamp IS NULL AS late, timestamp, text)) AS first
  FROM asked WHERE text IS NOT NULL GROUP BY session_id, invocation_id
),
turns AS (
  SELECT session_id, invocation_id, user_id, min(timestamp) AS turn_start, max(timestamp) AS turn_end,
    count_if(event_type = 'LLM_REQUEST') AS llm_calls_in_turn, count_if(event_type = 'TOOL_COMPLETED') AS tools_in_turn,
    count_if(status = 'ERROR') AS errors_in_turn,
    try_sum(CASE WHEN event_type = 'LLM_RESPONSE' THEN total_ms ELSE 0 END) AS llm_ms,
    try_sum(CASE WHEN event_type = 'TOOL_COMPLETED' THEN total_ms ELSE 0 END) AS tool_ms
  FROM events GROUP BY session_id, invocation_id, user_id
),
numbered AS (
  SELECT *, (unix_micros(turn_end) - unix_micros(turn_start)) DIV 1000 AS duration,
    row_number() OVER (PARTITION BY session_id ORDER BY turn_start NULLS FIRST, invocation_id NULLS FIRST, user_id NULLS FIRST) AS turn_index
  FROM turns
)
SELECT t.session_id, t.invocation_id, user_id, first.text AS user_query, turn_index, turn_start, turn_end, llm_calls_in_turn, tools_in_turn,
  errors_in_turn, tokens, CAST(cost AS DOUBLE) AS cost, llm_ms AS total_llm_latency_ms, tool_ms AS total_tool_latency_ms,
  duration AS turn_duration_ms,
  CASE WHEN llm_ms IS NOT NULL AND tool_ms IS NOT NULL AND duration IS NOT NULL
    THEN try_cast(greatest(CAST(duration AS DECIMAL(20, 0)) - llm_ms - tool_ms, 0) AS BIGINT) END AS turn_overhead_ms
FROM numbered t
LEFT JOIN questions q ON t.session_id = q.session_id AND t.invocation_id = q.invocation_id
LEFT JOIN usage u ON t.session_id = u.session_id AND t.invocation_id = u.invocation_id"""

LLM_CALLS = f"""{EVENTS}{CALLS},
prompted AS (
  SELECT session_id, invocation_id, timestamp, {_first_json(["$.prompt", "$.request.prompt"])} AS prompt
  FROM events WHERE event_type IN ('LLM_REQUEST', 'LLM_RESPONSE')
),
prompts AS (
  SELECT session_id, invocation_id, min(struct(timestamp IS NULL AS late, timestamp, prompt)) AS first
  FROM prompted WHERE prompt IS NOT NULL GROUP BY session_id, invocation_id
)
SELECT c.timestamp, c.session_id, c.invocation_id, user_id, agent, model_version AS model, prompt_tokens, completion_tokens, total_tokens,
  CAST(cost AS DOUBLE) AS calculated_usd_cost, coalesce(first.prompt, to_json({_value("cv", "$.prompt")})) AS prompt,
  coalesce({_ANSWER}, to_json({_value("cv", "$.response")}), to_json(cv)) AS response
FROM calls c LEFT JOIN prompts p ON c.session_id = p.session_id AND c.invocation_id = p.invocation_id"""

TOOL_USAGE = f"""{EVENTS}
SELECT done.timestamp, started.session_id, started.invocation_id, started.user_id, started.agent, started.tool_name, done.status,
  done.error_message, done.total_ms AS latency_ms, input_args, output_result
FROM (SELECT *, {_first_json(TOOL_ARG_PATHS)} AS input_args FROM events WHERE event_type = 'TOOL_STARTING') started
JOIN (SELECT *, {_first_json(TOOL_RESULT_PATHS)} AS output_result FROM events WHERE event_type = 'TOOL_COMPLETED') done
  ON started.invocation_id = done.invocation_id AND started.tool_name = done.tool_name"""

AGENT_ROUTING = f"""{EVENTS}
SELECT timestamp, session_id, user_id, invocation_id, root_agent_name AS orchestrator, agent AS assigned_specialist, event_type
FROM events WHERE event_type IN ('LLM_REQUEST', 'AGENT_COMPLETED')"""

USER_INTENT = f"""{EVENTS}
SELECT timestamp, session_id, user_id, {_scalar("cv", "$.text_summary")} AS raw_user_prompt, user_timezone
FROM events WHERE event_type = 'USER_MESSAGE_RECEIVED'"""

SESSION_TRANSCRIPT = f"""{EVENTS},
answers AS (SELECT session_id, invocation_id, user_id, timestamp, {_ANSWER} AS message FROM events WHERE event_type = 'LLM_RESPONSE'),
final AS (
  SELECT session_id, max(struct(timestamp IS NOT NULL AS timed, timestamp, message IS NOT NULL AS told, message, user_id)) AS last
  FROM answers GROUP BY session_id, invocation_id
)
SELECT timestamp, session_id, user_id, 'Human' AS speaker, {_MESSAGE} AS message FROM events WHERE event_type = 'USER_MESSAGE_RECEIVED'
UNION ALL
SELECT last.timestamp, session_id, last.user_id, 'Agent', last.message FROM final"""

SESSION_CHRONOLOGY = f"""{EVENTS},
steps AS (
  SELECT *, to_json(cv) AS payload, coalesce(tool_name, agent, root_agent_name, 'System') AS actor,
    CASE event_type
      WHEN 'USER_MESSAGE_RECEIVED' THEN 'human_input' WHEN 'AGENT_STARTING' THEN 'agent_start' WHEN 'LLM_REQUEST' THEN 'llm_request'
      WHEN 'LLM_RESPONSE' THEN 'llm_response' WHEN 'TOOL_STARTING' THEN 'tool_start' WHEN 'TOOL_COMPLETED' THEN 'tool_result'
      WHEN 'AGENT_COMPLETED' THEN 'agent_done' END AS step_type
  FROM events
)
SELECT timestamp AS time, session_id, user_id, invocation_id, event_type, step_type, actor, coalesce(total_ms, 0) AS duration_ms, status, error_message,
  CASE WHEN event_type = 'USER_MESSAGE_RECEIVED' THEN {_MESSAGE} WHEN event_type IN ('LLM_RESPONSE', 'AGENT_COMPLETED') THEN {_ANSWER} END AS message,
  CASE
    WHEN event_type = 'LLM_REQUEST' THEN concat('Inference started (', actor, ')')
    WHEN event_type = 'TOOL_STARTING' THEN coalesce({_first_json(TOOL_ARG_PATHS)}, payload)
    WHEN event_type = 'TOOL_COMPLETED' THEN coalesce({_first_json(TOOL_RESULT_PATHS)}, payload)
    WHEN event_type IN ('LLM_RESPONSE', 'AGENT_COMPLETED') AND agent <> root_agent_name AND actor <> root_agent_name THEN payload
  END AS technical_details,
  coalesce(payload, '(No data)') AS _full_details
FROM steps WHERE step_type IS NOT NULL"""

VIEWS = {
    "session_summary": SESSION_SUMMARY,
    "turn_summary": TURN_SUMMARY,
    "llm_calls": LLM_CALLS,
    "tool_usage": TOOL_USAGE,
    "agent_routing": AGENT_ROUTING,
    "user_intent": USER_INTENT,
    "session_transcript": SESSION_TRANSCRIPT,
    "session_chronology": SESSION_CHRONOLOGY,
}


def _quoted(*names: str) -> str:
    return ".".join(f"`{name.replace('`', '``')}`" for name in names)


def replace_external_table(spark: SparkSession, name: str, path: str, schema=None, database: str = "default") -> None:
    """Point catalog table ``name`` at ``path``, replacing an external table of that name.

    Dropping an external table leaves its files alone; a managed table of
    the same name (whose drop would delete data) is refused.
    """
    full = _quoted(database, name)
    if spark.catalog.tableExists(full):
        if spark.catalog.getTable(full).tableType != "EXTERNAL":
            raise ValueError(f"table {name} exists and is not an external table")
        spark.sql(f"DROP TABLE {full}")
    spark.catalog.createTable(full, path=path, source="parquet", schema=schema)


def register_log_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register log files as an external catalog table (files are only read)."""
    replace_external_table(spark, name, path, LOG_SCHEMA)
    return spark.table(_quoted("default", name))


def log_source(spark: SparkSession, table: str) -> str:
    """How views name the log ``table``.

    A session remembers the files of a Parquet table that it has read, and would
    miss later ones.  Views therefore read the table's folder, which is
    listed on each read.  Other tables, and those without a folder, go by name.
    """
    about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    if (about.get("Provider") or "").lower() == "parquet" and about.get("Location"):
        return f"parquet.{_quoted(about['Location'])}"
    return table


def install_views(spark: SparkSession, log_table: str, prices: PriceList, price_dir: str, database: str = "default") -> dict[str, bool]:
    """Create or replace the price table and the eight views in ``database``; tells which were made.

    ``log_table`` is a table name as SQL would write it.  The price table is
    external, over a stored version of the price list under ``price_dir``.  If
    one object fails, the reason is logged and the others are still made.
    """
    accept_repeated_keys(spark)

    def make_prices() -> None:
        replace_external_table(spark, PRICE_TABLE, store.commit(prices.df, price_dir), database=database)

    def make_view(name: str) -> None:
        text = VIEWS[name].replace("{log}", log_source(spark, log_table)).replace("{prices}", _quoted(database, PRICE_TABLE))
        spark.sql(f"CREATE OR REPLACE VIEW {_quoted(database, name)} AS {text}")

    made = {}
    for name in [PRICE_TABLE, *VIEWS]:
        try:
            make_prices() if name == PRICE_TABLE else make_view(name)
            made[name] = True
        except Exception:
            _log.exception("could not create %s", name)
            made[name] = False
    return made


def _kind(name: str) -> str:
    return "table" if name == PRICE_TABLE else "view"


def publish_views(spark: SparkSession, log_table: str, prices: PriceList, price_dir: str, database: str = "default") -> DataFrame:
    """``install_views``, reporting for each object whether it was made."""
    made = install_views(spark, log_table, prices, price_dir, database)
    return spark.createDataFrame([(name, _kind(name), ok) for name, ok in made.items()], "object_name string, kind string, ok boolean")


def install_shared_views(spark: SparkSession, log_table: str, prices: PriceList, price_dir: str, database: str = "default") -> DataFrame:
    """``install_views``, reporting how many rows a second session reads from each object (NULL if it cannot)."""
    made = install_views(spark, log_table, prices, price_dir, database)
    reader = spark.newSession()
    counts = []
    for name, ok in made.items():
        count = None
        if ok:
            try:
                count = reader.table(_quoted(database, name)).agg(F.count(F.lit(1))).first()[0]
            except Exception:
                _log.exception("a second session could not read %s", name)
        counts.append((name, _kind(name), count))
    return spark.createDataFrame(counts, "object_name string, kind string, row_count long")
