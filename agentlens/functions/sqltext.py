"""DuckDB SQL fragments for the reference SQL that tests compare jobs with.

The reference SQL states each result over the raw tables registered under
their own names (``agent_events``, ``model_prices``...).  These helpers
spell the JSON read modes of :mod:`agentlens.functions.json` in DuckDB.
"""

from __future__ import annotations

_SCALAR_TYPES = "('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'BOOLEAN')"


def scalar(j: str, path: str) -> str:
    """DuckDB text of a string, number or boolean at ``path``."""
    return f"(CASE WHEN json_type({j}, '{path}') IN {_SCALAR_TYPES} THEN json_extract_string({j}, '{path}') END)"


def integer(j: str, path: str) -> str:
    """DuckDB whole number at ``path`` (JSON number or numeric text)."""
    s = scalar(j, path)
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS BIGINT) END)"


def jtext(j: str, path: str) -> str:
    """DuckDB JSON text at ``path``; NULL only when absent."""
    return f"(CASE WHEN json_type({j}, '{path}') IS NOT NULL THEN CAST(json_extract({j}, '{path}') AS VARCHAR) END)"


def first_jtext(j: str, paths: list[str]) -> str:
    """DuckDB JSON text of the first present path."""
    return "COALESCE(" + ", ".join(jtext(j, p) for p in paths) + ")"


def with_ctes(*ctes: str) -> str:
    """A WITH clause over the given common table expressions."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"


# The log with typed fields, and each row's call cost.
FLAT_CTES = f"""
src AS (
  SELECT *,
    CASE WHEN json_valid(content) THEN CAST(content AS JSON) END AS cj,
    CASE WHEN json_valid(attributes) THEN CAST(attributes AS JSON) END AS aj,
    CASE WHEN json_valid(latency_ms) THEN CAST(latency_ms AS JSON) END AS lj
  FROM agent_events
),
flat AS (
  SELECT timestamp, event_type, agent, session_id, invocation_id, user_id, status, error_message, content, cj,
    {scalar('aj', '$.model_version')} AS model_version,
    {integer('aj', '$.usage_metadata.prompt_token_count')} AS prompt_tokens,
    {integer('aj', '$.usage_metadata.candidates_token_count')} AS completion_tokens,
    {integer('aj', '$.usage_metadata.total_token_count')} AS total_tokens,
    {integer('lj', '$.total_ms')} AS total_ms,
    {integer('lj', '$.time_to_first_token_ms')} AS ttft_ms,
    {scalar('cj', '$.tool')} AS tool_name,
    {scalar('aj', '$.root_agent_name')} AS root_agent_name,
    {scalar('aj', '$.session_metadata.state.state."user:timezone"')} AS user_timezone
  FROM src
),
priced AS (
  SELECT flat.*,
    CASE WHEN prompt_tokens IS NULL OR completion_tokens IS NULL THEN NULL
         WHEN mp.model_version IS NULL THEN CAST(0 AS DECIMAL(38, 12))
         ELSE CAST(prompt_tokens AS DECIMAL(20, 0)) * mp.input_cost_per_token
            + CAST(completion_tokens AS DECIMAL(20, 0)) * mp.output_cost_per_token END AS cost
  FROM flat LEFT JOIN model_prices mp ON flat.model_version = mp.model_version
)
"""

RESPONSE_TEXT = ("COALESCE(" + scalar("cj", "$.response.text") + ", " + scalar("cj", "$.response") + ", "
                 + scalar("cj", "$.text") + ")")
HUMAN_TEXT = "COALESCE(" + scalar("cj", "$.text") + ", " + scalar("cj", "$.text_summary") + ")"
