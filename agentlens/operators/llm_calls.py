"""One row per model response with its model, tokens, cost, prompt and answer.

The prompt is shared by a turn: among the turn's requests and responses that
carry ``prompt`` or ``request.prompt``, the earliest one wins.  It is found
by aggregating candidates per (session_id, invocation_id) -- partially before
the shuffle, so only one prompt per turn and map task moves -- and is joined
back to the responses.  Cost-only reports call :func:`llm_calls` with
``with_text=False`` so they neither parse payloads nor join prompts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens.functions import json as J
from agentlens.functions.sqltext import FLAT_CTES, RESPONSE_TEXT, jtext, with_ctes
from agentlens.sources.events import LLM_REQUEST, LLM_RESPONSE, response_message
from agentlens.sources.pricing import PriceList, with_cost

CALL_COLUMNS = [
    "timestamp", "session_id", "invocation_id", "user_id", "agent", "model", "prompt_tokens",
    "completion_tokens", "total_tokens", "calculated_usd_cost",
]


def _calls(flat: DataFrame, prices: PriceList) -> DataFrame:
    responses = flat.filter(F.col("event_type") == F.lit(LLM_RESPONSE))
    return with_cost(responses, prices)


def llm_call_costs(flat: DataFrame, prices: PriceList) -> DataFrame:
    """Calls with model, tokens and an exact decimal ``call_cost`` (for sums)."""
    return _calls(flat, prices).select(
        "timestamp", "session_id", "invocation_id", "user_id", "agent",
        F.col("model_version").alias("model"), "prompt_tokens", "completion_tokens", "total_tokens", "call_cost",
    )


def turn_prompts(flat: DataFrame) -> DataFrame:
    """The earliest prompt of each turn (ties to the smaller JSON text)."""
    cv = F.col("cv")
    prompt = F.coalesce(J.json_text(cv, "$.prompt"), J.json_text(cv, "$.request.prompt"))
    candidates = (flat
                  .filter(F.col("event_type").isin(LLM_REQUEST, LLM_RESPONSE)
                          & F.col("session_id").isNotNull() & F.col("invocation_id").isNotNull())
                  .select("session_id", "invocation_id", F.col("timestamp"), prompt.alias("p"))
                  .filter(F.col("p").isNotNull()))
    pick = F.struct(F.col("timestamp").isNull().alias("late"), F.col("timestamp").alias("ts"), F.col("p").alias("p"))
    return (candidates.groupBy("session_id", "invocation_id")
            .agg(F.min(pick).getField("p").alias("turn_prompt")))


def llm_calls(flat: DataFrame, prices: PriceList, with_text: bool = True) -> DataFrame:
    """One row per model response; ``with_text`` adds the turn's prompt and the answer."""
    calls = _calls(flat, prices)
    base = [
        "timestamp", "session_id", "invocation_id", "user_id", "agent",
        F.col("model_version").alias("model"), "prompt_tokens", "completion_tokens", "total_tokens",
        F.col("call_cost").cast("double").alias("calculated_usd_cost"),
    ]
    if not with_text:
        return calls.select(*base)
    cv = F.col("cv")
    answer = F.coalesce(response_message(cv), J.json_text(cv, "$.response"), J.whole_json(cv))
    # A call's own prompt is among its turn's, so only calls without a turn need it.
    own = F.when(F.col("session_id").isNull() | F.col("invocation_id").isNull(), J.json_text(cv, "$.prompt"))
    calls = calls.select(*base, own.alias("own_prompt"), answer.alias("response"))
    joined = calls.join(turn_prompts(flat), ["session_id", "invocation_id"], "left")
    return joined.select(
        *CALL_COLUMNS,
        F.coalesce(F.col("turn_prompt"), F.col("own_prompt")).alias("prompt"),
        "response",
    )


# Reference SQL (DuckDB, raw tables).
LLM_CALLS_CTE = f"""
lc_prompts AS (
  SELECT session_id, invocation_id, p FROM (
    SELECT session_id, invocation_id, p,
      row_number() OVER (PARTITION BY session_id, invocation_id ORDER BY timestamp ASC NULLS LAST, p ASC) AS rn
    FROM (SELECT session_id, invocation_id, timestamp,
            COALESCE({jtext('cj', '$.prompt')}, {jtext('cj', '$.request.prompt')}) AS p
          FROM flat WHERE event_type IN ('LLM_REQUEST', 'LLM_RESPONSE')
            AND session_id IS NOT NULL AND invocation_id IS NOT NULL)
    WHERE p IS NOT NULL) WHERE rn = 1
),
llm_calls AS (
  SELECT r.timestamp, r.session_id, r.invocation_id, r.user_id, r.agent, r.model_version AS model,
    r.prompt_tokens, r.completion_tokens, r.total_tokens, CAST(r.cost AS DOUBLE) AS calculated_usd_cost,
    r.cost AS call_cost,
    COALESCE(p.p, {jtext('cj', '$.prompt')}) AS prompt,
    COALESCE({RESPONSE_TEXT}, {jtext('cj', '$.response')}, CAST(r.cj AS VARCHAR)) AS response
  FROM priced r LEFT JOIN lc_prompts p ON r.session_id = p.session_id AND r.invocation_id = p.invocation_id
  WHERE r.event_type = 'LLM_RESPONSE'
)
"""

LLM_CALLS_SQL = with_ctes(FLAT_CTES, LLM_CALLS_CTE) + (
    "SELECT timestamp, session_id, invocation_id, user_id, agent, model, prompt_tokens, completion_tokens, "
    "total_tokens, calculated_usd_cost, prompt, response FROM llm_calls")
