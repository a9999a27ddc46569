"""Cost reports.

Call-level reports read LLM calls and count only calls whose own time is in
range.  Their sums use the exact decimal cost of each call and turn it into a
double at the end, so totals do not depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens.functions.scope import ALL, Scope
from agentlens.functions.timeutil import utc_date
from agentlens.sources.pricing import PriceList, exact_sum


def _scoped_calls(calls: DataFrame, scope: Scope) -> DataFrame:
    return calls.filter(scope.where("timestamp", user="user_id", session="session_id"))


def _cost_sum() -> "F.Column":
    return F.sum("call_cost").cast("double")


def session_cost_series(sessions: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Each session's cost at its start time, ascending."""
    return (sessions.filter(scope.where("session_start", user="user_id", session="session_id"))
            .select(F.col("session_start").alias("time"), F.col("session_total_cost_usd").alias("value"),
                    "session_id", "user_id")
            .orderBy(F.col("time").asc_nulls_first()))


def turn_token_series(turn_rows: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Each turn's token total at its start time, ascending."""
    return (turn_rows.filter(scope.where("turn_start", user="user_id", session="session_id"))
            .select(F.col("turn_start").alias("time"), F.col("tokens").alias("value"), "session_id", "user_id")
            .orderBy(F.col("time").asc_nulls_first()))


def usage_by_model(call_costs: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Tokens and cost per model over calls in scope, most tokens first."""
    return (_scoped_calls(call_costs, scope).groupBy("model")
            .agg(F.try_sum("total_tokens").alias("total_tokens"), _cost_sum().alias("total_cost_usd"))
            .orderBy(F.col("total_tokens").desc_nulls_last(), F.col("model").asc_nulls_first()))


def session_cost_breakdown(call_costs: DataFrame, scope: Scope = ALL, n: int = 20) -> DataFrame:
    """The ``n`` sessions with the latest first call in scope, with call cost and tokens."""
    return (_scoped_calls(call_costs, scope).groupBy("session_id", "user_id")
            .agg(_cost_sum().alias("total_cost_usd"),
                 F.min("timestamp").alias("session_start"),
                 F.try_sum("prompt_tokens").alias("input_tokens"),
                 F.try_sum("completion_tokens").alias("output_tokens"),
                 F.try_sum("total_tokens").alias("total_tokens"))
            .orderBy(F.col("session_start").desc_nulls_last(), F.col("session_id").asc_nulls_first(),
                     F.col("user_id").asc_nulls_first())
            .limit(n))


def usage_by_agent(call_costs: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Tokens per agent over calls in scope, most first."""
    return (_scoped_calls(call_costs, scope).groupBy("agent")
            .agg(F.try_sum("total_tokens").alias("total_tokens"))
            .orderBy(F.col("total_tokens").desc_nulls_last(), F.col("agent").asc_nulls_first()))


def llm_cost(call_costs: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Cost of the calls whose own time is in scope."""
    return _scoped_calls(call_costs, scope).agg(_cost_sum().alias("cost_usd"))


def top_users_by_cost(sessions: DataFrame, scope: Scope = ALL, n: int = 10) -> DataFrame:
    """The ``n`` users whose sessions started in range cost the most, with session counts."""
    return (sessions.filter(scope.time("session_start")).groupBy("user_id")
            .agg(exact_sum("session_total_cost_usd").alias("total_cost_usd"),
                 F.countDistinct("session_id").alias("sessions"))
            .orderBy(F.col("total_cost_usd").desc_nulls_last(), F.col("user_id").asc_nulls_first())
            .limit(n))


def daily_cost_by_model(call_costs: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Chargeback rollup: calls, tokens and cost per UTC day and model."""
    return (_scoped_calls(call_costs, scope)
            .groupBy(utc_date(F.col("timestamp")).alias("day"), "model")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.try_sum("prompt_tokens").alias("prompt_tokens"),
                 F.try_sum("completion_tokens").alias("completion_tokens"),
                 F.try_sum("total_tokens").alias("total_tokens"),
                 _cost_sum().alias("cost_usd"))
            .orderBy(F.col("day").asc_nulls_first(), F.col("model").asc_nulls_first()))


def unpriced_models(call_costs: DataFrame, prices: PriceList) -> DataFrame:
    """Models logged on responses that the price list lacks; their calls cost 0.

    ``priced_as`` is the priced name equal to the logged one after trimming
    and case folding (the smallest if several), to show likely typos.
    """
    p = prices.for_join().select("model_version")
    unpriced = (call_costs.join(p, call_costs["model"] == p["model_version"], "left_anti")
                .groupBy("model")
                .agg(F.count(F.lit(1)).alias("calls"), F.try_sum("total_tokens").alias("total_tokens"),
                     F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))
    norm = prices.for_join().select(F.lower(F.trim("model_version")).alias("_norm"),
                                    F.col("model_version").alias("_priced"))
    return (unpriced.join(norm, F.lower(F.trim(unpriced["model"])) == norm["_norm"], "left")
            .groupBy("model", "calls", "total_tokens", "first_seen", "last_seen")
            .agg(F.min("_priced").alias("priced_as"))
            .orderBy(F.col("calls").desc(), F.col("model").asc_nulls_first()))


# Reference SQL (DuckDB, raw tables), whole range and no selection.
def _sql(body: str, *ctes: str) -> str:
    from agentlens.functions.sqltext import FLAT_CTES, with_ctes
    return with_ctes(FLAT_CTES, *ctes) + body


def _ctes():
    from agentlens.operators.llm_calls import LLM_CALLS_CTE
    from agentlens.operators.turns import SESSION_SUMMARY_CTE, TURN_SUMMARY_CTE
    return SESSION_SUMMARY_CTE, TURN_SUMMARY_CTE, LLM_CALLS_CTE


_SS, _TS, _LC = _ctes()

SESSION_COST_SERIES_SQL = _sql(
    "SELECT session_start AS time, session_total_cost_usd AS value, session_id, user_id FROM session_summary "
    "ORDER BY time NULLS FIRST", _SS)
TURN_TOKEN_SERIES_SQL = _sql(
    "SELECT turn_start AS time, tokens AS value, session_id, user_id FROM turn_summary ORDER BY time NULLS FIRST",
    _TS)
USAGE_BY_MODEL_SQL = _sql(
    "SELECT model, CAST(sum(total_tokens) AS BIGINT) AS total_tokens, CAST(sum(call_cost) AS DOUBLE) AS total_cost_usd "
    "FROM llm_calls GROUP BY model ORDER BY total_tokens DESC NULLS LAST, model NULLS FIRST", _LC)
SESSION_COST_BREAKDOWN_SQL = _sql(
    "SELECT session_id, user_id, CAST(sum(call_cost) AS DOUBLE) AS total_cost_usd, min(timestamp) AS session_start, "
    "CAST(sum(prompt_tokens) AS BIGINT) AS input_tokens, CAST(sum(completion_tokens) AS BIGINT) AS output_tokens, "
    "CAST(sum(total_tokens) AS BIGINT) AS total_tokens FROM llm_calls GROUP BY session_id, user_id "
    "ORDER BY session_start DESC NULLS LAST, session_id ASC NULLS FIRST, user_id ASC NULLS FIRST LIMIT 20", _LC)
USAGE_BY_AGENT_SQL = _sql(
    "SELECT agent, CAST(sum(total_tokens) AS BIGINT) AS total_tokens FROM llm_calls GROUP BY agent "
    "ORDER BY total_tokens DESC NULLS LAST, agent NULLS FIRST", _LC)
LLM_COST_SQL = _sql("SELECT CAST(sum(call_cost) AS DOUBLE) AS cost_usd FROM llm_calls", _LC)
TOP_USERS_BY_COST_SQL = _sql(
    "SELECT user_id, CAST(sum(CAST(session_total_cost_usd AS DECIMAL(38, 12))) AS DOUBLE) AS total_cost_usd, "
    "CAST(count(DISTINCT session_id) AS BIGINT) AS sessions FROM session_summary GROUP BY user_id "
    "ORDER BY total_cost_usd DESC NULLS LAST, user_id ASC NULLS FIRST LIMIT 10", _SS)
DAILY_COST_BY_MODEL_SQL = _sql(
    "SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, model, CAST(count(*) AS BIGINT) AS calls, "
    "CAST(sum(prompt_tokens) AS BIGINT) AS prompt_tokens, CAST(sum(completion_tokens) AS BIGINT) AS completion_tokens, "
    "CAST(sum(total_tokens) AS BIGINT) AS total_tokens, CAST(sum(call_cost) AS DOUBLE) AS cost_usd "
    "FROM llm_calls GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST", _LC)

UNPRICED_MODELS_SQL = _sql(
    "SELECT u.model, u.calls, u.total_tokens, u.first_seen, u.last_seen, min(p.model_version) AS priced_as FROM ("
    "SELECT model, CAST(count(*) AS BIGINT) AS calls, CAST(sum(total_tokens) AS BIGINT) AS total_tokens, "
    "min(timestamp) AS first_seen, max(timestamp) AS last_seen FROM llm_calls "
    "WHERE model IS NULL OR model NOT IN (SELECT model_version FROM model_prices) GROUP BY model) u "
    "LEFT JOIN model_prices p ON lower(trim(u.model)) = lower(trim(p.model_version)) "
    "GROUP BY u.model, u.calls, u.total_tokens, u.first_seen, u.last_seen ORDER BY calls DESC, model NULLS FIRST",
    _LC)
