"""Diagnostics: errors, first-token time, success rate, latency and tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens.functions.scope import ALL, Scope
from agentlens.operators import tools, turns
from agentlens.sources.events import ERROR_STATUS, LLM_REQUEST, LLM_RESPONSE
from agentlens.sources.pricing import PriceList

# Relative accuracy of the approximate percentiles: the returned value is a
# logged value whose rank is within 1/ACCURACY of the count of the exact one.
PERCENTILE_ACCURACY = 10_000


def _errors(flat: DataFrame) -> "F.Column":
    return F.col("status") == F.lit(ERROR_STATUS)


def total_errors(flat: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Events in scope with status exactly ``ERROR``, any event type."""
    return (flat.filter(scope.where("timestamp", user="user_id", session="session_id") & _errors(flat))
            .agg(F.count(F.lit(1)).alias("total_errors")))


def _responses(flat: DataFrame, scope: Scope) -> DataFrame:
    return flat.filter((F.col("event_type") == F.lit(LLM_RESPONSE))
                       & scope.where("timestamp", user="user_id", session="session_id"))


def max_ttft(flat: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Largest time to first token over responses in scope."""
    return _responses(flat, scope).agg(F.max("ttft_ms").alias("max_ttft_ms"))


def ttft_series(flat: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Time to first token of each response in scope, ascending."""
    return (_responses(flat, scope).select(F.col("timestamp").alias("time"), F.col("ttft_ms").alias("value"))
            .orderBy(F.col("time").asc_nulls_first()))


def _scoped_turns(turn_rows: DataFrame, scope: Scope) -> DataFrame:
    return turn_rows.filter(scope.where("turn_start", user="user_id", session="session_id"))


def success_rate(turn_rows: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Share of turns in scope without an error event; NULL without turns."""
    return _scoped_turns(turn_rows, scope).agg(
        F.try_divide(F.count_if(F.col("errors_in_turn") == 0).cast("double"),
                     F.count(F.lit(1)).cast("double")).alias("success_rate"))


LATENCY_TIERS = [
    ("LLM Reasoning", "total_llm_latency_ms"),
    ("Tool Execution", "total_tool_latency_ms"),
    ("Agent Overhead", "turn_overhead_ms"),
]


def latency_attribution(turn_rows: DataFrame, scope: Scope = ALL, exact: bool = False) -> DataFrame:
    """Mean and 95th percentile of the three latency tiers.

    The percentile is approximate (a logged value within 1/10,000 of the
    count of the exact rank); ``exact=True`` takes the exact discrete
    percentile, whose aggregation buffer holds every distinct value of a tier.  One global
    aggregation, then ``stack`` into three rows, so the three rows exist even
    with no turns in scope.
    """
    aggs = []
    for i, (_, col) in enumerate(LATENCY_TIERS):
        aggs.append(F.round(F.avg(col)).cast("long").alias(f"a{i}"))
        p95 = (F.expr(f"percentile_disc(0.95) WITHIN GROUP (ORDER BY {col})") if exact
               else F.percentile_approx(col, 0.95, PERCENTILE_ACCURACY))
        aggs.append(p95.cast("long").alias(f"p{i}"))
    one = _scoped_turns(turn_rows, scope).agg(*aggs)
    pairs = ", ".join(f"'{name}', a{i}, p{i}" for i, (name, _) in enumerate(LATENCY_TIERS))
    return one.select(F.expr(f"stack({len(LATENCY_TIERS)}, {pairs}) as (metric, avg_ms, p95_ms)"))


def turn_latency_histogram(turn_rows: DataFrame, scope: Scope = ALL, bucket_ms: int = 500) -> DataFrame:
    """Turn durations counted in buckets of ``bucket_ms``."""
    d = F.col("turn_duration_ms")
    return (_scoped_turns(turn_rows, scope).filter(d.isNotNull())
            .groupBy((d - F.pmod(d, F.lit(bucket_ms))).cast("long").alias("bucket_start_ms"))
            .agg(F.count(F.lit(1)).alias("turns"))
            .orderBy("bucket_start_ms"))


def latency_attribution_series(turn_rows: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Per-turn LLM, tool and overhead milliseconds at each turn's start."""
    return (_scoped_turns(turn_rows, scope)
            .select(F.col("turn_start").alias("time"), F.col("total_llm_latency_ms").alias("llm_ms"),
                    F.col("total_tool_latency_ms").alias("tool_ms"), F.col("turn_overhead_ms").alias("overhead_ms"))
            .orderBy(F.col("time").asc_nulls_first()))


def slowest_tools(flat: DataFrame, scope: Scope = ALL, n: int = 10) -> DataFrame:
    """Tools by mean latency over all start/completion pairings, top ``n``."""
    t = tools.pair_totals(flat, scope, by_agent=False)
    return (t.groupBy("tool_name")
            .agg(F.try_divide(F.sum("lat_sum").cast("double"), F.sum("lat_n").cast("double")).alias("avg_latency"))
            .orderBy(F.col("avg_latency").desc_nulls_last(), F.col("tool_name").asc())
            .limit(n))


def agent_tool_distribution(flat: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Calls and mean latency per agent and tool over all pairings, most calls first."""
    t = tools.pair_totals(flat, scope, by_agent=True)
    return (t.groupBy("agent", "tool_name")
            .agg(F.sum("pairs").alias("calls"),
                 F.try_divide(F.sum("lat_sum").cast("double"), F.sum("lat_n").cast("double")).alias("avg_ms"))
            .orderBy(F.col("calls").desc(), F.col("agent").asc_nulls_first(), F.col("tool_name").asc()))


def orchestrator_handoffs(routing: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Model requests per handling agent, the root agent included, most first."""
    return (routing.filter((F.col("event_type") == F.lit(LLM_REQUEST))
                           & scope.where("timestamp", user="user_id", session="session_id",
                                         agent="assigned_specialist"))
            .groupBy("assigned_specialist").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("assigned_specialist").asc_nulls_first()))


def error_details(flat: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Error events, newest first; tool and agent selections do not apply."""
    return (flat.filter(_errors(flat) & scope.where("timestamp", user="user_id", session="session_id"))
            .select(F.col("timestamp").alias("time"), "event_type", "session_id", "invocation_id", "agent",
                    "tool_name", "error_message")
            .orderBy(F.col("time").desc_nulls_last()))


def tool_latency_quantiles(flat: DataFrame) -> DataFrame:
    """Approximate median and 95th percentile latency per tool, all completions."""
    from agentlens.sources.events import TOOL_COMPLETED
    q = F.percentile_approx("total_ms", [0.5, 0.95], PERCENTILE_ACCURACY)
    return (flat.filter(F.col("event_type") == F.lit(TOOL_COMPLETED))
            .groupBy("tool_name")
            .agg(F.count(F.lit(1)).alias("calls"), q.alias("q"))
            .select("tool_name", "calls", F.col("q")[0].cast("long").alias("p50_ms"),
                    F.col("q")[1].cast("long").alias("p95_ms"))
            .orderBy(F.col("tool_name").asc_nulls_first()))


def tool_error_rates(flat: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Per tool: completed calls, failed calls, error share and mean latency."""
    from agentlens.sources.events import TOOL_COMPLETED
    done = flat.filter((F.col("event_type") == F.lit(TOOL_COMPLETED))
                       & scope.where("timestamp", user="user_id", session="session_id", tool="tool_name"))
    return (done.groupBy("tool_name")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.count_if(F.col("status") == F.lit(ERROR_STATUS)).alias("errors"),
                 F.avg("total_ms").alias("avg_ms"))
            .select("tool_name", "calls", "errors", (F.col("errors") / F.col("calls")).alias("error_rate"), "avg_ms")
            .orderBy(F.col("error_rate").desc(), F.col("calls").desc(), F.col("tool_name").asc_nulls_first()))


def model_latency_quantiles(flat: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Approximate median and 95th percentile of response latency and first-token time per model."""
    def q(col: str) -> "F.Column":
        return F.percentile_approx(col, [0.5, 0.95], PERCENTILE_ACCURACY)

    calls = _responses(flat, scope)
    return (calls.groupBy(F.col("model_version").alias("model"))
            .agg(F.count(F.lit(1)).alias("calls"), q("total_ms").alias("lat"), q("ttft_ms").alias("ttft"))
            .select("model", "calls",
                    F.col("lat")[0].cast("long").alias("p50_ms"), F.col("lat")[1].cast("long").alias("p95_ms"),
                    F.col("ttft")[0].cast("long").alias("p50_ttft_ms"),
                    F.col("ttft")[1].cast("long").alias("p95_ttft_ms"))
            .orderBy(F.col("calls").desc(), F.col("model").asc_nulls_first()))


def diagnostics_tiles(flat: DataFrame, prices: PriceList, scope: Scope = ALL) -> DataFrame:
    """Errors, peak first-token time, call cost and success rate in one job.

    Each figure keeps its own rule: errors, first-token time and cost filter
    events by their time, the success rate filters turns by their start.  All
    four come from one turn rollup, so the log is scanned once.
    """
    row_in = scope.where("timestamp", user="user_id", session="session_id")
    resp = F.col("event_type") == F.lit(LLM_RESPONSE)
    rollup = turns.turn_rollup(flat, prices, extra={
        "e": F.count_if(row_in & (F.col("status") == F.lit(ERROR_STATUS))),
        "t": F.max(F.when(row_in & resp, F.col("ttft_ms"))),
        "c": F.sum(F.when(row_in & resp, F.col("call_cost"))),
    })
    turn_in = scope.where("t_start", user="user_id", session="session_id")
    return rollup.agg(
        F.coalesce(F.sum("e"), F.lit(0)).cast("long").alias("total_errors"),
        F.max("t").alias("max_ttft_ms"),
        F.sum("c").cast("double").alias("cost_usd"),
        F.try_divide(F.count_if(turn_in & (F.col("n_errors") == 0)).cast("double"),
                     F.count_if(turn_in).cast("double")).alias("success_rate"),
    )


# Reference SQL (DuckDB, raw tables), whole range and no selection.
def _sql(body: str, *ctes: str) -> str:
    from agentlens.functions.sqltext import FLAT_CTES, with_ctes
    return with_ctes(FLAT_CTES, *ctes) + body


def _ctes():
    from agentlens.operators.activity import AGENT_ROUTING_CTE
    from agentlens.operators.llm_calls import LLM_CALLS_CTE
    from agentlens.operators.tools import TOOL_USAGE_CTE
    from agentlens.operators.turns import TURN_SUMMARY_CTE
    return TURN_SUMMARY_CTE, LLM_CALLS_CTE, TOOL_USAGE_CTE, AGENT_ROUTING_CTE


_TS, _LC, _TU, _AR = _ctes()

TOTAL_ERRORS_SQL = _sql("SELECT CAST(count(*) FILTER (WHERE status = 'ERROR') AS BIGINT) AS total_errors FROM flat")
MAX_TTFT_SQL = _sql("SELECT max(ttft_ms) AS max_ttft_ms FROM flat WHERE event_type = 'LLM_RESPONSE'")
SUCCESS_RATE_SQL = _sql(
    "SELECT CAST(count(*) FILTER (WHERE errors_in_turn = 0) AS DOUBLE) / NULLIF(count(*), 0) AS success_rate "
    "FROM turn_summary", _TS)
LATENCY_ATTRIBUTION_SQL = _sql(
    "SELECT metric, avg_ms, p95_ms FROM ("
    "SELECT 1 AS k, 'LLM Reasoning' AS metric, CAST(round(avg(total_llm_latency_ms)) AS BIGINT) AS avg_ms, "
    "CAST(quantile_disc(total_llm_latency_ms, 0.95) AS BIGINT) AS p95_ms FROM turn_summary "
    "UNION ALL SELECT 2, 'Tool Execution', CAST(round(avg(total_tool_latency_ms)) AS BIGINT), "
    "CAST(quantile_disc(total_tool_latency_ms, 0.95) AS BIGINT) FROM turn_summary "
    "UNION ALL SELECT 3, 'Agent Overhead', CAST(round(avg(turn_overhead_ms)) AS BIGINT), "
    "CAST(quantile_disc(turn_overhead_ms, 0.95) AS BIGINT) FROM turn_summary) ORDER BY k", _TS)
TURN_LATENCY_HISTOGRAM_SQL = _sql(
    "SELECT CAST(turn_duration_ms - turn_duration_ms % 500 AS BIGINT) AS bucket_start_ms, "
    "CAST(count(*) AS BIGINT) AS turns FROM turn_summary WHERE turn_duration_ms IS NOT NULL GROUP BY 1 ORDER BY 1",
    _TS)
LATENCY_ATTRIBUTION_SERIES_SQL = _sql(
    "SELECT turn_start AS time, total_llm_latency_ms AS llm_ms, total_tool_latency_ms AS tool_ms, "
    "turn_overhead_ms AS overhead_ms FROM turn_summary ORDER BY time NULLS FIRST", _TS)
TTFT_SERIES_SQL = _sql(
    "SELECT timestamp AS time, ttft_ms AS value FROM flat WHERE event_type = 'LLM_RESPONSE' ORDER BY time NULLS FIRST")
SLOWEST_TOOLS_SQL = _sql(
    "SELECT tool_name, avg(latency_ms) AS avg_latency FROM tool_usage GROUP BY tool_name "
    "ORDER BY avg_latency DESC NULLS LAST, tool_name LIMIT 10", _TU)
ORCHESTRATOR_HANDOFFS_SQL = _sql(
    "SELECT assigned_specialist, CAST(count(*) AS BIGINT) AS count FROM agent_routing "
    "WHERE event_type = 'LLM_REQUEST' GROUP BY 1 ORDER BY count DESC, assigned_specialist NULLS FIRST", _AR)
AGENT_TOOL_DISTRIBUTION_SQL = _sql(
    "SELECT agent, tool_name, CAST(count(*) AS BIGINT) AS calls, avg(latency_ms) AS avg_ms FROM tool_usage "
    "GROUP BY agent, tool_name ORDER BY calls DESC, agent NULLS FIRST, tool_name", _TU)
ERROR_DETAILS_SQL = _sql(
    "SELECT timestamp AS time, event_type, session_id, invocation_id, agent, tool_name, error_message FROM flat "
    "WHERE status = 'ERROR' ORDER BY time DESC NULLS LAST")
DIAGNOSTICS_TILES_SQL = _sql(
    "SELECT (SELECT CAST(count(*) FILTER (WHERE status = 'ERROR') AS BIGINT) FROM flat) AS total_errors, "
    "(SELECT max(ttft_ms) FROM flat WHERE event_type = 'LLM_RESPONSE') AS max_ttft_ms, "
    "(SELECT CAST(sum(call_cost) AS DOUBLE) FROM llm_calls) AS cost_usd, "
    "(SELECT CAST(count(*) FILTER (WHERE errors_in_turn = 0) AS DOUBLE) / NULLIF(count(*), 0) FROM turn_summary) "
    "AS success_rate", _TS, _LC)
TOOL_ERROR_RATES_SQL = _sql(
    "SELECT tool_name, calls, errors, CAST(errors AS DOUBLE) / calls AS error_rate, avg_ms FROM ("
    "SELECT tool_name, CAST(count(*) AS BIGINT) AS calls, CAST(count(*) FILTER (WHERE status = 'ERROR') AS BIGINT) "
    "AS errors, avg(total_ms) AS avg_ms FROM flat WHERE event_type = 'TOOL_COMPLETED' GROUP BY tool_name) "
    "ORDER BY error_rate DESC, calls DESC, tool_name NULLS FIRST")
