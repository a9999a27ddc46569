"""Turn and session summaries.

Both come from one aggregation of the log by (session, invocation, user):
the *turn rollup*, combined map-side before its shuffle.  The session
summary aggregates turn rows again by (session, user), also map-side first,
and spreads session totals over the few user rows of a session with a
window.  Turn numbering within a session uses sliced positions
(:func:`agentlens.functions.prefix.position`), so a session holding a large
share of all turns is still numbered by many tasks.

Token and cost totals belong to the session (or turn) and not to the user:
every user row of a multi-user session repeats the session's totals.  NULL
ids form their own groups but never share totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agentlens.functions.prefix import minute_slice, position
from agentlens.functions.timeutil import elapsed_ms
from agentlens.sources.events import ERROR_STATUS, LLM_REQUEST, LLM_RESPONSE, TOOL_COMPLETED, USER_MESSAGE
from agentlens.sources.pricing import PriceList, with_cost
from agentlens.functions import json as J
from agentlens.functions.sqltext import FLAT_CTES, scalar, with_ctes

TURN_KEYS = ["session_id", "invocation_id", "user_id"]
SESSION_KEYS = ["session_id", "user_id"]
WIDE = "decimal(20,0)"


def _is(et: str) -> Column:
    return F.col("event_type") == F.lit(et)


def _resp(col: str) -> Column:
    return F.when(_is(LLM_RESPONSE), F.col(col))


def _query_pick() -> Column:
    summary = J.scalar(F.col("cv"), "$.text_summary")
    return F.when(
        _is(USER_MESSAGE) & summary.isNotNull(),
        F.struct(F.col("timestamp").isNull().alias("late"), F.col("timestamp").alias("ts"), summary.alias("text")),
    )


def rollup_aggregates(extra: dict[str, Column] | None = None, with_query: bool = False) -> list[Column]:
    """Mergeable per-turn partials over rows carrying ``call_cost`` (and ``cv``).

    All are numeric, so the aggregation stays hash-based.  ``with_query``
    adds ``query_pick`` (the earliest summary), a string-valued partial that
    makes Spark sort the rows; batch jobs pick it separately instead.
    """
    aggs = [
        F.min("timestamp").alias("t_start"),
        F.max("timestamp").alias("t_end"),
        F.count_if(_is(USER_MESSAGE)).alias("n_user_messages"),
        F.count_if(_is(LLM_REQUEST)).alias("n_llm_requests"),
        F.count_if(_is(TOOL_COMPLETED)).alias("n_tools_done"),
        F.count_if(F.col("status") == F.lit(ERROR_STATUS)).alias("n_errors"),
        F.try_sum(_resp("total_tokens")).alias("r_total_tokens"),
        F.try_sum(_resp("prompt_tokens")).alias("r_prompt_tokens"),
        F.try_sum(_resp("completion_tokens")).alias("r_completion_tokens"),
        F.sum(_resp("call_cost")).alias("r_cost"),
        F.try_sum(F.when(_is(LLM_RESPONSE), F.col("total_ms")).otherwise(F.lit(0))).alias("llm_ms"),
        F.try_sum(F.when(_is(TOOL_COMPLETED), F.col("total_ms")).otherwise(F.lit(0))).alias("tool_ms"),
        F.max("ttft_ms").alias("max_ttft"),
    ]
    if with_query:
        aggs.append(F.min(_query_pick()).alias("query_pick"))
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    return aggs


def turn_queries(flat: DataFrame) -> DataFrame:
    """The earliest user-message summary of each (session_id, invocation_id), ties to the smaller text."""
    msgs = flat.filter(_is(USER_MESSAGE) & F.col("session_id").isNotNull() & F.col("invocation_id").isNotNull())
    return (msgs.select("session_id", "invocation_id", _query_pick().alias("pick"))
            .filter(F.col("pick").isNotNull())
            .groupBy("session_id", "invocation_id").agg(F.min("pick").getField("text").alias("user_query")))


def turn_rollup(flat: DataFrame, prices: PriceList, extra: dict[str, Column] | None = None) -> DataFrame:
    """One row per (session_id, invocation_id, user_id) with mergeable partials.

    ``extra`` adds more aggregate columns (used by one-pass dashboard tiles).
    """
    rows = with_cost(flat, prices)
    return rows.groupBy(*TURN_KEYS).agg(*rollup_aggregates(extra))


def turn_summary_from_rollup(rollup: DataFrame, queries: DataFrame | None = None,
                             with_query: bool = True, numbering: bool = True) -> DataFrame:
    """Turn rows from the rollup; ``queries`` holds each turn's user query.

    Numbering turns reads the rollup twice; without ``numbering`` their
    ``turn_index`` is NULL.

    Without ``queries`` the rollup must carry ``query_pick`` partials (as the
    streaming rollup does), unless ``with_query`` is false (NULL queries).
    """
    if not with_query:
        query = F.lit(None).cast("string")
    elif queries is not None:
        rollup = rollup.join(queries, ["session_id", "invocation_id"], "left")
        query = F.col("user_query")
    else:
        query = F.min("query_pick").over(Window.partitionBy("session_id", "invocation_id")).getField("text")
    by_turn = Window.partitionBy("session_id", "invocation_id")
    ids_known = F.col("session_id").isNotNull() & F.col("invocation_id").isNotNull()
    duration = elapsed_ms(F.col("t_start"), F.col("t_end"))
    overhead = F.when(
        duration.isNotNull() & F.col("llm_ms").isNotNull() & F.col("tool_ms").isNotNull(),
        # Logged latencies may reach the limits of 64 bits, so their difference is taken in decimals.
        F.greatest(duration.cast(WIDE) - F.col("llm_ms") - F.col("tool_ms"), F.lit(0).cast(WIDE)).try_cast("long"),
    )
    # Totals come before the numbering: the rows still lie by turn then.
    rollup = rollup.withColumns({
        "turn_query": F.when(ids_known, query),
        "turn_tokens": F.when(ids_known, F.try_sum("r_total_tokens").over(by_turn)),
        "turn_cost": F.when(ids_known, F.sum("r_cost").over(by_turn)).cast("double"),
    })
    numbered = position(
        rollup, ["session_id"],
        [F.col("t_start").asc_nulls_first(), F.col("invocation_id").asc_nulls_first(),
         F.col("user_id").asc_nulls_first()],
        minute_slice(F.col("t_start")), "turn_index") if numbering else rollup.withColumn("turn_index", F.lit(None))
    return numbered.select(
        "session_id", "invocation_id", "user_id",
        F.col("turn_query").alias("user_query"),
        F.col("turn_index").cast("int").alias("turn_index"),
        F.col("t_start").alias("turn_start"),
        F.col("t_end").alias("turn_end"),
        F.col("n_llm_requests").alias("llm_calls_in_turn"),
        F.col("n_tools_done").alias("tools_in_turn"),
        F.col("n_errors").alias("errors_in_turn"),
        F.col("turn_tokens").alias("tokens"),
        F.col("turn_cost").alias("cost"),
        F.col("llm_ms").cast("long").alias("total_llm_latency_ms"),
        F.col("tool_ms").cast("long").alias("total_tool_latency_ms"),
        duration.alias("turn_duration_ms"),
        overhead.alias("turn_overhead_ms"),
    )


def turn_positions(flat: DataFrame) -> DataFrame:
    """Each turn's ``turn_index`` alone, from its earliest event (no payload is read).

    Numbers equal those of :func:`turn_summary`: the same start times and the
    same tie-breaks.
    """
    starts = flat.groupBy(*TURN_KEYS).agg(F.min("timestamp").alias("t_start"))
    numbered = position(
        starts, ["session_id"],
        [F.col("t_start").asc_nulls_first(), F.col("invocation_id").asc_nulls_first(),
         F.col("user_id").asc_nulls_first()],
        minute_slice(F.col("t_start")), "turn_index")
    return numbered.select(*TURN_KEYS, F.col("turn_index").cast("int").alias("turn_index"))


def turn_summary(flat: DataFrame, prices: PriceList, with_query: bool = True) -> DataFrame:
    """One row per turn and user: query, position, counts, tokens, cost, latency split.

    Reports that show neither the question nor the turn's number pass
    ``with_query=False``; both are NULL, user messages' payloads are not read
    and the log is scanned once.
    """
    rollup = turn_rollup(flat, prices)
    if with_query:
        return turn_summary_from_rollup(rollup, turn_queries(flat))
    return turn_summary_from_rollup(rollup, with_query=False, numbering=False)


def session_rollup(rollup: DataFrame, extra: dict[str, Column] | None = None) -> DataFrame:
    """Aggregate turn rows to (session_id, user_id), combined map-side first."""
    aggs = [
        F.min("t_start").alias("session_start"),
        F.max("t_end").alias("session_end"),
        F.count_if(F.col("invocation_id").isNotNull()).alias("total_turns"),
        F.sum("n_user_messages").alias("human_messages"),
        F.sum("n_llm_requests").alias("total_llm_calls"),
        F.sum("n_tools_done").alias("total_tools_executed"),
        F.sum("n_errors").alias("total_errors"),
        F.try_sum("r_total_tokens").alias("r_total_tokens"),
        F.try_sum("r_prompt_tokens").alias("r_prompt_tokens"),
        F.try_sum("r_completion_tokens").alias("r_completion_tokens"),
        F.sum("r_cost").alias("r_cost"),
        F.max("max_ttft").alias("max_ttft_ms"),
        F.count(F.lit(1)).alias("turn_rows"),
        F.count_if(F.col("n_errors") == 0).alias("ok_turn_rows"),
    ]
    for name, expr in (extra or {}).items():
        aggs.append(expr.alias(name))
    return rollup.groupBy(*SESSION_KEYS).agg(*aggs)


SESSION_COLUMNS = [
    "session_id", "user_id", "session_start", "session_end", "session_duration_ms", "total_turns",
    "human_messages", "total_llm_calls", "total_tools_executed", "total_errors", "session_total_tokens",
    "session_prompt_tokens", "session_completion_tokens", "session_total_cost_usd", "max_ttft_ms",
]


def session_summary_from_rollup(rollup: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Session rows from turn rows; ``keep`` adds rollup-only columns."""
    sessions = session_rollup(rollup)
    whole = Window.partitionBy("session_id")
    known = F.col("session_id").isNotNull()
    return sessions.select(
        "session_id", "user_id", "session_start", "session_end",
        elapsed_ms(F.col("session_start"), F.col("session_end")).alias("session_duration_ms"),
        "total_turns", "human_messages", "total_llm_calls", "total_tools_executed", "total_errors",
        F.when(known, F.try_sum("r_total_tokens").over(whole)).alias("session_total_tokens"),
        F.when(known, F.try_sum("r_prompt_tokens").over(whole)).alias("session_prompt_tokens"),
        F.when(known, F.try_sum("r_completion_tokens").over(whole)).alias("session_completion_tokens"),
        F.when(known, F.sum("r_cost").over(whole)).cast("double").alias("session_total_cost_usd"),
        "max_ttft_ms",
        *(keep or []),
    )


def session_summary(flat: DataFrame, prices: PriceList) -> DataFrame:
    """One row per (session_id, user_id): span, counts, session tokens and cost."""
    return session_summary_from_rollup(turn_rollup(flat, prices)).select(*SESSION_COLUMNS)


# Reference SQL (DuckDB, raw tables).  Session totals come from a separate
# per-session aggregate of responses joined back by session_id.
SESSION_SUMMARY_CTE = """
ss_groups AS (
  SELECT session_id, user_id, min(timestamp) AS s, max(timestamp) AS e,
    count(DISTINCT invocation_id) AS turns,
    count(*) FILTER (WHERE event_type = 'USER_MESSAGE_RECEIVED') AS hm,
    count(*) FILTER (WHERE event_type = 'LLM_REQUEST') AS lc,
    count(*) FILTER (WHERE event_type = 'TOOL_COMPLETED') AS tc,
    count(*) FILTER (WHERE status = 'ERROR') AS ec,
    max(ttft_ms) AS mt
  FROM flat GROUP BY session_id, user_id
),
ss_resp AS (
  SELECT session_id, sum(total_tokens) AS tt, sum(prompt_tokens) AS pt, sum(completion_tokens) AS ct,
    sum(cost) AS cc
  FROM priced WHERE event_type = 'LLM_RESPONSE' AND session_id IS NOT NULL GROUP BY session_id
),
session_summary AS (
  SELECT g.session_id, g.user_id, g.s AS session_start, g.e AS session_end,
    CAST((epoch_us(g.e) - epoch_us(g.s)) // 1000 AS BIGINT) AS session_duration_ms,
    CAST(g.turns AS BIGINT) AS total_turns, CAST(g.hm AS BIGINT) AS human_messages,
    CAST(g.lc AS BIGINT) AS total_llm_calls, CAST(g.tc AS BIGINT) AS total_tools_executed,
    CAST(g.ec AS BIGINT) AS total_errors, CAST(r.tt AS BIGINT) AS session_total_tokens,
    CAST(r.pt AS BIGINT) AS session_prompt_tokens, CAST(r.ct AS BIGINT) AS session_completion_tokens,
    CAST(r.cc AS DOUBLE) AS session_total_cost_usd, g.mt AS max_ttft_ms
  FROM ss_groups g LEFT JOIN ss_resp r ON g.session_id = r.session_id
)
"""

TURN_SUMMARY_CTE = f"""
ts_groups AS (
  SELECT session_id, invocation_id, user_id, min(timestamp) AS s, max(timestamp) AS e,
    count(*) FILTER (WHERE event_type = 'LLM_REQUEST') AS lc,
    count(*) FILTER (WHERE event_type = 'TOOL_COMPLETED') AS tc,
    count(*) FILTER (WHERE status = 'ERROR') AS ec,
    sum(CASE WHEN event_type = 'LLM_RESPONSE' THEN total_ms ELSE 0 END) AS llm,
    sum(CASE WHEN event_type = 'TOOL_COMPLETED' THEN total_ms ELSE 0 END) AS tool
  FROM flat GROUP BY session_id, invocation_id, user_id
),
ts_resp AS (
  SELECT session_id, invocation_id, sum(total_tokens) AS tt, sum(cost) AS cc
  FROM priced WHERE event_type = 'LLM_RESPONSE' AND session_id IS NOT NULL AND invocation_id IS NOT NULL
  GROUP BY session_id, invocation_id
),
ts_query AS (
  SELECT session_id, invocation_id, q FROM (
    SELECT session_id, invocation_id, q,
      row_number() OVER (PARTITION BY session_id, invocation_id ORDER BY timestamp ASC NULLS LAST, q ASC) AS rn
    FROM (SELECT session_id, invocation_id, timestamp, {scalar('cj', '$.text_summary')} AS q FROM flat
          WHERE event_type = 'USER_MESSAGE_RECEIVED' AND session_id IS NOT NULL AND invocation_id IS NOT NULL)
    WHERE q IS NOT NULL) WHERE rn = 1
),
turn_summary AS (
  SELECT g.session_id, g.invocation_id, g.user_id, q.q AS user_query,
    CAST(row_number() OVER (PARTITION BY g.session_id ORDER BY g.s ASC NULLS FIRST,
      g.invocation_id ASC NULLS FIRST, g.user_id ASC NULLS FIRST) AS INTEGER) AS turn_index,
    g.s AS turn_start, g.e AS turn_end, CAST(g.lc AS BIGINT) AS llm_calls_in_turn,
    CAST(g.tc AS BIGINT) AS tools_in_turn, CAST(g.ec AS BIGINT) AS errors_in_turn,
    CAST(r.tt AS BIGINT) AS tokens, CAST(r.cc AS DOUBLE) AS cost,
    CAST(g.llm AS BIGINT) AS total_llm_latency_ms, CAST(g.tool AS BIGINT) AS total_tool_latency_ms,
    CAST((epoch_us(g.e) - epoch_us(g.s)) // 1000 AS BIGINT) AS turn_duration_ms,
    CAST(CASE WHEN g.s IS NULL OR g.llm IS NULL OR g.tool IS NULL THEN NULL
      ELSE greatest((epoch_us(g.e) - epoch_us(g.s)) // 1000 - g.llm - g.tool, 0) END AS BIGINT) AS turn_overhead_ms
  FROM ts_groups g
  LEFT JOIN ts_resp r ON g.session_id = r.session_id AND g.invocation_id = r.invocation_id
  LEFT JOIN ts_query q ON g.session_id = q.session_id AND g.invocation_id = q.invocation_id
)
"""

SESSION_SUMMARY_SQL = with_ctes(FLAT_CTES, SESSION_SUMMARY_CTE) + "SELECT * FROM session_summary"
TURN_SUMMARY_SQL = with_ctes(FLAT_CTES, TURN_SUMMARY_CTE) + "SELECT * FROM turn_summary"
