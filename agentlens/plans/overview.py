"""Fleet overview: sessions, questions, tokens and cost over a time range.

Session figures filter the *session summary* by its start, so a session that
started in range counts in full and one that started earlier not at all.
Question figures filter user messages by their own time.  Day buckets are
UTC.  A session with several users counts once in distinct-session figures
but once per user row in token and cost sums, as the summary repeats the
session's totals on each row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agentlens.functions.scope import ALL, Scope
from agentlens.functions.timeutil import utc_midnight
from agentlens.operators import turns
from agentlens.sources.events import USER_MESSAGE
from agentlens.sources.pricing import PriceList, exact_sum


def _in_range(sessions: DataFrame, scope: Scope) -> DataFrame:
    return sessions.filter(scope.time("session_start"))


def total_sessions(sessions: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Distinct sessions that started in range; a multi-user session counts once."""
    return _in_range(sessions, scope).agg(F.countDistinct("session_id").alias("total_sessions"))


def total_questions(intent: DataFrame, scope: Scope = ALL) -> DataFrame:
    """User messages sent in range, repeats counted."""
    return intent.filter(scope.time("timestamp")).agg(F.count(F.lit(1)).alias("total_questions"))


def total_tokens(sessions: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Session token totals summed over sessions started in range (once per user row)."""
    return _in_range(sessions, scope).agg(F.try_sum("session_total_tokens").alias("tokens"))


def total_cost(sessions: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Session costs summed over sessions started in range (once per user row), exactly."""
    return _in_range(sessions, scope).agg(exact_sum("session_total_cost_usd").alias("usd_cost"))


def sessions_per_day(sessions: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Distinct sessions per UTC start day, ascending; days without sessions are absent."""
    return (_in_range(sessions, scope)
            .groupBy(utc_midnight(F.col("session_start")).alias("time"))
            .agg(F.countDistinct("session_id").alias("value"))
            .orderBy(F.col("time").asc_nulls_first()))


def approx_sessions_per_day(sessions: DataFrame, scope: Scope = ALL, rsd: float = 0.01,
                            exact_below: int = 1000) -> DataFrame:
    """Distinct sessions per start day from a HyperLogLog++ sketch.

    Days whose estimate is under ``exact_below`` are recounted exactly (they
    hold few sessions, so the recount is cheap), which keeps small days exact.
    """
    days = _in_range(sessions, scope).select(utc_midnight(F.col("session_start")).alias("time"), "session_id")
    approx = days.groupBy("time").agg(F.approx_count_distinct("session_id", rsd).alias("approx"))
    small = approx.filter(F.col("approx") < exact_below).select("time")
    exact = (days.join(small, days["time"].eqNullSafe(small["time"]), "left_semi")
             .groupBy("time").agg(F.countDistinct("session_id").alias("exact")))
    return (approx.join(exact, approx["time"].eqNullSafe(exact["time"]), "left")
            .select(approx["time"], F.coalesce(F.col("exact"), F.col("approx")).cast("long").alias("value"))
            .orderBy(F.col("time").asc_nulls_first()))


def questions_per_day(intent: DataFrame, scope: Scope = ALL) -> DataFrame:
    """User messages per UTC day, ascending."""
    return (intent.filter(scope.time("timestamp"))
            .groupBy(utc_midnight(F.col("timestamp")).alias("time"))
            .agg(F.count(F.lit(1)).alias("value"))
            .orderBy(F.col("time").asc_nulls_first()))


def daily_tokens(sessions: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Total, input and output tokens per UTC start day, each session booked to its start day."""
    return (_in_range(sessions, scope)
            .groupBy(utc_midnight(F.col("session_start")).alias("time"))
            .agg(F.try_sum("session_total_tokens").alias("total_tokens"),
                 F.try_sum("session_prompt_tokens").alias("input_tokens"),
                 F.try_sum("session_completion_tokens").alias("output_tokens"))
            .orderBy(F.col("time").asc_nulls_first()))


def token_totals(sessions: DataFrame, scope: Scope = ALL) -> DataFrame:
    """Range totals of the daily token series."""
    return _in_range(sessions, scope).agg(
        F.try_sum("session_total_tokens").alias("total_tokens"),
        F.try_sum("session_prompt_tokens").alias("input_tokens"),
        F.try_sum("session_completion_tokens").alias("output_tokens"))


def user_questions(intent: DataFrame, scope: Scope = ALL) -> DataFrame:
    """User message summaries in scope, newest first."""
    return (intent.filter(scope.where("timestamp", user="user_id", session="session_id"))
            .select(F.col("timestamp").alias("time"), "raw_user_prompt")
            .orderBy(F.col("time").desc_nulls_last()))


def recent_sessions(sessions: DataFrame, scope: Scope = ALL, n: int = 20) -> DataFrame:
    """The ``n`` most recently started session rows."""
    return (_in_range(sessions, scope)
            .select("session_id", "user_id", "session_start", "session_end", "total_turns",
                    "session_total_tokens", "session_total_cost_usd")
            .orderBy(F.col("session_start").desc_nulls_last(), F.col("session_id").asc_nulls_first(),
                     F.col("user_id").asc_nulls_first())
            .limit(n))


def overview_tiles(flat: DataFrame, prices: PriceList, scope: Scope = ALL) -> DataFrame:
    """Sessions, questions, tokens and cost for one range, from one scan of the log.

    Questions are counted per turn inside the turn rollup (filtered by message
    time) and summed over every turn, while the session figures filter the
    session rows by their start.
    """
    in_range_msg = (F.col("event_type") == F.lit(USER_MESSAGE)) & scope.time("timestamp")
    rollup = turns.turn_rollup(flat, prices, extra={"q": F.count_if(in_range_msg)})
    rows = turns.session_rollup(rollup, extra={"q": F.sum("q")})
    known = F.col("session_id").isNotNull()
    whole = Window.partitionBy("session_id")
    rows = rows.select(
        "session_id", "session_start", "q",
        F.when(known, F.try_sum("r_total_tokens").over(whole)).alias("tokens"),
        F.when(known, F.sum("r_cost").over(whole)).alias("cost"))
    started = scope.time("session_start")
    return rows.agg(
        F.countDistinct(F.when(started, F.col("session_id"))).alias("total_sessions"),
        F.coalesce(F.sum("q"), F.lit(0)).cast("long").alias("total_questions"),
        F.try_sum(F.when(started, F.col("tokens"))).alias("tokens"),
        F.sum(F.when(started, F.col("cost"))).cast("double").alias("usd_cost"),
    )


# Reference SQL (DuckDB, raw tables), whole range.
def _sql(body: str, *ctes: str) -> str:
    from agentlens.functions.sqltext import FLAT_CTES, with_ctes
    return with_ctes(FLAT_CTES, *ctes) + body


def _ctes():
    from agentlens.operators.activity import USER_INTENT_CTE
    from agentlens.operators.turns import SESSION_SUMMARY_CTE
    return SESSION_SUMMARY_CTE, USER_INTENT_CTE


_SS, _UI = _ctes()
_DAY = "to_timestamp((epoch_us({c}) - (epoch_us({c}) % 86400000000 + 86400000000) % 86400000000) / 1000000)"

TOTAL_SESSIONS_SQL = _sql("SELECT CAST(count(DISTINCT session_id) AS BIGINT) AS total_sessions FROM session_summary",
                          _SS)
TOTAL_QUESTIONS_SQL = _sql("SELECT CAST(count(*) AS BIGINT) AS total_questions FROM user_intent", _UI)
TOTAL_TOKENS_SQL = _sql("SELECT CAST(sum(session_total_tokens) AS BIGINT) AS tokens FROM session_summary", _SS)
TOTAL_COST_SQL = _sql("SELECT CAST(sum(CAST(session_total_cost_usd AS DECIMAL(38, 12))) AS DOUBLE) AS usd_cost "
                      "FROM session_summary", _SS)
SESSIONS_PER_DAY_SQL = _sql(
    f"SELECT {_DAY.format(c='session_start')} AS time, CAST(count(DISTINCT session_id) AS BIGINT) AS value "
    "FROM session_summary GROUP BY 1 ORDER BY 1 NULLS FIRST", _SS)
QUESTIONS_PER_DAY_SQL = _sql(
    f"SELECT {_DAY.format(c='timestamp')} AS time, CAST(count(*) AS BIGINT) AS value "
    "FROM user_intent GROUP BY 1 ORDER BY 1 NULLS FIRST", _UI)
DAILY_TOKENS_SQL = _sql(
    f"SELECT {_DAY.format(c='session_start')} AS time, CAST(sum(session_total_tokens) AS BIGINT) AS total_tokens, "
    "CAST(sum(session_prompt_tokens) AS BIGINT) AS input_tokens, "
    "CAST(sum(session_completion_tokens) AS BIGINT) AS output_tokens "
    "FROM session_summary GROUP BY 1 ORDER BY 1 NULLS FIRST", _SS)
TOKEN_TOTALS_SQL = _sql(
    "SELECT CAST(sum(session_total_tokens) AS BIGINT) AS total_tokens, "
    "CAST(sum(session_prompt_tokens) AS BIGINT) AS input_tokens, "
    "CAST(sum(session_completion_tokens) AS BIGINT) AS output_tokens FROM session_summary", _SS)
USER_QUESTIONS_SQL = _sql("SELECT timestamp AS time, raw_user_prompt FROM user_intent ORDER BY time DESC NULLS LAST",
                          _UI)
RECENT_SESSIONS_SQL = _sql(
    "SELECT session_id, user_id, session_start, session_end, total_turns, session_total_tokens, "
    "session_total_cost_usd FROM session_summary "
    "ORDER BY session_start DESC NULLS LAST, session_id ASC NULLS FIRST, user_id ASC NULLS FIRST LIMIT 20", _SS)
OVERVIEW_TILES_SQL = _sql(
    "SELECT (SELECT CAST(count(DISTINCT session_id) AS BIGINT) FROM session_summary) AS total_sessions, "
    "(SELECT CAST(count(*) AS BIGINT) FROM user_intent) AS total_questions, "
    "(SELECT CAST(sum(session_total_tokens) AS BIGINT) FROM session_summary) AS tokens, "
    "(SELECT CAST(sum(CAST(session_total_cost_usd AS DECIMAL(38, 12))) AS DOUBLE) FROM session_summary) AS usd_cost",
    _SS, _UI)
