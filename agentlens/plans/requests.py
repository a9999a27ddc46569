"""Batches of dashboard requests.

:func:`apply_scope` normalises a table of dashboard selections into scopes.
:func:`scoped_call_cost` answers every request of a batch at once: the
number of LLM calls and their cost inside each request's scope.

A request selects calls by an optional user, an optional session and a time
range.  Rather than testing every request against every call, the calls are
keyed four ways -- all calls, by user, by session, by user and session --
keeping only keys some request asks for.  Along each key the calls and the
requests' range ends are sorted together and running totals are taken
(:mod:`agentlens.functions.prefix`), so a request's answer is the running
total at its upper end minus the one just before its lower end.  The work is
linear in calls plus requests, and a key holding most calls is spread over
one task per minute of calls.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens.functions.prefix import minute_slice, running_totals
from agentlens.functions.scope import SESSION_PLACEHOLDERS, TOOL_AGENT_PLACEHOLDERS, USER_PLACEHOLDERS, norm_column
from agentlens.sources.pricing import COST_TYPE

KEYS = ["hu", "ku", "hs", "ks"]

# The earliest and latest times Spark represents: the ends of an open range.
EARLIEST = datetime(1, 1, 1, tzinfo=timezone.utc)
LATEST = datetime(9999, 12, 31, 23, 59, 59, 999999, tzinfo=timezone.utc)


def apply_scope(requests: DataFrame) -> DataFrame:
    """One normalised scope per request row."""
    lo, hi = F.col("range_from"), F.col("range_to")
    return requests.select(
        "request_id", "panel", "range_from", "range_to",
        norm_column(F.col("user_sel"), USER_PLACEHOLDERS).alias("user"),
        norm_column(F.col("session_sel"), SESSION_PLACEHOLDERS).alias("session"),
        norm_column(F.col("tool_sel"), TOOL_AGENT_PLACEHOLDERS).alias("tool"),
        norm_column(F.col("agent_sel"), TOOL_AGENT_PLACEHOLDERS).alias("agent"),
        F.coalesce(lo.isNotNull() & hi.isNotNull() & (lo > hi), F.lit(False)).alias("empty_range"),
    )


def _key(hu, ku, hs, ks):
    return F.struct(F.lit(hu).alias("hu"), ku.alias("ku"), F.lit(hs).alias("hs"), ks.alias("ks"))


def scoped_call_cost(scopes: DataFrame, call_costs: DataFrame) -> DataFrame:
    """Calls and cost per request within its scope (tool and agent are ignored).

    A key's calls within one minute are summed in one task.
    """
    blank = F.lit("")
    req = scopes.select(
        "request_id", "empty_range", F.col("range_from").alias("lo"), F.col("range_to").alias("hi"),
        F.col("user").isNotNull().alias("hu"), F.coalesce(F.col("user"), blank).alias("ku"),
        F.col("session").isNotNull().alias("hs"), F.coalesce(F.col("session"), blank).alias("ks"))
    wanted = req.select(*KEYS).distinct()

    u, s = F.col("user_id"), F.col("session_id")
    keyed = call_costs.select(
        "timestamp", F.col("call_cost").cast(COST_TYPE).alias("c"),
        F.explode(F.array(
            _key(False, blank, False, blank),
            F.when(u.isNotNull(), _key(True, u, False, blank)),
            F.when(s.isNotNull(), _key(False, blank, True, s)),
            F.when(u.isNotNull() & s.isNotNull(), _key(True, u, True, s)),
        )).alias("k"),
    ).filter(F.col("k").isNotNull()).select("timestamp", "c", *[F.col(f"k.{k}").alias(k) for k in KEYS])
    keyed = keyed.join(wanted, KEYS, "left_semi")
    counted = keyed.select(*KEYS, "timestamp", F.lit(1).cast("long").alias("w"),
                           F.coalesce(F.col("c"), F.lit(0).cast(COST_TYPE)).alias("c"),
                           F.when(F.col("c").isNotNull(), 1).otherwise(0).cast("long").alias("cn"))

    # Range ends join the calls on one time line.  An open upper end is the
    # latest representable time.  An open lower end is the earliest one when
    # the upper end is set: calls with a NULL time sort before it, so they
    # fall outside any range with a bounded side, and inside a range open on
    # both sides (which has no lower end at all).
    live = req.filter(~F.col("empty_range"))
    zero_c = F.lit(0).cast(COST_TYPE)
    lower = F.coalesce(F.col("lo"), F.when(F.col("hi").isNotNull(), F.lit(EARLIEST)))
    ends = (live.filter(lower.isNotNull())
            .select("request_id", *KEYS, lower.alias("timestamp"), F.lit(0).alias("ord"), F.lit("lo").alias("side"))
            .unionByName(live.select("request_id", *KEYS, F.coalesce(F.col("hi"), F.lit(LATEST)).alias("timestamp"),
                                     F.lit(2).alias("ord"), F.lit("hi").alias("side"))))
    stream = (counted.select(*KEYS, "timestamp", F.lit(1).alias("ord"), F.lit(None).cast("long").alias("request_id"),
                             F.lit(None).cast("string").alias("side"), "w", "c", "cn")
              .unionByName(ends.select(*KEYS, "timestamp", "ord", "request_id", "side",
                                       F.lit(0).cast("long").alias("w"), zero_c.alias("c"),
                                       F.lit(0).cast("long").alias("cn"))))
    run = running_totals(stream, KEYS, [F.col("timestamp").asc_nulls_first(), F.col("ord")], ["w", "c", "cn"],
                         slice_col=minute_slice(F.col("timestamp")))
    at_ends = (run.filter(F.col("request_id").isNotNull())
               .groupBy("request_id")
               .agg(*[F.max(F.when(F.col("side") == F.lit(side), F.col(f"run_{v}"))).alias(f"{side}_{v}")
                      for side in ("lo", "hi") for v in ("w", "c", "cn")]))

    out = req.join(at_ends, "request_id", "left")

    def amount(v: str, zero):
        inside = F.coalesce(F.col(f"hi_{v}"), zero) - F.coalesce(F.col(f"lo_{v}"), zero)
        return F.when(F.col("empty_range"), zero).otherwise(inside)

    calls = amount("w", F.lit(0).cast("long"))
    cost = amount("c", zero_c)
    costed = amount("cn", F.lit(0).cast("long"))
    return out.select(
        "request_id",
        calls.cast("long").alias("calls"),
        F.when(costed > 0, cost).cast("double").alias("cost_usd"),
    )


# Reference SQL (DuckDB, raw tables): each request tested against each call.
def _requests_sql():
    from agentlens.functions.sqltext import FLAT_CTES, with_ctes
    from agentlens.operators.llm_calls import LLM_CALLS_CTE
    scopes = """
scopes AS (
  SELECT request_id, panel, range_from, range_to,
    CASE WHEN user_sel IS NULL OR user_sel IN ('', 'Select_User', '--', 'All') THEN NULL ELSE user_sel END AS "user",
    CASE WHEN session_sel IS NULL OR session_sel IN ('', 'Select_Session', '--', 'All') THEN NULL
         ELSE session_sel END AS "session",
    CASE WHEN tool_sel IS NULL OR tool_sel = 'All' THEN NULL ELSE tool_sel END AS tool,
    CASE WHEN agent_sel IS NULL OR agent_sel = 'All' THEN NULL ELSE agent_sel END AS agent,
    COALESCE(range_from IS NOT NULL AND range_to IS NOT NULL AND range_from > range_to, false) AS empty_range
  FROM scope_requests
)"""
    apply = with_ctes(scopes) + "SELECT * FROM scopes"
    cost = with_ctes(FLAT_CTES, LLM_CALLS_CTE, scopes) + """
SELECT s.request_id, CAST(count(c.k) AS BIGINT) AS calls, CAST(sum(c.call_cost) AS DOUBLE) AS cost_usd
FROM scopes s LEFT JOIN (SELECT *, 1 AS k FROM llm_calls) c
  ON NOT s.empty_range
  AND (s.range_from IS NULL OR c.timestamp >= s.range_from)
  AND (s.range_to IS NULL OR c.timestamp <= s.range_to)
  AND (s."user" IS NULL OR c.user_id = s."user")
  AND (s."session" IS NULL OR c.session_id = s."session")
GROUP BY s.request_id"""
    return apply, cost


APPLY_SCOPE_SQL, SCOPED_CALL_COST_SQL = _requests_sql()
