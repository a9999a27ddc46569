"""Session health grades: green, yellow or red on five measures.

Thresholds are inclusive.  A NULL measure gets no grade.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agentlens.functions.scope import ALL, Scope
from agentlens.operators import turns
from agentlens.sources.pricing import PriceList


@dataclass(frozen=True)
class Thresholds:
    errors_red: int = 1
    ttft_yellow_ms: int = 3_000
    ttft_red_ms: int = 7_000
    success_yellow: float = 0.8
    success_green: float = 0.95
    duration_red_ms: int = 30_000
    tokens_red: int = 1_000_000


def _grade(value: Column, *steps: tuple[Column, str], default: str) -> Column:
    out = F.when(value.isNull(), F.lit(None).cast("string"))
    for cond, label in steps:
        out = out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def grade(sessions: DataFrame, th: Thresholds = Thresholds()) -> DataFrame:
    """Grade rows carrying the session summary columns plus ``success_rate``."""
    err, ttft, ok = F.col("total_errors"), F.col("max_ttft_ms"), F.col("success_rate")
    dur, tok = F.col("session_duration_ms"), F.col("session_total_tokens")
    return sessions.select(
        "session_id", "user_id", "success_rate",
        _grade(err, (err >= th.errors_red, "red"), default="green").alias("error_grade"),
        _grade(ttft, (ttft >= th.ttft_red_ms, "red"), (ttft >= th.ttft_yellow_ms, "yellow"),
               default="green").alias("ttft_grade"),
        _grade(ok, (ok >= th.success_green, "green"), (ok >= th.success_yellow, "yellow"),
               default="red").alias("success_grade"),
        _grade(dur, (dur >= th.duration_red_ms, "red"), default="green").alias("duration_grade"),
        _grade(tok, (tok >= th.tokens_red, "red"), default="green").alias("token_grade"),
    )


def session_health(flat: DataFrame, prices: PriceList, scope: Scope = ALL,
                   th: Thresholds = Thresholds()) -> DataFrame:
    """Grades per session row; the turn success rate comes from the same rollup."""
    rollup = turns.turn_rollup(flat, prices)
    sessions = turns.session_summary_from_rollup(rollup, keep=["turn_rows", "ok_turn_rows"])
    sessions = sessions.filter(scope.where("session_start", user="user_id", session="session_id"))
    sessions = sessions.withColumn(
        "success_rate", F.try_divide(F.col("ok_turn_rows").cast("double"), F.col("turn_rows").cast("double")))
    return grade(sessions, th)


# Reference SQL (DuckDB, raw tables), whole range and no selection.
def _health_sql() -> str:
    from agentlens.functions.sqltext import FLAT_CTES, with_ctes
    from agentlens.operators.turns import SESSION_SUMMARY_CTE, TURN_SUMMARY_CTE
    return with_ctes(FLAT_CTES, SESSION_SUMMARY_CTE, TURN_SUMMARY_CTE) + """
SELECT s.session_id, s.user_id, r.rate AS success_rate,
  CASE WHEN s.total_errors IS NULL THEN NULL WHEN s.total_errors >= 1 THEN 'red' ELSE 'green' END AS error_grade,
  CASE WHEN s.max_ttft_ms IS NULL THEN NULL WHEN s.max_ttft_ms >= 7000 THEN 'red'
       WHEN s.max_ttft_ms >= 3000 THEN 'yellow' ELSE 'green' END AS ttft_grade,
  CASE WHEN r.rate IS NULL THEN NULL WHEN r.rate >= 0.95 THEN 'green' WHEN r.rate >= 0.8 THEN 'yellow'
       ELSE 'red' END AS success_grade,
  CASE WHEN s.session_duration_ms IS NULL THEN NULL WHEN s.session_duration_ms >= 30000 THEN 'red'
       ELSE 'green' END AS duration_grade,
  CASE WHEN s.session_total_tokens IS NULL THEN NULL WHEN s.session_total_tokens >= 1000000 THEN 'red'
       ELSE 'green' END AS token_grade
FROM session_summary s LEFT JOIN (
  SELECT session_id, user_id, CAST(count(*) FILTER (WHERE errors_in_turn = 0) AS DOUBLE) / count(*) AS rate
  FROM turn_summary GROUP BY session_id, user_id) r
ON s.session_id IS NOT DISTINCT FROM r.session_id AND s.user_id IS NOT DISTINCT FROM r.user_id"""


SESSION_HEALTH_SQL = _health_sql()
