"""Cost figures that change after they were first reported.

:func:`restated_costs` shows what a late delivery adds to the days already
reported, :func:`cost_at_past_prices` what a changed price list does to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens.functions.sqltext import FLAT_CTES, with_ctes
from agentlens.functions.timeutil import utc_date
from agentlens.operators.llm_calls import llm_call_costs
from agentlens.sources.events import LLM_RESPONSE, LOG_COLUMNS, flatten
from agentlens.sources.ingest import on_days_of
from agentlens.sources.price_edits import price_history
from agentlens.sources.pricing import PriceList, call_cost


def _daily(stored: DataFrame, prices: PriceList, suffix: str) -> DataFrame:
    return (llm_call_costs(flatten(stored), prices).groupBy(utc_date(F.col("timestamp")).alias("day"), "model")
            .agg(F.count(F.lit(1)).alias(f"calls_{suffix}"), F.try_sum("total_tokens").alias(f"tokens_{suffix}"),
                 F.sum("call_cost").alias(f"cost_{suffix}")))


def _plus(a: str, b: str) -> F.Column:
    """The sum of two totals, where NULL means that there was nothing to sum."""
    return F.when(F.col(a).isNull(), F.col(b)).when(F.col(b).isNull(), F.col(a)).otherwise(F.try_add(a, b))


def restated_costs(merged: DataFrame, late: DataFrame, prices: PriceList) -> DataFrame:
    """Per day and model that gained calls from ``late``: calls, tokens and cost before and after.

    ``merged`` is the stored log after the merge, whose late rows carry
    ``delivered_at``; only the day partitions that late rows fall on are read.
    """
    touched = on_days_of(merged, late)
    before = _daily(touched.filter(F.col("delivered_at").isNull()), prices, "before")
    added = _daily(touched.filter(F.col("delivered_at").isNotNull()), prices, "added")
    before = before.withColumnsRenamed({"day": "_day", "model": "_model"})
    both = added.join(before, F.col("day").eqNullSafe(F.col("_day")) & F.col("model").eqNullSafe(F.col("_model")), "left")
    calls_before = F.coalesce("calls_before", F.lit(0))
    return both.select(
        "day", "model", calls_before.alias("calls_before"), (calls_before + F.col("calls_added")).alias("calls_after"),
        "tokens_before", _plus("tokens_before", "tokens_added").alias("tokens_after"),
        F.col("cost_before").cast("double").alias("cost_before"),
        _plus("cost_before", "cost_added").cast("double").alias("cost_after"))


def cost_at_past_prices(flat: DataFrame, prices: DataFrame, changes: DataFrame) -> DataFrame:
    """Per day and model: calls, their cost at the prices of their own time, and at the current prices.

    Calls without a time use the current prices for both; models and prices
    that are missing cost 0.
    """
    history = price_history(prices, changes).select(F.col("model_version").alias("_model"), "valid_from", "valid_until",
                                                    F.col("input_cost_per_token").alias("_in"),
                                                    F.col("output_cost_per_token").alias("_out"))
    now = history.filter(F.col("valid_until").isNull()).select("_model", F.col("_in").alias("_in_now"),
                                                               F.col("_out").alias("_out_now"))
    ts = F.col("timestamp")
    in_force = (F.when(ts.isNull(), F.col("valid_until").isNull())
                .otherwise((F.col("valid_from").isNull() | (F.col("valid_from") <= ts))
                           & (F.col("valid_until").isNull() | (F.col("valid_until") > ts))))
    calls = (flat.filter(F.col("event_type") == F.lit(LLM_RESPONSE))
             .select("timestamp", F.col("model_version").alias("model"), "prompt_tokens", "completion_tokens"))
    priced = (calls.join(history, (F.col("model") == F.col("_model")) & in_force, "left").drop("_model")
              .join(now, F.col("model") == F.col("_model"), "left"))

    def total(in_price: str, out_price: str) -> F.Column:
        zero = F.lit(0).cast("decimal(15,12)")
        return F.sum(call_cost(F.col("prompt_tokens"), F.col("completion_tokens"), F.coalesce(in_price, zero),
                               F.coalesce(out_price, zero), F.lit(True))).cast("double")

    return (priced.groupBy(utc_date(ts).alias("day"), "model")
            .agg(F.count(F.lit(1)).alias("calls"), total("_in", "_out").alias("cost_then"),
                 total("_in_now", "_out_now").alias("cost_now")))


# Reference SQL (DuckDB, raw tables).
_COLS = ", ".join(LOG_COLUMNS)


def _restated_sql() -> str:
    def daily(rows: str, cte: str) -> str:
        return (f"{cte} AS (WITH agent_events AS ({rows}), {FLAT_CTES} SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, "
                "model_version AS model, count(*) AS calls, CAST(sum(total_tokens) AS BIGINT) AS tokens, "
                "CAST(sum(cost) AS DOUBLE) AS cost FROM priced WHERE event_type = 'LLM_RESPONSE' GROUP BY ALL)")
    return with_ctes(
        f"first_log AS (SELECT DISTINCT {_COLS} FROM agent_events)",
        f"whole_log AS (SELECT {_COLS} FROM agent_events UNION SELECT {_COLS} FROM late_agent_events)",
        daily("SELECT * FROM first_log", "b"), daily("SELECT * FROM whole_log", "a")) + """
SELECT a.day, a.model, COALESCE(b.calls, 0) AS calls_before, a.calls AS calls_after, b.tokens AS tokens_before,
  a.tokens AS tokens_after, b.cost AS cost_before, a.cost AS cost_after
FROM a LEFT JOIN b ON a.day IS NOT DISTINCT FROM b.day AND a.model IS NOT DISTINCT FROM b.model
WHERE a.calls > COALESCE(b.calls, 0)"""


RESTATED_COSTS_SQL = _restated_sql()
