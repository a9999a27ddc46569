"""Merging user edits into the price list.

Edits apply in order of ``changed_at`` then ``change_id``.  An edit with
both prices NULL removes the model; any other edit creates the model if
needed and sets each non-NULL price, a NULL price keeping the previous value.
An edit sent twice (same model, prices and time) counts once.

The final state of a model depends only on its own edits, so the merge is a
per-model aggregation: find the last removal, then the last non-NULL value
of each price after it.  No edit loop runs on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agentlens.sources.pricing import PRICE_TYPE


def price_history(prices: DataFrame, changes: DataFrame) -> DataFrame:
    """Each model's prices over time: ``valid_from`` (NULL: always) up to but without ``valid_until`` (NULL: still).

    A removal ends a model's prices: they are NULL until an edit sets them
    again.  A model has as many rows as edits, and one if it was listed before.
    """
    edits = (changes
             .groupBy("model_version", "input_cost_per_token", "output_cost_per_token", "changed_at")
             .agg(F.min("change_id").alias("change_id")))
    listed = prices.select("model_version", "input_cost_per_token", "output_cost_per_token",
                           F.lit(None).cast("timestamp").alias("changed_at"), F.lit(None).cast("long").alias("change_id"))
    rows = listed.unionByName(edits).withColumnRenamed("changed_at", "valid_from")
    order = [F.col("valid_from").asc_nulls_first(), F.col("change_id").asc_nulls_first()]
    by_time = Window.partitionBy("model_version").orderBy(*order)
    removal = F.col("input_cost_per_token").isNull() & F.col("output_cost_per_token").isNull()
    rows = rows.select("*", F.lead("valid_from").over(by_time).alias("valid_until"),
                       F.count_if(removal).over(by_time).alias("_removals"))
    since_removal = Window.partitionBy("model_version", "_removals").orderBy(*order)
    return rows.select("model_version", "valid_from", "valid_until",
                       *[F.last(c, ignorenulls=True).over(since_removal).alias(c)
                         for c in ("input_cost_per_token", "output_cost_per_token")])


def apply_price_changes(prices: DataFrame, changes: DataFrame) -> DataFrame:
    """The current price list with ``last_change_id`` of the last edit applied."""
    edits = (changes
             .groupBy("model_version", "input_cost_per_token", "output_cost_per_token", "changed_at")
             .agg(F.min("change_id").alias("change_id")))
    edits = edits.withColumn("removal", F.col("input_cost_per_token").isNull()
                             & F.col("output_cost_per_token").isNull())
    pos = F.struct(F.col("changed_at"), F.col("change_id"))
    per_model = Window.partitionBy("model_version")
    edits = edits.withColumn("last_removal", F.max(F.when(F.col("removal"), pos)).over(per_model))
    after = F.col("last_removal").isNull() | (pos > F.col("last_removal"))
    final = edits.groupBy("model_version").agg(
        F.max_by(F.col("removal"), pos).alias("removed"),
        F.max_by(F.col("change_id"), pos).alias("last_change_id"),
        F.max("last_removal").isNotNull().alias("was_removed"),
        F.max_by(F.col("input_cost_per_token"), F.when(after & F.col("input_cost_per_token").isNotNull(), pos))
        .alias("new_in"),
        F.max_by(F.col("output_cost_per_token"), F.when(after & F.col("output_cost_per_token").isNotNull(), pos))
        .alias("new_out"),
    )
    base = prices.select("model_version", F.col("input_cost_per_token").alias("old_in"),
                         F.col("output_cost_per_token").alias("old_out"))
    merged = base.join(final, "model_version", "full_outer")
    keep_old = F.col("was_removed").isNull() | ~F.col("was_removed")
    return merged.filter(F.col("removed").isNull() | ~F.col("removed")).select(
        "model_version",
        F.coalesce(F.col("new_in"), F.when(keep_old, F.col("old_in"))).cast(PRICE_TYPE).alias("input_cost_per_token"),
        F.coalesce(F.col("new_out"), F.when(keep_old, F.col("old_out"))).cast(PRICE_TYPE)
        .alias("output_cost_per_token"),
        F.col("last_change_id").cast("long").alias("last_change_id"),
    )


# Reference SQL (DuckDB, raw tables): the edits replayed one by one per model.
APPLY_PRICE_CHANGES_SQL = """
WITH RECURSIVE
e AS (SELECT model_version, input_cost_per_token AS i, output_cost_per_token AS o, changed_at,
        min(change_id) AS change_id FROM price_changes GROUP BY model_version, i, o, changed_at),
s AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY changed_at, change_id) AS k FROM e),
models AS (SELECT model_version FROM model_prices UNION SELECT model_version FROM e),
st AS (
  SELECT m.model_version, 0 AS k, p.model_version IS NOT NULL AS present, p.input_cost_per_token AS i,
    p.output_cost_per_token AS o, CAST(NULL AS BIGINT) AS last_id
  FROM models m LEFT JOIN model_prices p ON m.model_version = p.model_version
  UNION ALL
  SELECT st.model_version, s.k, NOT (s.i IS NULL AND s.o IS NULL),
    CASE WHEN s.i IS NULL AND s.o IS NULL THEN NULL ELSE COALESCE(s.i, CASE WHEN st.present THEN st.i END) END,
    CASE WHEN s.i IS NULL AND s.o IS NULL THEN NULL ELSE COALESCE(s.o, CASE WHEN st.present THEN st.o END) END,
    s.change_id
  FROM st JOIN s ON s.model_version = st.model_version AND s.k = st.k + 1
)
SELECT model_version, CAST(i AS DECIMAL(15, 12)) AS input_cost_per_token,
  CAST(o AS DECIMAL(15, 12)) AS output_cost_per_token, last_id AS last_change_id
FROM (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY k DESC) AS rn FROM st)
WHERE rn = 1 AND present"""
