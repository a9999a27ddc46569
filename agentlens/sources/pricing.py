"""The price dimension: USD per prompt and per completion token by model.

Model names match exactly as logged; case and trailing spaces make another
model.  Prices stay ``decimal(15,12)`` so sums of costs are exact and do not
depend on row order; costs become doubles only on output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE_TYPE = T.DecimalType(15, 12)
PRICE_SCHEMA = T.StructType([
    T.StructField("model_version", T.StringType()),
    T.StructField("input_cost_per_token", PRICE_TYPE),
    T.StructField("output_cost_per_token", PRICE_TYPE),
])

# A price list is a dimension with one row per model.  It is broadcast when
# the optimizer's size estimate is at most this many bytes; larger lists are
# joined with a shuffle.
BROADCAST_MAX_BYTES = 32 * 1024 * 1024


class PriceList:
    """A price list whose model names are checked to be unique.

    The check is part of the plan: a query using the list fails when a model
    appears twice, with no separate job to run first.
    """

    def __init__(self, df: DataFrame, size_bytes: int):
        self.df = df
        self.size_bytes = size_bytes

    def for_join(self) -> DataFrame:
        return F.broadcast(self.df) if self.size_bytes <= BROADCAST_MAX_BYTES else self.df


def size_estimate(df: DataFrame) -> int | None:
    """The optimizer's size estimate in bytes, or None when it has none."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def model_pricing(prices: DataFrame) -> PriceList:
    """Validate a price list: a model listed twice fails the query using it."""
    df = prices.select(
        F.col("model_version").cast("string").alias("model_version"),
        F.col("input_cost_per_token").cast(PRICE_TYPE).alias("input_cost_per_token"),
        F.col("output_cost_per_token").cast(PRICE_TYPE).alias("output_cost_per_token"),
    )
    copies = F.count(F.lit(1)).over(Window.partitionBy("model_version"))
    checked = (df.withColumn("_copies", copies)
               .filter(F.assert_true(F.col("_copies") == 1, "price list holds a model_version more than once")
                       .isNull())
               .drop("_copies"))
    size = size_estimate(df)
    return PriceList(checked, size if size is not None else BROADCAST_MAX_BYTES + 1)


COST_TYPE = T.DecimalType(38, 12)


def call_cost(prompt_tokens: Column, completion_tokens: Column, in_price: Column, out_price: Column,
              priced: Column) -> Column:
    """Exact cost of one call; 0 for an unpriced model, NULL if a count is missing."""
    amount = (prompt_tokens.cast(T.DecimalType(20, 0)) * in_price
              + completion_tokens.cast(T.DecimalType(20, 0)) * out_price)
    return (F.when(prompt_tokens.isNull() | completion_tokens.isNull(), F.lit(None).cast(COST_TYPE))
            .when(~priced, F.lit(0).cast(COST_TYPE))
            .otherwise(amount.cast(COST_TYPE)))


def with_cost(flat: DataFrame, prices: PriceList, model_col: str = "model_version") -> DataFrame:
    """Attach ``call_cost`` (exact decimal) to rows carrying a model and token counts."""
    p = prices.for_join().select(
        F.col("model_version").alias("_pm"),
        F.col("input_cost_per_token").alias("_pin"),
        F.col("output_cost_per_token").alias("_pout"),
    )
    joined = flat.join(p, flat[model_col] == p["_pm"], "left")
    return joined.withColumn(
        "call_cost",
        call_cost(F.col("prompt_tokens"), F.col("completion_tokens"), F.col("_pin"), F.col("_pout"),
                  F.col("_pm").isNotNull()),
    ).drop("_pm", "_pin", "_pout")


def exact_sum(col: str) -> Column:
    """Order-independent sum of a double cost column.

    Costs carry at most 12 decimal places, so each double converts back to
    its exact decimal; the decimal sum does not depend on row order.
    """
    return F.sum(F.col(col).cast(COST_TYPE)).cast("double")


# Reference SQL (DuckDB, raw tables).
MODEL_PRICING_SQL = "SELECT model_version, input_cost_per_token, output_cost_per_token FROM model_prices"
