"""Running totals, positions and previous values per key, balanced for hot keys.

A window partitioned only by a key puts a key that holds most rows in one
task.  Here each key's rows are cut into *slices* by a caller-given column
that never decreases along the order (for time-ordered rows, a time bucket).
Windows run inside each (key, slice); each slice then adds what its key's
earlier slices carry -- their totals, or their last value -- taken from a
small table with one row per (key, slice).  Slices are a function of the
data, so every use of them agrees and a retried task computes the same ones.
Keys may be NULL; NULL keys form one group, as in a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agentlens.functions.timeutil import MICROS_PER_MINUTE

# Slice of rows with a NULL order time: before every real time.
_FIRST_SLICE = -(2 ** 62)


def minute_slice(ts: Column) -> Column:
    """Minute bucket of ``ts``; NULL times take a slice before all others."""
    us = F.unix_micros(ts)
    return F.coalesce(((us - F.pmod(us, F.lit(MICROS_PER_MINUTE))) / F.lit(MICROS_PER_MINUTE)).cast("long"),
                      F.lit(_FIRST_SLICE).cast("long"))


def _join_slices(rows: DataFrame, per_slice: DataFrame, keys: list[str]) -> DataFrame:
    cond = [rows[k].eqNullSafe(per_slice[f"_k_{k}"]) for k in keys] + [rows["_slice"] == per_slice["_s"]]
    return rows.join(per_slice, cond, "inner")


def _per_slice(df: DataFrame, keys: list[str], aggs: list[Column]) -> DataFrame:
    return df.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_slice").alias("_s")).agg(*aggs)


def running_totals(df: DataFrame, keys: list[str], order: list[Column], values: list[str],
                   slice_col: Column) -> DataFrame:
    """Add ``run_<v>``: the sum of ``v`` over rows of the same key up to this row.

    ``slice_col`` must not decrease along ``order`` within a key.  Rows tied
    on every order column are summed in any order, so callers order the rows
    whose running value they read so that they are not tied with others.
    """
    sliced = df.withColumn("_slice", slice_col)
    local = Window.partitionBy(*keys, "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    with_local = sliced.select("*", *[F.sum(v).over(local).alias(f"_loc_{v}") for v in values])
    totals = _per_slice(sliced, keys, [F.sum(v).alias(f"_tot_{v}") for v in values])
    earlier = Window.partitionBy(*[f"_k_{k}" for k in keys]).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[f"_k_{k}" for k in keys], "_s",
                            *[F.coalesce(F.sum(f"_tot_{v}").over(earlier), F.lit(0)).alias(f"_off_{v}")
                              for v in values])
    return _join_slices(with_local, offsets, keys).select(
        *df.columns, *[(F.col(f"_loc_{v}") + F.col(f"_off_{v}")).alias(f"run_{v}") for v in values])


def position(df: DataFrame, keys: list[str], order: list[Column], slice_col: Column, name: str) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its key, by ``order``.

    ``order`` must be a total order within a key (it equals ``row_number``).
    """
    out = running_totals(df.withColumn("_one", F.lit(1).cast("long")), keys, order, ["_one"], slice_col)
    return out.withColumnRenamed("run__one", name).drop("_one")


def previous(df: DataFrame, keys: list[str], order: list[Column], value: str, slice_col: Column,
             name: str) -> DataFrame:
    """Add ``name``: ``value`` of the previous row of the same key, by ``order``.

    The last row of a slice must hold the slice's greatest ``value`` (true
    when ``value`` is the leading order column, as for a time).
    """
    sliced = df.withColumn("_slice", slice_col)
    local = Window.partitionBy(*keys, "_slice").orderBy(*order)
    with_lag = sliced.select("*", F.lag(value).over(local).alias("_lag"),
                             F.row_number().over(local).alias("_rn"))
    last = _per_slice(sliced, keys, [F.max(value).alias("_last")])
    earlier = Window.partitionBy(*[f"_k_{k}" for k in keys]).orderBy("_s")
    carried = last.select(*[f"_k_{k}" for k in keys], "_s", F.lag("_last").over(earlier).alias("_carry"))
    joined = _join_slices(with_lag, carried, keys)
    return joined.select(*df.columns, F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lag")).alias(name))
