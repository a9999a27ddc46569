"""Sliced positions, previous values and running totals equal plain windows."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from agentlens.functions.prefix import minute_slice, position, previous, running_totals

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def rows(spark):
    data = []
    for i in range(3000):
        key = "hot" if i % 10 else ("cold" if i % 20 else None)
        ts = None if i % 97 == 0 else T0 + timedelta(seconds=(i * 7) % 1800)  # ties and NULL times
        data.append((key, ts, i, i % 5))
    return spark.createDataFrame(data, "k string, ts timestamp, id long, w long")


def _by(df, cols):
    return {r["id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_position_equals_row_number(rows):
    order = [F.col("ts").asc_nulls_first(), F.col("id").asc()]
    got = position(rows, ["k"], order, minute_slice(F.col("ts")), "pos")
    exp = rows.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy(*order)))
    assert _by(got, ["pos"]) == _by(exp, ["pos"])


def test_previous_equals_lag(rows):
    order = [F.col("ts").asc_nulls_first(), F.col("id").asc()]
    got = previous(rows, ["k"], order, "ts", minute_slice(F.col("ts")), "prev")
    exp = rows.withColumn("prev", F.lag("ts").over(Window.partitionBy("k").orderBy(*order)))
    assert _by(got, ["prev"]) == _by(exp, ["prev"])


def test_running_totals_equal_window_sums(rows):
    order = [F.col("ts").asc_nulls_first(), F.col("id").asc()]
    got = running_totals(rows, ["k"], order, ["w"], minute_slice(F.col("ts")))
    w = Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    exp = rows.withColumn("run_w", F.sum("w").over(w))
    assert _by(got, ["run_w"]) == _by(exp, ["run_w"])
    assert got.count() == rows.count()
