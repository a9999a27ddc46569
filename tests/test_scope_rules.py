"""Scope normalisation and predicates."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from agentlens.functions.scope import Scope
from agentlens.functions.timeutil import to_utc_micros

T0 = datetime(2026, 3, 10, tzinfo=timezone.utc)


def test_placeholders_mean_nothing_selected():
    for user in (None, "", "Select_User", "--", "All"):
        assert Scope.of(user=user).user is None
    for session in (None, "", "Select_Session", "--", "All"):
        assert Scope.of(session=session).session is None
    assert Scope.of(tool="All", agent="All").tool is None
    # Only the exact placeholders count: other text is a real selection.
    assert Scope.of(user="all", session=" All", tool="--", agent="").tool == "--"
    assert Scope.of(user="all").user == "all" and Scope.of(agent="").agent == ""


def test_naive_times_are_utc():
    assert to_utc_micros("2026-03-10") == to_utc_micros(T0)
    assert to_utc_micros("2026-03-10T00:00:00Z") == to_utc_micros(T0)
    assert to_utc_micros(datetime(2026, 3, 10)) == to_utc_micros(T0)
    tokyo = timezone(timedelta(hours=9))
    assert to_utc_micros(datetime(2026, 3, 10, 9, tzinfo=tokyo)) == to_utc_micros(T0)


def test_range_is_inclusive_and_open_sides_keep_null_times(spark):
    df = spark.createDataFrame([(T0 - timedelta(microseconds=1),), (T0,), (T0 + timedelta(hours=1),), (None,)],
                               "t timestamp")

    def kept(scope):
        return df.filter(scope.time("t")).count()

    assert kept(Scope.of()) == 4
    assert kept(Scope.of(start=T0)) == 2
    assert kept(Scope.of(end=T0)) == 2
    assert kept(Scope.of(start=T0, end=T0)) == 1
    assert kept(Scope.of(start=T0 + timedelta(hours=2), end=T0)) == 0
    assert Scope.of(start=T0 + timedelta(hours=2), end=T0).empty_range


def test_selection_never_matches_null(spark):
    df = spark.createDataFrame([("u1", "s1"), (None, "s1"), ("u1", None), ("o'hara", "s2")], "u string, s string")
    assert df.filter(Scope.of(user="u1").ids(user="u", session="s")).count() == 2
    assert df.filter(Scope.of(user="o'hara", session="s2").ids(user="u", session="s")).count() == 1
    assert df.filter(Scope.of(session="s1").ids(user="u", session="s") & F.col("u").isNull()).count() == 1
