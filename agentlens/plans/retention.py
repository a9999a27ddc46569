"""How many users come back in the weeks after their first session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens.functions.sqltext import FLAT_CTES, with_ctes
from agentlens.functions.timeutil import utc_date
from agentlens.operators.turns import SESSION_SUMMARY_CTE


def user_retention(sessions: DataFrame) -> DataFrame:
    """Per week of first use and week since then: the users who began that week, and how many were active.

    Weeks start on Monday, UTC.  Every first week has a row for each week up
    to the last one in which anyone was active.
    """
    day = utc_date(F.col("session_start"))
    active = (sessions.filter(F.col("user_id").isNotNull() & F.col("session_start").isNotNull())
              .select("user_id", F.date_sub(day, F.weekday(day)).alias("week")).distinct())
    # A user has one row per week at most, so these lists are bounded by the calendar.
    users = active.groupBy("user_id").agg(F.min("week").alias("first_week"), F.collect_list("week").alias("weeks"))
    counts = (users.select("first_week", F.explode("weeks").alias("week"))
              .groupBy("first_week", F.floor(F.date_diff("week", "first_week") / 7).cast("int").alias("weeks_later"))
              .agg(F.count(F.lit(1)).alias("active")))
    last_week = active.agg(F.max("week")).scalar()
    begun = counts.filter(F.col("weeks_later") == 0).select("first_week", F.col("active").alias("users"))
    later = F.sequence(F.lit(0), F.floor(F.date_diff(last_week, F.col("first_week")) / 7).cast("int"))
    return (begun.select("first_week", F.explode(later).alias("weeks_later"), "users")
            .join(counts, ["first_week", "weeks_later"], "left")
            .select("first_week", "weeks_later", "users", F.coalesce("active", F.lit(0)).cast("long").alias("returning"))
            .orderBy("first_week", "weeks_later"))


# Reference SQL (DuckDB, raw tables).
USER_RETENTION_SQL = with_ctes(FLAT_CTES, SESSION_SUMMARY_CTE, """
a AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', session_start)) AS DATE) AS week
      FROM session_summary WHERE user_id IS NOT NULL AND session_start IS NOT NULL),
u AS (SELECT user_id, min(week) AS first_week FROM a GROUP BY user_id),
g AS (SELECT first_week, count(*) AS users,
        unnest(range(0, date_diff('day', first_week, (SELECT max(week) FROM a)) // 7 + 1)) AS weeks_later
      FROM u GROUP BY first_week)""") + """
SELECT first_week, CAST(weeks_later AS INTEGER) AS weeks_later, users,
  (SELECT count(*) FROM a JOIN u USING (user_id)
   WHERE u.first_week = g.first_week AND date_diff('day', u.first_week, a.week) = 7 * g.weeks_later) AS returning
FROM g ORDER BY first_week, weeks_later"""
