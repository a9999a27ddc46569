"""Storing the derived tables.

* :func:`refresh_derived_tables` stores copies of the session, turn and
  LLM-call tables so reports need not rescan the raw log.  Each copy is a new
  committed version (see :mod:`agentlens.sources.store`), so a stop leaves
  every table wholly old or wholly new.
* :func:`incremental_summary_refresh` recomputes only the sessions a late
  delivery touches and upserts them into the stored session summary.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agentlens.operators import llm_calls, turns
from agentlens.plans.quality import log_quality_report
from agentlens.plans.shared_views import VIEWS
from agentlens.sources import store
from agentlens.sources.events import LOG_COLUMNS, flatten
from agentlens.sources.ingest import merge_late_events
from agentlens.sources.pricing import COST_TYPE, PriceList

REFRESH_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def refresh_derived_tables(log: DataFrame, prices: PriceList, store_dir: str) -> DataFrame:
    """Store session_summary, turn_summary and llm_calls; report their row counts.

    The log's quality report is stored first, as ``log_quality_report``, so that
    every refresh shows the state of the log that it was made from.

    The turn rollup feeding both summaries is computed once and kept
    (memory, then disk) for the two writes.
    """
    spark = log.sparkSession
    store.commit(log_quality_report(log), f"{store_dir}/log_quality_report")
    flat = flatten(log)
    rollup = turns.turn_rollup(flat, prices).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = {
            "session_summary": turns.session_summary_from_rollup(rollup).select(*turns.SESSION_COLUMNS),
            "turn_summary": turns.turn_summary_from_rollup(rollup, turns.turn_queries(flat)),
            "llm_calls": llm_calls.llm_calls(flat, prices),
        }
        counts = []
        for name, df in tables.items():
            path = store.commit(df, f"{store_dir}/{name}")
            counts.append((name, spark.read.parquet(path).count()))
    finally:
        rollup.unpersist()
    return spark.createDataFrame(counts, REFRESH_SCHEMA)


def read_stored(spark: SparkSession, store_dir: str, name: str) -> DataFrame | None:
    """The current committed version of a stored table, or None."""
    return store.read_current(spark, f"{store_dir}/{name}")


def incremental_summary_refresh(late: DataFrame, prices: PriceList, store_dir: str) -> DataFrame:
    """Merge a late delivery, then recompute only the sessions it touches.

    Expects ``<store_dir>/log`` (the stored log) and
    ``<store_dir>/session_summary`` (the stored summary) to exist.  Touched
    sessions are recomputed over the merged log, each distinct event once;
    every other stored row is kept as it was, including the group of rows
    without a session id (NULL is no session).  The result is committed as
    the next version of the summary.
    """
    spark = late.sparkSession
    summary = read_stored(spark, store_dir, "session_summary")
    if summary is None:
        raise FileNotFoundError(f"no stored session summary under {store_dir}")
    touched = late.filter(F.col("session_id").isNotNull()).select("session_id").distinct()
    merged = merge_late_events(late, f"{store_dir}/log").select(*LOG_COLUMNS)
    hit = merged.join(touched, "session_id", "left_semi")
    redone = turns.session_summary(flatten(hit), prices)
    kept = summary.join(touched, "session_id", "left_anti")
    path = store.commit(kept.unionByName(redone.select(*summary.columns)), f"{store_dir}/session_summary")
    return spark.read.parquet(path)


# Reference SQL (DuckDB, raw tables).
def _catalog_sql():
    import re

    from agentlens.functions.sqltext import FLAT_CTES, with_ctes
    from agentlens.operators.llm_calls import LLM_CALLS_CTE
    from agentlens.operators.turns import SESSION_SUMMARY_CTE, TURN_SUMMARY_CTE
    objects = [("model_pricing", "table")] + [(v, "view") for v in VIEWS]
    status = ", ".join(f"('{n}', '{k}', true)" for n, k in objects)
    publish = f"SELECT * FROM (VALUES {status}) AS t(object_name, kind, ok)"
    refresh = with_ctes(FLAT_CTES, SESSION_SUMMARY_CTE, TURN_SUMMARY_CTE, LLM_CALLS_CTE) + (
        "SELECT 'session_summary' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM session_summary "
        "UNION ALL SELECT 'turn_summary', CAST(count(*) AS BIGINT) FROM turn_summary "
        "UNION ALL SELECT 'llm_calls', CAST(count(*) AS BIGINT) FROM llm_calls")

    def renamed(sql: str) -> str:
        for name in ["src", "flat", "priced", "ss_groups", "ss_resp", "session_summary"]:
            sql = re.sub(rf"\b{name}\b", f"m_{name}", sql)
        return sql.replace("FROM agent_events", "FROM merged_log")

    cols = ", ".join(LOG_COLUMNS)
    merged = f"""
merged_log AS (
  SELECT {cols} FROM (SELECT DISTINCT {cols} FROM agent_events)
  UNION ALL
  SELECT {cols} FROM (SELECT DISTINCT {cols} FROM late_agent_events) l
  WHERE NOT EXISTS (SELECT 1 FROM agent_events a WHERE """ + " AND ".join(
        f"a.{c} IS NOT DISTINCT FROM l.{c}" for c in LOG_COLUMNS) + """)
),
touched AS (SELECT DISTINCT session_id FROM late_agent_events WHERE session_id IS NOT NULL)"""
    incremental = with_ctes(FLAT_CTES, SESSION_SUMMARY_CTE, merged, renamed(FLAT_CTES),
                            renamed(SESSION_SUMMARY_CTE)) + (
        "SELECT * FROM session_summary WHERE session_id IS NULL OR session_id NOT IN (SELECT session_id FROM touched) "
        "UNION ALL SELECT * FROM m_session_summary WHERE session_id IN (SELECT session_id FROM touched)")
    return publish, refresh, incremental


PUBLISH_VIEWS_SQL, REFRESH_DERIVED_TABLES_SQL, INCREMENTAL_SUMMARY_REFRESH_SQL = _catalog_sql()


def exact_costs(calls: DataFrame) -> DataFrame:
    """Stored calls with their cost as the exact decimal ``call_cost`` that it was worked out as."""
    return calls.withColumn("call_cost", F.col("calculated_usd_cost").cast(COST_TYPE))


class StoredTables:
    """Reports' inputs read from the copies stored by :func:`refresh_derived_tables`.

    ``sessions()``, ``turns()`` and ``calls()`` are the session summary,
    turn summary and LLM calls; ``call_costs()`` adds each call's exact
    decimal cost (costs carry at most 12 decimal places, so the stored double
    converts back exactly).  Reports over them need not rescan the raw log.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.store_dir = store_dir

    def _read(self, name: str) -> DataFrame:
        df = read_stored(self.spark, self.store_dir, name)
        if df is None:
            raise FileNotFoundError(f"no stored {name} under {self.store_dir}; run refresh_derived_tables first")
        return df

    def sessions(self) -> DataFrame:
        return self._read("session_summary")

    def turns(self) -> DataFrame:
        return self._read("turn_summary")

    def calls(self) -> DataFrame:
        return self._read("llm_calls")

    def call_costs(self) -> DataFrame:
        return exact_costs(self.calls())
