"""A stored log together with the session, turn and call tables derived from it.

The four tables are versions in folders of their own.  One small table, the
*state*, names the version of each that counts.  A change writes new versions
first and then commits one new state, so readers see all tables before the
change or all after it, and a stopped change is simply run again.

Late rows and erased rows change nothing beyond their sessions: totals,
prompts, questions and turn numbers never cross sessions.  So only the sessions
touched are worked out again, from only the days that they cover; all other
stored rows are kept as they are.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.functions.timeutil import utc_date
from agentlens.operators import llm_calls, turns
from agentlens.sources import store
from agentlens.sources.events import LOG_COLUMNS, flatten
from agentlens.sources.ingest import STORED_SCHEMA, ingest_agent_events, lookup, merge_into
from agentlens.sources.pricing import PriceList

_log = logging.getLogger(__name__)

DERIVED = ["session_summary", "turn_summary", "llm_calls"]


def derive(log: DataFrame, prices: PriceList) -> dict[str, DataFrame]:
    """The derived tables over rows of the log."""
    flat = flatten(log.select(*LOG_COLUMNS))
    return {"session_summary": turns.session_summary(flat, prices), "turn_summary": turns.turn_summary(flat, prices), "llm_calls": llm_calls.llm_calls(flat, prices)}


def _sessions(rows: DataFrame) -> DataFrame:
    """The sessions of ``rows`` as hashes of their ids, NULL being one too; sessions that share a hash are touched together."""
    return rows.select(F.xxhash64("session_id").alias("touched")).distinct()


def _of_sessions(rows: DataFrame, touched: DataFrame, how: str) -> DataFrame:
    """``rows`` of the touched sessions (``left_semi``) or of the others (``left_anti``)."""
    return rows.join(touched, F.xxhash64("session_id") == F.col("touched"), how)


class LogStore:
    """The stored log and its derived tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _paths(self) -> dict[str, str]:
        state = store.read_current(self.spark, f"{self.root}/state", "name string, path string")
        if state is None:
            raise FileNotFoundError(f"no stored log under {self.root}")
        return {r.name: r.path for r in state.collect()}

    def read(self, name: str) -> DataFrame:
        """The stored ``log`` or one of the derived tables."""
        path = self._paths()[name]
        return self.spark.read.schema(STORED_SCHEMA).parquet(path) if name == "log" else self.spark.read.parquet(path)

    def _commit(self, tables: dict[str, DataFrame], paths: dict[str, str]) -> None:
        """Write the tables as new versions and make them count together; ``paths`` names those that stay."""
        paths = paths | {name: store.commit(rows, f"{self.root}/{name}", ["event_day"] if name == "log" else None) for name, rows in tables.items()}
        state = self.spark.createDataFrame(list(paths.items()), "name string, path string").coalesce(1)
        store.commit(state, f"{self.root}/state")

    def create(self, log: DataFrame, prices: PriceList) -> None:
        """Store the distinct rows of a log and the tables derived from them."""
        stored = ingest_agent_events([log], f"{self.root}/log")
        self._commit(derive(stored, prices), {"log": store.current_version(self.spark, f"{self.root}/log")})

    def _rederived(self, log: DataFrame, touched: DataFrame, prices: PriceList, days: set) -> dict[str, DataFrame]:
        """The derived tables with the touched sessions worked out anew from ``log``.

        ``days`` are days to read besides those that the stored turns of these
        sessions cover; rows without a time are always read.
        """
        covered = _of_sessions(self.read("turn_summary"), touched, "left_semi").where("turn_start IS NOT NULL")
        covered = covered.select(F.explode(F.sequence(utc_date(F.col("turn_start")), utc_date(F.col("turn_end")))).alias("day")).distinct()
        days = {r.day for r in covered.collect()} | days
        rows = log.where(F.col("event_day").isin(sorted(days - {None})) | F.col("event_day").isNull())
        anew = derive(_of_sessions(rows, touched, "left_semi"), prices)
        return {name: _of_sessions(self.read(name), touched, "left_anti").unionByName(anew[name]) for name in DERIVED}

    def add_late_events(self, late: DataFrame, prices: PriceList) -> None:
        """Merge a late delivery into the log and bring the derived tables up to date.

        All sessions of the delivery count as touched, also those whose rows the
        log already has: a run that was stopped after the merge then still
        finishes the rest.
        """
        paths = self._paths()
        merged = merge_into(late, paths["log"])
        days = {r.day for r in late.select(utc_date(F.col("timestamp")).alias("day")).distinct().collect()}
        with lookup(_sessions(late)) as touched:
            self._commit(self._rederived(merged, touched, prices, days), {"log": paths["log"]})
        self._tidy(versions=2)

    def erase_users(self, users: list[str], prices: PriceList) -> DataFrame:
        """Erase all rows of the users from the log and the derived tables; per UTC day the rows erased and left.

        Rows without a user go with their session if its other rows all belong to
        these users.  The report is stored before anything else and
        counts with the new state, so a stopped run leaves the old state whole.
        """
        log = self.read("log")
        listed = F.col("user_id").isin(users) if users else F.lit(False)
        # The stored summary has a row for each session and user.
        known = self.read("session_summary").where("user_id IS NOT NULL AND session_id IS NOT NULL")
        owned = known.groupBy(F.col("session_id").alias("owned_id")).agg(F.min(listed).alias("owned")).where("owned").select("owned_id")
        with lookup(owned) as owned:
            marked = log.join(owned, F.col("user_id").isNull() & (F.col("session_id") == F.col("owned_id")), "left")
            marked = marked.withColumn("erased", F.coalesce(listed, F.lit(False)) | F.col("owned_id").isNotNull()).drop("owned_id")
            report = marked.groupBy("event_day").agg(F.count_if("erased").alias("rows_erased"), F.count_if(~F.col("erased")).alias("rows_left"))
            report = self.spark.read.parquet(store.commit(report, f"{self.root}/erasures"))
            rest = marked.where(~F.col("erased")).drop("erased")
            with lookup(_sessions(marked.where("erased"))) as touched:
                self._commit({"log": rest} | self._rederived(rest, touched, prices, set()), {})
        left = self._tidy(versions=1)
        if left:
            _log.warning("stored by earlier runs and may hold erased rows, remove them: %s", ", ".join(left))
        return report

    def _tidy(self, versions: int) -> list[str]:
        """Remove replaced versions that this process wrote, but for the newest ``versions`` states' own."""
        paths = self._paths()
        left = []
        for name, path in paths.items():
            number = int(path.rsplit("/v", 1)[1])
            keep = [f"{self.root}/{name}/v{n:08d}" for n in range(number - versions + 1, number + 1)]
            left += store.remove_replaced(self.spark, f"{self.root}/{name}", keep)
        return left
