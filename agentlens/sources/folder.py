"""A folder of Parquet tables: the log, late deliveries, prices and requests.

Each table is ``<folder>/<name>.parquet`` and is read by column name with its
declared schema, so extra columns in the files are ignored.  :class:`NamedLog`
takes the log from a table in the catalog instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agentlens.functions.timeutil import ts_literal, utc_date
from agentlens.sources.events import LATE_SCHEMA, LOG_SCHEMA, flatten
from agentlens.sources.pricing import PRICE_SCHEMA, PRICE_TYPE, PriceList, model_pricing

PRICE_CHANGE_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("input_cost_per_token", PRICE_TYPE),
    T.StructField("output_cost_per_token", PRICE_TYPE),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
])

SCOPE_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("panel", T.StringType()),
    T.StructField("range_from", T.TimestampType()),
    T.StructField("range_to", T.TimestampType()),
    T.StructField("user_sel", T.StringType()),
    T.StructField("session_sel", T.StringType()),
    T.StructField("tool_sel", T.StringType()),
    T.StructField("agent_sel", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])


@dataclass
class LogFolder:
    spark: SparkSession
    path: str
    # Stored copies of derived tables, by name, for reports to read instead of the log.
    derived: dict[str, DataFrame] = field(default_factory=dict)

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path.rstrip('/')}/{name}.parquet")

    def table_path(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}.parquet"

    def log(self) -> DataFrame:
        return self._read("agent_events", LOG_SCHEMA)

    def late(self) -> DataFrame:
        return self._read("late_agent_events", LATE_SCHEMA)

    def flat(self, start: datetime | str | None = None, end: datetime | str | None = None) -> DataFrame:
        """The flattened log.

        Reports that use only events from ``start`` to ``end`` name both, so that
        of a log partitioned by ``event_day`` only these days are read.
        """
        if "flat" in self.derived:
            return self.derived["flat"]
        log = self.log()
        if "event_day" in log.columns:
            if start is not None:
                log = log.where(F.col("event_day") >= utc_date(ts_literal(start)))
            if end is not None:
                log = log.where(F.col("event_day") <= utc_date(ts_literal(end)))
        return flatten(log)

    def price_table(self) -> DataFrame:
        return self._read("model_prices", PRICE_SCHEMA)

    def prices(self) -> PriceList:
        return model_pricing(self.price_table())

    def price_changes(self) -> DataFrame:
        return self._read("price_changes", PRICE_CHANGE_SCHEMA)

    def scope_requests(self) -> DataFrame:
        return self._read("scope_requests", SCOPE_REQUEST_SCHEMA)


class NamedLog(LogFolder):
    """The log in a catalog table, with prices and the other tables from a folder.

    The table's files are listed once, so everything read from one object
    describes the same state of the log.
    """

    def __init__(self, spark: SparkSession, table: str, path: str):
        super().__init__(spark, path)
        spark.catalog.refreshTable(table)
        self._log = spark.table(table)

    def log(self) -> DataFrame:
        return self._log
