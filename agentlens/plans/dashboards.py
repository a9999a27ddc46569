"""Storing the rows of many reports, each as a table of its own."""

from __future__ import annotations

import inspect
import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from agentlens.plans.shared_views import replace_external_table
from agentlens.sources import store
from agentlens.sources.folder import LogFolder

_log = logging.getLogger(__name__)


def store_reports(spark: SparkSession, source: LogFolder, reports: Iterable[Callable[..., DataFrame]], selection: dict, root: str, database: str) -> DataFrame:
    """Run each report over ``source`` and store its rows as table ``<database>.<report>``; ``report`` and ``row_count``.

    A report gets the parts of the selection that it takes.  If one fails, its
    count is NULL, its last table stays and the others go on.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    counts = []
    for report in reports:
        name, taken = report.__name__, inspect.signature(report).parameters
        try:
            path = store.commit(report(spark, source, **{k: v for k, v in selection.items() if k in taken}), f"{root}/{name}")
            count = spark.read.parquet(path).count()
            replace_external_table(spark, name, path, database=database)
            store.remove_replaced(spark, f"{root}/{name}", [path])
        except Exception:
            _log.exception("report %s failed", name)
            count = None
        counts.append((name, count))
    return spark.createDataFrame(counts, "report string, row_count long")
