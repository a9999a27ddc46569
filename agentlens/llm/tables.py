"""Intermediate tables that outlive a lost executor."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEYS = 10_000


def stored(frame: DataFrame) -> DataFrame:
    """The frame written once as Parquet to the shared folder that ``spark.checkpoint.dir`` names, and read again."""
    session = frame.sparkSession
    folder = session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    path = f"{folder.rstrip('/')}/llm-{uuid4().hex}"
    frame.write.parquet(path)
    return session.read.schema(frame.schema).parquet(path)


def join_counted(rows: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns that ``counts`` has for their ``key``; keys without counts go.

    ``counts`` has one row for each key, and says in ``n`` how many rows have it.
    Keys with more than one in ``HOT_KEYS`` of all rows are so few that they are
    broadcast, so no task has to take all rows of a hot key.
    """
    limit = (counts.agg(F.sum("n")).first()[0] or 0) / HOT_KEYS
    hot = F.broadcast(counts.where(F.col("n") > limit))
    rest = rows.join(hot.select(key), key, "left_anti").join(counts.where(F.col("n") <= limit), key)
    return rows.join(hot, key).unionByName(rest)
