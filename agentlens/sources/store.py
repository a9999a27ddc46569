"""Stored tables that are replaced whole and atomically.

A stored table is a folder of versions ``v00000001``, ``v00000002``...  A
version counts once Spark's job commit has written its ``_SUCCESS`` marker;
readers take the newest committed version.  A job stopped mid-write leaves
an uncommitted version that readers ignore, so a table is always either
wholly old or wholly new, and a rerun simply commits the next version.

The folder lives under the shared location named by ``spark.checkpoint.dir``
unless the caller passes one, so every executor and a restarted driver see
the same files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v"
# Stored tables hold much text, which this packs far smaller than Spark's default does.
COMPRESSION = "zstd"
# Versions that this process wrote; only these may be removed again.
_written: set[str] = set()


def store_root(spark: SparkSession, explicit: str | None = None) -> str:
    """Root folder for stored tables: the caller's, else the checkpoint folder."""
    if explicit:
        return explicit.rstrip("/")
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("no store folder: pass one or set spark.checkpoint.dir")
    return root.rstrip("/") + "/agentlens"


def store_for(spark: SparkSession, source: str, explicit: str | None = None) -> str:
    """A stable store folder for the tables derived from one source folder."""
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{store_root(spark, explicit)}/{digest}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    fs, jpath, _ = _fs(spark, path)
    return fs.exists(jpath)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path is a file rather than a folder."""
    fs, jpath, _ = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def _versions(spark: SparkSession, table_dir: str) -> list[tuple[int, bool]]:
    fs, jpath, jvm = _fs(spark, table_dir)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX) and name[1:].isdigit():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((int(name[1:]), done))
    return sorted(out)


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Folder of the newest committed version, or None."""
    done = [v for v, ok in _versions(spark, table_dir) if ok]
    return f"{table_dir}/{_PREFIX}{done[-1]:08d}" if done else None


def commit(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the next version of the table and return its folder."""
    spark = df.sparkSession
    versions = _versions(spark, table_dir)
    nxt = (versions[-1][0] + 1) if versions else 1
    path = f"{table_dir}/{_PREFIX}{nxt:08d}"
    writer = df.write.mode("overwrite").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _written.add(path)
    return path


def remove_replaced(spark: SparkSession, table_dir: str, keep: list[str]) -> list[str]:
    """Remove the versions of a table that this process wrote, but for those in ``keep``.

    Versions that another run wrote stay; their folders are returned, for their owner to remove.
    """
    left = []
    for number, _ in _versions(spark, table_dir):
        path = f"{table_dir}/{_PREFIX}{number:08d}"
        if path in keep:
            continue
        if path in _written:
            fs, jpath, _ = _fs(spark, path)
            fs.delete(jpath, True)
            _written.discard(path)
        else:
            left.append(path)
    return left


def read_current(spark: SparkSession, table_dir: str, schema=None) -> DataFrame | None:
    """The newest committed version as a DataFrame, or None."""
    path = current_version(spark, table_dir)
    if path is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
