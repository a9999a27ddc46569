"""Streaming session, turn, hourly-model and per-minute error summaries.

Every job has the same shape:

1. ``readStream`` over the log files (file order, not time order);
2. a streaming ``groupBy`` aggregation in *update* mode with no watermark,
   so a row is never dropped however late it arrives -- Spark's state store,
   checkpointed under the job's folder, holds the running aggregates;
3. a ``foreachBatch`` sink that writes the changed groups (their full
   current values) as the change set of that batch, in its own folder.

The current table is the latest change of every key, found with an
aggregation combined map-side.  A micro-batch costs work in proportion to
what it changed, not to the whole table.  Replaying a micro-batch after a
restart rewrites the same folder with the same values, so a stop anywhere
neither loses nor doubles rows.

The session and turn summaries share one streaming aggregation per
(session, invocation, user): the mergeable turn partials of
:func:`agentlens.operators.turns.turn_rollup`.  Session-wide values (turn
numbering, session token totals) are derived from the stored partials in
batch, because they can change for old groups when a late row arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.functions.timeutil import MICROS_PER_HOUR, MICROS_PER_MINUTE, truncate
from agentlens.operators import turns
from agentlens.sources import store
from agentlens.sources.events import ERROR_STATUS, LLM_RESPONSE, LOG_SCHEMA, flatten
from agentlens.sources.pricing import PriceList, with_cost


def log_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the log files under ``path``; a single file is streamed from its folder."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if store.is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _changes_sink(table_dir: str):
    """foreachBatch function writing a batch's changed groups to its own folder."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{table_dir}/changes/b={batch_id:012d}")

    return sink


def current_rows(spark: SparkSession, table_dir: str, keys: list[str]) -> DataFrame | None:
    """The latest change of every key (NULL keys included), without bookkeeping columns."""
    path = f"{table_dir}/changes"
    if not store.exists(spark, path):
        return None
    changes = spark.read.parquet(path).drop("b")
    values = [c for c in changes.columns if c not in keys and c != "_batch"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _run(agg: DataFrame, table_dir: str, keys: list[str], checkpoint: str, available_now: bool = True):
    writer = (agg.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_changes_sink(table_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def turn_partials(events: DataFrame, prices: PriceList) -> DataFrame:
    """Streaming turn partials; the batch side repartitions them by session."""
    rows = with_cost(flatten(events), prices)
    return rows.groupBy(*turns.TURN_KEYS).agg(*turns.rollup_aggregates(with_query=True))


def run_turn_partials(spark: SparkSession, source: str, prices: PriceList, job_dir: str,
                      files_per_batch: int | None = None):
    """Start (and return) the streaming query keeping stored turn partials current."""
    agg = turn_partials(log_stream(spark, source, files_per_batch), prices)
    return _run(agg, f"{job_dir}/turn_partials", turns.TURN_KEYS, f"{job_dir}/_checkpoint/turn_partials")


def stored_turn_partials(spark: SparkSession, job_dir: str) -> DataFrame | None:
    """The current streaming turn partials, or None before any batch."""
    return current_rows(spark, f"{job_dir}/turn_partials", turns.TURN_KEYS)


def _partials_or_empty(spark: SparkSession, prices: PriceList, job_dir: str) -> DataFrame:
    partials = stored_turn_partials(spark, job_dir)
    if partials is None:
        # No file has arrived yet: the same aggregation over an empty log.
        empty = spark.createDataFrame([], LOG_SCHEMA)
        partials = with_cost(flatten(empty), prices).groupBy(*turns.TURN_KEYS).agg(
            *turns.rollup_aggregates(with_query=True))
    return partials


def stream_session_summary(spark: SparkSession, source: str, prices: PriceList, job_dir: str,
                           files_per_batch: int | None = None) -> DataFrame:
    """Run the stream to the end of its files, then the session summary from the stored partials."""
    q = run_turn_partials(spark, source, prices, job_dir, files_per_batch)
    q.awaitTermination()
    partials = _partials_or_empty(spark, prices, job_dir)
    return turns.session_summary_from_rollup(partials).select(*turns.SESSION_COLUMNS)


def stream_turn_summary(spark: SparkSession, source: str, prices: PriceList, job_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Run the stream to the end of its files, then the turn summary from the stored partials."""
    q = run_turn_partials(spark, source, prices, job_dir, files_per_batch)
    q.awaitTermination()
    return turns.turn_summary_from_rollup(_partials_or_empty(spark, prices, job_dir))


def hourly_model_usage(events: DataFrame, prices: PriceList) -> DataFrame:
    """Streaming calls, tokens and exact cost per UTC hour and model."""
    flat = flatten(events).filter((F.col("event_type") == F.lit(LLM_RESPONSE)) & F.col("timestamp").isNotNull())
    calls = with_cost(flat, prices)
    return (calls.groupBy(truncate(F.col("timestamp"), MICROS_PER_HOUR).alias("hour"),
                          F.col("model_version").alias("model"))
            .agg(F.count(F.lit(1)).alias("calls"), F.try_sum("total_tokens").alias("total_tokens"),
                 F.sum("call_cost").alias("cost")))


def stream_hourly_model_usage(spark: SparkSession, source: str, prices: PriceList, job_dir: str,
                              files_per_batch: int | None = None) -> DataFrame:
    """Run the hourly model usage stream to the end of its files and return the current table."""
    agg = hourly_model_usage(log_stream(spark, source, files_per_batch), prices)
    _run(agg, f"{job_dir}/hourly_model_usage", ["hour", "model"],
         f"{job_dir}/_checkpoint/hourly_model_usage").awaitTermination()
    out = current_rows(spark, f"{job_dir}/hourly_model_usage", ["hour", "model"])
    if out is None:
        out = hourly_model_usage(spark.createDataFrame([], LOG_SCHEMA), prices)
    return out.select("hour", "model", "calls", "total_tokens", F.col("cost").cast("double").alias("cost_usd"))


def minute_error_counts(events: DataFrame) -> DataFrame:
    """Streaming error counts per UTC minute, event type and agent."""
    errors = events.filter((F.col("status") == F.lit(ERROR_STATUS)) & F.col("timestamp").isNotNull())
    return (errors.groupBy(truncate(F.col("timestamp"), MICROS_PER_MINUTE).alias("minute"), "event_type", "agent")
            .agg(F.count(F.lit(1)).alias("errors")))


def stream_error_counts(spark: SparkSession, source: str, job_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Run the error count stream to the end of its files and return the current table."""
    agg = minute_error_counts(log_stream(spark, source, files_per_batch))
    _run(agg, f"{job_dir}/error_counts", ["minute", "event_type", "agent"],
         f"{job_dir}/_checkpoint/error_counts").awaitTermination()
    out = current_rows(spark, f"{job_dir}/error_counts", ["minute", "event_type", "agent"])
    if out is None:
        out = minute_error_counts(spark.createDataFrame([], LOG_SCHEMA))
    return out.select("minute", "event_type", "agent", "errors")


# Reference SQL (DuckDB, raw tables) for the final state of the streaming jobs.
def _stream_sql():
    from agentlens.functions.sqltext import FLAT_CTES, with_ctes
    from agentlens.operators.llm_calls import LLM_CALLS_CTE
    hour = "to_timestamp((epoch_us(timestamp) - epoch_us(timestamp) % 3600000000) / 1000000)"
    minute = "to_timestamp((epoch_us(timestamp) - epoch_us(timestamp) % 60000000) / 1000000)"
    hourly = with_ctes(FLAT_CTES, LLM_CALLS_CTE) + (
        f"SELECT {hour} AS hour, model, CAST(count(*) AS BIGINT) AS calls, "
        "CAST(sum(total_tokens) AS BIGINT) AS total_tokens, CAST(sum(call_cost) AS DOUBLE) AS cost_usd "
        "FROM llm_calls WHERE timestamp IS NOT NULL GROUP BY 1, 2")
    errors = with_ctes(FLAT_CTES) + (
        f"SELECT {minute} AS minute, event_type, agent, CAST(count(*) AS BIGINT) AS errors FROM flat "
        "WHERE status = 'ERROR' AND timestamp IS NOT NULL GROUP BY 1, 2, 3")
    return hourly, errors


STREAM_HOURLY_MODEL_USAGE_SQL, STREAM_ERROR_COUNTS_SQL = _stream_sql()
