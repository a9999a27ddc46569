"""Every job on a folder of empty tables and on the odd tables."""

import inspect
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from agentlens import jobs

TS = pa.timestamp("us", tz="UTC")
DEC = pa.decimal128(15, 12)
LOG = [("timestamp", TS)] + [(c, pa.string()) for c in [
    "event_type", "agent", "session_id", "invocation_id", "user_id", "content", "attributes", "latency_ms",
    "status", "error_message"]]
TABLES = {
    "agent_events": LOG,
    "late_agent_events": LOG + [("delivered_at", TS)],
    "model_prices": [("model_version", pa.string()), ("input_cost_per_token", DEC), ("output_cost_per_token", DEC)],
    "price_changes": [("change_id", pa.int64()), ("model_version", pa.string()), ("input_cost_per_token", DEC),
                      ("output_cost_per_token", DEC), ("changed_at", TS), ("note", pa.string())],
    "scope_requests": [("request_id", pa.int64()), ("panel", pa.string()), ("range_from", TS), ("range_to", TS),
                       ("user_sel", pa.string()), ("session_sel", pa.string()), ("tool_sel", pa.string()),
                       ("agent_sel", pa.string()), ("requested_at", TS)],
}
JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if not name.startswith("_") and fn.__module__ == jobs.__name__)


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, fields in TABLES.items():
        pq.write_table(pa.Table.from_pylist([], schema=pa.schema(fields)), os.path.join(folder, f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty_folder, tmp_path, name):
    fn = getattr(jobs, name)
    kwargs = {"store": str(tmp_path)} if "store" in inspect.signature(fn).parameters else {}
    if name == "publish_views":
        kwargs["log_table"] = "empty_log_test"
    fn(spark, empty_folder, **kwargs).collect()


def test_tiles_of_an_empty_log(spark, empty_folder):
    row = jobs.overview_tiles(spark, empty_folder).first()
    assert (row.total_sessions, row.total_questions, row.tokens, row.usd_cost) == (0, 0, None, None)
    row = jobs.diagnostics_tiles(spark, empty_folder).first()
    assert (row.total_errors, row.max_ttft_ms, row.cost_usd, row.success_rate) == (0, None, None, None)
    assert [r.metric for r in jobs.latency_attribution(spark, empty_folder).collect()] == [
        "LLM Reasoning", "Tool Execution", "Agent Overhead"]


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_tables(spark, odd, tmp_path, name):
    fn = getattr(jobs, name)
    kwargs = {"store": str(tmp_path)} if "store" in inspect.signature(fn).parameters else {}
    if name == "publish_views":
        kwargs["log_table"] = "odd_log_test"
    assert fn(spark, odd, **kwargs).collect() is not None
