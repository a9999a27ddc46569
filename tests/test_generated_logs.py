"""Jobs against the reference SQL on generated logs full of odd rows.

Every log here is made up for the test: ids, texts, payloads and prices are
generated, including truncated JSON, numbers logged as text and event types
in the wrong case.
"""

import json
import os
import tempfile
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from agentlens import jobs
from agentlens.operators import activity, llm_calls, tools, turns
from agentlens.plans import diagnostics, requests
from tests.compare import assert_same, duck

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
TYPES = ["USER_MESSAGE_RECEIVED", "AGENT_STARTING", "LLM_REQUEST", "LLM_RESPONSE", "TOOL_STARTING",
         "TOOL_COMPLETED", "AGENT_COMPLETED", "llm_response", " LLM_REQUEST", "STATE_DELTA", None]
MODELS = ["m-one", "m-two", "M-One", "m-two ", "m-unpriced", None]

# A token count as logged: a number, numeric or junk text, JSON null, or absent.
counts = st.one_of(st.integers(0, 5000), st.sampled_from(["812", "812.5", "n/a", "JSON_NULL", "ABSENT"]))


@st.composite
def payload(draw):
    kind = draw(st.integers(0, 9))
    text = draw(st.sampled_from(["hi", "Zürich? 🙂", "tab\there", "", "line\nbreak"]))
    shapes = [
        {"text_summary": text}, {"text_summary": text, "text": text + "!"}, {"prompt": text},
        {"prompt": [{"role": "user", "parts": [{"text": text}]}]}, {"request": {"prompt": text}},
        {"response": {"text": text}}, {"response": text}, {"text": text},
        {"tool": draw(st.sampled_from(["search", "Search", "lookup"])), "args": {"q": text}, "result": None},
        {"tool": "search", "output": [1, 2]},
    ]
    body = json.dumps(shapes[kind])
    if draw(st.integers(0, 9)) == 0:
        body = body[: len(body) // 2]  # truncated on purpose
    return draw(st.sampled_from([body, body, body, None]))


@st.composite
def attributes(draw):
    usage = {}
    for key in ["prompt_token_count", "candidates_token_count", "total_token_count"]:
        v = draw(counts)
        if v != "ABSENT":
            usage[key] = None if v == "JSON_NULL" else v
    attrs = {"root_agent_name": draw(st.sampled_from(["root", "other", None])),
             "model_version": draw(st.sampled_from(MODELS)),
             "usage_metadata": usage,
             "session_metadata": {"state": {"state": {"user:timezone": draw(st.sampled_from(["UTC", "Asia/Tokyo"]))}}}}
    text = json.dumps(attrs, ensure_ascii=draw(st.booleans()))
    return draw(st.sampled_from([text, text, None, "{bad"]))


@st.composite
def event(draw):
    ts = draw(st.one_of(st.none(), st.integers(0, 600_000).map(lambda ms: T0 + timedelta(milliseconds=ms))))
    total = draw(st.one_of(st.none(), st.integers(0, 3000), st.just("15")))
    latency = None if total is None else json.dumps({"total_ms": total, "time_to_first_token_ms": 5})
    return {
        "timestamp": ts,
        "event_type": draw(st.sampled_from(TYPES)),
        "agent": draw(st.sampled_from(["root", "helper", None])),
        "session_id": draw(st.sampled_from(["s1", "s2", "s3", None])),
        "invocation_id": draw(st.sampled_from(["e-1", "e-2", "e-3", None])),
        "user_id": draw(st.sampled_from(["u1", "o'hara", "U1", None])),
        "content": draw(payload()),
        "attributes": draw(attributes()),
        "latency_ms": latency,
        "status": draw(st.sampled_from(["OK", "ERROR", "error", None])),
        "error_message": draw(st.sampled_from([None, "boom"])),
    }


def _write(rows) -> str:
    folder = tempfile.mkdtemp(prefix="agentlens-generated-")
    ts = pa.timestamp("us", tz="UTC")
    schema = pa.schema([("timestamp", ts)] + [(c, pa.string()) for c in [
        "event_type", "agent", "session_id", "invocation_id", "user_id", "content", "attributes", "latency_ms",
        "status", "error_message"]])
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, "agent_events.parquet"))
    late = pa.Table.from_pylist([dict(r, delivered_at=T0) for r in rows[:3]],
                                schema=schema.append(pa.field("delivered_at", ts)))
    pq.write_table(late, os.path.join(folder, "late_agent_events.parquet"))
    dec = pa.decimal128(15, 12)
    from decimal import Decimal
    prices = pa.Table.from_pylist(
        [{"model_version": "m-one", "input_cost_per_token": Decimal("0.000001000000"),
          "output_cost_per_token": Decimal("0.000002000000")},
         {"model_version": "m-two", "input_cost_per_token": Decimal("0.000000500000"),
          "output_cost_per_token": Decimal("0.000004000000")}],
        schema=pa.schema([("model_version", pa.string()), ("input_cost_per_token", dec),
                          ("output_cost_per_token", dec)]))
    pq.write_table(prices, os.path.join(folder, "model_prices.parquet"))
    req_schema = pa.schema([("request_id", pa.int64()), ("panel", pa.string()), ("range_from", ts), ("range_to", ts),
                            ("user_sel", pa.string()), ("session_sel", pa.string()), ("tool_sel", pa.string()),
                            ("agent_sel", pa.string()), ("requested_at", ts)])
    reqs = [{"request_id": i, "panel": "p", "range_from": lo, "range_to": hi, "user_sel": u, "session_sel": s,
             "tool_sel": None, "agent_sel": None, "requested_at": T0}
            for i, (lo, hi, u, s) in enumerate([
                (None, None, None, None), (T0 + timedelta(seconds=100), T0 + timedelta(seconds=400), "u1", None),
                (None, T0 + timedelta(seconds=300), None, "s1"), (T0 + timedelta(seconds=500), T0, None, None),
                (T0, None, "o'hara", "s2"), (None, None, "Select_User", "--")])]
    pq.write_table(pa.Table.from_pylist(reqs, schema=req_schema), os.path.join(folder, "scope_requests.parquet"))
    pc_schema = pa.schema([("change_id", pa.int64()), ("model_version", pa.string()), ("input_cost_per_token", dec),
                           ("output_cost_per_token", dec), ("changed_at", ts), ("note", pa.string())])
    pq.write_table(pa.Table.from_pylist([], schema=pc_schema), os.path.join(folder, "price_changes.parquet"))
    return folder


CHECKS = [
    ("session_summary", turns.SESSION_SUMMARY_SQL, ()),
    ("turn_summary", turns.TURN_SUMMARY_SQL, ()),
    ("llm_calls", llm_calls.LLM_CALLS_SQL, ("prompt", "response")),
    ("tool_usage", tools.TOOL_USAGE_SQL, ("input_args", "output_result")),
    ("tool_usage_ordinal", tools.TOOL_USAGE_ORDINAL_SQL, ("input_args", "output_result")),
    ("session_transcript", activity.SESSION_TRANSCRIPT_SQL, ()),
    ("agent_tool_distribution", diagnostics.AGENT_TOOL_DISTRIBUTION_SQL, ()),
    ("scoped_call_cost", requests.SCOPED_CALL_COST_SQL, ()),
]


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event(), min_size=1, max_size=60), st.integers(0, 10))
def test_generated_logs_match_reference_sql(spark, rows, repeats):
    rows = rows + rows[:repeats]  # exact repeated deliveries
    folder = _write(rows)
    for name, sql, json_cols in CHECKS:
        assert_same(getattr(jobs, name)(spark, folder), duck(folder, sql), json_cols=json_cols)
