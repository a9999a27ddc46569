"""Derived tables against independent DuckDB SQL over the raw tables."""

import pytest

from agentlens import jobs
from agentlens.operators import activity, llm_calls, tools, turns
from agentlens.sources import events
from tests.compare import assert_same, duck

CASES = [
    ("read_events", events.READ_EVENTS_SQL, ()),
    ("session_summary", turns.SESSION_SUMMARY_SQL, ()),
    ("turn_summary", turns.TURN_SUMMARY_SQL, ()),
    ("llm_calls", llm_calls.LLM_CALLS_SQL, ("prompt", "response")),
    ("tool_usage", tools.TOOL_USAGE_SQL, ("input_args", "output_result")),
    ("tool_usage_ordinal", tools.TOOL_USAGE_ORDINAL_SQL, ("input_args", "output_result")),
    ("agent_routing", activity.AGENT_ROUTING_SQL, ()),
    ("user_intent", activity.USER_INTENT_SQL, ()),
    ("session_transcript", activity.SESSION_TRANSCRIPT_SQL, ()),
    ("session_chronology", activity.SESSION_CHRONOLOGY_SQL, ("technical_details", "_full_details")),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,json_cols", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder_name, name, sql, json_cols):
    from tests.conftest import data_dir

    folder = data_dir(folder_name)
    assert_same(getattr(jobs, name)(spark, folder), duck(folder, sql), json_cols=json_cols)
