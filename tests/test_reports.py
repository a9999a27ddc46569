"""Every report with default scope against independent DuckDB SQL."""

import pytest

from agentlens import jobs
from agentlens.plans import cost, diagnostics, drilldowns, health, investigations, overview, pickers, quality, requests
from tests.compare import assert_same, duck
from tests.conftest import data_dir

# (job, reference SQL, JSON columns, whether row order is part of the result)
CASES = [
    ("total_sessions", overview.TOTAL_SESSIONS_SQL, (), False),
    ("total_questions", overview.TOTAL_QUESTIONS_SQL, (), False),
    ("total_tokens", overview.TOTAL_TOKENS_SQL, (), False),
    ("total_cost", overview.TOTAL_COST_SQL, (), False),
    ("sessions_per_day", overview.SESSIONS_PER_DAY_SQL, (), True),
    ("questions_per_day", overview.QUESTIONS_PER_DAY_SQL, (), True),
    ("daily_tokens", overview.DAILY_TOKENS_SQL, (), True),
    ("token_totals", overview.TOKEN_TOTALS_SQL, (), False),
    ("user_questions", overview.USER_QUESTIONS_SQL, (), False),
    ("recent_sessions", overview.RECENT_SESSIONS_SQL, (), True),
    ("overview_tiles", overview.OVERVIEW_TILES_SQL, (), False),
    ("session_cost_series", cost.SESSION_COST_SERIES_SQL, (), False),
    ("turn_token_series", cost.TURN_TOKEN_SERIES_SQL, (), False),
    ("usage_by_model", cost.USAGE_BY_MODEL_SQL, (), True),
    ("session_cost_breakdown", cost.SESSION_COST_BREAKDOWN_SQL, (), True),
    ("usage_by_agent", cost.USAGE_BY_AGENT_SQL, (), True),
    ("llm_cost", cost.LLM_COST_SQL, (), False),
    ("top_users_by_cost", cost.TOP_USERS_BY_COST_SQL, (), True),
    ("daily_cost_by_model", cost.DAILY_COST_BY_MODEL_SQL, (), True),
    ("total_errors", diagnostics.TOTAL_ERRORS_SQL, (), False),
    ("max_ttft", diagnostics.MAX_TTFT_SQL, (), False),
    ("success_rate", diagnostics.SUCCESS_RATE_SQL, (), False),
    ("latency_attribution", diagnostics.LATENCY_ATTRIBUTION_SQL, (), True),
    ("turn_latency_histogram", diagnostics.TURN_LATENCY_HISTOGRAM_SQL, (), True),
    ("latency_attribution_series", diagnostics.LATENCY_ATTRIBUTION_SERIES_SQL, (), False),
    ("ttft_series", diagnostics.TTFT_SERIES_SQL, (), False),
    ("slowest_tools", diagnostics.SLOWEST_TOOLS_SQL, (), True),
    ("orchestrator_handoffs", diagnostics.ORCHESTRATOR_HANDOFFS_SQL, (), True),
    ("agent_tool_distribution", diagnostics.AGENT_TOOL_DISTRIBUTION_SQL, (), True),
    ("error_details", diagnostics.ERROR_DETAILS_SQL, (), False),
    ("diagnostics_tiles", diagnostics.DIAGNOSTICS_TILES_SQL, (), False),
    ("conversation_flow", drilldowns.CONVERSATION_FLOW_SQL, (), False),
    ("session_performance_profile", drilldowns.SESSION_PERFORMANCE_PROFILE_SQL, (), False),
    ("session_duration", drilldowns.SESSION_DURATION_SQL, (), False),
    ("session_llm_call_count", drilldowns.SESSION_LLM_CALL_COUNT_SQL, (), False),
    ("session_tool_call_count", drilldowns.SESSION_TOOL_CALL_COUNT_SQL, (), False),
    ("session_trace", drilldowns.SESSION_TRACE_SQL, ("technical_details",), False),
    ("prompt_audit", drilldowns.PROMPT_AUDIT_SQL, ("prompt", "response"), False),
    ("session_tokens", drilldowns.SESSION_TOKENS_SQL, (), False),
    ("context_inflation", drilldowns.CONTEXT_INFLATION_SQL, (), True),
    ("recent_users", pickers.RECENT_USERS_SQL, (), True),
    ("recent_session_ids", pickers.RECENT_SESSION_IDS_SQL, (), True),
    ("user_session_ids", pickers.USER_SESSION_IDS_SQL, (), True),
    ("tool_names", pickers.TOOL_NAMES_SQL, (), True),
    ("agent_names", pickers.AGENT_NAMES_SQL, (), True),
    ("session_health", health.SESSION_HEALTH_SQL, (), False),
    ("log_quality_report", quality.LOG_QUALITY_REPORT_SQL, (), False),
    ("apply_scope", requests.APPLY_SCOPE_SQL, (), False),
    ("scoped_call_cost", requests.SCOPED_CALL_COST_SQL, (), False),
    ("first_failures", investigations.FIRST_FAILURES_SQL, (), False),
    ("unfinished_tool_calls", investigations.UNFINISHED_TOOL_CALLS_SQL, (), False),
    ("agent_delegations", investigations.AGENT_DELEGATIONS_SQL, (), False),
    ("unpriced_models", cost.UNPRICED_MODELS_SQL, (), True),
    ("tool_error_rates", diagnostics.TOOL_ERROR_RATES_SQL, (), True),
    ("multi_user_sessions", quality.MULTI_USER_SESSIONS_SQL, (), True),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,json_cols,ordered", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, folder_name, name, sql, json_cols, ordered):
    folder = data_dir(folder_name)
    assert_same(getattr(jobs, name)(spark, folder), duck(folder, sql), json_cols=json_cols, ordered=ordered)
