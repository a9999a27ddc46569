"""Runnable jobs: each reads a folder of tables and returns a DataFrame.

Every function takes ``(spark, folder, ...)`` where ``folder`` holds
``agent_events.parquet``, ``late_agent_events.parquet``,
``model_prices.parquet``, ``price_changes.parquet`` and
``scope_requests.parquet``.  Reports also take a
:class:`~agentlens.sources.folder.NamedLog` in its place, for a log in a catalog table.  Optional keyword arguments narrow the scope;
the defaults select everything.  Jobs that store tables write under the
shared folder named by ``spark.checkpoint.dir`` unless ``store`` is given.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.functions.scope import Scope
from agentlens.operators import activity, llm_calls as calls_op, tools, turns
from agentlens.plans import (
    catalog, cost, dashboards, diagnostics, drilldowns, health, investigations, overview, pickers, quality, requests, restatements,
    retention, shared_views, topics,
)
from agentlens.plans.log_store import LogStore, derive
from agentlens.sources import store as store_mod
from agentlens.sources.events import read_events as flatten_public
from agentlens.sources.folder import LogFolder, NamedLog
from agentlens.sources.ingest import ingest_agent_events as ingest_rows, merge_late_events as merge_rows
from agentlens.sources.price_edits import apply_price_changes as merge_prices
from agentlens.streaming import summaries as streams

Time = datetime | str | None


def _scope(start: Time = None, end: Time = None, user=None, session=None, tool=None, agent=None) -> Scope:
    return Scope.of(start=start, end=end, user=user, session=session, tool=tool, agent=agent)


def _source(spark: SparkSession, folder: str | LogFolder) -> LogFolder:
    return folder if isinstance(folder, LogFolder) else LogFolder(spark, folder)


def _ctx(spark: SparkSession, folder: str | LogFolder, start: Time = None, end: Time = None):
    f = _source(spark, folder)
    return f, f.flat(start, end), f.prices()


# Foundations ---------------------------------------------------------------

def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every log row with the JSON fields the reports use as typed columns."""
    return flatten_public(_source(spark, folder).log())


def model_pricing(spark: SparkSession, folder: str) -> DataFrame:
    """The price list, failing when a model is listed twice."""
    return _source(spark, folder).prices().df


def apply_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Each dashboard request normalised into a scope (placeholders mean none, reversed ranges are empty)."""
    return requests.apply_scope(_source(spark, folder).scope_requests())


# Derived tables ------------------------------------------------------------

def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per session and user: span, turns, message/call/tool/error counts, session tokens and cost, peak
    first-token time.
    """
    _, flat, prices = _ctx(spark, folder)
    return turns.session_summary(flat, prices)


def turn_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per turn and user: first question, position in the session, counts, tokens, cost, LLM/tool/overhead split."""
    _, flat, prices = _ctx(spark, folder)
    return turns.turn_summary(flat, prices)


def llm_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Per model response: model, tokens, cost, the turn's prompt and the answer."""
    _, flat, prices = _ctx(spark, folder)
    return calls_op.llm_calls(flat, prices)


def tool_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Every start paired with every completion of the same tool in the same turn."""
    return tools.tool_usage(_source(spark, folder).flat(), pairing="all")


def tool_usage_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """The nth start of a tool in a turn paired with its nth completion."""
    return tools.tool_usage(_source(spark, folder).flat(), pairing="ordinal")


def agent_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Model requests and agent completions with the root orchestrator and the handling agent."""
    return activity.agent_routing(_source(spark, folder).flat())


def user_intent(spark: SparkSession, folder: str) -> DataFrame:
    """User messages with their summary and the user's time zone."""
    return activity.user_intent(_source(spark, folder).flat())


def session_transcript(spark: SparkSession, folder: str) -> DataFrame:
    """User messages plus each turn's final answer, as speaker and message."""
    return activity.session_transcript(_source(spark, folder).flat())


def session_chronology(spark: SparkSession, folder: str) -> DataFrame:
    """Every known event as a labelled step with actor, duration, message and details."""
    return activity.session_chronology(_source(spark, folder).flat())


# Overview ------------------------------------------------------------------

def _sessions(spark, folder):
    f, flat, prices = _ctx(spark, folder)
    return f.derived["session_summary"] if "session_summary" in f.derived else turns.session_summary(flat, prices)


def _intent(spark, folder, start: Time = None, end: Time = None):
    return activity.user_intent(_source(spark, folder).flat(start, end))


def total_sessions(spark: SparkSession, folder: str, start: Time = None, end: Time = None) -> DataFrame:
    """Home-page tiles over sessions started (or messages sent) in range."""
    return overview.total_sessions(_sessions(spark, folder), _scope(start, end))


def total_questions(spark: SparkSession, folder: str, start: Time = None, end: Time = None) -> DataFrame:
    """Home-page tiles over sessions started (or messages sent) in range."""
    return overview.total_questions(_intent(spark, folder, start, end), _scope(start, end))


def total_tokens(spark: SparkSession, folder: str, start: Time = None, end: Time = None) -> DataFrame:
    """Home-page tiles over sessions started (or messages sent) in range."""
    return overview.total_tokens(_sessions(spark, folder), _scope(start, end))


def total_cost(spark: SparkSession, folder: str, start: Time = None, end: Time = None) -> DataFrame:
    """Home-page tiles over sessions started (or messages sent) in range."""
    return overview.total_cost(_sessions(spark, folder), _scope(start, end))


def sessions_per_day(spark: SparkSession, folder: str, start: Time = None, end: Time = None) -> DataFrame:
    """UTC daily series."""
    return overview.sessions_per_day(_sessions(spark, folder), _scope(start, end))


def approx_sessions_per_day(spark: SparkSession, folder: str, start: Time = None, end: Time = None) -> DataFrame:
    """Daily distinct sessions from a sketch, exact for small days."""
    return overview.approx_sessions_per_day(_sessions(spark, folder), _scope(start, end))


def questions_per_day(spark: SparkSession, folder: str, start: Time = None, end: Time = None) -> DataFrame:
    """UTC daily series."""
    return overview.questions_per_day(_intent(spark, folder, start, end), _scope(start, end))


def daily_tokens(spark: SparkSession, folder: str, start: Time = None, end: Time = None) -> DataFrame:
    """UTC daily series."""
    return overview.daily_tokens(_sessions(spark, folder), _scope(start, end))


def token_totals(spark: SparkSession, folder: str, start: Time = None, end: Time = None) -> DataFrame:
    """Range totals of the daily token series."""
    return overview.token_totals(_sessions(spark, folder), _scope(start, end))


def user_questions(spark: SparkSession, folder: str, start: Time = None, end: Time = None, user=None,
                   session=None) -> DataFrame:
    """User message summaries, newest first."""
    return overview.user_questions(_intent(spark, folder, start, end), _scope(start, end, user, session))


def recent_sessions(spark: SparkSession, folder: str, start: Time = None, end: Time = None) -> DataFrame:
    """The 20 latest sessions."""
    return overview.recent_sessions(_sessions(spark, folder), _scope(start, end))


def overview_tiles(spark: SparkSession, folder: str, start: Time = None, end: Time = None) -> DataFrame:
    """The four home-page tiles from one scan."""
    _, flat, prices = _ctx(spark, folder)
    return overview.overview_tiles(flat, prices, _scope(start, end))


# Cost ----------------------------------------------------------------------

def _call_costs(spark, folder, start: Time = None, end: Time = None):
    f, flat, prices = _ctx(spark, folder, start, end)
    return catalog.exact_costs(f.derived["llm_calls"]) if "llm_calls" in f.derived else calls_op.llm_call_costs(flat, prices)


def _turn_rows(spark, folder):
    """Turn rows for reports that never show the question."""
    f, flat, prices = _ctx(spark, folder)
    return f.derived["turn_summary"] if "turn_summary" in f.derived else turns.turn_summary(flat, prices, with_query=False)


def session_cost_series(spark: SparkSession, folder: str, start: Time = None, end: Time = None, user=None,
                        session=None) -> DataFrame:
    """Cost per session and tokens per turn at their start times."""
    return cost.session_cost_series(_sessions(spark, folder), _scope(start, end, user, session))


def turn_token_series(spark: SparkSession, folder: str, start: Time = None, end: Time = None, user=None,
                      session=None) -> DataFrame:
    """Cost per session and tokens per turn at their start times."""
    return cost.turn_token_series(_turn_rows(spark, folder), _scope(start, end, user, session))


def usage_by_model(spark: SparkSession, folder: str, start: Time = None, end: Time = None, user=None,
                   session=None) -> DataFrame:
    """Tokens (and cost) per model or agent over calls in range."""
    return cost.usage_by_model(_call_costs(spark, folder, start, end), _scope(start, end, user, session))


def session_cost_breakdown(spark: SparkSession, folder: str, start: Time = None, end: Time = None, user=None,
                           session=None) -> DataFrame:
    """The 20 sessions with the latest first call in range, with their call cost and tokens."""
    return cost.session_cost_breakdown(_call_costs(spark, folder, start, end), _scope(start, end, user, session))


def usage_by_agent(spark: SparkSession, folder: str, start: Time = None, end: Time = None, user=None,
                   session=None) -> DataFrame:
    """Tokens (and cost) per model or agent over calls in range."""
    return cost.usage_by_agent(_call_costs(spark, folder, start, end), _scope(start, end, user, session))


def llm_cost(spark: SparkSession, folder: str, start: Time = None, end: Time = None, user=None,
             session=None) -> DataFrame:
    """Cost of the calls in range."""
    return cost.llm_cost(_call_costs(spark, folder, start, end), _scope(start, end, user, session))


def top_users_by_cost(spark: SparkSession, folder: str, start: Time = None, end: Time = None,
                      n: int = 10) -> DataFrame:
    """The users whose sessions cost the most."""
    return cost.top_users_by_cost(_sessions(spark, folder), _scope(start, end), n=n)


def daily_cost_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Chargeback: calls, tokens and cost per UTC day and model."""
    return cost.daily_cost_by_model(_call_costs(spark, folder))


def unpriced_models(spark: SparkSession, folder: str) -> DataFrame:
    """Logged models missing from the price list (their calls cost 0), with the priced name they nearly match."""
    _, flat, prices = _ctx(spark, folder)
    return cost.unpriced_models(calls_op.llm_call_costs(flat, prices), prices)


def scoped_call_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Calls and cost inside each request of a batch of dashboard requests."""
    f, flat, prices = _ctx(spark, folder)
    return requests.scoped_call_cost(requests.apply_scope(f.scope_requests()),
                                     calls_op.llm_call_costs(flat, prices))


# Diagnostics ---------------------------------------------------------------

def total_errors(spark: SparkSession, folder: str, start: Time = None, end: Time = None, user=None,
                 session=None) -> DataFrame:
    """Diagnostics tiles."""
    return diagnostics.total_errors(_source(spark, folder).flat(start, end), _scope(start, end, user, session))


def max_ttft(spark: SparkSession, folder: str, start: Time = None, end: Time = None, user=None,
             session=None) -> DataFrame:
    """Diagnostics tiles."""
    return diagnostics.max_ttft(_source(spark, folder).flat(start, end), _scope(start, end, user, session))



def success_rate(spark: SparkSession, folder: str, start: Time = None, end: Time = None, user=None,
                 session=None) -> DataFrame:
    """Diagnostics tiles."""
    return diagnostics.success_rate(_turn_rows(spark, folder), _scope(start, end, user, session))


def latency_attribution(spark: SparkSession, folder: str, start: Time = None, end: Time = None, user=None,
                        session=None) -> DataFrame:
    """Mean and 95th percentile of LLM, tool and overhead time per turn."""
    return diagnostics.latency_attribution(_turn_rows(spark, folder), _scope(start, end, user, session))


def turn_latency_histogram(spark: SparkSession, folder: str, start: Time = None, end: Time = None, user=None,
                           session=None, bucket_ms: int = 500) -> DataFrame:
    """Turn durations in 500 ms buckets."""
    return diagnostics.turn_latency_histogram(_turn_rows(spark, folder), _scope(start, end, user, session),
                                              bucket_ms=bucket_ms)


def latency_attribution_series(spark: SparkSession, folder: str, start: Time = None, end: Time = None,
                               user=None, session=None) -> DataFrame:
    """Per-turn LLM, tool and overhead time at each turn's start."""
    return diagnostics.latency_attribution_series(_turn_rows(spark, folder), _scope(start, end, user, session))


def ttft_series(spark: SparkSession, folder: str, start: Time = None, end: Time = None, user=None,
                session=None) -> DataFrame:
    """Time to first token of every response."""
    return diagnostics.ttft_series(_source(spark, folder).flat(start, end), _scope(start, end, user, session))


def slowest_tools(spark: SparkSession, folder: str, start: Time = None, end: Time = None, user=None,
                  session=None, tool=None) -> DataFrame:
    """The ten tools with the highest mean latency."""
    return diagnostics.slowest_tools(_source(spark, folder).flat(), _scope(start, end, user, session, tool))


def orchestrator_handoffs(spark: SparkSession, folder: str, start: Time = None, end: Time = None, user=None,
                          session=None, agent=None) -> DataFrame:
    """Model requests per agent, root included."""
    routing = activity.agent_routing(_source(spark, folder).flat(start, end))
    return diagnostics.orchestrator_handoffs(routing, _scope(start, end, user, session, agent=agent))


def agent_tool_distribution(spark: SparkSession, folder: str, start: Time = None, end: Time = None, user=None,
                            session=None, tool=None, agent=None) -> DataFrame:
    """Calls and mean latency per agent and tool."""
    return diagnostics.agent_tool_distribution(_source(spark, folder).flat(),
                                               _scope(start, end, user, session, tool, agent))


def error_details(spark: SparkSession, folder: str, start: Time = None, end: Time = None, user=None,
                  session=None) -> DataFrame:
    """Error events, newest first."""
    return diagnostics.error_details(_source(spark, folder).flat(start, end), _scope(start, end, user, session))


def tool_error_rates(spark: SparkSession, folder: str, start: Time = None, end: Time = None, user=None,
                     session=None, tool=None) -> DataFrame:
    """Completed calls, failures and error share per tool."""
    return diagnostics.tool_error_rates(_source(spark, folder).flat(start, end), _scope(start, end, user, session, tool))


def model_latency_quantiles(spark: SparkSession, folder: str, start: Time = None, end: Time = None, user=None,
                            session=None) -> DataFrame:
    """Approximate median and 95th-percentile latency and first-token time per model."""
    return diagnostics.model_latency_quantiles(_source(spark, folder).flat(start, end), _scope(start, end, user, session))


def diagnostics_tiles(spark: SparkSession, folder: str, start: Time = None, end: Time = None, user=None,
                      session=None) -> DataFrame:
    """The four diagnostics tiles from one scan."""
    _, flat, prices = _ctx(spark, folder)
    return diagnostics.diagnostics_tiles(flat, prices, _scope(start, end, user, session))


def tool_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th-percentile latency per tool."""
    return diagnostics.tool_latency_quantiles(_source(spark, folder).flat())


# Session drill-downs ---------------------------------------------------------

def conversation_flow(spark: SparkSession, folder: str, session=None, start: Time = None,
                      end: Time = None) -> DataFrame:
    """Per-session chat replay with the gap since the previous message."""
    transcript = activity.session_transcript(_source(spark, folder).flat())
    return drilldowns.conversation_flow(transcript, _scope(start, end, session=session))


def session_performance_profile(spark: SparkSession, folder: str, session=None) -> DataFrame:
    """Per turn of each session, LLM/tool/overhead time labelled by the turn id's end."""
    return drilldowns.session_performance_profile(_turn_rows(spark, folder), _scope(session=session))


def session_duration(spark: SparkSession, folder: str, session=None) -> DataFrame:
    """Per-session figures."""
    return drilldowns.session_duration(_sessions(spark, folder), _scope(session=session))


def session_llm_call_count(spark: SparkSession, folder: str, session=None) -> DataFrame:
    """Per-session figures."""
    return drilldowns.session_llm_call_count(_sessions(spark, folder), _scope(session=session))


def session_tool_call_count(spark: SparkSession, folder: str, session=None) -> DataFrame:
    """Per-session figures."""
    return drilldowns.session_tool_call_count(_sessions(spark, folder), _scope(session=session))


def session_trace(spark: SparkSession, folder: str, session=None, start: Time = None,
                  end: Time = None) -> DataFrame:
    """Per-session step-by-step trace."""
    chronology = activity.session_chronology(_source(spark, folder).flat())
    return drilldowns.session_trace(chronology, _scope(start, end, session=session))


def prompt_audit(spark: SparkSession, folder: str, session=None, start: Time = None,
                 end: Time = None) -> DataFrame:
    """Every call of each session with prompt and answer, in time order."""
    f, flat, prices = _ctx(spark, folder)
    calls = f.derived["llm_calls"] if "llm_calls" in f.derived else calls_op.llm_calls(flat, prices)
    return drilldowns.prompt_audit(calls, _scope(start, end, session=session))


def session_tokens(spark: SparkSession, folder: str, session=None, start: Time = None,
                   end: Time = None) -> DataFrame:
    """Billable tokens of each session's calls in range."""
    return drilldowns.session_tokens(_call_costs(spark, folder, start, end), _scope(start, end, session=session))


def context_inflation(spark: SparkSession, folder: str, session=None) -> DataFrame:
    """Largest prompt and completion per turn: how the context grows."""
    _, flat, prices = _ctx(spark, folder)
    return drilldowns.context_inflation(calls_op.llm_call_costs(flat, prices), turns.turn_positions(flat),
                                        _scope(session=session))


# Pickers ---------------------------------------------------------------------

def recent_users(spark: SparkSession, folder: str, start: Time = None, end: Time = None) -> DataFrame:
    """Picker lists."""
    return pickers.recent_users(_sessions(spark, folder), _scope(start, end))


def recent_session_ids(spark: SparkSession, folder: str, start: Time = None, end: Time = None,
                       user=None) -> DataFrame:
    """Picker lists."""
    return pickers.recent_session_ids(_source(spark, folder).flat(), _scope(start, end, user))


def user_session_ids(spark: SparkSession, folder: str, user=None, start: Time = None,
                     end: Time = None) -> DataFrame:
    """Picker lists."""
    return pickers.user_session_ids(_source(spark, folder).flat(), _scope(start, end, user))


def tool_names(spark: SparkSession, folder: str, start: Time = None, end: Time = None, user=None,
               session=None) -> DataFrame:
    """Picker lists."""
    return pickers.tool_names(_source(spark, folder).flat(), _scope(start, end, user, session))


def agent_names(spark: SparkSession, folder: str, start: Time = None, end: Time = None, user=None,
                session=None) -> DataFrame:
    """Picker lists."""
    return pickers.agent_names(_call_costs(spark, folder, start, end), _scope(start, end, user, session))


# Investigations ----------------------------------------------------------------

def first_failures(spark: SparkSession, folder: str) -> DataFrame:
    """What failed first in each turn with errors, and whether the model still answered afterwards."""
    return investigations.first_failures(_source(spark, folder).flat())


def unfinished_tool_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Tool calls that started but never completed, late completions included."""
    f = _source(spark, folder)
    return investigations.unfinished_tool_calls(f.log(), f.late())


def agent_delegations(spark: SparkSession, folder: str) -> DataFrame:
    """Which agent hands over to which within a turn, and how often."""
    return investigations.agent_delegations(_source(spark, folder).log())


def cost_at_past_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Cost of each day's calls at the prices of their time and at the current prices."""
    f = _source(spark, folder)
    return restatements.cost_at_past_prices(f.flat(), f.prices().df, f.price_changes())


# Health, quality and topics --------------------------------------------------

def session_health(spark: SparkSession, folder: str, start: Time = None, end: Time = None, user=None,
                   session=None) -> DataFrame:
    """Green/yellow/red grades per session on errors, first-token time, turn success, duration and tokens."""
    _, flat, prices = _ctx(spark, folder)
    return health.session_health(flat, prices, _scope(start, end, user, session))


def log_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing each of nine data checks."""
    return quality.log_quality_report(_source(spark, folder).log())


def multi_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions carrying more than one user."""
    return quality.multi_user_sessions(_sessions(spark, folder))


def intent_topics(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Topics of user questions (TF-IDF and k-means) with sizes and top terms."""
    return topics.intent_topics(_intent(spark, folder), k=k)


# Stored tables -----------------------------------------------------------------

def ingest_agent_events(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Stores the distinct rows of the log and the late delivery, partitioned by UTC day."""
    f = _source(spark, folder)
    out = ingest_rows([f.log(), f.late()], f"{store_mod.store_for(spark, folder, store)}/ingested_log")
    return out.drop("delivered_at")


def merge_late_events(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Store the distinct rows of the log, then merge the late delivery into it."""
    f = _source(spark, folder)
    table = f"{store_mod.store_for(spark, folder, store)}/merged_log"
    ingest_rows([f.log()], table)
    return merge_rows(f.late(), table).drop("event_day")


def restated_costs(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Store the log, merge the late delivery, and show the days whose calls, tokens and cost it changes."""
    f = _source(spark, folder)
    table = f"{store_mod.store_for(spark, folder, store)}/restated_log"
    ingest_rows([f.log()], table)
    return restatements.restated_costs(merge_rows(f.late(), table), f.late(), f.prices())


def user_retention(spark: SparkSession, folder: str, store: str | None = None, refresh: bool = True) -> DataFrame:
    """Users who return in the weeks after their first session, from the stored session summary.

    ``refresh=False`` reports from the summary as last stored, without reading the log.
    """
    table = f"{store_mod.store_for(spark, folder, store)}/derived/session_summary"
    if refresh:
        store_mod.commit(session_summary(spark, folder), table)
    return retention.user_retention(store_mod.read_current(spark, table))


def apply_price_changes(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Applies the price edits in order and stores the current price list."""
    f = _source(spark, folder)
    merged = merge_prices(f.prices().df, f.price_changes())
    path = store_mod.commit(merged, f"{store_mod.store_for(spark, folder, store)}/current_prices")
    return spark.read.parquet(path)


def publish_views(spark: SparkSession, folder: str, store: str | None = None,
                  log_table: str = "agent_events") -> DataFrame:
    """Register the folder's log as table ``log_table`` and publish the views over it."""
    f = _source(spark, folder)
    shared_views.register_log_table(spark, log_table, f.table_path("agent_events"))
    return shared_views.publish_views(spark, log_table, f.prices(), f"{store_mod.store_for(spark, folder, store)}/model_pricing")


def install_shared_views(spark: SparkSession, folder: str, store: str | None = None, log_table: str | None = None,
                         database: str = "default") -> DataFrame:
    """Set up the price table and eight lasting views over a log table, and count what a second session reads.

    ``log_table`` is the name of an existing table; without it the folder's log
    is registered as ``agent_events``.
    """
    f = _source(spark, folder)
    if log_table is None:
        log_table = "default.agent_events"
        shared_views.register_log_table(spark, "agent_events", f.table_path("agent_events"))
    return shared_views.install_shared_views(spark, log_table, f.prices(), f"{store_mod.store_for(spark, folder, store)}/shared_prices", database)


def refresh_derived_tables(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Stores session, turn and call tables as new committed versions."""
    f = _source(spark, folder)
    return catalog.refresh_derived_tables(f.log(), f.prices(), f"{store_mod.store_for(spark, folder, store)}/derived")


def incremental_summary_refresh(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Store the log and its session summary, then apply the late delivery incrementally."""
    f = _source(spark, folder)
    prices = f.prices()
    root = f"{store_mod.store_for(spark, folder, store)}/incremental"
    ingest_rows([f.log()], f"{root}/log")
    store_mod.commit(turns.session_summary(f.flat(), prices), f"{root}/session_summary")
    return catalog.incremental_summary_refresh(f.late(), prices, root)


def incremental_turn_refresh(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Store the log with its derived tables, merge the late delivery, and return the stored turns.

    Only sessions of the late delivery are worked out again.
    """
    f = _source(spark, folder)
    stored = LogStore(spark, f"{store_mod.store_for(spark, folder, store)}/turn_refresh")
    stored.create(f.log(), f.prices())
    stored.add_late_events(f.late(), f.prices())
    return stored.read("turn_summary")


def erase_users(spark: SparkSession, folder: str, store: str | None = None,
                users: tuple[str, ...] = ("svc-nightly-eval",)) -> DataFrame:
    """Store the log with its derived tables and erase users from all of them; rows erased and left per day."""
    f = _source(spark, folder)
    stored = LogStore(spark, f"{store_mod.store_for(spark, folder, store)}/erasure")
    stored.create(f.log(), f.prices())
    return stored.erase_users(list(users), f.prices())


DASHBOARD_REPORTS = (
    total_sessions, total_questions, total_tokens, total_cost, sessions_per_day, questions_per_day, daily_tokens, user_questions,
    recent_sessions, session_cost_series, turn_token_series, usage_by_model, session_cost_breakdown, usage_by_agent, total_errors,
    max_ttft, llm_cost, success_rate, latency_attribution, turn_latency_histogram, latency_attribution_series, ttft_series,
    slowest_tools, orchestrator_handoffs, agent_tool_distribution, error_details, conversation_flow, session_performance_profile,
    session_duration, session_llm_call_count, session_tool_call_count, session_trace, prompt_audit, session_tokens, context_inflation,
)


def refresh_dashboards(spark: SparkSession, folder: str, store: str | None = None, log_table: str | None = None,
                       database: str = "dashboards", start: Time = None, end: Time = None, user=None, session=None,
                       tool=None, agent=None) -> DataFrame:
    """Store the rows of every dashboard report as a table of its name, over one state of the log.

    ``log_table`` names the log's table; without it the folder's log is registered as ``agent_events``.
    The log is parsed once, and sessions, turns and calls are worked out once, for all reports.  A report that
    fails keeps its last table and has no row count; the reason is logged.
    """
    root = f"{store_mod.store_for(spark, folder, store)}/dashboards"
    if log_table is None:
        log_table = "default.agent_events"
        shared_views.register_log_table(spark, "agent_events", LogFolder(spark, folder).table_path("agent_events"))
    source = NamedLog(spark, log_table, folder)
    # Reports filter by time themselves; the stored rows spare each of them parsing the log's JSON again.
    source.derived["flat"] = spark.read.parquet(store_mod.commit(source.flat(), f"{root}/_flat"))
    for name, rows in derive(source.log(), source.prices()).items():
        source.derived[name] = spark.read.parquet(store_mod.commit(rows, f"{root}/_{name}"))
    selection = {"start": start, "end": end, "user": user, "session": session, "tool": tool, "agent": agent}
    return dashboards.store_reports(spark, source, DASHBOARD_REPORTS, selection, root, database)


# Streaming ---------------------------------------------------------------------

def _stream_dir(spark: SparkSession, folder: str, store: str | None, name: str) -> str:
    return f"{store_mod.store_for(spark, folder, store)}/stream/{name}"


def stream_session_summary(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The summaries kept current from a stream of log files."""
    f = _source(spark, folder)
    return streams.stream_session_summary(spark, f.table_path("agent_events"), f.prices(),
                                          _stream_dir(spark, folder, store, "turns"))


def stream_turn_summary(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The summaries kept current from a stream of log files."""
    f = _source(spark, folder)
    return streams.stream_turn_summary(spark, f.table_path("agent_events"), f.prices(),
                                       _stream_dir(spark, folder, store, "turns"))


def stream_hourly_model_usage(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Live hourly model usage and per-minute error counts."""
    f = _source(spark, folder)
    return streams.stream_hourly_model_usage(spark, f.table_path("agent_events"), f.prices(),
                                             _stream_dir(spark, folder, store, "hourly_model_usage"))


def stream_error_counts(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Live hourly model usage and per-minute error counts."""
    f = _source(spark, folder)
    return streams.stream_error_counts(spark, f.table_path("agent_events"),
                                       _stream_dir(spark, folder, store, "error_counts"))
