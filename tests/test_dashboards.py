"""Reports over a log that the user names, stored together."""

from agentlens import jobs
from agentlens.plans import shared_views
from agentlens.sources import folder as folders
from agentlens.sources.folder import LogFolder
from tests.compare import assert_same
from tests.conftest import data_dir


def test_every_report_is_stored_as_its_own_query_gives_it(spark, tmp_path):
    folder = data_dir("sf0.001")
    spark.catalog.setCurrentDatabase("default")
    shared_views.register_log_table(spark, "my_log", LogFolder(spark, folder).table_path("agent_events"))
    scope = {"start": "2026-03-05", "end": "2026-03-20"}
    found = {r.report: r.row_count for r in jobs.refresh_dashboards(spark, folder, store=str(tmp_path), log_table="my_log", **scope).collect()}
    assert len(found) == 35 and None not in found.values()
    for name in ["total_cost", "usage_by_model", "latency_attribution_series", "prompt_audit", "session_cost_breakdown", "context_inflation"]:
        taken = {k: v for k, v in scope.items() if name != "context_inflation"}
        expected = getattr(jobs, name)(spark, folder, **taken).toPandas()
        assert found[name] == len(expected)
        assert_same(spark.table(f"dashboards.{name}"), expected, json_cols=("prompt", "response"))


def test_a_failing_report_keeps_its_last_table(spark, tmp_path, monkeypatch):
    folder = data_dir("sf0.001")

    def total_errors(spark, source):
        return jobs.total_errors(spark, source)

    def failing(spark, source):
        raise ValueError("made to fail")

    failing.__name__ = "total_errors"
    monkeypatch.setattr(jobs, "DASHBOARD_REPORTS", (total_errors,))
    first = jobs.refresh_dashboards(spark, folder, store=str(tmp_path), database="kept").first().row_count
    monkeypatch.setattr(jobs, "DASHBOARD_REPORTS", (failing, jobs.max_ttft))
    again = jobs.refresh_dashboards(spark, folder, store=str(tmp_path), database="kept")
    assert {r.report: r.row_count for r in again.collect()} == {"total_errors": None, "max_ttft": 1}
    assert spark.table("kept.total_errors").count() == first == 1


def test_the_log_is_parsed_once_for_all_reports(spark, tmp_path, monkeypatch):
    parsed, flatten = [], folders.flatten
    monkeypatch.setattr(folders, "flatten", lambda log: parsed.append(log) or flatten(log))
    monkeypatch.setattr(jobs, "DASHBOARD_REPORTS", (jobs.total_questions, jobs.total_errors))
    found = jobs.refresh_dashboards(spark, data_dir("sf0.001"), store=str(tmp_path), database="parsed_once")
    assert None not in {r.row_count for r in found.collect()} and len(parsed) == 1
