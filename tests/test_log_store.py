"""The stored log and its derived tables after late deliveries, erasures and stopped runs."""

import os

import pytest
from pyspark.sql import functions as F

from agentlens.plans import log_store
from agentlens.plans.log_store import DERIVED, LogStore, derive
from agentlens.sources import store
from agentlens.sources.events import LOG_COLUMNS
from agentlens.sources.folder import LogFolder
from tests.compare import assert_same
from tests.conftest import data_dir

JSON_COLUMNS = ("prompt", "response")


def assert_derived(stored: LogStore, prices):
    """Every stored table equals the operator over the whole stored log."""
    for name, expected in derive(stored.read("log"), prices).items():
        assert_same(stored.read(name), expected.toPandas(), json_cols=JSON_COLUMNS)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, spark):
    return LogFolder(spark, data_dir(request.param))


def test_late_events_update_all_tables(spark, source, tmp_path):
    stored = LogStore(spark, str(tmp_path))
    stored.create(source.log(), source.prices())
    stored.add_late_events(source.late(), source.prices())
    both = source.log().unionByName(source.late().select(*LOG_COLUMNS)).distinct()
    assert stored.read("log").count() == both.count()
    assert_derived(stored, source.prices())


def test_numbering_turns_is_the_last_shuffle_of_their_rows(spark):
    source = LogFolder(spark, data_dir("sf0.001"))
    plan = derive(source.log(), source.prices())["turn_summary"]._jdf.queryExecution().optimizedPlan().toString()
    last, *_ = [line for line in plan.splitlines() if "Window [" in line]
    assert "_loc__one" in last


def test_untouched_sessions_are_not_worked_out_again(spark, tmp_path, monkeypatch):
    source = LogFolder(spark, data_dir("sf0.001"))
    stored = LogStore(spark, str(tmp_path))
    stored.create(source.log(), source.prices())
    one = source.late().where("session_id IS NOT NULL").limit(1).persist()
    session = one.first().session_id
    seen = []

    def watched(log, prices):
        seen.extend(r.session_id for r in log.select("session_id").distinct().collect())
        return derive(log, prices)

    monkeypatch.setattr(log_store, "derive", watched)
    stored.add_late_events(one, source.prices())
    assert seen == [session]


def test_erased_users_leave_every_table_and_version(spark, source, tmp_path):
    users = [r.user_id for r in source.log().where("user_id IS NOT NULL").groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(2).collect()]
    before = source.log().distinct().toPandas()
    stored = LogStore(spark, str(tmp_path))
    stored.create(source.log(), source.prices())
    report = stored.erase_users(users, source.prices()).toPandas()
    known = before[before.user_id.notna() & before.session_id.notna()]
    owned = {s for s, own in known.groupby("session_id").user_id if set(own) <= set(users)}
    gone = before.user_id.isin(users) | (before.user_id.isna() & before.session_id.isin(owned))
    assert (report.rows_erased.sum(), report.rows_left.sum()) == (gone.sum(), (~gone).sum())
    assert stored.read("log").where(F.col("user_id").isin(users)).count() == 0
    assert_derived(stored, source.prices())
    for name in ["log", *DERIVED]:
        assert [f for f in os.listdir(tmp_path / name) if f.startswith("v")] == ["v00000002"]


@pytest.mark.parametrize("step", range(6))
def test_an_erasure_stopped_at_any_step_is_completed_by_the_next_run(spark, tmp_path, monkeypatch, step):
    source = LogFolder(spark, data_dir("sf0.001"))
    stored = LogStore(spark, str(tmp_path))
    log = source.log().limit(300).persist()
    user = log.where("user_id IS NOT NULL").first().user_id
    stored.create(log, source.prices())
    before, commit, writes = stored.read("log").count(), store.commit, []

    def failing(*args):
        if len(writes) == step:
            raise RuntimeError("stopped")
        writes.append(args)
        return commit(*args)

    monkeypatch.setattr(store, "commit", failing)
    with pytest.raises(RuntimeError):
        stored.erase_users([user], source.prices())
    monkeypatch.setattr(store, "commit", commit)
    assert stored.read("log").count() == before
    report = stored.erase_users([user], source.prices())
    assert report.agg(F.sum("rows_erased") + F.sum("rows_left")).first()[0] == before
    assert stored.read("log").where(F.col("user_id") == user).count() == 0
