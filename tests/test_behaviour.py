"""Restart, idempotence, approximation bounds and plan shape."""

import os

import pandas as pd
from pyspark.sql import functions as F

from agentlens import jobs
from agentlens.operators import tools, turns
from agentlens.plans import diagnostics
from agentlens.sources.events import LOG_COLUMNS
from agentlens.sources.folder import LogFolder
from agentlens.streaming import summaries
from tests.compare import _key, assert_same, rows


def _split_log(spark, folder, target, parts):
    log = LogFolder(spark, folder).log().withColumn("_p", F.pmod(F.xxhash64(*LOG_COLUMNS), F.lit(parts)))
    for i in range(parts):
        yield lambda i=i: log.filter(F.col("_p") == i).drop("_p").coalesce(1).write.mode("append").parquet(target)


def test_stream_restart_gives_the_batch_summary(spark, sf001, tmp_path):
    src, job = str(tmp_path / "src"), str(tmp_path / "job")
    f = LogFolder(spark, sf001)
    prices = f.prices()
    writers = list(_split_log(spark, sf001, src, 4))
    for w in writers[:2]:
        w()
    first = summaries.stream_session_summary(spark, src, prices, job, files_per_batch=1).count()
    assert first > 0
    for w in writers[2:]:
        w()
    # A second run restarts from the checkpoint and consumes only the new files.
    got = summaries.stream_session_summary(spark, src, prices, job)
    expected = turns.session_summary(f.flat(), prices).toPandas()
    assert_same(got, expected)
    turns_got = summaries.stream_turn_summary(spark, src, prices, job)
    assert_same(turns_got, turns.turn_summary(f.flat(), prices).toPandas())


def test_stream_replay_of_a_batch_is_idempotent(spark, sf001, tmp_path):
    src, job = str(tmp_path / "src"), str(tmp_path / "job")
    for w in _split_log(spark, sf001, src, 2):
        w()
    prices = LogFolder(spark, sf001).prices()
    a = summaries.stream_session_summary(spark, src, prices, job).toPandas()
    # Forget the last commit: the next start replays that batch.
    commits = os.path.join(job, "_checkpoint", "turn_partials", "commits")
    last = sorted(n for n in os.listdir(commits) if n.isdigit())[-1]
    os.remove(os.path.join(commits, last))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    b = summaries.stream_session_summary(spark, src, prices, job).toPandas()
    assert sorted(rows(a), key=_key) == sorted(rows(b), key=_key)


def test_hourly_stream_counts_late_rows(spark, sf001, tmp_path):
    src, job = str(tmp_path / "src"), str(tmp_path / "job")
    log = LogFolder(spark, sf001).log()
    cut = log.agg(F.expr("percentile_approx(timestamp, 0.5)")).first()[0]
    # Newer events arrive first, older ones afterwards.
    log.filter(F.col("timestamp") >= F.lit(cut)).write.parquet(src)
    prices = LogFolder(spark, sf001).prices()
    summaries.stream_hourly_model_usage(spark, src, prices, job)
    log.filter((F.col("timestamp") < F.lit(cut)) | F.col("timestamp").isNull()).write.mode("append").parquet(src)
    got = summaries.stream_hourly_model_usage(spark, src, prices, job)
    total = got.agg(F.sum("calls")).first()[0]
    responses = log.filter((F.col("event_type") == "LLM_RESPONSE") & F.col("timestamp").isNotNull()).count()
    assert total == responses


def test_approx_sessions_per_day_is_close(spark, sf001):
    exact = {r.time: r.value for r in jobs.sessions_per_day(spark, sf001).collect()}
    approx = {r.time: r.value for r in jobs.approx_sessions_per_day(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for day, value in exact.items():
        if value <= 100:
            assert approx[day] == value
        else:
            assert abs(approx[day] - value) <= 0.05 * value


def test_tool_latency_quantiles_ranks(spark, sf001):
    got = {r.tool_name: r for r in jobs.tool_latency_quantiles(spark, sf001).collect()}
    flat = LogFolder(spark, sf001).flat().filter(F.col("event_type") == "TOOL_COMPLETED")
    pdf = flat.select("tool_name", "total_ms").toPandas()
    for tool, grp in pdf.groupby("tool_name", dropna=False):
        key = None if pd.isna(tool) else tool
        vals = sorted(int(v) for v in grp["total_ms"].dropna())
        row = got[key]
        assert row.calls == len(grp)
        for p, value in ((0.5, row.p50_ms), (0.95, row.p95_ms)):
            if not vals:
                assert value is None
                continue
            exact_rank = next(i for i, v in enumerate(vals) if (i + 1) >= p * len(vals))
            assert value in vals
            ranks = [i for i, v in enumerate(vals) if v == value]
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * len(vals))


def _check_rank(vals, p, value):
    if not vals:
        assert value is None
        return
    exact_rank = next(i for i, v in enumerate(vals) if (i + 1) >= p * len(vals))
    assert value in vals
    ranks = [i for i, v in enumerate(vals) if v == value]
    assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * len(vals))


def test_model_latency_quantiles_ranks(spark, sf001):
    got = {r.model: r for r in jobs.model_latency_quantiles(spark, sf001).collect()}
    flat = LogFolder(spark, sf001).flat().filter(F.col("event_type") == "LLM_RESPONSE")
    pdf = flat.select("model_version", "total_ms", "ttft_ms").toPandas()
    for model, grp in pdf.groupby("model_version", dropna=False):
        row = got[None if pd.isna(model) else model]
        assert row.calls == len(grp)
        lat = sorted(int(v) for v in grp["total_ms"].dropna())
        ttft = sorted(int(v) for v in grp["ttft_ms"].dropna())
        for p, a, b in ((0.5, row.p50_ms, row.p50_ttft_ms), (0.95, row.p95_ms, row.p95_ttft_ms)):
            _check_rank(lat, p, a)
            _check_rank(ttft, p, b)


def test_pair_totals_equal_the_pair_listing(spark, odd):
    flat = LogFolder(spark, odd).flat()
    listing = tools.tool_usage(flat)
    brute = (listing.groupBy("agent", "tool_name")
             .agg(F.count(F.lit(1)).alias("calls"), F.avg("latency_ms").alias("avg_ms")))
    assert_same(diagnostics.agent_tool_distribution(flat), brute.orderBy(
        F.col("calls").desc(), F.col("agent").asc_nulls_first(), "tool_name").toPandas(), ordered=True)


def test_topics_cover_every_summary(spark, sf001):
    out = jobs.intent_topics(spark, sf001, k=5).collect()
    assert 1 <= len(out) <= 5
    n = jobs.user_intent(spark, sf001).filter(F.col("raw_user_prompt").isNotNull()).count()
    assert sum(r.messages for r in out) == n
    assert abs(sum(r.share for r in out) - 1.0) < 1e-9
    assert all(r.top_terms for r in out)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cost_reports_broadcast_prices_and_skip_payloads(spark, sf001):
    df = jobs.usage_by_model(spark, sf001)
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    scan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "content" not in scan.split("Relation")[-1].split("parquet")[0] or "content#" not in scan


def test_session_windows_are_partitioned(spark, sf001):
    for df in (jobs.session_summary(spark, sf001), jobs.turn_summary(spark, sf001),
               jobs.conversation_flow(spark, sf001)):
        plan = _plan(df)
        assert "SinglePartition" not in plan
        assert "Window [" in plan or "Window" in plan


def test_exact_latency_percentile_matches_duckdb(spark, odd):
    from agentlens.plans.diagnostics import LATENCY_ATTRIBUTION_SQL
    from tests.compare import duck

    turn_rows = turns.turn_summary(LogFolder(spark, odd).flat(), LogFolder(spark, odd).prices())
    got = diagnostics.latency_attribution(turn_rows, exact=True)
    assert_same(got, duck(odd, LATENCY_ATTRIBUTION_SQL), ordered=True)


def test_session_selection_reaches_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "4000")
    session = "e0e2242b-585d-4c84-b62f-00000000014d"
    for df in (jobs.session_trace(spark, sf001, session=session), jobs.session_duration(spark, sf001, session=session),
               jobs.prompt_audit(spark, sf001, session=session)):
        scans = [line for line in _plan(df).split("\n") if "PushedFilters" in line and "session_id" in line]
        assert any(f"EqualTo(session_id,{session})" in line for line in scans)


def test_readme_lists_every_job():
    import inspect
    import re

    text = open(os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "README.md")).read()
    listed = set(re.findall(r"`([a-z_]+)`", text))
    public = {name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if not name.startswith("_") and fn.__module__ == jobs.__name__}
    assert public <= listed, public - listed


def test_streams_before_any_file_are_empty(spark, sf0001, tmp_path):
    src, job = str(tmp_path / "src"), str(tmp_path / "job")
    os.makedirs(src)
    prices = LogFolder(spark, sf0001).prices()
    assert summaries.stream_session_summary(spark, src, prices, job).count() == 0
    assert summaries.stream_turn_summary(spark, src, prices, job).count() == 0
    assert summaries.stream_hourly_model_usage(spark, src, prices, str(tmp_path / "h")).count() == 0
    assert summaries.stream_error_counts(spark, src, str(tmp_path / "e")).count() == 0


def test_topics_of_an_empty_log(spark):
    from agentlens.plans.topics import intent_topics

    empty = spark.createDataFrame([], "timestamp timestamp, session_id string, user_id string, "
                                      "raw_user_prompt string, user_timezone string")
    assert intent_topics(empty).count() == 0


def test_topics_recover_separate_vocabularies(spark):
    """Questions made up for the test from three separate vocabularies."""
    import random

    from agentlens.plans.topics import intent_topics

    vocab = {
        "billing": ["invoice", "refund", "charge", "payment", "billing", "receipt", "card", "subscription"],
        "weather": ["rain", "forecast", "sunny", "storm", "temperature", "weather", "wind", "snow"],
        "code": ["python", "compile", "error", "function", "debug", "stack", "variable", "syntax"],
    }
    rng = random.Random(7)
    rows = []
    for topic, words in vocab.items():
        for _ in range(60):
            rows.append((" ".join(rng.sample(words, 4)) + "?", topic))
    df = spark.createDataFrame(rows, "raw_user_prompt string, truth string")
    out = intent_topics(df, k=3, top_terms=4).collect()
    assert sorted(r.messages for r in out) == [60, 60, 60]
    for r in out:
        terms = set(r.top_terms.split())
        assert any(terms <= set(words) for words in vocab.values()), r.top_terms


def test_reports_over_stored_tables_equal_reports_over_the_log(spark, sf001, tmp_path):
    from agentlens.functions.scope import Scope
    from agentlens.operators import llm_calls as calls_op
    from agentlens.plans import catalog, cost, diagnostics, overview

    f = LogFolder(spark, sf001)
    catalog.refresh_derived_tables(f.log(), f.prices(), str(tmp_path))
    stored = catalog.StoredTables(spark, str(tmp_path))
    scope = Scope.of(start="2026-03-10", end="2026-03-20")
    flat, prices = f.flat(), f.prices()
    raw_sessions = turns.session_summary(flat, prices)
    raw_turns = turns.turn_summary(flat, prices)
    raw_calls = calls_op.llm_call_costs(flat, prices)
    for a, b in [
        (overview.total_cost(stored.sessions(), scope), overview.total_cost(raw_sessions, scope)),
        (overview.daily_tokens(stored.sessions(), scope), overview.daily_tokens(raw_sessions, scope)),
        (diagnostics.latency_attribution(stored.turns(), scope), diagnostics.latency_attribution(raw_turns, scope)),
        (cost.usage_by_model(stored.call_costs(), scope), cost.usage_by_model(raw_calls, scope)),
    ]:
        assert_same(a, b.toPandas(), ordered=True)


def test_turn_positions_equal_turn_summary_numbers(spark, odd):
    f = LogFolder(spark, odd)
    a = turns.turn_positions(f.flat())
    b = turns.turn_summary(f.flat(), f.prices()).select("session_id", "invocation_id", "user_id", "turn_index")
    assert_same(a, b.toPandas())


def test_command_line_runs_a_scoped_job(sf001, tmp_path):
    import subprocess
    import sys

    import pandas as pd

    out = str(tmp_path / "out")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    subprocess.run([sys.executable, "-m", "agentlens", "usage_by_model", sf001, "--start", "2026-03-10",
                    "--user", "svc-nightly-eval", "--out", out], cwd=root, check=True, capture_output=True,
                   timeout=600)
    got = pd.read_parquet(out)
    assert list(got.columns) == ["model", "total_tokens", "total_cost_usd"] and len(got) > 0


def test_topics_of_messages_without_a_shared_word(spark):
    from agentlens.plans.topics import intent_topics

    one = spark.createDataFrame([("refund please",)], "raw_user_prompt string")
    assert [r.messages for r in intent_topics(one).collect()] == [1]
    two = spark.createDataFrame([("refund please",), ("storm tomorrow",)], "raw_user_prompt string")
    assert sum(r.messages for r in intent_topics(two).collect()) == 2


def test_reports_without_turn_numbers_scan_the_log_once(spark, sf001):
    from agentlens import jobs

    for job in (jobs.success_rate, jobs.latency_attribution, jobs.turn_latency_histogram,
                jobs.latency_attribution_series, jobs.turn_token_series, jobs.session_performance_profile):
        scans = [line for line in _plan(job(spark, sf001)).split("\n") if "FileScan" in line and "agent_events" in line]
        assert len(scans) <= 1, job.__name__


def test_token_totals_beyond_64_bits_do_not_stop_a_report(spark):
    """Token counts made up for the test."""
    from agentlens.functions.scope import ALL
    from agentlens.plans import overview

    rows = spark.range(2).selectExpr("cast(id as string) session_id", "timestamp'2026-03-02' session_start",
                                     "9223372036854775807L session_total_tokens")
    assert overview.total_tokens(rows, ALL).first()[0] is None
