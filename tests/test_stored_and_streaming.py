"""Storage and streaming jobs against independent DuckDB SQL."""

import pytest

from agentlens import jobs
from agentlens.plans import catalog, restatements
from agentlens.sources.folder import LogFolder
from agentlens.operators import turns
from tests.compare import assert_same
from tests.conftest import data_dir


def test_each_refresh_stores_the_quality_report_of_its_log(spark, tmp_path):
    source = LogFolder(spark, data_dir("odd"))
    catalog.refresh_derived_tables(source.log(), source.prices(), str(tmp_path))
    assert_same(catalog.read_stored(spark, str(tmp_path), "log_quality_report"), jobs.log_quality_report(spark, source).toPandas())


def test_costs_at_past_prices(spark):
    """Made-up prices and calls: m is repriced on the 2nd, removed on the 3rd and listed again on the 4th."""
    price = "model_version string, input_cost_per_token decimal(15,12), output_cost_per_token decimal(15,12)"
    prices = spark.sql("SELECT 'm' AS model_version, 1.0BD AS i, 2.0BD AS o").toDF(*[c.split()[0] for c in price.split(", ")])
    changes = spark.sql("""SELECT * FROM VALUES (1L, 'm', 3.0BD, NULL, TIMESTAMP'2026-01-02'), (2L, 'm', NULL, NULL, TIMESTAMP'2026-01-03'),
        (3L, 'm', NULL, 5.0BD, TIMESTAMP'2026-01-04') AS t(change_id, model_version, input_cost_per_token, output_cost_per_token, changed_at)""")
    calls = spark.sql("""SELECT 'LLM_RESPONSE' AS event_type, ts AS timestamp, m AS model_version, p AS prompt_tokens, 1L AS completion_tokens
        FROM VALUES (TIMESTAMP'2026-01-01', 'm', 1L), (TIMESTAMP'2026-01-02', 'm', 1L), (TIMESTAMP'2026-01-03 10:00:00', 'm', 1L),
        (TIMESTAMP'2026-01-05', 'm', 1L), (NULL, 'm', 1L), (TIMESTAMP'2026-01-01', 'M', 1L), (TIMESTAMP'2026-01-01', NULL, NULL) AS t(ts, m, p)""")
    rows = restatements.cost_at_past_prices(calls, prices, changes).collect()
    got = {(str(r.day), r.model): (r.calls, r.cost_then, r.cost_now) for r in rows}
    assert got == {("2026-01-01", "m"): (1, 3.0, 5.0), ("2026-01-02", "m"): (1, 5.0, 5.0), ("2026-01-03", "m"): (1, 0.0, 5.0),
                   ("2026-01-05", "m"): (1, 5.0, 5.0), ("None", "m"): (1, 5.0, 5.0), ("2026-01-01", "M"): (1, 0.0, 0.0),
                   ("2026-01-01", None): (1, None, None)}
