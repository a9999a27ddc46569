"""Views kept in the catalog, against the operators of the same names."""

import pytest
from pyspark.sql import functions as F

from agentlens import jobs
from agentlens.plans import shared_views
from agentlens.sources.folder import LogFolder
from tests.compare import assert_same
from tests.conftest import data_dir

JSON_COLUMNS = ("prompt", "response", "input_args", "output_result", "technical_details", "_full_details")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def installed(request, spark, tmp_path_factory):
    folder = data_dir(request.param)
    found = jobs.install_shared_views(spark, folder, store=str(tmp_path_factory.mktemp("views")))
    return folder, {r.object_name: (r.kind, r.row_count) for r in found.collect()}


def test_a_second_session_reads_the_rows_of_each_operator(spark, installed):
    folder, found = installed
    other = spark.newSession()
    assert len(found) == 9 and found["model_pricing"] == ("table", LogFolder(spark, folder).price_table().count())
    for name in shared_views.VIEWS:
        expected = getattr(jobs, name)(spark, folder)
        assert other.table(f"default.{name}").dtypes == expected.dtypes, name
        rows = expected.toPandas()
        assert found[name] == ("view", len(rows))
        assert_same(other.table(f"default.{name}"), rows, json_cols=JSON_COLUMNS)


def test_views_show_files_added_to_the_log_later(spark, tmp_path):
    source = LogFolder(spark, data_dir("sf0.001"))
    messages = source.log().where("event_type = 'USER_MESSAGE_RECEIVED'")
    messages.limit(10).write.parquet(str(tmp_path / "log"))
    shared_views.register_log_table(spark, "growing_log", str(tmp_path / "log"))
    spark.sql("CREATE DATABASE IF NOT EXISTS growing")
    made = shared_views.publish_views(spark, "growing_log", source.prices(), str(tmp_path / "prices"), database="growing")
    assert all(r.ok for r in made.collect()) and made.count() == 9
    other = spark.newSession()
    assert other.table("growing.user_intent").count() == spark.table("growing.user_intent").count() == 10
    messages.write.mode("append").parquet(str(tmp_path / "log"))
    assert other.table("growing.user_intent").count() == spark.table("growing.user_intent").count() == 10 + messages.count()


def test_one_failing_object_leaves_the_others(spark, tmp_path):
    source = LogFolder(spark, data_dir("sf0.001"))
    shared_views.register_log_table(spark, "blocked_log", source.table_path("agent_events"))
    spark.sql("CREATE DATABASE IF NOT EXISTS blocked")
    spark.sql("CREATE TABLE blocked.user_intent (x INT) USING parquet")
    found = shared_views.install_shared_views(spark, "blocked_log", source.prices(), str(tmp_path / "p"), database="blocked")
    assert {r.object_name for r in found.where(F.col("row_count").isNull()).collect()} == {"user_intent"}
    assert spark.catalog.getTable("blocked.user_intent").tableType == "MANAGED"
