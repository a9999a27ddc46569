"""JSON read modes on made-up payloads, against the same reads in DuckDB."""

import duckdb
import pytest
from pyspark.sql import functions as F

from agentlens.functions import json as J
from agentlens.functions import sqltext
from agentlens.plans.quality import log_quality_report
from agentlens.sources.events import LOG_SCHEMA

# Made-up payloads: each holds one value under "n".
VALUES = ['812', '"812"', '"812.5"', '812.0', '1e3', '"n/a"', '-5', '"+7"', '"-0"', '9223372036854775807',
          '9223372036854775808', 'true', 'null', '{"a": 1}', '[1]', '"x"', '" 812"', '""']
EXPECTED_INTEGER = [812, 812, None, None, None, None, -5, 7, 0, 9223372036854775807, None, None, None, None, None,
                    None, None, None]


@pytest.fixture(scope="module")
def payloads(spark):
    docs = ['{"n": ' + v + '}' for v in VALUES] + ['{"n": 1', None, '', '{"m": 1}']
    return docs


def test_integer_reads(spark, payloads):
    df = spark.createDataFrame([(i, d) for i, d in enumerate(payloads)], "i int, j string")
    got = [r.v for r in df.orderBy("i").select(J.integer(J.parse("j"), "$.n").alias("v")).collect()]
    assert got == EXPECTED_INTEGER + [None, None, None, None]
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INT, j VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", [(i, d) for i, d in enumerate(payloads)])
    sql = (f"SELECT {sqltext.integer('jj', '$.n')} FROM (SELECT i, CASE WHEN json_valid(j) THEN CAST(j AS JSON) END "
           "AS jj FROM t) ORDER BY i")
    assert [r[0] for r in con.sql(sql).fetchall()] == got


def test_scalar_and_json_reads(spark, payloads):
    df = spark.createDataFrame([(i, d) for i, d in enumerate(payloads)], "i int, j string")
    rows = df.orderBy("i").select(J.scalar(J.parse("j"), "$.n").alias("s"),
                                  J.json_text(J.parse("j"), "$.n").alias("t")).collect()
    by_value = dict(zip(VALUES, rows))
    assert by_value['"x"'].s == "x" and by_value['"x"'].t == '"x"'
    assert by_value['null'].s is None and by_value['null'].t == "null"
    assert by_value['{"a": 1}'].s is None and by_value['{"a": 1}'].t == '{"a":1}'
    assert by_value['[1]'].s is None and by_value['true'].s == "true"
    assert all(r.s is None and r.t is None for r in rows[len(VALUES):])


# Made-up texts: valid JSON, then texts that only begin with, or look like, a JSON value.
VALID = ['{"n": 1}', ' {"n": 1} ', '{"n": 2, "n": 1}', '{"n": 1, "s": "} x, ]"}']
INVALID = ['{"n": 1} x', '{"n": 1}, {"n": 2}', '{"n": 1}]', '{"n": 1}{"n": 1}', '{"n": 1},', '{"n": 1}, 0] x', '{"n": 1', ' ', '']


def test_only_whole_texts_are_json(spark):
    J.accept_repeated_keys(spark)
    df = spark.createDataFrame([(i, d) for i, d in enumerate(VALID + INVALID)], "i int, j string")
    got = [r.v for r in df.orderBy("i").select(J.integer(J.parse("j"), "$.n").alias("v")).collect()]
    assert got == [1] * len(VALID) + [None] * len(INVALID)


def test_quality_report_counts_texts_that_are_not_json(spark):
    texts = VALID + INVALID
    log = spark.createDataFrame([("t", t) for t in texts], "event_type string, content string")
    log = spark.createDataFrame([], LOG_SCHEMA).unionByName(log, allowMissingColumns=True)
    found = {r.check: r.rows for r in log_quality_report(log).collect()}
    assert (found["bad_content"], found["bad_attributes"], found["repeated_rows"]) == (len(INVALID), 0, 0)


def test_a_line_break_after_digits_is_no_number(spark):
    found = spark.sql(r"""SELECT '{"n": "812\\n"}' AS j""").select(J.integer(J.parse("j"), "$.n").alias("v")).first()
    assert found.v is None


def test_each_payload_is_parsed_once(spark):
    from agentlens.sources.events import read_events

    log = spark.range(3).selectExpr(*[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" if f.name not in ("content", "attributes", "latency_ms")
                                      else f"CAST(id AS STRING) AS {f.name}" for f in LOG_SCHEMA])
    plan = read_events(log)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse_json") + plan.count("parseJson") == 3
