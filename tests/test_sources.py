"""Readers and the read-only SQL check, on files and an in-process database made for the test."""

import os

import pytest

from lakelens.operators.sql import NotReadOnly, check_read_only, run_readonly_sql
from lakelens.sources import multiline

DERBY = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


@pytest.mark.parametrize(
    "sql",
    [
        "INSERT INTO t SELECT * FROM t",
        "CREATE TABLE x AS SELECT 1",
        "DROP TABLE t",
        "SET spark.sql.shuffle.partitions=1",
        "WITH a AS (SELECT 1) INSERT INTO t SELECT * FROM a",
        "CACHE TABLE t",
        "CALL system.x()",
        "/* hi */ EXECUTE IMMEDIATE 'DROP TABLE t'",
        "DELETE FROM t WHERE id = 1",
    ],
)
def test_writes_are_refused(spark, sql):
    spark.range(3).createOrReplaceTempView("t")
    with pytest.raises(NotReadOnly):
        check_read_only(spark, sql)
    assert spark.table("t").count() == 3


def test_reads_run(spark):
    df = run_readonly_sql(
        spark,
        "WITH a AS (SELECT id FROM t WHERE id > 0) SELECT count(*) AS n FROM a JOIN t USING (id) UNION ALL SELECT 1",
        {"t": spark.range(3)},
    )
    assert sorted(r["n"] for r in df.collect()) == [1, 2]


def test_csv_file_ingest_keeps_bad_rows(spark, scratch):
    path = os.path.join(scratch, "jobs.csv")
    with open(path, "w") as f:
        f.write('title,salary\n"Clerk, night",100\nDriver,NA\nbroken,1,extra\n')
    loaded, rejected = multiline.ingest_csv_file(spark, path, os.path.join(scratch, "jobs"))
    assert (loaded, rejected) == (2, 1)
    table = multiline.read_ingested(spark, os.path.join(scratch, "jobs"))
    assert dict(table.dtypes)["salary"] == "bigint"
    assert sorted(r["title"] for r in table.collect()) == ["Clerk, night", "Driver"]


def test_command_line_runs_a_job(spark, sf001, scratch):
    from lakelens.__main__ import jobs, main

    assert {"profile_columns", "session_status", "catalog_search_page"} <= set(jobs())
    out = os.path.join(scratch, "top")
    assert main(["run", "column_top_values", sf001, "--param", "table=job_postings", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_java_calls_and_file_paths_are_refused(spark):
    tables = {"t": spark.range(3)}
    for sql in (
        "SELECT reflect('java.lang.System', 'getProperty', 'user.home')",
        "SELECT `java_method`('java.lang.Math', 'abs', 1)",
        "SELECT * FROM csv.`/etc/hosts`",
        "SELECT * FROM t WHERE id IN (SELECT id FROM other)",
    ):
        with pytest.raises(NotReadOnly):
            run_readonly_sql(spark, sql, tables)
    assert run_readonly_sql(spark, "SELECT 'two\nDROP lines' AS a FROM t", tables).count() == 3


def test_statements_are_judged_as_they_run(spark):
    tables = {"t": spark.range(3)}
    spark.range(1).createOrReplaceTempView("victim")
    for sql in (
        "/* ' */ DROP VIEW victim -- ' */ SELECT 1",
        "SELECT /* ' */ reflect('java.lang.System', 'getProperty', 'user.home') /* ' */",
        "SELECT max(id) OVER w FROM t WINDOW w AS (ORDER BY reflect('java.lang.Math', 'random'))",
        "SELECT IDENTIFIER('reflect')('java.lang.Math', 'random')",
        "SELECT * FROM IDENTIFIER('victim')",
        "SELECT * FROM victim WHERE id IN (WITH victim AS (SELECT 1 AS id) SELECT id FROM victim)",
        "SELECT (SELECT max(id) FROM victim) FROM t",
        "WITH a AS (SELECT * FROM b), b AS (SELECT 1) SELECT * FROM a",
        "SELECT TRANSFORM(id) USING 'cat' FROM t", "BEGIN DROP VIEW victim; END", "SET a = 1", "SELECT 1; DROP VIEW victim", "",
        "EXECUTE IMMEDIATE 'SELECT 1'", "INSERT INTO t SELECT 1", "CREATE TABLE x AS SELECT 1",
    ):
        with pytest.raises(NotReadOnly):
            run_readonly_sql(spark, sql, tables)
    assert spark.table("victim").count() == 1
    for sql, rows in (
        ("SELECT DATE '2020-01-01' FROM t", 3),
        ("WITH a AS (SELECT id FROM T), b AS (SELECT id FROM a) SELECT a.id, 'DROP -- it' FROM a JOIN b ON a.id = b.id -- end", 3),
        ("SELECT id, row_number() OVER w FROM t WINDOW w AS (ORDER BY id DESC)", 3),
        ("SELECT * FROM t WHERE id = (SELECT max(id) FROM t) OR EXISTS (SELECT 1 FROM t AS u WHERE u.id > t.id + 1)", 2),
        ("SELECT id % 2 AS k, count(*) FROM t GROUP BY ALL HAVING count(*) > 1 ORDER BY k LIMIT 5", 1),
        ("SELECT * FROM t UNION ALL SELECT * FROM VALUES (7L), (8L) AS v(id)", 5),
        ("SELECT x FROM t LATERAL VIEW explode(array(1, 2)) AS x", 6), ("SELECT * FROM range(4)", 4), ("TABLE t", 3),
    ):
        assert run_readonly_sql(spark, sql, tables).count() == rows, sql
