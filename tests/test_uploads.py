"""CSV upload parsing against a plain-Python reading of the same rules."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakelens.functions.patterns import CSV_NULL_TOKENS
from lakelens.sources import uploads as U


def parse_line(line):
    """Reference parser: returns (fields, reason)."""
    fields, cur, state, fresh = [], [], 0, True  # 0 outside, 1 inside, 2 quote seen inside; fresh: at a field's start
    for ch in line:
        if state == 0:
            if ch == '"' and fresh:
                state = 1
            elif ch == ",":
                fields.append("".join(cur))
                cur = []
            else:
                cur.append(ch)
            fresh = ch == ","
        elif state == 1:
            if ch == '"':
                state = 2
            else:
                cur.append(ch)
        else:
            if ch == '"':
                cur.append('"')
                state = 1
            elif ch == ",":
                fields.append("".join(cur))
                cur = []
                state, fresh = 0, True
            else:
                cur.append(ch)
                state = 0
    fields.append("".join(cur))
    if state == 1:
        return None, "unclosed_quote"
    return [None if f in CSV_NULL_TOKENS else f for f in fields], None


def reference(rows):
    headers = {}
    for f, n, line in rows:
        if n == 1:
            headers[f] = [h.strip().lower() for h in line.lstrip("﻿").split(",")]
    good, bad = [], []
    for f, n, line in rows:
        if n == 1 or not line.strip() or f not in headers:
            continue
        fields, reason = parse_line(line)
        header = headers[f]
        if reason is None and len(fields) > len(header):
            reason = "too_many_fields"
        if reason:
            bad.append((f, n, line, reason))
            continue
        for i, name in enumerate(header):
            good.append((f, n, name, fields[i] if i < len(fields) else None))
    return sorted(good, key=repr), sorted(bad, key=repr)


def run(spark, rows):
    lines = spark.createDataFrame(rows, U.LINE_SCHEMA)
    parsed = U.parse_lines(lines)
    good = sorted((tuple(r) for r in U.long_fields(parsed).collect()), key=repr)
    bad = sorted((tuple(r) for r in U.rejected_lines(parsed).collect()), key=repr)
    return good, bad


# Made-up upload lines for the test, including broken ones.
ODD_ROWS = [
    ("a.csv", 1, "﻿Name , CITY,Salary"),
    ("a.csv", 2, '"Doe, Jane",Springfield,100'),
    ("a.csv", 3, '"He said ""hi""",NA,'),
    ("a.csv", 4, "   "),
    ("a.csv", 5, ""),
    ("a.csv", 6, '"unclosed,x,1'),
    ("a.csv", 7, "a,b,c,d"),
    ("a.csv", 8, "only"),
    ("a.csv", 9, 'x""y,"",null'),
    ("a.csv", 10, '""Bux, Ltd",Town,1'),
    ("a.csv", 11, "N/A,#N/A, NA"),
    ("b.csv", 1, "ID,VALUE"),
    ("b.csv", 2, "1,é,"),
    ("b.csv", 3, "1,é,"),
    ("b.csv", 4, "2,ok"),
]


def test_odd_lines_match_reference(spark):
    assert run(spark, ODD_ROWS) == reference(ODD_ROWS)


def test_odd_lines_reasons(spark):
    _, bad = run(spark, ODD_ROWS)
    reasons = {(f, n): r for f, n, _, r in bad}
    assert reasons[("a.csv", 6)] == "unclosed_quote"
    assert reasons[("a.csv", 10)] == "too_many_fields"
    assert reasons[("a.csv", 7)] == "too_many_fields"
    assert reasons[("b.csv", 2)] == "too_many_fields"


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_upload_lines_match_reference(spark, data_root, folder_name):
    table = pq.read_table(os.path.join(data_root, folder_name, "upload_lines.parquet"))
    rows = list(zip(*(table.column(c).to_pylist() for c in ["file_name", "line_no", "line"])))
    assert run(spark, rows) == reference(rows)


def test_quotes_open_only_at_a_fields_start(spark):
    lines = [("q.csv", 1, "a,b"), ("q.csv", 2, 'x"y,z'), ("q.csv", 3, '"p""q",\'"\''), ("q.csv", 4, '"r"s"t,u'), ("q.csv", 5, 'v,"w')]
    good, bad = run(spark, lines)
    assert [(n, c, v) for _, n, c, v in good] == [
        (2, "a", 'x"y'), (2, "b", "z"), (3, "a", 'p"q'), (3, "b", "'\"'"), (4, "a", 'rs"t'), (4, "b", "u"),
    ]
    assert bad == [("q.csv", 5, 'v,"w', "unclosed_quote")]


def test_a_line_of_many_quotes_is_parsed(spark):
    good, bad = run(spark, [("q.csv", 1, "a,b"), ("q.csv", 2, '"' + '""' * 5000 + '",1')])
    assert [v for *_, v in good] == ['"' * 5000, "1"] and not bad


def table_of(spark, folder, column):
    return next(r["table_name"] for r in U.loaded_tables(spark, folder).collect() if column in r["header"])


def test_ingest_writes_tables_once(spark, scratch):
    lines = spark.createDataFrame(ODD_ROWS, U.LINE_SCHEMA)
    first = U.ingest(lines, scratch).count()
    again = U.ingest(lines, scratch).count()
    assert first > 0 and again == 0
    loaded = U.read_loaded(spark, scratch, table_of(spark, scratch, "id"))
    assert dict(loaded.dtypes)["id"] == "bigint"
    assert [tuple(r) for r in loaded.collect()] == [("b.csv", 4, 2, "ok")]
    assert U.read_quarantine(spark, scratch).count() == 5


def test_awkward_headers_and_later_types_load(spark, scratch):
    U.ingest(spark.createDataFrame([("007", 1, "salary.usd,Name,name,"), ("007", 2, "12,a,b,c")], U.LINE_SCHEMA), scratch)
    table = table_of(spark, scratch, "salary.usd")
    assert [tuple(r) for r in U.read_loaded(spark, scratch, table).collect()] == [("007", 2, 12, "a", "b", "c")]
    U.ingest(spark.createDataFrame([("8", 1, "salary.usd,name,name,"), ("8", 2, "12D,a,b,c")], U.LINE_SCHEMA), scratch)
    rows = U.read_loaded(spark, scratch, table)
    assert rows.columns == ["_file_name", "_line_no", "salary.usd", "name", "name_3", "column_4"]
    assert sorted(r[2] for r in rows.collect()) == ["12", "12D"]


def test_rows_of_an_unfinished_load_stay_invisible(spark, scratch):
    lines = spark.createDataFrame(ODD_ROWS, U.LINE_SCHEMA)
    U.ingest(lines.where("file_name = 'a.csv'"), scratch)
    table = table_of(spark, scratch, "name")
    before = U.read_loaded(spark, scratch, table).count()
    # a load that wrote rows but never reached its manifest entry
    rows = spark.read.parquet(os.path.join(scratch, "lines")).where(F.col("table_name") == table)
    again = rows.limit(1).withColumn(U.LOAD_COLUMN, F.lit("unfinished"))
    again.write.mode("append").partitionBy("table_name").parquet(os.path.join(scratch, "lines"))
    assert U.read_loaded(spark, scratch, table).count() == before


def accounted(rows):
    """What becomes of every line, by header, in plain Python; and the published records."""
    good, bad = reference(rows)
    files, records, counts = {}, {}, {}
    for f, n, line in rows:
        if n == 1:
            files[f] = ",".join(h.strip().lower() for h in line.lstrip("\ufeff").split(","))
    for f, n, line in rows:
        if n > 1 and line.strip():
            counts.setdefault(files[f], [0, 0])[0] += 1
    for f, *_ in bad:
        counts[files[f]][1] += 1
    for f, n, line in rows:
        if n > 1 and line.strip() and (f, n) not in {(b[0], b[1]) for b in bad}:
            fields = [v and (v.strip(" \t\r\n") or None) for v in parse_line(line)[0]]
            records.setdefault(files[f], []).append(tuple(fields + [None] * (files[f].count(",") + 1 - len(fields))))
    out = set()
    for header in set(files.values()):
        lines, rejected = counts.get(header, (0, 0))
        full = [r for r in records.get(header, []) if any(v is not None for v in r)]
        out.add((header, list(files.values()).count(header), lines, rejected, lines - rejected - len(full), len(full) - len(set(full)), len(set(full))))
    return out, {h: set(r for r in found if any(v is not None for v in r)) for h, found in records.items()}


def test_every_line_of_published_tables_is_accounted_for(spark, scratch):
    rows = [*ODD_ROWS, ("c.csv", 1, "id,value"), ("c.csv", 2, " 1\t,é"), ("c.csv", 3, " ,NA"), ("d.csv", 1, "lonely")]
    U.ingest(spark.createDataFrame(rows, U.LINE_SCHEMA), scratch)
    first = U.publish(spark, scratch)
    counts, records = accounted(rows)
    assert {tuple(r) for r in first.collect()} == counts
    assert {(str(r["id"]), r["value"]) for r in U.read_published(spark, scratch, ["id", "value"]).collect()} == records["id,value"]
    # a rerun publishes nothing new, a further file does
    assert U.publish(spark, scratch).inputFiles() == first.inputFiles()
    more = [*rows, ("e.csv", 1, "id,value"), ("e.csv", 2, "1,é"), ("e.csv", 3, "7,new")]
    U.ingest(spark.createDataFrame(more, U.LINE_SCHEMA), scratch)
    assert {tuple(r) for r in U.publish(spark, scratch).collect()} == accounted(more)[0]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_published_uploads_match_plain_python(spark, data_root, folder_name):
    from lakelens.plans.uploads import publish_uploaded_tables

    folder = os.path.join(data_root, folder_name)
    table = pq.read_table(os.path.join(folder, "upload_lines.parquet"))
    rows = list(zip(*(table.column(c).to_pylist() for c in ["file_name", "line_no", "line"])))
    assert {tuple(r) for r in publish_uploaded_tables(spark, folder).collect()} == accounted(rows)[0]
