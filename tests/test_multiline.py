"""CSV files whose values hold line breaks, read in ranges far smaller than their records. All values are made up."""

import os
import random

import pytest

from lakelens.sources import multiline

BITS = ["a", "é", " ", ",", '"', '""', "\n", "\r\n", "\r", "x,y", "\n\n", "NAN", "5"]


@pytest.fixture
def small_ranges(spark):
    """Files are read in ranges of about 500 bytes."""
    keys = {"spark.sql.files.maxPartitionBytes": "500", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def written(value):
    return '"' + value.replace('"', '""') + '"' if any(c in value for c in '",\r\n') else value


def save(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_every_value_returns_as_it_was_written(spark, scratch, small_ranges):
    pick, expected = random.Random(4), []
    for number, end in enumerate(("\n", "\r\n")):
        rows = [[str(i), *("".join(pick.choice(BITS) for _ in range(pick.choice([1, 3, 10]))) + "." for _ in range(2))] for i in range(40)]
        rows[7][1] = rows[8][2] = '",\n' * 400
        expected += [tuple(r) for r in rows]
        lines = [",".join(map(written, r)) for r in [["id", "title", "two\nlines"], *rows]]
        save(f"{scratch}/in", f"{number}.csv", end.join(lines) + end * number)
    good, bad = multiline.load(spark, f"{scratch}/in")
    assert good.columns == ["id", "title", "two\nlines"] and bad.count() == 0
    assert sorted(map(tuple, good.collect())) == sorted(expected)


def test_a_large_file_is_read_by_many_tasks(spark, scratch, small_ranges):
    save(f"{scratch}/in", "a.csv", "id,text\n" + "".join(f'{i},"line\nbreak, {i}"\n' for i in range(400)))
    lines = spark.read.option("lineSep", "\n").text(f"{scratch}/in")
    assert lines.rdd.getNumPartitions() > 10
    table = multiline.load_table(spark, f"{scratch}/in", "id long, text string")
    assert sorted(map(tuple, table.collect())) == [(i, f"line\nbreak, {i}") for i in range(400)]


def test_odd_records(spark, scratch, small_ranges):
    text = '﻿a,b\n5" pipe,x"y\n"r"s"t,NA\n\n  \nonly\n1,2,3,"4\n5"\n"",null\nlast,"never closed\n1,2\n'
    save(f"{scratch}/in", "a.csv", text)
    good, bad = multiline.load(spark, f"{scratch}/in")
    assert good.columns == ["a", "b"]
    assert sorted(map(tuple, good.collect()), key=repr) == [('5" pipe', 'x"y'), ("only", None), ('rs"t', None), (None, None)]
    assert sorted((r["reason"], r["record"]) for r in bad.collect()) == [
        ("too_many_fields", '1,2,3,"4\n5"'), ("unclosed_quote", 'last,"never closed\n1,2'),
    ]


def test_types_and_headers(spark, scratch):
    save(f"{scratch}/in", "a.csv", "n,t\n1,a\nx,b\n")
    good, bad = multiline.load(spark, f"{scratch}/in", "n long, t string")
    assert [tuple(r) for r in good.collect()] == [(1, "a")]
    assert [(r["record"], r["reason"]) for r in bad.collect()] == [("x,b", "wrong_type")]
    save(f"{scratch}/in", "b.csv", "other,t\n1,a\n")
    with pytest.raises(ValueError, match="one header"):
        multiline.load(spark, f"{scratch}/in")


def test_later_files_with_other_types_or_columns(spark, scratch):
    for name, text in (("a", 'city,salary\n"two\nlines",100\n'), ("b", "city,salary,note\nOslo,by hour,x\n")):
        save(f"{scratch}/{name}", "x.csv", text)
        assert multiline.ingest_csv_file(spark, f"{scratch}/{name}", f"{scratch}/table") == (1, 0)
    rows = multiline.read_ingested(spark, f"{scratch}/table").select("city", "salary", "note").collect()
    assert sorted(map(tuple, rows)) == [("Oslo", "by hour", "x"), ("two\nlines", "100", None)]
