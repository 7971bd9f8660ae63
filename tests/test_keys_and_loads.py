"""Unique keys, distinct counts by day and versions of keyed tables, against plain Python."""

import datetime as dt
import math
import os
import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from lakelens.operators import keys, loads
from lakelens.plans import profiling, recruiting


def plain(value):
    if isinstance(value, float):
        return None if math.isnan(value) else value + 0.0
    return tuple(sorted(value)) if isinstance(value, list) else value


def every_minimal_key(rows, names):
    """All minimal keys by trying all combinations of columns."""
    rows = {tuple(map(plain, r)) for r in rows}
    found = []
    for size in range(1, len(names) + 1):
        for columns in combinations(range(len(names)), size):
            if not any(set(k) <= set(columns) for k in found) and len({tuple(r[c] for c in columns) for r in rows}) == len(rows):
                found.append(columns)
    return {(",".join(names[c] for c in k), any(r[c] is None for r in rows for c in k)) for k in found}


def test_unique_keys_of_random_tables(spark):
    pick = random.Random(2)
    for kinds in (2, 3, 5):
        rows = [tuple(pick.choice([None, *range(kinds)]) for _ in range(5)) for _ in range(14)]
        rows += rows[:3]
        found = keys.unique_keys(spark.createDataFrame(rows, "a int, b int, c int, d int, e int"), "t").collect()
        assert {(r["key_columns"], r["has_nulls"]) for r in found} == every_minimal_key(rows, "abcde") and len(found) == len(set(found))


def test_unique_keys_compare_values(spark):
    rows = [(0.0, "a", {"x": 1, "y": 2}), (-0.0, "A", {"y": 2, "x": 1}), (float("nan"), "a ", {}), (None, None, None)]
    found = keys.unique_keys(spark.createDataFrame(rows, "n double, t string, m map<string,int>"), "t")
    assert [tuple(r) for r in found.collect()] == [("t", "t", True)]
    one = keys.unique_keys(spark.createDataFrame([(1, 2)] * 3, "a int, b int"), "one")
    assert {tuple(r) for r in one.collect()} == {("one", "a", False), ("one", "b", False)}


def test_unique_keys_of_a_table(spark, data_root):
    folder = os.path.join(data_root, "odd")
    for table in ("raw_employers", "captures"):
        data = pq.read_table(f"{folder}/{table}.parquet")
        expected = every_minimal_key(zip(*(c.to_pylist() for c in data.columns)), data.column_names)
        found = profiling.discover_unique_keys(spark, folder, [table]).collect()
        assert {(r["key_columns"], r["has_nulls"]) for r in found} == expected


def test_distinct_counts_of_days_added_one_by_one(spark, scratch):
    at = lambda day, hour: dt.datetime(2026, 1, day, hour)
    days = [
        [(at(1, h), f"v{i}", None) for h in range(20) for i in range(h * 100, h * 100 + 100)], [(at(2, 1), f"v{i}", None) for i in range(1000, 3000)],
        [(at(1, 5), "late", None), (at(4, 23), "v1", None)],
    ]
    schema = "at timestamp, name string, empty double"
    for rows in days:
        loads.summarise_days(spark.createDataFrame(rows, schema), "at", f"{scratch}/parts")
    found = {(r[0].day, r[1]): tuple(r[2:]) for r in loads.distinct_by_day(spark, f"{scratch}/parts").collect()}
    assert len(found) == 9
    exact = {(1, "name"): (2001, 2001, 2001), (2, "name"): (2000, 2000, 3001), (4, "name"): (1, 1, 3001), (1, "at"): (2001, 20, 20), (4, "empty"): (1, 0, 0)}
    for key, counts in exact.items():
        assert found[key][0] == counts[0] and found[key][1:] == pytest.approx(counts[1:], rel=0.05)



EMPLOYERS = "employer_id long, loaded_at int, name string, city string, industry string, website string"


def test_loads_write_only_their_buckets(spark, scratch):
    batches = [
        [(k, 1, "a", None) for k in range(40)], [(3, 2, "b", None), (3, 2, "c", "x"), (None, 2, "n", None)], [(3, 4, "c", "x"), (5, 4, "a", None)], [(3, 3, "z", None)],
    ]
    frame = lambda rows: spark.createDataFrame([(*r, None, None) for r in rows], EMPLOYERS)
    apply = lambda rows: loads.apply_loads(frame(rows), scratch, "employer_id", "loaded_at", ["name", "city"], buckets=16)
    written = [apply(rows) for rows in batches]
    assert len(written[0]) > 8 and len(written[1]) == 1 and written[1] == written[3] and len(written[2]) <= 2
    assert apply(batches[1]) == [] and apply(sum(batches, [])) == []
    rows = loads.loaded_rows(spark, scratch, frame(batches[0]).schema)
    history = loads.version_history(rows, "employer_id", "loaded_at").where("employer_id IN (3, 5)").collect()
    assert sorted((r["employer_id"], r["valid_from"], r["valid_to"], r["name"], r["city"]) for r in history) == [
        (3, 1, 2, "a", None), (3, 2, 3, "c", "x"), (3, 3, 4, "z", None), (3, 4, None, "c", "x"), (5, 1, None, "a", None),
    ]
    then = {r["employer_id"]: r["name"] for r in loads.table_as_of(rows, "employer_id", "loaded_at", 2).collect()}
    assert then == {k: "c" if k == 3 else "a" for k in range(40)}


def test_current_versions_are_the_merged_employers(spark, data_root):
    folder = os.path.join(data_root, "odd")
    history = recruiting.employer_version_history(spark, folder).collect()
    merged = recruiting.merge_employer_loads(spark, folder).collect()
    names = ["employer_id", "name", "city", "industry", "website", "phone", "employee_count"]
    assert {tuple(r[n] for n in names) for r in history if r["valid_to"] is None} == {tuple(r[n] for n in names) for r in merged}
    periods = {}
    for row in sorted(history, key=lambda r: (r["employer_id"], r["valid_from"])):
        assert periods.get(row["employer_id"], row["valid_from"]) == row["valid_from"]
        periods[row["employer_id"]] = row["valid_to"]
