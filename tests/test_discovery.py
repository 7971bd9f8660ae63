"""Join columns, document keys, drift between loads: hand-written rows, and plain Python over the odd tables."""

import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from lakelens.operators import discovery
from lakelens.plans import profiling


def percent(part, whole):
    return float((Decimal(100 * part) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_join_columns_of_small_tables(spark):
    left = spark.createDataFrame([(1, "a", 1.0), (2, "b", 1.0), (2, None, 1.0), (3, "", 1.0)], "id long, `a.b` string, x double")
    right = spark.createDataFrame([("b", 2, 7), ("A", 9, 7), ("", None, 7)], "name string, ref long, n int")
    rows = discovery.join_columns({"left": left, "right": right}).collect()
    assert sorted(map(tuple, rows)) == [
        ("left", "a.b", "right", "name", 3, 2, 66.67, True), ("left", "id", "right", "ref", 3, 1, 33.33, True),
        ("right", "name", "left", "a.b", 3, 2, 66.67, True), ("right", "ref", "left", "id", 2, 1, 50.0, False),
    ]
    assert discovery.join_columns({"left": left, "right": right.limit(0)}).count() == 0


def test_join_columns_of_all_tables(spark, data_root):
    folder, held = os.path.join(data_root, "odd"), {}
    for table in profiling.JOINED_TABLES:
        data = pq.read_table(f"{folder}/{table}.parquet")
        for field in data.schema:
            if field.type in (pa.string(), pa.large_string(), pa.int64()):
                held[table, field.name, field.type == pa.int64()] = Counter(v for v in data.column(field.name).to_pylist() if v is not None)
    expected = []
    for (t, c, kind), child in held.items():
        for (u, d, other), parent in held.items():
            if t != u and kind == other and (shared := len(child.keys() & parent.keys())):
                expected.append((t, c, u, d, len(child), shared, percent(shared, len(child)), max(parent.values()) == 1))
    assert sorted(map(tuple, profiling.discover_join_columns(spark, folder).collect())) == sorted(expected)


def test_keys_of_documents(spark, scratch):
    texts = [
        '{"a": "x", "A": 1, "b.c": null}', '{"a": "x", "a b": {"k": [1, 2]}}', '{"a": 1}', '{"a": "1", "rare": ""}', "{}", "[1]", '{"cut": ', None,
    ]
    documents = spark.createDataFrame([(t,) for t in texts], "value string")
    keys = profiling.profile_documents(documents, scratch)
    assert {tuple(r) for r in keys.collect()} == {
        ("a", 1, 20.0, 3), ("A", 4, 80.0, 1), ("b.c", 5, 100.0, 0), ("a b", 4, 80.0, 1), ("rare", 4, 80.0, 1),
    }
    table = spark.read.parquet(f"{scratch}/documents")
    assert sorted(table.columns) == ["A", "a b", "a_2", "b.c", "rare"]
    assert sorted((r["A"] or "", r["a_2"] or "", r["a b"] or "") for r in table.collect()) == [
        ("", "", ""), ("", "1", ""), ("", "1", ""), ("", "x", '{"k":[1,2]}'), ("1", "x", ""),
    ]


def test_drift_between_loads(spark):
    rows = [(1, "x", 0.5), (1, "x", float("nan")), (1, "y", 2.0), (2, "x", None), (2, None, -0.0), (5, "z", 0.0)]
    found = discovery.load_drift(spark.createDataFrame(rows, "at int, name string, size double"), "at").collect()
    assert sorted((r["at"], r["column_name"], r["previous_at"], *r[3:7], [tuple(v) for v in r[7]]) for r in found) == [
        (2, "name", 1, 50.0, 50.0, 50.0, -16.67, [("x", -16.67), ("y", -33.33)]),
        (2, "size", 1, 50.0, 16.67, 50.0, -16.67, [("0.0", 50.0), ("0.5", -33.33), ("2.0", -33.33)]),
        (5, "name", 2, 0.0, -50.0, 100.0, 50.0, [("x", -50.0), ("z", 100.0)]),
        (5, "size", 2, 0.0, -50.0, 100.0, 50.0, [("0.0", 50.0)]),
    ]


def test_drift_of_all_loads(spark, data_root):
    folder = os.path.join(data_root, "odd")
    data = pq.read_table(f"{folder}/raw_employers.parquet").to_pylist()
    loads = defaultdict(list)
    for row in data:
        loads[row["loaded_at"].replace(tzinfo=None)].append(row)
    times, expected = sorted(loads), {}
    for before, now in zip(times, times[1:]):
        for name in data[0].keys() - {"loaded_at"}:
            profile = []
            for at in (now, before):
                values = Counter(str(r[name]) for r in loads[at] if r[name] is not None)
                n = len(loads[at])
                top = sorted(values, key=lambda v: (-values[v], v))[:10]
                profile.append((percent(n - values.total(), n), percent(len(values), n), {v: percent(c, n) for v, c in values.items()}, top))
            (nulls, unique, shares, top), (nulls_was, unique_was, shares_was, top_was) = profile
            shifts = [(v, round(shares.get(v, 0) - shares_was.get(v, 0), 2)) for v in sorted({*top, *top_was})]
            expected[now, name] = (
                before, nulls, round(nulls - nulls_was, 2), unique, round(unique - unique_was, 2),
                shifts if max(len(shares), len(shares_was)) <= 20 else None,
            )
    rows = profiling.profile_drift(spark, folder).collect()
    found = {(r[0], r[1]): (*r[2:7], r[7] if r[7] is None else [tuple(v) for v in r[7]]) for r in rows}
    assert found == expected
