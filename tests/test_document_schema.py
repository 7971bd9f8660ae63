"""Paths and types of documents: hand-written rows, and a recursive count over the odd tables."""

import json
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

from lakelens.operators.document_schema import document_schema
from lakelens.plans import profiling


def test_schema_of_small_collections(spark):
    rows = [
        ("c", '{"a": 1, "A": [1, 2.0, {"b/~": null}], "": ""}'), ("c", '{"a": 1e3, "A": {}, "x": true}'), ("c", ' {"a": null, "a": "last"} '),
        ("c", "[1]"), ("c", '{"cut": '), ("c", None), ("c", '{"a": NaN}'), ("c", ""), (None, '{"half": "\\ud800", "n": 123456789012345678901234567890}'),
        ("none", "1"),
    ]
    found = document_schema(spark.createDataFrame(rows, "collection string, document string")).collect()
    assert {tuple(r) for r in found} == {
        ("c", "/a", "integer", 1, 33.33, True), ("c", "/a", "decimal", 1, 33.33, True), ("c", "/a", "string", 1, 33.33, True),
        ("c", "/A", "array", 1, 33.33, True), ("c", "/A", "object", 1, 33.33, True), ("c", "/", "string", 1, 33.33, False),
        ("c", "/A/[]", "integer", 1, 33.33, True), ("c", "/A/[]", "decimal", 1, 33.33, True), ("c", "/A/[]", "object", 1, 33.33, True),
        ("c", "/A/[]/b~1~0", "null", 1, 33.33, False), ("c", "/x", "boolean", 1, 33.33, False),
        (None, "/half", "string", 1, 100.0, False), (None, "/n", "integer", 1, 100.0, False),
    }
    assert len(found) == 13


def test_schema_of_all_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    total, counts, kinds = Counter(), Counter(), defaultdict(set)

    def walk(path, value, seen):
        names = {dict: "object", list: "array", str: "string", bool: "boolean", int: "integer", float: "decimal", type(None): "null"}
        if path:
            seen.add((path, names[type(value)]))
        if isinstance(value, dict):
            for key, inner in value.items():
                walk(path + "/" + key.replace("~", "~0").replace("/", "~1"), inner, seen)
        if isinstance(value, list):
            for inner in value:
                walk(path + "/[]", inner, seen)

    for row in pq.read_table(f"{folder}/source_documents.parquet").to_pylist():
        try:
            value = json.loads(row["document"])
        except ValueError:
            continue
        if isinstance(value, dict):
            seen = set()
            walk("", value, seen)
            total[row["collection"]] += 1
            for path, kind in seen:
                counts[row["collection"], path, kind] += 1
                kinds[row["collection"], path].add("decimal" if kind == "integer" else kind)
    expected = {
        (c, p, k, n, float((Decimal(100 * n) / total[c]).quantize(Decimal("0.01"), ROUND_HALF_UP)), len(kinds[c, p] - {"null"}) > 1)
        for (c, p, k), n in counts.items()
    }
    found = [tuple(r) for r in profiling.discover_document_schema(spark, folder).collect()]
    assert len(found) == len(expected) and set(found) == expected
