"""The index of personal data against Python's regular expressions. All people and numbers here are made up for the test."""

import os
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lakelens.functions.patterns import SENSITIVE_VALUE_PATTERNS
from lakelens.operators import personal_index
from lakelens.plans import profiling

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_one_row_for_each_value_and_record(spark, scratch):
    rows = [
        (1, "Call 555-123-4567 or 5551234567, Ann.Lee@Example.org", "ann.lee@example.org"),
        (1, "555.123.4567", None), (2, "MRN: 0042, born 1980-01-02", ""), (3, "nothing", "ID ABC1234"), (None, "a@b.cd", None),
    ]
    table = spark.createDataFrame(rows, "key long, `free text` string, mail string")
    index = personal_index.write_index(personal_index.personal_values(table, "people", F.col("key")), f"{scratch}/index")
    assert sorted(map(tuple, index.where("record_key IS NOT NULL").collect())) == [
        ("date_of_birth", "1980-01-02", "people", "free text", "2"), ("email", "ann.lee@example.org", "people", "free text", "1"),
        ("email", "ann.lee@example.org", "people", "mail", "1"), ("member_id", "ID ABC1234", "people", "mail", "3"),
        ("mrn", "0042", "people", "free text", "2"), ("phone", "5551234567", "people", "free text", "1"),
    ]
    assert index.where("record_key IS NULL").count() == 1
    assert [tuple(r) for r in personal_index.records_with(index, "phone", "555 123 4567").collect()] == [("people", "free text", "1")]
    assert personal_index.records_with(index, "email", "ANN.LEE@example.org").count() == 2
    assert personal_index.personal_values(table.select("key"), "people", F.col("key")).count() == 0


def test_index_of_all_tables(spark, data_root):
    folder, expected = os.path.join(data_root, "odd"), set()
    patterns = {name: re.compile(p, re.ASCII) for name, p in SENSITIVE_VALUE_PATTERNS.items()}
    for table, keys in profiling.RECORD_KEYS.items():
        data = pq.read_table(f"{folder}/{table}.parquet")
        columns = [f.name for f in data.schema if f.type in (pa.string(), pa.large_string())]
        for row in data.to_pylist():
            record = ":".join(str(row[k]) for k in keys)
            for column in columns:
                for name, pattern in patterns.items():
                    for match in pattern.finditer(row[column] or ""):
                        value = match[0]
                        if name in ("ssn", "phone", "mrn"):
                            value = re.sub("[^0-9]", "", value)
                        expected.add((name, value.translate(FOLD) if name == "email" else value, table, column, record))
    found = [tuple(r) for r in profiling.personal_data_index(spark, folder).collect()]
    assert len(found) == len(expected) and set(found) == expected
