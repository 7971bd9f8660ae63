"""Text forms of values, exact percentages and ASCII word boundaries."""

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakelens.functions.patterns import SENSITIVE_VALUE_PATTERNS, java_ascii
from lakelens.functions.text import double_text, pct_half_up, timestamp_text


def test_double_text_is_shortest_plain_decimal(spark):
    values = [61800.0, 1e7, 1.5e-5, 0.1 + 0.2, -0.0, 123456789.123, -2.5e8, 1e22]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select(double_text(F.col("x"))).collect()
    got = [r[0] for r in rows]
    assert got == ["61800.0", "10000000.0", "0.000015", "0.30000000000000004", "0.0", "123456789.123",
                   "-250000000.0", "10000000000000000000000.0"]
    for v, text in zip(values, got):
        assert float(text) == v


def test_timestamp_text_is_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = dt.datetime(2025, 1, 1, 2, 57, 39, 950000, tzinfo=dt.timezone.utc)
        row = spark.createDataFrame([(ts,)], "t timestamp").select(timestamp_text(F.col("t"))).first()
        assert row[0] == "2025-01-01 02:57:39.95"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**12), st.integers(1, 10**12)), min_size=1, max_size=20))
def test_percentages_round_half_up_exactly(spark, pairs):
    pairs = [(min(n, t), t) for n, t in pairs]
    got = spark.createDataFrame(pairs, "n long, t long").select(pct_half_up(F.col("n"), F.col("t"))).collect()
    for (n, t), r in zip(pairs, got):
        expected = (20000 * n + t) // (2 * t) / 100.0
        assert r[0] == expected


def test_ascii_boundaries_agree_with_python_ascii_mode(spark):
    # made-up strings for the test
    samples = ["é123-45-6789", "x123-45-6789", " 123-45-6789 ", "a@b.co", "é@b.co", "MRN: 12", "ID ABC1234",
               "call 555.123.4567", "dob 1/2/1990", "on 2024-01-05T10", "1234567890123", "é2024-01-05"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    for name, pattern in SENSITIVE_VALUE_PATTERNS.items():
        got = [r[0] for r in df.select(F.col("s").rlike(java_ascii(pattern))).collect()]
        expected = [re.search(pattern, s, re.ASCII) is not None for s in samples]
        assert got == expected, name


def test_percentage_of_empty_table_is_zero(spark):
    row = spark.createDataFrame([(0, 0)], "n long, t long").select(pct_half_up(F.col("n"), F.col("t"))).first()
    assert row[0] == 0.0 and not math.isnan(row[0])
