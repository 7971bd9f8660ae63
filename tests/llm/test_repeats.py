"""Periodic runs against a comparison at every lag, on made-up texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from lakelens.llm import repeats


def by_every_lag(words):
    """(start, length, period) of all runs: for each lag, the stretches of words equal to those that much later."""
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end - at + period >= max(12, 2 * period):
                runs.setdefault((at, end - at + period), period)
            at = end + 1
    return sorted(((s, n, p) for (s, n), p in runs.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_a_comparison_at_every_lag():
    pick = random.Random(1)
    for _ in range(1500):
        size, kinds = pick.randrange(140), pick.choice([1, 2, 3, 5, 20, 60])
        words = [pick.randrange(kinds) for _ in range(size)]
        for _ in range(pick.randrange(4) if size > 20 else 0):
            start, period = pick.randrange(size - 10), pick.randrange(1, 12)
            for i in range(start + period, min(size, start + pick.randrange(10, 90))):
                words[i] = words[i - period]
        assert [tuple(r) for r in repeats.find_runs(np.array(words, np.int64)).tolist()] == by_every_lag(words)


def test_nested_and_very_long_runs():
    nested = ([1, 2] * 7 + [3]) * 3
    assert [tuple(r) for r in repeats.find_runs(np.array(nested)).tolist()] == by_every_lag(nested)
    assert repeats.find_runs(np.tile(np.arange(500), 200)).tolist() == [[0, 100_000, 500]]
    assert repeats.find_runs(np.zeros(50_000, np.int64)).tolist() == [[0, 50_000, 1]]


def test_texts_without_their_repetition(spark):
    texts = [None, "", " \n", "a b " * 6, "x\ty z\n" * 6 + "end", "one two three", "a b " * 6]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = [r["found"] for r in frame.select("doc_id", repeats.word_runs(F.col("text")).alias("found")).orderBy("doc_id").collect()]
    assert [[tuple(run) for run in r["runs"]] for r in rows] == [[], [], [], [(0, 12, 2)], [(0, 12, 2)], [], [(0, 12, 2)]]
    assert [r["collapsed"] for r in rows] == ["", "", "", "a b", "x y z end", "one two three", "a b"]
    assert frame.limit(0).select(repeats.word_runs(F.col("text"))).count() == 0
