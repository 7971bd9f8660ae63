"""K-means by Orchard's search against a search through all centroids."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakelens.llm import clusters


def through_all(vectors, centroids):
    distances = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def test_search_equals_a_search_through_all_centroids():
    pick = np.random.default_rng(3)
    for spread in (2, 5, 1000):  # small spreads give many ties
        vectors, centroids = pick.integers(-spread, spread, (800, 3)), pick.integers(-spread, spread, (25, 3))
        for found, want in zip(clusters.Orchard(centroids).nearest(vectors), through_all(vectors, centroids), strict=True):
            assert (found == want).all()


def test_rounds_equal_plain_k_means(spark):
    vectors = np.random.default_rng(4).integers(-50, 50, (300, 4))
    vectors[20:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<int>").repartition(5)
    found = clusters.cluster(frame, F.col("vec_id"), 30, 4, "vec_id", "vector").orderBy("vec_id").collect()
    centroids = vectors[:30].copy()  # the last ten are equal and stay without vectors
    for _ in range(4):
        number, _ = through_all(vectors, centroids)
        for c in set(number.tolist()):
            centroids[c] = vectors[number == c].sum(axis=0) // (number == c).sum()
    number, distance = through_all(vectors, centroids)
    for i, row in enumerate(found):
        assert tuple(row) == (
            i, number[i], distance[i], distance[number == number[i]].sum(), distance.sum(), centroids[number[i]].tolist()
        )


def test_few_or_too_large_vectors(spark):
    frame = spark.createDataFrame([(1, [3, 4]), (1, [3, 4]), (None, [0, 0])], "vec_id int, vector array<int>")
    found = clusters.cluster(frame, F.col("vec_id"), 5, 1, "vec_id", "vector")
    assert sorted((r["vec_id"] or 0, r["cluster"], r["inertia"]) for r in found.collect()) == [(0, 0, 8), (1, 1, 8), (1, 1, 8)]  # the second centroid stays where it was
    assert clusters.cluster(frame.limit(0), F.col("vec_id"), 5, 1, "vec_id", "vector").count() == 0
    with pytest.raises(PySparkException):
        clusters.cluster(frame.select("vec_id", F.array(F.lit(1 << 40)).alias("vector")), F.col("vec_id"), 2, 1, "vec_id", "vector")
