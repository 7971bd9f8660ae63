"""K-means over whole-number vectors, with exact results.

Each vector finds its nearest centroid by Orchard's search. Every centroid
keeps a list of the others, nearest first. The search goes down the list of the
best centroid so far, changes to the list of any closer one, looks at none
twice, and ends where the next on the list lies more than twice as far from the
best one as the vector does: nothing beyond can be closer or as close.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelens.workspace import checkpointed, run_dir

#: Components that keep every squared distance of vectors of 64 components within 64 bits.
LARGEST = 1 << 27
#: Vectors that a worker searches at once.
STEP = 8_192


class Orchard:
    """Nearest-centroid search; equally near centroids count in the order of their numbers."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.apart = np.stack([((centroids - c) ** 2).sum(axis=1) for c in centroids])
        self.lists = np.argsort(self.apart, axis=1, kind="stable")

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each vector's nearest centroid and its squared distance."""
        rows, count = len(vectors), len(self.centroids)
        best = np.zeros(rows, np.int64)
        distance = ((vectors - self.centroids[0]) ** 2).sum(axis=1)
        seen = np.zeros((rows, count), bool)
        seen[:, 0] = True
        place, active = np.zeros(rows, np.int64), np.arange(rows)
        while len(active):
            active = active[place[active] < count]
            home = best[active]
            other = self.lists[home, place[active]]
            # more than twice as far, in squares
            near = self.apart[home, other] <= 4 * distance[active]
            active, other = active[near], other[near]
            place[active] += 1
            new = ~seen[active, other]
            looked, at = active[new], other[new]
            seen[looked, at] = True
            found = ((vectors[looked] - self.centroids[at]) ** 2).sum(axis=1)
            closer = (found < distance[looked]) | ((found == distance[looked]) & (at < best[looked]))
            moved = looked[closer]
            best[moved], distance[moved], place[moved] = at[closer], found[closer], 0
        return best, distance


def _assigned(search: Orchard, vectors: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The vectors of a batch in steps, with their clusters and distances."""
    for at in range(0, len(vectors), STEP):
        part = np.stack(vectors.iloc[at : at + STEP].to_numpy()).astype(np.int64)
        yield part, *search.nearest(part)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the exact means of their vectors, rounded down."""
    search, (count, width) = Orchard(centroids), centroids.shape

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, members = np.zeros((count, width), np.int64), np.zeros(count, np.int64)
        for part, cluster, _ in (found for batch in batches for found in _assigned(search, batch["vector"])):
            order = np.argsort(cluster, kind="stable")
            held, first = np.unique(cluster[order], return_index=True)
            total[held] += np.add.reduceat(part[order], first)
            members += np.bincount(cluster, minlength=count)
        if len(held := np.flatnonzero(members)):
            yield pd.DataFrame({"cluster": held, "members": members[held], "total": list(total[held])})

    parts = vectors.select("vector").mapInPandas(sums, "cluster long, members long, total array<long>")
    summed = parts.select("cluster", "members", F.posexplode("total").alias("axis", "part")).groupBy("cluster", "axis").agg(
        F.sum(F.col("part").cast("decimal(19,0)")).alias("total"), F.sum("members").alias("members")
    )
    out = centroids.copy()
    for row in summed.collect():  # one number for each centroid and component
        out[row["cluster"], row["axis"]] = int(row["total"]) // row["members"]
    return out


def cluster(vectors: DataFrame, start: Column, count: int, rounds: int, id_col: str, vector_col: str) -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid) for every row, by ``rounds`` rounds of k-means.

    The vectors are arrays of whole numbers within ``LARGEST``, all of one length
    and without nulls. The ``count`` rows with the smallest ``start`` are the first
    centroids, numbered in that order; rows with equal ``start`` are ordered by
    their vectors, and rows where it is null never start. Fewer rows than
    ``count`` give fewer centroids, no rows an empty result. Repeated rows count
    as often as they occur. Centroids without vectors stay where they are.
    ``distance`` is squared; the inertias are its sums over the cluster and over
    all rows.
    """
    spark, table = vectors.sparkSession, run_dir(vectors.sparkSession, "vectors")
    small = F.forall(vector_col, lambda x: F.abs(x) <= LARGEST)
    checked = F.when(small, F.col(vector_col)).otherwise(F.raise_error(F.lit(f"components must lie within {LARGEST}")))
    vectors.select(F.col(id_col).alias("id"), checked.alias("vector"), start.alias("start")).write.parquet(table)
    kept = spark.read.parquet(table)
    first = kept.where("start IS NOT NULL").orderBy("start", "vector").limit(count).collect()
    id_type = kept.schema["id"].dataType.simpleString()
    if not first:
        empty = f"{id_col} {id_type}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
        return spark.createDataFrame([], empty)
    centroids = np.array([row["vector"] for row in first], np.int64)
    for _ in range(rounds):
        centroids = _moved(kept, centroids)
    search = Orchard(centroids)

    @F.pandas_udf("cluster int, distance long")
    def assign(part: pd.Series) -> pd.DataFrame:
        return pd.concat([pd.DataFrame({"cluster": c, "distance": d}) for _, c, d in _assigned(search, part)])

    assigned = checkpointed(kept.select("id", assign("vector").alias("found")).select("id", "found.*"))
    sums = {row["cluster"]: row["total"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(c, sums.get(c, 0), sum(sums.values()), centroid) for c, centroid in enumerate(centroids.tolist())]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
