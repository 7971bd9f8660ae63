"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (sign flips and fast Hadamard transforms) turns each
vector; its bucket is the signed axis it then lies closest to. Every table
uses another rotation. A query looks into the buckets of its closest axes in
every table, and all vectors found there are ranked by exact inner products.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelens.workspace import checkpointed

ROUNDS = 3
LONG_TABLE = -1


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Normalised fast Hadamard transform of each row; the width is a power of two."""
    width, half = rows.shape[1], 1
    while half < width:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        rows = rows.reshape(len(rows), width)
        half *= 2
    return rows / np.sqrt(width)


def signed_axes(vectors: np.ndarray, table: int, seed: int, probes: int = 1) -> np.ndarray:
    """For each vector the ``probes`` signed axes closest to it after the rotation of ``table``."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), width))
    turned[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([seed, table]).choice([-1.0, 1.0], (ROUNDS, width))
    for flip in signs:
        turned = hadamard(turned * flip)
    sides = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-sides, axis=1, kind="stable")[:, :probes]


def _buckets(tables: int, probes: int, seed: int):
    """A column function: vector to the (table, axis) pairs of its ``probes`` closest axes in each table."""

    @F.pandas_udf("array<int>")
    def codes(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype=object)
        for _, part in vectors.groupby(vectors.map(len)):
            stacked = np.stack(part.to_numpy()).astype(float)
            stacked /= np.abs(stacked).max(axis=1, keepdims=True)
            axes = [signed_axes(stacked, t, seed, probes) + t * 2**20 for t in range(tables)]
            out[part.index] = pd.Series(list(np.concatenate(axes, axis=1).astype(np.int32)), index=part.index)
        return out

    return codes


def usable(vector: Column) -> Column:
    """True for vectors that have a direction: no null or non-finite component, not empty, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _best(queries: pd.DataFrame, rows: pd.DataFrame, keep: int) -> pd.DataFrame:
    """The ``keep`` best rows of one block for each of its queries, with exact double inner products."""
    asked, held = np.stack(queries["vector"].to_numpy()).astype(float), np.stack(rows["vector"].to_numpy()).astype(float)
    ids = rows["rep"].to_numpy()
    order = np.argsort(ids)
    ids, held = ids[order], held[order]
    found = []
    for start in range(0, len(asked), 512):
        part = asked[start : start + 512]
        top = np.argsort(-(part @ held.T), axis=1, kind="stable")[:, :keep]
        score = (part[:, None, :] * held[top]).sum(axis=2)
        owner = np.repeat(queries["query"].to_numpy()[start : start + 512], top.shape[1])
        found.append(pd.DataFrame({"query": owner, "rep": ids[top].ravel(), "score": score.ravel()}))
    return pd.concat(found)


def nearest(
    vectors: DataFrame,
    queries: Column,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tables: int = 12,
    probes: int = 16,
    block_rows: int = 20_000,
    stretch: float = 1.5,
    seed: int = 7,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows with the largest inner product for each query row.

    ``queries`` is a condition on ``vectors`` that picks the query rows; all
    other usable rows are candidates, and so are the other query rows. Ties go
    to the smaller id. Rows whose vector is null, empty or zero or holds a null
    or non-finite component take no part; vectors of different lengths never
    meet; fewer than ``k`` candidates give fewer rows; no usable row gives none.

    Copies of a vector are searched once: only the ``k + 1`` smallest ids of
    equal vectors can appear in a result. Full buckets are split into blocks of
    about ``block_rows``, which each of their queries visits. Hashing follows
    directions alone, so vectors longer than ``stretch`` times the median, which
    may win at any angle, are compared with every query, also in blocks.
    """
    valid = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), queries.alias("asks")).where(
        usable(F.col("vector")) & F.col("id").isNotNull()
    )
    by_vector = Window.partitionBy("vector").orderBy("id")
    copies = checkpointed(
        valid.select("id", "vector")
        .withColumn("nth", F.row_number().over(by_vector))
        .where(F.col("nth") <= k + 1)
        .groupBy("vector")
        .agg(F.min("id").alias("rep"), F.sort_array(F.collect_list("id")).alias("ids"))
        .withColumn("length", F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)))
    )
    asking = checkpointed(
        valid.where("asks").select(F.col("id").alias("query_id"), "vector").join(copies.select("vector", "rep"), "vector")
    )
    median = copies.agg(F.percentile_approx("length", 0.5)).first()[0] or 0.0

    place = [F.size("vector").alias("width"), F.col("code")]
    far = F.col("length") > median * stretch
    postings = copies.select(
        "rep", "vector", F.explode(F.when(far, F.array(F.lit(LONG_TABLE))).otherwise(_buckets(tables, 1, seed)("vector"))).alias("code")
    ).select("rep", "vector", *place)
    probing = (
        asking.groupBy("rep").agg(F.first("vector").alias("vector"))
        .select(F.col("rep").alias("query"), "vector",
                F.explode(F.concat(F.array(F.lit(LONG_TABLE)), _buckets(tables, probes, seed)("vector"))).alias("code"))
        .select("query", "vector", *place)
    )
    # one row per signed axis and table: bounded by the parameters, not by the data
    blocks = postings.groupBy("width", "code").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("blocks"))
    held = postings.join(F.broadcast(blocks), ["width", "code"]).withColumn("block", F.pmod(F.xxhash64("rep"), "blocks")).drop("blocks")
    asked = probing.join(F.broadcast(blocks), ["width", "code"]).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - F.lit(1).cast("long")))
    ).drop("blocks")
    keys = ["width", "code", "block"]

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query": [], "rep": [], "score": []}).astype({"query": "int64", "rep": "int64"})
        return _best(queries, rows, k + 1)

    found = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInPandas(search, "query long, rep long, score double")
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "rep")
    best = (
        found.groupBy("query", "rep").agg(F.max("score").alias("score"))
        .withColumn("nth", F.row_number().over(by_score)).where(F.col("nth") <= k + 1)
    )
    ids = best.join(copies.select("rep", "ids"), "rep").select("query", "score", F.explode("ids").alias("vec_id"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    nearest_ids = (
        ids.withColumn("nth", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")))
        .where(F.col("nth") <= k + 1)
        .select(F.col("query").alias("rep"), "vec_id", "score")
    )
    return (
        asking.select("query_id", "rep").join(nearest_ids, "rep").where(F.col("query_id") != F.col("vec_id"))
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
