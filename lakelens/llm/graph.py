"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelens.workspace import checkpointed


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours, then its smaller ones, to the smallest node it knows. The
    graph shrinks to stars in a number of steps logarithmic in its longest
    path. Minima are combined before each shuffle, so a node with very many
    links is no burden. Self links and repeated links are harmless; an empty
    table gives an empty result.
    """
    edges = checkpointed(_tidy(links.select("a", "b")))
    state = _state(edges)
    while True:
        edges = checkpointed(_tie_smaller(_tie_larger(edges)))
        before, state = state, _state(edges)
        if state == before:
            break
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.unionByName(centres)


def _tidy(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
    )


def _state(edges: DataFrame) -> tuple:
    """Count and order-free digest of the links: equal when a step changed nothing."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _tie_larger(edges: DataFrame) -> DataFrame:
    """Every node ties its larger neighbours to the smallest of itself and its neighbours."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
    tied = edges.select(F.col("a").alias("far"), F.col("b").alias("a")).join(smallest, "a", "left")
    return _tidy(tied.select(F.col("far").alias("a"), F.coalesce("least", "a").alias("b")))


def _tie_smaller(edges: DataFrame) -> DataFrame:
    """Every node ties itself and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
    tied = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _tidy(tied.unionByName(smallest.select("a", F.col("least").alias("b"))))
