"""Near-duplicate documents by SimHash.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles. Documents whose fingerprints differ in few bits
belong together, directly or through others.

To find such pairs, each fingerprint is cut into 32 segments of two bits, and
the number of ones in each segment is a point in 32 dimensions. The Manhattan
distance of two points is never larger than the bit distance of their
fingerprints. Points are joined on grids: with the axes dealt into ``g``
groups, two points within distance ``d`` agree on at least ``g - d`` groups,
so equal cells over every choice of ``g - d`` groups hold every pair. Pairs
within the bound are then compared bit by bit.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelens.llm.graph import components
from lakelens.workspace import checkpointed

SEED = 42
SEGMENTS = 32
LOW_BITS = 0x5555555555555555
#: Shingles whose bits are counted at once.
STEP = 1 << 16


def text_fingerprint(text: str | None, width: int) -> int:
    """Signed 64-bit SimHash of the text's ``width``-word shingles; 0 if it has no words.

    A-Z are lower-cased; words are runs of anything but ASCII white space.
    Repeated shingles count as often as they occur, and a text of fewer than
    ``width`` words is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(width, len(words)) - 1
    firsts, lasts = starts[: len(words) - span].tolist(), ends[span:].tolist()
    hashed, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(firsts), STEP):
        part = zip(firsts[at : at + STEP], lasts[at : at + STEP], strict=True)
        values = np.array([hashed(joined[a:b], SEED) for a, b in part], dtype="<u8")
        ones += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (ones * 2 > len(firsts)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, width: int) -> Column:
    """Column of :func:`text_fingerprint`."""

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: text_fingerprint(t, width)).astype("int64")

    return prints(text)


def embedding(bits: Column) -> Column:
    """Ones per two-bit segment, each count in unary (00, 01, 11) in its own segment.

    In this form the Manhattan distance of two embeddings is the number of
    bits in which they differ.
    """
    high = F.shiftrightunsigned(bits, 1)
    both, any_ = high.bitwiseAND(bits), high.bitwiseOR(bits)
    return F.shiftleft(both.bitwiseAND(F.lit(LOW_BITS)), 1).bitwiseOR(any_.bitwiseAND(F.lit(LOW_BITS)))


def grids(distance: int, groups: int) -> list[int]:
    """Masks over the embedding, one for each choice of ``groups - distance`` of the axis groups."""
    edges = [round(g * SEGMENTS / groups) for g in range(groups + 1)]
    masks = [sum(3 << 2 * axis for axis in range(a, b)) for a, b in zip(edges, edges[1:], strict=False)]
    chosen = (sum(c) for c in combinations(masks, groups - distance))
    return [m - (1 << 64) if m >> 63 else m for m in chosen]


def groups_for(rows: int, distance: int) -> int:
    """Axis groups that keep each fingerprint's chance meetings over all grids to a few; more for larger tables."""
    for groups in range(distance + 2, 2 * distance + 8):
        fixed = groups - distance
        cells = 2 ** (1.5 * SEGMENTS * fixed / groups)
        if math.comb(groups, fixed) * rows / cells <= 8:
            return groups
    return 2 * distance + 8


def links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all of ``prints(node, bits)`` within ``distance`` bits, through others or directly.

    Distinct fingerprints only. The members of a cell with two or three are
    compared at once. In fuller cells, members near the first one are linked to
    it, which takes one pass however full the cell is. What these links join
    needs no further comparison, so only cells that still hold several components
    are compared pair by pair, members outside the largest with all others.
    """
    masks = grids(distance, groups_for(prints.count(), distance))
    places = F.transform(
        F.array(*[F.lit(m) for m in masks]),
        lambda mask, i: F.struct(i.cast("int").alias("grid"), embedding(F.col("bits")).bitwiseAND(mask).alias("cell")),
    )
    spread = lambda nodes: nodes.select("*", F.explode(places).alias("key")).select(*nodes.columns, "key.*")
    placed = spread(prints.select("node", "bits"))
    apart = lambda x, y: F.bit_count(x.bitwiseXOR(y))
    member = F.struct("node", "bits")
    # most full cells hold two or three members that met by chance: those are settled here, the
    # third being what is left of all members' exclusive or without the first and the last
    third = F.struct(*[F.col(f"all_{c}").bitwiseXOR(F.col(f"first.{c}")).bitwiseXOR(F.col(f"last.{c}")).alias(c) for c in ("node", "bits")])
    full = placed.groupBy("grid", "cell").agg(
        F.min(member).alias("first"), F.max(member).alias("last"), F.count(F.lit(1)).alias("members"),
        F.bit_xor("node").alias("all_node"), F.bit_xor("bits").alias("all_bits"),
    ).where("members > 1").withColumn("middle", F.when(F.col("members") == 3, third).otherwise(F.col("first")))
    met = F.array(*[F.struct(F.col(x).alias("x"), F.col(y).alias("y")) for x, y in (("last", "first"), ("middle", "first"), ("last", "middle"))])
    linked = F.filter(met, lambda p: (apart(p["x"]["bits"], p["y"]["bits"]) <= distance) & (p["x"]["node"] != p["y"]["node"]))
    cells = checkpointed(full.select("grid", "cell", "first", "members", linked.alias("linked")).where("members > 3 OR size(linked) > 0"))
    pairs = cells.where("members <= 3").select(F.explode("linked").alias("p")).select(F.col("p.x.node").alias("a"), F.col("p.y.node").alias("b"))
    shared = checkpointed(placed.join(cells.where("members > 3").select("grid", "cell", "first"), ["grid", "cell"]))
    near = (apart(F.col("bits"), F.col("first.bits")) <= distance) & (F.col("node") != F.col("first.node"))
    stars = checkpointed(
        pairs.unionByName(shared.where(near).select(F.col("node").alias("a"), F.col("first.node").alias("b"))).distinct()
    )

    # each fingerprint gets its label once, before it is spread over the grids again
    members = checkpointed(
        shared.select("node", "bits").distinct().join(components(stars), "node", "left").withColumn("component", F.coalesce("component", "node"))
    )
    labelled = spread(members)
    mixed = labelled.groupBy("grid", "cell").agg(
        F.count(F.lit(1)).alias("members"), F.min("component").alias("least"), F.max("component").alias("most")
    ).where("members > 3 AND least != most")
    unsettled = checkpointed(labelled.join(mixed.select("grid", "cell"), ["grid", "cell"]))
    sizes = unsettled.groupBy("grid", "cell", "component").agg(F.count(F.lit(1)).alias("size"))
    main = sizes.groupBy("grid", "cell").agg(F.max_by("component", F.struct("size", "component")).alias("main"))
    open_cells = checkpointed(unsettled.join(main, ["grid", "cell"]))
    rest, all_ = open_cells.where("component != main").alias("x"), open_cells.alias("y")
    close = lambda form: F.bit_count(form(F.col("x.bits")).bitwiseXOR(form(F.col("y.bits")))) <= distance
    exact = rest.join(
        all_,
        (F.col("x.grid") == F.col("y.grid")) & (F.col("x.cell") == F.col("y.cell"))
        & (F.col("x.component") != F.col("y.component")) & close(embedding) & close(lambda b: b),
    ).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    return stars.unionByName(exact)


def near_duplicates(
    documents: DataFrame, width: int, distance: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, fingerprint, component_id) for every document with an id.

    Documents whose fingerprints differ in at most ``distance`` bits are
    linked; ``component_id`` is the smallest id that can be reached over links,
    the document's own included. Null, empty and blank texts have fingerprint 0
    and are linked like any others. Repeated rows stay repeated; an empty table
    gives an empty result.
    """
    prints = checkpointed(
        documents.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), width).alias("bits"))
    )
    nodes = checkpointed(prints.groupBy("bits").agg(F.min("id").alias("node")))
    grouped = nodes.join(components(links(nodes, distance)), "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(grouped, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
