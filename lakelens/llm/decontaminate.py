"""Documents that hold benchmark items, found by SimHash over item-sized windows.

A window is as long as the item it might be. Only windows that begin with a
shingle of some item are looked at: any window can be moved on to its next such
shingle without becoming less similar to the item. Window and item fingerprints
are joined on blocks of bits, so many that at least one block of every pair in
reach differs in two bits or fewer; the items' blocks are listed with all such
changes. What is found is verified by the similarity of the two multisets of
shingles.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelens.workspace import checkpointed, run_dir

WIDTH = 5
LANES = 16


def shingles(text: Column) -> Column:
    """Hashes of all five-word sequences of the text in order; empty if it has fewer words.

    Words are runs of letters and digits, lower-cased.
    """
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    none = F.array().cast("array<bigint>")

    def sequences(hashed: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashed) - WIDTH)
        found = F.transform(starts, lambda i: F.xxhash64(*[F.get(hashed, i + n) for n in range(WIDTH)]))
        return F.when(F.size(hashed) >= WIDTH, found).otherwise(none)

    # as the only member of an array, the hashed words are worked out once and not for each sequence
    return F.coalesce(F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), sequences)[0], none)


def _lane(shift: int):
    """A step of a sum that counts every 16th bit from ``shift`` on, four counts side by side in one number."""
    return lambda total, h: total + F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(0x0001000100010001))


def lane_sums(hashes: str) -> Column:
    """How often each of the 64 bits is set in an array of at most 65,535 hashes, in 16 numbers of four counts."""
    return F.array(*[F.aggregate(hashes, F.lit(0).cast("long"), _lane(i)) for i in range(LANES)])


def majority(sums: str, rows: Column) -> Column:
    """The SimHash: each bit set in more than half of ``rows`` hashes, from their :func:`lane_sums`."""
    bits = F.lit(0).cast("long")
    for bit in range(64):
        count = F.shiftrightunsigned(F.col(sums)[bit % LANES], bit - bit % LANES).bitwiseAND(F.lit(0xFFFF))
        bits = bits + F.when(count * 2 > rows, F.lit(1 << bit if bit < 63 else -(1 << 63))).otherwise(F.lit(0).cast("long"))
    return bits


def blocks(radius: int) -> list[list[int]]:
    """The bits of each block: of ``radius`` changed bits, one block at least has two or fewer."""
    count = radius // 3 + 1
    edges = [round(i * 64 / count) for i in range(count + 1)]
    return [[1 << bit if bit < 63 else -(1 << 63) for bit in range(a, b)] for a, b in zip(edges, edges[1:], strict=False)]


def _by_block(prints: DataFrame, radius: int, changed: bool = False) -> DataFrame:
    """A row for each block of each print; ``changed``: also with every one and two of its bits changed."""

    def listed(block: int, bits: list[int]) -> Column:
        part = F.col("print").bitwiseAND(F.lit(sum(bits)))
        changes = [0, *bits, *map(sum, combinations(bits, 2))] if changed else [0]
        return F.transform(
            F.array(*[F.lit(c).cast("long") for c in changes]),
            lambda c: F.struct(F.lit(block).alias("block"), part.bitwiseXOR(c).alias("part")),
        )

    parts = F.flatten(F.array(*[listed(i, bits) for i, bits in enumerate(blocks(radius))]))
    return prints.withColumn("_b", F.explode(parts)).select(*prints.columns, "_b.*")


def similarity(a: Column, b: Column) -> Column:
    """Weighted Jaccard similarity of two arrays as multisets: shared members over all, repeats counted."""
    times = lambda array, x: F.size(F.filter(array, lambda y: y == x))
    plain = (F.size(F.array_distinct(a)) == F.size(a)) & (F.size(F.array_distinct(b)) == F.size(b))
    counted = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    shared = F.when(plain, F.size(F.array_intersect(a, b))).otherwise(counted)
    return shared / (F.size(a) + F.size(b) - shared)


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    least: float = 0.8,
    radius: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """(doc id, item id, first_word, n_words, similarity) for every item that a document holds, at its best window.

    ``first_word`` counts the document's words from 0. Items and texts of fewer
    than five words, null ones included, can't be told from chance and never
    match. Repeated rows of a document count once; empty tables give an empty
    result.
    """
    spark = documents.sparkSession
    wanted = benchmark.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text")).dropDuplicates()
    counted = checkpointed(wanted.select("item_id", shingles(F.col("text")).alias("item"))).where(F.size("item") > 0)
    items = checkpointed(counted.withColumn("sums", lane_sums("item"))).select("item_id", "item", majority("sums", F.size("item")).alias("print"))
    folder = run_dir(spark, "benchmark-shingles")
    items.select(F.explode("item").alias("shingle"), F.size("item").alias("length")).groupBy("shingle").agg(
        F.collect_set("length").alias("lengths")
    ).write.parquet(folder)

    # Spark sends a written table to all tasks if it is small, and shuffles otherwise
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    seen = texts.select("doc_id", F.posexplode(shingles(F.col("text"))).alias("first", "shingle"))
    begun = run_dir(spark, "benchmark-windows")
    seen.join(spark.read.parquet(folder), "shingle").groupBy("doc_id").agg(
        F.collect_set(F.struct("first", "lengths")).alias("begun")
    ).write.parquet(begun)
    cut = lambda all_: F.flatten(F.transform("begun", lambda s: F.transform(s["lengths"], lambda n: F.struct(
        s["first"].alias("first"), F.slice(all_, s["first"] + 1, n).alias("window")
    ))))
    # the ids alone are often few enough to pick the texts without a shuffle
    ids = run_dir(spark, "benchmark-documents")
    spark.read.parquet(begun).select("doc_id").write.parquet(ids)
    held = texts.join(spark.read.parquet(ids), "doc_id", "left_semi").join(spark.read.parquet(begun), "doc_id")
    opened = held.select("doc_id", F.explode(F.transform(F.array(shingles(F.col("text"))), cut)[0]).alias("w")).select("doc_id", "w.*")
    windows = checkpointed(opened.withColumn("sums", lane_sums("window"))).select(
        "doc_id", "first", "window", majority("sums", F.size("window")).alias("print")
    )

    # equal windows of many documents are compared with the items once
    near = F.bit_count(F.col("w.print").bitwiseXOR(F.col("i.print"))) <= radius
    prints = _by_block(windows.select("print").distinct(), radius).alias("w")
    pairs = prints.join(
        _by_block(items.select("item_id", "print"), radius, changed=True).alias("i"),
        (F.col("w.block") == F.col("i.block")) & (F.col("w.part") == F.col("i.part")) & near,
    ).select("w.print", "i.item_id").distinct()
    return (
        windows.join(pairs, "print").join(items.drop("print"), "item_id")
        .withColumn("similarity", similarity(F.col("window"), F.col("item")))
        .where(F.col("similarity") >= least)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("similarity", (-F.col("first")).alias("back"), (F.size("window") + WIDTH - 1).alias("n_words"))).alias("best"))
        .select(F.col("doc_id").alias(id_col), F.col("item_id").alias(item_col), (-F.col("best.back")).alias("first_word"),
                "best.n_words", "best.similarity")
    )
