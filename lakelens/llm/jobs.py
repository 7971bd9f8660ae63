"""Ready-made corpus jobs over a folder of parquet tables, each ``(spark, folder, **parameters)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.llm import (
    clusters, decontaminate, main_text, neighbours, pieces, quality, repeats, secrets, shards, simhash, token_counts, token_files, url_rules,
)
from lakelens.workspace import read_table, run_dir

#: Sites whose pages are let through or kept out: action, host and the start of the path.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A tokenizer's file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def document_shards(spark: SparkSession, folder: str, count: int = 40) -> DataFrame:
    """Deal all documents into ``count`` shards of nearly equal size, close in source, language and length."""
    text = F.coalesce("text", F.lit(""))
    dealt = shards.assign_shards(
        read_table(spark, folder, "documents"), F.octet_length(text) + 16, ["source", "lang", "n_chars"],
        shards=count, keep={"text_crc32": F.crc32(text)},
    )
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find the documents that hold benchmark items, with the place and similarity of each."""
    return decontaminate.find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def sentence_pieces(
    spark: SparkSession, folder: str, model: str = "piece_bpe_32k.model", tokenizers: str | None = None
) -> DataFrame:
    """Encode every document with a SentencePiece model and check that decoding restores it."""
    return pieces.encode_documents(read_table(spark, folder, "documents"), tokenizer_file(model, tokenizers).read_bytes())


def url_verdicts(spark: SparkSession, folder: str, rules: list[tuple[str, str, str]] = URL_RULES) -> DataFrame:
    """Allow or block every page by the rules on its host and path."""
    table = spark.createDataFrame(rules, "action string, host string, path string")
    judged = url_rules.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), table)
    return judged.select(
        "page_id", F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_rule").alias("rule"), F.col("_verdict").alias("verdict")
    )


def document_tokens(
    spark: SparkSession, folder: str, definition: str = "byte_bpe_50k.json", tokenizers: str | None = None, limit: int = 1024
) -> DataFrame:
    """Count every document's tokens and mark those over a model's limit."""
    counted = token_counts.token_count(F.col("text"), tokenizer_file(definition, tokenizers).read_text(encoding="utf-8"))
    sizes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return (
        read_table(spark, folder, "documents").select("doc_id", sizes.alias("n_bytes"), counted.alias("n_tokens"))
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article text of every web page."""
    texts = read_table(spark, folder, "pages").select("page_id", "url", main_text.main_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose SimHash over four-word shingles differs in four bits or fewer."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), width=4, distance=4)


def nearest_vectors(spark: SparkSession, folder: str, every: int = 20, k: int = 20) -> DataFrame:
    """Find the nearest vectors of every 20th vector among all others."""
    return neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % every == 0, k).select(
        "query_id", "rank", "vec_id", "score"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """List the secrets in every document, with counts and a digest of those of fixed forms."""
    found = read_table(spark, folder, "documents").select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    fixed = F.filter("found", lambda s: s["kind"] != "novel")
    of_kind = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"),
        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its text and its site, and say whether to keep it."""
    documents = read_table(spark, folder, "documents")
    classifier = quality.train_on(documents, read_table(spark, folder, "labels"))
    judged = quality.judge(documents.select("doc_id", "source", "lang", "text"), classifier, ["source", "lang"], with_text=False)
    return judged.select("doc_id", "_quality.*")


def document_sequences(
    spark: SparkSession, folder: str, definition: str = "byte_bpe_50k.json", tokenizers: str | None = None, end_id: int = 2,
    out: str | None = None,
) -> DataFrame:
    """Write all documents' token ids as equal-length sequences in Arrow files, and say where each document stands in them."""
    documents = read_table(spark, folder, "documents")
    files = token_files.write_files(
        documents, out or run_dir(spark, "sequences"), tokenizer_file(definition, tokenizers).read_text(encoding="utf-8"), end_id
    )
    found = token_files.read_documents(spark, files, documents.schema["doc_id"].dataType.simpleString())
    return found.withColumnRenamed("id", "doc_id")


def document_repeats(documents: DataFrame) -> DataFrame:
    """Count the periodic runs of words in every text, describe the longest, and digest all runs and the text without repetition."""
    found = documents.select("doc_id", repeats.word_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    better = lambda a, b: F.when(b["length"] > a["length"], b).otherwise(a)
    longest = F.aggregate(F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))), F.get("runs", F.lit(0)), better)
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.*",
        F.expr("longest.length * 1000 div longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def vector_clusters(spark: SparkSession, folder: str, count: int = 40, rounds: int = 5, width: int = 64, seed: int = 2) -> DataFrame:
    """Group all vectors of ``width`` finite components around ``count`` centroids, in steps of 1/256."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    whole = read_table(spark, folder, "embeddings").where((F.size("embedding") == width) & F.forall("embedding", finite)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")
    )
    start = F.sha2(F.concat_ws(":", F.lit(seed), F.col("vec_id")), 256)
    found = clusters.cluster(whole, F.when(F.col("vec_id").isNotNull(), start), count, rounds, "vec_id", "vector")
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
