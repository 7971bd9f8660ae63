"""From raw documents to token ids: the stages of a training-data pipeline.

Each stage takes ``(spark, docs, folder)`` and returns the documents that it
keeps; ``folder`` holds the tables that some stages need beside them. The last
stage returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelens.llm import decontaminate, pieces, quality, secrets, simhash
from lakelens.llm.jobs import tokenizer_file
from lakelens.workspace import read_table, run_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of low quality or with abuse, by their texts and sites."""
    classifier = quality.train_on(docs, read_table(spark, folder, "labels"))
    return quality.judge(docs, classifier, ["source", "lang"]).where("_quality.keep").drop("_quality")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id."""
    groups = simhash.near_duplicates(docs.select("doc_id", "text"), width=4, distance=4)
    return _without(docs, groups.where("doc_id != component_id")).dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return _without(docs, decontaminate.find_benchmark_items(docs, read_table(spark, folder, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    clean = docs.withColumn("text", secrets.redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts with a SentencePiece model."""
    return pieces.encode_documents(docs, tokenizer_file("piece_bpe_32k.model").read_bytes())


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The documents whose ids aren't in ``found``, which is written first so that Spark knows its size."""
    table = run_dir(docs.sparkSession, "dropped")
    found.select("doc_id").distinct().write.parquet(table)
    return docs.join(docs.sparkSession.read.parquet(table), "doc_id", "left_anti").select(*docs.columns)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``, each written to the shared folder and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        out = run_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
