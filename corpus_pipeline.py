"""From raw documents to token ids: the stages of a training-data pipeline, in order.

Each stage takes (spark, docs, folder) and returns the documents that it keeps,
with the columns of the documents table; the last returns token ids. ``run``
writes each stage's result as Parquet and reads it again, so a lost executor or
a failed stage never repeats the ones before.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerforge.llm import bpe, decontaminate, jaccard, secrets, toxicity
from ledgerforge.session import work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier chain, trained on the labels table, takes for toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumn("poor", 1 - F.col("quality"))
    chain = toxicity.train(docs, labels, ["poor", "toxic"])
    return toxicity.score(docs, chain).filter("p_toxic < 0.5").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % or more of its 5-word shingles."""
    found = jaccard.link_similar(docs, size=5, percent=80)
    kept = found.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept")).distinct()
    rows = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept")), "left_semi")
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    return rows.withColumn("copy", F.row_number().over(same)).filter("copy = 1").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whole or nearly so."""
    leaks = decontaminate.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    leaks = leaks.select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("leaked")), "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret, and every credential part that stands near its complement, by a mark."""
    found = secrets.find_secrets(docs).select(
        F.col("doc_id").alias("of"), F.col("text_id").alias("of_text"), secrets.in_order(F.concat("base", "linked")).alias("found"))
    found = found.filter(F.size("found") > 0).dropDuplicates(["of", "of_text"])
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("of_text"))
    text = F.when(F.col("found").isNotNull(), secrets.redact(F.col("text"), F.col("found"))).otherwise(F.col("text"))
    rows = docs.join(found, same, "left").withColumn("text", text)
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode_documents(docs, tokenizer).select("doc_id", "ids")


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies), ("benchmark leaks", drop_leaks),
          ("secrets", redact_secrets), ("token ids", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = work_path(spark, "pipeline")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
