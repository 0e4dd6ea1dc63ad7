"""Jobs of (spark, folder) over the tables of a training-data corpus."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerforge.llm import bpe, chat, decontaminate, jaccard, lexical, secrets, sharding, substring_dedup, suffix_dedup, toxicity, urls


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def repeated_word_windows(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document once word windows seen earlier in the corpus are removed."""
    found = substring_dedup.remove_repeated_words(documents(spark, root).select("doc_id", "text"), width=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))


def repeated_byte_strings(spark: SparkSession, root: str) -> DataFrame:
    """What stays of each document once every repeated 400-byte string is removed."""
    found = suffix_dedup.remove_repeated_bytes(documents(spark, root).select("doc_id", "text"), width=400)
    return found.select("doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share 85 % or more of their 4-word shingles."""
    return jaccard.link_similar(documents(spark, root).select("doc_id", "text"), size=4, percent=85)


def encoded_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token ids of every document, digested; the vocabulary is ``word_bpe_49k.json`` in TOKENIZER_DIR by default."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = bpe.encode_documents(documents(spark, root), tokenizer)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Probabilities of poor quality and of toxicity for every document, and the verdict."""
    docs, labels = documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    labels = labels.withColumn("poor", 1 - F.col("quality"))
    found = toxicity.score(docs, toxicity.train(docs, labels, ["poor", "toxic"]), keep=["doc_id"])
    return found.withColumn("is_toxic", F.col("p_toxic") >= 0.5)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts, places and digest of the secrets in every document."""
    found = secrets.find_secrets(documents(spark, root))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, secrets.KINDS), F.sha2(secrets.written(F.col("base")), 256).alias("base_sha256"),
                        secrets.written(secrets.in_order(F.concat("base", "linked"))).alias("spans"))


def formatted_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation that isn't a snapshot of a longer one, rendered for training."""
    return chat.format_conversations(spark.read.parquet(f"{root}/conversations.parquet"))


#: Verdicts on hosts and paths that are settled by hand.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or else by the classifier."""
    return urls.judge(spark.read.parquet(f"{root}/pages.parquet"), URL_RULES)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that stand in documents, with the place and the similarity."""
    return decontaminate.find_leaks(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by its terms."""
    return lexical.rank_documents(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"), top=50)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in 40 shards with near equal numbers of bytes."""
    found = sharding.shard_documents(documents(spark, root), 40, keep=[])
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
