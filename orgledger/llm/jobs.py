"""The operators applied to the text tables of a data-set folder, one function per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgledger.llm import (
    decontamination,
    exact_copies,
    language_model,
    lexical_search,
    licences,
    lines,
    mixing,
    secret_scan,
    simhash,
    toxicity,
    url_filter,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint over three-word shingles and its near-duplicate group."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), words=3, bits=2)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays, and the digest of its text without white space."""
    docs = _table(spark, data_dir, "documents")
    digest = F.sha2(exact_copies.normalised(F.col("text")), 256)
    return exact_copies.exact_copies(docs.withColumn("text_sha256", digest), keep=["text_sha256"])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    docs = _table(spark, data_dir, "documents")
    return mixing.mix_sources(docs, weights=[3, 1, 2], share=1.5, passes=2)


#: Hosts and path beginnings whose verdict is settled.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page by its address."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences named or quoted in every document."""
    return licences.scan_licences(_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents never serve as examples."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    labels = _table(spark, data_dir, "labels").where(fold != 0).select("doc_id", F.col("toxic").alias("label"))
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.with_toxicity(docs, labels).select(
        "doc_id",
        (fold == 0).alias("held_out"),
        "toxicity.score",
        F.when(F.col("toxicity.score") >= 0.5, 1).otherwise(0).alias("predicted"),
        "toxicity.evidence",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it."""
    return decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the documents that repeats an earlier line but for one word at most."""
    return lines.repeated_lines(_table(spark, data_dir, "documents"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents is held out of training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 7
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = language_model.fit(docs.where(fold != 2))
    return language_model.score(docs, model).select(
        "doc_id", (fold == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: how many of each known form, and where all of them stand."""
    found = secret_scan.scan_secrets(_table(spark, data_dir, "documents"))
    known = F.filter("secrets", lambda s: s["kind"] != secret_scan.RANDOM)

    def number(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *(number(kind) for kind, *_ in secret_scan.FORMS),
        F.sha2(secret_scan.as_text(known), 256).alias("base_sha256"),
        secret_scan.as_text(F.col("secrets")).alias("spans"),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best by their words."""
    return lexical_search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
