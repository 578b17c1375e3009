"""Turn raw documents into a training mix: five stages, each over all that the one before kept.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is written as Parquet and
read again as the next one's ``docs``, so a failed run can go on from the last finished stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgledger.llm import decontamination, lines, mixing, screen, simhash, toxicity
from orgledger.llm.columns import set_aside
from orgledger.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is under one half, learnt from the table ``labels``."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))

    def keep(rows: DataFrame) -> DataFrame:
        return toxicity.with_toxicity(rows, labels).where(F.col("toxicity.score") < 0.5).drop("toxicity")

    return set_aside(docs, ["doc_id", "text"], keep)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without lines that repeat an earlier line."""
    out = lines.without_repeated_lines(docs)
    return out.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    groups = simhash.near_duplicates(docs, words=3, bits=2)
    return screen.exclude(docs, "doc_id", groups.where("doc_id != component_id"), "doc_id")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``."""
    leaks = decontamination.contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return screen.exclude(docs, "doc_id", leaks.select("doc_id").distinct(), "doc_id")


def with_places(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``file`` and ``row``, which tell rows apart by where they are stored.

    Rows that are not read straight from Parquet files are stored first.
    """
    try:
        return docs.select("*", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    except AnalysisException:
        path = scratch_path(docs.sparkSession, "placed-documents")
        docs.write.parquet(path)
        return with_places(docs.sparkSession.read.parquet(path))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with what the mix takes from each: ``size``, ``target``, ``taken``, ``runs``.

    The mix is the words of ``text`` that ``runs`` names, as often as it says; texts stay whole, so
    that another mix can be made of them.
    """
    new = ["size", "target", "taken", "runs"]

    def add(rows: DataFrame) -> DataFrame:
        # Rows may share an id, so each is known by its place.
        placed = with_places(rows)
        mixed = mixing.mix_sources(placed, weights=[3, 1, 2], share=1.5, passes=2, keep=["file", "row"])
        # Texts are dealt out once and not sorted, at every size of the input.
        found = mixed.select("file", "row", *new).hint("shuffle_hash")
        return placed.join(found, ["file", "row"]).select(*rows.columns, *new)

    return set_aside(docs.drop(*new), ["doc_id", "source", "text"], add)


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the mix."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
