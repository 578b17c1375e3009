"""Saved page files: a folder with one ``<key>_html.txt`` per organisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUFFIX = "_html.txt"


def _files(spark: SparkSession, folder: str) -> DataFrame:
    source = spark.read.format("binaryFile").option("pathGlobFilter", f"*{SUFFIX}").option("ignoreCorruptFiles", "true")
    return source.load(folder).withColumn("ein", F.regexp_extract("path", r"([^/]*)_html\.txt\z", 1))


def page_file_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The key ``ein`` of every page file, unreadable ones included; no file is opened."""
    # A list of paths only: the source reads contents just where they are selected.
    return _files(spark, folder).select("ein", "path")


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Page files as successful requests: ``fetch_id`` (the path), ``ein``, ``status``, ``content``.

    A file that cannot be read gives no row.
    """
    return _files(spark, folder).select(F.col("path").alias("fetch_id"), "ein", F.lit(200).alias("status"), "content")
