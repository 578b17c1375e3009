"""Reading the data set's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DATASET_TABLES = (
    "extract_files",
    "registry",
    "key_lists",
    "fetched_pages",
    "profiles",
    "profile_writes",
    "ein_removals",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data-set folder, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))
