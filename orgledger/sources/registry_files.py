"""The registry extract as a folder of headed CSV files.

Two forms are supported.  ``read_csv_folder`` reads a real folder: it lists the top-level
``.csv`` files, reads each file's header, and scans each group of files that share a header with
one CSV read, so that columns are bound by name even when files order them differently.  The
data-set form is a catalog of files (``extract_files``: name, raw header, publish time) plus the
parsed data rows (``registry``), which the same jobs take directly.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orgledger.functions.csv_text import csv_fields

# Text that the CSV jobs read as a missing value (the pandas reader's default set, as the
# registry jobs rely on it).
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
)

# Column layout of the exempt-organisation registry extract.
REGISTRY_COLUMNS = (
    "EIN",
    "NAME",
    "ICO",
    "STREET",
    "CITY",
    "STATE",
    "ZIP",
    "GROUP",
    "SUBSECTION",
    "AFFILIATION",
    "CLASSIFICATION",
    "RULING",
    "DEDUCTIBILITY",
    "FOUNDATION",
    "ACTIVITY",
    "ORGANIZATION",
    "STATUS",
    "TAX_PERIOD",
    "ASSET_CD",
    "INCOME_CD",
    "FILING_REQ_CD",
    "PF_FILING_REQ_CD",
    "ACCT_PD",
    "ASSET_AMT",
    "INCOME_AMT",
    "REVENUE_AMT",
    "NTEE_CD",
    "SORT_NAME",
)

BOM = "﻿"
# Column that receives the raw text of a row whose field count differs from its header.
CORRUPT = "_corrupt_record"


def null_if_token(c: Column) -> Column:
    """The value, or null when it is one of the missing-value tokens."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def header_columns(header: Column) -> Column:
    """Column names of a raw header line: a leading byte-order mark removed, split on commas."""
    clean = F.regexp_replace(header, "^" + BOM, "")
    return F.when(clean != "", F.split(clean, ",", -1)).otherwise(F.array().cast("array<string>"))


def is_top_level_csv(file_name: Column) -> Column:
    """Names the CSV jobs read: ending in '.csv' (case-sensitive), not inside a subfolder."""
    return file_name.endswith(".csv") & ~file_name.contains("/")


def file_catalog(extract_files: DataFrame) -> DataFrame:
    """Per file: ``file_id, file_name, published_at, columns`` (array), ``status``.

    ``status`` is 'ignored' for names the jobs skip, 'unreadable' for a qualifying file whose
    header is empty, else 'read'.
    """
    status = (
        F.when(~is_top_level_csv(F.col("file_name")), "ignored")
        .when(F.col("header") == "", "unreadable")
        .otherwise("read")
    )
    return extract_files.select(
        "file_id",
        "file_name",
        "published_at",
        header_columns(F.col("header")).alias("columns"),
        status.alias("status"),
    )


def readable_rows(extract_files: DataFrame, registry: DataFrame, require: tuple[str, ...] = ()) -> DataFrame:
    """Registry rows of readable, qualifying files whose header holds every ``require`` column.

    Adds ``file_name``, ``published_at`` and ``columns``.  The catalog has one row per file, so
    the join is planned as a broadcast by the optimizer when its measured size allows.
    """
    cat = file_catalog(extract_files).where(F.col("status") == "read")
    for c in require:
        cat = cat.where(F.array_contains("columns", c))
    return registry.join(cat.drop("status"), "file_id")


def skipped_files(extract_files: DataFrame, require: tuple[str, ...] = ()) -> DataFrame:
    """Files a CSV job does not read, with the reason (for the job's report)."""
    cat = file_catalog(extract_files)
    missing = F.filter(F.array(*[F.lit(c) for c in require]), lambda c: ~F.array_contains(F.col("columns"), c)) if require else F.array().cast("array<string>")
    reason = (
        F.when(F.col("status") == "ignored", F.lit("not a top-level .csv file"))
        .when(F.col("status") == "unreadable", F.lit("unreadable: empty header"))
        .when(F.size(missing) > 0, F.concat(F.lit("lacks column "), F.array_join(missing, ", ")))
    )
    return cat.select("file_id", "file_name", reason.alias("reason")).where(F.col("reason").isNotNull())


def union_columns(extract_files: DataFrame) -> list[str]:
    """Every column name found in a readable qualifying header.

    Names of the registry layout come in layout order; any other name follows in first-seen
    file order.

    Headers are per-file metadata (one short line per file), so only the distinct names reach
    the driver.
    """
    cat = file_catalog(extract_files).where(F.col("status") == "read")
    names = (
        cat.select("file_id", F.posexplode("columns").alias("i", "name"))
        .groupBy("name")
        .agg(F.min(F.struct("file_id", "i")).alias("first"))
        .orderBy("first")
        .collect()
    )
    seen = [r["name"] for r in names]
    known = [c for c in REGISTRY_COLUMNS if c in seen]
    return known + [c for c in seen if c not in REGISTRY_COLUMNS]


# ---------------------------------------------------------------------------------------------
# Real CSV folders


@dataclass
class CsvFile:
    path: str
    name: str
    header: str


def _hadoop_fs(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Top-level files of ``folder`` whose name ends in '.csv' (case-sensitive)."""
    fs, path = _hadoop_fs(spark, folder)
    out = []
    for st in fs.listStatus(path):
        if st.isFile() and st.getPath().getName().endswith(".csv"):
            out.append(st.getPath().toString())
    return sorted(out)


def read_headers(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``path, header``: the first line of each file (files with no line are absent).

    Read in a distributed scan: the first line of a file is the earliest row of its first split.
    """
    if not paths:
        return spark.createDataFrame([], "path string, header string")
    lines = (
        spark.read.option("wholetext", False)
        .text(paths)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("ord"),
            F.col("value"),
        )
        .where(F.col("start") == 0)
    )
    first = lines.groupBy("path").agg(F.min(F.struct("ord", "value")).alias("f"))
    return first.select("path", F.regexp_replace(F.col("f.value"), "\r$", "").alias("header"))


def folder_headers(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, columns``: the header names of each readable top-level ``.csv`` file."""
    headers = read_headers(spark, list_csv_files(spark, folder))
    clean = F.regexp_replace("header", "^" + BOM, "")
    return headers.where(clean != "").select(
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"), F.split(clean, ",", -1).alias("columns")
    )


def read_csv_folder(spark: SparkSession, folder: str, multi_line: bool = True) -> tuple[DataFrame, DataFrame]:
    """Read every top-level ``.csv`` file under its own header into one all-text table.

    Returns ``(rows, skipped)``: rows carry ``file_name`` plus one column per name found in any
    header (null where a file lacks it); ``skipped`` lists unreadable files with the reason.
    Files are grouped by header and each group is one CSV scan, so a thousand files with a
    handful of layouts cost a handful of scans.  ``multi_line`` keeps quoted line breaks inside
    values, at the price of reading each file in one task; folders of a few very large files
    without such values read faster with ``multi_line=False``, which splits files.
    """
    paths = list_csv_files(spark, folder)
    headers = read_headers(spark, paths)
    groups = headers.where(F.regexp_replace("header", "^" + BOM, "") != "").groupBy("header").agg(F.collect_list("path").alias("paths")).collect()
    seen = {r["path"] for r in headers.select("path").collect()}
    skipped_rows = [(p.rsplit("/", 1)[-1], "unreadable: empty file") for p in paths if p not in seen]
    skipped_rows += [
        (r["path"].rsplit("/", 1)[-1], "unreadable: empty header")
        for r in headers.where(F.regexp_replace("header", "^" + BOM, "") == "").collect()
    ]
    frames, bad = [], []
    for g in groups:
        names = g["header"].lstrip(BOM).split(",")
        schema = StructType([StructField(n, StringType()) for n in [*names, CORRUPT]])
        df = (
            spark.read.schema(schema)
            .options(header=True, escape='"', multiLine=multi_line, enforceSchema=True, mode="PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT)
            .csv(g["paths"])
            .withColumn("file_name", F.regexp_extract(F.col("_metadata.file_path"), r"([^/]*)$", 1))
        )
        # A row with more fields than its header makes the whole file unreadable; a short row
        # is kept with nulls for the missing fields.
        too_long = F.coalesce(F.size(csv_fields(F.col(CORRUPT))) > len(names), F.lit(False))
        # The reader refuses scans that need only the corrupt-record column, so the test also
        # reads the first data column (a nullable expression the optimizer keeps).
        parsed = F.coalesce(F.col(f"`{names[0]}`"), F.col(CORRUPT)).isNotNull()
        bad.append(df.where(too_long & parsed).select("file_name").distinct())
        frames.append(df.drop(CORRUPT))
    skipped = spark.createDataFrame(skipped_rows, "file_name string, reason string")
    if not frames:
        return spark.createDataFrame([], "file_name string"), skipped
    bad_files = reduce(lambda a, b: a.unionByName(b), bad)
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames).join(bad_files, "file_name", "left_anti")
    reason = F.lit("unreadable: a row has more fields than the header")
    return rows, skipped.unionByName(bad_files.select("file_name", reason.alias("reason")))
