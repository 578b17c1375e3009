"""CSV and JSON sinks that round-trip text exactly.

Spark's CSV writer trims values and its default escape mangles doubled quotes; these helpers
set the options that keep leading zeros, spaces, quotes, commas, newlines and non-ASCII text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orgledger.session import work_dir

_WRITE = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
_READ = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False, overwrite: bool = False) -> None:
    """Write a headed CSV (no index column) to ``path``; ``overwrite`` replaces an existing output.

    ``path`` becomes a folder of part files, which keeps the write parallel; ``single_file``
    funnels the rows through one task and is meant for small outputs only.  A one-column table
    writes null as a quoted empty field, so that a row holding only a null is not lost as a blank
    line.
    """
    opts = dict(_WRITE)
    if len(df.columns) == 1:
        opts["nullValue"] = '""'
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite" if overwrite else "errorifexists").options(**opts).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV written by ``write_csv`` back with every column as text."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return spark.read.schema(schema).options(**_READ).csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per row (JSON Lines), nulls kept, non-ASCII text unescaped."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)


def _pretty_row(df: DataFrame, indent: int) -> Column:
    """One row as a JSON object spread over lines, keys indented by ``indent`` + 2 spaces."""
    pad, inner = " " * indent, " " * (indent + 2)
    members = []
    for c in df.columns:
        pair = F.to_json(F.struct(F.col(f"`{c}`")), {"ignoreNullFields": "false"})
        # '{"key":value}' -> '"key": value'
        members.append(F.concat(F.lit(inner), F.regexp_replace(F.regexp_replace(pair, r'^\{("(?:[^"\\]|\\.)*"):', "$1: "), r"\}$", "")))
    if not members:
        return F.lit(pad + "{}")
    return F.concat(F.lit(pad + "{\n"), F.concat_ws(",\n", *members), F.lit("\n" + pad + "}"))


def write_json_document(spark: SparkSession, tables: dict[str, DataFrame], path: str, single_file: bool = False) -> None:
    """Write ``{"table": [row, ...], ...}`` as one JSON document indented by 2 spaces.

    Nulls are written as null and non-ASCII text is kept.  The lines are range-partitioned on
    their position, so the part files are written in parallel and the document is their
    concatenation in file-name order; ``single_file`` funnels everything through one task and
    is meant for small exports.
    """
    parts = [spark.createDataFrame([(0, 0, 0, "{")], "t int, s int, r bigint, line string")]
    names = list(tables)
    for ti, name in enumerate(names):
        df = tables[name]
        # Row numbers are only stable when computed once, so the numbered rows are checkpointed.
        work_dir(spark)
        rows = df.select(F.monotonically_increasing_id().alias("r"), _pretty_row(df, 4).alias("line")).checkpoint(eager=True)
        last = rows.agg(F.max("r")).collect()[0][0]
        close = "  ]" + ("," if ti < len(names) - 1 else "")
        json_key = '  "' + name.replace("\\", "\\\\").replace('"', '\\"') + '": ['
        if last is None:
            parts.append(spark.createDataFrame([(ti + 1, 0, 0, json_key + close.strip())], "t int, s int, r bigint, line string"))
            continue
        parts.append(spark.createDataFrame([(ti + 1, 0, 0, json_key), (ti + 1, 2, 0, close)], "t int, s int, r bigint, line string"))
        body = rows.select(
            F.lit(ti + 1).alias("t"),
            F.lit(1).alias("s"),
            "r",
            F.when(F.col("r") == F.lit(last), F.col("line")).otherwise(F.concat("line", F.lit(","))).alias("line"),
        )
        parts.append(body)
    parts.append(spark.createDataFrame([(len(names) + 1, 0, 0, "}")], "t int, s int, r bigint, line string"))
    doc = parts[0]
    for p in parts[1:]:
        doc = doc.unionByName(p)
    ordered = doc.coalesce(1) if single_file else doc.repartitionByRange(spark.sparkContext.defaultParallelism, "t", "s", "r")
    ordered.sortWithinPartitions("t", "s", "r").select("line").write.mode("errorifexists").text(path)
