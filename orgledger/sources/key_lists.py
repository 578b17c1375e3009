"""Key lists: CSV files of organisation keys that drive an ingest run.

Each line is parsed as one CSV record in the JVM (quoted fields may hold commas and doubled
quotes) and its fields are joined with ', ', as the ingest entry point receives them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orgledger.functions.csv_text import csv_fields
from orgledger.operators.sequence import splittable
from orgledger.session import work_dir
from orgledger.sources.registry_files import BOM

HEADER_TOKEN = "EIN"
def key_list_scan(key_lists: DataFrame) -> DataFrame:
    """``list_id, line_no, key``: each line's CSV fields joined with ', ', kept as they are."""
    return key_lists.select("list_id", "line_no", F.array_join(csv_fields(F.col("text")), ", ").alias("key"))


def strip_bom(key: Column) -> Column:
    return F.regexp_replace(key, "^" + BOM, "")


def is_blank(key: Column) -> Column:
    return key.rlike(r"(?U)^\s*$")


def header_key_filter(scanned: DataFrame) -> DataFrame:
    """Drop header tokens (anywhere in a file), byte-order marks and blank keys; keep the rest."""
    k = strip_bom(F.col("key"))
    return scanned.select("list_id", "line_no", k.alias("key")).where((F.col("key") != HEADER_TOKEN) & ~is_blank(F.col("key")))


def key_list_validation(key_lists: DataFrame) -> DataFrame:
    """Classify every line: header, blank, malformed, repeated or valid.

    The first occurrence of each valid key is found with a grouped ``min`` (combined map-side),
    then joined back; a key that fills much of the lists is split by adaptive skew handling.
    """
    scanned = key_list_scan(key_lists).withColumn("key", strip_bom(F.col("key")))
    valid_shape = F.col("key").rlike(r"^[0-9]{9}\z")
    base = (
        F.when(F.col("key") == HEADER_TOKEN, "header")
        .when(is_blank(F.col("key")), "blank")
        .when(~valid_shape, "malformed")
    )
    staged = scanned.withColumn("base", base)
    firsts = (
        staged.where(F.col("base").isNull())
        .groupBy("key")
        .agg(F.min(F.struct("list_id", "line_no")).alias("first"))
    )
    joined = staged.join(splittable(firsts), "key", "left")
    is_first = (F.col("first.list_id") == F.col("list_id")) & (F.col("first.line_no") == F.col("line_no"))
    status = F.coalesce(F.col("base"), F.when(is_first, "valid").otherwise("repeated"))
    return joined.select("list_id", "line_no", "key", status.alias("status"))


def key_list_summary(key_lists: DataFrame, store: DataFrame) -> DataFrame:
    """Per key list: lines by status, and how many of its valid keys are not stored yet.

    One pass of ``key_list_validation`` and one grouped aggregation per list; the stored keys
    join on the valid lines only.
    """
    lines = key_list_validation(key_lists)
    stored = store.where(F.col("ein").isNotNull() & (F.col("ein") != "")).select(F.col("ein").alias("key")).distinct()
    marked = lines.join(stored.withColumn("_stored", F.lit(True)), "key", "left")
    statuses = ("header", "blank", "malformed", "repeated", "valid")
    return marked.groupBy("list_id").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("status") == s).alias(s) for s in statuses],
        F.count_if((F.col("status") == "valid") & F.col("_stored").isNull()).alias("pending"),
    )


def read_key_list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Key-list CSV files as ``list_id, line_no, text`` lines, the form the jobs above take.

    ``list_id`` is the position of the file in ``paths``; a missing file gives no rows; the line
    reader drops a byte-order mark at the start of a file (the key filter would anyway).  Line
    numbers are exact even when a large file is read as several splits: lines are numbered
    within each split in reading order, and each split is offset by the line counts of the
    splits before it in the same file (one small row per split).
    """
    work_dir(spark)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    present = []
    for i, p in enumerate(paths):
        path = jvm.org.apache.hadoop.fs.Path(p)
        if path.getFileSystem(conf).exists(path):
            present.append((i, path.getFileSystem(conf).makeQualified(path).toString()))
    if not present:
        return spark.createDataFrame([], "list_id bigint, line_no bigint, text string")
    files = spark.createDataFrame(present, "list_id bigint, path string")
    raw = (
        spark.read.text([p for _, p in present])
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("id"),
            F.regexp_replace("value", "\r$", "").alias("text"),
        )
        .checkpoint(eager=True)
    )
    splits = raw.groupBy("path", "start").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first_id"))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    offsets = splits.select("path", "start", "first_id", F.coalesce(before, F.lit(0)).alias("offset"))
    numbered = raw.join(F.broadcast(offsets), ["path", "start"]).select(
        "path", (F.col("offset") + F.col("id") - F.col("first_id") + 1).alias("line_no"), "text"
    )
    return numbered.join(F.broadcast(files), "path").select("list_id", "line_no", "text")


# --- Expected-result SQL (DuckDB dialect, tables registered as views under their names) -------------

_SCAN = """scanned AS (
  SELECT list_id, line_no,
         array_to_string(list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN length(f) >= 2 AND f[1] = '"' AND f[length(f)] = '"'
                     THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END), ', ') AS key
  FROM key_lists)"""

KEY_LIST_SCAN_SQL = f"WITH {_SCAN} SELECT list_id, line_no, key FROM scanned"

HEADER_KEY_FILTER_SQL = f"""
WITH {_SCAN}, k AS (SELECT list_id, line_no, regexp_replace(key, '^' || chr(65279), '') AS key FROM scanned)
SELECT list_id, line_no, key FROM k WHERE key <> 'EIN' AND NOT regexp_full_match(key, '\\s*')
"""

KEY_LIST_VALIDATION_SQL = f"""
WITH {_SCAN}, k AS (SELECT list_id, line_no, regexp_replace(key, '^' || chr(65279), '') AS key FROM scanned),
b AS (SELECT *, CASE WHEN key = 'EIN' THEN 'header' WHEN regexp_full_match(key, '\\s*') THEN 'blank'
                     WHEN NOT regexp_full_match(key, '[0-9]{{9}}') THEN 'malformed' END AS base FROM k)
SELECT list_id, line_no, key,
       coalesce(base, CASE WHEN row_number() OVER (PARTITION BY key, base IS NULL ORDER BY list_id, line_no) = 1
                           THEN 'valid' ELSE 'repeated' END) AS status
FROM b
"""

PENDING_KEYS_SQL = f"""
WITH {_SCAN}, k AS (SELECT list_id, line_no, regexp_replace(key, '^' || chr(65279), '') AS key FROM scanned),
f AS (SELECT * FROM k WHERE key <> 'EIN' AND NOT regexp_full_match(key, '\\s*'))
SELECT key AS ein, min(list_id) AS first_list_id, arg_min(line_no, struct_pack(list_id, line_no)) AS first_line_no
FROM f WHERE key NOT IN (SELECT ein FROM profiles WHERE ein IS NOT NULL AND ein <> '')
GROUP BY key
"""

PAGE_URL_SQL = f"""
WITH {_SCAN}, k AS (SELECT list_id, line_no, regexp_replace(key, '^' || chr(65279), '') AS key FROM scanned),
f AS (SELECT DISTINCT key FROM k WHERE key <> 'EIN' AND NOT regexp_full_match(key, '\\s*'))
SELECT key AS ein, 'https://profiles.example.org/ein/' || key AS url
FROM f WHERE key NOT IN (SELECT ein FROM profiles WHERE ein IS NOT NULL AND ein <> '')
"""

KEY_LIST_SUMMARY_SQL = f"""
WITH {_SCAN}, k AS (SELECT list_id, line_no, regexp_replace(key, '^' || chr(65279), '') AS key FROM scanned),
b AS (SELECT *, CASE WHEN key = 'EIN' THEN 'header' WHEN regexp_full_match(key, '\\s*') THEN 'blank'
                     WHEN NOT regexp_full_match(key, '[0-9]{{9}}') THEN 'malformed' END AS base FROM k),
v AS (SELECT list_id, key,
             coalesce(base, CASE WHEN row_number() OVER (PARTITION BY key, base IS NULL ORDER BY list_id, line_no) = 1
                                 THEN 'valid' ELSE 'repeated' END) AS status FROM b)
SELECT list_id, count(*) AS lines,
       CAST(count_if(status = 'header') AS BIGINT) AS header, CAST(count_if(status = 'blank') AS BIGINT) AS blank,
       CAST(count_if(status = 'malformed') AS BIGINT) AS malformed, CAST(count_if(status = 'repeated') AS BIGINT) AS repeated,
       CAST(count_if(status = 'valid') AS BIGINT) AS valid,
       CAST(count_if(status = 'valid' AND key NOT IN (SELECT ein FROM profiles WHERE ein IS NOT NULL AND ein <> '')) AS BIGINT) AS pending
FROM v GROUP BY list_id
"""
