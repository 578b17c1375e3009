"""Registry jobs: combine, filter, type, validate and summarise the registry extract.

The registry holds one row per data line of each extract file.  Organisations appear in several
files, keys are dirty (dashes, lost leading zeros, spaces) and the state code is free text, so
each job states how it normalises them.  Jobs that keep one row per organisation use grouped
aggregation with ``max(struct(order..., payload...))``: the partial aggregate combines rows
map-side, so an organisation that fills a third of the data still costs one small record per
task rather than one huge task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgledger.operators.sequence import with_previous
from orgledger.sources.registry_files import (
    REGISTRY_COLUMNS,
    file_catalog,
    null_if_token,
    readable_rows,
)

INT_RE = r"^[+-]?[0-9]+\z"
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
BOOL_VALUES = ("True", "False", "TRUE", "FALSE", "true", "false")
TEXT_COLUMNS = ("EIN", "STATE")


def state_group(state: Column) -> Column:
    """STATE trimmed and upper-cased; null, '' and 'NA' form one null group."""
    s = F.upper(F.regexp_replace(state, r"^\s+|\s+$", ""))
    return F.when(~s.isin("", "NA"), s)


def normalised_ein(ein: Column) -> Column:
    """ASCII digits of the key, left-padded with zeros to 9; null when none or more than 9."""
    digits = F.regexp_replace(ein, "[^0-9]", "")
    return F.when((F.length(digits) >= 1) & (F.length(digits) <= 9), F.lpad(digits, 9, "0"))


def is_clean_ein(ein: Column) -> Column:
    return ein.rlike(r"^[0-9]{9}\z")


# --- CSV-folder jobs over the catalog ----------------------------------------------------------


def union_by_name(extract_files: DataFrame, registry: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of every readable top-level .csv file aligned by column name, null tokens as null."""
    rows = readable_rows(extract_files, registry)
    return rows.select(*[null_if_token(F.col(c)).alias(c) for c in columns])


def column_extract(extract_files: DataFrame, registry: DataFrame, column: str = "EIN") -> DataFrame:
    """One column, as text, from every readable file that has it; nulls and repeats stay."""
    rows = readable_rows(extract_files, registry, require=(column,))
    return rows.select(null_if_token(F.col(column)).alias(column))


def column_extract_filtered(
    extract_files: DataFrame,
    registry: DataFrame,
    extract_column: str = "EIN",
    filter_column: str = "STATE",
    values: tuple[str, ...] = ("MI", "GA"),
) -> DataFrame:
    """``extract_column`` of rows whose ``filter_column`` equals one of ``values`` exactly."""
    rows = readable_rows(extract_files, registry, require=(extract_column, filter_column))
    return rows.where(F.col(filter_column).isin(*values)).select(null_if_token(F.col(extract_column)).alias(extract_column))


def csv_folder_scan(extract_files: DataFrame, registry: DataFrame) -> DataFrame:
    """``file_name, line_no, fields``: each row as a map from its file's column names to raw text."""
    rows = readable_rows(extract_files, registry)
    full = F.create_map(*[x for c in REGISTRY_COLUMNS for x in (F.lit(c), F.col(c))])
    fields = F.map_filter(full, lambda k, v: F.array_contains(F.col("columns"), k))
    return rows.select("file_name", "line_no", fields.alias("fields"))


def csv_typed_scan(extract_files: DataFrame, registry: DataFrame) -> DataFrame:
    """Inferred type per readable file and column; EIN and STATE always stay text.

    Rows are unpivoted into (file, column, value) inside the scan stage and reduced with four
    small aggregates per (file, column); the partial aggregation combines them map-side, so the
    shuffle carries one summary per task, file and column.
    """
    rows = readable_rows(extract_files, registry)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw")) for c in REGISTRY_COLUMNS])
    long = rows.select("file_id", F.inline(cells)).select("file_id", "column_name", null_if_token(F.col("raw")).alias("v"))
    v = F.col("v")
    summary = long.groupBy("file_id", "column_name").agg(
        F.count(v).alias("n"),
        F.bool_and(v.isNull() | (v.rlike(INT_RE) & v.try_cast("bigint").isNotNull())).alias("is_int"),
        F.bool_and(v.isNull() | v.rlike(DECIMAL_RE)).alias("is_dec"),
        F.bool_and(v.isNull() | v.isin(*BOOL_VALUES)).alias("is_bool"),
    )
    dtype = (
        F.when(F.col("column_name").isin(*TEXT_COLUMNS), "string")
        .when(F.coalesce(F.col("n"), F.lit(0)) == 0, "string")
        .when(F.col("is_int"), "bigint")
        .when(F.col("is_dec"), "double")
        .when(F.col("is_bool"), "boolean")
        .otherwise("string")
    )
    # Every column named in a readable file's header, even for a file with no data rows.
    cat = file_catalog(extract_files).where(F.col("status") == "read")
    header_cols = cat.select("file_id", "file_name", F.explode("columns").alias("column_name"))
    return header_cols.join(summary, ["file_id", "column_name"], "left").select("file_name", "column_name", dtype.alias("data_type"))


def extract_file_report(extract_files: DataFrame, registry: DataFrame) -> DataFrame:
    """Per catalog file: whether the CSV jobs read it, its column count, key columns, row count."""
    counts = registry.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
    cat = file_catalog(extract_files)
    return (
        cat.join(counts, "file_id", "left")
        .select(
            "file_name",
            "status",
            F.size("columns").cast("int").alias("columns"),
            F.array_contains("columns", "EIN").alias("has_ein"),
            F.array_contains("columns", "STATE").alias("has_state"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        )
    )


# --- Registry analytics ------------------------------------------------------------------------


def registry_state_summary(registry: DataFrame) -> DataFrame:
    amt = F.when(F.col("ASSET_AMT").rlike(r"^[0-9]+\z"), F.col("ASSET_AMT").cast("decimal(38,0)"))
    return registry.groupBy(state_group(F.col("STATE")).alias("state")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("EIN").alias("eins"),
        F.coalesce(F.sum(amt), F.lit(0).cast("decimal(38,0)")).cast("decimal(38,0)").alias("total_assets"),
    )


def approx_distinct_eins(registry: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct EINs per state (a mergeable sketch, skew-safe)."""
    return registry.groupBy(state_group(F.col("STATE")).alias("state")).agg(
        F.approx_count_distinct("EIN", rsd).cast("bigint").alias("approx_eins"),
        F.count(F.lit(1)).alias("rows"),
    )


def latest_per_ein(extract_files: DataFrame, registry: DataFrame) -> DataFrame:
    """One current row per normalised EIN: the row of the latest published file.

    Ties go to the higher file_id, then line_no.  ``n_rows`` counts every row of the EIN.
    """
    pub = extract_files.select("file_id", "published_at")
    keep = ("NAME", "STATE", "CITY", "ZIP", "NTEE_CD", "ASSET_AMT")
    rows = registry.select(normalised_ein(F.col("EIN")).alias("norm_ein"), "file_id", "line_no", *keep).where(F.col("norm_ein").isNotNull())
    latest = (
        rows.join(pub, "file_id", "left")
        .groupBy("norm_ein")
        .agg(
            F.max(F.struct("published_at", "file_id", "line_no", *keep)).alias("r"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )
    return latest.select(F.col("norm_ein").alias("ein"), "r.file_id", "r.line_no", *[F.col(f"r.{c}").alias(c) for c in keep], "n_rows")


def key_quarantine(registry: DataFrame) -> DataFrame:
    """Rows whose EIN is not exactly nine ASCII digits, with the reason."""
    e = F.col("EIN")
    reason = (
        F.when(e.isNull(), "null")
        .when(F.regexp_replace(e, r"^\s+|\s+$", "").rlike(r"^[0-9]{9}\z"), "padded")
        .when(F.regexp_replace(e, "-", "").rlike(r"^[0-9]{9}\z"), "dash")
        .when(e.rlike(r"^[0-9]{1,8}\z"), "short")
        .otherwise("other")
    )
    return registry.where(~F.coalesce(is_clean_ein(e), F.lit(False))).select("file_id", "line_no", "EIN", reason.alias("reason"))


def change_log(extract_files: DataFrame, registry: DataFrame) -> DataFrame:
    """Per registry row with a predecessor of the same EIN: which tracked fields changed.

    Predecessors are found without a window over each EIN (see ``sequence.with_previous``).
    """
    tracked = ("NAME", "STREET", "CITY", "STATE", "ZIP", "ASSET_AMT", "INCOME_AMT", "REVENUE_AMT", "TAX_PERIOD", "NTEE_CD")
    pub = extract_files.select("file_id", "published_at")
    rows = (
        registry.select(normalised_ein(F.col("EIN")).alias("norm_ein"), "file_id", "line_no", *tracked)
        .where(F.col("norm_ein").isNotNull())
        .join(pub, "file_id", "left")
    )
    seq = with_previous(rows, "norm_ein", ["published_at", "file_id", "line_no"], ["file_id", "line_no", *tracked])
    staged = seq.select(F.col("norm_ein").alias("ein"), "file_id", "line_no", *tracked, F.col("prev").alias("p")).where(F.col("p").isNotNull())
    changed = F.array(*[F.when(F.col(c).isNotNull() & F.col(f"p.{c}").isNotNull() & (F.col(c) != F.col(f"p.{c}")), F.lit(c)) for c in tracked])
    return staged.select(
        "ein",
        "file_id",
        "line_no",
        F.col("p.file_id").alias("prev_file_id"),
        F.col("p.line_no").alias("prev_line_no"),
        F.filter(changed, lambda x: x.isNotNull()).alias("changed"),
    )


TRACKED_FIELDS = ("NAME", "STREET", "CITY", "STATE", "ZIP", "ASSET_AMT", "INCOME_AMT", "REVENUE_AMT", "TAX_PERIOD", "NTEE_CD")


def field_drift(extract_files: DataFrame, registry: DataFrame) -> DataFrame:
    """Per tracked field: how often consecutive filings of one organisation change it.

    ``compared`` counts consecutive pairs where both filings carry the field, ``changed`` those
    where it differs; consecutive pairs come from ``sequence.with_previous`` (no per-key window).
    """
    pub = extract_files.select("file_id", "published_at")
    rows = (
        registry.select(normalised_ein(F.col("EIN")).alias("norm_ein"), "file_id", "line_no", *TRACKED_FIELDS)
        .where(F.col("norm_ein").isNotNull())
        .join(pub, "file_id", "left")
    )
    seq = with_previous(rows, "norm_ein", ["published_at", "file_id", "line_no"], list(TRACKED_FIELDS)).where(F.col("prev").isNotNull())
    aggs = []
    for c in TRACKED_FIELDS:
        both = F.col(c).isNotNull() & F.col(f"prev.{c}").isNotNull()
        aggs += [F.count_if(both).alias(f"{c}__n"), F.count_if(both & (F.col(c) != F.col(f"prev.{c}"))).alias(f"{c}__c")]
    one = seq.agg(*aggs)
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("compared"), F.col(f"{c}__c").alias("changed")) for c in TRACKED_FIELDS])
    return one.select(F.inline(arr)).select(
        "column_name", "compared", "changed", F.when(F.col("compared") > 0, F.col("changed") / F.col("compared")).alias("change_rate")
    )


# --- Expected-result SQL (DuckDB dialect, tables registered as views under their names) -------------

_STATE = r"""CASE WHEN upper(regexp_replace(STATE, '^\s+|\s+$', '', 'g')) IN ('', 'NA') THEN NULL
            ELSE upper(regexp_replace(STATE, '^\s+|\s+$', '', 'g')) END"""
_NORM_EIN = r"""CASE WHEN length(regexp_replace(EIN, '[^0-9]', '', 'g')) BETWEEN 1 AND 9
            THEN lpad(regexp_replace(EIN, '[^0-9]', '', 'g'), 9, '0') END"""
_CATALOG = r"""catalog AS (
  SELECT file_id, file_name, published_at,
         CASE WHEN NOT (suffix(file_name, '.csv') AND strpos(file_name, '/') = 0) THEN 'ignored'
              WHEN header = '' THEN 'unreadable' ELSE 'read' END AS file_status,
         CASE WHEN regexp_replace(header, '^' || chr(65279), '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(header, '^' || chr(65279), ''), ',') END AS cols
  FROM extract_files)"""
_NULL_TOKENS_SQL = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA')"

STATE_SUMMARY_SQL = f"""
SELECT {_STATE} AS state, count(*) AS rows, count(DISTINCT EIN) AS eins,
       coalesce(sum(CASE WHEN regexp_full_match(ASSET_AMT, '[0-9]+') THEN CAST(ASSET_AMT AS DECIMAL(38,0)) END),
                0)::DECIMAL(38,0) AS total_assets
FROM registry GROUP BY 1
"""

LATEST_PER_EIN_SQL = f"""
WITH r AS (
  SELECT {_NORM_EIN} AS norm_ein, g.file_id, g.line_no, g.NAME, g.STATE, g.CITY, g.ZIP, g.NTEE_CD, g.ASSET_AMT, f.published_at
  FROM registry g LEFT JOIN extract_files f ON g.file_id = f.file_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY norm_ein ORDER BY published_at DESC, file_id DESC, line_no DESC) AS rn,
         count(*) OVER (PARTITION BY norm_ein) AS n_rows
  FROM r WHERE norm_ein IS NOT NULL)
SELECT norm_ein AS ein, file_id, line_no, NAME, STATE, CITY, ZIP, NTEE_CD, ASSET_AMT, n_rows FROM ranked WHERE rn = 1
"""

KEY_QUARANTINE_SQL = r"""
SELECT file_id, line_no, EIN,
       CASE WHEN EIN IS NULL THEN 'null'
            WHEN regexp_full_match(regexp_replace(EIN, '^\s+|\s+$', '', 'g'), '[0-9]{9}') THEN 'padded'
            WHEN regexp_full_match(replace(EIN, '-', ''), '[0-9]{9}') THEN 'dash'
            WHEN regexp_full_match(EIN, '[0-9]{1,8}') THEN 'short'
            ELSE 'other' END AS reason
FROM registry WHERE EIN IS NULL OR NOT regexp_full_match(EIN, '[0-9]{9}')
"""

CHANGE_LOG_SQL = f"""
WITH r AS (
  SELECT {_NORM_EIN} AS norm_ein, g.*, f.published_at FROM registry g LEFT JOIN extract_files f ON g.file_id = f.file_id),
l AS (
  SELECT *, lag(struct_pack(file_id, line_no, NAME, STREET, CITY, STATE, ZIP, ASSET_AMT, INCOME_AMT, REVENUE_AMT, TAX_PERIOD, NTEE_CD))
            OVER (PARTITION BY norm_ein ORDER BY published_at, file_id, line_no) AS p
  FROM r WHERE norm_ein IS NOT NULL)
SELECT norm_ein AS ein, file_id, line_no, p.file_id AS prev_file_id, p.line_no AS prev_line_no,
       list_filter([
         CASE WHEN NAME <> p.NAME THEN 'NAME' END, CASE WHEN STREET <> p.STREET THEN 'STREET' END,
         CASE WHEN CITY <> p.CITY THEN 'CITY' END, CASE WHEN STATE <> p.STATE THEN 'STATE' END,
         CASE WHEN ZIP <> p.ZIP THEN 'ZIP' END, CASE WHEN ASSET_AMT <> p.ASSET_AMT THEN 'ASSET_AMT' END,
         CASE WHEN INCOME_AMT <> p.INCOME_AMT THEN 'INCOME_AMT' END, CASE WHEN REVENUE_AMT <> p.REVENUE_AMT THEN 'REVENUE_AMT' END,
         CASE WHEN TAX_PERIOD <> p.TAX_PERIOD THEN 'TAX_PERIOD' END, CASE WHEN NTEE_CD <> p.NTEE_CD THEN 'NTEE_CD' END],
         lambda x: x IS NOT NULL) AS changed
FROM l WHERE p IS NOT NULL
"""

EXTRACT_FILE_REPORT_SQL = f"""
WITH {_CATALOG},
counts AS (SELECT file_id, count(*) AS n FROM registry GROUP BY 1)
SELECT file_name, file_status AS status, CAST(len(cols) AS INTEGER) AS columns, list_contains(cols, 'EIN') AS has_ein,
       list_contains(cols, 'STATE') AS has_state, coalesce(n, 0)::BIGINT AS rows
FROM catalog LEFT JOIN counts USING (file_id)
"""

COLUMN_EXTRACT_SQL = f"""
WITH {_CATALOG}
SELECT CASE WHEN EIN IN {_NULL_TOKENS_SQL} THEN NULL ELSE EIN END AS EIN
FROM registry JOIN catalog USING (file_id)
WHERE file_status = 'read' AND list_contains(cols, 'EIN')
"""

COLUMN_EXTRACT_FILTERED_SQL = f"""
WITH {_CATALOG}
SELECT CASE WHEN EIN IN {_NULL_TOKENS_SQL} THEN NULL ELSE EIN END AS EIN
FROM registry JOIN catalog USING (file_id)
WHERE file_status = 'read' AND list_contains(cols, 'EIN') AND list_contains(cols, 'STATE') AND STATE IN ('MI', 'GA')
"""

UNION_BY_NAME_SQL = f"""
WITH {_CATALOG}
SELECT {", ".join(f'CASE WHEN "{c}" IN {_NULL_TOKENS_SQL} THEN NULL ELSE "{c}" END AS "{c}"' for c in REGISTRY_COLUMNS)}
FROM registry JOIN catalog USING (file_id) WHERE file_status = 'read'
"""

CSV_SINK_SQL = f"""
SELECT CAST(file_id AS VARCHAR) AS file_id, CAST(line_no AS VARCHAR) AS line_no,
       {", ".join(f'nullif("{c}", \'\') AS "{c}"' for c in REGISTRY_COLUMNS)}
FROM registry
"""

TYPED_SCAN_SQL = f"""
WITH {_CATALOG},
cells AS (
  SELECT c.file_name, u.column_name, CASE WHEN u.value IN {_NULL_TOKENS_SQL} THEN NULL ELSE u.value END AS v
  FROM (UNPIVOT (SELECT * FROM registry) ON COLUMNS(* EXCLUDE (file_id, line_no)) INTO NAME column_name VALUE value) AS u
  JOIN catalog c ON u.file_id = c.file_id AND c.file_status = 'read' AND list_contains(c.cols, u.column_name)),
agg AS (
  SELECT file_name, column_name, count(v) AS n,
         bool_and(v IS NULL OR (regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL)) AS is_int,
         bool_and(v IS NULL OR regexp_full_match(v, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')) AS is_dec,
         bool_and(v IS NULL OR v IN ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) AS is_bool
  FROM cells GROUP BY 1, 2),
allcols AS (SELECT file_name, unnest(cols) AS column_name FROM catalog WHERE file_status = 'read')
SELECT a.file_name, a.column_name,
       CASE WHEN a.column_name IN ('EIN', 'STATE') THEN 'string' WHEN coalesce(n, 0) = 0 THEN 'string'
            WHEN is_int THEN 'bigint' WHEN is_dec THEN 'double' WHEN is_bool THEN 'boolean' ELSE 'string' END AS data_type
FROM allcols a LEFT JOIN agg g ON a.file_name = g.file_name AND a.column_name = g.column_name
"""

FIELD_DRIFT_SQL = f"""
WITH r AS (
  SELECT {_NORM_EIN} AS norm_ein, g.*, f.published_at FROM registry g LEFT JOIN extract_files f ON g.file_id = f.file_id),
l AS (
  SELECT *, lag(struct_pack(NAME, STREET, CITY, STATE, ZIP, ASSET_AMT, INCOME_AMT, REVENUE_AMT, TAX_PERIOD, NTEE_CD))
            OVER (PARTITION BY norm_ein ORDER BY published_at, file_id, line_no) AS p
  FROM r WHERE norm_ein IS NOT NULL)
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} IS NOT NULL AND p.{c} IS NOT NULL) AS BIGINT) AS compared, "
    f"CAST(count_if({c} IS NOT NULL AND p.{c} IS NOT NULL AND {c} <> p.{c}) AS BIGINT) AS changed, "
    f"CASE WHEN count_if({c} IS NOT NULL AND p.{c} IS NOT NULL) > 0 THEN "
    f"count_if({c} IS NOT NULL AND p.{c} IS NOT NULL AND {c} <> p.{c}) / count_if({c} IS NOT NULL AND p.{c} IS NOT NULL) END AS change_rate "
    f"FROM l WHERE p IS NOT NULL"
    for c in TRACKED_FIELDS
)
