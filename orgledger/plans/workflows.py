"""End-to-end workflows over real folders, a profile store and a page archive.

These are the entry points for running the pipeline outside a data-set folder: combine and
filter a folder of registry CSV files, fetch and ingest key lists into a store, and maintain or
export the store.  Each function is a thin composition of the operators.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgledger.operators import ingest as IG
from orgledger.operators import pages as PG
from orgledger.operators import reports as RP
from orgledger.operators import store as ST
from orgledger.operators.registry import BOOL_VALUES, DECIMAL_RE, INT_RE
from orgledger.session import work_dir
from orgledger.sources.key_lists import read_key_list_files
from orgledger.sources.page_archive import PageArchive, fetch_run
from orgledger.sources.page_files import page_file_keys, read_page_files
from orgledger.sources.registry_files import folder_headers, null_if_token, read_csv_folder
from orgledger.sources.sinks import read_csv_text, write_csv, write_json_document, write_json_lines

# --- Registry folders ----------------------------------------------------------------------------


def combine_csv_folder(spark: SparkSession, input_folder: str, output_path: str, single_file: bool = False) -> DataFrame:
    """Union every top-level ``.csv`` file of a folder by column name and write one headed CSV.

    Values stay text (leading zeros kept); missing-value tokens become null.  The output must be
    apart from the input folder.  Returns the written rows, read back.
    """
    _apart(input_folder, output_path)
    rows, _ = read_csv_folder(spark, input_folder)
    cols = [c for c in rows.columns if c != "file_name"]
    out = rows.select(*[null_if_token(F.col(f"`{c}`")).alias(c) for c in cols])
    write_csv(out, output_path, single_file=single_file)
    return read_csv_text(spark, output_path, cols)


def extract_column_from_folder(
    spark: SparkSession,
    input_folder: str,
    column: str,
    output_path: str,
    filter_column: str | None = None,
    values: list[str] | None = None,
    single_file: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """One column, as text, from every file that has it (and the filter column, if given).

    With ``filter_column``, only rows whose value equals one of ``values`` exactly are kept.
    Writes a headed one-column CSV, even when no row qualifies.  Returns (rows read back from
    the output, files skipped with the reason).
    """
    _apart(input_folder, output_path)
    rows, skipped = read_csv_folder(spark, input_folder)
    need = [column] + ([filter_column] if filter_column else [])
    headers = folder_headers(spark, input_folder)
    has_all = reduce(lambda a, b: a & b, [F.array_contains("columns", c) for c in need])
    qualifying = headers.where(has_all).select("file_name")
    lacking = headers.where(~has_all).select("file_name", F.lit("lacks " + " or ".join(need)).alias("reason"))
    if all(c in rows.columns for c in need):
        kept = rows.join(qualifying, "file_name", "left_semi")
        if filter_column:
            kept = kept.where(F.col(f"`{filter_column}`").isin(*(values or [])))
        out = kept.select(null_if_token(F.col(f"`{column}`")).alias(column))
    else:
        out = spark.createDataFrame([], f"`{column}` string")
    write_csv(out, output_path, single_file=single_file)
    back = read_csv_text(spark, output_path, [column]).select(null_if_token(F.col(f"`{column}`")).alias(column))
    return back, skipped.unionByName(lacking)


def typed_scan_folder(spark: SparkSession, input_folder: str, text_columns=("EIN", "STATE")) -> DataFrame:
    """Inferred type per file and column of a folder (``file_name, column_name, data_type``)."""
    rows, _ = read_csv_folder(spark, input_folder)
    cols = [c for c in rows.columns if c != "file_name"]
    if not cols:
        return spark.createDataFrame([], "file_name string, column_name string, data_type string")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("raw")) for c in cols])
    long = rows.select("file_name", F.inline(cells)).select("file_name", "column_name", null_if_token(F.col("raw")).alias("v"))
    v = F.col("v")
    agg = long.groupBy("file_name", "column_name").agg(
        F.count(v).alias("n"),
        F.bool_and(v.isNull() | (v.rlike(INT_RE) & v.try_cast("bigint").isNotNull())).alias("i"),
        F.bool_and(v.isNull() | v.rlike(DECIMAL_RE)).alias("d"),
        F.bool_and(v.isNull() | v.isin(*BOOL_VALUES)).alias("b"),
    )
    dtype = (
        F.when(F.col("column_name").isin(*text_columns) | (F.col("n") == 0), "string")
        .when(F.col("i"), "bigint")
        .when(F.col("d"), "double")
        .when(F.col("b"), "boolean")
        .otherwise("string")
    )
    return agg.select("file_name", "column_name", dtype.alias("data_type"))


def _apart(input_folder: str, output_path: str) -> None:
    a, b = input_folder.rstrip("/") + "/", output_path.rstrip("/") + "/"
    if b.startswith(a) or a.startswith(b):
        raise ValueError("write the output apart from the input folder")


# --- Fetch and ingest ----------------------------------------------------------------------------


def fetch_and_ingest(
    spark: SparkSession,
    key_list_paths: list[str],
    store: ST.TableStore,
    archive: PageArchive,
    run_id: int,
    table: str = "profiles",
    base_url: str = IG.DEFAULT_BASE_URL,
    transport_factory=None,
    delay: tuple[float, float] = (1.0, 10.0),
    timeout: float = 15.0,
    headers: dict | None = None,
) -> IG.IngestResult:
    """One ingest run: fetch the pending keys' pages, archive them, extract and upsert.

    Stored keys are skipped before fetching.  The fetch results are appended to the archive part
    by part before anything reads them, so a restarted run fetches only the missing parts and a
    failure affects only its key.  The new store version and the per-key outcomes are
    written; a later run retries the keys whose fetch or name gate failed.
    """
    work_dir(spark)
    if not store.exists(table):
        ST.create_table(store, table)
    lines = read_key_list_files(spark, key_list_paths)
    current = store.read(table)
    pending = IG.pending_keys(lines, current)
    options = {"transport_factory": transport_factory, "delay": delay, "timeout": timeout, "headers": headers}
    fetch_run(IG.page_url(pending, base_url), archive, run_id, **options)
    res = IG.incremental_ingest(lines, current, archive.read())
    v = store.write(table, res.store)
    res.outcomes.write.mode("errorifexists").parquet(f"{store.root}/_outcomes/{table}/v{v}")
    return IG.IngestResult(store.read(table, v), res.outcomes, res.records)


def ingest_page_files(spark: SparkSession, folder: str, store: ST.TableStore, table: str = "profiles") -> DataFrame:
    """Turn a folder of saved page files into stored profiles, without network or page archive.

    Keys that are stored already are skipped, and so are pages without a name.  Writes a new store
    version and returns ``ein, outcome`` for every file that is not empty: ``already_stored``,
    ``stored``, ``missing_name`` or ``unreadable``.
    """
    work_dir(spark)
    if not store.exists(table):
        ST.create_table(store, table)
    current = store.read(table)
    known = IG.stored_keys(current)
    pages = read_page_files(spark, folder).join(known, "ein", "left_anti")
    records = PG.extract_records(pages).checkpoint()
    v = store.write(table, current.unionByName(ST.conform(PG.named(records), current)))
    seen = records.select("ein", F.when(PG.has_name(), "stored").otherwise("missing_name").alias("found"))
    seen = seen.union(known.select("ein", F.lit("already_stored")))
    outcomes = page_file_keys(spark, folder).join(seen, "ein", "left").select("ein", F.coalesce("found", F.lit("unreadable")).alias("outcome"))
    path = f"{store.root}/_outcomes/{table}/v{v}"
    outcomes.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# --- Store maintenance and export ----------------------------------------------------------------


def count_store_tables(store: ST.TableStore) -> DataFrame:
    """``table_name, row_count`` for every table of the store, empty ones included."""
    names = store.tables()
    if not names:
        return store.spark.createDataFrame([], "table_name string, row_count bigint")
    return RP.table_counts({n: store.read(n) for n in names})


def export_store(store: ST.TableStore, path: str, document: bool = False) -> None:
    """Export every table: JSON Lines per table under ``path``, or one indented document."""
    tables = {n: store.read(n) for n in store.tables()}
    if document:
        write_json_document(store.spark, tables, path)
    else:
        for n, df in tables.items():
            write_json_lines(df, f"{path.rstrip('/')}/{n}")


def remove_keys(store: ST.TableStore, keys: DataFrame, table: str = "profiles", key: str = "ein") -> int:
    """Delete rows whose key is among ``keys`` and write the result as a new version."""
    return store.write(table, ST.delete_by_key(store.read(table), keys, key))


def standardize_table(store: ST.TableStore, table: str = "profiles") -> int:
    """Add the standard columns, fill id and cause, and write the result as a new version."""
    return store.write(table, ST.standardize(store.read(table)))

