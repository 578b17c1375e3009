"""Batch jobs over a data-set folder, one function per job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgledger.operators import directory as DR
from orgledger.operators import history as HI
from orgledger.operators import ingest as IG
from orgledger.operators import lifecycle as LC
from orgledger.operators import pages as PG
from orgledger.operators import registry as RG
from orgledger.operators import registry_timeline as RT
from orgledger.operators import reports as RP
from orgledger.operators import store as ST
from orgledger.operators.compat import compat_records
from orgledger.operators.latest_records import LatestRecords
from orgledger.session import scratch_path, work_dir
from orgledger.sources import key_lists as KL
from orgledger.sources import registry_files as RF
from orgledger.sources.page_archive import PageArchive, fetch_run
from orgledger.sources.parted_table import PartedTable
from orgledger.sources.sinks import read_csv_text, write_csv, write_json_document, write_json_lines
from orgledger.sources.tables import DATASET_TABLES, read_table, table_path
from orgledger.streaming import jobs as SJ

log = logging.getLogger("orgledger")

PROFILES = "profiles"


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _store(spark: SparkSession, data_dir: str) -> ST.TableStore:
    """A fresh store for one run, whose profile table starts as the data set's profiles."""
    work_dir(spark)
    store = ST.TableStore(spark, scratch_path(spark, "store"))
    store.adopt(PROFILES, table_path(data_dir, "profiles"), key="ein")
    return store


def _report_skipped(skipped: DataFrame, job: str) -> DataFrame:
    """Write the skipped-file report beside the job's output and log how many there are and where."""
    path = scratch_path(skipped.sparkSession, f"{job}_skipped")
    skipped.write.mode("errorifexists").parquet(path)
    report = skipped.sparkSession.read.parquet(path)
    if count := report.count():
        log.warning("%s: skipped %d files; see %s", job, count, path)
    return report


# --- Pages -------------------------------------------------------------------------------------


def script_blocks(spark, data_dir):
    return PG.script_blocks(_t(spark, data_dir, "fetched_pages"))


def jsonld_fields(spark, data_dir):
    return PG.jsonld_fields(_t(spark, data_dir, "fetched_pages"))


def payload_scripts(spark, data_dir):
    return PG.payload_scripts(_t(spark, data_dir, "fetched_pages"))


def json_fragment_decode(spark, data_dir):
    return PG.json_fragment_decode(_t(spark, data_dir, "fetched_pages"))


def payload_fields(spark, data_dir):
    return PG.payload_fields(_t(spark, data_dir, "fetched_pages"))


def address_format(spark, data_dir):
    return PG.address_format(_t(spark, data_dir, "fetched_pages"))


def cause_list(spark, data_dir):
    return PG.cause_list(_t(spark, data_dir, "fetched_pages"))


def rating_score(spark, data_dir):
    return PG.rating_score(_t(spark, data_dir, "fetched_pages"))


def website_resolve(spark, data_dir):
    return PG.website_resolve(_t(spark, data_dir, "fetched_pages"))


def heading_text(spark, data_dir):
    return PG.heading_text(_t(spark, data_dir, "fetched_pages"))


def first_match_per_field(spark, data_dir):
    return PG.first_match_per_field(_t(spark, data_dir, "fetched_pages"))


def profile_extract(spark, data_dir):
    return PG.profile_extract(_t(spark, data_dir, "fetched_pages"))


def required_field_gate(spark, data_dir):
    """Passing records; the rejects (fetch_id, ein) are written beside them."""
    path = scratch_path(spark, "gate_records")
    PG.profile_extract(_t(spark, data_dir, "fetched_pages")).write.mode("errorifexists").parquet(path)
    records = spark.read.parquet(path)
    passing, rejects = PG.required_field_gate(records)
    rejects.write.mode("errorifexists").parquet(scratch_path(spark, "gate_rejects"))
    return passing


def rejected_pages(spark, data_dir):
    return PG.rejected_pages(_t(spark, data_dir, "fetched_pages"))


def heading_name_mismatch(spark, data_dir):
    return PG.heading_name_mismatch(_t(spark, data_dir, "fetched_pages"))


# --- Key lists and ingest ----------------------------------------------------------------------


def key_list_scan(spark, data_dir):
    return KL.key_list_scan(_t(spark, data_dir, "key_lists"))


def header_key_filter(spark, data_dir):
    return KL.header_key_filter(KL.key_list_scan(_t(spark, data_dir, "key_lists")))


def key_list_validation(spark, data_dir):
    """Line statuses; lines that are not valid are also written to a quarantine table."""
    work_dir(spark)
    out = KL.key_list_validation(_t(spark, data_dir, "key_lists")).checkpoint()
    out.where(F.col("status") != "valid").write.mode("errorifexists").parquet(scratch_path(spark, "key_quarantine"))
    return out


def key_list_summary(spark, data_dir):
    return KL.key_list_summary(_t(spark, data_dir, "key_lists"), _t(spark, data_dir, "profiles"))


def pending_keys(spark, data_dir):
    return IG.pending_keys(_t(spark, data_dir, "key_lists"), _t(spark, data_dir, "profiles"))


def page_url(spark, data_dir):
    keys = IG.pending_keys(_t(spark, data_dir, "key_lists"), _t(spark, data_dir, "profiles"))
    return IG.page_url(keys)


def page_replay(spark, data_dir):
    keys = IG.pending_keys(_t(spark, data_dir, "key_lists"), _t(spark, data_dir, "profiles"))
    return IG.page_replay(keys, _t(spark, data_dir, "fetched_pages"))


def single_page_replay(spark, data_dir):
    archive = _t(spark, data_dir, "fetched_pages")
    keys = IG.pending_keys(_t(spark, data_dir, "key_lists"), _t(spark, data_dir, "profiles"))
    return IG.single_page_replay(keys, IG.saved_page_record(archive))


def _run_ingest(spark, data_dir):
    store = _store(spark, data_dir)
    before = store.read(PROFILES)
    res = IG.incremental_ingest(_t(spark, data_dir, "key_lists"), before, _t(spark, data_dir, "fetched_pages"))
    v = store.write(PROFILES, res.store)
    res.outcomes.write.mode("errorifexists").parquet(f"{store.root}/_outcomes/v{v}")
    return store, before, res, v


def incremental_ingest(spark, data_dir):
    """Run the ingest; the new store version and the per-key outcomes are written."""
    store, _, _, v = _run_ingest(spark, data_dir)
    return store.read(PROFILES, v)


def ingest_new_pages(spark, data_dir):
    """Ingest twice, before and after the latest crawl; the second time only that crawl's pages are read."""
    crawls, lists = _t(spark, data_dir, "fetched_pages"), _t(spark, data_dir, "key_lists")
    store, archive = _store(spark, data_dir), PageArchive(spark, scratch_path(spark, "archive"))
    latest, keys = crawls.agg(F.max("run_id").alias("run_id")), IG.distinct_keys(lists)
    index = LatestRecords(archive, parts=8)
    for name, how in (("earlier", "left_anti"), ("latest", "left_semi")):
        archive.append(crawls.join(latest, "run_id", how), name=name)
        index.update()
        store.write(PROFILES, IG.ingest_records(keys, store.read(PROFILES), index.replay).store)
    return store.read(PROFILES)


def ingest_dry_run(spark, data_dir):
    return IG.ingest_dry_run(_t(spark, data_dir, "key_lists"), _t(spark, data_dir, "fetched_pages"))


def ingest_report(spark, data_dir):
    res = IG.incremental_ingest(_t(spark, data_dir, "key_lists"), _t(spark, data_dir, "profiles"), _t(spark, data_dir, "fetched_pages"))
    return res.outcomes


def ingest_changes(spark, data_dir):
    store, before, res, v = _run_ingest(spark, data_dir)
    return IG.ingest_changes(before, store.read(PROFILES, v), res.records)


def registry_to_store(spark, data_dir):
    """Registry EINs in MI or GA become keys; their archived pages are extracted and upserted.

    The filtered registry feeds the ingest directly, with no key file in between.
    """
    rows = RG.column_extract_filtered(_t(spark, data_dir, "extract_files"), _t(spark, data_dir, "registry"))
    keys = rows.where(F.col("EIN").isNotNull() & (F.col("EIN") != KL.HEADER_TOKEN)).select(F.col("EIN").alias("ein")).distinct()
    store = _store(spark, data_dir)
    res = IG.ingest_keys(keys, store.read(PROFILES), _t(spark, data_dir, "fetched_pages"))
    v = store.write(PROFILES, res.store)
    return store.read(PROFILES, v)


def retry_queue(spark, data_dir):
    return RP.retry_queue(_t(spark, data_dir, "fetched_pages"), _t(spark, data_dir, "profiles"))


def fetch_outcomes_by_run(spark, data_dir):
    return RP.fetch_outcomes_by_run(_t(spark, data_dir, "fetched_pages"))


def rebuild_store_from_archive(spark, data_dir):
    work_dir(spark)
    store = ST.TableStore(spark, scratch_path(spark, "store"))
    v = store.write(PROFILES, RP.rebuild_from_archive(_t(spark, data_dir, "fetched_pages")))
    store.set_key(PROFILES, "ein")
    return store.read(PROFILES, v)


def replay_runs_in_order(spark, data_dir, store_root: str | None = None):
    """Replay every archived run in order; the store is written after each run.

    Rerunning with the same ``store_root`` resumes after the last completed run: versions that
    exist are kept and not written again.
    """
    archive = _t(spark, data_dir, "fetched_pages")
    if store_root is None:
        store = _store(spark, data_dir)
    else:
        store = ST.TableStore(spark, store_root)
        if not store.exists(PROFILES):
            store.adopt(PROFILES, table_path(data_dir, "profiles"), key="ein")
    base = store.read(PROFILES, 0)
    firsts = RP.first_success_runs(archive, base).checkpoint()
    runs = [r["run_id"] for r in archive.select("run_id").distinct().orderBy("run_id").collect()]
    for i, run in enumerate(runs, start=1):
        store.write(PROFILES, RP.store_after_run(base, firsts, run), version=i)
    return store.read(PROFILES)


# --- Store maintenance -------------------------------------------------------------------------


def create_table(spark, data_dir):
    store = _store(spark, data_dir)
    ST.create_table(store, PROFILES, ST.PROFILE_SPECS)
    return ST.create_table(store, PROFILES, ST.PROFILE_SPECS)


def upsert_replace(spark, data_dir):
    store = _store(spark, data_dir)
    v = store.write(PROFILES, ST.upsert_replace(store.read(PROFILES), _t(spark, data_dir, "profile_writes")))
    return store.read(PROFILES, v)


def upsert_latest_batch(spark, data_dir):
    """The newest write batch in a store kept in parts, of which only those with its keys are rewritten."""
    work_dir(spark)
    writes = _t(spark, data_dir, "profile_writes")
    newest = writes.join(writes.agg(F.max("batch_id").alias("batch_id")), "batch_id", "left_semi")
    table = PartedTable(spark, scratch_path(spark, "parted-store"))
    table.create(_t(spark, data_dir, "profiles"))
    table.change(newest, ST.upsert_replace)
    return table.read()


def insert_ignore(spark, data_dir):
    store = _store(spark, data_dir)
    v = store.write(PROFILES, ST.insert_ignore(store.read(PROFILES), _t(spark, data_dir, "profile_writes")))
    return store.read(PROFILES, v)


def apply_abort(store: ST.TableStore, writes: DataFrame, table: str = PROFILES) -> DataFrame:
    """Write accepted batches, save the conflict report, then raise if any batch was rejected."""
    res = ST.insert_abort(store.read(table), writes)
    v = store.write(table, res.store)
    report_path = f"{store.root}/_conflicts/v{v}"
    res.conflicts.write.mode("errorifexists").parquet(report_path)
    report = store.spark.read.parquet(report_path)
    rejected = report.select("batch_id").distinct().count()
    if rejected:
        err = ST.ConflictError(rejected, report_path)
        err.report = report
        raise err
    return report


def insert_abort(spark, data_dir):
    """Conflicts of rejected batches; accepted batches are written to the store first."""
    store = _store(spark, data_dir)
    try:
        return apply_abort(store, _t(spark, data_dir, "profile_writes"))
    except ST.ConflictError as err:
        log.warning("%s", err)
        return err.report


def keyless_table_append(spark, data_dir):
    """A table without a unique column after all stored profiles and all writes went in."""
    store = ST.TableStore(spark, scratch_path(spark, "store"))
    ST.create_table(store, "profile_log", [s.replace(" UNIQUE", "") for s in ST.PROFILE_SPECS])
    rows = ST.append_rows(store.read("profile_log"), _t(spark, data_dir, "profiles"))
    v = store.write("profile_log", ST.append_rows(rows, _t(spark, data_dir, "profile_writes")))
    return store.read("profile_log", v)


def delete_by_key(spark, data_dir):
    store = _store(spark, data_dir)
    v = store.write(PROFILES, ST.delete_by_key(store.read(PROFILES), _t(spark, data_dir, "ein_removals")))
    return store.read(PROFILES, v)


def backfill_columns(spark, data_dir):
    return ST.backfill_columns(_t(spark, data_dir, "profiles"))


def table_select(spark, data_dir):
    return ST.select_columns(_t(spark, data_dir, "profiles"), ["ein"])


def table_query(spark, data_dir):
    return ST.query_table(spark, _t(spark, data_dir, "profiles"), "profiles", "WHERE rating > 80")


def table_counts(spark, data_dir):
    return RP.table_counts({n: _t(spark, data_dir, n) for n in DATASET_TABLES})


def json_export(spark, data_dir, document: bool = False):
    """Each stored row as a JSON object; the store is written as JSON Lines per table, or, with
    ``document``, as one indented ``{"profiles": [...]}`` document."""
    profiles = _t(spark, data_dir, "profiles")
    out = scratch_path(spark, "export")
    if document:
        write_json_document(spark, {PROFILES: profiles}, f"{out}/document")
    else:
        write_json_lines(profiles, f"{out}/{PROFILES}")
    return RP.json_rows(profiles, PROFILES)


def standardize_store(spark, data_dir):
    """The store with every standard column present and id and cause filled from ein and categories."""
    return ST.standardize(_t(spark, data_dir, "profiles"))


def field_coverage(spark, data_dir):
    return RP.field_coverage(_t(spark, data_dir, "profiles"))


def cause_counts(spark, data_dir):
    return RP.cause_counts(_t(spark, data_dir, "profiles"))


# --- Registry ----------------------------------------------------------------------------------


def _reg(spark, data_dir):
    return _t(spark, data_dir, "extract_files"), _t(spark, data_dir, "registry")


def csv_folder_scan(spark, data_dir):
    files, reg = _reg(spark, data_dir)
    _report_skipped(RF.skipped_files(files).where(F.col("reason").startswith("unreadable")), "csv_folder_scan")
    return RG.csv_folder_scan(files, reg)


def csv_typed_scan(spark, data_dir):
    files, reg = _reg(spark, data_dir)
    return RG.csv_typed_scan(files, reg)


def _write_and_read_back(spark, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a headed CSV in this run's own output folder and read it back as text."""
    path = f"{scratch_path(spark, 'csv')}/{name}"
    write_csv(df, path, overwrite=True)
    return read_csv_text(spark, path, df.columns)


def csv_union_by_name(spark, data_dir):
    """Union of the readable top-level files by column name, written as one headed CSV."""
    files, reg = _reg(spark, data_dir)
    _report_skipped(RF.skipped_files(files), "csv_union_by_name")
    cols = RF.union_columns(files)
    return _write_and_read_back(spark, RG.union_by_name(files, reg, cols), "combined_output.csv")


def column_extract(spark, data_dir, column: str = "EIN"):
    files, reg = _reg(spark, data_dir)
    _report_skipped(RF.skipped_files(files, (column,)), "column_extract")
    out = _write_and_read_back(spark, RG.column_extract(files, reg, column), f"combined_{column}.csv")
    return out.select(RF.null_if_token(F.col(column)).alias(column))


def column_extract_filtered(spark, data_dir, extract_column: str = "EIN", filter_column: str = "STATE", values=("MI", "GA")):
    files, reg = _reg(spark, data_dir)
    _report_skipped(RF.skipped_files(files, (extract_column, filter_column)), "column_extract_filtered")
    df = RG.column_extract_filtered(files, reg, extract_column, filter_column, tuple(values))
    out = _write_and_read_back(spark, df, f"combined_{extract_column}_filtered_by_{filter_column}.csv")
    return out.select(RF.null_if_token(F.col(extract_column)).alias(extract_column))


def csv_sink(spark, data_dir):
    """Every registry row written to a headed CSV and read back as text."""
    reg = _t(spark, data_dir, "registry")
    text = reg.select(*[F.col(c).cast("string").alias(c) for c in reg.columns])
    return _write_and_read_back(spark, text, "registry.csv")


def extract_file_report(spark, data_dir):
    files, reg = _reg(spark, data_dir)
    out = RG.extract_file_report(files, reg)
    return out


def registry_latest_per_ein(spark, data_dir):
    return RG.latest_per_ein(*_reg(spark, data_dir))


def registry_state_summary(spark, data_dir):
    return RG.registry_state_summary(_t(spark, data_dir, "registry"))


def approx_distinct_registry_eins(spark, data_dir):
    return RG.approx_distinct_eins(_t(spark, data_dir, "registry"))


def registry_key_quarantine(spark, data_dir):
    """Rows with unclean keys, written apart from the clean rows."""
    reg = _t(spark, data_dir, "registry")
    root = scratch_path(spark, "registry_keys")
    bad = RG.key_quarantine(reg)
    bad.write.mode("errorifexists").parquet(f"{root}/quarantine")
    reg.where(RG.is_clean_ein(F.col("EIN"))).write.mode("errorifexists").parquet(f"{root}/clean")
    return spark.read.parquet(f"{root}/quarantine")


def registry_change_log(spark, data_dir):
    return RG.change_log(*_reg(spark, data_dir))


def orphan_profiles(spark, data_dir):
    return RP.orphan_profiles(_t(spark, data_dir, "profiles"), _t(spark, data_dir, "registry"))


def profile_registry_enrich(spark, data_dir):
    files, reg = _reg(spark, data_dir)
    return RP.profile_registry_enrich(_t(spark, data_dir, "profiles"), files, reg)


def rated_in_states(spark, data_dir):
    return RP.rated_in_states(_t(spark, data_dir, "registry"), _t(spark, data_dir, "profiles"))


def registry_profile_coverage(spark, data_dir):
    return RP.registry_profile_coverage(_t(spark, data_dir, "registry"), _t(spark, data_dir, "profiles"))


def top_rated_per_state(spark, data_dir):
    return RP.top_rated_per_state(_t(spark, data_dir, "registry"), _t(spark, data_dir, "profiles"))


def approx_rating_quantiles(spark, data_dir):
    return RP.approx_rating_quantiles(_t(spark, data_dir, "registry"), _t(spark, data_dir, "profiles"))


def profile_changes_over_time(spark, data_dir):
    return RP.profile_changes_over_time(_t(spark, data_dir, "fetched_pages"))


# --- Streaming -----------------------------------------------------------------------------------


def _stream_dirs(spark, name: str) -> tuple[str, str]:
    root = scratch_path(spark, name)
    return f"{root}/sink", f"{root}/checkpoint"


def fetch_outcome_stream(spark, data_dir):
    """Day/outcome counts, reading the archive's files in the data-set folder as a stream."""
    sink, ckpt = _stream_dirs(spark, "fetch_outcomes")
    schema = _t(spark, data_dir, "fetched_pages").schema
    return SJ.fetch_outcome_stream(spark, data_dir, "fetched_pages.parquet", schema, sink, ckpt)


def registry_stream_filter(spark, data_dir):
    sink, ckpt = _stream_dirs(spark, "registry_filter")
    schema = _t(spark, data_dir, "registry").schema
    rows = SJ.file_stream(spark, data_dir, "registry.parquet", schema)
    return SJ.registry_filter_stream(spark, rows, _t(spark, data_dir, "extract_files"), sink, ckpt)


def page_stream_ingest(spark, data_dir):
    sink, ckpt = _stream_dirs(spark, "page_stream")
    store = _store(spark, data_dir)
    schema = _t(spark, data_dir, "fetched_pages").schema
    rows = SJ.file_stream(spark, data_dir, "fetched_pages.parquet", schema)
    v = store.write(PROFILES, SJ.page_stream_ingest(spark, rows, store.read(PROFILES), sink, ckpt))
    return store.read(PROFILES, v)


# --- Fetching and the archive --------------------------------------------------------------------


def page_archive(spark, data_dir):
    """Append all fetch results to a fresh archive, then append them again (a restart)."""
    archive = PageArchive(spark, scratch_path(spark, "archive"))
    results = _t(spark, data_dir, "fetched_pages")
    archive.append(results, name="fetched")
    archive.append(results, name="restarted")
    return archive.read()


def page_fetch(spark, data_dir, run_id: int = 0):
    """Fetch the pending keys' pages over HTTP and append the responses to a new archive."""
    keys = IG.pending_keys(_t(spark, data_dir, "key_lists"), _t(spark, data_dir, "profiles"))
    archive = PageArchive(spark, scratch_path(spark, "archive"))
    fetch_run(IG.page_url(keys), archive, run_id)
    return archive.read()


def compat_profile_extract(spark, data_dir):
    """Records as the legacy scraper stored them, quirks and lost pages included."""
    return compat_records(_t(spark, data_dir, "fetched_pages"))


# --- Operational reports -------------------------------------------------------------------------


def registry_duplicate_lines(spark, data_dir):
    return RP.registry_duplicate_lines(*_reg(spark, data_dir))


def profile_staleness(spark, data_dir):
    return RP.profile_staleness(_t(spark, data_dir, "profiles"), _t(spark, data_dir, "fetched_pages"))


def host_fetch_load(spark, data_dir):
    return RP.host_fetch_load(_t(spark, data_dir, "fetched_pages"))


def registry_field_drift(spark, data_dir):
    return RG.field_drift(*_reg(spark, data_dir))


def profile_registry_conflicts(spark, data_dir):
    files, reg = _reg(spark, data_dir)
    return RP.profile_registry_conflicts(_t(spark, data_dir, "profiles"), files, reg)


# --- Directory and history -----------------------------------------------------------------------


def organisation_families(spark, data_dir):
    return DR.organisation_families(_t(spark, data_dir, "profiles"))


def profile_search_index(spark, data_dir):
    """The word index of the stored profiles, written as a table and read back."""
    path = scratch_path(spark, "word_index")
    DR.write_word_index(_t(spark, data_dir, "profiles"), path)
    return DR.with_word_spread(spark.read.parquet(path))


def rating_breakdown(spark, data_dir):
    return DR.rating_breakdown(_t(spark, data_dir, "profiles"), *_reg(spark, data_dir))


def extraction_drift_by_run(spark, data_dir):
    return HI.extraction_drift(_t(spark, data_dir, "fetched_pages"))


def fetch_latency_by_run(spark, data_dir):
    return HI.fetch_latency(_t(spark, data_dir, "fetched_pages"), _t(spark, data_dir, "fetch_timings"))


def profile_history(spark, data_dir):
    return HI.profile_history(_t(spark, data_dir, "fetched_pages"))


def profile_at_filing(spark, data_dir):
    return HI.profile_at_filing(*_reg(spark, data_dir), _t(spark, data_dir, "fetched_pages"))


def registry_last_known(spark, data_dir):
    return RT.last_known(*_reg(spark, data_dir))


def registry_growth(spark, data_dir):
    work_dir(spark)
    return RT.growth(*_reg(spark, data_dir))


# --- Changes and erasure --------------------------------------------------------------------------


def store_change_feed(spark, data_dir):
    """The changes that the write batches make to the store, written as a table."""
    path = scratch_path(spark, "change-feed")
    LC.change_feed(_t(spark, data_dir, "profiles"), _t(spark, data_dir, "profile_writes")).write.parquet(path)
    return spark.read.parquet(path)


def erase_organisations(spark, data_dir):
    """Write all tables that hold keys without those that asked for removal; the report names every key."""
    tables = {
        "store_rows": _t(spark, data_dir, "profiles"),
        "fetches": _t(spark, data_dir, "fetched_pages").dropDuplicates(["fetch_id"]),
        "writes": _t(spark, data_dir, "profile_writes"),
        "key_lines": LC.line_keys(_t(spark, data_dir, "key_lists")),
    }
    root = scratch_path(spark, "erasure")
    kept, report = LC.erase(tables, _t(spark, data_dir, "ein_removals"))
    for name, table in kept.items():
        (table.drop("ein") if name == "key_lines" else table).write.parquet(f"{root}/{name}")
    report.write.parquet(f"{root}/erased")
    return spark.read.parquet(f"{root}/erased")
