"""Incremental ingest: from key lists to stored profiles, replaying the page archive.

The chain is: scan key lists, drop headers and blanks, deduplicate, skip keys already stored
(anti join), pick each key's latest archived request, extract a record from its page, gate on
the name, and replace stored rows.  Page bodies are never shuffled: the latest request per key
is chosen from a content-free projection, and only the chosen requests' pages are extracted,
in the archive scan's own tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgledger.operators import pages as PG
from orgledger.operators.pages import RECORD_FIELDS, STORE_COLUMNS
from orgledger.operators.store import conform
from orgledger.session import work_dir
from orgledger.sources.key_lists import header_key_filter, key_list_scan

DEFAULT_BASE_URL = "https://profiles.example.org"


def stored_keys(store: DataFrame, key: str = "ein") -> DataFrame:
    """Distinct non-null, non-empty keys of the store, as column ``ein``."""
    return store.where(F.col(key).isNotNull() & (F.col(key) != "")).select(F.col(key).alias("ein")).distinct()


def distinct_keys(key_lists: DataFrame) -> DataFrame:
    """``ein, first_list_id, first_line_no`` for every distinct filtered key of all lists."""
    keys = header_key_filter(key_list_scan(key_lists))
    first = keys.groupBy("key").agg(F.min(F.struct("list_id", "line_no")).alias("f"))
    return first.select(F.col("key").alias("ein"), F.col("f.list_id").alias("first_list_id"), F.col("f.line_no").alias("first_line_no"))


def pending_keys(key_lists: DataFrame, store: DataFrame | None) -> DataFrame:
    """Distinct keys that equal no stored key (exact comparison); all keys when no store."""
    keys = distinct_keys(key_lists)
    if store is None:
        return keys
    return keys.join(stored_keys(store), "ein", "left_anti")


def page_url(keys: DataFrame, base_url: str = DEFAULT_BASE_URL, keep: Sequence[str] = ()) -> DataFrame:
    """``ein, url`` and the columns ``keep``: the base URL plus ``/ein/<key>``; absolute http(s) values stay as they are."""
    path = F.concat(F.lit("/ein/"), F.col("ein"))
    url = F.when(path.rlike("^https?://"), path).otherwise(F.concat(F.lit(base_url.rstrip("/")), path))
    return keys.select("ein", url.alias("url"), *keep)


def slim_requests(archive: DataFrame) -> DataFrame:
    """Requests without bodies: ``ein, requested_at, fetch_id, status``."""
    return archive.select("ein", "requested_at", "fetch_id", "status")


def latest_requests(archive: DataFrame, *keep: str) -> DataFrame:
    """Per ein: the latest request (greatest requested_at, then fetch_id) and its status.

    ``keep`` may name ``requested_at``.  Page bodies are not read.
    """
    latest = slim_requests(archive).groupBy("ein").agg(F.max(F.struct("requested_at", "fetch_id", "status")).alias("l"))
    return latest.select("ein", F.col("l.fetch_id").alias("fetch_id"), F.col("l.status").alias("status"), *[F.col(f"l.{c}").alias(c) for c in keep])


def latest_for_keys(keys: DataFrame, archive: DataFrame) -> DataFrame:
    """``ein, fetch_id, status`` of each key's latest request (nulls when it has none).

    The archive is first narrowed to the keys' requests (a semi join, broadcast when the key set
    is measured small), so only those requests are shuffled for the per-key aggregation.
    """
    ks = keys.select("ein")
    requests = slim_requests(archive).join(ks, "ein", "left_semi")
    return ks.join(latest_requests(requests), "ein", "left")


def page_replay(keys: DataFrame, archive: DataFrame) -> DataFrame:
    """One row per key: its latest archived request (``fetch_id, status, content``) and ``fetched``."""
    latest = latest_for_keys(keys, archive)
    bodies = archive.select("fetch_id", "content").join(latest.select("fetch_id"), "fetch_id", "left_semi").dropDuplicates(["fetch_id"])
    return latest.join(bodies, "fetch_id", "left").select(
        "ein", "fetch_id", "status", "content", F.coalesce(PG.fetch_succeeded(), F.lit(False)).alias("fetched")
    )


def _materialize(df: DataFrame, materialize: bool) -> DataFrame:
    """Compute ``df`` once into the shared working folder, so later uses read it back."""
    if not materialize:
        return df
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def records_for(archive: DataFrame, ids: DataFrame, *keep: str) -> DataFrame:
    """Records of the archived requests whose ``fetch_id`` is in ``ids``, one per request.

    Only these pages are extracted; pages that failed or are empty give no record.
    """
    pages = archive.join(ids.select("fetch_id").distinct(), "fetch_id", "left_semi")
    return PG.extract_records(pages, *keep).dropDuplicates(["fetch_id"])


def replayed_records(keys: DataFrame, archive: DataFrame, materialize: bool = True) -> DataFrame:
    """``ein, fetched, <record fields>`` for each key: the record of its latest successful page.

    Requests are chosen without their bodies; then only the chosen pages are read and extracted.
    The per-key choice is materialised once, since both the extraction and the result use it.
    """
    latest = _materialize(latest_for_keys(keys, archive), materialize)
    chosen = latest.where("status = 200").select("fetch_id")
    records = records_for(archive, chosen).drop("ein").withColumn("extracted", F.lit(True))
    return latest.join(records, "fetch_id", "left").select(
        "ein", F.coalesce("extracted", F.lit(False)).alias("fetched"), *RECORD_FIELDS
    )


@dataclass
class IngestResult:
    store: DataFrame
    outcomes: DataFrame
    records: DataFrame


def _has_name() -> Column:
    return F.coalesce(F.col("name") != "", F.lit(False))


def incremental_ingest(key_lists: DataFrame, store: DataFrame | None, archive: DataFrame, materialize: bool = True) -> IngestResult:
    """Turn key lists into stored profiles, replaying archived pages.

    Returns the store afterwards (unchanged rows plus one row per named record, which replaces
    the stored row whole), the per-key outcomes and the named records.  With no store, nothing
    is skipped and the returned store holds only the records (a dry run).
    """
    return ingest_keys(distinct_keys(key_lists), store, archive, materialize)


def ingest_keys(keys: DataFrame, store: DataFrame | None, archive: DataFrame, materialize: bool = True) -> IngestResult:
    """The ingest for a DataFrame of distinct keys (column ``ein``) from any source.

    With ``materialize`` (the default) the per-key records are computed once into the shared
    working folder (``spark.checkpoint.dir``), so the store, the outcomes and the records are
    all read from that one result.
    """
    return ingest_records(keys, store, lambda pending: replayed_records(pending, archive, materialize), materialize)


def ingest_records(
    keys: DataFrame, store: DataFrame | None, replay: Callable[[DataFrame], DataFrame], materialize: bool = True
) -> IngestResult:
    """The ingest with any source of records: ``replay`` gives ``ein, fetched`` and the record fields of pending keys."""
    keys = keys.select("ein")
    known = stored_keys(store) if store is not None else None
    pending = keys.join(known, "ein", "left_anti") if known is not None else keys
    rec = _materialize(replay(pending), materialize)
    named = rec.where(_has_name()).select(*STORE_COLUMNS)
    if store is not None:
        kept = store.join(named.select("ein"), "ein", "left_anti")
        new_store = conform(kept, store).unionByName(conform(named, store))
    else:
        new_store = named
    missing = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in ("address", "phone", "mission", "categories", "rating")]),
        lambda x: x.isNotNull(),
    )
    per_pending = rec.select(
        "ein",
        F.when(~F.col("fetched"), "fetch_failed").when(~_has_name(), "missing_name").otherwise("stored").alias("outcome"),
        F.when(F.col("fetched"), missing).alias("missing_fields"),
    )
    if known is not None:
        already = keys.join(known, "ein", "left_semi").select(
            "ein", F.lit("already_stored").alias("outcome"), F.lit(None).cast("array<string>").alias("missing_fields")
        )
        outcomes = already.unionByName(per_pending)
    else:
        outcomes = per_pending
    return IngestResult(new_store, outcomes, named)


def ingest_dry_run(key_lists: DataFrame, archive: DataFrame) -> DataFrame:
    """Records the key lists would produce with no store (nothing skipped, nothing written)."""
    return incremental_ingest(key_lists, None, archive).records


def single_page_replay(keys: DataFrame, page_record: dict | None) -> DataFrame:
    """Attach one saved page's record to every key (testing mode); no rows if it is unnamed."""
    if page_record is None or not page_record.get("name"):
        return keys.where(F.lit(False)).select(
            *[F.lit(None).cast("double" if c == "rating" else "string").alias(c) for c in STORE_COLUMNS]
        )
    cols = []
    for c in STORE_COLUMNS:
        if c == "ein":
            cols.append(F.col("ein"))
        else:
            cols.append(F.lit(page_record.get(c)).cast("double" if c == "rating" else "string").alias(c))
    return keys.select(*cols)


def saved_page_record(archive: DataFrame) -> dict | None:
    """Record of the successful request with the smallest fetch_id (one row reaches the driver)."""
    first = archive.where(PG.fetch_succeeded()).agg(F.min("fetch_id").alias("fid"))
    page = archive.join(first, archive["fetch_id"] == first["fid"], "left_semi")
    rows = PG.extract_records(page).limit(1).collect()
    return rows[0].asDict() if rows else None


def ingest_changes(before: DataFrame, after: DataFrame, records: DataFrame) -> DataFrame:
    """Audit a run: which keyed rows it added, replaced, rewrote unchanged, or left alone."""
    fields = list(STORE_COLUMNS)

    def one_per_key(table: DataFrame, name: str) -> DataFrame:
        """Of rows that share a key, the first by value."""
        keyed = table.where("ein is not null and ein != ''")
        return keyed.groupBy(F.col("ein").alias("k")).agg(F.min(F.struct(*fields)).alias(name))

    touched = records.select(F.col("ein").alias("k")).distinct().withColumn("touched", F.lit(True))
    j = one_per_key(before, "b").join(one_per_key(after, "a"), "k", "full").join(touched, "k", "left")
    diffs = F.filter(F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in fields]), lambda x: x.isNotNull())
    change = (
        F.when(F.col("b").isNull(), "added")
        .when(F.col("touched").isNull(), "kept")
        .when(F.col("a").isNotNull() & (F.size(diffs) > 0), "replaced")
        .otherwise("rewritten")
    )
    return j.select(
        F.col("k").alias("ein"),
        change.alias("change"),
        F.when(change == "replaced", diffs).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
    )
