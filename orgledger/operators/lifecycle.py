"""What happens to stored organisations: a feed of changes for other copies, and erasure on request."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgledger.operators.pages import RECORD_FIELDS, STORE_COLUMNS
from orgledger.operators.sequence import with_previous
from orgledger.sources.key_lists import HEADER_KEY_FILTER_SQL, header_key_filter, key_list_scan


def change_feed(store: DataFrame, writes: DataFrame) -> DataFrame:
    """The changes that write batches make to the store, applied one after another as in `upsert_replace`.

    Columns: ``batch_id``, ``change`` (``added`` or ``replaced``) and the row as it is after the batch.
    A write that leaves its row as it was gives none.  Where the store holds several rows of a key, the
    key's first write replaces them all.
    """
    fields = [F.col(c) for c in RECORD_FIELDS]
    keyed = writes.where("ein is not null").groupBy("batch_id", "ein").agg(F.max(F.struct("seq", F.struct(*fields).alias("row"))).alias("w"))
    written = keyed.select("batch_id", "ein", "w.row", F.lit(1).cast("bigint").alias("copies"))
    stored = store.where("ein is not null").groupBy("ein").agg(F.max(F.struct(*fields)).alias("row"), F.count(F.lit(1)).alias("copies"))
    # Stored rows come before every batch, as nulls are sorted first.
    states = stored.select(F.lit(None).cast("bigint").alias("batch_id"), "ein", "row", "copies").unionByName(written)
    steps = with_previous(states, "ein", ["batch_id"], ["row", "copies"]).where("batch_id is not null")
    new = F.col("prev").isNull()
    changed = steps.where(new | (F.col("prev.copies") > 1) | ~F.col("row").eqNullSafe(F.col("prev.row")))
    change = F.when(new, "added").otherwise("replaced").alias("change")
    found = changed.select("batch_id", change, "ein", "row.*")
    loose = writes.where("ein is null").select("batch_id", F.lit("added").alias("change"), *STORE_COLUMNS)
    return found.select(*loose.columns).union(loose)


def line_keys(key_lists: DataFrame) -> DataFrame:
    """``key_lists`` plus ``ein``, the key that each line names; null for headers and blank lines."""
    keys = header_key_filter(key_list_scan(key_lists)).withColumnRenamed("key", "ein")
    return key_lists.join(keys, ["list_id", "line_no"], "left")


def erase(tables: dict[str, DataFrame], requests: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Every table without the rows of the keys that ``requests(ein, requested_at)`` name, and a report.

    Each table has a column ``ein``, compared exactly; rows without one stay.  The report has one row per
    key: ``ein``, ``requested_at`` (the earliest request) and, under each table's name, the rows erased.
    It is also the list of keys that later ingests have to leave out (see `allowed_keys`).
    """
    keys = requests.where("ein is not null").groupBy("ein").agg(F.min("requested_at").alias("requested_at")).checkpoint()
    kept = {name: table.join(keys.select("ein"), "ein", "left_anti").select(*table.columns) for name, table in tables.items()}

    def found(name: str) -> DataFrame:
        rows = tables[name].select("ein").join(keys.select("ein"), "ein", "left_semi")
        return rows.select("ein", *[F.lit(int(n == name)).alias(n) for n in tables])

    counts = reduce(DataFrame.union, map(found, tables)).groupBy("ein").agg(*[F.sum(n).alias(n) for n in tables])
    report = keys.join(counts, "ein", "left").select("ein", "requested_at", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in tables])
    return kept, report


def allowed_keys(keys: DataFrame, erased: DataFrame) -> DataFrame:
    """The keys of an ingest without those that were erased."""
    return keys.join(erased.select("ein"), "ein", "left_anti")


# --- Expected-result SQL (DuckDB dialect, tables registered as views under their names) -------------

_ROW = f"struct_pack({', '.join(f'{c} := {c}' for c in RECORD_FIELDS)})"

CHANGE_FEED_SQL = f"""
WITH w AS (SELECT batch_id, ein, arg_max({_ROW}, seq) AS r, 1 AS copies FROM profile_writes WHERE ein IS NOT NULL GROUP BY ALL),
s AS (SELECT NULL::BIGINT AS batch_id, ein, max({_ROW}) AS r, count(*) AS copies FROM profiles WHERE ein IS NOT NULL GROUP BY ein),
steps AS (SELECT *, lag(r) OVER o AS old, lag(copies) OVER o AS n FROM (SELECT * FROM w UNION ALL SELECT * FROM s)
          WINDOW o AS (PARTITION BY ein ORDER BY batch_id NULLS FIRST))
SELECT batch_id, CASE WHEN n IS NULL THEN 'added' ELSE 'replaced' END AS change, {", ".join("ein" if c == "ein" else f"r.{c} AS {c}" for c in STORE_COLUMNS)}
FROM steps WHERE batch_id IS NOT NULL AND (n IS NULL OR n > 1 OR r IS DISTINCT FROM old)
UNION ALL SELECT batch_id, 'added', {", ".join(STORE_COLUMNS)} FROM profile_writes WHERE ein IS NULL
"""

ERASURE_SQL = f"""
WITH k AS (SELECT ein, min(requested_at) AS requested_at FROM ein_removals WHERE ein IS NOT NULL GROUP BY ein)
SELECT ein, timezone('UTC', requested_at) AS requested_at,
       (SELECT count(*) FROM profiles t WHERE t.ein = k.ein) AS store_rows,
       (SELECT count(DISTINCT fetch_id) FROM fetched_pages t WHERE t.ein = k.ein) AS fetches,
       (SELECT count(*) FROM profile_writes t WHERE t.ein = k.ein) AS writes,
       (SELECT count(*) FROM ({HEADER_KEY_FILTER_SQL}) t WHERE t.key = k.ein) AS key_lines
FROM k
"""
