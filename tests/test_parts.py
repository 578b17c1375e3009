"""Tables and archives that grow by what is new, and values carried forward in time.

All rows below are made up for the tests.
"""

import os
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F
from orgledger.operators import store as ST
from orgledger.operators.sequence import as_of
from orgledger.plans import jobs
from orgledger.sources.body_archive import BodyArchive
from orgledger.sources.parted_table import PartedTable
from orgledger.sources.tables import read_table


def rows_of(df, *columns):
    return sorted((tuple(r[c] for c in columns or df.columns) for r in df.collect()), key=repr)


def test_a_small_write_renews_few_parts(spark, tmp_path):
    stored = spark.range(5000).select(F.when(F.col("id") % 50 != 0, F.col("id").cast("string")).alias("ein"), F.lit("old").alias("name"))
    table = PartedTable(spark, str(tmp_path / "t"), parts=40)
    table.create(stored)
    before = rows_of(table.read())
    assert before == rows_of(stored)
    writes = [(1, i, k, f"new {i}") for i, k in enumerate(["7", "7", "4999", "x1", None, None])]
    writes = spark.createDataFrame(writes, "batch_id int, seq int, ein string, name string")
    touched = table.change(writes, ST.upsert_replace)
    assert len(touched) <= 3
    assert rows_of(table.read()) == rows_of(ST.upsert_replace(stored, writes))
    assert rows_of(table.read(1)) == before
    written = spark.read.parquet(str(tmp_path / "t" / "v2")).count()
    assert written < 0.15 * len(before)
    # Writes without keys, a change that empties a part, and new columns.
    table.change(writes.where("ein is null"), ST.upsert_replace)
    assert table.read().count() == len(before) + 5
    table.change(stored.where("ein = 7"), lambda rows, _: rows.where("false"))
    assert 0 < table.read().count() < len(before)
    table.change(writes.limit(1), lambda rows, _: ST.standardize(rows))
    assert {"id", "cause"} <= set(table.read().columns) and table.read(1).columns == ["ein", "name"]


def test_bodies_are_stored_once(spark, data_root, tmp_path):
    pages = read_table(spark, os.path.join(data_root, "odd"), "fetched_pages")
    archive = BodyArchive(spark, str(tmp_path / "bodies"))
    archive.append(pages, "one")
    bodies = archive.bodies().count()
    assert bodies == pages.where("content is not null").select("content").distinct().count()
    again = pages.withColumns({"fetch_id": -F.col("fetch_id") - 1, "run_id": F.col("run_id") + 100})
    for name in ("two", "two", "three"):
        archive.append(again, name)
    assert archive.bodies().count() == bodies
    kept = archive.read()
    assert rows_of(kept.where("run_id < 100")) == rows_of(pages.select(*kept.columns).dropDuplicates(["fetch_id"]))
    assert sum(r.requests for r in archive.usage().collect()) == kept.where("content is not null").count()


def test_the_last_value_is_carried_to_a_hot_key(spark):
    draw, start = random.Random(2), datetime(2026, 1, 1)

    def time():
        return start + timedelta(hours=draw.randrange(300))

    keys = ["hot"] * 9 + ["a", "b", "c", None]
    rows = [(i, draw.choice(keys), time() if i % 40 else None) for i in range(3000)]
    events = [(i, draw.choice(keys[8:] if i % 3 else ["hot"]), time()) for i in range(400)]
    found = as_of(
        spark.createDataFrame(rows, "id int, k string, t timestamp"),
        spark.createDataFrame(events, "e int, k string, s timestamp"), "k", "t", "s", "e", ["e"], chunk=50,
    )
    want = {}
    for i, k, t in rows:
        past = [(s, e) for e, key, s in events if key == k and k and t and s <= t]
        want[i] = max(past)[1] if past else None
    assert {r.id: r.latest and r.latest.e for r in found.collect()} == want and found.count() == len(rows)


def test_filings_get_the_profile_of_their_time(spark, data_root):
    d = os.path.join(data_root, "odd")
    published = {r.file_id: r.published_at for r in read_table(spark, d, "extract_files").collect()}
    pages = {r.fetch_id: r for r in read_table(spark, d, "fetched_pages").select("fetch_id", "requested_at").collect()}
    profiles = [(pages[r.fetch_id].requested_at, r.fetch_id, r) for r in jobs.profile_extract(spark, d).collect() if r.name]
    found = jobs.profile_at_filing(spark, d).collect()
    assert len(found) == sum(r.n_rows for r in jobs.registry_latest_per_ein(spark, d).collect())
    for r in found:
        past = [p for p in profiles if p[2].ein == r.ein and r.published_at and p[0] <= r.published_at]
        at, fetch, record = max(past, key=lambda p: p[:2]) if past else (None, None, None)
        assert (r.published_at, r.fetch_id, r.requested_at) == (published.get(r.file_id), fetch, at)
        assert (r.name, r.rating) == ((record.name, record.rating) if record else (None, None))
