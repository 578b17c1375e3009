"""Ingest jobs checked against a plain-Python model built on the page model."""

import csv
import os

import pytest

from orgledger.operators import ingest as IG
from orgledger.operators.pages import STORE_COLUMNS
from orgledger.plans import jobs
from orgledger.sources.tables import read_table
from tests import page_model as M

FIELDS = [c for c in STORE_COLUMNS if c != "ein"]


def scan_key(text: str) -> str:
    rows = list(csv.reader([text]))
    return ", ".join(rows[0]) if rows else ""


def filtered_keys(lines) -> dict:
    first = {}
    for r in sorted(lines, key=lambda r: (r["list_id"], r["line_no"])):
        k = scan_key(r["text"]).lstrip("﻿")
        if k == "EIN" or k.strip() == "":
            continue
        first.setdefault(k, (r["list_id"], r["line_no"]))
    return first


def ok(r) -> bool:
    return r["status"] == 200 and bool(r["content"])


def html_of(r) -> str:
    return bytes(r["content"]).decode("utf-8", errors="replace")


def latest_by_ein(archive):
    out = {}
    for r in archive:
        cur = out.get(r["ein"])
        if cur is None or (r["requested_at"], r["fetch_id"]) > (cur["requested_at"], cur["fetch_id"]):
            out[r["ein"]] = r
    return out


def as_row(ein, rec):
    return tuple(ein if c == "ein" else rec[c] for c in STORE_COLUMNS)


def norm_rows(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 6) if isinstance(v, float) else v for v in r))
    return sorted(out, key=repr)


def ingest_model(lines, profiles, archive, keys=None):
    keys = list(filtered_keys(lines)) if keys is None else keys
    stored = {p["ein"] for p in profiles if p["ein"]}
    latest = latest_by_ein(archive)
    records, outcomes = {}, {}
    for k in keys:
        if k in stored:
            outcomes[k] = "already_stored"
            continue
        r = latest.get(k)
        if r is None or not ok(r):
            outcomes[k] = "fetch_failed"
            continue
        rec = M.record(html_of(r))
        if rec["name"]:
            records[k] = rec
            outcomes[k] = "stored"
        else:
            outcomes[k] = "missing_name"
    store = [tuple(p[c] for c in STORE_COLUMNS) for p in profiles if p["ein"] not in records]
    store += [as_row(k, rec) for k, rec in records.items()]
    return store, outcomes, records


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    return (
        d,
        read_table(spark, d, "key_lists").collect(),
        read_table(spark, d, "profiles").collect(),
        read_table(spark, d, "fetched_pages").collect(),
    )


def test_incremental_ingest(spark, data):
    d, lines, profiles, archive = data
    exp, _, _ = ingest_model(lines, profiles, archive)
    got = [tuple(r[c] for c in STORE_COLUMNS) for r in jobs.incremental_ingest(spark, d).collect()]
    assert norm_rows(got) == norm_rows(exp)


def test_ingest_report(spark, data):
    d, lines, profiles, archive = data
    _, outcomes, _ = ingest_model(lines, profiles, archive)
    got = {r["ein"]: r["outcome"] for r in jobs.ingest_report(spark, d).collect()}
    assert got == outcomes


def test_ingest_dry_run(spark, data):
    d, lines, _, archive = data
    _, _, records = ingest_model(lines, [], archive)
    got = [tuple(r[c] for c in STORE_COLUMNS) for r in jobs.ingest_dry_run(spark, d).collect()]
    assert norm_rows(got) == norm_rows([as_row(k, v) for k, v in records.items()])


def test_pending_and_replay(spark, data):
    d, lines, profiles, archive = data
    stored = {p["ein"] for p in profiles if p["ein"]}
    pending = {k: v for k, v in filtered_keys(lines).items() if k not in stored}
    got = {r["ein"]: (r["first_list_id"], r["first_line_no"]) for r in jobs.pending_keys(spark, d).collect()}
    assert got == pending
    latest = latest_by_ein(archive)
    replay = {r["ein"]: (r["fetch_id"], r["fetched"]) for r in jobs.page_replay(spark, d).collect()}
    assert replay == {k: ((latest[k]["fetch_id"], ok(latest[k])) if k in latest else (None, False)) for k in pending}


def test_rebuild_store_from_archive(spark, data):
    d, _, _, archive = data
    best = {}
    for r in archive:
        if not ok(r):
            continue
        rec = M.record(html_of(r))
        if not rec["name"]:
            continue
        cur = best.get(r["ein"])
        if cur is None or (r["requested_at"], r["fetch_id"]) > cur[0]:
            best[r["ein"]] = ((r["requested_at"], r["fetch_id"]), rec)
    exp = [as_row(k, v[1]) for k, v in best.items()]
    got = [tuple(r[c] for c in STORE_COLUMNS) for r in jobs.rebuild_store_from_archive(spark, d).collect()]
    assert norm_rows(got) == norm_rows(exp)


def test_page_stream_ingest_equals_batch_rule(spark, data):
    d, _, profiles, archive = data
    best = {}
    for r in archive:
        if not ok(r):
            continue
        rec = M.record(html_of(r))
        if rec["name"] and (r["ein"] not in best or (r["requested_at"], r["fetch_id"]) > best[r["ein"]][0]):
            best[r["ein"]] = ((r["requested_at"], r["fetch_id"]), rec)
    exp = [tuple(p[c] for c in STORE_COLUMNS) for p in profiles if p["ein"] not in best]
    exp += [as_row(k, v[1]) for k, v in best.items()]
    got = [tuple(r[c] for c in STORE_COLUMNS) for r in jobs.page_stream_ingest(spark, d).collect()]
    assert norm_rows(got) == norm_rows(exp)


def test_replay_runs_in_order(spark, data):
    d, _, profiles, archive = data
    # Stored rows are never replaced (their keys are skipped), so they stay as they are,
    # repeated keys included; records of new keys are added.
    loose = [tuple(p[c] for c in STORE_COLUMNS) for p in profiles]
    store = {p["ein"]: None for p in profiles if p["ein"]}
    seen = set()
    dedup = []
    for r in archive:
        if r["fetch_id"] not in seen:
            seen.add(r["fetch_id"])
            dedup.append(r)
    for run in sorted({r["run_id"] for r in dedup}):
        rows = [r for r in dedup if r["run_id"] == run]
        keys = {r["ein"] for r in rows} - set(store)
        latest = latest_by_ein([r for r in rows if r["ein"] in keys])
        for k, r in latest.items():
            if ok(r):
                rec = M.record(html_of(r))
                if rec["name"]:
                    store[k] = as_row(k, rec)
    exp = loose + [v for v in store.values() if v is not None]
    got = [tuple(r[c] for c in STORE_COLUMNS) for r in jobs.replay_runs_in_order(spark, d).collect()]
    assert norm_rows(got) == norm_rows(exp)


def test_rerun_adds_nothing(spark, data_root, tmp_path):
    """A second ingest over its own output changes nothing while the archive is unchanged."""

    d = os.path.join(data_root, "sf0.01")
    lists, archive = read_table(spark, d, "key_lists"), read_table(spark, d, "fetched_pages")
    first = IG.incremental_ingest(lists, read_table(spark, d, "profiles"), archive).store
    first.write.parquet(str(tmp_path / "v1"))
    v1 = spark.read.parquet(str(tmp_path / "v1"))
    second = IG.incremental_ingest(lists, v1, archive)
    assert second.records.count() == 0
    assert sorted(map(repr, second.store.collect())) == sorted(map(repr, v1.collect()))
    retried = {r["ein"] for r in second.outcomes.where("outcome <> 'already_stored'").collect()}
    failed_first = {r["ein"] for r in IG.incremental_ingest(lists, read_table(spark, d, "profiles"), archive).outcomes.where("outcome IN ('fetch_failed', 'missing_name')").collect()}
    assert retried == failed_first


def test_records_agree_with_and_without_broadcasts(spark, data_root):
    d = os.path.join(data_root, "odd")
    archive = read_table(spark, d, "fetched_pages")
    ids = archive.where("status = 200").select("fetch_id")
    found = []
    for limit in ("10m", "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        found.append(sorted(map(repr, IG.records_for(archive, ids).collect())))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found[0] == found[1] and found[0]


def test_choosing_requests_reads_no_page_bodies(spark, data_root):
    archive = read_table(spark, os.path.join(data_root, "odd"), "fetched_pages")
    plan = IG.latest_for_keys(archive.select("ein").distinct(), archive)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "content" not in plan


def test_ingest_changes_has_one_row_per_ein(spark, data_root):
    d = os.path.join(data_root, "odd")
    store = read_table(spark, d, "profiles")
    res = IG.incremental_ingest(read_table(spark, d, "key_lists"), store, read_table(spark, d, "fetched_pages"))
    changes = IG.ingest_changes(store, res.store, res.records).collect()
    assert len(changes) == len({r.ein for r in changes})
    written = {r.ein for r in res.records.collect()}
    assert {r.ein for r in changes if r.change == "kept"} == {r.ein for r in changes} - written
