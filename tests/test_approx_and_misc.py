"""Approximate reports within their stated error, and the remaining page jobs against models."""

import os
from collections import defaultdict

import pytest

from orgledger.plans import jobs
from orgledger.sources.tables import read_table
from tests import page_model as M


def _state(s):
    if s is None:
        return None
    t = s.strip().upper()
    return None if t in ("", "NA") else t


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_distinct_within_five_percent(spark, data_dir):
    reg = read_table(spark, data_dir, "registry").select("EIN", "STATE").collect()
    exact, rows = defaultdict(set), defaultdict(int)
    for r in reg:
        rows[_state(r["STATE"])] += 1
        if r["EIN"] is not None:
            exact[_state(r["STATE"])].add(r["EIN"])
    got = {r["state"]: (r["approx_eins"], r["rows"]) for r in jobs.approx_distinct_registry_eins(spark, data_dir).collect()}
    assert set(got) == set(rows)
    for st, (approx, n) in got.items():
        assert n == rows[st]
        e = len(exact[st])
        assert abs(approx - e) <= 0.05 * e, (st, approx, e)


def test_approx_quantiles_within_rank_error(spark, data_dir):
    stored = defaultdict(list)
    for p in read_table(spark, data_dir, "profiles").collect():
        if p["ein"] is not None and p["rating"] is not None:
            stored[p["ein"]].append(p["rating"])
    pairs = {}
    for r in read_table(spark, data_dir, "registry").select("EIN", "STATE").collect():
        if r["EIN"] in stored:
            pairs[(_state(r["STATE"]), r["EIN"])] = max(stored[r["EIN"]])
    by_state = defaultdict(list)
    for (st, _), v in pairs.items():
        by_state[st].append(v)
    got = {r["state"]: r for r in jobs.approx_rating_quantiles(spark, data_dir).collect()}
    assert set(got) == set(by_state)
    for st, vals in by_state.items():
        vals.sort()
        n = len(vals)
        row = got[st]
        assert row["n"] == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, row["p50"]), (0.9, row["p90"])):
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - tol <= q * n <= hi + tol, (st, q, v, lo, hi, n)


def test_heading_name_mismatch_and_single_page(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    rows = read_table(spark, d, "fetched_pages").collect()
    pages = M.successful_pages(rows)
    exp = {}
    for fid, (ein, html) in pages.items():
        ld_name, heading = M.jsonld(html)["name"], M.heading(html)
        a, b = (ld_name or "").strip(), (heading or "").strip()
        if a != b:
            exp[fid] = (ein, ld_name, heading)
    got = {r["fetch_id"]: (r["ein"], r["ld_name"], r["heading"]) for r in jobs.heading_name_mismatch(spark, d).collect()}
    assert got == exp
    first = min(pages)
    rec = M.record(pages[first][1])
    single = jobs.single_page_replay(spark, d).collect()
    pending = jobs.pending_keys(spark, d).count()
    assert len(single) == (pending if rec["name"] else 0)


def test_page_archive_keeps_each_request_once(spark, data_root):
    d = os.path.join(data_root, "odd")
    src = read_table(spark, d, "fetched_pages")
    out = jobs.page_archive(spark, d)
    assert out.count() == src.select("fetch_id").distinct().count()
    assert out.select("fetch_id").distinct().count() == out.count()
