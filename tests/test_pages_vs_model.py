"""Page extraction on the archived pages, checked against the plain-Python model."""

import os

import pytest

from orgledger.operators import pages as PG
from orgledger.sources.tables import read_table
from tests import page_model as M


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    return v


@pytest.fixture(scope="module", params=os.environ.get("PAGE_MODEL_SETS", "sf0.01,odd").split(","))
def archive(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    df = read_table(spark, d, "fetched_pages")
    pages = M.successful_pages(df.collect())
    return df, pages


def test_profile_extract_matches_model(archive):
    df, pages = archive
    got = {r["fetch_id"]: r.asDict() for r in PG.profile_extract(df).collect()}
    assert set(got) == set(pages)
    for fid, (ein, html) in pages.items():
        exp = M.record(html)
        exp["ein"] = ein
        row = got[fid]
        for k, v in exp.items():
            assert _norm(row[k]) == _norm(v), (fid, k, row[k], v)


def test_script_blocks_match_parser(archive):
    df, pages = archive
    got = {}
    for r in PG.script_blocks(df).collect():
        got.setdefault(r["fetch_id"], {})[r["pos"]] = (r["type"], r["body"])
    for fid, (_, html) in pages.items():
        exp = dict(enumerate(M.scripts(html)))
        assert got.get(fid, {}) == exp, fid


def test_heading_matches_parser(archive):
    df, pages = archive
    got = {r["fetch_id"]: r["heading"] for r in PG.heading_text(df).collect()}
    for fid, (_, html) in pages.items():
        assert got[fid] == M.heading(html), fid


def test_first_match_positions(archive):
    df, pages = archive
    got = {}
    for r in PG.first_match_per_field(df).collect():
        got.setdefault(r["fetch_id"], {})[r["field"]] = r["pos"]
    for fid, (_, html) in pages.items():
        assert got.get(fid, {}) == M.first_positions(html), fid


def test_rejected_pages_reasons(archive):
    df, pages = archive
    got = {r["fetch_id"]: r["reason"] for r in PG.rejected_pages(df).collect()}
    exp = {}
    for fid, (_, html) in pages.items():
        ld = M.jsonld(html)
        if not ld["name"]:
            exp[fid] = "no_jsonld" if not ld["has_block"] else ("invalid_jsonld" if not ld["valid"] else "missing_name")
    assert got == exp


def test_gate_splits_on_name(archive):
    df, _ = archive
    records = PG.profile_extract(df)
    passing, rejects = PG.required_field_gate(records)
    assert passing.count() + rejects.count() == records.count()
    assert passing.where("name IS NULL OR name = ''").count() == 0
