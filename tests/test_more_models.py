"""Remaining jobs without expected-result SQL, checked against plain-Python models."""

import os

import duckdb
import pytest

from orgledger.operators.pages import STORE_COLUMNS
from orgledger.plans import jobs
from orgledger.sources.tables import read_table
from tests import page_model as M
from tests.test_ingest import as_row, ingest_model, norm_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def pages(request, spark, data_root):
    d = os.path.join(data_root, request.param)
    return d, M.successful_pages(read_table(spark, d, "fetched_pages").collect())


def test_jsonld_and_payload_fields(spark, pages):
    d, pg = pages
    ld = {r["fetch_id"]: r.asDict() for r in jobs.jsonld_fields(spark, d).collect()}
    pf = {r["fetch_id"]: r.asDict() for r in jobs.payload_fields(spark, d).collect()}
    assert set(ld) == set(pg) == set(pf)
    for fid, (_, html) in pg.items():
        exp = M.jsonld(html)
        for k in ("name", "url", "nonprofitStatus", "review"):
            assert ld[fid][k] == exp[k], (fid, k)
        texts = M.payload_texts(html)
        for k in ("name", "url", "phone", "mission"):
            assert pf[fid][k] == M.first(texts, lambda t, k=k: M.string_value(t, k))[1], (fid, k)


def test_payload_scripts_and_fragments(spark, pages):
    d, pg = pages
    got_texts = {(r["fetch_id"], r["pos"]): r["text"] for r in jobs.payload_scripts(spark, d).collect()}
    got_frag = {(r["fetch_id"], r["pos"], r["field"]): r["value"] for r in jobs.json_fragment_decode(spark, d).collect()}
    exp_texts, exp_frag = {}, {}
    for fid, (_, html) in pg.items():
        for pos, text in M.payload_texts(html):
            exp_texts[(fid, pos)] = text
            for k in ("name", "url", "phone", "mission"):
                found, v = M.string_value(text, k)
                if found:
                    exp_frag[(fid, pos, k)] = v
    assert got_texts == exp_texts
    assert got_frag == exp_frag


def test_csv_folder_scan_maps(spark, data_root):
    d = os.path.join(data_root, "odd")
    got = {(r["file_name"], r["line_no"]): dict(r["fields"]) for r in jobs.csv_folder_scan(spark, d).collect()}
    con = duckdb.connect()
    files = {
        r[0]: (r[1], r[2])
        for r in con.sql(f"SELECT file_id, file_name, header FROM read_parquet('{d}/extract_files.parquet')").fetchall()
    }
    reg = con.sql(f"SELECT * FROM read_parquet('{d}/registry.parquet')")
    cols = reg.columns
    exp = {}
    for row in reg.fetchall():
        r = dict(zip(cols, row))
        name, header = files[r["file_id"]]
        header = header.lstrip("﻿")
        if not name.endswith(".csv") or "/" in name or header == "":
            continue
        exp[(name, r["line_no"])] = {c: r[c] for c in header.split(",")}
    assert got == exp


def test_ingest_changes(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    lines = read_table(spark, d, "key_lists").collect()
    profiles = read_table(spark, d, "profiles").collect()
    archive = read_table(spark, d, "fetched_pages").collect()
    _, _, records = ingest_model(lines, profiles, archive)
    before = {p["ein"]: tuple(p[c] for c in STORE_COLUMNS) for p in profiles if p["ein"]}
    exp = {}
    for ein in set(before) | set(records):
        if ein not in before:
            exp[ein] = ("added", [])
        elif ein in records:
            new = as_row(ein, records[ein])
            diff = [c for c, a, b in zip(STORE_COLUMNS, before[ein], new) if a != b]
            exp[ein] = ("replaced", diff) if diff else ("rewritten", [])
        else:
            exp[ein] = ("kept", [])
    got = {r["ein"]: (r["change"], list(r["changed_fields"])) for r in jobs.ingest_changes(spark, d).collect()}
    assert got == exp


def test_registry_to_store(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    keys = [
        r[0]
        for r in con.sql(
            f"""SELECT DISTINCT g.EIN FROM read_parquet('{d}/registry.parquet') g
                JOIN read_parquet('{d}/extract_files.parquet') f USING (file_id)
                WHERE suffix(f.file_name, '.csv') AND strpos(f.file_name, '/') = 0 AND f.header <> ''
                  AND list_contains(string_split(regexp_replace(f.header, '^' || chr(65279), ''), ','), 'EIN')
                  AND list_contains(string_split(regexp_replace(f.header, '^' || chr(65279), ''), ','), 'STATE')
                  AND g.STATE IN ('MI', 'GA') AND g.EIN IS NOT NULL AND g.EIN NOT IN ('EIN', '', 'NA', 'N/A', 'n/a', 'NULL', 'null',
                  'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>', '#N/A', '#NA')"""
        ).fetchall()
    ]
    profiles = read_table(spark, d, "profiles").collect()
    archive = read_table(spark, d, "fetched_pages").collect()
    exp, _, _ = ingest_model([], profiles, archive, keys=keys)
    got = [tuple(r[c] for c in STORE_COLUMNS) for r in jobs.registry_to_store(spark, d).collect()]
    assert norm_rows(got) == norm_rows(exp)


def test_json_export_rows_parse_to_rows(spark, data_root):
    import json
    import math

    d = os.path.join(data_root, "odd")
    rows = [r.asDict() for r in read_table(spark, d, "profiles").collect()]
    got = [(r["table_name"], json.loads(r["row_json"])) for r in jobs.json_export(spark, d).collect()]
    assert all(t == "profiles" for t, _ in got)

    def key(o):
        return json.dumps({k: (None if isinstance(v, float) and math.isnan(v) else v) for k, v in o.items()}, sort_keys=True)

    assert sorted(key(o) for _, o in got) == sorted(key(r) for r in rows)
    assert all(set(o) == set(STORE_COLUMNS) for _, o in got)
