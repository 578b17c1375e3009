"""Previous-row lookup: a hot key spread over several tasks gives the same answer as brute force."""

import os
import random

from orgledger.operators.pages import STORE_COLUMNS
from orgledger.operators.sequence import with_previous
from orgledger.plans import jobs
from orgledger.sources.tables import read_table
from tests import page_model as M


def test_hot_key_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [("hot" if i % 3 else f"k{i % 11}", rnd.randint(0, 50), i, f"v{rnd.randint(0, 3)}") for i in range(3000)]
    rows += [(None, 1, 99999, "nullkey"), (None, 2, 99998, "nullkey2")]
    df = spark.createDataFrame(rows, "k string, t int, id int, v string")
    got = {r["id"]: (r["prev"]["id"] if r["prev"] else None) for r in with_previous(df, "k", ["t", "id"], ["id", "v"], partitions=7).collect()}
    exp = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for _, rs in by_key.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        for i, r in enumerate(rs):
            exp[r[2]] = rs[i - 1][2] if i else None
    assert got == exp


def test_profile_changes_over_time_matches_model(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    rows = read_table(spark, d, "fetched_pages").collect()
    pages = {}
    for r in rows:
        if r["status"] == 200 and r["content"]:
            pages[r["fetch_id"]] = (r["ein"], r["requested_at"], M.record(bytes(r["content"]).decode("utf-8", errors="replace")))
    fields = [c for c in STORE_COLUMNS if c != "ein"]
    by_ein = {}
    for fid, (ein, at, rec) in pages.items():
        by_ein.setdefault(ein, []).append((at, fid, rec))
    exp = {}
    for ein, items in by_ein.items():
        items.sort(key=lambda x: (x[0], x[1]))
        for (_, pfid, prec), (_, fid, rec) in zip(items, items[1:]):
            exp[fid] = (ein, pfid, [f for f in fields if rec[f] != prec[f]])
    got = {r["fetch_id"]: (r["ein"], r["prev_fetch_id"], list(r["changed_fields"])) for r in jobs.profile_changes_over_time(spark, d).collect()}
    assert got == exp


def test_top_k_values_with_ties_and_a_hot_group(spark):
    from orgledger.operators.reports import top_k_values

    rnd = random.Random(3)
    rows = [("hot" if i % 4 else f"g{i % 5}", float(rnd.randint(0, 20))) for i in range(2000)] + [("tiny", 1.0)]
    df = spark.createDataFrame(rows, "g string, r double")
    got = {(x["g"], x["r"]): x["rank"] for x in top_k_values(df, "g", "r", 3).collect()}
    exp = {}
    for g in {r[0] for r in rows}:
        vals = [r[1] for r in rows if r[0] == g]
        for v in set(vals):
            rank = 1 + sum(1 for x in vals if x > v)
            if rank <= 3:
                exp[(g, v)] = rank
    assert got == exp
