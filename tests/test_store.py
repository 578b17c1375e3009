"""Store writes checked against a plain-Python model and hand-made edge cases.

The hand-made rows below are made up for the tests.
"""

import os
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from orgledger.operators import store as ST
from orgledger.operators.pages import STORE_COLUMNS
from orgledger.plans import jobs
from orgledger.sources.tables import read_table

SCHEMA = "name string, rating double, ein string, categories string, website string, address string, phone string, mission string, review string, nonprofitStatus string"
WSCHEMA = "batch_id bigint, seq bigint, " + SCHEMA


def _row(ein, name=None, rating=None):
    return (name, rating, ein, None, None, None, None, None, None, None)


def abort_model(profiles, writes):
    stored = {r["ein"] for r in profiles if r["ein"] is not None}
    by_batch = defaultdict(list)
    for w in writes:
        by_batch[w["batch_id"]].append(w)
    report = set()
    for b in sorted(by_batch):
        keys = [w["ein"] for w in sorted(by_batch[b], key=lambda w: w["seq"]) if w["ein"] is not None]
        counts = Counter(keys)
        conflicts = {(b, k, "stored" if k in stored else "repeated") for k in counts if k in stored or counts[k] > 1}
        if conflicts:
            report |= conflicts
        else:
            stored |= set(keys)
    return report


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_insert_abort_matches_sequential_model(spark, data_root, which):
    d = os.path.join(data_root, which)
    profiles = read_table(spark, d, "profiles")
    writes = read_table(spark, d, "profile_writes")
    res = ST.insert_abort(profiles, writes)
    got = {(r["batch_id"], r["ein"], r["conflict"]) for r in res.conflicts.collect()}
    assert got == abort_model(profiles.collect(), writes.collect())
    rejected = {b for b, _, _ in got}
    accepted_rows = writes.where(~F.col("batch_id").isin(list(rejected)) if rejected else F.lit(True)).count()
    assert res.store.count() == profiles.count() + accepted_rows


def test_insert_abort_chain_of_batches(spark):
    profiles = spark.createDataFrame([_row("A")], SCHEMA)
    writes = spark.createDataFrame(
        [
            (1, 1, *_row("B")),  # accepted
            (2, 2, *_row("B")),  # B stored by batch 1: rejected
            (3, 3, *_row("C")),  # accepted
            (3, 4, *_row(None)),
            (4, 5, *_row("D")),
            (4, 6, *_row("D")),  # repeated in batch: rejected
            (5, 7, *_row("D")),  # accepted, since batch 4 was rejected
            (6, 8, *_row("A")),  # stored originally
        ],
        WSCHEMA,
    )
    res = ST.insert_abort(profiles, writes)
    got = {(r["batch_id"], r["ein"], r["conflict"]) for r in res.conflicts.collect()}
    assert got == {(2, "B", "stored"), (4, "D", "repeated"), (6, "A", "stored")}
    assert sorted(r[0] for r in res.accepted.collect()) == [1, 3, 5]
    assert res.store.count() == 1 + 1 + 2 + 1


def test_insert_abort_follows_long_chains(spark):
    # Each batch shares a key with the next one, so every second batch is accepted.
    n = 2000
    rows = [(b, 2 * b + i, *_row(f"K{b + i}")) for b in range(n) for i in range(2)]
    # A batch that depends on two open ones, and a chain behind it.
    rows += [(n, 9001, *_row("K500")), (n, 9002, *_row("K900")), (n, 9003, *_row("X")), (n + 1, 9004, *_row("X")), (n + 1, 9005, *_row("Y")), (n + 2, 9006, *_row("Y"))]
    writes = spark.createDataFrame(rows, WSCHEMA)
    profiles = spark.createDataFrame([], SCHEMA)
    start = time.monotonic()
    found = {tuple(r) for r in ST.insert_abort(profiles, writes).conflicts.select("batch_id", "ein", "conflict").collect()}
    assert found == abort_model([], [r.asDict() for r in writes.collect()])
    # One round per batch would take many minutes.
    assert time.monotonic() - start < 120


def test_upsert_replace_whole_row_and_null_keys(spark):
    profiles = spark.createDataFrame([_row("A", "old", 1.0), _row(None, "nullkey"), _row("B", "keep", 2.0)], SCHEMA)
    writes = spark.createDataFrame(
        [(1, 1, *_row("A", "first", 5.0)), (1, 2, *_row("A", None, 7.0)), (2, 3, *_row(None, "n1")), (2, 4, *_row(None, "n2"))],
        WSCHEMA,
    )
    out = {(r["ein"], r["name"], r["rating"]) for r in ST.upsert_replace(profiles, writes).collect()}
    assert out == {("A", None, 7.0), (None, "nullkey", None), ("B", "keep", 2.0), (None, "n1", None), (None, "n2", None)}


def test_insert_ignore_first_write_wins(spark):
    profiles = spark.createDataFrame([_row("A", "stored")], SCHEMA)
    writes = spark.createDataFrame(
        [(2, 5, *_row("B", "later")), (1, 9, *_row("B", "first")), (1, 1, *_row("A", "ignored")), (1, 2, *_row("", "empty key"))],
        WSCHEMA,
    )
    out = {(r["ein"], r["name"]) for r in ST.insert_ignore(profiles, writes).collect()}
    assert out == {("A", "stored"), ("B", "first"), ("", "empty key")}


def test_unknown_column_fails_up_front(spark):
    profiles = spark.createDataFrame([_row("A")], SCHEMA)
    writes = spark.createDataFrame([(1, 1, "A", "x")], "batch_id bigint, seq bigint, ein string, phone_number string")
    with pytest.raises(ValueError):
        ST.upsert_replace(profiles, writes)


def test_delete_absent_and_null_keys(spark):
    profiles = spark.createDataFrame([_row("A"), _row(None), _row("B")], SCHEMA)
    keys = spark.createDataFrame([("A",), (None,), ("Z",), ("A",)], "ein string")
    out = sorted((r["ein"] or "") for r in ST.delete_by_key(profiles, keys).collect())
    assert out == ["", "B"]


def test_standardize_is_idempotent_and_case_insensitive(spark):
    df = spark.createDataFrame([("1", "x", "Arts")], "ein string, ID string, categories string")
    once = ST.standardize(df)
    twice = ST.standardize(once)
    assert once.columns == twice.columns
    assert "id" not in once.columns and "ID" in once.columns
    assert "fundable projects" in once.columns
    r = once.collect()[0]
    assert r["cause"] == "Arts"


def test_create_table_leaves_existing(spark, tmp_path):
    store = ST.TableStore(spark, str(tmp_path / "store"))
    created = ST.create_table(store, "profiles")
    assert created.count() == 0 and created.columns == list(STORE_COLUMNS)
    assert store.key("profiles") == "ein"
    store.write("profiles", spark.createDataFrame([_row("A")], SCHEMA))
    again = ST.create_table(store, "profiles", ["only TEXT"])
    assert again.count() == 1 and again.columns == list(STORE_COLUMNS)


def test_store_versions_and_adopt(spark, data_root, tmp_path):
    d = os.path.join(data_root, "sf0.01")
    store = ST.TableStore(spark, str(tmp_path / "s"))
    store.adopt("profiles", f"{d}/profiles.parquet", key="ein")
    assert store.versions("profiles") == [0]
    v = store.write("profiles", store.read("profiles").limit(3))
    assert v == 1 and store.read("profiles").count() == 3
    assert store.read("profiles", 0).count() == read_table(spark, d, "profiles").count()
    assert store.write("profiles", store.read("profiles", 0), version=1) == 1
    assert store.read("profiles").count() == 3


def test_insert_abort_job_writes_then_reports(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    report = jobs.insert_abort(spark, d)
    assert set(report.columns) == {"batch_id", "ein", "conflict"}


def test_json_document_and_lines(spark, data_root, tmp_path):
    import glob
    import json

    from orgledger.sources.sinks import write_json_document, write_json_lines

    d = os.path.join(data_root, "odd")
    profiles = read_table(spark, d, "profiles")
    empty = profiles.limit(0)
    write_json_document(spark, {"profiles": profiles, "empty": empty}, str(tmp_path / "doc"))
    text = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(str(tmp_path / "doc" / "part-*"))))
    doc = json.loads(text)
    assert doc["empty"] == [] and text.startswith('{\n  "profiles": [\n    {\n      "')
    rows = [r.asDict() for r in profiles.collect()]

    def key(r):
        return json.dumps(r, sort_keys=True)

    assert sorted(map(key, doc["profiles"])) == sorted(map(key, rows))
    write_json_lines(profiles, str(tmp_path / "lines"))
    lines = [json.loads(x) for f in glob.glob(str(tmp_path / "lines" / "part-*")) for x in open(f, encoding="utf-8")]
    assert sorted(map(key, lines)) == sorted(map(key, rows))


def test_incomplete_folder_is_kept_and_written_beside(spark, tmp_path):
    from orgledger.sources.folders import WriteOnceFolders

    root = tmp_path / "t"
    (root / "v1").mkdir(parents=True)
    (root / "v1" / "part-leftover").write_text("partial")  # an interrupted earlier attempt
    folders = WriteOnceFolders(spark, str(root))
    p = folders.write(spark.createDataFrame([(1,)], "x int"), "v1")
    assert ".attempt-" in p and (root / "v1" / "part-leftover").exists()
    assert folders.complete(r"v\d+") == {"v1": p}
    assert folders.write(spark.createDataFrame([(2,)], "x int"), "v1") == p
