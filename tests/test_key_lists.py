"""Key-list parsing, filtering and validation on hand-made lines.

The lines and keys below are made up for the tests.
"""

from orgledger.operators import ingest as IG
from orgledger.sources import key_lists as KL

LINES = [
    (1, 1, "﻿EIN"),
    (1, 2, "012345678"),
    (1, 3, ""),
    (1, 4, "EIN"),
    (1, 5, "012345678,MI"),
    (1, 6, ' 012345678'),
    (1, 7, '"000000001"'),
    (1, 8, '"a, ""b"""'),
    (2, 1, "EIN"),
    (2, 2, "000000001"),
    (2, 3, "   "),
    (2, 4, "12345"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "list_id bigint, line_no bigint, text string")


def test_scan_joins_fields(spark):
    got = {(r["list_id"], r["line_no"]): r["key"] for r in KL.key_list_scan(_lines(spark)).collect()}
    assert got[(1, 1)] == "﻿EIN"
    assert got[(1, 3)] == ""
    assert got[(1, 5)] == "012345678, MI"
    assert got[(1, 6)] == " 012345678"
    assert got[(1, 7)] == "000000001"
    assert got[(1, 8)] == 'a, "b"'


def test_header_filter(spark):
    got = [(r["list_id"], r["line_no"]) for r in KL.header_key_filter(KL.key_list_scan(_lines(spark))).orderBy("list_id", "line_no").collect()]
    assert got == [(1, 2), (1, 5), (1, 6), (1, 7), (1, 8), (2, 2), (2, 4)]


def test_validation(spark):
    got = {(r["list_id"], r["line_no"]): r["status"] for r in KL.key_list_validation(_lines(spark)).collect()}
    assert got == {
        (1, 1): "header", (1, 2): "valid", (1, 3): "blank", (1, 4): "header", (1, 5): "malformed",
        (1, 6): "malformed", (1, 7): "valid", (1, 8): "malformed", (2, 1): "header", (2, 2): "repeated",
        (2, 3): "blank", (2, 4): "malformed",
    }


def test_pending_and_urls(spark):
    store = spark.createDataFrame([("012345678",), ("",), (None,)], "ein string")
    pending = IG.pending_keys(_lines(spark), store)
    got = {r["ein"]: (r["first_list_id"], r["first_line_no"]) for r in pending.collect()}
    assert "012345678" not in got and got["000000001"] == (1, 7)
    urls = {r["ein"]: r["url"] for r in IG.page_url(pending, "https://base.example").collect()}
    assert urls["000000001"] == "https://base.example/ein/000000001"


def test_read_key_list_files(spark, tmp_path):
    a = tmp_path / "a.csv"
    a.write_text("﻿EIN\r\n012345678\r\n\r\nEIN\r\n000000001,MI\r\n", encoding="utf-8")
    b = tmp_path / "b.csv"
    b.write_text("EIN\n" + "".join(f"{i:09d}\n" for i in range(5000)), encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = KL.read_key_list_files(spark, [str(a), str(tmp_path / "missing.csv"), str(b)])
        got = {(r["list_id"], r["line_no"]): r["text"] for r in lines.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got[(0, 1)].lstrip("﻿") == "EIN" and got[(0, 2)] == "012345678" and got[(0, 3)] == "" and got[(0, 5)] == "000000001,MI"
    assert len([k for k in got if k[0] == 0]) == 5
    assert all(got[(2, i + 2)] == f"{i:09d}" for i in range(5000)) and got[(2, 1)] == "EIN"
    assert not any(k[0] == 1 for k in got)
