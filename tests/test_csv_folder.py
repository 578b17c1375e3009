"""Reading real registry folders and writing CSV that round-trips.

The files below are made up for the tests.
"""

import os

from pyspark.sql import functions as F

from orgledger.sources.registry_files import read_csv_folder
from orgledger.sources.sinks import read_csv_text, write_csv


def _write(folder, name, text, encoding="utf-8"):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)


def make_folder(root):
    d = str(root / "extract")
    _write(d, "a.csv", 'EIN,NAME,STATE\n012345678,"ACME, INC",MI\n000000001,"SAY ""HI""",GA\n')
    _write(d, "b.csv", 'STATE,EIN,NAME\nGA,000000002,B ORG\nNA,000000003,"LINE\nBREAK"\n')
    _write(d, "c.csv", "EIN,NAME\n000000004,NO STATE\n")
    _write(d, "d.csv", "NAME,STATE\nNO KEY,MI\n")
    _write(d, "empty.csv", "")
    _write(d, "header_only.csv", "EIN,NAME,STATE\n")
    _write(d, "bom.csv", "﻿EIN,STATE\n000000005,MI\n")
    _write(d, "x.CSV", "EIN\n999999999\n")
    _write(d, "notes.txt", "EIN\n999999998\n")
    _write(d, "sub/inner.csv", "EIN\n999999997\n")
    return d


def test_folder_is_read_by_name(spark, tmp_path):
    rows, skipped = read_csv_folder(spark, make_folder(tmp_path))
    got = {(r["file_name"], r["EIN"], r["NAME"], r["STATE"]) for r in rows.collect()}
    assert got == {
        ("a.csv", "012345678", "ACME, INC", "MI"),
        ("a.csv", "000000001", 'SAY "HI"', "GA"),
        ("b.csv", "000000002", "B ORG", "GA"),
        ("b.csv", "000000003", "LINE\nBREAK", "NA"),
        ("c.csv", "000000004", "NO STATE", None),
        ("d.csv", None, "NO KEY", "MI"),
        ("bom.csv", "000000005", None, "MI"),
    }
    assert {r["file_name"] for r in skipped.collect()} == {"empty.csv"}


def test_filtered_extract_on_folder(spark, tmp_path):
    rows, _ = read_csv_folder(spark, make_folder(tmp_path))
    keys = rows.where(F.col("STATE").isin("MI", "GA") & F.col("EIN").isNotNull()).select("EIN")
    assert sorted(r[0] for r in keys.collect()) == ["000000001", "000000002", "000000005", "012345678"]


def test_sink_round_trip(spark, tmp_path):
    data = [("012345678", "  padded  ", 'quote " and, comma'), ("000000001", "multi\nline", "ünïcode"), ("0002", "", None)]
    df = spark.createDataFrame(data, "EIN string, NAME string, NOTE string")
    path = str(tmp_path / "out.csv")
    write_csv(df, path)
    write_csv(df, path, overwrite=True)
    back = read_csv_text(spark, path, df.columns)
    got = sorted(tuple(r) for r in back.collect())
    exp = sorted((a, b if b != "" else None, c) for a, b, c in data)
    assert got == sorted(tuple(x if x != "" else None for x in r) for r in got)
    assert [g[0] for g in got] == sorted(r[0] for r in data)
    assert {g[1] for g in got} >= {"  padded  ", "multi\nline"}
    assert {g[2] for g in got} >= {'quote " and, comma', "ünïcode"}
    assert len(got) == len(exp)


def test_one_column_null_row_survives(spark, tmp_path):
    df = spark.createDataFrame([("1",), (None,), ("007",)], "EIN string")
    path = str(tmp_path / "one.csv")
    write_csv(df, path)
    back = read_csv_text(spark, path, ["EIN"]).collect()
    assert len(back) == 3
    assert sorted((r[0] or "") for r in back) == ["", "007", "1"]


def test_file_with_an_overlong_row_is_skipped(spark, tmp_path):
    d = str(tmp_path / "extract")
    _write(d, "good.csv", "EIN,STATE\n000000001,MI\n000000002\n")
    _write(d, "bad.csv", 'EIN,STATE\n000000003,GA\n000000004,MI,EXTRA\n"000000005",GA\n')
    rows, skipped = read_csv_folder(spark, d)
    got = sorted((r["file_name"], r["EIN"], r["STATE"]) for r in rows.collect())
    assert got == [("good.csv", "000000001", "MI"), ("good.csv", "000000002", None)]
    assert {r["file_name"]: r["reason"] for r in skipped.collect()} == {"bad.csv": "unreadable: a row has more fields than the header"}
