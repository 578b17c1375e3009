"""Folder, fetch-and-ingest and store workflows end to end.

Registry files and profile pages below are made up for the tests.
"""

import glob
import json
from orgledger.plans import workflows as W
from tests.test_csv_folder import make_folder


def test_folder_workflows(spark, tmp_path):
    folder = make_folder(tmp_path)
    combined = W.combine_csv_folder(spark, folder, str(tmp_path / "out" / "combined_output.csv"))
    assert combined.count() == 7 and set(combined.columns) == {"EIN", "NAME", "STATE"}
    assert combined.where("STATE IS NULL").count() == 2  # the NA row and the file without STATE
    keys, skipped = W.extract_column_from_folder(
        spark, folder, "EIN", str(tmp_path / "out" / "combined_EIN_filtered_by_STATE.csv"), "STATE", ["MI", "GA"]
    )
    assert sorted(r[0] for r in keys.collect()) == ["000000001", "000000002", "000000005", "012345678"]
    reasons = {r["file_name"]: r["reason"] for r in skipped.collect()}
    assert reasons["c.csv"].startswith("lacks") and reasons["d.csv"].startswith("lacks") and "empty.csv" in reasons
    none, _ = W.extract_column_from_folder(spark, folder, "EIN", str(tmp_path / "out" / "none.csv"), "STATE", ["ZZ"])
    assert none.count() == 0 and glob.glob(str(tmp_path / "out" / "none.csv" / "part-*"))
    types = {(r["file_name"], r["column_name"]): r["data_type"] for r in W.typed_scan_folder(spark, folder).collect()}
    assert types[("a.csv", "EIN")] == "string" and types[("a.csv", "NAME")] == "string"
    try:
        W.combine_csv_folder(spark, folder, folder + "/inside.csv")
        raise AssertionError("output inside the input folder must be refused")
    except ValueError:
        pass


def _page(name, phone):
    payload = json.dumps({"orgDetails": {"name": name, "phone": phone, "causes": [{"name": "Arts"}]}})
    payload = payload.replace("\\", "\\\\").replace('"', '\\"')
    return (
        f'<html><head><script type="application/ld+json">{{"name": "{name}"}}</script></head>'
        f'<body><script>self.__next_f.push([1,"{payload}"])</script></body></html>'
    ).encode()
