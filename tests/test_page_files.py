"""Saved page files become stored profiles; a damaged file affects only its own key."""

from orgledger.operators.store import TableStore
from orgledger.plans.workflows import ingest_page_files

#: Made up for the test.
PAGE = '<script type="application/ld+json">{{"name":"{}"}}</script>'


def test_page_files_become_profiles(spark, tmp_path):
    folder = tmp_path / "pages"
    folder.mkdir()
    names = {"012345678": "First", "000000001": "Stored before", "000000002": "", "000000003": "Damaged"}
    for ein, name in names.items():
        (folder / f"{ein}_html.txt").write_text(PAGE.format(name))
    (folder / "000000004_html.txt").write_text("")
    (folder / "notes.txt").write_text(PAGE.format("No page file"))
    # A checksum file that disagrees with its page makes the page unreadable.
    (folder / ".000000003_html.txt.crc").write_bytes(b"crc\x00\x00\x00\x02\x00\x00\x00\x00\x01")

    store = TableStore(spark, str(tmp_path / "store"))
    columns = "name string, rating double, ein string, categories string, website string, address string, phone string"
    old = spark.createDataFrame([("Old", 1.0, "000000001", *[None] * 7)], columns + ", mission string, review string, nonprofitStatus string")
    store.write("profiles", old)
    outcomes = {r.ein: r.outcome for r in ingest_page_files(spark, str(folder), store).collect()}
    assert outcomes == {
        "012345678": "stored", "000000001": "already_stored", "000000002": "missing_name",
        "000000003": "unreadable",
    }
    assert {(r.ein, r.name) for r in store.read("profiles").collect()} == {("000000001", "Old"), ("012345678", "First")}
