"""The latest page record of every key, kept up to date from new archive parts alone.

An ingest that looks for each key's latest page in the whole archive reads more with every crawl.  This
table holds, per key, its latest request and the record of that page.  After a crawl only the new parts are
read, and only the parts of the table with keys from them are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgledger.operators.ingest import latest_requests, records_for
from orgledger.operators.pages import RECORD_FIELDS
from orgledger.session import work_dir
from orgledger.sources.page_archive import PageArchive
from orgledger.sources.parted_table import PartedTable


class LatestRecords:
    """``ein, requested_at, fetch_id, fetched`` and the record fields, one row per key ever requested."""

    def __init__(self, archive: PageArchive, parts: int = 64):
        self.archive = archive
        self.table = PartedTable(archive.spark, f"{archive.root}/_latest", parts=parts)

    def update(self) -> list[str]:
        """Take in the archive's new batches and return their names."""
        seen = self.table.state()["notes"]["batches"] if self.table.versions() else []
        new = sorted(set(self.archive.batches()) - set(seen))
        if not new:
            return new
        work_dir(self.archive.spark)
        pages, notes = self.archive.read(new), {"batches": [*seen, *new]}
        found = self._records(pages).checkpoint()
        if seen:
            self.table.change(found, _newest, notes)
        else:
            self.table.create(found, notes)
        return new

    @staticmethod
    def _records(pages: DataFrame) -> DataFrame:
        latest = latest_requests(pages, "requested_at").checkpoint()
        records = records_for(pages, latest.where("status = 200")).drop("ein").withColumn("fetched", F.lit(True))
        return latest.join(records, "fetch_id", "left").select(
            "ein", "requested_at", "fetch_id", F.coalesce("fetched", F.lit(False)).alias("fetched"), *RECORD_FIELDS
        )

    def replay(self, keys: DataFrame) -> DataFrame:
        """``ein, fetched`` and the record fields for each key, as if its latest page had just been read."""
        known = self.table.read().drop("requested_at", "fetch_id")
        return keys.select("ein").join(known, "ein", "left").withColumn("fetched", F.coalesce("fetched", F.lit(False)))


def _newest(stored: DataFrame, found: DataFrame) -> DataFrame:
    """The row of the latest request per key; a batch that was written late changes nothing newer."""
    rest = [c for c in stored.columns if c != "ein"]
    best = stored.unionByName(found).groupBy("ein").agg(F.max(F.struct(*rest)).alias("r"))
    return best.select("ein", *[F.col(f"r.{c}").alias(c) for c in rest])
