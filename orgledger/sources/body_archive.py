"""A page archive that stores each page body once, however often it was fetched.

Requests carry the SHA-256 digest of their body and bodies lie apart under it, so repeated crawls grow the
archive only by requests and by pages that changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgledger.session import work_dir
from orgledger.sources.folders import WriteOnceFolders
from orgledger.sources.page_archive import ARCHIVE_SCHEMA, archive_rows

_COLUMNS = [c.split()[0] for c in ARCHIVE_SCHEMA.split(", ")]
REQUEST_SCHEMA = ARCHIVE_SCHEMA.replace("content binary", "sha256 string, bytes bigint")
BODY_SCHEMA = "sha256 string, content binary"


class BodyArchive:
    """Append-only, like `PageArchive`: batches are written once, and so is every ``fetch_id``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._requests = WriteOnceFolders(spark, f"{root.rstrip('/')}/requests")
        self._bodies = WriteOnceFolders(spark, f"{root.rstrip('/')}/bodies")

    def _read(self, folders: WriteOnceFolders, schema: str) -> DataFrame:
        paths = sorted(folders.complete(r"batch=.+").values())
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def requests(self) -> DataFrame:
        """Every request with the digest and size of its body, both null where there was no response."""
        return self._read(self._requests, REQUEST_SCHEMA)

    def bodies(self) -> DataFrame:
        return self._read(self._bodies, BODY_SCHEMA)

    def read(self) -> DataFrame:
        """The archived requests with their bodies, as they were appended."""
        return self.requests().join(self.bodies(), "sha256", "left").select(*_COLUMNS)

    def append(self, results: DataFrame, name: str) -> None:
        """Append the requests of ``results`` whose ``fetch_id`` is new, and the bodies that are new.

        Bodies are chosen by their digests alone; only new ones are shuffled.  They are written first, so a
        restart never leaves a request without its body.
        """
        batch = f"batch={name}"
        if self._requests.complete(batch):
            return
        work_dir(self.spark)
        digest = F.when(F.col("content").isNotNull(), F.sha2("content", 256)).alias("sha256")
        rows = archive_rows(results).select(*_COLUMNS, digest)
        slim = rows.select(*_COLUMNS[:-1], "sha256", F.octet_length("content").cast("bigint").alias("bytes")).dropDuplicates(["fetch_id"])
        fresh = slim.join(self.requests().select("fetch_id"), "fetch_id", "left_anti").checkpoint()
        first = fresh.where("sha256 is not null").groupBy("sha256").agg(F.min("fetch_id").alias("fetch_id"))
        unknown = first.join(self.bodies().select("sha256"), "sha256", "left_anti")
        bodies = rows.join(unknown, ["fetch_id", "sha256"], "left_semi").select("sha256", "content").dropDuplicates(["sha256"])
        self._bodies.write(bodies, batch)
        self._requests.write(fresh, batch)

    def usage(self) -> DataFrame:
        """Per body: its size, the requests and keys it answered, and when it was first and last seen."""
        answered = self.requests().where("sha256 is not null")
        return answered.groupBy("sha256").agg(
            F.first("bytes").alias("bytes"),
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("ein").alias("eins"),
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
        )
