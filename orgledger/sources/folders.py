"""Write-once folders: the storage pattern of the store, the archive and the streaming sinks.

Each write goes to a folder that did not exist before; a folder counts only once Spark's
``_SUCCESS`` marker is in it.  A folder left incomplete by a failed attempt is never deleted or
overwritten: the next attempt writes beside it under ``<name>.attempt-<token>``, and readers
take the complete folder of each name.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


class WriteOnceFolders:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, rel: str):
        return self._Path(f"{self.root}/{rel}" if rel else self.root)

    def exists(self, rel: str) -> bool:
        return self._fs.exists(self.path(rel))

    def _done(self, folder: str) -> bool:
        return self._fs.exists(self._Path(self.path(folder), "_SUCCESS"))

    def complete(self, pattern: str) -> dict[str, str]:
        """``name -> folder path`` of complete folders whose name fully matches ``pattern``."""
        out: dict[str, str] = {}
        if not self._fs.exists(self.path("")):
            return out
        for st in self._fs.listStatus(self.path("")):
            folder = st.getPath().getName()
            name = folder.split(".attempt-", 1)[0]
            if st.isDirectory() and re.fullmatch(pattern, name) and self._done(folder):
                out.setdefault(name, f"{self.root}/{folder}")
        return out

    def names(self, folder: str) -> list[str]:
        """The names of what lies in a folder; none if it does not exist."""
        return [s.getPath().getName() for s in self._fs.listStatus(self.path(folder))] if self.exists(folder) else []

    def write(self, df: DataFrame, name: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as folder ``name`` unless a complete one exists; return its path."""
        done = self.complete(re.escape(name))
        if name in done:
            return done[name]
        folder = name if not self.exists(name) else f"{name}.attempt-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").format(fmt).partitionBy(*partition_by).save(f"{self.root}/{folder}")
        return f"{self.root}/{folder}"

    def write_text(self, rel: str, text: str) -> None:
        """Write a small metadata file (replaced in place; it is this store's own file)."""
        out = self._fs.create(self.path(rel), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def read_text(self, rel: str) -> str | None:
        p = self.path(rel)
        if not self._fs.exists(p):
            return None
        stream = self._fs.open(p)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return text
