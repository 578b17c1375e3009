"""A keyed table in parts, of which a small write renews only those that it touches.

Rows are dealt to a fixed number of parts by a hash of their key.  A version names, for each part, the
folder that holds it; a change writes the parts it touches to a new folder and points to the old ones for
the rest.  Nothing is overwritten, so every version stays readable, and a version counts only once its
list of parts is written.  One writer per table is assumed.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orgledger.sources.folders import WriteOnceFolders

PART = "_part"


class PartedTable:
    """``parts`` counts for a new table only; about a hundred megabytes in each part are a good size."""

    def __init__(self, spark: SparkSession, root: str, key: str = "ein", parts: int = 64):
        self.spark, self.key, self._parts = spark, key, parts
        self._folders = WriteOnceFolders(spark, root)

    def versions(self) -> list[int]:
        names = self._folders.names("_versions")
        return sorted(int(n[1:-5]) for n in names if re.fullmatch(r"v\d+\.json", n))

    def state(self, version: int | None = None) -> dict:
        """``parts`` (part to folder), ``count`` (of parts), ``schema`` and ``notes`` of a version."""
        versions = self.versions()
        if not versions:
            raise KeyError(f"no table in {self._folders.root}")
        return json.loads(self._folders.read_text(f"_versions/v{versions[-1] if version is None else version}.json"))

    def read(self, version: int | None = None) -> DataFrame:
        state = self.state(version)
        return self._read(state, state["parts"])

    def _read(self, state: dict, parts) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        paths = [f"{self._folders.root}/{state['parts'][p]}/{PART}={p}" for p in parts]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def create(self, rows: DataFrame, notes: dict | None = None) -> None:
        """Write ``rows`` as the first version, unless the table exists."""
        if not self.versions():
            empty = {"parts": {}, "count": self._parts, "schema": json.loads(rows.schema.json())}
            self._write(rows, empty, range(self._parts), notes or {})

    def change(self, writes: DataFrame, work: Callable[[DataFrame, DataFrame], DataFrame], notes: dict | None = None) -> list[int]:
        """Write ``work(rows, writes)`` as the next version and return the parts that were renewed.

        ``rows`` are those of the parts that ``writes`` touch by key.  ``work`` may add rows with keys of
        ``writes`` or without a key, and change or drop any that it gets.
        """
        state = self.state()
        keys = writes.where(F.col(self.key).isNotNull())
        touched = sorted(r[0] for r in keys.select(self._part_of_key(state)).distinct().collect())
        # Rows without a key need a part too, but any will do.
        touched = touched or [len(self.versions()) % state["count"]]
        rows = self._read(state, [str(p) for p in touched if str(p) in state["parts"]])
        self._write(work(rows, writes), state, touched, notes or state["notes"])
        return touched

    def _part_of_key(self, state: dict):
        return F.pmod(F.xxhash64(self.key), F.lit(state["count"])).cast("int")

    def _write(self, rows: DataFrame, state: dict, touched, notes: dict) -> None:
        touched = list(touched)
        spread = F.pmod(F.xxhash64(*[f"`{c}`" for c in rows.columns]), F.lit(len(touched)))
        loose = F.get(F.array(*map(F.lit, touched)), spread.cast("int"))
        part = F.when(F.col(self.key).isNotNull(), self._part_of_key(state)).otherwise(loose)
        version = 1 + max(self.versions(), default=0)
        path = self._folders.write(rows.withColumn(PART, part).repartition(PART), f"v{version}", partition_by=[PART])
        folder = path.rsplit("/", 1)[1]
        written = {n.split("=")[1] for n in self._folders.names(folder) if n.startswith(f"{PART}=")}
        parts = {p: f for p, f in state["parts"].items() if int(p) not in touched} | dict.fromkeys(written, folder)
        new = {"parts": parts, "count": state["count"], "schema": json.loads(rows.schema.json()), "notes": notes}
        self._folders.write_text(f"_versions/v{version}.json", json.dumps(new))
