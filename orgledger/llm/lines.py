"""Remove lines that repeat an earlier line, with up to one word changed, added or missing.

Lines are compared by words, without case.  Every line gives the hash of itself and of itself
without each one of its words; lines within the edit bound have such a hash in common, and the
lengths and places of the missing words tell whether they really are.  The earliest line stays.
Short lines are compared whole only, since one word more or less makes them different lines.

Most lines resemble no other.  Two lines within the bound share their first or last half, so a
first pass hashes only halves, and a bit table of fixed size tells the second pass which lines need
their variants at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgledger.llm import screen
from orgledger.llm.columns import set_aside
from orgledger.llm.words import SPACED, Block, as_bytes, blocks, mix, powers
from orgledger.operators.sequence import splittable
from orgledger.session import scratch_path


class Lines:
    """The lines of a block of texts that have at least ``least`` words."""

    def __init__(self, block: Block, least: int):
        breaks = np.flatnonzero(block.data == 10)
        number, start, size = np.unique(np.searchsorted(breaks, block.starts), return_index=True, return_counts=True)
        long = size >= least
        self.start, self.size = start[long], size[long]
        self.stop = self.start + self.size
        self.text = block.rows[self.start]
        self.number = number[long] - np.searchsorted(breaks, block.offsets)[self.text - block.first]
        self.up, self.down = powers(len(block.starts) + 1)
        self.sums = np.zeros(len(block.starts) + 1, dtype=np.uint64)
        np.cumsum(block.hashes() * self.up[: len(block.starts)], out=self.sums[1:])

    def part(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hash of the words from ``start`` to ``stop`` (exclusive)."""
        return (self.sums[stop] - self.sums[start]) * self.down[start]

    def hashes(self) -> np.ndarray:
        return mix(self.part(self.start, self.stop))

    def halves(self) -> np.ndarray:
        """Four hashes a line, of which lines within one edit have one in common.

        Of two such lines, the longer of ``n`` words, the first or the last ``n // 2`` are equal.  A
        line may be the longer one or one word shorter than the other.
        """
        keys = []
        for n in (self.size, self.size + 1):
            for side, (a, b) in enumerate(((self.start, self.start + n // 2), (self.stop - n // 2, self.stop))):
                keys.append(mix(self.part(a, b) + mix((2 * n + side).astype(np.uint64))))
        return np.stack(keys, axis=1)

    def variants(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word of each chosen line: the line, the word's place, the hash of the others."""
        line = np.repeat(np.flatnonzero(chosen), self.size[chosen])
        place = np.arange(len(line)) - np.repeat(np.cumsum(self.size[chosen]) - self.size[chosen], self.size[chosen])
        start, word = self.start[line], self.start[line] + place
        others = self.part(start, word) + self.part(word + 1, self.stop[line]) * self.up[place]
        return line, place, mix(others)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x).view(np.int64))


def line_table(docs: DataFrame, least_words: int) -> DataFrame:
    """``doc_id``, ``number`` (from 0), ``line`` (hash of its words) and ``halves`` of every line with words.

    Lines under ``least_words`` words have no halves.
    """
    names = ["doc_id", "number", "line", "halves"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(as_bytes(batch.column(1)), SPACED):
                lines = Lines(block, 1)
                long = lines.size >= least_words
                cuts = np.cumsum([0, *(4 * long)]).astype(np.int32)
                halves = pa.ListArray.from_arrays(pa.array(cuts), _signed(lines.halves()[long].ravel()))
                rows = batch.column(0).take(pa.array(lines.text))
                yield pa.RecordBatch.from_arrays([rows, pa.array(lines.number), _signed(lines.hashes()), halves], names)

    return docs.mapInArrow(run, "doc_id bigint, number bigint, line bigint, halves array<bigint>")


def line_variants(docs: DataFrame, halves: DataFrame, least_words: int) -> DataFrame:
    """Lines that may resemble another, whole (``place`` -1) and without each word.

    Columns: ``key`` (hash of the words left), ``line``, ``size`` and ``place``.
    """
    table = docs.sparkSession.sparkContext.broadcast(screen.bit_table(halves, "half"))
    names = ["key", "line", "size", "place"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(as_bytes(batch.column(1)), SPACED):
                lines = Lines(block, least_words)
                whole, chosen = lines.hashes(), screen.marked(table.value, lines.halves()).any(axis=1)
                line, place, others = lines.variants(chosen)
                line = np.concatenate([np.flatnonzero(chosen), line])
                place = np.concatenate([np.full(chosen.sum(), -1), place]).astype(np.int32)
                keys = _signed(np.concatenate([whole[chosen], others]))
                columns = [keys, _signed(whole[line]), pa.array(lines.size[line].astype(np.int32)), pa.array(place)]
                yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(run, "key bigint, line bigint, size int, place int")


def repeated_lines(docs: DataFrame, least_words: int = 5) -> DataFrame:
    """Lines of ``docs(doc_id, text)`` that repeat an earlier one, in order of ``doc_id`` and line.

    Columns: ``doc_id``, ``number`` (from 0), ``keep_doc_id``, ``keep_number`` (an earlier line
    within one word's edit) and ``exact``.  A line is repeated even where the earlier one is itself
    repeated, so of a chain of small edits the first stays.  Lines of fewer than ``least_words``
    words repeat only exactly; lines without words, null texts and empty texts never repeat.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    path = scratch_path(spark, "lines")
    line_table(texts, least_words).write.parquet(path)
    lines = spark.read.parquet(path)
    first = lines.groupBy("line").agg(F.min(F.struct("doc_id", "number")).alias("first"), F.count(F.lit(1)).alias("times"))

    def differ(table: DataFrame, key: str) -> DataFrame:
        """Keys that different lines have in common."""
        both = table.groupBy(key).agg(F.min("line").alias("a"), F.max("line").alias("b"))
        return both.where("a != b").select(key)

    halves = differ(lines.select("line", F.explode("halves").alias("half")), "half")
    path = scratch_path(spark, "line-variants")
    line_variants(texts, halves, least_words).write.parquet(path)
    variants = spark.read.parquet(path)
    shared = differ(variants, "key").checkpoint()
    likely = screen.flag(variants, "key", screen.build(shared, "key")).where("__hit").drop("__hit")
    members = likely.distinct().join(shared, "key").join(first.select("line", "first"), "line").checkpoint()

    # Equal lengths: the changed words stand in one place.  Else one line is the other less a word.
    changed = members.where("place >= 0").groupBy("key", "size", "place").agg(F.min("first").alias("near"))
    whole = members.where("place < 0").groupBy("key").agg(F.min("first").alias("near"))
    short = members.where("place >= 0").groupBy("key").agg(F.min("first").alias("near"))
    near = (
        members.join(splittable(changed), ["key", "size", "place"]).select("line", "near")
        .union(members.where("place >= 0").join(splittable(whole), "key").select("line", "near"))
        .union(members.where("place < 0").join(splittable(short), "key").select("line", "near"))
        .groupBy("line")
        .agg(F.min("near").alias("near"))
    )
    # A line that stands once and is near no earlier one repeats nothing.
    kept = first.join(near, "line", "left").where((F.col("times") > 1) | (F.col("near") < F.col("first")))
    kept = splittable(kept.select("line", "first", F.least("first", "near").alias("keep")))
    here = F.struct("doc_id", "number")
    return (
        lines.select("doc_id", "number", "line")
        .join(kept, "line")
        .where(F.col("keep") < here)
        .select(
            "doc_id", "number", F.col("keep.doc_id").alias("keep_doc_id"), F.col("keep.number").alias("keep_number"),
            (F.col("keep") == F.col("first")).alias("exact"),
        )
    )


def without_repeated_lines(docs: DataFrame, least_words: int = 5) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; every row and other column stays.

    A text of repeated lines alone becomes empty.  Only texts that may have such lines are shuffled.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "repeated-lines")
    # A text's list of line numbers is no longer than the text.
    repeated_lines(docs, least_words).groupBy(F.col("doc_id").alias("__id")).agg(
        F.collect_list("number").alias("__numbers")
    ).write.parquet(path)
    numbers = spark.read.parquet(path)

    def shorten(rows: DataFrame) -> DataFrame:
        flagged = screen.flag(rows, "doc_id", screen.build(numbers, "__id").checkpoint())
        changed = flagged.where("__hit").join(numbers, F.col("doc_id") == F.col("__id"), "left")
        stays = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("__numbers", i.cast("bigint")))
        text = F.when(F.col("__id").isNull(), F.col("text")).otherwise(F.array_join(stays, "\n"))
        same = flagged.where("not __hit").select(*rows.columns)
        return changed.withColumn("text", text).select(*rows.columns).union(same)

    return set_aside(docs, ["doc_id", "text"], shorten)
