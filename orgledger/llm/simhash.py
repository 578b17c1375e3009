"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint has a bit set when more than half the hashes of the text's word shingles have it set.
Two fingerprints at most ``bits`` apart, cut into ``bits // 2 + 1`` segments, have a segment that
differs in one bit at most.  So each distinct fingerprint is indexed under every segment with one
bit left open, and fingerprints that share such a key are compared in full.

Keys that more than two fingerprints share, as in a large group of near copies, are not compared
pair by pair: their members are linked through the values one bit away from them.  Two fingerprints
are at most two bits apart exactly when they have such a value in common, and at most 65
fingerprints can share one, so no link is lost and no group is large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgledger.operators.components import connected_components
from orgledger.llm.words import LOWER
from orgledger.session import scratch_path

SEED = 42
_BLOCK = 1 << 16


def fingerprint(text: bytes, words: int) -> int:
    """The signed 64-bit fingerprint of one text; 0 for a text without words."""
    tokens = text.translate(LOWER).split()
    if not tokens:
        return 0
    joined, ends = b" ".join(tokens), np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[min(words, len(tokens)) - 1 :].tolist()
    counts = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(stops), _BLOCK):
        some = zip(starts[i : i + _BLOCK], stops[i : i + _BLOCK])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in some], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(stops), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """``docs(doc_id, text)`` to ``(doc_id, fingerprint bigint)``; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            found = [fingerprint(t.as_py() or b"", words) for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, fingerprint bigint"
    )


def _one_bit_open(column: F.Column, bits: int) -> F.Column:
    """Array of keys: every segment of a fingerprint, named, with each of its bits left open."""
    count = bits // 2 + 1
    edges = [64 * i // count for i in range(count + 1)]
    keys = []
    for low, high in zip(edges, edges[1:]):
        mask = ((1 << high) - 1) ^ ((1 << low) - 1)
        for bit in range(low, high):
            kept = mask ^ (1 << bit)
            signed = kept - (1 << 64) if kept >> 63 else kept
            keys.append(F.struct(F.lit(bit).cast("tinyint").alias("bit"), column.bitwiseAND(F.lit(signed)).alias("rest")))
    return F.array(*keys)


def _around(column: F.Column) -> F.Column:
    """Array of a fingerprint and the 64 values one bit away from it."""
    flips = [1 << i if i < 63 else -(1 << 63) for i in range(64)]
    return F.array(column, *(column.bitwiseXOR(F.lit(f)) for f in flips))


def near_links(prints: DataFrame, bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct values of ``prints(fingerprint)`` at most ``bits`` apart.

    Every two such values are linked directly or, in crowded regions, through a common neighbour.
    """
    if not 1 <= bits <= 2:
        raise ValueError("bits must be 1 or 2")
    # Each value becomes 64 rows, so values are dealt to all tasks first, few to each.  Dealing by
    # fingerprint would be left out where the values are already grouped by it, in few tasks.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = prints.repartition(parts)
    keyed = spread.select("fingerprint", F.explode(_one_bit_open(F.col("fingerprint"), bits)).alias("key")).select(
        "fingerprint", "key.bit", "key.rest"
    )
    shared = (
        keyed.groupBy("bit", "rest")
        .agg(F.count(F.lit(1)).alias("n"), F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
        .where("n > 1")
        .checkpoint()
    )
    pairs = shared.where("n = 2").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= bits).select("a", "b")
    if bits == 1:
        return pairs.distinct()
    crowded = keyed.join(shared.where("n > 2").select("bit", "rest"), ["bit", "rest"]).select("fingerprint").distinct()
    crowded = crowded.repartition(parts)
    # At most 65 values lie within one bit of another, which bounds every list.
    around = (
        crowded.select("fingerprint", F.explode(_around(F.col("fingerprint"))).alias("near"))
        .groupBy("near")
        .agg(F.collect_list("fingerprint").alias("all"))
        .where(F.size("all") > 1)
    )
    stars = around.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a < b")
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, words: int = 3, bits: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at most ``bits`` differing
    bits, the document's own included.  Texts without words have fingerprint zero and link like any
    other; exact copies share a fingerprint.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "fingerprints")
    fingerprints(docs, words).write.parquet(path)
    prints = spark.read.parquet(path)
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(near_links(distinct.select("fingerprint"), bits))
    named = distinct.join(groups, distinct.fingerprint == groups.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = named.join(least, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
