"""Find passages of test items in training texts, exact, edited or paraphrased.

Items and texts are compared by words, without case and punctuation.  Each item's rarer word pairs
are its seeds.  A text that holds a seed gives the passage around it, as wide as a copy of the
longest item can be; passages meet items over equal seeds, and a Smith-Waterman alignment of their
words scores each pair.

No accepted copy lacks a seed.  An alignment of ``m`` equal words and ``e`` edits scores ``m - e``
and keeps at least ``m - e - 1`` of the item's word pairs whole, so an item can do without one pair
less than that, and does without its most common ones.

Tasks recognise seeds by a bit table of fixed size and send only the passages they find; a text is
never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgledger.llm import screen
from orgledger.llm.words import LETTERS, as_bytes, blocks, grams
from orgledger.session import scratch_path, work_dir

#: Words in a seed; a pair is the longest sequence that every accepted copy keeps.
PAIR = 2


def item_pairs(items: DataFrame, shortest: int) -> DataFrame:
    """Distinct hashed word pairs of ``items(item_id, text)`` with at least ``shortest`` words.

    Columns: ``item_id``, ``gram``, ``times`` (its places in the item) and ``words`` (the item's length).
    """
    names = ["item_id", "gram", "times", "words"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for block in blocks(as_bytes(batch.column(1)), LETTERS):
                sizes = np.bincount(block.rows - block.first, minlength=block.last - block.first)
                found, at = grams(block.hashes(), block.rows, PAIR)
                (rows, found), times = np.unique(np.stack([block.rows[at].astype(np.uint64), found]), axis=1, return_counts=True)
                rows = rows.astype(np.int64)
                words = sizes[rows - block.first]
                long = words >= shortest
                columns = [ids.take(pa.array(rows[long])), pa.array(found[long].view(np.int64)), pa.array(times[long]), pa.array(words[long])]
                yield pa.RecordBatch.from_arrays(columns, names)

    plain = items.select(F.col("item_id").cast("bigint"), F.lower(F.col("text").cast("string")))
    pairs = plain.mapInArrow(run, "item_id bigint, gram bigint, times bigint, words bigint")
    # Rows that share an id are one item, as long as the shortest of them.
    shared = pairs.groupBy("item_id", "gram").agg(F.sum("times").alias("times"), F.max("words").alias("longest"), F.min("words").alias("words"))
    return shared.withColumn("words", F.min("words").over(Window.partitionBy("item_id")))


def gram_texts(docs: DataFrame, wanted: DataFrame, n: int) -> DataFrame:
    """In how many texts each ``wanted`` gram stands: ``gram``, ``texts``; other grams may appear too."""
    table = docs.sparkSession.sparkContext.broadcast(screen.bit_table(wanted, "gram"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = []
            for block in blocks(as_bytes(batch.column(0)), LETTERS):
                found, at = grams(block.hashes(), block.rows, n)
                hit = screen.marked(table.value, found)
                seen.append(np.unique(np.stack([block.rows[at[hit]].astype(np.uint64), found[hit]]), axis=1)[1])
            words, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *seen]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["gram", "texts"])

    counts = docs.select(F.lower(F.col("text").cast("string"))).mapInArrow(run, "gram bigint, texts bigint")
    return counts.groupBy("gram").agg(F.sum("texts").alias("texts"))


def passages(docs: DataFrame, seeds: DataFrame, n: int, reach: int) -> DataFrame:
    """Stretches of texts around seeds: ``doc_id``, ``at`` (first word), ``passage``, ``grams``.

    A stretch reaches ``reach`` words to either side of its seeds; stretches that meet are one.
    """
    table = docs.sparkSession.sparkContext.broadcast(screen.bit_table(seeds, "gram"))
    names = ["doc_id", "at", "passage", "grams"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, out = batch.column(0), ([], [], [], [])
            for block in blocks(as_bytes(batch.column(1)), LETTERS):
                found, at = grams(block.hashes(), block.rows, n)
                hit = screen.marked(table.value, found)
                found, at = found[hit], at[hit]
                if not len(at):
                    continue
                rows = block.rows[at]
                apart = np.flatnonzero((np.diff(at) > 2 * reach + n) | (np.diff(rows) > 0)) + 1
                edges = np.searchsorted(block.rows, np.arange(block.first, block.last + 1))
                for a, b in zip([0, *apart], [*apart, len(at)]):
                    own = rows[a] - block.first
                    low = max(at[a] - reach, edges[own])
                    high = min(at[b - 1] + n + reach, edges[own + 1])
                    out[0].append(rows[a])
                    out[1].append(low - edges[own])
                    out[2].append(block.data[block.starts[low] : block.ends[high - 1]].tobytes().decode("utf-8", "replace"))
                    out[3].append(np.unique(found[a:b]).view(np.int64))
            columns = [ids.take(pa.array(out[0], pa.int64())), pa.array(out[1], pa.int64()), pa.array(out[2], pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(out[3], pa.list_(pa.int64()))], names)

    plain = docs.select(F.col("doc_id").cast("bigint"), F.lower(F.col("text").cast("string")))
    return plain.mapInArrow(run, "doc_id bigint, at bigint, passage string, grams array<bigint>")


def alignment(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local alignment of two word sequences, as a share of the item's length.

    A pair of equal words scores 1; a replaced, missing or added word costs 1.
    """
    if not len(item) or not len(passage):
        return 0.0
    steps = np.arange(len(passage) + 1)
    above, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        row = np.maximum(above - 1, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, 1, -1))
        # A run of added words costs its length: the best start to the left decides.
        above = np.maximum.accumulate(row + steps) - steps
        best = max(best, above.max())
    return float(best / len(item))


def choose_seeds(counted: DataFrame, least: float) -> DataFrame:
    """The rarest pairs of each item, enough for any copy that scores ``least``: ``gram``, ``item_id``.

    ``counted`` has the columns of ``item_pairs`` and ``texts``, the number of texts with the pair.
    """
    # An item's pairs are no more than its words.
    common_first = Window.partitionBy("item_id").orderBy(F.desc("texts"), "gram").rowsBetween(Window.unboundedPreceding, 0)
    spare = F.ceil(F.col("words") * least - 1e-9) - 2
    return counted.withColumn("so_far", F.sum("times").over(common_first)).where(F.col("so_far") > spare).select("gram", "item_id")


def contaminated(docs: DataFrame, items: DataFrame, shortest: int = 3, least: float = 0.5) -> DataFrame:
    """Pairs of ``docs(doc_id, text)`` and ``items(item_id, text)`` that share a passage.

    Columns: ``doc_id``, ``item_id``, ``score`` (aligned share of the item, ``least`` to 1) and
    ``at`` (the passage's first word in the text, counted without punctuation).  Equal items and
    copies of texts each give their own rows.  Null and empty texts and items with fewer than
    ``shortest`` words match nothing, nor does a copy without two of the item's words in sequence.
    """
    spark = docs.sparkSession
    work_dir(spark)
    items = items.where("item_id is not null and text is not null").select("item_id", F.lower(F.col("text").cast("string")).alias("item"))
    known = item_pairs(items.withColumnRenamed("item", "text"), shortest).checkpoint()
    counts = gram_texts(docs, known, PAIR)
    counted = known.join(counts, "gram", "left").withColumn("texts", F.coalesce("texts", F.lit(0)))
    seeds = choose_seeds(counted, least).checkpoint()

    # Words added to a copy cost as much as they widen it.
    reach = math.ceil((known.agg(F.max("longest")).first()[0] or 0) * (2 - least))
    path = scratch_path(spark, "passages")
    passages(docs, seeds, PAIR, reach).write.parquet(path)
    found = spark.read.parquet(path)
    pairs = found.select("doc_id", "at", F.explode("grams").alias("gram")).join(seeds, "gram")
    pairs = pairs.select("doc_id", "at", "item_id").distinct()
    texts = pairs.join(found.select("doc_id", "at", "passage"), ["doc_id", "at"]).join(items, "item_id")

    @F.arrow_udf("double")
    def aligned(left: pa.Array, right: pa.Array) -> pa.Array:
        scores = []
        for pair in zip(as_bytes(left), as_bytes(right)):
            item, passage = (next(iter(blocks([text], LETTERS))).hashes() for text in pair)
            scores.append(alignment(item, passage))
        return pa.array(scores, pa.float64())

    scored = texts.select("doc_id", "item_id", "at", aligned("item", "passage").alias("score")).where(F.col("score") >= least)
    best = F.max(F.struct("score", (-F.col("at")).alias("at"))).alias("best")
    return scored.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.score", (-F.col("best.at")).alias("at"))
