"""Rank documents for search texts by the words they share, exactly, with trees of balls.

A document is a sparse vector with a coordinate for each search word, the word's share of the score.  A
score is then the sum of a search text's coordinates.  Every task cuts its documents into balls, each
with a centre and a radius: no document in a ball scores more than its centre by more than the radius
times the root of the number of search words.  For each search text the ball with the highest bound is
opened first, until no bound reaches the lowest score kept.  Scores are whole numbers; bounds are rounded
upwards, so rounding never loses a document.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgledger.llm import words
from orgledger.session import scratch_path

_LEAF = 64
#: Coordinates in one tree, which bounds a task's memory.
_PIECE = 1 << 20
_SAFE = 1e-9
_NO_ID = np.iinfo(np.int64).max


@dataclass
class Queries:
    """Search texts: the sorted hashes of their words, and each text's words as places among them."""

    ids: list
    vocabulary: np.ndarray
    terms: np.ndarray
    starts: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.terms[self.starts[i] : self.starts[i + 1]]


def _queries(items: pa.Table) -> Queries:
    rows, hashes = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for block in words.blocks(words.as_bytes(items.column("text").combine_chunks()), words.LETTERS):
        rows.append(block.rows)
        hashes.append(block.hashes())
    vocabulary, terms = np.unique(np.concatenate(hashes), return_inverse=True)
    rows = np.concatenate(rows)
    pairs = np.unique(rows * max(1, len(vocabulary)) + terms)
    rows, terms = np.divmod(pairs, max(1, len(vocabulary)))
    # Texts without words find nothing.
    used, first = np.unique(rows, return_index=True)
    ids = items.column("item_id").to_pylist()
    return Queries([ids[i] for i in used], vocabulary, terms, np.append(first, len(terms)))


def _count_terms(docs: DataFrame, queries: Queries) -> DataFrame:
    """``doc_id``, ``n`` (all words of the text) and the search words in it: ``terms`` and ``times``."""
    known = docs.sparkSession.sparkContext.broadcast(queries.vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = known.value
        for batch in batches:
            sizes, counts, terms, times = [], [], [], []
            for block in words.blocks(words.as_bytes(batch.column(1)), words.LETTERS):
                hashes = block.hashes()
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                hit = vocabulary[at] == hashes
                rows = block.rows - block.first
                pairs, n = np.unique(rows[hit] * len(vocabulary) + at[hit], return_counts=True)
                texts = block.last - block.first
                sizes.append(np.bincount(rows, minlength=texts))
                counts.append(np.bincount(pairs // len(vocabulary), minlength=texts))
                terms.append(pairs % len(vocabulary))
                times.append(n)
            if not sizes:
                continue
            offsets = pa.array(np.concatenate([[0], np.cumsum(np.concatenate(counts))]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x).astype(np.int32))) for x in (terms, times)]
            columns = [batch.column(0), pa.array(np.concatenate(sizes).astype(np.int64)), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "times"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id bigint, n bigint, terms array<int>, times array<int>")


@dataclass
class Documents:
    """Rows of coordinates: the terms and shares of row ``i`` stand from ``starts[i]`` to ``starts[i + 1]``."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    shares: np.ndarray

    def take(self, rows: np.ndarray) -> Documents:
        sizes = self.starts[rows + 1] - self.starts[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return Documents(self.ids[rows], starts, self.terms[at], self.shares[at])

    def dot(self, vector: np.ndarray) -> np.ndarray:
        """The product of every row with a dense vector; no row is empty."""
        return np.add.reduceat(self.shares * vector[self.terms], self.starts[:-1])


@dataclass
class Ball:
    bounds: np.ndarray
    first: int
    last: int
    children: tuple[int, ...] = ()


def _grow(docs: Documents, queries: Queries) -> tuple[Documents, list[Ball]]:
    """The documents in the order of the tree's leaves, and its balls, the root first."""
    order, balls, left = np.arange(len(docs.ids)), [], [(0, len(docs.ids), -1)]
    spread = np.sqrt(np.diff(queries.starts))
    while left:
        first, last, parent = left.pop()
        own = docs.take(order[first:last])
        centre = np.bincount(own.terms, own.shares, len(queries.vocabulary)) / (last - first)
        norms = np.add.reduceat(own.shares.astype(np.float64) ** 2, own.starts[:-1])
        middle = centre @ centre
        away = norms - 2 * own.dot(centre) + middle
        radius = math.sqrt(max(0.0, float(np.max(away + _SAFE * (norms + middle)))))
        reach = np.add.reduceat(centre[queries.terms], queries.starts[:-1]) + spread * radius
        balls.append(Ball(reach * (1 + _SAFE) + 1, first, last))
        if parent >= 0:
            balls[parent].children += (len(balls) - 1,)
        if last - first > _LEAF:
            # Halves along the line from the centre to the farthest document, so equal ones split too.
            far = int(np.argmax(away))
            line = -centre
            line[own.terms[own.starts[far] : own.starts[far + 1]]] += own.shares[own.starts[far] : own.starts[far + 1]]
            half = (first + last) // 2
            order[first:last] = order[first:last][np.argpartition(own.dot(line), half - first)]
            left += [(half, last, len(balls) - 1), (first, half, len(balls) - 1)]
    return docs.take(order), balls


class Best:
    """The highest scores seen for each search text; equal scores stand by ascending id."""

    def __init__(self, queries: Queries, top: int):
        self.queries, self.top = queries, top
        self.scores = [np.empty(0, np.int64) for _ in queries.ids]
        self.ids = [np.empty(0, np.int64) for _ in queries.ids]

    def lowest(self, i: int) -> int:
        """The score that a further document must reach."""
        return int(self.scores[i][-1]) if len(self.scores[i]) == self.top else 1

    def add(self, docs: Documents) -> None:
        docs, balls = _grow(docs, self.queries)
        asked = np.zeros(len(self.queries.vocabulary), np.int64)
        for i in range(len(self.queries.ids)):
            asked[self.queries.of(i)] = 1
            heap = [(-balls[0].bounds[i], 0)]
            while heap and -heap[0][0] >= self.lowest(i):
                ball = balls[heapq.heappop(heap)[1]]
                for child in ball.children:
                    heapq.heappush(heap, (-balls[child].bounds[i], child))
                if not ball.children:
                    a, b = docs.starts[ball.first], docs.starts[ball.last]
                    shares = docs.shares[a:b] * asked[docs.terms[a:b]]
                    self._keep(i, np.add.reduceat(shares, docs.starts[ball.first : ball.last] - a), docs.ids[ball.first : ball.last])
            asked[self.queries.of(i)] = 0

    def _keep(self, i: int, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.lowest(i)
        if good.any():
            scores, ids = np.append(self.scores[i], scores[good]), np.append(self.ids[i], ids[good])
            order = np.lexsort((ids, -scores))[: self.top]
            self.scores[i], self.ids[i] = scores[order], ids[order]


def _search(counted: DataFrame, queries: Queries, weights: np.ndarray, documents: int, length: int, top: int) -> DataFrame:
    """``query`` (its place among the queries), ``item_id``, ``doc_id``, ``score``: the best of every task."""
    shared = counted.sparkSession.sparkContext.broadcast((queries, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best = Best(queries, top)
        for batch in batches:
            ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            starts = batch.column(2).offsets.to_numpy().astype(np.int64)
            terms, times = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
            starts -= starts[0]
            m = 50 + 50 * batch.column(1).to_numpy() * documents // length
            shares = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * np.repeat(m, np.diff(starts))))
            docs = Documents(ids, starts, terms, shares)
            cuts = np.unique(np.searchsorted(starts[1:], np.arange(0, len(terms) + _PIECE, _PIECE), side="right"))
            for a, b in zip(cuts, [*cuts[1:], len(ids)]):
                if a < b:
                    best.add(docs.take(np.arange(a, b)))
        places = np.repeat(np.arange(len(queries.ids)), [len(s) for s in best.scores])
        if len(places):
            ids, scores = np.concatenate(best.ids), np.concatenate(best.scores)
            columns = [
                pa.array(places), pa.array([queries.ids[i] for i in places], pa.int64()),
                pa.array(ids, mask=ids == _NO_ID), pa.array(scores),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["query", "item_id", "doc_id", "score"])

    return counted.where(F.size("terms") > 0).mapInArrow(run, "query bigint, item_id bigint, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50, block_bytes: int = 1 << 25) -> DataFrame:
    """The ``top`` documents of ``docs(doc_id, text)`` for each text of ``items(item_id, text)``.

    Columns: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.  Words are runs of ASCII letters and
    digits and of all other characters beyond ASCII, A to Z in lower case, compared by 64-bit hashes.  A
    document's score sums, over the search words in it, the word's weight (higher for rarer words) times
    its saturated frequency, which counts less in longer documents.  Only scores above 0 count; equal
    ones come by ascending ``doc_id``, null last.

    Search texts are taken in blocks of about ``block_bytes``, one pass over the documents each.  Repeated
    rows of ``items`` count once, of ``docs`` each.  Null texts have no words; without words or documents
    there are no rows.
    """
    spark = docs.sparkSession
    asked = items.select(F.col("item_id").cast("bigint"), F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    found = spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for i in range(blocks):
        queries = _queries(asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).toArrow())
        if not queries.ids:
            continue
        path = scratch_path(spark, "search-words")
        _count_terms(docs, queries).write.parquet(path)
        counted = spark.read.parquet(path)
        documents, length = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if not length:
            continue
        spread = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).toArrow()
        weights = np.zeros(len(queries.vocabulary), np.int64)
        for term, n in zip(spread.column("term").to_pylist(), spread.column("n").to_pylist()):
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
        best = _search(counted, queries, weights, documents, length, top)
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
        ranked = best.withColumn("rank", place).where(F.col("rank") <= top)
        found = found.union(ranked.select("item_id", "rank", "doc_id", "score"))
    return found
