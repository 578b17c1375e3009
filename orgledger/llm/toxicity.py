"""Score texts by their nearest labelled examples.

Examples and texts are TF-IDF vectors over the words that labelled texts use unevenly.  The nearest
examples by exact cosine vote, weighted by closeness, and are returned as evidence.  Examples sit in
an inverted index in blocks of neighbouring numbers; each word knows its largest weight per block,
which bounds every cosine of a block, so blocks that cannot reach the nearest ones found are skipped.

Only the examples are bounded, by ``max_examples``; every text is scored whole where it is read, and
no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgledger.llm.words import LETTERS, as_bytes, blocks
from orgledger.session import work_dir

BLOCK = 64


@dataclass
class Index:
    """Examples by word: word hashes with their weights, and postings by word and block."""

    terms: np.ndarray  # sorted word hashes
    idf: np.ndarray
    offsets: np.ndarray  # postings of word t in block b start at [t, b]
    most: np.ndarray  # largest weight of word t in block b
    example: np.ndarray
    weight: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    prior: float

    def vector(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words of a text and their unit-length weights, from a count for each known word."""
        at = np.flatnonzero(counts)
        weights = (1 + np.log(counts[at])) * self.idf[at]
        return at, weights / max(np.sqrt((weights**2).sum()), 1e-12)

    def _cosines(self, at: np.ndarray, weights: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Examples in the chosen blocks that share a word, and their cosines."""
        starts = self.offsets[np.ix_(at, chosen)].ravel()
        sizes = self.offsets[np.ix_(at, chosen + 1)].ravel() - starts
        total = np.cumsum(sizes)
        if not len(total) or not total[-1]:
            return np.empty(0, dtype=np.int64), np.empty(0)
        places = np.arange(total[-1]) + np.repeat(starts - (total - sizes), sizes)
        parts = self.weight[places] * np.repeat(np.repeat(weights, len(chosen)), sizes)
        sums = np.bincount(self.example[places], parts)
        found = np.flatnonzero(sums)
        return found, sums[found]

    def nearest(self, at: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the largest cosines; ties go to the earlier example."""
        bounds = weights @ self.most[at]
        order = np.argsort(-bounds, kind="stable")
        first = order[: max(1, k // 4)]
        found, cosines = self._cosines(at, weights, np.sort(first))
        least = np.partition(cosines, -k)[-k] if len(cosines) >= k else 0.0
        rest = order[len(first) :]
        rest = rest[bounds[rest] >= max(least - 1e-9, 1e-12)]
        if len(rest):
            more, others = self._cosines(at, weights, np.sort(rest))
            found, cosines = np.concatenate([found, more]), np.concatenate([cosines, others])
        best = np.lexsort((found, -cosines))[:k]
        return found[best], cosines[best]


def word_counts(texts: list[bytes | None], terms: np.ndarray) -> Iterator[np.ndarray]:
    """For each text, how often it has each of the sorted word hashes."""
    for block in blocks(texts, LETTERS):
        hashes = block.hashes()
        at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        known = terms[at] == hashes
        at = at[known]
        for part in block.per_text(block.rows[known]):
            yield np.bincount(at[part], minlength=len(terms))


def choose_words(examples: DataFrame, most: int, least_texts: int = 5, least_z: float = 3.0) -> list:
    """Words that labelled texts use unevenly: hash and number of texts, the most uneven ``most``.

    A word counts once per text.  Its texts with label 1 must be ``least_z`` standard errors away
    from what the overall share of label 1 lets expect.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for block in blocks(as_bytes(batch.column(0)), LETTERS):
                hashes = block.hashes()
                once = np.concatenate([np.unique(hashes[p]) for p in block.per_text(block.rows)])
                sizes = [len(np.unique(hashes[p])) for p in block.per_text(block.rows)]
                toxic = np.repeat(labels[block.first : block.last], sizes)
                words, at = np.unique(once, return_inverse=True)
                counts = np.bincount(at, minlength=len(words)), np.bincount(at, toxic, minlength=len(words))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words.view(np.int64)), *(pa.array(c.astype(np.int64)) for c in counts)], ["word", "n", "toxic"]
                )

    share = examples.agg(F.avg("label")).first()[0] or 0.0
    if not 0 < share < 1:
        return []
    counts = examples.select("text", "label").mapInArrow(run, "word bigint, n bigint, toxic bigint")
    z = F.abs(F.col("toxic") - share * F.col("n")) / F.sqrt(share * (1 - share) * F.col("n"))
    uneven = counts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).withColumn("z", z)
    return uneven.where((F.col("n") >= least_texts) & (F.col("z") > least_z)).orderBy(F.desc("z"), "word").limit(most).collect()


def build_index(examples: DataFrame, max_words: int = 1000) -> Index | None:
    """Index ``examples(doc_id, text, label)``, a table of bounded size; None if nothing tells labels apart."""
    chosen = choose_words(examples, max_words)
    if not chosen:
        return None
    terms = np.array([r.word for r in chosen], dtype=np.int64).view(np.uint64)
    order = np.argsort(terms)
    terms, texts = terms[order], np.array([r.n for r in chosen])[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = list(word_counts(as_bytes(batch.column(1)), terms))
            at = [np.flatnonzero(c).astype(np.int32) for c in counts]
            found = [pa.array(x, pa.list_(pa.int32())) for x in (at, [c[a].astype(np.int32) for c, a in zip(counts, at)])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *found], ["doc_id", "label", "at", "n"])

    rows = examples.select("doc_id", "text", "label").mapInArrow(run, "doc_id bigint, label int, at array<int>, n array<int>")
    table = rows.collect()
    idf = np.log((len(table) + 1) / (texts + 1)) + 1e-3
    # Examples with the same heaviest word stand together, which keeps the bounds of blocks low.
    heaviest = [r.at[int(np.argmax((1 + np.log(r.n)) * idf[r.at]))] if r.at else -1 for r in table]
    table = [r for _, r in sorted(zip(heaviest, table), key=lambda x: (x[1].label, x[0], x[1].doc_id))]
    index = Index(
        terms=terms, idf=idf, offsets=np.empty(0), most=np.empty(0),
        example=np.empty(0), weight=np.empty(0), ids=np.array([r.doc_id for r in table]),
        labels=np.array([r.label for r in table], dtype=float), prior=float(np.mean([r.label for r in table])),
    )
    vectors = [index.vector(np.bincount(r.at, r.n, minlength=len(terms)) if r.at else np.zeros(len(terms))) for r in table]
    example = np.repeat(np.arange(len(table)), [len(at) for at, _ in vectors])
    word, weight = (np.concatenate(x) for x in zip(*vectors))
    count = -(-len(table) // BLOCK)
    cell = word * count + example // BLOCK
    order = np.lexsort((example, cell))
    index.example, index.weight = example[order], weight[order]
    edges = np.searchsorted(cell[order], np.arange(len(terms) * count + 1))
    # The last column of a word is the first place of the next word.
    index.offsets = np.column_stack([edges[:-1].reshape(len(terms), count), edges[count::count]])
    most = np.zeros(len(terms) * count)
    np.maximum.at(most, cell, weight)
    index.most = most.reshape(len(terms), count)
    return index


def score_texts(index: Index, texts: list[bytes | None], neighbours: int, doubt: float) -> Iterator[tuple]:
    """For each text its score and its nearest examples' ids."""
    for counts in word_counts(texts, index.terms):
        at, weights = index.vector(counts)
        if not len(at):
            yield index.prior, []
            continue
        found, cosines = index.nearest(at, weights, neighbours)
        votes = cosines**2
        yield float((votes @ index.labels[found] + doubt * index.prior) / (votes.sum() + doubt)), index.ids[found].tolist()


def with_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    neighbours: int = 10,
    doubt: float = 0.1,
    column: str = "toxicity",
) -> DataFrame:
    """``docs`` plus a struct ``column`` of ``score`` and ``evidence``, learnt from its texts that ``labels`` names.

    ``labels(doc_id, label)`` holds 0 and 1; other labels are ignored.  Of more than ``max_examples``
    labelled texts, those with the smallest hashes of their ids are examples.  ``score`` is the
    examples' squared-cosine vote for label 1, with ``doubt`` votes for their overall share; 0 to 1.
    A text without known words, an empty or null one included, gets the overall share, as all texts
    do when labels cannot be told apart; without any usable label the score is 0.  ``evidence``
    lists the nearest examples' ids.
    """
    work_dir(docs.sparkSession)
    usable = labels.where("label in (0, 1)").select(F.col("doc_id").alias("_id"), F.col("label").cast("int").alias("label"))
    present = usable.join(docs.select(F.col("doc_id").alias("_id")), "_id", "left_semi").dropDuplicates(["_id"])
    sample = present.orderBy(F.xxhash64("_id"), "_id").limit(max_examples).checkpoint()
    # The sample has at most max_examples rows of two numbers.
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))
    examples = examples.select("doc_id", F.lower(F.col("text").cast("string")).alias("text"), "label").checkpoint()
    index = build_index(examples)
    if index is None:
        share = examples.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
        alone = F.struct(F.lit(float(share)).alias("score"), F.array().cast("array<bigint>").alias("evidence"))
        return docs.withColumn(column, alone)
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("struct<score: double, evidence: array<bigint>>")
    def judge(texts: pa.Array) -> pa.Array:
        found = list(score_texts(shared.value, as_bytes(texts), neighbours, doubt))
        columns = pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], pa.list_(pa.int64()))
        return pa.StructArray.from_arrays(columns, ["score", "evidence"])

    return docs.withColumn(column, judge(F.lower(F.col("text").cast("string"))))
