"""A maximum-entropy language model that scores whole texts.

A token's probability is that of its class after the two tokens before it, times that of its word
group within the class, times the word's share of the group.

* The class factor is a softmax over the previous token's class, the class before it alone (a skip),
  and both together, each with weights of its own.  All it can learn from a corpus is how often each class
  follows each pair of classes, so that table is counted over every training text, and the gradient
  updates run over it on the executors.
* The group factor is a softmax over hashed features of the words themselves: the previous word, the
  word before it alone, and both.  A feature's value is how much more often than usual a group
  followed it in all other places of the training texts.  Gradient updates over every training text
  learn how far to trust each kind of feature, by how often it was seen.
* Within a group a word has one weight, whose best fit is its share of the group's tokens, with one
  unseen word kept open per group.

The most frequent words are classes of their own; other words share a class by their ending and a
group by their hash.  Counts of all words stay a distributed table; only a fixed number of frequent
words reaches the tasks directly, the rest by a join.  The table of word features grows with the
corpus up to ``MOST_ROWS`` rows a class, 16 MB in all, so that every task can hold it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgledger.llm.words import SPACED, Block, as_bytes, blocks, mix
from orgledger.session import scratch_path, work_dir

ENDINGS, SINGLES = 32, 31
#: Ending classes, single words, and the end of a text.
CLASSES = ENDINGS + SINGLES + 1
END = CLASSES - 1
END_WORD = np.uint64(1)
FREQUENT = 1 << 16
#: Tasks that share a gradient step.
PARTS = 4
#: Groups of words within an ending class.
GROUPS = 16
#: A word's group is what this shift leaves of its hash.
GROUP_SHIFT = 60
#: Word features of a token: previous word, the word before it, both.
KINDS = 3
#: Rows of the table of word features for each ending class, and how many training tokens call for one.
MOST_ROWS, TOKENS_A_ROW = 1 << 13, 1 << 10
#: A feature is trusted by the number of binary digits of its count.
LEVELS = 40
#: Tokens whose group scores are held at once.
SLICE = 1 << 13


def ending_class(block: Block) -> np.ndarray:
    """A class for each word by its last two bytes."""
    last = block.data[block.ends - 1].astype(np.uint64)
    before = np.where(block.ends - block.starts > 1, block.data[np.maximum(block.ends - 2, 0)], 0).astype(np.uint64)
    return (mix(last * np.uint64(256) + before) % np.uint64(ENDINGS)).astype(np.int64)


def word_group(word: np.ndarray) -> np.ndarray:
    return (word >> np.uint64(GROUP_SHIFT)).astype(np.int64)


class Tokens:
    """Word hashes and classes of a block's texts, each text followed by its end."""

    def __init__(self, block: Block, singles: np.ndarray):
        count = len(block.starts) + block.last - block.first
        places = np.arange(len(block.starts)) + block.rows - block.first
        self.text = np.repeat(
            np.arange(block.first, block.last), np.bincount(block.rows - block.first, minlength=block.last - block.first) + 1
        )
        self.word = np.full(count, END_WORD)
        self.word[places] = block.hashes()
        self.kind = np.full(count, END)
        kinds = ending_class(block)
        if len(singles):
            at = np.minimum(np.searchsorted(singles, self.word[places]), len(singles) - 1)
            kinds = np.where(singles[at] == self.word[places], ENDINGS + at, kinds)
        self.kind[places] = kinds

    def before(self, values: np.ndarray, end: int | np.uint64) -> tuple[np.ndarray, np.ndarray]:
        """The ``values`` of the two tokens before each token; the end stands before a text."""
        before = np.concatenate([[end], values[:-1]])
        skipped = np.concatenate([[end], before[:-1]])
        skipped[np.flatnonzero(np.diff(self.text, prepend=-1))] = end
        return before, skipped

    def contexts(self) -> np.ndarray:
        """The classes of the two tokens before each token as one number."""
        before, skipped = self.before(self.kind, END)
        return before * CLASSES + skipped

    def grouped(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of ending classes: their places, classes, groups, and rows of their word features.

        Each class has ``size`` rows of its own.
        """
        at = np.flatnonzero(self.kind < ENDINGS)
        before, skipped = (v[at] for v in self.before(self.word, END_WORD))
        keys = np.stack([before, skipped + np.uint64(1), mix(before) + skipped + np.uint64(2)])
        kind = self.kind[at]
        rows = (mix(keys) % np.uint64(size)).astype(np.int64) + kind * size
        return at, kind, word_group(self.word[at]), rows


@dataclass
class WordFeatures:
    """What followed which words: a row for each hashed feature, a column for each group.

    ``values`` is ``log(1 + count / usual)``, zero for groups that never followed.
    """

    values: np.ndarray
    seen: np.ndarray  # tokens counted in each row
    usual: np.ndarray  # share of each group in its class
    trust: np.ndarray  # weight of each kind of feature, by the digits of ``seen``

    @property
    def size(self) -> int:
        return len(self.seen) // ENDINGS

    def log_shares(self, kind: np.ndarray, rows: np.ndarray, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Natural log probability of each group for tokens of class ``kind``, feature values and levels.

        A training token's ``own`` group tells the model to leave that token out of the counts.
        """
        values, seen = self.values.take(rows, axis=0), self.seen.take(rows)
        if own is not None:
            places = np.arange(len(kind))
            others = np.expm1(values[:, places, own]) - 1 / self.usual[kind, own]
            values[:, places, own] = np.log1p(np.maximum(others, 0))
            seen = seen - 1
        level = np.minimum(np.log2(np.maximum(seen, 0) + 1).astype(np.int64), LEVELS - 1)
        scale = self.trust[np.arange(KINDS)[:, None], level].astype(np.float32)
        scores = np.log(self.usual)[kind]
        for weight, value in zip(scale, values):
            scores += weight[:, None] * value
        # A maximum along the long axis takes a fraction of the time.
        scores -= scores.T.copy().max(axis=0)[:, None]
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True)), values, level


@dataclass
class Model:
    """A trained model; ``words(word, kind, n)`` holds every training token's count."""

    words: DataFrame
    singles: np.ndarray
    frequent: np.ndarray
    frequent_counts: np.ndarray
    class_logs: np.ndarray  # log10 probability of each class after each context
    room: np.ndarray  # log10 of the tokens, words and one unseen word of each class's groups
    followers: WordFeatures
    tokens: int
    distinct: int


def count_words(docs: DataFrame) -> DataFrame:
    """Tokens of ``docs(text)`` with their ending class and count: ``word``, ``kind``, ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(as_bytes(batch.column(0)), SPACED, 1 << 23):
                tokens = Tokens(block, np.empty(0, dtype=np.uint64))
                words, at, counts = np.unique(tokens.word, return_index=True, return_counts=True)
                columns = [pa.array(words.view(np.int64)), pa.array(tokens.kind[at].astype(np.int32)), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["word", "kind", "n"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(run, "word bigint, kind int, n bigint")
    return rows.groupBy("word", "kind").agg(F.sum("n").alias("n"))


def count_contexts(docs: DataFrame, singles: np.ndarray) -> DataFrame:
    """How often each class follows each context in ``docs(text)``: ``context`` and its ``counts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, dtype=np.int64)
        for batch in batches:
            for block in blocks(as_bytes(batch.column(0)), SPACED):
                tokens = Tokens(block, singles)
                total += np.bincount(tokens.contexts() * CLASSES + tokens.kind, minlength=len(total))
        cells = np.flatnonzero(total)
        columns = [pa.array((cells // CLASSES).astype(np.int32)), pa.array((cells % CLASSES).astype(np.int32)), pa.array(total[cells])]
        yield pa.RecordBatch.from_arrays(columns, ["context", "kind", "n"])

    cells = docs.select(F.col("text").cast("string")).mapInArrow(run, "context int, kind int, n bigint")
    return cells.groupBy("context", "kind").agg(F.sum("n").alias("n"))


def features(contexts: np.ndarray) -> np.ndarray:
    """Rows of the weight table that are active in each context."""
    before, skipped = contexts // CLASSES, contexts % CLASSES
    return np.stack([np.zeros_like(before), 1 + before, 1 + CLASSES + skipped, 1 + 2 * CLASSES + contexts], axis=1)


def class_log_shares(weights: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Natural log probability of each class in each context."""
    scores = weights[features(contexts)].sum(axis=1)
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def train(counts: DataFrame, tokens: int, steps: int) -> np.ndarray:
    """Fit the class weights by gradient steps summed over the executors' shares of ``counts``."""
    weights = np.zeros((1 + 2 * CLASSES + CLASSES**2, CLASSES))
    shares = np.ones(CLASSES)
    for r in counts.groupBy("kind").agg(F.sum("n").alias("n")).collect():
        shares[r.kind] += r.n
    weights[0] = np.log(shares / shares.sum())
    # At most CLASSES**3 rows, however large the corpus is.
    table = counts.repartition(PARTS, "context").checkpoint()

    def gradient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            context, kind, n = (c.to_numpy() for c in batch.columns)
            seen, at = np.unique(context, return_inverse=True)
            observed = np.bincount(at * CLASSES + kind, n, minlength=len(seen) * CLASSES).reshape(-1, CLASSES)
            expected = np.exp(class_log_shares(weights, seen)) * observed.sum(axis=1, keepdims=True)
            for column in features(seen).T:
                order = np.argsort(column, kind="stable")
                rows, first = np.unique(column[order], return_index=True)
                sums = np.add.reduceat((observed - expected)[order], first).astype(np.float32)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(sums.ravel()), CLASSES).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([pa.array(rows.astype(np.int32)), lists], ["row", "sums"])

    speed, drift = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        # Only rows of contexts that a task holds come back: four per context at most.
        parts = table.mapInArrow(gradient, "row int, sums array<float>").toArrow().combine_chunks()
        slope = -1e-7 * weights
        if parts.num_rows:
            sums = parts.column("sums").combine_chunks().flatten().to_numpy().reshape(-1, CLASSES)
            np.add.at(slope, parts.column("row").to_numpy(), sums / max(tokens, 1))
        drift = 0.9 * drift + 0.1 * slope
        speed = 0.99 * speed + 0.01 * slope**2
        move = drift / (1 - 0.9**step) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-9)
        weights = weights + 0.3 / np.sqrt(step) * move
    return weights


def count_followers(docs: DataFrame, singles: np.ndarray, size: int) -> np.ndarray:
    """How often each group follows each word feature in ``docs(text)``: a table of ``ENDINGS * size`` rows."""

    def as_rows(table: np.ndarray) -> Iterator[pa.RecordBatch]:
        used = np.flatnonzero(table.any(axis=1))
        for rows in np.array_split(used, len(used) // SLICE + 1):
            lists = pa.FixedSizeListArray.from_arrays(pa.array(table[rows].astype(np.float32).ravel()), GROUPS)
            yield pa.RecordBatch.from_arrays([pa.array(rows.astype(np.int32)), lists.cast(pa.list_(pa.float32()))], ["row", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((ENDINGS * size, GROUPS), dtype=np.int32)
        for batch in batches:
            for block in blocks(as_bytes(batch.column(0)), SPACED):
                _, _, group, rows = Tokens(block, singles).grouped(size)
                cells, times = np.unique(rows * GROUPS + group, return_counts=True)
                table.reshape(-1)[cells] += times
        yield from as_rows(table)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((ENDINGS * size, GROUPS))
        for batch in batches:
            np.add.at(table, batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy().reshape(-1, GROUPS))
        yield from as_rows(table)

    kind = "row int, counts array<float>"
    parts = docs.select(F.col("text").cast("string")).mapInArrow(count, kind)
    merged = parts.repartition(PARTS, "row").mapInArrow(merge, kind).toArrow().combine_chunks()
    table = np.zeros((ENDINGS * size, GROUPS), dtype=np.float32)
    if merged.num_rows:
        table[merged.column("row").to_numpy()] = merged.column("counts").combine_chunks().flatten().to_numpy().reshape(-1, GROUPS)
    return table


def learn_trust(docs: DataFrame, singles: np.ndarray, features: WordFeatures) -> np.ndarray:
    """How far to trust each kind of word feature.

    Each task takes gradient steps over its own texts, sized by the curvature met so far; the
    weights are the tasks' mean by that curvature.
    """
    shared = docs.sparkSession.sparkContext.broadcast(features)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        own = WordFeatures(own.values, own.seen, own.usual, own.trust.copy())
        curve = np.full(KINDS * LEVELS, 100.0)
        for batch in batches:
            for block in blocks(as_bytes(batch.column(0)), SPACED):
                _, kinds, groups, rows = Tokens(block, singles).grouped(own.size)
                for a in range(0, len(kinds), SLICE):
                    kind, group = kinds[a : a + SLICE], groups[a : a + SLICE]
                    logs, values, level = own.log_shares(kind, rows[:, a : a + SLICE], group)
                    shares = np.exp(logs)
                    weighted = shares * values
                    mean = weighted.sum(axis=2)
                    spread = np.einsum("kng,kng->kn", weighted, values) - mean**2
                    slot = (level + np.arange(KINDS)[:, None] * LEVELS).ravel()
                    slope = values[:, np.arange(len(kind)), group] - mean
                    curve += np.bincount(slot, spread.ravel(), minlength=len(curve))
                    own.trust += (np.bincount(slot, slope.ravel(), minlength=len(curve)) / curve).reshape(KINDS, LEVELS) / KINDS
        columns = [pa.array(np.arange(len(curve), dtype=np.int32)), pa.array(own.trust.ravel() * curve), pa.array(curve)]
        yield pa.RecordBatch.from_arrays(columns, ["slot", "total", "curve"])

    tasks = docs.select(F.col("text").cast("string")).mapInArrow(run, "slot int, total double, curve double")
    trust = features.trust.copy()
    for r in tasks.groupBy("slot").agg((F.sum("total") / F.sum("curve")).alias("trust")).collect():
        trust[divmod(r.slot, LEVELS)] = r.trust
    return trust


def word_features(docs: DataFrame, singles: np.ndarray, room: np.ndarray, tokens: int) -> WordFeatures:
    """Count and fit the word features of ``docs(text)``; ``room`` is the usual size of each class's groups."""
    size = 1 << min(max(tokens // TOKENS_A_ROW, 1).bit_length(), MOST_ROWS.bit_length() - 1)
    counts = count_followers(docs, singles, size)
    usual = (room[:ENDINGS] / room[:ENDINGS].sum(axis=1, keepdims=True)).astype(np.float32)
    values = np.log1p(counts / np.repeat(usual, size, axis=0))
    features = WordFeatures(values, counts.sum(axis=1), usual, np.full((KINDS, LEVELS), 0.1))
    features.trust = learn_trust(docs, singles, features)
    return features


def fit(docs: DataFrame, steps: int = 24) -> Model:
    """Train on every text of ``docs(text)``; null counts as empty, and so does an empty table."""
    spark = docs.sparkSession
    work_dir(spark)
    path = scratch_path(spark, "word-counts")
    count_words(docs).write.parquet(path)
    words = spark.read.parquet(path)
    sums = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = words.orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    frequent, counts = top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()
    singles = np.sort(frequent[frequent != END_WORD][:SINGLES])

    # One unseen word is kept open in each group; single words and the end have no groups.
    room = np.ones((CLASSES, GROUPS))
    group = F.shiftrightunsigned("word", GROUP_SHIFT).cast("int")
    for r in words.groupBy("kind", group.alias("group")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect():
        room[r.kind, r.group] += r.n + r.v
    for word, kind, n in zip(frequent, top.column("kind").to_numpy(), counts):
        at = np.searchsorted(singles, word)
        if at < len(singles) and singles[at] == word:
            room[kind, word_group(word)] -= n + 1
            room[ENDINGS + at, word_group(word)] += n + 1
    room[ENDINGS:] = room[ENDINGS:].sum(axis=1, keepdims=True) - GROUPS + 1

    weights = train(count_contexts(docs, singles), int(sums[0]), steps)
    logs = class_log_shares(weights, np.arange(CLASSES**2)) / np.log(10)
    followers = word_features(docs, singles, room, int(sums[0]))
    order = np.argsort(frequent)
    return Model(words, singles, frequent[order], counts[order], logs, np.log10(room), followers, int(sums[0]), int(sums[1]))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score every text of ``docs(doc_id, text)``, its end included; ``doc_id`` must be unique.

    Columns: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (log10
    probability by counts alone, one added to each) and ``score`` (by the model).  A null or empty
    text is its end alone.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(
        (model.singles, model.frequent, np.log10(model.frequent_counts + 1.0), model.class_logs.ravel(), model.room, model.followers)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        singles, frequent, logs, class_logs, room, followers = shared.value
        for batch in batches:
            for block in blocks(as_bytes(batch.column(1)), SPACED):
                tokens = Tokens(block, singles)
                text, size = tokens.text - block.first, block.last - block.first
                fit = class_logs[tokens.contexts() * CLASSES + tokens.kind] - room[tokens.kind, word_group(tokens.word)]
                places, kind, group, rows = tokens.grouped(followers.size)
                for a in range(0, len(places), SLICE):
                    part = slice(a, a + SLICE)
                    shares = followers.log_shares(kind[part], rows[:, part])[0]
                    fit[places[part]] += shares[np.arange(len(shares)), group[part]] / np.log(10)
                known = np.zeros(len(text), dtype=bool)
                own = np.zeros(len(text))
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, tokens.word), len(frequent) - 1)
                    known = frequent[at] == tokens.word
                    own = np.where(known, logs[at], 0.0)
                # Rarer words of a text travel as one list a text, not as rows of their own.
                rest, texts = tokens.word[~known].view(np.int64), text[~known]
                cuts = np.searchsorted(texts, np.arange(size + 1)).astype(np.int32)
                columns = [
                    batch.column(0).slice(block.first, size),
                    pa.array(np.bincount(text, minlength=size)),
                    pa.array(np.bincount(text, known, minlength=size).astype(np.int64)),
                    pa.array(np.bincount(text, own, minlength=size)),
                    pa.array(np.bincount(text, fit, minlength=size)),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(rest)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "known", "own", "fit", "rest"])

    path = scratch_path(spark, "text-scores")
    docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, n_tokens bigint, known bigint, own double, fit double, rest array<bigint>"
    ).write.parquet(path)
    texts = spark.read.parquet(path)
    rare = texts.select("doc_id", F.explode("rest").alias("word")).join(model.words.select("word", "n"), "word")
    found = rare.groupBy("doc_id").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("logs"))
    own = F.col("own") + F.coalesce("logs", F.lit(0.0))
    empty = F.log10(F.lit(float(model.tokens + model.distinct + 1)))
    return texts.drop("rest").join(found, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (own - F.col("n_tokens") * empty).alias("base_score"),
        (own + F.col("fit")).alias("score"),
    )
