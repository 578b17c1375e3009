"""Format conversations for training as token trees, in which shared beginnings stand once.

Conversations in order of their turns form a prefix tree read depth first: each one adds the turns
that no earlier one has, as a segment of tokens.  A segment carries the position of its first token
and the intervals of earlier tokens it may attend to, so training on the packed tokens equals
training on every conversation alone.  Only assistant texts are under the loss mask.

The template marks turns with control strings.  Such strings inside a text get a backslash, which
reading takes away again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orgledger.operators.sequence import splittable
from orgledger.session import scratch_path

START, BODY, STOP = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: How control strings of this and other common templates go on after their first character.
_REST = r"\|[a-z_]+\|>|/?s>|/?INST\]|</?SYS>>"
_PLAIN = re.compile(rf"([<\[])(\\*)({_REST})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)({_REST})")
_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(BODY)}(.*?){re.escape(STOP)}", re.DOTALL)


def escape(text: str) -> str:
    """The text with its control strings broken by a backslash."""
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    """The text that `escape` was given."""
    return _ESCAPED.sub(r"\1\2\3", text)


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``.

    Columns: ``conv_id``, ``turns`` (role and text, by turn, role and text, null as empty) and
    ``nodes``, a hash per turn of all turns so far.
    """
    row = F.struct("turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    # A conversation is one training example, so its turns belong in one row.
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))

    @F.arrow_udf("array<bigint>")
    def nodes(column: pa.Array) -> pa.Array:
        out = []
        for conversation in column.to_pylist():
            state, path = hashlib.blake2b(digest_size=8), []
            for turn in conversation:
                for part in (turn["role"].encode(), turn["text"].encode()):
                    state.update(len(part).to_bytes(8, "big") + part)
                path.append(int.from_bytes(state.digest(), "big", signed=True))
            out.append(path)
        return pa.array(out, pa.list_(pa.int64()))

    roles_texts = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return whole.select("conv_id", roles_texts.alias("turns")).withColumn("nodes", nodes("turns"))


def _encode(rows: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``tokens``, ``loss`` and ``ends`` for the turns after the first ``shared`` ones."""
    shared = rows.sparkSession.sparkContext.broadcast(tokenizer)
    names = ["place", "conv_id", "shared", "tokens", "loss", "ends"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Tokenizer.from_str(shared.value)
        coder.encode_special_tokens = True
        for batch in batches:
            tokens, loss, ends = [], [], []
            for conversation, known in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                ids, mask, stops = [], [], []
                for turn in conversation[known:]:
                    parts = START + escape(turn["role"]) + BODY, escape(turn["text"]), STOP
                    for part, learnt in zip(parts, (False, turn["role"] == "assistant", False)):
                        new = coder.encode(part, add_special_tokens=False).ids
                        ids += new
                        mask += [learnt] * len(new)
                    stops.append(len(ids))
                tokens.append(ids)
                loss.append(mask)
                ends.append(stops)
            lists = pa.array(tokens, pa.list_(pa.int32())), pa.array(loss, pa.list_(pa.bool_())), pa.array(ends, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(3), *lists], names)

    schema = "place bigint, conv_id bigint, shared int, tokens array<int>, loss array<boolean>, ends array<bigint>"
    return rows.select("place", F.col("conv_id").cast("bigint"), "turns", F.col("shared").cast("int")).mapInArrow(run, schema)


def token_trees(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Segments of the token trees of ``turns(conv_id, turn, role, text)``, one per conversation.

    ``tokenizer`` is the text of a tokenizer file of byte-level pairs.  Columns: ``conv_id``;
    ``start``, the first token's place among all tokens; ``tokens`` and ``loss`` of the turns that
    the segment adds; ``position``, the position id of its first token; and ``ancestors``, the
    intervals ``(from, start, stop)`` of earlier tokens it continues, each within the segment that
    starts at ``from``.  A copy of an earlier conversation adds no tokens and has only ancestors.
    An empty table gives no rows.
    """
    spark = turns.sparkSession
    path = scratch_path(spark, "conversation-paths")
    ranked = conversation_paths(turns).repartitionByRange("nodes", "conv_id").sortWithinPartitions("nodes", "conv_id")
    ranked.withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)

    # Equal beginnings stand together, and the first conversation that has a turn adds it.
    steps = rows.select("place", F.posexplode("nodes").alias("depth", "node"))
    owners = steps.groupBy("node").agg(F.min("place").alias("owner"))
    runs = steps.join(splittable(owners), "node").where("owner != place").groupBy("place", "owner").agg((F.max("depth") + 1).alias("until"))
    known = runs.groupBy("place").agg(F.max("until").alias("shared"))
    path = scratch_path(spark, "conversation-tokens")
    fresh = rows.join(known, "place", "left").withColumn("shared", F.coalesce("shared", F.lit(0)))
    _encode(fresh, tokenizer).write.parquet(path)
    segments = spark.read.parquet(path)

    # Places number rows within each part of the sorted table, so tokens are summed up part by part.
    part = F.shiftright("place", 33)
    sizes = segments.select("place", part.alias("part"), F.size("tokens").cast("bigint").alias("n"), "shared", "ends")
    sums = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    bases = sums.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    within = F.sum("n").over(Window.partitionBy("part").orderBy("place")) - F.col("n")
    placed = sizes.withColumn("within", within).join(bases, "part").select(
        "place", (F.col("base") + F.col("within")).alias("start"), "shared", "ends"
    ).checkpoint()

    of = placed.select(F.col("place").alias("owner"), F.col("start").alias("from"), F.col("shared").alias("skip"), "ends")
    stop = F.col("from") + F.element_at("ends", (F.col("until") - F.col("skip")).cast("int"))
    interval = F.struct("until", F.col("from"), F.col("from").alias("start"), stop.alias("stop"))
    ancestors = runs.join(of, "owner").groupBy("place").agg(F.array_sort(F.collect_list(interval)).alias("found"))
    links = F.transform(
        F.coalesce("found", F.array().cast("array<struct<until:int,from:bigint,start:bigint,stop:bigint>>")),
        lambda a: F.struct(a["from"].alias("from"), a["start"].alias("start"), a["stop"].alias("stop")),
    )
    position = F.aggregate("ancestors", F.lit(0).cast("bigint"), lambda n, a: n + a["stop"] - a["start"])
    return (
        segments.join(placed.select("place", "start"), "place")
        .join(ancestors, "place", "left")
        .withColumn("ancestors", links)
        .select("conv_id", "start", "tokens", "loss", position.alias("position"), "ancestors")
    )


def read_conversations(segments: DataFrame, tokenizer: str) -> DataFrame:
    """Read every conversation back from its `token_trees` segments, to check what a model will see.

    Columns: ``conv_id``, ``formatted`` (the templated text), ``turns`` (role and text, unescaped)
    and ``learnt`` (the texts under the loss mask, unescaped).
    """
    shared = segments.sparkSession.sparkContext.broadcast(tokenizer)
    # Segments without tokens own nothing; the others have a start each.
    owned = segments.where(F.size("tokens") > 0).select(F.col("start").alias("from"), "tokens", "loss")
    links = segments.select("conv_id", F.explode("ancestors").alias("a")).select("conv_id", "a.from", "a.start", "a.stop")
    size = (F.col("stop") - F.col("start")).cast("int")
    earlier = links.join(owned, "from").select(
        "conv_id", "start", F.slice("tokens", F.lit(1), size).alias("tokens"), F.slice("loss", F.lit(1), size).alias("loss")
    )
    pieces = earlier.union(segments.select("conv_id", "start", "tokens", "loss").where(F.size("tokens") > 0))
    # One conversation's pieces, which are one training example.
    whole = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", "tokens", "loss"))).alias("pieces"))
    names = ["conv_id", "formatted", "turns", "learnt"]
    pair = pa.struct([("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Tokenizer.from_str(shared.value)
        for batch in batches:
            formatted, turns, learnt = [], [], []
            for pieces in batch.column(1).to_pylist():
                ids = np.array([t for p in pieces for t in p["tokens"]], dtype=np.int64)
                mask = np.array([m for p in pieces for m in p["loss"]], dtype=np.int8)
                text = coder.decode(ids.tolist(), skip_special_tokens=False)
                edges = np.flatnonzero(np.diff(mask, prepend=0, append=0)).reshape(-1, 2)
                formatted.append(text)
                turns.append([{"role": unescape(r), "text": unescape(t)} for r, t in _TURN.findall(text)])
                learnt.append([unescape(coder.decode(ids[a:b].tolist(), skip_special_tokens=False)) for a, b in edges])
            columns = [pa.array(formatted, pa.string()), pa.array(turns, pa.list_(pair)), pa.array(learnt, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    return whole.mapInArrow(
        run, "conv_id bigint, formatted string, turns array<struct<role:string,text:string>>, learnt array<string>"
    )


def conversation_digests(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Format ``turns``, read them back and sum each conversation up, to compare with the source.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text, each with a line feed),
    ``loss_chars`` and ``loss_sha256`` (all text under the loss mask) and ``formatted_chars``.
    """
    read = read_conversations(token_trees(turns, tokenizer), tokenizer)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.array_join("learnt", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(learnt).cast("bigint").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
