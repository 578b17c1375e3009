"""Mix sources of text to target weights in whole blocks of words.

Targets share a total by weight, none above a number of passes over its source.  The mix is made of
blocks of equal size.  Sources get whole numbers of blocks by highest quotients (the Sainte-Laguë
method), and so do the shards of each source.  Within a shard the documents stand in a seeded order
and the quota takes full passes, then one run of blocks from a seeded start.  A run is an interval,
so the words taken from a document follow by arithmetic and no block is ever a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgledger.session import scratch_path

WORD = r"[^ \t\n\x0B\f\r]+"


def apportion(parties: DataFrame, group: list[str], party: str, weight: str, seats: str) -> DataFrame:
    """Add ``quota``: whole seats of each party, by highest quotients within its group.

    ``seats`` is the group's number of seats, equal in all its rows.  Parties with equal quotients
    come in order of ``party``.  A group without weight or seats gets none.

    A party's share of slightly fewer and slightly more seats, rounded, encloses its quota, so only
    about two quotients per party are ranked, however many seats there are.
    """
    everyone = Window.partitionBy(*group)
    total, count = F.sum(weight).over(everyone), F.count(F.lit(1)).over(everyone)

    def share(n: F.Column) -> F.Column:
        part = F.greatest(n, F.lit(0)) * F.col(weight) / F.nullif(total, F.lit(0))
        return F.coalesce(F.floor(part + 0.5), F.lit(0)).cast("bigint")

    bounds = parties.withColumns({"_low": share(F.col(seats) - count / 2), "_high": share(F.col(seats) + count / 2)})
    bounds = bounds.withColumn("_left", F.col(seats) - F.sum("_low").over(everyone))
    next_seats = bounds.where("_high > _low").withColumn("_seat", F.explode(F.sequence(F.col("_low") + 1, F.col("_high"))))
    order = everyone.orderBy((F.col(weight) / (2 * F.col("_seat") - 1)).desc(), F.col(party).asc_nulls_last())
    won = (
        next_seats.withColumn("_rank", F.row_number().over(order))
        .where("_rank <= _left")
        .groupBy(*[F.col(c).alias(f"_{c}") for c in [*group, party]])
        .agg(F.count(F.lit(1)).alias("_won"))
    )
    match = F.lit(True)
    for c in [*group, party]:
        match = match & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return (
        bounds.join(won, match, "left")
        .withColumn("quota", F.col("_low") + F.coalesce("_won", F.lit(0)))
        .drop("_low", "_high", "_left", "_won", *[f"_{c}" for c in [*group, party]])
    )


def targets(sources: DataFrame, weights: list[int], share: float, passes: int) -> DataFrame:
    """Add ``weight`` and ``target`` to ``sources(source, source_size)``, one row per source.

    Weights repeat over the sources in code point order, null last.  Targets divide ``share`` of all
    sizes by weight; what exceeds ``passes`` times a source's size goes to the others by weight.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((rank - 1) % len(weights) + 1).cast("int"))
    limited = sources.withColumn("weight", weight.cast("double")).withColumn("_cap", F.col("source_size") * float(passes))
    limited = limited.withColumn("_full_at", F.col("_cap") / F.col("weight"))
    # With the sources before this one full, the rest share what is left at this level of words per weight.
    ahead = Window.orderBy("_full_at", "source").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy("_full_at", "source").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = Window.partitionBy()
    total = F.sum("source_size").over(everyone) * share
    level = (total - F.coalesce(F.sum("_cap").over(ahead), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = limited.withColumn("_level", level)
    chosen = F.max(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level"))).over(everyone)
    target = F.least(F.col("_cap"), F.col("weight") * F.coalesce(chosen, F.lit(float("inf"))))
    return levels.withColumn("target", target).drop("_cap", "_full_at", "_level")


def mix_sources(
    docs: DataFrame,
    weights: list[int],
    share: float = 1.5,
    passes: int = 2,
    block: int = 64,
    shard_docs: int = 20_000,
    seed: int = 7,
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per document of ``docs(doc_id, source, text)``: what the mix takes from it.

    Columns: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (of its source),
    ``taken`` (words, repeats counted, at most ``passes`` times ``size``), ``runs`` and the columns
    named in ``keep``.  ``runs`` states which words are taken: those from ``start`` (from 0) to
    ``stop`` (exclusive), ``times`` times; words are what ASCII white space separates.  Null and
    empty texts have size 0; a null source is a source of its own; rows that share a ``doc_id``
    count each.  Equal input and seed give an equal mix.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "document-sizes")
    docs.select(
        F.col("doc_id"),
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(F.col("text").cast("string")).alias("_text"),
        *(F.col(c).alias(f"_keep{i}") for i, c in enumerate(keep)),
    ).write.parquet(path)
    sizes = spark.read.parquet(path)

    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    wanted = targets(totals, weights, share, passes).withColumn("_all", F.lit(0))
    wanted = wanted.withColumn("_blocks", F.round(F.sum("target").over(Window.partitionBy("_all")) / block).cast("bigint"))
    plan = (
        apportion(wanted, ["_all"], "source", "target", "_blocks")
        .withColumn("_shards", F.ceil(F.col("_docs") / shard_docs))
        .select("source", "source_size", "target", F.col("quota").alias("_source_quota"), "_shards")
        .checkpoint()
    )

    kept = [f"_keep{i}" for i in range(len(keep))]
    same_source = sizes.source.eqNullSafe(plan.source)
    placed = sizes.join(plan, same_source).select(
        "doc_id", sizes.source, "size", "source_size", "target", "_source_quota", "_text", *kept,
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("_shards")).alias("_shard"),
    )
    shards = placed.groupBy("source", "_source_quota", "_shard").agg(F.sum("size").alias("_words"))
    quotas = apportion(shards, ["source"], "_shard", "_words", "_source_quota").select(
        F.col("source").alias("_source"), F.col("_shard").alias("_of"), "_words", "quota"
    )
    order = Window.partitionBy("source", "_shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size", "_text")
    order = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = placed.withColumn("_end", F.sum("size").over(order))
    laid = ends.join(quotas, ends.source.eqNullSafe(F.col("_source")) & (F.col("_shard") == F.col("_of")))

    blocks = F.greatest(F.ceil(F.col("_words") / block), F.lit(1))
    laid = laid.withColumn("_n", blocks).withColumn("_quota", F.least("quota", F.col("_n") * passes))
    laid = laid.withColumn("_from", F.pmod(F.xxhash64("source", "_shard", F.lit(seed)), F.col("_n")) * block)
    laid = laid.withColumn("_to", F.col("_from") + F.pmod("_quota", "_n") * block)

    first = F.col("_end") - F.col("size")

    def run(low: F.Column, high: F.Column, times: F.Column) -> F.Column:
        """The document's words that stand between two places of its shard."""
        start, stop = F.greatest(low, first) - first, F.least(high, F.col("_end")) - first
        return F.struct(start.cast("bigint").alias("start"), stop.cast("bigint").alias("stop"), times.cast("bigint").alias("times"))

    once = F.lit(1)
    runs = F.array(
        run(first, F.col("_end"), F.floor(F.col("_quota") / F.col("_n"))),
        run(F.col("_from"), F.col("_to"), once),
        run(F.lit(0), F.col("_to") - F.col("_n") * block, once),
    )
    laid = laid.withColumn("runs", F.filter(runs, lambda r: (r["stop"] > r["start"]) & (r["times"] > 0)))
    taken = F.aggregate("runs", F.lit(0).cast("bigint"), lambda n, r: n + (r["stop"] - r["start"]) * r["times"])
    return laid.select(
        "doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "runs",
        *(F.col(k).alias(c) for k, c in zip(kept, keep)),
    )
