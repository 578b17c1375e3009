"""The previous row of each row within its key, without gathering a key into one task.

A window partitioned by key puts every row of a key in one task, so one organisation holding a
third of the data would run serially.  Here the rows are range-partitioned on (key, order): the
sampled bounds include the order columns, so a hot key is split across many tasks.  Each row then
gets a consecutive global number (per-partition counts are a handful of rows, one per partition),
and each row is joined to the row numbered just before it, an equi-join on a unique, evenly spread
integer.  The numbered rows are checkpointed once, since numbering is only stable when computed
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgledger.session import work_dir


def splittable(grouped: DataFrame) -> DataFrame:
    """A table of one row per key, dealt out anew so that a join with its key's many rows can be split.

    Adaptive execution splits a hot key only where both sides of the join come straight from a
    shuffle; a table that was just grouped by the key does not.
    """
    return grouped.repartition(int(grouped.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def numbered(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` plus ``_seq``: consecutive numbers from 0 in the order of ``order``."""
    spark = df.sparkSession
    work_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    placed = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, total = [], 0
    for r in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((r["_part"], total))
        total += r["_n"]
    # One row per partition: a bounded side, broadcast explicitly.
    off = spark.createDataFrame(offsets, "_part int, _off bigint")
    seq = F.col("_off") + F.col("_mid") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return placed.join(F.broadcast(off), "_part").withColumn("_seq", seq).drop("_part", "_mid", "_off")


def with_previous(df: DataFrame, key: str, order: list[str], carry: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` plus ``prev``: a struct of the ``carry`` columns of the previous row of the same key.

    Rows are ordered by ``order`` within ``key``; ``prev`` is null for a key's first row.
    """
    return beside_previous(numbered(df, [key, *order], partitions), key, carry).drop("_seq")


def beside_previous(seq: DataFrame, key: str, carry: list[str]) -> DataFrame:
    """``prev`` as in `with_previous`, for rows that `numbered` has put in order of their key."""
    prev = seq.select((F.col("_seq") + 1).alias("_seq"), F.col(key).alias("_pkey"), F.struct(*carry).alias("_prev"))
    joined = seq.join(prev, "_seq", "left")
    same = F.col("_pkey").eqNullSafe(F.col(key))
    return joined.withColumn("prev", F.when(same, F.col("_prev"))).drop("_pkey", "_prev")


def as_of(
    rows: DataFrame, events: DataFrame, key: str, at: str, since: str, tie: str, carry: list[str], chunk: int = 1 << 16
) -> DataFrame:
    """``rows`` plus ``latest``: the ``carry`` columns of the key's last event by then, null if there was none.

    An event counts from its time ``since`` on, for rows with the same or a later time ``at``; of events at
    one time the highest ``tie`` counts.  Rows without a key or time get none.

    Rows and events are numbered together in order of key and time.  The last event is looked up among
    ``chunk`` neighbours at most, then among the chunks before, so a key's rows never meet in one task.
    """
    mine = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_kind"), F.lit(None).alias("_tie"), F.struct(*rows.columns).alias("_row"))
    other = events.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(key).alias("_key"), F.col(since).alias("_at"), F.lit(0).alias("_kind"), F.col(tie).alias("_tie"), F.struct(*carry).alias("_event")
    )
    both = numbered(mine.unionByName(other, allowMissingColumns=True), ["_key", "_at", "_kind", "_tie"])
    both = both.withColumn("_chunk", F.floor(F.col("_seq") / chunk))
    near = Window.partitionBy("_key", "_chunk").orderBy("_seq")
    within = both.withColumn("_near", F.last("_event", ignorenulls=True).over(near))
    ends = both.where("_event is not null").groupBy("_key", "_chunk").agg(F.max_by("_event", "_seq").alias("_last"))
    # A chunk without events needs those before it too, and a key has few chunks.
    chunks = both.where("_kind = 1").select("_key", "_chunk").distinct().join(ends, ["_key", "_chunk"], "full")
    before = Window.partitionBy("_key").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    far = chunks.select("_key", "_chunk", F.last("_last", ignorenulls=True).over(before).alias("_far"))
    found = within.where("_kind = 1").join(splittable(far), ["_key", "_chunk"], "left")
    return found.select("_row.*", F.when(F.col("_at").isNotNull(), F.coalesce("_near", "_far")).alias("latest"))


def medians(rows: DataFrame, group: str, value: str, width: int = 1_000_000) -> DataFrame:
    """Exact median of the integer column ``value`` per ``group``: ``group, median``; nulls are left out.

    Values are counted in ranges of ``width`` first; only the ranges that hold a middle value are
    then counted value by value, so no group is sorted whole.
    """
    known = rows.where(F.col(value).isNotNull()).select(group, value, F.floor(F.col(value) / width).alias("_range"))
    ranges = known.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_n"))
    ranges = ranges.select(
        group, "_range", "_n",
        F.sum("_n").over(Window.partitionBy(group).orderBy("_range")).alias("_until"),
        F.sum("_n").over(Window.partitionBy(group)).alias("_all"),
    )
    # The middle ranks, from 1; they are equal for an odd number of values.
    low, high = F.floor((F.col("_all") + 1) / 2), F.floor(F.col("_all") / 2) + 1
    middle = (F.col("_until") >= low) & (F.col("_until") - F.col("_n") < high)
    held = ranges.where(middle).select(group, "_range", "_all", (F.col("_until") - F.col("_n")).alias("_before"))
    values = known.join(held, [group, "_range"]).groupBy(group, "_range", "_all", "_before", value).agg(F.count(F.lit(1)).alias("_n"))
    until = F.col("_before") + F.sum("_n").over(Window.partitionBy(group, "_range").orderBy(value))
    return values.withColumn("_until", until).where(middle).groupBy(group).agg(F.avg(value).alias("median"))
