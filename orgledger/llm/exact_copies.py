"""Documents with equal text, found by narrowing groups before reading whole texts.

White space does not count.  One pass gives each text's length and the hash of its beginning; only
texts that share both with another are read and hashed in full.  Which documents those are reaches
the second pass as a screen of fixed size, so no text is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgledger.llm import screen
from orgledger.operators.sequence import splittable
from orgledger.session import scratch_path


def normalised(text: F.Column) -> F.Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[ \t\n\x0B\f\r]+", "")


def exact_copies(docs: DataFrame, prefix: int = 64, keep: Sequence[str] = ()) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the columns named in ``keep``.

    Of equal texts, the row with the most code points before normalisation stays, then the smallest
    ``doc_id``; rows that share that ``doc_id`` stay together.  A row without ``doc_id`` stays only
    where no copy has one.  Empty and null texts equal each other.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.struct("doc_id", *keep).alias("_keep"))
    path = scratch_path(spark, "text-sizes")
    bare = rows.select("doc_id", "_keep", normalised(F.col("text")).alias("bare"))
    bare.select(
        "doc_id", "_keep", F.length("bare").alias("length"), F.xxhash64(F.substring("bare", 1, prefix)).alias("head")
    ).write.parquet(path)
    sizes = spark.read.parquet(path)

    by_length = sizes.groupBy("length").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("length")
    same_length = sizes.join(by_length, "length", "left_semi")
    by_head = same_length.groupBy("length", "head").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("length", "head")
    suspects = screen.build(same_length.join(by_head, ["length", "head"], "left_semi"), "doc_id").checkpoint()

    hashed = screen.flag(rows, "doc_id", suspects).where("__hit").select(
        "doc_id", "_keep", F.length("text").cast("bigint").alias("n"), F.sha2(normalised(F.col("text")), 256).alias("digest")
    )
    path = scratch_path(spark, "text-digests")
    hashed.write.parquet(path)
    hashed = spark.read.parquet(path)
    order = F.struct(F.col("doc_id").isNotNull().alias("named"), "n", (-F.col("doc_id")).alias("id"))
    groups = hashed.groupBy("digest").agg(F.max(order).alias("best"), F.count(F.lit(1)).alias("group_size"))
    compared = hashed.join(splittable(groups.select("digest", (-F.col("best.id")).alias("keep_id"), "group_size")), "digest")
    # A text that the screen holds back has no copy.
    alone = screen.flag(sizes, "doc_id", suspects).where("not __hit")
    found = compared.select("doc_id", "keep_id", "group_size", "_keep").union(
        alone.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint"), "_keep")
    )
    return found.select("doc_id", "keep_id", "group_size", F.col("keep_id").eqNullSafe(F.col("doc_id")).alias("kept"), *(f"_keep.{c}" for c in keep))
