"""Find the organisation behind registry rows that arrive without a usable key.

Rows are compared with organisations that share an address or name with them.  Each field that agrees or
differs adds its weight of evidence, learnt from the registry itself: how often rows of one organisation agree
on the field, against how often any two organisations do.  A row gets a key only where the evidence outweighs
the number of organisations it was chosen from.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgledger.operators.sequence import splittable
from orgledger.session import work_dir

WORD = r"[\p{L}\p{M}\p{Nd}]+"
#: Fields compared as a whole; names are compared by their words.
FIELDS = ("name", "zip", "city", "street", "ruling", "group")


def _plain(text: Column) -> Column:
    """The words of a text in upper case; null if there are none."""
    return F.nullif(F.array_join(F.regexp_extract_all(F.upper(text), F.lit(WORD), 0), " "), F.lit(""))


def comparable(rows: DataFrame) -> DataFrame:
    """``file_id, line_no, ein, published_at`` of registry rows, and `FIELDS` in a form that can be compared."""
    digits = F.regexp_extract("ZIP", r"^\s*([0-9]{1,5})", 1)
    return rows.select(
        "file_id", "line_no", "ein", "published_at",
        _plain(F.col("NAME")).alias("name"),
        F.when(digits != "", F.lpad(digits, 5, "0")).alias("zip"),
        _plain(F.col("CITY")).alias("city"),
        _plain(F.col("STREET")).alias("street"),
        F.when(F.col("RULING").rlike(r"^[0-9]{6}\z"), F.col("RULING")).alias("ruling"),
        F.when(F.col("GROUP").rlike(r"[1-9]"), F.col("GROUP")).alias("group"),
    )


def _same_name(a: Column, b: Column) -> Column:
    """Whether the shorter of two names has all but a fifth of its words in the longer one."""
    a, b = F.array_distinct(F.split(a, " ")), F.array_distinct(F.split(b, " "))
    return F.size(F.array_intersect(a, b)) >= 0.8 * F.least(F.size(a), F.size(b))


def _agree(field: str, a: str, b: str) -> Column:
    a, b = F.col(f"{a}.{field}"), F.col(f"{b}.{field}")
    return _same_name(a, b) if field == "name" else a == b


def field_weights(known: DataFrame, orgs: DataFrame) -> dict[str, tuple[float, float]]:
    """For each field the evidence, in bits, of agreement and of difference.

    ``known`` are rows with a key and ``orgs`` the organisations they are compared with.
    """
    pairs = known.select("ein", F.struct(*FIELDS).alias("a")).join(splittable(orgs.select("ein", F.struct(*FIELDS).alias("b"))), "ein")
    # Rows from which an organisation took its values agree with it anyway, so they are left out.
    others = pairs.where("a != b")
    same = others.agg(*[F.avg(_agree(f, "a", "b").cast("double")).alias(f) for f in FIELDS]).first()
    weights = {}
    for field in FIELDS:
        counts = orgs.where(F.col(field).isNotNull()).groupBy(field).agg(F.count(F.lit(1)).cast("double").alias("n"))
        total, squares = counts.agg(F.sum("n"), F.sum(F.col("n") * F.col("n"))).first()
        if total:
            chance = min(0.99, squares / total**2)
            usual = min(0.999, max(same[field] if same[field] is not None else 0.9, chance))
            weights[field] = math.log2(usual / chance), min(0.0, math.log2((1 - usual) / (1 - chance)))
        else:
            weights[field] = 0.0, 0.0
    return weights


def _search_keys() -> Column:
    """Combinations of fields that few organisations share."""
    first = F.split("name", " ")[0]
    combinations = [("name", "city"), ("name", "zip"), (first, "zip"), ("street", "city"), ("name", "street"), ("name", "city", "ruling")]
    # A hash is null-free, so combinations with a missing part are left out beforehand.
    keys = []
    for i, parts in enumerate(combinations):
        present = reduce(lambda a, b: a & b, [(F.col(p) if isinstance(p, str) else p).isNotNull() for p in parts])
        keys.append(F.when(present, F.xxhash64(F.lit(i), *parts)))
    return F.explode(F.array_compact(F.array(*keys)))


def recover_keys(rows: DataFrame, certainty: float = 0.99) -> DataFrame:
    """``file_id, line_no, ein`` for each row whose ``ein`` is null: that of its organisation, null if none is likely.

    ``rows`` are registry rows with ``ein`` (the normalised key) and ``published_at``.  ``certainty`` is the
    probability that a link must reach, if all organisations were equally likely beforehand.  Each combination
    of fields leads to the first and the last organisation that have it, so one that many share adds no more
    candidates than another; the others have narrower combinations.
    """
    work_dir(rows.sparkSession)
    table = comparable(rows).checkpoint()
    known, lost = table.where("ein is not null"), table.where("ein is null")
    newest = F.struct("published_at", "file_id", "line_no")
    orgs = known.groupBy("ein").agg(
        *[F.max_by(f, F.when(F.col(f).isNotNull(), newest)).alias(f) for f in FIELDS]
    ).checkpoint()
    weights = field_weights(known, orgs)
    needed = math.log2(max(1, orgs.count())) + math.log2(certainty / (1 - certainty))

    spots = known.select("ein", _search_keys().alias("key")).groupBy("key").agg(F.array_distinct(F.array(F.min("ein"), F.max("ein"))).alias("eins"))
    place = ["file_id", "line_no"]
    found = lost.select(*place, F.struct(*FIELDS).alias("a"), _search_keys().alias("key")).join(splittable(spots), "key")
    candidates = found.select(*place, "a", F.explode("eins").alias("ein")).distinct()
    compared = candidates.join(splittable(orgs.select("ein", F.struct(*FIELDS).alias("b"))), "ein")
    score = F.lit(0.0)
    for field, (agrees, differs) in weights.items():
        score = score + F.coalesce(F.when(_agree(field, "a", "b"), agrees).otherwise(F.when(_agree(field, "a", "b").isNotNull(), differs)), F.lit(0.0))
    scored = compared.select(*place, F.struct(score.alias("score"), "ein").alias("s"))
    best = scored.groupBy(*place).agg(F.max("s").alias("s")).where(F.col("s.score") >= needed).select(*place, "s.ein")
    return lost.select(*place).join(best, place, "left")


def recovery_quality(found: DataFrame, hidden: DataFrame) -> DataFrame:
    """How many of ``hidden(file_id, line_no, ein, findable)`` were found, wrongly linked, or left without a key.

    One row per value of ``findable``, which tells whether the row's organisation has other rows with its key.
    """
    links = hidden.join(found.withColumnRenamed("ein", "linked"), ["file_id", "line_no"])
    right = F.col("findable") & (F.col("linked") == F.col("ein"))
    return links.groupBy("findable").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(right).alias("found"), F.count_if(F.col("linked").isNotNull() & ~right).alias("wrong")
    )
