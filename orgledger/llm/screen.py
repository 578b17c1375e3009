"""A screen of fixed size that tells which rows of a large table can match a set of keys.

The keys set bits in a table of ``bits`` bits, stored 64 to a row, so its size never depends on the
data and it can be broadcast whole.  A row whose bit is unset matches no key; a row whose bit is
set may match one, so callers still compare in full.  More keys than bits only let more rows pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgledger.llm.columns import set_aside

#: A power of two.
BITS = 1 << 23


def _slot(key: F.Column, bits: int) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(bits))


def build(keys: DataFrame, column: str, bits: int = BITS) -> DataFrame:
    """The screen of one column's values: at most ``bits / 64`` rows of ``(__word, __mask)``."""
    mask = F.expr("shiftleft(1L, cast(__slot % 64 as int))")
    slots = keys.select(_slot(F.col(column), bits).alias("__slot"))
    return slots.groupBy(F.expr("__slot div 64").alias("__word")).agg(F.bit_or(mask).alias("__mask"))


def flag(rows: DataFrame, column: str, screen: DataFrame, bits: int = BITS) -> DataFrame:
    """``rows`` plus ``__hit``: whether ``column`` may be among the screen's keys."""
    slotted = rows.withColumn("__slot", _slot(F.col(column), bits)).withColumn("__word", F.expr("__slot div 64"))
    hit = F.expr("shiftright(__mask, cast(__slot % 64 as int)) & 1 = 1")
    joined = slotted.join(F.broadcast(screen), "__word", "left")
    return joined.withColumn("__hit", F.coalesce(hit, F.lit(False))).select(*rows.columns, "__hit")


def exclude(rows: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``column`` is not among ``keys``; only rows that may be among them are shuffled."""
    keys = keys.select(F.col(key).alias("__key")).checkpoint()

    def without(rows: DataFrame) -> DataFrame:
        flagged = flag(rows, column, build(keys, "__key").checkpoint())
        unsure = flagged.where("__hit").join(keys, F.col(column) == F.col("__key"), "left_anti")
        return flagged.where("not __hit").union(unsure).drop("__hit")

    return set_aside(rows, [column], without)


def bit_table(keys: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """The same idea for tasks in Python, over a column of hashes: ``bits`` bits as bytes."""
    slot = F.pmod(F.col(column), F.lit(bits))
    spread = keys.select(slot.alias("slot")).selectExpr("slot div 8 as byte", "shiftleft(1, cast(slot % 8 as int)) as bit")
    rows = spread.groupBy("byte").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(bits // 8, dtype=np.uint8)
    table[rows.column("byte").to_numpy()] = rows.column("bits").to_numpy()
    return table


def marked(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be among the keys of a bit table."""
    slot = hashes & np.uint64(len(table) * 8 - 1)
    return (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
