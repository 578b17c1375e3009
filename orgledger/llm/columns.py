"""Keep a table's further columns clear of the names that an operator uses while it works."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame


def set_aside(docs: DataFrame, own: Sequence[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(docs)``, which sees every column but ``own`` under a neutral name; names return afterwards."""
    neutral = {c: c if c in own else f"other{i}" for i, c in enumerate(docs.columns)}
    names = {n: c for c, n in neutral.items()}
    out = work(docs.toDF(*neutral.values()))
    return out.toDF(*(names.get(c, c) for c in out.columns))
