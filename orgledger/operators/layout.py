"""Learn where profile fields stand on pages whose layout changed, from profiles that are known already.

Pages hold their data as pairs of a name and a value.  Where a page's known value turns up again, the name
before it is a candidate for the field.  Each candidate is then tried as a rule: the one that gives most known
pages exactly their value, missing ones included, is kept with its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgledger.functions import payload as P
from orgledger.functions.json_text import decode_json_string
from orgledger.operators.pages import with_payloads, with_scripts

_PAIR = r'"((?:[^"\\]++|\\.)++)"\s*+:\s*+(' + P.JSON_STRING + r"|\d++(?:\.\d++)?)"


def _payloads(pages: DataFrame) -> DataFrame:
    return with_payloads(with_scripts(pages)).drop("scripts")


def _read(dtype: str, name: str) -> Column:
    """A field under a given name, read as `profile_extract` reads it."""
    texts = F.col("payloads")
    return P.rating(texts, name) if dtype == "double" else P.string_field(texts, name)


def learn_layout(pages: DataFrame, known: DataFrame, candidates: int = 5) -> DataFrame:
    """One rule per field: ``field, type, name, share, pages``.

    ``pages(fetch_id, html)`` have the new layout; ``known`` holds ``fetch_id`` and the fields to find, text or
    double.  ``share`` is the part of the ``pages`` known pages to which the rule gives their value.  The
    ``candidates`` names that stand before most known values are tried; a field found nowhere has no rule.
    """
    fields = {name: dtype for name, dtype in known.dtypes if name != "fetch_id"}
    both = _payloads(pages).join(known.select("fetch_id", F.struct(*fields).alias("known")), "fetch_id")

    pairs = F.flatten(
        F.transform(
            "payloads",
            lambda t: F.arrays_zip(F.regexp_extract_all(t["text"], F.lit(_PAIR), 1).alias("name"), F.regexp_extract_all(t["text"], F.lit(_PAIR), 2).alias("raw")),
        )
    )
    value = F.when(F.col("p.raw").startswith('"'), decode_json_string(F.col("p.raw"))).otherwise(F.col("p.raw"))
    seen = both.select("fetch_id", "known", F.explode(pairs).alias("p")).select("fetch_id", "known", F.col("p.name").alias("name"), value.alias("value"))
    same = F.array(*[F.when(F.col("value").try_cast(t) == F.col(f"known.{f}"), F.lit(f)) for f, t in fields.items()])
    hits = seen.select("fetch_id", "name", F.explode(F.array_compact(same)).alias("field")).distinct().groupBy("field", "name").count().checkpoint()

    tried = {f: [r["name"] for r in hits.where(F.col("field") == f).orderBy(F.desc("count"), "name").limit(candidates).collect()] for f in fields}
    rules = [(f, n) for f, names in tried.items() for n in names]
    right = [F.avg(_read(fields[f], n).eqNullSafe(F.col(f"known.{f}")).cast("double")) for f, n in rules]
    total, *shares = both.agg(F.count(F.lit(1)), *right).first()
    best = {}
    for (field, name), share in zip(rules, shares):
        if share is not None and share > best.get(field, (0.0, ""))[0]:
            best[field] = share, name
    rows = [(f, fields[f], name, share, total) for f, (share, name) in best.items()]
    return pages.sparkSession.createDataFrame(rows, "field string, type string, name string, share double, pages bigint")


def read_layout(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``fetch_id`` and each field of ``rules`` as found on ``pages(fetch_id, html)``; one row per ``fetch_id``."""
    found = [_read(r["type"], r["name"]).alias(r["field"]) for r in rules.collect()]
    return _payloads(pages).select("fetch_id", *found).dropDuplicates(["fetch_id"])
