"""The registry over time: what is known of each organisation, and how the registry grew.

Filings are ordered by their file's release, then file and line.  Everything is grouped by key with
mergeable aggregates, so an organisation with very many filings costs one record per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgledger.operators.registry import _NORM_EIN, _NULL_TOKENS_SQL, normalised_ein, state_group
from orgledger.sources.registry_files import REGISTRY_COLUMNS, null_if_token

FIELDS = tuple(c for c in REGISTRY_COLUMNS if c != "EIN")


def _filings(extract_files: DataFrame, registry: DataFrame) -> DataFrame:
    """Filings with a usable ``ein``, their ``published_at`` and ``place`` in time."""
    rows = registry.withColumn("_ein", normalised_ein(F.col("EIN"))).drop("EIN").where("_ein is not null").withColumnRenamed("_ein", "ein")
    dated = rows.join(extract_files.select("file_id", "published_at"), "file_id", "left")
    return dated.withColumn("place", F.struct("published_at", "file_id", "line_no"))


def last_known(extract_files: DataFrame, registry: DataFrame) -> DataFrame:
    """One record per organisation: each field's value from the newest filing in which it is filled.

    ``older`` names the fields that the newest filing of all lacks and an older one supplies.
    """
    rows = _filings(extract_files, registry)

    def filled(c: str):
        value = null_if_token(F.col(f"`{c}`"))
        return F.when(value.rlike(r"\S"), F.struct("place", value.alias("value")))

    known = rows.groupBy("ein").agg(F.max("place").alias("newest"), *[F.max(filled(c)).alias(c) for c in FIELDS])
    older = F.array_compact(F.array(*[F.when(F.col(f"`{c}`.place") != F.col("newest"), F.lit(c)) for c in FIELDS]))
    return known.select("ein", *[F.col(f"`{c}`.value").alias(c) for c in FIELDS], older.alias("older"))


def growth(extract_files: DataFrame, registry: DataFrame) -> DataFrame:
    """Organisations, new ones and total assets per month and state, as known at each month's end.

    An organisation counts from its first filing on, with its latest known state and assets.  Only
    months in which it filed are looked at: each adds to its new state and takes away from the one
    before, and the months between follow by summing up.
    """
    digits = F.when(F.col("ASSET_AMT").rlike(r"^[0-9]+\z"), F.col("ASSET_AMT").cast("decimal(38,0)"))
    rows = _filings(extract_files, registry).where("published_at is not null").select(
        "ein", "place", F.trunc("published_at", "month").alias("month"), state_group(F.col("STATE")).alias("state"), digits.alias("assets")
    )

    def latest(c: str):
        return F.max_by(c, F.when(F.col(c).isNotNull(), F.col("place"))).alias(c)

    months = rows.groupBy("ein", "month").agg(latest("state"), latest("assets"))
    # An organisation has one row per month at most.
    past = Window.partitionBy("ein").orderBy("month")
    now = F.struct(
        F.last("state", ignorenulls=True).over(past).alias("state"),
        F.coalesce(F.last("assets", ignorenulls=True).over(past), F.lit(0)).cast("decimal(38,0)").alias("assets"),
    )
    moves = months.select("ein", "month", now.alias("now")).withColumn("before", F.lag("now").over(past)).checkpoint()
    first = F.col("before").isNull()
    come = moves.select("month", "now.state", F.lit(1).alias("orgs"), first.cast("int").alias("new_orgs"), F.col("now.assets").alias("assets"))
    gone = moves.where(~first).select("month", "before.state", F.lit(-1), F.lit(0), -F.col("before.assets"))
    changes = come.union(gone).groupBy("state", "month").agg(*[F.sum(c).alias(c) for c in ("orgs", "new_orgs", "assets")])
    last = changes.agg(F.max("month").alias("end")).first()["end"]
    following = F.explode(F.sequence("month", F.lit(last).cast("date"), F.expr("interval 1 month"))).alias("month")
    every = changes.groupBy("state").agg(F.min("month").alias("month")).select("state", following)
    same = every["state"].eqNullSafe(changes["state"]) & (every["month"] == changes["month"])
    filled = every.join(changes, same, "left").select(every["month"], every["state"], "orgs", "new_orgs", "assets")
    so_far = Window.partitionBy("state").orderBy("month")
    return filled.select(
        "month", "state",
        F.sum("orgs").over(so_far).alias("orgs"),
        F.coalesce("new_orgs", F.lit(0)).cast("bigint").alias("new_orgs"),
        F.sum("assets").over(so_far).cast("decimal(38,0)").alias("total_assets"),
    ).where("orgs > 0")


# --- Expected-result SQL (DuckDB dialect, tables registered as views under their names) -------------

_ROWS = f"""r AS (
  SELECT * FROM (SELECT {_NORM_EIN} AS ein, g.* EXCLUDE (EIN), f.published_at, struct_pack(p := f.published_at, f := g.file_id, l := g.line_no) AS place
                 FROM registry g LEFT JOIN extract_files f ON g.file_id = f.file_id) WHERE ein IS NOT NULL)"""


def _filled(c: str) -> str:
    return f"""(regexp_matches("{c}", '\\S') AND "{c}" NOT IN {_NULL_TOKENS_SQL})"""


LAST_KNOWN_SQL = f"""
WITH {_ROWS}
SELECT ein, {", ".join(f'arg_max("{c}", place) FILTER ({_filled(c)}) AS "{c}"' for c in FIELDS)},
       list_filter([{", ".join(f"CASE WHEN max(place) FILTER ({_filled(c)}) <> max(place) THEN '{c}' END" for c in FIELDS)}], lambda x: x IS NOT NULL) AS older
FROM r GROUP BY ein
"""

GROWTH_SQL = f"""
WITH {_ROWS},
s AS (SELECT ein, place, date_trunc('month', published_at)::DATE AS month,
             CASE WHEN regexp_full_match(ASSET_AMT, '[0-9]+') THEN CAST(ASSET_AMT AS DECIMAL(38, 0)) END AS assets,
             CASE WHEN upper(regexp_replace(STATE, '^\\s+|\\s+$', '', 'g')) NOT IN ('', 'NA') THEN upper(regexp_replace(STATE, '^\\s+|\\s+$', '', 'g')) END AS state
      FROM r WHERE published_at IS NOT NULL),
m AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM s),
k AS (SELECT m.month, ein, arg_max(state, place) FILTER (state IS NOT NULL) AS state,
             coalesce(arg_max(assets, place) FILTER (assets IS NOT NULL), 0) AS assets, min(s.month) = m.month AS fresh
      FROM m JOIN s ON s.month <= m.month GROUP BY m.month, ein)
SELECT month, state, count(*) AS orgs, count(*) FILTER (fresh) AS new_orgs, CAST(sum(assets) AS DECIMAL(38, 0)) AS total_assets
FROM k GROUP BY month, state
"""
