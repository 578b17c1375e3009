"""The profile store: keyed tables kept as versioned Parquet snapshots.

Parquet tables have no row-level writes, and overwriting a path that is being read destroys it.
A ``TableStore`` therefore writes every change as a new version folder ``<table>/v<N>`` and
reads the newest complete one.  The write operators are pure ``DataFrame -> DataFrame``
functions; saving is a separate step.  Conflict handling works on whole sets of rows with
grouped aggregation and anti joins, so a key repeated many times is combined map-side.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from orgledger.operators.pages import STORE_COLUMNS
from orgledger.operators.sequence import splittable
from orgledger.session import work_dir
from orgledger.sources.folders import WriteOnceFolders

# The columns a standardised profile table carries, in the order they are added.
STANDARD_COLUMNS = (
    "id",
    "name",
    "website",
    "budget",
    "cause",
    "geography",
    "mission",
    "vision",
    "programs_summary",
    "outcomes",
    "impact",
    "funding_needs",
    "match_rating",
    "fundable projects",
)

# The profile store's column specs: name, declared type and constraint.
PROFILE_SPECS = (
    "name TEXT",
    "rating REAL",
    "ein TEXT UNIQUE",
    "categories TEXT",
    "website TEXT",
    "address TEXT",
    "phone TEXT",
    "mission TEXT",
    "review TEXT",
    "nonprofitStatus TEXT",
)

_TYPES = {"TEXT": StringType(), "REAL": DoubleType(), "INTEGER": LongType()}


class ConflictError(RuntimeError):
    """Raised after an abort-on-conflict write rejected one or more batches."""

    def __init__(self, count: int, report_path: str):
        super().__init__(f"{count} batches rejected for conflicting keys; every conflict is in {report_path}")
        self.count = count
        self.report_path = report_path


def parse_specs(specs) -> tuple[StructType, str | None]:
    """Column specs (``"name TYPE [UNIQUE]"`` or ``{"name":..., "data_type":...}``) to a schema and key."""
    fields, key = [], None
    for spec in specs:
        if isinstance(spec, dict):
            name, rest = spec["name"], spec.get("data_type", "")
        else:
            parts = spec.strip().split(None, 1)
            name, rest = parts[0], parts[1] if len(parts) > 1 else ""
        words = rest.upper().split()
        dtype = _TYPES.get(words[0], StringType()) if words else StringType()
        if "UNIQUE" in words or ("PRIMARY" in words and "KEY" in words):
            key = name
        fields.append(StructField(name, dtype, True))
    return StructType(fields), key


# --- Versioned table storage -------------------------------------------------------------------


class TableStore:
    """A folder of tables, each a sequence of immutable Parquet versions.

    ``<root>/<table>/v<N>`` holds version N; ``_key`` records the table's unique key and
    ``_base`` may name an existing Parquet path adopted as version 0 without copying it.  Only
    folders with Spark's ``_SUCCESS`` marker count, so a failed write is never read, and no
    version is ever rewritten (see ``WriteOnceFolders``).  One writer per table is assumed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._folders = WriteOnceFolders(spark, self.root)

    def _table(self, table: str) -> WriteOnceFolders:
        return WriteOnceFolders(self.spark, f"{self.root}/{table}")

    def _versions(self, table: str) -> dict[int, str]:
        out = {int(n[1:]): p for n, p in self._table(table).complete(r"v\d+").items()}
        base = self._folders.read_text(f"{table}/_base")
        if base is not None:
            out[0] = base.strip()
        return out

    def versions(self, table: str) -> list[int]:
        return sorted(self._versions(table))

    def exists(self, table: str) -> bool:
        return bool(self._versions(table))

    def path(self, table: str, version: int | None = None) -> str:
        vs = self._versions(table)
        if not vs:
            raise KeyError(f"no table {table!r} in {self.root}")
        return vs[max(vs) if version is None else version]

    def read(self, table: str, version: int | None = None) -> DataFrame:
        return self.spark.read.parquet(self.path(table, version))

    def key(self, table: str) -> str | None:
        meta = self._folders.read_text(f"{table}/_key")
        return json.loads(meta)["key"] if meta else None

    def set_key(self, table: str, key: str | None) -> None:
        self._folders.write_text(f"{table}/_key", json.dumps({"key": key}))

    def adopt(self, table: str, path: str, key: str | None = None) -> None:
        """Use an existing Parquet table as version 0, without copying it."""
        self._folders.write_text(f"{table}/_base", path)
        if key is not None:
            self.set_key(table, key)

    def write(self, table: str, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as the next version, or as ``version`` unless that one is complete."""
        vs = self.versions(table)
        v = (vs[-1] + 1 if vs else 1) if version is None else version
        self._table(table).write(df, f"v{v}")
        return v

    def tables(self) -> list[str]:
        if not self._folders.exists(""):
            return []
        fs_root = self._folders
        names = [st.getPath().getName() for st in fs_root._fs.listStatus(fs_root.path("")) if st.isDirectory()]
        return sorted(n for n in names if not n.startswith("_") and self.exists(n))


def create_table(store: TableStore, table: str, specs=PROFILE_SPECS) -> DataFrame:
    """Create ``table`` from column specs unless it exists; an existing table is left as it is."""
    schema, key = parse_specs(specs)
    if not store.exists(table):
        store.write(table, store.spark.createDataFrame([], schema))
        store.set_key(table, key)
    elif store.key(table) is None and key is not None:
        store.set_key(table, key)
    return store.read(table)


# --- Write operators ---------------------------------------------------------------------------


def check_columns(store_df: DataFrame, writes: DataFrame, extra: tuple[str, ...] = ()) -> None:
    """Fail up front when a write carries a column the store lacks."""
    unknown = [c for c in writes.columns if c not in store_df.columns and c not in extra]
    if unknown:
        raise ValueError(f"columns not in the store: {unknown}")


def _conformed(df: DataFrame, like: DataFrame) -> list[Column]:
    return [(F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in like.schema.fields]


def conform(df: DataFrame, like: DataFrame) -> DataFrame:
    """``df`` with exactly the columns and types of ``like``; columns that it lacks become null."""
    return df.select(*_conformed(df, like))


def _one_per_key(store_df: DataFrame, writes: DataFrame, key: str, order: tuple[str, ...], pick) -> DataFrame:
    """The write that ``pick`` (``F.max`` or ``F.min``) chooses by ``order`` for each non-null key, in the store's columns."""
    row = F.struct(*order, *[c.alias(f"_{i}") for i, c in enumerate(_conformed(writes, store_df))]).alias("w")
    chosen = writes.where(F.col(key).isNotNull()).select(F.col(key).alias("k"), row).groupBy("k").agg(pick("w").alias("w"))
    return chosen.select(*[F.col(f"w._{i}").alias(c) for i, c in enumerate(store_df.columns)])


def upsert_replace(store_df: DataFrame, writes: DataFrame, key: str = "ein", order: tuple[str, ...] = ("batch_id", "seq")) -> DataFrame:
    """The last write per key (by ``order``) replaces the whole stored row.

    Columns a write leaves out become null.  Writes with a null key never conflict and are all
    added; stored rows whose key is never written stay.
    """
    check_columns(store_df, writes, order)
    new_rows = _one_per_key(store_df, writes, key, order, F.max)
    null_rows = conform(writes.where(F.col(key).isNull()), store_df)
    kept = store_df.join(new_rows.select(key), key, "left_anti")
    return conform(kept, store_df).unionByName(new_rows).unionByName(null_rows)


def insert_ignore(store_df: DataFrame, writes: DataFrame, key: str = "ein", order: tuple[str, ...] = ("batch_id", "seq")) -> DataFrame:
    """Stored rows win; among new keys the first write (by ``order``) wins."""
    check_columns(store_df, writes, order)
    new_rows = _one_per_key(store_df, writes, key, order, F.min)
    stored_keys = store_df.where(F.col(key).isNotNull()).select(key)
    added = new_rows.join(stored_keys, key, "left_anti")
    null_rows = conform(writes.where(F.col(key).isNull()), store_df)
    return store_df.unionByName(conform(added, store_df)).unionByName(null_rows)


@dataclass
class AbortResult:
    store: DataFrame
    conflicts: DataFrame
    accepted: DataFrame


def _decide(pairs: DataFrame, state: DataFrame, key: str, batch: str) -> DataFrame:
    """Decide every batch of ``state(batch, ok)`` that the decisions so far settle."""
    p = pairs.select(batch, key).join(splittable(state), batch)
    per_key = p.groupBy(key).agg(
        F.min(F.when(F.col("ok").isNull(), F.col(batch))).alias("first_open"),
        F.min(F.when(F.col("ok"), F.col(batch))).alias("first_accepted"),
    )
    view = p.where(F.col("ok").isNull()).select(batch, key).join(splittable(per_key), key)
    second = view.where(F.col(batch) > F.col("first_open")).groupBy(key).agg(F.min(batch).alias("second_open"))
    waits = F.when(F.col("first_open") != F.col(batch), F.col("first_open"))
    found = view.join(splittable(second), key, "left").groupBy(batch).agg(
        F.bool_or(F.coalesce(F.col("first_accepted") < F.col(batch), F.lit(False))).alias("blocked"),
        F.min(waits).alias("before"),
        # Whether one open batch alone comes before this one, over all keys.
        (F.bool_and(waits.isNull() | F.col("second_open").eqNullSafe(F.col(batch))) & F.min(waits).eqNullSafe(F.max(waits))).alias("alone"),
    )
    decided = F.when(F.col("ok").isNotNull(), F.col("ok")).when(F.col("blocked"), False).when(F.col("before").isNull(), True)
    state = state.join(found, batch, "left").select(batch, decided.alias("ok"), F.when(F.col("alone"), F.col("before")).alias("before")).checkpoint()
    return _follow_chains(state, batch)


def _follow_chains(state: DataFrame, batch: str) -> DataFrame:
    """Decide open batches that depend on the one ``before`` them alone, directly or through others.

    Such a batch is accepted exactly when the one before is rejected.  Each step replaces a batch's
    link by the link of the batch it leads to, so a chain of n batches takes log2(n) steps.
    """
    links = state.where("ok is null and before is not null").select(batch, F.col("before").alias("to"), F.lit(True).alias("flip")).checkpoint()
    while links.limit(1).count():
        onward = links.select(F.col(batch).alias("to"), F.col("to").alias("next"), F.col("flip").alias("again"))
        longer = links.join(onward, "to", "left").select(
            batch,
            F.coalesce("next", "to").alias("to"),
            (F.col("flip") != F.coalesce("again", F.lit(False))).alias("flip"),
            F.col("next").isNotNull().alias("moved"),
        ).checkpoint()
        if not longer.where("moved").limit(1).count():
            break
        links = longer.drop("moved")
    ends = state.select(F.col(batch).alias("to"), F.col("ok").alias("end"))
    followed = links.join(ends, "to").select(batch, (F.col("end") != F.col("flip")).alias("then"))
    return state.join(followed, batch, "left").select(batch, F.coalesce("ok", "then").alias("ok")).checkpoint()


def insert_abort(
    store_df: DataFrame,
    writes: DataFrame,
    key: str = "ein",
    batch: str = "batch_id",
    order: str = "seq",
) -> AbortResult:
    """Apply batches in order; a batch holding any conflicting key is rejected whole.

    A key conflicts when it is already stored (the original rows or an earlier accepted batch)
    or occurs twice in its batch.  Acceptance of a batch depends on earlier acceptances, so
    batches are decided in rounds: a batch is rejected as soon as an earlier accepted batch holds
    one of its keys, and accepted once every earlier batch sharing one of its keys is decided.
    Where a single open batch stands in the way, its decision settles the later one's, and chains of
    such batches are followed in steps that double in length (see `_follow_chains`).
    Each round groups distinct (batch, key) pairs, so no pairs of batches are ever formed.  The
    earliest undecided batch is always decided, so the rounds end.
    """
    check_columns(store_df, writes, (batch, order))
    work_dir(writes.sparkSession)
    keyed = writes.where(F.col(key).isNotNull())
    pairs = keyed.groupBy(batch, key).agg(F.count(F.lit(1)).alias("n"))
    stored0 = store_df.where(F.col(key).isNotNull()).select(key).distinct().withColumn("in_store", F.lit(True))
    pairs = pairs.join(splittable(stored0), key, "left").select(
        batch, key, (F.col("n") > 1).alias("repeated"), F.coalesce("in_store", F.lit(False)).alias("in_store")
    )
    pairs = pairs.checkpoint()
    own = pairs.groupBy(batch).agg(F.bool_or(F.col("repeated") | F.col("in_store")).alias("reject"))
    # decision: True accepted, False rejected, null undecided; a batch without keys cannot conflict.
    decision = F.when(F.col("reject").isNull(), True).when(F.col("reject"), False)
    state = writes.select(batch).distinct().join(own, batch, "left").select(batch, decision.alias("ok")).checkpoint()
    while state.where(F.col("ok").isNull()).limit(1).count():
        state = _decide(pairs, state, key, batch)
    accepted = state.where(F.col("ok")).select(batch)
    rejected = state.where(~F.col("ok")).select(batch)
    # Keys already stored before each batch: original rows or the earliest accepted batch.
    first_acc = pairs.join(accepted, batch).groupBy(key).agg(F.min(batch).alias("acc_batch"))
    conflicts = (
        pairs.join(rejected, batch)
        .join(first_acc, key, "left")
        .select(
            batch,
            key,
            F.when(F.col("in_store") | F.coalesce(F.col("acc_batch") < F.col(batch), F.lit(False)), "stored")
            .when(F.col("repeated"), "repeated")
            .alias("conflict"),
        )
        .where(F.col("conflict").isNotNull())
    )
    acc_writes = writes.join(accepted, batch, "left_semi")
    new_store = store_df.unionByName(conform(acc_writes, store_df))
    return AbortResult(new_store, conflicts, accepted)


def append_rows(store_df: DataFrame, writes: DataFrame, order: tuple[str, ...] = ("batch_id", "seq")) -> DataFrame:
    """Add every written row to a table without a key, where nothing conflicts and copies stay."""
    check_columns(store_df, writes, order)
    return store_df.unionByName(conform(writes, store_df))


def delete_by_key(store_df: DataFrame, keys: DataFrame, key: str = "ein") -> DataFrame:
    """Remove rows whose key equals one of ``keys``; null keys delete nothing and stay."""
    ks = keys.where(F.col(key).isNotNull()).select(key).distinct()
    return store_df.join(ks, key, "left_anti").select(*store_df.columns)


def add_missing_columns(df: DataFrame, columns=STANDARD_COLUMNS) -> DataFrame:
    """Append the standard columns a table lacks, as text nulls, in order; idempotent.

    Existing names are compared case-insensitively, so an ``ID`` column counts as ``id``.
    """
    have = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in have]
    return df.withColumns({c: F.lit(None).cast("string") for c in missing}) if missing else df


def backfill_columns(df: DataFrame, pairs=(("id", "ein"), ("cause", "categories"))) -> DataFrame:
    """Set each target from its source where the source exists and is non-null (source wins)."""
    out = df
    for target, source in pairs:
        names = {c.lower(): c for c in out.columns}
        if target.lower() not in names:
            out = out.withColumn(target, F.lit(None).cast("string"))
            names[target.lower()] = target
        t = names[target.lower()]
        if source.lower() in names:
            src = F.col(f"`{names[source.lower()]}`").cast("string")
            out = out.withColumn(t, F.coalesce(src, F.col(f"`{t}`")))
    return out


def standardize(df: DataFrame) -> DataFrame:
    """Add the standard columns, then fill id and cause from ein and categories."""
    return backfill_columns(add_missing_columns(df))


def select_columns(df: DataFrame, selection: list[str] | None = None) -> DataFrame:
    """All columns, or a list of columns or SQL expressions."""
    return df.selectExpr(*selection) if selection else df


def query_table(spark: SparkSession, df: DataFrame, table: str, condition: str = "", selection: list[str] | None = None) -> DataFrame:
    """Run ``SELECT <selection> FROM <table> <condition>`` in Spark SQL over ``df``.

    ``condition`` is any text that may follow ``FROM table`` (WHERE, GROUP BY, ORDER BY, LIMIT,
    joins with other registered views).  The dialect is Spark SQL.
    """
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", table):
        raise ValueError(f"bad table name {table!r}")
    df.createOrReplaceTempView(table)
    sel = ", ".join(selection) if selection else "*"
    return spark.sql(f"SELECT {sel} FROM {table} {condition}")


# --- Expected-result SQL (DuckDB dialect, tables registered as views under their names) -------------

_STORE_COLS = ", ".join(STORE_COLUMNS)

CREATE_TABLE_SQL = "SELECT * FROM profiles"

UPSERT_REPLACE_SQL = f"""
WITH last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ein ORDER BY batch_id DESC, seq DESC) AS rn
                 FROM profile_writes WHERE ein IS NOT NULL) WHERE rn = 1)
SELECT {_STORE_COLS} FROM profiles p WHERE ein IS NULL OR ein NOT IN (SELECT ein FROM last)
UNION ALL SELECT {_STORE_COLS} FROM last
UNION ALL SELECT {_STORE_COLS} FROM profile_writes WHERE ein IS NULL
"""

UPSERT_LATEST_BATCH_SQL = UPSERT_REPLACE_SQL.replace("profile_writes", "(SELECT * FROM profile_writes WHERE batch_id = (SELECT max(batch_id) FROM profile_writes))")

INSERT_IGNORE_SQL = f"""
WITH first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ein ORDER BY batch_id, seq) AS rn
                 FROM profile_writes WHERE ein IS NOT NULL) WHERE rn = 1)
SELECT {_STORE_COLS} FROM profiles
UNION ALL SELECT {_STORE_COLS} FROM first WHERE ein NOT IN (SELECT ein FROM profiles WHERE ein IS NOT NULL)
UNION ALL SELECT {_STORE_COLS} FROM profile_writes WHERE ein IS NULL
"""

DELETE_BY_KEY_SQL = f"""
SELECT {_STORE_COLS} FROM profiles
WHERE ein IS NULL OR ein NOT IN (SELECT ein FROM ein_removals WHERE ein IS NOT NULL)
"""

BACKFILL_SQL = f"SELECT {_STORE_COLS}, ein AS id, categories AS cause FROM profiles"

TABLE_SELECT_SQL = "SELECT ein FROM profiles"

TABLE_QUERY_SQL = f"SELECT {_STORE_COLS} FROM profiles WHERE rating > 80"

STANDARDIZE_SQL = f"""
SELECT {_STORE_COLS}, ein AS id, NULL::VARCHAR AS budget, categories AS cause, NULL::VARCHAR AS geography,
       NULL::VARCHAR AS vision, NULL::VARCHAR AS programs_summary, NULL::VARCHAR AS outcomes, NULL::VARCHAR AS impact,
       NULL::VARCHAR AS funding_needs, NULL::VARCHAR AS match_rating, NULL::VARCHAR AS "fundable projects"
FROM profiles
"""
