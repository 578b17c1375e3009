"""Reports over the store, the archive and the registry.

Per-group "top" and "latest" questions are answered with grouped aggregation (combined
map-side) rather than windows over whole groups, so a group holding a third of the rows does
not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgledger.operators import pages as PG
from orgledger.operators.pages import STORE_COLUMNS
from orgledger.operators.registry import latest_per_ein, normalised_ein, state_group
from orgledger.operators.ingest import records_for, stored_keys
from orgledger.operators.sequence import with_previous
from orgledger.operators.store import conform
from orgledger.session import work_dir
from orgledger.sources.registry_files import REGISTRY_COLUMNS

OUTCOMES = ("ok", "empty_body", "http_error", "no_response")


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` for every table, empty ones included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def field_coverage(store: DataFrame) -> DataFrame:
    """Per column: rows where it is filled, exactly '' (text only) and null."""
    aggs = []
    types = dict(store.dtypes)
    for c in store.columns:
        col = F.col(f"`{c}`")
        empty = (col == "") if types[c] == "string" else F.lit(False)
        aggs += [
            F.count_if(col.isNotNull() & ~F.coalesce(empty, F.lit(False))).alias(f"{c}__f"),
            F.count_if(F.coalesce(empty, F.lit(False))).alias(f"{c}__e"),
            F.count_if(col.isNull()).alias(f"{c}__m"),
        ]
    one = store.agg(*aggs)
    arr = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}__f`").alias("filled"), F.col(f"`{c}__e`").alias("empty"), F.col(f"`{c}__m`").alias("missing")) for c in store.columns]
    )
    return one.select(F.inline(arr))


def request_outcome():
    return (
        F.when(F.col("status").isNull(), "no_response")
        .when(F.col("status") != 200, "http_error")
        .when(F.coalesce(F.octet_length("content") > 0, F.lit(False)), "ok")
        .otherwise("empty_body")
    )


def distinct_requests(archive: DataFrame) -> DataFrame:
    """Requests without bodies, one per fetch_id, with ``outcome`` and ``ok``."""
    slim = archive.select(
        "fetch_id", "run_id", "ein", "url", "requested_at", "status", "error", request_outcome().alias("outcome")
    )
    return slim.dropDuplicates(["fetch_id"]).withColumn("ok", F.col("outcome") == "ok")


def fetch_outcomes_by_run(archive: DataFrame) -> DataFrame:
    r = distinct_requests(archive)
    return r.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES],
        F.count_distinct("ein").alias("distinct_eins"),
        F.min("requested_at").cast("timestamp").alias("first_at"),
        F.max("requested_at").cast("timestamp").alias("last_at"),
    )


def retry_queue(archive: DataFrame, store: DataFrame) -> DataFrame:
    """Keys whose latest request failed and that are not stored: the next run's retries."""
    r = distinct_requests(archive)
    per = r.groupBy("ein").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.col("ok")).alias("failures"),
        F.max(F.struct("requested_at", "fetch_id", "ok", "status", "error")).alias("l"),
    )
    failed = per.where(~F.col("l.ok")).join(stored_keys(store), "ein", "left_anti")
    return failed.select(
        "ein", "attempts", "failures", F.col("l.requested_at").cast("timestamp").alias("last_at"), F.col("l.status").alias("last_status"), F.col("l.error").alias("last_error")
    )


def cause_counts(store: DataFrame) -> DataFrame:
    """Per cause named in ``categories``: organisations listing it and their mean rating."""
    causes = F.array_distinct(F.filter(F.split(F.col("categories"), ", ", -1), lambda x: x != ""))
    rows = store.where(F.col("categories").isNotNull()).select(F.explode(causes).alias("cause"), "rating")
    return rows.groupBy("cause").agg(F.count(F.lit(1)).alias("orgs"), F.avg("rating").alias("mean_rating"))


def state_pairs(registry: DataFrame, store: DataFrame) -> DataFrame:
    """Distinct (state, ein) of registry rows joined exactly to rated stored profiles."""
    reg = registry.where(F.col("EIN").isNotNull()).select(state_group(F.col("STATE")).alias("state"), F.col("EIN").alias("ein")).distinct()
    rated = store.where(F.col("rating").isNotNull()).select("ein", "name", "rating")
    # A key stored twice still gives one pair: its highest rating (then name) is kept.
    pairs = reg.join(rated, "ein").groupBy("state", "ein").agg(F.max(F.struct("rating", "name")).alias("r"))
    return pairs.select("state", "ein", F.col("r.name").alias("name"), F.col("r.rating").alias("rating"))


def top_k_values(df: DataFrame, group: str, value: str, k: int) -> DataFrame:
    """Per group, the distinct values ranked within the top ``k``: ``group, value, rank``.

    ``rank`` is 1 plus the number of rows with a strictly greater value, so ties share a rank.
    Rows are first reduced to (group, value, count), so a window holds a group's distinct values,
    however many rows the group has.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.partitionBy(group).orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    rank = F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1
    return counts.select(group, value, rank.alias("rank")).where(F.col("rank") <= k)


def top_rated_per_state(registry: DataFrame, store: DataFrame, k: int = 3) -> DataFrame:
    """The k best-rated stored organisations per registry state, ties at the cut kept."""
    work_dir(registry.sparkSession)
    pairs = state_pairs(registry, store).select(F.coalesce("state", F.lit("\u0000")).alias("g"), "state", "ein", "name", "rating")
    # The pairs feed the top-k search and the final join; compute them once.
    pairs = pairs.checkpoint(eager=True)
    ranks = top_k_values(pairs.select("g", "rating"), "g", "rating", k)
    return pairs.join(ranks, ["g", "rating"]).select("state", "ein", "name", "rating", F.col("rank").cast("int").alias("rank"))


def approx_rating_quantiles(registry: DataFrame, store: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of ratings per state, from a mergeable quantile sketch."""
    pairs = state_pairs(registry, store)
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return pairs.groupBy("state").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "state", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def registry_profile_coverage(registry: DataFrame, store: DataFrame) -> DataFrame:
    reg = registry.where(F.col("EIN").isNotNull()).select(state_group(F.col("STATE")).alias("state"), F.col("EIN").alias("ein")).distinct()
    marked = reg.join(stored_keys(store).withColumn("stored", F.lit(True)), "ein", "left")
    out = marked.groupBy("state").agg(F.count(F.lit(1)).alias("registry_eins"), F.count_if(F.col("stored").isNotNull()).alias("stored_eins"))
    return out.select(
        "state",
        "registry_eins",
        "stored_eins",
        (F.col("registry_eins") - F.col("stored_eins")).alias("pending_eins"),
        (F.col("stored_eins") / F.col("registry_eins")).cast("double").alias("coverage"),
    )


def rated_in_states(registry: DataFrame, store: DataFrame, states=("MI", "GA"), above: float = 80.0) -> DataFrame:
    """Organisations filed in the given states (exact STATE text) and rated above ``above``."""
    reg = registry.where(F.col("STATE").isin(*states) & F.col("EIN").isNotNull()).select(F.col("EIN").alias("ein"), F.col("STATE").alias("state")).distinct()
    rated = store.where(F.col("rating") > above).select("ein", "name", "rating")
    # One row per (ein, state) even when a key is stored twice: the highest rating is kept.
    pairs = reg.join(rated, "ein").groupBy("ein", "state").agg(F.max(F.struct("rating", "name")).alias("r"))
    return pairs.select("ein", "state", F.col("r.name").alias("name"), F.col("r.rating").alias("rating"))


def orphan_profiles(store: DataFrame, registry: DataFrame) -> DataFrame:
    keys = registry.select(normalised_ein(F.col("EIN")).alias("ein")).where(F.col("ein").isNotNull()).distinct()
    no_key = store.where(F.col("ein").isNull() | (F.col("ein") == "")).select("ein", "name", "rating", F.lit("no_key").alias("reason"))
    keyed = store.where(F.col("ein") != "").join(keys, "ein", "left_anti").select("ein", "name", "rating", F.lit("not_in_registry").alias("reason"))
    return no_key.unionByName(keyed)


def profile_registry_enrich(store: DataFrame, extract_files: DataFrame, registry: DataFrame) -> DataFrame:
    latest = latest_per_ein(extract_files, registry).select(
        F.col("ein").alias("reg_ein"),
        F.col("NAME").alias("registry_name"),
        F.col("STATE").alias("registry_state"),
        F.col("NTEE_CD").alias("ntee_cd"),
        F.col("ASSET_AMT").alias("asset_amt"),
    )
    return store.join(latest, store["ein"] == latest["reg_ein"], "left").select(
        "ein", "name", "rating", "registry_name", "registry_state", "ntee_cd", "asset_amt"
    )


def rebuild_from_archive(archive: DataFrame) -> DataFrame:
    """The store implied by the archive alone: per ein, the record of its latest named page."""
    rec = PG.extract_records(archive, "requested_at")
    fields = [c for c in STORE_COLUMNS if c != "ein"]
    # The name gate sits inside the aggregate: a filter on extracted values would be pushed
    # below the extraction and evaluate it twice.
    named = F.when(PG.has_name(), F.struct("requested_at", "fetch_id", *fields))
    latest = rec.groupBy("ein").agg(F.max(named).alias("r")).where(F.col("r").isNotNull())
    return latest.select(*[F.col("ein") if c == "ein" else F.col(f"r.{c}").alias(c) for c in STORE_COLUMNS])


def first_success_runs(archive: DataFrame, store: DataFrame) -> DataFrame:
    """Per ein not in the store: the record it gets in the first run whose latest request for it
    succeeded with a named page.  Later runs skip the key once stored, so this is its final row.
    """
    slim = archive.select("run_id", "ein", "requested_at", "fetch_id", "status")
    latest_in_run = slim.groupBy("run_id", "ein").agg(F.max(F.struct("requested_at", "fetch_id", "status")).alias("l"))
    chosen = latest_in_run.where("l.status = 200").select("run_id", "ein", F.col("l.fetch_id").alias("fetch_id"))
    work_dir(archive.sparkSession)
    chosen = chosen.join(stored_keys(store), "ein", "left_anti").checkpoint(eager=True)
    rec = PG.named(records_for(archive, chosen)).drop("ein")
    cand = chosen.join(rec, "fetch_id")
    fields = [c for c in STORE_COLUMNS if c != "ein"]
    first = cand.groupBy("ein").agg(F.min(F.struct("run_id", *fields)).alias("r"))
    return first.select(F.col("r.run_id").alias("run_id"), *[F.col("ein") if c == "ein" else F.col(f"r.{c}").alias(c) for c in STORE_COLUMNS])


def store_after_run(store: DataFrame, firsts: DataFrame, run_id) -> DataFrame:
    """The store as it stands after ``run_id``: original rows plus keys first stored by then."""
    added = firsts.where(F.col("run_id") <= F.lit(run_id)).select(*STORE_COLUMNS)
    kept = store.join(added.select("ein"), "ein", "left_anti")
    return conform(kept, store).unionByName(conform(added, store))


def profile_changes_over_time(archive: DataFrame) -> DataFrame:
    """Per page with an earlier page of the same ein: which record fields changed."""
    rec = PG.extract_records(archive, "requested_at").dropDuplicates(["fetch_id"])
    fields = [c for c in STORE_COLUMNS if c != "ein"]
    seq = with_previous(rec.select("ein", "requested_at", "fetch_id", *fields), "ein", ["requested_at", "fetch_id"], ["fetch_id", *fields])
    staged = seq.select("ein", "fetch_id", *fields, F.col("prev").alias("p")).where(F.col("p").isNotNull())
    diffs = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"p.{c}")), F.lit(c)) for c in fields]), lambda x: x.isNotNull())
    return staged.select("ein", "fetch_id", F.col("p.fetch_id").alias("prev_fetch_id"), diffs.alias("changed_fields"))


def json_rows(df: DataFrame, table: str) -> DataFrame:
    """``table_name, row_json``: each row as one JSON object, nulls written as null."""
    return df.select(F.lit(table).alias("table_name"), F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false"}).alias("row_json"))


def _name_key(c):
    """Names compared loosely: upper case, runs of white space as one space, ends trimmed."""
    return F.upper(F.regexp_replace(F.regexp_replace(c, r"\s+", " "), r"^ | $", ""))


def profile_registry_conflicts(store: DataFrame, extract_files: DataFrame, registry: DataFrame) -> DataFrame:
    """Stored profiles whose name or state disagrees with the current registry filing.

    The profile's state is the second-to-last word of its address (``... city state zip``).
    Names are compared upper-cased with white space collapsed.  Only keyed profiles with a
    registry match are checked.
    """
    latest = latest_per_ein(extract_files, registry).select(
        F.col("ein").alias("reg_ein"), F.col("NAME").alias("registry_name"), state_group(F.col("STATE")).alias("registry_state")
    )
    keyed = store.where(F.col("ein") != "").select(
        "ein", "name", F.upper(F.nullif(F.regexp_extract("address", r"(\S+) (\S*)$", 1), F.lit(""))).alias("profile_state")
    )
    j = keyed.join(latest, keyed["ein"] == latest["reg_ein"])
    name_differs = ~_name_key(F.col("name")).eqNullSafe(_name_key(F.col("registry_name")))
    state_differs = F.col("profile_state").isNotNull() & F.col("registry_state").isNotNull() & (F.col("profile_state") != F.col("registry_state"))
    return j.select(
        "ein", "name", "registry_name", "profile_state", "registry_state", name_differs.alias("name_differs"), state_differs.alias("state_differs")
    ).where(F.col("name_differs") | F.col("state_differs"))


# --- Expected-result SQL (DuckDB dialect, tables registered as views under their names) -------------

_STATE = r"""CASE WHEN upper(regexp_replace(STATE, '^\s+|\s+$', '', 'g')) IN ('', 'NA') THEN NULL
            ELSE upper(regexp_replace(STATE, '^\s+|\s+$', '', 'g')) END"""
_OUTCOME = """CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'http_error'
                   WHEN octet_length(content) > 0 THEN 'ok' ELSE 'empty_body' END"""
_REQUESTS = f"""requests AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, run_id, ein, requested_at, status, error, {_OUTCOME} AS outcome
  FROM fetched_pages)"""
_STORED = "stored AS (SELECT DISTINCT ein FROM profiles WHERE ein IS NOT NULL AND ein <> '')"
_PAIRS = f"""pairs AS (
  SELECT state, ein, m.name AS name, m.rating AS rating FROM (
    SELECT r.state, r.ein, max(struct_pack(rating := p.rating, name := p.name)) AS m
    FROM (SELECT DISTINCT {_STATE} AS state, EIN AS ein FROM registry WHERE EIN IS NOT NULL) r
    JOIN profiles p ON p.ein = r.ein WHERE p.rating IS NOT NULL GROUP BY r.state, r.ein))"""

TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ("extract_files", "registry", "key_lists", "fetched_pages", "profiles", "profile_writes", "ein_removals")
)

FIELD_COVERAGE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    + (
        f"CAST(count_if({c} IS NOT NULL AND {c} <> '') AS BIGINT) AS filled, CAST(count_if({c} = '') AS BIGINT) AS empty, CAST(count_if({c} IS NULL) AS BIGINT) AS missing"
        if c != "rating"
        else f"CAST(count_if({c} IS NOT NULL) AS BIGINT) AS filled, 0::BIGINT AS empty, CAST(count_if({c} IS NULL) AS BIGINT) AS missing"
    )
    + " FROM profiles"
    for c in STORE_COLUMNS
)

FETCH_OUTCOMES_BY_RUN_SQL = f"""
WITH {_REQUESTS}
SELECT run_id, count(*) AS requests, CAST(count_if(outcome = 'ok') AS BIGINT) AS ok, CAST(count_if(outcome = 'empty_body') AS BIGINT) AS empty_body,
       CAST(count_if(outcome = 'http_error') AS BIGINT) AS http_error, CAST(count_if(outcome = 'no_response') AS BIGINT) AS no_response,
       count(DISTINCT ein) AS distinct_eins, timezone('UTC', min(requested_at)) AS first_at, timezone('UTC', max(requested_at)) AS last_at
FROM requests GROUP BY run_id
"""

RETRY_QUEUE_SQL = f"""
WITH {_REQUESTS}, {_STORED},
per AS (
  SELECT ein, count(*) AS attempts, CAST(count_if(outcome <> 'ok') AS BIGINT) AS failures,
         arg_max(struct_pack(requested_at, status, error, outcome), struct_pack(requested_at, fetch_id)) AS l
  FROM requests GROUP BY ein)
SELECT ein, attempts, failures, timezone('UTC', l.requested_at) AS last_at, l.status AS last_status, l.error AS last_error
FROM per WHERE l.outcome <> 'ok' AND ein NOT IN (SELECT ein FROM stored)
"""

CAUSE_COUNTS_SQL = """
WITH c AS (
  SELECT DISTINCT rid, cause, rating FROM (
    SELECT row_number() OVER () AS rid, unnest(string_split(categories, ', ')) AS cause, rating
    FROM profiles WHERE categories IS NOT NULL) WHERE cause <> '')
SELECT cause, count(*) AS orgs, avg(rating) AS mean_rating FROM c GROUP BY cause
"""

RATED_IN_STATES_SQL = """
SELECT ein, state, m.name AS name, m.rating AS rating FROM (
  SELECT r.EIN AS ein, r.STATE AS state, max(struct_pack(rating := p.rating, name := p.name)) AS m
  FROM registry r JOIN profiles p ON p.ein = r.EIN
  WHERE r.STATE IN ('MI', 'GA') AND r.EIN IS NOT NULL AND p.rating > 80
  GROUP BY r.EIN, r.STATE)
"""

REGISTRY_PROFILE_COVERAGE_SQL = f"""
WITH {_STORED},
r AS (SELECT DISTINCT {_STATE} AS state, EIN FROM registry WHERE EIN IS NOT NULL)
SELECT state, count(*) AS registry_eins, count(s.ein) AS stored_eins, count(*) - count(s.ein) AS pending_eins,
       CAST(count(s.ein) AS DOUBLE) / count(*) AS coverage
FROM r LEFT JOIN stored s ON s.ein = r.EIN GROUP BY state
"""

TOP_RATED_PER_STATE_SQL = f"""
WITH {_PAIRS},
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY state ORDER BY rating DESC) AS INTEGER) AS rank FROM pairs)
SELECT state, ein, name, rating, rank FROM ranked WHERE rank <= 3
"""

ORPHAN_PROFILES_SQL = r"""
WITH keys AS (
  SELECT DISTINCT lpad(regexp_replace(EIN, '[^0-9]', '', 'g'), 9, '0') AS k FROM registry
  WHERE length(regexp_replace(EIN, '[^0-9]', '', 'g')) BETWEEN 1 AND 9)
SELECT ein, name, rating, CASE WHEN ein IS NULL OR ein = '' THEN 'no_key' ELSE 'not_in_registry' END AS reason
FROM profiles WHERE ein IS NULL OR ein = '' OR ein NOT IN (SELECT k FROM keys)
"""

PROFILE_REGISTRY_ENRICH_SQL = r"""
WITH r AS (
  SELECT lpad(regexp_replace(g.EIN, '[^0-9]', '', 'g'), 9, '0') AS k, g.NAME, g.STATE, g.NTEE_CD, g.ASSET_AMT,
         row_number() OVER (PARTITION BY lpad(regexp_replace(g.EIN, '[^0-9]', '', 'g'), 9, '0')
                            ORDER BY f.published_at DESC, g.file_id DESC, g.line_no DESC) AS rn
  FROM registry g LEFT JOIN extract_files f ON g.file_id = f.file_id
  WHERE length(regexp_replace(g.EIN, '[^0-9]', '', 'g')) BETWEEN 1 AND 9)
SELECT p.ein, p.name, p.rating, r.NAME AS registry_name, r.STATE AS registry_state, r.NTEE_CD AS ntee_cd, r.ASSET_AMT AS asset_amt
FROM profiles p LEFT JOIN r ON r.k = p.ein AND r.rn = 1
"""


# --- Operational reports -------------------------------------------------------------------------


def registry_duplicate_lines(extract_files: DataFrame, registry: DataFrame) -> DataFrame:
    """Per catalog file: its data lines and how many repeat an earlier line exactly.

    Lines are grouped on all registry columns within the file (a shuffle spread by the hash of
    the whole line), so a large file is not gathered into one task.
    """
    per_line = registry.groupBy("file_id", *REGISTRY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_file = per_line.groupBy("file_id").agg(F.sum("n").alias("lines"), F.sum(F.col("n") - 1).alias("repeated_lines"))
    return extract_files.select("file_id", "file_name").join(per_file, "file_id").select(
        "file_id", "file_name", F.col("lines").cast("bigint").alias("lines"), F.col("repeated_lines").cast("bigint").alias("repeated_lines")
    )


def profile_staleness(store: DataFrame, archive: DataFrame) -> DataFrame:
    """Per stored key: successful archived fetches, the newest one, and its age in days.

    Age is measured from the newest request in the archive, so the report is reproducible.
    """
    req = distinct_requests(archive)
    # One scalar reaches the driver: the newest request time, the report's reference point.
    now = archive.agg(F.max("requested_at")).collect()[0][0]
    per = req.where(F.col("ok")).groupBy("ein").agg(F.count(F.lit(1)).alias("successes"), F.max("requested_at").alias("last_success_at"))
    out = stored_keys(store).join(per, "ein", "left")
    return out.select(
        "ein",
        F.coalesce("successes", F.lit(0)).cast("bigint").alias("successes"),
        F.col("last_success_at").cast("timestamp").alias("last_success_at"),
        F.datediff(F.to_date(F.lit(now)), F.to_date("last_success_at")).alias("days_stale"),
    )


def host_fetch_load(archive: DataFrame) -> DataFrame:
    """Per host and run: requests, failures, first and last request, mean spacing in seconds.

    The mean gap between consecutive requests equals (last - first) / (n - 1), so no ordering
    of a host's requests is needed.
    """
    req = distinct_requests(archive).withColumn("host", F.regexp_extract("url", r"^[A-Za-z]+://([^/]+)", 1))
    agg = req.groupBy("host", "run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("ok")).alias("failures"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )
    span = F.unix_micros(F.col("last_at").cast("timestamp")) - F.unix_micros(F.col("first_at").cast("timestamp"))
    return agg.select(
        "host",
        "run_id",
        "requests",
        "failures",
        F.col("first_at").cast("timestamp").alias("first_at"),
        F.col("last_at").cast("timestamp").alias("last_at"),
        F.when(F.col("requests") > 1, span / 1e6 / (F.col("requests") - 1)).alias("mean_gap_sec"),
    )


REGISTRY_DUPLICATE_LINES_SQL = """
WITH per_line AS (
  SELECT file_id, count(*) AS n FROM registry
  GROUP BY file_id, "EIN", "NAME", "ICO", "STREET", "CITY", "STATE", "ZIP", "GROUP", "SUBSECTION", "AFFILIATION", "CLASSIFICATION", "RULING", "DEDUCTIBILITY", "FOUNDATION", "ACTIVITY", "ORGANIZATION", "STATUS", "TAX_PERIOD", "ASSET_CD", "INCOME_CD", "FILING_REQ_CD", "PF_FILING_REQ_CD", "ACCT_PD", "ASSET_AMT", "INCOME_AMT", "REVENUE_AMT", "NTEE_CD", "SORT_NAME"),
per_file AS (SELECT file_id, sum(n) AS lines, sum(n - 1) AS repeated_lines FROM per_line GROUP BY file_id)
SELECT f.file_id, f.file_name, CAST(lines AS BIGINT) AS lines, CAST(repeated_lines AS BIGINT) AS repeated_lines
FROM extract_files f JOIN per_file p ON f.file_id = p.file_id
"""

PROFILE_STALENESS_SQL = f"""
WITH {_REQUESTS}, {_STORED},
per AS (SELECT ein, count(*) AS successes, max(requested_at) AS last_success_at FROM requests WHERE outcome = 'ok' GROUP BY ein)
SELECT s.ein, coalesce(successes, 0) AS successes, timezone('UTC', last_success_at) AS last_success_at,
       CAST(datediff('day', CAST(last_success_at AS DATE), (SELECT CAST(max(requested_at) AS DATE) FROM requests)) AS INTEGER) AS days_stale
FROM stored s LEFT JOIN per p ON p.ein = s.ein
"""

HOST_FETCH_LOAD_SQL = f"""
WITH {_REQUESTS}
SELECT regexp_extract(url, '^[A-Za-z]+://([^/]+)', 1) AS host, run_id, count(*) AS requests,
       CAST(count_if(outcome <> 'ok') AS BIGINT) AS failures, timezone('UTC', min(requested_at)) AS first_at, timezone('UTC', max(requested_at)) AS last_at,
       CASE WHEN count(*) > 1 THEN (epoch_us(max(requested_at)) - epoch_us(min(requested_at))) / 1e6 / (count(*) - 1) END AS mean_gap_sec
FROM (SELECT r.*, p.url FROM requests r JOIN (SELECT DISTINCT ON (fetch_id) fetch_id, url FROM fetched_pages) p USING (fetch_id))
GROUP BY 1, 2
"""

PROFILE_REGISTRY_CONFLICTS_SQL = r"""
WITH r AS (
  SELECT lpad(regexp_replace(g.EIN, '[^0-9]', '', 'g'), 9, '0') AS k, g.NAME,
         CASE WHEN upper(regexp_replace(g.STATE, '^\s+|\s+$', '', 'g')) IN ('', 'NA') THEN NULL
              ELSE upper(regexp_replace(g.STATE, '^\s+|\s+$', '', 'g')) END AS registry_state,
         row_number() OVER (PARTITION BY lpad(regexp_replace(g.EIN, '[^0-9]', '', 'g'), 9, '0')
                            ORDER BY f.published_at DESC, g.file_id DESC, g.line_no DESC) AS rn
  FROM registry g LEFT JOIN extract_files f ON g.file_id = f.file_id
  WHERE length(regexp_replace(g.EIN, '[^0-9]', '', 'g')) BETWEEN 1 AND 9),
p AS (
  SELECT ein, name, upper(nullif(regexp_extract(address, '(\S+) (\S*)$', 1), '')) AS profile_state FROM profiles WHERE ein <> ''),
j AS (
  SELECT p.ein, p.name, r.NAME AS registry_name, p.profile_state, r.registry_state,
         upper(regexp_replace(regexp_replace(p.name, '\s+', ' ', 'g'), '^ | $', '', 'g'))
           IS DISTINCT FROM upper(regexp_replace(regexp_replace(r.NAME, '\s+', ' ', 'g'), '^ | $', '', 'g')) AS name_differs,
         coalesce(p.profile_state IS NOT NULL AND r.registry_state IS NOT NULL AND p.profile_state <> r.registry_state, false) AS state_differs
  FROM p JOIN r ON r.k = p.ein AND r.rn = 1)
SELECT * FROM j WHERE name_differs OR state_differs
"""
