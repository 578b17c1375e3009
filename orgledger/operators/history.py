"""How pages, requests and profiles change from one run or fetch to the next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orgledger.operators import pages as PG
from orgledger.operators.pages import RECORD_FIELDS
from orgledger.operators.registry import normalised_ein
from orgledger.operators.sequence import as_of, beside_previous, medians, numbered, with_previous


def extraction_drift(archive: DataFrame) -> DataFrame:
    """Per run and profile field, the share of pages that had it, beside the run before.

    A sudden fall shows a changed page layout.  Runs without a successful page are left out.
    """
    records = PG.extract_records(archive, "run_id")
    # Only whether a field was found is shuffled, not its text.
    found = records.select("fetch_id", "run_id", *(F.col(c).isNotNull().alias(c) for c in RECORD_FIELDS)).dropDuplicates(["fetch_id"])
    runs = found.groupBy("run_id").agg(F.count(F.lit(1)).alias("pages"), *(F.count_if(c).alias(c) for c in RECORD_FIELDS))
    fields = F.array(*(F.struct(F.lit(c).alias("field"), F.col(c).alias("found")) for c in RECORD_FIELDS))
    rows = runs.select("run_id", "pages", F.inline(fields)).withColumn("share", F.col("found") / F.col("pages"))
    before = F.lag("share").over(Window.partitionBy("field").orderBy("run_id"))
    return rows.select("run_id", "field", "pages", "found", "share", before.alias("prev_share"))


def fetch_latency(archive: DataFrame, timings: DataFrame) -> DataFrame:
    """Per run: requests, how long they took, how many timed out and how far apart a host's were.

    ``timings(fetch_id, completed_at)`` may lack requests; those, and requests that end before they
    start, have no latency.  Times are in seconds.
    """
    at = F.unix_micros(F.col("requested_at").cast("timestamp"))
    host = F.lower(F.regexp_extract("url", r"\A(?s:.*?)://([^/:?#]*)", 1))
    requests = archive.select(
        "fetch_id", "run_id", at.alias("at"), host.alias("host"),
        F.coalesce(F.lower("error").contains("timeout"), F.lit(False)).alias("timeout"),
    ).dropDuplicates(["fetch_id"])
    ends = timings.select("fetch_id", F.unix_micros(F.col("completed_at").cast("timestamp")).alias("end")).dropDuplicates(["fetch_id"])
    timed = requests.join(ends, "fetch_id", "left").withColumn("took", F.when(F.col("end") >= F.col("at"), F.col("end") - F.col("at")))
    runs = timed.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("took").alias("timed"),
        (F.max("took") / 1e6).alias("max_latency_s"),
        (F.count_if("timeout") / F.count(F.lit(1))).alias("timeout_share"),
    )
    queues = requests.select("run_id", "fetch_id", "at", F.concat_ws(" ", "run_id", "host").alias("queue"))
    gaps = with_previous(queues, "queue", ["at", "fetch_id"], ["at"]).select("run_id", (F.col("at") - F.col("prev.at")).alias("gap"))
    took = medians(timed, "run_id", "took").select("run_id", (F.col("median") / 1e6).alias("median_latency_s"))
    apart = medians(gaps, "run_id", "gap").select("run_id", (F.col("median") / 1e6).alias("median_spacing_s"))
    return runs.join(took, "run_id", "left").join(apart, "run_id", "left").select(
        "run_id", "requests", "timed", "median_latency_s", "max_latency_s", "timeout_share", "median_spacing_s"
    )


def profile_history(archive: DataFrame) -> DataFrame:
    """Every profile an organisation has had, with the period in which it was valid.

    Neighbouring fetches with equal fields are one period; ``valid_to`` is null for the current one.
    Failed fetches and pages without a name neither end nor extend a period.
    """
    records = PG.named(PG.extract_records(archive, "requested_at").dropDuplicates(["fetch_id"]))
    rows = numbered(records, ["ein", "requested_at", "fetch_id"]).withColumnRenamed("_seq", "row")
    last = rows.groupBy("ein").agg(F.max("row").alias("last"))
    compared = beside_previous(rows.withColumn("_seq", F.col("row")), "ein", list(RECORD_FIELDS))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"prev.{c}")) for c in RECORD_FIELDS))
    starts = numbered(compared.where(F.col("prev").isNull() | ~same).drop("prev", "_seq"), ["ein", "row"])
    following = starts.select((F.col("_seq") - 1).alias("_seq"), F.col("ein").alias("_ein"), F.col("row").alias("_row"), F.col("requested_at").alias("_at"))
    first = starts.groupBy("ein").agg(F.min("_seq").alias("first"))
    ends = starts.join(following, "_seq", "left").join(first, "ein").join(last, "ein")
    goes_on = F.col("_ein") == F.col("ein")
    return ends.select(
        "ein",
        (F.col("_seq") - F.col("first") + 1).cast("int").alias("period"),
        F.col("requested_at").cast("timestamp").alias("valid_from"),
        F.when(goes_on, F.col("_at")).cast("timestamp").alias("valid_to"),
        (F.when(goes_on, F.col("_row")).otherwise(F.col("last") + 1) - F.col("row")).alias("pages"),
        *RECORD_FIELDS,
    )


def profile_at_filing(extract_files: DataFrame, registry: DataFrame, archive: DataFrame) -> DataFrame:
    """Every registry filing with the profile its organisation had when it was published.

    A profile counts from its fetch until the next named one; filings before the first have none.
    Filings without a usable EIN are left out.
    """
    filings = registry.select("file_id", "line_no", normalised_ein(F.col("EIN")).alias("ein"), "ASSET_AMT").where("ein is not null")
    filings = filings.join(extract_files.select("file_id", "published_at"), "file_id", "left")
    profiles = PG.named(PG.extract_records(archive, "requested_at").dropDuplicates(["fetch_id"]))
    carry = ["fetch_id", "requested_at", "name", "rating"]
    found = as_of(filings, profiles.select("ein", *carry), "ein", "published_at", "requested_at", "fetch_id", carry)
    return found.select("file_id", "line_no", "ein", "published_at", "ASSET_AMT", "latest.*")
