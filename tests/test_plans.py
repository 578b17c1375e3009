"""Physical plans keep the properties the jobs rely on at scale."""

import contextlib
import io
import os

import pytest

from orgledger.operators import pages as PG
from orgledger.operators import registry as RG
from orgledger.operators import reports as RP
from orgledger.operators import store as ST
from orgledger.sources.tables import read_table


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    return {n: read_table(spark, d, n) for n in ("extract_files", "registry", "fetched_pages", "profiles", "profile_writes")}


def test_page_scan_gets_the_status_filter_and_only_needed_columns(tables):
    p = plan(PG.profile_extract(tables["fetched_pages"]))
    assert "EqualTo(status,200)" in p
    assert "ReadSchema: struct<fetch_id:bigint,ein:string,status:int,content:binary>" in p
    # No hash shuffle of page bodies before extraction (only the small records are de-duplicated).
    before_extract = p.split("regexp_extract_all")[0]
    assert "hashpartitioning(fetch_id" not in before_extract


def test_registry_filter_reaches_the_scan(tables):
    p = plan(RG.column_extract_filtered(tables["extract_files"], tables["registry"]))
    assert "In(STATE, [GA,MI])" in p
    assert "ReadSchema: struct<file_id:bigint,EIN:string,STATE:string>" in p


@pytest.mark.parametrize(
    "build",
    [
        lambda t: RG.latest_per_ein(t["extract_files"], t["registry"]),
        lambda t: RP.rebuild_from_archive(t["fetched_pages"]),
        lambda t: ST.upsert_replace(t["profiles"], t["profile_writes"]),
        lambda t: ST.insert_ignore(t["profiles"], t["profile_writes"]),
        lambda t: RP.retry_queue(t["fetched_pages"], t["profiles"]),
    ],
)
def test_per_key_jobs_use_aggregation_not_windows(tables, build):
    p = plan(build(tables))
    assert "Window" not in p
    assert "HashAggregate" in p or "SortAggregate" in p or "ObjectHashAggregate" in p


def test_name_gate_stays_above_the_extraction(tables):
    p = plan(RP.rebuild_from_archive(tables["fetched_pages"]))
    # The filter next to the scan tests the status; it must not also evaluate the JSON-LD name.
    scan_filters = [line for line in p.splitlines() if line.startswith("Condition") and "status#" in line]
    assert scan_filters
    assert not any("SchemaOfVariant" in line or "regexp_extract_all" in line for line in scan_filters)


def test_joins_with_a_hot_key_are_split(spark):
    from pyspark.sql import functions as F

    from orgledger.operators.directory import with_word_spread
    from orgledger.sources.key_lists import key_list_validation

    # Made-up tables in which one key has most rows.
    n = F.col("id")
    hot = F.when(n % 10 == 0, n.cast("string")).otherwise("123456789")
    lines = spark.range(200_000).select(F.lit(1).cast("bigint").alias("list_id"), n.alias("line_no"), hot.alias("text"))
    words = spark.range(200_000).select(hot.alias("word"), n.cast("string").alias("ein"), F.lit(1).alias("in_name"), F.lit(0).alias("in_mission"))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for found in (key_list_validation(lines.repartition(16)), with_word_spread(words.repartition(16))):
            found.write.format("noop").mode("overwrite").save()
            found.collect()
            assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
