"""Families, word index, rating tables and histories against plain Python over the same tables."""

import re
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orgledger.functions import payload as P
from orgledger.operators import directory, pages, registry, sequence
from orgledger.plans import jobs


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def profiles(spark, folder):
    return spark.read.parquet(f"{folder}/profiles.parquet").collect()


def test_families_follow_long_chains(spark):
    # Made up for the test: each organisation shares a contact with the next one.
    n = 40
    rows = [(f"{i:03}", f"https://WWW.s{i // 2}.org/", f"({(i + 1) // 2}) 5-5") for i in range(n)]
    rows += [("x", None, None), ("y", "http://", "none"), ("", "s1.org", None), ("x", "", "")]
    found = directory.organisation_families(spark.createDataFrame(rows, "ein string, website string, phone string")).collect()
    assert {(r.ein, r.family, r.members) for r in found} == {(f"{i:03}", "000", n) for i in range(n)} | {("x", "x", 1), ("y", "y", 1)}


def test_word_index(spark, folder):
    words = defaultdict(Counter)
    for r in profiles(spark, folder):
        if r.ein:
            for c in ("name", "mission"):
                for w in re.findall(r"[^\W_]+", r[c] or ""):
                    words[w.lower(), r.ein][c] += 1
    orgs = Counter(w for w, _ in words)
    found = jobs.profile_search_index(spark, folder).collect()
    assert {tuple(r) for r in found} == {(w, e, c["name"], c["mission"], orgs[w]) for (w, e), c in words.items()}
    assert len(found) == len(words)


def test_rating_breakdown(spark, folder):
    files, rows = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("extract_files", "registry"))
    states = {r.ein: (r.STATE or "").strip().upper() for r in registry.latest_per_ein(files, rows).collect()}
    groups = defaultdict(list)
    for r in profiles(spark, folder):
        if r.rating is not None:
            state = states.get(r.ein)
            state = None if state in ("", "NA") else state
            groups["all", None, None].append(r.rating)
            groups["state", state, None].append(r.rating)
            for cause in {c for c in (r.categories or "").split(", ") if c}:
                groups["cause", None, cause].append(r.rating)
                groups["state_cause", state, cause].append(r.rating)
    found = jobs.rating_breakdown(spark, folder).collect()
    assert len(found) == len(groups)
    assert {(r.level, r.state, r.cause): (r.orgs, round(r.mean_rating, 6)) for r in found} == {
        k: (len(v), round(statistics.fmean(v), 6)) for k, v in groups.items()
    }


def test_medians(spark):
    values = {"a": [5], "b": [1, 9], "c": [3, 3, 3, 4_000_000], "d": [0, 2_500_000, 7_000_001, 9_000_000, 9_000_000], "e": [-3, None]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "g string, v bigint")
    found = {r.g: r.median for r in sequence.medians(rows, "g", "v").collect()}
    assert found == {k: statistics.median([v for v in vs if v is not None]) for k, vs in values.items()}


def test_fetch_latency(spark, folder):
    archive = spark.read.parquet(f"{folder}/fetched_pages.parquet").drop("content").distinct().collect()
    ends = {r.fetch_id: r.completed_at for r in spark.read.parquet(f"{folder}/fetch_timings.parquet").collect()}
    took, queues, requests, timeouts = defaultdict(list), defaultdict(list), Counter(), Counter()
    for r in archive:
        requests[r.run_id] += 1
        timeouts[r.run_id] += "timeout" in (r.error or "").lower()
        host = re.match(r"(?s).*?://([^/:?#]*)", r.url)
        queues[r.run_id, host[1].lower() if host else ""].append(r.requested_at)
        if r.fetch_id in ends and ends[r.fetch_id] >= r.requested_at:
            took[r.run_id].append((ends[r.fetch_id] - r.requested_at).total_seconds())
    gaps = defaultdict(list)
    for (run, _), times in queues.items():
        times.sort()
        gaps[run] += [(b - a).total_seconds() for a, b in zip(times, times[1:])]

    def rounded(*values):
        return tuple(None if v is None else round(v, 5) for v in values)

    found = {r.run_id: rounded(*r[1:]) for r in jobs.fetch_latency_by_run(spark, folder).collect()}
    assert found == {
        run: rounded(
            n, len(took[run]), statistics.median(took[run]) if took[run] else None, max(took[run], default=None),
            timeouts[run] / n, statistics.median(gaps[run]) if gaps[run] else None,
        )
        for run, n in requests.items()
    }


def test_history_and_drift(spark, folder):
    archive = spark.read.parquet(f"{folder}/fetched_pages.parquet")
    records = pages.extract_records(archive, "requested_at", "run_id").dropDuplicates(["fetch_id"]).collect()
    own, runs = defaultdict(list), defaultdict(list)
    for r in sorted(records, key=lambda r: (r.requested_at, r.fetch_id)):
        runs[r.run_id].append(r)
        if r.name:
            own[r.ein].append((r.requested_at, tuple(r[c] for c in pages.RECORD_FIELDS)))
    expected = set()
    for ein, seen in own.items():
        periods = []
        for at, fields in seen:
            if periods and periods[-1][2] == fields:
                periods[-1][1] += 1
            else:
                periods.append([at, 1, fields])
        for i, (at, n, fields) in enumerate(periods):
            expected.add((ein, i + 1, at, periods[i + 1][0] if i + 1 < len(periods) else None, n, *fields))
    found = jobs.profile_history(spark, folder).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected

    drift, before = {}, {}
    for run in sorted(runs):
        for c in pages.RECORD_FIELDS:
            share = sum(r[c] is not None for r in runs[run]) / len(runs[run])
            drift[run, c] = (len(runs[run]), share, before.get(c))
            before[c] = share
    assert {(r.run_id, r.field): (r.pages, r.share, r.prev_share) for r in jobs.extraction_drift_by_run(spark, folder).collect()} == drift


def test_causes_with_a_repeated_key(spark):
    text = '[{"name":"A","id":1,"id":2},{"name":"B"},{"id":3}]'
    assert spark.createDataFrame([(text,)], "t string").select(P.join_cause_names(F.col("t"))).first()[0] == "A, B"
