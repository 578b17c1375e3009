"""Copies, near copies and repeated lines against brute force on small tables."""

import random
import re

import xxhash
from pyspark.sql import functions as F

from orgledger.llm import exact_copies, jobs, lines, simhash
from orgledger.operators.components import connected_components

random.seed(3)
WORDS = [f"w{i}" for i in range(300)]
LONG = " ".join(random.choices(WORDS, k=30_000))
TEXTS = {1: None, 2: "", 3: " \n", 4: "one", 5: "One", 6: "a b", 7: "a b c d", 8: "ab cd", 9: LONG, 10: LONG + " end", 11: LONG}


def split(text):
    return re.findall("[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def reached(ids, linked):
    """Smallest id of each one's component, by spreading labels until nothing changes."""
    label = {i: i for i in ids}
    while True:
        new = {i: min(label[j] for j in ids if i == j or linked(i, j)) for i in ids}
        if new == label:
            return label
        label = new


def test_fingerprints_and_groups(table):
    def fingerprint(text):
        w = split(text)
        h = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = {i: fingerprint(t) for i, t in TEXTS.items()}
    groups = reached(list(TEXTS), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    found = simhash.near_duplicates(table(TEXTS)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", groups[i]) for i in TEXTS}
    assert simhash.near_duplicates(table({})).count() == 0


def test_links_in_a_crowded_region(spark):
    """Many values near one another, so single keys are shared by more than two."""
    values = sorted({0x5DEECE66D ^ sum(1 << b for b in random.sample(range(60), random.randint(0, 4))) for _ in range(120)})
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    expected = reached(values, lambda i, j: (i ^ j).bit_count() <= 2)
    assert {v: found.get(v, v) for v in values} == expected


def test_exact_copies(table):
    bare = {i: re.sub("[ \t-\r]", "", t or "") for i, t in TEXTS.items()}
    expected = {}
    for i in TEXTS:
        same = [j for j in TEXTS if bare[j] == bare[i]]
        keep = min(same, key=lambda j: (-len(TEXTS[j] or ""), j))
        expected[i] = (keep, len(same), keep == i)
    found = exact_copies.exact_copies(table(TEXTS)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == expected
    assert exact_copies.exact_copies(table({})).count() == 0


def test_copies_with_repeated_and_missing_ids(table):
    rows = table({1: "a b", 2: "ab", 4: "alone"})
    odd = rows.union(rows).union(rows.where("doc_id = 1").withColumn("doc_id", F.lit(None).cast("bigint")))
    found = sorted((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in exact_copies.exact_copies(odd).collect())
    assert found == [(0, 1, 5, False), *[(1, 1, 5, True)] * 2, *[(2, 1, 5, False)] * 2, *[(4, 4, 2, True)] * 2]


def test_repeated_lines(table):
    texts = {
        1: "the quick brown fox jumps\nshort line\nalone in this text here",
        2: "The quick brown fox jumps\nshort line",
        3: "the quick red fox jumps\nthe quick red fox jumps high",
        4: "quick brown fox jumps the\n\nsomething else is written here",
        5: None,
        6: "",
    }
    found = {(r.doc_id, r.number): (r.keep_doc_id, r.keep_number, r.exact) for r in lines.repeated_lines(table(texts)).collect()}
    assert found == {(2, 0): (1, 0, True), (2, 1): (1, 1, True), (3, 0): (1, 0, False), (3, 1): (3, 0, False)}
    left = {r.doc_id: r.text for r in lines.without_repeated_lines(table(texts)).collect()}
    assert left == texts | {2: "", 3: ""}
    assert lines.without_repeated_lines(table({})).count() == 0


def test_short_lines_repeat_only_exactly(table):
    texts = {1: "Read more\nyes\n\none two three four", 2: "read more\nread it\n\nYes", 3: "one two three\nyes\none two three four five"}
    found = {(r.doc_id, r.number): (r.keep_doc_id, r.keep_number, r.exact) for r in lines.repeated_lines(table(texts)).collect()}
    assert found == {(2, 0): (1, 0, True), (2, 3): (1, 1, True), (3, 1): (1, 1, True)}


def test_digests_come_with_every_row(spark, tmp_path):
    import hashlib

    rows = [(1, "a b"), (1, "ab"), (None, "a\tb"), (2, None), (3, "other"), (3, "other")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.exact_duplicate_documents(spark, str(tmp_path)).collect()
    want = [(i, hashlib.sha256("".join((t or "").split()).encode()).hexdigest()) for i, t in rows]
    assert sorted(((r.doc_id, r.text_sha256) for r in found), key=str) == sorted(want, key=str)
    assert sorted(r.group_size for r in found) == [1, 2, 2, 3, 3, 3]
