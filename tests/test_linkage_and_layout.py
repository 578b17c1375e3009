"""Keys found by name and address, and fields found under new names, on rows made up for the tests."""

import json
import random
from datetime import datetime

from orgledger.operators.layout import learn_layout, read_layout
from orgledger.operators.linkage import recover_keys, recovery_quality

REGISTRY = "file_id long, line_no long, ein string, published_at timestamp, NAME string, STREET string, CITY string, ZIP string, RULING string, `GROUP` string"


def organisations(n):
    draw = random.Random(1)
    words = [a + b for a in ("north", "red", "old", "green", "stone", "lake", "sun") for b in ("gate", "field", "wood", "hill", "brook", "dale")]
    for i in range(n):
        name = " ".join(draw.sample(words, 2)) + draw.choice([" fund", " society", " club"])
        yield [f"{i:09d}", name.upper(), f"{draw.randrange(900)} {draw.choice(words)} rd", draw.choice(words), f"{draw.randrange(90000):05d}", f"19{draw.randrange(50, 99)}0{draw.randrange(1, 9)}"]


def test_rows_without_a_key_find_their_organisation(spark):
    draw, rows, truth = random.Random(2), [], []
    for i, (ein, name, street, city, code, ruling) in enumerate(organisations(600)):
        at = datetime(2026, 1 + i % 9, 1)
        hidden = i % 10 == 7
        rows += [(1, 3 * i, None if hidden else ein, at, name, street, city, code, ruling, "0000")]
        rows += [(1, 3 * i + 1, None if hidden else ein, at, name, "moved away 5", city, code + "-1234", None, None)]
        # The row to link: punctuation, a move, a lost zero, a missing part.
        late = [name.title().replace(" ", ", ", 1), draw.choice([street, "9 other st", None]), city.upper(), str(int(code)), draw.choice([ruling, None, ""])]
        rows += [(2, 3 * i + 2, None, at, *late, "0000")]
        truth += [(2, 3 * i + 2, ein, not hidden)]
    rows += [(3, 0, None, None, None, None, None, None, None, None), (3, 1, None, None, "", " ", "", "x", "", "")]
    table = spark.createDataFrame(rows, REGISTRY)
    found = recover_keys(table)
    assert found.count() == sum(r[2] is None for r in rows)
    hidden = spark.createDataFrame(truth, "file_id long, line_no long, ein string, findable boolean")
    quality = {r.findable: r for r in recovery_quality(found, hidden).collect()}
    assert quality[True].found >= 0.95 * quality[True].rows and quality[True].wrong + quality[False].wrong <= 0.01 * len(truth)
    assert recover_keys(table.limit(0)).count() == 0
    assert {r.ein for r in recover_keys(table.where("ein is null")).collect()} == {None}


def test_a_hot_name_does_not_multiply_candidates(spark):
    rows = [(1, i, f"{i:09d}", None, "COMMON FUND", f"{i} main st", "town", f"{i:05d}", "199001", None) for i in range(2000)]
    rows += [(2, i, None, None, "COMMON FUND", f"{i} main st", "town", f"{i:05d}", "199001", None) for i in range(2000)]
    found = recover_keys(spark.createDataFrame(rows, REGISTRY)).collect()
    assert len(found) == 2000 and all(r.ein == f"{r.line_no:09d}" for r in found)


def test_renamed_fields_are_found_by_their_values(spark):
    def page(i):
        org = {"orgDetails": {"title": f"Org {i}", "tel": f"555-{i}", "about": f'We "help" {i}\nall'}, "causes": [], "fax": f"555-{i + i % 2}"}
        if i % 5 == 0:
            del org["orgDetails"]["tel"]
        body = json.dumps(org | {"ratingDetails": {"stars": i + 0.5}}, separators=(",", ":"))
        return f"<script>push([1,{json.dumps(body)}])</script>"

    pages = spark.createDataFrame([(i, page(i)) for i in range(60)], "fetch_id long, html string")
    known = [(i, f'We "help" {i}\nall', None if i % 5 == 0 else f"555-{i}", i + 0.5, "nowhere") for i in range(0, 60, 2)]
    known = spark.createDataFrame(known, "fetch_id long, mission string, phone string, rating double, review string")
    rules = learn_layout(pages, known)
    assert {(r.field, r.name, r.share, r.pages) for r in rules.collect()} == {("mission", "about", 1.0, 30), ("phone", "tel", 1.0, 30), ("rating", "stars", 1.0, 30)}
    found = {r.fetch_id: (r.mission, r.phone, r.rating) for r in read_layout(pages.union(pages), rules).collect()}
    assert found == {i: (f'We "help" {i}\nall', None if i % 5 == 0 else f"555-{i}", i + 0.5) for i in range(60)}
    assert learn_layout(pages, known.limit(0)).count() == 0
