"""The compatibility extractor on hand-made pages, one per peculiarity of the legacy scraper."""

import json

from orgledger.operators.compat import compat_records

PLAIN = {
    "name": "Food Bank", "rating": 97.0, "categories": "Food, Aid", "website": None, "phone": "555-1",
    "address": "1 Main Apt 2, Flint MI 48501", "mission": "Feed people", "review": "4", "nonprofitStatus": "501(c)(3)",
}


def page(status="501(c)(3)", score=97, **details) -> bytes:
    """A page made up for the test."""
    head = {"name": "Food Bank", "url": "https://a.org", "review": {"reviewRating": {"ratingValue": 4}}}
    if status:
        head["nonprofitStatus"] = status
    address = {"street": "1 Main", "street2": "Apt 2", "city": "Flint", "state": "MI", "zip": "48501"}
    org = {"name": "Food Bank", "url": "https://b.org", "addressPhysical": address, "phone": "555-1", "mission": "Feed people"}
    org |= {"causes": [{"name": "Food", "id": 1}, {"name": "Aid", "id": 2}]} | details
    body = json.dumps({"orgDetails": org, "ratingDetails": {"score": score}}, separators=(",", ":"))
    scripts = json.dumps(head), f"self.__next_f.push([1,{json.dumps(body)}])"
    return f'<script type="application/ld+json">{scripts[0]}</script><script>{scripts[1]}</script>'.encode()


def test_legacy_results(spark):
    no_street2 = {"street": "1 Main", "street2": None, "city": "Flint", "state": "MI", "zip": "48501"}
    cases = {
        "both websites are lost": (page(), {}),
        "a line feed loses its backslash": (page(mission="Feed\npeople"), {"mission": "Feednpeople"}),
        "a missing address part is printed": (page(addressPhysical=no_street2), {"address": "1 Main None, Flint MI 48501"}),
        "a score loses its fraction": (page(score=97.5), {}),
        "the text true becomes 1": (page(phone="true"), {"phone": "1"}),
        "a missing status loses the page": (page(status=None), None),
        "a cause without a name loses the page": (page(causes=[{"id": 1}]), None),
        "a quote inside a text loses the page": (page(mission='Feed "all" people'), None),
    }
    twice = page().replace(b'"name": "Food Bank"', b'"name": "Old", "name": "Food Bank"', 1)
    cases["the last of repeated keys counts"] = (twice, {})
    rows = [(i, name, 200, html) for i, (name, (html, _)) in enumerate(cases.items())]
    found = {r.ein: r.asDict() for r in compat_records(spark.createDataFrame(rows, "fetch_id long, ein string, status int, content binary")).collect()}
    for name, (_, changed) in cases.items():
        if changed is None:
            assert name not in found
        else:
            assert {k: found[name][k] for k in PLAIN} == PLAIN | changed, name
