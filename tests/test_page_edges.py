"""Hand-made pages for the extraction edge cases.

All page content below is made up for the tests.
"""

import json

import pytest

from orgledger.operators import pages as PG
from tests import page_model as M

SCHEMA = "fetch_id bigint, run_id bigint, ein string, url string, requested_at timestamp, status int, error string, content binary"


def payload_script(obj: dict | str, escaped: bool = True) -> str:
    text = obj if isinstance(obj, str) else json.dumps(obj)
    if escaped:
        text = text.replace("\\", "\\\\").replace('"', '\\"')
        return f'<script>self.__next_f.push([1,"{text}"])</script>'
    return f"<script>{text}</script>"


def ld(obj) -> str:
    body = obj if isinstance(obj, str) else json.dumps(obj)
    return f'<script type="application/ld+json">{body}</script>'


def page(*parts: str, heading: str = "") -> str:
    return (
        "<html><head><!-- <script>old()</script> --><script>var t=\"</p>\";</script>"
        + "".join(parts)
        + f'</head><body><h1 class="big charity_header__name"> {heading} </h1></body></html>'
    )


BASE = {"orgDetails": {"name": "Org", "url": "https://org.example.org", "phone": "555", "mission": "Help",
                       "addressPhysical": {"street": "1 Main", "street2": "$undefined", "city": "Town", "state": "MI", "zip": "01234"},
                       "causes": [{"name": "Arts", "id": 1}, {"name": "Relief", "id": 2}]},
        "ratingDetails": {"score": 97.5}}

PAGES = {
    1: page(ld({"name": "One", "url": "https://one.example.org", "nonprofitStatus": "Nonprofit501c3",
                "review": {"reviewRating": {"ratingValue": 4}}}), ld({"name": "Second block"}), payload_script(BASE), heading="One"),
    2: page(ld([{"name": "Array"}]), payload_script(BASE)),
    3: page(ld({"name": "Three", "review": [1, 2], "nonprofitStatus": None}), payload_script(BASE)),
    4: page(ld('{"name": "Four", "review": {"reviewRating": {"ratingValue": 4.0}}}'), payload_script(BASE)),
    5: page(ld({"name": "Five", "review": {"reviewRating": {"ratingValue": "4"}}}), payload_script(BASE)),
    6: page(ld({"name": ""}), payload_script(BASE)),
    7: page(ld({"name": "Seven"}), payload_script('{"orgDetails":{"mission":"true","addressPhysical":{"street":"A","city":"B"},"phone":"9"},"causes":[{"id":1},{"name":"Food"}]}')),
    8: page(ld({"name": "Eight"}), payload_script('{"orgDetails":{"causes":[{"name":"X","tags":["a"]}],"mission":"Q \\u0026 A"}}')),
    9: page(ld({"name": "Nine"}), payload_script('{"orgDetails":{"phone":"111"},"causes":[]}'),
            payload_script('{"orgDetails":{"phone":"222","mission":"second"},"causes":[{"name":"Y"}],"ratingDetails":{"score":88}}')),
    10: page(ld({"name": "Ten"}), payload_script({"orgDetails": {"mission": "m" * 1_000_000, "causes": []}})),
    11: page(ld({"name": "Eleven", "url": ""}), payload_script('{"orgDetails":{"url":"ftp://no","name":"$undefined"},"causes":[],"x":{"url":"http://yes.example"}}'), heading="A &amp; B"),
    12: page(ld('{"name": "Twelve"} trailing'), payload_script(BASE)),
    13: page(ld('\n\t {"name": "Thirteen"}\r\n'), payload_script(BASE)),
}


@pytest.fixture(scope="module")
def archive(spark):
    rows = [(fid, 0, f"{fid:09d}", "u", None, 200, None, bytearray(html.encode())) for fid, html in PAGES.items()]
    return spark.createDataFrame(rows, SCHEMA)


def test_records_match_model(archive):
    got = {r["fetch_id"]: r.asDict() for r in PG.profile_extract(archive).collect()}
    for fid, html in PAGES.items():
        exp = M.record(html)
        for k, v in exp.items():
            assert got[fid][k] == v, (fid, k, got[fid][k], v)


def test_specific_edge_values(archive):
    got = {r["fetch_id"]: r for r in PG.profile_extract(archive).collect()}
    assert got[1]["name"] == "One" and got[1]["review"] == "4"
    assert got[1]["address"] == "1 Main , Town MI 01234"
    assert got[1]["categories"] == "Arts, Relief" and got[1]["rating"] == 97.5
    assert got[2]["name"] is None
    assert got[3]["review"] is None and got[3]["nonprofitStatus"] is None
    assert got[4]["review"] == "4.0" and got[5]["review"] == "4"
    assert got[6]["name"] == ""
    assert got[7]["mission"] == "true" and got[7]["categories"] == "Food"
    assert got[7]["address"] == "A , B  "
    assert got[8]["categories"] is None and got[8]["mission"] == "Q & A"
    assert got[9]["phone"] == "111" and got[9]["mission"] == "second" and got[9]["rating"] == 88.0
    assert len(got[10]["mission"]) == 1_000_000
    assert got[11]["website"] == "http://yes.example"
    assert got[12]["name"] is None
    assert got[13]["name"] == "Thirteen"


def test_heading_decodes_references(archive):
    got = {r["fetch_id"]: r["heading"] for r in PG.heading_text(archive).collect()}
    assert got[11] == "A & B" and got[1] == "One" and got[2] == ""


def test_rejected_reasons(archive):
    got = {r["fetch_id"]: r["reason"] for r in PG.rejected_pages(archive).collect()}
    assert got == {2: "invalid_jsonld", 6: "missing_name", 12: "invalid_jsonld"}


def test_heading_references_match_the_python_decoder(spark):
    import html as stdlib_html

    from pyspark.sql import functions as F

    from orgledger.functions.html import heading_text

    # Made-up headings covering JVM-decoded and fallback references.
    samples = [
        "A &amp; B", "&lt;b&gt; &quot;q&quot; &apos;s&apos;", "x&nbsp;", "&#65;&#x42;&#X43;", "&#128512; smile",
        "&amp;lt; stays", "&copy; 2026", "&amp no semicolon", "&#128; euro", "&#0; nul", "&#xD800; lone", "plain",
        "&#1114111; top", "&#65534; nonchar", "a & b", "&#9;tab&#10;",
    ]
    pages = [(f'<h1 class="charity_header__name">{t}</h1>',) for t in samples]
    got = [r[0] for r in spark.createDataFrame(pages, "html string").select(heading_text(F.col("html"))).collect()]
    assert got == [stdlib_html.unescape(t).strip() for t in samples]


def test_attributes_are_read_from_left_to_right(spark):
    from pyspark.sql import functions as F

    from orgledger.functions.html import heading_text, script_elements

    # Made-up tags: attribute names inside other values, repeated and bare attributes, text that looks like a tag.
    scripts = {
        '<script data-note="set type=json now" type="application/ld+json">{}</script>': "application/ld+json",
        "<script data-note='a type=\"x\"'>{}</script>": None,
        "<script async TYPE=module src=/a/type=b.js>{}</script>": "module",
        '<script type = "a>b" async>{}</script>': "a>b",
        "<script type>{}</script>": "",
        "<script>{}</script>": None,
    }
    found = spark.createDataFrame([(s,) for s in scripts], "html string").select(script_elements(F.col("html"))).collect()
    assert [(r[0][0]["type"], r[0][0]["body"]) for r in found] == [(t, "{}") for t in scripts.values()]
    assert [M.scripts(s)[0][0] or "" for s in scripts] == [t or "" for t in scripts.values()]

    headings = {
        '<h1 title="x class=y" class="charity_header__name">One</h1>': "One",
        '<h1 title="class=charity_header__name">No</h1><h1 class=charity_header__name>Two</h1>': "Two",
        '<h1 class="charity_header__name">Cats < Dogs <b title="a>b">Inc</b><br/></h1>': "Cats < Dogs Inc",
        '<h1 class="charity_header__name">5 <6 &amp; <!x>7</h1>': "5 <6 & 7",
    }
    found = spark.createDataFrame([(s,) for s in headings], "html string").select(heading_text(F.col("html"))).collect()
    assert [r[0] for r in found] == list(headings.values())
