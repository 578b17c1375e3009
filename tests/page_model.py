"""A plain-Python model of profile-page extraction, used to check the Spark jobs.

It walks pages with the standard library's HTML parser and decodes JSON values with the
standard JSON decoder, so it shares no pattern with the Spark expressions it checks.
"""

from __future__ import annotations

import json
import re
from html.parser import HTMLParser

JSONLD = "application/ld+json"
_DEC = json.JSONDecoder()


class _Scripts(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.scripts = []
        self._cur = None
        self.headings = []
        self._h = None

    def handle_starttag(self, tag, attrs):
        if tag == "script":
            self._cur = [dict(attrs).get("type"), []]
        elif tag == "h1" and self._h is None:
            self._h = [dict(attrs).get("class") or "", []]

    def handle_endtag(self, tag):
        if tag == "script" and self._cur is not None:
            self.scripts.append((self._cur[0], "".join(self._cur[1])))
            self._cur = None
        elif tag == "h1" and self._h is not None:
            self.headings.append((self._h[0], "".join(self._h[1])))
            self._h = None

    def handle_data(self, data):
        if self._cur is not None:
            self._cur[1].append(data)
        elif self._h is not None:
            self._h[1].append(data)


def parse(html: str):
    p = _Scripts()
    p.feed(html)
    p.close()
    return p


def scripts(html: str) -> list[tuple[str | None, str]]:
    return parse(html).scripts


def payload_texts(html: str) -> list[tuple[int, str]]:
    out = []
    for pos, (_, body) in enumerate(scripts(html)):
        if "orgDetails" in body and "causes" in body:
            text = body
            if '\\"orgDetails' in text:
                text = re.sub(r'\\(["\\])', r"\1", text)
            out.append((pos, text))
    return out


def _values_after(text: str, key: str):
    """Yield (position, decoded value, raw literal) for each JSON value following ``"key":``."""
    marker = '"' + key + '":'
    i = text.find(marker)
    while i >= 0:
        j = i + len(marker)
        while j < len(text) and text[j] in " \t\n\r\f\v":
            j += 1
        try:
            value, end = _DEC.raw_decode(text, j)
            yield value, text[j:end]
        except ValueError:
            yield None, None
        i = text.find(marker, i + 1)


def string_value(text: str, key: str):
    """(found, value) of the first JSON string after ``"key":``; url must start with http."""
    for value, raw in _values_after(text, key):
        if isinstance(value, str) and raw.startswith('"'):
            if key == "url" and not raw.startswith('"http'):
                continue
            return True, (None if value == "$undefined" else value)
    return False, None


def address_value(text: str):
    for value, _ in _values_after(text, "addressPhysical"):
        if isinstance(value, dict) and all(v is None or isinstance(v, str) for v in value.values()):
            def part(k):
                v = value.get(k)
                return "" if v is None or v == "$undefined" else v

            return True, f"{part('street')} {part('street2')}, {part('city')} {part('state')} {part('zip')}"
    return False, None


def _has_list(v) -> bool:
    if isinstance(v, list):
        return True
    if isinstance(v, dict):
        return any(_has_list(x) for x in v.values())
    return False


def causes_value(text: str):
    for value, raw in _values_after(text, "causes"):
        if raw is None or not raw.startswith("["):
            continue
        if any(_has_list(e) for e in value):
            return True, None
        names = [e["name"] for e in value if isinstance(e, dict) and isinstance(e.get("name"), str)]
        return True, ", ".join(names)
    return False, None


def score_value(text: str):
    if "ratingDetails" not in text:
        return False, None
    m = re.search(r'"score":\s*(\d+(?:\.\d+)?)', text)
    return (True, float(m.group(1))) if m else (False, None)


def first(texts, finder):
    for pos, t in texts:
        found, v = finder(t)
        if found:
            return pos, v
    return None, None


def jsonld(html: str) -> dict:
    body = next((b for t, b in scripts(html) if t == JSONLD), None)
    out = {"name": None, "url": None, "nonprofitStatus": None, "review": None, "has_block": body is not None, "valid": False}
    if body is None:
        return out
    try:
        data = json.loads(body)
    except ValueError:
        return out
    if not isinstance(data, dict):
        return out
    out["valid"] = True
    for k in ("name", "url", "nonprofitStatus"):
        v = data.get(k)
        out[k] = v if isinstance(v, str) else None
    rev = data.get("review")
    if isinstance(rev, dict) and isinstance(rev.get("reviewRating"), dict):
        rv = rev["reviewRating"].get("ratingValue")
        if isinstance(rv, str):
            out["review"] = rv
        elif isinstance(rv, (int, float)) and not isinstance(rv, bool):
            out["review"] = repr(rv)
    return out


def heading(html: str, css_class: str = "charity_header__name"):
    for cls, text in parse(html).headings:
        if css_class in cls.split():
            return text.strip()
    return None


def record(html: str) -> dict:
    texts = payload_texts(html)
    ld = jsonld(html)
    _, payload_url = first(texts, lambda t: string_value(t, "url"))
    return {
        "name": ld["name"],
        "rating": first(texts, score_value)[1],
        "categories": first(texts, causes_value)[1],
        "website": ld["url"] if ld["url"] else payload_url,
        "address": first(texts, address_value)[1],
        "phone": first(texts, lambda t: string_value(t, "phone"))[1],
        "mission": first(texts, lambda t: string_value(t, "mission"))[1],
        "review": ld["review"],
        "nonprofitStatus": ld["nonprofitStatus"],
    }


def first_positions(html: str) -> dict:
    texts = payload_texts(html)
    finders = {
        "name": lambda t: string_value(t, "name"),
        "url": lambda t: string_value(t, "url"),
        "phone": lambda t: string_value(t, "phone"),
        "mission": lambda t: string_value(t, "mission"),
        "address": address_value,
        "causes": causes_value,
        "score": score_value,
    }
    out = {}
    for f, fn in finders.items():
        pos, _ = first(texts, fn)
        if pos is not None:
            out[f] = pos
    return out


def successful_pages(rows) -> dict[int, tuple[str, str]]:
    """``fetch_id -> (ein, html)`` for successful requests, one per fetch_id."""
    out = {}
    for r in rows:
        if r["status"] == 200 and r["content"]:
            out[r["fetch_id"]] = (r["ein"], bytes(r["content"]).decode("utf-8", errors="replace"))
    return out
