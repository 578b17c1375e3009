"""Fields of the embedded page payload and of the JSON-LD block.

Profile pages carry two sources of data: a JSON-LD block with the name, URL, status and review
rating, and one or more framework "payload" scripts holding backslash-escaped JSON with the
organisation details.  The payload is not parsed whole (it can be megabytes and is not always
valid JSON); each field is found with a pattern and only its fragment is decoded.

All patterns use possessive quantifiers, so a 1 MB string value is matched without deep
backtracking.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orgledger.functions.json_text import (
    UNDEFINED_MARKER,
    decode_field_value,
    decode_json_string,
    is_single_json_object,
    variant_string,
    variant_type,
)

# Markers that identify a payload script, and the marker of the rating section.
PAYLOAD_MARKERS = ("orgDetails", "causes")
RATING_MARKER = "ratingDetails"
JSONLD_TYPE = "application/ld+json"

# A JSON string literal, quotes included.
JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_PAIR = JSON_STRING + r"\s*+:\s*+(?:" + JSON_STRING + r"|null)"
# A flat JSON object whose values are all strings or null.
FLAT_STRING_OBJECT = r"\{\s*+(?:" + _PAIR + r"\s*+(?:,\s*+" + _PAIR + r"\s*+)*+)?\}"
# One level of escaping inside the payload's JavaScript string: \" and \\.
_ESCAPED_PAIR = r'\\(["\\])'

ADDRESS_PATTERN = r'"addressPhysical":\s*+(' + FLAT_STRING_OBJECT + ")"
# A cause array up to its end or to the first nested array; group 2 tells which.
CAUSES_PATTERN = r'"causes":\s*+(\[(?:[^"\[\]]++|' + JSON_STRING + r")*+)([\[\]])"


def number_field_pattern(key: str) -> str:
    """``"key":`` then optional white space and an unquoted, non-negative number."""
    return '"' + key + r'":\s*+(\d++(?:\.\d++)?)'


SCORE_PATTERN = number_field_pattern("score")

STRING_FIELDS = ("name", "url", "phone", "mission")
ADDRESS_PARTS = ("street", "street2", "city", "state", "zip")


def string_field_pattern(key: str) -> str:
    """``"key":`` then optional white space and a JSON string; url values must start with http."""
    value = r'("http(?:[^"\\]++|\\.)*+")' if key == "url" else "(" + JSON_STRING + ")"
    return '"' + key + r'":\s*+' + value


def payload_texts(scripts: Column) -> Column:
    """``array<struct<pos:int, text:string>>``: payload scripts with one escaping level removed.

    A script is a payload when its body holds both markers (case-sensitive).  When the body holds
    an escaped ``\\"orgDetails``, each ``\\"`` becomes ``"`` and each ``\\\\`` becomes ``\\``; other
    escapes stay as written.
    """
    marked = F.filter(scripts, lambda s: s.body.contains(PAYLOAD_MARKERS[0]) & s.body.contains(PAYLOAD_MARKERS[1]))
    return F.transform(
        marked,
        lambda s: F.struct(
            s.pos.alias("pos"),
            F.when(s.body.contains('\\"' + PAYLOAD_MARKERS[0]), F.regexp_replace(s.body, _ESCAPED_PAIR, "$1"))
            .otherwise(s.body)
            .alias("text"),
        ),
    )


def first_match(texts: Column, pattern: str, group: int = 1, only_with: str | None = None) -> Column:
    """``struct<pos:int, m:string>`` of the earliest text with a match of ``pattern``; null if none."""
    if only_with is not None:
        texts = F.filter(texts, lambda t: t.text.contains(only_with))
    found = F.transform(texts, lambda t: F.struct(t.pos.alias("pos"), F.regexp_extract(t.text, pattern, group).alias("m")))
    return F.get(F.filter(found, lambda x: x.m != ""), 0)


def _causes_match(texts: Column) -> Column:
    found = F.transform(
        texts,
        lambda t: F.struct(
            t.pos.alias("pos"),
            F.regexp_extract(t.text, CAUSES_PATTERN, 1).alias("m"),
            F.regexp_extract(t.text, CAUSES_PATTERN, 2).alias("end"),
        ),
    )
    return F.get(F.filter(found, lambda x: x.m != ""), 0)


def string_field(texts: Column, key: str) -> Column:
    """Decoded value of the first match of a string field; the undefined marker gives null."""
    return decode_field_value(first_match(texts, string_field_pattern(key))["m"])


def format_address(obj_text: Column) -> Column:
    """``street street2, city state zip`` from a flat JSON object; absent parts are ''."""
    schema = "struct<" + ",".join(f"{p}:string" for p in ADDRESS_PARTS) + ">"
    obj = F.from_json(obj_text, schema)

    def part(p: str) -> Column:
        v = obj[p]
        return F.coalesce(F.when(v != F.lit(UNDEFINED_MARKER), v), F.lit(""))

    return F.when(
        obj.isNotNull(),
        F.concat(part("street"), F.lit(" "), part("street2"), F.lit(", "), part("city"), F.lit(" "), part("state"), F.lit(" "), part("zip")),
    )


def address(texts: Column) -> Column:
    return format_address(first_match(texts, ADDRESS_PATTERN)["m"])


def join_cause_names(array_text: Column) -> Column:
    """``', '``-joined string ``name`` values of the object elements of a JSON array."""
    names = F.transform(F.from_json(array_text, "array<variant>"), lambda e: variant_string(e, "$.name"))
    # Variants refuse repeated keys; reading only the names does not, and the last one counts.
    named = F.transform(F.from_json(array_text, "array<struct<name:variant>>"), lambda e: variant_string(e["name"], "$"))
    return F.array_join(F.filter(F.coalesce(names, named), lambda n: n.isNotNull()), ", ")


def categories(texts: Column) -> Column:
    """Cause names of the first cause array; null when none or when it nests an array."""
    m = _causes_match(texts)
    return F.when(m["end"] == "]", join_cause_names(F.concat(m["m"], F.lit("]"))))


def rating(texts: Column, key: str = "score") -> Column:
    """First unquoted non-negative score in the earliest payload text with rating details."""
    m = first_match(texts, number_field_pattern(key), only_with=RATING_MARKER)
    return m["m"].try_cast("double")


def first_jsonld(scripts: Column) -> Column:
    """Body of the first script whose type is exactly the JSON-LD type; null if none."""
    return F.get(F.filter(scripts, lambda s: s.type == JSONLD_TYPE), 0)["body"]


def jsonld_struct(body: Column) -> Column:
    """``struct<valid, name, url, nonprofitStatus, review>`` read from a JSON-LD body.

    Only a body that is exactly one JSON object counts; fields are taken when they are JSON
    strings.  The review rating is read through two nested objects and kept as written: a string
    without quotes or a number in its literal form.
    """
    valid = F.coalesce(is_single_json_object(body), F.lit(False))
    # Read field by field, since a variant of the whole object would refuse repeated keys.
    v = F.when(valid, F.from_json(body, "struct<name:variant,url:variant,nonprofitStatus:variant,review:variant>"))
    rating_path = "$.reviewRating.ratingValue"
    rating_type = variant_type(v["review"], rating_path)
    review = (
        F.when(
            variant_type(v["review"], "$").startswith("OBJECT") & variant_type(v["review"], "$.reviewRating").startswith("OBJECT"),
            F.when(rating_type == "STRING", F.variant_get(v["review"], rating_path, "string"))
            .when(rating_type.rlike("^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"), F.get_json_object(body, "$.review.reviewRating.ratingValue")),
        )
    )
    return F.struct(
        valid.alias("valid"),
        variant_string(v["name"], "$").alias("name"),
        variant_string(v["url"], "$").alias("url"),
        variant_string(v["nonprofitStatus"], "$").alias("nonprofitStatus"),
        review.alias("review"),
    )


def website(ld_url: Column, payload_url: Column) -> Column:
    """JSON-LD url when non-empty, else the payload url."""
    return F.coalesce(F.when(ld_url != "", ld_url), payload_url)


__all__ = [
    "ADDRESS_PATTERN",
    "CAUSES_PATTERN",
    "SCORE_PATTERN",
    "STRING_FIELDS",
    "address",
    "categories",
    "decode_json_string",
    "first_jsonld",
    "first_match",
    "jsonld_struct",
    "payload_texts",
    "rating",
    "string_field",
    "string_field_pattern",
    "website",
]
