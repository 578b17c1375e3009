"""Compatibility extraction: records exactly as the legacy single-machine scraper stored them.

The default extractor implements the evident intent of the page rules.  This module reproduces
the legacy behaviour instead, for comparing stores built by either tool:

* every backslash is deleted from a payload script (not one escaping level);
* fields are found with non-greedy patterns that need a trailing comma, and each fragment is
  decoded as JSON after the literals ``"$undefined"``, ``"true"`` and ``"false"`` are replaced
  anywhere in it, so text fields that read ``true`` become ``1``;
* any fragment that fails to decode, or a cause without a string name, loses the whole page;
* the website is the payload url only when the JSON-LD block has none, and only from scripts
  before the one holding the payload name; a JSON-LD url is dropped;
* a null address part prints as ``None``; the score keeps only its integer digits;
* a JSON-LD block without ``nonprofitStatus``, or with a review rating object lacking
  ``ratingValue``, produces a value the store cannot bind, so the page is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgledger.functions import payload as P
from orgledger.functions.json_text import is_single_json_object, variant_type
from orgledger.operators import pages as PG

# The legacy field patterns (Python syntax; ``(?d)`` makes ``.`` stop only at ``\n`` as there).
NAME_RE = r'(?d)"name":".*?",'
URL_RE = r'(?d)"url":"http.*?",'
ADDRESS_RE = r'(?d)"addressPhysical":\{.*?\},'
PHONE_RE = r'(?d)"phone":".*?",'
MISSION_RE = r'(?d)"mission":".*?",'
CAUSES_RE = r'(?d)"causes":\[(.*?)\]'
SCORE_RE = r'"score":\s*(\d+)'


def _fragment_object(frag: Column) -> Column:
    """The legacy fragment-to-object step: literal replacements, one trailing comma, braces."""
    t = F.replace(F.replace(F.replace(frag, F.lit('"$undefined"'), F.lit("null")), F.lit('"true"'), F.lit("true")), F.lit('"false"'), F.lit("false"))
    t = F.regexp_replace(t, ",$", "")
    return F.concat(F.lit("{"), t, F.lit("}"))


def _stored_text(value_json: Column) -> Column:
    """A JSON scalar as the store keeps it: strings as text, booleans as 1/0, null as null."""
    return F.when(value_json == "true", "1").when(value_json == "false", "0").otherwise(value_json)


def _scalar(obj: Column, key: str) -> Column:
    return _stored_text(F.from_json(obj, "map<string,string>")[key])


def compat_records(fetched: DataFrame) -> DataFrame:
    """Records the legacy scraper would store, one per stored page (lost pages are absent)."""
    pages = PG.with_scripts(PG.successful_pages(fetched, "ein"))
    marked = F.filter(F.col("scripts"), lambda s: s.body.contains("orgDetails") & s.body.contains("causes"))
    texts = F.transform(
        marked,
        lambda s: F.struct(
            F.when(s.body.contains("\\"), F.regexp_replace(s.body, r"\\", "")).otherwise(s.body).alias("text"),
            (s.body.contains("ratingDetails") & s.body.contains("score")).alias("rated"),
        ),
    )
    frags = F.transform(
        texts,
        lambda t, i: F.struct(
            i.alias("i"),
            F.regexp_extract(t.text, NAME_RE, 0).alias("name"),
            F.regexp_extract(t.text, URL_RE, 0).alias("url"),
            F.regexp_extract(t.text, ADDRESS_RE, 0).alias("address"),
            F.regexp_extract(t.text, PHONE_RE, 0).alias("phone"),
            F.regexp_extract(t.text, MISSION_RE, 0).alias("mission"),
            F.regexp_extract(t.text, CAUSES_RE, 0).alias("causes"),
            F.when(t.rated, F.regexp_extract(t.text, SCORE_RE, 0)).otherwise(F.lit("")).alias("score"),
        ),
    )
    ld_body = P.first_jsonld(F.col("scripts"))
    staged = pages.select("fetch_id", "ein", frags.alias("f"), ld_body.alias("ld_body"))

    def first(field: str) -> Column:
        return F.get(F.filter(F.col("f"), lambda x: x[field] != ""), 0)[field]

    name_at = F.get(F.filter(F.col("f"), lambda x: x["name"] != ""), 0)["i"]
    url_frags = F.filter(F.col("f"), lambda x: (x["url"] != "") & (name_at.isNull() | (x["i"] < name_at)))
    staged = staged.select(
        "fetch_id",
        "ein",
        "ld_body",
        *[_fragment_object(first(k)).alias(k) for k in ("address", "phone", "mission", "causes", "score")],
        F.transform(url_frags, lambda x: _fragment_object(x["url"])).alias("urls"),
        _fragment_object(first("name")).alias("pname"),
    )
    objs = ["address", "phone", "mission", "causes", "score", "pname"]
    valid = F.lit(True)
    for k in objs:
        valid = valid & (F.col(k).isNull() | is_single_json_object(F.col(k)))
    valid = valid & F.forall("urls", lambda u: is_single_json_object(u))

    causes = F.from_json(F.col("causes"), "struct<causes:array<variant>>")["causes"]
    causes_ok = F.col("causes").isNull() | F.forall(causes, lambda e: variant_type(e, "$.name") == "STRING")
    names = F.transform(causes, lambda e: F.variant_get(e, "$.name", "string"))

    addr = F.from_json(F.col("address"), "struct<addressPhysical:map<string,string>>")["addressPhysical"]

    def part(k: str) -> Column:
        return F.when(~F.map_contains_key(addr, k), F.lit("")).otherwise(F.coalesce(_stored_text(addr[k]), F.lit("None")))

    address = F.when(
        F.col("address").isNotNull(),
        F.concat(part("street"), F.lit(" "), part("street2"), F.lit(", "), part("city"), F.lit(" "), part("state"), F.lit(" "), part("zip")),
    )

    ld_ok = F.coalesce(is_single_json_object(F.col("ld_body")), F.lit(False))
    # Variants refuse repeated keys; reading known fields does not, and the last value counts.
    fields = F.from_json("ld_body", "struct<name:variant,url:variant,nonprofitStatus:variant,review:variant>")
    v = F.when(ld_ok, F.coalesce(F.try_parse_json(F.col("ld_body")), F.to_variant_object(fields)))
    name_t = variant_type(v, "$.name")
    ld_name = F.when(name_t == "STRING", F.variant_get(v, "$.name", "string")).when(name_t.rlike("^(BIGINT|INT|DECIMAL|DOUBLE)"), F.get_json_object("ld_body", "$.name"))
    ld_url = F.when(variant_type(v, "$.url") == "STRING", F.variant_get(v, "$.url", "string"))
    status_t = variant_type(v, "$.nonprofitStatus")
    review_t = variant_type(v, "$.review")
    rr_t = variant_type(v, "$.review.reviewRating")
    rv_t = variant_type(v, "$.review.reviewRating.ratingValue")
    review_obj = F.coalesce(review_t.startswith("OBJECT") & (review_t != "OBJECT<>"), F.lit(False))
    rr_obj = F.coalesce(rr_t.startswith("OBJECT") & (rr_t != "OBJECT<>"), F.lit(False))
    review = F.when(review_obj & rr_obj, _stored_text(F.get_json_object("ld_body", "$.review.reviewRating.ratingValue")))
    bindable = (
        status_t.isNotNull()
        & ~status_t.startswith("OBJECT")
        & ~status_t.startswith("ARRAY")
        & ~(review_obj & rr_obj & (rv_t.isNull() | rv_t.startswith("OBJECT") | rv_t.startswith("ARRAY")))
    )
    last_url = F.get(F.col("urls"), F.size("urls") - 1)
    payload_url = F.from_json(last_url, "map<string,string>")["url"]
    website = F.when(F.coalesce(ld_url, F.lit("")) == "", payload_url)

    rec = staged.select(
        "fetch_id",
        ld_name.alias("name"),
        F.col("score").isNotNull().alias("_has_score"),
        F.from_json(F.col("score"), "map<string,string>")["score"].try_cast("double").alias("rating"),
        "ein",
        F.when(F.col("causes").isNotNull(), F.array_join(names, ", ")).alias("categories"),
        website.alias("website"),
        address.alias("address"),
        _scalar(F.col("phone"), "phone").alias("phone"),
        _scalar(F.col("mission"), "mission").alias("mission"),
        review.alias("review"),
        F.when(status_t == "STRING", F.variant_get(v, "$.nonprofitStatus", "string")).otherwise(_stored_text(F.get_json_object("ld_body", "$.nonprofitStatus"))).alias("nonprofitStatus"),
        F.coalesce(valid & causes_ok & bindable & ld_ok, F.lit(False)).alias("_ok"),
    )
    # Filter after de-duplication, so the checks are not pushed below the extraction.
    out = rec.drop("_has_score").dropDuplicates(["fetch_id"])
    return out.where(F.col("_ok") & F.coalesce(F.col("name") != "", F.lit(False))).drop("_ok")
