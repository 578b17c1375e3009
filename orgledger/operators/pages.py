"""Page extraction over the page archive.

The archive holds one row per page request; bodies are raw bytes.  Extraction is a chain of
narrow projections (decode, find scripts, pick payloads, match fields), so it runs in the scan's
stage with no shuffle.  Rows written twice by a restarted fetch are identical; they are removed
after extraction, on the small records, instead of shuffling page bodies.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgledger.functions import html as H
from orgledger.functions import payload as P
from orgledger.functions.json_text import decode_field_value

STORE_COLUMNS = (
    "name",
    "rating",
    "ein",
    "categories",
    "website",
    "address",
    "phone",
    "mission",
    "review",
    "nonprofitStatus",
)
RECORD_FIELDS = tuple(c for c in STORE_COLUMNS if c != "ein")


def fetch_succeeded(status=None, content=None):
    """A request succeeded when it got status 200 and a non-empty body (never null)."""
    status = F.col("status") if status is None else status
    content = F.col("content") if content is None else content
    return F.coalesce((status == 200) & (F.octet_length(content) > 0), F.lit(False))


def succeeded_filter():
    """The same test as a filter: plain conjuncts, so ``status = 200`` reaches the Parquet scan."""
    return (F.col("status") == 200) & F.col("content").isNotNull() & (F.octet_length("content") > 0)


def successful_pages(fetched: DataFrame, *keep: str) -> DataFrame:
    """Successful requests as text: ``fetch_id``, the ``keep`` columns, and ``html``."""
    cols = ["fetch_id", *keep]
    ok = fetched.where(succeeded_filter())
    return ok.select(*cols, H.decode_utf8(F.col("content")).alias("html"))


def with_scripts(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``scripts``, its script elements in document order."""
    return pages.withColumn("scripts", H.script_elements(F.col("html"))).drop("html")


def with_payloads(pages: DataFrame) -> DataFrame:
    """Add ``payloads``: the payload scripts of ``scripts`` with one escaping level removed."""
    return pages.withColumn("payloads", P.payload_texts(F.col("scripts")))


def script_blocks(fetched: DataFrame) -> DataFrame:
    """One row per page and script: ``fetch_id, pos, type, body``.

    Requests written twice are removed on the output rows (scripts only), not on whole pages.
    """
    pages = with_scripts(successful_pages(fetched))
    rows = pages.select("fetch_id", F.inline("scripts")).select("fetch_id", "pos", "type", "body")
    return rows.dropDuplicates(["fetch_id", "pos"])


def payload_scripts(fetched: DataFrame) -> DataFrame:
    """One row per page and payload script: ``fetch_id, pos, text``."""
    pages = with_payloads(with_scripts(successful_pages(fetched)))
    return pages.select("fetch_id", F.inline("payloads")).dropDuplicates(["fetch_id", "pos"])


def _distinct_pages(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["fetch_id"])


def jsonld_fields(fetched: DataFrame) -> DataFrame:
    """Name, url, status and review rating from each page's first JSON-LD block."""
    pages = with_scripts(successful_pages(fetched))
    ld = pages.select("fetch_id", P.jsonld_struct(P.first_jsonld(F.col("scripts"))).alias("ld"))
    return _distinct_pages(ld.select("fetch_id", "ld.name", "ld.url", "ld.nonprofitStatus", "ld.review"))


def json_fragment_decode(fetched: DataFrame) -> DataFrame:
    """Per payload text and string field: the decoded first match (undefined marker as null)."""
    texts = payload_scripts(fetched)
    fields = F.array(
        *[
            F.struct(F.lit(k).alias("field"), F.regexp_extract("text", P.string_field_pattern(k), 1).alias("m"))
            for k in P.STRING_FIELDS
        ]
    )
    rows = texts.select("fetch_id", "pos", F.inline(fields)).where(F.col("m") != "")
    return rows.select("fetch_id", "pos", "field", decode_field_value(F.col("m")).alias("value"))


def payload_fields(fetched: DataFrame) -> DataFrame:
    """Payload name, url, phone and mission of each page, first match per field."""
    pages = with_payloads(with_scripts(successful_pages(fetched)))
    out = pages.select("fetch_id", *[P.string_field(F.col("payloads"), k).alias(k) for k in P.STRING_FIELDS])
    return _distinct_pages(out)


def address_format(fetched: DataFrame) -> DataFrame:
    pages = with_payloads(with_scripts(successful_pages(fetched)))
    return _distinct_pages(pages.select("fetch_id", P.address(F.col("payloads")).alias("address")))


def cause_list(fetched: DataFrame) -> DataFrame:
    pages = with_payloads(with_scripts(successful_pages(fetched)))
    return _distinct_pages(pages.select("fetch_id", P.categories(F.col("payloads")).alias("categories")))


def rating_score(fetched: DataFrame) -> DataFrame:
    pages = with_payloads(with_scripts(successful_pages(fetched)))
    return _distinct_pages(pages.select("fetch_id", P.rating(F.col("payloads")).alias("rating")))


def website_resolve(fetched: DataFrame) -> DataFrame:
    pages = with_payloads(with_scripts(successful_pages(fetched)))
    ld = P.jsonld_struct(P.first_jsonld(F.col("scripts")))
    out = pages.select("fetch_id", P.website(ld["url"], P.string_field(F.col("payloads"), "url")).alias("website"))
    return _distinct_pages(out)


def heading_text(fetched: DataFrame, tag: str = "h1", css_class: str = "charity_header__name") -> DataFrame:
    pages = successful_pages(fetched)
    return _distinct_pages(pages.select("fetch_id", H.heading_text(F.col("html"), tag, css_class).alias("heading")))


FIELD_ORDER = ("name", "url", "phone", "mission", "address", "causes", "score")


def first_match_per_field(fetched: DataFrame) -> DataFrame:
    """For each page and field with a match, the position of the payload script that supplied it."""
    pages = with_payloads(with_scripts(successful_pages(fetched)))
    texts = F.col("payloads")
    matches = [P.first_match(texts, P.string_field_pattern(k)) for k in P.STRING_FIELDS]
    matches.append(P.first_match(texts, P.ADDRESS_PATTERN))
    matches.append(P.first_match(texts, P.CAUSES_PATTERN))
    matches.append(P.first_match(texts, P.SCORE_PATTERN, only_with=P.RATING_MARKER))
    arr = F.array(*[F.struct(F.lit(f).alias("field"), m["pos"].alias("pos")) for f, m in zip(FIELD_ORDER, matches)])
    rows = pages.select("fetch_id", F.inline(arr)).where(F.col("pos").isNotNull())
    return rows.dropDuplicates(["fetch_id", "field"])


def extract_records(fetched: DataFrame, *keep: str) -> DataFrame:
    """One record per successful request row: ``fetch_id``, ``keep`` columns, the store fields.

    ``ein`` is always the requested key, never a value read from the page.  Duplicate request
    rows are not removed here; see ``profile_extract``.
    """
    keep_cols = [c for c in ("ein", *keep) if c != "fetch_id"]
    pages = with_payloads(with_scripts(successful_pages(fetched, *keep_cols)))
    staged = pages.select(
        "fetch_id",
        *keep_cols,
        P.jsonld_struct(P.first_jsonld(F.col("scripts"))).alias("ld"),
        "payloads",
    )
    texts = F.col("payloads")
    return staged.select(
        "fetch_id",
        *[c for c in keep_cols if c != "ein"],
        F.col("ld.name").alias("name"),
        P.rating(texts).alias("rating"),
        F.col("ein"),
        P.categories(texts).alias("categories"),
        P.website(F.col("ld.url"), P.string_field(texts, "url")).alias("website"),
        P.address(texts).alias("address"),
        P.string_field(texts, "phone").alias("phone"),
        P.string_field(texts, "mission").alias("mission"),
        F.col("ld.review").alias("review"),
        F.col("ld.nonprofitStatus").alias("nonprofitStatus"),
    )


def profile_extract(fetched: DataFrame) -> DataFrame:
    """One structured record per archived page (one per ``fetch_id``), named or not."""
    return _distinct_pages(extract_records(fetched))


def has_name():
    """The name gate: name non-null and not ''."""
    return F.coalesce(F.col("name") != "", F.lit(False))


def named(records: DataFrame) -> DataFrame:
    """Records that pass the name gate.

    Apply it to de-duplicated records (``profile_extract``) or other aggregated output: on raw
    ``extract_records`` output the optimizer would push the gate below the extraction.
    """
    return records.where(has_name())


def unnamed(records: DataFrame) -> DataFrame:
    return records.where(~has_name())


def required_field_gate(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into (passing, rejects); rejects carry ``fetch_id`` and ``ein``."""
    return named(records), unnamed(records).select("fetch_id", "ein")


def rejected_pages(fetched: DataFrame) -> DataFrame:
    """Pages whose JSON-LD gives no usable name, with the reason."""
    pages = with_scripts(successful_pages(fetched, "ein"))
    body = P.first_jsonld(F.col("scripts"))
    ld = P.jsonld_struct(body)
    staged = pages.select("fetch_id", "ein", body.isNull().alias("no_block"), ld["valid"].alias("valid"), ld["name"].alias("name"))
    reason = F.when(F.col("no_block"), "no_jsonld").when(~F.col("valid"), "invalid_jsonld").otherwise("missing_name")
    # Filter after de-duplication, so the gate is not pushed below the extraction.
    return unnamed(_distinct_pages(staged)).select("fetch_id", "ein", reason.alias("reason"))


def heading_name_mismatch(fetched: DataFrame) -> DataFrame:
    """Pages whose visible heading disagrees with the JSON-LD name (both trimmed)."""
    pages = with_scripts(
        successful_pages(fetched, "ein").withColumn("heading", H.heading_text(F.col("html")))
    )
    staged = pages.select("fetch_id", "ein", "heading", P.jsonld_struct(P.first_jsonld(F.col("scripts")))["name"].alias("ld_name"))
    a = F.coalesce(H.strip_ws(F.col("ld_name")), F.lit(""))
    b = F.coalesce(H.strip_ws(F.col("heading")), F.lit(""))
    return _distinct_pages(staged.select("fetch_id", "ein", "ld_name", "heading")).where(a != b)
