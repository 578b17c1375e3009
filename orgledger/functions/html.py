"""Page structure as Spark expressions: decoding, script elements and headings.

A full DOM parse per page would pull every page through Python.  The jobs only need the script
elements and one heading, which regular expressions find in one JVM pass per page.
"""

from __future__ import annotations

import html as _html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# A comment or a whole script element; comments are matched so that scripts inside them are skipped.
# A tag's attributes run to the first > outside quotes; with an unclosed quote, to the first >.
_ATTRS = r"""(?:(?:[^>"']++|"[^"]*+"|'[^']*+')*+(?=>)|[^>]*)"""
COMMENT_OR_SCRIPT = rf"(?is)<!--.*?-->|<script\b{_ATTRS}>.*?</script\s*>"
_OPEN_TAG_ATTRS = rf"(?is)^<script\b({_ATTRS})>"
_SCRIPT_BODY = rf"(?is)^<script\b{_ATTRS}>(.*)</script\s*>$"
# One attribute: its name, and its value with any quotes.  Matched one after another, so that text inside a
# value is never taken for an attribute.
_ATTR = r"""([^\s/>=][^\s/>=]*+)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+))?+"""
# A tag begins with a letter, or with a mark that ends an element or opens a declaration.
_TAG = rf"(?s)<(?=[A-Za-z/!?]){_ATTRS}>"


def decode_utf8(content: Column) -> Column:
    """Bytes to text as UTF-8, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def attribute_value(attrs: Column, name: str) -> Column:
    """Value of one attribute in a tag's attribute text, quotes removed; null if absent.

    Names are compared in lower case; of repeated attributes the first counts, and one without a value is empty.
    """
    names = F.transform(F.regexp_extract_all(attrs, F.lit(_ATTR), 1), F.lower)
    value = F.get(F.regexp_extract_all(attrs, F.lit(_ATTR), 2), F.array_position(names, name).cast("int") - 1)
    return F.regexp_replace(value, r"""(?s)^(["'])(.*)\1$""", "$2")


def script_elements(html: Column) -> Column:
    """``array<struct<pos:int, type:string, body:string>>`` of a page's scripts in document order.

    Scripts inside ``<!-- -->`` comments are skipped; a ``</p>`` inside a script string stays part
    of the body, because a body runs to the first ``</script>`` closing tag.
    """
    matches = F.regexp_extract_all(html, F.lit(COMMENT_OR_SCRIPT), 0)
    scripts = F.filter(matches, lambda m: ~m.startswith("<!--"))
    return F.transform(
        scripts,
        lambda m, i: F.struct(
            i.cast("int").alias("pos"),
            attribute_value(F.regexp_extract(m, _OPEN_TAG_ATTRS, 1), "type").alias("type"),
            F.regexp_extract(m, _SCRIPT_BODY, 1).alias("body"),
        ),
    )


@pandas_udf(StringType())
def _unescape_and_strip(text: pd.Series) -> pd.Series:
    return text.map(lambda s: None if s is None else _html.unescape(s).strip())


# Character references decoded in the JVM: the basic named ones and numeric references with a
# semicolon.  Anything else (other names, references without ';', code points HTML maps
# specially) goes to the Python decoder.
_NAMED = (("amp", "&"), ("lt", "<"), ("gt", ">"), ("quot", '"'), ("apos", "'"), ("nbsp", "\u00a0"))
_REF = r"&(amp|lt|gt|quot|apos|nbsp|#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6});"


def _code_point(ref: Column) -> Column:
    return F.when(ref.rlike("^#[xX]"), F.conv(F.substring(ref, 3, 10), 16, 10)).otherwise(F.substring(ref, 2, 10)).cast("bigint")


def _ordinary(cp: Column) -> Column:
    """Code points that decode to themselves (no replacement or removal by HTML rules)."""
    return (
        cp.isin(9, 10, 12)
        | cp.between(0x20, 0x7E)
        | (cp.between(0xA0, 0xD7FF) & ~cp.between(0xFDD0, 0xFDEF))
        | cp.between(0xE000, 0xFFFD)
        | (cp.between(0x10000, 0x10FFFF) & ((cp % 0x10000) < 0xFFFE))
    )


def _char(cp: Column) -> Column:
    """The character of a code point, through its UTF-16 (big-endian) code units."""
    off = cp - 0x10000
    pair = F.concat(
        F.lpad(F.hex(F.shiftright(off, 10) + 0xD800), 4, "0"), F.lpad(F.hex(off.bitwiseAND(0x3FF) + 0xDC00), 4, "0")
    )
    units = F.when(cp < 0x10000, F.lpad(F.hex(cp), 4, "0")).otherwise(pair)
    return F.decode(F.unhex(units), "UTF-16BE")


def _decode_refs(text: Column) -> tuple[Column, Column]:
    """(decoded text, whether the JVM decoding covers every reference in ``text``)."""
    refs = F.regexp_extract_all(text, F.lit(_REF), 1)
    pieces = F.split(text, _REF, -1)

    def one(r: Column) -> Column:
        out = F.when(F.lit(False), F.lit(None).cast("string"))
        for name, ch in _NAMED:
            out = out.when(r == name, F.lit(ch))
        return out.otherwise(_char(_code_point(r)))

    decoded = F.transform(refs, one)
    joined = F.array_join(F.zip_with(pieces, F.concat(decoded, F.array(F.lit(""))), lambda p, d: F.concat(p, d)), "")
    covered = ~F.regexp_replace(text, _REF, "").contains("&") & F.forall(
        refs, lambda r: F.when(r.startswith("#"), _ordinary(_code_point(r))).otherwise(F.lit(True))
    )
    return joined, covered


def strip_ws(text: Column) -> Column:
    """Remove white space (Unicode-aware) at both ends."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def heading_text(html: Column, tag: str = "h1", css_class: str = "charity_header__name") -> Column:
    """Visible text of the first ``<tag>`` whose class list holds ``css_class``; null if none.

    Tags are removed, character references decoded and white space trimmed at both ends.
    Common references are decoded in the JVM; only text holding another kind of reference goes
    through the Python decoder.
    """
    visible = F.regexp_replace(html, COMMENT_OR_SCRIPT, "")
    elements = F.regexp_extract_all(visible, F.lit(rf"(?is)<{tag}\b{_ATTRS}>.*?</{tag}\s*>"), 0)

    def has_class(el: Column) -> Column:
        attrs = F.regexp_extract(el, rf"(?is)^<{tag}\b({_ATTRS})>", 1)
        classes = F.split(strip_ws(F.coalesce(attribute_value(attrs, "class"), F.lit(""))), r"\s+")
        return F.array_contains(classes, css_class)

    first = F.get(F.filter(elements, has_class), 0)
    inner = F.regexp_extract(first, rf"(?is)^<{tag}\b{_ATTRS}>(.*)</{tag}\s*>$", 1)
    text = F.regexp_replace(inner, _TAG, "")
    has_ref = F.instr(text, "&") > 0
    jvm_text, covered = _decode_refs(text)
    python_text = _unescape_and_strip(F.when(has_ref & ~covered, text))
    heading = F.when(~has_ref, strip_ws(text)).when(covered, strip_ws(jvm_text)).otherwise(python_text)
    return F.when(first.isNotNull(), heading)
