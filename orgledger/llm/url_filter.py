"""Judge page addresses by rules and, where none fits, by their path template.

Rules name a host and a path beginning; the longest that fits decides.  The pages they decide are
labelled examples for the rest.  Per host, path segments that vary from page to page become
wildcards, which turns paths into a tree of templates.  Sibling branches with the same ending whose
shares of blocked pages do not differ beyond chance are merged and judged together.  A template
is rejected when its smoothed share of blocked pages is high; what the same template has on other
hosts, and what else its host has, stand in for labels that it lacks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgledger.operators.sequence import splittable

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: F.Column) -> tuple[F.Column, F.Column]:
    """Host (ASCII letters in lower case) and path; both empty for null or without ``://``."""
    text = F.coalesce(url.cast("string"), F.lit(""))
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(text, pattern, 1), UPPER, LOWER), F.regexp_extract(text, pattern, 2)


def fitting_rule(host: F.Column, path: F.Column, rules: Sequence[tuple[str, str, str]]) -> F.Column:
    """The longest rule ``(host, path, verdict)`` that covers the address, as a struct, or null.

    A rule covers its host and all subdomains where the path starts with the rule's path.
    """
    known = F.array(
        *(
            F.struct(
                F.lit(len(h) + len(p)).alias("length"), F.lit(h).alias("host"), F.lit(p).alias("path"),
                F.lit(h + p).alias("rule"), F.lit(verdict).alias("verdict"),
            )
            for h, p, verdict in rules
        )
    )

    def fits(r: F.Column) -> F.Column:
        same_host = (host == r["host"]) | F.endswith(host, F.concat(F.lit("."), r["host"]))
        return same_host & F.startswith(path, r["path"])

    return F.array_max(F.filter(known, fits))


def path_templates(pages: DataFrame, pages_per_value: float = 4.0) -> DataFrame:
    """Add ``template`` and ``family`` to ``pages(page_id, host, path, ...)``.

    Digits become ``{n}``.  A path segment stays literal where pages of the host share its value;
    at a depth with fewer than ``pages_per_value`` pages to a value it is variable and becomes
    ``*``.  ``family`` is the template with its first literal segment left open.
    """
    segments = F.split(F.regexp_replace("path", r"[0-9]+", "{n}"), "/")
    split = pages.withColumn("_segments", segments)
    # One row per host, depth and value before values are counted, so a hot host is summed up first.
    values = (
        split.select("host", F.posexplode("_segments").alias("_depth", "_value"))
        .groupBy("host", "_depth", "_value")
        .agg(F.count(F.lit(1)).alias("_pages"))
    )
    variable = (
        values.groupBy("host", "_depth")
        .agg(F.sum("_pages").alias("_pages"), F.count(F.lit(1)).alias("_values"))
        .where((F.col("_values") > 1) & (F.col("_pages") < pages_per_value * F.col("_values")))
        .groupBy("host")
        .agg(F.collect_set("_depth").alias("_variable"))
    )
    joined = split.join(variable, "host", "left")
    template = F.transform(
        "_segments", lambda s, i: F.when(F.coalesce(F.array_contains("_variable", i), F.lit(False)), F.lit("*")).otherwise(s)
    )
    path = F.array_join(template, "/")
    return joined.select(
        *pages.columns,
        path.alias("template"),
        F.regexp_replace(path, r"\A((?:/(?:\*|[^/]*\{n\}[^/]*|(?=/)))*/)[^/*{}]+(?=/|\z)", "$1*").alias("family"),
    )


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]],
    reject_at: float = 0.8,
    prior_pages: float = 4.0,
    similar: float = 2.0,
) -> DataFrame:
    """One row per row of ``pages(page_id, url)`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` is a short list of ``(host, path beginning, 'allow' or 'block')``.  Without a fitting
    rule, ``verdict`` is ``block`` where ``blocked_share`` of the page's template reaches
    ``reject_at``.  The share counts pages that rules decide, plus ``prior_pages`` pages at the share
    to expect from the same template on other hosts and from the rest of the host, whose odds are
    multiplied.  A template without decided pages thus gets the share of its neighbours.  Branches
    within ``similar`` standard errors of their family's share take the family's counts.  If no rule
    fits any page, all are allowed.  Null and odd addresses have empty parts.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    rows = path_templates(ruled)

    blocked = F.sum(F.when(F.col("_rule.verdict") == "block", 1).otherwise(0)).cast("double")
    branches = rows.groupBy("host", "family", "template").agg(F.count("_rule").alias("n"), blocked.alias("b"))

    def summed(*by: str, name: str) -> DataFrame:
        return branches.groupBy(*by).agg(F.sum("n").alias(f"{name}_n"), F.sum("b").alias(f"{name}_b"))

    share = F.try_divide("all_b", "all_n")
    error = F.sqrt(F.try_divide(share * (1 - share), F.col("n")))
    alike = F.coalesce(F.abs(F.try_divide("b", "n") - share) <= similar * error, F.lit(False))
    n, b = (F.when(alike, F.col(f"all_{c}")).otherwise(F.col(c)) for c in ("n", "b"))
    overall = (F.coalesce("any_b", F.lit(0.0)) + 0.5) / (F.coalesce("any_n", F.lit(0)) + 1)

    def odds(name: str) -> F.Column:
        return (F.col(f"{name}_b") + prior_pages * overall) / (F.col(f"{name}_n") - F.col(f"{name}_b") + prior_pages * (1 - overall))

    both = odds("template") * odds("host") * (1 - overall) / overall
    # The sums over all branches are one row.
    judged = (
        branches.join(splittable(summed("host", "family", name="all")), ["host", "family"])
        .join(splittable(summed("template", name="template")), "template")
        .join(splittable(summed("host", name="host")), "host")
        .join(F.broadcast(summed(name="any")))
        .select("host", "template", ((b + prior_pages * both / (1 + both)) / (n + prior_pages)).alias("blocked_share"))
    )
    learned = F.when(F.col("blocked_share") >= reject_at, "block").otherwise("allow")
    return rows.join(splittable(judged), ["host", "template"]).select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", learned).alias("verdict"), "template", "blocked_share",
    )
