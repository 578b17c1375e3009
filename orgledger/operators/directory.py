"""The profile store as a directory: families of organisations, word search and rating tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgledger.operators.components import connected_components
from orgledger.operators.registry import latest_per_ein, state_group
from orgledger.operators.sequence import splittable

WORD = r"[\p{L}\p{M}\p{Nd}]+"


def website_key(website: Column) -> Column:
    """A website as it is compared: lower case, without scheme, ``www.`` and one trailing slash."""
    key = F.lower(website)
    for part in (r"\Ahttps?://", r"\Awww\.", r"/\z"):
        key = F.regexp_replace(key, part, "")
    return key


def organisation_families(store: DataFrame) -> DataFrame:
    """Organisations linked by a shared website or phone number: ``ein, family, members``.

    ``family`` is the smallest ein reachable over any number of links.  Phone numbers compare by
    their digits; empty and null values link nothing.  Every ein gets one row.
    """
    keyed = store.where("ein != ''")
    contacts = F.array(
        F.struct(F.lit("website").alias("kind"), website_key(F.col("website")).alias("value")),
        F.struct(F.lit("phone").alias("kind"), F.regexp_replace("phone", "[^0-9]", "").alias("value")),
    )
    used = keyed.select("ein", F.inline(contacts)).where("value != ''").distinct()
    # Each contact links its organisations to the first one, so a contact shared by many stays cheap.
    first = used.groupBy("kind", "value").agg(F.min("ein").alias("a"))
    links = used.join(splittable(first), ["kind", "value"]).select("a", F.col("ein").alias("b")).where("a != b")
    groups = connected_components(links)
    all_eins = keyed.select("ein").distinct()
    members = all_eins.join(groups, F.col("ein") == F.col("node"), "left").select("ein", F.coalesce("component", "ein").alias("family"))
    return members.join(splittable(members.groupBy("family").agg(F.count(F.lit(1)).alias("members"))), "family").select("ein", "family", "members")


def word_index(store: DataFrame) -> DataFrame:
    """How often each word stands in an organisation's name and mission: ``word, ein, in_name, in_mission``.

    Words are runs of letters, marks and digits in lower case.  Rows that share an ein are summed up.
    """
    texts = F.array(
        *(
            F.struct(F.regexp_extract_all(c, F.lit(WORD), F.lit(0)).alias("words"), *(F.lit(int(c == o)).alias(o) for o in ("name", "mission")))
            for c in ("name", "mission")
        )
    )
    found = store.where("ein != ''").select("ein", F.inline(texts)).select("ein", "name", "mission", F.explode("words").alias("word"))
    return found.groupBy(F.lower("word").alias("word"), "ein").agg(F.sum("name").alias("in_name"), F.sum("mission").alias("in_mission"))


def write_word_index(store: DataFrame, path: str) -> None:
    """Write `word_index` sorted by word, so that a lookup reads few row groups."""
    word_index(store).repartitionByRange("word", "ein").sortWithinPartitions("word", "ein").write.parquet(path)


def with_word_spread(index: DataFrame) -> DataFrame:
    """The index plus ``orgs``, the number of organisations that use the word, to rank rare words higher."""
    return index.join(splittable(index.groupBy("word").agg(F.count(F.lit(1)).alias("orgs"))), "word").select(
        "word", "ein", "in_name", "in_mission", "orgs"
    )


def rating_breakdown(store: DataFrame, extract_files: DataFrame, registry: DataFrame) -> DataFrame:
    """Rated profiles and their mean rating by registry state and cause, with subtotals.

    ``level`` tells what a row sums up: ``all``, ``state``, ``cause`` or ``state_cause``.  A profile
    counts once for each of its causes, but only once in ``all`` and ``state``.
    """
    filed = latest_per_ein(extract_files, registry).select(F.col("ein").alias("filed_ein"), state_group(F.col("STATE")).alias("state"))
    causes = F.array_distinct(F.filter(F.split("categories", ", ", -1), lambda c: c != ""))
    rated = store.where("rating is not null").select("ein", "rating", causes.alias("causes"))
    rows = rated.join(filed, F.col("ein") == F.col("filed_ein"), "left").select("state", "causes", "rating")
    numbers = F.count(F.lit(1)).alias("orgs"), F.avg("rating").alias("mean_rating")
    whole = F.grouping("state") == 1
    states = rows.rollup("state").agg(F.when(whole, "all").otherwise("state").alias("level"), *numbers)
    by_cause = (
        rows.select("state", F.explode("causes").alias("cause"), "rating")
        .groupingSets([["cause"], ["cause", "state"]], "cause", "state")
        .agg(F.when(whole, "cause").otherwise("state_cause").alias("level"), *numbers)
    )
    columns = ["level", "state", "cause", "orgs", "mean_rating"]
    return states.withColumn("cause", F.lit(None).cast("string")).select(*columns).union(by_cause.select(*columns))
