"""Find licence texts by their sentences.

Sentences of a text are normalised and mapped to known licence sentences.  The identifiers found,
in text order, are matched against rules: a licence is present where its sentences follow one
another.  Text is read both by sentence, over line breaks, and by line, as one sequence, so wrapped licence texts and
single licence lines among other lines are found alike.

Covered are the standard notices of MIT, BSD-2-Clause, BSD-3-Clause, ISC, Apache-2.0, MPL-2.0, the
Unlicense and CC0-1.0; GPL 2 and 3, LGPL 2, 2.1 and 3 and AGPL 3, each alone or with later versions;
and the six Creative Commons licences from CC-BY to CC-BY-NC-ND in versions 3.0 and 4.0.  SPDX tags and
sentences or titles that name a licence are recognised for all of these and for those in `NAMES`.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Public licence notices, by identifier; a sentence of one line each, compared in normal form.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction, including without "
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the Software",
    "mit-line": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission",
    "apache-line": "Licensed under the Apache License, Version 2.0",
    "apache-grant": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-use": "you may not use this file except in compliance with the License",
    "gpl-3-line": "This work is licensed under the GNU General Public License, version 3",
    "gpl-grant": "This program is free software",
    "gpl-3-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
    "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "cc-by-nc-line": "Licensed under CC BY-NC 4.0",
    "cc-by-line": "Licensed under CC BY 4.0",
    "cc-by-sa-line": "Licensed under CC BY-SA 4.0",
    "cc0-line": "Licensed under CC0 1.0",
}

#: Further wordings by identifier.
WORDINGS = {
    "bsd-names": [
        "The name of the author may not be used to endorse or promote products derived from this software without "
        "specific prior written permission",
        # What is left behind a name that ends in a full stop.
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ],
    "isc-grant": [
        f"Permission to use, copy, modify, {word} distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"
        for word in ("and", "and/or")
    ],
    # The sentence ends at the abbreviation in "v. 2.0".
    "mpl-2-terms": ["This Source Code Form is subject to the terms of the Mozilla Public License, v"],
    "unlicense-grant": ["This is free and unencumbered software released into the public domain"],
    "cc0-notice": [
        "This work is licensed under CC0 1.0",
        "This work is licensed under CC0 1.0 Universal",
        "This work is marked with CC0 1.0 Universal",
    ],
}

#: GNU licences: identifier, name in the notice, version in the notice.
GNU = [
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
]
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Licence and the sentences that must follow one another; an earlier rule hides later ones it contains.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-line"]),
    ("MIT", ["mit-licensed"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-grant", "apache-use"]),
    ("Apache-2.0", ["apache-line"]),
    ("GPL-3.0-or-later", ["gpl-grant", "gpl-3-terms"]),
    ("GPL-3.0-only", ["gpl-3-line"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-line"]),
    ("CC-BY-4.0", ["cc-by-line"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-line"]),
    ("CC0-1.0", ["cc0-line"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("ISC", ["isc-grant"]),
    ("MPL-2.0", ["mpl-2-terms"]),
    ("Unlicense", ["unlicense-grant"]),
]


def _add_gnu_notices() -> None:
    """Notices with the version in the sentence of the terms, or behind a semicolon."""
    for licence, name, version in GNU:
        terms = f"you can redistribute it and/or modify it under the terms of the GNU {name} Public License"
        published = "as published by the Free Software Foundation"
        later = f"either version {version} of the License, or (at your option) any later version"
        family, whole = f"gnu-{name.split()[0].lower()}-terms", licence.lower()
        WORDINGS[family] = [f"{terms} {published}"]
        WORDINGS[f"gnu-{version}-later"] = [later]
        WORDINGS[f"gnu-{version}-only"] = [f"version {version} of the License", f"version {version} of the License only"]
        if licence != "GPL-3.0":
            WORDINGS[f"{whole}-later"] = [f"{terms} {published}, {later}"]
            RULES.append((f"{licence}-or-later", [f"{whole}-later"]))
        WORDINGS[f"{whole}-only"] = [f"{terms} version {version} {published}", f"{terms} {published}, version {version} of the License"]
        RULES.append((f"{licence}-or-later", [family, f"gnu-{version}-later"]))
        RULES.append((f"{licence}-only", [family, f"gnu-{version}-only"]))
        RULES.append((f"{licence}-only", [f"{whole}-only"]))
    # The program's name may stand in the sentence before.
    RULES.append(("GPL-3.0-or-later", ["gpl-3-terms"]))


def _add_creative_commons_notices() -> None:
    for code, name in CREATIVE_COMMONS.items():
        for version, scope in (("4.0", "International"), ("3.0", "Unported")):
            notice = f"cc-{code.lower()}-{version}-notice"
            names = [f"{a} Creative Commons {name} {version} {scope} License" for a in ("a", "the")]
            names += [f"CC {code} {version}", f"Creative Commons {name} {version} {scope}"]
            wordings = [f"{start} under {n}" for start in ("This work is licensed", "Licensed") for n in names]
            WORDINGS[notice] = [w for w in wordings if w not in SENTENCES.values()]
            RULES.append((f"CC-{code}-{version}", [notice]))


_add_gnu_notices()
_add_creative_commons_notices()

#: Titles and names by which texts refer to a licence, by its SPDX identifier.
NAMES = {
    "MIT": ["MIT License", "MIT License (MIT)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "BSD 2-Clause \"Simplified\" License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "BSD 3-Clause \"New\" or \"Revised\" License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License Version 2.0, January 2004"],
    "ISC": ["ISC License", "ISC License (ISC)"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License - Version 1.0 - August 17th, 2003"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License Version 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License - v 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License - v 2.0"],
    "EUPL-1.2": ["European Union Public Licence v. 1.2", "European Union Public License 1.2"],
    "CC0-1.0": ["CC0 1.0 Universal License", "Creative Commons Zero v1.0 Universal License"],
    "GPL-2.0-only": ["GNU General Public License v2.0", "GNU General Public License Version 2, June 1991"],
    "GPL-3.0-only": ["GNU General Public License v3.0", "GNU General Public License Version 3, 29 June 2007"],
    "LGPL-2.1-only": ["GNU Lesser General Public License v2.1", "GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0-only": ["GNU Lesser General Public License v3.0", "GNU Lesser General Public License Version 3, 29 June 2007"],
    "AGPL-3.0-only": ["GNU Affero General Public License v3.0", "GNU Affero General Public License Version 3, 19 November 2007"],
}
_REFERENCES = ["", "The", *(
    f"{start} under {the}".strip()
    for start in ("Licensed", "Released", "Distributed", "This project is licensed", "This software is licensed", "This work is licensed")
    for the in ("", "the", "the terms of the")
)]
#: Begins the identifier of a sentence that names a licence by itself.
IS = "is:"


def _naming_sentences() -> list[tuple[str, str]]:
    """Sentences that name a licence, and SPDX tags, of every licence in `NAMES` and `RULES`."""
    licences = dict.fromkeys([*NAMES, *(licence for licence, _ in RULES)])
    tags = [(IS + licence, f"SPDX-License-Identifier: {licence}") for licence in licences]
    # Older tags leave out "only" and write "or later" as a plus sign, which the normal form drops.
    tags += [(IS + x, f"SPDX-License-Identifier: {x.removesuffix('-only')}") for x in licences if x.endswith("-only")]
    return tags + [(IS + x, f"{start} {name}".strip()) for x, names in NAMES.items() for name in names for start in _REFERENCES]


#: Every known sentence holds one of these, so others need no normalising.
MARKERS = "licen[sc]e|permission|redistribut|free software|licensed|unencumbered|cc0"

# The colon of an SPDX tag belongs to its sentence; an empty line ends a title.
_ENDS = r"(?:(?<!(?i:identifier))[.;:!?]+(?=\s|\z)|\r?\n[ \t]*\r?\n)"


def normal_form(sentence: F.Column) -> F.Column:
    """Lower-case letters, digits and dots inside numbers, with single spaces between.

    The organisation that a clause names becomes "the copyright holder".
    """
    plain = F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}.]+|\.(?![0-9])", " ")
    spaced = F.trim(F.regexp_replace(plain, " +", " "))
    names = r"\Aneither the names? of .+ nor the names of (?:its|their|the|any) contributors may"
    return F.regexp_replace(spaced, names, "neither the name of the copyright holder nor the names of its contributors may")


def wordings() -> list[tuple[str, str]]:
    """Every known sentence with its identifier; a wording that rules know already keeps theirs."""
    ruled = [*SENTENCES.items(), *((i, text) for i, texts in WORDINGS.items() for text in texts)]
    known = {" ".join(re.findall(r"\w+", text.lower())): (i, text) for i, text in reversed([*ruled, *_naming_sentences()])}
    return list(known.values())


def known_sentences(spark: SparkSession) -> DataFrame:
    """The table of known sentences: ``sentence_id`` and normalised ``sentence``."""
    rows = spark.createDataFrame(wordings(), "sentence_id string, raw string")
    return rows.select("sentence_id", normal_form(F.col("raw")).alias("sentence"))


def licence_sentences(docs: DataFrame) -> DataFrame:
    """Recognised sentences of ``docs(doc_id, text)``: ``doc_id``, ``at``, ``line``, ``sentence_id``.

    ``at`` numbers the pieces between sentence ends, ``line`` the lines of a piece; a sentence over
    several lines stands at its last one.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select("doc_id", text.alias("text")).where(F.lower("text").rlike(MARKERS))
    pieces = texts.select("doc_id", F.posexplode(F.split("text", _ENDS)).alias("at", "piece")).where(F.lower("piece").rlike(MARKERS))
    # A sentence may follow lines that end without a mark; it wraps into no more lines than it has words.
    most = max(len(s.split()) for _, s in wordings())
    wrapped = F.split(F.trim("piece"), r"\s*[\r\n]\s*")
    last = F.size(wrapped)
    tail = F.slice(wrapped, F.greatest(last - most, F.lit(0)) + 1, most)

    def at_line(line: F.Column, text: F.Column) -> F.Column:
        return F.struct(line.cast("int").alias("line"), text.alias("text"))

    endings = F.transform(tail, lambda _, i: at_line(last, F.array_join(F.slice(tail, i + 1, most), " ")))
    alone = F.transform(F.slice(wrapped, F.lit(1), last - 1), lambda t, i: at_line(i + 1, t))
    parts = pieces.select("doc_id", "at", F.explode(F.concat(endings, alone)).alias("part"))
    marked = parts.select("doc_id", "at", "part.line", "part.text").where(F.lower("text").rlike(MARKERS))
    found = marked.withColumn("sentence", normal_form(F.col("text")))
    # The known sentences are the constants above.
    return found.join(F.broadcast(known_sentences(docs.sparkSession)), "sentence").select("doc_id", "at", "line", "sentence_id")


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per document of ``docs(doc_id, text)``: its licences and recognised sentences.

    ``licences`` lists the licences found, sorted; ``sentence_ids`` every known sentence in the
    text, sorted, also where it completes no rule.  Both are empty for null, empty and other texts.
    """
    # Empty lines and comment marks before a sentence leave it the same, so it may be found repeatedly in one place.
    order = F.transform(F.array_sort(F.collect_set(F.struct("at", "line", "sentence_id"))), lambda s: s["sentence_id"])
    # A document's list is no longer than its text.
    sequences = licence_sentences(docs).groupBy("doc_id").agg(order.alias("ids"))
    line = F.concat(F.lit(" "), F.array_join("ids", "  "), F.lit(" "))
    rest, hits = line, []
    for licence, ids in RULES:
        rule = F.lit(f" {'  '.join(ids)} ")
        hits.append(F.when(F.contains(rest, rule), F.lit(licence)))
        rest = F.replace(rest, rule, F.lit(" - "))
    named = F.transform(F.filter("ids", lambda i: i.startswith(IS)), lambda i: F.substring(i, len(IS) + 1, 100))
    found = sequences.select(
        "doc_id",
        F.array_sort(F.array_distinct(F.concat(F.array_compact(F.array(*hits)), named))).alias("licences"),
        F.array_sort(F.array_distinct("ids")).alias("sentence_ids"),
    )
    none = F.array().cast("array<string>")
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("licences", none).alias("licences"), F.coalesce("sentence_ids", none).alias("sentence_ids")
    )
