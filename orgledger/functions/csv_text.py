"""Splitting one CSV record into fields inside a Spark expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field after a comma: a quoted part (with "" escapes), if any, and the text up to the next comma.
_CSV_FIELD = r',((?:"(?:[^"]++|"")*+")?+[^,]*+)'
_QUOTED = r'(?s)\A"((?:[^"]++|"")*+)"(.*)\z'


def csv_fields(line: Column) -> Column:
    """Fields of one CSV line; quoted fields lose their quotes and undouble inner quotes.

    Text after a closing quote stays part of the field; an unclosed quote is ordinary text.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(_QUOTED),
            F.concat(F.replace(F.regexp_extract(f, _QUOTED, 1), F.lit('""'), F.lit('"')), F.regexp_extract(f, _QUOTED, 2)),
        ).otherwise(f),
    )
