"""Word tokens of a text line, cut at single spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(line: Column | str) -> Column:
    """Array of the pieces of ``line`` between single space characters (U+0020).

    Tabs, punctuation and case stay inside tokens. Two adjacent spaces or a
    leading space give an empty token. Empty pieces at the end are dropped,
    except that an empty line is one empty token; a line of only spaces has none.
    """
    c = F.col(line) if isinstance(line, str) else line
    body = F.rtrim(c)
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(body == "", F.array().cast("array<string>"))
        .otherwise(F.split(body, " ", -1))
    )
