"""Words of a text as a reader sees them, whatever the case and punctuation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def letter_words(text: Column | str) -> Column:
    """Array of the unbroken runs of letters and digits of any script, in lower case; NULL text has none."""
    runs = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"([\p{L}\p{Nd}]+)"))
    return F.transform(runs, F.lower)
