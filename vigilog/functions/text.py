"""Tokenization and lorem ipsum filler detection for payload text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lorem ipsum substrings, and the minimum number that must match to classify text as filler.
FILLER_MARKERS = (
    "lorem",
    "ipsum",
    "dolor",
    "sit amet",
    "consectetur",
    "adipiscing",
    "elit",
    "sed do",
    "eiusmod",
    "tempor",
    "incididunt",
    "labore",
    "dolore",
    "magna",
    "aliqua",
)
MIN_FILLER_MARKERS = 3


def is_filler(
    text: Column,
    markers: Sequence[str] = FILLER_MARKERS,
    at_least: int = MIN_FILLER_MARKERS,
) -> Column:
    """Check whether the lowercased text contains ``at_least`` or more distinct markers.

    Markers are matched as substrings. Null input returns false.
    """
    lower_text = F.lower(F.coalesce(text, F.lit("")))
    return (
        sum((lower_text.contains(marker).cast("int") for marker in markers), F.lit(0))
        >= at_least
    )


def words(text: Column) -> Column:
    """Tokenize the text into lowercase words (maximal runs of Unicode letters)."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
