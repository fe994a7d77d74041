"""Parsing of user agents in the format ``product/version (platform; ...) trailing tokens``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_USER_AGENT = r"\A[^/]*+/(?>[^/]*? \()[^)]*+\)"


def is_user_agent(text: Column) -> Column:
    """Check whether the text matches the format expected by :func:`parse_user_agent`."""
    return text.rlike(_USER_AGENT)


def _split_once(text: Column, separator: str) -> tuple[Column, Column]:
    """Return the substrings before and after the first ``separator``."""
    suffix = F.substr(text, F.instr(text, separator) + len(separator))
    return F.substring_index(text, separator, 1), suffix


def parse_user_agent(text: Column) -> dict[str, Column]:
    """Parse a user agent into named product, version, platform and trailing token columns.

    All fields are null if the text does not match the expected format.
    """
    product, rest = _split_once(text, "/")
    version, rest = _split_once(rest, " (")
    platform, rest = _split_once(rest, ")")
    fields = {
        "product": product,
        "product_version": version,
        "platform": F.split(platform, "; "),
        "trailing_tokens": F.regexp_extract_all(rest, F.lit(r"\S+"), 0),
    }
    is_valid = is_user_agent(text)
    return {name: F.when(is_valid, field) for name, field in fields.items()}
