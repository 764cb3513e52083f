"""Fixed value mappings, applied as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Browser of each recognised operating system; the match is exact and case-sensitive.
OS_BROWSER = {
    "Google Android": "Google Chrome",
    "Apple iOS": "Safari",
    "Apple MacOS": "Safari",
    "Linux": "Firefox",
    "Microsoft Windows": "Edge",
}


def map_values(col: Column | str, mapping: dict[str, str]) -> Column:
    """Look ``col`` up in ``mapping``; a missing key or NULL gives NULL."""
    col = F.col(col) if isinstance(col, str) else col
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), col) if pairs else F.lit(None).cast("string")


def browser_for_os(os: Column | str) -> Column:
    """Browser of an operating system under the fixed exact mapping; anything else gives NULL."""
    return map_values(os, OS_BROWSER)
