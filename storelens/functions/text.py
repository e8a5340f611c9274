"""Text helpers with Unicode-aware white space handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: ASCII controls 9-13 and 28-31,
# NEL, and every Unicode separator (spaces, line and paragraph separators).
WHITESPACE_CLASS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"


def strip(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def is_blank(col: Column) -> Column:
    """True when the text is empty or only white space (NULL stays NULL)."""
    return F.length(strip(col)) == 0


def contains_any(col: Column, needles: list[str]) -> Column:
    """True if the text contains any needle as a substring."""
    out = F.lit(False)
    for needle in needles:
        out = out | col.contains(needle)
    return out


def array_any_contains(arr: Column, needles: list[str], lower: bool = True) -> Column:
    """True if an element of arr contains one of the needles; NULLs give false."""
    def test(x: Column) -> Column:
        value = F.lower(x) if lower else x
        return F.coalesce(contains_any(value, needles), F.lit(False))
    return F.coalesce(F.exists(arr, test), F.lit(False))


def first_or(arr: Column, default: str) -> Column:
    """First array element, or default when the array is NULL or empty."""
    return F.when(F.coalesce(F.size(arr), F.lit(-1)) > 0, F.get(arr, 0)).otherwise(F.lit(default))
