"""Departement codes: padding, ordering and the list of valid codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid departement codes: 01-19, Corsica's 2A and 2B, 21-95 and the overseas
# 971-974 and 976.
KNOWN_AREA_CODES = (
    [f"{n:02d}" for n in range(1, 20)] + ["2A", "2B"] + [f"{n:02d}" for n in range(21, 96)]
    + ["971", "972", "973", "974", "976"]
)

# Sort keys of the two Corsican codes: after every numeric code, overseas included.
CORSICA_SORT_KEYS = {"2A": 1000, "2B": 1001}


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def zero_pad(col: Column | str, width: int = 2) -> Column:
    """Left-pad with '0' to ``width``; longer codes are never truncated."""
    c = _c(col)
    return F.lpad(c, F.greatest(F.lit(width), F.length(c)), "0")


def area_sort_key(col: Column | str) -> Column:
    """1000 for 2A, 1001 for 2B, the integer value of an all-digit code, else null."""
    c = _c(col)
    key = F.when(c.rlike(r"^[0-9]+$"), c.try_cast("long"))
    for code, value in CORSICA_SORT_KEYS.items():
        key = F.when(c == code, F.lit(value).cast("long")).otherwise(key)
    return key


def is_known_area(col: Column | str) -> Column:
    return _c(col).isin(KNOWN_AREA_CODES)


def recode_values(col: Column | str, mapping: dict[str, str]) -> Column:
    """Replace whole values found in ``mapping``; other values (and null) pass through."""
    c = _c(col)
    out = c
    for old, new in mapping.items():
        out = F.when(c == old, F.lit(new)).otherwise(out)
    return out
