"""Number parsing: lenient (``to_number``) and strict (``cast_strict_int``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number written out in full: optional sign, digits, optional
# fraction, optional exponent, and nothing else (no spaces, commas, NaN).
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def is_decimal_text(col: Column | str) -> Column:
    """Whether the text is a decimal number as defined by ``DECIMAL_PATTERN``."""
    return _c(col).rlike(DECIMAL_PATTERN)


def to_number(col: Column | str) -> Column:
    """Text to double; anything that is not a plain decimal number gives null."""
    c = _c(col)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def cast_strict_int(col: Column | str, what: str = "value") -> Column:
    """Text to int, failing the job on a missing or malformed value."""
    c = _c(col)
    parsed = F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))
    message = F.concat(F.lit(f"areastats: {what} is not an integer: "), F.coalesce(c, F.lit("NULL")))
    return F.when(parsed.isNull(), F.raise_error(message).cast("int")).otherwise(parsed)


def require_int(df: DataFrame, col: Column, what: str = "value") -> DataFrame:
    """The rows of ``df``, failing the job if ``col`` is not an integer in one of them, whichever columns are read."""
    return df.where(cast_strict_int(col, what).isNotNull())


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes null so that sums and means skip it."""
    c = _c(col)
    return F.when(~F.isnan(c), c)
