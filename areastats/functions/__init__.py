"""Scalar ``Column -> Column`` helpers, all built from native Spark expressions."""

from areastats.functions.codes import KNOWN_AREA_CODES, area_sort_key, is_known_area, zero_pad
from areastats.functions.numbers import cast_strict_int, is_decimal_text, require_int, to_number
from areastats.functions.text import concat_strict, extract_groups, fold_text, split_token

__all__ = [
    "KNOWN_AREA_CODES", "area_sort_key", "is_known_area", "zero_pad",
    "cast_strict_int", "is_decimal_text", "require_int", "to_number",
    "concat_strict", "extract_groups", "fold_text", "split_token",
]
