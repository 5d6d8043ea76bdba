"""Text helpers: accent-insensitive folding, token access, strict concatenation.

``fold_text`` lower-cases a string, applies Unicode canonical decomposition
(NFD) and removes nonspacing marks (category Mn): ``ÉLÈVE Noël`` becomes
``eleve noel`` while spaces, hyphens, punctuation and letters without a
decomposition (``œ``, ``ø``, ``ß``) are kept and nothing is trimmed.

Spark has no NFD function, so the fold is compiled into native expressions
from Python's ``unicodedata`` tables when this module is imported:

1. ``lower``;
2. ``translate`` with every character whose decomposition, marks removed, is
   one other character (``é`` -> ``e``, about 2,000 characters);
3. for the rare strings holding a character whose decomposition keeps more than
   one character (Hangul syllables, some Indic vowel signs), a per-character
   lookup in a constant map;
4. ``regexp_replace`` of ``\\p{Mn}`` for marks already decomposed in the input.

Everything runs inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


# First and last precomposed Hangul syllable.
_HANGUL_FIRST, _HANGUL_LAST = 0xAC00, 0xD7A3


def _strip_marks(text: str) -> str:
    return "".join(ch for ch in unicodedata.normalize("NFD", text) if unicodedata.category(ch) != "Mn")


@functools.lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, dict[str, str]]:
    """(sources, targets, multi): one-to-one foldings and multi-character ones.

    Only characters with a canonical decomposition change under NFD, so the
    scan skips the others (and compatibility decompositions, tagged ``<..>``).
    Hangul syllables decompose by rule rather than by table and are added as
    a block.
    """
    sources, targets, multi = [], [], {}
    hangul = range(_HANGUL_FIRST, _HANGUL_LAST + 1)
    for code in range(0x80, sys.maxunicode + 1):
        ch = chr(code)
        decomposition = unicodedata.decomposition(ch)
        if code not in hangul and (not decomposition or decomposition.startswith("<")):
            continue
        if unicodedata.category(ch) == "Mn":
            continue
        folded = _strip_marks(ch)
        if folded == ch:
            continue
        if len(folded) == 1:
            sources.append(ch)
            targets.append(folded)
        else:
            multi[ch] = folded
    return "".join(sources), "".join(targets), multi


def _char_class(chars) -> str:
    """A regex character class matching exactly ``chars``, as code point ranges."""
    codes = sorted(ord(c) for c in chars)
    ranges, start, prev = [], codes[0], codes[0]
    for code in codes[1:]:
        if code != prev + 1:
            ranges.append((start, prev))
            start = code
        prev = code
    ranges.append((start, prev))
    parts = [f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges]
    return "[" + "".join(parts) + "]"


def fold_text(col: Column | str) -> Column:
    """Lower-case, NFD-decompose and drop nonspacing marks; null stays null."""
    sources, targets, multi = _fold_tables()
    c = F.col(col) if isinstance(col, str) else col
    step = F.translate(F.lower(c), sources, targets)
    if multi:
        mapping = F.str_to_map(F.lit(",".join(f"{k}:{v}" for k, v in multi.items())), F.lit(","), F.lit(":"))
        spelled = F.array_join(
            F.transform(F.split(step, ""), lambda ch: F.coalesce(F.element_at(mapping, ch), ch)), "")
        step = F.when(step.rlike(_char_class(multi)), spelled).otherwise(step)
    return F.regexp_replace(step, r"\p{Mn}", "")


def split_token(col: Column | str, sep: str, index: int) -> Column:
    """Token ``index`` (0-based, negative from the end) of ``col`` split on ``sep``.

    Out-of-range positions give null rather than an error; ``sep`` is literal.
    """
    import re

    c = F.col(col) if isinstance(col, str) else col
    parts = F.split(c, re.escape(sep))
    if index >= 0:
        return F.get(parts, index)
    return F.try_element_at(parts, F.lit(index))


def has_token(col: Column | str, sep: str, token: str) -> Column:
    """Whether ``col`` split on ``sep`` has ``token`` as one of its tokens."""
    import re

    c = F.col(col) if isinstance(col, str) else col
    return F.array_contains(F.split(c, re.escape(sep)), token)


def concat_strict(*cols: Column | str, sep: str = " ") -> Column:
    """Join columns with ``sep``; null when any input is null (unlike concat_ws)."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.col(c) if isinstance(c, str) else c)
    return F.concat(*parts)


def extract_groups(col: Column | str, pattern: str, groups: list[int]) -> list[Column]:
    """Capture groups of the first match of ``pattern``; null when there is no match."""
    c = F.col(col) if isinstance(col, str) else col
    matched = c.rlike(pattern)
    return [F.when(matched, F.regexp_extract(c, pattern, g)) for g in groups]
