"""Text helpers: username folding and word splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters (L*) and decimal digits (Nd);
# every run of other characters separates words.
NON_WORD = r"[^\p{L}\p{Nd}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_username(name: Column | str) -> Column:
    """Lower-case form with leading and trailing spaces removed.

    Only the space character is trimmed, as typed names carry stray spaces.
    """
    return F.btrim(F.lower(_col(name)), F.lit(" "))


def char_length(text: Column | str) -> Column:
    """Length in Unicode code points."""
    return F.char_length(_col(text)).cast("bigint")
