"""Splitting raw CSV lines into fields with built-in column functions.

The files use commas between fields; a field that starts with a double quote
runs to its closing quote, and ``""`` inside it stands for one quote; any other
field runs to the next comma. A line is
well formed when it is a comma-separated sequence of such fields: quoted fields
must close and be followed by a comma or the end of the line. Everything here
runs inside the JVM (regular expressions and higher-order array functions), so
lines are parsed where they are read, with no Python in the loop.

All repetitions are possessive (``*+``). A field can be read in one way only, so
nothing is lost by never stepping back, and the Java regex engine then matches
them in a loop. Plain repetitions of groups recurse, and overflow the stack on
lines with thousands of fields or doubled quotes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"

# One field: quoted (quotes doubled inside), or a possibly empty run without
# commas that does not start with a quote (later quotes are literal).
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_PLAIN = r'(?:[^,"][^,]*+)?+'
_FIELD = rf"(?:{_QUOTED}|{_PLAIN})"

# A whole well-formed line.
WELL_FORMED_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"

# One field with its leading separator; group 1 is the raw field. Lines are
# tokenized with a comma put in front, so every token starts with a comma and
# no match is empty (an empty match would make the scan skip a separator).
_FIELD_TOKEN = rf",({_QUOTED}|{_PLAIN})"

INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line_end(line: Column | str) -> Column:
    """Removes one trailing carriage return (files with CRLF line ends)."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def strip_bom(line: Column | str) -> Column:
    """Removes a leading UTF-8 byte-order mark."""
    return F.regexp_replace(_col(line), rf"\A{BOM}", "")


def is_well_formed(line: Column | str) -> Column:
    return _col(line).rlike(WELL_FORMED_LINE)


def unquote(field: Column) -> Column:
    """Turns a raw field into its value: strips outer quotes, undoubles quotes."""
    return F.when(
        field.startswith('"'),
        F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"'),
    ).otherwise(field)


def raw_fields(line: Column | str) -> Column:
    """The line's fields as written (quotes kept), or NULL if malformed.

    Pair with :func:`unquote` on the elements actually used; that keeps the
    parse free of higher-order functions, so it compiles with the rest of the
    stage.
    """
    ln = _col(line)
    tokens = F.regexp_extract_all(F.concat(F.lit(","), ln), F.lit(_FIELD_TOKEN), 1)
    return F.when(is_well_formed(ln), tokens)


def split_fields(line: Column | str) -> Column:
    """The line's field values as ``array<string>``, or NULL if malformed.

    An empty field is the empty string; an empty line is one empty field.
    """
    return F.transform(raw_fields(line), unquote)


def parse_integer(text: Column) -> Column:
    """A signed decimal integer within 64 bits as bigint, else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
