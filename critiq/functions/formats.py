"""Output formats: chart wrappers, error-log lines and JSON documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tag_chart(payload: Column, kind: int) -> Column:
    """Wraps a result as ``{data, graph_type}`` for a chart of the given kind."""
    return F.struct(payload.alias("data"), F.lit(kind).cast("int").alias("graph_type"))


def error_line(key: Column | str, reason: Column | str) -> Column:
    """``key,reason`` with no quoting or escaping; a NULL key becomes empty."""
    k = F.col(key) if isinstance(key, str) else key
    r = F.col(reason) if isinstance(reason, str) else reason
    return F.concat(F.coalesce(k, F.lit("")), F.lit(","), r)


def to_json_document(*cols: str) -> Column:
    """One compact JSON document per row holding the given columns.

    NULL fields are written as ``null`` rather than dropped, so every document
    has the same keys.
    """
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
