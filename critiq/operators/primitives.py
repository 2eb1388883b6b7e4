"""General building blocks the review analyses are made of.

These are the small, reusable steps: projecting a field, pairing keys with
one, dropping keys, attaching a single row or a small list to every row,
global aggregates, top-n under any order, event-time windows and
redistribution. Each is a plain DataFrame transformation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from critiq.schema import HALF_DAY_SECONDS
from critiq.session import stored

#: The longest list that may be attached to every row of a table.
ATTACHED_LIST_BYTES = 16 << 20


def project_field(df: DataFrame, field: str) -> DataFrame:
    """One column, duplicates kept."""
    return df.select(field)


def pair_with_one(df: DataFrame, key: str) -> DataFrame:
    """``(key, one)`` for every row."""
    return df.select(F.col(key), F.lit(1).cast("bigint").alias("one"))


def drop_key(pairs: DataFrame, key: str) -> DataFrame:
    """The values of key/value pairs."""
    return pairs.drop(key)


def attach_scalar(main: DataFrame, one_row: DataFrame) -> DataFrame:
    """Every main row with the columns of a single-row frame.

    The side is one row by construction (a global aggregate), so broadcasting
    it costs one row per executor whatever the input size.
    """
    return main.crossJoin(F.broadcast(one_row))


def attach_list(
    main: DataFrame, side: DataFrame, alias: str, order_by: Sequence[str], limit_bytes: int = ATTACHED_LIST_BYTES
) -> DataFrame:
    """Every main row with the whole ``side`` as a sorted array column.

    Meant for short sides (a top-n, a handful of keys): the list is built once as
    a single row and broadcast. The side is stored and measured first. One of more
    than ``limit_bytes`` as JSON is refused with a ``ValueError``, since every row
    would carry all of it; such tables call for a join on a key.
    """
    side = stored(side, "attached-list")
    size = side.agg(F.sum(F.octet_length(F.to_json(F.struct(*side.columns))))).first()[0] or 0
    if size > limit_bytes:
        raise ValueError(f"the list {alias!r} has {size} bytes, more than the {limit_bytes} that every row may carry")
    keys = [F.col(c).alias(f"_k{i}") for i, c in enumerate(order_by)]
    packed = side.agg(
        F.array_sort(F.collect_list(F.struct(*keys, F.struct(*side.columns).alias("_v")))).alias("_l")
    ).select(F.transform("_l", lambda x: x["_v"]).alias(alias))
    return main.crossJoin(F.broadcast(packed))


def global_mean(df: DataFrame, c: str) -> DataFrame:
    return df.agg(F.avg(c).cast("double").alias("mean"))


def global_min(df: DataFrame, c: str) -> DataFrame:
    return df.agg(F.min(c).alias("min"))


def global_max(df: DataFrame, c: str) -> DataFrame:
    return df.agg(F.max(c).alias("max"))


def global_sum(df: DataFrame, c: str) -> DataFrame:
    return df.agg(F.sum(c).cast("bigint").alias("sum"))


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows under ``order`` with a 1-based ``rank`` (no full sort)."""
    from critiq.operators.reviews import ranked_top

    return ranked_top(df, list(order), n)


def fixed_window(df: DataFrame, time_col: str = "event_time", seconds: int = HALF_DAY_SECONDS) -> DataFrame:
    """Adds ``window`` (start, end) of the tumbling window holding each row."""
    return df.withColumn("window", F.window(time_col, f"{seconds} seconds"))


def reshuffle(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spreads rows evenly over partitions; the bag of rows is unchanged.

    Without ``partitions``, Spark chooses their number from the size of the data.
    """
    return df.repartition(partitions) if partitions else df.hint("rebalance")
