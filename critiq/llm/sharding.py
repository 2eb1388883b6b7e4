"""Dealing records out to shards by weighted rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from critiq.session import stored


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0-based position in ``weights``) that a record key belongs to.

    Every shard draws a number for the key from a hash of both, scaled by its
    weight, and the highest draw wins. A shard therefore gets records in
    proportion to its weight, and a shard added at the end wins some keys but
    moves no key between the others. A NULL key is a key like any other.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    shards = F.array(*[F.struct(F.lit(i).alias("id"), F.lit(float(w)).alias("weight")) for i, w in enumerate(weights)])

    def draw(shard: Column) -> Column:
        # 52 bits of the hash, as a number strictly between 0 and 1
        share = (F.shiftrightunsigned(F.xxhash64(key, shard["id"]), 12) + F.lit(0.5)) / F.lit(2.0**52)
        return F.struct((-shard["weight"] / F.ln(share)).alias("drawn"), shard["id"].alias("id"))

    return F.array_max(F.transform(shards, draw))["id"]


def number_within_shards(records: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Adds each record's place in its shard: 0, 1, 2, ... without gaps.

    Records are numbered per shard and stored partition, and each partition
    starts where the ones before it end, so no task handles a whole shard. The
    records are stored first, since the numbers depend on where they lie.
    """
    placed = stored(
        records.drop(slot).withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_row", 33)),
        "shard-slots",
    )
    earlier = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(shard, "_part").count().select(
        F.col(shard).alias("_shard"), F.col("_part").alias("_from"),
        F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"),
    )
    place = F.row_number().over(Window.partitionBy(shard, "_part").orderBy("_row")) - 1
    return (
        placed.withColumn("_place", place)
        .join(starts, (F.col(shard) == F.col("_shard")) & (F.col("_part") == F.col("_from")))
        .withColumn(slot, F.col("_start") + F.col("_place"))
        .drop("_row", "_part", "_shard", "_from", "_start", "_place")
    )


def shard_records(
    docs: DataFrame, weights: Sequence[float], key: str = "doc_id", text: str = "text", overhead: int = 16
) -> DataFrame:
    """Shard, place and size of every record, and its shard once one more is added.

    ``size`` is the text's UTF-8 bytes plus ``overhead``; a NULL text has no
    bytes. Repeated rows keep a place each. The added shard has the mean weight.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    grown = [*weights, sum(weights) / len(weights)]
    return number_within_shards(
        docs.select(
            F.col(key),
            (F.octet_length(body) + F.lit(overhead)).cast("bigint").alias("size"),
            F.crc32(body).alias("text_crc32"),
            rendezvous_shard(F.col(key), weights).alias("shard"),
            rendezvous_shard(F.col(key), grown).alias("grown_shard"),
        )
    )


def write_shards(docs: DataFrame, weights: Sequence[float], folder: str, key: str = "doc_id") -> None:
    """Writes the records as Parquet, one subfolder ``shard=N`` per shard."""
    sharded = docs.withColumn("shard", rendezvous_shard(F.col(key), weights))
    sharded.write.partitionBy("shard").parquet(folder)
