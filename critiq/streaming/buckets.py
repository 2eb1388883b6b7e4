"""A stored table in buckets, of which a batch rewrites only those that it touches."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from critiq.session import stored
from critiq.streaming.versioned import VersionedTables

PLACES = "bucket int, version bigint"


class BucketedTable:
    """One of ``tables``, its rows spread over buckets by the hash of ``keys``.

    A small table beside it says in which batch's version each bucket stands. More buckets make a batch
    that brings few keys rewrite less. Their number must stay as it was when the table began.
    """

    def __init__(self, tables: VersionedTables, name: str, schema: str, keys: Sequence[str], buckets: int = 64):
        self.tables, self.name, self.schema = tables, name, schema
        self._bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")

    def merge(self, fresh: DataFrame, combine: Callable[[DataFrame], DataFrame], batch_id: int) -> None:
        """Stores ``combine`` of the stored and the fresh rows, for the buckets of the fresh rows.

        ``combine`` must treat each key by itself. The caller commits the batch, which may be repeated after a failure.
        """
        places = self._places(self.tables.last_committed(before=batch_id))
        fresh = stored(fresh.withColumn("bucket", self._bucket), self.name)
        touched = {r.bucket for r in fresh.select("bucket").distinct().collect()}
        if touched:
            kept = self._rows({b: v for b, v in places.items() if b in touched})
            merged = combine(kept.unionByName(fresh.drop("bucket"))).withColumn("bucket", self._bucket)
            self.tables.write(self.name, merged.hint("rebalance", "bucket"), batch_id, partition_by=("bucket",))
        places |= dict.fromkeys(touched, batch_id)
        self.tables.write(f"{self.name}_places", self.tables.spark.createDataFrame(list(places.items()), PLACES), batch_id)

    def read(self, version: int | None) -> DataFrame:
        """The whole table as of a batch that merged into it; empty when None."""
        return self._rows(self._places(version))

    def _places(self, version: int | None) -> dict[int, int]:
        return {r.bucket: r.version for r in self.tables.read(f"{self.name}_places", version, PLACES).collect()}

    def _rows(self, places: dict[int, int]) -> DataFrame:
        spark = self.tables.spark
        if not places:
            return spark.createDataFrame([], self.schema)
        by_version: dict[int, list[int]] = {}
        for bucket, version in places.items():
            by_version.setdefault(version, []).append(bucket)
        wanted = [(F.col("batch_id") == v) & F.col("bucket").isin(buckets) for v, buckets in by_version.items()]
        rows = spark.read.schema(f"{self.schema}, bucket int, batch_id bigint").parquet(os.path.join(self.tables.root, self.name))
        return rows.where(reduce(lambda a, b: a | b, wanted)).drop("batch_id", "bucket")
