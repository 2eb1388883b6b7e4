"""Tables written once per micro-batch, safe to rewrite when a batch replays.

A table lives in a folder with one sub-folder per batch id
(``batch_id=<n>``). A batch writes its version with overwrite, then records
the id in a ``_commits`` folder. Readers take the newest committed version
below a given id, so a batch that failed half-way is invisible until it is
replayed and committed; Spark replays a failed batch with the same id and the
same input, so the rewrite gives the same version.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


class VersionedTables:
    """A set of named tables that advance together, one version per batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def last_committed(self, before: int | None = None) -> int | None:
        """The newest committed batch id (below ``before`` when given)."""
        try:
            commits = self.spark.read.parquet(self._path("_commits"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        if before is not None:
            commits = commits.where(F.col("batch_id") < before)
        row = commits.agg(F.max("batch_id")).collect()[0][0]
        return None if row is None else int(row)

    def read(self, name: str, version: int | None, schema: str | StructType) -> DataFrame:
        """Version ``version`` of table ``name``; an empty frame when None."""
        if version is None:
            return self.spark.createDataFrame([], schema)
        path = os.path.join(self._path(name), f"batch_id={version}")
        return self.spark.read.schema(schema).parquet(path)

    def write(self, name: str, df: DataFrame, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
        path = os.path.join(self._path(name), f"batch_id={batch_id}")
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)

    def commit(self, batch_id: int) -> None:
        marker = self.spark.range(1).select(F.lit(batch_id).cast("bigint").alias("committed"))
        marker.write.mode("overwrite").parquet(
            os.path.join(self._path("_commits"), f"batch_id={batch_id}")
        )


def run_until_done(query) -> None:
    """Blocks until an ``availableNow`` query has drained its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
