"""Where jobs keep the files they make.

Jobs that write intermediate tables, checkpoints or outputs of their own put
them under the cluster's shared checkpoint folder, as named by the session
(``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``). On a cluster a
machine-local temporary folder would vanish with the executor that wrote it, so
a cluster session without that setting is refused. Only a ``local`` master, where
driver and executors share one machine, gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session."""
    folder = None
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        folder = None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that keep files need a shared folder"
            )
        folder = tempfile.mkdtemp(prefix="critiq-checkpoints-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), "critiq", f"{label}-{uuid.uuid4().hex}")


def stored(table: DataFrame, label: str) -> DataFrame:
    """``table`` written once to the cluster's shared folder and read back.

    Later steps then agree on its rows whatever executors are lost, and read
    only the columns they need.
    """
    spark = table.sparkSession
    folder = new_run_dir(spark, label)
    table.write.parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)
