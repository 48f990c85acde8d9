"""Where the library keeps intermediate and published data.

Shared scratch space comes from the session's ``spark.checkpoint.dir``, the
folder the cluster names for checkpoints. Only a local-mode session without
that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if needed."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="starmart-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared scratch root."""
    return f"{scratch_root(spark)}/starmart/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to the shared scratch folder and read it back.

    What follows then starts from files that every executor can read, so a
    lost executor costs no recomputation and several readers see the same rows.
    """
    location = fresh_location(df.sparkSession, name)
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
