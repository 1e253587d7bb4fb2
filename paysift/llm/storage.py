"""Intermediate tables in the shared folder, read back without their lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from paysift.session import checkpoint_dir


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A path for new files of this run under the session's shared folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """df written to the shared folder and read back: later steps neither
    recompute it nor depend on the executors that made it."""
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitions(spark: SparkSession, size: float, per_partition: float) -> int:
    """Partitions that hold about `per_partition` each, and at least the
    session's shuffle partitions."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), int(size // per_partition) + 1)
