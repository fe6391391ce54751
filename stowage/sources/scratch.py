"""Scratch directories on shared storage that all executors can access and that survives their loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh path in the session's checkpoint folder, which `spark.checkpoint.dir` names.

    Only a local session may leave that unset. It then gets a temporary folder that goes away with
    the process.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = _local_scratch_dir().name
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:16]}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch Parquet files and read it back.

    This truncates the lineage and gives the optimizer accurate size statistics. A low-cardinality
    `partition_by` column enables partition pruning and becomes the last column of the result.
    """
    path = scratch_folder(rows.sparkSession, "step")
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the block. Used by streaming jobs, as it leaves no files behind."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@cache
def _local_scratch_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="stowage-", ignore_cleanup_errors=True)
