"""Materialize intermediate results in shared storage, where they survive executor loss."""

import atexit
import shutil
import tempfile
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from boutbook.concurrency import run_concurrently
from boutbook.errors import BoutbookError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured by ``spark.checkpoint.dir``.

    It may be left unset only in local mode, which falls back to a temporary directory that is
    deleted when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if folder is None:
        if not is_local_mode(spark):
            raise BoutbookError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="boutbook-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/boutbook/{prefix}-{uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, freezing its partitioning and row order."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, to avoid recomputation.

    Unlike a checkpoint, the table supports column pruning and has size statistics, which Spark
    uses to decide whether to broadcast it.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "step")
    frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    actions = {
        str(index): partial(materialize, frame) for index, frame in enumerate(frames)
    }
    return (
        list(run_concurrently(frames[0].sparkSession, actions).values())
        if frames
        else []
    )


def materialize_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect aggregate metrics over it in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(frame.observe(observation, *metric_columns)), observation.get
