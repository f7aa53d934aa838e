"""Scratch folders on the cluster's shared storage, for results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from plantroom.files import Location
from plantroom.session import PARQUET_CODEC, SMALL_TASKS_CONF, settings


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="plantroom-"))
    return sc.getCheckpointDir()


def session_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder that is deleted when the application exits."""
    folder = Location(spark, shared_folder(spark)) / f"{prefix}-{uuid4().hex}"
    fs, path = folder.resolve()
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder.path


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create an empty folder that is deleted when the context exits."""
    folder = session_folder(spark, prefix)
    try:
        yield folder
    finally:
        fs, path = Location(spark, folder).resolve()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


def materialize(
    df: DataFrame, path: str | None = None, small_tasks: bool = True
) -> DataFrame:
    """Write the DataFrame to a new Parquet path and read it back, so it is computed only once.

    This truncates lineage, tolerates executor loss, allows column pruning and gives the optimizer accurate
    size statistics. If ``small_tasks`` is false, the write uses the session's partition size settings.
    """
    spark = df.sparkSession
    path = path or f"{session_folder(spark, 'table')}/rows"
    with settings(spark, SMALL_TASKS_CONF if small_tasks else {}):
        df.write.parquet(path, compression=PARQUET_CODEC)
    return spark.read.schema(df.schema).parquet(path)
