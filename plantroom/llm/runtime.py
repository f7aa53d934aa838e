"""Helpers for running Arrow functions on executors in bounded memory and materializing the results."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantroom.files import Location
from plantroom.llm.arrays import text_slices
from plantroom.scratch import session_folder
from plantroom.session import settings

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_package_recipients = WeakSet()
_package_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, and limit Arrow batches to 4 MB unless the session has its own limit."""
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, str(4 << 20))
    with _package_lock:
        if spark.sparkContext not in _package_recipients:
            archive = (
                Location(spark, session_folder(spark, "code")) / "plantroom-workers.zip"
            )
            archive.write_bytes(_zip_package(Path(__file__).parents[1]))
            spark.sparkContext.addPyFile(archive.path)
            _package_recipients.add(spark.sparkContext)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()


def sanitize_text(name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(name), F.lit(""))


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a Spark UDF."""
    prepare_workers(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        result = func(*columns)
        _release_unused_memory()
        return result

    return F.arrow_udf(apply, return_type)


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Like ``make_arrow_udf``, but process slices small enough for the CPU cache. The first column must be text."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in text_slices(columns[0])
            ]
        )

    return make_arrow_udf(spark, apply_in_slices, return_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, ensuring that this package is available on the executors."""
    prepare_workers(df.sparkSession)

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        _release_unused_memory()

    return df.mapInArrow(apply, schema)


def _release_unused_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def stored(
    df: DataFrame, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage, clean up its shuffle files, and read it back."""
    spark = df.sparkSession
    path = path or f"{session_folder(spark, 'table')}/rows"
    with settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by ``doc_id`` hash. Pre-filtering avoids every task returning that many rows."""
    sample_hash = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 60))
    fraction = (2 * max_rows + 100) / max(1, df.count())
    return (
        df.filter(sample_hash < fraction * (1 << 60))
        .orderBy(sample_hash, *map(quoted, df.columns))
        .limit(max_rows)
    )


def quoted(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while any(column.endswith(name) for column in existing_names):
        name += "_"
    return name


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path to an Arrow filesystem and path, so that tasks can write custom file formats."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
