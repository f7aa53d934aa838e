"""Tests for write overhead: output file layout and compression."""

import pyarrow.parquet as pq

from plantroom.schemas import STAR_TABLES, conform_to_schema
from plantroom.scratch import materialize
from plantroom.sources.warehouse import Warehouse


def get_compression_codecs(folder):
    return {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in folder.rglob("*.parquet")
    }


def test_each_task_writes_one_sorted_compressed_file(spark, tmp_path):
    energy_df = spark.range(0, 30, numPartitions=3).selectExpr(
        "id AS energy_id", "timestamp_seconds(99 - id) AS ts"
    )
    Warehouse(spark, str(tmp_path)).daily("fact_energy").add_load(
        conform_to_schema(energy_df, STAR_TABLES["fact_energy"].schema), 0
    )
    ids_per_file = sorted(
        pq.ParquetFile(path).read()["energy_id"].to_pylist()
        for path in tmp_path.rglob("*.parquet")
    )
    assert ids_per_file == [
        list(range(start, start + 10))[::-1] for start in (0, 10, 20)
    ]
    assert get_compression_codecs(tmp_path) == {"ZSTD"}


def test_materialize_compresses_output_and_preserves_session_config(spark, tmp_path):
    original_max_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    assert (
        materialize(spark.range(0, 30, numPartitions=3), f"{tmp_path}/rows").count()
        == 30
    )
    assert get_compression_codecs(tmp_path) == {"ZSTD"}
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_max_bytes
