"""Store a corpus as one concatenated array of token ids, split into shards that a trainer can memory-map.

A dataset directory contains:

- ``shards/NAME.ids``: token ids as little-endian unsigned integers, two bytes each if the vocabulary fits;
- ``shards/NAME.index``: the bytes per token id and the minimum document id, then two Elias-Fano sequences:
  the document offsets within the shard, and the document ids relative to the minimum;
- ``manifest``: a Parquet table with each shard's ``name``, ``documents``, ``tokens`` and global ``start`` offset.

Each task attempt writes to unique file names, and the manifest, written last, lists only the attempts
that Spark committed. A lost executor can therefore leave orphaned files, but cannot corrupt the dataset.
"""

import struct
from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantroom.files import Location
from plantroom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    slices_by_size,
    text_slices,
)
from plantroom.llm.elias_fano import EliasFano
from plantroom.llm.runtime import (
    Batches,
    map_batches,
    resolve_filesystem,
    stored,
    sanitize_text,
)
from plantroom.llm.vocabulary import WordEncoder, load_tokenizer_json, worker_encoder
from plantroom.operators.ordering import with_running_total

_MAGIC = b"TOKENEF1"
_HEADER = struct.Struct("<8sqq")


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_tokens: int = 1 << 28,
) -> DataFrame:
    """Tokenize each document in full, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    Returns the manifest. ``folder`` must not exist and must be accessible to executors via ``pyarrow.fs``.
    Null or blank text produces only ``end_id``. Null document ids sort first, ties are broken by a hash of
    the text, and duplicate rows are kept. Other columns are ignored; empty input produces no shards.
    """
    spark = docs.sparkSession
    if Location(spark, folder).exists():
        raise FileExistsError(folder)
    shard_dir = _qualify_shard_path(spark, folder)
    tokenizer_bc = spark.sparkContext.broadcast(load_tokenizer_json(tokenizer_path))

    def write_partition(batches: Batches) -> Batches:
        encoder = worker_encoder(tokenizer_bc.value)
        partition_id = TaskContext.get().partitionId()
        byte_width = 2 if max(encoder.largest_id, end_id) < 1 << 16 else 4
        chunks = _encode_batches(batches, encoder, end_id, min(shard_tokens, 8 << 20))
        for shard_index, first_chunk in enumerate(chunks):
            name = f"{partition_id:06d}-{shard_index:04d}-{uuid4().hex}"
            stats = _write_shard(
                f"{shard_dir}/{name}",
                chain([first_chunk], chunks),
                byte_width,
                shard_tokens,
            )
            yield pa.RecordBatch.from_pylist(
                [{"shard": partition_id << 24 | shard_index, "name": name, **stats}]
            )

    keys = ["doc_id", F.xxhash64("text")]
    sorted_df = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
    )
    schema = "shard long, name string, documents long, tokens long"
    shards_df = stored(
        map_batches(
            sorted_df.withColumn("text", sanitize_text()), write_partition, schema
        )
    )
    cumulative_df = with_running_total(
        shards_df, "start", F.col("tokens"), [], ["shard"], [F.shiftright("shard", 36)]
    )
    return stored(
        cumulative_df.withColumn("start", F.expr("start - tokens")),
        f"{folder}/manifest",
    )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per document with its ``doc_id``, global ``start`` offset, ``n_tokens`` and token ``ids``.

    ``ids`` is an integer array, or a binary column of little-endian 32-bit integers if ``packed`` is true.
    """
    shard_dir = _qualify_shard_path(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            shard = TokenShard(f"{shard_dir}/{entry['name']}")
            shard_offsets = shard.bounds(0, len(shard))
            doc_ids = shard.doc_ids()
            for doc_slice in slices_by_size(np.diff(shard_offsets), 1 << 20):
                bounds = shard_offsets[doc_slice.start : doc_slice.stop + 1]
                ids = shard.ids(doc_slice.start, doc_slice.stop).astype("<i4")
                values = (
                    _to_binary_array(ids, bounds - bounds[0])
                    if packed
                    else to_list_array(ids, bounds - bounds[0])
                )
                columns = [
                    doc_ids[doc_slice],
                    entry["start"] + bounds[:-1],
                    np.diff(bounds),
                    values,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    manifest_df = spark.read.parquet(f"{folder}/manifest").select("name", "start")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_batches(
        manifest_df.repartitionByRange(max(1, manifest_df.count()), "start"),
        read_partition,
        schema,
    )


class TokenShard:
    """Random-access reader for one shard, given its path without the extension. Does not require Spark."""

    def __init__(self, path: str):
        self._store, self._path = resolve_filesystem(path)
        with self._store.open_input_stream(f"{self._path}.index") as source:
            index_bytes = source.readall()
        magic, self._width, self._first_id = _HEADER.unpack_from(index_bytes)
        if magic != _MAGIC:
            raise ValueError(f"{path}.index is not the index of a token shard")
        self._bounds, remaining = EliasFano.from_bytes(index_bytes[_HEADER.size :])
        self._doc_ids, _ = EliasFano.from_bytes(remaining)

    def __len__(self) -> int:
        return self._bounds.count - 1

    def bounds(self, start: int, stop: int) -> np.ndarray:
        """Return the shard offsets of the documents in ``[start, stop)``, plus the end offset of the last one."""
        return self._bounds.select(np.arange(start, stop + 1)).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the concatenated token ids of the documents in ``[start, stop)`` using a single file read."""
        start_offset, end_offset = self._bounds.select([start, stop]).tolist()
        with self._store.open_input_file(f"{self._path}.ids") as source:
            content = source.read_at(
                (end_offset - start_offset) * self._width, start_offset * self._width
            )
        return np.frombuffer(content, f"<u{self._width}", end_offset - start_offset)

    def doc_ids(self) -> pa.Array:
        """Return the id of every document in the shard."""
        non_null_ids = (
            self._doc_ids.select(np.arange(self._doc_ids.count)).view(np.int64)
            + self._first_id
        )
        return pa.concat_arrays(
            [
                pa.nulls(len(self) - len(non_null_ids), pa.int64()),
                pa.array(non_null_ids),
            ]
        )


def _qualify_shard_path(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of the shard directory, so every executor resolves the same location."""
    fs, path = Location(spark, folder).resolve()
    return f"{fs.makeQualified(path).toString()}/shards"


def _encode_batches(
    batches: Batches, encoder: WordEncoder, end_id: int, chunk_bytes: int
) -> Iterator[tuple]:
    """Yield (non-null document ids, token counts, token ids) for each chunk of documents."""
    for batch in batches:
        for doc_slice in text_slices(batch["text"], chunk_bytes):
            encoded = encoder.encode_texts(batch["text"][doc_slice])
            offsets = encoded.offsets.to_numpy()
            token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
            yield np.array(batch["doc_id"][doc_slice].drop_null()), np.diff(
                offsets
            ) + 1, token_ids


def _write_shard(
    path: str, chunks: Iterator[tuple], byte_width: int, limit: int
) -> dict[str, int]:
    """Write chunks until the shard reaches ``limit`` tokens, leaving any remaining chunks in the iterator."""
    fs, path = resolve_filesystem(path)
    fs.create_dir(path.rpartition("/")[0])
    doc_ids, lengths, token_count = [], [], 0
    with fs.open_output_stream(f"{path}.ids") as sink:
        for chunk_doc_ids, chunk_lengths, token_ids in chunks:
            sink.write(token_ids.astype(f"<u{byte_width}"))
            doc_ids.append(chunk_doc_ids)
            lengths.append(chunk_lengths)
            if (token_count := token_count + len(token_ids)) >= limit:
                break
    doc_ids = np.concatenate(doc_ids)
    lengths = np.concatenate(lengths)
    first_id = int(doc_ids[0]) if len(doc_ids) else 0
    with fs.open_output_stream(f"{path}.index") as sink:
        sink.write(_HEADER.pack(_MAGIC, byte_width, first_id))
        sink.write(EliasFano.of(lengths_to_offsets(lengths)).to_bytes())
        sink.write(EliasFano.of((doc_ids - first_id).view(np.uint64)).to_bytes())
    return {"documents": len(lengths), "tokens": token_count}


def _to_binary_array(token_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * token_ids.itemsize).astype(np.int32)),
        pa.py_buffer(token_ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
