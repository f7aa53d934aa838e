"""BPE encoding by joining with the corpus's distinct words, and decoding by joining with the vocabulary.

One row per word occurrence would shuffle several times the corpus size, with a third of it skewed onto a few words.
Occurrences are therefore first aggregated into *blocks* of consecutive documents. Each block is dictionary-encoded:
every distinct word gets an index (its *slot*), and the block records the slot at each word position. Only the
dictionary entries are joined with the word table; their token ids are then regrouped by block and expanded by position.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from plantroom.files import Location
from plantroom.llm.arrays import (
    to_list_array,
    chunk_by_size,
    lengths_to_offsets,
    pack_integers,
    iter_key_groups,
    unpack_integers,
)
from plantroom.llm.runtime import (
    Batches,
    make_arrow_udf,
    map_batches,
    quoted,
    stored,
    sanitize_text,
)
from plantroom.llm.vocabulary import (
    WordEncoder,
    split_words,
    load_tokenizer_json,
    worker_encoder,
)
from plantroom.scratch import session_folder

_WORDS_PER_ROW = 4096
_IDS_PER_ROW = 8
_MAX_BUFFER_BYTES = 96 << 20


def encode(
    docs: DataFrame,
    tokenizer: str | None = None,
    keep: Sequence[str] = ("doc_id",),
    block_bytes: int = 64 << 20,
    waves: int = 4,
) -> DataFrame:
    """Return the ``keep`` columns and the token ``ids`` of each row's full text, matching the ``tokenizers`` library.

    No special tokens are added. Null or blank text yields no ids. Rows are matched by position, not by
    key, so rows with null ids and duplicate rows each get their own result. Empty input returns no rows.
    Words are hashed into ``waves`` sequential joins, each of which frees its shuffle files before the next.
    """
    passthrough = F.struct(*(quoted(name) for name in keep if name != "ids"))
    words = docs.select(
        passthrough.alias("row"), split_words(sanitize_text()).alias("words")
    )
    blocks_dir = (
        Location(docs.sparkSession, session_folder(docs.sparkSession, "words"))
        / "blocks"
    )
    kind = F.expr("if(positions IS NULL, 'words', 'layout')")
    blocks = stored(
        _build_blocks(words, block_bytes).withColumn("kind", kind),
        blocks_dir.path,
        partition_by="kind",
    )
    slots = blocks.filter("kind = 'words'").selectExpr(
        "block", "first_slot", "posexplode(words) AS (place, word)"
    )
    slots = slots.selectExpr("block", "first_slot + place AS slot", "word")

    def encode_wave(wave: int) -> DataFrame:
        wave_slots = slots.filter(F.pmod(F.xxhash64("word"), waves) == wave)
        return stored(
            _pack_token_ids(
                _partition_by_block(
                    wave_slots.join(
                        tokenize_distinct_words(wave_slots, tokenizer).hint("merge"),
                        "word",
                    ).drop("word")
                )
            )
        )

    packed_ids = reduce(DataFrame.union, map(encode_wave, range(waves)))
    # Delete the word lists, which are no longer needed, to free disk space for the final shuffle.
    filesystem, word_lists_path = (blocks_dir / "kind=words").resolve()
    filesystem.delete(word_lists_path, True)

    layouts = blocks.filter("kind = 'layout'").select(
        "block", "rows", "word_counts", "positions"
    )
    combined_df = _partition_by_block(
        packed_ids.unionByName(layouts, allowMissingColumns=True)
    )
    ids_before_layouts = combined_df.sortWithinPartitions(
        "block", F.col("positions").isNotNull()
    )
    schema = StructType([words.schema["row"], *StructType.fromDDL("ids array<int>")])
    return map_batches(ids_before_layouts, _assemble_token_ids, schema).select(
        "row.*", "ids"
    )


def tokenize_distinct_words(
    words: DataFrame, tokenizer: str | None = None
) -> DataFrame:
    """Return each distinct ``word`` with its token ``ids``. This is the only place where the tokenizer runs."""
    spark = words.sparkSession
    broadcast_json = spark.sparkContext.broadcast(load_tokenizer_json(tokenizer))
    encode_udf = make_arrow_udf(
        spark,
        lambda batch: worker_encoder(broadcast_json.value).encode_words(batch),
        "array<int>",
    )
    return words.select("word").distinct().withColumn("ids", encode_udf("word"))


def decode(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Replace ``ids`` with ``decoded``: the space-separated tokens, including special tokens.

    This matches the ``tokenizers`` library for tokenizer files that define no decoder; other files are
    rejected. Null and unknown ids are skipped, and null or empty ``ids`` yield an empty string. Duplicate
    rows and other columns are preserved. The lookup table is only as large as the vocabulary and is
    broadcast, which preserves token order and avoids a shuffle.
    """
    hf_tokenizer = WordEncoder(load_tokenizer_json(tokenizer)).tokenizer
    if hf_tokenizer.decoder is not None:
        raise ValueError(
            "only tokenizers without a decoder can be decoded piece by piece"
        )
    vocabulary = hf_tokenizer.get_vocab()
    pieces = pa.table(
        {
            "id": pa.array(vocabulary.values(), pa.int32()),
            "piece": [f"{token} " for token in vocabulary],
        }
    )
    pieces = F.broadcast(encoded.sparkSession.createDataFrame(pieces))

    # Per-row overhead exceeds lookup cost, so each row holds several ids. Only a document's first row has the other columns.
    other_columns = (
        quoted(name)
        for name in encoded.columns
        if name.lower() not in ("ids", "decoded")
    )
    passthrough = F.struct(*other_columns, F.lit(True).alias("ids"))
    offsets = range(_IDS_PER_ROW)

    def build_id_chunk(start: Column) -> Column:
        ids = (F.get("ids", start + offset).alias(f"id_{offset}") for offset in offsets)
        return F.struct(F.when(start == 0, passthrough).alias("row"), *ids)

    starts = F.sequence(
        F.lit(0), F.greatest(F.size("ids") - 1, F.lit(0)), F.lit(_IDS_PER_ROW)
    )
    tokens = encoded.select(F.inline(F.transform(starts, build_id_chunk)))
    for offset in offsets:
        tokens = tokens.join(
            pieces.toDF(f"id_{offset}", f"piece_{offset}"), f"id_{offset}", "left"
        )
    text_chunks = tokens.select(
        "row",
        F.concat_ws("", *(f"piece_{offset}" for offset in offsets)).alias("piece"),
    )
    schema = StructType([text_chunks.schema["row"]]).add("decoded", "string")
    return (
        map_batches(text_chunks, _concatenate_texts, schema)
        .select("row.*", "decoded")
        .drop("ids")
    )


def _build_blocks(words: DataFrame, block_bytes: int) -> DataFrame:
    """Build two kinds of rows per block: dictionary chunks, and document batches with the slot at each position."""
    base_ddl = "block long, first_slot int, words array<string>, word_counts binary, positions binary"
    schema = StructType.fromDDL(base_ddl).add(
        "rows", ArrayType(words.schema["row"].dataType)
    )

    def index_partition(batches: Batches) -> Batches:
        parts = map(_Part.of, filter(len, batches))
        for block_index, block in enumerate(
            chunk_by_size(parts, block_bytes, size=lambda part: part.size)
        ):
            yield from _iter_block_rows(
                TaskContext.get().partitionId() << 32 | block_index, block
            )

    return map_batches(words, index_partition, schema)


class _Part(NamedTuple):
    """A batch of documents whose words are dictionary-encoded to keep a block's memory usage low."""

    size: int
    rows: pa.StructArray
    word_counts: pa.Array
    words: pa.DictionaryArray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Part":
        # Copy the rows, since a view would keep the whole batch in memory.
        rows = pa.concat_arrays([batch["row"]])
        words = batch["words"]
        return cls(
            batch.nbytes,
            rows,
            words.value_lengths(),
            pc.dictionary_encode(words.flatten()),
        )


def _iter_block_rows(block_id: int, parts: list[_Part]) -> Batches:
    types = {
        "first_slot": pa.int32(),
        "words": pa.list_(parts[0].words.type.value_type),
        "word_counts": pa.binary(),
        "positions": pa.binary(),
        "rows": pa.list_(parts[0].rows.type),
    }

    def build_row(**values) -> pa.RecordBatch:
        columns = {
            name: (
                to_list_array(value, [0, len(value)])
                if isinstance(value, pa.Array)
                else pa.array([value], types[name])
            )
            for name, value in {**dict.fromkeys(types), **values}.items()
        }
        return pa.record_batch({"block": [block_id], **columns})

    word_chunks = (
        pa.chunked_array([part.words for part in parts]).unify_dictionaries().chunks
    )
    dictionary = word_chunks[0].dictionary
    # Frequent words get low slots, which pack into fewer bytes.
    frequency_order = np.argsort(
        -sum(
            np.bincount(chunk.indices, minlength=len(dictionary))
            for chunk in word_chunks
        ),
        kind="stable",
    )
    slots = np.argsort(frequency_order).astype(np.uint32)
    for start in range(0, len(dictionary), _WORDS_PER_ROW):
        yield build_row(
            first_slot=start,
            words=dictionary.take(frequency_order[start : start + _WORDS_PER_ROW]),
        )
    for part, chunk in zip(parts, word_chunks):
        positions = pack_integers(slots[chunk.indices.to_numpy()])
        yield build_row(
            rows=part.rows,
            word_counts=pack_integers(part.word_counts),
            positions=positions,
        )


def _partition_by_block(df: DataFrame) -> DataFrame:
    """Assign blocks to partitions round-robin. Blocks are few and large, so hash partitioning would cause skew."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(
        num_partitions, F.expr(f"int(shiftright(block, 32) + block % {1 << 32})")
    )


def _pack_token_ids(tokenized_slots: DataFrame) -> DataFrame:
    """Pack the token ids of each block's slots into a few rows."""

    def pack_batches(batches: Batches) -> Batches:
        for batch_group in chunk_by_size(
            batches, 16 << 20, size=lambda batch: batch.nbytes
        ):
            sorted_batch = pa.concat_batches(batch_group).sort_by(
                [("block", "ascending"), ("slot", "ascending")]
            )
            for block_id, group in iter_key_groups(sorted_batch, "block"):
                int_arrays = (
                    np.diff(group["slot"], prepend=0),
                    group["ids"].value_lengths(),
                    group["ids"].flatten(),
                )
                columns = [
                    [block_id],
                    *([pack_integers(values)] for values in int_arrays),
                ]
                yield pa.record_batch(
                    columns, ["block", "slot_gaps", "id_counts", "ids"]
                )

    return map_batches(
        tokenized_slots,
        pack_batches,
        "block long, slot_gaps binary, id_counts binary, ids binary",
    )


def _assemble_token_ids(batches: Batches) -> Batches:
    rows = (
        batch[index : index + 1] for batch in batches for index in range(len(batch))
    )
    for _, block_rows in groupby(rows, lambda row: row["block"][0].as_py()):
        slots = [np.empty(0)]
        id_chunks = [pa.array([], pa.list_(pa.int32()))]
        ids_by_slot = None
        for row in block_rows:
            if not row["positions"][0].is_valid:
                slots.append(_unpack_column(row, "slot_gaps").cumsum())
                id_chunks.append(
                    to_list_array(
                        _unpack_column(row, "ids"),
                        lengths_to_offsets(_unpack_column(row, "id_counts")),
                    )
                )
                continue
            if ids_by_slot is None:
                ids_by_slot = pa.concat_arrays(id_chunks).take(
                    np.argsort(np.concatenate(slots))
                )
            ids_by_position = ids_by_slot.take(_unpack_column(row, "positions"))
            doc_offsets = ids_by_position.offsets.to_numpy()[
                lengths_to_offsets(_unpack_column(row, "word_counts"))
            ]
            yield pa.record_batch(
                {
                    "row": row["rows"].flatten(),
                    "ids": to_list_array(ids_by_position.values, doc_offsets),
                }
            )


def _unpack_column(row: pa.RecordBatch, column: str) -> np.ndarray:
    return unpack_integers(row[column][0].as_py())


def _concatenate_texts(batches: Batches) -> Batches:
    """Buffer decoded texts and yield them in bulk. Spark reads no output until the socket is full, which can stall it."""
    for buffered_batches in chunk_by_size(
        _reassemble_documents(batches),
        _MAX_BUFFER_BYTES,
        size=lambda batch: batch.nbytes,
    ):
        yield from buffered_batches
        buffered_batches.clear()


def _reassemble_documents(batches: Batches) -> Batches:
    """Concatenate pieces into documents. Each document starts at a non-null ``row`` and may span batches."""

    def concat_pieces(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.concat_arrays([part["row"].drop_null() for part in parts])
        doc_starts = np.flatnonzero(
            np.concatenate([*(part["row"].is_valid() for part in parts), [True]])
        )
        pieces = pa.concat_arrays([part["piece"] for part in parts]).cast(pa.string())
        _, offsets, data = pieces.buffers()
        texts = pa.StringArray.from_buffers(
            len(rows), pa.py_buffer(np.frombuffer(offsets, np.int32)[doc_starts]), data
        )
        return pa.record_batch({"row": rows, "decoded": pc.utf8_rtrim(texts, " ")})

    pending = []
    for batch in batches:
        doc_starts = np.flatnonzero(batch["row"].is_valid())
        if len(doc_starts):
            yield concat_pieces([*pending, batch[: doc_starts[-1]]])
            pending, batch = [], batch[doc_starts[-1] :]
        pending.append(batch)
    if pending:
        yield concat_pieces(pending)
