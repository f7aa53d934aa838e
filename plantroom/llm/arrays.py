"""Small NumPy and Arrow helpers for ragged arrays."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def text_slices(texts: pa.Array, limit: int = 1 << 18) -> Iterator[slice]:
    """Yield row slices of about ``limit`` bytes. A fixed per-row overhead also bounds slices of empty strings."""
    return slices_by_size(pc.binary_length(texts).to_numpy() + 64, limit)


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a non-null string array, and each string's offsets into it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def chunk_by_size(items: Iterable, limit: int, size: Callable = len) -> Iterator[list]:
    """Group consecutive items into chunks, yielding each as soon as its total size reaches ``limit``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size(item)
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch records so that no key spans two batches. The input must be sorted by the numeric key."""
    buffer = None
    for batch in filter(len, batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        keys = buffer[key].to_numpy()
        if last_group_start := int(np.searchsorted(keys, keys[-1])):
            yield buffer[:last_group_start]
            buffer = buffer[last_group_start:]
    if buffer is not None:
        yield buffer


def iter_key_groups(
    batch: pa.RecordBatch, key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield each distinct key value with its rows. The batch must be sorted by the numeric key."""
    values, starts, counts = np.unique(
        batch[key], return_index=True, return_counts=True
    )
    return (
        (value, batch.slice(start, count))
        for value, start, count in zip(values.tolist(), starts, counts)
    )


def pack_integers(values: np.ndarray | pa.Array) -> bytes:
    """Compress 32-bit integers with Zstandard, byte-shuffling first so that high-order bytes compress well."""
    return zstandard.compress(
        np.asarray(values).astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def unpack_integers(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack_integers``."""
    return (
        np.stack(
            np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1), axis=1
        )
        .view("<i4")
        .ravel()
    )
