"""Split texts into overlapping segments so that identical windows fall into segments with the same anchor.

A window's *anchor* is its minimizer: the substring with the smallest hash among those of length
``window - choices + 1``. It depends only on the window's content. A *segment* is a run of consecutive
windows with the same anchor, so every window belongs to exactly one segment.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from plantroom.llm.arrays import get_string_buffers, text_slices
from plantroom.llm.runtime import Batches

SCHEMA = "key binary, start int, end int, length int, anchor long, anchor_offset int, digest binary, copies long"

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_CHUNK = 1 << 17


def cut_segments(batches: Batches, window: int, choices: int) -> Batches:
    """Split ``(key, data, copies)`` rows into segments, with ``choices`` anchor candidates per window.

    Periodic text produces runs of identical segments. Each run is collapsed into one row with the
    total ``copies`` and the ``end`` of its last segment.
    """
    for batch in batches:
        for row_slice in text_slices(batch["data"], _WINDOWS_PER_CHUNK):
            yield from _iter_segment_batches(batch[row_slice], window, choices)


def _iter_segment_batches(
    batch: pa.RecordBatch, window: int, choices: int
) -> Iterator[pa.RecordBatch]:
    data, offsets = get_string_buffers(batch["data"])
    for chunk_start in range(0, len(data) - window + 1, _WINDOWS_PER_CHUNK):
        chunk = data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window - 1]
        row_offsets = offsets - chunk_start
        hashes = _rolling_hashes(chunk, window - choices + 1)
        anchors = _leftmost_minima(hashes, choices)
        anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        boundaries = np.unique(
            np.concatenate(
                [anchor_changes, row_offsets, row_offsets - window + 1]
            ).clip(0, len(anchors))
        )
        row_idx = np.searchsorted(row_offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] + window <= row_offsets[row_idx + 1]
        if not in_bounds.any():
            continue
        starts, ends, row_idx = (
            boundaries[:-1][in_bounds],
            boundaries[1:][in_bounds] + window - 1,
            row_idx[in_bounds],
        )
        view = memoryview(chunk)
        digests = np.array(
            [
                xxh3_128_digest(view[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
            object,
        )
        run_starts = np.flatnonzero(
            np.append(
                True, (digests[1:] != digests[:-1]) | (row_idx[1:] != row_idx[:-1])
            )
        )
        run_lengths = np.diff(run_starts, append=len(digests))
        starts, row_idx = starts[run_starts], row_idx[run_starts]
        yield pa.record_batch(
            {
                "key": batch["key"].take(row_idx),
                "start": np.int32(starts - row_offsets[row_idx]),
                "end": np.int32(
                    ends[run_starts + run_lengths - 1] - row_offsets[row_idx]
                ),
                "length": np.int32(ends[run_starts] - starts),
                "anchor": hashes[anchors[starts]].view(np.int64),
                "anchor_offset": np.int32(anchors[starts] - starts),
                "digest": pa.array(digests[run_starts], pa.binary()),
                "copies": batch["copies"].to_numpy()[row_idx] * run_lengths,
            }
        )


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of every ``length``-byte substring. Collisions only cause extra sorting work."""
    powers, inverse_powers = _powers(1 << len(data).bit_length())
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(powers[: len(data)] * data, out=prefix_sums[1:])
    return (prefix_sums[length:] - prefix_sums[:-length]) * inverse_powers[
        : len(data) - length + 1
    ]


@cache
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the base to the powers 3, 4, ... and -1, -2, ..., so even a substring's first byte affects the high bits."""
    powers, inverse_powers = (
        np.full(count + 2, base, np.uint64).cumprod()
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    return powers[2:], inverse_powers[:-2]


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes, by the high 32 bits."""
    keys = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while step := min(current_width, width - current_width):
        keys = np.minimum(keys[:-step], keys[step:])
        current_width += step
    return keys.astype(np.int32)
