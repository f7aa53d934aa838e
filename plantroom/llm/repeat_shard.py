"""Find repeated windows in one shard of text segments using a suffix array.

Identical windows have the same offset from their segments' anchors. Segments are therefore split into
anchor-aligned blocks, and the suffix array is built with one symbol per block. Every window contains
a *core* of whole blocks, so only adjacent suffixes that share a core can contain identical windows.
Their sort order is used to induce the order of the suffixes starting one byte earlier. Repeating this
for every offset in the block makes all identical windows adjacent.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from plantroom.llm.induced_sort import build_suffix_array
from plantroom.llm.spill import DiskList, Scratch, external_sort

# (segment id, anchor offset, segment bytes)
Segment = tuple[bytes, int, bytes]


class _Geometry(NamedTuple):
    """Window layout in bytes: up to ``block - 1`` leading bytes, the core, then the rest of the ``fringe``."""

    window: int
    block: int
    core: int
    fringe: int

    @classmethod
    def of(cls, window: int) -> "_Geometry":
        block_size = max(1, window // 5)
        core_size = (window - block_size + 1) // block_size * block_size
        return cls(window, block_size, core_size, window - core_size)


def find_repeated_ranges(
    segments: Iterable[Segment], window: int, scratch: Scratch
) -> Iterator[tuple[bytes, int, int]]:
    """Yield the ranges covered by repeated windows as (segment id, bytes before the range, bytes after it)."""
    geometry = _Geometry.of(window)
    segments = DiskList(scratch, segments)
    symbols = DiskList(scratch, _rank_blocks(segments, geometry.block, scratch))
    candidates = external_sort(
        scratch,
        _group_suffixes_by_core(symbols, geometry.core // geometry.block, scratch),
    )
    buffer = []
    for suffix in external_sort(
        scratch, _add_context_bytes(candidates, segments, geometry)
    ):
        if len(buffer) >= scratch.page_items and suffix[1] != buffer[-1][1]:
            yield from _find_matching_windows(buffer, geometry)
            buffer = []
        buffer.append(suffix)
    if buffer:
        yield from _find_matching_windows(buffer, geometry)


def _rank_blocks(
    segments: DiskList, block_size: int, scratch: Scratch
) -> Iterator[int]:
    """Return each block's lexicographic dense rank, in input order. Windows never overlap the padding."""

    def iter_blocks() -> Iterator[bytes]:
        for _, anchor_offset, data in segments:
            padded = (
                bytes(-anchor_offset % block_size)
                + data
                + bytes((anchor_offset - len(data)) % block_size)
            )
            yield from (
                padded[start : start + block_size]
                for start in range(0, len(padded), block_size)
            )

    def iter_block_ranks() -> Iterator[tuple[int, int]]:
        rank, previous = 0, None
        for content, position in external_sort(
            scratch, ((block, i) for i, block in enumerate(iter_blocks()))
        ):
            rank = rank + (content != previous)
            previous = content
            yield position, rank

    return (rank for _, rank in external_sort(scratch, iter_block_ranks()))


def _group_suffixes_by_core(
    symbols: DiskList, core_blocks: int, scratch: Scratch
) -> Iterator[tuple[int, int, int]]:
    """Yield (position, rank, group id) for suffixes that share a core. The group id is the group's first rank."""
    group_id = first_position = 0
    for rank, (position, lcp) in enumerate(
        build_suffix_array(symbols, scratch, core_blocks)
    ):
        if lcp < core_blocks:
            group_id, first_position = rank, position
            continue
        if rank == group_id + 1:
            yield first_position, group_id, group_id
        yield position, rank, group_id


def _add_context_bytes(
    candidates: Iterator[tuple], segments: DiskList, geometry: _Geometry
) -> Iterator[tuple]:
    """Add the bytes around each core, and the min and max left shifts at which a window fits in the segment."""
    window, block_size, core_size, fringe_size = geometry
    segment_iter = segments.drain()
    first_block = 0
    end_block = 0
    for position, rank, group_id in candidates:
        while position >= end_block:
            segment_id, anchor_offset, data = next(segment_iter)
            first_block = end_block
            end_block = (
                end_block
                + (-anchor_offset % block_size + len(data) + block_size - 1)
                // block_size
            )
        start = (position - first_block) * block_size - -anchor_offset % block_size
        min_shift = max(0, start + window - len(data))
        max_shift = min(block_size - 1, start)
        if min_shift <= max_shift:
            left = data[start - max_shift : start]
            right = data[start + core_size : start + core_size + fringe_size]
            yield rank, group_id, min_shift, max_shift, left.rjust(
                block_size - 1
            ) + right.ljust(fringe_size), segment_id, start, len(data)


def _find_matching_windows(
    suffixes: list[tuple], geometry: _Geometry
) -> Iterator[tuple[bytes, int, int]]:
    """Shift complete groups of sorted suffixes left one byte at a time, comparing adjacent windows to find repeats."""
    window, block_size, _, fringe_size = geometry
    _, group_ids, min_shifts, max_shifts, contexts, segment_ids, starts, lengths = zip(
        *suffixes
    )
    group_ids = np.array(group_ids)
    min_shifts = np.array(min_shifts)
    max_shifts = np.array(max_shifts)
    contexts = np.frombuffer(b"".join(contexts), np.uint8).reshape(
        len(group_ids), block_size - 1 + fringe_size
    )
    order = np.arange(len(group_ids))
    is_repeated = np.zeros((block_size, len(group_ids)), bool)
    for shift in range(block_size):
        window_start = block_size - 1 - shift
        if shift:
            order = order[np.argsort(contexts[order, window_start], kind="stable")]
        valid_idx = order[(min_shifts[order] <= shift) & (shift <= max_shifts[order])]
        fringes = contexts[valid_idx, window_start : window_start + fringe_size]
        is_match = (np.diff(group_ids[valid_idx]) == 0) & (
            fringes[1:] == fringes[:-1]
        ).all(axis=1)
        is_repeated[shift, valid_idx[1:][is_match]] = is_repeated[
            shift, valid_idx[:-1][is_match]
        ] = True
    first_shifts = is_repeated.argmax(axis=0).tolist()
    last_shifts = (block_size - 1 - is_repeated[::-1].argmax(axis=0)).tolist()
    for i in np.flatnonzero(is_repeated.any(axis=0)).tolist():
        yield segment_ids[i], starts[i] - last_shifts[i], lengths[i] - (
            starts[i] - first_shifts[i] + window
        )
