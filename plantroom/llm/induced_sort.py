"""Suffix array and LCP array construction by induced sorting with disk-backed priority queues.

Implements Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory".
A suffix is *L-type* if it is larger than the next suffix in the text and *S-type* otherwise; an *LMS*
(leftmost S-type) suffix is an S-type suffix preceded by an L-type one. Given the sorted LMS suffixes, an
ascending pass induces all L-type suffixes and a descending pass all S-type ones. The LMS suffixes are
sorted by recursing on a reduced text of at most half the length, with one symbol per LMS substring.

A suffix is represented as ``(symbol, rank, position, run_length, lcp, left_context)``: its first symbol,
its rank among suffixes starting with that symbol, its offset, the symbol's run length, the known longest
common prefix (LCP) with its neighbour, and the preceding symbols, cached so a pass rarely reads the text.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

from plantroom.llm.spill import DiskList, DiskPriorityQueue, Scratch, external_sort

_SENTINEL = -1
_LOOK_BACK = 32


def build_suffix_array(
    text: DiskList, scratch: Scratch, limit: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(position, lcp)`` for each suffix of a text of non-negative integers, in ascending suffix order.

    ``lcp`` is the length of the common prefix with the previous suffix, capped at ``limit``.
    """
    lms_suffixes = DiskList(scratch, _find_lms_suffixes(text))
    descending = _induced_sort(
        text, _sort_lms_suffixes(text, lms_suffixes, scratch, limit), scratch, limit
    )
    lcp = 0
    for position, next_lcp in DiskList(
        scratch, ((suffix[2], suffix[4]) for suffix in descending)
    ).drain(True):
        yield position, lcp
        lcp = next_lcp


def _find_lms_suffixes(text: DiskList) -> Iterator[tuple[int, int, int, list[int]]]:
    """Yield ``(symbol, position, run_length, left_context)`` for each LMS suffix.

    The context extends back to just before the previous LMS position, up to ``_LOOK_BACK`` symbols.
    """
    previous = current = _SENTINEL
    start = prev_lms = 0
    for position, symbol in enumerate(text):
        if symbol != current:
            if previous > current < symbol:
                yield current, start, position - start, text.between(
                    max(0, prev_lms - 1, start - _LOOK_BACK), start
                )
                prev_lms = start
            previous = current
            current = symbol
            start = position


def _sort_lms_suffixes(
    text: DiskList, lms_suffixes: DiskList, scratch: Scratch, limit: int
) -> Iterator[tuple]:
    """Yield the LMS suffixes in ascending order, each with its LCP with the previous one."""

    def iter_ranked_suffixes() -> Iterator[tuple]:
        for (index, rank, reduced_lcp), lms in zip(
            _rank_lms_suffixes(text, lms_suffixes, scratch, limit), lms_suffixes
        ):
            position = lms[1]
            min_lcp = (
                lms_suffixes.between(index + reduced_lcp, index + reduced_lcp + 1)[0][1]
                - position
                if reduced_lcp
                else 0
            )
            yield rank, min(min_lcp, limit), text.between(
                position, position + limit
            ), lms

    prev_prefix = []
    for (
        rank,
        lcp,
        prefix,
        (symbol, position, run_length, left_context),
    ) in external_sort(scratch, iter_ranked_suffixes()):
        while (
            lcp < len(prefix)
            and lcp < len(prev_prefix)
            and prefix[lcp] == prev_prefix[lcp]
        ):
            lcp += 1
        yield symbol, rank, position, run_length, lcp, left_context
        prev_prefix = prefix


def _rank_lms_suffixes(
    text: DiskList, lms_suffixes: DiskList, scratch: Scratch, limit: int
) -> Iterator[tuple[int, int, int]]:
    """Return ``(index, rank, reduced_lcp)`` for each LMS suffix, in text order.

    ``reduced_lcp`` counts the whole LMS substrings shared with the next smaller LMS suffix.
    """
    unranked = (
        (symbol, 0, position, run_length, 0, left_context)
        for symbol, position, run_length, left_context in lms_suffixes
    )
    sorted_by_symbol, has_ties, max_rank = external_sort(scratch, unranked), False, 0

    def rank_lms_substrings() -> Iterator[tuple[int, int]]:
        nonlocal has_ties, max_rank
        for symbol, rank, position, _, _, left_context, is_s_type in _induced_sort(
            text, sorted_by_symbol, scratch, 0
        ):
            if is_s_type and left_context and left_context[-1] > symbol:
                has_ties, max_rank = has_ties or rank == max_rank, rank
                yield position, rank

    reduced_text = DiskList(
        scratch,
        (max_rank - rank for _, rank in external_sort(scratch, rank_lms_substrings())),
    )
    if not has_ties:
        return ((index, rank, 0) for index, rank in enumerate(reduced_text.drain()))
    ranked = enumerate(build_suffix_array(reduced_text, scratch, (limit + 1) // 2))
    return external_sort(
        scratch, ((index, rank, reduced_lcp) for rank, (index, reduced_lcp) in ranked)
    )


def _induced_sort(
    text: DiskList, lms_suffixes: Iterable[tuple], scratch: Scratch, limit: int
) -> Iterator[tuple]:
    """Return all suffixes in descending order, to the extent that the given LMS order determines it."""
    sentinel = (
        _SENTINEL,
        0,
        len(text),
        1,
        0,
        text.between(max(0, len(text) - _LOOK_BACK), len(text)),
    )
    l_suffixes = DiskList(
        scratch,
        (
            suffix
            for suffix in _induce_pass(
                text, chain([sentinel], lms_suffixes), 1, scratch, limit
            )
            if suffix[6]
        ),
    )

    def reverse_l_suffixes() -> Iterator[tuple]:
        lcp = 0
        for (
            symbol,
            rank,
            position,
            run_length,
            next_lcp,
            left_context,
            _,
        ) in l_suffixes.drain(backwards=True):
            yield -symbol, rank, position, run_length, lcp, left_context
            lcp = next_lcp

    return _induce_pass(text, reverse_l_suffixes(), -1, scratch, limit)


def _induce_pass(
    text: DiskList, seeds: Iterator[tuple], sign: int, scratch: Scratch, limit: int
) -> Iterator[tuple]:
    """Merge the seeds with the suffixes they induce, in ascending order of ``sign * symbol``.

    Each emitted suffix enqueues its predecessor in the text, using its own rank as the tiebreaker. The LCP
    of two adjacent induced suffixes is one more than the LCP of their sources, which is the minimum LCP
    emitted between those sources. To answer this range-minimum query, a queued suffix carries ``min_stack``,
    a linked monotonic stack of ``(rank, lcp, next_node)`` entries that is at most ``limit + 1`` deep.
    A seventh output field indicates whether the suffix was induced.
    """
    queue = DiskPriorityQueue(scratch)
    heap = queue.heap
    push = queue.push
    pop = queue.pop
    seed = next(seeds, None)
    rank = prev_source_rank = prev_run_length = 0
    prev_key = prev_is_induced = min_stack = None
    while heap or seed:
        if is_induced := bool(heap) and (seed is None or heap[0][0] <= seed[0]):
            key, source_rank, position, run_length, lcp_state, left_context = pop()
        else:
            key, source_rank, position, run_length, lcp_state, left_context = seed
            seed = next(seeds, None)

        if key != prev_key or not limit:
            lcp = 0
        elif is_induced != prev_is_induced:
            lcp = min(run_length, prev_run_length, limit)
        elif is_induced:
            while lcp_state[2] and lcp_state[2][0] > prev_source_rank:
                lcp_state = lcp_state[2]
            lcp = min(lcp_state[1] + 1, limit)
        else:
            lcp = lcp_state

        if (
            key != prev_key
            or source_rank != prev_source_rank
            or is_induced != prev_is_induced
        ):
            rank += 1
        if limit:
            while min_stack and min_stack[1] >= lcp:
                min_stack = min_stack[2]
            min_stack = (rank, lcp, min_stack)
        prev_key = key
        prev_source_rank = source_rank
        prev_run_length = run_length
        prev_is_induced = is_induced
        yield sign * key, rank, position, run_length, lcp, left_context, is_induced

        if left_context and (
            (preceding_key := sign * left_context[-1]) > key
            or preceding_key == key
            and is_induced
        ):
            position -= 1
            left_context = left_context[:-1] or text.between(
                max(0, position - _LOOK_BACK), position
            )
            push(
                (
                    preceding_key,
                    rank,
                    position,
                    run_length + 1 if preceding_key == key else 1,
                    min_stack,
                    left_context,
                )
            )
