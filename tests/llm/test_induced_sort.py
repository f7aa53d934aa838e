import heapq
import os
import tracemalloc
from collections import deque
from itertools import pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plantroom.llm.induced_sort import build_suffix_array
from plantroom.llm.spill import DiskList, DiskPriorityQueue, Scratch


def naive_suffix_array(text, limit):
    suffix_array = sorted(range(len(text)), key=lambda start: text[start:])
    lcp = [
        len(os.path.commonprefix([text[a : a + limit], text[b : b + limit]]))
        for a, b in pairwise(suffix_array)
    ]
    return list(zip(suffix_array, [0, *lcp]))


def run_induced_sort(text, limit, folder, memory_items):
    with Scratch(str(folder), memory_items) as scratch:
        return (
            list(build_suffix_array(DiskList(scratch, text), scratch, limit)),
            scratch.pages_written,
        )


def fibonacci_word(min_length):
    previous, current = [0], [0, 1]
    while len(current) < min_length:
        previous, current = current, current + previous
    return current


@settings(max_examples=400)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=9), max_size=8),
    st.integers(1, 4),
    st.integers(1, 40),
)
def test_suffix_array_and_lcp_match_naive_sort(tmp_path_factory, parts, repeats, limit):
    text = [symbol for part in parts for symbol in part * repeats]
    assert run_induced_sort(text, limit, tmp_path_factory.getbasetemp(), 100_000)[
        0
    ] == naive_suffix_array(text, limit)


@pytest.mark.parametrize(
    "text",
    [
        fibonacci_word(600),
        [7] * 500,
        [*range(200), *range(200, 0, -1)] * 2,
        [5] * 90 + [1] * 90 + [5] * 90 + [1] * 91 + [6],
        Random(1).choices(range(400), k=900) * 2,
    ],
    ids=["deep recursion", "one symbol", "long slopes", "long runs", "large alphabet"],
)
def test_large_input_spills_to_disk_and_removes_spill_files(tmp_path, text):
    actual, pages_written = run_induced_sort(text, 100, tmp_path, memory_items=16)
    assert actual == naive_suffix_array(text, 100)
    assert pages_written > len(text) and not list(tmp_path.iterdir())


def test_peak_memory_is_sublinear_in_text_length(tmp_path):
    def measure_peak_memory(length):
        rng = Random(0)
        tracemalloc.start()
        with Scratch(str(tmp_path), 2048) as scratch:
            deque(
                build_suffix_array(
                    DiskList(scratch, (rng.randrange(50) for _ in range(length))),
                    scratch,
                    4,
                ),
                0,
            )
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        return peak_bytes

    assert measure_peak_memory(32_000) < 2 * measure_peak_memory(8_000)


def test_priority_queue_matches_heapq_while_spilling_and_merging_runs(tmp_path):
    rng, reference_heap = Random(2), []
    with Scratch(str(tmp_path), 8) as scratch:
        queue = DiskPriorityQueue(scratch)
        for _ in range(1500):
            if reference_heap and rng.random() < 0.3:
                assert queue.pop() == heapq.heappop(reference_heap)
            else:
                heapq.heappush(reference_heap, item := (rng.randrange(100),))
                queue.push(item)
            assert len(queue.heap) <= 8
        assert [queue.pop() for _ in range(len(reference_heap))] == sorted(
            reference_heap
        ) and not queue.heap
