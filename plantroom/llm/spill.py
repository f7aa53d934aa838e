"""A list and a priority queue that keep a bounded number of items in memory and spill the rest to disk."""

import pickle
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush, heapreplace, merge
from itertools import chain, count, islice
from uuid import uuid4

from plantroom.llm.runtime import resolve_filesystem

# Number of pages that fit in the memory budget. A queue buffers one page per sorted run while merging.
_PAGES_IN_MEMORY = 32


class Scratch:
    """A per-task spill directory under ``parent``, created on first write and deleted on context exit."""

    def __init__(self, parent: str, memory_items: int):
        self.memory_items = memory_items
        self.page_items = max(1, memory_items // _PAGES_IN_MEMORY)
        self.pages_written = 0
        self._store, self._folder = resolve_filesystem(f"{parent}/{uuid4().hex}")

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        if self.pages_written:
            self._store.delete_dir(self._folder)

    def write(self, items: list) -> str:
        """Write a page to disk and return its path."""
        if not self.pages_written:
            self._store.create_dir(self._folder)
        self.pages_written += 1
        path = f"{self._folder}/{self.pages_written}"
        with self._store.open_output_stream(path, compression="lz4") as sink:
            sink.write(pickle.dumps(items, pickle.HIGHEST_PROTOCOL))
        return path

    def read(self, path: str) -> list:
        """Read the items of a spilled page."""
        with self._store.open_input_stream(path, compression="lz4") as source:
            return pickle.loads(source.readall())

    def remove(self, path: str) -> None:
        """Delete a page that is no longer needed to free disk space."""
        self._store.delete_file(path)


class DiskList:
    """A write-once sequence that keeps its first page in memory and spills the rest to disk."""

    def __init__(self, scratch: Scratch, items: Iterable):
        self._scratch = scratch
        self._pages = []
        self._length = 0
        self._recent: dict[int, list] = {}
        items = iter(items)
        while page := list(islice(items, scratch.page_items)):
            self._pages.append(scratch.write(page) if self._pages else page)
            self._length += len(page)

    def __len__(self) -> int:
        return self._length

    def __iter__(self) -> Iterator:
        return chain.from_iterable(map(self._page, range(len(self._pages))))

    def between(self, start: int, stop: int) -> list:
        """Return the items in a short range ``[start, stop)``. Recent pages are cached, so nearby reads are cheap."""
        page_index, offset = divmod(start, self._scratch.page_items)
        items = (
            self._page(page_index)[offset : offset + stop - start]
            if start < self._length
            else []
        )
        return (
            items + self.between(start + len(items), stop)
            if 0 < len(items) < stop - start
            else items
        )

    def drain(self, backwards: bool = False) -> Iterator:
        """Consume the list, deleting each page as it is read."""

        def consume_page(page: list | str) -> Iterable:
            if isinstance(path := page, str):
                page = self._scratch.read(path)
                self._scratch.remove(path)
            return reversed(page) if backwards else page

        pages, self._pages = self._pages if backwards else self._pages[::-1], []
        return chain.from_iterable(consume_page(pages.pop()) for _ in range(len(pages)))

    def _page(self, index: int) -> list:
        if (page := self._recent.get(index)) is None:
            if len(self._recent) > 2:
                del self._recent[next(iter(self._recent))]
            page = self._recent[index] = (
                self._scratch.read(self._pages[index]) if index else self._pages[0]
            )
        return page


class DiskPriorityQueue:
    """A priority queue of tuples that spills a full heap to disk as a sorted run and merges the runs lazily.

    ``heap`` is empty only if the queue is empty, and ``heap[0]`` is always the queue's smallest item.
    """

    def __init__(self, scratch: Scratch):
        self.heap: list[tuple] = []
        self._scratch = scratch
        self._limit = scratch.memory_items
        # One entry per run: (next item, run id, original length, iterator over the remaining items).
        self._runs: list[tuple] = []
        self._serial = count()
        # The smallest item from the spilled runs, kept in the heap. Popping it loads the next one.
        self._envoy = None

    def push(self, item: tuple) -> None:
        """Add an item."""
        heappush(self.heap, item)
        if len(self.heap) > self._limit:
            self._spill()

    def pop(self) -> tuple:
        """Remove and return the smallest item."""
        item = heappop(self.heap)
        if item is self._envoy:
            self._send_envoy()
        return item

    def _spill(self) -> None:
        self.heap.sort()
        self._add_run(self.heap)
        self.heap.clear()
        if len(self._runs) > _PAGES_IN_MEMORY:
            by_length = sorted(self._runs, key=lambda run: run[2])
            short_runs, self._runs = by_length[: len(by_length) // 2], sorted(
                by_length[len(by_length) // 2 :]
            )
            self._add_run(
                merge(
                    *(chain([head], remaining) for head, _, _, remaining in short_runs)
                )
            )
        self._send_envoy()

    def _add_run(self, items: Iterable[tuple]) -> None:
        run = DiskList(self._scratch, items)
        remaining = run.drain()
        heappush(self._runs, (next(remaining), next(self._serial), len(run), remaining))

    def _send_envoy(self) -> None:
        self._envoy = None
        if self._runs:
            self._envoy, run_id, length, remaining = self._runs[0]
            heappush(self.heap, self._envoy)
            if (next_item := next(remaining, None)) is None:
                heappop(self._runs)
            else:
                heapreplace(self._runs, (next_item, run_id, length, remaining))


def external_sort(scratch: Scratch, items: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the items in ascending order using a disk-backed priority queue."""
    queue = DiskPriorityQueue(scratch)
    for item in items:
        queue.push(item)
    while queue.heap:
        yield queue.pop()
