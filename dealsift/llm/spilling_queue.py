"""A priority queue that keeps a bounded number of entries in memory and spills the rest to files as sorted runs."""

import heapq
import pickle
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, count, islice
from urllib.parse import quote

from pyarrow import fs

CAPACITY = 250_000
MAX_RUNS = 32
_PAGE_ENTRIES = 2048


class SpillingQueue:
    """An external-memory min-priority queue of tuples.

    Once ``capacity`` entries are buffered, they are spilled as a sorted run to a new file in ``folder``, a URI whose
    scheme PyArrow supports. Only one page of each run is held in memory. Every ``max_runs`` runs of a generation are
    merged into one run of the next, so an entry is rewritten a logarithmic number of times. The folder is not accessed
    until the first spill, and its owner is responsible for cleanup.
    """

    def __init__(self, folder: str, capacity: int = CAPACITY, max_runs: int = MAX_RUNS):
        self._folder = folder
        self._capacity = capacity
        self._max_runs = max_runs
        self._fresh: list[tuple] = []
        # Min-heap of runs, each stored as (next entry, tie-breaker, generation, remaining entries).
        self._runs: list[tuple[tuple, int, int, Iterator[tuple]]] = []
        self._numbers = count()

    def push(self, entry: tuple) -> None:
        heapq.heappush(self._fresh, entry)
        if len(self._fresh) >= self._capacity:
            buffered, self._fresh = self._fresh, []
            self._spill(sorted(buffered), generation=0)

    def peek(self) -> tuple | None:
        """Return the smallest entry without removing it, or None if the queue is empty."""
        if self._run_is_next():
            return self._runs[0][0]
        return self._fresh[0] if self._fresh else None

    def pop(self) -> tuple:
        if not self._run_is_next():
            return heapq.heappop(self._fresh)
        entry, _, generation, rest = heapq.heappop(self._runs)
        self._enter(rest, generation)
        return entry

    def _run_is_next(self) -> bool:
        return bool(self._runs) and (
            not self._fresh or self._runs[0][0] < self._fresh[0]
        )

    def _enter(self, run: Iterator[tuple], generation: int) -> None:
        if (head := next(run, None)) is not None:
            heapq.heappush(self._runs, (head, next(self._numbers), generation, run))

    def _spill(self, entries: Iterable[tuple], generation: int) -> None:
        file_system, folder = _open_folder(self._folder)
        path = f"{folder}/run-{uuid.uuid4().hex}"
        entries = iter(entries)
        num_pages = 0
        with file_system.open_output_stream(path) as file:
            while page := list(islice(entries, _PAGE_ENTRIES)):
                data = pickle.dumps(page)
                file.write(len(data).to_bytes(8) + data)
                num_pages += 1
        self._enter(_read_run(file_system, path, num_pages), generation)

        peer_runs = [
            chain([head], rest)
            for head, _, run_gen, rest in self._runs
            if run_gen == generation
        ]
        if len(peer_runs) >= self._max_runs:
            self._runs = sorted(run for run in self._runs if run[2] != generation)
            self._spill(heapq.merge(*peer_runs), generation + 1)


def _open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path with PyArrow. Hadoop paths are not URL-encoded and use different S3 schemes."""
    return fs.FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", path), safe=":/@"))


def _read_run(file_system: fs.FileSystem, path: str, num_pages: int) -> Iterator[tuple]:
    with file_system.open_input_stream(path) as file:
        for _ in range(num_pages):
            yield from pickle.loads(file.read(int.from_bytes(file.read(8))))
