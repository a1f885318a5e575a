"""A priority queue and arrays that spill to disk as they grow."""

from __future__ import annotations

import itertools
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from strikeline.llm.arrays import stable_argsort

_FAN_IN = 64
_SAMPLES = 64
_NO_LIMIT = np.int32(np.iinfo(np.int32).max)


@dataclass(frozen=True)
class Workspace:
    """Batch size and spill settings for an external sort.

    Arrays larger than ``spill_bytes`` spill to memory-mapped files in ``folder``. Each file is anonymous, so it is
    removed when the array is freed or the process exits. If ``folder`` is None, arrays stay in memory.
    """

    folder: str | None
    spill_bytes: int = 8 << 20
    batch: int = 1 << 16

    def gather(self, blocks: Iterable[np.ndarray]) -> np.ndarray:
        """Concatenate one or more blocks, spilling to disk if needed."""
        blocks, buffered, n_bytes = iter(blocks), [], 0
        for block in blocks:
            buffered.append(block)
            n_bytes += block.nbytes
            if self._spills(n_bytes):
                with tempfile.TemporaryFile(dir=self.folder) as file:
                    file.writelines(
                        chunk.tobytes() for chunk in itertools.chain(buffered, blocks)
                    )
                    file.flush()
                    return np.asarray(np.memmap(file, block.dtype, "r")).reshape(
                        -1, *block.shape[1:]
                    )
        return np.concatenate(buffered)

    def zeros(self, n: int, dtype: type) -> np.ndarray:
        """Allocate a writable, zero-filled array, backed by disk if needed."""
        if not self._spills(n * np.dtype(dtype).itemsize):
            return np.zeros(n, dtype)
        with tempfile.TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=n))

    def blocks(self, n: int) -> Iterator[slice]:
        """Return slices that split an array of ``n`` items into batches."""
        return (
            slice(start, min(start + self.batch, n))
            for start in range(0, n, self.batch)
        )

    def _spills(self, n_bytes: int) -> bool:
        return self.folder is not None and n_bytes > self.spill_bytes


class QueueHead(NamedTuple):
    """The first tuples of a queue. Their priorities are <= ``limit``, and all remaining priorities are >= ``limit``."""

    tuples: np.ndarray
    limit: np.int32
    taken: list[int]


class DiskQueue:
    """A stable priority queue of 32-bit integer tuples, pushed and popped in bulk. Column 0 is the priority.

    Each push adds a sorted run. Once 64 runs of the same generation accumulate, they are merged into a single run,
    which spills to disk if large. Memory holds a bounded number of batches, and runs are only read sequentially.
    """

    def __init__(self, workspace: Workspace, sorted_runs: Iterable[np.ndarray] = ()):
        self._workspace = workspace
        self._runs = [(-1, run) for run in sorted_runs if len(run)]

    def __bool__(self) -> bool:
        return bool(self._runs)

    def push_sorted(self, run: np.ndarray, generation: int = 0) -> None:
        """Push tuples that are already sorted by priority. Ties are popped in insertion order."""
        if not len(run):
            return
        self._runs.append((generation, run))
        mergeable = [
            run for run_gen, run in self._runs[-_FAN_IN:] if run_gen == generation
        ]
        if len(mergeable) == _FAN_IN:
            del self._runs[-_FAN_IN:]
            self.push_sorted(
                self._workspace.gather(DiskQueue(self._workspace, mergeable).drain()),
                generation + 1,
            )

    def peek(self, n: int) -> QueueHead:
        """Return approximately the first ``n`` tuples (at least one) without removing them."""
        n_samples = min(n, _SAMPLES)
        step = n // n_samples
        heads = [run[: n_samples * step, 0] for _, run in self._runs]
        samples = np.sort(np.concatenate([head[step - 1 :: step] for head in heads]))
        limit = samples[n_samples - 1] if len(samples) >= n_samples else _NO_LIMIT
        counts = [int(head.searchsorted(limit)) for head in heads]
        remaining = n_samples * step - sum(counts)
        for i, head in enumerate(heads):
            if remaining <= 0:
                break
            n_ties = min(remaining, int(head.searchsorted(limit, "right")) - counts[i])
            counts[i] += n_ties
            remaining -= n_ties
        tuples = np.concatenate(
            [run[:count] for (_, run), count in zip(self._runs, counts) if count]
        )
        return QueueHead(
            tuples.take(stable_argsort(tuples[:, 0]), axis=0), limit, counts
        )

    def remove(self, head: QueueHead) -> None:
        """Remove the tuples returned by the most recent ``peek``."""
        self._runs = [
            (gen, run[count:])
            for (gen, run), count in zip(self._runs, head.taken)
            if count < len(run)
        ]

    def drain(self) -> Iterator[np.ndarray]:
        """Pop and yield batches until the queue is empty."""
        while self:
            head = self.peek(self._workspace.batch)
            self.remove(head)
            yield head.tuples
