"""A bounded per-worker cache of list-valued results, with batched lookups."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

# A ragged array, stored as (offsets, values).
Ragged = tuple[np.ndarray, np.ndarray]


def _append_to_buffer(buffer: np.ndarray, used: int, values: np.ndarray) -> np.ndarray:
    """Write ``values`` after the first ``used`` items and return the buffer, doubled if full."""
    if used + len(values) > len(buffer):
        resized = np.zeros(2 * (used + len(values)), buffer.dtype)
        resized[:used], buffer = buffer[:used], resized
    buffer[used : used + len(values)] = values
    return buffer


class DirectMappedCache:
    """Cache that maps well-distributed 64-bit keys to one list for each of the ``dtypes``.

    Each key maps to a single slot and can be evicted by a newer key that collides with it. The
    cache is cleared once its lists hold more than ``max_values`` values. In both cases, evicted
    entries are recomputed on demand.
    """

    def __init__(
        self, dtypes: Sequence[np.typing.DTypeLike], max_values: int = 1 << 24
    ):
        self._dtypes = dtypes
        self._max_values = max_values
        self._forget()

    def _forget(self) -> None:
        # Entry 0 is a sentinel with no key; empty slots point to it.
        self._slots = np.zeros(1 << (self._max_values // 8).bit_length(), np.int32)
        self._keys, self._entries = np.zeros(1, np.int64), 1
        self._lists = [
            (np.zeros(2, np.int32), np.zeros(0, dtype)) for dtype in self._dtypes
        ]

    def _add(self, keys: np.ndarray, lists: Sequence[Ragged]) -> None:
        start, self._entries = self._entries, self._entries + len(keys)
        self._slots[keys & (len(self._slots) - 1)] = np.arange(start, self._entries)
        self._keys = _append_to_buffer(self._keys, start, keys)
        for i, ((offsets, values), (new_offsets, new_values)) in enumerate(
            zip(self._lists, lists)
        ):
            offsets = _append_to_buffer(
                offsets, start + 1, offsets[start] + new_offsets[1:]
            )
            self._lists[i] = offsets, _append_to_buffer(
                values, offsets[start], new_values
            )

    def get(
        self, keys: np.ndarray, compute: Callable[[np.ndarray], Sequence[Ragged]]
    ) -> list[Ragged]:
        """Return the lists for all keys, computing and caching any misses.

        ``compute`` receives one index into ``keys`` for each distinct missing key.
        """
        if (
            sum(int(offsets[self._entries]) for offsets, _ in self._lists)
            > self._max_values
        ):
            self._forget()
        keys = keys.view(np.int64)
        entries = self._slots.take(keys & (len(self._slots) - 1))
        misses = np.flatnonzero((self._keys.take(entries) != keys) | (entries == 0))
        if len(misses):
            codes, new_keys = pd.factorize(keys[misses])
            key_indices = np.empty(len(new_keys), np.int64)
            key_indices[codes], entries[misses] = misses, self._entries + codes
            self._add(new_keys, compute(key_indices))
        cached = (
            pa.ListArray.from_arrays(offsets[: self._entries + 1], v)
            for offsets, v in self._lists
        )
        results = [lists.take(entries) for lists in cached]
        return [
            (np.asarray(lists.offsets), np.asarray(lists.values)) for lists in results
        ]
