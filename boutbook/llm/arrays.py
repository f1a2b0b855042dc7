"""Task-local helpers for ragged arrays, stored as flat values plus row start offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers one-to-one to 64 bits using the SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def mask_outside_spans(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true outside the sorted, non-overlapping spans."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))


def to_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of a list column, treating null lists as empty."""
    counts = pc.list_value_length(column).fill_null(0)
    return counts_to_offsets(np.asarray(counts)), np.asarray(pc.list_flatten(column))


def to_binary(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Pack each row's values into one byte string, which Spark transfers as an opaque value."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_binary(
    column: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into offsets and values; the inverse of ``to_binary``."""
    values = np.frombuffer(b"".join(column.to_pylist()), dtype)
    return (
        counts_to_offsets(np.asarray(pc.binary_length(column))) // values.itemsize,
        values,
    )


def concat_binary_rows(offsets: np.ndarray, byte_strings: pa.BinaryArray) -> pa.Array:
    """Concatenate each row's byte strings. This is zero-copy, as they are already contiguous."""
    _, byte_offsets, data_buffer = byte_strings.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int32)[byte_strings.offset :][offsets]
    return to_binary(byte_offsets, np.frombuffer(data_buffer or b"", np.uint8))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 20
) -> Batches:
    """Split batches at row boundaries into about ``size`` bytes of ``column`` to bound memory."""
    for batch in batches:
        lengths = np.asarray(pc.binary_length(batch[column]).fill_null(0))
        boundaries = find_run_offsets(counts_to_offsets(lengths)[:-1] // size)
        yield from (
            batch.slice(start, end - start)
            for start, end in zip(boundaries, boundaries[1:])
        )
