"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye).

A bucket is a range of the suffix array whose suffixes share a prefix up to the current sort depth.
A suffix's pointer is the start index of its bucket. Only the initial bucketing reads the text, one
q-gram per suffix. Later passes sort each bucket by the pointers at later offsets of its suffixes.
Pointers are updated as buckets split, so each recursion level reuses the previous level's ordering.
"""

import numpy as np

from boutbook.llm import arrays

# A 64-bit sort key must fit a q-gram, or at least two pointers, above the suffix position bits.
MAX_BYTES = 1 << 21


def _split_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray, position_bits: int
) -> np.ndarray:
    """Split buckets in place by keys that preserve bucket order; return the suffixes still tied."""
    packed_keys = keys << position_bits | suffixes
    packed_keys.view(np.uint64).sort()
    suffixes = packed_keys & ((1 << position_bits) - 1)
    run_offsets = arrays.find_run_offsets(packed_keys >> position_bits)
    run_starts = run_offsets[:-1]
    run_sizes = np.diff(run_offsets)
    old_pointers = pointers[suffixes[run_starts]]
    bucket_offsets = arrays.find_run_offsets(old_pointers)
    pointers[suffixes] = np.repeat(
        old_pointers
        + run_starts
        - np.repeat(run_starts[bucket_offsets[:-1]], np.diff(bucket_offsets)),
        run_sizes,
    )
    return np.delete(suffixes, run_starts[run_sizes == 1])


def bucket_pointers(
    data: np.ndarray, suffix_lengths: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's bucket pointer after sorting by the first ``depth`` bytes.

    ``data`` may hold at most ``MAX_BYTES`` bytes. ``suffix_lengths`` is the number of bytes from
    each position to the end of its own string. For suffixes of at least ``depth`` bytes, comparing
    pointers is equivalent to comparing their first ``depth`` bytes.
    """
    if len(data) > MAX_BYTES:
        raise ValueError(f"at most {MAX_BYTES} bytes are sorted at once")
    pointers = np.zeros(len(data), np.int64)
    position_bits = max((len(data) - 1).bit_length(), 12)

    def refine(suffixes: np.ndarray, sorted_depth: int) -> None:
        target_depth = min(sorted_depth * (64 // position_bits - 1), depth)
        suffixes = suffixes.compress(suffix_lengths[suffixes] >= target_depth)
        if target_depth > sorted_depth and len(suffixes):
            keys = pointers[suffixes]
            for offset in range(sorted_depth, target_depth, sorted_depth):
                keys = (
                    keys << position_bits
                    | pointers[min(offset, target_depth - sorted_depth) :][suffixes]
                )
            refine(
                _split_buckets(pointers, suffixes, keys, position_bits), target_depth
            )

    qgram_size = min((64 - position_bits) // 8, depth)
    suffixes = np.flatnonzero(suffix_lengths >= qgram_size)
    if len(suffixes):
        uint64_windows = np.ndarray(
            len(data), ">u8", data.tobytes() + bytes(8), strides=(1,)
        )
        qgrams = (uint64_windows >> 8 * (8 - qgram_size)).view(np.int64)
        refine(
            _split_buckets(pointers, suffixes, qgrams[suffixes], position_bits),
            qgram_size,
        )
    return pointers
