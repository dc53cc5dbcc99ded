"""NumPy helpers for variable-length sequences concatenated into one flat array."""

from collections.abc import Iterator, Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def sequence_indices(lengths: Sequence[int]) -> np.ndarray:
    """Return the sequence index of every element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def sequence_index_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the sequence containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(changes(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def sort_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative keys, returning the sorted keys and the sort indices.

    Sorting values is several times faster than ``argsort``, so the indices are packed into the
    keys' unused bits when they fit.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys.astype(np.int64, copy=False) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def bounded_slices(weights: Sequence[int], limit: int) -> Iterator[slice]:
    """Yield consecutive slices, each with total weight at most ``limit`` or a single element."""
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(int(sequence_index_at(offsets, offsets[start] + limit)), start + 1)
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection where each output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(GOLDEN_RATIO_64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` hashes."""
    for step in _doubling_steps(width):
        combined = hashes[:-step] * np.uint64(pow(GOLDEN_RATIO_64, step, 1 << 64))
        combined += hashes[step:]
        hashes = combined
    return hashes


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    for step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> Iterator[int]:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        yield step
        current_width += step
