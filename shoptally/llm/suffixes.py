"""Suffix sorting by prefix doubling (Manber and Myers, SIAM J. Computing, 1993)."""

import numpy as np

from shoptally.llm.arrays import changes, sort_with_order


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by at least their first ``depth`` symbols.

    Symbols are non-negative integers, and the end of the array sorts before all of them. Searches
    for strings of up to ``depth`` symbols give the same results as on a fully sorted suffix array.
    """
    ranks = symbols.astype(np.int64) + 1
    available_bits = 63 - len(symbols).bit_length()
    sorted_depth = 1
    while True:
        bits_per_rank = int(ranks.max(initial=1)).bit_length()
        ranks_per_key = max(available_bits // bits_per_rank, 2)
        keys = ranks
        for i in range(1, ranks_per_key):
            next_ranks = ranks[i * sorted_depth :]
            keys = keys << bits_per_rank
            keys[: len(next_ranks)] |= next_ranks
        keys, order = sort_with_order(keys)
        sorted_depth *= ranks_per_key
        is_new_key = changes(keys)
        if sorted_depth >= depth or is_new_key.all():
            return order
        ranks[order] = np.cumsum(is_new_key)
