"""Deduplicate long byte strings using suffix arrays and the Burrows-Wheeler transform (BWT).

``passages`` partitions the corpus so that identical strings land in the same shard. Each shard's
longest common prefix (LCP) array is derived from the BWT, smallest values first, by breadth-first
backward extension of intervals (Beller, Gog, Ohlebusch and Schnattinger, J. Discrete Algorithms,
2013). The search stops at the minimum length: suffixes still tied at that depth are repeats.
"""

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, make_valid_utf8

from shoptally.llm.arrays import (
    changes,
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
    sort_with_order,
)
from shoptally.llm.documents import (
    SPANS_TYPE,
    join_annotations,
    merge_spans,
    utf8,
    with_results,
    without_spans,
)
from shoptally.llm.passages import Windows, find_repeated_spans, find_shared_passages
from shoptally.llm.suffixes import suffix_array
from shoptally.llm.tasks import Columns, apply_kernel
from shoptally.llm.units import ByteBatch
from shoptally.workspace import materialize

MIN_BYTES = 400
SHARD_BYTES = 500 * 1024

_END_OF_SHARD, _END_OF_PASSAGE, _FIRST_BYTE = range(3)


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that occurs at two or more positions.

    All occurrences are removed, including those that overlap or lie within one document. Matches
    never span documents and are detected on the original input. Adds ``n_bytes``, the maximal
    ``removed_spans``, ``kept_bytes`` and its decoded form ``kept_text``, which has U+FFFD wherever
    a removal split a character.

    Null text has no bytes, and text shorter than ``min_bytes`` is unchanged. Duplicate rows count
    as repeats, so the text is removed from both. Texts are searched in full regardless of length,
    empty input gives empty output, and other columns pass through unless a result column has the
    same name.
    """
    windows = Windows.of(ByteBatch, min_bytes)
    spans = find_repeated_spans(
        find_shared_passages(docs, windows),
        windows,
        _flag_repeated_substrings,
        SHARD_BYTES,
    )
    annotations = materialize(
        spans.groupBy("key").agg(collect_set("span").alias("spans"))
    )
    results = apply_kernel(
        _remove_spans_batch,
        [utf8(docs["text"]), annotations["spans"]],
        f"n_bytes long, removed_spans {SPANS_TYPE}, kept_bytes binary",
    )
    kept_text = make_valid_utf8(col("kept_bytes").cast("string"))
    return with_results(docs, results, join_annotations(docs, annotations)).withColumn(
        "kept_text", kept_text
    )


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    Rows that share a prefix of ``n + 1`` symbols form an interval. If no shorter prefix's interval
    ended at the same row, the LCP at that boundary is ``n``. Only those intervals can yield new
    values when extended, so there are never more intervals than rows.
    """
    run_length_bwt = _RunLengthBWT(bwt)
    lcp = np.full(len(bwt) + 1, max_lcp, np.int32)
    lcp[0] = 0
    low, high = np.array([0]), np.array([len(bwt)])
    for length in range(max_lcp):
        low, high = run_length_bwt.extend_backward(low, high)
        is_unset = lcp[high] == max_lcp
        low, high = low[is_unset], high[is_unset]
        if not len(high):
            break
        lcp[high] = length
    return lcp[:-1]


class _RunLengthBWT:
    """A run-length encoded BWT, which is compact for repetitive text."""

    def __init__(self, bwt: np.ndarray):
        self.starts = np.flatnonzero(changes(bwt))
        self.ends = np.append(self.starts[1:], len(bwt))
        lengths = self.ends - self.starts
        self.run_at = sequence_indices(lengths)

        symbols, by_symbol = sort_with_order(bwt[self.starts])
        is_first_run = changes(symbols)
        # Adding a run's shift to one of its row indices gives the last-to-first (LF) mapping.
        self.shifts, self.previous, self.following = np.empty(
            (3, len(lengths)), np.int64
        )
        self.shifts[by_symbol] = (
            lengths_to_offsets(lengths[by_symbol])[:-1] - self.starts[by_symbol]
        )
        self.previous[by_symbol] = np.where(is_first_run, -1, np.roll(by_symbol, 1))
        self.following[by_symbol] = np.roll(
            np.where(is_first_run, len(lengths), by_symbol), -1
        )

    def extend_backward(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intervals for all one-symbol left extensions of the given disjoint intervals.

        A symbol's first run in an interval gives the new start and its last run the new end.
        """
        first_run = self.run_at[low]
        last_run = self.run_at[high - 1]
        run_counts = last_run - first_run + 1
        runs = concat_ranges(first_run, run_counts)
        interval_ids = sequence_indices(run_counts)
        start_idx = np.flatnonzero(self.previous[runs] < first_run[interval_ids])
        end_idx = np.flatnonzero(self.following[runs] > last_run[interval_ids])
        start_runs = runs[start_idx]
        end_runs = runs[end_idx]
        starts = (
            np.maximum(self.starts[start_runs], low[interval_ids[start_idx]])
            + self.shifts[start_runs]
        )
        ends = (
            np.minimum(self.ends[end_runs], high[interval_ids[end_idx]])
            + self.shifts[end_runs]
        )
        return np.sort(starts), np.sort(ends)


def _flag_repeated_substrings(
    copies: Counter[bytes], length: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    sizes = np.array([len(passage) + 1 for passage in copies])
    offsets = lengths_to_offsets(sizes)
    symbols = (
        np.frombuffer(b"\0".join([*copies, b""]), np.uint8).astype(np.int16)
        + _FIRST_BYTE
    )
    symbols[offsets[1:] - 1] = _END_OF_PASSAGE
    symbols[-1] = _END_OF_SHARD

    order = suffix_array(symbols, length)
    interval_starts = np.flatnonzero(
        compute_lcp_array(symbols[order - 1], length) < length
    )
    occurrences = np.add.reduceat(
        np.repeat(list(copies.values()), sizes)[order], interval_starts
    )
    is_repeated, is_first_occurrence = np.zeros((2, len(symbols)), bool)
    is_repeated[order] = np.repeat(
        occurrences > 1, np.diff(interval_starts, append=len(order))
    )
    is_first_occurrence[np.minimum.reduceat(order, interval_starts)] = True
    passage_slices = map(slice, offsets[:-1], offsets[1:] - length)
    return [
        (is_repeated[starts], is_first_occurrence[starts]) for starts in passage_slices
    ]


def _remove_spans_batch(texts: list[bytes], spans: list) -> Columns:
    merged_spans = [merge_spans(row_spans or ()) for row_spans in spans]
    return {
        "n_bytes": [len(text) for text in texts],
        "removed_spans": merged_spans,
        "kept_bytes": list(map(without_spans, texts, merged_spans)),
    }
