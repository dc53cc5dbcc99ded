"""Exact similarity join that links all lines within a relative edit distance of each other.

The longer line of a pair is split into segments. An edit affects at most one segment, so after
``k`` edits all but ``k`` still appear in the other line, near their original offsets (Li, Deng,
Wang and Feng, "Pass-Join", VLDB 2011). This holds for any subset of the segments, so each line
probes the index with only its rarest ``k + m``, for a small ``m``, and is compared with the lines
that match at least ``m`` of them.

Lines are range-partitioned by length into bounded shards, and each shard is joined with every shard
of compatible lengths. Segments are short enough to match by chance, so runtime is quadratic in the
number of lines of similar length. Disk usage is linear, because shards are re-read, not replicated.
Each shard is serialized as one compressed value and only deserialized by the worker comparing it.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from io import BytesIO
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    floor,
    isnotnull,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shoptally.llm.arrays import (
    GOLDEN_RATIO_64,
    bounded_slices,
    changes,
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
    sort_with_order,
    value_counts,
)
from shoptally.llm.edits import (
    PackedLines,
    edit_budget,
    maybe_close,
    surely_apart,
    within_edits,
)
from shoptally.llm.tasks import Columns, map_batches
from shoptally.operators.joins import lookup
from shoptally.session import overridden
from shoptally.workspace import materialize

# The index is rebuilt for every shard pair, so shards are as large as worker memory allows.
SHARD_CHARS = 8_000_000
TEXT_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}

_CHARS_PER_LINE = 32
# Use smaller shards when the corpus is too small to give each core this many full ones.
_SHARDS_PER_CORE = 4
_SMALL_SHARD_CHARS = 1_000_000
# Skip candidate generation among lines that share an id once they would produce this many pairs.
_FAMILY_PAIRS = 100_000
# Extra segments beyond one per edit. Neither this nor segment width affects which links are found.
_SPARE_SEGMENTS = 4
_WIDEST_SEGMENT, _NARROWEST_RECUT = 8, 3
# Minimum segment matches for a candidate. Long lines need more, as they have more chance matches.
_WITNESSES, _EDITS_PER_WITNESS = 3, 20
# Trying other segment widths pays off above this many hits per indexed character.
_RESEGMENT_HITS_PER_CHAR = 6
_HITS_PER_BATCH = 100_000
_WINDOWS_PER_BATCH = 30_000
_SEARCHES_AT_ONCE, _SECTION_BITS = 2048, 3
_PAIRS_AT_ONCE, _SCREENED_AT_ONCE = 4096, 100_000
# The piece width is chosen so that edits can affect at most this percentage of the pieces.
_SPOILED_PERCENT = 75
_MARKED_AT_ONCE, _SLOTS_PER_WINDOW = 16_000, 64
# Below this many pairs, comparing one at a time is faster than the vectorized path.
_FEW_PAIRS = 32
# Index entry layout, high to low bits: window hash, zone (position bucket), line number.
_HASH_BITS, _ZONE_BITS, _LINE_BITS = 24, 14, 24

# Spark and Parquet buffer hundreds or thousands of rows by default, but a shard row is megabytes.
_LARGE_ROW_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
    "spark.sql.files.maxPartitionBytes": "16m",
}
_SHARD_WRITE_CONF = {
    **_LARGE_ROW_CONF,
    "spark.sql.parquet.compression.codec": "uncompressed",
    "parquet.block.size": str(4 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}
_SHARD_READ_CONF = {**_LARGE_ROW_CONF, "spark.sql.parquet.columnarReaderBatchSize": "1"}


class _SegmentHits(NamedTuple):
    """Index matches for the rarest segments of each probe line.

    ``starts`` and ``sizes`` locate each segment's posting list in ``holders``. For each probe line,
    ``bounds`` delimits its segments, ``totals`` is its total hit count, and ``needed`` is the
    minimum number of hits a candidate must have.
    """

    holders: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray
    totals: np.ndarray
    needed: np.ndarray


def find_segment_links(texts: DataFrame, ids: DataFrame, percent: int) -> DataFrame:
    """Return materialized links ``(left, right)`` connecting ids with ``percent`` similar texts.

    ``texts`` has columns ``(length, digest, text)``. ``ids`` is materialized, has columns
    ``(length, digest, id)`` and maps each digest to one id. Either may contain duplicate rows.
    Texts already known to be connected may share an id, which avoids comparing them.
    """
    shards = _build_shards(texts, ids)
    join_condition = (col("theirs.shard") <= col("own.shard")) & (
        100 * col("theirs.longest") >= percent * col("own.shortest")
    )
    shard_pairs = (
        shards.alias("own")
        .join(shards.alias("theirs").hint("shuffle_replicate_nl"), join_condition)
        .select("own.lines", "theirs.lines", col("own.shard") == col("theirs.shard"))
        .toDF("own", "theirs", "same")
    )
    links = map_batches(
        shard_pairs, partial(_link_packed_shards, percent), "left long, right long"
    )
    with overridden(texts.sparkSession, _SHARD_READ_CONF):
        return materialize(links.distinct())


def iter_candidate_pairs(
    left_lines: Sequence[str], right_lines: Sequence[str], percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate index pairs, including every similar pair whose longer line is on the left.

    Both inputs must be sorted by length. Lines with an edit budget of zero are paired with their
    exact duplicates.
    """
    left_lengths = _lengths(left_lines)
    right_lengths = _lengths(right_lines)
    budgets = edit_budget(left_lengths, percent)
    widths = np.clip(left_lengths // (budgets + _SPARE_SEGMENTS), 1, _WIDEST_SEGMENT)
    # Bucket positions into zones, up to 16 per edit budget, to bound the hits in a repetitive line.
    zone_shifts = np.maximum(np.frexp(budgets)[1] - 4, 0)
    starts = np.searchsorted(right_lengths, left_lengths - budgets)
    ends = np.searchsorted(right_lengths, left_lengths, side="right")
    for width, zone_shift in sorted(set(zip(widths.tolist(), zone_shifts.tolist()))):
        rows = np.flatnonzero(
            (widths == width) & (zone_shifts == zone_shift) & (starts < ends)
        )
        if len(rows):
            start, end = starts[rows].min(), ends[rows].max()
            probes = [left_lines[row] for row in rows]
            indexed = right_lines[start:end]
            for left, right in _iter_pairs_sharing_segments(
                probes, indexed, budgets[rows], width, zone_shift
            ):
                left, right = rows[left], start + right
                length_diffs = left_lengths[left] - right_lengths[right]
                within_budget = (length_diffs >= 0) & (length_diffs <= budgets[left])
                yield left[within_budget], right[within_budget]


def _build_shards(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Range-partition the lines by ascending length and materialize one row per ``shard``.

    Texts are only matched to their ids within a shard, so they are shuffled once, after map-side
    deduplication.
    """
    ids = materialize(ids.distinct())
    weight = F.count("*") * (col("length") + _CHARS_PER_LINE)
    length_stats = materialize(
        ids.groupBy("length")
        .agg(F.count("*").alias("count"), weight.alias("weight"))
        .withColumn(
            "start", F.sum("weight").over(Window.orderBy("length")) - col("weight")
        )
    )
    total_weight = length_stats.agg(F.sum("weight")).first()[0] or 0
    target_shards = (
        _SHARDS_PER_CORE * texts.sparkSession.sparkContext.defaultParallelism
    )
    shard_chars = min(
        max(total_weight // target_shards + 1, _SMALL_SHARD_CHARS), SHARD_CHARS
    )
    offset = col("start") + pmod(xxhash64("digest"), "weight")
    sorted_arrays = [
        sort_array(collect_set(when(isnotnull(name), struct("length", "digest", name))))
        .getField(name)
        .alias(name)
        for name in ("text", "id")
    ]
    texts_and_ids = texts.unionByName(ids, allowMissingColumns=True)
    shards = (
        lookup(texts_and_ids, length_stats, ["length"], matches="count")
        .groupBy(floor(offset / shard_chars).alias("shard"))
        .agg(
            F.min("length").alias("shortest"),
            F.max("length").alias("longest"),
            *sorted_arrays,
        )
        .select("shard", "shortest", "longest", arrays_zip("text", "id").alias("lines"))
    )
    packed = map_batches(
        shards, _pack_shards, "shard long, shortest long, longest long, lines binary"
    )
    with overridden(texts.sparkSession, _SHARD_WRITE_CONF):
        return materialize(packed)


def _pack_shards(shards: pa.RecordBatch) -> Columns:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    packed = []
    lines = shards.select(["lines"])
    for row in range(len(lines)):
        with pa.ipc.new_stream(
            sink := BytesIO(), lines.schema, options=options
        ) as stream:
            stream.write_batch(lines[row : row + 1])
        packed.append(sink.getvalue())
    return {**dict(zip(shards.column_names, shards.columns)), "lines": packed}


def _unpack_shard(packed: pa.BinaryScalar) -> pa.ListArray:
    """Deserialize a shard as one row, using the system pool so NumPy can reuse the memory later."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    pool = pa.system_memory_pool()
    with pa.ipc.open_stream(
        packed.as_buffer(), options=options, memory_pool=pool
    ) as stream:
        return stream.read_next_batch()["lines"]


def _link_packed_shards(percent: int, meetings: pa.RecordBatch) -> Columns:
    links = {"left": [], "right": []}
    for left, right, same_shard in zip(*meetings.columns):
        shard_pair = {
            "own": _unpack_shard(left),
            "theirs": _unpack_shard(right),
            "same": [same_shard.as_py()],
        }
        for name, endpoints in _link_shards(
            percent, pa.record_batch(shard_pair)
        ).items():
            links[name] += endpoints
    return links


def _link_shards(percent: int, meetings: pa.RecordBatch) -> Columns:
    links = {"left": [], "right": []}
    for row, same_shard in enumerate(meetings["same"].to_pylist()):
        shard_pair = [meetings[name][row].values for name in ("own", "theirs")]
        ids, component_ids = _find_connected_components(shard_pair, same_shard, percent)
        links["left"] += ids[ids != component_ids].tolist()
        links["right"] += component_ids[ids != component_ids].tolist()
    return links


def _find_connected_components(
    shard_pair: Sequence[pa.StructArray], same_shard: bool, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in two shards and the minimum id of each one's component, using union-find."""
    left_lines, right_lines = (shard.field("text").to_pylist() for shard in shard_pair)
    ids, nodes = np.unique_inverse(
        np.concatenate([shard.field("id").to_numpy() for shard in shard_pair])
    )
    left_nodes = nodes[: len(left_lines)]
    right_nodes = nodes[len(left_lines) :]
    parents = np.arange(len(ids))

    def find_roots(node: np.ndarray) -> np.ndarray:
        while ((parent := parents[node]) != node).any():
            parents[node] = parents[parent]
            node = parent
        return node

    def find_root(node: int) -> int:
        while (parent := parents[node]) != node:
            parents[node], node = parents[parent], parent
        return node

    def drop_connected(pairs: np.ndarray) -> np.ndarray:
        return pairs[
            :, find_roots(left_nodes[pairs[0]]) != find_roots(right_nodes[pairs[1]])
        ]

    def prefilter(pairs: np.ndarray) -> Iterator[np.ndarray]:
        if pairs.shape[1] < _FEW_PAIRS:
            yield pairs
            return
        pairs = pairs[
            :,
            _passes_piece_filter(left_lines, pairs[0], right_lines, pairs[1], percent),
        ]
        for start in range(0, pairs.shape[1], _PAIRS_AT_ONCE):
            batch = drop_connected(pairs[:, start : start + _PAIRS_AT_ONCE])
            longer = _select_lines(left_lines, batch[0])
            shorter = _select_lines(right_lines, batch[1])
            yield batch[:, maybe_close(*longer, *shorter, percent)]

    pairs = _pairs_across_families(
        left_lines, right_lines, left_nodes, right_nodes, percent
    )
    if same_shard:
        pairs = (
            (left_idx[right_idx < left_idx], right_idx[right_idx < left_idx])
            for left_idx, right_idx in pairs
        )
    for left_idx, right_idx in chain.from_iterable(
        prefilter(drop_connected(batch)) for batch in _rebatch_pairs(pairs)
    ):
        roots = find_roots(left_nodes[left_idx]), find_roots(right_nodes[right_idx])
        for left, right, *endpoints in np.column_stack(
            [left_idx, right_idx, *roots]
        ).tolist():
            low, high = sorted(map(find_root, endpoints))
            if low != high and _is_similar(
                left_lines[left], right_lines[right], percent
            ):
                parents[high] = low
    return ids, ids[find_roots(np.arange(len(ids)))]


def _select_lines(
    lines: Sequence[str], rows: np.ndarray
) -> tuple[PackedLines, np.ndarray]:
    """Pack the lines at the distinct ``rows`` and return them with each row's index among them."""
    unique_rows, inverse = np.unique_inverse(rows)
    return PackedLines([lines[row] for row in unique_rows.tolist()]), inverse


def _pairs_across_families(
    left_lines: Sequence[str],
    right_lines: Sequence[str],
    left_nodes: np.ndarray,
    right_nodes: np.ndarray,
    percent: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run ``iter_candidate_pairs``, skipping pairs within large groups of lines sharing a node."""
    n_lines = len(left_lines) + len(right_lines)
    pair_counts = np.bincount(left_nodes, minlength=n_lines) * np.bincount(
        right_nodes, minlength=n_lines
    )
    is_large = pair_counts >= _FAMILY_PAIRS
    # Large groups are numbered from 1. All other lines go in group 0, the only self-joined group.
    group_ids = np.cumsum(is_large) * is_large
    for left_groups, right_groups in [
        (range(1), range(1)),
        *_iter_bisection_pairs(range(is_large.sum() + 1)),
    ]:
        left_rows = np.flatnonzero(np.isin(group_ids[left_nodes], left_groups))
        right_rows = np.flatnonzero(np.isin(group_ids[right_nodes], right_groups))
        sides = [left_lines[row] for row in left_rows], [
            right_lines[row] for row in right_rows
        ]
        for left, right in iter_candidate_pairs(*sides, percent):
            yield left_rows[left], right_rows[right]


def _iter_bisection_pairs(values: range) -> Iterator[tuple[range, range]]:
    """Yield pairs of ranges that cover every ordered pair of distinct values exactly once."""
    if middle := len(values) // 2:
        low, high = values[:middle], values[middle:]
        yield from (
            (low, high),
            (high, low),
            *_iter_bisection_pairs(low),
            *_iter_bisection_pairs(high),
        )


def _rebatch_pairs(
    pairs: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[np.ndarray]:
    """Regroup the pairs into batches of roughly equal size."""
    buffer, count = [], 0
    for batch in pairs:
        buffer.append(batch)
        count += len(batch[0])
        if count >= _SCREENED_AT_ONCE:
            yield from np.array_split(
                np.concatenate(buffer, 1), count // _SCREENED_AT_ONCE, 1
            )
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer, 1)


def _passes_piece_filter(
    left_lines: Sequence[str],
    left_idx: np.ndarray,
    right_lines: Sequence[str],
    right_idx: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Return a mask of the pairs whose shorter line may contain enough of the longer one's pieces.

    At most one piece per allowed edit may be missing. Pieces are narrower than segments and would
    produce too many hits in an index, but far more of them must match than would by chance, and
    the check costs a fraction of an edit distance computation.
    """
    width = min(max(_SPOILED_PERCENT // max(100 - percent, 1), 1), _WIDEST_SEGMENT)
    unique_rows, inverse = np.unique_inverse(right_idx)
    order = np.argsort(inverse)
    bounds = lengths_to_offsets(np.bincount(inverse))
    shorter = [right_lines[row] for row in unique_rows.tolist()]
    longer = [left_lines[row] for row in left_idx[order].tolist()]
    left_lengths = _lengths(longer)
    right_lengths = _lengths(shorter)
    budgets = edit_budget(left_lengths, percent)
    offsets = lengths_to_offsets(right_lengths)
    max_backward = (budgets + left_lengths - right_lengths[inverse[order]]) // 2
    search_starts = offsets[inverse[order]] - max_backward
    mask = np.empty(len(order), bool)
    for line_slice in bounded_slices(right_lengths, _MARKED_AT_ONCE):
        first = bounds[line_slice.start]
        last = bounds[line_slice.stop]
        zone_size = budgets[first:last].max() // 3 + 1
        table, shift = _build_window_filter(shorter[line_slice], width, zone_size)
        for batch in bounded_slices(
            left_lengths[first:last], width * _WINDOWS_PER_BATCH
        ):
            pair_slice = slice(first + batch.start, first + batch.stop)
            counts = left_lengths[pair_slice] // width
            starts = lengths_to_offsets(counts)
            positions = np.repeat(
                search_starts[pair_slice]
                - offsets[line_slice.start]
                - width * starts[:-1],
                counts,
            )
            positions += np.arange(0, width * starts[-1], width)
            slots = (_hash_segments(longer[pair_slice], width) >> shift) + np.maximum(
                positions, 0
            ) // zone_size
            match_counts = np.diff(
                np.flatnonzero(table[slots] != 0).searchsorted(starts)
            )
            mask[order[pair_slice]] = match_counts >= counts - budgets[pair_slice]
    return mask


def _build_window_filter(
    lines: Sequence[str], width: int, zone_size: int
) -> tuple[np.ndarray, int]:
    """Return a membership table of the concatenated lines' windows, and the hash shift it uses.

    The slot at a shifted hash plus a zone number is nonzero if the window starts in that zone or
    one of the next three.
    """
    hashes = _windows(lines, width)
    shift = max(_HASH_BITS - (_SLOTS_PER_WINDOW * len(hashes)).bit_length(), 0)
    table = np.zeros((1 << _HASH_BITS - shift) + len(hashes) // zone_size + 8, bool)
    table[(hashes >> shift) + np.arange(len(hashes)) // zone_size] = True
    return np.ndarray(len(table) - 3, "<u4", table, strides=(1,)), shift


def _is_similar(longer: str, shorter: str, percent: int) -> bool:
    budget = edit_budget(len(longer), percent)
    return not surely_apart(longer, shorter, budget) and within_edits(
        longer, shorter, budget
    )


def _iter_pairs_sharing_segments(
    probes: Sequence[str],
    indexed: Sequence[str],
    budgets: np.ndarray,
    width: int,
    zone_shift: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs whose ``indexed`` line may contain enough of the probe line's segments.

    At most one segment per allowed edit may be missing. A narrower width gives more segments to
    choose from, so longer passages common to many lines can be skipped. Lines with very many hits
    are therefore re-segmented at the width that minimizes their hits.
    """

    def lookup_hits(rows: np.ndarray, width: int) -> _SegmentHits:
        return _lookup_rarest_segments(
            [probes[row] for row in rows], indexed, budgets[rows], width, zone_shift
        )

    hits = _lookup_rarest_segments(probes, indexed, budgets, width, zone_shift)
    widths = np.full(len(probes), width)
    hot_rows = np.flatnonzero(hits.totals > len(indexed) // 4)
    narrower_widths = range(width - 1, _NARROWEST_RECUT - 1, -1)
    if hits.totals[hot_rows].sum() > _RESEGMENT_HITS_PER_CHAR * len(hits.holders):
        totals = [
            hits.totals[hot_rows],
            *(lookup_hits(hot_rows, new_width).totals for new_width in narrower_widths),
        ]
        widths[hot_rows] -= np.argmin(totals, axis=0)
    yield from _iter_pairs_from_hits(
        hits, np.flatnonzero(widths == width), len(indexed)
    )
    for new_width in narrower_widths:
        if len(rows := np.flatnonzero(widths == new_width)):
            for left, right in _iter_pairs_from_hits(
                lookup_hits(rows, new_width), np.arange(len(rows)), len(indexed)
            ):
                yield rows[left], right


def _lookup_rarest_segments(
    probes: Sequence[str],
    indexed: Sequence[str],
    budgets: np.ndarray,
    width: int,
    zone_shift: int,
) -> _SegmentHits:
    """Return hits for each line's rarest segments, one per allowed edit and per required match."""
    lengths = _lengths(probes)
    counts = lengths // width
    min_matches = np.minimum(
        counts - budgets, _WITNESSES + budgets // _EDITS_PER_WITNESS
    )
    length_diffs = np.clip(
        lengths - [[len(indexed[-1])], [len(indexed[0])]], 0, budgets
    )
    offsets = lengths_to_offsets(counts)
    bounds = lengths_to_offsets(budgets + min_matches)

    batches = list(bounded_slices(counts, _WINDOWS_PER_BATCH))
    start_keys = np.empty(offsets[-1], np.int64)
    zone_counts = np.empty(offsets[-1], np.int8)
    for batch in batches:
        span = slice(offsets[batch.start], offsets[batch.stop])
        first, last = _segment_search_bounds(
            counts[batch], budgets[batch], *length_diffs[:, batch], width
        )
        first = first >> zone_shift
        last = last >> zone_shift
        start_keys[span] = _hash_segments(probes[batch], width) << _ZONE_BITS | first
        zone_counts[span] = np.maximum(last - first + 1, 0)
    postings, ranges = _search_index(
        _build_window_index(indexed, width, zone_shift),
        start_keys,
        zone_counts,
        len(indexed),
    )

    starts, sizes = np.empty((2, bounds[-1]), np.int32)
    for batch in batches:
        batch_ranges = ranges[offsets[batch.start] : offsets[batch.stop]]
        by_size = sort_with_order(
            sequence_indices(counts[batch]) << 32 | batch_ranges[:, 1]
        )[1]
        rarest = by_size[
            concat_ranges(
                offsets[batch] - offsets[batch.start],
                budgets[batch] + min_matches[batch],
            )
        ]
        span = slice(bounds[batch.start], bounds[batch.stop])
        starts[span], sizes[span] = batch_ranges.take(rarest, axis=0).T
    totals = np.add.reduceat(sizes, bounds[:-1], dtype=np.int64)
    return _SegmentHits(postings, starts, sizes, bounds, totals, min_matches)


def _search_index(
    entries: np.ndarray, start_keys: np.ndarray, zone_counts: np.ndarray, n_indexed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's line number and the ranges from ``_find_entry_ranges``.

    Overwrites ``entries`` and ``start_keys`` in place. Keys are looked up one hash prefix at a time
    to keep their sorted copies small.
    """
    prefixes = np.empty(len(start_keys), np.uint8)
    np.right_shift(
        start_keys, _HASH_BITS + _ZONE_BITS - _SECTION_BITS, prefixes, casting="unsafe"
    )
    for prefix in range(1 << _SECTION_BITS):
        rows = np.flatnonzero(prefixes == prefix)
        start_keys[rows] = (
            _find_entry_ranges(entries, start_keys.take(rows), zone_counts.take(rows))
            .ravel()
            .view("<i8")
        )
    entries &= (1 << _LINE_BITS) - 1
    return entries.astype(np.min_scalar_type(n_indexed)), start_keys.view(
        "<i4"
    ).reshape(-1, 2)


def _find_entry_ranges(
    entries: np.ndarray, start_keys: np.ndarray, zone_counts: np.ndarray
) -> np.ndarray:
    """Return the offset and count of the entries in ``zone_counts`` zones from each start key.

    Keys are looked up in small sorted batches, so each binary search covers a slice of the index
    that fits in the CPU cache.
    """
    start_keys, order = sort_with_order(start_keys)
    ranges = np.empty(len(start_keys), "<i8")
    for start in range(0, len(start_keys), _SEARCHES_AT_ONCE):
        batch = slice(start, start + _SEARCHES_AT_ONCE)
        keys, rows = start_keys[batch], order[batch]
        low = keys << _LINE_BITS
        high = keys + zone_counts.take(rows) << _LINE_BITS
        first, last = entries.searchsorted([low[0], high.max()])
        offsets = entries[first:last].searchsorted(low)
        ranges[rows] = (
            entries[first:last].searchsorted(high) - offsets << 32 | first + offsets
        )
    return ranges.view("<i4").reshape(-1, 2)


def _segment_search_bounds(
    counts: np.ndarray,
    budgets: np.ndarray,
    min_length_diff: np.ndarray,
    max_length_diff: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last position at which to search for each segment in a shorter line.

    The edit budget must cover both the segment's shift and the remaining length difference. Also,
    segments scanned minus edits used increases only at an intact segment, by one, and ends at or
    above the required match count. So at least that many intact segments have no more edits than
    segments on either side of them.
    """
    segment_idx = concat_ranges(0, counts)
    max_backward = np.minimum(
        segment_idx, np.repeat(counts - 1 + max_length_diff, counts) - segment_idx
    )
    max_forward = np.minimum(
        segment_idx, np.repeat(counts - 1 - min_length_diff, counts) - segment_idx
    )
    max_backward = np.minimum(
        max_backward, np.repeat((budgets + max_length_diff) // 2, counts)
    )
    max_forward = np.minimum(
        max_forward, np.repeat((budgets - min_length_diff) // 2, counts)
    )
    return segment_idx * width - max_backward, np.maximum(
        segment_idx * width + max_forward, 0
    )


def _iter_pairs_from_hits(
    hits: _SegmentHits, rows: np.ndarray, n_indexed: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair ``rows`` with indexed lines that have enough hits. Pairs with no hits cost nothing."""
    # The extra weight keeps every encoded pair in a batch below 2**32.
    weights = hits.totals[rows] + (_HITS_PER_BATCH * n_indexed >> 32) + 1
    for batch in bounded_slices(weights, _HITS_PER_BATCH):
        probe_rows = rows[batch]
        segment_idx = concat_ranges(
            hits.bounds[probe_rows],
            hits.bounds[probe_rows + 1] - hits.bounds[probe_rows],
        )
        pair_keys = np.repeat(
            np.arange(len(probe_rows), dtype=np.uint32) * n_indexed,
            hits.totals[probe_rows],
        )
        pair_keys += hits.holders.take(
            concat_ranges(hits.starts[segment_idx], hits.sizes[segment_idx])
        )
        pair_keys.sort()
        lag = hits.needed[probe_rows].min() - 1
        shifted_keys = pair_keys[lag:]
        frequent_keys, extra_hits = value_counts(
            shifted_keys[shifted_keys == pair_keys[: len(shifted_keys)]]
        )
        left, right = np.divmod(frequent_keys.astype(np.int64), n_indexed)
        has_enough_hits = lag + extra_hits >= hits.needed[probe_rows[left]]
        yield probe_rows[left[has_enough_hits]], right[has_enough_hits]


def _build_window_index(
    lines: Sequence[str], width: int, zone_shift: int
) -> np.ndarray:
    """Return the sorted, deduplicated index entries for all windows."""
    lengths = _lengths(lines)
    offsets = lengths_to_offsets(lengths)
    entries = np.empty(offsets[-1], np.int64)
    for batch in bounded_slices(lengths, _WINDOWS_PER_BATCH):
        keys = (
            _windows(lines[batch], width) << _ZONE_BITS
            | concat_ranges(0, lengths[batch]) >> zone_shift
        )
        line_idx = batch.start + sequence_indices(lengths[batch])
        entries[offsets[batch.start] : offsets[batch.stop]] = (
            keys << _LINE_BITS | line_idx
        )
    entries.sort()
    is_first, n_unique = changes(entries), 0
    for start in range(0, len(entries), _WINDOWS_PER_BATCH):
        batch = slice(start, start + _WINDOWS_PER_BATCH)
        unique_entries = entries[batch][is_first[batch]]
        entries[n_unique : n_unique + len(unique_entries)] = unique_entries
        n_unique += len(unique_entries)
    return entries[:n_unique]


def _hash_segments(lines: Sequence[str], width: int) -> np.ndarray:
    """Hash every full-width segment of each line."""
    return _windows(
        [line[: len(line) // width * width] for line in lines], width, step=width
    )


def _windows(lines: Sequence[str], width: int, step: int = 1) -> np.ndarray:
    """Hash the low bytes of ``width`` characters at stride ``step`` over the concatenated lines."""
    encoded = "".join([*lines, " " * _WIDEST_SEGMENT]).encode("utf-32-le")
    low_bytes = np.frombuffer(encoded, "<u4").astype(np.uint8)
    words = np.ndarray(
        (len(low_bytes) - _WIDEST_SEGMENT) // step, "<u8", low_bytes, strides=(step,)
    )
    hashes = words * (np.uint64(GOLDEN_RATIO_64) << 8 * (_WIDEST_SEGMENT - width))
    hashes >>= 64 - _HASH_BITS
    return hashes.view(np.int64)


def _lengths(lines: Sequence[str]) -> np.ndarray:
    return np.fromiter(map(len, lines), np.int64)
