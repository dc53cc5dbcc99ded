"""Partition a corpus into small shards so that identical windows are always co-located.

An index over one shard only finds duplicates within that shard. Windows are therefore partitioned
by their *anchor*, the fixed-length substring with the minimum hash (Schleimer, Wilkerson and Aiken,
"Winnowing", SIGMOD 2003). Identical windows have identical anchors, which gives three cases:

- A unique anchor proves that its windows are unique. Their text is never sent to a shard.
- A shared anchor routes its windows to the *group* of one text block that contains it. Adjacent
  anchors usually pick the same block, so a duplicated passage is shuffled as a single row.
- A skewed (``crowded``) anchor would overload a group, so it is salted across several. Each group
  finds its own duplicates and forwards one occurrence of each distinct window, to be repartitioned
  by a longer anchor. Once anchors span whole windows, each pass shrinks a hot key about 100x.

Hashes are only used for partitioning. Duplicates are detected by indexing the text itself.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    floor,
    greatest,
    lag,
    lit,
    log2,
    pmod,
    struct,
    when,
    xxhash64,
)

from shoptally.llm.arrays import (
    changes,
    sequence_index_at,
    concat_ranges,
    window_hashes,
    sliding_min,
)
from shoptally.llm.documents import KEY_TYPE, Span, with_join_hint, keyed_texts
from shoptally.llm.tasks import Columns, map_batches, map_groups
from shoptally.llm.units import ByteBatch, WordBatch
from shoptally.operators.joins import salted_join
from shoptally.workspace import materialize

# Caps the text per anchor. A block has about two dozen anchors, so this also bounds the group size.
_WINDOWS_PER_ANCHOR = 256
_REACHES_PER_PLACE = 12
_REACH_DIVISOR = 16

_TEXT_KEY_COLUMNS = ["key", "start"]
_RUN_SCHEMA = (
    f"key {KEY_TYPE}, start int, first int, end int, anchor long, occurrences int"
)
_PASSAGE_SCHEMA = f"key {KEY_TYPE}, start int, text binary, group long, crowded boolean"
_SHARD_RESULT_SCHEMA = f"key {KEY_TYPE}, start int, end int, text binary"

# Takes distinct passages with their counts, and the window length. For each passage, returns two
# flags per window: whether it is duplicated in the shard, and whether this is its first occurrence.
ShardIndex = Callable[[Counter[bytes], int], Sequence[tuple[np.ndarray, np.ndarray]]]


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``length`` units, each with ``reach`` candidate anchor positions."""

    units: type[WordBatch] | type[ByteBatch]
    length: int
    reach: int

    @classmethod
    def of(cls, units: type[WordBatch] | type[ByteBatch], length: int) -> "Windows":
        if length < 1:
            raise ValueError("the minimum length must be at least 1")
        return cls(units, length, max(2 * length // 3, 1))

    def with_longer_anchors(self) -> "Windows":
        return replace(self, reach=max(self.reach // _REACH_DIVISOR, 1))


def find_shared_passages(docs: DataFrame, windows: Windows) -> DataFrame:
    """Return passages ``(key, start, text, group, crowded)`` that may contain a repeated window.

    Each window of a document appears in at most one passage. Documents have several cuts each, so
    the cuts are always joined to the texts with a shuffle join, regardless of input size.
    """
    texts = keyed_texts(docs).withColumn("start", lit(0))
    return _extract_passages(
        texts, _plan_cuts(texts, windows).hint("shuffle_hash"), windows
    )


def find_repeated_spans(
    passages: DataFrame, windows: Windows, index: ShardIndex, shard_bytes: int
) -> DataFrame:
    """Return the ``key`` and ``span`` of repeated windows in shared passages. Spans may overlap.

    A shard contains as many whole groups as fit in ``shard_bytes``, or a single oversized group.
    """
    span_dfs = []
    while True:
        find_repeats = partial(_find_shard_repeats, index, windows)
        results = materialize(
            map_groups(
                passages, "group", find_repeats, _SHARD_RESULT_SCHEMA, shard_bytes
            )
        )
        span_dfs.append(results.filter(col("end").isNotNull()))
        pending = results.filter(col("end").isNull()).select(*_TEXT_KEY_COLUMNS, "text")
        if pending.isEmpty():
            all_spans = reduce(DataFrame.unionByName, span_dfs)
            return all_spans.select("key", array("start", "end").alias("span"))
        windows = windows.with_longer_anchors()
        passages = _extract_passages(
            pending, with_join_hint(_plan_cuts(pending, windows)), windows
        )


def flags_to_spans(flags: np.ndarray, length: int) -> Iterator[Span]:
    """Convert each run of flagged windows to the span of units it covers."""
    boundaries = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return zip(boundaries[::2].tolist(), (boundaries[1::2] + length - 1).tolist())


def _plan_cuts(texts: DataFrame, windows: Windows) -> DataFrame:
    runs = materialize(
        map_batches(texts, partial(_find_anchor_runs, windows), _RUN_SCHEMA)
    )
    return materialize(
        _merge_overlapping_runs(_group_shared_runs(runs, windows), windows)
    )


def _extract_passages(texts: DataFrame, cuts: DataFrame, windows: Windows) -> DataFrame:
    return map_batches(
        texts.join(cuts, _TEXT_KEY_COLUMNS),
        partial(_slice_passages, windows),
        _PASSAGE_SCHEMA,
    )


def _group_shared_runs(runs: DataFrame, windows: Windows) -> DataFrame:
    """Keep the runs whose anchor occurs more than once and assign each a ``group``."""
    block_index = floor(col("first") / (windows.reach * _REACHES_PER_PLACE))
    runs = runs.withColumn("place", xxhash64(*_TEXT_KEY_COLUMNS, block_index))
    anchor_load = (
        F.sum(col("end") - col("first") + (windows.length - 1)) / windows.length
    )
    # Round the salt count up to a power of two so that adjacent anchors tend to get the same salt.
    salt_bits = greatest(ceil(log2(anchor_load / _WINDOWS_PER_ANCHOR)), lit(0))
    shared_anchors = materialize(
        runs.groupBy("anchor")
        .agg(
            F.sum("occurrences").alias("total"),
            F.min("place").alias("home"),
            F.pow(2, salt_bits).cast("long").alias("salts"),
        )
        .filter(col("total") > 1)
    )
    is_skewed = col("salts") > 1
    group = xxhash64("home", pmod("place", "salts"), is_skewed)
    # Shared anchors grow with the corpus, so a separate broadcast plan is not worthwhile.
    joined = salted_join(
        runs.drop("occurrences"), shared_anchors, ["anchor"], matches="total"
    )
    return joined.select(
        *_TEXT_KEY_COLUMNS,
        "first",
        "end",
        group.alias("group"),
        is_skewed.alias("crowded"),
    )


def _merge_overlapping_runs(runs: DataFrame, windows: Windows) -> DataFrame:
    """Merge consecutive runs that overlap and share a group, and collect the results per text."""
    window_spec = Window.partitionBy(*_TEXT_KEY_COLUMNS).orderBy("first")
    extends_previous = (lag("group").over(window_spec) == col("group")) & (
        col("first") < lag("end").over(window_spec) + windows.length
    )
    merged_run = struct(
        F.min("first").alias("first"),
        (F.max("end") + (windows.length - 1)).alias("end"),
        "group",
        F.max("crowded").alias("crowded"),
    )
    return (
        runs.withColumn("begins", when(extends_previous, 0).otherwise(1))
        .withColumn("number", F.sum("begins").over(window_spec))
        .groupBy(*_TEXT_KEY_COLUMNS, "number", "group")
        .agg(merged_run.alias("cut"))
        .groupBy(*_TEXT_KEY_COLUMNS)
        .agg(collect_list("cut").alias("cuts"))
    )


def _find_anchor_runs(windows: Windows, batch: pa.RecordBatch) -> Columns:
    """Find runs ``first .. end`` of window starts sharing an anchor, which may recur in the run."""
    units = windows.units(batch["text"].to_pylist())
    hashes = window_hashes(units.hashes(), windows.length - windows.reach + 1).view(
        np.int64
    )
    anchors = sliding_min(hashes, windows.reach)
    window_counts = np.maximum(units.counts - windows.length + 1, 0)
    text_offsets = units.offsets[:-1]

    block_size = windows.reach * _REACHES_PER_PLACE
    block_counts = -(-window_counts // block_size)
    is_boundary = np.append(changes(anchors), True)
    is_boundary[
        np.repeat(text_offsets, block_counts)
        + block_size * concat_ranges(0, block_counts)
    ] = True
    is_boundary[(text_offsets + window_counts)[window_counts > 0]] = True
    bounds = np.flatnonzero(is_boundary)
    text_idx = sequence_index_at(units.offsets, bounds[:-1])
    in_bounds = bounds[:-1] < (text_offsets + window_counts)[text_idx]
    first, end, text_idx = (
        bounds[:-1][in_bounds],
        bounds[1:][in_bounds],
        text_idx[in_bounds],
    )

    # If a run continues after its anchor slides out of the window, the anchor must occur again.
    exit_positions = np.flatnonzero(hashes[: len(anchors)] == anchors)
    is_repeated = np.searchsorted(exit_positions, first) < np.searchsorted(
        exit_positions, end - 1
    )
    return {
        **{name: batch[name].take(text_idx) for name in _TEXT_KEY_COLUMNS},
        "first": first - text_offsets[text_idx],
        "end": end - text_offsets[text_idx],
        "anchor": anchors[first],
        "occurrences": 1 + is_repeated,
    }


def _slice_passages(windows: Windows, batch: pa.RecordBatch) -> Columns:
    texts = batch["text"].to_pylist()
    units = windows.units(texts)
    cuts = batch["cuts"].flatten()
    rows = np.repeat(np.arange(len(batch)), batch["cuts"].value_lengths().to_numpy())
    first = cuts.field("first").to_numpy()
    end = cuts.field("end").to_numpy()
    byte_ranges = map(units.byte_range, rows, first, end)
    return {
        "key": batch["key"].take(rows),
        "start": batch["start"].to_numpy()[rows] + first,
        "text": [texts[row][low:high] for row, (low, high) in zip(rows, byte_ranges)],
        "group": cuts.field("group"),
        "crowded": cuts.field("crowded"),
    }


def _find_shard_repeats(
    index: ShardIndex, windows: Windows, shard: pa.RecordBatch
) -> Columns:
    """Return repeated spans (``end`` is set) and passages for the next pass (``text`` is set)."""
    texts, starts, skew_flags = (
        shard[name].to_pylist() for name in ("text", "start", "crowded")
    )
    text_counts = Counter(texts)
    repeated_spans, first_occurrences = {}, {}
    for text, (is_repeated, is_first) in zip(
        text_counts, index(text_counts, windows.length)
    ):
        repeated_spans[text] = list(flags_to_spans(is_repeated, windows.length))
        first_occurrences[text] = is_first

    results = []
    for row, (text, start, is_skewed) in enumerate(zip(texts, starts, skew_flags)):
        results += [
            (row, start + low, start + high, None) for low, high in repeated_spans[text]
        ]
        if is_skewed and text in first_occurrences:
            units = windows.units([text])
            for low, high in flags_to_spans(
                first_occurrences.pop(text), windows.length
            ):
                passage = text[slice(*units.byte_range(0, low, high))]
                results.append((row, start + low, None, passage))
    rows, span_starts, span_ends, passages = (
        zip(*results) if results else ((), (), (), ())
    )
    keys = shard["key"].take(np.array(rows, np.int64))
    return {"key": keys, "start": span_starts, "end": span_ends, "text": passages}
