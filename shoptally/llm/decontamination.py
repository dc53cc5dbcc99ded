"""Benchmark decontamination using suffix arrays of the training text.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every
suffix of every benchmark item is binary-searched in it, one word at a time, until no match remains.
The corpus is searched within its existing partitions; only the matches are shuffled.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_set

from shoptally.llm.arrays import bounded_slices, sequence_index_at, concat_ranges
from shoptally.llm.documents import (
    KEY_TYPE,
    join_annotations,
    keyed_texts,
    merge_spans,
    utf8,
    with_results,
)
from shoptally.llm.suffixes import suffix_array
from shoptally.llm.tasks import Columns, apply_kernel, map_batches
from shoptally.llm.units import WordBatch, build_translation_table
from shoptally.workspace import materialize

MIN_WORDS = 10
SHARD_BYTES = 3 * 1024 * 1024
BLOCK_BYTES = 8 * 1024 * 1024

_WORD_TABLE = build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum()), lower_case=True
)
_MATCH_SCHEMA = (
    f"key {KEY_TYPE}, item_id string, item_start long, doc_start long, length long"
)

# Benchmark word IDs start at 1. These two sentinels never match anything.
_NOT_IN_BENCHMARK = 0
_END_OF_ITEM = -1


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find all maximal exact matches between documents and benchmark ``(item_id, text)`` rows.

    A match has at least ``min_words`` words or covers an entire shorter item, and cannot be
    extended in either direction. Each row has the document ``key`` (including ``key.doc_id``), the
    ``item_id`` as a string, zero-based word offsets ``item_start`` and ``doc_start``, and the
    ``length`` in words.

    The benchmark is broadcast in blocks of up to ``block_bytes`` plus one item, with one corpus
    scan per block. Items without words never match. Duplicate rows produce duplicate matches.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    match_dfs = []
    for items in _iter_benchmark_blocks(benchmark, block_bytes):
        broadcast = docs.sparkSession.sparkContext.broadcast(
            _Block.of(items, min_words)
        )
        matches_df = map_batches(
            keyed_texts(docs),
            partial(_find_shard_matches, broadcast),
            _MATCH_SCHEMA,
            SHARD_BYTES,
        )
        match_dfs.append(materialize(matches_df))
        broadcast.destroy()
    return reduce(DataFrame.unionByName, match_dfs)


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (matched word count), sorted ``item_ids`` and ``contaminated``.

    Null or empty text has no words and is not contaminated. Duplicate documents are each marked.
    ``item_ids`` is deduplicated; an item with a null ID counts as a match but is not listed.
    A text over the shard size gets its own shard, an empty benchmark flags nothing, and other
    columns pass through unless a result column has the same name.
    """
    span = array("doc_start", col("doc_start") + col("length"))
    annotations_df = materialize(
        find_matches(docs, benchmark, min_words)
        .groupBy("key")
        .agg(collect_set(span).alias("spans"), collect_set("item_id").alias("item_ids"))
    )
    results = apply_kernel(
        _summarise_matches,
        [utf8(docs["text"]), annotations_df["spans"], annotations_df["item_ids"]],
        "n_words long, n_hit long, item_ids array<string>, contaminated boolean",
    )
    return with_results(docs, results, join_annotations(docs, annotations_df))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return the rows with no benchmark match, unchanged. Null and empty texts are kept."""
    matched_keys_df = materialize(
        find_matches(docs, benchmark, min_words).select("key").distinct()
    )
    return join_annotations(docs, matched_keys_df, "left_anti")


@dataclass(frozen=True)
class _Block:
    """Benchmark items encoded as a flat array of word IDs, with a terminator after each item."""

    item_ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    offsets: np.ndarray
    needed: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[str, bytes]], min_words: int) -> "_Block":
        words = WordBatch([text for _, text in items], _WORD_TABLE)
        encoded = words.to_arrow().dictionary_encode()
        symbols, offsets = _insert_terminators(
            encoded.indices.to_numpy() + 1, words, _END_OF_ITEM
        )
        min_match_lengths = np.repeat(
            np.minimum(words.counts, min_words), words.counts + 1
        )
        item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        return cls(item_ids, encoded.dictionary, symbols, offsets, min_match_lengths)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    items_df = benchmark.select(col("item_id").cast("string"), utf8(col("text")))
    block, size = [], 0
    for item_id, text in items_df.hint("rebalance").toLocalIterator(
        prefetchPartitions=True
    ):
        if size >= block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += len(text) + len(item_id or "") + 1
    yield block


def _insert_terminators(
    symbols: np.ndarray, words: WordBatch, terminator: int
) -> tuple[np.ndarray, np.ndarray]:
    offsets = words.offsets + np.arange(len(words.offsets))
    return np.insert(symbols, words.offsets[1:], terminator), offsets


def _find_shard_matches(broadcast: Broadcast, shard: pa.RecordBatch) -> Columns:
    block: _Block = broadcast.value
    words = WordBatch(shard["text"].to_pylist(), _WORD_TABLE)
    word_ids = (
        pc.index_in(words.to_arrow(), block.vocabulary).fill_null(-1).to_numpy() + 1
    )
    corpus, offsets = _insert_terminators(word_ids, words, _NOT_IN_BENCHMARK)
    block_starts, corpus_starts, lengths = _find_longest_matches(corpus, block)
    item_indices = sequence_index_at(block.offsets, block_starts)
    doc_indices = sequence_index_at(offsets, corpus_starts)
    return {
        "key": shard["key"].take(doc_indices),
        "item_id": block.item_ids.take(item_indices),
        "item_start": block_starts - block.offsets[item_indices],
        "doc_start": corpus_starts - offsets[doc_indices],
        "length": lengths,
    }


def _find_longest_matches(corpus: np.ndarray, block: _Block) -> np.ndarray:
    """Return a ``(3, n)`` array with each match's block offset, corpus offset and length.

    ``[low, high)`` is each benchmark suffix's interval in the suffix array, narrowed by every word.
    A match opens at the minimum match length and closes when its rank falls outside the interval.
    """
    order = suffix_array(corpus, depth=int(np.diff(block.offsets).max(initial=1)))
    active = np.flatnonzero(block.symbols != _END_OF_ITEM)
    low = np.zeros(len(block.symbols), np.int64)
    high = np.full(len(block.symbols), len(order))
    open_matches = np.empty((2, 0), np.int64)
    closed_matches = [np.empty((3, 0), np.int64)]
    depth = 0
    while len(active):
        word_ids = block.symbols[active + depth]
        low[active] = _batch_lower_bound(
            word_ids, corpus[depth:], order, low[active], high[active]
        )
        high[active] = _batch_lower_bound(
            word_ids + 1, corpus[depth:], order, low[active], high[active]
        )
        active = active[low[active] < high[active]]

        suffixes, ranks = open_matches
        ended = (ranks < low[suffixes]) | (ranks >= high[suffixes])
        closed_matches.append(
            np.stack(
                [suffixes[ended], order[ranks[ended]], np.full(ended.sum(), depth)]
            )
        )
        depth += 1

        next_open_matches = [open_matches[:, ~ended]]
        candidates = active[block.needed[active] == depth]
        widths = high[candidates] - low[candidates]
        for batch in bounded_slices(widths, len(order)):
            suffixes = np.repeat(candidates[batch], widths[batch])
            ranks = concat_ranges(low[candidates[batch]], widths[batch])
            is_left_maximal = corpus[order[ranks] - 1] != block.symbols[suffixes - 1]
            next_open_matches.append(
                np.stack([suffixes[is_left_maximal], ranks[is_left_maximal]])
            )
        open_matches = np.hstack(next_open_matches)
    return np.hstack(closed_matches)


def _batch_lower_bound(
    targets: np.ndarray,
    symbols: np.ndarray,
    order: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Run a vectorized binary search for the first rank whose symbol is at least each target."""
    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) // 2
        below_target = symbols[order[mid]] < targets[active]
        low[active[below_target]] = mid[below_target] + 1
        high[active[~below_target]] = mid[~below_target]
        active = active[low[active] < high[active]]
    return low


def _summarise_matches(texts: list[bytes], spans: list, item_ids: list) -> Columns:
    hit_counts = [
        sum(end - start for start, end in merge_spans(doc_spans or ()))
        for doc_spans in spans
    ]
    return {
        "n_words": WordBatch(texts, _WORD_TABLE).counts,
        "n_hit": hit_counts,
        "item_ids": [sorted(ids or ()) for ids in item_ids],
        "contaminated": [count > 0 for count in hit_counts],
    }
