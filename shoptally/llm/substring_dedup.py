"""Deduplicate long word sequences using suffix automata built over reference shards.

The corpus is its own reference: ``passages`` partitions candidate duplicates so that identical
sequences land in the same shard. Executors build one automaton per shard and scan text against it
to compute matching statistics. Maximal spans above the threshold are removed.

Automata for the most widely shared passages are broadcast, up to a size limit, and whole documents
are scanned against them without a shuffle. Broadcasting every automaton would route the corpus
through the driver, so the remaining passages are shuffled to the executors that build their
automata. The limit affects only where the work runs, not the result.
"""

import pickle
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    desc,
    floor,
    octet_length,
)

from shoptally.llm.automaton import RepeatAutomaton, SuffixAutomaton
from shoptally.llm.documents import (
    SPANS_TYPE,
    join_annotations,
    merge_spans,
    utf8,
    with_results,
    without_spans,
)
from shoptally.llm.passages import (
    Windows,
    flags_to_spans,
    find_repeated_spans,
    find_shared_passages,
)
from shoptally.llm.tasks import Columns, apply_kernel, map_groups
from shoptally.llm.units import WordBatch
from shoptally.workspace import materialize

MIN_WORDS = 35
SHARD_BYTES = 64 * 1024
BROADCAST_BYTES = 4 * 1024 * 1024

_BROADCAST_GROUPS = 10_000


def remove_repeated_words(
    docs: DataFrame, min_words: int = MIN_WORDS, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that occurs at two or more positions.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including
    those within one document, and duplicates are detected on the original input. Adds ``n_words``,
    the maximal ``removed_spans`` as word offsets, and ``kept_text`` with whitespace preserved.
    ``broadcast_bytes`` limits the size of the reference text whose automata are broadcast; an
    automaton has at most two states and three transitions per word.

    Null text has no words and yields ``''``; text with fewer than ``min_words`` words is unchanged.
    Duplicate rows count as repeats, so the words are removed from both. Texts are searched in full
    regardless of length, empty input gives empty output, and other columns pass through unless a
    result column has the same name.
    """
    windows = Windows.of(WordBatch, min_words)
    passages = materialize(find_shared_passages(docs, windows))
    shard_assignments = materialize(_assign_broadcast_shards(passages, broadcast_bytes))
    passages = passages.join(broadcast(shard_assignments), "group", "left")
    broadcast_passages = passages.filter(col("shard").isNotNull())
    automata = _broadcast_automata(broadcast_passages)

    remaining_passages = passages.filter(col("shard").isNull())
    spans = find_repeated_spans(
        remaining_passages, windows, _scan_passages, SHARD_BYTES
    )
    annotations = materialize(
        spans.unionByName(
            broadcast_passages.select("key", "shard"), allowMissingColumns=True
        )
        .groupBy("key")
        .agg(collect_set("span").alias("spans"), collect_set("shard").alias("shards"))
    )
    results = apply_kernel(
        partial(_deduplicate_batch, automata, min_words),
        [utf8(docs["text"]), annotations["shards"], annotations["spans"]],
        f"n_words long, removed_spans {SPANS_TYPE}, kept_text binary",
    )
    deduplicated = with_results(docs, results, join_annotations(docs, annotations))
    return deduplicated.withColumn("kept_text", col("kept_text").cast("string"))


def _assign_broadcast_shards(passages: DataFrame, broadcast_bytes: int) -> DataFrame:
    """Assign a ``shard`` to the groups with the most passages, up to ``broadcast_bytes``."""
    by_count_desc = (desc("passages"), "group")
    return (
        passages.filter(~col("crowded"))
        .groupBy("group")
        .agg(count("*").alias("passages"), F.sum(octet_length("text")).alias("bytes"))
        .orderBy(*by_count_desc)
        .limit(_BROADCAST_GROUPS)
        .withColumn("filled", F.sum("bytes").over(Window.orderBy(*by_count_desc)))
        .filter(col("filled") <= broadcast_bytes)
        .select("group", floor(col("filled") / SHARD_BYTES).alias("shard"))
    )


def _broadcast_automata(passages: DataFrame) -> Broadcast:
    shards = passages.select("shard", "text")
    automata_df = map_groups(
        shards, "shard", _build_automaton, "shard long, automaton binary", batch_bytes=0
    )
    automata = {
        shard: pickle.loads(automaton) for shard, automaton in automata_df.collect()
    }
    return passages.sparkSession.sparkContext.broadcast(automata)


def _build_automaton(shard: pa.RecordBatch) -> Columns:
    automaton = SuffixAutomaton(Counter(shard["text"].to_pylist())).repeats()
    return {"shard": shard["shard"][:1], "automaton": [pickle.dumps(automaton)]}


def _flag_repeated_windows(
    automaton: RepeatAutomaton, text: bytes, length: int
) -> np.ndarray:
    return automaton.matching_statistics(text.split())[length - 1 :] >= length


def _scan_passages(
    copies: Counter[bytes], length: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    reference = SuffixAutomaton(copies)
    automaton = reference.repeats()
    return [
        (
            _flag_repeated_windows(automaton, passage, length),
            prior_match_lengths[length - 1 :] < length,
        )
        for passage, prior_match_lengths in zip(copies, reference.seen_before)
    ]


def _deduplicate_batch(
    automata: Broadcast, length: int, texts: list[bytes], shards: list, spans: list
) -> Columns:
    words = WordBatch(texts)
    removed_spans, kept_texts = [], []
    for row, text in enumerate(texts):
        row_spans = spans[row] or []
        for shard in shards[row] or ():
            row_spans += flags_to_spans(
                _flag_repeated_windows(automata.value[shard], text, length), length
            )
        removed_spans.append(merge_spans(row_spans))
        kept_texts.append(
            without_spans(
                text, [words.byte_range(row, *span) for span in removed_spans[-1]]
            )
        )
    return {
        "n_words": words.counts,
        "removed_spans": removed_spans,
        "kept_text": kept_texts,
    }
