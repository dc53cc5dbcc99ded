"""Test byte- and word-level substring deduplication against brute-force window counting."""

import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoptally.llm.automaton import SuffixAutomaton
from shoptally.llm.passages import Windows, find_shared_passages
from shoptally.llm.substring_dedup import remove_repeated_words
from shoptally.llm.suffix_dedup import compute_lcp_array, remove_repeated_bytes
from shoptally.llm.suffixes import suffix_array
from shoptally.llm.units import ByteBatch
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    perturb_text,
    with_clashing_columns,
)


def brute_force_remove_repeats(rows, split_units, length):
    """Yield (doc_id, size, removed spans, remaining units) for each row."""
    texts = [split_units((text or "").encode()) for _, text in rows]
    window_starts = [range(len(units) - length + 1) for units in texts]
    counts = Counter(
        units[s : s + length]
        for units, offsets in zip(texts, window_starts)
        for s in offsets
    )
    for (doc_id, _), units, offsets in zip(rows, texts, window_starts):
        removal_mask = [False] * len(units)
        for start in offsets:
            if counts[units[start : start + length]] > 1:
                removal_mask[start : start + length] = [True] * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(units)), removal_mask.__getitem__)
            if is_removed
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, len(units), spans, [
            unit for unit, is_removed in zip(units, removal_mask) if not is_removed
        ]


def check_bytes(docs, rows, length):
    result_df = remove_repeated_bytes(docs, length)
    actual = collect_rows(result_df, "doc_id", "n_bytes", "removed_spans", "kept_bytes")
    expected = brute_force_remove_repeats(rows, bytes, length)
    assert_same_rows(
        [(*row, list(kept_bytes)) for *row, kept_bytes in actual], expected
    )
    return result_df


def check_words(docs, rows, length, **options):
    result_df = remove_repeated_words(docs, length, **options)
    actual = collect_rows(result_df, "doc_id", "n_words", "removed_spans", "kept_text")
    expected = brute_force_remove_repeats(
        rows, lambda text: tuple(text.split()), length
    )
    assert_same_rows(
        [(*row, kept_text.encode().split()) for *row, kept_text in actual], expected
    )
    return result_df


def make_overlapping_documents(seed):
    """Build documents that share substrings with lengths around the deduplication thresholds."""
    rng = random.Random(seed)
    texts = [generate_text(300, seed), "ab " * 200, "ab " * 7]
    for i in range(60):
        source = rng.choice(texts)
        start = rng.randrange(len(source))
        substring = source[start : start + rng.choice([20, 39, 40, 41, 60, 500])]
        texts.append(
            generate_text(20, (i, "a")) + substring + "\n" + generate_text(20, (i, "b"))
        )
    return list(enumerate(texts))


def make_skewed_documents():
    """Build documents sharing a passage too frequent for one group, with context shared by at most two."""
    passage = generate_text(12, "everywhere")
    return [
        (
            doc_id,
            f"{generate_text(9, doc_id % 1490)} {passage} {generate_text(9, -doc_id)}",
        )
        for doc_id in range(1, 1500)
    ]


@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 70))
def test_lcp_array_from_bwt_matches_brute_force(symbols, limit):
    text = np.array([*symbols, 0])
    suffix_starts = suffix_array(text, limit)
    suffixes = [text[start : start + limit].tolist() for start in suffix_starts]
    assert suffixes == sorted(suffixes)
    expected = [0, *(len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:]))]
    assert compute_lcp_array(text[suffix_starts - 1], limit).tolist() == expected


@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=15))
def test_matching_statistics_return_longest_repeat_ending_at_each_word(
    passages, query_text
):
    def count_occurrences(substring):
        return sum(
            text.startswith(substring, offset)
            for text in passages
            for offset in range(len(text))
        )

    automaton = SuffixAutomaton(
        Counter(" ".join(text).encode() for text in passages)
    ).repeats()
    expected = [
        sum(count_occurrences(query_text[start:end]) > 1 for start in range(end))
        for end in range(1, len(query_text) + 1)
    ]
    assert (
        automaton.matching_statistics(map(str.encode, query_text)).tolist() == expected
    )


def test_byte_dedup_matches_brute_force(spark):
    check_bytes(
        create_documents_df(spark, make_overlapping_documents(1)),
        make_overlapping_documents(1),
        40,
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 3000, 10**7])
def test_word_dedup_is_independent_of_broadcast_limit(spark, broadcast_bytes):
    check_words(
        create_documents_df(spark, make_overlapping_documents(2)),
        make_overlapping_documents(2),
        6,
        broadcast_bytes=broadcast_bytes,
    )


@pytest.mark.parametrize(("check", "length"), [(check_bytes, 60), (check_words, 9)])
def test_finds_repeats_across_shards_of_skewed_group(spark, monkeypatch, check, length):
    monkeypatch.setattr("shoptally.llm.suffix_dedup.SHARD_BYTES", 20_000)
    monkeypatch.setattr("shoptally.llm.substring_dedup.SHARD_BYTES", 20_000)
    check(
        create_documents_df(spark, make_skewed_documents()),
        make_skewed_documents(),
        length,
    )


def test_shared_passages_exclude_unique_text_and_spread_near_duplicates_across_groups(
    spark,
):
    original = generate_text(200, "original")
    rows = [(doc_id, perturb_text(original, 1, doc_id)) for doc_id in range(3000)]
    docs = create_documents_df(spark, [*rows, (-1, generate_text(500, "unique"))])
    groups = find_shared_passages(docs, Windows.of(ByteBatch, 400)).groupBy("group")
    _, group_sizes, min_doc_ids = zip(
        *collect_rows(groups.agg(F.sum(F.length("text")), F.min("key.doc_id")))
    )
    assert max(group_sizes) < sum(group_sizes) / 10 and min(min_doc_ids) == 0


@pytest.mark.parametrize(("check", "length"), [(check_bytes, 400), (check_words, 35)])
def test_handles_edge_case_rows_and_column_name_collisions(
    spark, nothing_fits, check, length
):
    rows = [
        *make_edge_case_rows(generate_text(90, "twice")),
        (909, generate_text(30_000, "very long")[-700:]),
    ]
    result_df = check(
        with_clashing_columns(create_documents_df(spark, rows), "removed_spans"),
        rows,
        length,
    )
    assert result_df.columns.count("removed_spans") == 1
    assert set(collect_rows(result_df, "key", "spans", "`a.b`")) == {("mine",) * 3}


def test_split_multibyte_character_keeps_raw_bytes_and_decodes_with_replacement(spark):
    result_df = remove_repeated_bytes(
        create_documents_df(spark, [(1, "abcdé"), (2, "abcdè")]), 4
    )
    assert_same_rows(
        result_df.select("kept_bytes", "kept_text"), [(b"\xa9", "�"), (b"\xa8", "�")]
    )


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_handles_empty_input(spark, remove):
    assert remove(create_documents_df(spark, [])).collect() == []
