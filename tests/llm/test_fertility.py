from collections import Counter
from math import log2

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptally.llm.fertility import evaluate_fertility
from shoptally.llm.text_measures import TextMetricsCalculator
from shoptally.llm.vocabularies import load_vocabularies
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FRAGMENTS = ["a ", "a a a ", "é#\n", "\n", "\xa0", "\v"]
CYRILLIC_SYLLABLES = [
    consonant + vowel for consonant in "бдклмнпрст" for vowel in "аеиоу"
]


@pytest.fixture(scope="module")
def vocabularies():
    return load_vocabularies()


def plain_counts(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(deadline=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)), min_size=1))
def test_counts_match_reference_implementation(vocabularies, fragment_lists):
    texts = list(map("".join, fragment_lists))
    metrics = TextMetricsCalculator(vocabularies).measure(
        [text.encode() for text in texts]
    )
    assert list(zip(*(metrics[name] for name in COUNT_COLUMNS))) == list(
        map(plain_counts, texts)
    )


def test_token_statistics_match_full_text_tokenisation(vocabularies):
    texts = [
        "The quick brown fox, the lazy dog.",
        "ᚠᛇᚻ ᛒᛦᚦ runes",
        generate_text(300, 1),
    ]
    for vocabulary in vocabularies:
        metrics = TextMetricsCalculator([vocabulary]).measure(
            [text.encode() for text in texts]
        )
        for index, tokens in enumerate(vocabulary.encode(texts)):
            probabilities = [count / len(tokens) for count in Counter(tokens).values()]
            expected = {
                "chars_per_token": len(texts[index].replace(" ", "")) / len(tokens),
                "fallback_share": vocabulary.is_fallback[tokens].mean(),
                "token_entropy": -sum(p * log2(p) for p in probabilities),
            }
            assert {name: metrics[name][index] for name in expected} == pytest.approx(
                expected
            )
        assert metrics["fallback_share"][1] > 0.5
        assert metrics["script"] == ["latin", "runic", "latin"]


def test_thresholds_are_per_language_with_script_fallback(spark, vocabularies):
    latin_rows = [(i, generate_text(200, i), "aa") for i in range(30)]
    cyrillic_rows = [
        (100 + i, generate_text(200, i, CYRILLIC_SYLLABLES), "bb") for i in range(30)
    ]
    # Synthetic, deliberately corrupted texts.
    repetitive = " ".join(
        f"{word} ba ba ba ba" for word in generate_text(40, "dull").split()
    )
    garbled = (
        generate_text(170, "garbled")
        + " ᚠᛇ" * 5
        + " "
        + " ".join(chr(0x1200 + n) for n in range(25))
    )
    letter_spaced = " ".join(generate_text(45, "spaced"))
    test_rows = [
        (200, repetitive, "aa"),
        (201, garbled, "aa"),
        (202, letter_spaced, "aa"),
        (203, repetitive, None),
        (204, generate_text(200, "unlabelled", CYRILLIC_SYLLABLES), None),
        (205, generate_text(200, "rare language"), "cc"),
    ]
    docs = table(
        spark,
        latin_rows + cyrillic_rows + test_rows,
        "doc_id long, text string, lang string",
    )
    rejected_df = evaluate_fertility(docs, vocabularies).filter("NOT kept")
    reasons = dict(collect_rows(rejected_df, "doc_id", "out_of_band"))
    assert reasons.keys() == {200, 201, 202, 203}
    assert "token_entropy" in reasons[200] and "token_entropy" in reasons[203]
    assert "fallback_share" in reasons[201] and "chars_per_token" in reasons[202]


def test_handles_edge_case_rows_and_column_name_collisions(
    spark, nothing_fits, vocabularies
):
    rows = make_edge_case_rows(generate_text(60, "twice"))
    docs = with_clashing_columns(
        create_documents_df(spark, rows), "kept", "script", "n_words"
    )
    assert_same_rows(
        evaluate_fertility(docs, vocabularies).select(
            "doc_id", *COUNT_COLUMNS, "base_failed", "kept"
        ),
        [
            (
                doc_id,
                *(counts := plain_counts(text or "")),
                counts[0] < 20,
                counts[0] >= 20,
            )
            for doc_id, text in rows
        ],
    )


def test_handles_empty_input(spark, vocabularies):
    assert (
        evaluate_fertility(create_documents_df(spark, []), vocabularies).collect() == []
    )
