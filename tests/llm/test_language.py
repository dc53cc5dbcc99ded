from collections import Counter
from itertools import groupby

import pytest

from shoptally.llm.language import identify_language, learn_profiles
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ne", "tu"],
    "bb": ["sch", "Ün", "er", "ka", "tz"],
    "cc": ["да", "но", "ми", "世"],
}
ROWS = [
    (doc_id, generate_text(3 + doc_id, doc_id, SYLLABLES[lang]) + ", 12.", lang)
    for doc_id, lang in enumerate(list(SYLLABLES) * 12)
]


def create_labelled_df(spark, rows):
    return table(spark, rows, "doc_id long, text string, lang string")


def build_ngram_profile(text, size):
    words = [
        f" {''.join(run)} "
        for is_alpha, run in groupby(text.lower(), str.isalpha)
        if is_alpha
    ]
    counts = Counter(
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del counts[" "]
    ranked = sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def test_predictions_match_reference_out_of_place_distance(spark):
    rows = [
        *ROWS,
        *((*row, None) for row in make_edge_case_rows("Kalo mine")),
        (910, "12 + 3 ́", "dd"),
    ]
    docs = with_clashing_columns(create_labelled_df(spark, rows), "score", "gram")
    language_profiles = {
        lang: build_ngram_profile(
            " ".join(text for _, text, label in ROWS if label == lang), 50
        )
        for lang in SYLLABLES
    }

    def predict_language(text):
        doc_profile = build_ngram_profile(text or "", 30)
        distance, lang = min(
            (
                sum(
                    abs(ranks[ngram] - doc_rank) if ngram in ranks else 50
                    for ngram, doc_rank in doc_profile.items()
                ),
                lang,
            )
            for lang, ranks in language_profiles.items()
        )
        return (
            (lang, 1 - distance / (50 * len(doc_profile)))
            if doc_profile
            else ("und", 0.0)
        )

    result_df = identify_language(
        docs, learn_profiles(docs, size=50), document_ranks=30
    )
    assert_same_rows(
        result_df.select("doc_id", "lang_pred", "score", "gram"),
        [(doc_id, *predict_language(text), "mine") for doc_id, text, _ in rows],
    )
    assert all(predict_language(text)[0] == lang for _, text, lang in ROWS)


def test_breaks_ties_alphabetically_and_enforces_max_languages(spark):
    docs = create_labelled_df(spark, [(1, "same", "zz"), (2, "same", "aa")])
    result_df = identify_language(docs, learn_profiles(docs))
    assert collect_rows(result_df, "lang_pred", "score") == [("aa", 1.0)] * 2
    with pytest.raises(ValueError, match="more than 1 languages"):
        learn_profiles(docs, max_languages=1)


def test_handles_empty_input_and_empty_profiles(spark):
    empty_df = create_labelled_df(spark, [])
    profiles = learn_profiles(empty_df)
    assert identify_language(empty_df, profiles).collect() == []
    result_df = identify_language(create_labelled_df(spark, ROWS[:1]), profiles)
    assert collect_rows(result_df, "lang_pred", "score") == [("und", 0.0)]
