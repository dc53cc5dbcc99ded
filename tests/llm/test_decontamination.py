import random
import re

import pytest

from shoptally.llm.decontamination import (
    decontaminate,
    find_matches,
    mark_contamination,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)


def create_benchmark_df(spark, rows):
    return table(spark, rows, "item_id long, text string")


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_matches(docs, items, min_words):
    for doc_id, doc in ((row_id, tokenize(text)) for row_id, text in docs):
        for item_id, item in ((row_id, tokenize(text)) for row_id, text in items):
            for d, i in ((d, i) for d in range(len(doc)) for i in range(len(item))):
                length = 0
                while (
                    doc[d + length : d + length + 1]
                    == item[i + length : i + length + 1]
                    != []
                ):
                    length += 1
                is_maximal = not (d and i and doc[d - 1] == item[i - 1])
                if is_maximal and length >= min(min_words, len(item)):
                    yield doc_id, str(item_id), i, d, length


@pytest.mark.parametrize("block_bytes", [10**6, 100])
def test_matches_and_offsets_equal_brute_force(spark, block_bytes):
    rng = random.Random(1)

    def generate_rows(count, max_words):
        lengths = [rng.randrange(max_words) for _ in range(count)]
        return list(
            enumerate(" ".join(rng.choices("aabAc", k=length)) for length in lengths)
        )

    docs = [*generate_rows(30, 80), (99, "a " * 50)]
    items = [*generate_rows(14, 20), (99, "a " * 12)]
    matches_df = find_matches(
        create_documents_df(spark, docs),
        create_benchmark_df(spark, items),
        5,
        block_bytes,
    )
    assert_same_rows(
        matches_df.select("key.doc_id", "item_id", "item_start", "doc_start", "length"),
        brute_force_matches(docs, items, 5),
    )


def test_matches_ignore_case_and_punctuation_and_count_each_word_once(spark):
    words = generate_text(14, "item").split()
    items = [(9, " ".join(words[:12])), (10, " ".join(words[2:])), (11, "Été 7")]
    docs = [
        (1, "Before: " + ", ".join(words).upper() + "! After"),
        (2, " ".join(words[:9])),
        (3, " ".join(words[9:])),
        (4, "Été-7 and été 7"),
    ]
    marked_df = mark_contamination(
        create_documents_df(spark, docs), create_benchmark_df(spark, items)
    )
    assert_same_rows(
        marked_df.drop("text"),
        [
            (1, 16, 14, ["10", "9"], True),
            (2, 9, 0, [], False),
            (3, 5, 0, [], False),
            (4, 5, 2, ["11"], True),
        ],
    )


def test_marks_edge_case_rows_and_removes_only_contaminated_rows(spark, nothing_fits):
    leaked_text = generate_text(12, "leak")
    rows = [
        *make_edge_case_rows(leaked_text),
        (909, generate_text(30_000, "long") + " " + leaked_text),
    ]
    items = [
        (1, leaked_text),
        (1, leaked_text),
        (2, None),
        (3, "..."),
        (None, generate_text(10, "first under one id")),
    ]
    docs_df = with_clashing_columns(
        create_documents_df(spark, rows), "n_hit", "item_ids"
    )
    benchmark_df = with_clashing_columns(create_benchmark_df(spark, items))

    marked_rows = collect_rows(
        mark_contamination(docs_df, benchmark_df), "doc_id", "n_hit", "item_ids", "key"
    )
    assert len(marked_rows) == len(rows)
    expected_hits = [
        (904, 12, ["1"]),
        (904, 12, ["1"]),
        (905, 10, []),
        (909, 12, ["1"]),
    ]
    assert_same_rows(
        [row for row in marked_rows if row[1]],
        [(*row, "mine") for row in expected_hits],
    )

    clean_df = decontaminate(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), [*rows[:3], *rows[6:-1]])


def test_handles_empty_inputs(spark):
    rows = [(1, generate_text(20, 1))]
    assert (
        mark_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    assert (
        collect_rows(
            decontaminate(
                create_documents_df(spark, rows), create_benchmark_df(spark, [])
            )
        )
        == rows
    )
