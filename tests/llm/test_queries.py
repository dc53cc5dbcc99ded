"""Validate queries on the sample tables against SQL, reference implementations or held-out labels."""

import html
import re
from hashlib import sha256
from pathlib import Path
from statistics import mean
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest

from shoptally.llm import queries
from tests.compare import assert_same_rows, collect_records, collect_rows
from tests.llm.test_repeats import brute_force_remove_repeats


def column(data_dir, table_name, column_name):
    """Read a Parquet column into a dict keyed by the table's first (ID) column."""
    arrow_table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return dict(zip(arrow_table[0].to_pylist(), arrow_table[column_name].to_pylist()))


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.substring_dedup,
        queries.minhash_near_dedup,
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{table_name}.parquet").to_view(table_name)
        expected = conn.sql(queries.read_expected_sql(query.__name__))
        result_df = query(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


def test_suffix_array_dedup_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    rows = list(column(data_dir, "documents", "text").items())
    assert_same_rows(
        queries.suffix_array_dedup(spark, data_dir),
        [
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                sha256(bytes(kept_bytes)).hexdigest(),
            )
            for doc_id, size, spans, kept_bytes in brute_force_remove_repeats(
                rows, bytes, 400
            )
        ],
    )


def test_quality_classifier_recall_on_held_out_documents(spark, sample_dir):
    labels = column(sample_dir, "labels", "quality")
    scored_rows = collect_rows(queries.quality_classifier(spark, sample_dir))
    assert [row[0] for row in sorted(scored_rows)] == sorted(
        column(sample_dir, "documents", "text")
    )
    assert all(
        is_held_out == (crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, is_held_out, *_ in scored_rows
    )
    for label, min_recall in ((0, 0.8), (1, 0.98)):
        held_out_predictions = [
            row[3] for row in scored_rows if row[1] and labels.get(row[0]) == label
        ]
        assert (
            mean(predicted == label for predicted in held_out_predictions) >= min_recall
        )


def test_fertility_rules_keep_high_quality_and_reject_low_quality_documents(
    spark, sample_dir
):
    labels = column(sample_dir, "labels", "quality")
    records = collect_records(
        queries.fertility_rules(spark, sample_dir).filter("n_words >= 20")
    )
    true_positive_rate, false_positive_rate = (
        mean(row["kept"] for row in records if labels.get(row["doc_id"]) == label)
        for label in (1, 0)
    )
    assert true_positive_rate >= 0.9 and false_positive_rate <= 0.2


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir):
    languages = column(sample_dir, "documents", "lang")
    predictions = collect_rows(queries.language_id(spark, sample_dir))
    assert len(predictions) == len(languages)
    assert all(
        is_held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, is_held_out, *_ in predictions
    )
    assert (
        mean(
            lang == languages[doc_id]
            for doc_id, is_held_out, lang, _ in predictions
            if is_held_out
        )
        >= 0.97
    )


def test_html_extraction_returns_exact_article_text(spark, sample_dir):
    def extract_article_text(page):
        markup = page.partition("<article>")[2].partition("</article>")[0]
        return " ".join(html.unescape(re.sub(r"<[^>]*>", " ", markup)).split())

    expected_texts = {
        page_id: extract_article_text(page)
        for page_id, page in column(sample_dir, "pages", "html").items()
    }
    assert_same_rows(
        queries.html_extraction(spark, sample_dir).drop("url"),
        [(page_id, text, len(text)) for page_id, text in expected_texts.items()],
    )
