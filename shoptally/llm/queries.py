"""Queries that run each operator with its default parameters on a directory of Parquet tables.

Every query takes ``(spark, data_dir)`` and returns one summary row per document or page. Texts are
reported as SHA-256 hashes, so two runs can be compared without transferring the corpus.
"""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
)

from shoptally.llm.decontamination import mark_contamination
from shoptally.llm.fertility import evaluate_fertility
from shoptally.llm.html_extraction import extract_main_text
from shoptally.llm.language import identify_language, learn_profiles
from shoptally.llm.minhash import near_duplicate_components
from shoptally.llm.mixing import MixConfig, mix_report, weights_round_robin
from shoptally.llm.quality_classifier import score_quality, train_quality_classifier
from shoptally.llm.substring_dedup import remove_repeated_words
from shoptally.llm.suffix_dedup import remove_repeated_bytes
from shoptally.llm.units import WORD_PATTERN
from shoptally.llm.vocabularies import load_vocabularies

MIX_CONFIG = MixConfig(weights_round_robin([3, 1, 2]), budget=1.5, epochs=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_expected_sql(name: str) -> str:
    """Read the DuckDB reference query in ``sql/<name>.sql``, which defines the expected result."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. A third are ``held_out`` from training for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _assign_fold(3).eqNullSafe(1)
    network = train_quality_classifier(docs, labels.filter(~held_out))
    scored = score_quality(docs, network)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def fertility_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts and token statistics, and whether it passes the rules."""
    evaluated = evaluate_fertility(
        read_table(spark, data_dir, "documents"), load_vocabularies()
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    diagnostic_cols = ("script", "chars_per_token", "fallback_share", "token_entropy")
    out_of_band = array_join("out_of_band", ",").alias("out_of_band")
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", *diagnostic_cols, out_of_band
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth are ``held_out`` from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5).eqNullSafe(0)
    predictions = identify_language(docs, learn_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words are sampled from each document under ``MIX_CONFIG``."""
    report = mix_report(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    return report.select("doc_id", "size", "source_size", "target", "taken", "source")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing duplicated 400-byte substrings."""
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        _total_length("removed_spans").alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing duplicated 35-word sequences."""
    kept_words = regexp_extract_all("kept_text", lit(WORD_PATTERN), 0)
    return remove_repeated_words(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _total_length("removed_spans").alias("n_removed"),
        sha2(array_join(kept_words, " "), 256).alias("kept_sha256"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the copy to keep."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"))


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds


def _total_length(spans_col: str) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        spans_col, zero, lambda acc, span: acc + span["end"] - span["start"]
    )
