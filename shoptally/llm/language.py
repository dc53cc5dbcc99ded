"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of a text or language. Each document is
assigned the language with the smallest out-of-place distance to its own profile. N-grams are one
to three characters long and come from lowercased, space-padded words; ties are broken by length,
then by code point. Counts are pre-aggregated in each task, so raw text is never shuffled.
"""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from shoptally.llm.arrays import (
    lengths_to_offsets,
    sequence_indices,
    sort_with_order,
    value_counts,
)
from shoptally.llm.documents import utf8, with_results
from shoptally.llm.tasks import Columns, apply_kernel, map_batches

UNDETERMINED = "und"
LANGUAGE_RANKS = 1000
DOCUMENT_RANKS = 300
MAX_LANGUAGES = 2000

_SPACE = ord(" ")
_CODE_POINTS = sys.maxunicode + 1
# Limits a batch to 2,048 rows, so a row index and any three letters fit in 63 bits.
_BATCH_BYTES = 128 * 1024
_COUNT_BATCH_BYTES = 512 * 1024


@dataclass(frozen=True)
class Profiles:
    """N-grams per language, most frequent first, encoded as integers (one digit per code point)."""

    grams: dict[str, list[int]]
    size: int

    def ranks(self, language: str, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's rank in the language's profile, or -1 if it is missing."""
        sorted_ngrams, ranks = self._by_gram[language]
        indices = np.searchsorted(sorted_ngrams, ngrams) % len(sorted_ngrams)
        return np.where(sorted_ngrams[indices] == ngrams, ranks[indices], -1)

    @cached_property
    def _by_gram(self) -> dict[str, tuple[np.ndarray, np.ndarray]]:
        return {
            language: sort_with_order(np.array(ngrams))
            for language, ngrams in self.grams.items()
        }


def learn_profiles(
    docs: DataFrame, size: int = LANGUAGE_RANKS, max_languages: int = MAX_LANGUAGES
) -> Profiles:
    """Build a profile per ``lang`` from the ``size`` most frequent n-grams across all its text.

    Rows with no language or no letters are ignored, and duplicate rows are all counted. Raises
    ``ValueError`` above ``max_languages`` languages, which bounds the data collected and broadcast.
    """
    labelled_docs = docs.filter(docs["lang"].isNotNull()).select(
        docs["lang"].cast("string"), utf8(docs["text"]).alias("text")
    )
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "gram")
    rows = (
        map_batches(
            labelled_docs,
            _count,
            "lang string, gram long, count long",
            _COUNT_BATCH_BYTES,
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= size)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "gram")))["gram"])
        .take(max_languages + 1)
    )
    if len(rows) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    return Profiles(dict(rows), size)


def identify_language(
    docs: DataFrame, profiles: Profiles, document_ranks: int = DOCUMENT_RANKS
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 (no shared n-grams) to 1 (identical ranks).

    A document's profile is the ``document_ranks`` most frequent n-grams of its full text. Ties are
    broken by language name. A text that is null or has no letters gets ``und`` and a score of 0, as
    does every text if ``profiles`` is empty. Duplicate rows get the same result, empty input returns
    no rows, and other columns pass through unless they share a name with an output column.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    kernel = partial(_identify_batch, broadcast_profiles, document_ranks)
    schema = "lang_pred string, score double"
    return with_results(
        docs, apply_kernel(kernel, [utf8(docs["text"])], schema, _BATCH_BYTES)
    )


class _NgramCounts:
    """N-gram counts per group (``owner``) for a batch of texts, sorted by group, then n-gram."""

    def __init__(self, texts: Sequence[bytes], group_ids: np.ndarray):
        padded = [f" {text.decode(errors='replace').lower()} " for text in texts]
        self.has_letter = np.array([any(map(str.isalpha, text)) for text in padded])
        padded = [
            text if has_letter else "  "
            for text, has_letter in zip(padded, self.has_letter)
        ]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        unique_code_points = np.flatnonzero(np.bincount(code_points)).tolist()
        self._alphabet = np.array(
            [0, _SPACE, *filter(_is_part_of_word, unique_code_points)]
        )
        char_id_lookup = np.ones(unique_code_points[-1] + 1, np.int64)
        char_id_lookup[self._alphabet[2:]] = np.arange(2, len(self._alphabet))

        base = len(self._alphabet)
        dtype = np.int32 if (group_ids.max() + 1) * base**3 < 2**31 else np.int64
        char_ids = char_id_lookup.astype(dtype)[code_points]
        group_offsets = (group_ids * base**3).astype(dtype)[
            sequence_indices([len(text) for text in padded])
        ]
        in_word = char_ids > 1
        bigrams = char_ids[:-1] * base + char_ids[1:]
        keys, self.counts = value_counts(
            np.concatenate(
                [
                    (group_offsets + char_ids)[in_word],
                    (group_offsets[1:] + bigrams)[in_word[:-1] | in_word[1:]],
                    (group_offsets[2:] + bigrams[:-1] * base + char_ids[2:])[
                        in_word[1:-1]
                    ],
                ]
            )
        )
        self.owner, self._digits = np.divmod(keys.astype(np.int64), base**3)

    def numbers(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Encode the selected n-grams as integers that are stable across batches."""
        digits = np.unravel_index(self._digits[indices], [len(self._alphabet)] * 3)
        return np.ravel_multi_index(
            [self._alphabet[digit] for digit in digits], [_CODE_POINTS] * 3
        )


@cache
def _is_part_of_word(point: int) -> bool:
    return unicodedata.category(chr(point))[0] in "LM"


def _count(batch: pa.RecordBatch) -> Columns:
    languages = batch["lang"].dictionary_encode()
    ngrams = _NgramCounts(
        batch["text"].to_pylist(), languages.indices.to_numpy().astype(np.int64)
    )
    ngram_languages = languages.dictionary.take(ngrams.owner)
    return {"lang": ngram_languages, "gram": ngrams.numbers(), "count": ngrams.counts}


def _identify_batch(
    shared: Broadcast, document_ranks: int, texts: list[bytes]
) -> Columns:
    profiles: Profiles = shared.value
    if not profiles.grams:
        return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
    ngrams = _NgramCounts(texts, np.arange(len(texts)))
    max_count = ngrams.counts.max(initial=0)
    _, order = sort_with_order(ngrams.owner * max_count + max_count - ngrams.counts)
    ngrams_per_doc = np.bincount(ngrams.owner, minlength=len(texts))
    ranks = np.arange(len(order)) - lengths_to_offsets(ngrams_per_doc)[ngrams.owner]
    in_top_k = ranks < document_ranks
    doc_indices = ngrams.owner[in_top_k]
    ranks = ranks[in_top_k]
    ngram_ids = ngrams.numbers(order[in_top_k])

    unique_ngram_ids, inverse_indices = np.unique(ngram_ids, return_inverse=True)
    languages = np.array(sorted(profiles.grams), object)
    distances = np.empty((len(languages), len(texts)))
    for distance_row, language in zip(distances, languages):
        language_ranks = profiles.ranks(language, unique_ngram_ids)[inverse_indices]
        out_of_place = np.where(
            language_ranks < 0, profiles.size, np.abs(language_ranks - ranks)
        )
        distance_row[:] = np.bincount(
            doc_indices, np.minimum(out_of_place, profiles.size), len(texts)
        )

    max_distances = np.clip(ngrams_per_doc, 1, document_ranks) * profiles.size
    predictions = languages[distances.argmin(axis=0)]
    return {
        "lang_pred": np.where(ngrams.has_letter, predictions, UNDETERMINED),
        "score": np.where(
            ngrams.has_letter, 1 - distances.min(axis=0) / max_distances, 0.0
        ),
    }
