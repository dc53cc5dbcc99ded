"""Per-document counts and token statistics used by ``fertility`` to assess quality."""

import unicodedata
from array import array
from collections import Counter
from collections.abc import Sequence
from functools import cache
from string import ascii_letters

import numpy as np

from shoptally.llm.arrays import (
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
    mix64,
    value_counts,
    window_hashes,
)
from shoptally.llm.tasks import Columns
from shoptally.llm.units import WHITE_SPACE, WordBatch
from shoptally.llm.vocabularies import Vocabulary

REPEAT_NGRAM_SIZE = 8
SYMBOLS = b"#*$%&|<>"
NO_SCRIPT = "none"
METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "script string, chars_per_token double, fallback_share double, token_entropy double"
)

# BPE merging is quadratic in word length, so longer words are tokenised in chunks.
_MAX_WORD_CHARS = 200
_MAX_CACHED_WORDS = 300_000
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_ASCII = bytes(range(0x80))


class TextMetricsCalculator:
    """Compute metrics for batches of texts, averaging token statistics across vocabularies.

    Tokens never span whitespace, so each distinct word is tokenised once and cached.
    """

    def __init__(self, vocabularies: Sequence[Vocabulary]):
        self._vocabularies = [(vocabulary, {}) for vocabulary in vocabularies]

    def measure(self, texts: list[bytes]) -> Columns:
        words = WordBatch(texts)
        encoded = words.to_arrow().dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        distinct_words = encoded.dictionary.to_pylist()
        ignored_bytes = WHITE_SPACE + _CONTINUATION_BYTES
        char_counts = np.array(
            [len(text.translate(None, ignored_bytes)) for text in texts]
        )

        statistics = []
        for vocabulary, token_cache in self._vocabularies:
            word_tokens, lengths = _tokenise(distinct_words, vocabulary, token_cache)
            tokens = word_tokens[
                concat_ranges(lengths_to_offsets(lengths)[word_ids], lengths[word_ids])
            ]
            token_counts = np.diff(lengths_to_offsets(lengths[word_ids])[words.offsets])
            statistics.append(
                _token_statistics(tokens, token_counts, char_counts, vocabulary)
            )
        chars_per_token, fallback_share, token_entropy = np.mean(statistics, axis=0)
        return {
            "n_words": words.counts,
            "word_chars": char_counts,
            "n_symbols": [
                len(text) - len(text.translate(None, SYMBOLS)) for text in texts
            ],
            "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
            "n_repeat_words": _count_repeated_ngram_words(word_ids, words),
            "script": [_detect_dominant_script(text) for text in texts],
            "chars_per_token": chars_per_token,
            "fallback_share": fallback_share,
            "token_entropy": token_entropy,
        }


def _tokenise(
    words: list[bytes], vocabulary: Vocabulary, token_cache: dict[bytes, bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token IDs of all words and the token count per word."""
    encoded_words = list(map(token_cache.get, words))
    cache_misses = [i for i, encoded in enumerate(encoded_words) if encoded is None]
    texts = [words[i].decode(errors="replace") for i in cache_misses]
    if len(token_cache) > _MAX_CACHED_WORDS:
        token_cache.clear()
    prefix_tokens = vocabulary.encode([text[:_MAX_WORD_CHARS] for text in texts])
    for i, text, tokens in zip(cache_misses, texts, prefix_tokens):
        if len(text) <= _MAX_WORD_CHARS:
            encoded_words[i] = token_cache[words[i]] = array("i", tokens).tobytes()
            continue
        for start in range(_MAX_WORD_CHARS, len(text), _MAX_WORD_CHARS):
            tokens += vocabulary.encode([text[start : start + _MAX_WORD_CHARS]])[0]
        encoded_words[i] = array("i", tokens).tobytes()
    token_ids = np.frombuffer(b"".join(encoded_words), np.int32)
    return (
        token_ids,
        np.fromiter(map(len, encoded_words), np.int64) // token_ids.itemsize,
    )


def _token_statistics(
    tokens: np.ndarray,
    token_counts: np.ndarray,
    char_counts: np.ndarray,
    vocabulary: Vocabulary,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, frequencies = value_counts(sequence_indices(token_counts) << 32 | tokens)
    text_ids = keys >> 32
    token_ids = keys & 0xFFFFFFFF
    probabilities = frequencies / token_counts[text_ids]
    return (
        char_counts / np.maximum(token_counts, 1),
        np.bincount(
            text_ids,
            probabilities * vocabulary.is_fallback[token_ids],
            len(token_counts),
        ),
        np.bincount(
            text_ids, -probabilities * np.log2(probabilities), len(token_counts)
        ),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_ngram_words(word_ids: np.ndarray, words: WordBatch) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    text_ids = sequence_indices(words.counts)
    starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - REPEAT_NGRAM_SIZE + 1, 0)
    )
    ngram_hashes = window_hashes(mix64(text_ids << 32 | word_ids), REPEAT_NGRAM_SIZE)[
        starts
    ]
    distinct_hashes, counts = value_counts(ngram_hashes)
    duplicates = distinct_hashes[counts > 1]
    if not len(duplicates):
        return np.zeros(len(words.counts), np.int64)
    starts = starts[
        duplicates[np.searchsorted(duplicates, ngram_hashes) % len(duplicates)]
        == ngram_hashes
    ]
    newly_covered = np.minimum(
        np.diff(starts, prepend=-REPEAT_NGRAM_SIZE), REPEAT_NGRAM_SIZE
    )
    return np.bincount(text_ids[starts], newly_covered, len(words.counts)).astype(
        np.int64
    )


def _detect_dominant_script(text: bytes) -> str:
    """Return the script with the most letters, breaking ties alphabetically."""
    script_counts = Counter(
        latin=len(text) - len(text.translate(None, ascii_letters.encode()))
    )
    for character, count in Counter(
        text.translate(None, _ASCII).decode(errors="ignore")
    ).items():
        if character.isalpha():
            script_counts[_get_script(character)] += count
    return max(sorted(+script_counts), key=script_counts.get, default=NO_SCRIPT)


@cache
def _get_script(letter: str) -> str:
    return unicodedata.name(letter, "other").split()[0].lower()
