"""Public tokeniser vocabularies, read once from their files and carried to the tasks as bytes."""

import os
from base64 import b64decode
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")

# The published pattern that splits text before the merges of a byte-level rank file apply.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@dataclass(frozen=True)
class SentencePieceVocabulary:
    """A SentencePiece model, which spells unknown characters with byte tokens."""

    content: bytes

    def encode(self, words: list[str]) -> list[list[int]]:
        return self._model.encode(words, num_threads=1)

    @cached_property
    def is_fallback(self) -> np.ndarray:
        tokens = list(range(len(self._model)))
        return np.logical_or(
            self._model.is_byte(tokens), self._model.is_unknown(tokens)
        )

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)


@dataclass(frozen=True)
class ByteBpeVocabulary:
    """Byte-level merge ranks. A token that is only part of a character counts as a fallback."""

    content: bytes

    def encode(self, words: list[str]) -> list[list[int]]:
        encode = self._encoding.encode_ordinary
        return [encode(f" {word}") for word in words]

    @cached_property
    def is_fallback(self) -> np.ndarray:
        partial = np.zeros(max(self._ranks.values()) + 1, bool)
        for token, rank in self._ranks.items():
            partial[rank] = token.decode(errors="ignore").encode() != token
        return partial

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        lines = map(bytes.split, self.content.splitlines())
        return {b64decode(token): int(rank) for token, rank in lines}

    @cached_property
    def _encoding(self) -> Encoding:
        return Encoding(
            "ranks",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )


Vocabulary = SentencePieceVocabulary | ByteBpeVocabulary

_VOCABULARY_TYPES_BY_SUFFIX = {
    ".model": SentencePieceVocabulary,
    ".tiktoken": ByteBpeVocabulary,
}


def load_vocabularies(
    folder: str | None = None, names: Sequence[str] = DEFAULT_FILES
) -> list[Vocabulary]:
    """Read ``.model`` and ``.tiktoken`` files from a local folder, by default ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"pass the folder of the vocabulary files, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    paths = [Path(folder, name) for name in names]
    if not paths or any(
        path.suffix not in _VOCABULARY_TYPES_BY_SUFFIX for path in paths
    ):
        raise ValueError(
            f"name one or more files that end in {' or '.join(_VOCABULARY_TYPES_BY_SUFFIX)}"
        )
    return [
        _VOCABULARY_TYPES_BY_SUFFIX[path.suffix](path.read_bytes()) for path in paths
    ]
