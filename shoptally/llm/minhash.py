"""Near-duplicate document detection using MinHash (Broder, 1997).

A signature holds the minima of many universal hash functions over a document's word shingles.
Documents that match on an entire band become candidate pairs. Candidates are screened by signature,
then verified on the full shingle sets, and ``stars`` builds connected components from the edges.
"""

from dataclasses import dataclass
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    struct,
)

from shoptally.llm.arrays import changes, lengths_to_offsets, mix64, window_hashes
from shoptally.llm.documents import (
    KEY_TYPE,
    join_annotations,
    with_join_hint,
    columns_except,
    keyed_texts,
)
from shoptally.llm.linking import find_similar_groups
from shoptally.llm.tasks import Columns, map_batches
from shoptally.llm.units import WordBatch, build_translation_table
from shoptally.operators.joins import lookup
from shoptally.workspace import materialize

_WORD_TABLE = build_translation_table(lower_case=True)
_SKETCH_SCHEMA = f"key {KEY_TYPE}, n_shingles long, signature binary"
_STANDARD_ERRORS = 4.5


@dataclass(frozen=True)
class MinHash:
    """Matches documents whose ``shingle_words``-word shingles reach ``percent`` Jaccard similarity.

    There are no false positives. With the defaults, the false negative rate is about 2 in 100,000
    at exactly 75% similarity and about 1 in 10 million at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    minima_per_band: int = 5

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.minima_per_band) < 1:
            raise ValueError("shingles, bands and minima need a size of at least 1")
        if not 0 < self.percent <= 100:
            raise ValueError("percent must be above 0 and at most 100")

    @property
    def band_bytes(self) -> int:
        return 2 * self.minima_per_band

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return 16 bits of each multiply-add-shift function's minimum per non-empty hash set."""
        num_hashes = self.bands * self.minima_per_band
        multipliers, increments = mix64(np.arange(2 * num_hashes)).reshape(
            2, num_hashes
        )
        keys = np.concatenate(shingle_sets) >> 32
        offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])[:-1]
        hashes = np.empty_like(keys)
        minima = np.empty((num_hashes, len(shingle_sets)), np.uint64)
        for multiplier, increment, minima_row in zip(multipliers, increments, minima):
            np.multiply(keys, multiplier, out=hashes)
            hashes += increment
            np.minimum.reduceat(hashes, offsets, out=minima_row)
        return (minima.T >> 32).astype("<u2")

    def plausible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        matches = left.view("<u2") == right.view("<u2")
        threshold = self.percent / 100
        num_hashes = matches.shape[1]
        margin = _STANDARD_ERRORS * sqrt(num_hashes * threshold * (1 - threshold))
        return np.count_nonzero(matches, axis=1) >= num_hashes * threshold - margin

    def prepare(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def similar(self, left: set, right: set) -> bool:
        intersection_size = len(left & right)
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )


def near_duplicate_components(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Text is split on ASCII whitespace with A-Z lowercased; a text shorter than a shingle becomes a
    single shingle. A component's id is its smallest ``doc_id``, and that document is kept.

    A null or blank text has no shingles and matches nothing. Rows are compared by text even if they
    share an id, and duplicate rows get the same result. ``component_id`` is null only if every id
    in the component is null. Texts are never truncated, empty input returns no rows, and other
    columns are ignored.
    """
    sketches, group_members = _group_near_duplicates(docs, minhash)
    group_labels = materialize(
        group_members.groupBy("group").agg(
            F.min("key.doc_id").alias("name"), count("*").alias("size")
        )
    )
    labelled_members = lookup(
        group_members.select("id", "group"), group_labels, ["group"], matches="size"
    )
    doc_id = col("key.doc_id")
    component_id = coalesce("name", doc_id)
    return sketches.join(labelled_members, "id", "left").select(
        doc_id,
        "n_shingles",
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one unmodified row per component: the one with the smallest id, nulls last.

    Ties are broken by the smallest text hash, and arbitrarily among rows with the same id and text.
    Rows with null or blank text are always kept.
    """
    _, group_members = _group_near_duplicates(docs, minhash)
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    representatives = group_members.groupBy("group").agg(
        F.min(sort_key)["key"].alias("key")
    )
    duplicate_keys = materialize(
        group_members.select("key", lit(False).alias("keeper"))
        .union(representatives.select("key", lit(True)))
        .groupBy("key")
        .agg(F.max("keeper").alias("keeper"), count_if(~col("keeper")).alias("rows"))
        .filter(~col("keeper") | (col("rows") > 1))
    )
    unique_docs = join_annotations(docs, duplicate_keys, "left_anti")
    repeated_representatives = duplicate_keys.filter("keeper")
    if repeated_representatives.isEmpty():
        return unique_docs
    deduplicated = join_annotations(
        docs, repeated_representatives, "left_semi"
    ).dropDuplicates(["doc_id", "text"])
    return unique_docs.union(deduplicated.select(*columns_except(docs)))


def _group_near_duplicates(
    docs: DataFrame, minhash: MinHash
) -> tuple[DataFrame, DataFrame]:
    texts = keyed_texts(docs)
    sketches = materialize(
        map_batches(texts, partial(_sketch, minhash), _SKETCH_SCHEMA).withColumn(
            "id", monotonically_increasing_id()
        )
    )
    items = sketches.filter(col("n_shingles") > 0).select(
        "id", "key", "signature", col("key.text_hash").alias("digest")
    )

    def fetch_texts(candidates: DataFrame) -> DataFrame:
        candidate_texts = texts.join(
            with_join_hint(candidates.select("id", "key")), "key"
        )
        return candidate_texts.select("id", "text").dropDuplicates(["id"])

    return sketches, materialize(find_similar_groups(items, fetch_texts, minhash))


def _sketch(minhash: MinHash, batch: pa.RecordBatch) -> Columns:
    words = WordBatch(batch["text"].to_pylist(), _WORD_TABLE)
    word_hashes = words.hashes()
    shingle_size = minhash.shingle_words
    shingles = window_hashes(word_hashes, shingle_size)
    shingle_sets = {}
    for row in np.flatnonzero(words.counts).tolist():
        start, end = words.offsets[row : row + 2].tolist()
        if end - start < shingle_size:
            shingle_sets[row] = window_hashes(word_hashes[start:end], end - start)
        else:
            sorted_shingles = np.sort(shingles[start : end - shingle_size + 1])
            shingle_sets[row] = sorted_shingles[changes(sorted_shingles)]
    signatures = (
        dict(zip(shingle_sets, minhash.signatures(list(shingle_sets.values()))))
        if shingle_sets
        else {}
    )
    rows = range(len(batch))
    return {
        "key": batch["key"],
        "n_shingles": [len(shingle_sets.get(row, ())) for row in rows],
        "signature": [
            signatures[row].tobytes() if row in shingle_sets else None for row in rows
        ],
    }
