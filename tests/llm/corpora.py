"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptally.operators.joins import BROADCAST_SETTING

# Disable broadcast joins to exercise the code path used for very large corpora.
NO_BROADCAST_CONF = {
    BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Names that the operators use for their intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "key",
    "id",
    "group",
    "start",
    "spans",
    "signature",
    "count",
    "a.b",
    "_salt",
)

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def generate_text(
    num_words: int, seed: object, syllables: Sequence[str] = _SYLLABLES
) -> str:
    rng = random.Random(str(seed))
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def generate_corrupted_text(seed: object, num_words: int = 60) -> str:
    """Generate deliberately corrupted text: all uppercase, with excessive punctuation."""
    return generate_text(num_words, seed).upper().replace(" ", "!! ")


def perturb_text(text: str, num_changes: int, seed: object) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table).coalesce(2)


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in (*INTERNAL_COLUMN_NAMES, *names))
    )


def make_edge_case_rows(text: str) -> list[tuple]:
    """Build rows with null, blank and very long texts, null and reused ids, and a duplicate row."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\r "),
        (904, text),
        (904, text),
        (905, generate_text(60, "first under one id")),
        (905, generate_text(60, "second under one id")),
        (None, generate_text(60, "no id")),
        (906, "ünï 世界 \x00 🙂 " * 3),
        (907, generate_text(30_000, "very long")),
        (908, "z" * 20_000),
    ]


def brute_force_components(
    items: Sequence, has_edge: Callable[[object, object], bool]
) -> list[int]:
    """Label each item with the lowest index in its connected component by comparing all pairs."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and has_edge(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels
