"""Helpers for building document join keys and adding result columns to any document schema."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, inline, lit, struct, xxhash64

from shoptally.operators.joins import fits_broadcast

Span = tuple[int, int]

KEY_TYPE = "struct<doc_id: long, text_hash: long>"
SPANS_TYPE = "array<struct<start: long, end: long>>"


def utf8(text: Column) -> Column:
    """Cast text to UTF-8 bytes, treating null as empty."""
    return coalesce(text.cast("binary"), lit(b""))


def document_key(docs: DataFrame) -> Column:
    """Build a join key that sorts by ``doc_id`` and is safe for null or duplicate IDs."""
    doc_id = docs["doc_id"].cast("long")
    text_hash = xxhash64(utf8(docs["text"]))
    return struct(doc_id.alias("doc_id"), text_hash.alias("text_hash"))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document ``key`` and the ``text`` as UTF-8 bytes."""
    return docs.select(
        document_key(docs).alias("key"), utf8(docs["text"]).alias("text")
    )


def with_join_hint(annotations_df: DataFrame) -> DataFrame:
    """Hint a broadcast join for small materialized annotations, otherwise a shuffle hash join.

    Broadcasting avoids shuffling the texts, and neither strategy sorts them.
    """
    return annotations_df.hint(
        "broadcast" if fits_broadcast(annotations_df) else "shuffle_hash"
    )


def join_annotations(
    docs: DataFrame, annotations_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to materialized annotations that have one row per ``key``.

    Both sides keep their column names, so qualify them as ``docs[name]`` and
    ``annotations_df[name]``.
    """
    return docs.join(
        with_join_hint(annotations_df), document_key(docs) == annotations_df["key"], how
    )


def with_results(
    docs: DataFrame, results: Column, source_df: DataFrame | None = None
) -> DataFrame:
    """Append the fields of the ``results`` struct to ``docs``, replacing columns of the same name.

    Pass the joined DataFrame as ``source_df`` if the results depend on annotations. The ``inline``
    generator prevents a downstream filter from recomputing the results.
    """
    source_df = docs if source_df is None else source_df
    result_names = source_df.select(results).schema[0].dataType.names
    return source_df.select(*columns_except(docs, result_names), inline(array(results)))


def columns_except(docs: DataFrame, names: Sequence[str] = ()) -> list[Column]:
    excluded = {name.lower() for name in names}
    escaped = [
        name.replace("`", "``") for name in docs.columns if name.lower() not in excluded
    ]
    return [docs[f"`{name}`"] for name in escaped]


def merge_spans(spans: Iterable[Sequence[int]]) -> list[Span]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged = []
    for start, end in sorted(map(tuple, spans)):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def without_spans(text: bytes, spans: Sequence[Span]) -> bytes:
    """Remove byte spans from ``text``. The spans must be sorted and disjoint."""
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
