"""Cluster similar texts by LSH banding, without enumerating all pairs in a bucket.

The result is the same as verifying every pair in every bucket, at a much lower cost:

1. Exact duplicates are collapsed into one item before bucketing.
2. Each bucket member is verified against a single pivot. This connects nearly all of a
   near-duplicate cluster with one comparison per member, regardless of cluster size.
3. Only pairs still in different components can change the result. A cluster fills a bucket in every
   band, so buckets with the same pivot are pooled and their members deduplicated. Pools with such
   pairs are split into tiles of bounded size, and the largest component is not tiled against
   itself. Each task compares a tile's signatures, requests the few texts that may match, and emits
   only edges that merge two components.

Random bucket collisions grow quadratically with corpus size. Signatures are therefore compared
first, using the same pivots and tiles, and texts are fetched only for items with a candidate match.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from shoptally.llm.arrays import bounded_slices, sequence_indices, concat_ranges
from shoptally.llm.stars import star_components
from shoptally.llm.tasks import Columns, Kernel, map_batches, map_groups
from shoptally.operators.joins import broadcast_if_small, lookup
from shoptally.workspace import materialize

BLOCK_MEMBERS = 128

_PAIRS_PER_BATCH = 8192
_TEXT_CACHE_SIZE = 64
_CONTENT_COLUMNS = ["digest", "signature"]
_PAIR_SCHEMA = "id long, pivot long"
_LINK_SCHEMA = "left long, right long"
_TILE_MEMBER_LONG_COLUMNS = ["tile", "block", "partner", "id", "component"]
_TILE_MEMBER_FIELDS = {
    **dict.fromkeys(_TILE_MEMBER_LONG_COLUMNS, "long"),
    "bands": "array<int>",
}
_ALREADY_CANDIDATE = -1


class Similarity(Protocol):
    """Text similarity interface. A signature has ``bands`` slices of ``band_bytes`` bytes each."""

    bands: int
    band_bytes: int

    def plausible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare two signature byte matrices and return a mask of the rows to verify by text."""

    def prepare(self, text: bytes) -> object:
        """Convert a text to the representation that ``similar`` expects."""

    def similar(self, left: object, right: object) -> bool:
        """Return whether two prepared texts pass the exact similarity check."""


def find_similar_groups(
    items: DataFrame,
    fetch_texts: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
) -> DataFrame:
    """Return the items that have a duplicate or a similar item, each with its ``group``.

    ``items`` must be materialized and have a unique non-negative ``id``, a ``signature``, and a
    ``digest`` that distinguishes different texts with the same signature. ``fetch_texts`` returns
    ``(id, text)`` for a subset of items and is called once.
    """
    unique_items = materialize(
        items.groupBy(*_CONTENT_COLUMNS).agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
    )
    members = materialize(_build_bucket_members(unique_items, similarity))
    member_ids = materialize(members.select("id").distinct())
    signatures = materialize(
        _filter_by_ids(unique_items, member_ids).select("id", "signature")
    )
    pairs = members.filter(col("id") != col("pivot")).select("id", "pivot").distinct()
    candidate_pairs = _filter_pairs(
        pairs, signatures, partial(_screen_pairs, similarity)
    )
    candidate_ids = materialize(
        _find_candidate_ids(members, candidate_pairs, signatures, similarity)
    )
    texts = materialize(fetch_texts(_filter_by_ids(items, candidate_ids)))

    edges = _filter_pairs(candidate_pairs, texts, partial(_verify_pairs, similarity))
    components = star_components(edges.toDF("left", "right"))
    tile_members = _find_candidate_tile_members(
        _with_component(_filter_by_ids(members, candidate_ids), components),
        signatures,
        similarity,
    )
    tile_members = tile_members.join(signatures, "id").join(texts, "id")
    extra_edges = materialize(
        map_groups(
            tile_members, "tile", partial(_verify_tiles, similarity), _LINK_SCHEMA
        )
    )
    if not extra_edges.isEmpty():
        components = star_components(extra_edges.union(components))

    roots = components.select(col("component").alias("id"), "component").distinct()
    groups = materialize(
        lookup(unique_items, materialize(components.union(roots)), ["id"], "left")
        .filter(col("component").isNotNull() | (col("copies") > 1))
        .select(*_CONTENT_COLUMNS, "copies", coalesce("component", "id").alias("group"))
    )
    return lookup(items, groups, _CONTENT_COLUMNS, matches="copies").drop(
        *_CONTENT_COLUMNS, "copies"
    )


def _filter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    return rows.join(broadcast_if_small(ids), "id", "left_semi")


def _with_component(members: DataFrame, components: DataFrame) -> DataFrame:
    joined = members.join(broadcast_if_small(components), "id", "left")
    return joined.withColumn("component", coalesce("component", "id"))


def _build_bucket_members(unique_items: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per item and non-singleton bucket, with the bucket's ``size`` and pivot."""
    band_bytes = similarity.band_bytes
    bands = explode(sequence(lit(0), lit(similarity.bands - 1))).alias("band")
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    entries = unique_items.select("id", "signature", bands).select(
        "id", "band", bucket.alias("bucket")
    )
    shared_buckets = materialize(
        entries.groupBy("bucket")
        .agg(count("*").alias("size"), F.min("id").alias("pivot"))
        .filter(col("size") > 1)
    )
    return lookup(entries, shared_buckets, ["bucket"], matches="size")


def _filter_pairs(
    pairs: DataFrame, values: DataFrame, filter_kernel: Kernel
) -> DataFrame:
    """Join ``(id, value)`` rows to both sides of each pair, then filter and materialize the pairs."""
    with_pivots = lookup(pairs, values.toDF("pivot", "theirs"), ["pivot"])
    return materialize(
        map_batches(
            with_pivots.join(values.toDF("id", "own"), "id"),
            filter_kernel,
            _PAIR_SCHEMA,
        )
    )


def _screen_pairs(similarity: Similarity, pairs: pa.RecordBatch) -> Columns:
    return pairs.filter(
        similarity.plausible(
            _signatures_to_matrix(pairs["own"]), _signatures_to_matrix(pairs["theirs"])
        )
    )


def _verify_pairs(similarity: Similarity, pairs: pa.RecordBatch) -> Columns:
    prepare = lru_cache(_TEXT_CACHE_SIZE)(similarity.prepare)
    prepared_texts = (
        map(prepare, pairs[name].to_pylist()) for name in ("own", "theirs")
    )
    return pairs.filter(np.fromiter(map(similarity.similar, *prepared_texts), bool))


def _find_candidate_ids(
    members: DataFrame,
    candidate_pairs: DataFrame,
    signatures: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Return the ``id`` of each item whose signature is close to another in any of its buckets.

    Items in ``candidate_pairs`` are treated as one component to avoid comparing them again.
    """
    known_candidates = materialize(
        candidate_pairs.select(explode(array("id", "pivot")).alias("id"))
        .distinct()
        .withColumn("component", lit(_ALREADY_CANDIDATE))
    )
    tile_members = _find_candidate_tile_members(
        _with_component(members, known_candidates), signatures, similarity
    )
    return tile_members.select("id").union(known_candidates.select("id")).distinct()


def _find_candidate_tile_members(
    members: DataFrame, signatures: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return tile rows for non-pivot members that have a candidate match in another component."""
    non_pivots = members.filter((col("size") > 2) & (col("id") != col("pivot")))
    pooled_members = non_pivots.groupBy("pivot", "id", "component").agg(
        collect_list("band").alias("bands")
    )
    tile_members = _assign_tiles(materialize(pooled_members))
    with_signatures = tile_members.join(broadcast_if_small(signatures), "id")
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _TILE_MEMBER_FIELDS.items())
    return map_groups(
        with_signatures, "tile", partial(_screen_tiles, similarity), schema
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to the tiles that pair its ``block`` with a ``partner`` block.

    A pool's first ``stray_blocks`` blocks hold the members outside its largest component. These
    are paired with every block, while the remaining blocks are paired only with them.
    """
    minority_count = F.sum("count") - F.max("count")
    multi_component_pools = materialize(
        members.groupBy("pivot", "component")
        .count()
        .groupBy("pivot")
        .agg(
            F.sum("count").alias("size"),
            max_by("component", "count").alias("largest"),
            ceil(minority_count / BLOCK_MEMBERS).alias("stray_blocks"),
            ceil(F.max("count") / BLOCK_MEMBERS).alias("main_blocks"),
        )
        .filter(col("stray_blocks") > 0)
    )
    is_minority = col("component") != col("largest")
    id_hash = xxhash64("id")
    main_block = col("stray_blocks") + pmod(id_hash, "main_blocks")
    block = when(is_minority, pmod(id_hash, "stray_blocks")).otherwise(main_block)
    num_partners = col("stray_blocks") + when(
        is_minority, col("main_blocks")
    ).otherwise(0)
    tile = xxhash64("pivot", least("block", "partner"), greatest("block", "partner"))
    return (
        lookup(members, multi_component_pools, ["pivot"], matches="size")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .withColumn("tile", tile)
        .select(*_TILE_MEMBER_FIELDS)
    )


def _screen_tiles(similarity: Similarity, seats: pa.RecordBatch) -> Columns:
    is_candidate = np.zeros(len(seats), bool)
    for left, right in _iter_candidate_pairs(similarity, seats):
        is_candidate[left] = is_candidate[right] = True
    return {name: seats[name].filter(is_candidate) for name in _TILE_MEMBER_FIELDS}


def _verify_tiles(similarity: Similarity, seats: pa.RecordBatch) -> Columns:
    components = seats["component"].to_pylist()
    texts = seats["text"].to_pylist()
    prepare = lru_cache(_TEXT_CACHE_SIZE)(similarity.prepare)
    parents: dict[int, int] = {}

    def find_root(row: int) -> int:
        while components[row] in parents:
            components[row] = parents[components[row]]
        return components[row]

    for left_rows, right_rows in _iter_candidate_pairs(similarity, seats):
        for left, right in zip(left_rows.tolist(), right_rows.tolist()):
            min_root, max_root = sorted((find_root(left), find_root(right)))
            if min_root != max_root and similarity.similar(
                prepare(texts[left]), prepare(texts[right])
            ):
                parents[max_root] = min_root
    return {"left": list(parents), "right": list(parents.values())}


def _iter_candidate_pairs(
    similarity: Similarity, seats: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-tile row pairs that may merge components, only in their first shared band's pool."""
    tile, block, partner, _, component = (
        seats[name].to_numpy() for name in _TILE_MEMBER_LONG_COLUMNS
    )
    signatures = _signatures_to_matrix(seats["signature"])
    bands = signatures.view(f"V{similarity.band_bytes}")
    in_pool = np.zeros(bands.shape, bool)
    member_bands = seats["bands"]
    in_pool[
        sequence_indices(member_bands.value_lengths().to_numpy()),
        member_bands.flatten().to_numpy(),
    ] = True
    rows = np.arange(len(seats))
    pair_counts = np.searchsorted(tile, tile, side="right") - rows - 1
    for chunk in bounded_slices(pair_counts, _PAIRS_PER_BATCH):
        left = np.repeat(rows[chunk], pair_counts[chunk])
        right = concat_ranges(rows[chunk] + 1, pair_counts[chunk])
        should_compare = (block[left] == partner[right]) & (
            component[left] != component[right]
        )
        left = left[should_compare]
        right = right[should_compare]
        is_candidate = similarity.plausible(signatures[left], signatures[right])
        left = left[is_candidate]
        right = right[is_candidate]
        band_matches = bands[left] == bands[right]
        is_first_collision = (
            band_matches.any(axis=1) & in_pool[left, band_matches.argmax(axis=1)]
        )
        yield left[is_first_collision], right[is_first_collision]


def _signatures_to_matrix(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(
        len(signatures), -1
    )
