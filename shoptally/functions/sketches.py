"""Mergeable distinct counts using Theta sketches.

A sketch of size ``lg`` retains at most ``2 ** lg`` eight-byte hashes. It is exact up to that many
IDs, and has a relative standard error of ``2 ** (-lg / 2)`` at higher cardinalities.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
)

# Exact up to 65,536 IDs, with 0.4% standard error above that. Uses at most 512 KiB.
STATE_LG_NOM_ENTRIES = 16


def sketch_agg(ids: Column | str, lg: int = STATE_LG_NOM_ENTRIES) -> Column:
    """Aggregate non-null IDs into a sketch, prefixing them so empty strings are not skipped."""
    return theta_sketch_agg(concat(lit("#"), ids), lg)


def union_agg(sketches: Column | str, lg: int = STATE_LG_NOM_ENTRIES) -> Column:
    """Union a group's sketches. Without an explicit size, Spark downsamples to 4,096 hashes."""
    return theta_union_agg(sketches, lg)


def union(
    left: Column | str, right: Column | str, lg: int = STATE_LG_NOM_ENTRIES
) -> Column:
    return theta_union(left, right, lg)


def estimate_distinct(sketch: Column | str) -> Column:
    return theta_sketch_estimate(sketch)
