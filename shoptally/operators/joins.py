"""Join strategy selection based on measured data size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from shoptally.session import get_shuffle_partitions

BROADCAST_SETTING = "spark.shoptally.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_BYTES_PER_ROW = 32
_BYTES_PER_VALUE = 8
_ROWS_PER_SALT = 128
_MAX_SALTED_KEYS = 10_000


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Return whether the estimated in-memory size of ``df`` is at most ``max_bytes``.

    ``max_bytes`` defaults to the session's ``BROADCAST_SETTING``. Estimating the size triggers a
    Spark job, so ``df`` should be cheap to compute, cached or materialized.
    """
    if max_bytes is None:
        max_bytes = int(
            df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )
    row_bytes = _estimate_value_bytes(struct("*"), df.schema) + _BYTES_PER_ROW
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough, to avoid shuffling the other join side."""
    return broadcast(df) if fits_broadcast(df, max_bytes) else df


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    matches: str | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a stored lookup table with one row per join key.

    Uses a broadcast join if the lookup table is small enough, and ``salted_join`` otherwise.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how, matches)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    matches: str | None = None,
) -> DataFrame:
    """Perform an inner or left shuffle join, salting hot keys to spread them across tasks.

    The lookup row for a hot key is replicated once per salt. Only the 10,000 most frequent keys
    are salted, which bounds the broadcast size and leaves no unsalted key with more than 1/10,000
    of the rows. ``matches`` names a column of ``lookup_df`` with the approximate number of ``df``
    rows per key; without it, ``df`` is scanned a second time to count them.
    """
    key_hash = xxhash64(*keys).alias("_key")
    key_counts = (
        lookup_df.select(key_hash, matches) if matches else df.groupBy(key_hash).count()
    )
    required_salts = least(
        ceil(col("size") / _ROWS_PER_SALT), lit(get_shuffle_partitions(df.sparkSession))
    )
    hot_keys = (
        key_counts.toDF("_key", "size")
        .filter(col("size") > _ROWS_PER_SALT)
        .orderBy(desc("size"), "_key")
        .limit(_MAX_SALTED_KEYS)
        .groupBy("_key")
        .agg(F.max(required_salts).alias("_salts"))
    )

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.select("*", key_hash).join(
            broadcast(hot_keys), "_key", "left"
        )
        return joined_df.select(*side_df.columns, salt.alias("_salt"))

    salt_count = coalesce("_salts", lit(1))
    salted_df = add_salt(df, pmod(xxhash64(*df.columns), salt_count))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), salt_count - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    zero = lit(0).cast("long")
    if isinstance(dtype, StringType | BinaryType):
        size = octet_length(value)
    elif isinstance(dtype, StructType):
        size = sum(
            (_estimate_value_bytes(value[f.name], f.dataType) for f in dtype), zero
        )
    elif isinstance(dtype, ArrayType):
        size = aggregate(
            value,
            zero,
            lambda acc, x: acc + _estimate_value_bytes(x, dtype.elementType),
        )
    elif isinstance(dtype, AtomicType):
        size = zero
    else:
        raise TypeError(f"cannot measure values of type {dtype.simpleString()}")
    return coalesce(size, zero) + _BYTES_PER_VALUE
