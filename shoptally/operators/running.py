"""Running totals and exact percentiles over groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log2, rint, signum, when

from shoptally.workspace import materialize

_BUCKETS_PER_DOUBLING = 256


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_col: str, amount_col: str, band: Column
) -> DataFrame:
    """Add the ``running_total`` of ``amount_col`` ordered by ``order_col``, and ``group_total``.

    A plain window would sort each group in a single task. Instead, ``band``, which must be
    non-decreasing in ``order_col``, splits each group into range buckets. Each bucket is summed
    independently and offset by the total of the preceding buckets. Keys and ``band`` must not be
    null, and ``df`` is scanned twice.
    """
    bucket_keys = [*keys, "_band"]
    bucketed_df = df.withColumn("_band", band)
    window = Window.partitionBy(*keys)
    bucket_offsets = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(F.sum(amount_col).alias("_total"))
        .select(
            *bucket_keys,
            (F.sum("_total").over(window.orderBy("_band")) - col("_total")).alias(
                "_start"
            ),
            F.sum("_total").over(window).alias("group_total"),
        )
    )
    bucket_running_sum = F.sum(amount_col).over(
        Window.partitionBy(*bucket_keys).orderBy(order_col)
    )
    return (
        bucketed_df.join(bucket_offsets, bucket_keys)
        .withColumn("running_total", col("_start") + bucket_running_sum)
        .drop("_band", "_start")
    )


def with_ranks(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add cumulative weights to a histogram (one row per key and value) for ``percentile_agg``.

    Buckets are logarithmic, so their number stays small for any value range. Null values must
    have a weight of 0.
    """
    value = coalesce(col(value_col).cast("double"), lit(0.0))
    bucket = rint(signum(value) * log2(F.abs(value) + 1) * _BUCKETS_PER_DOUBLING)
    return with_running_total(
        materialize(histogram), keys, value_col, weight_col, bucket
    )


def percentile_agg(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile as an aggregate over the output of ``with_ranks``."""
    meets_threshold = col("running_total") * 100 >= col("group_total") * percent
    return F.min(when(meets_threshold, col(value_col)))
