"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    greatest,
    lit,
    log1p,
    unix_seconds,
)

from shoptally.functions import events
from shoptally.functions.clock import HOUR
from shoptally.functions.numbers import finite
from shoptally.operators.versions import get_current_events
from shoptally.rules import ORDER
from shoptally.workspace import materialize

_RFM_FEATURES = ("order_events", "mean_value", "recency_hours")


def cluster_users_by_spend(
    archive: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster buyers using k-means on log-transformed, standardised RFM features.

    The log transform prevents a few very large accounts from each forming their own segment.
    """
    orders = get_current_events(archive, ORDER).filter(events.is_known_id("user_id"))
    buyers = materialize(
        orders.groupBy("user_id").agg(
            count("*").alias("order_events"),
            avg(events.value()).alias("mean_value"),
            F.max(unix_seconds("event_time")).alias("last_order"),
        )
    )
    latest_order_ts = buyers.agg(F.max("last_order")).first()[0]
    recency = floor((lit(latest_order_ts or 0) - col("last_order")) / HOUR)
    rfm_df = buyers.withColumn("recency_hours", recency).select(
        "user_id", *_RFM_FEATURES
    )
    if latest_order_ts is None:
        return rfm_df.withColumn("segment_id", lit(0))

    log_features = [
        log1p(greatest(finite(col(name)), lit(0))) for name in _RFM_FEATURES
    ]
    vectors_df = rfm_df.withColumn("point", array_to_vector(array(*log_features)))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True).fit(
        vectors_df
    )
    scaled_df = scaler.transform(vectors_df)
    model = KMeans(k=num_segments, seed=seed, tol=0.01, predictionCol="segment_id").fit(
        scaled_df
    )
    return model.transform(scaled_df).select("user_id", *_RFM_FEATURES, "segment_id")
