"""Payment failure and order refund risk models.

Each is a logistic regression trained on data before a cutoff and used to score data from the
cutoff onward. The actual outcome is returned with the score so the model can be evaluated.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    least,
    lit,
    log1p,
    struct,
    when,
)

from shoptally.functions import events, payload
from shoptally.functions.clock import HOUR, seconds_between
from shoptally.operators.versions import get_current_events
from shoptally.rules import ORDER, PAYMENT, REFUND
from shoptally.workspace import materialize

# Cap feature values so that outliers from data entry errors cannot distort the fit.
_MAX_AMOUNT = 100_000.0
_MAX_ITEMS = 20.0

# Feature hashing needs no list of channels, and unseen channels have no effect on the score.
_NUM_HASH_FEATURES = 1024

_TYPICAL_REFUND_DELAY = 6 * HOUR


def payment_failure_scores(archive: DataFrame, cutoff: datetime) -> DataFrame:
    """Score successful and failed payment attempts from ``cutoff`` onward by amount and channel."""
    status = payload.get_string("data.status")
    attempts = materialize(
        get_current_events(archive.filter(col("event_id").isNotNull()), PAYMENT)
        .filter(status.isin("success", "failed"))
        .select(
            "event_id",
            "event_time",
            "dimension_channel",
            *_amount_features(events.payload_amount()),
            (status == "failed").alias("has_failed"),
            (col("event_time") < lit(cutoff)).alias("is_history"),
        )
    )
    feature_columns = ["dimension_channel", "log_amount", "no_amount"]
    return _fit_and_score(attempts, feature_columns, "has_failed").select(
        "event_id",
        "event_time",
        col("score").alias("failure_probability"),
        "has_failed",
    )


def refund_risk_scores(archive: DataFrame, cutoff: datetime) -> DataFrame:
    """Score orders placed from ``cutoff`` onward by value, item count and channel.

    Training labels include only refunds before the cutoff, so recent orders look less risky than
    they are. The ``unripe`` feature controls for this right-censoring and is 0 for scored orders.
    """
    item_count = least(payload.number("data.items_count"), lit(_MAX_ITEMS))
    current_events = get_current_events(archive, ORDER, REFUND).filter(
        events.is_known_id("order_id")
    )
    order_struct = struct(
        col("event_time").alias("ordered_at"),
        "dimension_channel",
        *_amount_features(events.payload_amount()),
        when(payload.number("data.items_count") > 0, item_count)
        .otherwise(0.0)
        .alias("items"),
    )
    order_facts = current_events.select(
        "order_id",
        when(events.is_order(), order_struct).alias("order"),
        when(events.is_refund(), col("event_time")).alias("refunded_at"),
    )
    is_history = col("ordered_at") < lit(cutoff)
    scaled_order_age = (
        seconds_between("ordered_at", lit(cutoff)) / _TYPICAL_REFUND_DELAY
    )
    orders = materialize(
        order_facts.groupBy("order_id")
        .agg(F.min("order").alias("order"), F.min("refunded_at").alias("refunded_at"))
        .filter(col("order").isNotNull())
        .select("order_id", "order.*", "refunded_at")
        .withColumns(
            {
                "no_items": (col("items") == 0).cast("double"),
                "unripe": when(is_history, exp(-scaled_order_age)).otherwise(0.0),
                "is_history": is_history,
                "refunded_in_time": (col("refunded_at") < lit(cutoff)).eqNullSafe(True),
            }
        )
    )
    feature_columns = [
        "dimension_channel",
        "log_amount",
        "no_amount",
        "items",
        "no_items",
        "unripe",
    ]
    return _fit_and_score(orders, feature_columns, "refunded_in_time").select(
        "order_id",
        "ordered_at",
        col("score").alias("refund_probability"),
        col("refunded_at").isNotNull().alias("was_refunded"),
    )


def _amount_features(amount: Column) -> list[Column]:
    log_amount = when(amount > 0, log1p(least(amount, lit(_MAX_AMOUNT))))
    return [
        coalesce(log_amount, lit(0.0)).alias("log_amount"),
        log_amount.isNull().cast("double").alias("no_amount"),
    ]


def _fit_and_score(
    df: DataFrame, feature_columns: Sequence[str], label_column: str
) -> DataFrame:
    """Train on the rows marked ``is_history`` and return the remaining rows with a ``score``.

    If either class is missing from the training data, no model can be fitted and every row is
    scored with the Laplace-smoothed positive rate.
    """
    training_df = df.filter("is_history").withColumn(
        "label", col(label_column).cast("double")
    )
    scoring_df = df.filter(~col("is_history"))
    row_count, positive_count = training_df.agg(
        count("*"), count_if(label_column)
    ).first()
    if positive_count in (0, row_count):
        return scoring_df.withColumn(
            "score", lit((positive_count + 1) / (row_count + 2))
        )
    hasher = FeatureHasher(
        inputCols=feature_columns, outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    regression = LogisticRegression(regParam=10 / row_count, maxIter=30, tol=1e-4)
    model = regression.fit(hasher.transform(training_df))
    predictions = model.transform(hasher.transform(scoring_df))
    return predictions.withColumn("score", vector_to_array("probability")[1])
