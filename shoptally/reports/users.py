"""User reports built from the archive."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    datediff,
    desc,
    inline,
    lit,
    row_number,
)

from shoptally.functions import events
from shoptally.functions.clock import utc_date
from shoptally.operators.components import connected_components
from shoptally.operators.joins import lookup
from shoptally.operators.versions import get_current_events, get_current_headers
from shoptally.rules import ORDER, DEFAULT_MONEY_RULES, MoneyRules
from shoptally.workspace import materialize


def top_by_gmv(
    archive: DataFrame, rules: MoneyRules = DEFAULT_MONEY_RULES, count: int = 10
) -> DataFrame:
    """Return the top ``count`` known users by GMV per day and channel.

    Each task keeps only its local top N before the ranking shuffle.
    """
    orders = get_current_events(archive, ORDER).filter(
        events.is_known_id("user_id") & events.has_gmv_source(rules)
    )
    event_date = utc_date("event_time").alias("event_date")
    user_totals = orders.groupBy(event_date, "dimension_channel", "user_id").agg(
        F.round(F.sum(events.gmv(rules)), 2).alias("gmv"),
        F.count("*").alias("order_events"),
    )
    window = Window.partitionBy("event_date", "dimension_channel").orderBy(
        desc("gmv"), "user_id"
    )
    return (
        user_totals.withColumn("user_rank", row_number().over(window))
        .filter(col("user_rank") <= count)
        .select(
            "event_date",
            "dimension_channel",
            "user_rank",
            "user_id",
            "gmv",
            "order_events",
        )
    )


def cohort_retention(archive: DataFrame) -> DataFrame:
    """Compute daily buyer retention for cohorts defined by first order date."""
    orders = get_current_headers(archive).filter(
        events.is_order() & events.is_known_id("user_id")
    )
    user_days = orders.groupBy("user_id", utc_date("event_time").alias("day")).count()
    cohort_days = (
        user_days.withColumn(
            "cohort_date", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_date", datediff("day", "cohort_date").alias("day_number"))
        .agg(F.count("*").alias("active_users"), F.sum("count").alias("order_events"))
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return cohort_days.select(
        "cohort_date",
        "day_number",
        cohort_size.alias("cohort_size"),
        "active_users",
        "order_events",
        (col("active_users") / cohort_size).alias("retention"),
    )


def heavy_hitters(archive: DataFrame, share: float = 0.01) -> DataFrame:
    """Find users with at least ``share`` of a topic's stored rows; some just below may be included.

    A frequent-items sketch does this in one pass without shuffling by user. With 100 / ``share``
    counters its error is under 4% of the threshold, well within the 10% tolerance used here.
    """
    k = ceil(2 / share)
    max_items_tracked = ceil(100 / share)
    top_users = call_function("approx_top_k", "user_id", lit(k), lit(max_items_tracked))
    topic_stats = archive.groupBy("event_source").agg(
        top_users.alias("leaders"), F.count("*").alias("source_rows")
    )
    candidates = topic_stats.select(
        "event_source",
        inline("leaders").alias("user_id", "estimated_rows"),
        "source_rows",
    )
    return candidates.filter(col("estimated_rows") >= col("source_rows") * share * 0.9)


def linked_groups(archive: DataFrame) -> DataFrame:
    """Group users into connected components via shared orders, identified by minimum user id.

    An order's users are linked only to its minimum user id rather than pairwise. The order is
    also attributed to that user when counting a group's orders.
    """
    headers = get_current_headers(archive).filter(
        events.is_known_id("user_id") & events.is_known_id("order_id")
    )
    pairs = materialize(headers.select("order_id", "user_id").distinct())
    orders = materialize(
        pairs.groupBy("order_id").agg(
            F.min("user_id").alias("owner"), F.count("*").alias("users")
        )
    )
    shared_orders = orders.filter(col("users") > 1)
    edges = lookup(pairs, shared_orders, ["order_id"], matches="users").select(
        "user_id", "owner"
    )
    components = connected_components(edges.toDF("node", "neighbour")).toDF(
        "user_id", "component"
    )

    order_owners = orders.select(col("owner").alias("user_id"), lit(1).alias("orders"))
    members = materialize(
        pairs.select("user_id", lit(0).alias("orders"))
        .unionByName(order_owners)
        .groupBy("user_id")
        .agg(F.sum("orders").alias("orders"))
        .join(components, "user_id", "left")
        .withColumn("component", coalesce("component", "user_id"))
    )
    group_stats = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("orders").alias("group_orders"),
    )
    user_groups = lookup(
        members, materialize(group_stats), ["component"], matches="group_size"
    )
    return user_groups.drop("component", "orders")
