"""Aggregation of metric states at several granularities at once, such as hour, day and month."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, inline, struct

from shoptally.operators.states import (
    get_id_kinds,
    has_only_id_lists,
    merge_states,
    get_sum_columns,
    get_total_column_name,
    totals,
    drop_id_columns,
)


def aggregate_by_levels(
    states: DataFrame, keys: Sequence[str], levels: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Compute totals per level. Each level maps the same output names to expressions over ``keys``.

    Grouping sets would shuffle every id once per level. Instead, id lists are exploded,
    deduplicated per key to reduce skew from hot ids, and repartitioned by id. Each level is then
    deduplicated within those partitions, so shuffle volume does not grow with the number of levels.
    """
    level_keys = list(levels[0])
    exploded_levels = inline(
        array(
            *[
                struct(*[level[name].alias(name) for name in level_keys])
                for level in levels
            ]
        )
    )

    def expand_levels(df: DataFrame) -> DataFrame:
        return df.select(
            exploded_levels, *[name for name in df.columns if name not in keys]
        )

    if not has_only_id_lists(states):
        return totals(expand_levels(merge_states(states, keys)), level_keys)

    id_kinds = get_id_kinds(states)
    sums_and_ids = expand_levels(merge_states(drop_id_columns(states), keys))
    for kind in id_kinds:
        ids = states.select(*keys, explode(f"{kind}_state").alias(kind)).distinct()
        level_ids = expand_levels(ids.repartition(kind)).distinct()
        sums_and_ids = sums_and_ids.unionByName(level_ids, allowMissingColumns=True)
    return sums_and_ids.groupBy(level_keys).agg(
        *[
            F.sum(name).alias(get_total_column_name(name))
            for name in get_sum_columns(states)
        ],
        *[count(kind).alias(f"{kind}_count") for kind in id_kinds],
    )
