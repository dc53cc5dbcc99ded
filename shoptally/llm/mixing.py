"""Mixing sources to target weights by weighted fair queueing, in built-in functions only.

Each source is a queue of its documents, shuffled anew for every epoch. A document's virtual finish
time is the words of its queue up to and including it, divided by the source's target. Sorting all
queues by that time interleaves them so that every prefix of the mix has the target proportions
(Demers, Keshav and Shenker, SIGCOMM 1989), and the mix ends where the budget is spent.

Neither running total is summed in one task. Queues are cut into ranges of the shuffle key, and the
mix into ranges of virtual time, over which its words spread evenly by construction.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shoptally.llm.documents import with_join_hint, columns_except
from shoptally.llm.units import WORD_PATTERN
from shoptally.operators.joins import lookup
from shoptally.operators.running import with_running_total
from shoptally.session import get_shuffle_partitions
from shoptally.workspace import materialize

_RANGES_PER_TASK = 16
_ROWS_PER_RANGE = 16

# Gives the weight as an expression over a table with one row per ``source``.
Weights = Callable[[], Column]


def weights_by_name(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Weights:
    """The given weight for each named source, None being the null one, and ``others`` otherwise."""
    return lambda: coalesce(
        *(
            when(col("source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        ),
        lit(others),
    )


def weights_round_robin(weights: Sequence[float]) -> Weights:
    """The given weights, over and over, for the sources in code point order with null last."""

    def weight() -> Column:
        place = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        return array(*map(lit, weights))[place % len(weights)]

    return weight


@dataclass(frozen=True)
class MixConfig:
    """The sources share ``budget`` times the corpus's words by their ``weights``.

    No source is read more than ``epochs`` times. What it then lacks is shared among the others by
    weight. A source whose weight is null or not positive is left out.
    """

    weights: Weights
    budget: float = 1.0
    epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if self.budget < 0 or self.epochs < 1:
            raise ValueError(
                "budget must not be negative, and epochs must be at least 1"
            )


def mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """The mixed corpus in order: a row for each time that a document is taken.

    Adds the ``epoch`` from 0, the document's ``size`` in words, and its ``position``, the number
    of words before it in the mix. Documents without words are not taken. Rows that agree in id,
    source and text are taken together and share a position.
    """
    slots = materialize(
        _Schedule(docs, recipe)
        .taken.groupBy("key")
        .agg(collect_list(struct("epoch", "size", "position")).alias("slots"))
    )
    return (
        docs.join(with_join_hint(slots), _document_key(docs) == slots["key"])
        .select(
            *columns_except(docs, ["epoch", "size", "position"]), inline(slots["slots"])
        )
        .orderBy("position")
    )


def mix_report(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Per row its ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``.

    All are in words, which ASCII white space separates; ``taken`` counts repeats. A source misses
    its target by about a document. A null text has size 0, and a null source is a source of its
    own. Ties are settled by id and content, so reruns agree. Other columns are ignored.
    """
    schedule = _Schedule(docs, recipe)
    taken = schedule.taken.groupBy("key").agg(F.sum("size").alias("taken"))
    return (
        lookup(schedule.sized, materialize(taken), ["key"], "left")
        .select("key.doc_id", "queue.source", "size", "source_size", "target", "taken")
        .fillna({"taken": 0})
    )


class _Schedule:
    """``sized`` has every row with its target, and ``taken`` every turn within the budget."""

    def __init__(self, docs: DataFrame, recipe: MixConfig):
        size = regexp_count(coalesce(docs["text"], lit("")), lit(WORD_PATTERN))
        # Structs compare equal when both hold null, so the null source joins like any other.
        queue = struct(docs["source"].cast("string").alias("source"))
        sizes = materialize(
            docs.select(_document_key(docs), queue, size.cast("long")).toDF(
                "key", "queue", "size"
            )
        )
        targets = materialize(_allocate_targets(sizes, recipe))
        self.sized = lookup(sizes, targets, ["queue"], matches="documents")

        tasks = get_shuffle_partitions(docs.sparkSession)
        turns = materialize(_compute_finish_times(self.sized, recipe, tasks))
        # Turns after time 1 only fill what whole documents leave of the budget.
        late = col("finish") > 1
        time = when(late, 1 + log("finish")).otherwise(col("finish"))
        time_range = floor(time * tasks * _RANGES_PER_TASK)
        in_order = turns.withColumn("order", struct("finish", "key", "epoch"))
        self.taken = (
            with_running_total(in_order, [], "order", "words", time_range)
            .filter(col("running_total") <= col("budget"))
            .withColumn("position", col("running_total") - col("words"))
        )


def _document_key(docs: DataFrame) -> Column:
    content = xxhash64(docs["source"].isNull(), docs["source"], docs["text"])
    return struct(docs["doc_id"].alias("doc_id"), content.alias("content"))


def _allocate_targets(sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """Fill the sources like vessels, each to the lesser of its capacity and level times weight.

    If the first few in order of capacity per weight are full, the others share the rest of the
    budget. Assuming too few or too many to be full gives a lower level than the true one, so the
    greatest is right. These windows see one row per source.
    """
    by_room = Window.orderBy(try_divide("capacity", "weight"), "queue")
    everything = by_room.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def before(name: str) -> Column:
        return F.sum(name).over(by_room) - col(name)

    weight = greatest(recipe.weights().cast("double"), lit(0.0))
    capacity = when(col("weight") > 0, col("source_size") * recipe.epochs).otherwise(0)
    open_weight = F.sum("weight").over(everything) - before("weight")
    target = least(col("capacity"), F.max("level").over(everything) * col("weight"))
    return (
        sizes.groupBy("queue")
        .agg(F.sum("size").alias("source_size"), count("*").alias("documents"))
        .withColumn("source", col("queue.source"))
        .withColumn("weight", weight)
        .withColumn("capacity", capacity)
        .withColumn(
            "budget", F.sum("source_size").over(everything) * float(recipe.budget)
        )
        .withColumn(
            "level", try_divide(col("budget") - before("capacity"), open_weight)
        )
        .select("queue", "documents", "source_size", "budget", target.alias("target"))
    )


def _compute_finish_times(sized: DataFrame, recipe: MixConfig, tasks: int) -> DataFrame:
    """A turn for every document and epoch, with its ``words`` and virtual ``finish`` time."""
    draw = shiftrightunsigned(xxhash64(lit(recipe.seed), "epoch", "key"), 32)
    ranges = least(ceil(col("documents") / _ROWS_PER_RANGE), lit(tasks))
    queued = (
        sized.filter((col("size") > 0) & (col("target") > 0))
        .groupBy(*sized.columns)
        .agg(F.sum("size").alias("words"))
        .withColumn("epoch", explode(sequence(lit(0), lit(recipe.epochs - 1))))
        .withColumn("order", struct(draw.alias("draw"), "key"))
    )
    part = shiftright(col("order.draw") * ranges, 32)
    finish = (col("epoch") * col("source_size") + col("running_total")) / col("target")
    return with_running_total(
        queued, ["queue", "epoch"], "order", "words", part
    ).select("key", "epoch", "size", "words", "budget", finish.alias("finish"))
