"""Quality filtering based on tokenizer fertility.

Public vocabularies are trained on ordinary text. Low-quality text has an unusual ratio of
characters to tokens, a high byte fallback rate, or low token entropy. Expected values depend on the
language and, for entropy, on the length. Each document is therefore checked against a tolerance
band around the median of its *peer group*: documents with the same language and length class or, if
there are too few, the same script and length class. Bands are computed from corpus-wide histograms.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    rint,
    size,
    struct,
    when,
)

from shoptally.llm.documents import utf8
from shoptally.llm.tasks import Columns, apply_kernel
from shoptally.llm.text_measures import METRICS_SCHEMA, TextMetricsCalculator
from shoptally.llm.vocabularies import Vocabulary
from shoptally.operators.joins import lookup
from shoptally.workspace import materialize

_STATISTICS = ("chars_per_token", "fallback_share", "token_entropy")
_PEER_GROUP_COLUMNS = ("lang", "script")
_BINS_PER_UNIT = 200
_LONGEST_CLASS = 9
_BATCH_BYTES = 1024 * 1024


@dataclass(frozen=True)
class ToleranceBand:
    """Minimum tolerances for a statistic ``below`` and ``above`` its peer group median.

    None leaves that side unbounded. With too few peers, the absolute ``limits`` apply instead.
    """

    below: float | None
    above: float | None
    limits: tuple[float, float]


@dataclass(frozen=True)
class FertilityRules:
    """Thresholds for the fertility filter.

    Each tolerance widens to ``spreads`` interquartile ranges when that exceeds its minimum.
    Languages sharing a script vary, so minimums for script groups are scaled by ``script_slack``.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_peers: int = 15
    spreads: float = 3.0
    script_slack: float = 2.5
    bands: Mapping[str, ToleranceBand] = field(
        default_factory=lambda: {
            "chars_per_token": ToleranceBand(below=0.2, above=0.6, limits=(0.2, 10.0)),
            "fallback_share": ToleranceBand(below=None, above=0.05, limits=(0.0, 0.95)),
            "token_entropy": ToleranceBand(
                below=0.55, above=None, limits=(3.0, float("inf"))
            ),
        }
    )


def evaluate_fertility(
    docs: DataFrame,
    vocabularies: Sequence[Vocabulary],
    rules: FertilityRules = FertilityRules(),
) -> DataFrame:
    """Return the ``doc_id``, ``lang``, text metrics and filter result for each row.

    Words are split on ASCII whitespace. ``base_failed`` flags texts with too few words or too many
    words in repeated windows; these are excluded from peer groups. ``out_of_band`` lists the token
    statistics outside their bounds. ``kept`` is true if both checks pass.

    Null or blank text scores 0 on all metrics and fails the base rules. A null or missing ``lang``
    falls back to the script's peer group. Texts are never truncated, and bounds are inclusive.
    Duplicate rows each count as a peer, an empty input produces no rows, and other columns are
    ignored.
    """
    calculator = docs.sparkSession.sparkContext.broadcast(
        TextMetricsCalculator(vocabularies)
    )
    metrics = apply_kernel(
        partial(_measure_texts, calculator),
        [utf8(docs["text"])],
        METRICS_SCHEMA,
        _BATCH_BYTES,
    )
    lang = docs["lang"] if "lang" in docs.columns else lit(None)
    word_count = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * word_count
    metrics_df = materialize(
        docs.select("doc_id", lang.cast("string").alias("lang"), inline(array(metrics)))
        .withColumn("base_failed", (word_count < rules.min_words) | is_repetitive)
        .withColumn(
            "length_class", least(floor(log2(word_count + 1)), lit(_LONGEST_CLASS))
        )
    )
    bounds_df = materialize(
        _compute_peer_bounds(metrics_df.filter(~col("base_failed")), rules)
    )

    def join_peer_bounds(df: DataFrame, peer_col: str) -> DataFrame:
        peer_bounds_df = bounds_df.filter(col("peers") == peer_col).select(
            col("name").alias(peer_col),
            "length_class",
            *(col(name).alias(f"{peer_col}_{name}") for name in _STATISTICS),
        )
        return lookup(df, peer_bounds_df, [peer_col, "length_class"], "left")

    def get_rejection_reason(statistic: str) -> Column:
        low, high = map(lit, rules.bands[statistic].limits)
        default_bounds = struct(low.alias("low"), high.alias("high"))
        bounds = coalesce(
            *(f"{peer_col}_{statistic}" for peer_col in _PEER_GROUP_COLUMNS),
            default_bounds,
        )
        return when(~col(statistic).between(bounds["low"], bounds["high"]), statistic)

    return (
        reduce(join_peer_bounds, _PEER_GROUP_COLUMNS, metrics_df)
        .withColumn(
            "out_of_band", array_compact(array(*map(get_rejection_reason, _STATISTICS)))
        )
        .withColumn("kept", ~col("base_failed") & (size("out_of_band") == 0))
        .select(*metrics_df.drop("length_class").columns, "out_of_band", "kept")
    )


def _measure_texts(meter: Broadcast, texts: list[bytes]) -> Columns:
    return meter.value.measure(texts)


def _compute_peer_bounds(metrics_df: DataFrame, rules: FertilityRules) -> DataFrame:
    """Compute ``(low, high)`` per statistic for each peer group with at least ``min_peers`` rows."""
    group_cols = ["peers", "name", "length_class"]
    peer_keys = [
        struct(lit(peer_col).alias("peers"), col(peer_col).alias("name"))
        for peer_col in _PEER_GROUP_COLUMNS
    ]
    histogram_window = Window.partitionBy(*group_cols, "statistic")
    histogram_df = (
        metrics_df.select("length_class", *_STATISTICS, inline(array(*peer_keys)))
        .filter(col("name").isNotNull())
        .unpivot(group_cols, list(_STATISTICS), "statistic", "value")
        .withColumn("value", rint(col("value") * _BINS_PER_UNIT) / _BINS_PER_UNIT)
        .groupBy(*group_cols, "statistic", "value")
        .count()
        .withColumn("rank", F.sum("count").over(histogram_window.orderBy("value")))
        .withColumn("total", F.sum("count").over(histogram_window))
        .filter(col("total") >= rules.min_peers)
    )
    tolerance_scale = when(col("peers") == "script", rules.script_slack).otherwise(1.0)

    def compute_bounds(statistic: str) -> Column:
        def quartile(n: int) -> Column:
            reaches_quartile = (col("statistic") == statistic) & (
                4 * col("rank") >= n * col("total")
            )
            return F.min(when(reaches_quartile, col("value")))

        def compute_tolerance(min_tolerance: float | None) -> Column:
            scaled_iqr = rules.spreads * (quartile(3) - quartile(1))
            return (
                lit(float("inf"))
                if min_tolerance is None
                else greatest(scaled_iqr, tolerance_scale * min_tolerance)
            )

        return struct(
            (quartile(2) - compute_tolerance(rules.bands[statistic].below)).alias(
                "low"
            ),
            (quartile(2) + compute_tolerance(rules.bands[statistic].above)).alias(
                "high"
            ),
        ).alias(statistic)

    return histogram_df.groupBy(*group_cols).agg(*map(compute_bounds, _STATISTICS))
