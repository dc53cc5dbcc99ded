"""Domain constants and business rules for KPI calculations."""

from dataclasses import dataclass

ORDER_TOPIC = "order_topic"
PAYMENT_TOPIC = "payment_topic"
TOPICS = (ORDER_TOPIC, PAYMENT_TOPIC)
PROCESSOR_GROUP = "metrics-processor"

# Recognized event types. Other types are counted but do not contribute to monetary metrics.
ORDER = "order"
PAYMENT = "payment"
REFUND = "payment_refund"

# Source systems whose orders count towards gross merchandise value (GMV).
GMV_SOURCES = ("LowLoadTest", "HighLoadTest")

# Sales channels expected from producers.
CHANNELS = ("Web", "Mobile_App", "Retail_Store", "Partner_API")

# Placeholders stored for a missing id, a JSON null and a missing channel.
ABSENT_ID = ""
NULL_LABEL = "None"
UNKNOWN_CHANNEL = "Unknown"
MISSING_IDS = (ABSENT_ID, NULL_LABEL)

# Service-level objectives: seconds from publish to queryable metric, and events per second.
LATENCY_TARGET = 5
THROUGHPUT_TARGET = 100


@dataclass(frozen=True)
class MoneyRules:
    """Rules that determine which amounts count as GMV and refunds.

    Attributes:
        gmv_sources: source systems whose orders count as GMV; None includes every source.
        nested_amounts: fall back to ``data.amount`` when there is no top-level amount.
    """

    gmv_sources: tuple[str, ...] | None = GMV_SOURCES
    nested_amounts: bool = False


DEFAULT_MONEY_RULES = MoneyRules()


@dataclass(frozen=True)
class Corrections:
    """Optional corrections to the live KPI logic, each of which can be enabled independently.

    Attributes:
        deduplicate: count only the current version of each event.
        nested_amounts: fall back to ``data.amount`` when there is no top-level amount.
        all_sources: include orders from every source system in GMV.
        skip_missing_ids: exclude missing-id placeholders from user and order counts.
        true_distinct: count a channel's distinct ids across all event types, not the per-type max.
    """

    deduplicate: bool = False
    nested_amounts: bool = False
    all_sources: bool = False
    skip_missing_ids: bool = False
    true_distinct: bool = False

    @property
    def money(self) -> MoneyRules:
        return MoneyRules(
            None if self.all_sources else GMV_SOURCES, self.nested_amounts
        )


ALL_CORRECTIONS = Corrections(
    deduplicate=True,
    nested_amounts=True,
    all_sources=True,
    skip_missing_ids=True,
    true_distinct=True,
)
