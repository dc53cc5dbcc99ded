"""Column expressions for classifying events, validating IDs and computing amounts.

These read the ``event_type`` column and the payload parsed by ``payload.with_payload``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from shoptally.functions import payload
from shoptally.rules import (
    MISSING_IDS,
    ORDER,
    PAYMENT,
    REFUND,
    DEFAULT_MONEY_RULES,
    MoneyRules,
)


def is_order() -> Column:
    return col("event_type") == ORDER


def is_payment() -> Column:
    return col("event_type") == PAYMENT


def is_refund() -> Column:
    return col("event_type") == REFUND


def is_settling_payment() -> Column:
    """Match payments that are not failed or pending, treating a missing status as success."""
    status = coalesce(payload.get_string("data.status"), lit("success"))
    return is_payment() & ~status.isin("failed", "pending")


def is_known_id(id_column: str) -> Column:
    """Check that the column contains an actual ID rather than a missing-value placeholder."""
    return ~col(id_column).isin(*MISSING_IDS)


def has_gmv_source(rules: MoneyRules = DEFAULT_MONEY_RULES) -> Column:
    if rules.gmv_sources is None:
        return lit(True)
    return coalesce(payload.get_string("source").isin(*rules.gmv_sources), lit(False))


def payload_amount() -> Column:
    """Return ``amount``, falling back to ``data.amount``, or null if neither is a JSON number."""
    return coalesce(payload.number("amount"), payload.number("data.amount"))


def value() -> Column:
    """Return the payload amount, defaulting to 0."""
    return coalesce(payload_amount(), lit(0.0))


def effective_amount(rules: MoneyRules = DEFAULT_MONEY_RULES) -> Column:
    """Return the amount used for GMV and refunds, or null if the event has none."""
    return payload_amount() if rules.nested_amounts else payload.number("amount")


def gmv(rules: MoneyRules = DEFAULT_MONEY_RULES) -> Column:
    """Return the event's GMV: the amount for an order from an eligible source, otherwise 0."""
    return _amount_if(is_order() & has_gmv_source(rules), rules)


def refund(rules: MoneyRules = DEFAULT_MONEY_RULES) -> Column:
    """Return the amount for a refund from any source or topic, otherwise 0."""
    return _amount_if(is_refund(), rules)


def with_money(
    archive: DataFrame, rules: MoneyRules = DEFAULT_MONEY_RULES
) -> DataFrame:
    """Add ``gmv`` and ``refunds`` columns to archive rows and drop the payload."""
    parsed_df = payload.with_payload(payload.prune_payloads(archive, ORDER, REFUND))
    amounts_df = parsed_df.withColumns({"gmv": gmv(rules), "refunds": refund(rules)})
    return amounts_df.drop(payload.TEXT, payload.PARSED)


def _amount_if(condition: Column, rules: MoneyRules) -> Column:
    return coalesce(when(condition, effective_amount(rules)), lit(0.0))
