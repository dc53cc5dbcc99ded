import pytest

from shoptally.extensions import Dimension, Measure
from shoptally.jobs.compaction import compact_metrics
from shoptally.jobs.rebuilding import backfill_metrics
from shoptally.operators.states import totals
from shoptally.reports.kpis import channel_kpis
from shoptally.schemas import MESSAGES
from shoptally.sources.store import Store
from shoptally.streaming.processor import Processor
from shoptally.streaming.runner import StreamSettings
from tests.builders import StreamFeeder, make_event, create_messages_df, make_messages
from tests.compare import assert_same_rows, collect_rows

REGION = Dimension("region", field="region")
ITEMS = Measure("items", field="data.items_count")


def test_jobs_automatically_preserve_and_populate_extension_columns(spark, store):
    def ingest(label, *payloads):
        Processor(Store(spark, store.root)).run_once(
            create_messages_df(spark, make_messages(payloads)), label
        )

    def get_totals_by_region():
        totals_df = totals(store.metrics.read())
        return totals_df.select("region", "total_events_count", "total_items_sum")

    ingest("before", make_event(region="north", data={"items_count": 1}))
    store.extend(REGION)
    store.extend(ITEMS)
    ingest(
        "after",
        make_event(
            event_id="e2", user_id="u2", region="north", data={"items_count": 2}
        ),
        make_event(event_id="e3", user_id="u3", region=None, data={"items_count": "3"}),
    )

    compact_metrics(Store(spark, store.root))
    assert_same_rows(
        get_totals_by_region(), [("N/A", 1, 0.0), ("north", 1, 2.0), ("None", 1, 0.0)]
    )
    backfill_metrics(Store(spark, store.root), [202603])
    assert_same_rows(get_totals_by_region(), [("north", 2, 3.0), ("None", 1, 0.0)])
    kpis_df = channel_kpis(store.metrics.read())
    assert collect_rows(kpis_df, "unique_users_count", "total_items_sum") == [(3, 3.0)]


def test_running_processor_picks_up_new_dimension(spark, store, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, MESSAGES)
    settings = StreamSettings(str(tmp_path / "checkpoint"), interval_seconds=0.1)
    query = Processor(store).start(feeder.stream, settings)
    try:
        feeder.add(make_messages([make_event(region="north")]))
        query.processAllAvailable()
        Store(spark, store.root).extend(REGION)
        feeder.add(make_messages([make_event(region="south")], first_offset=1))
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(store.metrics.read().select("region"), [("N/A",), ("south",)])


def test_extend_is_idempotent_and_rejects_conflicting_definitions(store):
    store.extend(REGION)
    store.extend(REGION)
    assert store.extensions() == [REGION]
    with pytest.raises(ValueError, match="another definition"):
        store.extend(Dimension("region", field="country"))


@pytest.mark.parametrize(
    ("kind", "name", "field"),
    [
        (Dimension, "user_id", "user"),
        (Dimension, "us_state", "state"),
        (Dimension, "Region", "region"),
        (Dimension, "region", "data..region"),
        (Measure, "gmv", "amount"),
        (Measure, "refund", "amount"),
        (Measure, "fee", "it's"),
    ],
)
def test_rejects_invalid_definitions(kind, name, field):
    with pytest.raises(ValueError):
        kind(name, field)
