from os.path import relpath
from uuid import uuid4

import pytest

from shoptally.extensions import Dimension, Measure
from shoptally.jobs.compaction import compact_metrics
from shoptally.jobs.merging import merge_into_metrics
from shoptally.reports.kpis import channel_kpis
from shoptally.sources.catalog import KPI_VIEW_NAME, METRICS_NAME, Catalog
from shoptally.sources.dataset import Dataset
from shoptally.sources.store import Store
from tests.builders import (
    make_event,
    create_messages_df,
    make_messages,
    state,
    create_states_df,
)
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture
def catalog(spark, tmp_path):
    """Return a catalog for a store at a relative path that needs quoting in SQL."""
    catalog = Catalog(
        Store(spark, relpath(tmp_path / "the shop's store")), f"test_{uuid4().hex}"
    )
    catalog.setup()
    return catalog


def test_sql_view_matches_dataframe_report_after_store_updates(spark, catalog, odd_dir):
    dataset = Dataset(spark, odd_dir)
    store = catalog.store
    store.metrics.append(dataset.states())
    merge_into_metrics(store, dataset.messages(), "new")
    expected_df = channel_kpis(store.metrics.read())
    assert catalog.relation(KPI_VIEW_NAME).dtypes == expected_df.dtypes
    assert_same_rows(catalog.relation(KPI_VIEW_NAME), expected_df)
    minutes = collect_rows(catalog.relation(KPI_VIEW_NAME), "time_window")
    assert minutes == sorted(minutes, reverse=True)
    compact_metrics(store)
    assert_same_rows(
        spark.sql(f"SELECT * FROM {catalog.database}.{KPI_VIEW_NAME}"), expected_df
    )


def test_reader_sees_appends_from_other_writers_without_rerunning_setup(spark, catalog):
    reader_session = spark.newSession()
    table_name = f"{catalog.database}.{METRICS_NAME}"
    assert reader_session.table(table_name).count() == 0
    Store(spark, catalog.store.root).metrics.append(
        create_states_df(spark, [state(), state()])
    )
    assert reader_session.table(table_name).count() == 2
    catalog.setup()
    assert reader_session.table(table_name).count() == 2


def test_view_stays_consistent_during_compaction(spark, catalog, monkeypatch):
    catalog.store.metrics.append(create_states_df(spark, [state(), state(events=4)]))
    pre_compaction_df = catalog.relation(KPI_VIEW_NAME)
    original_sql = Catalog._sql
    observed = []

    def execute_and_record_view(self, statement):
        result = original_sql(self, statement)
        observed.append(
            collect_rows(catalog.relation(KPI_VIEW_NAME), "total_events_count")
        )
        return result

    monkeypatch.setattr(Catalog, "_sql", execute_and_record_view)
    compact_metrics(catalog.store)
    assert len(observed) >= 2 and all(rows == [(5,)] for rows in observed)
    assert collect_rows(pre_compaction_df, "total_events_count") == [(5,)]


def test_extension_columns_propagate_to_table_and_view(spark, catalog):
    store = catalog.store
    default = "it's {not} \\ ${known}"
    store.metrics.append(create_states_df(spark, [state()]))
    store.extend(Dimension("region", "region", default))
    store.extend(Measure("shipping", "shipping_fee"))
    messages_df = create_messages_df(
        spark, make_messages([make_event(region="north", shipping_fee=4.5)])
    )
    merge_into_metrics(store, messages_df, "new")
    metrics_df = catalog.relation(METRICS_NAME).select("region", "total_shipping_state")
    assert_same_rows(metrics_df, [(default, 0.0), ("north", 4.5)])
    assert collect_rows(catalog.relation(KPI_VIEW_NAME), "total_shipping_sum") == [
        (4.5,)
    ]


def test_setup_rejects_tables_owned_by_another_store(spark, catalog, tmp_path):
    with pytest.raises(ValueError, match="does not belong"):
        Catalog(Store(spark, str(tmp_path / "other")), catalog.database).setup()


def test_rejects_sql_injection_in_database_name(store):
    with pytest.raises(ValueError, match="plain database name"):
        Catalog(store, "shop; SELECT 1")
