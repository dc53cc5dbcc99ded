"""End-to-end tests for the command-line interface."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from shoptally.cli import PLANS, main
from shoptally.reports.menu import STORE_REPORTS
from shoptally.rules import DEFAULT_MONEY_RULES
from shoptally.sources.brokers import FolderBroker
from shoptally.sources.dataset import Dataset
from shoptally.sources.store import Store
from shoptally.streaming.menu import LIVE_VIEWS
from tests.builders import make_event, create_messages_df, make_messages
from tests.compare import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a CLI runner. With ``result=True``, it reads ``--output`` back as a DataFrame."""

    def run_command(*args, result=False):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        main([*map(str, args), *(["--output", output_path] if result else [])], spark)
        return spark.read.parquet(output_path) if result else None

    return run_command


@pytest.fixture(scope="module")
def topics(run, data_root, tmp_path_factory):
    topics_dir = tmp_path_factory.mktemp("topics")
    for _ in ("sent", "sent again"):
        run("publish", data_root / "sf0.001" / "producer_records.parquet", topics_dir)
    return topics_dir


def test_ingest_and_repair_end_to_end(run, topics, tmp_path, capsys):
    store_dir = tmp_path / "store"
    run("setup", store_dir, "--database", "cli_test")
    run("add-dimension", store_dir, "sender", "source")
    run("add-measure", store_dir, "items", "data.items_count")
    run("ingest", store_dir, topics, "--catch-up")

    def query_event_count():
        statement = (
            "SELECT sum(total_events_count) AS n FROM metrics_aggregated_minutely"
        )
        return collect_rows(
            run("sql", store_dir, statement, "--database", "cli_test", result=True)
        )

    assert query_event_count() == collect_rows(
        run("report", store_dir, "row-count", result=True)
    )
    assert not run("repair", store_dir, result=True).isEmpty()
    assert query_event_count() == collect_rows(
        run("report", store_dir, "event-count", result=True)
    )
    run("compact", store_dir)
    assert run("report", store_dir, "reconciliation", result=True).isEmpty()

    run("unique-users", store_dir, "--limit", 3)
    run("status", store_dir)
    stdout = capsys.readouterr().out
    assert "unique_users_count" in stdout and "retired" in stdout


def test_store_can_be_rebuilt_from_backup(run, data_root, tmp_path):
    source_dir, restored_dir, backup_dir = (
        tmp_path / name for name in ("old", "new", "backup")
    )
    run("import", source_dir, data_root / "sf0.001")
    run("backup", source_dir, backup_dir)
    run("restore", restored_dir, backup_dir)
    for store_dir in (source_dir, restored_dir):
        run("backfill", store_dir, 202601, 202602, 202603, 202604)
    assert_same_rows(
        *(
            run("report", store_dir, "channel-kpis", result=True)
            for store_dir in (source_dir, restored_dir)
        )
    )


def test_live_view_matches_batch_report(run, topics, tmp_path):
    run("live", "channel-kpis", topics, tmp_path / "live", "--catch-up")
    run("merge", tmp_path / "store", topics, "all")
    assert_same_rows(
        run("show-live", "channel-kpis", tmp_path / "live", result=True),
        run("report", tmp_path / "store", "channel-kpis", result=True),
    )


def test_live_view_respects_topic_and_money_rule_options(spark, run, tmp_path):
    messages = make_messages([make_event(source="Till")], topic="sales")
    FolderBroker(spark, str(tmp_path / "topics"), ["sales"]).publish(
        create_messages_df(spark, messages)
    )
    options = ("--catch-up", "--all-sources", "--order-topic", "sales")
    run("live", "channel-kpis", tmp_path / "topics", tmp_path / "live", *options)
    result_df = run("show-live", "channel-kpis", tmp_path / "live", result=True)
    assert collect_rows(result_df, "total_gmv_sum") == [(10.0,)]


def test_compaction_covers_all_tables_and_preserves_running_totals(
    spark, run, tmp_path
):
    messages_df = create_messages_df(
        spark, make_messages([make_event(), make_event(), None])
    )
    FolderBroker(spark, str(tmp_path / "topics")).publish(messages_df)
    run("ingest-once", tmp_path / "store", tmp_path / "topics", "all")
    run("compact", tmp_path / "store")
    store = Store(spark, str(tmp_path / "store"))
    assert not any(table.snapshot().uncompacted_months() for table in store.tables)
    running_totals_df = STORE_REPORTS["day-to-date"](store)
    assert collect_rows(
        running_totals_df, "events_to_date", "gmv_to_date", "users_to_date"
    ) == [(2, 20.0, 1)]


def test_every_live_view_accepts_its_input(spark, odd_dir, tmp_path):
    messages_df = Dataset(spark, odd_dir).messages()
    for name, (view_type, prepare_input) in LIVE_VIEWS.items():
        input_df = prepare_input(messages_df, DEFAULT_MONEY_RULES)
        assert not view_type(spark, str(tmp_path / name)).transform(input_df).isEmpty()


def test_every_report_runs_on_a_store(spark, run, topics, tmp_path):
    run("ingest-once", tmp_path, topics, "all")
    store = Store(spark, str(tmp_path))
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = pool.map(
            lambda report: collect_rows(report(store)), STORE_REPORTS.values()
        )
    empty_reports = {name for name, rows in zip(STORE_REPORTS, results) if not rows}
    assert empty_reports <= {"spikes", "corrections", "reused-ids", "quarantine"}


def test_missing_path_fails_without_modifying_store(run, topics, tmp_path, capsys):
    store_dir = tmp_path / "store"
    missing_dir = tmp_path / "nowhere"
    run("upsert", store_dir, topics, "all")
    count_before = collect_rows(run("report", store_dir, "row-count", result=True))
    for command in (
        ("report", missing_dir, "row-count"),
        ("reprocess", store_dir, missing_dir, "2026-04-06", "2026-04-07"),
    ):
        with pytest.raises(SystemExit):
            run(*command)
        assert "nowhere" in capsys.readouterr().err
    assert (
        collect_rows(run("report", store_dir, "row-count", result=True)) == count_before
    )


def test_every_plan_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "plans.md").read_text(
        encoding="utf-8"
    )
    for name, plan in PLANS.items():
        assert f"| `{name}` | {plan.__doc__.splitlines()[0]} |" in guide
