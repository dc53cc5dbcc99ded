"""Command-line interface: ``python -m shoptally <command> ...``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from inspect import getmembers, isfunction

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shoptally import schemas
from shoptally.extensions import Dimension, Measure
from shoptally.functions.clock import TimeRange, utc
from shoptally.jobs import backup, compaction, erasure, merging, rebuilding, recovery
from shoptally.operators.messages import encode_records
from shoptally.operators.offsets import get_group_offsets
from shoptally.plans import (
    analysis,
    dashboards,
    ingestion,
    live,
    maintenance,
    monitoring,
)
from shoptally.reports.kpis import latest_stored_unique_users
from shoptally.reports.menu import STORE_REPORTS
from shoptally.rules import (
    GMV_SOURCES,
    ORDER_TOPIC,
    PAYMENT_TOPIC,
    PROCESSOR_GROUP,
    MoneyRules,
)
from shoptally.session import build_session
from shoptally.sources.brokers import BATCH_SIZE, FolderBroker, KafkaBroker, open_broker
from shoptally.sources.catalog import Catalog
from shoptally.sources.dataset import Dataset
from shoptally.sources.store import Store
from shoptally.sources.table import Batch, ConflictError
from shoptally.streaming.menu import LIVE_VIEWS
from shoptally.streaming.processor import Processor
from shoptally.streaming.runner import StreamSettings

PLANS = {
    name: plan
    for module in (dashboards, ingestion, maintenance, live, monitoring, analysis)
    for name, plan in getmembers(module, isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}

_ARGUMENT_SPECS = {
    "store": {"help": "folder of the store"},
    "topics": {"help": "kafka://host:port, or a folder that stands in for the broker"},
    "data_dir": {"help": "folder of exported tables, each named <table>.parquet"},
    "records": {"help": "Parquet table of producer records"},
    "folder": {"help": "folder to write to or read from"},
    "label": {"help": "names this input; repeating a label adds nothing twice"},
    "start": {"type": utc, "help": "first event time, as ISO-8601"},
    "end": {"type": utc, "help": "first event time after the range"},
    "name": {"help": "name of the new column"},
    "field": {"help": "payload field to fill it from, such as data.items_count"},
    "users": {"help": "text file with one user id per line"},
    "statement": {"help": "Spark SQL"},
    "report": {
        "choices": STORE_REPORTS,
        "metavar": "report",
        "help": "one of %(choices)s",
    },
    "view": {"choices": LIVE_VIEWS, "metavar": "view", "help": "one of %(choices)s"},
    "plan": {"choices": PLANS, "metavar": "plan", "help": "one of %(choices)s"},
    "months": {"type": int, "nargs": "+", "metavar": "yyyyMM"},
    "--months": {
        "type": int,
        "nargs": "+",
        "metavar": "yyyyMM",
        "help": "default: all",
    },
    "--database": {
        "default": "shoptally",
        "help": "catalog database (default: %(default)s)",
    },
    "--all-sources": {
        "action": "store_true",
        "help": "count every sender's orders as GMV",
    },
    "--nested-amounts": {"action": "store_true", "help": "fall back on data.amount"},
    "--default": {"default": "N/A", "help": "value where the field is absent"},
    "--limit": {
        "type": int,
        "default": 10,
        "help": "number of minutes (default: %(default)s)",
    },
    "--checkpoint": {
        "help": "folder for the read position (default: inside the output)"
    },
    "--interval": {"type": float, "default": 1.0, "help": "seconds between batches"},
    "--batch-size": {
        "type": int,
        "default": BATCH_SIZE,
        "help": "most messages in a batch",
    },
    "--order-topic": {"default": ORDER_TOPIC, "help": "default: %(default)s"},
    "--payment-topic": {"default": PAYMENT_TOPIC, "help": "default: %(default)s"},
    "--partitions": {
        "type": int,
        "default": 1,
        "help": "Kafka partitions, if some lack a commit",
    },
    "--catch-up": {
        "action": "store_true",
        "help": "stop when all present messages are read",
    },
    "--take-over": {
        "metavar": "COMMITS",
        "help": "skip what this Parquet commit log has read",
    },
    "--group": {"default": PROCESSOR_GROUP, "help": "consumer group to take over from"},
    "--gather-every": {
        "type": float,
        "default": 300.0,
        "help": "seconds between gatherings",
    },
    "--rows": {
        "type": int,
        "default": 20,
        "help": "rows to print (default: %(default)s)",
    },
    "--output": {"help": "write the whole result to this new Parquet folder instead"},
}
_STREAM_OPTIONS = (
    "--checkpoint",
    "--interval",
    "--batch-size",
    "--catch-up",
    "--gather-every",
)
_TAKEOVER_OPTIONS = ("--take-over", "--group", "--partitions")
_TOPIC_OPTIONS = ("--order-topic", "--payment-topic")
_MONEY_OPTIONS = ("--all-sources", "--nested-amounts")
_RESULT_OPTIONS = ("--rows", "--output")

Command = Callable[[SparkSession, Namespace], DataFrame | None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def decorator(handler: Command) -> Command:
        _COMMANDS[name] = handler, arguments + (
            _TOPIC_OPTIONS if "topics" in arguments else ()
        )
        return handler

    return decorator


def _open_store(spark: SparkSession, args: Namespace) -> Store:
    store = Store(spark, args.store)
    if not store.exists():
        raise ValueError(f"there is no store at {store.root}")
    return store


def _open_or_create_store(spark: SparkSession, args: Namespace) -> Store:
    store = Store(spark, args.store)
    store.create()
    return store


def _open_broker(spark: SparkSession, args: Namespace) -> KafkaBroker | FolderBroker:
    return open_broker(spark, args.topics, (args.order_topic, args.payment_topic))


def _build_money_rules(args: Namespace) -> MoneyRules:
    return MoneyRules(None if args.all_sources else GMV_SOURCES, args.nested_amounts)


def _build_stream_settings(args: Namespace, output_dir: str) -> StreamSettings:
    interval = None if args.catch_up else args.interval
    return StreamSettings(args.checkpoint or f"{output_dir}/_checkpoint", interval)


@_register_command("setup", "store", "--database", *_MONEY_OPTIONS)
def _setup(spark: SparkSession, args: Namespace) -> None:
    """Create the tables and the KPI view if they are missing."""
    rules = (
        _build_money_rules(args) if args.all_sources or args.nested_amounts else None
    )
    Catalog(Store(spark, args.store, rules), args.database).setup()


@_register_command("import", "store", "data_dir")
def _import(spark: SparkSession, args: Namespace) -> None:
    """Import an exported archive and metrics table idempotently."""
    store = _open_or_create_store(spark, args)
    dataset = Dataset(spark, args.data_dir)
    store.load(dataset.archive(), dataset.states(), Batch(f"import/{dataset.folder}"))


@_register_command("publish", "records", "topics")
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish typed records to their topics as JSON."""
    records = spark.read.schema(schemas.PRODUCER_RECORDS).parquet(args.records)
    _open_broker(spark, args).publish(
        encode_records(records, args.order_topic, args.payment_topic)
    )


@_register_command("ingest", "store", "topics", *_STREAM_OPTIONS, *_TAKEOVER_OPTIONS)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Run streaming ingestion, compacting small files in the background."""
    store = _open_or_create_store(spark, args)
    broker = _open_broker(spark, args)
    offsets = None
    if args.take_over:
        commits = spark.read.schema(schemas.OFFSET_COMMITS).parquet(args.take_over)
        offsets = get_group_offsets(commits, args.group)
    if isinstance(broker, KafkaBroker):
        broker = replace(broker, partitions=args.partitions)
    messages = broker.stream(args.batch_size, offsets)
    query = Processor(store).start(messages, _build_stream_settings(args, store.root))
    compact_fn = partial(compaction.gather_recent, store)
    compaction.compact_while_streaming(compact_fn, query, args.gather_every)


@_register_command("ingest-once", "store", "topics", "label")
def _ingest_once(spark: SparkSession, args: Namespace) -> None:
    """Ingest all messages in the topics as a single batch."""
    messages = _open_broker(spark, args).read()
    Processor(_open_or_create_store(spark, args)).run_once(messages, args.label)


@_register_command(
    "live", "view", "topics", "folder", *_STREAM_OPTIONS, *_MONEY_OPTIONS
)
def _live(spark: SparkSession, args: Namespace) -> None:
    """Run the streaming query that updates a live table."""
    view_cls, build_input = LIVE_VIEWS[args.view]
    view = view_cls(spark, args.folder, _build_money_rules(args))
    messages = _open_broker(spark, args).stream(args.batch_size)
    query = view.start(
        build_input(messages, view.rules), _build_stream_settings(args, args.folder)
    )
    compaction.compact_while_streaming(view.gather, query, args.gather_every)


@_register_command("show-live", "view", "folder", *_RESULT_OPTIONS)
def _show_live(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a live table."""
    view_cls, _ = LIVE_VIEWS[args.view]
    return view_cls(spark, args.folder).read()


@_register_command("compact-live", "view", "folder")
def _compact_live(spark: SparkSession, args: Namespace) -> None:
    """Compact a live table, removing superseded rows."""
    view_cls, _ = LIVE_VIEWS[args.view]
    view_cls(spark, args.folder).compact()


@_register_command("report", "store", "report", *_RESULT_OPTIONS)
def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report on a store."""
    return STORE_REPORTS[args.report](_open_store(spark, args))


@_register_command("unique-users", "store", "--limit", *_RESULT_OPTIONS)
def _unique_users(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show distinct user counts for the most recent minutes."""
    return latest_stored_unique_users(_open_store(spark, args).metrics, args.limit)


@_register_command("sql", "store", "statement", "--database", *_RESULT_OPTIONS)
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query raw_events, metrics_minutely and metrics_aggregated_minutely."""
    Catalog(_open_store(spark, args), args.database).setup()
    spark.catalog.setCurrentDatabase(args.database)
    return spark.sql(args.statement)


@_register_command("compact", "store", "--months")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Remove superseded event versions, merge metric states and compact small files."""
    compaction.compact_store(_open_store(spark, args), args.months)


@_register_command("recover", "store")
def _recover(spark: SparkSession, args: Namespace) -> None:
    """Repair recoverable quarantined messages and move them into the archive and metrics."""
    recovery.recover_quarantine(_open_store(spark, args))


@_register_command("erase", "store", "users")
def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase users from the archive and metrics, and list retired folders that need deleting."""
    users = spark.read.text(args.users).filter("value != ''").toDF("user_id")
    for folder in erasure.erase_users(_open_store(spark, args), users):
        print(f"retired {folder}")


@_register_command("backfill", "store", "months")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild metrics from the archive for the given months."""
    rebuilding.backfill_metrics(_open_store(spark, args), args.months)


@_register_command("repair", "store", "--months", *_RESULT_OPTIONS)
def _repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild metrics for minutes that do not match the archive."""
    return rebuilding.repair_metrics(_open_store(spark, args), args.months)


@_register_command("reprocess", "store", "topics", "start", "end")
def _reprocess(spark: SparkSession, args: Namespace) -> None:
    """Replay the topics to overwrite an event-time range in the archive and metrics."""
    messages = _open_broker(spark, args).read()
    rebuilding.reprocess_range(
        _open_store(spark, args), messages, TimeRange(args.start, args.end)
    )


@_register_command("upsert", "store", "topics", "label")
def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert messages from the topics into the archive only."""
    messages = _open_broker(spark, args).read()
    merging.upsert_into_archive(
        _open_or_create_store(spark, args), messages, args.label
    )


@_register_command("merge", "store", "topics", "label")
def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge messages from the topics into the metrics only."""
    messages = _open_broker(spark, args).read()
    merging.merge_into_metrics(_open_or_create_store(spark, args), messages, args.label)


@_register_command("backup", "store", "folder")
def _backup(spark: SparkSession, args: Namespace) -> None:
    """Export the archive as compressed JSON Lines."""
    backup.export_archive(
        _open_store(spark, args).archive.read(), args.folder, compression="gzip"
    )


@_register_command("restore", "store", "folder")
def _restore(spark: SparkSession, args: Namespace) -> None:
    """Load a backup into the archive."""
    backup.restore_archive(_open_or_create_store(spark, args), args.folder)


@_register_command("add-dimension", "store", "name", "field", "--default")
def _add_dimension(spark: SparkSession, args: Namespace) -> None:
    """Add a grouping column to the metrics table."""
    _open_store(spark, args).extend(Dimension(args.name, args.field, args.default))


@_register_command("add-measure", "store", "name", "field")
def _add_measure(spark: SparkSession, args: Namespace) -> None:
    """Add a sum measure to the metrics table."""
    _open_store(spark, args).extend(Measure(args.name, args.field))


@_register_command("status", "store")
def _status(spark: SparkSession, args: Namespace) -> None:
    """Show each table's version, month partitions and retired folders."""
    for table in _open_store(spark, args).tables:
        snapshot = table.snapshot()
        months = sorted({part.month for part in snapshot.parts})
        print(
            f"{table.path}: version {snapshot.version}, {len(snapshot.parts)} folders, months {months}"
        )
        for folder in table.retired_folders():
            print(f"  retired {folder}")


@_register_command("plan", "plan", "data_dir", *_RESULT_OPTIONS)
def _plan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined plan on a folder of exported tables."""
    return PLANS[args.plan](spark, args.data_dir)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(
        prog="shoptally", description="Order and payment analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENT_SPECS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shoptally").setLevel(logging.INFO)
    try:
        result = args.action(spark or build_session(), args)
    except (ValueError, AnalysisException, ConflictError, backup.BackupError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
