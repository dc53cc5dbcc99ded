from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error

from shoptally.functions.clock import TimeRange
from shoptally.operators.versions import latest_versions
from shoptally.session import overridden
from shoptally.sources.files import Folder
from shoptally.sources.store import ARCHIVE_LAYOUT
from shoptally.sources.table import Batch, ConflictError, MonthlyTable
from tests.builders import create_archive_df, make_archive_row, time_at
from tests.compare import collect_rows


@pytest.fixture
def table(spark, tmp_path):
    return MonthlyTable(spark, str(tmp_path / "a table"), ARCHIVE_LAYOUT)


def reopen_table(table):
    return MonthlyTable(table.spark, table.path, table.layout)


def create_events_df(spark, event_ids, **fields):
    return create_archive_df(
        spark, [make_archive_row(event_id=event_id, **fields) for event_id in event_ids]
    )


def concat_sorted_event_ids(df):
    return "".join(sorted(event_id for (event_id,) in collect_rows(df, "event_id")))


def test_files_are_partitioned_by_utc_month_and_sorted_by_key(spark, table):
    march_df = create_events_df(spark, "cab", event_time=time_at(-1, hours=12))
    april_df = create_events_df(spark, "zxy", event_time=time_at(hours=12))
    table.append(march_df.unionByName(april_df).coalesce(1))
    files = {
        path.parent.name: pq.ParquetFile(path)
        for path in Path(table.path).rglob("*.parquet")
    }
    ids_by_month = {
        month: "".join(file.read()["event_id"].to_pylist())
        for month, file in files.items()
    }
    assert ids_by_month == {"event_month=202603": "abc", "event_month=202604": "xyz"}
    assert all(
        file.metadata.row_group(0).column(1).is_stats_set for file in files.values()
    )


def test_read_range_prunes_month_partitions(spark, table):
    times = {
        "a": time_at(days=-40),
        "b": time_at(-1),
        "c": time_at(),
        "d": time_at(days=1),
        "e": time_at(days=2),
    }
    rows = [
        make_archive_row(event_id=event_id, event_time=time)
        for event_id, time in times.items()
    ]
    table.append(create_archive_df(spark, rows))
    range_df = table.read_range(TimeRange(time_at(), time_at(days=2)))
    assert concat_sorted_event_ids(range_df) == "cd"
    assert not any("202602" in Path(path).parent.name for path in range_df.inputFiles())


def test_batch_writes_are_idempotent_per_writer(spark, table):
    table.append(create_events_df(spark, "a"), Batch("first", 0))
    table.append(create_events_df(spark, "b"), Batch("first", 1))
    assert (
        not reopen_table(table)
        .append(create_events_df(spark, "a"), Batch("first", 0))
        .parts
    )
    assert not table.publish(
        table.stage(create_events_df(spark, "b")), Batch("first", 1)
    ).parts
    table.append(create_events_df(spark, "c"), Batch("second", 0))
    assert concat_sorted_event_ids(table.read()) == "abc"


def test_failed_compaction_leaves_table_unchanged(spark, table):
    table.append(create_events_df(spark, "aab"))
    with pytest.raises(Exception, match="interrupted"):
        table.compact(lambda df: df.filter(raise_error("interrupted").isNull()))
    assert concat_sorted_event_ids(reopen_table(table).read()) == "aab"
    table.compact(latest_versions)
    assert concat_sorted_event_ids(table.read()) == "ab"


def test_replace_preserves_concurrent_appends_and_snapshot_isolation(spark, table):
    table.append(create_events_df(spark, "a"))
    base_snapshot = table.snapshot()
    snapshot_df = table.read()
    reopen_table(table).append(create_events_df(spark, "b"))
    table.replace(base_snapshot, create_events_df(spark, "c"))
    assert concat_sorted_event_ids(table.read()) == "bc"
    assert concat_sorted_event_ids(snapshot_df) == "a"
    assert table.retired_folders() == [
        f"{table.path}/{part.folder}" for part in base_snapshot.parts
    ]


@pytest.mark.parametrize("stored", ["a", ""])
def test_second_concurrent_rewrite_of_same_month_raises_conflict(spark, table, stored):
    table.append(create_events_df(spark, stored))
    base_snapshot = table.snapshot()
    reopen_table(table).replace(base_snapshot, create_events_df(spark, "b"))
    with pytest.raises(ConflictError):
        table.replace(base_snapshot, create_events_df(spark, "c"))
    assert concat_sorted_event_ids(table.read()) == "b"


def test_reserved_rewrite_takes_priority_over_gather(spark, table):
    table.append(create_events_df(spark, "aa"))
    base_snapshot = table.snapshot()

    def reserve_during_gather(df):
        table.reserve(base_snapshot)
        return df

    with pytest.raises(ConflictError):
        reopen_table(table).gather(reserve_during_gather)
    table.append(create_events_df(spark, "bb"))
    reopen_table(table).gather(latest_versions)
    table.replace(base_snapshot, create_events_df(spark, "c"))
    assert concat_sorted_event_ids(table.read()) == "bc"


def test_table_supports_non_local_file_system(spark, tmp_path):
    with overridden(spark, {"fs.viewfs.mounttable.shop.link./data": tmp_path.as_uri()}):
        table = MonthlyTable(spark, "viewfs://shop/data/archive", ARCHIVE_LAYOUT)
        table.append(create_events_df(spark, "aab"))
        reopen_table(table).compact(latest_versions)
        assert concat_sorted_event_ids(table.read()) == "ab"
        folder = Folder(spark, table.path)
        assert [folder.publish_text("note", text) for text in ("é", "late")] == [
            True,
            False,
        ]
        assert folder.read_text("note") == "é"


def test_concurrent_writers_do_not_lose_commits(table):
    def commit_batches(writer_id):
        writer_table = reopen_table(table)
        for batch_number in range(15):
            writer_table.publish(
                writer_table.snapshot().in_months([]), Batch(writer_id, batch_number)
            )

    with ThreadPoolExecutor() as pool:
        list(pool.map(commit_batches, "abcd"))
    assert table.snapshot().version == 60
    assert table.snapshot().last_batches == dict.fromkeys("abcd", 14)


def test_gather_reads_only_new_rows_and_compact_reads_only_changed_months(spark, table):
    table.append(create_events_df(spark, "aa"))
    table.append(create_events_df(spark, "zz", event_time=time_at(days=1)))
    table.compact(latest_versions)
    april_parts = table.snapshot().in_months([202604]).parts

    table.append(create_events_df(spark, "ab"))
    table.append(create_events_df(spark, "b"))
    table.gather(latest_versions)
    assert concat_sorted_event_ids(table.read()) == "aabz"
    table.compact(latest_versions)
    assert concat_sorted_event_ids(table.read()) == "abz"
    assert table.snapshot().in_months([202604]).parts == april_parts


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(TypeError, match="is_deleted:smallint"):
        table.append(create_events_df(spark, "a").withColumn("is_deleted", lit("no")))


def test_opening_table_skips_manifest_listing_unless_old_manifests_were_deleted(
    table, monkeypatch
):
    for batch_number in range(21):
        table.publish(table.snapshot().in_months([]), Batch("writer", batch_number))
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "last_name", None)
        assert reopen_table(table).snapshot().version == 21
    for manifest in sorted(Path(table.path, "_manifests").glob("*.json"))[:10]:
        manifest.unlink()
    assert reopen_table(table).snapshot().version == 21
