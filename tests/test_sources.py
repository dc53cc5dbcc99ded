import json
from types import SimpleNamespace

import pytest

from shoptally import schemas
from shoptally.operators.offsets import get_group_offsets
from shoptally.session import overridden
from shoptally.sources.brokers import (
    FolderBroker,
    from_kafka,
    open_broker,
    format_starting_offsets,
)
from shoptally.sources.dataset import Dataset
from shoptally.streaming.runner import StreamSettings, start_stream
from shoptally.workspace import new_temp_path, get_shared_folder
from tests.builders import NOON, commit, create_df, make_message, create_messages_df
from tests.compare import assert_same_rows, collect_rows


def test_folder_broker_never_reuses_offsets(spark, tmp_path):
    broker = FolderBroker(spark, str(tmp_path))
    sent_df = create_messages_df(
        spark,
        [
            make_message("a"),
            make_message(None),
            make_message("b", topic="payment_topic"),
        ],
    )
    broker.publish(sent_df)
    broker.publish(sent_df)
    received_df = broker.read()
    assert received_df.dtypes == sent_df.dtypes
    assert_same_rows(
        received_df.select("topic", "msg_value"),
        collect_rows(sent_df, "topic", "msg_value") * 2,
    )
    assert (
        len(set(collect_rows(received_df, "topic", "partition_id", "msg_offset"))) == 6
    )


def test_from_kafka_converts_rows_to_message_schema(spark):
    schema = schemas.struct_of(
        key=schemas.BINARY,
        value=schemas.BINARY,
        topic=schemas.STRING,
        partition=schemas.INT,
        offset=schemas.LONG,
        timestamp=schemas.TIMESTAMP,
    )
    row = {
        "value": b"{}",
        "topic": "t",
        "partition": 3,
        "offset": 2**40,
        "timestamp": NOON,
    }
    messages = from_kafka(create_df(spark, [row], schema))
    assert messages.schema == schemas.MESSAGES
    assert collect_rows(messages) == [("t", 3, 2**40, NOON, b"{}")]


def test_kafka_url_is_parsed_into_connector_options(spark):
    broker = open_broker(
        spark, "kafka://one.example:9092,two.example:9092?minPartitions=64"
    )
    assert broker.read_options(batch_size=5000) == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "order_topic,payment_topic",
        "maxOffsetsPerTrigger": "5000",
        "minPartitions": "64",
    }


def test_starting_offsets_include_every_partition(spark):
    commits = [
        commit(5),
        commit(7),
        commit(1, topic="other"),
        commit(99, group_id="audit"),
    ]
    group_offsets = get_group_offsets(
        create_df(spark, commits, schemas.OFFSET_COMMITS), "metrics-processor"
    )
    offsets = json.loads(format_starting_offsets(group_offsets, {"order_topic": 2}))
    assert offsets == {"order_topic": {"0": 7, "1": -2}}


def test_kafka_stream_starts_from_consumer_group_offsets(spark):
    commits = create_df(spark, [commit(7, partition_id=1)], schemas.OFFSET_COMMITS)
    broker = open_broker(spark, "kafka://one.example:9092")
    options = broker.stream_options(10, get_group_offsets(commits, "metrics-processor"))
    offsets = json.loads(options["startingOffsets"])
    assert offsets == {"order_topic": {"0": -2, "1": 7}, "payment_topic": {"0": -2}}


def collect_batches(stream, tmp_path):
    batches = []
    settings = StreamSettings(str(tmp_path / "checkpoint"))
    query = start_stream(
        stream,
        lambda batch_df, _: batches.append(collect_rows(batch_df)),
        "test",
        settings,
    )
    query.awaitTermination()
    return batches


@pytest.mark.parametrize(
    ("rows", "files", "batch_count"),
    [(60, 1, 3), (600, 1, 12), (600, 24, 12), (60, 6, 3)],
)
def test_batch_size_stays_bounded_as_input_grows(
    spark, tmp_path, rows, files, batch_count
):
    commits = create_df(
        spark, map(commit, range(rows)), schemas.OFFSET_COMMITS
    ).coalesce(1)
    writer = commits.write.option("maxRecordsPerFile", rows // files)
    writer.parquet(str(tmp_path / "offset_commits.parquet"))
    batches = collect_batches(
        Dataset(spark, str(tmp_path)).stream("offset_commits", 50), tmp_path
    )
    assert len(batches) == batch_count and max(map(len, batches)) <= 50
    assert_same_rows(sum(batches, []), commits)


def test_replay_batches_contain_one_full_file_per_core(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    batches = []
    commits = spark.range(60_000 * cores, numPartitions=1).toDF("next_offset")
    commits.write.parquet(str(tmp_path / "offset_commits.parquet"))
    dataset = Dataset(spark, str(tmp_path))
    file_paths = dataset.stream("offset_commits", dataset.batch_rows).select(
        "_metadata.file_path"
    )

    def record_rows_per_file(batch_df, _):
        batches.append(collect_rows(batch_df.groupBy("file_path").count(), "count"))

    start_stream(
        file_paths,
        record_rows_per_file,
        "test",
        StreamSettings(str(tmp_path / "position")),
    ).awaitTermination()
    assert batches == [[(20_000,)] * cores] * 3


def test_folder_broker_reads_backlog_in_bounded_batches_by_default(spark, tmp_path):
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    broker.publish(create_messages_df(spark, [make_message("a")] * 6000))
    batch_sizes = list(map(len, collect_batches(broker.stream(), tmp_path)))
    assert sum(batch_sizes) == 6000 and max(batch_sizes) <= 5000


def test_temp_paths_use_configured_checkpoint_dir(spark):
    assert new_temp_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_overridden_settings_are_restored(spark):
    timezone_key = "spark.sql.session.timeZone"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_conf = spark.conf.getAll
    with overridden(spark, {timezone_key: "Asia/Tokyo", unset_key: "9"}):
        assert (spark.conf.get(timezone_key), spark.conf.get(unset_key)) == (
            "Asia/Tokyo",
            "9",
        )
    assert spark.conf.getAll == original_conf
