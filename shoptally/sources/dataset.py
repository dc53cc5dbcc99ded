"""Read a directory of exported tables in batch mode or replay them as streams."""

from functools import partial, reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally import schemas
from shoptally.rules import ORDER_TOPIC, PAYMENT_TOPIC, TOPICS
from shoptally.session import run_in_parallel
from shoptally.workspace import new_temp_path

TABLE_SCHEMAS = {
    ORDER_TOPIC: schemas.MESSAGES,
    PAYMENT_TOPIC: schemas.MESSAGES,
    "raw_events": schemas.ARCHIVE,
    "metrics_minutely": schemas.ID_LIST_STATES,
    "offset_commits": schemas.OFFSET_COMMITS,
    "producer_records": schemas.PRODUCER_RECORDS,
}

# About 100 MB of messages, a typical task size. Much smaller batches are dominated by overhead.
BATCH_ROWS_PER_CORE = 250_000
MIN_BATCHES = 3
_SMALL_FILE_ROWS = 2_500


class Dataset:
    """Reader for the tables in ``folder``, each a file or directory named ``<table>.parquet``.

    ``batch_rows`` caps the micro-batch size during replay and defaults to 250,000 rows per core.
    Once the cap is reached, larger tables produce more micro-batches rather than larger ones.
    """

    def __init__(self, spark: SparkSession, folder: str, batch_rows: int | None = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._cores = spark.sparkContext.defaultParallelism
        self.batch_rows = batch_rows or BATCH_ROWS_PER_CORE * self._cores

    def messages(self) -> DataFrame:
        """Return all messages from both topics."""
        return reduce(DataFrame.unionByName, map(self.table, TOPICS))

    def archive(self) -> DataFrame:
        return self.table("raw_events")

    def states(self) -> DataFrame:
        return self.table("metrics_minutely")

    def commits(self) -> DataFrame:
        return self.table("offset_commits")

    def producer_records(self) -> DataFrame:
        return self.table("producer_records")

    def message_stream(self) -> DataFrame:
        """Union both topics into one stream, splitting the micro-batch row limit evenly."""
        rows_per_topic = max(self.batch_rows // len(TOPICS), 1)
        stream_factories = [
            partial(self.stream, topic, rows_per_topic) for topic in TOPICS
        ]
        return reduce(
            DataFrame.unionByName, run_in_parallel(self.spark, stream_factories)
        )

    def archive_stream(self) -> DataFrame:
        return self.stream("raw_events", self.batch_rows)

    def state_stream(self) -> DataFrame:
        return self.stream("metrics_minutely", self.batch_rows)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._path(name))

    def stream(self, name: str, batch_rows: int) -> DataFrame:
        """Replay a table in micro-batches of at most ``batch_rows``, splitting even small tables.

        The file source reads whole files. The table is read in place unless it is a single file
        or has a file larger than one micro-batch. In that case it is first copied into smaller
        files, and each micro-batch reads at most one file per core.
        """
        df, path = self.table(name), self._path(name)
        file_counts = df.groupBy("_metadata.file_path").count()
        total_rows, max_file_rows = (
            n or 1 for n in file_counts.agg(F.sum("count"), F.max("count")).first()
        )
        target_rows = min(batch_rows, ceil(total_rows / MIN_BATCHES))
        files_per_batch = target_rows // max_file_rows
        if not files_per_batch or max_file_rows == total_rows:
            files_per_batch = min(ceil(target_rows / _SMALL_FILE_ROWS), self._cores)
            rows_per_file = min(
                ceil(target_rows / files_per_batch), batch_rows // files_per_batch
            )
            path = split_into_files(df, rows_per_file)
        reader = self.spark.readStream.schema(df.schema)
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def split_into_files(df: DataFrame, rows_per_file: int) -> str:
    """Copy ``df`` in order to files of at most ``rows_per_file`` rows; return the new directory."""
    output_dir = new_temp_path(df.sparkSession, "replay")
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(output_dir)
    return output_dir
