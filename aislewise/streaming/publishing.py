"""Publish CSV exports to their topics, one raw message per line.

A message's shard is its file number and its offset is its line number, so a directory of
published messages can be ingested just like a broker's topics.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewise.schemas import CSV_LINES, TOPIC_MESSAGES
from aislewise.sources import storage
from aislewise.sources.csv_files import (
    filter_data_lines,
    with_file_blocks,
    with_line_numbers,
)
from aislewise.sources.feeds import TEXT_FORMATS
from aislewise.sources.scratch import short_lived_scratch
from aislewise.sources.streams import KAFKA_SCHEME, file_stream, to_kafka_records
from aislewise.streaming.batches import for_each_batch


def publish_lines(
    spark: SparkSession,
    sources_by_topic: Mapping[str, str],
    destination: str,
    checkpoint_location: str,
    format: str = "csv",
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Publish lines from existing and newly arriving files, skipping headers and empty lines.

    :param sources_by_topic: the input location of each topic's ``csv`` files or ``lines`` tables
    :param destination: a directory (exactly-once) or ``kafka://host:port`` (at-least-once). An
        interrupted batch is resent to Kafka with the same message keys, which the landing job
        uses to deduplicate
    """
    if format not in TEXT_FORMATS:
        raise ValueError(f"{format!r} is not a text format; choose from {TEXT_FORMATS}")

    def read_topic_lines(topic: str) -> DataFrame:
        if format == "lines":
            lines = file_stream(spark, sources_by_topic[topic], CSV_LINES)
        else:
            lines = with_file_blocks(
                file_stream(spark, sources_by_topic[topic], "line string", "text")
            )
            lines = lines.withColumn("file_no", F.xxhash64("file")).drop("file")
        return lines.withColumn("topic", F.lit(topic))

    def publish_batch(batch_df: DataFrame, batch_name: str) -> None:
        with short_lived_scratch(spark):
            lines = (
                batch_df
                if format == "lines"
                else with_line_numbers(batch_df, "topic", "file_no")
            )
            _write_messages(
                _to_messages(filter_data_lines(lines)), destination, batch_name
            )

    lines = reduce(
        DataFrame.unionByName, map(read_topic_lines, sorted(sources_by_topic))
    )
    return for_each_batch(lines, publish_batch, checkpoint_location, trigger_interval)


def read_published_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read all messages published to ``folder``."""
    return spark.read.schema(TOPIC_MESSAGES).parquet(folder, recursiveFileLookup=True)


def _to_messages(lines: DataFrame) -> DataFrame:
    now_ms = F.unix_millis(F.current_timestamp())
    return lines.select("topic", "file_no", "line_no", now_ms, "line").toDF(
        *TOPIC_MESSAGES.names
    )


def _write_messages(messages: DataFrame, destination: str, batch_name: str) -> None:
    if destination.startswith(KAFKA_SCHEME):
        kafka_options = {
            "kafka.bootstrap.servers": destination.removeprefix(KAFKA_SCHEME)
        }
        to_kafka_records(messages).write.save(format="kafka", **kafka_options)
    elif not storage.exists(messages.sparkSession, f"{destination}/{batch_name}"):
        batch_dir = f"{destination}/{batch_name}"
        storage.write_new_folder(
            messages.sparkSession, batch_dir, messages.write.parquet
        )
