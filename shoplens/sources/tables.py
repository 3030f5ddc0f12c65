"""Batch and streaming readers for the Parquet tables of one data folder.

Each table lives in ``<data_dir>/<name>.parquet``.  Streaming readers use the
table's file, or the files in its folder, there and in sub-folders one level down,
so new files landed under the same name are picked up as new micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplens import schema


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               table_schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if table_schema is not None:
        reader = reader.schema(table_schema)
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 table_schema: T.StructType, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Read ``name`` as a stream, oldest file first: ``<name>.parquet`` in
    ``data_dir`` or a folder in it, each a single file or a folder of part files."""
    reader = spark.readStream.schema(table_schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_glob(data_dir, name))


def _stream_glob(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{{{name}.parquet,*/{name}.parquet}}"


def count_partitions(spark: SparkSession, data_dir: str, name: str) -> int:
    """How many topic partitions the files hold that ``stream_table`` would read."""
    reader = spark.read.schema(schema.TOPIC_MESSAGES).option("recursiveFileLookup", "true")
    return reader.parquet(_stream_glob(data_dir, name)).select("topic", "msg_partition").distinct().count()


def read_shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_events", schema.SHOP_EVENTS)


def read_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_messages", schema.TOPIC_MESSAGES)


def read_result_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "result_messages", schema.TOPIC_MESSAGES)


def read_campaign_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "campaign_calendar", schema.CAMPAIGN_CALENDAR)


def stream_shop_events(spark: SparkSession, data_dir: str, **opts) -> DataFrame:
    return stream_table(spark, data_dir, "shop_events", schema.SHOP_EVENTS, **opts)


def stream_event_messages(spark: SparkSession, data_dir: str, **opts) -> DataFrame:
    return stream_table(spark, data_dir, "event_messages", schema.TOPIC_MESSAGES, **opts)


def stream_result_messages(spark: SparkSession, data_dir: str, **opts) -> DataFrame:
    return stream_table(spark, data_dir, "result_messages", schema.TOPIC_MESSAGES, **opts)


def kafka_topic_stream(spark: SparkSession, servers: str, topics: list[str],
                       starting_offsets: str = "earliest") -> DataFrame:
    """Topic records from Kafka in the same columns as the topic tables:
    ``topic, msg_partition, msg_offset, msg_ts, value`` (UTF-8 text; keys are
    ignored).  Input topics are read from the earliest offset; the live
    results feed tails the output topics from ``latest``.  Needs the Kafka
    connector on the classpath."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", ",".join(topics))
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select(
        "topic",
        raw["partition"].cast("int").alias("msg_partition"),
        raw["offset"].cast("long").alias("msg_offset"),
        raw["timestamp"].alias("msg_ts"),
        raw["value"].cast("string").alias("value"))
