"""Streaming sources with declared schemas: broker topics or file folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.sources.schemas import TABLE_DDL


def message_stream(
    spark: SparkSession,
    path: str | None = None,
    kafka: dict | None = None,
    topics: str = "order.events",
    starting: str = "earliest",
    max_per_trigger: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Broker messages as a stream with columns topic, partition, offset,
    key, value (text), headers and timestamp.

    With ``kafka`` options (at least ``kafka.bootstrap.servers``) the topic
    is read from the broker, starting at the ``earliest`` or ``latest``
    offset when no checkpoint exists, at most ``max_per_trigger`` messages
    per micro-batch.  Otherwise ``path`` names Parquet files holding the
    same columns; new files are picked up as they arrive (a file source
    always starts with the files already present), ``max_per_trigger`` files or
    about ``max_bytes`` bytes per micro-batch.
    """
    if kafka is not None:
        reader = (
            spark.readStream.format("kafka")
            .options(**kafka)
            .option("subscribe", topics)
            .option("startingOffsets", starting)
            .option("includeHeaders", "true")
        )
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        raw = reader.load()
        return raw.select(
            "topic",
            "partition",
            "offset",
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            "headers",
            "timestamp",
        )
    return table_stream(spark, path, "order_messages", max_per_trigger, max_bytes)


def table_stream(
    spark: SparkSession,
    path: str,
    table: str,
    max_files_per_trigger: int | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """A table's Parquet files read as an append-only stream.

    A micro-batch takes at most ``max_files_per_trigger`` files, or files of
    about ``max_bytes`` bytes together.  Each micro-batch has a fixed cost, so
    limit the bytes of a table that has many small files.

    A folder is watched for new files.  A table stored as a single file is
    streamed by watching its parent folder for that file name only.
    """
    reader = spark.readStream.schema(TABLE_DDL[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes))
    if is_dir(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def subscribe(messages: DataFrame, topic: str = "order.events") -> DataFrame:
    """Messages of one topic with the text of the first ``event-time`` header."""
    first = F.try_element_at(F.filter("headers", lambda h: h["key"] == "event-time"), F.lit(1))
    return messages.where(F.col("topic") == topic).select(
        "partition",
        "offset",
        "key",
        "value",
        "timestamp",
        first["value"].cast("string").alias("event_time"),
    )


def run(writer, trigger: dict | None):
    """Start a stream writer with a trigger, by default draining what is available."""
    return writer.trigger(**(trigger or {"availableNow": True})).start()
