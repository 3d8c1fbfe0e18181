"""The event consumer and the analytics sink over a folder of tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.config import AS_OF
from shoptide.operators import events
from shoptide.session import prepare, work_dir
from shoptide.sources import sinks
from shoptide.sources.tables import read_table, table_path
from shoptide.streaming import jobs
from shoptide.streaming.jobs import consume
from shoptide.streaming.sources import message_stream


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(prepare(spark), base, "order_messages")


def _judged(spark: SparkSession, base: str) -> DataFrame:
    return events.check_fields(events.parse_events(_messages(spark, base)))


def _checked(spark: SparkSession, base: str) -> DataFrame:
    return events.check_orders(_judged(spark, base), read_table(spark, base, "shop_orders"))


def _facts(spark: SparkSession, base: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    return events.events_to_facts(
        _judged(spark, base),
        read_table(spark, base, "shop_orders"),
        read_table(spark, base, "order_items"),
        read_table(spark, base, "users"),
        as_of,
    )


def parse_order_events(spark: SparkSession, base: str) -> DataFrame:
    return events.parse_events(_messages(spark, base)).select(*events.PARSED_COLUMNS)


def check_order_events(spark: SparkSession, base: str) -> DataFrame:
    return _checked(spark, base).select("partition", "offset", "event_type", "problem")


def dead_letter_events(spark: SparkSession, base: str) -> DataFrame:
    """Write the messages that cannot become facts to their own sink and return what it holds."""
    letters = events.dead_letters(_checked(spark, base))
    path = sinks.write_rows(letters, work_dir(spark, "dead-letters"))
    return spark.read.schema(letters.schema).parquet(path)


def enrich_user_email(spark: SparkSession, base: str) -> DataFrame:
    orders = read_table(prepare(spark), base, "shop_orders").select(F.col("id").alias("order_id"), "user_id")
    return events.enrich_email(orders, read_table(spark, base, "users")).select(
        "order_id", "user_id", "user_email"
    )


def lookup_deleted_orders(spark: SparkSession, base: str) -> DataFrame:
    parsed = events.parse_events(_messages(spark, base))
    return events.lookup_deleted_orders(parsed, read_table(spark, base, "shop_orders"))


def count_order_items(spark: SparkSession, base: str) -> DataFrame:
    return events.count_items(
        read_table(prepare(spark), base, "shop_orders"), read_table(spark, base, "order_items")
    )


def created_facts(spark: SparkSession, base: str) -> DataFrame:
    return events.created_facts(_judged(spark, base), read_table(spark, base, "users"), AS_OF)


def tombstone_facts(spark: SparkSession, base: str) -> DataFrame:
    return events.tombstone_facts(
        _judged(spark, base),
        read_table(spark, base, "shop_orders"),
        read_table(spark, base, "order_items"),
        read_table(spark, base, "users"),
        AS_OF,
    )


def events_to_facts(spark: SparkSession, base: str) -> DataFrame:
    return _facts(spark, base)


def publish_fact_messages(spark: SparkSession, base: str) -> DataFrame:
    """Publish the facts to the analytics topic and return the messages as stored."""
    topic = work_dir(prepare(spark), "analytics-topic")
    sinks.write_messages(events.fact_messages(_facts(spark, base)), topic)
    return spark.read.schema("topic string, key string, value string").parquet(topic)


def drain(spark: SparkSession, base: str, store: str) -> None:
    """Consume the messages that have arrived since the last run, and stop.

    The offsets done so far are kept in ``store``, beside the log and the dead
    letters, so a run that was stopped goes on where it left off.
    """
    names = ("users", "shop_orders", "order_items")
    jobs.start_consumer(
        message_stream(spark, path=table_path(base, "order_messages")),
        lambda session: tuple(read_table(session, base, name) for name in names),
        f"{store}/log",
        f"{store}/dead_letters",
        f"{store}/checkpoint",
    ).awaitTermination()


def consume_order_events(spark: SparkSession, base: str) -> DataFrame:
    """Run the consumer over the message table and return the appended facts."""
    out = work_dir(prepare(spark), "consume")
    drain(spark, base, out)
    return sinks.read_log(spark, f"{out}/log")


def load_messages(
    messages: DataFrame, log_path: str, dead_path: str, batch: str, as_of: _dt.datetime = AS_OF
) -> None:
    """The sink: type analytics-topic messages and append them to the log."""
    typed = events.type_fact_messages(messages, as_of).persist()
    try:
        sinks.run_concurrently(
            lambda: sinks.append_log(events.loadable_facts(typed), log_path, batch),
            lambda: sinks.write_rows(events.sink_dead_letters(typed), f"{dead_path.rstrip('/')}/batch={batch}"),
        )
    finally:
        typed.unpersist()


def load_analytics_topic(spark: SparkSession, base: str) -> DataFrame:
    out = work_dir(prepare(spark), "sink")
    load_messages(_messages(spark, base), f"{out}/log", f"{out}/dead_letters", "0")
    return sinks.read_log(spark, f"{out}/log")
