"""The continuous jobs of the pipeline."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptide.config import AS_OF, RELAY_INTERVAL
from shoptide.functions.timefn import as_utc, order_month, ts_lit
from shoptide.operators import events, outbox, reports, rollups, versions
from shoptide.sources import batches as stored
from shoptide.sources import sinks
from shoptide.sources.schemas import TABLE_DDL
from shoptide.streaming.sources import run


def _batch_dir(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch={batch_id:012d}"


# ------------------------------------------------------------------ relay


RELAY_TRIGGER = {"processingTime": RELAY_INTERVAL}


def start_relay(
    outbox_stream: DataFrame,
    topic_path: str,
    marks_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    sent_at: _dt.datetime | None = None,
    kafka: dict | None = None,
):
    """Publish each new pending outbox event as a keyed JSON message.

    Per micro-batch: route the events, add the ``event-time`` header, write
    the messages under the batch id, then record the sent ids (the marks
    that flag them processed).  A crash between the two writes replays the
    batch from the checkpoint: delivery is at least once, and a replayed
    batch rewrites the same files.  With ``kafka`` options the messages go
    to the broker instead of ``topic_path``.

    All waiting events go out together, in parallel by key; the events of one
    key stay in one task and in the order of their ids, so no delete overtakes
    its create.  A micro-batch starts every 5 seconds unless ``trigger`` says
    otherwise.  To send fewer events at a time, limit the files or offsets that
    the stream reads per micro-batch.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        moment = sent_at or _dt.datetime.now(_dt.timezone.utc)
        msgs = outbox.with_event_time(outbox.route(outbox.pending(batch)), moment).select(
            "id", "topic", "key", "value", "headers", "event_time"
        ).repartition("key").sortWithinPartitions("id")
        if kafka is not None:
            msgs = msgs.persist()
            try:
                sinks.write_messages(msgs, kafka=kafka)
                sinks.write_rows(msgs.select("id", F.lit(moment).alias("processed_at")), _batch_dir(marks_path, batch_id))
            finally:
                msgs.unpersist()
            return
        sinks.write_rows(msgs, _batch_dir(topic_path, batch_id))
        sent = batch.sparkSession.read.parquet(_batch_dir(topic_path, batch_id)).select("id")
        sinks.write_rows(sent.withColumn("processed_at", F.lit(moment)), _batch_dir(marks_path, batch_id))

    writer = outbox_stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return run(writer, trigger or RELAY_TRIGGER)


def apply_marks(spark: SparkSession, outbox_rows: DataFrame, marks_path: str) -> DataFrame:
    """The outbox with every id the relay recorded as sent flagged processed.

    Marks of a replayed batch repeat ids with the same send time; one mark
    per id is kept.
    """
    marks = spark.read.parquet(marks_path).groupBy("id").agg(F.min("processed_at").alias("sent_at"))
    return (
        outbox_rows.join(marks, on="id", how="left")
        .withColumn("processed", F.when(F.col("sent_at").isNotNull(), F.lit(True)).otherwise(F.col("processed")))
        .withColumn("processed_at", F.coalesce(F.col("sent_at"), F.col("processed_at")))
        .drop("sent_at")
        .select(*outbox_rows.columns)
    )


# --------------------------------------------------------------- consumer


def start_consumer(
    message_stream: DataFrame,
    dimensions: Callable[[SparkSession], tuple[DataFrame, DataFrame, DataFrame]],
    log_path: str,
    dead_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    as_of: _dt.datetime | Callable[[], _dt.datetime] | None = AS_OF,
):
    """Enrich order events into fact rows and append them to the log.

    ``as_of`` is the load time of the rows; a function, such as one that
    reads the clock, is called once for every micro-batch.

    ``dimensions(spark)`` returns (users, orders, items) and is called for
    every micro-batch, so each batch sees the tables as they are then.
    The batch is parsed and judged once (persisted), then facts go to the
    log and bad messages to the dead-letter folder, both under the batch id.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        moment = as_of() if callable(as_of) else as_of
        consume(batch.sparkSession, batch, *dimensions(batch.sparkSession), log_path, dead_path, f"{batch_id:012d}", moment)

    writer = message_stream.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    return run(writer, trigger)


def consume(
    spark: SparkSession,
    messages: DataFrame,
    users: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    log_path: str,
    dead_path: str,
    batch: str,
    as_of: _dt.datetime = AS_OF,
) -> None:
    """One consumer run: facts appended to the log, dead letters set aside.

    The parsed and judged messages are persisted once because both outputs
    read them; each output is written under the batch label, so a retry of
    the same batch replaces its own files.
    """
    judged = events.check_fields(events.parse_events(messages)).persist()
    try:
        facts = events.events_to_facts(judged, orders, items, users, as_of)
        letters = events.dead_letters(events.check_orders(judged, orders))
        sinks.run_concurrently(
            lambda: sinks.append_log(facts, log_path, batch),
            lambda: sinks.write_rows(letters, f"{dead_path.rstrip('/')}/batch={batch}"),
        )
    finally:
        judged.unpersist()


# ------------------------------------------------------------ rollups


def start_insert_time_rollups(fact_stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None):
    """Insert-time rollups: every loaded row counts once per load, never retracted.

    Each micro-batch writes its partial aggregates of the four rollups
    (count and sum; a HyperLogLog sketch of customers for the daily one)
    under its batch id.  Rollups are the merge of all partials, so no
    streaming state grows with the number of keys, and no watermark can
    drop a late row: a row joins its own day however late it arrives.
    """

    def partials(batch: DataFrame, batch_id: int) -> None:
        counted = batch.where((F.col("is_deleted") == 0) & rollups.status_counted("literal")).persist()
        try:
            day = F.to_date("order_date").alias("order_date")
            agg = [F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").cast(rollups.REVENUE).alias("total_revenue")]
            daily = counted.groupBy(day).agg(*agg, F.hll_sketch_agg("user_id", 14).alias("unique_customers_sketch"))
            hourly = counted.groupBy(F.date_trunc("hour", "order_date").alias("order_hour")).agg(*agg)
            inserted = batch.where(F.col("is_deleted") == 0)
            user = inserted.groupBy("user_id", "user_email", day).agg(
                F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").cast(rollups.REVENUE).alias("total_spent")
            )
            status = inserted.groupBy(day, "status").agg(
                F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").cast(rollups.REVENUE).alias("total_amount")
            )
            for name, df in (("daily", daily), ("hourly", hourly), ("user", user), ("status", status)):
                sinks.write_rows(df, _batch_dir(f"{path.rstrip('/')}/{name}", batch_id))
        finally:
            counted.unpersist()

    writer = fact_stream.writeStream.foreachBatch(partials).option("checkpointLocation", checkpoint)
    return run(writer, trigger)


#: Key, sum column and stored columns of each insert-time rollup.
_PARTIALS = {
    "daily": (["order_date"], "total_revenue", "order_date date, unique_customers_sketch binary"),
    "hourly": (["order_hour"], "total_revenue", "order_hour timestamp"),
    "user": (["user_id", "user_email", "order_date"], "total_spent", "user_id string, user_email string, order_date date"),
    "status": (["order_date", "status"], "total_amount", "order_date date, status string"),
}


def _added_up(spark: SparkSession, root: str, keys: list[str], total: str, columns: str, upto: str | None = None) -> DataFrame:
    """Stored counts and sums by key over all batches, or those up to a label."""
    parts = stored.read_batches(spark, root, f"{columns}, order_count bigint, {total} {rollups.REVENUE}", upto=upto)
    return rollups.merge_partials(parts, keys, total)


def _merge(spark: SparkSession, root: str, keys: list[str], total: str, columns: str) -> None:
    """Let one set of files stand for the batches finished so far."""
    upto = stored.last_finished(spark, root)
    if upto is not None:
        merged = _added_up(spark, root, keys, total, columns, upto).drop("avg_order_value")
        stored.store_merged(merged.withColumn("part", F.lit(stored.WHOLE)), root, upto, [stored.WHOLE])


def merge_stored_partials(spark: SparkSession, path: str) -> None:
    """Add up the finished batches of each insert-time rollup.

    Run it from time to time while the stream goes on, so that readers open the
    merged rows and the newest batches only.
    """
    for name, spec in _PARTIALS.items():
        _merge(spark, f"{path.rstrip('/')}/{name}", *spec)


def read_insert_time_daily(spark: SparkSession, path: str) -> DataFrame:
    merged = _added_up(spark, f"{path.rstrip('/')}/daily", *_PARTIALS["daily"])
    return merged.select(
        "order_date",
        "order_count",
        "total_revenue",
        "avg_order_value",
        F.hll_sketch_estimate("unique_customers_sketch").alias("unique_customers_est"),
    )


def start_refresh_rollups(
    fact_stream: DataFrame,
    log_path: str,
    rollup_path: str,
    checkpoint: str,
    trigger: dict | None = None,
):
    """Keep the four rollups right under deletes, replays and late rows.

    Each micro-batch is first appended to the log (under its batch id).  Then
    the orders that it names are looked up among the earlier rows of their
    months, and the differences, minus the version that counted before and
    plus the one that counts now, are added up for every rollup key and stored
    under the batch id.  The other orders of a day are never read again for its
    figures, however old the day is.  A repeated batch replaces its own
    differences.  See :func:`read_refreshed` and :func:`merge_refreshed`.
    """

    def refresh(batch: DataFrame, batch_id: int) -> None:
        sinks.append_log(batch, log_path, f"{batch_id:012d}")
        store_changes(batch.sparkSession, log_path, rollup_path, batch_id)

    writer = fact_stream.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    return run(writer, trigger)


def store_changes(spark: SparkSession, log_path: str, rollup_path: str, batch_id: int) -> None:
    """Store what one batch of the log changes in each rollup."""
    new = sinks.read_log_batch(spark, log_path, f"{batch_id:012d}")
    months = [r[0] for r in new.select(order_month(F.col("order_date"))).distinct().dropna().collect()]
    old = sinks.read_log(spark, log_path, months or [0], upto=f"{batch_id - 1:012d}")
    changes = versions.version_changes(old, new).persist()
    try:
        sums = rollups.changed_sums(changes)
        sinks.run_concurrently(
            *[lambda n=n: sinks.write_rows(sums[n], _batch_dir(f"{rollup_path.rstrip('/')}/{n}", batch_id)) for n in sums]
        )
    finally:
        changes.unpersist()


def start_outbox_to_rollups(
    outbox_stream: DataFrame,
    dimensions: Callable[[SparkSession], tuple[DataFrame, DataFrame, DataFrame]],
    store: str,
    checkpoint: str,
    trigger: dict | None = None,
    as_of: _dt.datetime = AS_OF,
):
    """Carry outbox events through messages, facts and the log into the rollups.

    Each micro-batch publishes its events to ``topic``, appends their facts to
    ``log``, sets the others aside in ``dead_letters`` and stores the changes of
    the ``rollups``, all under ``store`` and the batch id.  A batch that is
    repeated after a stop replaces what it wrote.  Read the result with
    :func:`read_refreshed`.  ``dimensions`` is as in :func:`start_consumer`.
    """
    root = store.rstrip("/")

    def carry(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        sinks.write_rows(outbox.messages(batch, as_of), _batch_dir(f"{root}/topic", batch_id))
        sent = spark.read.schema(TABLE_DDL["order_messages"]).parquet(_batch_dir(f"{root}/topic", batch_id))
        consume(spark, sent, *dimensions(spark), f"{root}/log", f"{root}/dead_letters", f"{batch_id:012d}", as_of)
        store_changes(spark, f"{root}/log", f"{root}/rollups", batch_id)

    writer = outbox_stream.writeStream.foreachBatch(carry).option("checkpointLocation", checkpoint)
    return run(writer, trigger)


def _kept(rollup_path: str, name: str) -> tuple[str, list[str], str, str]:
    columns, total = rollups.KEPT_SUMS[name]
    return f"{rollup_path.rstrip('/')}/{name}", StructType.fromDDL(columns).names, total, columns


def read_refreshed(spark: SparkSession, rollup_path: str, name: str) -> DataFrame:
    """A refreshed rollup: its stored differences added up, without keys left empty.

    Batches count once all rollups have them, so the rollups always agree.
    """
    upto = min(stored.last_finished(spark, f"{rollup_path.rstrip('/')}/{n}") or "" for n in rollups.KEPT_SUMS)
    sums = _added_up(spark, *_kept(rollup_path, name), upto).where("order_count > 0")
    if name != "daily":
        return sums
    customers = read_refreshed(spark, rollup_path, "customers").where("user_id is not null")
    counts = customers.groupBy("order_date").agg(F.count(F.lit(1)).alias("unique_customers"))
    return sums.join(counts, "order_date", "left").fillna(0, ["unique_customers"])


def merge_refreshed(spark: SparkSession, rollup_path: str) -> None:
    """Add up the stored differences of each refreshed rollup, so that readers open few files."""
    for name in rollups.KEPT_SUMS:
        _merge(spark, *_kept(rollup_path, name))


# ---------------------------------------------------------- live dashboard


def start_live_dashboard(
    fact_stream: DataFrame,
    log_path: str,
    panels_path: str,
    checkpoint: str,
    clock: Callable[[], _dt.datetime],
    trigger: dict | None = None,
):
    """Keep the panels of the order-monitoring dashboard current.

    Each micro-batch is appended to the log, and all panels are stored anew from
    the orders of the last day, so late rows and deletions show at once.  Month
    folders and the order time keep older rows out of the scan.  ``clock`` is
    called once for every micro-batch.  Read the panels with
    ``sinks.read_snapshot``.
    """

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark, now = batch.sparkSession, as_utc(clock())
        sinks.append_log(batch, log_path, f"{batch_id:012d}")
        day = now - _dt.timedelta(hours=24)
        recent = sinks.read_log(spark, log_path, since=day).where(F.col("order_date") >= ts_lit(day))
        active = versions.active_orders(recent).persist()
        try:
            panels = [reports.live_figures(name, panel) for name, panel in reports.live_dashboard(active, now).items()]
            sinks.publish_snapshot(reduce(DataFrame.unionByName, panels).coalesce(1), panels_path)
        finally:
            active.unpersist()

    writer = fact_stream.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    return run(writer, trigger)
