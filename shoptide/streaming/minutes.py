"""Orders and revenue by minute, kept in the state of a stream.

The state of an hour holds the current version of each of its orders, so a
deletion, a replay or a late order changes a minute's figures at once and no
log has to be read again.  An hour is dealt to several groups by order id.
State is dropped when the hour has left every window of the live dashboard.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shoptide.operators.rollups import REVENUE
from shoptide.sources import sinks
from shoptide.sources.schemas import FACT_KEY
from shoptide.streaming.sources import run

#: Hours behind the newest order for which late rows count.
KEPT_HOURS = 25

#: Order of preference among the versions of an order, as far as it decides on these figures.
_PREFERENCE = ["version", "is_deleted", "created_at", "user_email", "total_amount"]
_COUNTS = f"minute bigint, part int, orders bigint, revenue {REVENUE}"


def _current(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.sort_values(_PREFERENCE, na_position="first").drop_duplicates(FACT_KEY, keep="last")


def _count(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    hour, part = map(int, key)
    if state.hasTimedOut:
        state.remove()
        return
    held = [pa.ipc.open_stream(state.get[0]).read_pandas()] if state.exists else []
    rows = _current(pd.concat([*held, *(frame[[*FACT_KEY, *_PREFERENCE, "minute"]] for frame in frames)], ignore_index=True))
    table = pa.Table.from_pandas(rows, preserve_index=False)
    stream = pa.BufferOutputStream()
    with pa.ipc.new_stream(stream, table.schema) as writer:
        writer.write_table(table)
    state.update((stream.getvalue().to_pybytes(),))
    state.setTimeoutTimestamp(max(hour * 1000 + 3_600_000, state.getCurrentWatermarkMs() + 1))
    counts = {minute: [0, Decimal(0)] for minute in rows["minute"].unique()}
    active = rows[rows["is_deleted"] == 0]
    for minute, amount in zip(active["minute"], active["total_amount"]):
        counts[minute][0] += 1
        counts[minute][1] += 0 if pd.isna(amount) else amount
    yield pd.DataFrame([(minute, part, *sums) for minute, sums in counts.items()], columns=["minute", "part", "orders", "revenue"])


def start_minute_counts(fact_stream: DataFrame, path: str, checkpoint: str, parts: int = 4, trigger: dict | None = None):
    """Count the current orders of every minute and add up their amounts.

    Fact rows may come in any order and more than once.  Rows of orders placed
    more than :data:`KEPT_HOURS` hours before the newest one are left out, as no
    live panel shows them.  Each micro-batch stores the minutes of the hours that it
    changed under its id; read them with :func:`read_minute_counts`.
    """
    minute = F.unix_seconds(F.date_trunc("minute", "order_date")).alias("minute")
    hour = F.unix_seconds(F.date_trunc("hour", "order_date")).alias("hour")
    part = F.pmod(F.xxhash64("order_id"), F.lit(parts)).cast("int").alias("part")
    rows = fact_stream.select(*FACT_KEY, *_PREFERENCE, minute, hour, part).withWatermark("order_date", f"{KEPT_HOURS} hours")
    counts = rows.groupBy("hour", "part").applyInPandasWithState(_count, _COUNTS, "rows binary", "update", GroupStateTimeout.EventTimeTimeout)

    def store(batch: DataFrame, batch_id: int) -> None:
        sinks.write_rows(batch, f"{path.rstrip('/')}/batch={batch_id:012d}")

    return run(counts.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint), trigger)


def read_minute_counts(spark: SparkSession, path: str) -> DataFrame:
    """``time``, ``orders`` and ``revenue`` of every minute with an order, as of the newest batch."""
    stored = spark.read.schema(f"{_COUNTS}, batch string").parquet(path)
    newest = stored.groupBy("minute", "part").agg(F.max_by(F.struct("orders", "revenue"), "batch").alias("last"))
    total = newest.groupBy(F.timestamp_seconds("minute").alias("time")).agg(F.sum("last.orders").alias("orders"), F.sum("last.revenue").cast(REVENUE).alias("revenue"))
    return total.where("orders > 0")
