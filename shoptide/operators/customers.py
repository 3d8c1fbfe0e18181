"""Exact distinct customers of any period from stored daily bitmaps.

A distinct count cannot be added up over days, but a set of customers can.
Every customer has a number, and a day's customers are bits at these numbers,
in pieces of 32,768 bits.  A period's customers are the union of its days'
bits, so a stored rollup answers for any period without the orders behind it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.functions.ranking import rank_within
from shoptide.functions.timefn import days_before

NUMBERS_DDL = "user_id string, number bigint"
BITMAPS_DDL = "order_date date, piece bigint, customers binary"


def number_customers(facts: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """A number for every customer of ``facts``, counted up from 1.

    Those in ``known`` (``user_id``, ``number``) keep theirs and new ones follow
    behind the greatest, so bitmaps stored before stay right.
    """
    ids = facts.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    if known is None:
        return rank_within(ids, [], [F.col("user_id")], "number")
    taken = known.agg(F.coalesce(F.max("number"), F.lit(0))).first()[0]
    new = rank_within(ids.join(known, "user_id", "left_anti"), [], [F.col("user_id")], "number")
    return known.select("user_id", "number").union(new.select("user_id", (F.col("number") + taken).alias("number")))


def daily_customers(facts: DataFrame, numbers: DataFrame) -> DataFrame:
    """Per day and piece of the number range, the customers with an order as bits.

    ``facts`` holds the orders that count.  A customer's orders of one day
    collapse before the join, so one with many orders makes no hot task.
    """
    pairs = facts.select("user_id", F.to_date("order_date").alias("order_date")).distinct().join(numbers, "user_id")
    return pairs.groupBy("order_date", F.bitmap_bucket_number("number").alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("customers")
    )


def _size(bits: Column) -> Column:
    return F.coalesce(F.sum(F.bitmap_count(bits)), F.lit(0)).cast("bigint")


def period_customers(bitmaps: DataFrame, as_of: _dt.datetime | None = None, days: int = 30) -> DataFrame:
    """Customers since ``days`` days before: daily counts added up, and each customer once."""
    period = bitmaps.where(F.col("order_date") >= days_before(as_of, days))
    pieces = period.groupBy("piece").agg(F.sum(F.bitmap_count("customers")).alias("daily"), F.bitmap_or_agg("customers").alias("customers"))
    return pieces.agg(F.coalesce(F.sum("daily"), F.lit(0)).cast("bigint").alias("customers"), _size(F.col("customers")).alias("distinct_customers"))


def active_customers(bitmaps: DataFrame, windows: dict[str, int]) -> DataFrame:
    """Exact distinct customers of the days up to each date.

    ``windows`` maps a column's name to its number of days, the date itself
    included.  There is a row for every date from the first to the last with a
    customer.  A day's bits are sent to the dates whose windows hold it, which
    multiplies the rollup, not the orders, by the longest window.
    """
    ends = bitmaps.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first is not null")
    dates = ends.select(F.explode(F.sequence("first", "last")).alias("order_date"))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(windows.values()) - 1))).alias("ahead")
    sent = bitmaps.select("order_date", "piece", "customers", ahead).select(F.date_add("order_date", F.col("ahead")).alias("order_date"), "piece", "customers", "ahead")
    unions = [F.expr(f"bitmap_or_agg(customers) filter (where ahead < {days})").alias(name) for name, days in windows.items()]
    counts = sent.groupBy("order_date", "piece").agg(*unions).groupBy("order_date").agg(*[_size(F.col(name)).alias(name) for name in windows])
    return dates.join(counts, "order_date", "left").select("order_date", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in windows])
