"""Merge-on-read of the versioned fact log, retention and compaction.

The fact log is append-only.  A tombstone (``is_deleted = 1``) or a
re-delivered create is a new row; the row with the highest ``version`` per
``(order_id, user_id, order_date)`` is current.  Arrival order never
matters: ties on version are broken by ``is_deleted``, then load time, then
the remaining columns, so duplicating or shuffling rows changes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.config import TOMBSTONE_TTL_DAYS
from shoptide.functions.timefn import order_month, ts_lit, as_utc
from shoptide.sources.schemas import FACT_COLUMNS, FACT_KEY

# Preference order among rows of one key: highest first.
_PREFERENCE = ["version", "is_deleted", "created_at"] + [
    c for c in FACT_COLUMNS if c not in FACT_KEY and c not in ("version", "is_deleted", "created_at")
]


def _preferred(rows: Column | None = None) -> Column:
    """The winning row of a key as a struct, among ``rows`` only if given."""
    row = F.struct(*[F.col(c) for c in _PREFERENCE])
    return F.max(row if rows is None else F.when(rows, row))


def _unpacked(column: str) -> list[Column]:
    return [F.col(c) if c in FACT_KEY else F.col(f"{column}.{c}").alias(c) for c in FACT_COLUMNS]


def latest_versions(log: DataFrame) -> DataFrame:
    """The current row of every order key; tombstones are kept.

    ``max`` over a struct whose fields are the preference order picks the
    winning row (planned as a sort aggregate on each side of one shuffle).  It is
    computed partially before the shuffle, so re-delivered copies collapse
    on the map side and only one row per key per task crosses the network.
    Struct ordering puts nulls lowest, as required for the final tie-break.
    """
    return log.groupBy(*FACT_KEY).agg(_preferred().alias("_best")).select(*_unpacked("_best"))


def version_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """How ``new`` log rows change the current orders that ``old`` rows give.

    An order that appears has ``change`` 1 and one that goes -1; one that gets
    another version has a row for each.  Only orders that ``new`` names are
    merged, whatever ``old`` holds besides.
    """
    keys = new.select(*[F.col(c).alias(f"_{c}") for c in FACT_KEY]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in FACT_KEY]
    touched = old.join(keys, same, "left_semi").withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    merged = touched.groupBy(*FACT_KEY).agg(_preferred(~F.col("_new")).alias("_before"), _preferred().alias("_after"))
    sides = F.array(F.struct(F.lit(-1).alias("change"), F.col("_before").alias("row")), F.struct(F.lit(1).alias("change"), F.col("_after").alias("row")))
    changed = merged.where(~F.col("_before").eqNullSafe(F.col("_after"))).select(*FACT_KEY, F.explode(sides).alias("_side"))
    return changed.select(*_unpacked("_side.row"), F.col("_side.change").alias("change")).where("is_deleted = 0")


def active_orders(log: DataFrame) -> DataFrame:
    """Orders that currently exist: latest versions that are not tombstones."""
    return latest_versions(log).where(F.col("is_deleted") == 0)


def closed_and_current(log: DataFrame, closed: Column, counted: Column) -> DataFrame:
    """Each order as it counted when only the ``closed`` rows were in the log, and as it counts now.

    Returns the key and two structs, ``then`` and ``now``, null where the order
    did not count.  ``counted`` judges a current row.
    """
    merged = log.groupBy(*FACT_KEY).agg(_preferred(closed).alias("_then"), _preferred().alias("_now"))
    sides = merged.select(*FACT_KEY, F.explode(F.array(*[F.struct(F.lit(n).alias("side"), F.col(c).alias("row")) for n, c in (("then", "_then"), ("now", "_now"))])).alias("_s"))
    rows = sides.select(*_unpacked("_s.row"), F.col("_s.side").alias("side")).where((F.col("is_deleted") == 0) & counted)
    kept = [F.max(F.when(F.col("side") == n, F.struct("total_amount"))).alias(n) for n in ("then", "now")]
    return rows.groupBy(*FACT_KEY).agg(*kept)


def _expired(as_of: _dt.datetime | None, days: int) -> Column:
    """Whether a current row is a tombstone deleted at least ``days`` ago."""
    limit = ts_lit(as_utc(as_of) - _dt.timedelta(days=days))
    return F.coalesce((F.col("is_deleted") == 1) & (F.col("deleted_at") <= limit), F.lit(False))


def expire_tombstones(log: DataFrame, as_of: _dt.datetime | None = None, days: int = TOMBSTONE_TTL_DAYS) -> DataFrame:
    """Every log row except all versions of expired orders.

    Removing only the tombstone would let the older create come back, so
    every row of an expired key goes.
    """
    return log.join(latest_versions(log).where(_expired(as_of, days)).select(*FACT_KEY), on=FACT_KEY, how="left_anti")


def compact_log(log: DataFrame, as_of: _dt.datetime | None = None, days: int = TOMBSTONE_TTL_DAYS) -> DataFrame:
    """One current row per key that has not expired; live tombstones stay."""
    return latest_versions(log).where(~_expired(as_of, days))


def counted_versions(log: DataFrame, as_of: _dt.datetime | None = None, days: int = TOMBSTONE_TTL_DAYS) -> DataFrame:
    """The current row of every key, its number of log ``versions`` and whether it has ``expired``."""
    merged = log.groupBy(*FACT_KEY).agg(_preferred().alias("_best"), F.count(F.lit(1)).alias("versions"))
    return merged.select(*_unpacked("_best"), "versions").withColumn("expired", _expired(as_of, days))


def maintenance_report(counted: DataFrame) -> DataFrame:
    """What compaction does to each order month, from :func:`counted_versions`."""
    live = ~F.col("expired")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
    return counted.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        total("versions").alias("rows_before"),
        total(F.when(~live, F.col("versions"))).alias("expired_rows"),
        total(F.when(live, F.col("versions") - 1)).alias("superseded_rows"),
        F.count_if(live).alias("rows_after"),
        F.count_if(live & (F.col("is_deleted") == 0)).alias("active_orders"),
    )


def drop_months(log: DataFrame, months: list[int]) -> DataFrame:
    """Log rows whose ``order_date`` month (``yyyyMM``) is not listed.

    On a stored log the ``order_month`` partition column is used, so the
    dropped months' folders are never opened.
    """
    month = F.col("order_month") if "order_month" in log.columns else order_month(F.col("order_date"))
    return log.where(~month.isin(*months))


def order_state(log: DataFrame, order_ids: DataFrame | list[str]) -> DataFrame:
    """Current status, event type, deletion flag and version of given orders.

    The ids are a semi join applied before merging versions: the key
    contains ``order_id``, so only the asked orders are shuffled.  A short list
    of ids becomes a filter instead, with which the scan of a stored log skips
    all row groups whose Bloom filter holds none of them.
    """
    if isinstance(order_ids, list):
        asked = log.where(F.col("order_id").isin(order_ids))
    else:
        asked = log.join(order_ids.select(F.col(order_ids.columns[0]).alias("order_id")), on="order_id", how="left_semi")
    return latest_versions(asked).select(
        "order_id", "user_id", "order_date", "status", "event_type", "is_deleted", "version", "deleted_at"
    )
