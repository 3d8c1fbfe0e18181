"""Recorded incident counts, rebuilt from hand-made rows (all ids made up)."""

import datetime as dt
from decimal import Decimal

from shoptide.operators import audit, versions
from shoptide.sources.schemas import TABLE_DDL

T = dt.datetime(2024, 3, 1, 10, 0)
AS_OF = dt.datetime(2024, 3, 31, 12, 30, tzinfo=dt.timezone.utc)


def _fact(i, deleted):
    when = T + dt.timedelta(minutes=i)
    return (
        f"o{i}", "u1", "a@x", when, Decimal("10.00"), 0, "PENDING", "UNKNOWN",
        "UNKNOWN" if deleted else "PENDING", T, 2 if deleted else 1,
        "DELETED" if deleted else "CREATED", when if deleted else None, 1 if deleted else 0,
    )


def test_version_incident_counts(spark):
    rows = [_fact(i, False) for i in range(92)]
    rows += [_fact(i, True) for i in range(92, 99)]
    rows += [r for i in range(99, 103) for r in (_fact(i, False), _fact(i, True))]
    log = spark.createDataFrame(rows, TABLE_DDL["orders_analytics"])
    census = audit.log_census(log).collect()[0]
    assert (census.total_rows, census.flag0_rows) == (107, 96)
    assert log.select("order_id").distinct().count() == 103
    assert versions.active_orders(log).count() == 92
    cats = {r.category: r.orders for r in audit.version_census(log).collect()}
    assert cats == {"created_only": 92, "deleted_only": 7, "both": 4}
