"""The privacy job over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptide.operators import privacy
from shoptide.session import prepare, work_dir
from shoptide.sources import sinks
from shoptide.sources.tables import read_table

ERASE_DELETED_USERS = """
WITH gone AS (SELECT id FROM users WHERE deleted_at IS NOT NULL),
m AS (
  SELECT CAST(value AS JSON) ->> '$.user_id' AS id FROM order_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
r AS (
  SELECT CAST(body AS JSON) ->> '$.userId' AS id FROM order_requests WHERE json_valid(body) AND json_type(body) = 'OBJECT')
SELECT id, (SELECT count(*) FROM shop_orders o WHERE o.user_id = gone.id), (SELECT count(*) FROM orders_analytics l WHERE l.user_id = gone.id),
  (SELECT count(*) FROM m WHERE m.id = gone.id), (SELECT count(*) FROM r WHERE r.id = gone.id)
FROM gone"""


def erase_users(spark: SparkSession, tables: dict[str, DataFrame], erased: DataFrame, store: str) -> DataFrame:
    """Publish new snapshots of all tables without the personal data of ``erased`` users.

    Messages and requests that are no JSON object are listed under ``review``.
    Returns how many rows of each table belong to each user.
    """
    erased = erased.select("id").distinct().checkpoint(eager=True)
    new = {"users": privacy.erased_users(tables["users"], erased)}
    new |= {name: privacy.erased_rows(name, tables[name], erased) for name in privacy.COUNTS}
    sinks.run_concurrently(
        *[lambda n=n: sinks.publish_snapshot(new[n], f"{store}/{n}") for n in new],
        *[lambda n=n: sinks.write_rows(privacy.not_objects(n, tables[n]), f"{store}/review/{n}") for n in ("order_messages", "order_requests")],
    )
    return privacy.erasure_report(tables, erased)


def erase_deleted_users(spark: SparkSession, base: str) -> DataFrame:
    """Erase the personal data of all deleted users from the five tables that hold any."""
    tables = {name: read_table(prepare(spark), base, name) for name in ("users", *privacy.COUNTS)}
    return erase_users(spark, tables, tables["users"].where("deleted_at is not null"), work_dir(spark, "erasure"))
