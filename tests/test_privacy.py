"""Erased users leave no personal data, and everything else stays."""

import json
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows
from shoptide.operators import privacy
from shoptide.plans import privacy as jobs
from shoptide.sources import sinks
from shoptide.sources.tables import read_table

NAMES = ["users", *privacy.COUNTS]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_match_plain_sql(spark, data_dir, folder):
    base, con = os.path.join(data_dir, folder), duckdb.connect()
    for name in NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    assert_same_rows(jobs.erase_deleted_users(spark, base).collect(), con.execute(jobs.ERASE_DELETED_USERS).fetchall())


def test_nothing_personal_is_left(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.01")
    tables = {name: read_table(spark, base, name) for name in NAMES}
    # The users with most orders, so that every table holds rows of theirs.
    chosen = [r.user_id for r in tables["shop_orders"].groupBy("user_id").count().orderBy(F.col("count").desc(), "user_id").limit(5).collect()]
    ids = spark.createDataFrame([(i,) for i in chosen], "id string")
    first = jobs.erase_users(spark, tables, ids, f"{tmp_path}/a").collect()
    assert all(sum(r[k] for r in first) for k in range(1, 5))
    after = {name: sinks.read_snapshot(spark, f"{tmp_path}/a/{name}") for name in NAMES}

    personal = {r.email for r in tables["users"].where(F.col("id").isin(chosen)).collect()}
    assert all(not after[n].where(F.col(c).isin(list(personal))).count() for n, c in (("users", "email"), ("orders_analytics", "user_email")))
    texts = [r.value or "" for r in after["order_messages"].collect()] + [r.body or "" for r in after["order_requests"].collect()]
    assert not [t for t in texts for p in personal if p in t]
    for text in texts:
        try:
            found = json.loads(text)
        except ValueError:
            continue
        if isinstance(found, dict) and found.get("userId") in chosen and "shippingAddress" in found:
            assert found["shippingAddress"] == "Not provided"
    assert after["users"].select("email").distinct().count() == tables["users"].count()
    stay = {"users": "id", "shop_orders": "user_id", "orders_analytics": "user_id"}
    for name, user in stay.items():
        others = ~F.col(user).isin(chosen)
        assert_same_rows(after[name].where(others).collect(), tables[name].where(others).collect())
    assert_same_rows(after["orders_analytics"].drop("user_email").collect(), tables["orders_analytics"].drop("user_email").collect())

    second = jobs.erase_users(spark, after, ids, f"{tmp_path}/b").collect()
    assert_same_rows(second, first)
    for name in NAMES:
        columns = [c for c in tables[name].columns if c != "headers"]
        assert_same_rows(spark.read.parquet(sinks.current_snapshot(spark, f"{tmp_path}/b/{name}")).select(columns).collect(), after[name].select(columns).collect())
