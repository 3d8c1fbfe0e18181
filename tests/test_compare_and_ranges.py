"""Differences by checksums, ranges of text keys and stored customer bitmaps."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from shoptide.operators import customers
from shoptide.operators.compare import differences, differing_ranges
from shoptide.plans import analytics, storage
from shoptide.sources.tables import range_predicates, read_table, text_bounds

SHAPE = "id string, amount int, extra string"


def test_differences_equal_a_plain_comparison(spark):
    rng = random.Random(2)
    left = {f"{rng.getrandbits(32):08x}": (k, None if k % 5 else "x") for k in range(3000)} | {"": (1, ""), "a": (1, None), "ab": (2, None)}
    right = dict(left)
    for key in rng.sample(sorted(left), 25):
        right[key] = (left[key][0] + 1, left[key][1])
    for key in rng.sample(sorted(left), 10):
        right.pop(key)
    right |= {"new": (1, None), "a": (1, "")}
    tables = [spark.createDataFrame([(k, *v) for k, v in side.items()], SHAPE) for side in (left, right)]
    wanted = {k: (left.get(k), right.get(k)) for k in left.keys() | right.keys() if left.get(k) != right.get(k)}
    for few in (100_000, 20):
        got = differences(*tables, "id", ["amount", "extra"], few=few).collect()
        assert {r.key: (r.left and tuple(r.left), r.right and tuple(r.right)) for r in got} == wanted
        assert {r.problem for r in got} == {"different", "missing on the left", "missing on the right"}
    assert differences(tables[0], tables[0], "id", ["amount"]).count() == 0


def test_only_ranges_that_differ_are_followed_up(spark):
    rows = [(f"{k:04x}", k, None) for k in range(5000)]
    left, right = (spark.createDataFrame(side, SHAPE).select(F.col("id").alias("key"), F.struct("amount").alias("content")) for side in (rows, rows[:77] + [("004d", 0, None)] + rows[78:]))
    assert differing_ranges(left, right, few=1000) == ["00"]
    assert differing_ranges(left, right, few=10) == ["004d"]


def test_repeated_and_null_keys(spark):
    left = spark.createDataFrame([("a", 1, None), ("a", 1, None), ("b", 1, None), (None, 1, None)], SHAPE)
    right = spark.createDataFrame([("a", 1, None), ("b", 1, None), (None, 2, None)], SHAPE)
    assert {(r.key, r.problem) for r in differences(left, right, "id", ["amount"]).collect()} == {("a", "different"), (None, "different")}
    assert differences(left, right.limit(0), "id", ["amount"]).count() == 3


def test_every_row_falls_in_one_range(spark, data_dir):
    users = read_table(spark, os.path.join(data_dir, "sf0.01"), "users").select("id")
    odd = spark.createDataFrame([(None,), ("",), ("it's",), ("~",)], "id string")
    for keys, parts in ((users.union(odd), 8), (users, 1), (odd, 3), (users.limit(0), 4)):
        conditions = range_predicates("id", text_bounds(keys, parts))
        sizes = [keys.where(c).count() for c in conditions]
        assert sum(sizes) == keys.count() == keys.where(" OR ".join(f"({c})" for c in conditions)).count()
        if keys.count() > 100 and parts > 1:
            assert len(sizes) == parts and max(sizes) < 2 * keys.count() / parts


def test_customers_keep_their_numbers(spark):
    facts = lambda *rows: spark.createDataFrame([(u, dt.datetime(2024, 1, d)) for u, d in rows], "user_id string, order_date timestamp")
    first = customers.number_customers(facts(("b", 1), ("a", 1), ("a", 2), (None, 1)))
    assert {tuple(r) for r in first.collect()} == {("a", 1), ("b", 2)}
    second = customers.number_customers(facts(("A", 1), ("b", 3)), first)
    assert {tuple(r) for r in second.collect()} == {("a", 1), ("b", 2), ("A", 3)}
    far = spark.createDataFrame([("a", 1), ("b", 40_000), ("A", 3)], customers.NUMBERS_DDL)
    bitmaps = customers.daily_customers(facts(("a", 1), ("a", 1), ("b", 1), ("b", 3), ("A", 12)), far)
    got = customers.active_customers(bitmaps, {"day": 1, "three": 3}).orderBy("order_date").collect()
    assert [(r.order_date.day, r.day, r.three) for r in got] == [(d, *n) for d, n in enumerate([(2, 2), (0, 2), (1, 2), (0, 1), (0, 1), *[(0, 0)] * 6, (1, 1)], 1)]
    assert customers.active_customers(bitmaps.limit(0), {"day": 1}).count() == 0
    assert customers.period_customers(bitmaps.limit(0)).first() == (0, 0)


def test_period_customers_from_stored_bitmaps(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.01")
    direct = analytics.period_customers(spark, base).collect()
    spark.conf.set("spark.shoptide.rollups", str(tmp_path))
    try:
        storage.rebuild_rollups(spark, base)
        stored = analytics.period_customers(spark, base)
        assert stored.collect() == direct and not any("orders_analytics" in f for f in stored.inputFiles())
    finally:
        spark.conf.unset("spark.shoptide.rollups")


def test_a_bucketed_log_is_merged_without_an_exchange(spark, data_dir):
    plan = storage.merge_bucketed_log(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "Exchange" not in plan
