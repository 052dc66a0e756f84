"""Synthetic tables: repeatable at any partitioning, with the promised
ranges and frequencies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyspark.operators import generate

AS_OF = dt.date(2026, 1, 1)


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_customers_repeatable_and_in_range(spark):
    ids = spark.range(1, 3001).withColumnRenamed("id", "customer_id")
    a = generate.gen_customers(ids, 7, AS_OF)
    b = generate.gen_customers(ids.repartition(13), 7, AS_OF)
    _same(a, b)
    stats = a.agg(F.min("age"), F.max("age"), F.min("signup_date"), F.max("signup_date"),
                  F.countDistinct(F.lower("email")), F.count(F.lit(1))).first()
    assert stats[0] >= 18 and stats[1] <= 70
    assert stats[2] >= dt.date(2023, 1, 1) and stats[3] <= dt.date(2025, 12, 31)
    assert stats[4] == stats[5] == 3000
    shares = {r["region"]: r["count"] / 3000 for r in a.groupBy("region").count().collect()}
    assert all(abs(s - 0.2) < 0.03 for s in shares.values()) and len(shares) == 5


def test_products_blocks_and_costs(spark):
    ids = spark.createDataFrame([(1000 + 3 * i,) for i in range(40)], "product_id long")
    got = generate.gen_products(ids, 5)
    per_category = {r["category"]: r["n"] for r in
                    got.groupBy("category").agg(F.countDistinct("name").alias("n")).collect()}
    assert per_category == {c: 8 for c in generate.CATEGORIES}
    for r in got.collect():
        low, high = generate.PRICE_RANGES[r["category"]]
        assert low <= r["unit_price"] <= high
        assert 0.40 - 0.005 / r["unit_price"] <= r["cost_price"] / r["unit_price"] <= 0.705


def test_orders_and_lines(spark):
    shoppers = generate.gen_customers(
        spark.range(1, 501).withColumnRenamed("id", "customer_id"), 3, AS_OF)
    orders = generate.gen_orders(shoppers, 12_000, 3, AS_OF).cache()
    assert orders.count() == 12_000
    assert orders.agg(F.min("order_id"), F.max("order_id")).first() == (1, 12_000)
    joined = orders.join(shoppers, "customer_id")
    assert joined.where(F.col("order_date") < F.col("signup_date")).count() == 0
    assert joined.where(F.col("order_date") > F.lit(AS_OF)).count() == 0
    completed = orders.where("status = 'Completed'").count() / 12_000
    assert abs(completed - 0.90) < 0.015
    zero = orders.where("discount_pct = 0").count() / 12_000
    assert abs(zero - 3 / 7) < 0.015
    # Skew: the busiest tenth of buyers place far more than a tenth of orders.
    per = sorted((r["count"] for r in orders.groupBy("customer_id").count().collect()),
                 reverse=True)
    assert sum(per[: len(per) // 10]) > 0.3 * 12_000

    catalogue = generate.gen_products(
        spark.range(1, 41).withColumnRenamed("id", "product_id"), 3)
    landed = orders.withColumn("loaded_at", F.lit(None).cast("timestamp_ntz"))
    lines = generate.gen_order_items(landed, catalogue, 3).cache()
    n_lines = lines.count()
    assert lines.agg(F.min("item_id"), F.max("item_id")).first() == (1, n_lines)
    assert abs(n_lines / 12_000 - 1.91) < 0.05
    per_order = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("k"),
                                              F.countDistinct("product_id").alias("d"))
    assert per_order.where("k != d or k > 5").count() == 0
    again = generate.gen_order_items(landed.repartition(7), catalogue.repartition(3), 3)
    _same(lines, again)


def test_weighted_sample_follows_weights_at_any_partitioning(spark):
    customers = spark.range(1, 201).withColumnRenamed("id", "customer_id")
    draws = spark.range(1, 40_001).withColumnRenamed("id", "draw_id")
    a = generate.weighted_sample(customers, draws, 11)
    b = generate.weighted_sample(customers.repartition(7), draws.repartition(5), 11)
    _same(a, b)
    assert a.count() == 40_000 and a.select("draw_id").distinct().count() == 40_000
    weights = {r["customer_id"]: r["_w"] for r in
               generate.customer_weights(customers, 11).collect()}
    total = sum(weights.values())
    counts = {r["customer_id"]: r["count"] for r in a.groupBy("customer_id").count().collect()}
    heaviest = max(weights, key=weights.get)
    expected = 40_000 * weights[heaviest] / total
    assert abs(counts[heaviest] - expected) < 5 * expected ** 0.5 + 5
