"""What buyers will do next, learned from rows that had landed by a date."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.money import money_sum0
from tallyspark.operators.versions import completed, current_orders, distinct_lines, distinct_shoppers
from tallyspark.session import new_work_dir

RECENT_DAYS = (30, 90, 180, 365)


def known_orders(shop_orders: DataFrame, before: date) -> DataFrame:
    """Completed orders with a buyer, from the versions that had landed before a date."""
    landed = shop_orders.where(F.col("loaded_at") < F.lit(before).cast("timestamp_ntz"))
    return completed(current_orders(landed)).where("customer_id is not null").select("order_id", "customer_id", "order_date")


def buying_habits(shop_orders: DataFrame, order_items: DataFrame, shoppers: DataFrame, at: date) -> DataFrame:
    """Per buyer known at ``at``, a vector of how recently, often and much they bought."""
    lines = distinct_lines(order_items.where(F.col("loaded_at") < F.lit(at).cast("timestamp_ntz")))
    spend = lines.groupBy("order_id").agg(money_sum0("line_total").alias("value"))
    age = F.datediff(F.lit(at), "order_date")
    buyers = known_orders(shop_orders, at).join(spend, "order_id", "left").groupBy("customer_id").agg(
        F.min(age).alias("last"), F.max(age).alias("first"), F.count("*").alias("orders"),
        money_sum0("value").alias("spend"), *[F.count(F.when(age <= d, 1)).alias(f"within_{d}") for d in RECENT_DAYS])
    joined = distinct_shoppers(shoppers, "customer_id", "signup_date")
    measures = ["last", "first", "orders", "spend", *[f"within_{d}" for d in RECENT_DAYS], "member"]
    measured = buyers.join(joined, "customer_id", "left").withColumn(
        "member", F.coalesce(F.datediff(F.lit(at), "signup_date"), "first")).withColumn(
        "pace", F.col("orders") / (F.greatest("first", F.lit(0)) + 30))
    damped = measured.select("customer_id", "pace", *[F.log1p(F.greatest(F.col(m), F.lit(0)).cast("double")).alias(m) for m in measures])
    return VectorAssembler(inputCols=["pace", *measures], outputCol="features").transform(damped).select("customer_id", "features")


def purchase_likelihood(shop_orders: DataFrame, order_items: DataFrame, shoppers: DataFrame, as_of: date,
                        horizon_days: int = 90) -> DataFrame:
    """How likely each buyer is to order within ``horizon_days`` from ``as_of``.

    A logistic regression learns from the last horizon before ``as_of``: what was
    known at its start, and who bought until its end.  Rows that landed later than
    ``as_of`` play no part.  If nobody had bought by that start, all get 0.5.
    """
    start = as_of - timedelta(days=horizon_days)
    again = (known_orders(shop_orders, as_of).where(F.col("order_date") >= F.lit(start))
             .select("customer_id").distinct().withColumn("label", F.lit(1.0)))
    seen = (buying_habits(shop_orders, order_items, shoppers, start).join(again, "customer_id", "left")
            .fillna(0.0, ["label"]))
    now = buying_habits(shop_orders, order_items, shoppers, as_of)
    if seen.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("likelihood"))
    # A fitted model's summary holds the session, which can't be sent to tasks once it has
    # observed any metrics.  A stored model has no summary.
    stored = new_work_dir(seen.sparkSession, "likelihood-model")
    LogisticRegression(regParam=1e-3, maxIter=50).fit(seen).save(stored)
    model = LogisticRegressionModel.load(stored)
    return model.transform(now).select("customer_id", vector_to_array("probability")[1].alias("likelihood"))


def product_recommendations(shop_orders: DataFrame, order_items: DataFrame, products: DataFrame, as_of: date,
                            k: int = 10, rank: int = 16, weight: float = 10.0, penalty: float = 0.1) -> DataFrame:
    """The ``k`` products that each buyer is most likely to want and has not bought.

    Factorises who bought what into a vector per product; a buyer's vector then
    follows from their own products, so buyers are scored where their rows lie and
    no table of all buyers and products arises.  Memory of a task grows with the
    catalogue, which every task holds.  Products that nobody bought score 0.

    In training buyers are told apart by a 31-bit hash, as the library takes small
    numbers only; two that share one are learned from as if they were one buyer.
    """
    landed = distinct_lines(order_items.where(F.col("loaded_at") < F.lit(as_of).cast("timestamp_ntz")))
    catalogue = [r.product_id for r in products.select("product_id").distinct().orderBy("product_id").collect()]
    numbers = products.sparkSession.createDataFrame(list(enumerate(catalogue)), "product int, product_id long")
    bought = (known_orders(shop_orders, as_of).join(landed.select("order_id", "product_id"), "order_id")
              .join(F.broadcast(numbers), "product_id").select("customer_id", "product").distinct().persist())
    vectors = np.zeros((len(catalogue), rank))
    if not bought.isEmpty():
        buyer = F.xxhash64("customer_id").bitwiseAND(F.lit(2 ** 31 - 1)).cast("int")
        model = ALS(rank=rank, maxIter=8, regParam=penalty, implicitPrefs=True, alpha=weight, seed=7, userCol="buyer",
                    itemCol="product", ratingCol="bought").fit(bought.select(buyer.alias("buyer"), "product", F.lit(1.0).alias("bought")))
        for row in model.itemFactors.collect():
            vectors[row.id] = row.features
    held = products.sparkSession.sparkContext.broadcast((np.array(catalogue), vectors))

    def recommend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, factors = held.value
        shared = factors.T @ factors
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                out = []
                for buyer_id, own in zip(part["customer_id"].to_pylist(), part["products"].to_pylist()):
                    mine = factors[own]
                    taste = np.linalg.solve(shared + weight * mine.T @ mine + penalty * len(own) * np.eye(rank),
                                            (1 + weight) * mine.sum(0))
                    scores = factors @ taste
                    scores[own] = -np.inf
                    n = min(k, len(ids) - len(own))
                    best = np.argpartition(-scores, n - 1)[:n] if n else np.empty(0, int)
                    best = best[np.lexsort((best, -scores[best]))]
                    out += [(buyer_id, place, int(ids[p]), float(scores[p])) for place, p in enumerate(best, 1)]
                columns = list(zip(*out)) or [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    columns, (pa.int64(), pa.int32(), pa.int64(), pa.float64()))], ["customer_id", "rank", "product_id", "score"])

    # A buyer's set is never longer than the catalogue.
    return bought.groupBy("customer_id").agg(F.collect_set("product").alias("products")).mapInArrow(
        recommend, "customer_id long, rank int, product_id long, score double")
