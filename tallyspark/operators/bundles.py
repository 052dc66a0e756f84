"""Sets of products that buyers often take in one order."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.versions import completed, current_orders
from tallyspark.session import checkpoint_root

MIN_ORDERS = 10
MIN_SHARE = 5000  # a bundle is in at least one of this many orders


def product_bundles(shop_orders: DataFrame, order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Sets of two or more products, of any size, held by enough completed orders.

    ``lift`` is how many times more orders hold the whole set than if its products
    were independent.  Orders without a catalogue product count nowhere.  An
    FP-tree, spread by product, finds the sets without listing those of each order.
    """
    spark = shop_orders.sparkSession
    checkpoint_root(spark)
    lines = order_items.select("order_id", "product_id").join(products.select("product_id"), "product_id", "left_semi")
    baskets = (completed(current_orders(shop_orders)).select("order_id").join(lines, "order_id")
               .groupBy("order_id").agg(F.collect_set("product_id").alias("items")).select("items").checkpoint())
    total = baskets.count()
    enough = max(MIN_ORDERS, -(-total // MIN_SHARE))
    if total < enough:
        return spark.createDataFrame([], "product_ids array<bigint>, orders bigint, lift double")
    # Half an order less keeps the share from being rounded above the wanted count.
    sets = FPGrowth(minSupport=(enough - 0.5) / total).fit(baskets).freqItemsets.checkpoint()
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("product_id"),
                                                     (F.col("freq") / total).alias("share"))
    return (sets.where(F.size("items") > 1).select(F.sort_array("items").alias("product_ids"), F.col("freq").alias("orders"))
            .withColumn("product_id", F.explode("product_ids")).join(single, "product_id")
            .groupBy("product_ids", "orders").agg(F.product("share").alias("chance"))
            .select("product_ids", "orders", (F.col("orders") / total / F.col("chance")).alias("lift")))
