"""Stand-in retail tables built from the shared star-schema tables
(customer, nation, region, orders, lineitem, part).

Columns the shared tables lack are derived from keys with fixed rules, so the
stand-ins are repeatable at any scale.  Every mapping is a projection, a
small-dimension join or a per-key aggregate; nothing is collected.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.money import cents, dollars, priced_total
from tallyspark.operators.dims import bounded_broadcast
from tallyspark.operators.ranking import add_exact_rank

# Genders chosen by customer key modulo 3.
GENDERS = ["M", "F", "Other"]
# Payment methods chosen by the first digit (1-5) of the order priority.
PAYMENT_METHODS = ["Credit Card", "Debit Card", "PayPal", "Apple Pay", "Bank Transfer"]
# Discount percentages chosen by order key modulo 7.
DISCOUNTS = [0, 0, 0, 5, 10, 15, 20]
# Order status codes of the shared orders table and their retail meaning.
STATUS_CODES = {"F": "Completed", "P": "Returned", "O": "Cancelled"}
# Signup date of a customer who never ordered.
DEFAULT_SIGNUP = date(1995, 1, 1)


def _pick(values: list, index: F.Column) -> F.Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), index.cast("int") + 1)


def discount_for(order_key: F.Column) -> F.Column:
    return _pick(DISCOUNTS, F.pmod(order_key, F.lit(7))).cast("int")


def map_customers(customer: DataFrame, nation: DataFrame, region: DataFrame,
                  orders: DataFrame) -> DataFrame:
    """Retail customers: email from the key, age and gender by key modulo,
    region through nation, channel from the market segment, signup at the
    first order of any status."""
    regions = (nation.join(region, nation["n_regionkey"] == region["r_regionkey"], "left")
               .select(F.col("n_nationkey"), F.col("r_name").alias("region")))
    first_order = (orders.groupBy(F.col("o_custkey").alias("c_custkey"))
                   .agg(F.to_date(F.min("o_orderdate")).alias("_first")))
    key = F.col("c_custkey")
    return (customer
            .join(F.broadcast(regions), customer["c_nationkey"] == regions["n_nationkey"], "left")
            .join(first_order, "c_custkey", "left")
            .select(key.alias("customer_id"), F.col("c_name").alias("name"),
                    F.concat(F.lit("c"), key.cast("string"), F.lit("@example.com")).alias("email"),
                    (F.lit(18) + F.pmod(key, F.lit(53))).cast("int").alias("age"),
                    _pick(GENDERS, F.pmod(key, F.lit(3))).alias("gender"),
                    "region",
                    F.col("c_mktsegment").alias("acquisition_channel"),
                    F.coalesce(F.col("_first"), F.lit(DEFAULT_SIGNUP)).alias("signup_date")))


def map_products(part: DataFrame) -> DataFrame:
    """Retail products with a cost of 40-70% of price derived from the key."""
    factor = F.lit(40) + F.pmod(F.col("p_partkey"), F.lit(31))
    shifted = cents("p_retailprice") * factor + 50
    cost = dollars(((shifted - F.pmod(shifted, F.lit(100))) / 100).cast("long"))
    return part.select(F.col("p_partkey").alias("product_id"), F.col("p_name").alias("name"),
                       F.col("p_type").alias("category"),
                       F.col("p_retailprice").alias("unit_price"),
                       F.when(F.col("p_retailprice").isNotNull(), cost).alias("cost_price"))


def map_orders(orders: DataFrame) -> DataFrame:
    """Retail orders with status, payment method and discount from codes."""
    status = F.col("o_orderstatus")
    mapped_status = None
    for code, name in STATUS_CODES.items():
        mapped_status = (F.when(status == code, name) if mapped_status is None
                         else mapped_status.when(status == code, name))
    digit = F.substring(F.col("o_orderpriority"), 1, 1)
    payment = F.when(digit.isin("1", "2", "3", "4", "5"),
                     _pick(PAYMENT_METHODS, digit.cast("int") - 1))
    return orders.select(F.col("o_orderkey").alias("order_id"),
                         F.col("o_custkey").alias("customer_id"),
                         F.to_date("o_orderdate").alias("order_date"),
                         mapped_status.alias("status"),
                         payment.alias("payment_method"),
                         discount_for(F.col("o_orderkey")).alias("discount_pct"))


def map_order_items(lineitem: DataFrame, part: DataFrame) -> DataFrame:
    """Retail order lines: a unique line key numbering each order's rows,
    the part's list price and a priced total with the order's discount.

    Numbering comes from an exact distributed rank over (order key, line
    number, part, supplier, quantity): the position within the order is the
    global position minus the rows of smaller orders, so even one order
    holding a large share of the lines is numbered across many tasks.  Part
    prices are joined as a dimension, broadcast only below a size bound.
    """
    prices = part.select(F.col("p_partkey").alias("l_partkey"),
                         F.col("p_retailprice").alias("unit_price"))
    # Rows tying on every sort column are copies; a row id (stable for a
    # given scan) as the last tie-break lets even a huge group of copies be
    # split across ranges.
    keyed = (lineitem.select("l_orderkey", "l_partkey", "l_suppkey", "l_linenumber",
                             "l_quantity")
             .withColumn("_row", F.monotonically_increasing_id()))
    ranked, _ = add_exact_rank(
        keyed, "l_orderkey", ["l_linenumber", "l_partkey", "l_suppkey", "l_quantity", "_row"],
        "_line")
    lines = (ranked.withColumn("_n", F.col("_line_pos") - F.col("_line_lt"))
             .join(bounded_broadcast(prices, 5_000_000), "l_partkey", "left"))
    quantity = F.col("l_quantity").cast("long")
    discount = discount_for(F.col("l_orderkey"))
    return lines.select(
        (F.col("l_orderkey") * 100 + F.col("_n")).alias("item_id"),
        F.col("l_orderkey").alias("order_id"), F.col("l_partkey").alias("product_id"),
        quantity.alias("quantity"), "unit_price", discount.alias("discount_pct"),
        priced_total(F.col("unit_price"), quantity, discount).alias("line_total"))
