"""Synthetic retail tables at any scale, repeatable for a seed.

Every column is a function of (seed, field, key) through hashed draws, and
every cross-row quantity (numbering products, customer weights, consecutive
line ids) comes from exact distributed prefix sums, so the same seed and keys
give the same tables at any partitioning.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.draws import choice, integer_between, uniform, weighted_choice
from tallyspark.functions.money import dollars, priced_total
from tallyspark.operators.dims import bounded_broadcast
from tallyspark.operators.ranking import add_exact_rank, add_prefix_sum
from tallyspark.operators.versions import current_orders

# Customer attributes, each drawn uniformly.
GENDERS = ["M", "F", "Other"]
REGIONS = ["North", "South", "East", "West", "Central"]
CHANNELS = ["Organic Search", "Paid Search", "Social Media", "Email", "Direct", "Referral"]
# Invented given and family names for stand-in customers.
GIVEN_NAMES = ["Ada", "Bram", "Cleo", "Dario", "Elin", "Farid", "Greta", "Hugo", "Ines",
               "Jonas", "Kaia", "Luca", "Mira", "Niko", "Olga", "Pavel", "Rosa", "Sami",
               "Tove", "Yusuf"]
FAMILY_NAMES = ["Alder", "Birch", "Crane", "Dale", "Ember", "Frost", "Glen", "Heath",
                "Isles", "Juniper", "Knoll", "Lark", "Moss", "North", "Oakes", "Pike",
                "Quill", "Reed", "Stone", "Vale"]

# Product categories in order, with each category's item names and list-price
# range in dollars.
CATEGORIES = ["Electronics", "Clothing", "Home & Kitchen", "Books", "Sports"]
CATEGORY_ITEMS = {
    "Electronics": ["Desk Radio", "Travel Charger", "Action Camera", "Smart Plug", "Mini Projector", "Webcam",
                    "Power Bank", "Wireless Router"],
    "Clothing": ["Rain Coat", "Wool Scarf", "Linen Shirt", "Denim Skirt", "Cardigan", "Sun Hat", "Gloves", "Slippers"],
    "Home & Kitchen": ["Kettle", "Rice Cooker", "Bread Knife", "Floor Lamp", "Spice Rack", "Wall Clock", "Tea Set",
                       "Storage Basket"],
    "Books": ["Short Stories", "Poetry Collection", "City Atlas", "Grammar Workbook", "History of Maps",
              "Crime Thriller", "Garden Almanac", "Picture Book"],
    "Sports": ["Tennis Racket", "Climbing Rope", "Swim Goggles", "Bike Helmet", "Hiking Poles", "Football",
               "Foam Roller", "Skipping Timer"],
}
PRICE_RANGES = {
    "Electronics": (49.99, 1299.99),
    "Clothing": (9.99, 149.99),
    "Home & Kitchen": (19.99, 349.99),
    "Books": (7.99, 49.99),
    "Sports": (9.99, 199.99),
}
# Cost as a fraction of list price.
COST_FACTOR_RANGE = (0.40, 0.70)

# Order status, payment method and discount distributions.
STATUSES = ["Completed", "Returned", "Cancelled"]
STATUS_PROBABILITIES = [0.90, 0.06, 0.04]
PAYMENT_METHODS = ["Credit Card", "Debit Card", "PayPal", "Apple Pay", "Bank Transfer"]
DISCOUNTS = [0, 5, 10, 15, 20]
DISCOUNT_PROBABILITIES = [3 / 7, 1 / 7, 1 / 7, 1 / 7, 1 / 7]
# Lines per order and their probabilities; quantity range per line.
LINE_COUNTS = [1, 2, 3, 4, 5]
LINE_COUNT_PROBABILITIES = [0.50, 0.25, 0.13, 0.08, 0.04]
QUANTITY_RANGE = (1, 4)
# Customer weights are u ** (1 / a) with this exponent a; smaller a skews
# orders toward fewer customers.
WEIGHT_EXPONENT = 0.3
# Weights become integers with this resolution (each at least 1).
WEIGHT_SCALE = 1_000_000


def gen_customers(ids: DataFrame, seed: int, as_of: date) -> DataFrame:
    """One stand-in customer per distinct customer_id of ``ids``."""
    key = F.col("customer_id")
    given = choice(uniform(seed, "given", key), GIVEN_NAMES)
    family = choice(uniform(seed, "family", key), FAMILY_NAMES)
    start = F.add_months(F.lit(as_of), -36)
    span = F.datediff(F.date_sub(F.lit(as_of), 1), start) + 1
    offset = F.floor(uniform(seed, "signup", key) * span).cast("int")
    return (ids.select("customer_id").distinct()
            .select("customer_id",
                    F.concat_ws(" ", given, family).alias("name"),
                    F.lower(F.concat(given, F.lit("."), family, F.lit("."),
                                     key.cast("string"), F.lit("@example.com"))).alias("email"),
                    integer_between(uniform(seed, "age", key), 18, 70).cast("int").alias("age"),
                    choice(uniform(seed, "gender", key), GENDERS).alias("gender"),
                    choice(uniform(seed, "region", key), REGIONS).alias("region"),
                    choice(uniform(seed, "channel", key), CHANNELS).alias("acquisition_channel"),
                    F.date_add(start, offset).alias("signup_date")))


def number_rows(df: DataFrame, key: str, name: str) -> tuple[DataFrame, int]:
    """Add ``name``: 0-based position of each distinct ``key`` in ascending order."""
    distinct = df.select(key).distinct()
    ranked, n = add_exact_rank(distinct, key, key, "_num")
    return ranked.select(key, (F.col("_num_pos") - 1).alias(name)), n


def gen_products(ids: DataFrame, seed: int) -> DataFrame:
    """One stand-in product per distinct product_id of ``ids``: five
    categories in blocks of nearly equal size, prices in category ranges and
    costs 40-70% of price."""
    numbered, n = number_rows(ids, "product_id", "_r")
    key = F.col("product_id")
    category_index = F.floor(F.col("_r") * len(CATEGORIES) / F.lit(max(n, 1))).cast("int")
    block_start = F.ceil(category_index * F.lit(max(n, 1)) / len(CATEGORIES)).cast("long")
    name_index = F.pmod(F.col("_r") - block_start, F.lit(8)).cast("int") + 1

    def by_category(values: dict) -> F.Column:
        return F.element_at(F.array(*[F.lit(values[c]) for c in CATEGORIES]), category_index + 1)

    names = F.element_at(by_category({c: CATEGORY_ITEMS[c] for c in CATEGORIES}), name_index)
    low = by_category({c: round(PRICE_RANGES[c][0] * 100) for c in CATEGORIES})
    high = by_category({c: round(PRICE_RANGES[c][1] * 100) for c in CATEGORIES})
    price_cents = low + F.floor(uniform(seed, "price", key) * (high - low + 1)).cast("long")
    factor = COST_FACTOR_RANGE[0] + uniform(seed, "cost", key) * (
        COST_FACTOR_RANGE[1] - COST_FACTOR_RANGE[0])
    cost_cents = F.round(price_cents * factor).cast("long")
    return numbered.select(
        "product_id", names.alias("name"),
        F.element_at(F.array(*[F.lit(c) for c in CATEGORIES]), category_index + 1)
        .alias("category"),
        dollars(price_cents).alias("unit_price"), dollars(cost_cents).alias("cost_price"))


def customer_weights(customers: DataFrame, seed: int) -> DataFrame:
    """Integer power-law weights and their cumulative intervals
    [_start, _start + _w) in customer_id order."""
    u = uniform(seed, "weight", F.col("customer_id"))
    w = F.greatest(F.lit(1), F.round(F.pow(u, 1.0 / WEIGHT_EXPONENT) * WEIGHT_SCALE)
                   .cast("long"))
    return add_prefix_sum(customers.withColumn("_w", w), "customer_id", "_w", "_cum") \
        .withColumnRenamed("_cum_start", "_start")


def weighted_sample(customers: DataFrame, draws: DataFrame, seed: int,
                    draw_key: str = "draw_id") -> DataFrame:
    """For each row of ``draws``, a customer drawn with replacement with
    probability proportional to its weight.

    Intervals are cut into about as many equal buckets as customers; each
    interval is listed in the buckets it overlaps (so the list is at most
    customers + buckets long), and each draw joins its bucket on equality and
    keeps the interval containing it.
    """
    weighted = customer_weights(customers, seed).select("customer_id", "_w", "_start").checkpoint()
    stats = weighted.agg(F.sum("_w").alias("total"), F.count(F.lit(1)).alias("n")).first()
    total, n = int(stats["total"] or 0), int(stats["n"] or 0)
    if n == 0:
        return draws.select(draw_key, F.lit(None).cast("long").alias("customer_id")).limit(0)
    width = max(1, -(-total // n))
    buckets = (weighted
               .withColumn("_bucket", F.explode(F.sequence(
                   F.floor(F.col("_start") / width).cast("long"),
                   F.floor((F.col("_start") + F.col("_w") - 1) / width).cast("long")))))
    target = F.least(F.floor(uniform(seed, "pick", F.col(draw_key)) * total).cast("long"),
                     F.lit(total - 1))
    picked = (draws.withColumn("_v", target)
              .withColumn("_bucket", F.floor(F.col("_v") / width).cast("long"))
              .join(buckets, "_bucket")
              .where((F.col("_v") >= F.col("_start")) & (F.col("_v") < F.col("_start") + F.col("_w")))
              .drop("_bucket", "_v", "_start", "_w"))
    return picked


def gen_orders(shoppers: DataFrame, n: int, seed: int, as_of: date) -> DataFrame:
    """Orders 1..n for shoppers signed up by ``as_of``, skewed toward a few
    heavy buyers, dated between signup and as_of."""
    eligible = (shoppers.where(F.col("signup_date").isNotNull()
                               & (F.col("signup_date") <= F.lit(as_of)))
                .dropDuplicates(["customer_id"]).select("customer_id", "signup_date"))
    draws = weighted_sample(eligible.select("customer_id"),
                            order_ids(shoppers.sparkSession, n), seed, "order_id")
    key = F.col("order_id")
    span = F.datediff(F.lit(as_of), F.col("signup_date")) + 1
    return (draws.join(eligible, "customer_id")
            .select("order_id", "customer_id",
                    F.date_add(F.col("signup_date"),
                               F.floor(uniform(seed, "date", key) * span).cast("int"))
                    .alias("order_date"),
                    weighted_choice(uniform(seed, "status", key), STATUSES,
                                    STATUS_PROBABILITIES).alias("status"),
                    choice(uniform(seed, "payment", key), PAYMENT_METHODS).alias("payment_method"),
                    weighted_choice(uniform(seed, "discount", key), DISCOUNTS,
                                    DISCOUNT_PROBABILITIES).cast("int").alias("discount_pct")))


def order_ids(spark: SparkSession, n: int) -> DataFrame:
    """Order ids 1..n, generated in parallel."""
    return spark.range(1, n + 1).withColumnRenamed("id", "order_id")


def gen_order_items(orders: DataFrame, products: DataFrame, seed: int) -> DataFrame:
    """One to five distinct catalogue products per order with quantities,
    the order's discount and priced totals; item ids run 1..L in order_id
    order."""
    catalogue, n_products = number_rows(products, "product_id", "_idx")
    catalogue = catalogue.join(products.select("product_id", "unit_price"), "product_id")
    per_order = (current_orders(orders).select(
        "order_id", F.coalesce(F.col("discount_pct"), F.lit(0)).cast("int").alias("discount_pct")))
    key = F.col("order_id")
    k = F.least(weighted_choice(uniform(seed, "lines", key), LINE_COUNTS,
                                LINE_COUNT_PROBABILITIES), F.lit(n_products)).cast("int")
    per_order = per_order.withColumn("_k", k)
    # Pick j comes from the products that are left and moves past earlier picks.
    draws = F.array(*[F.floor(uniform(seed, f"pick{j}", key) * max(n_products - j, 1)).cast("int")
                      for j in range(max(LINE_COUNTS))])
    chosen = F.aggregate(F.slice(draws, 1, F.col("_k")), F.array().cast("array<int>"), lambda picks, draw: F.concat(
        picks, F.array(F.aggregate(F.array_sort(picks), draw, lambda x, pick: x + (x >= pick).cast("int")))))
    numbered = add_prefix_sum(per_order, "order_id", "_k", "_first")
    lines = (numbered.where(F.col("_k") > 0)
             .select("order_id", "discount_pct", "_first_start", F.posexplode(chosen).alias("_j", "_idx")))
    quantity = integer_between(uniform(seed, "qty", key, F.col("_j")), *QUANTITY_RANGE)
    return (lines.join(bounded_broadcast(catalogue, 5_000_000), "_idx")
            .select((F.col("_first_start") + F.col("_j") + 1).alias("item_id"), "order_id",
                    "product_id", quantity.alias("quantity"), "unit_price", "discount_pct",
                    priced_total("unit_price", quantity, "discount_pct").alias("line_total")))
