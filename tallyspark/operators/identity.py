"""One person behind several shopper records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.money import cents, dollars
from tallyspark.operators.quality import normalized_email
from tallyspark.operators.versions import completed, current_orders, distinct_lines, distinct_shoppers


def person_of_customer(shoppers: DataFrame) -> DataFrame:
    """(customer_id, person_id): shoppers with the same email, spaces and case aside,
    are one person, named by the smallest customer_id.  Without an email a shopper
    is a person alone.

    The smallest id of each address is found map-side, so that an address that very
    many records share is joined, but never gathered in one task.
    """
    known = distinct_shoppers(shoppers, "customer_id", "email").withColumn("address", normalized_email())
    first = known.where("address != ''").groupBy("address").agg(F.min("customer_id").alias("person_id"))
    return known.join(first, "address", "left").select("customer_id", F.coalesce("person_id", "customer_id").alias("person_id"))


def first_known(column: str) -> Column:
    """The column's value at the smallest customer_id that has one."""
    return F.min(F.when(F.col(column).isNotNull(), F.struct("customer_id", column)))[column].alias(column)


def orders_by_person(shop_orders: DataFrame, persons: DataFrame) -> DataFrame:
    """Current orders of known shoppers with their ``person_id``."""
    return current_orders(shop_orders).join(persons, "customer_id")


def person_totals(shoppers: DataFrame, persons: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """One row per person: merged attributes, completed orders and their revenue."""
    lines = distinct_lines(order_items).groupBy("order_id").agg(F.sum(cents("line_total")).alias("cents"))
    bought = (completed(orders).join(lines, "order_id", "left").groupBy("person_id")
              .agg(F.count("*").alias("completed_orders"), F.sum("cents").alias("cents")))
    records = distinct_shoppers(shoppers, "customer_id", "name", "region", "acquisition_channel", "signup_date")
    return (records.join(persons, "customer_id").groupBy("person_id")
            .agg(F.countDistinct("customer_id").alias("shoppers"), first_known("name"), first_known("region"),
                 first_known("acquisition_channel"), F.min("signup_date").alias("signup_date"))
            .join(bought, "person_id", "left")
            .select("person_id", "shoppers", "name", "region", "acquisition_channel", "signup_date",
                    F.coalesce("completed_orders", F.lit(0)).alias("completed_orders"),
                    dollars(F.coalesce("cents", F.lit(0))).alias("revenue")))
